"""Fan-out of each user's interactions to their friends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.joins import salted_join, force_shuffle_join, skew_join
from reelpulse.scaling.side_table import SideTable
from reelpulse.scaling.sizes import fits_broadcast
from reelpulse.storage import Snapshots, snapshot

VIEWER_REEL_KEYS = ("viewer_id", "reel_id")


def friend_links(edges: DataFrame) -> DataFrame:
    """Return the distinct directed edges from ``actor_id`` to ``viewer_id``, with their multiplicity as ``copies``."""
    return edges.groupBy("actor_id", col("friend_id").alias("viewer_id")).agg(
        count("*").alias("copies")
    )


def prepare_batch_links(edges: DataFrame) -> DataFrame:
    """Build ``friend_links`` for a batch job.

    A large graph is materialized so that it is aggregated only once, since joins sample it first.
    """
    links = friend_links(edges)
    return links if fits_broadcast(links) else snapshot(links, "friend-links")


def build_live_graph(edges: DataFrame, snapshots: Snapshots | None = None) -> SideTable:
    """Materialize ``friend_links`` for a streaming job, so later changes to ``edges`` have no effect.

    If ``snapshots`` is given, saving the graph to it frees the previous version.
    """
    return SideTable(
        (snapshots or Snapshots("friend-links")).save(friend_links(edges)), ["actor_id"]
    )


def fan_out(df: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``links`` on ``actor_id``. Actors without links produce no rows."""
    return salted_join(df, links, ["actor_id"])


def count_fan_out_rows(df: DataFrame, links: DataFrame) -> int:
    """Count the rows ``fan_out`` would produce, without materializing them."""
    row_counts, link_counts = (side.groupBy("actor_id").count() for side in (df, links))
    joined_counts = row_counts.join(
        force_shuffle_join(link_counts.withColumnRenamed("count", "reach")), "actor_id"
    )
    return joined_counts.select(F.sum(col("count") * col("reach"))).first()[0] or 0


def find_hot_pairs(events: DataFrame, links: DataFrame) -> HotKeys:
    """Detect hot (viewer, reel) keys by fanning out a sample of ``events``."""
    actor_reels = events.select("actor_id", "reel_id")
    return HotKeys(
        actor_reels,
        VIEWER_REEL_KEYS,
        lambda sample: skew_join(sample, links, ["actor_id"]),
        within=["reel_id"],
    )


def pre_aggregate_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count events as ``weight`` per actor, reel and ``extra_keys``, so that fewer rows fan out."""
    return events.groupBy("actor_id", "reel_id", *extra_keys).agg(
        count("*").alias("weight")
    )


def compute_contributions(event_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the ``weight`` that each row of ``event_counts`` contributes to a viewer's count for a reel."""
    return weight_by_edge_multiplicity(fan_out(event_counts, links))


def weight_by_edge_multiplicity(joined_counts: DataFrame) -> DataFrame:
    """Multiply ``weight`` by ``copies`` so that every duplicate edge is counted."""
    return joined_counts.withColumn("weight", col("weight") * col("copies")).drop(
        "copies"
    )


def activity_feed(events: DataFrame, edges: DataFrame) -> DataFrame:
    """Build each viewer's feed, with one row per event and outgoing edge of its actor, including duplicate edges."""
    feed_columns = ["reel_id", "actor_id", "event_id", "event_type", "event_timestamp"]
    viewers = edges.select("actor_id", col("friend_id").alias("viewer_id"))
    return fan_out(events.select(*feed_columns), viewers).select(
        "viewer_id", *feed_columns
    )
