"""Friend graph metrics. An edge means that ``friend_id`` receives the activity of ``actor_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from reelpulse.operators.communities import detect_communities
from reelpulse.operators.fan_out import friend_links
from reelpulse.operators.graph_algorithms import (
    connected_components,
    assign_group_ids,
    page_rank,
)
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import running_totals


def hears_from(edges: DataFrame) -> DataFrame:
    """Return distinct edges from viewer (``user_id``) to actor (``other_id``), excluding self-loops."""
    pairs = edges.select(
        col("friend_id").alias("user_id"), col("actor_id").alias("other_id")
    )
    return pairs.filter(col("user_id") != col("other_id")).distinct()


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return one row per actor with a sorted ``friends`` array, including duplicates.

    Each row must fit in memory. Use ``build_adjacency_pages`` if an actor's list may be too large.
    """
    adjacency_lists = edges.groupBy("actor_id").agg(
        sort_array(collect_list("friend_id")).alias("friends")
    )
    return adjacency_lists.withColumn("friend_count", size("friends").cast("bigint"))


def build_adjacency_pages(edges: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each actor's distinct friends into sorted pages of ``page_size``, numbered from 1."""
    ranked = running_totals(
        friend_links(edges).withColumn("one", lit(1)),
        ["actor_id"],
        ["viewer_id"],
        {"position": "one"},
    )
    page_no = ceil(col("position") / page_size).cast("int").alias("page_no")
    return ranked.groupBy("actor_id", page_no).agg(
        sort_array(collect_list("viewer_id")).alias("friends")
    )


def compute_degrees(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each user's degrees and fan-out rows sent and received, without materializing the fan-out."""
    event_counts = events.groupBy("actor_id").agg(count("*").alias("events"))
    endpoints = array(
        struct(
            col("actor_id").alias("user_id"),
            col("viewer_id").alias("other_id"),
            lit(True).alias("sends"),
        ),
        struct(
            col("viewer_id").alias("user_id"),
            col("actor_id").alias("other_id"),
            lit(False).alias("sends"),
        ),
    )
    is_sender = col("sends")
    traffic = col("traffic")
    is_other_user = col("user_id") != col("other_id")
    return (
        skew_join(friend_links(edges), event_counts, ["actor_id"], "left")
        .select(
            (col("copies") * coalesce("events", lit(0))).alias("traffic"),
            inline(endpoints),
        )
        .groupBy("user_id", "other_id")
        .agg(
            bool_or(is_sender & is_other_user).alias("outward"),
            bool_or(~is_sender & is_other_user).alias("inward"),
            F.sum(when(is_sender, traffic).otherwise(0)).alias("sent"),
            F.sum(when(is_sender, 0).otherwise(traffic)).alias("received"),
        )
        .groupBy("user_id")
        .agg(
            count_if("outward").alias("out_degree"),
            count_if("inward").alias("in_degree"),
            count_if(col("outward") & col("inward")).alias("mutual_friends"),
            F.sum("sent").alias("rows_sent"),
            F.sum("received").alias("rows_received"),
        )
    )


def components(edges: DataFrame) -> DataFrame:
    """Find the weakly connected components, each identified by its minimum user ID."""
    links = edges.select(
        col("actor_id").alias("user_id"), col("friend_id").alias("other_id")
    )
    return assign_group_ids(
        connected_components(links), "component_id", "component_size"
    )


def influence(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank over edges directed from viewer to actor."""
    return page_rank(hears_from(edges), iterations, damping).withColumnRenamed(
        "rank", "influence"
    )


def communities(edges: DataFrame) -> DataFrame:
    """Detect communities in the undirected graph, each identified by its minimum user ID."""
    return assign_group_ids(
        detect_communities(hears_from(edges)), "community_id", "community_size"
    )
