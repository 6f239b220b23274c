"""Change detection for merges into stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from reelpulse.operators.rows import union_all
from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.joins import force_shuffle_join
from reelpulse.scaling.sizes import fits_broadcast, choose_partition_count

EDGE_KEY = ("actor_id", "friend_id")


def get_latest_events(
    events: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the last published row. Ties go to the greatest by the other columns.

    ``found_in`` becomes ``both`` when an id's rows come from different sources. The output is valid input,
    so merges can be incremental and are idempotent. Rows are sorted once, in ``num_partitions`` partitions,
    which by default is derived from the row count.
    """
    merged_source = when(
        F.min("found_in") == F.max("found_in"), F.min("found_in")
    ).otherwise("both")
    num_partitions = num_partitions or choose_partition_count(
        events.sparkSession, events.count()
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("event_id")
            .agg(F.max(_version(df)).alias("winner"), merged_source.alias("found_in"))
            .select("event_id", "winner.*", "found_in")
            .select(*df.columns)
        )

    return HotKeys(events, ["event_id"]).split(
        events,
        ordinary=lambda df: deduplicate(df.repartition(num_partitions, "event_id")),
        hot=deduplicate,
    )


def get_event_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert when merging ``incoming`` into ``stored``, omitting unchanged rows.

    ``stored`` holds the output of ``get_latest_events``. It is shuffled once, or only scanned if the incoming
    ids are small enough to broadcast.
    """
    incoming_ids = incoming.select("event_id")
    row_count = incoming.count()
    if fits_broadcast(incoming_ids):
        stored = stored.join(incoming_ids, "event_id", "left_semi").select(
            *stored.columns
        )
    else:
        row_count += stored.count()
    num_partitions = choose_partition_count(stored.sparkSession, row_count)
    stored_versions = stored.repartition(num_partitions, "event_id").select(
        "event_id", _version(stored).alias("known"), col("found_in").alias("known_in")
    )
    latest_version = greatest(_version(stored), "known")
    merged_source = when(col("known_in") != col("found_in"), "both").otherwise(
        col("found_in")
    )
    return (
        get_latest_events(incoming.select(*stored.columns), num_partitions)
        .join(force_shuffle_join(stored_versions), "event_id", "left")
        .filter(
            ~(
                latest_version.eqNullSafe(col("known"))
                & merged_source.eqNullSafe(col("known_in"))
            )
        )
        .select(
            "event_id", latest_version.alias("winner"), merged_source.alias("found_in")
        )
        .select("event_id", "winner.*", "found_in")
        .select(*stored.columns)
    )


def _version(events: DataFrame) -> Column:
    """Build a struct that orders an event's versions by ``publish_time``, then by its other value columns."""
    value_columns = [
        name
        for name in events.columns
        if name not in ("event_id", "publish_time", "found_in")
    ]
    return struct("publish_time", *value_columns)


def count_edge_copies(edges: DataFrame) -> DataFrame:
    """Return each distinct edge with its multiplicity as ``copies``."""
    return edges.groupBy(*EDGE_KEY).agg(count("*").alias("copies"))


def graph_diff(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Compare ``count_edge_copies`` output with a newer ``export``, labelling each edge added, removed or kept."""
    edge_counts = [
        stored.select(*EDGE_KEY, col("copies").alias("old"), lit(0).alias("new")),
        export.select(*EDGE_KEY, lit(0).alias("old"), lit(1).alias("new")),
    ]
    old_count, new_count = F.sum("old"), F.sum("new")
    change_type = (
        when(old_count == 0, "added").when(new_count == 0, "removed").otherwise("kept")
    )
    count_aggs = [old_count.alias("old_copies"), new_count.alias("new_copies")]
    return (
        union_all(edge_counts)
        .groupBy(*EDGE_KEY)
        .agg(*count_aggs, change_type.alias("edge_change"))
    )
