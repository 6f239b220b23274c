"""Ordered per-key operations: top N, running totals, as-of joins and sessionization.

A plain window processes all rows of a key in one task, so these functions use one only for non-hot
keys. Hot keys are split into contiguous blocks that are processed in parallel, and each block is then
combined with the aggregate of the preceding blocks. Keys must not be null.

Hot keys are detected by sampling, unless the caller can detect them more cheaply and passes ``hot_keys``.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from reelpulse.functions.times import period_index
from reelpulse.scaling.hot_keys import HotKeys, Transform, unchanged
from reelpulse.scaling.joins import skew_join
from reelpulse.session import get_shuffle_partitions
from reelpulse.storage import snapshot

ColumnNames = Sequence[str]


class _AssociativeAggregate(NamedTuple):
    """An associative aggregate and the function that combines two of its partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _AssociativeAggregate(F.sum, operator.add)
_MAX = _AssociativeAggregate(F.max, greatest)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the per-key limit in each map task, so a hot key is never
    shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all of its columns."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add an inclusive per-key cumulative sum for each ``output: source`` column pair in ``totals``.

    Only the key, ordering and source columns are retained; nulls sort first. Rows with the same key and
    ordering values may be merged into one row with their source values summed.
    """
    return (hot_keys or HotKeys(df, keys)).split(
        df,
        ordinary=lambda ordinary_df: running_totals_by_window(
            ordinary_df, keys, order_by, totals
        ),
        hot=lambda hot_df: running_totals_by_block(hot_df, keys, order_by, totals),
    )


def running_totals_by_window(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, totals: Mapping[str, str]
) -> DataFrame:
    """Compute ``running_totals`` for non-hot keys with a single shuffle."""
    return _prefix_scan(
        df.select(*keys, *order_by, *totals.values()), keys, order_by, totals, _SUM
    )


def running_totals_by_block(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, totals: Mapping[str, str]
) -> DataFrame:
    """Compute ``running_totals`` for hot keys."""
    aggregated_df = df.groupBy(*keys, *order_by).agg(
        *(F.sum(name).alias(name) for name in totals.values())
    )
    return _prefix_scan_by_block(aggregated_df, keys, order_by, totals, _SUM)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    since: Column,
    values: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Join each row to the ``values`` of its key's latest history entry with ``since`` at or before ``at``.

    Ties on ``since`` are broken by the greatest ``values``. Unmatched rows get nulls. Each row matches
    at most one entry, so the row count is preserved.
    With ``forward`` (integer times only), match the earliest entry at or after ``at`` instead.
    """
    if forward:
        # Bitwise NOT reverses the order and, unlike negation, cannot overflow.
        at = bitwise_not(at)
        since = bitwise_not(since)
    entry = struct(since.alias("_since"), *values).alias("_entry")
    entries_df = history_df.select(
        *keys, since.alias("_at"), lit(False).alias("_asks"), entry
    )
    probe_df = df.withColumns({"_at": at, "_asks": lit(True)})
    order_by = ["_at", "_asks"]
    outputs = {"_found": "_entry"}
    result_columns = [
        *df.columns,
        *(col("_found")[name].alias(name) for name in values),
    ]

    def join_ordinary_keys(timeline_df: DataFrame) -> DataFrame:
        return (
            _prefix_scan(timeline_df, keys, order_by, outputs, _MAX)
            .filter("_asks")
            .select(*result_columns)
        )

    def join_hot_keys(timeline_df: DataFrame) -> DataFrame:
        aggregated_df = timeline_df.groupBy(*keys, *order_by).agg(
            F.max("_entry").alias("_entry")
        )
        matches_df = (
            _prefix_scan_by_block(aggregated_df, keys, order_by, outputs, _MAX)
            .filter("_asks")
            .select(*keys, "_at", "_found")
        )
        return skew_join(
            timeline_df.filter("_asks"), matches_df, [*keys, "_at"], "left"
        ).select(*result_columns)

    combined_df = probe_df.unionByName(entries_df, allowMissingColumns=True)
    return HotKeys(combined_df, keys).split(
        combined_df, ordinary=join_ordinary_keys, hot=join_hot_keys
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    *,
    summarise: Transform = unchanged,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``session_start``, starting a new session when a key is inactive for longer than ``gap``.

    ``time_col`` is an integer column in the same unit as ``gap``. Aggregating in ``summarise``, rather than
    afterwards, lets non-hot keys reuse the window's shuffle.
    """

    def sessionize_hot_keys(hot_df: DataFrame) -> DataFrame:
        # Each time bucket is as wide as the gap, so all of its rows belong to the same session.
        bucketed_df = hot_df.withColumn(
            "_slot", coalesce(period_index(col(time_col), gap), lit(-(2**63)))
        )
        bounds_df = bucketed_df.groupBy(*keys, "_slot").agg(
            F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
        )
        sessions_df = _label_sessions(bounds_df, keys, "_first", "_last", gap).drop(
            "_first", "_last"
        )
        return summarise(
            skew_join(bucketed_df, sessions_df, [*keys, "_slot"]).drop("_slot")
        )

    return (hot_keys or HotKeys(df, keys)).split(
        df,
        ordinary=lambda ordinary_df: summarise(
            _label_sessions(ordinary_df, keys, time_col, time_col, gap)
        ),
        hot=sessionize_hot_keys,
    )


def _label_sessions(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(start_col)
    previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = try_subtract(col(start_col), previous_end) <= gap
    return (
        df.withColumn("_opens", when(is_same_session, None).otherwise(col(start_col)))
        .withColumn("session_start", F.max("_opens").over(window))
        .drop("_opens")
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    outputs: Mapping[str, str],
    agg: _AssociativeAggregate,
) -> DataFrame:
    # Lead with a hash: Spark sorts fastest when the 8-byte sort prefixes differ, and IDs often share theirs.
    window = (
        Window.partitionBy("_hash", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_columns = {
        name: agg.aggregate(source).over(window) for name, source in outputs.items()
    }
    return (
        df.withColumn("_hash", xxhash64(*keys))
        .withColumns(cumulative_columns)
        .drop("_hash")
    )


def _prefix_scan_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    outputs: Mapping[str, str],
    agg: _AssociativeAggregate,
) -> DataFrame:
    """Compute ``_prefix_scan`` over range-partitioned blocks of equal size, regardless of key boundaries."""
    # Fix the partition count: hot keys compress so well that Spark would otherwise coalesce their blocks.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *keys, *order_by)
    # Range boundaries vary between evaluations, so materialize the blocks before using them.
    blocks_df = snapshot(
        partitioned_df.withColumn("_block", spark_partition_id()), "blocks"
    )
    block_keys = [*keys, "_block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {name: f"_before_{name}" for name in outputs}
    offsets_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*(agg.aggregate(source).alias(name) for name, source in outputs.items()))
        .select(
            *block_keys,
            *(
                agg.aggregate(name).over(preceding_blocks).alias(offset_columns[name])
                for name in outputs
            ),
        )
        .dropna(how="all", subset=list(offset_columns.values()))
    )
    local_scan_df = _prefix_scan(
        blocks_df.repartitionById(num_partitions, "_block"),
        block_keys,
        order_by,
        outputs,
        agg,
    )
    # Only a block's first key can start in an earlier block, so this broadcasts at most one row per partition.
    joined_df = local_scan_df.join(broadcast(offsets_df), block_keys, "left")
    result_columns = {
        name: coalesce(agg.combine(col(offset), col(name)), name)
        for name, offset in offset_columns.items()
    }
    return joined_df.withColumns(result_columns).drop(
        "_block", *offset_columns.values()
    )
