"""Stateful operators for the streaming jobs.

All use built-in aggregations, so rows are partially aggregated before the shuffle, state is kept in Spark's
state store, and each micro-batch writes only the keys that it updates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from reelpulse.operators.rows import union_all
from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.ordered import running_totals

# A stream-stream join cannot detect hot keys at runtime, so every key is salted across this many buckets.
_JOIN_SALT_BUCKETS = 32


def with_lifetime_totals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union ``stream`` with one row per updated key that holds the key's lifetime ``total`` of ``weight``.

    An aggregation alone gives only a key's total at the end of a micro-batch. Keeping the input rows makes
    it possible to derive the previous total and every intermediate value. Run this in update mode and
    pass each micro-batch to ``batch_totals`` or ``batch_running_totals``.
    """
    return union_all(
        [stream, stream.groupBy(*keys).agg(F.sum("weight").alias("total"))]
    )


def batch_totals(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the ``weight`` added by this micro-batch and the resulting lifetime ``total``."""
    return batch_df.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), F.max("total").alias("total")
    )


def batch_running_totals(
    batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the micro-batch's rows with their ``weight`` and lifetime running ``total`` in ``order_by`` order.

    ``batch_df`` is read more than once and should be cached.
    """
    previous_totals = (
        batch_df.groupBy(*keys)
        .agg((F.sum("total") - F.sum("weight")).alias("weight"))
        .filter("weight > 0")
    )
    increments = union_all([previous_totals, batch_df.filter(col("total").isNull())])
    totals = running_totals(
        increments, keys, order_by, {"total": "weight"}, HotKeys(batch_df, keys)
    )
    return totals.filter(col(order_by[0]).isNotNull())


def first_arrivals(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, emitting the first row by ``order_by`` in the key's first micro-batch. Run in update mode.

    ``dropDuplicates`` would keep an arbitrary row of a micro-batch, and would shuffle all duplicates of a hot
    key to one task.
    """
    value_columns = [name for name in stream.columns if name not in (*keys, *order_by)]
    first_rows = emit_new_keys(
        stream, keys, F.min(struct(*order_by, *value_columns)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*stream.columns)


def emit_new_keys(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once with its ``aggregates``, in the micro-batch where it first appears. Run in update mode."""
    # In a streaming query this is the micro-batch timestamp, which is checkpointed and so is stable across retries.
    timestamped_df = stream.withColumn("_batch", current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_new")
    return (
        timestamped_df.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("_new")
        .drop("_new")
    )


def buffer_until_watermark(stream: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream and buffer each row until the watermark has passed it.

    Micro-batches are then strictly ordered by ``publish_time``, even over a union of feeds.
    """
    return stream.groupBy(*stream.columns).count().drop("count")


def with_join_salt(stream: DataFrame) -> DataFrame:
    """Add the salt column ``lane`` to the potentially skewed side of a stream-stream join."""
    return stream.withColumn(
        "lane", pmod(F.hash(*stream.columns), lit(_JOIN_SALT_BUCKETS))
    )


def replicate_per_salt(stream: DataFrame) -> DataFrame:
    """Replicate the other side of a salted join once per value of the salt column ``lane``."""
    return stream.withColumn(
        "lane", explode(sequence(lit(0), lit(_JOIN_SALT_BUCKETS - 1)))
    )
