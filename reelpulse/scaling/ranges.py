"""Explode integer ranges of any length into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from reelpulse.session import get_shuffle_partitions

RANGE_CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame,
    output_col: str,
    first: Column,
    last: Column,
    repartition: bool = True,
) -> DataFrame:
    """Emit one row per integer in ``[first, last]`` as the bigint ``output_col``, or none if ``last < first``.

    Ranges are split into chunks. With ``repartition``, the chunks are shuffled before being exploded so that a
    long range is spread across tasks. This is unnecessary for ranges known to be short.
    """
    start, end = col("_start"), col("_end")
    chunks_df = (
        df.withColumns({"_start": first.cast("bigint"), "_end": last.cast("bigint")})
        .filter(start <= end)
        .withColumn("_start", explode(sequence(start, end, lit(RANGE_CHUNK_SIZE))))
    )
    if repartition:
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), *df.columns, start
        )
    chunk_values = sequence(start, least(start + (RANGE_CHUNK_SIZE - 1), end))
    return chunks_df.withColumn(output_col, explode(chunk_values)).drop(
        "_start", "_end"
    )
