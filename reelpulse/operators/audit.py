"""Data-quality checks to run on the archives before a backfill."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from reelpulse.operators.rows import (
    explode_parameter_grid,
    union_all,
    fill_missing_settings,
)
from reelpulse.scaling.joins import skew_join
from reelpulse.schemas import STRING, TIMESTAMP


def audit_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with counts of its null, empty, space-padded and distinct values.

    Supports string, integer and timestamp columns. ``sole_null_rows`` counts the rows where only this column
    is null, so fixing it would keep them from being dropped.
    """
    return union_all(
        _audit_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def find_event_id_conflicts(events: DataFrame) -> DataFrame:
    """Return duplicate event IDs and the fields that differ between their rows.

    Only IDs are shuffled to find the duplicates; full rows are then compared for just those few IDs.
    """

    def name_if_conflicting(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    compare_cols = sorted(set(events.columns) - {"event_id", "publish_time"})
    events_with_id = events.filter(col("event_id").isNotNull())
    duplicate_ids = (
        events_with_id.groupBy("event_id")
        .count()
        .filter(col("count") > 1)
        .select("event_id")
    )
    return (
        skew_join(events_with_id, duplicate_ids, ["event_id"], "left_semi")
        .groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("publish_time").alias("publishes"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
            array_compact(array(*map(name_if_conflicting, compare_cols))).alias(
                "differing_fields"
            ),
        )
    )


def _audit_table(df: DataFrame) -> DataFrame:
    """Profile all columns in a single scan by unpivoting the table and counting each (column, value) pair."""
    nulls_in_row = reduce(
        operator.add, (col(name).isNull().cast("int") for name in df.columns)
    )
    text, row_count = col("text"), col("rows")
    is_null = text.isNull() & col("number").isNull()
    column_stats = (
        df.withColumn("_one_null", nulls_in_row == 1)
        .select("_one_null", inline(array(*map(_cell_struct, df.schema))))
        .groupBy("column_name", text, "number")
        .agg(count("*").alias("rows"), count_if("_one_null").alias("one_null_rows"))
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(is_null, row_count)).alias("null_rows"),
            F.sum(when(is_null, col("one_null_rows"))).alias("sole_null_rows"),
            F.sum(when(text == "", row_count)).alias("empty_rows"),
            F.sum(when(text.startswith(" ") | text.endswith(" "), row_count)).alias(
                "padded_rows"
            ),
            count_if(~is_null).alias("distinct_values"),
        )
    )
    return fill_missing_settings(
        column_stats, explode_parameter_grid(column_name=df.columns)
    )


def _cell_struct(field: StructField) -> Column:
    value = unix_micros(field.name) if field.dataType == TIMESTAMP else col(field.name)
    text, number = (
        (value, lit(None)) if field.dataType == STRING else (lit(None), value)
    )
    return struct(
        lit(field.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("bigint").alias("number"),
    )
