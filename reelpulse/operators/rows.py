"""Row-level helpers shared by the other operators."""

import itertools
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def drop_null_rows(rows: DataFrame) -> DataFrame:
    """Drop rows containing any null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return rows.filter(all_not_null(rows.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def computed_once(rows: DataFrame, *column_names: str) -> DataFrame:
    """Block predicate pushdown on the given expensive columns so that they are evaluated only once.

    Pushdown inlines a column's full expression at every reference in the filter, which would
    parse or score each row many times. The generator used here acts as an optimization barrier.
    """
    other_columns = [name for name in rows.columns if name not in column_names]
    return rows.select(*other_columns, inline(array(struct(*column_names)))).select(
        *rows.columns
    )


def explode_parameter_grid(**param_grid: Sequence[int | str]) -> Column:
    """Return a generator column that yields one row per combination of the given parameter values."""
    settings = (
        struct(*(lit(value).alias(name) for name, value in zip(param_grid, values)))
        for values in itertools.product(*param_grid.values())
    )
    return inline(array(*settings))


def select_constants(spark: SparkSession, *columns: Column) -> DataFrame:
    """Evaluate constant ``columns``, such as ``explode_parameter_grid``, without an input DataFrame."""
    return spark.range(0, 1, 1, 1).select(*columns)


def fill_missing_settings(counts: DataFrame, settings: Column) -> DataFrame:
    """Return the counts for every parameter combination in ``settings``, filling missing counts with zero."""
    grid = select_constants(counts.sparkSession, settings)
    return grid.join(counts, grid.columns, "left").fillna(0)
