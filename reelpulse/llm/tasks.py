"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks and materialising the results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from reelpulse.llm.arrays import run_offsets
from reelpulse.scaling.joins import unique_column_name
from reelpulse.session import scoped_settings, filter_unset_defaults
from reelpulse.storage import snapshot
from reelpulse.workers import ship_library

# Text processing needs tens of times the input size in memory, so batches are far smaller than Spark's default.
_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Columns = Mapping[str, pa.Array | np.ndarray | list]


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a ``snapshot`` of ``df`` to shared storage and immediately clean up its upstream shuffle files."""
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return snapshot(df, label)


def sanitize_utf8(text_col: str) -> Column:
    """Replace malformed UTF-8 sequences, which Spark can store but Python cannot decode, with U+FFFD."""
    return make_valid_utf8(text_col)


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with one Arrow array per argument.

    ``func`` is broadcast, so its size must be bounded. Workers reuse it, along with any cached state, across
    tasks. The UDF is marked nondeterministic only to prevent Spark from evaluating it twice.
    """
    _apply_batch_defaults(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return broadcast_func.value(*columns).cast(arrow_type)

    return arrow_udf(apply, spark_type).asNondeterministic()


def with_computed_columns(
    df: DataFrame, func: Callable[..., pa.Array], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Apply ``func`` to ``input_cols`` and add the resulting struct's fields, replacing columns of the same name."""
    struct_col = unique_column_name("_computed", df)
    computed = df.withColumn(
        struct_col, make_batch_udf(df.sparkSession, func, schema)(*input_cols)
    )
    return computed.withColumns(
        {name: col(struct_col)[name] for name in DataType.fromDDL(schema).names}
    ).drop(struct_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    _apply_batch_defaults(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Partition by ``keys``, sort each group by ``order_by`` and call ``map_sorted_groups``. Group sizes must be bounded."""
    return map_sorted_groups(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by), keys, func, schema
    )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups and their offsets, which keeps per-group overhead low."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            key_codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
                for key in keys
            )
            offsets = run_offsets(*key_codes)[:-1]
            pending = [batch.slice(offsets[-1])]
            if len(offsets) > 1:
                yield func(batch.slice(0, offsets[-1]), offsets)
        for batch in pending:
            yield func(batch, np.array([0, len(batch)]))

    return map_batches(df, apply, schema)


class BoundedCache(dict):
    """Caches the results of ``loader`` for up to ``capacity`` short string keys.

    When full, it evicts the newest half, because frequent keys tend to be seen first. ``loader`` should not
    reference the cache, or the reference cycle would keep both in worker memory long after the query ends.
    """

    _LONGEST_KEY = 64

    def __init__(self, loader: Callable[[str], object], capacity: int = 1 << 18):
        self._compute = loader
        self._capacity = capacity

    def __missing__(self, key: str) -> object:
        value = self._compute(key)
        if len(key) <= self._LONGEST_KEY:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[key] = value
        return value


def _apply_batch_defaults(spark: SparkSession) -> None:
    ship_library(spark)
    for key, value in filter_unset_defaults(spark, _BATCH_DEFAULTS).items():
        spark.conf.set(key, value)
