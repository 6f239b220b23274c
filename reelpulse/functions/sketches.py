"""Mergeable, bounded-size sketches configured to meet the reports' accuracy guarantees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

# HyperLogLog with 2^13 registers: a standard error of about 1.1% in at most 8 KiB.
_REGISTER_BITS = 13

# The KLL sketch is exact up to this many values; beyond that, its rank error is below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def distinct_sketch(column_name: str) -> Column:
    """Aggregate a column's distinct values into an HLL sketch. Values are hashed so that empty strings are counted."""
    return hll_sketch_agg(xxhash64(column_name), _REGISTER_BITS)


def estimate_union(sketch: Column) -> Column:
    """Merge a group's HLL sketches and estimate the distinct count, or 0 if there are no sketches."""
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))


def percentile_columns(value: Column) -> list[Column]:
    """Return the ``p50_ms``, ``p90_ms`` and ``p99_ms`` aggregates, which share one KLL sketch per group.

    Each result is one of the bigint input values. ``percentile_approx`` would round them to doubles.
    """
    sketch = kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE)
    quantiles = when(
        count(value) > 0,
        kll_sketch_get_quantile_bigint(sketch, lit(list(_PERCENTILES.values()))),
    )
    return [quantiles[index].alias(name) for index, name in enumerate(_PERCENTILES)]
