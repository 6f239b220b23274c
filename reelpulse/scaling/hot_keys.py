"""Detect hot keys that have too many rows for a single task.

Row counts per key are estimated from a sample. The estimate only selects between two exact processing
strategies, so estimation errors can affect performance but never results.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, expr, lit

HOT_KEY_ROWS_SETTING = "spark.reelpulse.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Maximum number of keys collected to the driver. Any other key holds less than 1 / MAX_LISTED_KEYS of the rows.
MAX_LISTED_KEYS = 10_000

_MIN_SAMPLES_PER_HEAVY_KEY = 30

Transform = Callable[[DataFrame], DataFrame]

# The hash of the full key, followed by the hash of each key column.
KeyHashes = tuple[int, ...]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold for a hot key."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def estimate_heavy_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int, expand: Transform = unchanged
) -> DataFrame:
    """Return ``hashes`` and estimated ``size`` for each key of ``expand(rows)`` with roughly ``min_rows`` rows or more.

    ``expand`` is applied only to the sample, so it must process each row independently, as a join does.
    """
    min_samples = min(min_rows, _MIN_SAMPLES_PER_HEAVY_KEY)
    fraction = min_samples / min_rows
    hashes = {
        f"hash{index}": expr(expression)
        for index, expression in enumerate(_hash_expressions(keys))
    }
    return (
        expand(rows.sample(fraction=fraction, seed=0))
        .groupBy(*(column.alias(name) for name, column in hashes.items()))
        .count()
        .filter(col("count") >= min_samples)
        .select(array(*hashes).alias("hashes"), (col("count") / fraction).alias("size"))
    )


def collect_top_heavy_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int, expand: Transform = unchanged
) -> dict[KeyHashes, float]:
    """Collect up to ``MAX_LISTED_KEYS`` of the largest keys from ``estimate_heavy_keys``, with their sizes."""
    top_keys = (
        estimate_heavy_keys(rows, keys, min_rows, expand)
        .orderBy(desc("size"))
        .take(MAX_LISTED_KEYS)
    )
    return {tuple(hashes): size for hashes, size in top_keys}


def covers_all_heavy_keys(heavy_keys: Collection[KeyHashes]) -> bool:
    """Return whether the result of ``collect_top_heavy_keys`` is below the limit, and therefore complete."""
    return len(heavy_keys) < MAX_LISTED_KEYS


def is_listed_key(keys: Sequence[str], heavy_keys: Collection[KeyHashes]) -> Column:
    """Build a predicate matching the ``heavy_keys`` returned by ``collect_top_heavy_keys``.

    The per-column predicates are redundant, but Spark can push them down to either side of a join.
    """
    predicates = (
        f"{expression} IN ({', '.join(f'{value}L' for value in sorted(set(values)))})"
        for expression, values in zip(_hash_expressions(keys), zip(*heavy_keys))
    )
    return expr(" AND ".join(predicates))


class HotKeys:
    """Detects keys of ``expand(rows)`` with roughly ``leeway`` times ``spark.reelpulse.hotKeyRows`` rows or more.

    If there are too many to collect, every key is treated as hot. Pass ``within`` to skip expanding the sample
    when grouping ``rows`` by those columns yields no large groups. This is only valid if no key can have more
    rows than its ``within`` group has in ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        expand: Transform = unchanged,
        leeway: int = 1,
        within: Sequence[str] = (),
    ):
        threshold = leeway * hot_key_rows(rows.sparkSession)
        may_be_hot = not within or collect_top_heavy_keys(rows, within, threshold)
        heavy_keys = (
            collect_top_heavy_keys(rows, keys, threshold, expand) if may_be_hot else {}
        )
        self._found = bool(heavy_keys)
        self._is_hot = (
            is_listed_key(keys, heavy_keys)
            if heavy_keys and covers_all_heavy_keys(heavy_keys)
            else lit(self._found)
        )

    def only(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the hot keys."""
        return rows.filter(self._is_hot)

    def split(
        self, rows: DataFrame, *, ordinary: Transform, hot: Transform
    ) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

        The two transforms must be equivalent. Most rows then need a single shuffle, and only hot keys
        incur the overhead of being split across tasks.
        """
        if not self._found:
            return ordinary(rows)
        return ordinary(rows.filter(~self._is_hot)).unionByName(hot(self.only(rows)))


def _hash_expressions(keys: Sequence[str]) -> list[str]:
    quoted_keys = [f"`{key}`" for key in keys]
    return [
        f"xxhash64({columns})"
        for columns in dict.fromkeys([", ".join(quoted_keys), *quoted_keys])
    ]
