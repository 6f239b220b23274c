"""Skew-resistant equi-joins. Spark still broadcasts either side if it is estimated to be small enough."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelpulse.scaling.hot_keys import (
    estimate_heavy_keys,
    collect_top_heavy_keys,
    hot_key_rows,
    is_listed_key,
    covers_all_heavy_keys,
)
from reelpulse.scaling.sizes import fits_broadcast
from reelpulse.storage import Snapshots, snapshot

# Each row may match many rows on the other side, so a salt bucket is much smaller than a hot key.
_SALTS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 4
_KEY_HASH_COLUMN = "_key_hash"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side is broadcast.

    Spark estimates size from the compressed source files, regardless of how many rows they are exploded into.
    """
    return df.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join whose skewed partitions adaptive query execution (AQE) can split.

    AQE splits them only if both sides come directly from a shuffle and no downstream step relies on its
    partitioning. Adding a derived join key ensures both.
    """
    hash_col = unique_column_name("_tag", left, right)
    key_hash = F.hash(*keys)
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting the heavy keys of ``right`` to spread them across tasks.

    AQE detects skew from a partition's input size, so it misses partitions with skewed output.
    """
    if fits_broadcast(right):
        return left.join(right, list(keys))
    return KeySalter(right, keys).join(left, right)


class KeySalter:
    """Splits each heavy key of ``df`` into salt buckets, with more for larger keys. Other keys get one bucket.

    Heavy keys are inlined in the query plan. If there are too many, their bucket counts are saved and joined
    instead: as a ``snapshot``, or as the next version in ``versions`` if they must outlive a snapshot.
    """

    COLUMN = "_lane"

    def __init__(
        self, df: DataFrame, keys: Sequence[str], versions: Snapshots | None = None
    ):
        spark = df.sparkSession
        rows_per_salt = max(hot_key_rows(spark) // _SALTS_PER_HOT_KEY, 1)
        max_salts = _SALTS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        tiers = defaultdict(list)
        key_sizes = (
            {}
            if fits_broadcast(df)
            else collect_top_heavy_keys(df, keys, 2 * rows_per_salt)
        )
        for key, size in key_sizes.items():
            tiers[min(2 ** round(math.log2(size / rows_per_salt)), max_salts)].append(
                key
            )
        self.keys = [*keys, self.COLUMN]
        self._count = coalesce(
            *(
                when(is_listed_key(keys, tier), num_salts)
                for num_salts, tier in tiers.items()
            ),
            lit(1)
        )
        self._key_hash = xxhash64(*keys)
        self._stored_counts = None
        if not covers_all_heavy_keys(key_sizes):
            num_salts = least(ceil(col("size") / rows_per_salt), lit(max_salts)).cast(
                "int"
            )
            salt_counts = estimate_heavy_keys(df, keys, 2 * rows_per_salt).groupBy(
                col("hashes")[0].alias(_KEY_HASH_COLUMN)
            )
            salt_counts = salt_counts.agg(F.max(num_salts).alias(self.COLUMN))
            self._stored_counts = (
                versions.save(salt_counts)
                if versions
                else snapshot(salt_counts, "lanes")
            )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Replicate ``left`` across salt buckets, salt ``right``, and join on the salted key."""
        return skew_join(self.repeat(left), self.divide(right), self.keys, how).drop(
            self.COLUMN
        )

    def divide(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt by hashing its content, so the salt is deterministic across task retries."""
        salt = pmod(xxhash64(*df.columns), self.COLUMN).cast("int")
        return self._with_count(df).withColumn(self.COLUMN, salt)

    def partition(self, df: DataFrame) -> DataFrame:
        """Salt, repartition and sort ``df`` so that, once cached, it can be joined without another shuffle."""
        return self.divide(df).repartition(*self.keys).sortWithinPartitions(*self.keys)

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._with_count(df).withColumn(
            self.COLUMN, explode(sequence(lit(0), col(self.COLUMN) - 1))
        )

    def _with_count(self, df: DataFrame) -> DataFrame:
        if self._stored_counts is None:
            return df.withColumn(self.COLUMN, self._count)
        joined_df = skew_join(
            df.withColumn(_KEY_HASH_COLUMN, self._key_hash),
            self._stored_counts,
            [_KEY_HASH_COLUMN],
            "left",
        )
        return joined_df.drop(_KEY_HASH_COLUMN).fillna(1, self.COLUMN)
