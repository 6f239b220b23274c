"""Stream-static joins that avoid shuffling a large static table for every micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.joins import KeySalter, skew_join
from reelpulse.scaling.sizes import fits_broadcast
from reelpulse.storage import Snapshots


class SideTable:
    """A stored table that is joined to successive micro-batches on ``keys``.

    While either side is small enough to broadcast, the table is only scanned. The first large batch shuffles
    both sides. If a second arrives in the same run, the table is partitioned and cached, and from then on
    only the batches are shuffled. Lineage is preserved, so partitions lost with an executor are recomputed.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.rows = df
        self._keys = list(keys)
        self._lanes: KeySalter | None = None
        self._lane_counts = Snapshots("lanes")
        self._cached: DataFrame | None = None

    def join(self, batch_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``batch_df``, which must have size statistics. Non-inner joins require one table row per key."""
        if fits_broadcast(self.rows):
            return batch_df.join(self.rows, self._keys, how)
        if fits_broadcast(batch_df):
            lookup_df = (
                self.rows
                if how == "inner"
                else self.rows.join(batch_df, self._keys, "left_semi")
            )
            return batch_df.join(lookup_df, self._keys, how)
        if self._lanes is None:
            self._lanes = KeySalter(self.rows, self._keys, self._lane_counts)
            return self._lanes.join(batch_df, self.rows, how)
        return self._join_to_cache(batch_df, self._lanes, how)

    def release(self) -> None:
        """Unpersist the cached table and reset the salting state at the end of a run."""
        if self._cached is not None:
            self._cached.unpersist()
        self._lane_counts.free()
        self._lanes = self._cached = None

    def _join_to_cache(
        self, batch_df: DataFrame, salter: KeySalter, how: str
    ) -> DataFrame:
        if self._cached is None:
            self._cached = salter.partition(self.rows).persist()
        cached_df = self._cached
        hot_keys = HotKeys(batch_df, self._keys)
        joined_df = hot_keys.split(
            salter.repeat(batch_df),
            ordinary=lambda df: df.join(cached_df, salter.keys, how),
            hot=lambda df: skew_join(df, hot_keys.only(cached_df), salter.keys, how),
        )
        return joined_df.drop(KeySalter.COLUMN)
