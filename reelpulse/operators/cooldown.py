"""Notification rate limiting: each viewer gets at most one per cooldown period.

Whether a notification is sent depends on when the previous one was sent, so a window function cannot express it.
Non-skewed viewers are processed in one sequential scan. Hot viewers use pointer doubling, which is distributed
across all tasks and takes a number of joins logarithmic in the number of notifications sent to the viewer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, try_add

from reelpulse.functions.times import HOUR_MS
from reelpulse.operators.buzz import first_notifiable_count
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import as_of_join, running_totals
from reelpulse.storage import snapshot
from reelpulse.workers import ship_library

# A sequential scan is much cheaper than pointer doubling, so raise the hot-key threshold by this factor.
_WALKING_LEEWAY = 20


def apply_cooldown(
    steps: DataFrame, rules: BuzzRules = BUZZ, cooldown_ms: int = HOUR_MS
) -> DataFrame:
    """Return the notifications sent for ``event_time_steps``, with the number suppressed after each (``held_back``)."""
    if cooldown_ms < 1:
        raise ValueError("cooldown_ms must be positive")
    first_count = first_notifiable_count(rules)
    candidates = steps.filter(col("total") >= rules.min_count).select(
        "viewer_id",
        col("event_timestamp").alias("sent_ms"),
        "reel_id",
        first_count.cast("int").alias("unique_friend_likes"),
        (col("total") - first_count + 1).alias("offered"),
    )
    candidates = snapshot(candidates, "buzz-offers")
    # Both paths return the sent rows, with ``offered`` summed over each row and the rows it suppresses.
    sent = HotKeys(candidates, ["viewer_id"], leeway=_WALKING_LEEWAY).split(
        candidates,
        ordinary=lambda df: _scan_with_cooldown(df, cooldown_ms),
        hot=lambda df: _select_sent_alerts(df, cooldown_ms),
    )
    return sent.withColumn("held_back", col("offered") - 1).drop("offered")


def _scan_with_cooldown(candidates: DataFrame, cooldown_ms: int) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            viewer_codes = rows["viewer_id"].dictionary_encode().indices.to_numpy()
            sent_indices = _find_sent_indices(
                viewer_codes, rows["sent_ms"].to_numpy(), cooldown_ms
            )
            candidate_counts = pa.array(
                np.add.reduceat(rows["offered"].to_numpy(), sent_indices)
            )
            sent = (
                rows.drop_columns("offered")
                .take(sent_indices)
                .append_column("offered", candidate_counts)
            )
            # The last sent row may suppress rows in the next batch, so prepend it to that batch.
            carryover = [sent[-1:]]
            yield sent[:-1]
        yield from carryover

    ship_library(candidates.sparkSession)
    sorted_candidates = candidates.repartition("viewer_id").sortWithinPartitions(
        *candidates.columns
    )
    return sorted_candidates.mapInArrow(scan_partition, candidates.schema)


def _find_sent_indices(
    viewer_codes: np.ndarray, times: np.ndarray, cooldown_ms: int
) -> np.ndarray:
    """Return the indices of the rows to send, vectorized across viewers. Input must be sorted by viewer and time."""
    row_count = len(times)
    sorted_times = np.sort(times)
    # Replace timestamps with ranks so that viewer and time pack into one integer key without overflow.
    viewer_offsets = viewer_codes.astype(np.int64) * row_count
    expiry_ranks = np.where(
        times > np.iinfo(np.int64).max - cooldown_ms,
        row_count,
        sorted_times.searchsorted(times + cooldown_ms),
    )
    next_indices = (viewer_offsets + sorted_times.searchsorted(times)).searchsorted(
        viewer_offsets + expiry_ranks
    )
    sent_mask = np.diff(viewer_codes, prepend=-1, append=-1) != 0
    frontier = np.flatnonzero(sent_mask[:-1])
    while len(frontier := next_indices[frontier][~sent_mask[next_indices[frontier]]]):
        sent_mask[frontier] = True
    return np.flatnonzero(sent_mask[:-1])


def _select_sent_alerts(candidates: DataFrame, cooldown_ms: int) -> DataFrame:
    key_columns = ["viewer_id", "sent_ms"]
    per_timestamp = snapshot(
        candidates.groupBy(*key_columns)
        .agg(
            F.min(struct("reel_id", "unique_friend_likes")).alias("first"),
            F.sum("offered").alias("offered"),
        )
        .select(*key_columns, "first.*", "offered"),
        "cooldown-moments",
    )
    viewer_stats = per_timestamp.groupBy("viewer_id").agg(
        F.min("sent_ms").alias("sent_ms"), F.sum("offered").alias("overall")
    )

    pointers = as_of_join(
        per_timestamp.select(*key_columns),
        per_timestamp.select("viewer_id", col("sent_ms").alias("next_ms")),
        ["viewer_id"],
        at=try_add("sent_ms", lit(cooldown_ms)),
        since=col("next_ms"),
        values=["next_ms"],
        forward=True,
    ).filter(col("next_ms").isNotNull())

    sent_keys = viewer_stats.select(*key_columns)
    while not (pointers := snapshot(pointers, "cooldown-jumps")).isEmpty():
        next_keys = pointers.join(sent_keys, key_columns).select(
            "viewer_id", col("next_ms").alias("sent_ms")
        )
        sent_keys = snapshot(sent_keys.unionByName(next_keys), "cooldown-chain")
        next_hops = pointers.select(
            "viewer_id", col("sent_ms").alias("via_ms"), "next_ms"
        )
        pointers = skew_join(
            pointers.withColumnRenamed("next_ms", "via_ms"),
            next_hops,
            ["viewer_id", "via_ms"],
        ).drop("via_ms")

    cumulative_counts = running_totals(
        per_timestamp,
        ["viewer_id"],
        ["sent_ms", "reel_id", "unique_friend_likes"],
        {"seen": "offered"},
    )
    # This window is safe for hot viewers: each has at most one row per cooldown period.
    count_before_next = coalesce(
        lead("before").over(Window.partitionBy("viewer_id").orderBy("sent_ms")),
        "overall",
    )
    return (
        cumulative_counts.join(sent_keys, key_columns, "left_semi")
        .join(viewer_stats.select("viewer_id", "overall"), "viewer_id")
        .withColumn("before", col("seen") - col("offered"))
        .withColumn("offered", count_before_next - col("before"))
        .select(*candidates.columns)
    )
