"""Streaming buzz job whose counts reset after an inactivity gap, which keeps its state bounded.

The first stage computes running totals of contributions within *bursts*, the streaks found in a single
micro-batch. This is a batch operation, so it can split a hot viewer-reel pair across tasks. Only one row per
burst reaches the stateful operator, which determines whether it continues an open streak, and from which count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from reelpulse.functions.times import HOUR_MS, MICROS_PER_MS, format_duration
from reelpulse.operators.fan_out import VIEWER_REEL_KEYS, find_hot_pairs
from reelpulse.operators.rows import union_all
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.hot_keys import HotKeys
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import sessionize, running_totals_by_block
from reelpulse.scaling.side_table import SideTable
from reelpulse.schemas import INT, LONG, STRING, TIMESTAMP, make_schema
from reelpulse.session import get_shuffle_partitions
from reelpulse.sinks.tables import Sink
from reelpulse.storage import Folder, snapshot
from reelpulse.streaming.counting import (
    counts_passed,
    fan_out_stage,
    make_fan_out_transform,
    decode_quality_events,
)
from reelpulse.streaming.runtime import (
    Batch,
    Job,
    Stage,
    StreamSettings,
    with_cached_batch,
)
from reelpulse.workers import ship_library

_ALERT_SCHEMA = make_schema(
    viewer_id=STRING,
    reel_id=STRING,
    streak_start=TIMESTAMP,
    unique_friend_likes=INT,
    alert_time=TIMESTAMP,
)
_SPAN_SCHEMA = make_schema(
    viewer_id=STRING, reel_id=STRING, since_us=LONG, until_us=LONG, weight=LONG
)
_STREAK_STATE_SCHEMA = make_schema(
    **{field.name: ArrayType(field.dataType) for field in _SPAN_SCHEMA}
)
_CONTINUATION_SCHEMA = make_schema(
    viewer_id=STRING, reel_id=STRING, since_us=LONG, start_us=LONG, before=LONG
)
_BURST_KEYS = (*VIEWER_REEL_KEYS, "since_us")

# One Python call costs as much as processing hundreds of pairs, so pairs are sharded to share a state store key.
_LINKS_PER_SHARD = 1024
_MIN_SHARDS_PER_PARTITION = 128


def expiring_buzz_job(
    messages: DataFrame,
    graph: SideTable,
    output: Sink,
    settings: StreamSettings,
    rules: BuzzRules = BUZZ,
    gap_ms: int = 6 * HOUR_MS,
) -> Job:
    """Count contributions per streak. A streak ends after more than ``gap_ms`` of inactivity in publish time."""
    output.create(_ALERT_SCHEMA)
    ship_library(messages.sparkSession)
    gap_us = gap_ms * MICROS_PER_MS

    def compute_burst_totals(events: DataFrame) -> DataFrame:
        timestamped_df = events.withColumn("time_us", unix_micros("publish_time"))
        hot_keys = find_hot_pairs(timestamped_df, graph.rows)
        return hot_keys.split(
            make_fan_out_transform(graph, "time_us")(timestamped_df),
            ordinary=lambda contributions: _find_bursts_by_window(
                contributions, gap_us
            ),
            hot=lambda contributions: _find_bursts_by_block(
                contributions, gap_us, hot_keys
            ),
        )

    def write_alerts(batch: Batch) -> None:
        totals_df = batch.rows.dropna(subset="total").select(
            *_BURST_KEYS, "time_us", "weight", "total"
        )
        continuations = batch.rows.dropna(subset="before").select(
            *_CONTINUATION_SCHEMA.names
        )
        streak_columns = {
            "total": col("total") + coalesce("before", lit(0)),
            "streak_start": timestamp_micros(coalesce("start_us", "since_us")),
            "alert_time": timestamp_micros("time_us"),
        }
        with counts_passed(
            skew_join(totals_df, continuations, _BURST_KEYS, "left").withColumns(
                streak_columns
            ),
            rules,
        ) as counts:
            output.append(counts.select(*_ALERT_SCHEMA.names), batch.name)

    events = decode_quality_events(messages, rules, "publish_time")
    extra_fields = dict.fromkeys(["since_us", "time_us", "total", "until_us"], LONG)
    fan_out, staging = fan_out_stage(
        events, compute_burst_totals, settings, [graph.release], **extra_fields
    )
    staged_df = staging.stream()
    update_state = partial(_update_streak_state, gap_us)
    # The watermark delay includes the inactivity gap, so a streak expires once the watermark passes its last event.
    continuations = (
        staged_df.where(col("until_us").isNotNull())
        .withColumn("weight", coalesce("total", "weight"))
        .select(*_SPAN_SCHEMA.names, timestamp_micros("until_us").alias("until"))
        .withWatermark("until", format_duration(gap_ms + settings.disorder_ms))
        .withColumn(
            "shard",
            pmod(xxhash64(*VIEWER_REEL_KEYS), lit(_shard_count(graph, settings))),
        )
        .groupBy("shard")
        .applyInPandasWithState(
            update_state,
            _CONTINUATION_SCHEMA,
            _STREAK_STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    combined_df = union_all([staged_df.where(col("total").isNotNull()), continuations])
    return Job(
        settings,
        fan_out,
        staging.read_by(Stage("streaks", combined_df, with_cached_batch(write_alerts))),
    )


def _find_bursts_by_window(contributions: DataFrame, gap_us: int) -> DataFrame:
    """Compute per-burst running totals for non-hot pairs with a single sort.

    The last row of each burst has ``until_us`` set and doubles as the burst's summary row.
    """
    pair_window = Window.partitionBy("_hash", *VIEWER_REEL_KEYS).orderBy("time_us")
    cumulative_window = pair_window.rowsBetween(Window.unboundedPreceding, 0)
    time = col("time_us")
    is_burst_start = col("_opens")
    cumulative_weight = col("_reached")
    boundary_columns = {
        "_opens": coalesce(time - lag(time).over(pair_window) > gap_us, lit(True)),
        "_reached": F.sum("weight").over(cumulative_window),
        "until_us": when(lead(time).over(pair_window) - time <= gap_us, None).otherwise(
            time
        ),
    }
    burst_columns = {
        "since_us": F.max(when(is_burst_start, time)).over(cumulative_window),
        "total": cumulative_weight
        - F.max(when(is_burst_start, cumulative_weight - col("weight"))).over(
            cumulative_window
        ),
    }
    totals_df = (
        contributions.withColumn("_hash", xxhash64(*VIEWER_REEL_KEYS))
        .withColumns(boundary_columns)
        .withColumns(burst_columns)
    )
    return totals_df.select(*_BURST_KEYS, "time_us", "weight", "total", "until_us")


def _find_bursts_by_block(
    contributions: DataFrame, gap_us: int, hot_keys: HotKeys
) -> DataFrame:
    """Compute per-burst running totals for hot pairs.

    Each burst gets an additional summary row with its ``until_us`` and total ``weight``.
    """
    sessionized_df = sessionize(
        contributions, VIEWER_REEL_KEYS, "time_us", gap_us, hot_keys=hot_keys
    )
    sessionized_df = sessionized_df.withColumnRenamed("session_start", "since_us")
    totals_df = snapshot(
        running_totals_by_block(
            sessionized_df, _BURST_KEYS, ["time_us"], {"total": "weight"}
        ),
        "burst-steps",
    )
    bursts = totals_df.groupBy(*_BURST_KEYS).agg(
        F.max("time_us").alias("until_us"), F.max("total").alias("weight")
    )
    return union_all([totals_df, bursts])


def _shard_count(graph: SideTable, settings: StreamSettings) -> int:
    """Return the number of state shards, which scales with the graph because the number of open streaks does.

    The value is persisted on the first run and stays fixed for the lifetime of the checkpoint.
    """
    checkpoint = Folder(graph.rows.sparkSession, settings.checkpoint)
    if checkpoint.read_note("shards") is None:
        min_shards = _MIN_SHARDS_PER_PARTITION * get_shuffle_partitions(
            checkpoint.spark
        )
        checkpoint.write_note(
            "shards", str(max(graph.rows.count() // _LINKS_PER_SHARD, min_shards))
        )
    return int(checkpoint.read_note("shards"))


def _update_streak_state(
    gap_us: int, shard: tuple, bursts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a shard's new bursts with its open streaks and with each other, keeping only open streaks in state.

    Yields the streak start and prior count for each burst that continues a streak.
    """
    stored_spans = state.getOption or [()] * len(_SPAN_SCHEMA)
    burst_pdfs = list(bursts)
    spans = [
        np.concatenate(
            [
                np.array(stored, object if name in VIEWER_REEL_KEYS else np.int64),
                *(pdf[name].to_numpy() for pdf in burst_pdfs),
            ]
        )
        for name, stored in zip(_SPAN_SCHEMA.names, stored_spans)
    ]
    sort_idx = np.lexsort(spans[2::-1])
    (viewers, reels, span_starts, span_ends, weights), is_new = (
        values[sort_idx] for values in spans
    ), sort_idx >= len(stored_spans[0])

    # Running maximum of the end time per pair. Spans are rarely nested, so this usually converges in one iteration.
    same_pair = (viewers[1:] == viewers[:-1]) & (reels[1:] == reels[:-1])
    max_ends = span_ends.copy()
    while (is_nested := same_pair & (max_ends[1:] < max_ends[:-1])).any():
        max_ends[1:][is_nested] = max_ends[:-1][is_nested]
    is_streak_start = np.append(
        True, ~same_pair | (span_starts[1:] - max_ends[:-1] > gap_us)
    )
    start_idx = np.flatnonzero(is_streak_start)
    streak_ids = np.cumsum(is_streak_start) - 1
    prior_new_weights = np.cumsum(weights * is_new) - weights * is_new
    prior_counts = (
        np.add.reduceat(weights * ~is_new, start_idx)[streak_ids]
        + prior_new_weights
        - prior_new_weights[start_idx][streak_ids]
    )

    streak_ends = np.maximum.reduceat(span_ends, start_idx)
    counts = np.add.reduceat(weights, start_idx)
    if (is_open := streak_ends // MICROS_PER_MS >= state.getCurrentWatermarkMs()).any():
        streaks = (
            viewers[start_idx],
            reels[start_idx],
            span_starts[start_idx],
            streak_ends,
            counts,
        )
        state.update(tuple(values[is_open].tolist() for values in streaks))
        state.setTimeoutTimestamp(int(streak_ends[is_open].min()) // MICROS_PER_MS + 1)
    else:
        state.remove()
    if (is_continuation := is_new & (prior_counts > 0)).any():
        columns = (
            viewers,
            reels,
            span_starts,
            span_starts[start_idx][streak_ids],
            prior_counts,
        )
        yield pd.DataFrame(
            {
                name: values[is_continuation]
                for name, values in zip(_CONTINUATION_SCHEMA.names, columns)
            }
        )
