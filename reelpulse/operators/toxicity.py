"""Flag posts by their ratio of toxic comments per time window or session.

The input comes from ``score_comments``. All operators are plain aggregations, so hot posts are partially
aggregated before the shuffle. Those on ``publish_time`` also accept a stream watermarked on that column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    session_window,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from reelpulse.functions.times import MINUTE_MS, format_duration, floor_to, iso_utc
from reelpulse.rules import TOXICITY, ToxicityRules
from reelpulse.scaling.joins import skew_join
from reelpulse.schemas import TOXICITY_ALERT_SCHEMA
from reelpulse.storage import snapshot

VERDICT_COLUMNS = ("total_comments", "toxic_comments", "toxicity_ratio", "flagged")


def comment_counts() -> list[Column]:
    """Return the aggregate expressions for ``total_comments`` and ``toxic_comments``."""
    return [
        count("*").alias("total_comments"),
        count_if("toxic").alias("toxic_comments"),
    ]


def with_verdict(counts: DataFrame, rules: ToxicityRules = TOXICITY) -> DataFrame:
    """Add ``toxicity_ratio`` and ``flagged`` to rows aggregated with ``comment_counts``."""
    toxic = col("toxic_comments")
    total = col("total_comments")
    return counts.withColumns(
        {
            "toxicity_ratio": try_divide(toxic, total),
            "flagged": rules.is_flagged(toxic, total),
        }
    )


def publish_window_start_ms(rules: ToxicityRules) -> Column:
    """Return the window start for a comment's broker publish time, as ``bucket_start_ms``."""
    return floor_to(unix_millis("publish_time"), rules.window_ms).alias(
        "bucket_start_ms"
    )


def event_window_start_ms(rules: ToxicityRules) -> Column:
    """Return the window start for a comment's event time (device clock), as ``bucket_start_ms``."""
    return floor_to(col("event_timestamp"), rules.window_ms).alias("bucket_start_ms")


def aggregate_publish_time_windows(
    scored: DataFrame, rules: ToxicityRules = TOXICITY, slide_ms: int | None = None
) -> DataFrame:
    """Compute each post's verdict per ``publish_time`` window: tumbling by default, or sliding with ``slide_ms``."""
    window = F.window(
        "publish_time",
        format_duration(rules.window_ms),
        format_duration(slide_ms or rules.window_ms),
    )
    counts = scored.groupBy("post_id", window).agg(
        *comment_counts(), *_event_time_bounds()
    )
    bounds = {"bucket_start": col("window.start"), "bucket_end": col("window.end")}
    return with_verdict(counts.withColumns(bounds), rules)


def aggregate_event_time_windows(
    scored: DataFrame, rules: ToxicityRules = TOXICITY
) -> DataFrame:
    """Compute each post's verdict per tumbling ``event_timestamp`` window, without correcting for clock skew."""
    counts = scored.groupBy("post_id", event_window_start_ms(rules)).agg(
        *comment_counts(), *_event_time_bounds()
    )
    return with_verdict(counts, rules)


def to_alerts(windows: DataFrame) -> DataFrame:
    """Convert flagged windows to rows of the alert table.

    ``window_start`` and ``window_end`` are the event times of the group's first and last comments,
    not the window boundaries.
    """
    event_time_bounds = {
        "window_start": iso_utc(col("first_written_ms")),
        "window_end": iso_utc(col("last_written_ms")),
    }
    return (
        windows.filter("flagged")
        .withColumns(event_time_bounds)
        .select(*TOXICITY_ALERT_SCHEMA.names)
    )


def conversations(
    scored: DataFrame, rules: ToxicityRules = TOXICITY, gap_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute each post's verdict per session window, which closes after more than ``gap_ms`` without a comment."""
    counts = scored.groupBy(
        "post_id", session_window("publish_time", format_duration(gap_ms))
    ).agg(
        F.min("publish_time").alias("session_start"),
        F.max("publish_time").alias("session_end"),
        *comment_counts(),
    )
    return with_verdict(counts.drop("session_window"), rules)


def find_flagged_episodes(
    scored: DataFrame, rules: ToxicityRules = TOXICITY
) -> DataFrame:
    """Merge each post's consecutive flagged windows into one row per episode (gaps and islands)."""
    window_keys = ["post_id", "bucket_start_ms"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_comments", "toxic_comments")
    ]
    offender = when(col("toxic"), col("user_id")).alias("offender")
    partial_counts = snapshot(
        scored.groupBy("post_id", publish_window_start_ms(rules), offender).agg(
            *comment_counts()
        ),
        "window-offenders",
    )
    # A post has at most one row per time window here, regardless of its comment volume.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("post_id").orderBy("bucket_start_ms"))
        .cast("bigint")
    )
    runs = (
        with_verdict(partial_counts.groupBy(*window_keys).agg(*sum_exprs), rules)
        .filter("flagged")
        .select(
            *window_keys,
            (col("bucket_start_ms") - row_number * rules.window_ms).alias("run"),
        )
    )
    start_ms = F.min("bucket_start_ms")
    end_ms = F.max("bucket_start_ms") + rules.window_ms
    return (
        skew_join(partial_counts, runs, window_keys)
        .groupBy("post_id", "run")
        .agg(
            timestamp_millis(start_ms).alias("episode_start"),
            timestamp_millis(end_ms).alias("episode_end"),
            ((end_ms - start_ms) / rules.window_ms)
            .cast("bigint")
            .alias("flagged_windows"),
            *sum_exprs,
            count_distinct("offender").alias("toxic_users"),
        )
        .drop("run")
    )


def _event_time_bounds() -> list[Column]:
    return [
        F.min("event_timestamp").alias("first_written_ms"),
        F.max("event_timestamp").alias("last_written_ms"),
    ]
