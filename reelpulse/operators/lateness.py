"""Handling of late comments, which reach the broker after their event-time window has ended.

Lateness depends only on a row's own event time and publish time. It is independent of micro-batch boundaries,
and a device whose clock runs ahead cannot make other comments late.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    least,
    lit,
    make_interval,
    struct,
    unix_millis,
    when,
)

from reelpulse.functions.times import DAY_MS, MAX_TIMESTAMP_MS, SECOND_MS
from reelpulse.operators.rows import explode_parameter_grid, fill_missing_settings
from reelpulse.operators.toxicity import (
    comment_counts,
    with_verdict,
    event_window_start_ms,
)
from reelpulse.rules import TOXICITY, ToxicityRules

WINDOW_KEYS = ("post_id", "bucket_start_ms")

_MAX_WINDOW_CLOSE_MS = MAX_TIMESTAMP_MS - 365 * DAY_MS


def is_late(rules: ToxicityRules = TOXICITY, grace_ms: int = 0) -> Column:
    """Check whether a comment was published ``grace_ms`` or more after the end of its window."""
    is_overdue = unix_millis("publish_time") - (
        rules.window_ms + grace_ms
    ) >= event_window_start_ms(rules)
    # The window start underflows a bigint for the smallest timestamps, so treat those as late.
    return coalesce(is_overdue, lit(True))


def aggregate_on_time_windows(
    scored: DataFrame, rules: ToxicityRules = TOXICITY, grace_ms: int = 0
) -> DataFrame:
    """Compute the verdict per post and ``event_timestamp`` window, excluding late comments.

    On a stream watermarked on ``publish_time``, a window is emitted once the watermark passes its close time.
    """
    on_time = scored.filter(~is_late(rules, grace_ms)).withColumn(
        "bucket_start_ms", event_window_start_ms(rules)
    )
    if not scored.isStreaming:
        return with_verdict(on_time.groupBy(*WINDOW_KEYS).agg(*comment_counts()), rules)
    # Spark finalizes groups only by the watermarked column, so each comment opens a session window on
    # publish_time that lasts until its event-time window closes. Sessions for the same window overlap and merge.
    window_close_ms = least("bucket_start_ms", lit(_MAX_WINDOW_CLOSE_MS)) + (
        rules.window_ms + grace_ms
    )
    gap_seconds = (window_close_ms - unix_millis("publish_time")).cast(
        "decimal(18, 0)"
    ) / SECOND_MS
    session_window = F.session_window("publish_time", make_interval(secs=gap_seconds))
    return with_verdict(
        on_time.groupBy(*WINDOW_KEYS, session_window)
        .agg(*comment_counts())
        .drop("session_window"),
        rules,
    )


def compute_late_corrections(
    scored: DataFrame, stored_alerts: DataFrame, rules: ToxicityRules = TOXICITY
) -> DataFrame:
    """Return the inserts, updates and deletes for ``stored_alerts``, with counts that include late comments."""
    recounted = scored.groupBy("post_id", event_window_start_ms(rules)).agg(
        *comment_counts(), count_if(is_late(rules)).alias("late_comments")
    )
    is_stored = col("stored").isNotNull()
    is_flagged = col("flagged")
    return (
        with_verdict(recounted.filter(col("late_comments") > 0), rules)
        .join(
            stored_alerts.select(*WINDOW_KEYS, lit(True).alias("stored")),
            list(WINDOW_KEYS),
            "left",
        )
        .filter(is_stored | is_flagged)
        .withColumn(
            "correction",
            when(~is_flagged, "delete").when(is_stored, "update").otherwise("insert"),
        )
        .drop("stored")
    )


def sweep_grace_periods(
    scored: DataFrame,
    rules: ToxicityRules = TOXICITY,
    grace_periods_seconds: Sequence[int] = (0, 10, 120, 600, 3600, 86400),
) -> DataFrame:
    """Count the dropped comments and changed verdicts for each grace period, shuffling the comments once."""

    def count_late_comments(grace_seconds: int) -> Column:
        is_late_comment = is_late(rules, grace_seconds * SECOND_MS)
        return struct(
            lit(grace_seconds).alias("grace_seconds"),
            count_if(is_late_comment).alias("late"),
            count_if(is_late_comment & col("toxic")).alias("late_toxic"),
        )

    toxic_count = col("toxic_comments")
    total_count = col("total_comments")
    late_count = col("late")
    flagged_with_late = rules.is_flagged(toxic_count, total_count)
    flagged_without_late = rules.is_flagged(
        toxic_count - col("late_toxic"), total_count - late_count
    )
    grace_metrics = (
        scored.groupBy("post_id", event_window_start_ms(rules))
        .agg(
            *comment_counts(),
            array(*map(count_late_comments, grace_periods_seconds)).alias("losses")
        )
        .select(toxic_count, total_count, inline_outer("losses"))
        .filter(late_count > 0)
        .groupBy("grace_seconds")
        .agg(
            F.sum(late_count).alias("late_comments"),
            count("*").alias("groups_touched"),
            count_if(flagged_with_late & ~flagged_without_late).alias("flags_missed"),
            count_if(flagged_without_late & ~flagged_with_late).alias("flags_spurious"),
        )
    )
    return fill_missing_settings(
        grace_metrics, explode_parameter_grid(grace_seconds=grace_periods_seconds)
    )
