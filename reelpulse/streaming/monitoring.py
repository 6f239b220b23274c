"""Streaming metrics for feeds and reels. Each window is appended once, after it closes.

Exact distinct counts use a two-stage aggregation, first per value and then per group, so a group's
values are never collected in a single task.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    try_divide,
    try_subtract,
    unix_millis,
    when,
    window,
)

from reelpulse.functions.sketches import percentile_columns
from reelpulse.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    format_duration,
    utc_date,
)
from reelpulse.operators.messages import validate
from reelpulse.operators.rows import union_all
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.hot_keys import Transform
from reelpulse.schemas import FEED_SCHEMAS
from reelpulse.sinks.tables import Sink
from reelpulse.streaming.runtime import Job, Stage, StreamSettings, append_stage

# The count error of a frequent-items sketch with n counters is at most this factor * row count / n.
_FREQUENT_ITEMS_ERROR = 3.5


def feed_health_job(
    feeds: Mapping[str, DataFrame], output: Sink, settings: StreamSettings
) -> Job:
    """Count deliveries, redeliveries, rejected messages and payload bytes per feed and hour."""

    def get_deliveries(feed: str, messages: DataFrame) -> DataFrame:
        payload_size = coalesce(octet_length("payload"), lit(0)).alias("size")
        validated = validate(messages, FEED_SCHEMAS[feed]).select(
            "message_id", "publish_time", "accepted", payload_size
        )
        return settings.watermarked(validated).withColumn("feed", lit(feed))

    def aggregate_by_hour(message_stats: DataFrame) -> DataFrame:
        delivery_count = F.sum("copies")
        rejected_count = F.sum("rejected")
        return message_stats.groupBy(
            "feed", col("window.start").alias("hour_start")
        ).agg(
            delivery_count.alias("deliveries"),
            (delivery_count - count("*")).alias("redeliveries"),
            rejected_count.alias("rejected"),
            (rejected_count / delivery_count).alias("reject_rate"),
            F.sum("size").alias("payload_bytes"),
        )

    deliveries = union_all(
        get_deliveries(feed, messages) for feed, messages in feeds.items()
    )
    per_message = deliveries.groupBy(_window(HOUR_MS), "feed", "message_id").agg(
        count("*").alias("copies"),
        count_if(~col("accepted")).alias("rejected"),
        F.sum("size").alias("size"),
    )
    return Job(
        settings, _roll_up_stage("feed-health", per_message, aggregate_by_hour, output)
    )


def delivery_lag_job(
    feeds: Mapping[str, DataFrame], output: Sink, settings: StreamSettings
) -> Job:
    """Compute hourly percentiles of device-to-broker latency for each feed of decoded events."""
    publish_time_ms = unix_millis("publish_time")
    event_time_ms = col("event_timestamp")
    timings = (
        settings.watermarked(
            events.select(lit(feed).alias("feed"), "publish_time", "event_timestamp")
        )
        for feed, events in feeds.items()
    )
    lag_stats = (
        union_all(timings)
        .groupBy(_window(HOUR_MS), "feed")
        .agg(
            count("*").alias("event_count"),
            count_if(event_time_ms > publish_time_ms).alias("clock_ahead"),
            *percentile_columns(try_subtract(publish_time_ms, event_time_ms)),
        )
    )
    hourly_stats = lag_stats.select(
        "feed", col("window.start").alias("hour_start"), *lag_stats.columns[2:]
    )
    return Job(settings, append_stage("delivery-lag", hourly_stats, output))


def reel_engagement_job(
    interactions: DataFrame,
    output: Sink,
    settings: StreamSettings,
    rules: BuzzRules = BUZZ,
    window_ms: int = 5 * MINUTE_MS,
) -> Job:
    """Compute views, likes, comments, distinct actors and the mean watch time of views per reel and window."""
    event_type = col("event_type")
    view_watch_ms = when(
        (event_type == "view") & (col("watch_time_ms") >= 0),
        col("watch_time_ms").cast("double"),
    )
    counts = {
        "interactions": count("*"),
        "view_count": count_if(event_type == "view"),
        "like_count": count_if(event_type == "like"),
        "comment_count": count_if(event_type == "comment"),
        "quality_count": count_if(rules.is_quality()),
    }

    def aggregate_by_reel(actor_stats: DataFrame) -> DataFrame:
        return actor_stats.groupBy(
            "reel_id", col("window.start").alias("bucket_start")
        ).agg(
            *(F.sum(name).alias(name) for name in counts),
            count("*").alias("actors"),
            try_divide(F.sum("watched"), F.sum("timed")).alias("mean_watch_ms"),
        )

    events = interactions.select(
        "reel_id", "actor_id", "event_type", "watch_time_ms", "publish_time"
    )
    aggregations = counts | {
        "watched": F.sum(view_watch_ms),
        "timed": count(view_watch_ms),
    }
    per_actor = (
        settings.watermarked(events)
        .groupBy(_window(window_ms), "reel_id", "actor_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return Job(
        settings,
        _roll_up_stage("reel-engagement", per_actor, aggregate_by_reel, output),
    )


def hot_reels_job(
    interactions: DataFrame, output: Sink, settings: StreamSettings, share: float = 0.01
) -> Job:
    """Find reels with more than ``share`` of each day's interactions, using a fixed-size frequent-items sketch.

    The count error is at most ``share / 4`` of the daily total, so every reel above ``share``
    is reported, and none below ``share / 2``.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    min_reported_share = share * 3 / 4
    top_reels = call_function(
        "approx_top_k", col("reel_id"), lit(math.ceil(2 / share)), lit(num_counters)
    )
    hot_reels = (
        settings.watermarked(interactions.select("reel_id", "publish_time"))
        .groupBy(_window(DAY_MS))
        .agg(count("*").alias("day_total"), top_reels.alias("busiest"))
        .select(
            utc_date(col("window.start")).alias("publish_date"),
            "day_total",
            inline("busiest"),
        )
        .filter(col("count") >= col("day_total") * min_reported_share)
        .select(
            "publish_date",
            col("item").alias("reel_id"),
            "day_total",
            col("count").alias("estimated_count"),
        )
    )
    return Job(settings, append_stage("hot-reels", hot_reels, output))


def _roll_up_stage(
    name: str, window_aggregates: DataFrame, roll_up: Transform, output: Sink
) -> Stage:
    """Build a per-batch rollup stage. The rollup is stateless because all rows of a window are emitted in one batch."""
    output.create(roll_up(window_aggregates).schema)
    return Stage(
        name,
        window_aggregates,
        lambda batch: output.append(roll_up(batch.rows), batch.name),
    )


def _window(duration_ms: int) -> Column:
    return window("publish_time", format_duration(duration_ms))
