"""Buzz notifications, which tell a viewer that their friends are engaging with a reel.

``events`` are quality interactions (see ``BuzzRules.is_quality``) and ``links`` come from
``friend_links``. A *step* is a row that increments the running count of a (viewer, reel) pair by ``weight``
to ``total``. Steps keep repeated events aggregated until they are exploded into notifications.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    first,
    format_string,
    greatest,
    lag,
    lit,
    try_subtract,
)

from reelpulse.functions.times import HOUR_MS, MINUTE_MS, floor_to, iso_utc
from reelpulse.operators.fan_out import (
    VIEWER_REEL_KEYS,
    compute_contributions,
    fan_out,
    count_fan_out_rows,
    find_hot_pairs,
    pre_aggregate_events,
)
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.ordered import (
    running_totals,
    sessionize,
    top_n_per_key,
    running_totals_by_block,
    running_totals_by_window,
)
from reelpulse.scaling.ranges import explode_range
from reelpulse.scaling.sizes import choose_partition_count
from reelpulse.schemas import BUZZ_COUNT_SCHEMA
from reelpulse.storage import snapshot

# Alert message template. Arguments: viewer, count, reel.
ALERT_FORMAT = "BUZZ ALERT: User %s has %d friends who interacted with reel %s"


def explode_reached_counts(
    steps: DataFrame, rules: BuzzRules = BUZZ, deal_out: bool = False
) -> DataFrame:
    """Explode each step into one row per count it reaches at or above the threshold, as ``unique_friend_likes``.

    Steps are exploded within their partition. Set ``deal_out`` to redistribute them when their ranges may be large.
    """
    counts = explode_range(
        steps, "count", first_notifiable_count(rules), col("total"), deal_out
    )
    return counts.withColumn("unique_friend_likes", col("count").cast("int")).drop(
        "count", "weight", "total"
    )


def first_notifiable_count(rules: BuzzRules) -> Column:
    """Return the lowest count for which a step can trigger a notification."""
    return greatest(col("total") - col("weight") + 1, lit(rules.min_count))


def to_notifications(counts: DataFrame, time_ms: Column) -> DataFrame:
    """Project ``counts`` to the notification schema, using ``time_ms`` as the timestamp."""
    return counts.select(
        *BUZZ_COUNT_SCHEMA.names, iso_utc(time_ms).alias("buzz_session_ended_at")
    )


def with_alert_message(notifications: DataFrame) -> DataFrame:
    """Return each notification's viewer, reel and count with its formatted alert message."""
    message = format_string(ALERT_FORMAT, "viewer_id", "unique_friend_likes", "reel_id")
    return notifications.select(*BUZZ_COUNT_SCHEMA.names, message.alias("alert_line"))


def event_time_steps(events: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the steps for each (viewer, reel) pair in ``event_timestamp`` order."""
    contributions = compute_contributions(
        pre_aggregate_events(events, "event_timestamp"), links
    )
    return running_totals(
        contributions,
        VIEWER_REEL_KEYS,
        ["event_timestamp"],
        {"total": "weight"},
        find_hot_pairs(events, links),
    )


def notifications(
    events: DataFrame, links: DataFrame, rules: BuzzRules = BUZZ
) -> DataFrame:
    """Return all notifications, each with the timestamp of the event that triggered it.

    Counts interactions rather than distinct friends, so a friend who interacts twice is counted twice.
    """
    running_total_args = VIEWER_REEL_KEYS, ["event_timestamp"], {"total": "weight"}
    counts = find_hot_pairs(events, links).split(
        compute_contributions(pre_aggregate_events(events, "event_timestamp"), links),
        ordinary=lambda df: explode_reached_counts(
            running_totals_by_window(df, *running_total_args), rules
        ),
        hot=lambda df: explode_reached_counts(
            running_totals_by_block(df, *running_total_args), rules, deal_out=True
        ),
    )
    return to_notifications(counts, col("event_timestamp"))


def first_alerts(
    events: DataFrame, links: DataFrame, rules: BuzzRules = BUZZ
) -> DataFrame:
    """Return the time (``alert_ms``) and triggering actor of the first alert for each (viewer, reel) pair."""
    contributions = compute_contributions(
        pre_aggregate_events(events, "event_timestamp"), links
    )
    order_by = ["event_timestamp", "actor_id"]
    window = (
        Window.partitionBy(*VIEWER_REEL_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("total")
    return (
        top_n_per_key(
            contributions, VIEWER_REEL_KEYS, order_by, rules.min_count, "position"
        )
        .withColumns(
            {
                "total": F.sum("weight").over(window),
                "first_actor_id": first("actor_id").over(window),
            }
        )
        .filter((total >= rules.min_count) & (total - col("weight") < rules.min_count))
        .select(
            *VIEWER_REEL_KEYS,
            col("event_timestamp").alias("alert_ms"),
            "first_actor_id",
            "actor_id"
        )
    )


def distinct_friend_notifications(
    events: DataFrame, links: DataFrame, rules: BuzzRules = BUZZ
) -> DataFrame:
    """Return notifications that count each friend once per reel, at their first interaction with it."""
    first_events = events.groupBy("actor_id", "reel_id").agg(
        F.min("event_timestamp").alias("event_ms")
    )
    viewer_events = fan_out(first_events, links).withColumn("weight", lit(1))
    return (
        running_totals(
            viewer_events,
            VIEWER_REEL_KEYS,
            ["event_ms", "actor_id"],
            {"total": "weight"},
            find_hot_pairs(first_events, links),
        )
        .filter(col("total") >= rules.min_count)
        .select(
            *VIEWER_REEL_KEYS,
            col("total").cast("int").alias("unique_friend_likes"),
            "actor_id",
            "event_ms"
        )
    )


def sessions(
    events: DataFrame,
    links: DataFrame,
    rules: BuzzRules = BUZZ,
    gap_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Return sessions with at least ``rules.min_count`` distinct friends. A session ends after ``gap_ms`` of inactivity."""

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        return sessionized.groupBy(
            *VIEWER_REEL_KEYS, col("session_start").alias("session_start_ms")
        ).agg(
            F.max("event_timestamp").alias("session_end_ms"),
            count_distinct("actor_id").cast("int").alias("unique_friend_likes"),
            F.sum("weight").alias("interactions"),
        )

    viewer_events = fan_out(pre_aggregate_events(events, "event_timestamp"), links)
    session_stats = sessionize(
        viewer_events,
        VIEWER_REEL_KEYS,
        "event_timestamp",
        gap_ms,
        summarise=aggregate_sessions,
        hot_keys=find_hot_pairs(events, links),
    )
    return session_stats.filter(col("unique_friend_likes") >= rules.min_count)


def sliding_windows(
    events: DataFrame,
    links: DataFrame,
    rules: BuzzRules = BUZZ,
    length_ms: int = HOUR_MS,
    slide_ms: int = 15 * MINUTE_MS,
) -> DataFrame:
    """Return the sliding windows in which at least ``rules.min_count`` distinct friends of a viewer engaged with a reel."""
    if length_ms % slide_ms:
        raise ValueError("length_ms must be a multiple of slide_ms")
    slot = col("slot_ms")
    window_start = col("bucket_start_ms")
    prev_slot = col("slot_before_ms")
    slotted = pre_aggregate_events(
        events.withColumn("slot_ms", floor_to(col("event_timestamp"), slide_ms)),
        "slot_ms",
    )
    lag_window = Window.partitionBy("actor_id", "reel_id").orderBy(slot)
    slot_counts = snapshot(
        slotted.withColumn("slot_before_ms", lag(slot).over(lag_window)), "slot-tallies"
    )
    window_starts = [
        try_subtract(slot, lit(offset_ms))
        for offset_ms in range(0, length_ms, slide_ms)
    ]

    def aggregate_windows(viewer_events: DataFrame) -> DataFrame:
        # Count only each actor's first slot in a window to avoid a distinct count.
        friend_count = count_if(prev_slot.isNull() | (prev_slot < window_start))
        return (
            viewer_events.withColumn("bucket_start_ms", explode(array(*window_starts)))
            .filter(window_start.isNotNull())
            .groupBy(*VIEWER_REEL_KEYS, window_start)
            .agg(friend_count.alias("friends"), F.sum("weight").alias("interactions"))
            .filter(col("friends") >= rules.min_count)
        )

    # Explode slots into windows only after the shuffle, with enough partitions to keep each task small.
    num_partitions = choose_partition_count(
        events.sparkSession, len(window_starts) * count_fan_out_rows(slot_counts, links)
    )
    return find_hot_pairs(slot_counts, links).split(
        fan_out(slot_counts, links),
        ordinary=lambda df: aggregate_windows(
            df.repartition(num_partitions, *VIEWER_REEL_KEYS)
        ),
        hot=aggregate_windows,
    )
