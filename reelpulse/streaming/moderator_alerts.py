"""Moderator alerts that are emitted immediately, without waiting for a window to close."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
    window,
)

from reelpulse.functions.times import (
    DAY_MS,
    MICROS_PER_MS,
    format_duration,
    interval,
    period_index,
)
from reelpulse.operators.messages import decode
from reelpulse.operators.rows import union_all
from reelpulse.operators.scoring import (
    KEYWORD_SCORER,
    Scorer,
    filter_toxic,
    score_comments,
)
from reelpulse.operators.toxicity import publish_window_start_ms
from reelpulse.rules import TOXICITY, ToxicityRules
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import as_of_join, first_per_key, running_totals
from reelpulse.schemas import COMMENT_SCHEMA, LONG, STRING, TIMESTAMP, make_schema
from reelpulse.sinks.tables import Sink
from reelpulse.storage import snapshot
from reelpulse.streaming.hand_over import StagingSink
from reelpulse.streaming.runtime import (
    Batch,
    Job,
    Stage,
    StreamSettings,
    append_stage,
    with_cached_batch,
)
from reelpulse.streaming.state import first_arrivals, replicate_per_salt, with_join_salt

_WINDOW_KEYS = ("post_id", "bucket_start_ms")
_STREAM_ORDER = ("publish_time", "message_id")
_WARNING_SCHEMA = make_schema(
    post_id=STRING,
    bucket_start=TIMESTAMP,
    message_id=LONG,
    alert_time=TIMESTAMP,
    comments_so_far=LONG,
    toxic_so_far=LONG,
)
_OFFENCE_SCHEMA = make_schema(
    user_id=STRING, alert_time=TIMESTAMP, strikes=LONG, first_strike=TIMESTAMP
)


def early_warnings_job(
    messages: DataFrame,
    output: Sink,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
    min_comments: int = 3,
) -> Job:
    """Warn once per post and window, at the first comment where both ``min_comments`` and the toxicity rule are met.

    The first stage scores comments. The second maintains counts for each open window and finds its first
    triggering comment in each batch. The third deduplicates the triggers, keeping the first per window.
    Both stateful stages evict a window when the watermark passes its end.
    """
    scored_staging, trigger_staging = (
        StagingSink(messages.sparkSession, settings, name)
        for name in ("verdicts", "triggers")
    )
    scored = score_comments(decode(messages, COMMENT_SCHEMA), scorer, rules).select(
        "post_id", *_STREAM_ORDER, "toxic"
    )
    scoring_stage = append_stage("scoring", scored, scored_staging)
    trigger_staging.create(_WARNING_SCHEMA)
    window_duration = format_duration(rules.window_ms)
    watermark_delay = format_duration(settings.disorder_ms)

    comments = scored_staging.stream()
    windows = comments.withWatermark("publish_time", watermark_delay).groupBy(
        "post_id", window("publish_time", window_duration)
    )
    window_totals = windows.agg(
        count("*").alias("window_comments"), count_if("toxic").alias("window_toxic")
    )
    write_triggers = with_cached_batch(
        lambda batch: trigger_staging.append(
            _find_triggering_comments(batch.rows, rules, min_comments), batch.name
        )
    )
    count_stage = Stage(
        "counting", union_all([comments, window_totals]), write_triggers, "update"
    )

    windowed_triggers = (
        trigger_staging.stream()
        .withWatermark("alert_time", watermark_delay)
        .withColumn("window", window("alert_time", window_duration))
    )
    first_triggers = first_arrivals(
        windowed_triggers, ["post_id", "window"], ["alert_time", "message_id"]
    )
    warning_stage = append_stage(
        "warnings", first_triggers.select(*_WARNING_SCHEMA.names), output, "update"
    )
    return Job(
        settings,
        scoring_stage,
        scored_staging.read_by(count_stage),
        trigger_staging.read_by(warning_stage),
    )


def repeat_offenders_job(
    comments: DataFrame,
    output: Sink,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
    min_strikes: int = 3,
    lookback_ms: int = DAY_MS,
) -> Job:
    """Alert on every toxic comment that brings its user to at least ``min_strikes`` strikes within ``lookback_ms``.

    A comment counts as one strike, at its first toxic delivery; redeliveries are ignored. Recent strikes are kept
    in the state of a stream-stream join. Each batch looks up its users' strikes with one request per user and
    period rather than one per strike, so the cost is linear in a user's strike count.
    """
    output.create(_OFFENCE_SCHEMA)
    toxic_comments = filter_toxic(score_comments(comments, scorer, rules)).select(
        "user_id", "event_id", "publish_time"
    )
    staging = StagingSink(comments.sparkSession, settings, "new-strikes")
    publish_time = col("publish_time")
    staging.create(
        make_schema(toxic_comments.schema, asked_until=TIMESTAMP, delivery=LONG)
    )

    def write_strikes_and_requests(batch: Batch) -> None:
        user_periods = batch.rows.groupBy(
            "user_id",
            period_index(unix_millis(publish_time), lookback_ms).alias("period"),
        )
        requests = user_periods.agg(F.max(publish_time).alias("asked_until"))
        staging.append(
            union_all([batch.rows, requests]).withColumn("delivery", lit(batch.number)),
            batch.name,
        )

    staged = staging.stream()
    watermark_delay = format_duration(settings.disorder_ms)
    strikes = with_join_salt(
        staged.select(*toxic_comments.columns, "delivery")
        .dropna()
        .withWatermark("publish_time", watermark_delay)
    )
    requests = staged.select(
        col("user_id").alias("asker"), "asked_until", col("delivery").alias("asked_in")
    )
    requests = replicate_per_salt(
        requests.dropna().withWatermark("asked_until", watermark_delay)
    )
    in_time_range = publish_time.between(
        requests.asked_until - interval(2 * lookback_ms), requests.asked_until
    )
    recent_strikes = strikes.join(
        requests,
        (strikes.user_id == requests.asker)
        & (strikes.lane == requests.lane)
        & in_time_range,
    )
    recent_strikes = recent_strikes.select(
        *toxic_comments.columns, (col("delivery") == col("asked_in")).alias("is_new")
    )

    deduplicated = first_arrivals(
        toxic_comments, ["user_id", "event_id"], ["publish_time"]
    )
    strikes_stage = Stage(
        "strikes", deduplicated, with_cached_batch(write_strikes_and_requests), "update"
    )
    write_alerts = with_cached_batch(
        lambda batch: output.append(
            _detect_offences(batch.rows, min_strikes, lookback_ms), batch.name
        )
    )
    return Job(
        settings,
        strikes_stage,
        staging.read_by(Stage("offenders", recent_strikes, write_alerts)),
    )


def _find_triggering_comments(
    batch_df: DataFrame, rules: ToxicityRules, min_comments: int
) -> DataFrame:
    """Return each window's first comment that meets the warning rule, given a batch of comments and window totals."""
    message_counts = (
        batch_df.dropna(subset="message_id")
        .groupBy("post_id", publish_window_start_ms(rules), *_STREAM_ORDER)
        .agg(count("*").alias("comments"), count_if("toxic").alias("toxic"))
    )
    window_totals = (
        batch_df.dropna(subset="window")
        .withColumn("bucket_start_ms", unix_millis("window.start"))
        .drop("toxic")
    )
    batch_totals = message_counts.groupBy(*_WINDOW_KEYS).agg(
        F.sum("comments").alias("comments"), F.sum("toxic").alias("toxic")
    )
    prior_totals = window_totals.join(batch_totals, list(_WINDOW_KEYS)).select(
        *_WINDOW_KEYS,
        *(
            (col(f"window_{name}") - col(name)).alias(f"earlier_{name}")
            for name in ("comments", "toxic")
        ),
    )
    running_counts = running_totals(
        message_counts,
        _WINDOW_KEYS,
        _STREAM_ORDER,
        {"batch_comments": "comments", "batch_toxic": "toxic"},
    )
    candidates = skew_join(running_counts, prior_totals, _WINDOW_KEYS).withColumn(
        "trigger", _counts_at_first_trigger(rules, min_comments)
    )
    return first_per_key(
        candidates.dropna(subset="trigger"), _WINDOW_KEYS, _STREAM_ORDER
    ).select(
        "post_id",
        timestamp_millis("bucket_start_ms").alias("bucket_start"),
        "message_id",
        col("publish_time").alias("alert_time"),
        "trigger.*",
    )


def _counts_at_first_trigger(rules: ToxicityRules, min_comments: int) -> Column:
    """Return the running counts at the first delivery of a message that meets the warning rule, or null if none does.

    The toxic ratio is monotonic across duplicate deliveries, so only the first delivery that reaches
    ``min_comments`` and those around the point where the ratio crosses the threshold need checking.
    """
    comments_before, toxic_before = (
        col(f"earlier_{name}") + col(f"batch_{name}") - col(name)
        for name in ("comments", "toxic")
    )
    min_deliveries = greatest(lit(1), min_comments - comments_before)
    threshold_crossing = floor(
        (rules.ratio_cut * comments_before - toxic_before) / (1 - rules.ratio_cut)
    )

    def counts_if_triggered(delivery_number: Column) -> Column:
        comment_count = comments_before + delivery_number
        toxic_count = toxic_before + least(delivery_number, "toxic")
        counts = struct(
            comment_count.alias("comments_so_far"), toxic_count.alias("toxic_so_far")
        )
        return when(
            (delivery_number <= col("comments"))
            & rules.is_flagged(toxic_count, comment_count),
            counts,
        )

    crossing_candidates = (
        greatest(min_deliveries, threshold_crossing + offset) for offset in range(3)
    )
    return coalesce(
        counts_if_triggered(min_deliveries),
        *map(counts_if_triggered, crossing_candidates),
    )


def _detect_offences(
    recent_strikes: DataFrame, min_strikes: int, lookback_ms: int
) -> DataFrame:
    """Find new strikes with at least ``min_strikes`` in their lookback window, counted as a difference of running totals."""
    per_timestamp = recent_strikes.groupBy(
        "user_id", unix_micros("publish_time").alias("time_us")
    ).agg(count_distinct("event_id").alias("weight"), bool_or("is_new").alias("is_new"))
    running_counts = snapshot(
        running_totals(
            per_timestamp, ["user_id"], ["time_us", "is_new"], {"total": "weight"}
        ),
        "strikes",
    )
    lookback_windows = as_of_join(
        running_counts.filter(col("is_new") & (col("total") >= min_strikes)),
        running_counts.withColumns(
            {"first_us": col("time_us"), "before": col("total") - col("weight")}
        ),
        ["user_id"],
        at=col("time_us") - lookback_ms * MICROS_PER_MS + 1,
        since=col("first_us"),
        values=["first_us", "before"],
        forward=True,
    )
    return lookback_windows.select(
        "user_id",
        timestamp_micros("time_us").alias("alert_time"),
        (col("total") - col("before")).alias("strikes"),
        timestamp_micros("first_us").alias("first_strike"),
    ).filter(col("strikes") >= min_strikes)
