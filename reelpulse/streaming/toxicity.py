"""Streaming toxicity jobs.

Window state holds only a few counts, never the comments. Jobs that take ``messages`` validate the raw feed;
those that take ``comments`` expect a decoded stream, as returned by ``decode(messages, COMMENT_SCHEMA)``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from reelpulse.functions.times import MINUTE_MS, format_duration
from reelpulse.operators import lateness, toxicity
from reelpulse.operators.catalog import DETAIL_COLUMNS, get_latest_details
from reelpulse.operators.messages import (
    select_accepted_events,
    decode,
    build_dead_letters,
    validate,
)
from reelpulse.operators.rows import union_all
from reelpulse.operators.scoring import KEYWORD_SCORER, Scorer, score_comments
from reelpulse.rules import TOXICITY, ToxicityRules
from reelpulse.scaling.side_table import SideTable
from reelpulse.schemas import (
    BOOLEAN,
    COMMENT_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    make_schema,
)
from reelpulse.sinks.tables import KeyedTable, Sink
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

_METRIC_COLUMNS = ("total_comments", "toxic_comments", "toxicity_ratio")
_VERDICT_SCHEMA = make_schema(
    post_id=STRING, event_timestamp=LONG, publish_time=TIMESTAMP, toxic=BOOLEAN
)

# Options for opening the output table of ``comment_scores_job``.
COMMENT_SCORE_TABLE_OPTIONS = {
    "keys": ["event_id"],
    "newest_by": ["publish_time", "message_id"],
}


def toxicity_job(
    messages: DataFrame,
    output: Sink,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
) -> Job:
    """Append an alert for each post and publish-time window with too many toxic comments, once the window closes."""
    windows = toxicity.aggregate_publish_time_windows(
        score_with_watermark(decode(messages, COMMENT_SCHEMA), settings, rules, scorer),
        rules,
    )
    return Job(settings, append_stage("alerts", toxicity.to_alerts(windows), output))


def enriched_toxicity_job(
    messages: DataFrame,
    output: Sink,
    dead_letter_sink: Sink,
    catalog: DataFrame,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
) -> Job:
    """Append toxicity alerts enriched from ``catalog``, and route invalid messages to ``dead_letter_sink``.

    The first stage validates each message once for both outputs and stages the verdicts for the windowed
    aggregation in the second. Clock ticks use the same staging sink, so they cannot arrive ahead of the verdicts.
    The catalog is read once per run.
    """
    validated_df = validate(messages, COMMENT_SCHEMA).withColumn(
        "payload", when(~col("accepted"), col("payload"))
    )
    dead_letter_sink.create(build_dead_letters(validated_df, COMMENT_SCHEMA).schema)
    staging = StagingSink(messages.sparkSession, settings, "verdicts")
    staging.create(_VERDICT_SCHEMA)

    def route_batch(batch: Batch) -> None:
        dead_letter_sink.append(
            build_dead_letters(batch.rows, COMMENT_SCHEMA), batch.name
        )
        scored_df = score_comments(select_accepted_events(batch.rows), scorer, rules)
        staging.append(
            union_all(
                [
                    scored_df,
                    batch.rows.filter(isnull("accepted")).select("publish_time"),
                ]
            ),
            batch.name,
        )

    watermarked_df = staging.stream().withWatermark(
        "publish_time", format_duration(settings.disorder_ms)
    )
    alerts = (
        toxicity.aggregate_publish_time_windows(watermarked_df, rules)
        .filter("flagged")
        .select("post_id", "bucket_start", *_METRIC_COLUMNS)
    )
    output.create(make_schema(alerts.schema, catalog.select(*DETAIL_COLUMNS).schema))
    post_details = SideTable(
        snapshot(get_latest_details(catalog), "post-details"), ["post_id"]
    )
    write_enriched_alerts = with_cached_batch(
        lambda batch: output.append(post_details.join(batch.rows, "left"), batch.name)
    )
    with_ticks_df = (
        validated_df
        if settings.clock is None
        else union_all([validated_df, settings.clock])
    )
    routing_stage = Stage("sifting", with_ticks_df, with_cached_batch(route_batch))
    return Job(
        settings,
        routing_stage,
        staging.read_by(
            Stage(
                "alerts", alerts, write_enriched_alerts, on_stop=[post_details.release]
            )
        ),
    )


def window_verdicts_job(
    comments: DataFrame,
    output: Sink,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
) -> Job:
    """Append the toxicity verdict for every post and publish-time window, whether or not it is flagged."""
    windows = toxicity.aggregate_publish_time_windows(
        score_with_watermark(comments, settings, rules, scorer), rules
    )
    return Job(
        settings,
        append_stage(
            "windows",
            windows.select("post_id", "bucket_start", *toxicity.VERDICT_COLUMNS),
            output,
        ),
    )


def sliding_job(
    comments: DataFrame,
    output: Sink,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
    slide_ms: int = MINUTE_MS,
) -> Job:
    """Flag posts over sliding windows, to catch spikes that span a tumbling window boundary."""
    windows = toxicity.aggregate_publish_time_windows(
        score_with_watermark(comments, settings, rules, scorer), rules, slide_ms
    )
    alerts = windows.filter("flagged").select(
        "post_id", "bucket_start", "bucket_end", *_METRIC_COLUMNS
    )
    return Job(settings, append_stage("sliding", alerts, output))


def conversations_job(
    comments: DataFrame,
    output: Sink,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
    gap_ms: int = 5 * MINUTE_MS,
) -> Job:
    """Append the toxicity verdict for each conversation (session window) on a post after ``gap_ms`` of inactivity."""
    sessions = toxicity.conversations(
        score_with_watermark(comments, settings, rules, scorer), rules, gap_ms
    )
    return Job(settings, append_stage("conversations", sessions, output))


def event_time_job(
    comments: DataFrame,
    output: Sink,
    late_output: Sink,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
    grace_ms: int = 0,
) -> Job:
    """Evaluate posts over event-time windows, which close based on the broker's publish time.

    Late comments, which arrive after their window has closed, are written to ``late_output``.
    """
    windows = lateness.aggregate_on_time_windows(
        score_with_watermark(comments, settings, rules, scorer), rules, grace_ms
    )
    late_df = comments.filter(lateness.is_late(rules, grace_ms))
    return Job(
        settings,
        append_stage("on-time", windows, output),
        append_stage("late", late_df, late_output),
    )


def comment_scores_job(
    messages: DataFrame,
    scores: KeyedTable,
    settings: StreamSettings,
    rules: ToxicityRules = TOXICITY,
    scorer: Scorer = KEYWORD_SCORER,
) -> Job:
    """Upsert each comment's latest text and score into ``scores``, opened with ``COMMENT_SCORE_TABLE_OPTIONS``.

    The table's merge keeps the latest version, so the stream is stateless.
    """
    comments = decode(messages, COMMENT_SCHEMA).drop("event_timestamp")

    def with_scores(df: DataFrame) -> DataFrame:
        return score_comments(df, scorer, rules).select(
            *comments.columns, "toxicity_score", "toxic"
        )

    scores.create(with_scores(comments).schema)
    return Job(
        settings,
        Stage(
            "scores",
            comments,
            lambda batch: scores.merge(with_scores(scores.newest(batch.rows))),
        ),
    )


def score_with_watermark(
    comments: DataFrame, settings: StreamSettings, rules: ToxicityRules, scorer: Scorer
) -> DataFrame:
    """Score comments and return their post ID, timestamps and ``toxic`` flag, watermarked on ``publish_time``."""
    scored_df = score_comments(comments, scorer, rules)
    return settings.watermarked(scored_df.select(*_VERDICT_SCHEMA.names))
