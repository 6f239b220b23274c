"""CLI commands for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelpulse.cli import options
from reelpulse.cli.call import Call, CommandRegistry
from reelpulse.operators.fan_out import VIEWER_REEL_KEYS
from reelpulse.operators.messages import decode
from reelpulse.operators.rows import drop_null_rows
from reelpulse.schemas import COMMENT_SCHEMA, FEED_SCHEMAS, INTERACTION_SCHEMA
from reelpulse.sinks.outputs import ConsoleSink, TextLogSink
from reelpulse.sinks.tables import DailyTable, KeyedTable, PartitionedTable
from reelpulse.sources.graph_files import GraphExports
from reelpulse.streaming import (
    guard,
    intake,
    matching,
    moderator_alerts,
    monitoring,
    streaks,
)
from reelpulse.streaming import buzz as buzz_jobs
from reelpulse.streaming import toxicity as toxicity_jobs
from reelpulse.streaming.runtime import Job

commands = CommandRegistry()

_BASE_OPTIONS = (options.stream, options.sink)
_WINDOW_OPTIONS = (*_BASE_OPTIONS, options.clock)
_BUZZ_OPTIONS = (*_BASE_OPTIONS, options.buzz_rules)
_SCORING_OPTIONS = (*_BASE_OPTIONS, options.toxicity_rules)
_TOXICITY_OPTIONS = (*_SCORING_OPTIONS, options.clock)

_GRAPH_HELP = "text files with lines of actor,friend"
_COMMENT_FEED_HELP = "the comment feed; INPUT is the interaction feed"


@commands.add(*_BUZZ_OPTIONS, options.alert_lines, graph=_GRAPH_HELP)
def buzz(ctx: Call) -> None:
    """Notify viewers whose friends engage with a reel."""
    log_path = ctx.args.alerts
    alert_sink = (
        ConsoleSink("alert_line")
        if log_path == "-"
        else log_path and TextLogSink(ctx.spark, log_path, "alert_line")
    )
    ctx.run(
        buzz_jobs.buzz_job(
            ctx.feed(),
            ctx.args.graph,
            ctx.sink(),
            ctx.settings(),
            ctx.buzz_rules(),
            alert_sink,
        )
    )


@commands.add(*_BUZZ_OPTIONS, graph=_GRAPH_HELP)
def buzz_distinct(ctx: Call) -> None:
    """Emit buzz notifications, counting each friend once per reel."""
    _run_buzz(ctx, buzz_jobs.distinct_friends_job, ctx.graph(), ctx.sink())


@commands.add(*_BUZZ_OPTIONS, graph=_GRAPH_HELP)
def buzz_expiring(ctx: Call) -> None:
    """Emit buzz notifications, resetting counts after six hours of inactivity."""
    _run_buzz(ctx, streaks.expiring_buzz_job, ctx.graph(), ctx.sink())


@commands.add(*_BUZZ_OPTIONS, exports="folder into which graph exports are delivered")
def buzz_refreshing(ctx: Call) -> None:
    """Emit buzz notifications, loading each new graph export without a restart."""
    _run_buzz(
        ctx,
        buzz_jobs.refreshing_buzz_job,
        GraphExports(ctx.spark, ctx.args.exports),
        ctx.sink(),
    )


@commands.add(*_BUZZ_OPTIONS, graph=_GRAPH_HELP, interactions="the interaction archive")
def buzz_warm(ctx: Call) -> None:
    """Emit buzz notifications, initializing counts from the archive."""
    archive = drop_null_rows(ctx.read(ctx.args.interactions, "reel_interactions"))
    _run_buzz(ctx, buzz_jobs.warm_buzz_job, archive, ctx.graph(), ctx.sink())


@commands.add(options.stream, options.output, options.buzz_rules, graph=_GRAPH_HELP)
def buzz_counts(ctx: Call) -> None:
    """Maintain a table of current buzz counts per viewer and reel."""
    _run_buzz(
        ctx,
        buzz_jobs.buzz_counts_job,
        ctx.graph(),
        KeyedTable(ctx.spark, ctx.args.output, VIEWER_REEL_KEYS),
    )


@commands.add(
    *_SCORING_OPTIONS,
    options.buzz_rules,
    graph=_GRAPH_HELP,
    comments=_COMMENT_FEED_HELP,
    held="table of held notifications"
)
def buzz_guarded(ctx: Call) -> None:
    """Emit buzz notifications, withholding those for recently flagged reels."""
    inputs = ctx.feed(), ctx.feed(ctx.args.comments), ctx.graph()
    outputs = ctx.sink(), DailyTable(ctx.spark, ctx.args.held)
    rules = ctx.buzz_rules(), ctx.toxicity_rules(), ctx.scorer()
    ctx.run(guard.guarded_buzz_job(*inputs, *outputs, ctx.settings(), *rules))


@commands.add(*_TOXICITY_OPTIONS)
def toxicity(ctx: Call) -> None:
    """Flag posts with too many toxic comments."""
    _run_scoring(ctx, toxicity_jobs.toxicity_job, ctx.feed(), ctx.sink())


@commands.add(
    *_TOXICITY_OPTIONS,
    dead_letters="table of rejected messages",
    lookup="the post catalog"
)
def toxicity_enriched(ctx: Call) -> None:
    """Flag posts, enrich the alerts with catalog details and write rejected messages to a dead-letter table."""
    dead_letter_table = DailyTable(ctx.spark, ctx.args.dead_letters)
    catalog = ctx.read(ctx.args.lookup, "post_catalog")
    _run_scoring(
        ctx,
        toxicity_jobs.enriched_toxicity_job,
        ctx.feed(),
        ctx.sink(),
        dead_letter_table,
        catalog,
    )


@commands.add(*_TOXICITY_OPTIONS)
def toxicity_sliding(ctx: Call) -> None:
    """Flag posts over sliding windows with a one-minute slide interval."""
    _run_scoring(
        ctx, toxicity_jobs.sliding_job, decode(ctx.feed(), COMMENT_SCHEMA), ctx.sink()
    )


@commands.add(*_TOXICITY_OPTIONS)
def toxicity_conversations(ctx: Call) -> None:
    """Evaluate the toxicity of each conversation on a post."""
    _run_scoring(
        ctx,
        toxicity_jobs.conversations_job,
        decode(ctx.feed(), COMMENT_SCHEMA),
        ctx.sink(),
    )


@commands.add(*_TOXICITY_OPTIONS, late="table of late comments")
def toxicity_event_time(ctx: Call) -> None:
    """Evaluate toxicity per event-time window, routing late comments to a separate table."""
    late_table = DailyTable(ctx.spark, ctx.args.late)
    _run_scoring(
        ctx,
        toxicity_jobs.event_time_job,
        decode(ctx.feed(), COMMENT_SCHEMA),
        ctx.sink(),
        late_table,
    )


@commands.add(*_SCORING_OPTIONS)
def early_warnings(ctx: Call) -> None:
    """Warn as soon as a post's open window crosses the toxicity threshold."""
    _run_scoring(ctx, moderator_alerts.early_warnings_job, ctx.feed(), ctx.sink())


@commands.add(*_SCORING_OPTIONS)
def repeat_offenders(ctx: Call) -> None:
    """Alert on users with three or more toxic comments within a day."""
    _run_scoring(
        ctx,
        moderator_alerts.repeat_offenders_job,
        decode(ctx.feed(), COMMENT_SCHEMA),
        ctx.sink(),
    )


@commands.add(options.stream, options.output, options.toxicity_rules)
def comment_scores(ctx: Call) -> None:
    """Maintain a table of each comment's latest text and score."""
    scores_table = KeyedTable(
        ctx.spark, ctx.args.output, **toxicity_jobs.COMMENT_SCORE_TABLE_OPTIONS
    )
    _run_scoring(ctx, toxicity_jobs.comment_scores_job, ctx.feed(), scores_table)


@commands.add(*_TOXICITY_OPTIONS, comments=_COMMENT_FEED_HELP)
def match_comments(ctx: Call) -> None:
    """Join each comment interaction to the toxicity result for its text."""
    _run_scoring(
        ctx,
        matching.comment_matching_job,
        ctx.feed(),
        ctx.feed(ctx.args.comments),
        ctx.sink(),
    )


@commands.add(*_BASE_OPTIONS)
def deduplicate(ctx: Call) -> None:
    """Deduplicate the interaction stream."""
    ctx.run(intake.deduplication_job(ctx.feed(), ctx.sink(), ctx.settings()))


@commands.add(*_BASE_OPTIONS, comments=_COMMENT_FEED_HELP)
def dead_letters(ctx: Call) -> None:
    """Store rejected messages from both feeds with their rejection reasons."""
    ctx.run(intake.dead_letters_job(_read_both_feeds(ctx), ctx.sink(), ctx.settings()))


@commands.add(options.stream, options.output, comments=_COMMENT_FEED_HELP)
def archive_feeds(ctx: Call) -> None:
    """Archive all raw messages from both feeds, partitioned by feed and day."""
    archive = PartitionedTable(
        ctx.spark, ctx.args.output, intake.RAW_ARCHIVE_PARTITION_COLUMNS
    )
    ctx.run(intake.raw_archive_job(_read_both_feeds(ctx), archive, ctx.settings()))


@commands.add(*_WINDOW_OPTIONS, comments=_COMMENT_FEED_HELP)
def feed_health(ctx: Call) -> None:
    """Count each feed's deliveries, redeliveries and rejected messages per hour."""
    ctx.run(
        monitoring.feed_health_job(_read_both_feeds(ctx), ctx.sink(), ctx.settings())
    )


@commands.add(*_WINDOW_OPTIONS, comments=_COMMENT_FEED_HELP)
def delivery_lag(ctx: Call) -> None:
    """Measure event-to-broker latency per hour."""
    events_by_feed = {
        feed_name: decode(messages, FEED_SCHEMAS[feed_name])
        for feed_name, messages in _read_both_feeds(ctx).items()
    }
    ctx.run(monitoring.delivery_lag_job(events_by_feed, ctx.sink(), ctx.settings()))


@commands.add(*_WINDOW_OPTIONS)
def reel_engagement(ctx: Call) -> None:
    """Count each reel's views, likes, comments and actors per five-minute window."""
    ctx.run(
        monitoring.reel_engagement_job(
            decode(ctx.feed(), INTERACTION_SCHEMA), ctx.sink(), ctx.settings()
        )
    )


@commands.add(*_WINDOW_OPTIONS)
def hot_reels(ctx: Call) -> None:
    """Find the reels that dominate each day's traffic."""
    ctx.run(
        monitoring.hot_reels_job(
            decode(ctx.feed(), INTERACTION_SCHEMA), ctx.sink(), ctx.settings()
        )
    )


def _run_buzz(
    ctx: Call, job_factory: Callable[..., Job], *inputs_and_outputs: object
) -> None:
    ctx.run(
        job_factory(ctx.feed(), *inputs_and_outputs, ctx.settings(), ctx.buzz_rules())
    )


def _run_scoring(
    ctx: Call, job_factory: Callable[..., Job], *inputs_and_outputs: object
) -> None:
    ctx.run(
        job_factory(
            *inputs_and_outputs, ctx.settings(), ctx.toxicity_rules(), ctx.scorer()
        )
    )


def _read_both_feeds(ctx: Call) -> dict[str, DataFrame]:
    return {"interactions": ctx.feed(), "comments": ctx.feed(ctx.args.comments)}
