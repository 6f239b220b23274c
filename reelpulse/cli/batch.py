"""CLI commands for batch jobs."""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame

from reelpulse.batch import backfills, merges, reports
from reelpulse.cli import options
from reelpulse.cli.call import Call, CommandRegistry
from reelpulse.models import toxicity as classifier
from reelpulse.operators.changes import EDGE_KEY
from reelpulse.operators.rows import drop_null_rows
from reelpulse.operators.scoring import score_comments
from reelpulse.plans.registry import discover_queries
from reelpulse.schemas import INTERACTION_SCHEMA
from reelpulse.sinks.exports import write_daily_json
from reelpulse.sinks.tables import AppendTable, KeyedTable

commands = CommandRegistry()

_INTERACTIONS_HELP = "the interaction archive"
_COMMENTS_HELP = "the comment archive"
_QUARANTINE_HELP = "folder for what cannot be merged"


@commands.add(
    options.table,
    options.buzz_rules,
    interactions=_INTERACTIONS_HELP,
    edges="the stored friend graph",
)
def buzz_backfill(ctx: Call) -> None:
    """Recompute all buzz notifications from the interaction archive."""
    edges = drop_null_rows(ctx.read(ctx.args.edges, "friend_edges"))
    backfills.backfill_buzz(
        _read_interactions(ctx), edges, ctx.table(), ctx.buzz_rules()
    )


@commands.add(options.table, options.toxicity_rules, comments=_COMMENTS_HELP)
def toxicity_backfill(ctx: Call) -> None:
    """Recompute all toxicity alerts from the comment archive."""
    backfills.backfill_toxicity(
        _read_comments(ctx), ctx.table(), ctx.toxicity_rules(), ctx.scorer()
    )


@commands.add(
    options.output,
    interactions=_INTERACTIONS_HELP,
    messages="stored feed messages",
    quarantine=_QUARANTINE_HELP,
)
def merge_feed(ctx: Call) -> None:
    """Upsert interaction messages into a table of current events, initialized from the archive."""
    target = KeyedTable(ctx.spark, ctx.args.output, ["event_id"])
    row_quarantine, message_quarantine = (
        AppendTable(ctx.spark, f"{ctx.args.quarantine}/{name}")
        for name in ("rows", "messages")
    )
    merges.initialize_archive_table(
        ctx.read(ctx.args.interactions, "reel_interactions"), target, row_quarantine
    )
    batch_name = uuid.uuid5(uuid.NAMESPACE_URL, ctx.args.messages).hex
    merges.merge_feed(
        ctx.read(ctx.args.messages, "interaction_messages"),
        target,
        message_quarantine,
        batch_name,
    )


@commands.add(
    options.output,
    graph="text files of a full graph export",
    quarantine=_QUARANTINE_HELP,
)
def merge_graph(ctx: Call) -> None:
    """Sync an edge table to a full graph export."""
    target = KeyedTable(ctx.spark, ctx.args.output, EDGE_KEY)
    merges.merge_graph(
        ctx.args.graph, target, AppendTable(ctx.spark, ctx.args.quarantine)
    )


@commands.add(options.table, dead_letters="table of rejected comment messages")
def replay_dead_letters(ctx: Call) -> None:
    """Append repairable dead letters to the table of accepted comments."""
    merges.replay_dead_letters(
        AppendTable(ctx.spark, ctx.args.dead_letters), ctx.table()
    )


@commands.add(
    options.table,
    options.toxicity_rules,
    comments=_COMMENTS_HELP,
    lookup="the post catalog",
)
def dashboard(ctx: Call) -> None:
    """Overwrite the moderation dashboard table."""
    scored = score_comments(_read_comments(ctx), ctx.scorer(), ctx.toxicity_rules())
    reports.refresh_dashboard(
        scored, ctx.read(ctx.args.lookup, "post_catalog"), ctx.table()
    )


@commands.add(
    options.table,
    interactions="whole days of interactions",
    summaries="table of daily summaries",
)
def active_users(ctx: Call) -> None:
    """Summarise new days, then report daily and weekly active users from all stored summaries."""
    summaries = KeyedTable(ctx.spark, ctx.args.summaries, reports.SUMMARY_KEY)
    ctx.table().replace(
        reports.update_active_users(_read_interactions(ctx), summaries), reports.CURRENT
    )


@commands.add(options.output, interactions=_INTERACTIONS_HELP)
def export_interactions(ctx: Call) -> None:
    """Export interactions as JSON Lines, partitioned by day."""
    write_daily_json(_read_interactions(ctx), INTERACTION_SCHEMA, ctx.args.output)


@commands.add(reviews="the moderators' verdicts", model="new folder for the model")
def train_classifier(ctx: Call) -> None:
    """Train the toxicity classifier on moderator labels."""
    classifier.train(ctx.read(ctx.args.reviews, "comment_reviews"), ctx.args.model)


def _add_query_name_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="see the list command",
    )


@commands.add(
    _add_query_name_argument,
    options.table,
    data="folder that holds the tables as NAME.parquet",
)
def query(ctx: Call) -> None:
    """Run a predefined query over a directory of tables, overwriting its previous result."""
    ctx.table().replace(
        discover_queries()[ctx.args.name](ctx.spark, ctx.args.data), reports.CURRENT
    )


def _read_interactions(ctx: Call) -> DataFrame:
    return drop_null_rows(ctx.read(ctx.args.interactions, "reel_interactions"))


def _read_comments(ctx: Call) -> DataFrame:
    return drop_null_rows(ctx.read(ctx.args.comments, "post_comments"))
