"""Streaming toxicity jobs, replayed over the stored comment feed or the comment archive."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.plans.workspace import Workspace, run_replay
from reelpulse.sources.datasets import read_comments, read_table
from reelpulse.streaming import moderator_alerts, toxicity
from reelpulse.streaming.matching import comment_matching_job
from reelpulse.streaming.replay import Replay


def comment_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the toxicity job end to end on raw messages and return the flagged posts."""
    return run_replay(toxicity.toxicity_job, _read_comment_messages(spark, data_dir))


def toxicity_job_with_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged posts enriched from the catalog, writing rejected messages to a dead-letter table."""
    workspace = Workspace(spark, "toxicity-enriched")
    replay = Replay(spark)
    output = workspace.table("alerts")
    dead_letters = workspace.table("dead-letters")
    messages = replay.stream(_read_comment_messages(spark, data_dir))
    catalog = read_table(spark, data_dir, "post_catalog")
    replay.play(
        toxicity.enriched_toxicity_job(
            messages, output, dead_letters, catalog, replay.settings
        )
    )
    return output.read()


def toxicity_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged five-minute sliding windows with a one-minute slide."""
    return run_replay(toxicity.sliding_job, read_comments(spark, data_dir))


def toxicity_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity results per post and session window, using a five-minute inactivity gap."""
    return run_replay(toxicity.conversations_job, read_comments(spark, data_dir))


def toxicity_late_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity results per event-time window, excluding comments that arrived after it closed."""
    workspace = Workspace(spark, "toxicity-on-time")
    replay = Replay(spark)
    output = workspace.table("windows")
    late_comments = workspace.table("late-comments")
    replay.play(
        toxicity.event_time_job(
            replay.stream(read_comments(spark, data_dir)),
            output,
            late_comments,
            replay.settings,
        )
    )
    return output.read()


def toxicity_early_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return early alerts, emitted when a comment pushes an open window over the toxicity threshold."""
    return run_replay(
        moderator_alerts.early_warnings_job, _read_comment_messages(spark, data_dir)
    )


def repeat_offenders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users with three or more toxic comments within a day."""
    return run_replay(
        moderator_alerts.repeat_offenders_job, read_comments(spark, data_dir)
    )


def comment_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each comment's latest text and score, handling retries and edits, and return the table."""
    scores = Workspace(spark, "comment-scores").keyed_table(
        "scores", **toxicity.COMMENT_SCORE_TABLE_OPTIONS
    )
    replay = Replay(spark, slices=3)
    replay.play(
        toxicity.comment_scores_job(
            replay.stream(_read_comment_messages(spark, data_dir)),
            scores,
            replay.settings,
        )
    )
    output_columns = [
        "event_id",
        "message_id",
        "user_id",
        "post_id",
        "comment_text",
        "toxicity_score",
        "toxic",
    ]
    return scores.read().select(*output_columns)


def comment_event_matching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment interaction to its text's toxicity result, with nulls if no text arrived."""
    replay = Replay(spark)
    output = Workspace(spark, "comment-matching").table("matches")
    interactions = replay.stream(read_table(spark, data_dir, "interaction_messages"))
    replay.play(
        comment_matching_job(
            interactions,
            replay.stream(_read_comment_messages(spark, data_dir)),
            output,
            replay.settings,
        )
    )
    return output.read()


def _read_comment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_messages")
