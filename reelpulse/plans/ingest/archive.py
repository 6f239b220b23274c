"""Batch queries that decode, audit, merge and export stored data."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.batch import merges
from reelpulse.operators import audit, messages
from reelpulse.plans.workspace import Workspace
from reelpulse.scaling.sizes import repartition_if_small
from reelpulse.schemas import COMMENT_SCHEMA, INTERACTION_SCHEMA
from reelpulse.sinks import exports
from reelpulse.sources.datasets import (
    read_comments,
    read_feeds,
    read_interactions,
    read_table,
)
from reelpulse.sources.uploads import load_uploads


def decode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the interaction messages that match the schema into typed events."""
    return messages.decode(
        repartition_if_small(read_table(spark, data_dir, "interaction_messages")),
        INTERACTION_SCHEMA,
    )


def decode_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the comment messages that match the schema into typed comments."""
    return messages.decode(
        repartition_if_small(read_table(spark, data_dir, "comment_messages")),
        COMMENT_SCHEMA,
    )


def load_interaction_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid interactions from the uploaded JSON array files and quarantine the rest."""
    quarantine = Workspace(spark, "uploads").table("quarantine")
    return load_uploads(
        spark,
        read_table(spark, data_dir, "interaction_dumps"),
        INTERACTION_SCHEMA,
        quarantine,
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each feed to detect schema drift."""
    return messages.profile_fields(
        {
            feed: repartition_if_small(df)
            for feed, df in read_feeds(spark, data_dir).items()
        }
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected comment message, with parsed values if fixing its envelope or spelling recovers it."""
    workspace = Workspace(spark, "dead-letter-replay")
    accepted_table = workspace.table("accepted")
    dead_letter_table = workspace.table("dead-letters")
    comments = merges.parse_feed_with_dead_letters(
        read_table(spark, data_dir, "comment_messages"),
        COMMENT_SCHEMA,
        dead_letter_table,
        "feed",
    )
    accepted_table.replace(comments, "feed")
    return merges.replay_dead_letters(dead_letter_table, accepted_table).drop(
        "publish_time"
    )


def interaction_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the archive and return one current row per event."""
    workspace = Workspace(spark, "archive-merge")
    target = workspace.keyed_table("events", ["event_id"])
    merges.initialize_archive_table(
        read_table(spark, data_dir, "reel_interactions"),
        target,
        workspace.table("incomplete-rows"),
    )
    merges.merge_feed(
        read_table(spark, data_dir, "interaction_messages"),
        target,
        workspace.table("dead-letters"),
    )
    return target.read()


def export_interactions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the interaction archive as JSON Lines partitioned by day, and read it back."""
    path = Workspace(spark, "interaction-export").path("days")
    exports.write_daily_json(
        read_interactions(spark, data_dir), INTERACTION_SCHEMA, path
    )
    return exports.read_daily_json(spark, INTERACTION_SCHEMA, path)


def export_comments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export archived comments as message payloads for the toxicity job, and return the payloads."""
    path = Workspace(spark, "comment-export").path("payloads")
    encoded = exports.write_payloads(
        read_comments(spark, data_dir), COMMENT_SCHEMA, path
    )
    return encoded.select("event_id", "publish_time", "payload")


def archive_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty and padded strings, and distinct values per column of the archives and the graph."""
    table_names = ("reel_interactions", "post_comments", "friend_edges")
    return audit.audit_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs in the interaction archive and the fields in which the duplicates differ."""
    return audit.find_event_id_conflicts(
        read_table(spark, data_dir, "reel_interactions")
    )
