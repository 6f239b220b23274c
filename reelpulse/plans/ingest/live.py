"""Streaming jobs that clean and monitor the feeds, run on a replay of stored data."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelpulse.plans.workspace import Workspace, run_replay
from reelpulse.sources.datasets import (
    read_comments,
    read_feeds,
    read_interactions,
    read_table,
)
from reelpulse.streaming import intake, monitoring
from reelpulse.streaming.replay import Replay
from reelpulse.streaming.runtime import Job


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table for both feeds, with each message's original payload and rejection reason."""
    rejected = _replay_feeds(
        spark, intake.dead_letters_job, read_feeds(spark, data_dir)
    )
    return rejected.select("feed", "message_id", "payload", "bad_fields", "reason")


def dedupe_interactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate interactions, dropping broker redeliveries and producer retries."""
    return run_replay(
        intake.deduplication_job, read_table(spark, data_dir, "interaction_messages")
    )


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's hourly volume, redeliveries and rejected messages."""
    return _replay_feeds(spark, monitoring.feed_health_job, read_feeds(spark, data_dir))


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the lag from event time to publish time for interactions and comments."""
    archives = {
        "interactions": read_interactions(spark, data_dir),
        "comments": read_comments(spark, data_dir),
    }
    timestamps_by_feed = {
        feed: df.select("publish_time", "event_timestamp")
        for feed, df in archives.items()
    }
    return _replay_feeds(spark, monitoring.delivery_lag_job, timestamps_by_feed)


def _replay_feeds(
    spark: SparkSession, job_factory: Callable[..., Job], feeds: Mapping[str, DataFrame]
) -> DataFrame:
    replay = Replay(spark)
    output = Workspace(spark, job_factory.__name__).table("output")
    replay.play(
        job_factory(
            {feed: replay.stream(df) for feed, df in feeds.items()},
            output,
            replay.settings,
        )
    )
    return output.read()
