"""Streaming engagement jobs, run on a replay of the interaction archive."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.plans.workspace import run_replay
from reelpulse.sources.datasets import read_interactions
from reelpulse.streaming import monitoring


def reel_engagement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each reel's views, likes, comments, actors and watch time per five-minute window."""
    interactions = read_interactions(spark, data_dir).drop(
        "event_id", "event_timestamp", "author_id", "surface"
    )
    return run_replay(monitoring.reel_engagement_job, interactions)


def hot_reels_stream_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter reels (about 1% or more of a day's interactions) in constant memory."""
    interactions = read_interactions(spark, data_dir).select("reel_id", "publish_time")
    return run_replay(monitoring.hot_reels_job, interactions)
