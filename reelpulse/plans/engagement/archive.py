"""Engagement reports from the interaction archive."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.batch.reports import SUMMARY_KEY, update_active_users
from reelpulse.operators import engagement
from reelpulse.plans.workspace import Workspace
from reelpulse.sources.datasets import read_interactions, read_quality_events


def trending_reels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten reels by engaged users over the trailing six hours."""
    return engagement.rank_trending_reels(read_quality_events(spark, data_dir))


def reel_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours in which a reel's engagement spiked relative to its previous 24 hours."""
    return engagement.detect_surges(read_quality_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's interactions with a 30-minute inactivity gap."""
    return engagement.build_user_sessions(read_interactions(spark, data_dir))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-like-to-comment funnel for each surface."""
    return engagement.compute_funnel(read_interactions(spark, data_dir))


def surface_engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic volume and quality by day, surface and event type, with all subtotals."""
    return engagement.build_surface_cube(read_interactions(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    return engagement.retention(read_interactions(spark, data_dir))


def watch_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watch-time percentiles per reel and event type, with the count above the quality threshold."""
    return engagement.watch_time_percentiles(read_interactions(spark, data_dir))


def rolling_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users per surface from stored daily sketches."""
    summaries = Workspace(spark, "active-users").keyed_table("summaries", SUMMARY_KEY)
    return update_active_users(read_interactions(spark, data_dir), summaries)
