"""Batch buzz queries over the interaction archive and the stored friend graph."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.batch.backfills import backfill_buzz
from reelpulse.operators import buzz, buzz_reports
from reelpulse.operators.cooldown import apply_cooldown
from reelpulse.operators.fan_out import activity_feed
from reelpulse.plans.workspace import Workspace, stored
from reelpulse.sources.datasets import (
    read_edges,
    read_interactions,
    read_quality_events,
    read_stored_links,
)


def buzz_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all notifications from the archive, each timestamped with its triggering event's time."""
    output = Workspace(spark, "buzz-backfill").table("notifications")
    backfill_buzz(
        read_interactions(spark, data_dir), read_edges(spark, data_dir), output
    )
    return output.read()


def quality_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived interactions that count towards buzz: comments, and likes with enough watch time."""
    return read_quality_events(spark, data_dir)


def friend_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each viewer's feed of their friends' comments and likes with enough watch time."""
    return stored(
        activity_feed(
            read_quality_events(spark, data_dir), read_edges(spark, data_dir)
        ),
        "activity-feed",
    )


def buzz_distinct_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications based on distinct friend counts rather than interaction counts."""
    return buzz.distinct_friend_notifications(
        read_quality_events(spark, data_dir), read_stored_links(spark, data_dir)
    )


def buzz_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notification per session of activity by multiple friends, with its actual start and end times."""
    return buzz.sessions(
        read_quality_events(spark, data_dir), read_stored_links(spark, data_dir)
    )


def buzz_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour windows, sliding by 15 minutes, in which several of a viewer's friends engaged with a reel."""
    return buzz.sliding_windows(
        read_quality_events(spark, data_dir), read_stored_links(spark, data_dir)
    )


def buzz_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit notifications to one per viewer per hour, and count how many each one suppresses."""
    return apply_cooldown(
        buzz.event_time_steps(
            read_quality_events(spark, data_dir), read_stored_links(spark, data_dir)
        )
    )


def viewer_top_buzz_reels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's top five unseen reels, ranked by the number of friends who engaged."""
    return buzz_reports.top_unseen_reels(
        read_interactions(spark, data_dir), read_stored_links(spark, data_dir)
    )


def buzz_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reel's conversion from a viewer's first alert to a visit within one day."""
    outcomes = buzz_reports.alert_outcomes(
        read_interactions(spark, data_dir), read_stored_links(spark, data_dir)
    )
    return buzz_reports.conversion_rates(outcomes)


def buzz_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notifications that alternative watch-time and count thresholds would produce."""
    return buzz_reports.threshold_sweep(
        read_interactions(spark, data_dir), read_stored_links(spark, data_dir)
    )


def reel_friend_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reel's engaged users and estimate the viewers reached through them."""
    return buzz_reports.friend_reach(
        read_quality_events(spark, data_dir), read_edges(spark, data_dir)
    )


def buzz_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reel's propagation cascades through the friend graph."""
    return buzz_reports.cascades(
        read_quality_events(spark, data_dir), read_stored_links(spark, data_dir)
    )
