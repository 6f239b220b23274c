"""Scores, alerts and moderation reports computed from the comment archive."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.batch.backfills import backfill_toxicity
from reelpulse.batch.merges import reconcile_alerts
from reelpulse.batch.reports import refresh_dashboard
from reelpulse.operators import calibration, lateness, moderation, raids, toxicity
from reelpulse.operators.catalog import with_details_as_of_publish
from reelpulse.operators.scoring import (
    UNCERTAINTY,
    KeywordScorer,
    LexiconScorer,
    score_comments,
)
from reelpulse.plans.workspace import Workspace
from reelpulse.scaling.sizes import repartition_if_small
from reelpulse.sources.datasets import (
    read_comments,
    read_edges,
    read_interactions,
    read_scored_comments,
    read_table,
)


def comment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's keyword score and verdict, with the underlying features."""
    return read_scored_comments(spark, data_dir).select(
        "event_id",
        "post_id",
        "keyword_hits",
        "text_length",
        "capitals",
        "exclamations",
        "toxicity_score",
        "toxic",
    )


def comment_scores_noisy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment with deterministic Gaussian noise that models the scorer's uncertainty."""
    scored = read_scored_comments(spark, data_dir, KeywordScorer(noise_sd=UNCERTAINTY))
    return scored.select("event_id", "base_score", "noise", "toxicity_score", "toxic")


def lexicon_comment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment with the moderation lexicon, including the built-in keyword verdict for comparison."""
    keyword_scored = score_comments(
        repartition_if_small(read_comments(spark, data_dir))
    ).withColumnRenamed("toxic", "keyword_toxic")
    scored = score_comments(
        keyword_scored, LexiconScorer(read_table(spark, data_dir, "moderation_terms"))
    )
    renamed = scored.withColumnsRenamed(
        {"toxicity_score": "lexicon_score", "toxic": "lexicon_toxic"}
    )
    return renamed.select(
        "event_id", "matched_terms", "lexicon_score", "lexicon_toxic", "keyword_toxic"
    )


def post_window_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's verdict for every post and window in the archive, flagged or not."""
    windows = toxicity.aggregate_publish_time_windows(
        read_scored_comments(spark, data_dir)
    )
    return windows.select("post_id", "bucket_start", *toxicity.VERDICT_COLUMNS)


def toxicity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all alerts from the archive using event-time windows."""
    output = Workspace(spark, "toxicity-backfill").table("alerts")
    backfill_toxicity(read_comments(spark, data_dir), output)
    return output.read()


def toxicity_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and retractions that late-arriving comments cause in a table of on-time alerts."""
    scored = read_scored_comments(spark, data_dir)
    alerts = Workspace(spark, "late-corrections").keyed_table(
        "alerts", lateness.WINDOW_KEYS
    )
    alerts.start_with(lateness.aggregate_on_time_windows(scored).filter("flagged"))
    corrections = reconcile_alerts(scored, alerts)
    return corrections.select(
        *lateness.WINDOW_KEYS,
        "correction",
        "total_comments",
        "toxic_comments",
        "late_comments"
    )


def allowed_lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped comments and incorrect verdicts that each allowed-lateness setting would cause."""
    return lateness.sweep_grace_periods(read_scored_comments(spark, data_dir))


def toxicity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative score thresholds, ratio thresholds and minimum group sizes would raise."""
    return calibration.threshold_sweep(read_scored_comments(spark, data_dir))


def keyword_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keywords change verdicts and which mostly match as substrings of other words."""
    return calibration.keyword_report(read_comments(spark, data_dir))


def scorer_review_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword scorer's precision and recall at each threshold against moderator labels."""
    return calibration.precision_recall_curve(
        read_table(spark, data_dir, "comment_reviews")
    )


def toxic_term_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frequent word's lift for toxic labels, and whether it is already in the moderation lexicon."""
    reviews = read_table(spark, data_dir, "comment_reviews")
    terms = read_table(spark, data_dir, "moderation_terms")
    return calibration.toxic_word_lift(reviews, terms)


def flag_chance_under_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's verdict and its probability of being flagged given the scorer's uncertainty."""
    return calibration.flag_probabilities(read_scored_comments(spark, data_dir))


def flagged_post_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each post's consecutive flagged windows into episodes."""
    return toxicity.find_flagged_episodes(read_scored_comments(spark, data_dir))


def comment_catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to its post's catalog entry as of the comment's publish time."""
    comments = read_comments(spark, data_dir).select(
        "event_id", "post_id", "publish_time"
    )
    return with_details_as_of_publish(
        comments, read_table(spark, data_dir, "post_catalog")
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 50 most toxic unreviewed comments."""
    return moderation.build_review_queue(
        read_comments(spark, data_dir), read_table(spark, data_dir, "comment_reviews")
    )


def toxicity_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of toxicity by day, category and language, with subtotals."""
    output = Workspace(spark, "toxicity-dashboard").table("dashboard")
    refresh_dashboard(
        read_scored_comments(spark, data_dir),
        read_table(spark, data_dir, "post_catalog"),
        output,
    )
    return output.read()


def creator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each creator's reels, engagement, audience and toxicity of comments received."""
    return moderation.build_creator_scorecard(
        read_interactions(spark, data_dir),
        read_scored_comments(spark, data_dir),
        read_table(spark, data_dir, "post_catalog"),
    )


def raid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users whose toxic comments co-occur on several posts, and flag whether they are friends."""
    return raids.with_connected_flag(
        raids.partners(read_scored_comments(spark, data_dir)),
        read_edges(spark, data_dir),
    )


def raid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups in which every user forms a raid pair with at least two other members."""
    return raids.find_raid_groups(read_scored_comments(spark, data_dir))
