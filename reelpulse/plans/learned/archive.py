"""Models trained and applied on a time-based train/test split of the archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from reelpulse.functions.times import DAY_MS, epoch_ms
from reelpulse.models import recommendations, response, segments, toxicity
from reelpulse.operators.scoring import score_comments
from reelpulse.plans.workspace import Workspace
from reelpulse.scaling.joins import force_shuffle_join
from reelpulse.sinks.outputs import RoutingSink
from reelpulse.sources.datasets import (
    read_comments,
    read_interactions,
    read_quality_events,
    read_stored_links,
    read_table,
)
from reelpulse.streaming.replay import Replay
from reelpulse.streaming.toxicity import window_verdicts_job

# Train/test cutoff: models train only on data available before this time.
TEST_START = "2025-03-13T00:00Z"


def toxicity_classifier(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """Return the classifier's predictions on test-set reviews, with moderator labels and keyword verdicts."""
    reviews = read_table(spark, data_dir, "comment_reviews")
    scorer = _train_scorer(reviews, test_start, Workspace(spark, "toxicity-model"))
    test_reviews = reviews.filter(
        (unix_millis("reviewed_at") >= epoch_ms(test_start))
        & col("comment_text").isNotNull()
    )
    keyword_scored = score_comments(test_reviews).select(
        *test_reviews.columns, col("toxic").alias("keyword_toxic")
    )
    return score_comments(keyword_scored, scorer).select(
        "review_id",
        "is_toxic",
        "keyword_toxic",
        col("toxicity_score").alias("toxicity_probability"),
        col("toxic").alias("predicted_toxic"),
    )


def model_toxicity_stream(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """Run the streaming toxicity job with the trained classifier and return every window's verdict."""
    workspace = Workspace(spark, "model-toxicity")
    scorer = _train_scorer(
        read_table(spark, data_dir, "comment_reviews"), test_start, workspace
    )
    windows_table = workspace.table("windows")
    sink = RoutingSink(
        (lit(True), windows_table), (col("flagged"), workspace.table("alerts"))
    )
    replay = Replay(spark)
    comments = replay.stream(read_comments(spark, data_dir))
    replay.play(window_verdicts_job(comments, sink, replay.settings, scorer=scorer))
    return windows_table.read()


def buzz_response_model(
    spark: SparkSession, data_dir: str, test_start: str = TEST_START
) -> DataFrame:
    """For each first alert in the test set, predict the probability that the viewer opens the reel within a day.

    Training data ends a day before ``test_start`` to avoid leakage, as an alert's label takes a day to be known.
    """
    alerts = response.build_training_examples(
        read_interactions(spark, data_dir), read_stored_links(spark, data_dir)
    )
    model_path = Workspace(spark, "response-model").path("model")
    test_start_ms = epoch_ms(test_start)
    response.train(alerts.filter(col("alert_ms") < test_start_ms - DAY_MS), model_path)
    return response.predict(alerts.filter(col("alert_ms") >= test_start_ms), model_path)


def reel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten reels per regular user, holding out their latest reel and returning it for hit-rate evaluation."""
    engagements = recommendations.first_engagements(
        read_quality_events(spark, data_dir)
    )
    history, held_out = recommendations.hold_out_latest(engagements)
    recommended_reels = recommendations.recommend(
        history, read_stored_links(spark, data_dir), held_out
    )
    return recommended_reels.join(
        force_shuffle_join(held_out.withColumnRenamed("reel_id", "held_out_reel")),
        "user_id",
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's viewing features and assign the user to one of six segments."""
    return segments.segment_users(read_interactions(spark, data_dir))


def _train_scorer(
    reviews: DataFrame, test_start: str, workspace: Workspace
) -> toxicity.ModelScorer:
    model_path = workspace.path("model")
    toxicity.train(
        reviews.filter(unix_millis("reviewed_at") < epoch_ms(test_start)), model_path
    )
    return toxicity.ModelScorer(model_path)
