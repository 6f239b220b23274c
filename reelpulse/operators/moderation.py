"""Moderation reports: the review queue, the dashboard and the creator scorecard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    try_divide,
    when,
)

from reelpulse.functions.times import utc_date
from reelpulse.operators.catalog import get_latest_details, with_details
from reelpulse.operators.rows import union_all
from reelpulse.operators.scoring import (
    KEYWORD_SCORER,
    Scorer,
    filter_toxic,
    score_comments,
)
from reelpulse.operators.toxicity import comment_counts
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import first_per_key, top_n_per_key


def build_review_queue(
    comments: DataFrame,
    reviews: DataFrame,
    scorer: Scorer = KEYWORD_SCORER,
    daily_limit: int = 50,
) -> DataFrame:
    """Rank each day's most toxic comments that have no review verdict, using the latest version of each."""
    latest = first_per_key(
        comments,
        ["event_id"],
        [desc("publish_time"), desc("comment_text"), desc("post_id")],
    )
    reviewed_ids = (
        reviews.filter(col("is_toxic").isNotNull()).select("event_id").distinct()
    )
    pending = (
        filter_toxic(score_comments(latest, scorer))
        .join(reviewed_ids, "event_id", "left_anti")
        .withColumn("queue_date", utc_date(col("publish_time")))
    )
    priority_order = [desc("toxicity_score"), "publish_time", "event_id"]
    queue = top_n_per_key(
        pending, ["queue_date"], priority_order, daily_limit, "queue_rank"
    )
    return queue.select(
        "queue_date", "queue_rank", "event_id", "post_id", "toxicity_score"
    )


def dashboard(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up toxicity by day, category and language. ``grain`` is the number of dimensions a row is grouped by."""
    dimensions = ["publish_date", "category", "lang_code"]
    offender = when(col("toxic"), col("user_id")).alias("offender")
    post_metrics = scored.groupBy(
        "post_id", utc_date(col("publish_time")).alias("publish_date"), offender
    ).agg(
        *comment_counts(),
        F.sum("toxicity_score").alias("score_sum"),
        count("toxicity_score").alias("scores")
    )
    total_count = F.sum("total_comments")
    toxic_count = F.sum("toxic_comments")
    totals = (
        with_details(post_metrics, get_latest_details(catalog))
        .fillna("unknown", ["category", "lang_code"])
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("grain"),
            total_count.alias("total_comments"),
            toxic_count.alias("toxic_comments"),
            (toxic_count / total_count).alias("toxicity_ratio"),
            count_distinct("offender").alias("toxic_users"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def build_creator_scorecard(
    interactions: DataFrame,
    scored: DataFrame,
    catalog: DataFrame,
    rules: BuzzRules = BUZZ,
) -> DataFrame:
    """Aggregate engagement and comment toxicity per creator, using the catalog to map reels to authors."""
    post_authors = (
        get_latest_details(catalog)
        .filter(col("author_id").isNotNull())
        .select("post_id", "author_id")
    )
    engagement = interactions.select(
        col("reel_id").alias("post_id"),
        "actor_id",
        rules.is_quality().alias("is_quality"),
    )
    comment_metrics = scored.groupBy("post_id").agg(*comment_counts())
    facts = skew_join(
        union_all([engagement, comment_metrics]), post_authors, ["post_id"]
    )
    total_count, toxic_count = (
        coalesce(F.sum(name), lit(0)) for name in ("total_comments", "toxic_comments")
    )
    return (
        union_all([facts, post_authors.withColumn("is_reel", lit(True))])
        .groupBy("author_id")
        .agg(
            count("is_reel").alias("reels"),
            count("is_quality").alias("interactions"),
            count_if("is_quality").alias("quality_interactions"),
            count_distinct("actor_id").alias("audience"),
            total_count.alias("total_comments"),
            toxic_count.alias("toxic_comments"),
            try_divide(toxic_count, total_count).alias("toxicity_ratio"),
        )
    )
