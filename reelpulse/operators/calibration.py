"""Reports for tuning the toxicity scorer and its thresholds."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    inline_outer,
    lit,
    lower,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from reelpulse.functions import poisson_binomial, text
from reelpulse.operators.rows import explode_parameter_grid, fill_missing_settings
from reelpulse.operators.scoring import (
    KEYWORD_SCORER,
    UNCERTAINTY,
    KeywordScorer,
    Scorer,
    clean_terms,
    score_comments,
)
from reelpulse.operators.toxicity import (
    comment_counts,
    publish_window_start_ms,
    with_verdict,
)
from reelpulse.rules import TOXICITY, ToxicityRules


def filter_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews with non-null comment text and a non-null label."""
    return reviews.filter(col("comment_text").isNotNull() & col("is_toxic").isNotNull())


def threshold_sweep(
    scored_comments: DataFrame,
    rules: ToxicityRules = TOXICITY,
    score_thresholds_pct: Sequence[int] = (40, 50, 60),
    ratio_thresholds_pct: Sequence[int] = (10, 30, 50),
    min_comments: Sequence[int] = (1, 3, 10),
) -> DataFrame:
    """Compute alert volume for each combination of thresholds, shuffling the comments only once."""
    threshold_aggs = (
        struct(
            lit(threshold).alias("score_cut_pct"),
            count_if(col("toxicity_score") > threshold / 100).alias("toxic"),
        )
        for threshold in score_thresholds_pct
    )
    toxic_count = col("toxic")
    total = col("total")
    alert_volumes = (
        scored_comments.groupBy("post_id", publish_window_start_ms(rules))
        .agg(count("*").alias("total"), array(*threshold_aggs).alias("toxic_at"))
        .select("post_id", total, inline_outer("toxic_at"))
        .filter(toxic_count > 0)
        .select(
            "*",
            explode_parameter_grid(
                ratio_cut_pct=ratio_thresholds_pct, min_comments=min_comments
            ),
        )
        .filter(
            (total >= col("min_comments"))
            & (toxic_count / total > col("ratio_cut_pct") / 100)
        )
        .groupBy("score_cut_pct", "ratio_cut_pct", "min_comments")
        .agg(
            count("*").alias("flagged_windows"),
            count_distinct("post_id").alias("flagged_posts"),
            F.sum(toxic_count).alias("toxic_comments"),
        )
    )
    parameter_grid = explode_parameter_grid(
        score_cut_pct=score_thresholds_pct,
        ratio_cut_pct=ratio_thresholds_pct,
        min_comments=min_comments,
    )
    return fill_missing_settings(alert_volumes, parameter_grid)


def keyword_report(
    comments: DataFrame,
    scorer: KeywordScorer = KEYWORD_SCORER,
    rules: ToxicityRules = TOXICITY,
) -> DataFrame:
    """Count, per keyword, the comments that contain it, match it as a whole word, or would not be toxic without it."""
    lowered_text = col("lowered_text")

    def match_keyword(keyword: str) -> Column:
        is_whole_word = lowered_text.rlike(
            rf"(?<![\p{{L}}\p{{Nd}}]){re.escape(keyword)}(?![\p{{L}}\p{{Nd}}])"
        )
        return when(
            lowered_text.contains(keyword),
            struct(lit(keyword).alias("keyword"), is_whole_word.alias("alone")),
        )

    is_toxic_without_keyword = rules.is_toxic(
        text.clamp(scorer.weights.base_score(col("keyword_hits") - 1))
    )
    keyword_counts = (
        score_comments(comments, scorer, rules)
        .select(
            "toxic",
            (col("toxic") & ~is_toxic_without_keyword).alias("decisive"),
            lowered_text,
        )
        .select(
            "toxic", "decisive", inline(array(*map(match_keyword, scorer.keywords)))
        )
        .filter(col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(
            count("*").alias("hit_comments"),
            count_if("alone").alias("whole_word_comments"),
            count_if("toxic").alias("toxic_comments"),
            count_if("decisive").alias("decisive_comments"),
        )
    )
    return fill_missing_settings(
        keyword_counts, explode_parameter_grid(keyword=scorer.keywords)
    )


def precision_recall_curve(
    reviews: DataFrame,
    scorer: Scorer = KEYWORD_SCORER,
    thresholds_pct: Sequence[int] = range(0, 101, 5),
) -> DataFrame:
    """Compute the scorer's precision and recall against moderator labels at each threshold."""
    predicted = coalesce(col("toxicity_score") > col("cut_pct") / 100, lit(False))
    actual = col("is_toxic")
    true_positives = col("true_positives")
    confusion_matrix = (
        scorer(filter_labelled_reviews(reviews))
        .select(
            "toxicity_score", actual, explode_parameter_grid(cut_pct=thresholds_pct)
        )
        .groupBy("cut_pct")
        .agg(
            count_if(predicted & actual).alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & actual).alias("false_negatives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
        )
    )
    rate_columns = {
        "precision_rate": try_divide(
            true_positives, true_positives + col("false_positives")
        ),
        "recall_rate": try_divide(
            true_positives, true_positives + col("false_negatives")
        ),
    }
    return fill_missing_settings(
        confusion_matrix, explode_parameter_grid(cut_pct=thresholds_pct)
    ).withColumns(rate_columns)


def toxic_word_lift(
    reviews: DataFrame, term_table: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Compute each word's lift in toxic versus clean reviews, and whether it is listed in ``term_table``.

    ``lift`` is the ratio of the word's document frequencies in the two classes, with add-one smoothing.
    """
    labelled_reviews = filter_labelled_reviews(reviews)
    label_counts = [
        count_if("is_toxic").alias("toxic_reviews"),
        count_if(~col("is_toxic")).alias("clean_reviews"),
    ]
    total_toxic, total_clean = labelled_reviews.select(*label_counts).first()
    lift = ((col("toxic_reviews") + 1) / (total_toxic + 2)) / (
        (col("clean_reviews") + 1) / (total_clean + 2)
    )
    return (
        labelled_reviews.select(
            "is_toxic",
            explode(array_distinct(text.words(lower("comment_text")))).alias("word"),
        )
        .groupBy("word")
        .agg(*label_counts)
        .filter(col("toxic_reviews") + col("clean_reviews") >= min_reviews)
        .join(clean_terms(term_table), col("word") == col("term"), "left")
        .select(
            "word",
            "toxic_reviews",
            "clean_reviews",
            lift.alias("lift"),
            col("term").isNotNull().alias("listed"),
        )
    )


def flag_probabilities(
    scored_comments: DataFrame,
    rules: ToxicityRules = TOXICITY,
    noise_sd: float = UNCERTAINTY,
) -> DataFrame:
    """Compute each window's probability of being flagged under independent Gaussian noise on ``base_score``."""
    toxic_probability = coalesce(poisson_binomial.normal_cdf(col("margin")), lit(0.0))
    total = col("total_comments")
    lower_bound = floor(total * rules.ratio_cut)
    min_toxic_count = coalesce(
        *(
            when(rules.is_flagged(lower_bound + offset, total), lower_bound + offset)
            for offset in range(3)
        )
    )
    windows = (
        scored_comments.withColumn(
            "margin", (col("base_score") - rules.score_cut) / noise_sd
        )
        .withColumn("toxic_chance", toxic_probability)
        .groupBy("post_id", publish_window_start_ms(rules))
        .agg(*comment_counts(), *poisson_binomial.summary("toxic_chance"))
    )
    return (
        with_verdict(windows, rules)
        .withColumn("needed", min_toxic_count)
        .select(
            "post_id",
            timestamp_millis("bucket_start_ms").alias("bucket_start"),
            total,
            "flagged",
            poisson_binomial.probability_at_least("needed").alias("flag_chance"),
        )
    )
