"""Tests for comment scorers. All comment texts are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, pandas_udf, sequence

from reelpulse.functions import poisson_binomial
from reelpulse.functions.text import KEYWORDS
from reelpulse.operators.scoring import (
    KeywordScorer,
    LexiconScorer,
    make_column_scorer,
    score_comments,
)
from tests.helpers import assert_same_rows, to_multiset, create_dataframe


def comments(spark, texts):
    rows = [(f"e{index}", text) for index, text in enumerate(texts)]
    return create_dataframe(spark, rows, "event_id string, comment_text string")


def test_keyword_scorer_boundary_cases(spark):
    all_keywords = " ".join(KEYWORDS)
    expected = [
        ("", 0, 0, 0, 0, None, False),
        ("awful trash", 2, 11, 0, 0, 0.5, False),
        ("awful trash!", 2, 12, 0, 1, 0.5 + 0.1 / 12, True),
        ("skill diet whatever", 3, 19, 0, 0, 0.6, True),
        ("hate hate hate", 1, 14, 0, 0, 0.4, False),
        ("HATE", 1, 4, 4, 0, 0.6, True),
        ("WOW!", 0, 4, 3, 1, 0.175, False),
        ("É😀", 0, 3, 1, 0, 0.2 / 3, False),
        ("Ⓐ𝐀ǅ", 0, 4, 1, 0, 0.05, False),
        (all_keywords, 14, len(all_keywords), 0, 0, 1.0, True),
        (" " * 99_995 + "loser", 1, 100_000, 0, 0, 0.4, False),
    ]
    scored_df = score_comments(comments(spark, [row[0] for row in expected]))
    feature_columns = ["keyword_hits", "text_length", "capitals", "exclamations"]
    assert_same_rows(
        scored_df.select("comment_text", *feature_columns, "toxicity_score", "toxic"),
        expected,
    )


def test_noise_depends_on_seed_not_partitioning(spark):
    def collect_noise(seed, num_partitions):
        comments_df = comments(spark, ["awful"] * 50).repartition(num_partitions)
        return to_multiset(
            KeywordScorer(noise_sd=0.1, seed=seed)(comments_df).select(
                "event_id", "noise"
            )
        )

    assert collect_noise(1, 1) == collect_noise(1, 5)
    assert not collect_noise(1, 1) & collect_noise(2, 1)


def test_lexicon_scorer_matches_all_terms_literally(spark):
    rng = random.Random(2)

    def generate_text(max_length):
        return "".join(rng.choices("aab.*\\( \n😀", k=rng.randint(0, max_length)))

    terms = [generate_text(7) for _ in range(150)]
    texts = [generate_text(40).upper() for _ in range(200)]
    lexicon_df = create_dataframe(
        spark, [(None,), *((term.upper(),) for term in terms)], "term string"
    )
    scored_df = LexiconScorer(lexicon_df)(comments(spark, texts))
    normalized_terms = sorted({term.strip(" ") for term in terms} - {""})
    expected = [
        (text, [term for term in normalized_terms if term in text.lower()])
        for text in texts
    ]
    assert_same_rows(scored_df.select("comment_text", "matched_terms"), expected)


def test_column_scorer_accepts_pandas_udf(spark):
    @pandas_udf("double")
    def score_by_length(texts: pd.Series) -> pd.Series:
        return texts.str.len() / 10

    scored_df = score_comments(
        comments(spark, ["short", "longer"]), make_column_scorer(score_by_length)
    )
    assert_same_rows(
        scored_df.select("toxicity_score", "toxic"), [(0.5, False), (0.6, True)]
    )


def test_poisson_binomial_tail_probability_is_accurate_across_group_sizes(spark):
    rng = np.random.default_rng(3)
    beta_shapes = [(1, 1), (0.05, 0.05), (0.1, 5), (5, 0.1)]
    probs_by_group = [
        rng.beta(*shape, size)
        for size in (1, 2, 10, 40, 100, 150, 1000, 3000)
        for shape in beta_shapes
    ]
    trials_df = create_dataframe(
        spark,
        [(group, p) for group, probs in enumerate(probs_by_group) for p in probs],
        "group int, p double",
    )
    summary_df = trials_df.groupBy("group").agg(
        floor(F.sum("p")).alias("mean"), *poisson_binomial.summary("p")
    )
    thresholds_df = summary_df.withColumn(
        "needed", explode(sequence(col("mean") - 20, col("mean") + 20))
    )

    exact_pmfs = []
    for probs in probs_by_group:
        exact_pmfs.append(np.ones(1))
        for p in probs:
            exact_pmfs[-1] = np.convolve(exact_pmfs[-1], [1 - p, p])
    for group, min_successes, estimate in to_multiset(
        thresholds_df.select(
            "group", "needed", poisson_binomial.probability_at_least("needed")
        )
    ):
        assert estimate == pytest.approx(
            exact_pmfs[group][max(min_successes, 0) :].sum(), abs=0.002
        )
