"""Toxicity scoring for comments.

A scorer is any function that adds ``toxicity_score`` to a DataFrame with ``comment_text``. Every job
accepts one, so keyword scoring can be swapped for a term table, a Pandas UDF or a trained model.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, size, trim

from reelpulse.functions import text
from reelpulse.functions.terms import find_terms
from reelpulse.operators.rows import computed_once
from reelpulse.rules import TOXICITY, ToxicityRules

Scorer = Callable[[DataFrame], DataFrame]

# Standard deviation of the noise that models the keyword scorer's uncertainty.
UNCERTAINTY = 0.1


@dataclass(frozen=True)
class KeywordScorer:
    """Scores text based on keywords, uppercase letters and exclamation marks.

    A nonzero ``noise_sd`` adds Gaussian ``noise`` derived deterministically from ``event_id`` and ``seed``,
    so replays and task retries produce the same scores.
    """

    keywords: Sequence[str] = text.KEYWORDS
    weights: text.ScoreWeights = text.WEIGHTS
    noise_sd: float = 0.0
    seed: int = 42

    def __call__(self, comments: DataFrame) -> DataFrame:
        hits = text.keyword_hits(col("lowered_text"), self.keywords)
        scored = _with_base_score(_with_lowered_text(comments), hits, self.weights)
        if not self.noise_sd:
            return scored.withColumn("toxicity_score", text.clamp(col("base_score")))
        noisy = scored.withColumn(
            "noise", text.stable_gaussian(col("event_id"), self.seed) * self.noise_sd
        )
        return noisy.withColumn(
            "toxicity_score", text.clamp(col("base_score") + col("noise"))
        )


class LexiconScorer:
    """Scores text like ``KeywordScorer`` using a table of literal terms, and adds ``matched_terms``.

    The manually curated terms are read once and embedded in the plan as a single trie-based regex. This avoids a
    shuffle, supports batch and streaming input, and costs about the same per text regardless of the term count.
    """

    def __init__(
        self, term_table: DataFrame, weights: text.ScoreWeights = text.WEIGHTS
    ):
        self._terms = clean_terms(term_table).toArrow()["term"].to_pylist()
        self._weights = weights

    def __call__(self, comments: DataFrame) -> DataFrame:
        matched = _with_lowered_text(comments).withColumn(
            "matched_terms", find_terms(col("lowered_text"), self._terms)
        )
        scored = _with_base_score(matched, size("matched_terms"), self._weights)
        return scored.withColumn("toxicity_score", text.clamp(col("base_score")))


def make_column_scorer(score_fn: Callable[[Column], Column]) -> Scorer:
    """Create a scorer from a function of the text column, such as a Pandas UDF."""
    return lambda comments: comments.withColumn(
        "toxicity_score", score_fn(col("comment_text"))
    )


KEYWORD_SCORER = KeywordScorer()


def score_comments(
    comments: DataFrame,
    scorer: Scorer = KEYWORD_SCORER,
    rules: ToxicityRules = TOXICITY,
) -> DataFrame:
    """Add the scorer's columns and the ``toxic`` flag."""
    return scorer(comments).withColumn("toxic", rules.is_toxic(col("toxicity_score")))


def filter_toxic(scored: DataFrame) -> DataFrame:
    """Filter the output of ``score_comments`` to toxic rows without recomputing their scores."""
    return computed_once(scored, "toxic").where("toxic")


def clean_terms(term_table: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate the terms, dropping empty ones."""
    return (
        term_table.select(lower(trim("term")).alias("term"))
        .where(col("term") != "")
        .distinct()
    )


def _with_lowered_text(comments: DataFrame) -> DataFrame:
    return comments.withColumn("lowered_text", lower("comment_text"))


def _with_base_score(
    comments: DataFrame, hits: Column, weights: text.ScoreWeights
) -> DataFrame:
    signals = comments.withColumns(
        {"keyword_hits": hits, **text.style_signals(col("comment_text"))}
    )
    return signals.withColumn("base_score", weights.base_score(col("keyword_hits")))
