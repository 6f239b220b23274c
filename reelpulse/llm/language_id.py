"""Word-level language identification with a conditional random field (CRF), including code-switched text."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelpulse.llm.arrays import (
    list_column,
    lengths_to_offsets,
    run_start_mask,
    expand_ranges,
    offsets_to_row_indices,
    run_offsets,
    struct_column,
)
from reelpulse.llm.crf import Posterior
from reelpulse.llm.tasks import make_batch_udf, sanitize_utf8, with_computed_columns
from reelpulse.llm.word_features import HASHED_FEATURES, Words
from reelpulse.scaling.joins import unique_column_name

UNDETERMINED = "und"

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "lang_spans": pa.list_(_SPAN_TYPE),
    }
)
_SCHEMA = from_arrow_type(_PREDICTION_TYPE).simpleString()
_LEARNING_RATE = 0.15
_WORDS_PER_STEP = 2048
_MIN_STEPS = 60
_SAMPLE_HASH_RANGE = 1 << 62

# Probability that a word belongs to a known language when none of its letters appear in the training sample.
_UNSEEN_LETTERS_PROBABILITY = 0.01

# Every word has a score for every language, so the prediction batch size shrinks as the language count grows.
_BYTES_TIMES_LANGUAGES_AT_ONCE = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    At most ``max_per_language`` documents per language and ``max_documents`` in total are sampled by text hash.
    Each contributes one excerpt of at most ``excerpt_chars``. Labels are document-level, so the excerpts are
    spliced into synthetic code-switched sequences, split every ``mean_run_words`` words on average.
    """

    max_per_language: int = 500
    max_documents: int = 10_000
    excerpt_chars: int = 1000
    mean_run_words: int = 25
    epochs: int = 1


@dataclass(frozen=True)
class LanguageIdentifier:
    """A CRF with per-language word feature ``weights`` and scores for ``transitions`` between languages.

    A CRF must assign a language to every word, and would be overconfident on scripts not seen in training. Words
    with no letter in the training ``alphabet`` are therefore heavily down-weighted for all languages.
    """

    languages: list[str]
    alphabet: np.ndarray
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        text: str = "text",
        lang: str = "lang",
    ) -> LanguageIdentifier:
        """Train on a bounded sample of the rows with a non-null ``lang`` and at least one letter in ``text``.

        Texts are deduplicated. If no rows qualify, the identifier has no languages and always predicts ``und``.
        """
        sample = _sample_per_language(
            docs.select(sanitize_utf8(text), sanitize_utf8(lang)).toDF("text", "lang"),
            config,
        )
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        words = Words.of(sample["text"].combine_chunks())
        lexicon = np.unique(words.hashes()[np.bincount(words.kinds) > 1])
        weights = np.zeros(
            (len(languages), HASHED_FEATURES + len(lexicon) + 1), np.float32
        )
        transitions = np.zeros((len(languages),) * 2, np.float32)
        identifier = cls(
            languages.tolist(), np.unique(words.letters), lexicon, weights, transitions
        )
        if len(words.kinds):
            identifier._learn(
                words, labels[offsets_to_row_indices(words.text_offsets)], config
            )
        return identifier

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return one struct per text, with the fields described in ``identify_languages``."""
        if (
            len(texts) > 1
            and texts.nbytes * len(self.languages) > _BYTES_TIMES_LANGUAGES_AT_ONCE
        ):
            return pa.concat_arrays(
                [
                    self.predict(texts[: len(texts) // 2]),
                    self.predict(texts[len(texts) // 2 :]),
                ]
            )
        words = Words.of(texts)
        if not self.languages or not len(words.kinds):
            return pa.array(
                [{"lang_pred": UNDETERMINED, "score": 0.0, "lang_spans": []}]
                * len(texts),
                _PREDICTION_TYPE,
            )
        row_indices = offsets_to_row_indices(words.text_offsets)
        n_words = np.diff(words.text_offsets)
        scores = self._scores(*words.features(self.lexicon), words.n_kinds).take(
            words.kinds, axis=1
        )
        has_known_letter = words.uses(self.alphabet)[words.kinds]
        marginals = Posterior(
            scores * has_known_letter, self.transitions, run_start_mask(row_indices)
        ).marginals()
        marginals[:, ~has_known_letter] *= _UNSEEN_LETTERS_PROBABILITY
        lang_fractions = np.array(
            [np.bincount(row_indices, marginal, len(texts)) for marginal in marginals]
        ) / np.maximum(n_words, 1)

        lang_names = pa.array([*self.languages, UNDETERMINED])
        labels = np.where(
            has_known_letter, marginals.argmax(axis=0), len(self.languages)
        )
        span_offsets = run_offsets(row_indices, labels)
        first_words = span_offsets[:-1]
        last_words = span_offsets[1:] - 1
        spans = struct_column(
            start=words.starts[first_words],
            end=words.ends[last_words],
            lang=lang_names.take(labels[first_words]),
        )
        return struct_column(
            lang_pred=lang_names.take(
                np.where(
                    n_words > 0, lang_fractions.argmax(axis=0), len(self.languages)
                )
            ),
            score=lang_fractions.max(axis=0).clip(0, 1),
            lang_spans=list_column(
                spans, span_offsets.searchsorted(words.text_offsets)
            ),
        ).cast(_PREDICTION_TYPE)

    def _scores(
        self, word_indices: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        return np.array(
            [
                np.bincount(word_indices, weights[features], n_words)
                for weights in self.weights
            ],
            np.float32,
        )

    def _learn(self, words: Words, labels: np.ndarray, config: TrainingConfig) -> None:
        """Maximize the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
        word_indices, features = words.features(self.lexicon)
        features = features[np.argsort(word_indices, kind="stable")]
        counts = np.bincount(word_indices)
        feature_offsets = lengths_to_offsets(counts)
        rng = np.random.default_rng(0)
        steps_per_epoch = len(labels) // _WORDS_PER_STEP + 1
        parameters = self.weights, self.transitions
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(max(config.epochs, _MIN_STEPS // steps_per_epoch)):
            for sequence in np.array_split(
                _shuffle_word_runs(words.text_offsets, config.mean_run_words, rng),
                steps_per_epoch,
            ):
                word_types = words.kinds[sequence]
                active_features = features[
                    expand_ranges(feature_offsets[word_types], counts[word_types])
                ]
                gradients = self._gradients(
                    offsets_to_row_indices(lengths_to_offsets(counts[word_types])),
                    active_features,
                    labels[sequence],
                )
                for parameter, accumulator, gradient in zip(
                    parameters, accumulators, gradients
                ):
                    accumulator += gradient * gradient
                    parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)

    def _gradients(
        self, word_indices: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients for one sequence: observed minus expected counts."""
        scores = self._scores(word_indices, features, len(labels))
        posterior = Posterior(scores, self.transitions, np.arange(len(labels)) == 0)
        observed = np.eye(len(self.languages), dtype=np.float32)[:, labels]
        errors = observed - posterior.marginals()
        grad_weights = np.array(
            [
                np.bincount(features, error[word_indices], self.weights.shape[1])
                for error in errors
            ]
        )
        return (
            grad_weights.astype(np.float32),
            observed[:, :-1] @ observed[:, 1:].T - posterior.expected_transitions(),
        )


def identify_languages(
    df: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``lang_spans`` columns, computed from the full ``text``.

    ``lang_pred`` is the language with the highest expected fraction of the words, with ties broken alphabetically,
    and ``score`` is that fraction. ``lang_spans`` are the runs of words in one language, as end-exclusive character
    offsets. A text that is null or has no letters is ``und``, with score 0 and no spans. Words in a script not seen
    in training form ``und`` spans and are heavily down-weighted. Malformed UTF-8 is read as U+FFFD. Duplicate rows
    are preserved.
    """
    return with_computed_columns(df, identifier.predict, _SCHEMA, sanitize_utf8(text))


def filter_by_language(
    df: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all known) with a ``score`` of at least ``min_score``."""
    allowed_languages = identifier.languages if languages is None else list(languages)
    temp_col = unique_column_name("_prediction", df)
    predicted = df.withColumn(
        temp_col,
        make_batch_udf(df.sparkSession, identifier.predict, _SCHEMA)(
            sanitize_utf8(text)
        ),
    )
    return predicted.where(
        col(temp_col).lang_pred.isin(allowed_languages)
        & (col(temp_col).score >= min_score)
    ).drop(temp_col)


def _sample_per_language(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample each language's lowest-hash texts, round-robin so that the overall limit preserves rare languages.

    A first pass estimates the text count per language, so the scan can filter down to about twice the sample size.
    """
    text_hash = pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE))
    labelled = docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).withColumn("draw", text_hash)
    lang_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .orderBy("lang")
        .take(config.max_documents)
    )
    thresholds = [
        2.0 * config.max_per_language / count * _SAMPLE_HASH_RANGE
        for _, count in lang_counts
    ]
    threshold_by_lang = map_from_arrays(
        lit([lang for lang, _ in lang_counts]), lit(thresholds)
    ).cast("map<string, double>")

    start = (
        col("draw") % greatest(length("text") - config.excerpt_chars + 1, lit(1)) + 1
    )
    excerpt = substring("text", start.cast("int"), config.excerpt_chars)
    excerpts = (
        labelled.where(col("draw") <= threshold_by_lang[col("lang")])
        .withColumn("text", excerpt)
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = excerpts.withColumn("turn", rank).where(
        col("turn") <= config.max_per_language
    )
    return sampled.orderBy("turn", "lang").limit(config.max_documents).toArrow()


def _shuffle_word_runs(
    text_offsets: np.ndarray, mean_run_words: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the texts into random runs of words, shuffle the runs and return all word indices in that order."""
    boundaries = np.union1d(
        text_offsets, np.flatnonzero(rng.random(text_offsets[-1]) < 1 / mean_run_words)
    )
    order = rng.permutation(len(boundaries) - 1)
    return expand_ranges(boundaries[order], np.diff(boundaries)[order])
