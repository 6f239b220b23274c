"""Text scoring with a neural language model trained on the full corpus.

Texts are tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an end-of-text token.
The vocabulary is unbounded, so token probabilities are class-factored. A log-bilinear network predicts the class:
the most frequent words each have their own, and the rest are grouped by their two-byte suffix. Within a class, a
word's probability is proportional to its exact count plus one; every suffix class reserves one pseudocount for
out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from reelpulse.llm.arrays import list_column, lengths_to_offsets, struct_column
from reelpulse.llm.log_bilinear import LogBilinear
from reelpulse.llm.tasks import Columns, map_batches, store, with_computed_columns
from reelpulse.scaling.joins import skew_join

_SUFFIX_BYTES = 2
_MAX_COMMON_WORD_LENGTH = 32
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, log_classes double, rare array<binary>"

# Training is one epoch split into rounds of increasing size, with these bounds in sixteenths of the corpus. The
# short early rounds synchronize the per-task model replicas before they diverge too far.
_ROUND_BOUNDS = (0, 1, 4, 16)


@dataclass(frozen=True)
class ModelSize:
    """Size settings for the network and the data broadcast to every task.

    A word is common if its relative frequency exceeds ``1 / max_common_words``, so there are fewer than
    ``max_common_words`` of them. Their counts are broadcast, and all other counts are looked up with a join. This
    limit never affects the counts themselves.
    """

    context: int = 3
    dimensions: int = 16
    word_classes: int = 96
    ending_classes: int = 160
    max_common_words: int = 1 << 21


@dataclass(frozen=True)
class WordClasses:
    """Maps words to class ids: single-word classes first, then suffix classes, then one fallback class."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        word_class_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.where(word_class_ids >= 0, word_class_ids, self.by_ending(words))

    def by_ending(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.binary_reverse(
            pc.binary_slice(pc.binary_reverse(words), 0, _SUFFIX_BYTES)
        )
        return (
            len(self.words)
            + pc.index_in(suffixes, self.endings)
            .fill_null(len(self.endings))
            .to_numpy()
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word ``counts`` of its ``n_tokens`` training tokens (``n_words`` distinct)."""

    network: LogBilinear
    classes: WordClasses
    class_shares: np.ndarray
    counts: DataFrame
    common: pa.RecordBatch
    n_tokens: int
    n_words: int

    @classmethod
    def fit(
        cls, docs: DataFrame, size: ModelSize = ModelSize(), text: str = "text"
    ) -> LanguageModel:
        """Count and train on every token in ``docs``, including duplicate rows. Null text is treated as empty.

        With empty input, the vocabulary holds only the unknown word and every text has probability 1.
        """
        texts = docs.select(col(text).alias("text"))
        partial_counts = map_batches(texts, _count_words, "word binary, count long")
        counts = store(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        suffix = substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("word")
        suffix_counts = _collect_sorted_by_count(
            counts.groupBy(suffix).agg(
                F.sum("count").alias("count"), count("*").alias("words")
            )
        )
        n_tokens, n_words = (
            int(suffix_counts[name].to_numpy().sum()) for name in ("count", "words")
        )
        is_common = (col("count") > n_tokens / size.max_common_words) & (
            length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        common_words = _collect_sorted_by_count(counts.filter(is_common))

        classes = WordClasses(
            common_words["word"][: size.word_classes],
            suffix_counts["word"][: size.ending_classes - 1],
        )
        class_counts = _smoothed_class_counts(classes, common_words, suffix_counts)
        network = LogBilinear.untrained(
            class_counts / class_counts.sum(), size.context, size.dimensions
        )
        bucket = pmod(xxhash64("text"), lit(_ROUND_BOUNDS[-1]))
        for start, end in pairwise(_ROUND_BOUNDS):
            network = _train_round(
                network, classes, texts.filter(bucket.between(start, end - 1))
            )
        return cls(
            network, classes, class_counts, counts, common_words, n_tokens, n_words
        )

    def score(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

        ``score`` comes from this model, and ``base_score`` from an add-one smoothed unigram model with one unknown
        word. Null text is treated as empty, which is a single end-of-text token. Rows with duplicate or null ids
        are scored independently. Other columns are ignored.
        """
        # Ids may not be unique, so add a surrogate row key, which is stable once materialized.
        texts = docs.select(doc_id, text, monotonically_increasing_id()).toDF(
            "id", "text", "row"
        )
        score_batch = partial(
            _score_texts, self.network, self.classes, self.class_shares, self.common
        )
        scored = store(
            with_computed_columns(
                texts, score_batch, _PARTIAL_SCORES_SCHEMA, "text"
            ).drop("text"),
            "text-scores",
        )

        rare_stats = skew_join(
            scored.select("row", explode("rare").alias("word")), self.counts, ["word"]
        ).groupBy("row")
        rare_stats = rare_stats.agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
        joined = scored.join(rare_stats, "row", "left")
        log_counts = col("log_counts") + coalesce("rare_logs", lit(0))
        return joined.select(
            col("id").alias(doc_id),
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (
                log_counts
                - col("n_tokens") * math.log10(self.n_tokens + self.n_words + 1)
            ).alias("base_score"),
            (log_counts + col("log_classes")).alias("score"),
        )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch vocabulary, the token ids and the text offsets. The end-of-text token is the empty string."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.fill_null("").cast(pa.string()))
    )
    words = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
    )
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        vocab, token_ids, _ = _tokens(batch["text"])
        yield {"word": vocab, "count": np.bincount(token_ids)}


def _collect_sorted_by_count(small_df: DataFrame) -> pa.RecordBatch:
    table = small_df.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _smoothed_class_counts(
    classes: WordClasses, common_words: pa.RecordBatch, suffix_counts: pa.RecordBatch
) -> np.ndarray:
    """Sum the add-one smoothed word counts of each class, including the unknown word."""
    class_counts = np.ones(len(classes))
    single_word_counts = common_words["count"].to_numpy()[: len(classes.words)] + 1
    np.add.at(
        class_counts,
        classes.by_ending(suffix_counts["word"]),
        suffix_counts["count"].to_numpy() + suffix_counts["words"].to_numpy(),
    )
    np.subtract.at(class_counts, classes.by_ending(classes.words), single_word_counts)
    class_counts[: len(single_word_counts)] = single_word_counts
    return class_counts


def _train_round(
    network: LogBilinear, classes: WordClasses, texts: DataFrame
) -> LogBilinear:
    """Train one model replica per partition, then average the replicas weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # A plain copy would keep the unpickled dtype, for which NumPy's scatter-add is 30x slower.
        replica = replace(network, state=network.state.astype(np.float32))
        n_tokens = 0
        for batch in batches:
            vocab, token_ids, offsets = _tokens(batch["text"])
            class_ids = classes.of(vocab)[token_ids]
            n_tokens = n_tokens + len(token_ids)
            replica.learn(
                class_ids,
                replica.histories(class_ids, offsets),
                np.random.default_rng(n_tokens),
            )
        if n_tokens:
            weighted_state = np.append(replica.state, 1.0) * n_tokens
            yield {"index": np.arange(len(weighted_state)), "value": weighted_state}

    sums = (
        map_batches(texts, train_partition, "index int, value double")
        .groupBy("index")
        .agg(F.sum("value").alias("value"))
    )
    if not len(totals := sums.toArrow().sort_by("index")["value"].to_numpy()):
        return network
    return replace(
        network,
        state=(totals[:-1] / totals[-1])
        .astype(np.float32)
        .reshape(network.state.shape),
    )


def _score_texts(
    network: LogBilinear,
    classes: WordClasses,
    class_counts: np.ndarray,
    common_words: pa.RecordBatch,
    texts: pa.Array,
) -> pa.Array:
    """Compute partial scores for each text. The counts of its ``rare`` words are joined in later."""
    vocab, token_ids, offsets = _tokens(texts)
    class_ids = classes.of(vocab)[token_ids]
    log_classes = network.log_probabilities(
        class_ids, network.histories(class_ids, offsets)
    )
    log_classes -= np.log(class_counts)[class_ids]
    counts = (
        common_words["count"]
        .take(pc.index_in(vocab, common_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[token_ids]
    rare_offsets = lengths_to_offsets(is_rare)[offsets]
    return struct_column(
        n_tokens=np.diff(offsets),
        n_known=np.diff(offsets - rare_offsets),
        log_counts=np.add.reduceat(np.log10(counts + 1)[token_ids], offsets[:-1]),
        log_classes=np.add.reduceat(log_classes, offsets[:-1]) / math.log(10),
        rare=list_column(vocab.take(token_ids[is_rare]), rare_offsets),
    )
