import math
import zlib
from collections import Counter

import numpy as np
import pytest

from reelpulse.llm.language_model import LanguageModel, ModelSize
from reelpulse.llm.log_bilinear import LogBilinear
from reelpulse.llm.queries import language_model_scores
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TEXTS_SCHEMA


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def assert_unigram_scores(scores, rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1

    def log_probability(token):
        return math.log10((counts[token] + 1) / smoothed_total)

    expected = sorted(
        (
            str(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            sum(map(log_probability, tokens)),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows)
    )
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in scores
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_query_has_exact_counts_and_beats_baseline_on_held_out_texts(
    spark, sample_dir, sample_texts
):
    scores = language_model_scores(spark, sample_dir).collect()
    training_docs = {
        doc_id: text
        for doc_id, text in sample_texts
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    assert_unigram_scores(scores, sample_texts, training_docs.values())
    assert {row.train_tokens for row in scores} == {
        sum(len(tokenize(text)) for text in training_docs.values())
    }
    assert {row.doc_id for row in scores if not row.held_out} == set(training_docs)
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


@pytest.mark.parametrize("max_common_words", [1, 1 << 20])
def test_join_and_broadcast_paths_agree_on_edge_cases_and_duplicates(
    small_batches, max_common_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (4, "a never seen"),
        (None, "a"),
        (None, "very new"),
    ]
    docs_df = create_dataframe(
        small_batches,
        [(*row, "x", 1) for row in rows],
        f"{TEXTS_SCHEMA}, word string, score int",
    )
    model = LanguageModel.fit(
        docs_df.filter("doc_id != 4"), ModelSize(max_common_words=max_common_words)
    )
    training_texts = [text for doc_id, text in rows if doc_id not in (4, None)]
    assert_unigram_scores(model.score(docs_df).collect(), rows, training_texts)


def test_model_learns_word_order(spark):
    sentences = ["the cat sat on a mat", "a dog ran to the park"]
    model = LanguageModel.fit(
        create_dataframe(
            spark,
            [(0, " ".join(sentences[index % 2 :] * 40)) for index in range(300)],
            TEXTS_SCHEMA,
        )
    )
    eval_df = create_dataframe(
        spark, [(1, sentences[1]), (2, "to a the ran dog park")], TEXTS_SCHEMA
    )
    scores = dict(model.score(eval_df).select("doc_id", "score").collect())
    assert scores[1] > scores[2] + 5


def test_word_probabilities_are_normalised_within_each_class(spark):
    texts = ["walking talking the the the a cat hat hat", "sing a song"]
    model = LanguageModel.fit(
        create_dataframe(spark, list(enumerate(texts)), TEXTS_SCHEMA),
        ModelSize(word_classes=2, ending_classes=3),
    )
    counts = model.counts.toArrow()
    known_word_totals = np.bincount(
        model.classes.of(counts["word"].combine_chunks()),
        counts["count"].to_numpy() + 1,
        5,
    )
    assert (model.class_shares - known_word_totals).tolist() == [0, 0, 1, 1, 1]


def test_network_is_normalised_and_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    frequencies = np.array([0.4, 0.3, 0.2, 0.1])
    network = LogBilinear.untrained(frequencies, context=2, dimensions=3)
    network.state = rng.normal(size=network.state.shape)
    log_probs = network.log_probabilities(np.arange(4), np.tile([1, 4], (4, 1)))
    assert np.exp(log_probs).sum() == pytest.approx(1)

    symbols = np.array([0, 3, 3, 1])
    noise = np.array([2, 2, 0])
    log_expected_noise = np.log(3 * frequencies)
    histories = network.histories(symbols, np.array([0, 3, 4]))
    assert histories.tolist() == [[4, 4], [0, 4], [3, 0], [4, 4]]

    def log_likelihood(parameters):
        input_embeddings, context_weights, output_embeddings, bias = np.split(
            parameters, [15, 33, 45]
        )
        predicted = input_embeddings.reshape(5, 3)[histories].reshape(
            4, 6
        ) @ context_weights.reshape(6, 3)
        logits = (
            predicted @ output_embeddings.reshape(4, 3).T + bias - log_expected_noise
        )
        return (
            -np.logaddexp(0, -logits[np.arange(4), symbols]).sum()
            - np.logaddexp(0, logits[:, noise]).sum()
        )

    weights = network.state[0]
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(
        symbols, histories, noise, log_expected_noise
    ) == pytest.approx(numerical_gradient, abs=1e-5)


def test_handles_empty_input(spark):
    empty_df = create_dataframe(spark, [], TEXTS_SCHEMA)
    model = LanguageModel.fit(empty_df)
    assert model.score(empty_df).collect() == []
    (row,) = model.score(
        create_dataframe(spark, [(1, "any text")], TEXTS_SCHEMA)
    ).collect()
    assert_same_rows([row[:4]], [(1, 3, 0, 0.0)])
    assert row.score == pytest.approx(0, abs=1e-6)
