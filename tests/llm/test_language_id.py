import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from reelpulse.llm import language_id
from reelpulse.llm.crf import Posterior
from reelpulse.llm.inputs import read_table
from reelpulse.llm.language_id import (
    LanguageIdentifier,
    TrainingConfig,
    identify_languages,
    filter_by_language,
)
from reelpulse.llm.queries import document_languages
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark, sample_dir):
    return LanguageIdentifier.fit(
        read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen(sample_documents):
    """Return a (language, 20-word excerpt) pair for each long document held out from training ``identifier``."""
    tokenized_docs = (
        (row["lang"], row["text"].split())
        for row in sample_documents
        if row["doc_id"] % 2
    )
    return [
        (lang, " ".join(words[100:120]))
        for lang, words in tokenized_docs
        if len(words) > 200
    ]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.arange(6) % 4 == 0
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=6):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            scores[labels, range(6)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(6)] += weight
        np.add.at(transition_counts, tuple(zip(*label_pairs)), weight)
    posterior = Posterior(scores, transitions, start_mask)
    total_weight = marginals[:, 0].sum()
    assert posterior.marginals() == pytest.approx(marginals / total_weight, abs=1e-5)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / total_weight, abs=1e-5
    )


def test_rejects_text_in_unknown_script(spark, identifier, unseen):
    (lang, known_text), unknown_text = unseen[0], "сегодня хорошая погода"
    texts = [
        f"{known_text} {unknown_text}",
        f"{known_text}{f' {unknown_text}' * 20}",
        unknown_text,
        "今天 天气 很好",
    ]
    docs_df = create_dataframe(spark, enumerate(texts), "doc_id long, text string")
    mostly_known, mostly_unknown, *fully_unknown = (
        identify_languages(docs_df, identifier).orderBy("doc_id").collect()
    )
    assert mostly_known.lang_pred == mostly_unknown.lang_pred == lang
    assert tuple(mostly_known.lang_spans[-1]) == (
        len(known_text) + 1,
        len(texts[0]),
        "und",
    )
    assert all(
        row.score < 0.01 and row.lang_pred in identifier.languages
        for row in fully_unknown
    )
    assert_same_rows(filter_by_language(docs_df, identifier), [(0, texts[0])])


def test_evidence_propagates_along_long_sequence():
    scores, switch_prob = np.zeros((2, 1000)), 1e-3
    scores[0, 500] = 30
    transitions = np.log(
        [[1 - switch_prob, switch_prob], [switch_prob, 1 - switch_prob]]
    )
    marginals = Posterior(scores, transitions, np.arange(1000) == 0).marginals()
    assert marginals[0] == pytest.approx(
        0.5 + 0.5 * (1 - 2 * switch_prob) ** abs(np.arange(1000) - 500), abs=1e-4
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_labels_language_spans_in_code_switched_text(identifier, unseen):
    text = " ".join(excerpt for _, excerpt in unseen)
    labels = np.repeat(
        [lang for lang, _ in unseen], [len(excerpt) + 1 for _, excerpt in unseen]
    )
    (prediction,) = identifier.predict(pa.array([text])).to_pylist()
    is_correct = np.concatenate(
        [
            labels[span["start"] : span["end"]] == span["lang"]
            for span in prediction["lang_spans"]
        ]
    )
    assert len(is_correct) > 0.95 * len(text)
    assert is_correct.mean() > 0.97


def test_predictions_are_independent_of_batching(monkeypatch, identifier, unseen):
    texts = pa.array([None, "12", *(excerpt for _, excerpt in unseen[:20])])
    batched = identifier.predict(texts)
    monkeypatch.setattr(language_id, "_BYTES_TIMES_LANGUAGES_AT_ONCE", 0)
    unbatched = identifier.predict(texts)
    assert unbatched.field("lang_spans") == batched.field("lang_spans")
    assert unbatched.field("score").to_pylist() == pytest.approx(
        batched.field("score").to_pylist(), abs=1e-5
    )


def test_handles_edge_cases_duplicates_and_column_name_collision(spark, identifier):
    texts = 2 * [*EDGE_CASE_TEXTS, "123 ?!", "́", "́a"]
    docs_df = create_dataframe(
        spark, [(text, None, "x") for text in texts], f"{LABELLED_SCHEMA}, score string"
    )
    predictions = identify_languages(docs_df, identifier).collect()
    assert len(predictions) == len(texts)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in identifier.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


def test_filter_drops_mixed_and_unselected_languages(spark, identifier, unseen):
    text_by_lang = dict(unseen)
    texts = [*text_by_lang.values(), " ".join(text_by_lang.values()), "12 34", None]
    docs_df = create_dataframe(
        spark, [(text, 7) for text in texts], "text string, score int"
    )
    assert_same_rows(
        filter_by_language(docs_df, identifier),
        [(text, 7) for text in text_by_lang.values()],
    )
    assert_same_rows(
        filter_by_language(docs_df, identifier, ["de"]), [(text_by_lang["de"], 7)]
    )


def test_capped_training_sample_keeps_rare_languages(spark):
    rows = [(f"the weather is fine {index}", "en") for index in range(500)] + [
        ("погода сегодня хорошая", "ru")
    ]
    identifier = LanguageIdentifier.fit(
        create_dataframe(spark, rows, LABELLED_SCHEMA), TrainingConfig(max_documents=5)
    )
    assert identifier.predict(pa.array(["ХОРОШАЯ погода", "fine"])).field(
        "lang_pred"
    ).to_pylist() == ["ru", "en"]


@pytest.mark.parametrize("rows", [[], [("no label", None), (None, "en"), ("42", "en")]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs_df = create_dataframe(spark, rows, LABELLED_SCHEMA)
    identifier = LanguageIdentifier.fit(docs_df)
    assert_same_rows(
        identify_languages(docs_df, identifier),
        [(*row, "und", 0.0, []) for row in rows],
    )
    assert filter_by_language(docs_df, identifier).collect() == []
