import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from reelpulse.llm.inputs import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from reelpulse.llm.queries import unigram_token_counts
from reelpulse.llm.token_counts import SPACE_MARKER, UnigramCounter, count_tokens
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TEXTS_SCHEMA


def build_reference_model(scores, byte_fallback):
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [(piece, 0.0) for piece in reserved] + list(scores.items()), 0, byte_fallback
    )


@pytest.fixture(scope="module")
def library_count():
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    normal_piece_ids = range(
        processor.piece_to_id("<0xFF>") + 1, processor.get_piece_size()
    )
    model = build_reference_model(
        {processor.id_to_piece(i): processor.get_score(i) for i in normal_piece_ids},
        True,
    )
    return lambda text: (
        len(model.tokenize(SPACE_MARKER + text.replace(" ", SPACE_MARKER)))
        if text
        else 0
    )


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text(f"abé{SPACE_MARKER}", min_size=1, max_size=3),
        st.sampled_from([-1, -2, -3, -14]),
        min_size=1,
    ),
    st.text(f"abé語{SPACE_MARKER}", max_size=30),
    st.booleans(),
)
def test_counts_match_reference_tokenizer_with_tied_scores(scores, text, byte_fallback):
    counts = UnigramCounter(scores, byte_fallback).count(pa.array([text]))
    assert counts.to_pylist() == [
        len(build_reference_model(scores, byte_fallback).tokenize(text))
    ]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert UnigramCounter(scores).count(pa.array(["abcd"])).to_pylist() == [3]


def test_query_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, library_count
):
    expected = [(doc_id, library_count(text)) for doc_id, text in sample_texts]
    assert_same_rows(unigram_token_counts(spark, sample_dir), expected)


def test_handles_edge_cases_duplicates_and_column_name_collision(spark, library_count):
    counter = UnigramCounter.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    docs_df = create_dataframe(
        spark,
        [(None, text, "x") for text in 2 * EDGE_CASE_TEXTS],
        f"{TEXTS_SCHEMA}, n_tokens string",
    )
    assert_same_rows(
        count_tokens(docs_df, counter),
        [(None, text, library_count(text)) for text in 2 * EDGE_CASE_TEXTS],
    )
    assert (
        count_tokens(create_dataframe(spark, [], TEXTS_SCHEMA), counter).collect() == []
    )
