import json
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelpulse.llm import bpe
from reelpulse.llm.inputs import WORD_BPE_FILE, resolve_tokenizer_path
from reelpulse.llm.queries import bpe_round_trip
from reelpulse.llm.tasks import BoundedCache
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TEXTS_SCHEMA


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return bpe.BytePairTokenizer(path), Tokenizer.from_file(str(path))


def assert_tokenizers_match(tokenizer, reference, texts):
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference_tokenizer(both):
    assert_tokenizers_match(*both, EDGE_CASE_TEXTS)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text(st.characters(max_codepoint=0x52F)) | st.text("aeinst' !\n"))
def test_arbitrary_text_matches_reference_tokenizer(both, text):
    assert_tokenizers_match(*both, [text])


def test_decodes_unknown_ids_and_invalid_utf8_like_reference_tokenizer(both):
    tokenizer, reference = both
    ids = pa.array([[300, 99_999, None, -1, 127, 400], None, []], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode([300, 127, 400]),
        "",
        "",
    ]


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_BPE_FILE)))

    def compute_digests(text):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    assert_same_rows(
        bpe_round_trip(spark, sample_dir),
        [(doc_id, *compute_digests(text)) for doc_id, text in sample_texts],
    )


def test_round_trip_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    tokenizer = bpe.BytePairTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    df = create_dataframe(
        spark,
        [(None, text, "x", 1) for text in 2 * EDGE_CASE_TEXTS],
        f"{TEXTS_SCHEMA}, token_ids string, Decoded int",
    )
    decoded = bpe.decode(bpe.encode(df, tokenizer), tokenizer)
    assert decoded.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert_same_rows(
        decoded.select("text", "decoded"),
        [(text, text or "") for text in 2 * EDGE_CASE_TEXTS],
    )
    assert (
        bpe.decode(
            bpe.encode(create_dataframe(spark, [], TEXTS_SCHEMA), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_rejects_unsupported_option(tmp_path):
    spec = json.loads(resolve_tokenizer_path(WORD_BPE_FILE).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairTokenizer(tmp_path / "tokenizer.json")


def test_cache_does_not_exceed_capacity():
    cache = BoundedCache(len, capacity=10)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 10
