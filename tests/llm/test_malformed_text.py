"""Tests for invalid UTF-8, which Spark allows in string columns. The test data is deliberately corrupted."""

import pytest
from pyspark.sql.functions import col, lit, struct, to_json

from reelpulse.llm import queries
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.texts import prose

MALFORMED_TEXTS = [
    prose(30, 1).encode() + b" \xff token = k3Jd9\xc3Qx7Lm2Zp8Rt5 cut off \xe2\x82",
    b"\x80",
    b"intact",
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return directories holding the malformed documents and a copy decoded with ``errors="replace"``."""

    def write_corpus(texts):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        docs_df = create_dataframe(spark, enumerate(texts), "doc_id long, text binary")
        text_col = col("text").cast("string")
        docs_df = docs_df.withColumns(
            {"text": text_col, "lang": lit("en"), "source": text_col}
        )
        docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
        return str(corpus_dir)

    return write_corpus(MALFORMED_TEXTS), write_corpus(
        text.decode(errors="replace").encode() for text in MALFORMED_TEXTS
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.secret_findings,
        queries.document_languages,
        queries.unigram_token_counts,
    ],
)
def test_malformed_sequences_are_read_as_replacement_characters(spark, folders, query):
    assert_same_rows(
        *(
            query(spark, corpus_dir).select(to_json(struct("*")))
            for corpus_dir in folders
        )
    )
