import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelpulse.llm.inputs import WORD_BPE_FILE, resolve_tokenizer_path
from reelpulse.llm.secret_scan import REDACTION
from reelpulse.storage import snapshot
from reelpulse.workers import ship_library
from tests.helpers import assert_same_rows, create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_edge_cases_and_preserves_colliding_columns(
    spark, sample_dir
):
    rng = random.Random(0)
    vocabularies = {
        "en": "the weather is fine and we walk through town".split(),
        "de": "das wetter ist schön und wir gehen durch".split(),
    }

    def generate_text(lang, length=200):
        return " ".join(rng.choices(vocabularies[lang], k=length))

    clean = [
        (index, generate_text(lang), lang)
        for index, lang in enumerate(["en", "de"] * 10)
    ]
    clean += [
        (20, generate_text("en", 40_000), None),
        (None, generate_text("de"), "de"),
    ]
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    # Synthetic secret, not a real credential.
    secret = f"{rng.getrandbits(160):040x}"
    secret_template = generate_text("en") + ' token = "{}"'
    rows = [
        *clean,
        clean[0],
        (30, None, "en"),
        (31, "", None),
        (32, "12 34", "en"),
        (40, clean[1][1], "de"),
    ]
    rows += [
        (41, clean[2][1] + " fine", "en"),
        (50, f"{generate_text('en')} {benchmark_text}", "en"),
        (60, secret_template.format(secret), "en"),
    ]
    schema = f"{DOCUMENTS_SCHEMA}, score string, kept string, redacted string"
    docs = create_dataframe(
        spark, [(*row, None, None, "x", "y", "z") for row in rows], schema
    )

    input_dtypes, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = snapshot(stage(spark, docs, sample_dir), "stage")
        assert docs.dtypes == input_dtypes
        remaining_ids.append(
            sorted(
                row.doc_id
                for row in docs.filter("doc_id = 0 OR doc_id >= 30").collect()
            )
        )
    assert remaining_ids == [[0, 0, 40, 41, 50, 60], [0, 50, 60], [0, 60], [0, 60]]

    expected = [*clean, (60, secret_template.format(REDACTION), "en")]
    assert_same_rows(
        docs, [(*row, None, len(row[1]), "x", "y", "z") for row in expected]
    )
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_BPE_FILE)))
    tokens = corpus_pipeline.tokenize(spark, docs, sample_dir).select(
        "doc_id", "token_ids"
    )
    assert_same_rows(
        tokens, [(doc_id, reference.encode(text).ids) for doc_id, text, _ in expected]
    )


def test_retains_most_sample_documents(spark, sample_dir, sample_texts):
    distinct_count = len({text for _, text in sample_texts})
    assert corpus_pipeline.run(spark, sample_dir).count() == pytest.approx(
        0.95 * distinct_count, rel=0.05
    )


def test_cleans_up_intermediate_data_in_shared_folder(
    spark, data_root, tmp_path, monkeypatch
):
    ship_library(spark)
    monkeypatch.setattr("reelpulse.storage.shared_root", lambda _: str(tmp_path))
    tokens = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert [folder.name.partition("-")[0] for folder in tmp_path.iterdir()] == [
        "corpus"
    ]
    assert tokens.count()


def test_empty_input(spark, tmp_path):
    create_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_dataframe(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
