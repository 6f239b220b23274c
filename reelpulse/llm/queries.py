"""Queries that apply each corpus operator to a full stored table, given a Spark session and the data directory."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, greatest, length, lit, sha2, size

from reelpulse.llm import bpe
from reelpulse.llm.decontamination import contamination_report
from reelpulse.llm.embeddings import cluster_embedding_duplicates
from reelpulse.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_BPE_FILE,
    read_table,
    resolve_tokenizer_path,
)
from reelpulse.llm.language_id import LanguageIdentifier, identify_languages
from reelpulse.llm.language_model import LanguageModel
from reelpulse.llm.minhash import cluster_near_duplicates
from reelpulse.llm.repeats import remove_repeats
from reelpulse.llm.secret_scan import (
    SecretScanner,
    dictionary_from_tokenizer,
    scan_secrets,
)
from reelpulse.llm.starter_findings import generate_synthetic_findings
from reelpulse.llm.token_counts import UnigramCounter, count_tokens
from reelpulse.scaling.sizes import repartition_if_small


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of its token ids and decoded text."""
    return tokenize_documents(_read_documents(spark, data_dir)).drop("token_ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to near duplicates with the same label, and its cluster representative."""
    return cluster_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and a unigram baseline, training on 6/7 of the documents."""
    docs = _read_documents(spark, data_dir)
    model = LanguageModel.fit(_with_held_out(docs, folds=7).filter("NOT held_out"))
    scores = _with_held_out(model.score(docs), folds=7).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans detected in each document, with a hash of its redacted text."""
    return scan_secrets(
        _read_documents(spark, data_dir), train_default_scanner(spark), path="source"
    ).select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches, training on 3/4 of the documents."""
    docs = _with_held_out(_read_documents(spark, data_dir), folds=4)
    predictions = identify_languages(
        docs, LanguageIdentifier.fit(docs.filter("NOT held_out"))
    )
    n_switches = greatest(size("lang_spans") - 1, lit(0))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", n_switches.alias("n_switches")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or with different numbers, names and units."""
    return contamination_report(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring SentencePiece segmentation."""
    counter = UnigramCounter.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return count_tokens(_read_documents(spark, data_dir), counter).select(
        "doc_id", "n_tokens"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and mark one representative per cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier passages of 100 bytes or more, with a hash of the remainder."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids`` and token count, with hashes of the ids and the decoded text."""
    tokenizer = bpe.BytePairTokenizer(
        resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    )
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def train_default_scanner(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SecretScanner:
    """Train a scanner on the built-in synthetic findings, using a tokenizer's words as the dictionary."""
    dictionary = dictionary_from_tokenizer(
        resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    )
    return SecretScanner.fit(generate_synthetic_findings(spark, dictionary), dictionary)


def load_reference_sql(query_name: str) -> str:
    """Load the DuckDB SQL that defines the expected result of ``query_name`` from this module's directory."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _with_held_out(docs: DataFrame, folds: int) -> DataFrame:
    return docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
    )
