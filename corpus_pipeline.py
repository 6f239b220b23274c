"""Turn raw documents into training token ids by running the ``reelpulse.llm`` stages in their standard order.

Each stage takes a SparkSession, the previous stage's output, and the directory of the input tables.
All but the last stage preserve the input columns, and an empty input produces an empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelpulse.llm.decontamination import drop_contaminated
from reelpulse.llm.inputs import read_table
from reelpulse.llm.language_id import LanguageIdentifier, filter_by_language
from reelpulse.llm.minhash import drop_near_duplicates
from reelpulse.llm.queries import train_default_scanner, tokenize_documents
from reelpulse.llm.secret_scan import redact_secrets
from reelpulse.scaling.sizes import repartition_if_small
from reelpulse.session import build_session
from reelpulse.storage import Snapshots, scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their text in one of the languages learned from the labelled documents.

    Drops texts that are null, contain no letters or are mostly in an unseen script. A missing ``lang`` does not
    cause a document to be dropped, unless it is missing for every document.
    """
    return filter_by_language(repartition_if_small(docs), LanguageIdentifier.fit(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and recompute ``n_chars``. All rows are kept and null texts stay null."""
    redacted = redact_secrets(docs, train_default_scanner(spark), path="source")
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ids, and digests of the ids and decoded text. A null text has no ids."""
    return tokenize_documents(repartition_if_small(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is materialized as Parquet and retained until the next stage's output is written.
    Its temporary tables are deleted when the stage ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    snapshots = Snapshots("corpus")
    for _, stage in STAGES:
        with scratch():
            docs = snapshots.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
