"""Readers for stored tables. Each table is one Parquet file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators.fan_out import prepare_batch_links
from reelpulse.operators.rows import drop_null_rows
from reelpulse.operators.scoring import KEYWORD_SCORER, Scorer, score_comments
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived interactions, dropping rows with nulls to match the streaming jobs."""
    return drop_null_rows(read_table(spark, data_dir, "reel_interactions"))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived comments, dropping rows with nulls to match the streaming jobs."""
    return drop_null_rows(read_table(spark, data_dir, "post_comments"))


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored friend graph's edges, dropping those with a null endpoint."""
    return drop_null_rows(read_table(spark, data_dir, "friend_edges"))


def read_quality_events(
    spark: SparkSession, data_dir: str, rules: BuzzRules = BUZZ
) -> DataFrame:
    """Read the archived interactions that count towards buzz."""
    return read_interactions(spark, data_dir).filter(rules.is_quality())


def read_scored_comments(
    spark: SparkSession, data_dir: str, scorer: Scorer = KEYWORD_SCORER
) -> DataFrame:
    """Read archived comments and add their scores and verdicts."""
    return score_comments(read_comments(spark, data_dir), scorer)


def read_stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored friend graph as friend links for batch fan-out joins."""
    return prepare_batch_links(read_edges(spark, data_dir))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the stored raw messages of both feeds, keyed by feed name."""
    return {
        "interactions": read_table(spark, data_dir, "interaction_messages"),
        "comments": read_table(spark, data_dir, "comment_messages"),
    }
