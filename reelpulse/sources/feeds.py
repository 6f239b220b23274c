"""Streaming message feeds, each with the columns ``message_id``, ``publish_time`` and ``payload``."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, xxhash64

from reelpulse.schemas import MESSAGE_SCHEMA

_OFFSET_BITS = 47


class FeedColumns(NamedTuple):
    """Source column names for the three feed columns. Use dot notation for nested fields."""

    message_id: str
    publish_time: str
    payload: str


def open_feed(
    spark: SparkSession,
    location: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    column_mapping: FeedColumns | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Open the feed at ``location`` using the Spark streaming source ``source_format``.

    With ``column_mapping``, any source can be read through ``messages_from_columns``. Sources that cannot infer
    their schema, such as file sources, also need ``schema``. Without a mapping, the supported formats are:

    - ``kafka``: a topic; the publish time is the broker timestamp.
    - ``text``: a directory of files with one payload per line; the publish time is the file modification time.
    - any other format: a directory of files containing the three feed columns.
    """
    reader = spark.readStream.format(source_format).options(**(options or {}))
    if source_format == "kafka":
        records = reader.option("subscribe", location).load()
        return (
            messages_from_columns(records, column_mapping)
            if column_mapping
            else messages_from_broker_records(records)
        )
    reader = reader.option("recursiveFileLookup", True)
    if column_mapping:
        return messages_from_columns(
            reader.load(location or None, schema=schema), column_mapping
        )
    if source_format == "text":
        return messages_from_text_lines(reader.load(location))
    return reader.schema(MESSAGE_SCHEMA).load(location)


def messages_from_columns(records: DataFrame, column_mapping: FeedColumns) -> DataFrame:
    """Cast the mapped columns to the message schema. Accepts decimal string ids and UTF-8 binary payloads."""
    typed_cols = (
        col(name).cast(field.dataType)
        for name, field in zip(column_mapping, MESSAGE_SCHEMA)
    )
    return records.select(*typed_cols).toDF(*MESSAGE_SCHEMA.names)


def messages_from_broker_records(records: DataFrame) -> DataFrame:
    """Build messages from Kafka's ``partition``, ``offset``, ``timestamp`` and ``value`` columns."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("publish_time"),
        col("value").cast("string").alias("payload"),
    )


def messages_from_text_lines(lines: DataFrame) -> DataFrame:
    """Build messages from text lines. Duplicate lines within a file share an id, like redelivered messages."""
    return lines.select(
        xxhash64("_metadata.file_path", "value").alias("message_id"),
        col("_metadata.file_modification_time").alias("publish_time"),
        col("value").alias("payload"),
    )


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a once-per-second heartbeat stream so that windows close even while a feed is idle.

    Do not use it with a rate-limited feed: it would advance the watermark past the unread backlog.
    """
    heartbeats = spark.readStream.format("rate").option("numPartitions", 1).load()
    return heartbeats.select(col("timestamp").alias("publish_time"))
