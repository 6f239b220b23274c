"""Ingestion jobs for the raw feeds: dead-letter routing, archiving and deduplication."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from reelpulse.functions.times import utc_date
from reelpulse.operators.messages import dead_letters, decode, validate
from reelpulse.operators.rows import union_all
from reelpulse.scaling.ordered import first_per_key
from reelpulse.schemas import FEED_SCHEMAS, INTERACTION_SCHEMA
from reelpulse.sinks.tables import Sink
from reelpulse.streaming.hand_over import StagingSink
from reelpulse.streaming.runtime import (
    Batch,
    Job,
    Stage,
    StreamSettings,
    append_stage,
    with_cached_batch,
)
from reelpulse.streaming.state import emit_new_keys

RAW_ARCHIVE_PARTITION_COLUMNS = ("feed", "publish_date")


def dead_letters_job(
    feeds: Mapping[str, DataFrame], output: Sink, settings: StreamSettings
) -> Job:
    """Append the rejected messages from ``feeds``, keyed by ``interactions`` and ``comments``, to ``output``."""
    rejected = (
        dead_letters(messages, FEED_SCHEMAS[feed]).select(lit(feed).alias("feed"), "*")
        for feed, messages in feeds.items()
    )
    return Job(settings, append_stage("dead-letters", union_all(rejected), output))


def raw_archive_job(
    feeds: Mapping[str, DataFrame], archive: Sink, settings: StreamSettings
) -> Job:
    """Archive every message in ``feeds`` unchanged, with its UTC ``publish_date`` and an ``accepted`` flag.

    Use a ``PartitionedTable`` with ``RAW_ARCHIVE_PARTITION_COLUMNS`` to replay one feed and date without a full scan.
    """

    def to_archive_records(feed: str, messages: DataFrame) -> DataFrame:
        partition_columns = {
            "feed": lit(feed),
            "publish_date": utc_date(col("publish_time")),
        }
        validated = validate(messages, FEED_SCHEMAS[feed]).withColumns(
            partition_columns
        )
        return validated.select(
            "feed", "message_id", "publish_time", "publish_date", "payload", "accepted"
        )

    return Job(
        settings,
        append_stage(
            "raw-archive",
            union_all(starmap(to_archive_records, feeds.items())),
            archive,
        ),
    )


def deduplication_job(
    messages: DataFrame, output: Sink, settings: StreamSettings
) -> Job:
    """Deduplicate interactions by ``event_id``, keeping the first valid message however late a duplicate arrives.

    Only IDs are kept in state. Full events bypass the stateful operator and are written if it reports their ID as new.
    """
    events = decode(messages, INTERACTION_SCHEMA).select(
        *INTERACTION_SCHEMA.names, "message_id", "publish_time"
    )
    output.create(events.schema)
    staging = StagingSink(messages.sparkSession, settings, "events")
    decode_stage = append_stage("decoding", events, staging)

    def write_new_events(batch: Batch) -> None:
        deduplicated = first_per_key(
            batch.rows.dropna(subset="message_id"),
            ["event_id"],
            ["publish_time", "message_id"],
        )
        output.append(
            deduplicated.join(
                batch.rows.filter(isnull("message_id")), "event_id", "left_semi"
            ),
            batch.name,
        )

    staged = staging.stream()
    dedup_stage = Stage(
        "first-arrivals",
        union_all([staged, emit_new_keys(staged, ["event_id"])]),
        with_cached_batch(write_new_events),
        "update",
    )
    return Job(settings, decode_stage, staging.read_by(dedup_stage))
