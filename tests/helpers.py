"""Helpers for building test inputs and comparing results."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelpulse.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from reelpulse.schemas import MESSAGE_SCHEMA
from reelpulse.sinks.tables import AppendTable
from reelpulse.sources.feeds import open_feed

HOT_KEY_SPLIT_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# Synthetic comments: one that the keyword scorer classifies as toxic and one that it does not.
TOXIC_COMMENT = "Stupid awful trash!"
NON_TOXIC_COMMENT = "Lovely clip"

START = datetime(2025, 3, 17, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000


def create_session(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, without starting Python workers."""
    struct_type = spark.createDataFrame([], schema).schema
    return spark.createDataFrame(create_arrow_table(rows, struct_type), struct_type)


def create_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def to_multiset(rows):
    """Convert tuples, a DataFrame or an Arrow table to a multiset of normalized rows for comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def get_physical_plan(df):
    """Return the physical plan as a string. This is the final AQE plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def interaction(actor_id, reel_id, event_type="comment", **overrides):
    event = {
        "event_id": f"e-{uuid.uuid4().hex}",
        "event_timestamp": START_MS,
        "event_type": event_type,
        "actor_id": actor_id,
        "reel_id": reel_id,
        "author_id": "creator",
        "watch_time_ms": 5000,
        "surface": "explore",
    }
    return json.dumps(event | overrides)


def comment(post, text, **overrides):
    event = {
        "event_id": f"c-{uuid.uuid4().hex}",
        "event_timestamp": START_MS,
        "user_id": "writer",
        "post_id": post,
        "comment_text": text,
    }
    return json.dumps(event | overrides)


class FileFeed:
    """A directory-backed streaming source that tests publish messages to."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.stream = open_feed(spark, str(folder))
        self._sent = 0

    def publish(self, *timed_payloads):
        """Atomically publish ``(seconds, payload)`` pairs, where ``seconds`` is the offset from ``START``."""
        rows = [
            (self._sent + index, timestamp_at(seconds), payload)
            for index, (seconds, payload) in enumerate(timed_payloads)
        ]
        self._sent += len(rows)
        temp_path = self.folder / f"_{self._sent}"
        pq.write_table(create_arrow_table(rows, MESSAGE_SCHEMA), temp_path)
        temp_path.rename(self.folder / f"{self._sent}.parquet")


class CrashingTable(AppendTable):
    """A table that can inject a failure after a batch is written but before Spark commits it."""

    crash_next = False

    def append(self, df, batch_name):
        written = super().append(df, batch_name)
        if self.crash_next:
            self.crash_next = False
            raise OSError("made-up crash")
        return written
