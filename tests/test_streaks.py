"""Tests for the intermediate output and state key cardinality of expiring counts."""

from pathlib import Path

from pyspark.sql.functions import col, lit

from reelpulse.operators.fan_out import build_live_graph
from reelpulse.sinks.tables import AppendTable
from reelpulse.streaming.runtime import StreamSettings
from reelpulse.streaming.streaks import expiring_buzz_job
from tests.helpers import FileFeed, assert_same_rows, timestamp_at, interaction

HOUR = 3600


def test_bursts_add_no_intermediate_rows_and_use_bounded_state_keys(spark, tmp_path):
    actor_id = col("id").cast("string")
    graph = build_live_graph(
        spark.range(50_000).select(
            actor_id.alias("actor_id"), lit("viewer").alias("friend_id")
        )
    )
    feed = FileFeed(spark, tmp_path / "feed")
    output = AppendTable(spark, tmp_path / "output")
    settings = StreamSettings(str(tmp_path / "checkpoint"))
    events = [(0, "1"), (0, "1"), (0, "2"), (6, "3"), (13, "1"), (14, "2")]
    feed.publish(*((hour * HOUR, interaction(actor, "r")) for hour, actor in events))
    expiring_buzz_job(feed.stream, graph, output, settings).catch_up(flush=False)
    expected_alerts = [
        (0, 2, 0),
        (0, 3, 0),
        (0, 4, 6 * HOUR),
        (13 * HOUR, 2, 14 * HOUR),
    ]
    assert_same_rows(
        output.read(),
        [
            ("viewer", "r", timestamp_at(start), count, timestamp_at(time))
            for start, count, time in expected_alerts
        ],
    )
    assert AppendTable(spark, f"{settings.checkpoint}/gains").read().count() == len(
        set(events)
    )
    assert int(Path(settings.checkpoint, "shards").read_text()) <= 256
