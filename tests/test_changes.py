"""Test that a merge upserts only changed rows and shuffles the target table once."""

import re

from reelpulse.operators.changes import get_event_upserts
from reelpulse.scaling.sizes import TASK_ROWS_SETTING
from reelpulse.sinks.tables import KeyedTable
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    get_physical_plan,
    create_dataframe,
    create_session,
)

EVENTS_SCHEMA = (
    "event_id string, surface string, publish_time timestamp, found_in string"
)


def get_shuffle_partition_counts(df):
    return re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(df))


def test_large_merge_shuffles_each_side_once_with_bounded_partition_size(
    spark, tmp_path
):
    session = create_session(
        spark, {TASK_ROWS_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    archived_rows = [
        (event_id, "m", timestamp_at(5), "archive")
        for event_id in ("kept", "newer", "older", "tied")
    ]
    feed_rows = [
        ("newer", "a", timestamp_at(6)),
        ("older", "z", timestamp_at(4)),
        ("tied", "z", timestamp_at(5)),
        ("new", "a", timestamp_at(1)),
        ("new", "b", timestamp_at(1)),
    ]
    target = KeyedTable(session, tmp_path / "events", ["event_id"]).start_with(
        create_dataframe(session, archived_rows, EVENTS_SCHEMA)
    )
    incoming_events = create_dataframe(
        session, [(*event, "feed") for event in feed_rows], EVENTS_SCHEMA
    )
    upserts = get_event_upserts(target.read(), incoming_events)
    assert get_shuffle_partition_counts(upserts) == ["5", "5"]
    merged = target.merge(upserts).read()
    assert set(get_shuffle_partition_counts(merged)) == {"4"}
    updated_rows = [
        ("newer", "a", timestamp_at(6), "both"),
        ("older", "m", timestamp_at(5), "both"),
        ("tied", "z", timestamp_at(5), "both"),
    ]
    assert_same_rows(
        merged, [archived_rows[0], *updated_rows, ("new", "b", timestamp_at(1), "feed")]
    )
    assert_same_rows(get_event_upserts(merged, incoming_events), [])
