"""Tests for reading graph exports, uploads and feeds."""

import json

import pytest

from reelpulse.schemas import INTERACTION_SCHEMA
from reelpulse.sinks.tables import AppendTable
from reelpulse.sources.feeds import messages_from_broker_records
from reelpulse.sources.graph_files import GraphExports, load_graph, read_lines
from reelpulse.sources.uploads import load_uploads
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    to_multiset,
    create_dataframe,
    interaction,
    create_session,
)


def test_load_graph_parses_edges_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        "actor_id,friend_id",
        "a,b",
        "a,b",
        "",
        "a",
        "a,",
        "a,,b",
        "a;b",
        ",b",
        'a, "B" ,c',
        "actor_id,friend_id",
    ]
    (tmp_path / "graph.csv").write_text("\r\n".join(lines))
    quarantine = AppendTable(spark, tmp_path / "quarantine")
    edges_df = load_graph(spark, str(tmp_path / "graph.csv"), quarantine)
    assert_same_rows(
        edges_df.drop("file_name"),
        [(2, "a", "b"), (3, "a", "b"), (9, "", "b"), (10, "a", ' "B" ')],
    )
    assert_same_rows(
        quarantine.read().select("line_no", "line_text"), enumerate(lines[3:8], start=4)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for file_name in "ab":
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 1001))
        )
    lines_df = read_lines(
        create_session(spark, {"spark.sql.files.maxPartitionBytes": "700"}),
        str(tmp_path),
    )
    assert_same_rows(
        lines_df.drop("file_name"),
        [(line_no, str(line_no)) for line_no in range(1, 1001)] * 2,
    )


def test_only_exports_with_success_marker_are_loaded(spark, tmp_path):
    exports = GraphExports(spark, tmp_path)
    for version in ("v1", "v2"):
        (tmp_path / version).mkdir()
        (tmp_path / version / "edges.csv").write_text(f"actor,{version}")
    with pytest.raises(FileNotFoundError):
        exports.newest()
    for version in ("v1", "v2"):
        (tmp_path / version / "_SUCCESS").touch()
        assert_same_rows(exports.newest().rows, [("actor", version, 1)])
        assert exports.version == version


def test_load_uploads_reads_folder_and_quarantines_invalid_input(spark, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads/good.json").write_text(
        json.dumps([7, json.loads(interaction("ann", "r"))], indent=2)
    )
    (tmp_path / "uploads/cut.json").write_text("[")
    quarantine = AppendTable(spark, tmp_path / "quarantine")
    events_df = load_uploads(
        spark, str(tmp_path / "uploads"), INTERACTION_SCHEMA, quarantine
    )
    assert_same_rows(events_df.select("element_no", "actor_id"), [(2, "ann")])
    assert_same_rows(
        quarantine.read().drop("file_name"),
        [
            (1, "element is not an object", "7"),
            (None, "file is not exactly one strict JSON array", "["),
        ],
    )


def test_broker_message_ids_preserve_offset_order(spark):
    records = [
        (0, 1, timestamp_at(0), "é".encode()),
        (0, 2, timestamp_at(1), None),
        (1, 1, timestamp_at(2), b"{}"),
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = messages_from_broker_records(create_dataframe(spark, records, schema))
    assert [payload for *_, payload in sorted(to_multiset(messages_df))] == [
        "é",
        None,
        "{}",
    ]
