"""Test that backfills, merges and exports are correct and idempotent."""

import json
from datetime import date

import pytest

from reelpulse.batch import backfills, merges
from reelpulse.operators import lateness, messages
from reelpulse.operators.changes import EDGE_KEY, count_edge_copies
from reelpulse.operators.scoring import score_comments
from reelpulse.rules import BuzzRules, ToxicityRules
from reelpulse.schemas import (
    COMMENT_SCHEMA,
    INTERACTION_SCHEMA,
    MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
)
from reelpulse.sinks import exports
from reelpulse.sinks.tables import AppendTable, KeyedTable
from tests.helpers import (
    NON_TOXIC_COMMENT,
    TOXIC_COMMENT,
    START_MS,
    assert_same_rows,
    timestamp_at,
    to_multiset,
    comment,
    create_dataframe,
    interaction,
)


def archive(spark, table, *timed_payloads):
    rows = [
        json.loads(payload) | {"publish_time": timestamp_at(seconds)}
        for seconds, payload in timed_payloads
    ]
    return create_dataframe(spark, rows, TABLE_SCHEMAS[table])


def feed(spark, *timed_payloads):
    return create_dataframe(
        spark,
        [
            (message_id, timestamp_at(seconds), payload)
            for message_id, (seconds, payload) in enumerate(timed_payloads)
        ],
        MESSAGE_SCHEMA,
    )


def test_buzz_counts_friend_comments_and_likes_above_watch_threshold(spark, tmp_path):
    actions = [
        ("ann", "like", 2001),
        ("ann", "like", 2000),
        ("bob", "LIKE", 5000),
        ("bob", "share", 5000),
        ("viewer", "comment", 5000),
        ("ann", "comment", 0),
        ("bob", "comment", 0),
    ]
    events = [
        (
            0,
            interaction(
                actor,
                "r",
                event_type,
                watch_time_ms=watch_time_ms,
                event_timestamp=START_MS + i,
            ),
        )
        for i, (actor, event_type, watch_time_ms) in enumerate(actions)
    ]
    edges = create_dataframe(
        spark,
        [("ann", "viewer"), ("bob", "viewer"), ("bob", "viewer")],
        TABLE_SCHEMAS["friend_edges"],
    )
    output = AppendTable(spark, tmp_path)
    for _ in range(2):
        backfills.backfill_buzz(
            archive(spark, "reel_interactions", *events), edges, output
        )
    timestamps_by_count = {
        2: "2025-03-17T00:00:00.005Z",
        3: "2025-03-17T00:00:00.006Z",
        4: "2025-03-17T00:00:00.006Z",
    }
    assert_same_rows(
        output.read(),
        [
            ("viewer", "r", count, timestamp)
            for count, timestamp in timestamps_by_count.items()
        ],
    )


def test_buzz_emits_every_count_for_duplicate_events_and_edges(spark, tmp_path):
    events = archive(spark, "reel_interactions", *[(0, interaction("ann", "r"))] * 250)
    output = AppendTable(spark, tmp_path)
    backfills.backfill_buzz(
        events,
        create_dataframe(
            spark, [("ann", "viewer")] * 100, TABLE_SCHEMAS["friend_edges"]
        ),
        output,
    )
    assert_same_rows(
        output.read().select("unique_friend_likes"),
        [(count,) for count in range(2, 25_001)],
    )


def test_post_is_flagged_strictly_above_ratio_threshold(spark, tmp_path):
    texts_by_post = {
        "three of ten": [TOXIC_COMMENT] * 3 + [NON_TOXIC_COMMENT] * 6 + [""],
        "one of three": [TOXIC_COMMENT, NON_TOXIC_COMMENT, ""],
    }
    comments = [
        (0, comment(post, text))
        for post, texts in texts_by_post.items()
        for text in texts
    ]
    comments += [
        (0, comment("edge", TOXIC_COMMENT, event_timestamp=START_MS + offset_ms))
        for offset_ms in (1, 299_999, 300_000)
    ]
    output = AppendTable(spark, tmp_path)
    for _ in range(2):
        backfills.backfill_toxicity(archive(spark, "post_comments", *comments), output)
    assert_same_rows(
        output.read(),
        [
            (
                "one of three",
                "2025-03-17T00:00:00.000Z",
                "2025-03-17T00:00:00.000Z",
                3,
                1,
                1 / 3,
                True,
            ),
            (
                "edge",
                "2025-03-17T00:00:00.001Z",
                "2025-03-17T00:04:59.999Z",
                2,
                2,
                1.0,
                True,
            ),
            (
                "edge",
                "2025-03-17T00:05:00.000Z",
                "2025-03-17T00:05:00.000Z",
                1,
                1,
                1.0,
                True,
            ),
        ],
    )


def test_merge_feed_handles_out_of_order_and_repeated_batches(spark, tmp_path):
    def make_event(seconds, event_id, actor):
        return seconds, interaction(actor, "r", event_id=event_id)

    target = KeyedTable(spark, tmp_path / "events", ["event_id"])
    rejected = AppendTable(spark, tmp_path / "rejected")
    incomplete = AppendTable(spark, tmp_path / "incomplete")
    archived_events = [
        make_event(5, "a", "kept"),
        make_event(5, "b", "old"),
        make_event(5, "c", "newer"),
        make_event(5, "d", None),
    ]
    merges.initialize_archive_table(
        archive(spark, "reel_interactions", *archived_events), target, incomplete
    )
    batches = {
        "late": [make_event(9, "b", "new"), (9, "{}")],
        "early": [make_event(1, "c", "older"), make_event(1, "d", "only")],
    }
    for batch_name in ("late", "early", "late"):
        merges.merge_feed(
            feed(spark, *batches[batch_name]), target, rejected, batch_name
        )
    assert_same_rows(
        target.read().select("event_id", "actor_id", "found_in"),
        [
            ("a", "kept", "archive"),
            ("b", "new", "both"),
            ("c", "newer", "both"),
            ("d", "only", "feed"),
        ],
    )
    assert (incomplete.read().count(), rejected.read().count()) == (1, 1)


def test_merged_graph_matches_export(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a,kept\na,kept\na,added\nbroken\n")
    existing_edges = count_edge_copies(
        create_dataframe(
            spark, [("a", "kept"), ("a", "removed")], TABLE_SCHEMAS["friend_edges"]
        )
    )
    target = KeyedTable(spark, tmp_path / "edges", EDGE_KEY)
    quarantine = AppendTable(spark, tmp_path / "quarantine")
    target.start_with(existing_edges)
    for expected_changes in ({"added", "kept", "removed"}, {"kept"}):
        diff = merges.merge_graph(str(tmp_path / "export.csv"), target, quarantine)
        assert {change for *_, change in to_multiset(diff)} == expected_changes
        assert_same_rows(target.read(), [("a", "kept", 2), ("a", "added", 1)])
        assert quarantine.read().count() == 1


def test_late_comments_insert_update_and_delete_alerts(spark, tmp_path):
    on_time = [
        (1, comment(post, TOXIC_COMMENT))
        for post in ("untouched", "updated", "withdrawn")
    ]
    late = [
        (300, comment("updated", TOXIC_COMMENT)),
        (300, comment("inserted", TOXIC_COMMENT)),
        *[(300, comment("withdrawn", NON_TOXIC_COMMENT))] * 3,
    ]
    scored_comments = score_comments(archive(spark, "post_comments", *on_time, *late))
    alerts = KeyedTable(spark, tmp_path, lateness.WINDOW_KEYS).start_with(
        lateness.aggregate_on_time_windows(scored_comments).filter("flagged")
    )
    for _ in range(2):
        merges.reconcile_alerts(scored_comments, alerts)
        totals = alerts.read().select("post_id", "total_comments")
        assert_same_rows(totals, [("untouched", 1), ("updated", 2), ("inserted", 1)])


def test_dead_letter_replay_is_idempotent(spark, tmp_path):
    raw_messages = feed(
        spark,
        (0, comment("fine", NON_TOXIC_COMMENT)),
        (0, f"[{comment('wrapped', NON_TOXIC_COMMENT)}]"),
        (0, "ping"),
    )
    accepted = AppendTable(spark, tmp_path / "accepted").replace(
        messages.decode(raw_messages, COMMENT_SCHEMA), "feed"
    )
    redelivered = messages.dead_letters(
        raw_messages.union(raw_messages), COMMENT_SCHEMA
    )
    rejected = AppendTable(spark, tmp_path / "rejected").replace(redelivered, "feed")
    for _ in range(2):
        merges.replay_dead_letters(rejected, accepted)
        assert_same_rows(accepted.read().select("post_id"), [("fine",), ("wrapped",)])


def test_export_overwrites_only_affected_date_partitions(spark, tmp_path):
    for events in (
        [(-1, interaction("ann", "")), (0, interaction("old", ""))],
        [(0, interaction("new", ""))],
    ):
        exports.write_daily_json(
            archive(spark, "reel_interactions", *events),
            INTERACTION_SCHEMA,
            str(tmp_path),
        )
    assert_same_rows(
        exports.read_daily_json(spark, INTERACTION_SCHEMA, str(tmp_path)).select(
            "actor_id", "reel_id", "publish_date"
        ),
        [("ann", "", date(2025, 3, 16)), ("new", "", date(2025, 3, 17))],
    )


def test_payloads_are_written_one_per_line(spark, tmp_path):
    payload = comment("p", "two\r\nlines 😀")
    exports.write_payloads(
        archive(spark, "post_comments", (0, payload), (1, payload)),
        COMMENT_SCHEMA,
        str(tmp_path),
    )
    lines = [
        line
        for file in tmp_path.glob("*/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert list(map(json.loads, lines)) == [json.loads(payload)] * 2


@pytest.mark.parametrize(
    ("rules", "setting"),
    [
        (BuzzRules, {"min_count": 0}),
        (ToxicityRules, {"window_ms": 0}),
        (ToxicityRules, {"ratio_cut": 1}),
    ],
)
def test_invalid_rule_settings_are_rejected(rules, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        rules(**setting)
