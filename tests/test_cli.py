"""Test CLI commands using the shared test Spark session."""

import json
import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

import reelpulse
from reelpulse.cli import main
from reelpulse.plans.registry import discover_queries
from reelpulse.schemas import BUZZ_NOTIFICATION_SCHEMA, TABLE_SCHEMAS
from reelpulse.sinks.tables import AppendTable, KeyedTable
from reelpulse.streaming.runtime import Job
from tests.helpers import (
    NON_TOXIC_COMMENT,
    TOXIC_COMMENT,
    START_MS,
    FileFeed,
    assert_same_rows,
    timestamp_at,
    comment,
    create_dataframe,
    interaction,
)


def run(command, *flags, **options):
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    main([command, *flags, *option_args])


def store(spark, directory, table, rows):
    create_dataframe(spark, rows, TABLE_SCHEMAS[table]).write.parquet(
        str(directory / f"{table}.parquet")
    )
    return directory / f"{table}.parquet"


def to_archive_record(payload):
    return json.loads(payload) | {"publish_time": timestamp_at(0)}


@pytest.mark.parametrize(
    ("command", "required"),
    [
        ("buzz", ["--input", "--graph", "--output"]),
        ("toxicity", ["--input", "--output"]),
        ("toxicity-enriched", ["--input", "--output", "--dead-letters", "--lookup"]),
    ],
)
def test_streaming_commands_report_missing_required_arguments(
    capsys, command, required
):
    with pytest.raises(SystemExit):
        run(command)
    assert sorted(
        capsys.readouterr().err.split("required: ")[1].strip().split(", ")
    ) == sorted(required)


def test_lists_all_queries_from_zipped_package(tmp_path):
    zip_path = shutil.make_archive(
        tmp_path / "package", "zip", Path(reelpulse.__file__).parents[1], "reelpulse"
    )
    command = [sys.executable, "-m", "reelpulse", "list"]
    stdout = subprocess.check_output(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": zip_path}, text=True
    )
    assert [line.split(": ")[0] for line in stdout.splitlines()] == sorted(
        discover_queries()
    )


@pytest.mark.parametrize(
    ("command", "extras", "column"),
    [
        ("buzz-distinct", "graph", "actor_id"),
        ("buzz-expiring", "graph", "streak_start"),
        ("buzz-refreshing", "exports", "graph_version"),
        ("buzz-warm", "graph interactions", "archive_count"),
        ("buzz-counts", "graph", "buzz_count"),
        ("buzz-guarded", "graph comments held", "flag_time"),
        ("toxicity-sliding", "", "bucket_end"),
        ("toxicity-conversations", "", "session_end"),
        ("toxicity-event-time", "late", "bucket_start_ms"),
        ("early-warnings", "", "toxic_so_far"),
        ("repeat-offenders", "", "strikes"),
        ("comment-scores", "", "toxicity_score"),
        ("match-comments", "comments", "comment_message_id"),
        ("deduplicate", "", "surface"),
        ("dead-letters", "comments", "reason"),
        ("archive-feeds", "comments", "publish_date"),
        ("feed-health", "comments", "reject_rate"),
        ("delivery-lag", "comments", "clock_ahead"),
        ("reel-engagement", "", "view_count"),
        ("hot-reels", "", "day_total"),
    ],
)
def test_streaming_command_creates_output_table_and_runs_job(
    spark, tmp_path, monkeypatch, command, extras, column
):
    trigger_intervals = []
    monkeypatch.setattr(
        Job, "run", lambda job, trigger_ms: trigger_intervals.append(trigger_ms)
    )
    directories = {
        name: tmp_path / name for name in ("input", "output", *extras.split())
    }
    for directory in directories.values():
        directory.mkdir()
    run(command, trigger_ms=5, **directories)
    assert trigger_intervals == [5]
    assert column in AppendTable(spark, directories["output"]).schema.names


def test_buzz_resumes_from_checkpoint_in_output_directory(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed")
    output_path = tmp_path / "output"
    (tmp_path / "graph.csv").write_text("ann,viewer")
    for _ in range(2):
        feed.publish((0, interaction("ann", "r")), (0, interaction("ann", "r")))
        run(
            "buzz",
            "--catch-up",
            input=feed.folder,
            graph=tmp_path / "graph.csv",
            output=output_path,
            min_count=3,
        )
    assert_same_rows(
        AppendTable(spark, output_path).read().select("unique_friend_likes"),
        [(3,), (4,)],
    )


def test_toxicity_supports_text_source_custom_terms_and_connector_sink(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    for seconds, text in ((0, "Meh and blah"), (600, NON_TOXIC_COMMENT)):
        file = tmp_path / f"feed/{seconds}.jsonl"
        file.write_text(comment("p", text))
        os.utime(file, (START_MS // 1000 + seconds,) * 2)
    terms_path = store(
        spark, tmp_path, "moderation_terms", [("meh", None), ("BLAH", None)]
    )
    source_options = {
        "input": tmp_path / "feed",
        "input_format": "text",
        "input_option": "maxFilesPerTrigger=1",
    }
    sink_options = {
        "output": tmp_path / "output",
        "connector": "orc",
        "checkpoint": tmp_path / "checkpoint",
    }
    run("toxicity", "--catch-up", terms=terms_path, **source_options, **sink_options)
    assert_same_rows(
        spark.read.orc(str(tmp_path / "output")).select("post_id", "toxic_comments"),
        [("p", 1)],
    )


def test_buzz_maps_source_columns_and_appends_to_existing_table(spark, tmp_path):
    schema = "data binary, arrived_at timestamp, record_id string"
    records = [
        (interaction("ann", "r").encode(), timestamp_at(0), str(i)) for i in range(2)
    ]
    create_dataframe(spark, records, schema).write.orc(str(tmp_path / "feed"))
    create_dataframe(
        spark, [("old", "r", 9, "then")], BUZZ_NOTIFICATION_SCHEMA
    ).write.saveAsTable("notified")
    (tmp_path / "graph.csv").write_text("ann,viewer")
    flags = (
        "--catch-up",
        "--catalog",
        "--input-columns",
        "record_id",
        "arrived_at",
        "data",
    )
    source_options = {
        "input": tmp_path / "feed",
        "input_format": "orc",
        "input_schema": schema,
    }
    sink_options = {
        "output": "notified",
        "checkpoint": tmp_path / "checkpoint",
        "alerts": "-",
    }
    run("buzz", *flags, graph=tmp_path / "graph.csv", **source_options, **sink_options)
    assert spark.table("notified").schema == BUZZ_NOTIFICATION_SCHEMA
    assert_same_rows(
        spark.table("notified").drop("buzz_session_ended_at"),
        [("old", "r", 9), ("viewer", "r", 2)],
    )


def test_enriched_toxicity_scores_with_trained_model(spark, tmp_path):
    reviews = [
        (review_id, timestamp_at(0), None, text, text == "blah")
        for review_id, text in enumerate(["blah", NON_TOXIC_COMMENT] * 5)
    ]
    run(
        "train-classifier",
        reviews=store(spark, tmp_path, "comment_reviews", reviews),
        model=tmp_path / "model",
    )
    feed = FileFeed(spark, tmp_path / "feed")
    feed.publish(
        (0, comment("p", "blah")),
        (0, comment("q", NON_TOXIC_COMMENT)),
        (1, "ping"),
        (600, comment("p", NON_TOXIC_COMMENT)),
    )
    catalog_path = store(
        spark,
        tmp_path,
        "post_catalog",
        [(1, "p", timestamp_at(0), "maker", "art", "en")],
    )
    directories = {
        name: tmp_path / name for name in ("output", "dead_letters", "model")
    }
    run(
        "toxicity-enriched",
        "--catch-up",
        input=feed.folder,
        lookup=catalog_path,
        **directories,
    )
    assert_same_rows(
        AppendTable(spark, directories["output"]).read().select("post_id", "author_id"),
        [("p", "maker")],
    )
    assert AppendTable(spark, directories["dead_letters"]).read().count() == 1


def test_backfills_apply_threshold_options(spark, tmp_path):
    likes_path = store(
        spark,
        tmp_path,
        "reel_interactions",
        [to_archive_record(interaction("ann", "r", "like", watch_time_ms=10))],
    )
    edges_path = store(
        spark, tmp_path, "friend_edges", [("ann", "viewer"), ("ann", None)]
    )
    run(
        "buzz-backfill",
        interactions=likes_path,
        edges=edges_path,
        output=tmp_path / "buzz",
        watch_cut_ms=9,
        min_count=1,
    )
    assert AppendTable(spark, tmp_path / "buzz").read().count() == 1

    texts_by_timestamp = {0: "awful", 1000: TOXIC_COMMENT, 1001: NON_TOXIC_COMMENT}
    records = [
        to_archive_record(comment("p", text, event_timestamp=timestamp_ms))
        for timestamp_ms, text in texts_by_timestamp.items()
    ]
    comments_path = store(spark, tmp_path, "post_comments", records)
    run(
        "toxicity-backfill",
        comments=comments_path,
        output=tmp_path / "flags",
        window_ms=1000,
        score_cut=0.3,
        ratio_cut=0.5,
    )
    assert_same_rows(
        AppendTable(spark, tmp_path / "flags").read().select("total_comments"), [(1,)]
    )


def test_merge_commands_initialize_target_tables(spark, tmp_path):
    (tmp_path / "graph.csv").write_text("a,b")
    run(
        "merge-graph",
        graph=tmp_path / "graph.csv",
        output=tmp_path / "edges",
        quarantine=tmp_path / "lines",
    )
    assert_same_rows(
        KeyedTable(spark, tmp_path / "edges", ["actor_id", "friend_id"]).read(),
        [("a", "b", 1)],
    )

    archive_path = store(
        spark,
        tmp_path,
        "reel_interactions",
        [to_archive_record(interaction("ann", "r"))],
    )
    messages_path = store(
        spark,
        tmp_path,
        "interaction_messages",
        [(1, timestamp_at(0), interaction("bob", "r"))],
    )
    run(
        "merge-feed",
        interactions=archive_path,
        messages=messages_path,
        output=tmp_path / "events",
        quarantine=tmp_path / "quarantine",
    )
    events = KeyedTable(spark, tmp_path / "events", ["event_id"]).read()
    assert_same_rows(
        events.select("actor_id", "found_in"), [("ann", "archive"), ("bob", "feed")]
    )


def test_dead_letters_are_stored_and_replayed(spark, tmp_path):
    interaction_feed = FileFeed(spark, tmp_path / "interactions")
    comment_feed = FileFeed(spark, tmp_path / "comments")
    comment_feed.publish((0, f"[{comment('wrapped', NON_TOXIC_COMMENT)}]"))
    run(
        "dead-letters",
        "--catch-up",
        input=interaction_feed.folder,
        comments=comment_feed.folder,
        output=tmp_path / "dead",
    )
    run(
        "replay-dead-letters",
        dead_letters=tmp_path / "dead",
        output=tmp_path / "accepted",
    )
    assert_same_rows(
        AppendTable(spark, tmp_path / "accepted").read().select("post_id"),
        [("wrapped",)],
    )


def test_active_users_are_computed_incrementally(spark, tmp_path):
    for day, actors in enumerate([["ann", "bob"], ["bob", "cy"]]):
        rows = [
            to_archive_record(interaction(actor, "r"))
            | {"publish_time": timestamp_at(86_400 * day)}
            for actor in actors
        ]
        events_path = store(spark, tmp_path / str(day), "reel_interactions", rows)
        run(
            "active-users",
            interactions=events_path,
            summaries=tmp_path / "summaries",
            output=tmp_path / "users",
        )
        run("export-interactions", interactions=events_path, output=tmp_path / "export")
    active_users = AppendTable(spark, tmp_path / "users").read()
    assert_same_rows(
        active_users.select("daily_users", "weekly_users"), [(2, 2), (2, 3)]
    )
    assert len(list(tmp_path.glob("export/publish_date=*"))) == 2


def test_dashboard_overwrites_previous_output(spark, tmp_path):
    create_dataframe(spark, [], TABLE_SCHEMAS["post_catalog"]).createOrReplaceTempView(
        "listed_posts"
    )
    for comment_count in (1, 2):
        comments_path = store(
            spark,
            tmp_path / str(comment_count),
            "post_comments",
            [to_archive_record(comment("p", TOXIC_COMMENT))] * comment_count,
        )
        run(
            "dashboard",
            comments=comments_path,
            lookup="listed_posts",
            output=tmp_path / "dashboard",
        )
    dashboard = AppendTable(spark, tmp_path / "dashboard").read()
    assert_same_rows(
        dashboard.select("grain", "toxic_comments"), [(grain, 2) for grain in range(4)]
    )


def test_runs_query_by_name(spark, tmp_path):
    store(spark, tmp_path, "friend_edges", [("a", "c"), ("a", "b")])
    run("query", "friend_adjacency", data=tmp_path, output=tmp_path / "output")
    assert_same_rows(
        AppendTable(spark, tmp_path / "output").read(), [("a", ["b", "c"], 2)]
    )
