"""Tests for streaming jobs: output timing, state eviction and crash recovery."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    timestamp_millis,
    when,
)

from reelpulse.operators.fan_out import VIEWER_REEL_KEYS, build_live_graph
from reelpulse.operators.messages import decode
from reelpulse.operators.scoring import LexiconScorer
from reelpulse.scaling.hot_keys import HOT_KEY_ROWS_SETTING
from reelpulse.schemas import COMMENT_SCHEMA, INTERACTION_SCHEMA, TABLE_SCHEMAS
from reelpulse.sinks.outputs import TextLogSink
from reelpulse.sinks.tables import KeyedTable
from reelpulse.sources.feeds import wall_clock
from reelpulse.sources.graph_files import GraphExports
from reelpulse.storage import Folder, shared_root
from reelpulse.streaming import (
    buzz,
    guard,
    intake,
    matching,
    moderator_alerts,
    monitoring,
    streaks,
    toxicity,
)
from reelpulse.streaming.hand_over import StagingSink
from reelpulse.streaming.replay import Replay
from reelpulse.streaming.runtime import Job, StreamSettings, append_stage
from tests.helpers import (
    NON_TOXIC_COMMENT,
    TOXIC_COMMENT,
    START_MS,
    CrashingTable,
    FileFeed,
    assert_same_rows,
    timestamp_at,
    to_multiset,
    comment,
    create_dataframe,
    interaction,
    create_session,
)

HOUR = 3600
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(spark, tmp_path / "feed")


@pytest.fixture
def other_feed(spark, tmp_path):
    return FileFeed(spark, tmp_path / "other-feed")


@pytest.fixture
def output(spark, tmp_path):
    return CrashingTable(spark, tmp_path / "output")


@pytest.fixture
def side_output(spark, tmp_path):
    return CrashingTable(spark, tmp_path / "side-output")


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"))


@pytest.fixture
def graph(spark):
    return build_live_graph(
        create_dataframe(
            spark, [("ann", "viewer"), ("bob", "viewer")], TABLE_SCHEMAS["friend_edges"]
        )
    )


def run_until_crash(job, table):
    table.crash_next = True
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up()


def process_all_available(queries):
    for query in queries:
        query.processAllAvailable()


def read_state_store(spark, settings, stage):
    session = create_session(
        spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    )
    return session.read.format("statestore").load(f"{settings.checkpoint}/{stage}")


def count_updated_state_rows(queries):
    progress_updates = (
        progress for query in queries for progress in query.recentProgress
    )
    return sum(
        operator.numRowsUpdated
        for progress in progress_updates
        for operator in progress.stateOperators
    )


def test_buzz_job_recovers_from_crash_between_sink_writes(
    spark, tmp_path, feed, output, settings
):
    graph_path = tmp_path / "graph.csv"
    log_sink = TextLogSink(spark, tmp_path / "log", "alert_line")
    graph_path.write_text("actor_id,friend_id\nann,a:b\nbob,a:b\nbob,a\n")

    def create_job():
        return buzz.buzz_job(
            feed.stream, str(graph_path), output, settings, alerts=log_sink
        )

    feed.publish(
        *[(0, interaction("ann", "c"))] * 3, (1, interaction("bob", "b:c")), (2, "ping")
    )
    run_until_crash(create_job(), output)
    feed.publish((3, interaction("bob", "c")))
    create_job().catch_up()
    assert_same_rows(
        output.read().drop("buzz_session_ended_at"),
        [("a:b", "c", count) for count in (2, 3, 4)],
    )
    expected_lines = [
        (f"BUZZ ALERT: User a:b has {count} friends who interacted with reel c",)
        for count in (2, 3, 4)
    ]
    assert_same_rows(log_sink.read(), expected_lines)


def test_partially_written_staging_batch_is_ignored(
    spark, tmp_path, monkeypatch, feed, output, settings
):
    monkeypatch.setattr(Folder, "renames_atomically", False)
    (tmp_path / "graph.csv").write_text("ann,viewer")
    job = buzz.buzz_job(feed.stream, str(tmp_path / "graph.csv"), output, settings)
    original_write = Folder.write

    def crash_before_success_marker(folder, *args):
        Path(original_write(folder, *args).path, "_SUCCESS").unlink()
        raise OSError("made-up crash")

    feed.publish((0, interaction("ann", "r")))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Folder, "write", crash_before_success_marker)
        job.catch_up()
    Job(settings, job._stages[1]).catch_up()
    job.catch_up()
    assert output.read().count() == 0
    feed.publish((1, interaction("ann", "r")))
    job.catch_up()
    log_text = "".join(
        file.read_text()
        for file in tmp_path.glob("checkpoint/alert-lines/batch=*/part-*")
    )
    assert (
        log_text == "BUZZ ALERT: User viewer has 2 friends who interacted with reel r\n"
    )


def test_staging_sink_deduplicates_retried_batches_across_log_compaction(
    spark, output, settings
):
    staging_sink = StagingSink(spark, settings, "numbers")
    staging_sink.create(spark.range(0).schema)
    job = Job(
        settings,
        staging_sink.read_by(append_stage("copy", staging_sink.stream(), output)),
    )
    for batch_id in range(12):
        for _ in range(2):
            staging_sink.append(
                spark.range(batch_id, batch_id + 1), f"batch-{batch_id}"
            )
        if batch_id % 3 == 2:
            job.catch_up()
    assert_same_rows(output.read(), spark.range(12))


def test_hot_viewer_reel_pair_emits_alert_for_every_count(
    spark, feed, output, settings
):
    graph = build_live_graph(
        create_dataframe(
            spark,
            [("ann", "viewer")] * 2500 + [("ann", "other")],
            TABLE_SCHEMAS["friend_edges"],
        )
    )
    feed.publish(*[(0, interaction("ann", "r"))] * 10)
    buzz.tagged_buzz_job(feed.stream, graph, 1, output, settings).catch_up()
    totals = {"viewer": 25_000, "other": 10}
    assert_same_rows(
        output.read(),
        [
            (viewer, "r", count + 1, 1)
            for viewer in totals
            for count in range(1, totals[viewer])
        ],
    )


def test_hot_key_batches_with_graph_refreshes_do_not_leak_scratch_folders(
    splitting, tmp_path, output, settings
):
    splitting.conf.set(HOT_KEY_ROWS_SETTING, 1)
    feed = FileFeed(splitting, tmp_path / "feed")
    exports = GraphExports(splitting, tmp_path / "exports")
    scratch_root = Folder(splitting, shared_root(splitting))
    folder_counts = set()
    with buzz.refreshing_buzz_job(feed.stream, exports, output, settings).running(
        trigger_ms=20
    ) as queries:
        for i in range(4):
            create_dataframe(splitting, [("ann,viewer",)], "line string").write.text(
                str(tmp_path / f"exports/{i}")
            )
            feed.publish((i, interaction("ann", "r")))
            process_all_available(queries)
            folder_counts.add(len(scratch_root.names()))
    assert (len(folder_counts), output.read().count()) == (1, 3)


@pytest.mark.parametrize("name", ["streaks", "warnings", "offenders"])
def test_single_message_updates_only_affected_state_rows(
    name, feed, graph, output, settings
):
    job_factories = {
        "streaks": lambda: streaks.expiring_buzz_job(
            feed.stream, graph, output, settings
        ),
        "warnings": lambda: moderator_alerts.early_warnings_job(
            feed.stream, output, settings
        ),
        "offenders": lambda: moderator_alerts.repeat_offenders_job(
            decode(feed.stream, COMMENT_SCHEMA), output, settings
        ),
    }

    def create_message(key):
        return 0, (
            interaction("ann", key)
            if name == "streaks"
            else comment(key, TOXIC_COMMENT, user_id=key)
        )

    with job_factories[name]().running(trigger_ms=20) as queries:
        feed.publish(*(create_message(f"k{i}") for i in range(20_000)))
        process_all_available(queries)
        initial_updates = count_updated_state_rows(queries)
        feed.publish(create_message("k1"))
        process_all_available(queries)
        assert (
            0
            < count_updated_state_rows(queries) - initial_updates
            < 40
            < initial_updates
        )


def test_running_buzz_job_cleans_up_consumed_staging_batches(
    tmp_path, feed, graph, output, settings
):
    with buzz.tagged_buzz_job(feed.stream, graph, 1, output, settings).running(
        trigger_ms=20
    ) as queries:
        for second in range(6):
            feed.publish((second, interaction("ann", "r")))
            process_all_available(queries)
    assert_same_rows(
        output.read(), [("viewer", "r", count, 1) for count in range(2, 7)]
    )
    assert len(list(tmp_path.glob("checkpoint/gains/batch=*"))) == 2


def test_single_run_processes_multiple_batches_with_tables_too_large_to_broadcast(
    splitting, tmp_path, output, settings
):
    edges = [("star", f"fan{i}") for i in range(20)] + [("ann", "fan0")]
    graph = build_live_graph(
        create_dataframe(splitting, edges, TABLE_SCHEMAS["friend_edges"])
    )
    archived_payload = interaction("ann", "r")
    feed = FileFeed(splitting, tmp_path / "feed")
    archive_df = decode(
        create_dataframe(splitting, [(archived_payload,)], "payload string"),
        INTERACTION_SCHEMA,
    )
    with buzz.warm_buzz_job(feed.stream, archive_df, graph, output, settings).running(
        trigger_ms=20
    ) as queries:
        for second in range(3):
            feed.publish((second, archived_payload), (second, interaction("star", "r")))
            process_all_available(queries)
    expected = [(f"fan{i}", "r", count, 0) for i in range(1, 20) for count in (2, 3)]
    assert_same_rows(
        output.read(), expected + [("fan0", "r", count, 1) for count in (2, 3, 4)]
    )


def test_warm_start_counts_archived_events_once(spark, feed, graph, output, settings):
    archived_payload = interaction("ann", "r")
    archive_df = decode(
        create_dataframe(
            spark, [(archived_payload,), (archived_payload,)], "payload string"
        ),
        INTERACTION_SCHEMA,
    )
    for second in range(2):
        feed.publish((second, archived_payload), (second, interaction("bob", "r")))
        buzz.warm_buzz_job(feed.stream, archive_df, graph, output, settings).catch_up()
    assert_same_rows(output.read(), [("viewer", "r", 3, 2), ("viewer", "r", 4, 2)])


def test_replayed_batch_is_not_double_counted_in_serving_table(
    spark, tmp_path, feed, graph, settings
):
    serving_table = KeyedTable(spark, tmp_path / "serving", VIEWER_REEL_KEYS)
    job = buzz.buzz_counts_job(feed.stream, graph, serving_table, settings)
    feed.publish((0, interaction("ann", "r", event_timestamp=9)))
    job.catch_up()
    for commit_file in tmp_path.glob("checkpoint/*/commits/*0*"):
        commit_file.unlink()
    feed.publish((1, interaction("bob", "r", event_timestamp=4)))
    job.catch_up()
    assert_same_rows(serving_table.read(), [("viewer", "r", 2, 4, 9, True)])


def test_distinct_friends_job_counts_each_friend_once_after_crash(
    feed, graph, output, settings
):
    job = buzz.distinct_friends_job(feed.stream, graph, output, settings)
    feed.publish(
        (5, interaction("ann", "r")),
        (1, interaction("bob", "r")),
        (3, interaction("ann", "r")),
    )
    run_until_crash(job, output)
    feed.publish((9, interaction("ann", "r")))
    job.catch_up()
    assert_same_rows(output.read(), [("viewer", "r", 2, "ann", 2)])


def test_streak_state_expires_when_inactivity_exceeds_six_hours(
    spark, feed, graph, output, settings
):
    job = streaks.expiring_buzz_job(feed.stream, graph, output, settings)
    feed.publish((0, interaction("ann", "r")), (0, interaction("ann", "stale")))
    job.catch_up()
    feed.publish((6 * HOUR, interaction("bob", "r")))
    run_until_crash(job, output)
    feed.publish((12 * HOUR + 60, interaction("bob", "r")))
    job.catch_up()
    assert_same_rows(
        output.read(), [("viewer", "r", timestamp_at(0), 2, timestamp_at(6 * HOUR))]
    )
    assert_same_rows(
        read_state_store(spark, settings, "streaks").select("value.groupState.reel_id"),
        [(["r"],)],
    )


def test_toxicity_job_emits_window_once_after_it_closes(feed, output, settings):
    job = toxicity.toxicity_job(feed.stream, output, settings)
    feed.publish(
        (10, comment("p", TOXIC_COMMENT, event_timestamp=7)),
        (20, comment("p", NON_TOXIC_COMMENT, event_timestamp=5)),
    )
    job.catch_up()
    assert output.read().count() == 0
    feed.publish(
        (299.999, comment("p", "", event_timestamp=6)),
        (310, comment("p", TOXIC_COMMENT)),
    )
    run_until_crash(job, output)
    job.catch_up()
    feed.publish((30, comment("p", TOXIC_COMMENT)))
    job.catch_up()
    assert_same_rows(
        output.read(),
        [
            (
                "p",
                "1970-01-01T00:00:00.005Z",
                "1970-01-01T00:00:00.007Z",
                3,
                1,
                1 / 3,
                True,
            )
        ],
    )


def test_toxicity_job_scores_with_large_lexicon(spark, feed, output, settings):
    terms_df = spark.range(20_000).select(
        concat(lit("rude"), F.hex(crc32(F.bin("id")))).alias("term")
    )
    text = " ".join(row.term for row in terms_df.tail(3))
    feed.publish(
        (0, comment("p", text)),
        (0, comment("q", TOXIC_COMMENT)),
        (400, comment("p", NON_TOXIC_COMMENT)),
    )
    toxicity.toxicity_job(
        feed.stream, output, settings, scorer=LexiconScorer(terms_df)
    ).catch_up()
    assert_same_rows(output.read().select("post_id"), [("p",)])


def test_wall_clock_closes_window_when_feed_is_idle(spark, feed, output, settings):
    feed.publish((0, comment("p", TOXIC_COMMENT)))
    job = toxicity.toxicity_job(
        feed.stream,
        output,
        StreamSettings(settings.checkpoint, clock=wall_clock(spark)),
    )
    deadline = time.monotonic() + 120
    with job.running(trigger_ms=200):
        while output.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
    assert_same_rows(output.read().select("post_id", "total_comments"), [("p", 1)])


def test_enriched_job_writes_exactly_once_to_both_sinks(
    spark, feed, output, side_output, settings
):
    revisions = [
        (2, "p", timestamp_at(0), "old", "art", "en"),
        (1, "p", timestamp_at(1), "new", None, "fr"),
    ]
    catalog_df = create_dataframe(spark, revisions, TABLE_SCHEMAS["post_catalog"])
    job = toxicity.enriched_toxicity_job(
        feed.stream, output, side_output, catalog_df, settings
    )
    feed.publish(
        (0, comment("p", TOXIC_COMMENT)),
        (0, comment("unlisted", TOXIC_COMMENT)),
        (1, "ping"),
        (400, comment("p", NON_TOXIC_COMMENT)),
    )
    run_until_crash(job, side_output)
    run_until_crash(job, output)
    job.catch_up()
    alerts_df = output.read().select("post_id", "author_id", "category", "lang_code")
    assert_same_rows(
        alerts_df, [("p", "new", None, "fr"), ("unlisted", None, None, None)]
    )
    assert_same_rows(side_output.read().select("message_id", "payload"), [(2, "ping")])


def test_future_event_timestamp_does_not_make_other_events_late(
    feed, output, side_output, settings
):
    job = toxicity.event_time_job(
        decode(feed.stream, COMMENT_SCHEMA), output, side_output, settings
    )
    feed.publish((0, comment("ahead", TOXIC_COMMENT, event_timestamp=2**62)))
    job.catch_up()
    feed.publish(
        (299.999, comment("p", TOXIC_COMMENT)),
        (300, comment("p", NON_TOXIC_COMMENT)),
        (400, comment("p", "")),
    )
    job.catch_up()
    assert_same_rows(
        output.read().select("post_id", "total_comments", "flagged"), [("p", 1, True)]
    )
    assert_same_rows(
        side_output.read().select("comment_text"), [(NON_TOXIC_COMMENT,), ("",)]
    )


def test_older_edit_does_not_overwrite_newer_edit(spark, tmp_path, feed, settings):
    scores_table = KeyedTable(
        spark, tmp_path / "scores", **toxicity.COMMENT_SCORE_TABLE_OPTIONS
    )
    for seconds, text in (
        (1, NON_TOXIC_COMMENT),
        (9, TOXIC_COMMENT),
        (5, ""),
        (10, None),
    ):
        feed.publish((seconds, comment("p", text, event_id="edited")))
        toxicity.comment_scores_job(feed.stream, scores_table, settings).catch_up()
    assert_same_rows(
        scores_table.read().select("event_id", "comment_text", "toxic"),
        [("edited", TOXIC_COMMENT, True)],
    )


def test_early_warning_is_emitted_immediately_and_only_once(
    spark, feed, output, settings
):
    job = moderator_alerts.early_warnings_job(feed.stream, output, settings)
    for seconds, text in enumerate(
        [TOXIC_COMMENT, NON_TOXIC_COMMENT, NON_TOXIC_COMMENT, TOXIC_COMMENT]
    ):
        feed.publish((seconds, comment("p", text)))
        job.catch_up()
        assert_same_rows(
            output.read(),
            [("p", timestamp_at(0), 2, timestamp_at(2), 3, 1)] if seconds >= 2 else [],
        )
    feed.publish(*[(400, comment("next", TOXIC_COMMENT))] * 3)
    job.catch_up()
    for stage in ("counting", "warnings"):
        assert_same_rows(
            read_state_store(spark, settings, stage).select("key.post_id"), [("next",)]
        )


def test_repeat_offenders_job_recovers_strikes_and_ignores_duplicates(
    feed, output, settings
):
    job = moderator_alerts.repeat_offenders_job(
        decode(feed.stream, COMMENT_SCHEMA), output, settings
    )
    retried_payload = comment("p", TOXIC_COMMENT)
    feed.publish((0, retried_payload), (HOUR, comment("q", TOXIC_COMMENT)))
    run_until_crash(job, output)
    feed.publish(
        (2 * HOUR, retried_payload),
        (24 * HOUR, comment("p", TOXIC_COMMENT)),
        (24 * HOUR + 1, comment("p", TOXIC_COMMENT)),
    )
    job.catch_up()
    assert_same_rows(
        output.read(), [("writer", timestamp_at(24 * HOUR + 1), 3, timestamp_at(HOUR))]
    )


def test_deduplication_keeps_first_valid_message_after_crash(
    spark, feed, output, settings
):
    job = intake.deduplication_job(feed.stream, output, settings)
    actor_by_time = {2: "b", 0: None, 1: "z"}
    feed.publish(
        *(
            (seconds, interaction(actor, "r", event_id="e"))
            for seconds, actor in actor_by_time.items()
        )
    )
    run_until_crash(job, output)
    feed.publish((1000 * HOUR, interaction("a", "r", event_id="e")))
    job.catch_up()
    assert_same_rows(output.read().select("actor_id", "message_id"), [("z", 2)])
    assert (
        "actor_id"
        not in read_state_store(spark, settings, "first-arrivals").schema.simpleString()
    )


def test_hot_reels_job_finds_heavy_hitters_when_reels_outnumber_counters(spark, output):
    row_id = col("id")
    frequent_reel_id = (
        when(row_id % 90 == 0, "above")
        .when(row_id % 210 == 1, "below")
        .when(row_id >= 58_800, "late burst")
    )
    reel_id = coalesce(frequent_reel_id, row_id.cast("string")).alias("reel_id")
    interactions_df = spark.range(60_000).select(
        reel_id, timestamp_millis(row_id + START_MS).alias("publish_time")
    )
    replay = Replay(spark, slices=3)
    replay.play(
        monitoring.hot_reels_job(
            replay.stream(interactions_df), output, replay.settings
        )
    )
    estimates = {
        reel_id: estimate for _, reel_id, _, estimate in to_multiset(output.read())
    }
    assert estimates == pytest.approx(
        {"above": 667, "late burst": 1181}, abs=0.0025 * 60_000
    )


def test_matching_waits_for_lagging_feed_then_evicts_state(
    feed, other_feed, output, settings
):
    with matching.comment_matching_job(
        feed.stream, other_feed.stream, output, settings
    ).running(20) as (query,):
        feed.publish(
            (0, interaction("writer", "r")),
            (0, interaction("writer", "mute")),
            (HOUR, interaction("x", "r")),
        )
        query.processAllAvailable()
        assert output.read().count() == 0
        other_feed.publish(
            (120, comment("r", TOXIC_COMMENT)),
            (120.001, comment("r", NON_TOXIC_COMMENT)),
            (HOUR, comment("r", NON_TOXIC_COMMENT)),
        )
        query.processAllAvailable()
        # State holds only the last interaction, plus the last comment in each of its two windows.
        assert (
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
            == 3
        )
    assert_same_rows(
        output.read(), [(0, 0, "writer", "r", True), (1, None, "writer", "mute", None)]
    )


def test_guarded_buzz_buffers_large_fan_out_in_few_state_rows(
    spark, feed, other_feed, output, side_output, settings
):
    viewers = [f"v{i}" for i in range(1200)]
    graph = build_live_graph(
        create_dataframe(
            spark,
            [("ann", viewer) for viewer in viewers],
            TABLE_SCHEMAS["friend_edges"],
        )
    )
    feed.publish(
        *((seconds, interaction("ann", "r")) for seconds in (0, 299.999, 300, 9000))
    )
    other_feed.publish(
        (5, comment("r", TOXIC_COMMENT)), (9000, comment("r", NON_TOXIC_COMMENT))
    )
    job = guard.guarded_buzz_job(
        feed.stream, other_feed.stream, graph, output, side_output, settings
    )
    with job.running(trigger_ms=20) as queries:
        process_all_available(queries)
        assert 0 < count_updated_state_rows(queries[-1:]) < 40
    assert_same_rows(
        output.read(),
        [(viewer, "r", 2, timestamp_at(299.999), False, None) for viewer in viewers],
    )
    assert_same_rows(
        side_output.read(),
        [
            (viewer, "r", 3, timestamp_at(300), True, timestamp_at(300))
            for viewer in viewers
        ],
    )


class TestGuardedBuzz:
    @pytest.fixture
    def job(self, feed, other_feed, graph, output, side_output, settings):
        return guard.guarded_buzz_job(
            feed.stream, other_feed.stream, graph, output, side_output, settings
        )

    @pytest.fixture(params=[1, -1], ids=["interactions first", "comments first"])
    def deliveries(self, request, feed, other_feed):
        interactions = [
            (seconds, interaction("ann", "r"))
            for seconds in (0, 299, 300, 2099, 2100, 9000)
        ]
        comments = [
            (5, comment("r", TOXIC_COMMENT)),
            (9000, comment("r", NON_TOXIC_COMMENT)),
        ]
        return [(feed, interactions), (other_feed, comments)][:: request.param]

    def assert_held_for_half_an_hour(self, released, held):
        assert_same_rows(
            released.read().select("alert_time", "flag_time"),
            [(timestamp_at(299), None), (timestamp_at(2100), None)],
        )
        assert_same_rows(
            held.read().select("alert_time", "flag_time"),
            [
                (timestamp_at(300), timestamp_at(300)),
                (timestamp_at(2099), timestamp_at(300)),
            ],
        )

    def test_output_is_independent_of_feed_arrival_order(
        self, job, deliveries, output, side_output
    ):
        with job.running(trigger_ms=20) as queries:
            for target_feed, timed_payloads in deliveries:
                target_feed.publish(*timed_payloads)
                process_all_available(queries)
        self.assert_held_for_half_an_hour(output, side_output)

    def test_no_data_loss_across_restarts_and_crashes(
        self, job, deliveries, feed, other_feed, output, side_output
    ):
        for target_feed, timed_payloads in deliveries:
            target_feed.publish(*timed_payloads)
            job.catch_up()
        feed.publish((9001, interaction("ann", "r")))
        other_feed.publish((9001, comment("r", NON_TOXIC_COMMENT)))
        run_until_crash(job, output)
        job.catch_up()
        self.assert_held_for_half_an_hour(output, side_output)
