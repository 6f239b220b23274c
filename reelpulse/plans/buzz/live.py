"""Streaming buzz jobs, run on a replay of the stored interaction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelpulse.functions.times import epoch_ms
from reelpulse.operators.fan_out import VIEWER_REEL_KEYS, build_live_graph
from reelpulse.plans.workspace import Workspace, run_replay
from reelpulse.scaling.side_table import SideTable
from reelpulse.sinks.outputs import RoutingSink, TextLogSink
from reelpulse.sinks.tables import Sink
from reelpulse.sources.datasets import read_edges, read_interactions, read_table
from reelpulse.sources.graph_files import GraphExports, parse_edges, write_export
from reelpulse.streaming import buzz
from reelpulse.streaming.guard import guarded_buzz_job
from reelpulse.streaming.replay import Replay
from reelpulse.streaming.streaks import expiring_buzz_job

# Cutover time from the stored graph to the newer graph export.
GRAPH_SWITCH_TIME = "2025-03-18T12:00Z"


def buzz_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the buzz job end to end on raw messages and graph files, and return the notification table."""
    workspace = Workspace(spark, "buzz")
    output = workspace.daily_table("notifications")
    _run_buzz_job(
        spark,
        data_dir,
        workspace,
        output,
        TextLogSink(spark, workspace.path("alerts"), "alert_line"),
    )
    return output.read()


def buzz_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buzz job's alert log, with one human-readable line per stored notification."""
    workspace = Workspace(spark, "buzz-alerts")
    log_sink = TextLogSink(spark, workspace.path("alerts"), "alert_line")
    sent_table = workspace.table("sent-lines")
    alert_sink = RoutingSink((lit(True), log_sink), (lit(True), sent_table))
    _run_buzz_job(
        spark, data_dir, workspace, workspace.table("notifications"), alert_sink
    )
    return sent_table.read()


def buzz_restart_new_graph(
    spark: SparkSession, data_dir: str, switch_at: str = GRAPH_SWITCH_TIME
) -> DataFrame:
    """Run the buzz job, restart it with the newer graph, and return the notifications from both runs."""
    output = Workspace(spark, "buzz-restart").table("notifications")
    replay = Replay(spark, cuts_ms=[epoch_ms(switch_at)])
    messages = replay.stream(_read_interaction_messages(spark, data_dir))
    for run_no, read_graph in zip(
        replay.deliveries(), [_load_stored_graph, _load_exported_graph]
    ):
        buzz.tagged_buzz_job(
            messages, read_graph(spark, data_dir), run_no, output, replay.settings
        ).catch_up()
    return output.read()


def buzz_live_graph_refresh(
    spark: SparkSession, data_dir: str, switch_at: str = GRAPH_SWITCH_TIME
) -> DataFrame:
    """Return the notifications from a single run that loads the newer graph export without restarting."""
    workspace = Workspace(spark, "buzz-refresh")
    output = workspace.table("notifications")
    export_dir = workspace.path("exports")
    replay = Replay(spark, cuts_ms=[epoch_ms(switch_at)])
    exports = GraphExports(
        spark, export_dir, initial=_load_stored_graph(spark, data_dir)
    )
    job = buzz.refreshing_buzz_job(
        replay.stream(_read_interaction_messages(spark, data_dir)),
        exports,
        output,
        replay.settings,
    )
    with job.running(trigger_ms=100) as (fan_out_query, count_query):
        for slice_no in replay.deliveries():
            fan_out_query.processAllAvailable()
            if slice_no == 1:
                write_export(
                    read_table(spark, data_dir, "friend_graph_lines"),
                    f"{export_dir}/export-1",
                )
        count_query.processAllAvailable()
    return output.read()


def buzz_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications from a streaming job whose counts are initialized from the archive."""
    archive = read_interactions(spark, data_dir)
    graph = _load_stored_graph(spark, data_dir)
    return run_replay(
        buzz.warm_buzz_job, _read_interaction_messages(spark, data_dir), archive, graph
    )


def buzz_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of counts per viewer and reel, upserted on each micro-batch."""
    serving_table = Workspace(spark, "buzz-counts").keyed_table(
        "counts", VIEWER_REEL_KEYS
    )
    replay = Replay(spark, slices=3)
    messages = replay.stream(_read_interaction_messages(spark, data_dir))
    replay.play(
        buzz.buzz_counts_job(
            messages,
            _load_stored_graph(spark, data_dir),
            serving_table,
            replay.settings,
        )
    )
    return serving_table.read()


def buzz_distinct_friends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming notifications that count each friend once per reel."""
    return run_replay(
        buzz.distinct_friends_job,
        _read_interaction_messages(spark, data_dir),
        _load_stored_graph(spark, data_dir),
    )


def buzz_expiring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming notifications from counts that expire after six hours of inactivity."""
    return run_replay(
        expiring_buzz_job,
        _read_interaction_messages(spark, data_dir),
        _load_stored_graph(spark, data_dir),
    )


def buzz_hold_flagged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streaming notifications, marked as held if the reel was flagged in the last 30 minutes."""
    workspace = Workspace(spark, "buzz-guarded")
    replay = Replay(spark)
    released_table = workspace.table("released")
    held_table = workspace.table("held")
    interactions = replay.stream(_read_interaction_messages(spark, data_dir))
    comments = replay.stream(read_table(spark, data_dir, "comment_messages"))
    graph = _load_exported_graph(spark, data_dir)
    replay.play(
        guarded_buzz_job(
            interactions, comments, graph, released_table, held_table, replay.settings
        )
    )
    return released_table.read().unionByName(held_table.read())


def _run_buzz_job(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    output: Sink,
    alert_sink: Sink,
) -> None:
    graph_path = write_export(
        read_table(spark, data_dir, "friend_graph_lines"), workspace.path("graph")
    )
    replay = Replay(spark)
    messages = replay.stream(_read_interaction_messages(spark, data_dir))
    replay.play(
        buzz.buzz_job(messages, graph_path, output, replay.settings, alerts=alert_sink)
    )


def _read_interaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_messages")


def _load_stored_graph(spark: SparkSession, data_dir: str) -> SideTable:
    return build_live_graph(read_edges(spark, data_dir))


def _load_exported_graph(spark: SparkSession, data_dir: str) -> SideTable:
    return build_live_graph(
        parse_edges(read_table(spark, data_dir, "friend_graph_lines"))
    )
