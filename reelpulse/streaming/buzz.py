"""Streaming buzz jobs with lifetime counts. Build a ``graph`` with ``build_live_graph`` or ``read_live_graph``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, unix_millis

from reelpulse.operators import buzz
from reelpulse.operators.fan_out import (
    VIEWER_REEL_KEYS,
    compute_contributions,
    weight_by_edge_multiplicity,
    pre_aggregate_events,
)
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.side_table import SideTable
from reelpulse.schemas import (
    BUZZ_COUNT_SCHEMA,
    BUZZ_NOTIFICATION_SCHEMA,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    make_schema,
)
from reelpulse.sinks.outputs import TextLogSink
from reelpulse.sinks.tables import AppendTable, KeyedTable, Sink
from reelpulse.sources.graph_files import GraphExports, read_live_graph
from reelpulse.streaming.counting import (
    count_stage,
    counts_passed,
    fan_out_stage,
    make_fan_out_transform,
    numbering_stage,
    decode_quality_events,
)
from reelpulse.streaming.runtime import (
    Batch,
    Job,
    Stage,
    StreamSettings,
    with_cached_batch,
)
from reelpulse.streaming.state import batch_totals, first_arrivals


def buzz_job(
    messages: DataFrame,
    graph_path: str,
    output: Sink,
    settings: StreamSettings,
    rules: BuzzRules = BUZZ,
    alerts: Sink | None = None,
) -> Job:
    """Build a job that notifies viewers whose friends engage with a reel, writing to ``output`` and ``alerts``.

    The graph's text files are read once. Counts never expire, and every increment at or above
    ``rules.min_count`` emits a notification stamped with the processing time. ``alerts`` receives the
    alert lines and defaults to a text log at ``alert-lines`` under the checkpoint directory.
    """
    alerts = alerts or TextLogSink(
        messages.sparkSession, f"{settings.checkpoint}/alert-lines", "alert_line"
    )
    output.create(BUZZ_NOTIFICATION_SCHEMA)
    alerts.create(make_schema(BUZZ_COUNT_SCHEMA, alert_line=STRING))
    graph = read_live_graph(messages.sparkSession, graph_path)

    def write_notifications(batch: Batch) -> None:
        with counts_passed(batch_totals(batch.rows, VIEWER_REEL_KEYS), rules) as counts:
            output.append(
                buzz.to_notifications(counts, unix_millis(current_timestamp())),
                batch.name,
            )
            alerts.append(buzz.with_alert_message(counts), batch.name)

    fan_out, deltas = fan_out_stage(
        decode_quality_events(messages, rules),
        make_fan_out_transform(graph),
        settings,
        [graph.release],
    )
    return Job(settings, fan_out, count_stage(deltas, write_notifications))


def tagged_buzz_job(
    messages: DataFrame,
    graph: SideTable,
    run_no: int,
    output: Sink,
    settings: StreamSettings,
    rules: BuzzRules = BUZZ,
) -> Job:
    """Build a buzz job that tags each notification with the ``run_no`` in which its count was reached."""
    output.create(make_schema(BUZZ_COUNT_SCHEMA, run_no=INT))

    def write_notifications(batch: Batch) -> None:
        with counts_passed(batch_totals(batch.rows, VIEWER_REEL_KEYS), rules) as counts:
            output.append(counts.withColumn("run_no", lit(run_no)), batch.name)

    fan_out, deltas = fan_out_stage(
        decode_quality_events(messages, rules),
        make_fan_out_transform(graph),
        settings,
        [graph.release],
    )
    return Job(settings, fan_out, count_stage(deltas, write_notifications))


def refreshing_buzz_job(
    messages: DataFrame,
    exports: GraphExports,
    output: Sink,
    settings: StreamSettings,
    rules: BuzzRules = BUZZ,
) -> Job:
    """Build a buzz job that uses the latest graph for each micro-batch and records it in ``graph_version``."""

    def fan_out_with_latest_graph(events: DataFrame) -> DataFrame:
        compute_deltas = make_fan_out_transform(exports.newest())
        return compute_deltas(events).withColumn("graph_version", lit(exports.version))

    events = decode_quality_events(messages, rules)
    schema = make_schema(BUZZ_COUNT_SCHEMA, graph_version=STRING)
    fan_out, deltas = fan_out_stage(
        events,
        fan_out_with_latest_graph,
        settings,
        [exports.release],
        graph_version=STRING,
    )
    return Job(
        settings,
        fan_out,
        numbering_stage(deltas, ["graph_version"], schema, output, rules),
    )


def warm_buzz_job(
    messages: DataFrame,
    archive: DataFrame,
    graph: SideTable,
    output: Sink,
    settings: StreamSettings,
    rules: BuzzRules = BUZZ,
) -> Job:
    """Build a buzz job that bootstraps its counts from ``archive`` and skips events already archived.

    The archive is read only on the first run, which saves its ids and counts under the checkpoint directory.
    The state store holds only the stream's contributions, so the archive is never double-counted.
    """
    schema = make_schema(BUZZ_COUNT_SCHEMA, archive_count=LONG)
    output.create(schema)
    contributions = compute_contributions(
        pre_aggregate_events(archive.filter(rules.is_quality())), graph.rows
    )
    archive_totals = contributions.groupBy(*VIEWER_REEL_KEYS).agg(
        F.sum("weight").alias("archive_count")
    )
    initial_counts = _materialize_side_table(
        archive_totals, VIEWER_REEL_KEYS, f"{settings.checkpoint}/starting-counts"
    )
    archived_ids = _materialize_side_table(
        archive.select("event_id").distinct(),
        ["event_id"],
        f"{settings.checkpoint}/known-ids",
    )

    def fan_out_new_events(events: DataFrame) -> DataFrame:
        return archived_ids.join(events, "left_anti").transform(
            make_fan_out_transform(graph)
        )

    def write_notifications(batch: Batch) -> None:
        increments = initial_counts.join(
            batch_totals(batch.rows, VIEWER_REEL_KEYS), "left"
        ).fillna(0, "archive_count")
        with counts_passed(
            increments.withColumn("total", col("total") + col("archive_count")), rules
        ) as counts:
            output.append(counts.select(*schema.names), batch.name)

    events = decode_quality_events(messages, rules, "event_id")
    fan_out, deltas = fan_out_stage(
        events, fan_out_new_events, settings, [graph.release, archived_ids.release]
    )
    return Job(
        settings,
        fan_out,
        count_stage(
            deltas, with_cached_batch(write_notifications), [initial_counts.release]
        ),
    )


def distinct_friends_job(
    messages: DataFrame,
    graph: SideTable,
    output: Sink,
    settings: StreamSettings,
    rules: BuzzRules = BUZZ,
) -> Job:
    """Build a buzz job that counts each friend once per reel, deduplicating events before the fan-out."""
    order_fields = {"publish_time": TIMESTAMP, "message_id": LONG}
    deduplicated = first_arrivals(
        decode_quality_events(messages, rules, *order_fields),
        ["actor_id", "reel_id"],
        list(order_fields),
    )

    def fan_out_with_unit_weight(events: DataFrame) -> DataFrame:
        return graph.join(events).withColumn("weight", lit(1))

    fan_out, deltas = fan_out_stage(
        deduplicated,
        fan_out_with_unit_weight,
        settings,
        [graph.release],
        **order_fields,
        actor_id=STRING,
    )
    schema = make_schema(BUZZ_COUNT_SCHEMA, actor_id=STRING, message_id=LONG)
    return Job(
        settings,
        fan_out,
        numbering_stage(deltas, [*order_fields, "actor_id"], schema, output, rules),
    )


def buzz_counts_job(
    messages: DataFrame,
    graph: SideTable,
    serving: KeyedTable,
    settings: StreamSettings,
    rules: BuzzRules = BUZZ,
) -> Job:
    """Build a job that upserts current buzz counts into ``serving``, a table keyed by viewer and reel."""

    def fan_out_with_time_range(events: DataFrame) -> DataFrame:
        event_stats = events.groupBy("actor_id", "reel_id").agg(
            count("*").alias("weight"),
            F.min("event_timestamp").alias("first_ms"),
            F.max("event_timestamp").alias("last_ms"),
        )
        return weight_by_edge_multiplicity(graph.join(event_stats))

    events = decode_quality_events(messages, rules, "event_timestamp")
    fan_out, deltas = fan_out_stage(
        events,
        fan_out_with_time_range,
        settings,
        [graph.release],
        first_ms=LONG,
        last_ms=LONG,
    )
    grouped = deltas.stream().groupBy(*VIEWER_REEL_KEYS)
    counts = grouped.agg(
        F.sum("weight").alias("buzz_count"),
        F.min("first_ms").alias("first_event_ms"),
        F.max("last_ms").alias("last_event_ms"),
        (F.sum("weight") >= rules.min_count).alias("buzzing"),
    )
    serving.create(counts.schema)
    upsert = Stage("count", counts, lambda batch: serving.merge(batch.rows), "update")
    return Job(settings, fan_out, deltas.read_by(upsert))


def _materialize_side_table(
    df: DataFrame, join_keys: Sequence[str], path: str
) -> SideTable:
    table = AppendTable(df.sparkSession, path).create(df.schema)
    if not table.batches():
        table.append(df, "archive")
    return SideTable(table.read(), join_keys)
