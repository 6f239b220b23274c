"""Idempotent jobs that merge newer data into a stored table."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from reelpulse.operators import changes, lateness, messages
from reelpulse.operators.rows import drop_null_rows, all_not_null
from reelpulse.rules import TOXICITY, ToxicityRules
from reelpulse.scaling.sizes import repartition_if_small, choose_partition_count
from reelpulse.schemas import (
    COMMENT_SCHEMA,
    INTERACTION_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
    TIMESTAMP,
    make_schema,
)
from reelpulse.sinks.tables import DELETED_COLUMN, AppendTable, KeyedTable
from reelpulse.sources.graph_files import load_graph, parse_edges
from reelpulse.storage import snapshot

EDGE_PERIOD = (*changes.EDGE_KEY, "valid_from")
_EDGE_HISTORY = make_schema(
    TABLE_SCHEMAS["friend_edges"], valid_from=TIMESTAMP, valid_to=TIMESTAMP, copies=LONG
)


def parse_feed_with_dead_letters(
    feed: DataFrame, schema: StructType, dead_letters: AppendTable, batch_name: str
) -> DataFrame:
    """Parse ``feed`` once, write rejected messages to ``dead_letters`` as ``batch_name`` and return accepted events."""
    validated = messages.validate(repartition_if_small(feed), schema)
    validated = snapshot(
        validated.withColumn("payload", when(~col("accepted"), col("payload"))),
        "checked-feed",
    )
    dead_letters.replace(messages.build_dead_letters(validated, schema), batch_name)
    return messages.select_accepted_events(validated)


def initialize_archive_table(
    archive: DataFrame, target: KeyedTable, quarantine: AppendTable
) -> None:
    """Initialize a new ``target`` with one row per archived event. Rows containing nulls go to ``quarantine``."""
    if target.is_started():
        return
    quarantine.replace(archive.filter(~all_not_null(archive.columns)), "archive")
    candidates = drop_null_rows(archive).withColumn("found_in", lit("archive"))
    target.start_with(
        changes.get_latest_events(
            candidates, choose_partition_count(target.spark, archive.count())
        )
    )


def merge_feed(
    feed: DataFrame,
    target: KeyedTable,
    quarantine: AppendTable,
    batch_name: str = "feed",
) -> None:
    """Upsert interaction messages into ``target``. Rejected messages go to ``quarantine`` under ``batch_name``."""
    incoming = parse_feed_with_dead_letters(
        feed, INTERACTION_SCHEMA, quarantine, batch_name
    ).withColumn("found_in", lit("feed"))
    existing = target.read()
    target.merge(
        changes.get_event_upserts(existing, incoming.select(*existing.columns))
    )


def merge_graph(
    export: str | DataFrame, target: KeyedTable, quarantine: AppendTable
) -> DataFrame:
    """Sync ``target``, an edge table with a ``copies`` count, to a full graph export and return the diff."""
    existing = target.create(
        make_schema(TABLE_SCHEMAS["friend_edges"], copies=LONG)
    ).read()
    diff = snapshot(
        changes.graph_diff(existing, load_graph(target.spark, export, quarantine)),
        "graph-diff",
    )
    new_copies = col("new_copies")
    changed = diff.filter(col("old_copies") != new_copies)
    target.merge(
        changed.select(
            *changes.EDGE_KEY,
            new_copies.alias("copies"),
            (new_copies == 0).alias(DELETED_COLUMN),
        )
    )
    return diff


def update_edge_history(
    lines: DataFrame, exported_us: int, history: KeyedTable
) -> None:
    """Merge the ``lines`` of a full export taken at ``exported_us`` into the SCD Type 2 table ``history``.

    The table is keyed by ``EDGE_PERIOD``. Each row records an edge's ``copies`` count from ``valid_from`` until
    ``valid_to``, which is null for the current version. Only changed edges are written. An export no newer than
    the last change is ignored.
    """
    existing = history.create(_EDGE_HISTORY).read()
    exported_at = timestamp_micros(lit(exported_us))
    join_keys = [*changes.EDGE_KEY, "copies"]
    if not existing.filter(greatest("valid_from", "valid_to") >= exported_at).isEmpty():
        return
    exported = changes.count_edge_copies(parse_edges(lines)).withColumn(
        "is_exported", lit(True)
    )
    joined = existing.filter(isnull("valid_to")).join(exported, join_keys, "full")
    is_new = isnull("valid_from")
    is_expired = isnull("is_exported")
    validity_columns = {
        "valid_from": coalesce("valid_from", exported_at),
        "valid_to": when(is_expired, exported_at),
    }
    history.merge(joined.filter(is_new | is_expired).withColumns(validity_columns))


def reconcile_alerts(
    scored: DataFrame, alerts: KeyedTable, rules: ToxicityRules = TOXICITY
) -> DataFrame:
    """Insert, update and delete on-time ``alerts`` to account for late comments; return the corrections."""
    corrections = snapshot(
        lateness.compute_late_corrections(scored, alerts.read(), rules),
        "alert-corrections",
    )
    alerts.merge(corrections.withColumn(DELETED_COLUMN, col("correction") == "delete"))
    return corrections


def replay_dead_letters(dead_letters: AppendTable, accepted: AppendTable) -> DataFrame:
    """Append the repairable comments in ``dead_letters`` to ``accepted``; return every message's repair result."""
    rejected = dead_letters.read().select(*MESSAGE_SCHEMA.names).distinct()
    repair_results = snapshot(messages.repair(rejected, COMMENT_SCHEMA), "repairs")
    accepted.create(repair_results.drop("recovered").schema)
    new_comments = repair_results.filter("recovered").join(
        accepted.read().select("message_id").distinct(), "message_id", "left_anti"
    )
    accepted.append(new_comments, f"replay-{uuid.uuid4().hex}")
    return repair_results
