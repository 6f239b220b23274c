"""The two streaming stages that maintain lifetime counts for the buzz jobs.

The fan-out stage joins each micro-batch of interactions to the friend graph, using a batch join that Spark
can size and partition, and stages the deltas per viewer and reel. The count stage adds them to the lifetime
counts in the state store and emits every count reached. The graph is not part of the state, so it can
change between runs or micro-batches without resetting the counts.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from reelpulse.operators.buzz import explode_reached_counts
from reelpulse.operators.fan_out import (
    VIEWER_REEL_KEYS,
    weight_by_edge_multiplicity,
    pre_aggregate_events,
)
from reelpulse.operators.messages import decode_interactions_by_type
from reelpulse.rules import QUALITY_TYPES, BuzzRules
from reelpulse.scaling.hot_keys import Transform
from reelpulse.scaling.ranges import RANGE_CHUNK_SIZE
from reelpulse.scaling.side_table import SideTable
from reelpulse.schemas import LONG, STRING, make_schema
from reelpulse.session import cached
from reelpulse.sinks.tables import Sink
from reelpulse.streaming.hand_over import StagingSink
from reelpulse.streaming.runtime import (
    Batch,
    BatchHandler,
    Stage,
    StreamSettings,
    with_cached_batch,
)
from reelpulse.streaming.state import batch_running_totals, with_lifetime_totals


def decode_quality_events(
    messages: DataFrame, rules: BuzzRules, *extra_cols: str
) -> DataFrame:
    """Decode valid messages that count towards buzz into ``actor_id``, ``reel_id`` and ``extra_cols``."""
    events = decode_interactions_by_type(messages, *QUALITY_TYPES)
    return events.filter(rules.is_quality()).select("actor_id", "reel_id", *extra_cols)


def make_fan_out_transform(graph: SideTable, *extra_cols: str) -> Transform:
    """Return a transform from a batch of events to ``weight`` deltas by viewer, reel and ``extra_cols``."""
    return lambda events: weight_by_edge_multiplicity(
        graph.join(pre_aggregate_events(events, *extra_cols))
    )


def fan_out_stage(
    events: DataFrame,
    compute_deltas: Transform,
    settings: StreamSettings,
    on_stop: Sequence[Callable[[], None]],
    **extra_fields: DataType,
) -> tuple[Stage, StagingSink]:
    """Build the stage that runs ``compute_deltas`` on each micro-batch, and its staging sink with ``extra_fields``."""
    deltas = StagingSink(events.sparkSession, settings, "gains")
    deltas.create(
        make_schema(viewer_id=STRING, reel_id=STRING, weight=LONG, **extra_fields)
    )
    write_deltas = with_cached_batch(
        lambda batch: deltas.append(compute_deltas(batch.rows), batch.name)
    )
    return Stage("fan-out", events, write_deltas, "update", on_stop=on_stop), deltas


def count_stage(
    deltas: StagingSink,
    batch_handler: BatchHandler,
    on_stop: Sequence[Callable[[], None]] = (),
) -> Stage:
    """Build the count stage, which passes each micro-batch of ``with_lifetime_totals`` to ``batch_handler``."""
    totals = with_lifetime_totals(deltas.stream(), VIEWER_REEL_KEYS)
    return deltas.read_by(
        Stage("count", totals, batch_handler, "update", on_stop=on_stop)
    )


@contextmanager
def counts_passed(increments: DataFrame, rules: BuzzRules) -> Iterator[DataFrame]:
    """Cache a batch's qualifying increments and yield the counts they reach. Only very large ones are shuffled."""
    is_large = col("weight") > RANGE_CHUNK_SIZE
    with cached(increments.filter(col("total") >= rules.min_count)) as qualifying:
        counts = explode_reached_counts(qualifying.filter(~is_large), rules)
        if qualifying.filter(is_large).count():
            counts = counts.union(
                explode_reached_counts(
                    qualifying.filter(is_large), rules, deal_out=True
                )
            )
        yield counts


def numbering_stage(
    deltas: StagingSink,
    order_by: Sequence[str],
    schema: StructType,
    output: Sink,
    rules: BuzzRules,
) -> Stage:
    """Build a count stage that applies deltas sorted by ``order_by``, so each count keeps its delta's columns."""
    output.create(schema)

    def write_notifications(batch: Batch) -> None:
        with counts_passed(
            batch_running_totals(batch.rows, VIEWER_REEL_KEYS, order_by), rules
        ) as counts:
            output.append(counts.select(*schema.names), batch.name)

    return count_stage(deltas, with_cached_batch(write_notifications))
