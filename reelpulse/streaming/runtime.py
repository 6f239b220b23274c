"""Runtime for jobs made up of streaming queries, run either continuously or over the available input."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, spark_partition_id, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructField

from reelpulse.functions.times import SECOND_MS, format_duration
from reelpulse.session import (
    cached,
    scoped_settings,
    get_shuffle_partitions,
    filter_unset_defaults,
)
from reelpulse.sinks.tables import Sink
from reelpulse.storage import Folder, scratch

TRIGGER_MS = 30 * SECOND_MS
WATERMARK_DELAY_MS = 10 * SECOND_MS
_DOWNSTREAM_TRIGGER_MS = SECOND_MS

# A query copies the session config on startup, so queries that share a session must start one at a time.
_START_LOCK = threading.Lock()

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_STREAM_DEFAULTS = {
    # Use RocksDB because lifetime counts outgrow the heap. Changelog checkpointing writes only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, all comments on a hot post are shuffled to one task before sessions merge.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A mounted file system has its own checksums, and the default checkpoint file manager shells out to rename files on it.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and watermark settings for a job.

    ``checkpoint`` is the shared directory for the job's progress and state; reuse it to resume the job.
    ``disorder_ms`` is the watermark delay: how far out of publish order messages may arrive. ``clock`` is an
    optional stream of ``publish_time`` heartbeats that advances the watermark while the feed is idle.
    """

    checkpoint: str
    disorder_ms: int = WATERMARK_DELAY_MS
    clock: DataFrame | None = None

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``publish_time`` watermark that advances with both its rows and the clock.

        A query over several such streams uses the minimum watermark. Spark checkpoints only that global value,
        so after a restart it advances only once every stream, or the clock, has produced new data.
        """
        watermark_delay = format_duration(self.disorder_ms)
        if self.clock is None:
            return df.withWatermark("publish_time", watermark_delay)
        # Spark pushes filters below the watermark unless they reference its column. Heartbeats therefore
        # carry placeholders rather than nulls, and are dropped by a predicate on that column.
        publish_time = col("publish_time")
        placeholders = [
            _placeholder(field) for field in df.schema if field.name != "publish_time"
        ]
        heartbeats = self.clock.select(
            publish_time, publish_time.alias("_tick_time"), *placeholders
        )
        watermarked_df = df.unionByName(
            heartbeats, allowMissingColumns=True
        ).withWatermark("publish_time", watermark_delay)
        return watermarked_df.filter(~col("_tick_time").eqNullSafe(publish_time)).drop(
            "_tick_time"
        )


@dataclass(frozen=True)
class Batch:
    """One micro-batch. A retry has the same rows, ``number`` and ``name``."""

    rows: DataFrame
    number: int
    name: str


BatchHandler = Callable[[Batch], object]


@dataclass(frozen=True)
class Stage:
    """One streaming query of a job: a stream and its micro-batch handler.

    ``follows`` is set if the stream reads only an upstream stage's output; it then uses a short trigger interval
    to pick that up promptly. Snapshots taken by ``handle`` are scoped to the current batch, and the ``on_stop``
    callbacks release anything the stage caches across batches.
    """

    name: str
    stream: DataFrame
    handle: BatchHandler
    output_mode: str = "append"
    follows: bool = False
    on_stop: Sequence[Callable[[], None]] = ()


def append_stage(
    name: str, stream: DataFrame, sink: Sink, output_mode: str = "append"
) -> Stage:
    """Build a stage that appends all rows of ``stream`` to ``sink``, creating the sink if it does not exist."""
    sink.create(stream.schema)
    return Stage(
        name, stream, lambda batch: sink.append(batch.rows, batch.name), output_mode
    )


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to cache and materialize each batch, skipping empty ones.

    The handler can then read a batch several times, and Spark has size statistics for it, so joins
    broadcast a small batch instead of shuffling a whole table.
    """

    def handle_cached(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            if batch_df.count():
                handler(batch)

    return handle_cached


class Job:
    """A runnable sequence of stages, ordered from upstream to downstream."""

    def __init__(self, settings: StreamSettings, *stages: Stage):
        self._spark = stages[0].stream.sparkSession
        self._checkpoint = Folder(self._spark, settings.checkpoint)
        self._stages = stages

    def catch_up(self, flush: bool = True) -> None:
        """Process all available input, one stage at a time, then stop.

        Emitting the windows closed by the final input takes an extra no-data batch. Without ``flush`` they wait for the next run.
        """
        for stage in self._stages:
            with self._started(stage, flush, availableNow=True) as query:
                query.awaitTermination()

    def run(self, trigger_ms: int = TRIGGER_MS) -> None:
        """Run until interrupted. If one stage fails, stop the others and raise its error."""
        with self.running(trigger_ms) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                pass

    @contextmanager
    def running(self, trigger_ms: int = TRIGGER_MS) -> Iterator[list[StreamingQuery]]:
        """Run all stages concurrently, triggering a batch every ``trigger_ms``, until the context exits."""
        with ExitStack() as stack:
            trigger_intervals = (
                min(trigger_ms, _DOWNSTREAM_TRIGGER_MS) if stage.follows else trigger_ms
                for stage in self._stages
            )
            query_contexts = (
                self._started(stage, processingTime=format_duration(ms))
                for stage, ms in zip(self._stages, trigger_intervals)
            )
            yield [stack.enter_context(context) for context in query_contexts]

    @contextmanager
    def _started(
        self, stage: Stage, flush: bool = True, **trigger_options: bool | str
    ) -> Iterator[StreamingQuery]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # The query ID is stored in the checkpoint and keeps batch names unique across jobs that share a table.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Spark disables adaptive query execution (AQE) for stateful queries. The handler runs
            # ordinary batch queries, which need AQE to split skewed joins.
            with scoped_settings(
                spark, {"spark.sql.adaptive.enabled": "true"}
            ), scratch():
                stage.handle(Batch(batch_df, batch_id, f"{query_id}-{batch_id:09d}"))

        with _START_LOCK, scoped_settings(
            self._spark, _build_stream_conf(self._spark, self._checkpoint, flush)
        ):
            query = (
                _clear_partitioning_metadata(stage.stream)
                .writeStream.outputMode(stage.output_mode)
                .option("checkpointLocation", f"{self._checkpoint.path}/{stage.name}")
                .trigger(**trigger_options)
                .foreachBatch(process_batch)
                .start()
            )
        try:
            yield query
        finally:
            query.stop()
            for callback in stage.on_stop:
                callback()


def _build_stream_conf(
    spark: SparkSession, checkpoint: Folder, flush: bool
) -> dict[str, str]:
    defaults = _STREAM_DEFAULTS | (
        _MOUNTED_FS_DEFAULTS if checkpoint.scheme == "file" else {}
    )
    return filter_unset_defaults(spark, defaults) | {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(flush),
    }


def _clear_partitioning_metadata(stream: DataFrame) -> DataFrame:
    """Wrap each column in a no-op expression so that Spark treats its ordering and partitioning as unknown.

    A batch's ordering or partitioning can reference dropped columns. Caching such a batch then fails, or is
    silently skipped in a self-join, which would re-execute the stream's stateful operator.
    """
    always_true = spark_partition_id() >= 0
    return stream.select(
        *(when(always_true, col(name)).alias(name) for name in stream.columns)
    )


def _placeholder(field: StructField) -> Column:
    default_value = array() if isinstance(field.dataType, ArrayType) else lit(0)
    return default_value.cast(field.dataType).alias(field.name)
