"""Staging between job stages, with atomic, exactly-once batch delivery on any file system."""

import time
from collections import deque
from dataclasses import replace
from pathlib import PurePosixPath
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelpulse.functions.times import HOUR_MS, SECOND_MS
from reelpulse.sinks.tables import AppendTable
from reelpulse.storage import Folder
from reelpulse.streaming.runtime import Batch, Stage, StreamSettings

# Data staged during the reader's batch N is read in batch N + 1 and can be deleted in batch N + 2.
_BATCHES_UNTIL_DONE = 3

# If a directory contains Spark's file sink log, a file stream reads only the files committed to that log.
_COMMIT_LOG_DIR = "_spark_metadata"
_SINKS_PACKAGE = "org.apache.spark.sql.execution.streaming.sinks"

# Allow for clock skew: log entries expire by file age, which depends on the storage system's clock.
_CLOCK_MARGIN_MS = HOUR_MS


class _Delivery(NamedTuple):
    batch: str
    begun_ms: int
    done_at_batch: int


class StagingSink:
    """A sink in the checkpoint directory that a downstream stage reads as a stream.

    The reader uses a commit log instead of listing the directory. A batch is committed atomically once all
    its files are written, so files from failed attempts are never visible. Batches written by the current
    run are deleted once the reader has consumed them.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings, name: str):
        self._table = AppendTable(spark, f"{settings.checkpoint}/{name}")
        self._batches_begun = 0
        self._waiting: deque[_Delivery] = deque()
        self._read_until_ms = 0

    def create(self, schema: StructType) -> None:
        self._table.create(schema)
        (self._table.folder / _COMMIT_LOG_DIR).make()

    def append(self, df: DataFrame, batch_name: str) -> None:
        start_ms = _now_ms()
        self._table.append(df, batch_name)
        self._commit(self._table.folder_of(batch_name))
        self._waiting.append(
            _Delivery(batch_name, start_ms, self._batches_begun + _BATCHES_UNTIL_DONE)
        )

    def stream(self) -> DataFrame:
        table = self._table
        return table.spark.readStream.load(
            table.folder.path, "parquet", table.schema, recursiveFileLookup=True
        )

    def read_by(self, stage: Stage, only_input: bool = True) -> Stage:
        """Wrap ``stage``, which reads from ``stream``, so that it deletes the staged batches it has consumed."""

        def handle_with_cleanup(batch: Batch) -> None:
            self._batches_begun += 1
            while (
                self._waiting and self._waiting[0].done_at_batch <= self._batches_begun
            ):
                consumed = self._waiting.popleft()
                self._table.retire([consumed.batch])
                self._read_until_ms = consumed.begun_ms
            try:
                stage.handle(batch)
            except BaseException:
                # The batch will be retried, and the retry must not count as progress.
                self._waiting.clear()
                raise

        return replace(stage, handle=handle_with_cleanup, follows=only_input)

    def _commit(self, batch_dir: Folder) -> None:
        """Add a completed batch's files to the commit log, unless they are already its latest entry after a retry."""
        spark = self._table.spark
        commit_log = self._open_log()
        entry_class = getattr(spark._jvm, f"{_SINKS_PACKAGE}.SinkFileStatus")
        statuses = batch_dir.file_statuses()
        latest_commit = commit_log.getLatest()
        entries = spark.sparkContext._gateway.new_array(entry_class, len(statuses))
        for index, status in enumerate(statuses):
            entries[index] = entry_class.apply(status)
        next_batch_id, latest_entries = (
            (latest_commit.get()._1() + 1, latest_commit.get()._2())
            if latest_commit.isDefined()
            else (0, [])
        )
        if (
            not len(latest_entries)
            or PurePosixPath(latest_entries[0].path()).parent.name
            != PurePosixPath(batch_dir.path).name
        ):
            commit_log.add(next_batch_id, entries)

    def _open_log(self) -> JavaObject:
        spark = self._table.spark
        log_class = getattr(spark._jvm, f"{_SINKS_PACKAGE}.FileStreamSinkLog")
        # Py4J would box a small number as an Integer, so parse the Option[Long] from a string in the JVM.
        to_long_option = getattr(
            getattr(spark._jvm, "scala.collection.StringOps"), "toLongOption$extension"
        )
        retention = to_long_option(
            str(_now_ms() - self._read_until_ms + _CLOCK_MARGIN_MS)
        )
        return log_class(
            log_class.VERSION(),
            spark._jsparkSession,
            (self._table.folder / _COMMIT_LOG_DIR).path,
            retention,
        )


def _now_ms() -> int:
    return round(time.time() * SECOND_MS)
