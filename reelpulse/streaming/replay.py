"""Replay stored tables through a streaming job in publish-time order."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from reelpulse.functions.times import MAX_TIMESTAMP_MS
from reelpulse.operators.rows import union_all
from reelpulse.scaling.sizes import repartition_if_small
from reelpulse.storage import Folder, new_work_folder
from reelpulse.streaming.runtime import Job, StreamSettings

REPLAY_SLICES_SETTING = "spark.reelpulse.replaySlices"


class Replay:
    """Replays tables as streams in consecutive slices of ``publish_time``.

    The time range is split into ``slices`` equal intervals, or ``spark.reelpulse.replaySlices`` if that is larger,
    unless ``cuts_ms`` gives explicit boundaries. Rows are not sorted, a slice can span multiple files,
    and rows with the same publish time arrive together.

    Build the job from ``stream(table)`` and ``settings``. The last slice advances the clock to the maximum
    timestamp, which closes every open window, so the job cannot accept further input afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        slices: int = 2,
        cuts_ms: Sequence[int] | None = None,
    ):
        self._folder = new_work_folder(spark, "replay")
        slices = max(slices, int(spark.conf.get(REPLAY_SLICES_SETTING, "0")))
        self._slices = slices if cuts_ms is None else len(cuts_ms) + 1
        self._cuts_ms = cuts_ms
        self._inboxes: list[tuple[DataFrame, Folder]] = []
        self._ticks = (self._folder / "clock").make()
        heartbeat_time = timestamp_millis(col("value").cast("bigint")).alias(
            "publish_time"
        )
        clock = spark.readStream.text(self._ticks.path).select(heartbeat_time)
        self.settings = StreamSettings(f"{self._folder.path}/checkpoint", clock=clock)

    def stream(self, table: DataFrame) -> DataFrame:
        """Register ``table`` for replay and return the stream that will receive its rows."""
        input_dir = (self._folder / f"inbox-{len(self._inboxes)}").make()
        self._inboxes.append((table, input_dir))
        return table.sparkSession.readStream.load(
            input_dir.path, "parquet", table.schema, recursiveFileLookup=True
        )

    def play(self, job: Job) -> None:
        """Run ``job`` on each slice in order. It stops between slices and resumes from its checkpoint."""
        for slice_no in self.deliveries():
            job.catch_up(flush=slice_no == self._slices)

    def deliveries(self) -> Iterator[int]:
        """Deliver the next slice of every table on each iteration and yield its 1-based number."""
        boundaries_ms = self._even_cuts() if self._cuts_ms is None else self._cuts_ms
        slice_index = sum(
            (unix_millis("publish_time") >= boundary).cast("int")
            for boundary in boundaries_ms
        )
        partitioned_dirs = [
            input_dir.new_draft().write(
                repartition_if_small(table).withColumn("slice", lit(1) + slice_index),
                partition_by="slice",
            )
            for table, input_dir in self._inboxes
        ]
        for slice_no in range(1, self._slices + 1):
            for partitioned_dir, (_, input_dir) in zip(partitioned_dirs, self._inboxes):
                if (slice_dir := partitioned_dir / f"slice={slice_no}").exists():
                    input_dir.swap_in(slice_dir, str(slice_no))
            if slice_no == self._slices:
                self._ticks.write_note("end", str(MAX_TIMESTAMP_MS))
            yield slice_no

    def _even_cuts(self) -> list[int]:
        publish_times = union_all(
            table.select(unix_millis("publish_time").alias("ms"))
            for table, _ in self._inboxes
        )
        min_ms, max_ms = (
            publish_times.select(F.min("ms"), F.max("ms")).fillna(0).first()
        )
        return [
            min_ms + (max_ms + 1 - min_ms) * step // self._slices
            for step in range(1, self._slices)
        ]
