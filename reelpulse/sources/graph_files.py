"""Text exports of the friend graph: a header followed by ``actor,friend`` lines.

Lines are split on commas, not parsed as CSV, so ids retain quotes, whitespace and case.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    split_part,
    when,
)

from reelpulse.operators.fan_out import build_live_graph
from reelpulse.scaling.side_table import SideTable
from reelpulse.sinks.tables import AppendTable
from reelpulse.storage import Folder, Snapshots, snapshot

HEADER = "actor_id,friend_id"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files remain split across tasks. Lines are numbered within each split, then offset by the
    line counts of the preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    indexed_lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    # Splits and generated ids depend on cluster size, so materialize them before use.
    lines = snapshot(indexed_lines, "graph-lines")
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last_serial")).alias(
                "shift"
            ),
        )
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select("file_name", line_no, "line_text")


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``actor_id`` and ``friend_id``, skipping headers and lines without a friend id."""
    return (
        lines.filter((col("line_text") != HEADER) & _has_friend_id())
        .withColumns({"actor_id": _csv_field(1), "friend_id": _csv_field(2)})
        .drop("line_text")
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither a header nor an edge, with a rejection ``reason``."""
    reason = when(col("line_text").contains(","), "second field is empty").otherwise(
        "no second field"
    )
    return lines.filter(~_has_friend_id()).withColumn("reason", reason)


def load_graph(
    spark: SparkSession, export: str | DataFrame, quarantine: AppendTable
) -> DataFrame:
    """Load the edges of an export, given as a path to text files or a DataFrame of lines.

    Rejected lines are written to ``quarantine``, replacing those from the previous load.
    """
    lines = export if isinstance(export, DataFrame) else read_lines(spark, export)
    quarantine.replace(find_rejected_lines(lines), "graph-lines")
    return parse_edges(lines)


def read_live_graph(
    spark: SparkSession, path: str, snapshots: Snapshots | None = None
) -> SideTable:
    """Read the export at ``path`` once and build its side table with ``build_live_graph``."""
    return build_live_graph(
        parse_edges(spark.read.text(path).toDF("line_text")), snapshots
    )


def write_export(lines: DataFrame, path: str) -> str:
    """Write ``line_text`` as a new text export and return its path."""
    lines.select("line_text").write.text(path)
    return path


class GraphExports:
    """A directory of full graph exports, one per subdirectory, with names that sort in delivery order.

    Only exports with a ``_SUCCESS`` marker are loaded, so a partial export is never read. The ``initial``
    graph is used until the first export is complete. ``version`` is the name of the current export, or
    empty for the initial graph.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: SideTable | None = None
    ):
        self._folder = Folder(spark, path)
        self._graph = initial
        self._versions = Snapshots("friend-links")
        self.version = ""

    def newest(self) -> SideTable:
        """Return the latest graph. A new export is read only once and replaces the previous graph."""
        newer_versions = (
            name
            for name in self._folder.names()
            if name > self.version and (self._folder / name).is_finished()
        )
        if latest_version := max(newer_versions, default=None):
            self.release()
            self._graph = read_live_graph(
                self._folder.spark, (self._folder / latest_version).path, self._versions
            )
            self.version = latest_version
        if self._graph is None:
            raise FileNotFoundError(f"No finished graph export in {self._folder.path}")
        return self._graph

    def release(self) -> None:
        """Release the current graph's cached data."""
        if self._graph is not None:
            self._graph.release()


def _csv_field(position: int) -> Column:
    return split_part("line_text", lit(","), lit(position))


def _has_friend_id() -> Column:
    return _csv_field(2) != ""
