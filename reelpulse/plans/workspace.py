"""Output tables and replay helpers for a single query run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelpulse.batch.reports import CURRENT
from reelpulse.sinks.tables import AppendTable, DailyTable, KeyedTable
from reelpulse.storage import new_work_folder
from reelpulse.streaming.replay import Replay
from reelpulse.streaming.runtime import Job


class Workspace:
    """A new directory on shared storage that isolates one run's output from other runs."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = new_work_folder(spark, purpose).path

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(self, name: str) -> AppendTable:
        return AppendTable(self._spark, self.path(name))

    def daily_table(self, name: str) -> DailyTable:
        return DailyTable(self._spark, self.path(name))

    def keyed_table(
        self, name: str, keys: Sequence[str], newest_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self._spark, self.path(name), keys, newest_by=newest_by)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a table and read it back."""
    return (
        Workspace(df.sparkSession, purpose).table("output").replace(df, CURRENT).read()
    )


def run_replay(
    job: Callable[..., Job], source_df: DataFrame, *side_inputs: DataFrame
) -> DataFrame:
    """Replay ``source_df`` through ``job(stream, *side_inputs, output, settings)`` and return its output."""
    spark = source_df.sparkSession
    replay = Replay(spark)
    output = Workspace(spark, job.__name__).daily_table("output")
    replay.play(job(replay.stream(source_df), *side_inputs, output, replay.settings))
    return output.read()
