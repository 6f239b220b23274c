"""Non-table sinks: text logs, the console and any Spark connector."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit, struct, to_json
from pyspark.sql.types import StructType

from reelpulse.schemas import STRING, make_schema
from reelpulse.session import cached
from reelpulse.sinks.tables import AppendTable, DailyTable, Sink


class TextLogSink(DailyTable):
    """Writes ``column`` to UTF-8 text files in daily directories, one line per row."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path, file_format="text")
        self._column = column

    def create(self, schema: StructType) -> AppendTable:
        return super().create(make_schema(**{self._column: STRING}))


class ConsoleSink:
    """Prints ``column`` of each row to the executor's stdout. Retries print duplicate lines."""

    def __init__(self, column: str):
        self._column = column

    def create(self, schema: StructType) -> None:
        if self._column not in schema.names:
            raise ValueError(f"No column {self._column} to print")

    def append(self, df: DataFrame, batch_name: str) -> None:
        def print_lines(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in record_batches:
                print(
                    "".join(record_batch[0].to_numpy(zero_copy_only=False)),
                    end="",
                    flush=True,
                )
            return iter(())

        lines_df = df.select(format_string("%s\n", self._column))
        lines_df.mapInArrow(print_lines, lines_df.schema).write.format("noop").mode(
            "append"
        ).save()


class ConnectorSink:
    """Appends through any Spark data source, such as a warehouse connector, ``jdbc`` or ``kafka``.

    Delivery is at-least-once. Only the job's columns are written unless ``batch_column`` is set, which adds
    the batch name so that consumers can detect retried batches. Kafka receives each row as one JSON message.
    """

    def __init__(
        self,
        source_format: str,
        options: Mapping[str, str],
        batch_column: str | None = None,
    ):
        self._batch_column = batch_column
        self._format = source_format
        self._options = dict(options)

    def create(self, schema: StructType) -> None:
        """Do nothing; the connector creates its destination on the first write."""

    def append(self, df: DataFrame, batch_name: str) -> None:
        if self._batch_column:
            df = df.withColumn(self._batch_column, lit(batch_name))
        if self._format == "kafka":
            df = df.select(to_json(struct("*")).alias("value"))
        df.write.format(self._format).options(**self._options).mode("append").save()


class RoutingSink:
    """Routes each row to every sink whose condition it matches, caching the batch to avoid recomputation."""

    def __init__(self, *routes: tuple[Column, Sink]):
        self._routes = routes

    def create(self, schema: StructType) -> None:
        for _, sink in self._routes:
            sink.create(schema)

    def append(self, df: DataFrame, batch_name: str) -> None:
        with cached(df):
            for condition, sink in self._routes:
                sink.append(df.filter(condition), batch_name)
