"""Tables stored as directories of plain data files.

Writers name each batch, so retries after a failure are idempotent and ``read`` never returns rows
from a failed attempt.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from reelpulse.scaling.ordered import first_per_key
from reelpulse.scaling.sizes import fits_broadcast, choose_partition_count
from reelpulse.schemas import BOOLEAN, LONG, make_schema
from reelpulse.sinks.publisher import BatchCommitter
from reelpulse.storage import Folder, CreatedFolder

DELETED_COLUMN = "_deleted"

_SCHEMA_FILE = "_schema.json"
_BATCH_PREFIX = "batch="
_VERSION_COLUMN = "_version"
_COMPACTED = "compacted"


class Sink(Protocol):
    """An output that a job can append rows to."""

    def create(self, schema: StructType) -> object:
        """Initialize the sink for ``schema``, preserving any existing data."""

    def append(self, df: DataFrame, batch_name: str) -> object:
        """Append ``df``. Retries reuse the same ``batch_name``."""


class AppendTable:
    """An append-only table at ``path``, also registered in the catalog if ``name`` is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        name: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._format = file_format
        self._name = name
        self._schema: StructType | None = None
        self._own_batches: set[str] = set()

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            schema_json = self.folder.read_note(_SCHEMA_FILE)
            if schema_json is None:
                raise FileNotFoundError(f"No table at {self.folder.path}")
            self._schema = StructType.fromJson(json.loads(schema_json))
        return self._schema

    def create(self, schema: StructType) -> AppendTable:
        """Create the table if it does not exist. An existing table must have a matching schema."""
        expected = make_schema(
            **{field.name: field.dataType for field in schema}
        ).toNullable()
        is_registered = self._name and self.spark.catalog.tableExists(self._name)
        if (
            is_registered
            and (location := describe_table(self.spark, self._name).get("location"))
            != self.folder.url
        ):
            raise ValueError(f"The table {self._name} exists already, at {location}")
        if not (self.folder / _SCHEMA_FILE).exists():
            self.folder.write_note(_SCHEMA_FILE, expected.json())
        if self.schema != expected:
            raise ValueError(
                f"{self.folder.path} holds {self.schema.simpleString()}, not {expected.simpleString()}"
            )
        if self._name and not is_registered:
            catalog = self.spark.catalog
            catalog.createTable(
                self._name,
                self.folder.path,
                self._format,
                expected,
                recursiveFileLookup="true",
            )
        return self

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        names = (name.removeprefix(_BATCH_PREFIX) for name in self.folder.names())
        return [name for name in names if self.has(name)]

    def has(self, batch_name: str) -> bool:
        return self.folder_of(batch_name).is_finished()

    def folder_of(self, batch_name: str) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_name}"

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Write ``df`` as ``batch_name``, unless that batch is already committed."""
        if self.has(batch_name):
            # A streaming query only commits its state when executed, so a retried batch must still be computed.
            df.write.format("noop").mode("append").save()
        else:
            self._store(df, batch_name)

    def replace(self, df: DataFrame, batch_name: str) -> AppendTable:
        """Write ``df`` as ``batch_name``, replacing any batch of that name and creating the table if needed."""
        self.create(df.schema)
        self._store(df, batch_name)
        return self

    def retire(self, batch_names: Iterable[str]) -> None:
        """Remove batches. Those written by this instance are deleted; others are moved to ``_superseded``."""
        for batch_name in batch_names:
            if batch_name in self._own_batches:
                CreatedFolder(
                    self.spark, f"{self.folder.path}/{_BATCH_PREFIX}{batch_name}"
                ).remove()
                self._own_batches.remove(batch_name)
            else:
                self.folder.set_aside(f"{_BATCH_PREFIX}{batch_name}")

    def read(self, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given batches."""
        root = self.folder.path
        if batch_names is None and not self.folder.renames_atomically:
            batch_names = self.batches()
        paths = (
            [root]
            if batch_names is None
            else [f"{root}/{_BATCH_PREFIX}{name}" for name in batch_names]
        )
        if not paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.load(
            paths, self._format, self.schema, recursiveFileLookup=True
        )

    def _store(self, df: DataFrame, batch_name: str) -> None:
        df = df.select(*self.schema.names).to(self.schema)
        dir_name = f"{_BATCH_PREFIX}{batch_name}"
        if self.folder.renames_atomically:
            self.folder.swap_in(
                self.folder.new_draft().write(df, self._format), dir_name
            )
        else:
            self.folder.set_aside(dir_name)
            (self.folder / dir_name).write(df, self._format)
        self._own_batches.add(batch_name)
        if self._name:
            self.spark.catalog.refreshTable(self._name)


class DailyTable(AppendTable):
    """An ``AppendTable`` for long-running jobs that groups each UTC day's appends into one batch.

    This creates one directory per day instead of per append. The ``batch`` partition column holds the date.
    """

    def append(self, df: DataFrame, batch_name: str) -> None:
        partition_dir = self.folder_of(datetime.now(UTC).date().isoformat())
        partition_dir.mark_finished()
        self._publisher.publish(
            df.select(*self.schema.names).to(self.schema), batch_name, partition_dir
        )
        if self._name:
            self.spark.catalog.refreshTable(self._name)

    @cached_property
    def _publisher(self) -> BatchCommitter:
        return BatchCommitter(self.folder, self._format)


class PartitionedTable:
    """An append-only Parquet table at ``path``, partitioned by the ``partition_by`` columns."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str]):
        self._table = AppendTable(spark, path)
        self._publisher = BatchCommitter(self._table.folder, partition_by=partition_by)

    def create(self, schema: StructType) -> None:
        self._table.create(schema)

    def append(self, df: DataFrame, batch_name: str) -> None:
        self._publisher.publish(
            df.to(self._table.schema), batch_name, self._table.folder
        )

    def read(self) -> DataFrame:
        """Read the table. Filters on the partition columns benefit from partition pruning."""
        table = self._table
        return (
            table.spark.read.schema(table.schema)
            .parquet(table.folder.path)
            .select(*table.schema.names)
        )


class CatalogTable:
    """A sink for the catalog table ``name``, preserving its existing rows, schema and location.

    Writes to Parquet and ORC tables are exactly-once. Other tables use ``insertInto``, which is at-least-once.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._name = name
        self._publisher: BatchCommitter | None = None

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist. If its columns differ from ``schema``, raise without changing it."""
        if not self.spark.catalog.tableExists(self._name):
            self.spark.catalog.createTable(self._name, source="parquet", schema=schema)
        actual_schema = self.read().schema
        if {field.simpleString() for field in actual_schema} != {
            field.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self._name} holds {actual_schema.simpleString()}, not {schema.simpleString()}"
            )
        metadata = describe_table(self.spark, self._name)
        if (
            metadata.get("provider", "").lower() in ("parquet", "orc")
            and "num_buckets" not in metadata
        ):
            location = Folder(self.spark, metadata["location"])
            self._publisher = BatchCommitter(
                location, metadata["provider"], metadata.get("partition_columns", ())
            )

    def append(self, df: DataFrame, batch_name: str) -> None:
        df = df.select(*self.read().columns)
        if self._publisher is None:
            df.write.insertInto(self._name)
        else:
            self._publisher.publish(df, batch_name, self._publisher.table)
            if self._publisher.partition_by:
                self.spark.catalog.recoverPartitions(self._name)
        self.spark.catalog.refreshTable(self._name)

    def read(self) -> DataFrame:
        return self.spark.table(self._name)


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata, with ``location``, if present, normalized to match ``Folder.url``."""
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )
    return metadata | (
        {"location": Folder(spark, metadata["location"]).url}
        if "location" in metadata
        else {}
    )


class KeyedTable:
    """A merge-on-read table with one current row per key, supporting upserts and deletes.

    A merge writes only a delta, so its cost is independent of table size; ``read`` applies the deltas
    to the latest full version. The table is compacted into a new full version after ``compact_after`` merges.

    By default the last write wins for each key. If ``newest_by`` is set, the row with the highest values
    in those columns wins instead, so late-arriving stale rows never overwrite newer ones. Keys must be
    non-null, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        compact_after: int = 50,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._newest_by = list(newest_by)
        self._compact_after = compact_after
        self._versions = AppendTable(spark, path)

    def create(self, schema: StructType) -> KeyedTable:
        """Create an empty table if none exists."""
        self._versions.create(
            make_schema(schema, **{DELETED_COLUMN: BOOLEAN, _VERSION_COLUMN: LONG})
        )
        return self

    def start_with(self, df: DataFrame) -> KeyedTable:
        """Create the table and seed it with ``df`` (at most one row per key), unless it already has a version."""
        self.create(df.schema)
        return self if self.is_started() else self.merge(df)

    def is_started(self) -> bool:
        return bool(self._versions.batches())

    def merge(self, changes: DataFrame) -> KeyedTable:
        """Upsert ``changes`` (at most one row per key). A row with ``_deleted`` set deletes its key.

        Changes contain full rows, so repeating the most recent merge is idempotent.
        """
        self._store(changes, "changes")
        active_batches = self._live_batches()
        if len(active_batches) > self._compact_after:
            self._store(self.read(), _COMPACTED)
            # Readers may still be using the versions just compacted, so remove only older ones.
            self._versions.retire(
                name for name in self._versions.batches() if name < active_batches[0]
            )
        return self

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` for ``merge``, keeping the latest row per key according to ``newest_by``."""
        return first_per_key(df, self.keys, [desc(name) for name in self._newest_by])

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        active_batches = self._live_batches()
        df = self._versions.read(active_batches[:1])
        if len(active_batches) > 1:
            changes = self._versions.read(active_batches[1:])
            if not fits_broadcast(changes.select(*self.keys)):
                # The joins below inherit this partition count, which is sized to avoid sort spills.
                changes = changes.repartition(
                    choose_partition_count(
                        self.spark, self._versions.read(active_batches).count()
                    ),
                    *self.keys,
                )
            candidates = (
                changes.unionByName(df.join(changes, self.keys, "left_semi"))
                if self._newest_by
                else changes
            )
            latest = first_per_key(
                candidates,
                self.keys,
                [desc(name) for name in (*self._newest_by, _VERSION_COLUMN)],
            )
            df = latest.unionByName(df.join(changes, self.keys, "left_anti"))
        return df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, _VERSION_COLUMN)

    def _live_batches(self) -> list[str]:
        """Return the batch names of the latest full version and all subsequent deltas."""
        batch_names = self._versions.batches()
        compacted_indices = [
            index for index, name in enumerate(batch_names) if name.endswith(_COMPACTED)
        ]
        return batch_names[max(compacted_indices, default=0) :]

    def _store(self, df: DataFrame, batch_type: str) -> None:
        version = 1 + max(
            (int(name.split("-")[0]) for name in self._versions.batches()), default=0
        )
        is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        versioned = df.withColumns(
            {DELETED_COLUMN: is_deleted, _VERSION_COLUMN: lit(version)}
        )
        self._versions.append(versioned, f"{version:012d}-{batch_type}")
