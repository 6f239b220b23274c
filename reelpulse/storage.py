"""Directory operations and job scratch space on the cluster's shared file system.

The library only deletes directories that it created in the same run (see ``CreatedFolder``). Any other
conflicting path is moved to ``_superseded``, never deleted.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import is_local

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# File systems with atomic directory renames. Object stores copy each file instead.
_ATOMIC_SCHEMES = {"file", "hdfs", "viewfs", "webhdfs", "abfs", "abfss"}

_scratch_snapshots: ContextVar[list[Snapshots] | None] = ContextVar(
    "scratch_snapshots", default=None
)


class Folder:
    """A directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    @property
    def url(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._location).toString()

    @property
    def renames_atomically(self) -> bool:
        return self.scheme in _ATOMIC_SCHEMES

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def make(self) -> Folder:
        self._fs.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the non-hidden entries."""
        return sorted(status.getPath().getName() for status in self.file_statuses())

    def is_finished(self) -> bool:
        """Return whether this directory has a ``_SUCCESS`` marker, indicating a completed write."""
        return (self / _SUCCESS_MARKER).exists()

    def new_draft(self) -> Folder:
        """Return a unique staging path inside this directory, hidden from readers."""
        return self / f"_drafts/{uuid.uuid4().hex}"

    def mark_finished(self) -> None:
        if not self.is_finished():
            self.write_note(_SUCCESS_MARKER, "")

    def file_statuses(self) -> list:
        """Return the Hadoop ``FileStatus`` of each entry, skipping hidden entries as Spark does."""
        statuses = self._fs.listStatus(self._location) if self.exists() else []
        return [
            status
            for status in statuses
            if not status.getPath().getName().startswith(("_", "."))
        ]

    def move_files_to(self, target: Folder) -> None:
        """Move each file to the same relative path under ``target``. Retrying resumes an interrupted move."""
        for status in self.file_statuses():
            name = status.getPath().getName()
            if status.isDirectory():
                (self / name).move_files_to(target / name)
            else:
                (self / name)._rename(target / name)

    def write(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | Sequence[str] = (),
    ) -> CreatedFolder:
        """Write ``df`` to this directory, which must not exist yet."""
        df.write.option(_SUCCESS_MARKER_SETTING, True).save(
            self.path, file_format, partitionBy=partition_by or None
        )
        return CreatedFolder(self.spark, self.path)

    def set_aside(self, name: str) -> None:
        """Move the entry ``name``, if it exists, into the hidden ``_superseded`` directory."""
        if (self / name).exists():
            (self / name)._rename(self / f"_superseded/{uuid.uuid4().hex}/{name}")

    def swap_in(self, replacement: Folder, name: str) -> None:
        """Rename ``replacement`` to the entry ``name``, first moving any existing entry to ``_superseded``."""
        self.set_aside(name)
        replacement._rename(self / name)

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            return None
        stream = self._fs.open(file_path._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self / f"_{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._location, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_path._rename(self / name)

    def _rename(self, target: Folder) -> None:
        self._fs.mkdirs(target._location.getParent())
        if target.exists() or not self._fs.rename(self._location, target._location):
            raise OSError(f"Cannot move {self.path} to {target.path}")
        self.path, self._location = target.path, target._location


class CreatedFolder(Folder):
    """A directory created by the current run."""

    def remove(self) -> None:
        self._fs.delete(self._location, True)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder of its own.
    """
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        if root.startswith("file:") and not is_local(spark):
            warnings.warn(
                f"{root} works on a cluster only if every machine mounts the same storage there"
            )
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="reelpulse-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique working directory path under the shared root."""
    return Folder(spark, shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def snapshot(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet under the shared root, so that it survives executor loss.

    Unlike a checkpoint, a snapshot supports column pruning and gives Spark accurate size statistics. If taken
    inside a ``scratch`` block, it is deleted when the innermost block exits.
    """
    snapshots = Snapshots(prefix)
    if (scoped_snapshots := _scratch_snapshots.get()) is not None:
        scoped_snapshots.append(snapshots)
    return snapshots.save(df)


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, delete every ``snapshot`` taken by this thread inside the block."""
    token = _scratch_snapshots.set(scoped_snapshots := [])
    try:
        yield
    finally:
        _scratch_snapshots.reset(token)
        for snapshots in scoped_snapshots:
            snapshots.free()


class Snapshots:
    """Successive snapshots of an iterative computation. Only the latest is retained."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._latest: CreatedFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Take a ``snapshot`` of ``df`` and delete the previous one, which can no longer be read."""
        spark = df.sparkSession
        previous, self._latest = self._latest, new_work_folder(
            spark, self._purpose
        ).write(df)
        if previous is not None:
            previous.remove()
        return spark.read.schema(df.schema).parquet(self._latest.path)

    def free(self) -> None:
        if self._latest is not None:
            self._latest.remove()
            self._latest = None
