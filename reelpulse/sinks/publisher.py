"""Append batches to an existing directory exactly once, coalescing them to avoid small files."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelpulse.session import cached
from reelpulse.storage import Folder, CreatedFolder

ROWS_PER_FILE = 2_000_000


class BatchCommitter:
    """Stages a batch in a hidden directory under ``table`` and moves its files to the target once all are written.

    The staging directory remains as a commit marker, so a retry only completes the pending moves. A stream retries
    only its latest batch, so the previous marker is deleted. Atomic directory renames are not required.
    """

    def __init__(
        self,
        table: Folder,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.table = table
        self.partition_by = list(partition_by)
        self._format = file_format
        self._receipt: CreatedFolder | None = None

    def publish(self, df: DataFrame, batch_name: str, target_dir: Folder) -> None:
        staging_dir = self.table / "_staging"
        commit_marker = self._receipt
        # Evaluate retried batches too: a streaming query only saves its state when the batch is executed.
        with cached(df):
            num_files = math.ceil(df.count() / ROWS_PER_FILE)
            if num_files and not (staging_dir / batch_name).is_finished():
                staging_dir.set_aside(batch_name)
                commit_marker = (staging_dir / batch_name).write(
                    df.coalesce(num_files), self._format, self.partition_by
                )
        if (staging_dir / batch_name).is_finished():
            (staging_dir / batch_name).move_files_to(target_dir)
        if self._receipt not in (None, commit_marker):
            self._receipt.remove()
        self._receipt = commit_marker
