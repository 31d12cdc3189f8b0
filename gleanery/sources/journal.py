"""A write-ahead journal for append-only tables whose rows are expensive to recompute, such as model responses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gleanery.sources.history import AppendOnlyTable
from gleanery.sources.storage import Folder

# With Hadoop's v2 committer, a task's output becomes visible when the task finishes and survives a job failure.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class Journal:
    """Commits each task's output independently, so an interruption loses only the work of running tasks."""

    def __init__(self, table: AppendOnlyTable):
        self._history = table
        self._folder = Folder(table.spark, f"{table.path}-journal")

    def record(self, df: DataFrame) -> None:
        """Add ``df``, which must be unique by key, to the table. On failure, rows from finished tasks are kept."""
        try:
            df.write.options(**_TASK_COMMIT_OPTIONS).parquet(
                self._folder.child(uuid.uuid4().hex).path
            )
        finally:
            self.settle()

    def settle(self) -> None:
        """Flush all committed task output to the table, including output left by a crashed application."""
        for run_folder in self._folder.entries():
            self._history.add(
                self._history.spark.read.schema(self._history.schema).parquet(
                    run_folder.path
                )
            )
            run_folder.set_aside()
