"""Folder operations on any Hadoop file system.

Output is written to a hidden staging folder and then renamed into place, so readers never see partial writes.
Replaced output is never deleted here: it is archived in the sibling folder ``_superseded/<day>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from copy import copy
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

Writer = Callable[[str], None]

_SUPERSEDED = "_superseded"


class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(location).toString()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_mounted(self) -> bool:
        """Whether the path is accessible through ordinary file I/O, as on a network mount or local disk."""
        return self.path.startswith("file:")

    def exists(self) -> bool:
        """Return whether the path exists, first completing any replacement interrupted between its two renames."""
        if self._present():
            return True
        ready = self._hidden("ready")
        if ready._present():
            ready.move_to(self)
            return True
        return False

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def child(self, name: str) -> Folder:
        return self._at(f"{self.path.removesuffix('/')}/{name}")

    def entries(self) -> list[Folder]:
        """List the non-hidden direct children, sorted by name. A missing folder returns an empty list."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        names = sorted(status.getPath().getName() for status in statuses)
        return [self.child(name) for name in names if not name.startswith(("_", "."))]

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under the path."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def head(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the file."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at the path, which must not already exist."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def expired(self, cutoff_date: date, max_depth: int = 3) -> Iterator[Folder]:
        """Yield the archive folders dated before ``cutoff_date``, searching up to ``max_depth`` levels down."""
        yield from (
            day
            for day in self.child(_SUPERSEDED).entries()
            if day.name < cutoff_date.isoformat()
        )
        for entry in self.entries() if max_depth else ():
            if self._files.getFileStatus(entry._location).isDirectory():
                yield from entry.expired(cutoff_date, max_depth - 1)

    def set_aside(self) -> None:
        """Archive the path, if it exists, under ``_superseded`` so that readers no longer see it."""
        if self._present():
            self.move_to(
                self._beside(
                    f"{_SUPERSEDED}/{datetime.now(UTC).date()}/{self.name}-{uuid.uuid4().hex}"
                )
            )

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self.child(f"{prefix}-{uuid.uuid4().hex}")
        folder.create()
        self._files.deleteOnExit(folder._location)
        return folder

    def discard(self) -> None:
        """Immediately delete a folder created by ``temporary_child``. This is a no-op for any other path."""
        if self._files.cancelDeleteOnExit(self._location):
            self._files.delete(self._location, True)

    def move_to(self, target: Folder) -> None:
        self._files.mkdirs(target._location.getParent())
        if target._present() or not self._files.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def replace(self, write_fn: Writer) -> None:
        """Replace the contents with the output of ``write_fn``, which can still read the current contents."""
        self._swap_in(self._staged(write_fn))

    def replace_partitions(self, write_fn: Writer) -> None:
        """Replace only the partitions written by ``write_fn``, leaving the others unchanged."""
        staged = self._staged(write_fn)
        for partition in staged.entries():
            self.child(partition.name)._swap_in(partition)
        self._files.delete(staged._location, True)

    def add_lot(
        self, write_fn: Writer, lot_name: str | None = None, partitioned: bool = False
    ) -> str:
        """Append the output of ``write_fn`` as a new ``lot=<name>`` subfolder and return the lot name.

        If the output is ``partitioned`` by one column, the subfolder is created inside each partition written.
        """
        lot_name = lot_name or f"n{uuid.uuid4().hex}"
        staged = self._staged(write_fn)
        if partitioned:
            for partition in staged.entries():
                partition.move_to(self.child(f"{partition.name}/lot={lot_name}"))
            self._files.delete(staged._location, True)
        else:
            staged.move_to(self.child(f"lot={lot_name}"))
        return lot_name

    def _swap_in(self, staged: Folder) -> None:
        ready = self._hidden("ready")
        ready.set_aside()
        staged.move_to(ready)
        self.set_aside()
        ready.move_to(self)

    def _staged(self, write_fn: Writer) -> Folder:
        staged = self._hidden(f"staging-{uuid.uuid4().hex}")
        write_fn(staged.path)
        return staged

    def _present(self) -> bool:
        return self._files.exists(self._location)

    def _hidden(self, prefix: str) -> Folder:
        """Return a hidden sibling path. ``=`` is replaced because readers do not skip partition-like names."""
        return self._beside(f"_{prefix}-{self.name.replace('=', '-')}")

    def _beside(self, name: str) -> Folder:
        return self._at(self.path.removesuffix(self.name) + name)

    def _at(self, path: str) -> Folder:
        """Return a Folder for another path on the same file system, without calling into the JVM."""
        other = copy(self)
        other.path = path
        return other

    @property
    def _location(self):
        return self._hadoop_path(self.path)
