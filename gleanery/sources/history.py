"""Append-only Parquet tables in which the first write for each key wins."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
    prefilter_by_keys,
)
from gleanery.operators.keyed import unseen
from gleanery.session import broadcast_limit, get_shuffle_partitions
from gleanery.sources.buckets import HashBuckets
from gleanery.sources.storage import Folder
from gleanery.sources.tables import require_columns

# Maximum number of keys to push down as an IN list. Above this, only their min/max range is pushed down.
_LISTED_KEYS = 1000
# Target bytes per bucket. Compaction doubles the bucket count until the average bucket fits within this size.
_BUCKET_BYTES = 1 << 29
_NOTE, _NOTE_BYTES = "_note.json", 1 << 16


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Cast ``rows`` to ``schema`` by column name, filling missing columns with nulls and dropping extra ones."""
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"cast({f'`{field.name}`' if field.name in existing_cols else 'null'} as {field.dataType.simpleString()})"
            f" as `{field.name}`"
            for field in StructType.fromDDL(schema)
        )
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are eliminated from the plan."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


class BatchKeys:
    """The distinct ``values`` of one ``column`` in a batch, used to prune scans of a large table.

    ``nearby`` is a pushdown predicate that keeps every row matching one of the values, and possibly others.
    """

    def __init__(self, batch: DataFrame, column: str):
        self.column = column
        self.values = materialize_with_stats(
            batch.select(column).distinct(), F.min(column), F.max(column)
        )
        if self.values.count <= _LISTED_KEYS:
            self.nearby = F.col(column).isin(
                [value for (value,) in self.values.rows.collect()]
            )
        else:
            self.nearby = F.col(column).between(*self.values.totals)

    def rows_of(self, df: DataFrame, spread: str | None = None) -> DataFrame:
        """Filter ``df`` to the batch's keys. ``spread`` names a salt column that varies among rows with the same key.

        With ``spread`` the result is exact. Without it, a single shuffle-free scan returns a superset, intended for
        callers that group or join the result next.
        """
        df, keys = df.filter(self.nearby), [self.column]
        if spread is None:
            return prefilter_by_keys(df, self.values, keys)
        return lookup_join(df, self.values, keys, spread, "left_semi")


class _Segment(NamedTuple):
    """A folder holding lots ``first`` to ``last``. It is ``covered`` if a compacted segment also contains them."""

    folder: Folder
    covered: bool
    first: int
    last: int
    buckets: int = 0


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of immutable rows. Each append writes one batch, called a lot, and lots are numbered from 1.

    Adding rows is idempotent, so an interrupted run or a replayed micro-batch is safe to retry. Only one writer
    at a time is supported.

    Files are sorted by key for data skipping, and have Bloom filters on the additional lookup columns listed in
    ``searched``. Compaction is tiered: every ``fan_in`` lots are merged, then every ``fan_in`` merged segments, and so
    on. Both the folder count and the write amplification grow logarithmically with the number of lots.

    Compaction range-partitions by key, which suits keys that arrive roughly in order. Set ``bucketed`` instead if
    batches have scattered keys. Each lot then has one bucket per shuffle partition, and large compacted segments have
    more. If individual lots are small, ``bucket_merges`` avoids that shuffle on write: only compacted segments are
    bucketed, so a large batch shuffles at most the latest ``fan_in`` lots.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: str | None = None
    fan_in: int = 16
    bucketed: bool = False
    searched: Sequence[str] = ()
    bucket_merges: bool = False

    def read(self, first: int = 1, last: int | None = None) -> DataFrame:
        """Read all rows, or a range of lots. A missing table reads as empty; an unreadable one raises an error."""
        return conform_to_schema(self._numbered_rows(first, last), self.schema)

    def last_lot(self) -> int:
        """Return the latest lot number, or 0 if there are no lots."""
        return max((segment.last for segment in self._lots()), default=0)

    def note(self) -> dict:
        """Return the metadata committed with all lots so far. The latest value for each key wins."""
        latest = max(
            self._lots(),
            key=lambda segment: (segment.last, segment.first),
            default=None,
        )
        metadata_file = latest and latest.folder.child(_NOTE)
        return (
            json.loads(metadata_file.head(_NOTE_BYTES))
            if metadata_file and metadata_file.exists()
            else {}
        )

    def near(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose leading key is in ``batch``, using predicate pushdown."""
        return self.read().filter(BatchKeys(batch, self.keys[0]).nearby)

    def unseen(self, batch: DataFrame | MaterializedTable) -> DataFrame:
        """Return the rows of ``batch`` whose key is not in the table (an anti join).

        Bucketed segments are never shuffled. For a small batch, no segments are shuffled and the scan is pruned to
        the data that could match.
        """
        df = batch.rows if isinstance(batch, MaterializedTable) else batch
        require_columns(df.columns, self.keys, "the batch")
        segments = [segment for segment in self._lots() if not segment.covered]
        if _total_bytes(segments) <= broadcast_limit(self.spark):
            return unseen(df, self.read(), self.keys)
        batch = (
            batch
            if isinstance(batch, MaterializedTable)
            else materialize_with_stats(df)
        )
        if batch.is_small:
            return unseen(batch.rows, self.matching(batch), self.keys)
        df = batch.rows
        if unbucketed := [segment for segment in segments if not segment.buckets]:
            df = unseen(
                df,
                self._rows_of(unbucketed).filter(BatchKeys(df, self.keys[0]).nearby),
                self.keys,
            )
        for buckets, stored_df in self._bucketed_tables(segments):
            df = buckets.unseen(df, batch, stored_df, self.keys)
        return df

    def matching(self, batch: MaterializedTable) -> DataFrame:
        """Return the stored rows whose key is in ``batch`` (a semi join), avoiding shuffles as ``unseen`` does."""
        segments = [segment for segment in self._lots() if not segment.covered]
        if batch.is_small:
            is_large = _total_bytes(segments) > broadcast_limit(self.spark)
            matches = [
                prefilter_by_keys(
                    self.near(batch.rows) if is_large else self.read(), batch, self.keys
                )
            ]
        else:
            unbucketed_df = self._rows_of(
                [segment for segment in segments if not segment.buckets]
            )
            matches = [
                unbucketed_df.join(
                    batch.rows.select(*self.keys).hint("merge"),
                    list(self.keys),
                    "left_semi",
                )
            ]
            matches += [
                buckets.matching(batch, df, self.keys)
                for buckets, df in self._bucketed_tables(segments)
            ]
        return reduce(
            DataFrame.union, (conform_to_schema(df, self.schema) for df in matches)
        )

    def add(self, rows: DataFrame, **metadata: object) -> DataFrame:
        """Insert the rows whose key is new and return them as stored. ``rows`` must be unique by key."""
        return self.append(self.unseen(rows), **metadata)

    def append(self, rows: DataFrame, **metadata: object) -> DataFrame:
        """Append rows that the caller has already deduplicated against the table, and return them as stored.

        Any ``metadata``, such as the offset reached in an upstream table, is committed atomically with the rows.
        """
        if metadata and self.partition:
            raise ValueError(
                "the partitions of a lot appear one by one, so it cannot carry a note"
            )
        lot_no = self.last_lot() + 1
        metadata = self.note() | metadata
        self._merge_up_to(lot_no - 1)
        self._write(
            conform_to_schema(rows, self.schema).withColumn("lot_no", F.lit(lot_no)),
            lot_no,
            lot_no,
            metadata,
        )
        return self.read(lot_no, lot_no)

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def _buckets(self, count: int) -> HashBuckets:
        return HashBuckets(count, [key for key in self.keys if key != self.partition])

    def _bucketed_tables(
        self, segments: Sequence[_Segment]
    ) -> Iterator[tuple[HashBuckets, DataFrame]]:
        """Group the bucketed ``segments`` by bucket count, and yield each group's bucket spec and DataFrame."""
        for buckets in map(
            self._buckets,
            sorted({segment.buckets for segment in segments if segment.buckets}),
        ):
            partitions = [
                self._partition_of(segment)
                for segment in segments
                if segment.buckets == buckets.count
            ]
            yield buckets, buckets.read(
                self.spark, self._root.path, f"{self.schema}, lot string", partitions
            )

    def _partition_of(self, segment: _Segment) -> dict[str, str]:
        folder_names = segment.folder.path.split("/")[-2 if self.partition else -1 :]
        return dict(map(unquote, name.split("=")) for name in folder_names)

    def _merge_up_to(self, last: int) -> None:
        """Run any compaction due at lot ``last``. Its inputs remain for active readers until the next compaction."""
        span = 1
        while last and last % (span * self.fan_in) == 0:
            span *= self.fan_in
        first = last - span + 1
        segments = self._lots() if span > 1 else []
        if segments and not any(
            (segment.first, segment.last) == (first, last) for segment in segments
        ):
            df = self._numbered_rows(first, last)
            size = _total_bytes(
                [
                    segment
                    for segment in segments
                    if segment.first >= first and not segment.covered
                ]
            )
            self._write(df, first, last, {}, size)
            for segment in segments:
                if segment.covered:
                    segment.folder.set_aside()

    def _write(
        self, rows: DataFrame, first: int, last: int, metadata: Mapping, size: int = 0
    ) -> None:
        partition_cols = [self.partition] if self.partition else []
        is_compaction = first < last
        bucketed = self.bucketed or (is_compaction and self.bucket_merges)
        if is_compaction and not bucketed:
            rows = rows.repartitionByRange(*self.keys)
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in self.searched
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        buckets = self._buckets(get_shuffle_partitions(self.spark))
        while size > buckets.count * _BUCKET_BYTES:
            buckets = self._buckets(2 * buckets.count)

        def write_segment(path: str) -> None:
            if bucketed:
                buckets.write(rows, path, partition_cols, options)
            else:
                rows.sortWithinPartitions(*partition_cols, *self.keys).write.options(
                    **options
                ).parquet(path, None, partition_cols)
            if metadata:
                Folder(self.spark, path).child(_NOTE).write_bytes(
                    json.dumps(metadata).encode()
                )

        segment_name = (
            f"{first}-{last}-{buckets.count}" if bucketed else f"{first}-{last}"
        )
        self._root.add_lot(
            write_segment, segment_name, partitioned=bool(partition_cols)
        )

    def _numbered_rows(self, first: int, last: int | None) -> DataFrame:
        lot_range = range(first, 2**31 if last is None else last + 1)
        segments = [
            s
            for s in self._lots()
            if not s.covered and s.last >= first and s.first < lot_range.stop
        ]
        df = self._rows_of(segments)
        all_in_range = all(
            s.first in lot_range and s.last in lot_range for s in segments
        )
        return (
            df
            if all_in_range
            else df.filter(F.col("lot_no").between(first, lot_range.stop - 1))
        )

    def _rows_of(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = f"{self.schema}, lot_no int"
        if not segments:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, lot string").options(
            basePath=self.path, ignoreCorruptFiles=False
        )
        return reader.parquet(*(segment.folder.path for segment in segments)).drop(
            "lot"
        )

    def _lots(self) -> list[_Segment]:
        segments = []
        for parent in self._root.entries() if self.partition else [self._root]:
            spans = {
                tuple(map(int, entry.name.removeprefix("lot=").split("-"))): entry
                for entry in parent.entries()
            }
            for span, folder in spans.items():
                num_enclosing = sum(
                    other[0] <= span[0] and span[1] <= other[1] for other in spans
                )
                segments.append(_Segment(folder, num_enclosing > 1, *span))
        return segments


def _total_bytes(segments: Sequence[_Segment]) -> int:
    return sum(segment.folder.usage()[1] for segment in segments)
