"""Deduplication of redelivered rows in a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], event_time_col: str, max_lateness: timedelta
) -> DataFrame:
    """Deduplicate by ``keys`` and event time. After ``max_lateness``, state expires and late rows are dropped.

    Spark's streaming deduplication shuffles every row by key. Exact duplicates are therefore removed map-side
    first, so that a heavily redelivered key cannot overload a single task.
    """
    deduped_df = stream.mapInArrow(_deduplicate_batches, stream.schema)
    # A row exactly on the watermark would be dropped, hence the extra second.
    return deduped_df.withWatermark(
        event_time_col, f"{int(max_lateness.total_seconds()) + 1} seconds"
    ).dropDuplicates([*keys, event_time_col])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
