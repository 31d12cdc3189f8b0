"""Co-occurrence counts for aligned id pairs from two vocabularies, by the number of documents that link each pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.alignment import ID_BITS
from gleanery.llm.frames import (
    nest_input_columns,
    low_disk_usage,
    unnest_input_columns,
    with_kernel_columns,
)
from gleanery.llm.words import lengths_to_offsets, segment_sums
from gleanery.operators.joins import lookup_join
from gleanery.sources.scratch import materialize, materialize_with_metrics

# Each broadcast pair uses 17 bytes of task memory.
MAX_BROADCAST_PAIRS = 4_000_000

_SLICE_SIZE = 2 << 20


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return the ``count`` of documents in ``aligned_df`` that contain each linked ``pair`` of ids ``a`` and ``b``.

    ``is_best`` is true if no other pair with the same ``a`` has a higher count. Empty input produces empty output.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                pc.value_counts(batch["pairs"].flatten()).flatten(),
                names=["pair", "count"],
            )

    counts = (
        aligned_df.select("pairs")
        .mapInArrow(count_batches, "pair bigint, count bigint")
        .groupBy("pair")
    )
    counts = counts.agg(F.sum("count").alias("count"))
    counts = materialize(
        counts.selectExpr("*", f"pair >> {ID_BITS} as a", f"pair % {1 << ID_BITS} as b")
    )
    max_counts = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return lookup_join(counts, max_counts, ["a"], "b").selectExpr(
        "pair", "a", "b", "count", "count = highest as is_best"
    )


def with_link_counts(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add corpus-wide link frequency statistics to the output of ``with_alignments``.

    ``n_best`` is the number of links whose pair is a best pair, including ties, and ``count_sum`` is the sum of the
    pair counts over all links. Both are 0 for rows without links. Duplicate rows count as separate documents, existing
    columns with the same names are replaced, and empty input produces empty output. The input is materialized first,
    so drop unused columns beforehand.

    Up to ``max_broadcast_pairs`` distinct pairs are broadcast, which avoids shuffling the documents. Above that limit,
    the counts are joined instead.
    """
    with low_disk_usage(aligned_df.sparkSession):
        df = materialize(
            nest_input_columns(
                aligned_df, F.monotonically_increasing_id().alias("row_id")
            ),
            as_table=True,
        )
    counts = count_pairs(df.select("row.pairs")).select("pair", "count", "is_best")
    counts, num_pairs = materialize_with_metrics(counts, F.count("*"), as_table=True)
    result = (
        _with_counts_via_broadcast(df, counts)
        if num_pairs <= max_broadcast_pairs
        else _with_counts_via_join(df, counts)
    )
    return unnest_input_columns(
        result, n_best=F.col("n_best"), count_sum=F.col("count_sum")
    )


def _with_counts_via_broadcast(df: DataFrame, counts: DataFrame) -> DataFrame:
    lookup_table = [
        column.to_numpy() for column in counts.toArrow().sort_by("pair").columns
    ]
    broadcast_table = df.sparkSession.sparkContext.broadcast(lookup_table)

    def sum_pair_metrics(links: pa.StructArray) -> list[np.ndarray]:
        (pairs, occurrences), (sorted_pairs, *metrics) = (
            links.flatten(),
            broadcast_table.value,
        )
        indices = np.searchsorted(sorted_pairs, pairs.flatten().to_numpy())
        offsets = lengths_to_offsets(pc.list_value_length(pairs).to_numpy())
        return [
            segment_sums(metric[indices] * occurrences.flatten().to_numpy(), offsets)
            for metric in metrics
        ]

    links = F.struct("row.pairs", "row.times")
    return with_kernel_columns(
        df, links, sum_pair_metrics, "count_sum bigint, n_best bigint", _SLICE_SIZE
    )


def _with_counts_via_join(df: DataFrame, counts: DataFrame) -> DataFrame:
    links = df.selectExpr(
        "row_id", "inline(arrays_zip(row.pairs, row.times)) as (pair, times)"
    )
    sums = lookup_join(links, counts, ["pair"], "row_id", counts="count").groupBy(
        "row_id"
    )
    sums = sums.agg(
        F.expr("sum(count * times) as count_sum"),
        F.expr("sum(if(is_best, times, 0)) as n_best"),
    )
    return df.join(sums, "row_id", "left").fillna(0, ["count_sum", "n_best"])
