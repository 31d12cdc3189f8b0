"""Sorting, running sums and running maxima for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.sources.scratch import materialize

BLOCK_BITS = 10


def collect_sorted_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Collect each key's rows into sorted ``_rows`` arrays of at most ``2^block_bits`` elements.

    ``df`` must be materialized and ``order_by`` must have no ties. ``_block`` increases with the sort order. Large
    keys are split across as many tasks as needed, regardless of skew in their values. Block boundaries are
    nondeterministic, so materialize the result before reading it twice.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    sorted_df = sorted_df.withColumn(
        "_block", F.shiftright(F.monotonically_increasing_id(), block_bits)
    )
    row_struct = F.struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    return sorted_df.groupBy(*keys, "_block").agg(
        F.sort_array(F.collect_list(row_struct)).alias("_rows")
    )


def lag_distinct_positions(
    df: DataFrame, keys: Sequence[str], position_col: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Pair each distinct ``position_col`` value with the ``previous`` one for its key, omitting each key's first value."""
    distinct_df = materialize(df.select(*keys, position_col).distinct())
    blocks = materialize(
        collect_sorted_blocks(distinct_df, keys, [position_col], block_bits)
    )
    block_ends = blocks.selectExpr(
        *keys, "_block", f"element_at(_rows, -1).{position_col} as _end"
    )
    block_ends = block_ends.withColumn(
        "_end", F.lag("_end").over(Window.partitionBy(*keys).orderBy("_block"))
    )
    pairs_sql = f"transform(_rows, (row, n) -> struct(row.{position_col}, nvl(get(_rows, n - 1).{position_col}, _end) as previous))"
    return (
        blocks.join(block_ends, [*keys, "_block"])
        .selectExpr(*keys, f"inline({pairs_sql})")
        .filter("previous is not null")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    block_bits: int = 12,
) -> DataFrame:
    """Add running sums and maxima per key, ordered by ``position_col`` and including the current row.

    ``position_col`` must be an integer that is unique within a key. Each key's rows are split into blocks of at most
    ``2^block_bits`` positions, so a window partition holds one block or one total per block, never the whole key.
    """
    aggregations = {name: (F.sum, column) for name, column in (sums or {}).items()}
    aggregations |= {name: (F.max, column) for name, column in (maxima or {}).items()}
    blocked_df = materialize(df).withColumn(
        "_block", F.shiftright(position_col, block_bits)
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_totals = blocked_df.groupBy(*keys, "_block").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    prior_totals = block_totals.select(
        *keys,
        "_block",
        *(
            agg_fn(name).over(prior_blocks_window).alias(f"_before_{name}")
            for name, (agg_fn, _) in aggregations.items()
        ),
    )

    def build_running_col(name: str) -> Column:
        agg_fn, column = aggregations[name]
        in_block = agg_fn(column).over(running_window)
        prior = F.col(f"_before_{name}")
        return (
            F.greatest(in_block, prior)
            if agg_fn is F.max
            else F.coalesce(in_block + prior, in_block, prior)
        )

    return blocked_df.join(prior_totals, [*keys, "_block"]).select(
        *df.columns, *(build_running_col(n).alias(n) for n in aggregations)
    )
