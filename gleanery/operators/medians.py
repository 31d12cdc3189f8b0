"""Exact grouped medians that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)
from gleanery.operators.running import BLOCK_BITS, collect_sorted_blocks
from gleanery.sources.scratch import materialize

GROUP_LIMIT = 500_000
_NUM_BINS = 16_384


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return each group's ``median`` and non-null count ``n``, averaging the two middle values when ``n`` is even.

    No task sorts more than ``group_limit`` values per group. For larger groups, histograms first narrow down a
    range containing the median; values outside that range are only counted. Keys must not be null. ``df`` is
    scanned more than once, so it should be materialized.
    """
    keys = list(keys)
    values = df.selectExpr(
        *keys, f"double({value_col}) as _value", "1L as _times"
    ).filter("_value is not null")
    ranges = _find_median_ranges(values, keys, group_limit)
    if ranges.count:
        return _medians_within_ranges(values, ranges, keys)
    groups = values.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(_value)) as _all")
    )
    return groups.selectExpr(
        *keys, "bigint(size(_all)) as n", f"{median_of_sorted_sql('_all')} as median"
    )


def weighted_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Compute ``exact_medians`` with ``weight_col`` as the frequency of each row's value.

    A value may appear in several rows, so counts from separate batches can be merged with a union.
    """
    keys = list(keys)
    values = df.selectExpr(
        *keys, f"double({value_col}) as _value", f"{weight_col} as _times"
    ).filter("_value is not null")
    ranges = _find_median_ranges(values, keys, group_limit)
    if ranges.count:
        # Clamping values to the range does not change the median.
        clamped = F.expr("least(greatest(_value, _low), _high) as _value")
        values = lookup_join(values, ranges, keys, "_value", "left").groupBy(
            *keys, clamped
        )
        values = values.agg(F.sum("_times").alias("_times"))
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("_value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = values.withColumns(
        {
            "_last_rank": F.sum("_times").over(running_window),
            "n": F.sum("_times").over(group_window),
        }
    )
    median_rows = ranked.filter(contains_median_rank_sql("_last_rank", "_times"))
    return median_rows.groupBy(*keys, "n").agg(
        F.expr("(min(_value) + max(_value)) / 2 as median")
    )


def medians_as_of(
    df: DataFrame,
    cutoffs: DataFrame,
    keys: Sequence[str],
    value_col: str,
    time_col: str,
    tiebreak_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """For each cutoff, return the ``median`` and count ``n`` of its group's values up to that time (after it if ``later``).

    ``cutoffs`` holds distinct rows of the keys, ``time_col`` and ``later``; cutoffs that match no values are omitted.
    ``df`` must be materialized, and ``tiebreak_col`` must be unique within a group.

    Rows are not replicated per cutoff. Each group is sorted once into blocks, and the number of matching values per
    block and cutoff locates the one or two blocks that contain that cutoff's median.
    """
    values = df.selectExpr(
        *keys, f"double({value_col}) as _value", f"{time_col} as _time", tiebreak_col
    )
    blocks = materialize(
        collect_sorted_blocks(
            values.filter("_value is not null"),
            keys,
            ["_value", tiebreak_col],
            block_bits,
        )
    )
    cutoffs_by_key = cutoffs.groupBy(*keys).agg(
        F.collect_list(F.struct(time_col, "later")).alias("_moments")
    )
    block_times = lookup_join(
        blocks.selectExpr(*keys, "_block", "sort_array(_rows._time) as _times"),
        cutoffs_by_key,
        keys,
        "_block",
    )

    strides = ", ".join(str(1 << bit) for bit in range(block_bits, -1, -1))
    binary_search = f"aggregate(array({strides}), 0, (k, s) -> if(get(_times, k + s - 1) <= m.{time_col}, k + s, k))"
    cutoff_counts_sql = f"inline(transform(_moments, m -> struct(m.{time_col}, m.later, {binary_search} as _up_to)))"
    counts = block_times.selectExpr(
        *keys, "_block", "size(_times) as _size", cutoff_counts_sql
    )
    counts = counts.withColumn(
        "_count", F.expr("if(later, _size - _up_to, _up_to)")
    ).filter("_count > 0")

    cutoff_keys = [*keys, time_col, "later"]
    cutoff_window = Window.partitionBy(*cutoff_keys)
    rank_cols = {
        "_last_rank": F.sum("_count").over(cutoff_window.orderBy("_block")),
        "n": F.sum("_count").over(cutoff_window),
    }
    median_blocks = (
        counts.withColumns(rank_cols)
        .filter(contains_median_rank_sql("_last_rank", "_count"))
        .join(blocks, [*keys, "_block"])
    )
    median_blocks = median_blocks.withColumn(
        "_seen",
        F.expr(f"filter(_rows, row -> (row._time > {time_col}) = later)._value"),
    )
    low, high = (
        f"max(get(_seen, int({rank} - _last_rank + _count)))"
        for rank in ("(n - 1) div 2", "n div 2")
    )
    return median_blocks.groupBy(*cutoff_keys, "n").agg(
        F.expr(f"({low} + {high}) / 2 as median")
    )


def contains_median_rank_sql(last_rank: str, size: str) -> str:
    """Return a SQL predicate for whether the ``size`` ranks ending at ``last_rank`` include a median rank of ``n`` values."""
    return f"{last_rank} >= (n + 1) div 2 and {last_rank} - {size} <= n div 2"


def median_of_sorted_sql(array_expr: str) -> str:
    """Return a SQL expression for the median of a sorted array, which is null if the array is empty."""
    return f"(get({array_expr}, int((size({array_expr}) - 1) div 2)) + get({array_expr}, int(size({array_expr}) div 2))) / 2"


def _find_median_ranges(
    values: DataFrame, keys: list[str], group_limit: int
) -> MaterializedTable:
    """For each oversized group, find a range around its median with at most ``group_limit`` rows strictly inside."""
    group_stats = values.groupBy(*keys).agg(
        F.sum("_times").alias("n"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_inside"),
    )
    exceeds_limit = F.col("_inside") > group_limit
    ranges = materialize_with_stats(group_stats.filter(exceeds_limit), F.count("*"))
    while ranges.totals[0]:
        ranges = materialize_with_stats(
            _narrow_ranges(values, ranges, keys), F.count_if(exceeds_limit)
        )
    return ranges


def _narrow_ranges(
    values: DataFrame, ranges: MaterializedTable, keys: list[str]
) -> DataFrame:
    """Narrow each range to the bin containing both middle values, or to the gap between their two bins."""
    # The upper bound gets its own bin so that every iteration makes progress.
    bin_sql = f"""case when _value < _low then -1 when _value = _high then {_NUM_BINS} + 1
                      else floor((_value - _low) / (_high - _low) * {_NUM_BINS}) end as _bin"""
    bins = (
        lookup_join(values, ranges, keys, "_value")
        .filter("_value <= _high")
        .groupBy(*keys, "n", F.expr(bin_sql))
        .agg(
            F.count("*").alias("_rows"),
            F.sum("_times").alias("_count"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
    )
    return (
        bins.withColumn(
            "_last_rank",
            F.sum("_count").over(Window.partitionBy(*keys).orderBy("_bin")),
        )
        .filter(contains_median_rank_sql("_last_rank", "_count"))
        .groupBy(*keys, "n")
        .agg(
            F.expr("least(min(_max), max(_min)) as _low"),
            F.expr("greatest(min(_max), max(_min)) as _high"),
            F.expr("if(max(_min) < min(_max), sum(_rows), 0) as _inside"),
        )
    )


def _medians_within_ranges(
    values: DataFrame, ranges: MaterializedTable, keys: list[str]
) -> DataFrame:
    """Compute medians by sorting only the values strictly inside each group's range, or all values if it has no range."""

    def value_at_sql(index: str) -> str:
        return f"if({index} < _before, _low, nvl(get(_kept, int(least({index} - _before, size(_kept)))), _high))"

    groups = lookup_join(values, ranges, keys, "_value", "left").groupBy(
        *keys, "_low", "_high"
    )
    groups = groups.agg(
        F.count("*").alias("n"),
        F.expr("count_if(_value <= _low) as _before"),
        F.expr(
            "sort_array(collect_list(if(_value <= _low or _value >= _high, null, _value))) as _kept"
        ),
    )
    return groups.selectExpr(
        *keys,
        "n",
        f"({value_at_sql('(n - 1) div 2')} + {value_at_sql('n div 2')}) / 2 as median",
    )
