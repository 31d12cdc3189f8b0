"""Skew-resistant deduplication and ranking operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.session import get_shuffle_partitions


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus ``extra_aggs`` computed over all rows of the key.

    Partial aggregation shuffles only one row per key from each task, so a hot key does not overload a single task.
    """
    return _pick_row_per_key(df, keys, F.min_by, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus ``extra_aggs`` computed over all rows of the key."""
    return _pick_row_per_key(df, keys, F.max_by, order_by, extra_aggs)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_by: Column | str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), order_by).alias("_row"), *extra_aggs
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])


def unseen(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``, which should be unique on ``keys``."""
    return batch.join(history.select(*keys), list(keys), "left_anti")


def flag_members(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key is in ``members``, which must have unique keys."""
    member_flags = members.select(*keys, F.lit(True).alias(flag_col))
    return df.join(member_flags, list(keys), "left").select(
        *df.columns, F.isnotnull(flag_col).alias(flag_col)
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work, using a fixed partition count that AQE will not coalesce by data size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by``, with a 1-based ``rank``. Avoids a global sort."""
    sort_key = F.struct(*order_by).alias("place")
    top_n = df.orderBy(*order_by).limit(limit)
    collected = top_n.agg(
        F.sort_array(
            F.collect_list(F.struct(sort_key, F.struct("*").alias("row")))
        ).alias("best")
    )
    return collected.select(F.posexplode("best")).select(
        (F.col("pos") + 1).alias("rank"), "col.row.*"
    )
