"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

The smaller side is materialized and measured first. It is broadcast only if it is within the session's
``spark.sql.autoBroadcastJoinThreshold``; otherwise the skewed keys on the larger side are salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gleanery.operators.keyed import repartition_for_compute
from gleanery.session import broadcast_limit, get_shuffle_partitions
from gleanery.sources.scratch import materialize_with_metrics

_BUCKETS_PER_TASK = 64


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row ``count``, broadcast eligibility and any extra aggregates (``totals``)."""

    rows: DataFrame
    count: int
    is_small: bool
    totals: Sequence

    def select_expr(self, *expressions: str) -> MaterializedTable:
        """Rename or restructure columns, reusing the statistics since the size stays roughly the same."""
        return replace(self, rows=self.rows.selectExpr(*expressions))


def materialize_with_stats(
    df: DataFrame, *aggregates: Column, as_table: bool = False
) -> MaterializedTable:
    """Store ``df`` as ``materialize`` does, estimating its uncompressed size in the same pass."""
    size_bytes = F.expr(f"nvl(sum(8L + {_fields_size_sql('', df.schema)}), 0)")
    materialized_df, row_count, size_bytes, *totals = materialize_with_metrics(
        df, F.count("*"), size_bytes, *aggregates, as_table=as_table
    )
    return MaterializedTable(
        materialized_df,
        row_count,
        size_bytes <= broadcast_limit(df.sparkSession),
        totals,
    )


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    return (
        " + ".join(
            _value_size_sql(f"{prefix}`{field.name}`", field.dataType)
            for field in schema
        )
        or "0"
    )


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in a row: an 8-byte word plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + nvl(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return f"16 + {_fields_size_sql(f'{value_sql}.', data_type)}"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_sql(f"map_entries({value_sql})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        item_size_sql = _value_size_sql("item", data_type.elementType)
        if item_size_sql == "8":
            return f"16 + 8L * nvl(array_size({value_sql}), 0)"
        return f"16 + nvl(aggregate({value_sql}, 0L, (bytes, item) -> bytes + {item_size_sql}), 0)"
    return "8"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a ``lookup`` table that has few rows per key.

    ``how`` must be an inner join or any kind of left join. ``salt_column`` names a column that varies among rows
    with the same key. If ``lookup`` is too large to broadcast, ``df`` is read twice, unless ``lookup`` contains every
    key of ``df`` and ``counts`` names a column in it with the number of ``df`` rows per key.
    """
    lookup = (
        lookup
        if isinstance(lookup, MaterializedTable)
        else materialize_with_stats(lookup)
    )
    if lookup.is_small:
        return df.join(F.broadcast(lookup.rows), list(keys), how)
    return salted_join(df, lookup.rows, keys, salt_column, how, counts)


def prefilter_by_keys(
    df: DataFrame, batch: MaterializedTable, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``df`` to the keys in ``batch`` without a shuffle. No-op if ``batch`` is too large to broadcast."""
    return (
        df.join(F.broadcast(batch.rows.select(*keys)), list(keys), "left_semi")
        if batch.is_small
        else df
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting skewed keys into splits of about half the average partition size.

    Keys are counted per hash bucket, which bounds the size of the collected counts. Only ``lookup`` rows in skewed
    buckets are replicated, once per split. The salt is a deterministic hash of ``salt_column``, so a retried task
    sends each row to the same partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    typed_keys = [F.col(key).cast(df.schema[key].dataType) for key in keys]
    bucket = F.pmod(F.hash(*typed_keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_counts_df = (
        lookup.groupBy(bucket).sum(counts) if counts else df.groupBy(bucket).count()
    )
    bucket_sizes = dict(bucket_counts_df.collect())
    split_size = max(sum(bucket_sizes.values()) / num_partitions / 2, 1)
    skewed_bucket_splits = {
        bucket_id: ceil(size / split_size)
        for bucket_id, size in bucket_sizes.items()
        if size > split_size
    }
    # Force a sort-merge join: Spark may badly underestimate the lookup table's size and try to broadcast it.
    lookup = lookup.hint("merge")
    if not skewed_bucket_splits:
        return df.join(lookup, list(keys), how)

    splits_map = F.map_from_arrays(
        F.lit(list(skewed_bucket_splits)), F.lit(list(skewed_bucket_splits.values()))
    )
    num_splits = F.when(
        bucket.isin(*skewed_bucket_splits), splits_map[bucket]
    ).otherwise(1)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_column), num_splits).cast("int")
    )
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_columns: tuple[str, str],
    block: int,
) -> DataFrame:
    """Run a many-to-many inner join. ``id_columns`` names a unique column on each side.

    Each key's ``right`` rows are split into blocks of about ``block`` rows, and each pair of a ``left`` row and a
    block can be processed by any task. Both sides are read more than once.
    """
    left_id, right_id = id_columns
    block_counts = materialize_with_stats(
        right.groupBy(*keys).agg(F.ceil(F.count("*") / block).alias("_block"))
    )
    blocked_right = lookup_join(right, block_counts, keys, right_id).withColumn(
        "_block", F.pmod(F.xxhash64(right_id), "_block")
    )
    replicated_left = lookup_join(left, block_counts, keys, left_id).withColumn(
        "_block", F.expr("explode(sequence(0, _block - 1))")
    )
    return lookup_join(
        repartition_for_compute(replicated_left, left_id, "_block"),
        blocked_right,
        [*keys, "_block"],
        left_id,
    ).drop("_block")
