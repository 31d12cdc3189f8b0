"""Parquet directories bucketed by key, so that a join on that key shuffles only the other side.

Spark tracks bucketing only in its catalog. The tables registered here are external: the catalog never owns their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import sql_text
from gleanery.operators.joins import MaterializedTable

# Maximum batch keys per bucket for a shuffled hash join. Larger batches use a sort-merge join, which can spill to disk.
_MAX_HASH_JOIN_KEYS = 2_000_000


@dataclass(frozen=True)
class HashBuckets:
    """A bucketing spec: ``count`` buckets, assigned by the hash of ``columns``."""

    count: int
    columns: Sequence[str]

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_columns: Sequence[str],
        options: Mapping[str, str],
    ) -> None:
        """Write one file per partition and bucket, sorted by the bucket columns."""
        table_name = f"gleanery_{uuid.uuid4().hex}"
        writer = (
            df.repartition(self.count, *self.columns)
            .write.partitionBy(*partition_columns)
            .options(**options)
        )
        try:
            writer.bucketBy(self.count, *self.columns).sortBy(
                *self.columns
            ).saveAsTable(table_name, "parquet", path=path)
        finally:
            df.sparkSession.sql(f"drop table if exists {table_name}")

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_specs: Sequence[Mapping[str, str]],
    ) -> DataFrame:
        """Read the given partitions under ``path`` as a bucketed table. ``schema`` must include the partition columns."""
        table_ddl = f"""({schema}) using parquet options (ignoreCorruptFiles false) partitioned by ({", ".join(partition_specs[0])})
            clustered by ({", ".join(self.columns)}) into {self.count} buckets location {sql_text(path)}"""
        table_name = f"gleanery_{sha256(table_ddl.encode()).hexdigest()[:32]}"
        partition_filters = [
            [f"{column} = {sql_text(value)}" for column, value in spec.items()]
            for spec in partition_specs
        ]
        partition_clauses = " ".join(
            f"partition ({', '.join(predicates)})" for predicates in partition_filters
        )
        spark.sql(f"create table if not exists {table_name} {table_ddl}")
        spark.sql(f"alter table {table_name} add if not exists {partition_clauses}")
        return spark.table(table_name).filter(
            " or ".join(" and ".join(predicates) for predicates in partition_filters)
        )

    def matching(
        self, batch: MaterializedTable, stored_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Semi-join ``stored_df``, a table from ``read``, to ``batch`` on ``keys``, which must include the bucket columns.

        Only the batch is shuffled to match the buckets; the stored rows are streamed through the join without a shuffle.
        """
        return self._filtered(stored_df, batch.rows, keys, "left_semi", batch.count)

    def unseen(
        self,
        df: DataFrame,
        batch: MaterializedTable,
        stored_df: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Anti-join ``df``, which holds rows of ``batch``, against the stored rows returned by ``matching``."""
        return self._filtered(
            df, self.matching(batch, stored_df, keys), keys, "left_anti", batch.count
        )

    def _filtered(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        keys: Sequence[str],
        how: str,
        max_keys: int,
    ) -> DataFrame:
        right_df = right_df.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
        # Compare non-bucket keys with between(): an equality would make Spark reshuffle both sides on all join keys.
        join_conditions = [
            (
                F.col(key) == F.col(right_key)
                if key in self.columns
                else F.col(key).between(F.col(right_key), F.col(right_key))
            )
            for key, right_key in zip(keys, right_df.columns)
        ]
        return left_df.join(
            right_df.hint(
                "shuffle_hash"
                if max_keys <= self.count * _MAX_HASH_JOIN_KEYS
                else "merge"
            ),
            join_conditions,
            how,
        )
