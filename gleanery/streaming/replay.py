"""Replay stored tables through a streaming job to backfill a new store from the archive."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.session import run_concurrently
from gleanery.sources.storage import Folder
from gleanery.sources.tables import read_inbox_stream


def equal_width_bucket(df: DataFrame, column: Column, num_buckets: int) -> Column:
    """Return a zero-padded bucket ID that splits the range of the integer ``column`` in ``df`` into equal widths."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    boundaries = (
        []
        if low is None
        else [low + (high - low + 1) * n // num_buckets for n in range(1, num_buckets)]
    )
    return F.format_string(
        "%06d",
        sum(((column >= boundary).cast("int") for boundary in boundaries), F.lit(0)),
    )


def replay(
    tables: Mapping[str, DataFrame],
    batch_key: Column,
    inbox: str,
    job: Callable[..., None],
) -> None:
    """Feed each table to ``<inbox>/<name>`` in lexicographic ``batch_key`` order, running ``job`` on their streams.

    Each batch is a directory with one file per partition of the table. It is published by an atomic rename and read
    as a single micro-batch regardless of size, because its files are unordered.
    """
    spark = next(iter(tables.values())).sparkSession
    staging_dir = Folder(spark, inbox).temporary_child("_waiting")

    def make_staging_task(name: str) -> Callable[[], None]:
        writer = (
            tables[name].withColumn("delivery", batch_key).write.partitionBy("delivery")
        )
        return lambda: writer.parquet(staging_dir.child(name).path)

    run_concurrently(spark, *map(make_staging_task, tables))
    moves_by_batch: dict[str, list[tuple[Folder, Folder]]] = {}
    for name in tables:
        table_inbox = Folder(spark, inbox).child(name)
        table_inbox.create()
        for partition_dir in staging_dir.child(name).entries():
            moves_by_batch.setdefault(partition_dir.name, []).append(
                (partition_dir, table_inbox.child(partition_dir.name))
            )
    for _, moves in sorted(moves_by_batch.items()):
        for partition_dir, target in moves:
            partition_dir.move_to(target)
        job(
            *(
                read_inbox_stream(spark, f"{inbox}/{name}", name, sys.maxsize)
                for name in tables
            )
        )
