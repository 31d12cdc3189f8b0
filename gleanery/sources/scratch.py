"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so a lost machine costs only the tasks it was running.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gleanery.session import is_local
from gleanery.sources.storage import Folder

_SETUP_LOCK = threading.Lock()
# The backing folder of each table materialized by this run.
_MATERIALIZED_TABLES: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
# The subset of those folders created by the current step.
_STEP_FOLDERS: ContextVar[list[Folder]] = ContextVar("made_by_step")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder. ``spark.checkpoint.dir`` is required except in local mode."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or _create_local_temp_folder(spark)
            )
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that all executors can access and that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_folder(spark)).temporary_child(prefix).path


def materialize(df: DataFrame, as_table: bool = False) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint or a Parquet table, truncating its lineage.

    A checkpoint is cheaper, but inherits the plan's size estimate, which every join multiplies. State carried across
    the iterations of a long loop must use ``as_table``, or the estimate grows until query planning hangs.
    """
    if as_table:
        folder = Folder(
            df.sparkSession, get_checkpoint_folder(df.sparkSession)
        ).temporary_child("step")
        df.write.parquet(f"{folder.path}/rows")
        table = df.sparkSession.read.schema(df.schema).parquet(f"{folder.path}/rows")
        _MATERIALIZED_TABLES[table] = folder
        _STEP_FOLDERS.get([]).append(folder)
        return table
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metrics: Column, as_table: bool = False
) -> tuple:
    """Materialize ``df`` and return it, followed by the values of the aggregate ``metrics`` from the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(f"total_{i}") for i, metric in enumerate(metrics))
    )
    return materialize(observed_df, as_table), *observation.get.values()


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` as a table, then delete the intermediate tables it created."""
    step_folders: list[Folder] = []
    token = _STEP_FOLDERS.set(step_folders)
    try:
        df = step()
    finally:
        _STEP_FOLDERS.reset(token)
    table = materialize(df, as_table=True)
    for folder in step_folders:
        folder.discard()
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables created by ``materialize`` that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _MATERIALIZED_TABLES.pop(table, None):
            folder.discard()


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        Folder(spark, Path(tempfile.gettempdir()).as_uri())
        .temporary_child("gleanery")
        .path
    )
