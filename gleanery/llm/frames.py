"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.session import overridden

SLICE_SIZE = 4 << 20

Kernel = Callable[[pa.Array], Sequence]


def with_kernel_columns(
    df: DataFrame,
    input_col: Column | str,
    kernel: Kernel,
    output_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``output_ddl``, which ``kernel`` computes from an Arrow array of strings, lists or structs.

    Only ``input_col`` is sent to Python, and the kernel receives about ``slice_size`` bytes or elements at a time, so
    its memory use depends on the longest value rather than the batch size. Each task has its own copy of the kernel,
    so it can safely keep a cache. A downstream filter on the new columns does not re-evaluate the kernel.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(
                        kernel(batch_slice), arrow_fields, strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        pa.default_memory_pool().release_unused()

    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in _exclude_columns(df.columns, schema.names)
    ]
    return df.select(
        *passthrough_cols,
        F.inline_outer(F.array(F.arrow_udf(compute, schema)(input_col))),
    )


def iter_slices(batch: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Split an array of strings, lists or structs of these into slices of about ``slice_size`` bytes or elements."""
    slice_ids = np.cumsum(_get_row_sizes(batch), dtype=np.int64) // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch[start:end]


def nest_input_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, avoiding collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unnest_input_columns(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Select the columns that ``nest_input_columns`` nested in ``row``, followed by ``new_columns``."""
    passthrough_cols = _exclude_columns(df.schema["row"].dataType.names, new_columns)
    columns = {name: F.col("row")[name] for name in passthrough_cols} | new_columns
    return df.select(*(column.alias(name) for name, column in columns.items()))


def bounded_sample(
    df: DataFrame, hash_col: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest 64-bit ``hash_col``. ``total_rows`` is the input row count.

    Rows are pre-filtered by hash within each partition, so only about ``sample_size`` of them are shuffled.
    """
    fraction = (sample_size + 4 * sample_size**0.5) / max(total_rows, 1)
    return (
        df.where(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(sample_size)
    )


def low_disk_usage(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which materialised steps use zstd compression and delete their shuffle files when done."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return overridden(spark, settings)


def _get_row_sizes(batch: pa.Array) -> np.ndarray:
    if pa.types.is_struct(batch.type):
        return sum(map(_get_row_sizes, batch.flatten()))
    lengths = (
        pc.list_value_length(batch)
        if pa.types.is_nested(batch.type)
        else pc.binary_length(batch)
    )
    return lengths.fill_null(0).to_numpy()


def _exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]
