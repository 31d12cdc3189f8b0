"""Reports and exports. Each write replaces the previous output at its path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.keyed import repartition_for_compute, unseen
from gleanery.sources.history import conform_to_schema, empty_table
from gleanery.sources.storage import Folder

# On a mounted disk, Hadoop writes a hidden checksum file for every output file by default, doubling the file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    Folder(df.sparkSession, path).replace(df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet report, or return an empty DataFrame if it does not exist yet."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return conform_to_schema(spark.read.schema(schema).parquet(path), schema)


def upsert_report(df: DataFrame, path: str, key: str, date_col: Column) -> None:
    """Upsert an already materialized ``df`` into a Parquet report by ``key``, which must determine ``date_col``.

    The report is partitioned by ``month``, and only the partitions affected by ``df`` are read and rewritten.
    """
    spark = df.sparkSession
    month = F.format_string("%04d-%02d", F.year(date_col), F.month(date_col))
    report = Folder(spark, path)
    affected_partitions = (
        report.child(f"month={name}")
        for (name,) in df.select(month).distinct().collect()
    )
    if existing_paths := [
        folder.path for folder in affected_partitions if folder.exists()
    ]:
        df = df.unionByName(
            unseen(spark.read.schema(df.schema).parquet(*existing_paths), df, [key])
        )
    report.replace_partitions(
        df.withColumn("month", month)
        .repartition("month")
        .write.partitionBy("month")
        .parquet
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields."""
    Folder(df.sparkSession, path).replace(
        df.write.option("ignoreNullFields", False).json
    )


def write_lines(
    df: DataFrame, path: str, text_col: Column | str, order_by: str
) -> None:
    """Write UTF-8 text sorted by ``order_by``. Reading the part files in name order preserves the global sort."""
    Folder(df.sparkSession, path).replace(
        df.orderBy(order_by).select(text_col).write.text
    )


def write_text_files(
    df: DataFrame, path: str, name_col: Column, text_col: Column, shards: int
) -> None:
    """Write each row's ``text_col`` to its own UTF-8 file under ``shard=<n>/export=<name>``.

    Names must be unique and valid as file names. ``n`` is the CRC-32 of the name modulo ``shards``, which keeps
    directory listings small.
    """
    export_df = df.select(
        (F.crc32(name_col) % shards).alias("shard"),
        name_col.alias("export"),
        text_col.alias("value"),
    )
    writer = (
        repartition_for_compute(export_df, "shard")
        .write.options(**_NO_CHECKSUM_OPTIONS)
        .partitionBy("shard", "export")
    )
    Folder(df.sparkSession, path).replace(writer.text)
