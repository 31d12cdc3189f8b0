"""Readers and declared schemas for the landing tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gleanery.session import get_conf_bytes, get_shuffle_partitions
from gleanery.sources.storage import Folder

SCHEMAS = {
    "listings": (
        "seq bigint, id string, market string, first_seen date, title string, price bigint, price_sqm double,"
        " rooms bigint, area bigint, url string, zone string"
    ),
    "listing_pages": "crawl_id bigint, page_no int, market string, fetched_at timestamp, html string",
    "zone_responses": (
        "seq bigint, id string, fetched_at timestamp, status int, content_type string, body string, error string"
    ),
    "sitemaps": "sitemap_id bigint, fetched_at timestamp, xml string",
    "fetch_log": "seq bigint, code string, attempt int, fetched_at timestamp, status int, body string, error string",
    "products": (
        "seq bigint, store_id bigint, id string, name string, price_kg double, category string, url string,"
        " saturated_fat double, sugars double, fat double, carbs double, energy double, protein double,"
        " fibre double, salt double"
    ),
    "category_nodes": "seq bigint, menu_id bigint, id bigint, label string, parent_id bigint",
    "category_pages": "seq bigint, category string, url string, html string",
    "scenarios": (
        "scenario_id bigint, store_id bigint, diet string, min_items int, max_items int,"
        " targets array<struct<nutrient: string, lo: double, hi: double>>,"
        " category_rules array<struct<rule: string, categories: array<string>, min_kg: double>>"
    ),
    "feed_snapshots": "feed_id bigint, pass_no int, channel string, captured_at timestamp, html string",
    "doc_pages": "doc_id bigint, page_no int, path string, text string",
    "card_drafts": "doc_id bigint, para_no int, explanation string, cloze string",
    "menu_responses": "seq bigint, menu_id bigint, fetched_at timestamp, status int, body string, error string",
}
# Tables that contain unparsed HTML, XML or JSON.
RAW_TABLES = (
    "listing_pages",
    "zone_responses",
    "sitemaps",
    "fetch_log",
    "category_pages",
    "feed_snapshots",
    "menu_responses",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table of unparsed documents, distributed across all cores."""
    return read_repartitioned(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_repartitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table that is expensive to process relative to its size on disk, repartitioning it if needed.

    Text compresses so well that a single unsplittable row group can take minutes to parse. A table too small to give
    every core a file or a full input split is therefore repartitioned by row index. Larger tables are parsed in the
    scan stage, without a shuffle.
    """
    df = spark.read.schema(schema).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    num_files, num_bytes = Folder(spark, path).usage()
    if num_files >= num_cores or num_bytes >= num_cores * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return df
    return df.repartition(
        num_cores, df.metadataColumn("_metadata")["row_index"]
    ).select(df.columns)


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` that arrive anywhere under ``inbox_dir``, oldest first.

    A backlog is processed in micro-batches of at most ``batch_bytes``, or a single file if that is larger. The default
    is one full input split per shuffle partition.
    """
    limit = batch_bytes or get_shuffle_partitions(spark) * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=limit
    )
    return reader.parquet(inbox_dir)


def validate_table_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ValueError if a landing table is missing a declared column, which a read would silently fill with nulls."""
    path = f"{data_dir}/{name}.parquet"
    require_columns(
        spark.read.parquet(path).columns,
        read_table(spark, data_dir, name).columns,
        path,
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Fail fast with a descriptive ValueError if any ``required`` columns are missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing)}")
