"""Catalogue jobs: build the category map, ingest pending products, and backfill missing categories."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.catalog import categories, menus, payloads
from gleanery.operators.catalog import sitemaps as sitemap_rules
from gleanery.operators.catalog.labels import Vocabulary
from gleanery.operators.catalog.products import (
    CATALOG_COLUMNS,
    CATALOG_SCHEMA,
    ITALIAN_HEADERS,
    catalog_rows,
)
from gleanery.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)
from gleanery.operators.keyed import last_per_key
from gleanery.session import run_concurrently
from gleanery.sources.delimited import (
    SEMICOLON,
    append_csv,
    format_for_csv,
    has_byte_order_mark,
    read_raw_csv,
    read_csv,
    read_keys,
    write_csv,
)
from gleanery.sources.exports import write_json, write_table
from gleanery.sources.history import AppendOnlyTable, empty_table
from gleanery.sources.scratch import materialize, materialize_with_metrics
from gleanery.sources.storage import Folder
from gleanery.sources.tables import require_columns

log = logging.getLogger(__name__)

RUN_SCHEMA = "run_no int, pending_before bigint, appended bigint, failed bigint, pending_after bigint"


class CatalogStore:
    """Storage for the catalogue jobs.

    The catalogue is semicolon-delimited CSV. New rows are first written to the typed ``collected`` table, keyed by the
    code they were requested with, because a payload may identify its product by a different id.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.catalog_path = f"{root}/catalog"
        self.map_path = f"{root}/category_map"
        collected_schema = f"code string, seq bigint, {CATALOG_SCHEMA}"
        self.collected = AppendOnlyTable(
            spark, f"{root}/collected", collected_schema, ["code"], bucketed=True
        )
        self.runs = AppendOnlyTable(spark, f"{root}/runs", RUN_SCHEMA, ["run_no"])

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def catalog(self) -> DataFrame:
        return read_csv(
            self.spark,
            self.catalog_path,
            CATALOG_SCHEMA,
            SEMICOLON,
            required=CATALOG_COLUMNS,
        )

    def append(self, products: DataFrame, batch_name: str | None = None) -> None:
        append_csv(
            products.select(CATALOG_COLUMNS), self.catalog_path, SEMICOLON, batch_name
        )

    def record(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows with new codes. Also append any batch an interrupted run left out of the CSV."""
        added = self.collected.add(df)
        existing_entries = {
            entry.name for entry in Folder(self.spark, self.catalog_path).entries()
        }
        for batch_id, batch_name in enumerate(self._own_lots(), start=1):
            if f"lot={batch_name}" not in existing_entries:
                self.append(self.collected.read(batch_id, batch_id), batch_name)
        return added

    def other_ids(self, products: DataFrame | None = None) -> DataFrame:
        """Return the ``id`` of each catalogue row not written by these jobs, plus the ids in ``products``, if given."""
        managed_partitions = {f"lot={batch_name}" for batch_name in self._own_lots()}
        paths = [
            entry.path
            for entry in Folder(self.spark, self.catalog_path).entries()
            if entry.name not in managed_partitions
        ]
        ids = read_keys(self.spark, paths, "id", SEMICOLON)
        return ids if products is None else ids.unionByName(products.select("id"))

    def category_map(self) -> DataFrame:
        """Return ``category_id`` and ``path`` from the last category map run, if any.

        An id that appears in several menus takes its path from the latest one.
        """
        raw_df = read_raw_csv(
            self.spark, [self.map_path], SEMICOLON, required=["category_id", "path"]
        )
        if raw_df is None:
            return empty_table(self.spark, "category_id string, path string")
        if "response_seq" in raw_df.columns:
            raw_df = last_per_key(
                raw_df, ["category_id"], F.col("response_seq").cast("bigint")
            )
        return raw_df.selectExpr("category_id", "coalesce(path, '') as path")

    def _own_lots(self) -> list[str]:
        return [
            f"collected-{batch_id}"
            for batch_id in range(1, self.collected.last_lot() + 1)
        ]


@dataclass(frozen=True)
class CatalogRun:
    pending_before: int
    appended: int
    failed: int
    rows: DataFrame = field(repr=False)


@dataclass(frozen=True)
class BackfillRun:
    missing: int
    backfilled: int
    rows: DataFrame = field(repr=False)


@dataclass(frozen=True)
class MenuRun:
    categories: int
    unusable: int
    rows: DataFrame = field(repr=False)


@dataclass(frozen=True)
class UpdateRun:
    stored: int
    appended: int
    backfilled: int


def build_category_map_from_responses(
    store: CatalogStore, responses: DataFrame
) -> MenuRun:
    """Overwrite the category map with the paths from each shop's latest valid raw menu, unless there are none.

    Invalid responses overwrite the ``unusable_menus`` report.
    """
    parsed = materialize(menus.parse_menus(responses))
    errors = parsed.filter("fault is not null").drop("items").distinct()
    (paths, path_count), (errors, error_count) = run_concurrently(
        store.spark,
        lambda: materialize_with_metrics(
            menus.get_latest_category_paths(parsed), F.count("*")
        ),
        lambda: materialize_with_metrics(errors, F.count("*")),
    )
    write_csv(errors, store.report("unusable_menus"), SEMICOLON)
    if path_count:
        write_csv(paths, store.map_path, SEMICOLON)
    run = MenuRun(path_count, error_count, paths)
    log.info("%s", run)
    return run


def build_category_map(store: CatalogStore, nodes: DataFrame) -> DataFrame:
    """Overwrite the category map with the paths from the landed menus, unless there are none."""
    paths, path_count = materialize_with_metrics(
        categories.build_category_paths(categories.build_category_chains(nodes)),
        F.count("*"),
    )
    if path_count:
        write_csv(paths, store.map_path, SEMICOLON)
    return paths


def export_category_urls(store: CatalogStore, sitemaps: DataFrame) -> DataFrame:
    """Overwrite the list of category URLs, unless none are found, and report malformed sitemaps."""
    parsed = materialize(sitemap_rules.parse_sitemaps(sitemaps))
    urls = sitemap_rules.category_urls(parsed)
    errors = parsed.filter("fault is not null").select("sitemap_id", "fault")

    def write_urls() -> None:
        if not urls.isEmpty():
            write_csv(
                urls.select("category_id", "url"),
                f"{store.root}/category_urls",
                SEMICOLON,
            )

    run_concurrently(
        store.spark,
        write_urls,
        lambda: write_csv(errors, store.report("ill_formed_sitemaps"), SEMICOLON),
    )
    return urls


def find_pending_codes(
    store: CatalogStore, sitemaps: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return the codes that are listed in a sitemap but are in neither the store nor ``products``."""
    sitemap_codes = sitemap_rules.extract_product_codes(
        sitemap_rules.parse_sitemaps(sitemaps)
    )
    existing_ids = store.other_ids(products).unionByName(
        store.collected.read().selectExpr("code as id")
    )
    return sitemap_rules.pending_codes(sitemap_codes, existing_ids)


def parse_pending_payloads(
    pending: MaterializedTable, fetch_log: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the parsed payloads of the pending codes.

    Raw payloads are never shuffled: a small pending set is applied as a filter before parsing, while a large one,
    which would remove few rows, is applied afterwards.
    """

    def filter_pending(df: DataFrame) -> DataFrame:
        return lookup_join(df, pending, ["code"], "seq", "left_semi")

    if pending.is_small:
        return payloads.materialize_parsed_payloads(
            filter_pending(fetch_log), vocabulary
        )
    return materialize(
        filter_pending(payloads.materialize_parsed_payloads(fetch_log, vocabulary))
    )


def store_products(
    store: CatalogStore, parsed: DataFrame, pending_count: int
) -> CatalogRun:
    """Append a row for each code with a valid payload, and record the run's metrics in ``store.runs``.

    Codes with no valid payload stay pending. Their rejected payloads and any unrecognised labels overwrite the
    previous run's reports.
    """
    unrecognised_labels = parsed.select(
        F.explode("unrecognised").alias("label")
    ).distinct()
    code_validity = (
        parsed.groupBy("code")
        .agg(F.expr("bool_or(reason is null) as usable"))
        .select("usable")
    )
    added, (_, appended_count, failed_count), *_ = run_concurrently(
        store.spark,
        lambda: store.record(catalog_rows(parsed, store.category_map())),
        lambda: materialize_with_metrics(
            code_validity, F.count_if("usable"), F.expr("count_if(not usable)")
        ),
        lambda: quarantine_rejected_payloads(store, parsed),
        lambda: write_csv(
            unrecognised_labels, store.report("unrecognised_labels"), SEMICOLON
        ),
    )
    run_metrics = store.spark.range(1, numPartitions=1).selectExpr(
        f"{store.runs.last_lot() + 1} as run_no",
        f"{pending_count} as pending_before",
        f"{appended_count} as appended",
        f"{failed_count} as failed",
        f"{pending_count - appended_count} as pending_after",
    )
    store.runs.append(run_metrics)
    run = CatalogRun(pending_count, appended_count, failed_count, added)
    log.info("%s", run)
    return run


def build_catalog(
    store: CatalogStore,
    sitemaps: DataFrame,
    fetch_log: DataFrame,
    products: DataFrame | None = None,
    nodes: DataFrame | None = None,
    vocabulary: Vocabulary = Vocabulary(),
    trial_size: int | None = None,
    seed: int = 42,
) -> CatalogRun:
    """Build the catalogue incrementally from landed sitemaps and responses.

    If menu ``nodes`` are given, the category map is rebuilt first. ``trial_size`` limits a trial run to a random sample
    of the pending codes.
    """

    def parse_pending() -> tuple[DataFrame, int]:
        codes = find_pending_codes(store, sitemaps, products)
        pending = materialize_with_stats(
            codes
            if trial_size is None
            else sitemap_rules.sample_codes(codes, trial_size, seed)
        )
        return parse_pending_payloads(pending, fetch_log, vocabulary), pending.count

    steps = (
        [parse_pending]
        if nodes is None
        else [parse_pending, lambda: build_category_map(store, nodes)]
    )
    return store_products(store, *run_concurrently(store.spark, *steps)[0])


def quarantine_rejected_payloads(store: CatalogStore, parsed: DataFrame) -> DataFrame:
    """Overwrite the rejected payloads report, and return its contents as read back from storage."""
    rejected = payloads.get_rejected_payloads(parsed)
    write_json(rejected, store.report("rejected_payloads"))
    return store.spark.read.schema(rejected.schema).json(
        store.report("rejected_payloads")
    )


def backfill_catalog(
    spark: SparkSession, path: str, pages: DataFrame, as_csv: bool = True
) -> BackfillRun:
    """Backfill missing categories in the catalogue at ``path`` (semicolon CSV or Parquet) from category pages.

    All other values are preserved without casting, and CSV rows stay in their original ``lot`` partition. If no row is
    backfilled, the catalogue is not rewritten.
    """
    existing = None
    if Folder(spark, path).exists():
        existing = (
            read_raw_csv(spark, [path], SEMICOLON)
            if as_csv
            else spark.read.parquet(path)
        )
    if existing is None:
        raise FileNotFoundError(f"there is no catalogue at {path}")
    require_columns(existing.columns, ["category", "url"], path)
    if as_csv:
        partition_expr = "nvl(regexp_substr(_metadata.file_path, '(?<=/lot=)[^/]+(?=/[^/]+$)'), 'imported')"
        existing = existing.withColumn("lot", F.expr(partition_expr))

    flagged = existing.withColumn("_missing", categories.is_missing(F.col("category")))
    filled = categories.backfill_categories(
        flagged, categories.get_first_category_per_url(categories.product_links(pages))
    )
    result, missing_count, backfilled_count = materialize_with_metrics(
        filled, F.count_if("_missing"), F.count_if("backfilled")
    )
    run = BackfillRun(missing_count, backfilled_count, result.drop("_missing"))
    if run.backfilled and as_csv:
        write_csv(run.rows.drop("backfilled"), path, SEMICOLON, partition="lot")
    elif run.backfilled:
        write_table(run.rows.drop("backfilled"), path)
    log.info("%s", run)
    return run


def update_catalog(
    store: CatalogStore,
    path: str,
    sitemaps: DataFrame,
    fetch_log: DataFrame,
    pages: DataFrame,
    header_mapping: Mapping[str, str] = ITALIAN_HEADERS,
    vocabulary: Vocabulary = Vocabulary(),
) -> UpdateRun:
    """Update an external semicolon CSV catalogue: append the pending products, then backfill categories.

    ``header_mapping`` maps its headers to catalogue columns. The headers and their order, extra columns, the byte order
    mark and all values except the backfilled categories are preserved. The CSV is the source of truth for which
    products exist; ``store`` only provides the category map and receives the rejected payloads.
    """
    raw_df = read_raw_csv(store.spark, [path], SEMICOLON)
    if raw_df is None:
        raise FileNotFoundError(f"there is no catalogue at {path}")
    mapped_columns = [header_mapping.get(header, header) for header in raw_df.columns]
    require_columns(mapped_columns, ["id", "category", "url"], path)
    existing = raw_df.toDF(
        *(
            name if name in CATALOG_COLUMNS else f"other_{i}"
            for i, name in enumerate(mapped_columns)
        )
    )
    existing, existing_count = materialize_with_metrics(existing, F.count("*"))

    sitemap_codes = sitemap_rules.extract_product_codes(
        sitemap_rules.parse_sitemaps(sitemaps)
    )
    parsed = parse_pending_payloads(
        materialize_with_stats(sitemap_rules.pending_codes(sitemap_codes, existing)),
        fetch_log,
        vocabulary,
    )
    added = format_for_csv(catalog_rows(parsed, store.category_map()), SEMICOLON)
    added, appended_count = materialize_with_metrics(added, F.count("*"))
    combined = existing.unionByName(added, allowMissingColumns=True).select(
        existing.columns
    )
    filled = categories.backfill_categories(
        combined, categories.get_first_category_per_url(categories.product_links(pages))
    )
    filled, backfilled_count = materialize_with_metrics(
        filled, F.count_if("backfilled")
    )

    quarantine_rejected_payloads(store, parsed)
    if appended_count or backfilled_count:
        dialect = replace(SEMICOLON, byte_order_mark=has_byte_order_mark(raw_df))
        write_csv(filled.select(existing.columns).toDF(*raw_df.columns), path, dialect)
    run = UpdateRun(existing_count, appended_count, backfilled_count)
    log.info("%s", run)
    return run
