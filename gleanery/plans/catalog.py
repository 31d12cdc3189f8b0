"""Queries on the grocery catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.jobs import catalog as jobs
from gleanery.jobs.catalog import CatalogStore
from gleanery.jobs.product_history import ProductHistory
from gleanery.operators.catalog import (
    categories,
    labels,
    menus,
    payloads,
    products,
    sitemaps,
)
from gleanery.operators.catalog.labels import NUTRIENTS, Vocabulary
from gleanery.operators.keyed import first_per_key
from gleanery.sources.exports import write_table
from gleanery.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from gleanery.sources.tables import read_documents, read_table
from gleanery.streaming.replay import equal_width_bucket

STOP_FROM = datetime(2025, 4, 1, tzinfo=UTC)


def _create_temp_store(spark: SparkSession) -> CatalogStore:
    return CatalogStore(spark, create_scratch_folder(spark, "catalog"))


def _opened(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.accepted(
        payloads.decode_payloads(read_documents(spark, data_dir, "fetch_log"))
    )


def _load_cells(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = ("json", "html")
) -> DataFrame:
    return payloads.with_cells(_opened(spark, data_dir), sources).selectExpr(
        "seq", "inline(cells)"
    )


def _count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    payload_labels = (
        payloads.with_cells(_opened(spark, data_dir))
        .select("seq", "cells.label")
        .distinct()
    )
    return (
        payload_labels.select(F.explode("label").alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("cells"))
    )


def category_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category map job and return each category's full path and first three levels."""
    return jobs.build_category_map(
        _create_temp_store(spark), read_table(spark, data_dir, "category_nodes")
    )


def menu_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu items from every raw response that contains a complete, valid menu."""
    return menus.explode_menu_items(
        menus.parse_menus(read_documents(spark, data_dir, "menu_responses"))
    ).distinct()


def menus_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category map job on raw responses and return the category paths of each store's latest valid menu."""
    return jobs.build_category_map_from_responses(
        _create_temp_store(spark), read_documents(spark, data_dir, "menu_responses")
    ).rows


def menu_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories added, removed, moved or renamed between consecutive menu fetches, with their paths."""
    return menus.detect_category_changes(
        materialize(
            menus.parse_menus(read_documents(spark, data_dir, "menu_responses"))
        )
    )


def menu_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each menu's orphans, cycles and depth, to help diagnose unexpected paths in the category map."""
    nodes = read_table(spark, data_dir, "category_nodes")
    return categories.audit_menus(categories.build_category_chains(nodes), nodes)


def category_url_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the category page URLs listed in the sitemaps."""
    return jobs.export_category_urls(
        _create_temp_store(spark), read_documents(spark, data_dir, "sitemaps")
    )


def category_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the counts and prices of fetched products over each category's entire subtree."""
    fetched_products = first_per_key(
        _opened(spark, data_dir).select("code", "seq", "leaf_id", "price_kg"),
        ["code"],
        "seq",
    )
    return categories.rollup_subtree_totals(
        categories.build_category_chains(read_table(spark, data_dir, "category_nodes")),
        fetched_products,
    )


def sitemap_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product code listed in the sitemaps, including duplicates."""
    return sitemaps.extract_product_codes(
        sitemaps.parse_sitemaps(read_documents(spark, data_dir, "sitemaps"))
    )


def sitemap_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each sitemap yielded and where parsing stopped, to identify sitemaps that need refetching."""
    return sitemaps.compute_sitemap_stats(
        sitemaps.parse_sitemaps(read_documents(spark, data_dir, "sitemaps"))
    )


def pending_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the product codes not yet stored, for a trial run."""
    pending_df = sitemaps.pending_codes(
        sitemap_product_codes(spark, data_dir), read_table(spark, data_dir, "products")
    )
    pending_df, pending_count = materialize_with_metrics(pending_df, F.count("*"))
    return sitemaps.sample_codes(pending_df, size, seed).withColumn(
        "pending_total", F.lit(pending_count).cast("bigint")
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sitemaps, catalog and fetch log to report pending and delisted products."""
    stored_products = read_table(spark, data_dir, "products")
    fetch_log = read_table(spark, data_dir, "fetch_log")
    return sitemaps.compute_code_coverage(
        sitemap_product_codes(spark, data_dir), stored_products, fetch_log
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of the latest request for each product."""
    return payloads.summarize_requests(read_documents(spark, data_dir, "fetch_log"))


def product_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, name, price per kilogram and category ID from each payload that contains a product."""
    return (
        _opened(spark, data_dir)
        .select("seq", "code", "id", "name", "price_kg", "leaf_id")
        .distinct()
    )


def nutrient_cells_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-value pairs from each payload's JSON nutrition table."""
    return _load_cells(spark, data_dir, ["json"]).drop("source").distinct()


def nutrient_cells_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-value pairs from each payload's HTML nutrition table."""
    return _load_cells(spark, data_dir, ["html"]).drop("source").distinct()


def label_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each distinct nutrient label and flag those that match the ignore list."""
    return labels.clean_labels(_load_cells(spark, data_dir).select("label").distinct())


def label_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cleaned label to the closest standard nutrient name by edit distance."""
    return labels.fuzzy_match_nutrients(
        label_cleaning(spark, data_dir)
        .select("cleaned")
        .filter("cleaned != ''")
        .distinct()
    )


def label_weighted_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply lenient matching to labels that no rule recognizes; ``strict_nutrient`` holds their edit-distance match."""
    unmatched_df = labels.normalize_labels(_count_labels(spark, data_dir)).filter(
        "method in ('fuzzy', 'unrecognised')"
    )
    cleaned_df = labels.clean_labels(unmatched_df).selectExpr(
        "label", "cleaned", "cells", "nutrient as strict_nutrient"
    )
    return labels.fuzzy_match_nutrients(cleaned_df, Vocabulary(lenient=True))


def label_normalization(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Map each distinct label to a nutrient, with the match method and the number of cells that use the label."""
    normalized_df = labels.normalize_labels(_count_labels(spark, data_dir), vocabulary)
    return normalized_df.select("label", "nutrient", "method", "cells")


def nutrient_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nutrient and amount parsed from each nutrition cell."""
    readings_df = payloads.with_readings(payloads.with_cells(_opened(spark, data_dir)))
    return readings_df.selectExpr("seq", "inline(readings)").distinct()


def product_nutrition(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Return the eight nutrient columns for each payload that has at least one nutrient value."""
    parsed_df = payloads.parse_payloads(
        read_documents(spark, data_dir, "fetch_log"), vocabulary
    )
    return (
        payloads.accepted(parsed_df)
        .select("seq", "code", "source", *NUTRIENTS)
        .distinct()
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payloads that yield no product and return them with the rejection reason."""
    return jobs.quarantine_rejected_payloads(
        _create_temp_store(spark),
        payloads.parse_payloads(read_documents(spark, data_dir, "fetch_log")),
    )


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job and return the appended rows."""
    run = jobs.build_catalog(
        _create_temp_store(spark),
        read_documents(spark, data_dir, "sitemaps"),
        read_documents(spark, data_dir, "fetch_log"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_nodes"),
    )
    return run.rows.drop("seq")


def catalog_resume(
    spark: SparkSession, data_dir: str, stop_from: datetime = STOP_FROM
) -> DataFrame:
    """Run the catalog job up to the first timeout at or after ``stop_from``, resume it, and return both runs' counts."""
    store = _create_temp_store(spark)
    raw_sitemaps = read_documents(spark, data_dir, "sitemaps")
    stored_products = read_table(spark, data_dir, "products")
    fetch_log = read_documents(spark, data_dir, "fetch_log")
    timeouts = read_table(spark, data_dir, "fetch_log").filter("error = 'timeout'")
    stop_seq = (
        timeouts.filter(F.col("fetched_at") >= stop_from).agg(F.min("seq")).first()[0]
    )
    before_stop = F.lit(True) if stop_seq is None else F.col("seq") < stop_seq
    nodes = read_table(spark, data_dir, "category_nodes")
    jobs.build_catalog(
        store, raw_sitemaps, fetch_log.filter(before_stop), stored_products, nodes
    )
    jobs.build_catalog(
        store, raw_sitemaps, fetch_log.filter(~before_stop), stored_products
    )
    return store.runs.read()


def product_history(spark: SparkSession, data_dir: str, lots: int = 3) -> DataFrame:
    """Merge the responses in ``lots`` batches, in arrival order, and return each product's version history."""
    history = ProductHistory(spark, create_scratch_folder(spark, "products"))
    batch_col = equal_width_bucket(
        read_table(spark, data_dir, "fetch_log"), F.col("seq"), lots
    ).cast("int")
    for batch_id in range(lots):
        history.merge(
            read_documents(spark, data_dir, "fetch_log").filter(batch_col == batch_id)
        )
    return history.versions()


def catalog_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append priced and unpriced products to a CSV catalog in separate writes, then read it back."""
    store = _create_temp_store(spark)
    products_df = read_documents(spark, data_dir, "products")
    store.append(products_df.filter("price_kg is not null"))
    store.append(products_df.filter("price_kg is null"))
    return store.catalog()


def category_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product links on each category page, normalized to the catalog's URL format."""
    return categories.product_links(read_documents(spark, data_dir, "category_pages"))


def category_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that each category links to, is the first to link to, and backfills."""
    pages = read_table(spark, data_dir, "category_pages")
    stored_products = read_table(spark, data_dir, "products")
    return categories.compute_link_stats(
        pages, materialize(category_product_links(spark, data_dir)), stored_products
    )


def category_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill job on a copy of the products table and return every row with its resulting category."""
    path = f"{create_scratch_folder(spark, 'backfill')}/products"
    write_table(read_table(spark, data_dir, "products"), path)
    run = jobs.backfill_catalog(
        spark, path, read_documents(spark, data_dir, "category_pages"), as_csv=False
    )
    return run.rows.select("seq", "store_id", "id", "url", "category", "backfilled")


def nutrition_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible stored nutrition values that would distort basket planning."""
    return products.find_implausible_values(read_table(spark, data_dir, "products"))


def store_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's price index from the products it has in common with other stores."""
    return products.compute_price_indexes(read_table(spark, data_dir, "products"))
