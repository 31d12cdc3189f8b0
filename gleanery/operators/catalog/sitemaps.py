"""Parse the shop's sitemaps and find the product codes that still need to be fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import with_columns_no_pushdown
from gleanery.functions.xml_documents import extract_xml_elements
from gleanery.functions.urls import extract_path_id
from gleanery.session import limit_arrow_batch_size

# The path segments that precede a product code and a category id in the shop's URLs.
PRODUCT_SECTION = "prodotto"
CATEGORY_SECTION = "menu"
SITEMAP_NAMESPACE = "/schemas/sitemap/0.9"


def parse_sitemaps(sitemaps: DataFrame) -> DataFrame:
    """Return each document's parse error (``fault``), if any, and the ``loc`` elements fully parsed before it."""
    limit_arrow_batch_size(sitemaps.sparkSession)
    return with_columns_no_pushdown(
        sitemaps, _document=extract_xml_elements("xml", "loc")
    ).select("sitemap_id", "_document.*")


def extract_product_codes(parsed_sitemaps: DataFrame) -> DataFrame:
    """Extract the product code from each URL, keeping duplicates. Malformed documents yield partial results."""
    urls_df = parsed_sitemaps.select(
        "sitemap_id", F.explode("elements.text").alias("url")
    )
    return urls_df.select(
        "sitemap_id", extract_path_id("url", PRODUCT_SECTION).alias("code")
    ).filter("code is not null")


def category_urls(parsed_sitemaps: DataFrame) -> DataFrame:
    """Extract category page URLs from the valid entries of well-formed sitemaps, keeping duplicates."""
    entries_df = (
        parsed_sitemaps.filter("fault is null")
        .selectExpr("sitemap_id", "inline(elements)")
        .filter("depth = 3 and first")
        .filter(
            F.col("namespace").endswith(SITEMAP_NAMESPACE)
            & F.col("parent").endswith(f"{SITEMAP_NAMESPACE} url")
        )
    )
    category_id = (
        extract_path_id("text", CATEGORY_SECTION)
        .try_cast("bigint")
        .alias("category_id")
    )
    return entries_df.select(
        "sitemap_id", category_id, F.col("text").alias("url")
    ).filter("category_id is not null")


def compute_sitemap_stats(parsed_sitemaps: DataFrame) -> DataFrame:
    """Report whether each sitemap is well-formed and count its locations, product pages and category pages."""

    def count_urls(segment: str) -> Column:
        return F.size(
            F.filter(
                "elements.text", lambda url: extract_path_id(url, segment).isNotNull()
            )
        )

    return parsed_sitemaps.select(
        "sitemap_id",
        F.isnull("fault").alias("well_formed"),
        F.size("elements").alias("locations"),
        count_urls(PRODUCT_SECTION).alias("products"),
        count_urls(CATEGORY_SECTION).alias("categories"),
        "fault",
    )


def pending_codes(listed_codes: DataFrame, existing_products: DataFrame) -> DataFrame:
    """Return the distinct listed codes that match no ``id`` in ``existing_products``, using a single shuffle."""
    all_codes_df = listed_codes.selectExpr("code", "false as known").unionByName(
        existing_products.selectExpr("id as code", "true as known")
    )
    return (
        all_codes_df.groupBy("code")
        .agg(F.bool_or("known").alias("known"))
        .filter("not known")
        .select("code")
    )


def sample_codes(codes: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` of the distinct codes uniformly. The result depends only on the codes and the seed."""
    return codes.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "code"), 256)).limit(size)


def compute_code_coverage(
    listed_codes: DataFrame, products: DataFrame, fetch_log: DataFrame
) -> DataFrame:
    """Count each code's sitemap listings, stores and requests, and derive its ``state`` from those counts."""
    product_stores_df = (
        products.filter("id is not null").select("id", "store_id").distinct()
    )
    occurrences_df = (
        listed_codes.selectExpr("code", "'listed' as kind")
        .unionByName(product_stores_df.selectExpr("id as code", "'stores' as kind"))
        .unionByName(
            fetch_log.select("code", "seq")
            .distinct()
            .selectExpr("code", "'requests' as kind")
        )
    )
    count_aggs = (
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("listed", "stores", "requests")
    )
    state_sql = """case when stores > 0 then if(listed > 0, 'stored', 'delisted')
                    when listed > 0 then if(requests > 0, 'pending_tried', 'pending_new')
                    else 'unlisted' end"""
    return (
        occurrences_df.groupBy("code")
        .agg(*count_aggs)
        .withColumn("state", F.expr(state_sql))
    )
