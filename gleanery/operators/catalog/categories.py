"""Build category paths from shop menus, roll up subtree totals, and backfill categories from category pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.html_pages import Selector, select_elements
from gleanery.functions.urls import canonical_url, resolve_url
from gleanery.operators.catalog.sitemaps import PRODUCT_SECTION
from gleanery.operators.hierarchy import build_ancestor_chains
from gleanery.operators.joins import MaterializedTable, lookup_join, prefilter_by_keys
from gleanery.operators.keyed import first_per_key, last_per_key
from gleanery.session import limit_arrow_batch_size

SHOP_URL = "https://shop.example/"
PATH_SEPARATOR = " -> "

# Placeholder values for a missing category, and the prefix for a category id not found in any menu.
MISSING_CATEGORIES = ("", "N/A", "Nessuna")
UNKNOWN_ID_PREFIX = "Unknown_ID_"

# HTML selectors that locate product links on a category page.
PRODUCT_LINK_SELECTORS = (
    Selector("div", "product"),
    Selector("h3"),
    Selector("a", "el-link"),
)


def is_missing(category: Column) -> Column:
    return category.isNull() | category.isin(*MISSING_CATEGORIES)


def leaf_category(category: Column | str) -> Column:
    """Return the last label of a category path."""
    return F.substring_index(category, PATH_SEPARATOR, -1)


def known_leaf_category(category: Column) -> Column:
    """Return the leaf label, or null if the category is missing or its id is not in any menu."""
    return F.when(
        ~is_missing(category) & ~category.startswith(UNKNOWN_ID_PREFIX),
        leaf_category(category),
    )


def build_category_chains(nodes: DataFrame) -> DataFrame:
    """Return the latest version of each menu entry with the ids and labels of its ancestor chain, root first."""
    entries = nodes.selectExpr(
        "id", "seq", "menu_id", "coalesce(label, '') as label", "parent_id"
    )
    return build_ancestor_chains(last_per_key(entries, ["id"], "seq").drop("seq"))


def build_category_paths(chains: DataFrame) -> DataFrame:
    """Build each category's full path and first three levels. Paths omit a root shared by the entire menu."""
    menus = chains.groupBy("menu_id").agg(
        F.expr("min(labels[0]) = max(labels[0]) as common_root")
    )
    path_labels = F.expr("if(common_root, slice(labels, 2, size(labels)), labels)")
    return lookup_join(chains, menus, ["menu_id"], "id").select(
        F.col("id").alias("category_id"),
        "menu_id",
        F.array_join(path_labels, PATH_SEPARATOR).alias("path"),
        *(F.get("labels", level - 1).alias(f"level_{level}") for level in (1, 2, 3)),
        F.size("chain").alias("depth"),
        "hits_cycle",
    )


def audit_menus(chains: DataFrame, nodes: DataFrame) -> DataFrame:
    """Report hierarchy problems per menu: orphaned entries, entries in or below a cycle, and multiple root labels."""
    roots = last_per_key(nodes.select("id", "seq", "parent_id"), ["id"], "seq").filter(
        "parent_id is null"
    )
    entries = chains.selectExpr(
        "*", "chain[0] as top", "labels[0] as label", "size(chain) as depth"
    )
    joined = lookup_join(
        entries, roots.selectExpr("id as top", "true as rooted"), ["top"], "id", "left"
    )
    return joined.groupBy("menu_id").agg(
        F.count("*").alias("entries"),
        F.expr("count_if(rooted is null and not hits_cycle) as orphaned"),
        F.count_if("hits_cycle").alias("in_cycles"),
        F.max("depth").alias("max_depth"),
        F.expr("min(label) = max(label) as has_common_root"),
    )


def lookup_categories(products: MaterializedTable, paths: DataFrame) -> DataFrame:
    """Replace ``leaf_id`` with its ``category`` path: ``N/A`` if null, or ``Unknown_ID_<id>`` if not in any menu."""
    path_lookup = prefilter_by_keys(
        paths.selectExpr("string(category_id) as leaf_id", "path"),
        products,
        ["leaf_id"],
    )
    category = F.coalesce(
        "path", F.concat(F.lit(UNKNOWN_ID_PREFIX), "leaf_id"), F.lit("N/A")
    )
    joined = lookup_join(products.rows, path_lookup, ["leaf_id"], "code", "left")
    return joined.withColumn("category", category).drop("leaf_id", "path")


def rollup_subtree_totals(chains: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up products ``(leaf_id, price_kg)`` to every ancestor, pre-aggregating per node before the explode."""
    price = F.expr("if(price_kg > 0, price_kg, null)")
    node_totals = products.groupBy("leaf_id").agg(
        F.count("*").alias("products"),
        F.count(price).alias("priced"),
        F.sum(price).alias("total"),
        F.min(price).alias("lowest"),
    )
    nodes = chains.selectExpr("id", "chain", "cast(id as string) as leaf_id").join(
        node_totals, "leaf_id", "left"
    )
    return (
        nodes.fillna(0, ["products"])
        .withColumn("category_id", F.explode("chain"))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("subtree_nodes"),
            F.expr("sum(if(id = category_id, products, 0)) as own_products"),
            F.sum("products").alias("subtree_products"),
            F.min("lowest").alias("min_price_kg"),
            F.try_divide(F.sum("total"), F.sum("priced")).alias("mean_price_kg"),
        )
    )


def limit_categories(pages: DataFrame, limit: int) -> DataFrame:
    """Keep only the pages of the first ``limit`` categories visited, for a trial run."""
    first_categories = (
        pages.groupBy("category")
        .agg(F.min("seq").alias("seq"))
        .orderBy("seq")
        .limit(limit)
    )
    return lookup_join(pages, first_categories, ["category"], "seq", "left_semi")


def product_links(pages: DataFrame, shop: str = SHOP_URL) -> DataFrame:
    """Extract each category page's distinct canonical product URLs under ``shop``. Requires no shuffle."""
    limit_arrow_batch_size(pages.sparkSession)
    anchors = pages.select(
        "seq",
        "category",
        "url",
        select_elements("html", PRODUCT_LINK_SELECTORS, "href").alias("anchors"),
    )
    target_urls = F.transform(
        "anchors.attribute",
        lambda href: canonical_url(resolve_url(F.col("url"), href), PRODUCT_SECTION),
    )
    links = anchors.select(
        "seq", F.explode(F.array_distinct(target_urls)).alias("target"), "category"
    )
    return links.filter(F.col("target").startswith(shop)).withColumnRenamed(
        "target", "url"
    )


def get_first_category_per_url(links: DataFrame) -> DataFrame:
    """Return each ``url`` with the ``category`` of the first visited page that links to it."""
    return first_per_key(links, ["url"], "seq").drop("seq")


def backfill_categories(products: DataFrame, url_categories: DataFrame) -> DataFrame:
    """Fill missing categories from ``url_categories`` and add ``backfilled``. Only uncategorized rows are shuffled."""
    needs_backfill = is_missing(F.col("category")) & F.col("url").isNotNull()
    uncategorized = products.filter(needs_backfill).withColumn(
        "_content", F.xxhash64(*products.columns)
    )
    joined = lookup_join(
        uncategorized,
        url_categories.selectExpr("url", "category as _claimed"),
        ["url"],
        "_content",
        "left",
    )
    filled = joined.withColumns(
        {
            "category": F.coalesce("_claimed", "category"),
            "backfilled": F.col("_claimed").isNotNull(),
        }
    )
    unchanged = products.filter(~needs_backfill).withColumn("backfilled", F.lit(False))
    return unchanged.unionByName(filled.drop("_content", "_claimed"))


def compute_link_stats(
    pages: DataFrame, links: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each category's pages, linked products, products it was first to link to, and backfilled catalog rows."""
    missing_counts = (
        products.filter(is_missing(F.col("category")))
        .groupBy("url")
        .agg(F.count("*").alias("gaps"))
    )
    assigned_counts = (
        get_first_category_per_url(links)
        .join(missing_counts, "url", "left")
        .groupBy("category")
    )
    assigned_counts = assigned_counts.agg(
        F.count("*").alias("claimed"), F.sum("gaps").alias("backfilled")
    )
    link_counts = links.groupBy("category").agg(F.count_distinct("url").alias("linked"))
    page_counts = pages.groupBy("category").agg(F.count("*").alias("pages"))
    return (
        page_counts.join(link_counts, "category", "left")
        .join(assigned_counts, "category", "left")
        .fillna(0)
    )
