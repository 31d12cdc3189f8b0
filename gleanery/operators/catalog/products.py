"""Build catalogue rows from parsed payloads, and validate and compare stored products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import round_half_up
from gleanery.functions.urls import build_entity_url
from gleanery.operators.catalog.categories import SHOP_URL, lookup_categories
from gleanery.operators.catalog.labels import NUTRIENTS, STANDARD_NAMES
from gleanery.operators.catalog.payloads import accepted
from gleanery.operators.joins import (
    lookup_join,
    materialize_with_stats,
    prefilter_by_keys,
)
from gleanery.operators.keyed import first_per_key, unseen
from gleanery.operators.medians import exact_medians
from gleanery.sources.scratch import materialize

PRODUCT_URL = SHOP_URL + "store/prodotto/{id}/"

CATALOG_COLUMNS = ["id", "name", "price_kg", "category", "url", *NUTRIENTS]
CATALOG_SCHEMA = (
    "id string, name string, price_kg double, category string, url string, "
    + ", ".join(f"{name} double" for name in NUTRIENTS)
)
# Maps Italian spreadsheet headers to catalogue column names.
ITALIAN_HEADERS = {
    "ID": "id",
    "Nome Prodotto": "name",
    "Prezzo al Kg": "price_kg",
    "Categoria": "category",
    "URL": "url",
    **{name.capitalize(): nutrient for nutrient, name in STANDARD_NAMES.items()},
}

# Each expression gives the excess of per-100 g values over a plausible limit. Energy has a 50 kcal tolerance.
PLAUSIBILITY_CHECKS = {
    "saturated_over_fat": "saturated_fat - fat",
    "sugars_over_carbs": "sugars - carbs",
    "mass_over_100": "nvl(fat, 0) + nvl(carbs, 0) + nvl(protein, 0) + nvl(fibre, 0) + nvl(salt, 0) - 100",
    "energy_mismatch": "abs(energy - (9 * fat + 4 * carbs + 4 * protein + 2 * nvl(fibre, 0))) - 50",
}


def catalog_rows(
    payloads: DataFrame,
    category_paths: DataFrame,
    existing_products: DataFrame | None = None,
    product_url: str = PRODUCT_URL,
) -> DataFrame:
    """Build one catalogue row per requested ``code`` from its first accepted payload, ordered by ``seq``.

    Codes that match an ``id`` in ``existing_products`` are excluded.
    """
    header_columns = [
        "code",
        "seq",
        "nvl(id, code) as id",
        "name",
        "price_kg",
        "leaf_id",
    ]
    accepted_df = accepted(payloads).selectExpr(*header_columns, *NUTRIENTS)
    first_payloads = materialize_with_stats(first_per_key(accepted_df, ["code"], "seq"))
    products = lookup_categories(first_payloads, category_paths).withColumn(
        "url", build_entity_url(product_url, "id")
    )
    if existing_products is not None:
        existing_codes_df = prefilter_by_keys(
            existing_products.selectExpr("id as code"), first_payloads, ["code"]
        )
        products = unseen(products, existing_codes_df.distinct(), ["code"])
    return products.select("code", "seq", *CATALOG_COLUMNS)


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Deduplicate products by id across all stores, keeping the earliest stored row."""
    return first_per_key(products.filter("id is not null"), ["id"], "seq")


def find_implausible_values(products: DataFrame) -> DataFrame:
    """Return one row per catalogue row and failed plausibility check, with the ``excess`` over the limit."""
    checks = (
        F.struct(
            F.lit(check_name).alias("problem"),
            round_half_up(F.expr(excess_sql), 4).alias("excess"),
        )
        for check_name, excess_sql in PLAUSIBILITY_CHECKS.items()
    )
    results_df = products.select("seq", "store_id", "id", F.inline(F.array(*checks)))
    return results_df.filter("excess > 0").select(
        "seq", "problem", "store_id", "id", "excess"
    )


def compute_price_indexes(products: DataFrame) -> DataFrame:
    """Compute each store's price index relative to the same products in other stores; 100 means parity.

    Each store's lowest price for a product is used. The index is the geometric mean of that price divided by the
    product's median price, over the products that are also sold in other stores.
    """
    store_prices = products.filter("id is not null and price_kg > 0").groupBy(
        "id", "store_id"
    )
    store_prices = materialize(store_prices.agg(F.min("price_kg").alias("price_kg")))
    with_median_df = lookup_join(
        store_prices,
        exact_medians(store_prices, ["id"], "price_kg").filter("n > 1"),
        ["id"],
        "store_id",
    )
    return with_median_df.groupBy("store_id").agg(
        F.count("*").alias("compared"),
        F.expr("count_if(price_kg < median) as cheaper"),
        F.expr("100 * exp(avg(ln(price_kg / median))) as price_index"),
    )
