"""Queries that train models on the stored tables. Those with a held-out test set log their evaluation metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gleanery.models.categories import classify_products
from gleanery.models.fibre import impute_fibre
from gleanery.models.profiles import PROFILE_NUTRIENTS, cluster_nutrition_profiles
from gleanery.models.resale import predict_resale_prices
from gleanery.operators.catalog.products import deduplicate_products
from gleanery.operators.listings.valuation import (
    deduplicate_sightings,
    filter_valid_listings,
)
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import read_table

log = logging.getLogger(__name__)


def resale_price_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict the premium price per square metre for every valid listing, even in zones with no comparables."""
    listings_df = read_table(spark, data_dir, "listings").drop("price", "url")
    result = predict_resale_prices(
        materialize(filter_valid_listings(deduplicate_sightings(listings_df))),
        test_from,
    )
    log.info(
        "median relative test error %s, of the zone medians %s",
        result.error,
        result.baseline_error,
    )
    return result.predictions


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's leaf category, training on the names, prices and nutrients of labelled products."""
    result = classify_products(
        deduplicate_products(read_table(spark, data_dir, "products").drop("url"))
    )
    if result.error is not None:
        log.info(
            "test accuracy %.3f, of the most common leaf %.3f",
            1 - result.error,
            1 - result.baseline_error,
        )
    return result.predictions


def fibre_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's fibre content, to impute values missing from nutrition labels."""
    result = impute_fibre(
        deduplicate_products(read_table(spark, data_dir, "products").drop("url"))
    )
    log.info(
        "mean absolute test error %s g, of the median %s g",
        result.error,
        result.baseline_error,
    )
    return result.predictions


def nutrition_clusters(
    spark: SparkSession, data_dir: str, profiles: int = 12
) -> DataFrame:
    """Cluster the products into nutrition profiles."""
    products_df = read_table(spark, data_dir, "products").select(
        "seq", "id", *PROFILE_NUTRIENTS
    )
    return cluster_nutrition_profiles(deduplicate_products(products_df), profiles)
