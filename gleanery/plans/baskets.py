"""Queries on daily baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs.baskets import plan_baskets, plan_catalog_baskets
from gleanery.jobs.catalog import CatalogRun, CatalogStore, build_catalog
from gleanery.operators.baskets import diets, reports
from gleanery.operators.baskets.planning import (
    find_blocking_constraints,
    solve_cheapest_baskets,
)
from gleanery.operators.baskets.substitutes import find_cheaper_substitutes
from gleanery.sources.scratch import create_scratch_folder
from gleanery.sources.tables import read_documents, read_table


def _solve_requested_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_cheapest_baskets(
        read_table(spark, data_dir, "scenarios"), basket_candidate_pool(spark, data_dir)
    )


def _run_catalog_build(spark: SparkSession, data_dir: str, root: str) -> CatalogRun:
    return build_catalog(
        CatalogStore(spark, root),
        read_documents(spark, data_dir, "sitemaps"),
        read_documents(spark, data_dir, "fetch_log"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_nodes"),
    )


def basket_candidate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows that have all the fields required for basket planning."""
    return diets.build_candidate_pool(read_table(spark, data_dir, "products"))


def basket_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's optimization model as a table of coefficients and bounds."""
    return diets.build_constraint_table(
        read_table(spark, data_dir, "scenarios"), basket_candidate_pool(spark, data_dir)
    )


def basket_optimize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basket job for the standard diet and return its cost per store."""
    run = plan_baskets(
        read_table(spark, data_dir, "products"), create_scratch_folder(spark, "baskets")
    )
    return run.outcomes.drop("scenario_id", "diet", "lower_bound")


def basket_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basket job for every requested store and diet, and return the outcomes."""
    products = read_table(spark, data_dir, "products")
    scenarios = read_table(spark, data_dir, "scenarios")
    return plan_baskets(
        products, create_scratch_folder(spark, "baskets"), scenarios
    ).outcomes.drop("lower_bound")


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's shopping list for the standard diet."""
    candidates = basket_candidate_pool(spark, data_dir)
    return reports.build_shopping_list(
        solve_cheapest_baskets(diets.build_standard_scenarios(candidates), candidates)
    ).drop("scenario_id")


def basket_nutrient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nutrient totals and bounds for each solved scenario."""
    return reports.compute_nutrient_totals(_solve_requested_baskets(spark, data_dir))


def basket_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual constraints that block a solution in each infeasible scenario."""
    return find_blocking_constraints(
        read_table(spark, data_dir, "scenarios"), basket_candidate_pool(spark, data_dir)
    )


def diet_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each diet's cost across stores and identify the cheapest store."""
    return reports.summarize_diet_costs(_solve_requested_baskets(spark, data_dir))


def payloads_to_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from raw payloads, then plan one standard basket over all newly appended rows."""
    root = create_scratch_folder(spark, "groceries")
    catalog_run = _run_catalog_build(spark, data_dir, root)
    basket_run = plan_catalog_baskets(catalog_run.rows, f"{root}/baskets")
    return basket_run.outcomes.selectExpr(
        f"{catalog_run.appended}L as catalog_rows", "candidates", "status", "cost"
    )


def catalog_diet_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from raw payloads, then plan a basket for each user's diet over all newly appended rows."""
    root = create_scratch_folder(spark, "groceries")
    catalog_run = _run_catalog_build(spark, data_dir, root)
    basket_run = plan_catalog_baskets(
        catalog_run.rows, f"{root}/baskets", read_table(spark, data_dir, "scenarios")
    )
    return basket_run.outcomes.drop("store_id", "lower_bound")


def protein_value_ranking(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Rank the cheapest protein sources in each store."""
    return diets.rank_protein_sources(basket_candidate_pool(spark, data_dir), limit)


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the cheaper product in the same store with the closest nutrient profile."""
    return find_cheaper_substitutes(basket_candidate_pool(spark, data_dir))
