"""Reports on solved baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.baskets.diets import DIET_NUTRIENTS
from gleanery.operators.medians import exact_medians
from gleanery.sources.scratch import materialize


def build_shopping_list(baskets: DataFrame) -> DataFrame:
    """Return grams, cost and nutrients per product in each basket, sorted by category. One-gram lines are included."""
    sorted_lines_sql = "array_sort(transform(lines, line -> struct(line.product.leaf, line.product, line.kg)))"
    lines = baskets.selectExpr(
        "scenario_id", "store_id", "cost as basket_cost", f"inline({sorted_lines_sql})"
    )
    return lines.selectExpr(
        "scenario_id",
        "store_id",
        "product.seq as product_seq",
        "product.name",
        "leaf",
        "kg * 1000 as grams",
        "kg * product.price_kg as cost",
        *(
            f"kg * product.nutrients[{i}] as {name}"
            for i, name in enumerate(DIET_NUTRIENTS)
        ),
        "basket_cost",
    )


def compute_nutrient_totals(baskets: DataFrame) -> DataFrame:
    """Return each basket's total per nutrient, with the required bounds. A null bound means unbounded."""
    nutrients = baskets.filter("lines is not null").select(
        "*", F.posexplode(F.lit(list(DIET_NUTRIENTS)))
    )
    return nutrients.selectExpr(
        "scenario_id",
        "col as nutrient",
        "nullif(lo[pos], double('-inf')) as lo",
        "nullif(hi[pos], double('inf')) as hi",
        "aggregate(lines, 0d, (total, line) -> total + line.kg * line.product.nutrients[pos]) as total",
        "cost as basket_cost",
    )


def summarize_diet_costs(baskets: DataFrame) -> DataFrame:
    """Return each diet's feasible store count, its min, median and max cost across stores, and the cheapest store."""
    store_costs = materialize(
        baskets.groupBy("diet", "store_id").agg(F.min("cost").alias("cost"))
    )
    diet_stats = store_costs.groupBy("diet").agg(
        F.count("*").alias("stores"),
        F.count("cost").alias("feasible_stores"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.expr(
            "min(if(cost is null, null, struct(cost, store_id))).store_id as cheapest_store_id"
        ),
    )
    return diet_stats.join(
        exact_medians(store_costs, ["diet"], "cost"), "diet", "left"
    ).selectExpr(
        "diet",
        "stores",
        "feasible_stores",
        "min_cost",
        "median as median_cost",
        "max_cost",
        "cheapest_store_id",
    )
