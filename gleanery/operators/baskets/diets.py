"""Inputs to basket planning: each store's candidate products and the diet scenarios to solve."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import round_half_up
from gleanery.functions.text import contains_any
from gleanery.operators.baskets.search import MIN_KG
from gleanery.operators.catalog.categories import is_missing, leaf_category
from gleanery.operators.joins import blocked_join
from gleanery.operators.keyed import first_per_key, top_per_key
from gleanery.sources.tables import SCHEMAS, require_columns

DIET_NUTRIENTS = ("energy", "protein", "fat", "carbs", "fibre", "sugars", "salt")

# Keywords that identify condiment categories.
CONDIMENT_WORDS = ("Olio", "Condimenti")

# The standard diet, following the ``scenarios`` schema. Totals are per day: energy in kcal, other nutrients in grams.
STANDARD_DIET = {
    "diet": "standard",
    "min_items": 5,
    "max_items": 12,
    "targets": [
        {"nutrient": "energy", "lo": 1900, "hi": 2000},
        {"nutrient": "protein", "lo": 150},
        {"nutrient": "fat", "lo": 50, "hi": 60},
        {"nutrient": "carbs", "lo": 200, "hi": 230},
        {"nutrient": "fibre", "lo": 30},
        {"nutrient": "sugars", "lo": 0, "hi": 50},
        {"nutrient": "salt", "lo": 0, "hi": 5},
    ],
    "category_rules": [
        {"rule": "vegetables", "categories": ["Verdura Fresca"], "min_kg": 0.2},
        {"rule": "fruit", "categories": ["Frutta Fresca"], "min_kg": 0.15},
        {"rule": "olive oil", "categories": ["Olio Extra Vergine"], "min_kg": 0.02},
        {
            "rule": "protein",
            "categories": [
                "Pollo E Tacchino",
                "Pesce Fresco",
                "Uova",
                "Carne Bovina",
                "Pesce E Carne In Scatola",
            ],
            "min_kg": 0.2,
        },
    ],
}


@dataclass(frozen=True)
class BasketLimits:
    """Limits on a daily basket: the number of products, and the maximum kilograms per product and per condiment."""

    min_items: int = STANDARD_DIET["min_items"]
    max_items: int = STANDARD_DIET["max_items"]
    max_kg: float = 0.5
    condiment_max_kg: float = 0.05


def build_candidate_pool(
    products: DataFrame, limits: BasketLimits = BasketLimits()
) -> DataFrame:
    """Return the complete catalogue rows with their nutrients per kilogram, ``leaf`` category and ``max_kg``."""
    required_columns = [
        "seq",
        "store_id",
        "name",
        "price_kg",
        "category",
        *DIET_NUTRIENTS,
    ]
    require_columns(products.columns, required_columns, "the catalogue")
    not_null_sql = " and ".join(
        f"{name} is not null" for name in ["name", *DIET_NUTRIENTS]
    )
    complete_df = products.filter(f"{not_null_sql} and price_kg > 0").filter(
        ~is_missing(F.col("category"))
    )
    leaf = leaf_category("category")
    is_condiment = contains_any(leaf, CONDIMENT_WORDS)
    max_kg = (
        F.when(is_condiment, limits.condiment_max_kg)
        .otherwise(limits.max_kg)
        .cast("double")
    )
    nutrients_per_kg = (F.expr(f"{name} * 10 as {name}") for name in DIET_NUTRIENTS)
    return complete_df.select(
        "seq",
        "store_id",
        "name",
        leaf.alias("leaf"),
        "price_kg",
        max_kg.alias("max_kg"),
        *nutrients_per_kg,
    )


def build_standard_scenarios(
    stores: DataFrame, diet: dict = STANDARD_DIET
) -> DataFrame:
    """Build one ``diet`` scenario per distinct ``store_id``, using the store id as the ``scenario_id``."""
    diet_struct = F.from_json(F.lit(json.dumps(diet)), SCHEMAS["scenarios"])
    diet_columns = (
        diet_struct[name].alias(name)
        for name in ("diet", "min_items", "max_items", "targets", "category_rules")
    )
    return (
        stores.select("store_id")
        .distinct()
        .select(F.col("store_id").alias("scenario_id"), "store_id", *diet_columns)
    )


def build_relaxed_scenarios(scenarios: DataFrame) -> DataFrame:
    """Copy each scenario once per constraint, dropping that constraint. ``scenario_id`` becomes a struct identifying it."""

    def list_constraints_sql(array_column: str, kind: str, name_field: str) -> str:
        struct_sql = (
            f"struct('{kind}' as kind, n + 1 as position, entry.{name_field} as demand)"
        )
        return f"transform(nvl({array_column}, array()), (entry, n) -> {struct_sql})"

    def drop_constraint_sql(array_column: str, kind: str) -> str:
        return f"filter({array_column}, (entry, n) -> kind != '{kind}' or n + 1 != position) as {array_column}"

    constraints_sql = f"""inline(concat(
        array(struct('variety' as kind, 0 as position, 'items' as demand)),
        {list_constraints_sql("targets", "nutrient", "nutrient")}, {list_constraints_sql("category_rules", "category", "rule")}))"""
    return scenarios.selectExpr("*", constraints_sql).selectExpr(
        "struct(scenario_id, kind, position, demand) as scenario_id",
        "store_id",
        "diet",
        *(
            f"if(kind = 'variety', null, {bound}) as {bound}"
            for bound in ("min_items", "max_items")
        ),
        drop_constraint_sql("targets", "nutrient"),
        drop_constraint_sql("category_rules", "category"),
    )


def build_constraint_table(
    scenarios: DataFrame, candidates: DataFrame, block_size: int = 1000
) -> DataFrame:
    """Build each scenario's model for any solver or audit, with one row per candidate and applicable constraint."""

    def build_constraint_sql(
        kind: str, position: str, subjects: str, lo: str, hi: str
    ) -> str:
        bounds = f"double({lo}) as lo, double({hi}) as hi"
        return f"struct('{kind}' as kind, {position} as position, {subjects} as subjects, {bounds})"

    cost_sql = build_constraint_sql("cost", "0", "null", str(MIN_KG), "null")
    variety_sql = build_constraint_sql("variety", "0", "null", "min_items", "max_items")
    target_sql = build_constraint_sql(
        "nutrient", "n + 1", "array(t.nutrient)", "t.lo", "t.hi"
    )
    rule_sql = build_constraint_sql(
        "category", "n + 1", "r.categories", "r.min_kg", "null"
    )
    diet_constraints_sql = f"""concat(transform(nvl(targets, array()), (t, n) -> {target_sql}),
                        transform(nvl(category_rules, array()), (r, n) -> {rule_sql}))"""
    constraints_sql = f"concat(array({cost_sql}, {variety_sql}), filter({diet_constraints_sql}, c -> nvl(c.lo, c.hi) is not null))"
    models = scenarios.selectExpr(
        "scenario_id", "store_id", f"{constraints_sql} as constraints"
    )

    nutrient_cases = " ".join(f"when '{name}' then {name}" for name in DIET_NUTRIENTS)
    coefficient_sql = f"""case kind when 'cost' then price_kg when 'variety' then 1
                                when 'nutrient' then case subjects[0] {nutrient_cases} end
                                else if(array_contains(subjects, leaf), 1, null) end as coefficient"""
    pairs = blocked_join(
        models,
        candidates.drop("name"),
        ["store_id"],
        ("scenario_id", "seq"),
        block_size,
    )
    terms = pairs.selectExpr("*", "inline(constraints)").withColumn(
        "hi", F.expr("if(kind = 'cost', max_kg, hi)")
    )
    terms = terms.selectExpr(
        "scenario_id",
        "seq as product_seq",
        "kind",
        "position",
        coefficient_sql,
        "lo",
        "hi",
    )
    return terms.filter("coefficient is not null")


def rank_protein_sources(candidates: DataFrame, limit: int = 5) -> DataFrame:
    """Rank each store's cheapest protein sources by cost per 100 g of protein, deduplicated by product name."""
    cost = round_half_up(F.expr("100 * price_kg / protein"), 6).alias("cost_per_100g")
    sources = candidates.filter("protein > 0").select(
        "store_id", F.col("seq").alias("product_seq"), "name", "leaf", cost
    )
    sort_keys = ["cost_per_100g", "product_seq"]
    ranked = top_per_key(
        first_per_key(sources, ["store_id", "name"], F.struct(*sort_keys)),
        ["store_id"],
        sort_keys,
        limit,
    )
    return ranked.select(
        "store_id", "rank", "product_seq", "name", "leaf", "cost_per_100g"
    )
