"""Check the basket queries against reference SQL and an independent solver."""

from functools import cache
from statistics import median

import pytest

from gleanery.operators.baskets.diets import STANDARD_DIET
from gleanery.plans import baskets, baskets_sql
from tests.brute_force import group_rows, pick
from tests.brute_force.baskets import NUTRIENTS, solve_min_cost, is_feasible
from tests.brute_force.catalog import catalog_build
from tests.support import assert_same_rows, rows_of

COST_TOLERANCE = 1e-4
SQL_REFERENCES = {
    baskets.basket_candidate_pool: baskets_sql.BASKET_CANDIDATE_POOL,
    baskets.basket_constraints: baskets_sql.BASKET_CONSTRAINTS,
    baskets.protein_value_ranking: baskets_sql.PROTEIN_VALUE_RANKING,
}


@cache
def pools(tables):
    return group_rows(tables.sql(baskets_sql.BASKET_CANDIDATE_POOL), "store_id")


def outcome(scenario, pool):
    cost = solve_min_cost(scenario, pool)
    return {
        "candidates": len(pool),
        "status": "infeasible" if cost is None else "optimal",
        "cost": cost,
    }


@cache
def store_outcomes(tables):
    stores = group_rows(tables["products"], "store_id")
    return [
        {"store_id": store} | outcome(STANDARD_DIET, pools(tables)[store])
        for store in stores
    ]


@cache
def scenario_outcomes(tables):
    return [
        pick(scenario, "scenario_id store_id diet")
        | outcome(scenario, pools(tables)[scenario["store_id"]])
        for scenario in tables["scenarios"]
    ]


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_matches_reference_sql(run, tables, query):
    assert_same_rows(run(query), tables.sql(SQL_REFERENCES[query]))


def test_standard_diet_baskets_are_optimal(run, tables):
    assert_same_rows(
        run(baskets.basket_optimize), store_outcomes(tables), COST_TOLERANCE
    )


def test_scenario_baskets_are_optimal(run, tables):
    assert_same_rows(
        run(baskets.basket_scenarios), scenario_outcomes(tables), COST_TOLERANCE
    )


def test_basket_lines_satisfy_diet_at_minimum_cost(run, tables):
    lines_by_store = group_rows(rows_of(run(baskets.basket_lines)), "store_id")
    costs = {
        row["store_id"]: row["cost"]
        for row in store_outcomes(tables)
        if row["cost"] is not None
    }
    assert lines_by_store.keys() == costs.keys()
    for store, lines in lines_by_store.items():
        pool, kg_by_seq = pools(tables)[store], {
            line["product_seq"]: line["grams"] / 1000 for line in lines
        }
        assert is_feasible(
            STANDARD_DIET, pool, [kg_by_seq.get(product["seq"], 0) for product in pool]
        )
        assert sum(line["cost"] for line in lines) == pytest.approx(
            costs[store], rel=COST_TOLERANCE
        )
        expected = [
            {"store_id": store, "product_seq": product["seq"]}
            | pick(
                product,
                "name leaf",
                grams=weight * 1000,
                cost=weight * product["price_kg"],
            )
            | {name: weight * product[name] for name in NUTRIENTS}
            | {"basket_cost": costs[store]}
            for product in pool
            if (weight := kg_by_seq.get(product["seq"]))
        ]
        assert_same_rows(lines, expected, COST_TOLERANCE)


def test_nutrient_totals_are_within_tightest_bounds(run, tables):
    totals = rows_of(run(baskets.basket_nutrient_summary))
    costs = {
        row["scenario_id"]: row["cost"]
        for row in scenario_outcomes(tables)
        if row["cost"] is not None
    }
    targets = {
        row["scenario_id"]: list(filter(None, row["targets"] or []))
        for row in tables["scenarios"]
    }
    assert sorted((row["scenario_id"], row["nutrient"]) for row in totals) == sorted(
        (scenario, nutrient) for scenario in costs for nutrient in NUTRIENTS
    )
    for row in totals:
        bounds = [
            target
            for target in targets[row["scenario_id"]]
            if target["nutrient"] == row["nutrient"]
        ]
        assert row["lo"] == max(
            (target["lo"] for target in bounds if target["lo"] is not None),
            default=None,
        )
        assert row["hi"] == min(
            (target["hi"] for target in bounds if target["hi"] is not None),
            default=None,
        )
        assert row["lo"] is None or row["total"] >= row["lo"] * (1 - 1e-6)
        assert row["hi"] is None or row["total"] <= row["hi"] * (1 + 1e-6)
        assert row["basket_cost"] == pytest.approx(
            costs[row["scenario_id"]], rel=COST_TOLERANCE
        )


def test_blockers_are_constraints_whose_removal_restores_feasibility(run, tables):
    def iter_relaxations(scenario):
        yield ("variety", 0, "items"), {"min_items": None, "max_items": None}
        for kind, column, name in (
            ("nutrient", "targets", "nutrient"),
            ("category", "category_rules", "rule"),
        ):
            entries = scenario[column] or []
            for n, entry in enumerate(entries):
                yield (kind, n + 1, entry and entry[name]), {
                    column: entries[:n] + entries[n + 1 :]
                }

    infeasible_ids = {
        row["scenario_id"] for row in scenario_outcomes(tables) if row["cost"] is None
    }
    expected = [
        pick(scenario, "scenario_id", kind=kind, position=position, demand=constraint)
        | pick(scenario, "store_id diet", cost=cost)
        for scenario in tables["scenarios"]
        if scenario["scenario_id"] in infeasible_ids
        for (kind, position, constraint), override in iter_relaxations(scenario)
        if (
            cost := solve_min_cost(
                scenario | override, pools(tables)[scenario["store_id"]]
            )
        )
        is not None
    ]
    assert_same_rows(run(baskets.basket_blockers), expected, COST_TOLERANCE)


def test_diet_comparison_uses_minimum_cost_per_store(run, tables):
    actual = rows_of(run(baskets.diet_cost_comparison))
    diets = group_rows(scenario_outcomes(tables), "diet")
    assert sorted(row["diet"] for row in actual) == sorted(diets)
    for row in actual:
        feasible = group_rows(
            [result for result in diets[row["diet"]] if result["cost"] is not None],
            "store_id",
        )
        costs = {
            store: min(result["cost"] for result in results)
            for store, results in feasible.items()
        }
        assert (row["stores"], row["feasible_stores"]) == (
            len(group_rows(diets[row["diet"]], "store_id")),
            len(costs),
        )
        summary = [
            row["min_cost"],
            row["median_cost"],
            row["max_cost"],
            row["cheapest_store_id"],
        ]
        if costs:
            expected_stats = [
                aggregate(costs.values()) for aggregate in (min, median, max, min)
            ]
            assert [*summary[:3], costs[summary[3]]] == pytest.approx(
                expected_stats, rel=COST_TOLERANCE
            )
        else:
            assert summary == [None] * 4


def test_payloads_to_basket_is_optimal(run, tables):
    catalog_rows = [
        row | {"seq": n, "store_id": 0} for n, row in enumerate(catalog_build(tables))
    ]
    pool = tables.sql(baskets_sql.BASKET_CANDIDATE_POOL, products=catalog_rows)
    expected = {"catalog_rows": len(catalog_rows)} | outcome(STANDARD_DIET, pool)
    assert_same_rows(run(baskets.payloads_to_basket), [expected], COST_TOLERANCE)


def test_catalog_diet_plans_are_optimal(run, tables):
    pool = tables.sql(baskets_sql.BASKET_CANDIDATE_POOL, products=catalog_build(tables))
    scenarios = [
        row | {"demands": repr((row["targets"], row["category_rules"]))}
        for row in tables["scenarios"]
    ]
    expected = []
    for group in group_rows(scenarios, "demands").values():
        solution = outcome(group[0] | {"min_items": 5, "max_items": 12}, pool)
        expected += [
            pick(scenario, "scenario_id diet") | solution for scenario in group
        ]
    assert_same_rows(run(baskets.catalog_diet_plans), expected, COST_TOLERANCE)


def test_substitutes_are_the_nearest_cheaper_products(run, tables):
    actual_df = run(baskets.product_substitutes)
    assert_same_rows(
        actual_df.select("product_seq", "store_id", "distance"),
        tables.sql(baskets_sql.SUBSTITUTE_DISTANCES),
    )
    products = {
        product["seq"]: product for pool in pools(tables).values() for product in pool
    }
    for row in rows_of(actual_df):
        original, substitute = (
            products[row["product_seq"]],
            products[row["substitute_seq"]],
        )
        assert (
            original["store_id"] == substitute["store_id"]
            and original["name"] != substitute["name"]
        )
        assert row["saving_kg"] == original["price_kg"] - substitute["price_kg"] > 0
        assert row["distance"] ** 2 == pytest.approx(
            sum((original[name] - substitute[name]) ** 2 for name in NUTRIENTS[1:])
        )
