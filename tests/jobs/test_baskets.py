"""Tests for the basket job, using a hand-computed example."""

import pytest

from gleanery.jobs.baskets import plan_baskets
from tests.support import make_df, rows_of, values


def product(seq, category, price_kg, protein):
    other_nutrients = dict.fromkeys(
        ["energy", "fat", "carbs", "fibre", "sugars", "salt"], 0.0
    )
    row = {"seq": seq, "store_id": 1, "name": category, "category": category}
    return row | {"price_kg": price_kg, "protein": protein} | other_nutrients


def make_scenario(scenario_id, min_protein, min_items, max_items):
    return (
        scenario_id,
        1,
        "diet",
        min_items,
        max_items,
        [("protein", min_protein, None)],
    )


def test_item_count_constraints_change_optimal_basket(spark, tmp_path):
    products_df = make_df(
        spark,
        "products",
        [product(1, "X", 2, 10), product(2, "B", 10, 25), product(3, "Z", 12, 0)],
    )
    scenarios = [
        make_scenario(1, 100, 1, 3),
        make_scenario(2, 100, 1, 1),
        make_scenario(3, 100, 3, 3),
        make_scenario(4, 200, 1, 3),
    ]
    run = plan_baskets(
        products_df, str(tmp_path), make_df(spark, "scenarios", scenarios)
    )
    assert values(run.outcomes, "scenario_id", "status", "cost") == [
        (1, "optimal", pytest.approx(3)),
        (2, "optimal", pytest.approx(4)),
        (3, "optimal", pytest.approx(3.012)),
        (4, "infeasible", None),
    ]
    scenario_3_items = [
        (line["leaf"], round(line["grams"]))
        for line in rows_of(run.lines)
        if line["scenario_id"] == 3
    ]
    assert scenario_3_items == [("B", 200), ("X", 500), ("Z", 1)]
    assert (
        set(values(run.lines, "scenario_id"))
        == set(values(run.totals, "scenario_id"))
        == {1, 2, 3}
    )


def test_rejects_catalog_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match="fibre"):
        plan_baskets(make_df(spark, "products", []).drop("fibre"), str(tmp_path))
