"""Check the executor-side solver against an independent solver on small, adversarial candidate pools."""

from pathlib import Path
from random import Random

import numpy as np
import pytest

from gleanery.operators.baskets import planning
from gleanery.operators.baskets.diets import STANDARD_DIET, build_candidate_pool
from gleanery.operators.baskets.planning import solve_cheapest_baskets
from gleanery.operators.baskets.simplex import solve_lp_relaxation
from gleanery.sources.scratch import get_checkpoint_folder
from tests.brute_force import group_rows
from tests.brute_force.baskets import NUTRIENTS, solve_min_cost, is_feasible
from tests.odd_tables import FOODS, make_food_product
from tests.support import make_df, rows_of, values

ITEM_LIMITS = [(None, None), (1, 3), (2, 4), (3, 6), (5, 5), (9, 12)]


def copied(dice, lines):
    return lines[:6] + dice.choices(lines[:6], k=6)


def tied(dice, lines):
    return [
        row | {name: round(row[name], -1) for name in NUTRIENTS} | {"price_kg": 5.0}
        for row in lines
    ]


def misread(dice, lines):
    factors = [1] * 15 + [0, -1, 100, 1e-4]
    return [
        row | {name: row[name] * dice.choice(factors) for name in NUTRIENTS}
        for row in lines
    ]


def absurd(dice, lines):
    return lines[:9] + [
        row | {dice.choice(NUTRIENTS): dice.choice([1e5, 1e9])} for row in lines[9:]
    ]


@pytest.mark.parametrize(
    ("spoil", "effort"),
    [
        (copied, {}),
        (tied, {}),
        (misread, {}),
        (misread, {"budget": 4}),
        (absurd, {"shortlist": 6, "budget": 12}),
    ],
)
def test_baskets_are_feasible_and_optimal(spark, spoil, effort):
    rng, products, scenarios = Random(6), [], []
    for store in range(60):
        store_products = spoil(
            rng,
            [make_food_product(rng, leaf) for leaf in rng.choices(list(FOODS), k=12)],
        )
        products += [
            row | {"seq": 100 * store + n, "store_id": store}
            for n, row in enumerate(store_products)
        ]
        limits = dict(zip(("min_items", "max_items"), rng.choice(ITEM_LIMITS)))
        constraints = {
            name: rng.sample(STANDARD_DIET[name], k)
            for name, k in (("targets", 4), ("category_rules", 1))
        }
        scenarios.append(
            {"scenario_id": store, "store_id": store} | limits | constraints
        )

    pool_df = build_candidate_pool(make_df(spark, "products", products))
    pools = group_rows(rows_of(pool_df), "store_id")
    baskets = rows_of(
        solve_cheapest_baskets(
            make_df(spark, "scenarios", scenarios), pool_df, **effort
        )
    )
    assert (
        10
        < sum(basket["status"] == "optimal" for basket in baskets)
        < len(baskets)
        == len(scenarios)
    )
    for basket in baskets:
        scenario, candidates = (
            scenarios[basket["scenario_id"]],
            pools[basket["store_id"]],
        )
        cost = solve_min_cost(scenario, candidates)
        assert basket["cost"] == (
            None if cost is None else pytest.approx(cost, rel=1e-4)
        )
        if cost is not None:
            kg_by_seq = {line["product"]["seq"]: line["kg"] for line in basket["lines"]}
            assert is_feasible(
                scenario,
                candidates,
                [kg_by_seq.get(product["seq"], 0) for product in candidates],
            )


@pytest.fixture
def passes(spark, monkeypatch):
    """Record the checkpoint count, query plan size and frontier each time the search advances."""
    snapshots = []
    original_advance = planning._SearchFrontier.advance
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))

    def record_and_advance(frontier):
        plan = frontier.answers()._jdf.queryExecution().analyzed().toString()
        subproblems = rows_of(
            frontier._pieces.join(
                frontier._due.select("piece_id", "rank"), "piece_id", "left"
            )
        )
        snapshots.append(
            (len(list(checkpoint_dir.iterdir())), plan.count("\n"), subproblems)
        )
        original_advance(frontier)

    monkeypatch.setattr(planning._SearchFrontier, "advance", record_and_advance)
    return snapshots


@pytest.fixture
def hard_and_easy(spark):
    """Return two scenarios, one needing many branches and one needing few, and their store's candidate pool."""
    rng = Random(2)
    products = [
        make_food_product(rng, leaf) | {"seq": seq, "store_id": 1}
        for seq, leaf in enumerate(list(FOODS) * 2)
    ]
    totals = {"energy": 1950, "protein": 150, "fat": 55, "carbs": 215}
    hard = {
        "max_items": 4,
        "targets": [(name, total, total) for name, total in totals.items()],
    }
    easy = {"max_items": 12, "targets": [("protein", 50, None)]}
    scenarios_df = make_df(
        spark,
        "scenarios",
        [{"scenario_id": n, "store_id": 1} | s for n, s in enumerate([hard, easy])],
    )
    return scenarios_df, build_candidate_pool(make_df(spark, "products", products))


def test_easy_scenario_is_reported_early_and_frontier_lineage_stays_bounded(
    hard_and_easy, passes
):
    (scenarios_df, pool_df), reports = hard_and_easy, []
    final_df = solve_cheapest_baskets(
        scenarios_df, pool_df, budget=4, interim=reports.append, width=1
    )
    assert [values(report, "scenario_id", "status") for report in reports] == [
        [(0, "searching"), (1, "optimal")]
    ]
    costs = [
        (row["scenario_id"], pytest.approx(solve_min_cost(row, rows_of(pool_df)), 1e-4))
        for row in rows_of(scenarios_df)
    ]
    assert values(final_df, "scenario_id", "cost") == costs

    checkpoint_counts, plan_sizes, frontiers = zip(*passes)
    assert (
        len(passes) >= 20
        and max(checkpoint_counts) == checkpoint_counts[0]
        and len(set(plan_sizes)) == 1
    )
    for subproblems in frontiers:
        assert set(subproblems[0]) == {"problem", "piece_id", "piece", "bound", "rank"}
        assert [row["bound"] for row in subproblems if row["rank"]] == [
            min(values(subproblems, "bound"))
        ]


def test_early_stopping_returns_feasible_baskets_and_valid_lower_bounds(spark, passes):
    rng, products, scenarios = Random(8), [], []
    for store in range(60):
        leaves = rng.choices(list(FOODS), k=12)
        products += [
            make_food_product(rng, leaf) | {"seq": 100 * store + n, "store_id": store}
            for n, leaf in enumerate(leaves)
        ]
        constraints = {
            "max_items": rng.randint(3, 5),
            "targets": rng.sample(STANDARD_DIET["targets"], 4),
        }
        scenarios.append({"scenario_id": store, "store_id": store} | constraints)
    scenarios = make_df(spark, "scenarios", scenarios)
    pool_df = build_candidate_pool(make_df(spark, "products", products))
    scenarios_by_store = group_rows(rows_of(scenarios), "store_id")
    pools = group_rows(rows_of(pool_df), "store_id")
    min_costs = {
        store: solve_min_cost(scenario, pools[store]) or np.inf
        for store, (scenario,) in scenarios_by_store.items()
    }

    baskets = rows_of(
        solve_cheapest_baskets(scenarios, pool_df, budget=2, max_passes=2)
    )
    baskets += rows_of(
        solve_cheapest_baskets(scenarios, pool_df, shortlist=9, max_passes=1)
    )
    assert len(passes) == 1 and {"optimal", "feasible", "undecided"} <= set(
        values(baskets, "status")
    )
    assert any(
        basket["lower_bound"] for basket in baskets if basket["status"] != "optimal"
    )
    for basket in baskets:
        (scenario,), candidates, cost = (
            lookup[basket["store_id"]]
            for lookup in (scenarios_by_store, pools, min_costs)
        )
        assert (basket["lower_bound"] or 0) <= cost * (1 + 1e-4) and (
            basket["cost"] or np.inf
        ) >= cost * (1 - 1e-4)
        assert (basket["lines"] is not None) == (
            basket["status"] in ("optimal", "feasible")
        )
        assert basket["status"] != "infeasible" or cost == np.inf
        if basket["lines"]:
            kg_by_seq = {line["product"]["seq"]: line["kg"] for line in basket["lines"]}
            assert is_feasible(
                scenario,
                candidates,
                [kg_by_seq.get(product["seq"], 0) for product in candidates],
            )


def test_search_requires_at_least_one_pass(hard_and_easy):
    single_pass_df = solve_cheapest_baskets(*hard_and_easy, budget=4, max_passes=1)
    assert values(single_pass_df, "scenario_id", "status") == [
        (0, "undecided"),
        (1, "optimal"),
    ]
    with pytest.raises(ValueError, match="max_passes"):
        solve_cheapest_baskets(*hard_and_easy, max_passes=0)


def test_simplex_restarts_after_iteration_limit():
    rng = np.random.default_rng(1)
    problem = (
        rng.random((6, 40)),
        rng.random(40),
        np.ones(40),
        np.full(6, 3.0),
        np.full(6, 3.0),
        np.ones(40),
    )
    assert (
        solve_lp_relaxation(*problem, np.inf, patience=1).bound
        == pytest.approx(solve_lp_relaxation(*problem, np.inf).bound)
        != np.inf
    )
