"""Basket job: build shopping lists from a product catalogue."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.baskets.diets import (
    BasketLimits,
    build_candidate_pool,
    build_standard_scenarios,
)
from gleanery.operators.baskets.planning import solve_cheapest_baskets
from gleanery.operators.baskets.reports import (
    compute_nutrient_totals,
    build_shopping_list,
)
from gleanery.session import run_concurrently
from gleanery.sources.exports import write_table
from gleanery.sources.scratch import materialize

OUTCOME_COLUMNS = [
    "scenario_id",
    "store_id",
    "diet",
    "candidates",
    "status",
    "cost",
    "lower_bound",
]


@dataclass(frozen=True)
class BasketRun:
    outcomes: DataFrame
    lines: DataFrame
    totals: DataFrame


def plan_baskets(
    products: DataFrame,
    root: str,
    scenarios: DataFrame | None = None,
    max_passes: int | None = None,
) -> BasketRun:
    """Solve ``scenarios`` (by default, the standard diet in every store) and write three reports under ``root``.

    ``outcomes`` lists every scenario, including infeasible ones; ``lines`` and ``totals`` describe the baskets found.
    Interim reports cover the finished scenarios while hard ones are still ``searching``. After ``max_passes``,
    unfinished scenarios report the best basket found so far and a ``lower_bound`` on the cost of any other.
    """
    scenarios = build_standard_scenarios(products) if scenarios is None else scenarios
    return _solve_and_publish(
        scenarios, build_candidate_pool(products), root, max_passes
    )


def plan_catalog_baskets(
    catalog: DataFrame,
    root: str,
    diets: DataFrame | None = None,
    limits: BasketLimits = BasketLimits(),
    max_passes: int | None = None,
) -> BasketRun:
    """Solve ``diets`` (by default, the standard diet) over a whole catalogue that has no store dimension.

    ``diets`` holds scenario rows whose store and item counts are ignored: ``limits`` applies to all of them.
    An empty catalogue is infeasible.
    """
    line_no = (
        F.col("seq") if "seq" in catalog.columns else F.monotonically_increasing_id()
    )
    if diets is None:
        diets = build_standard_scenarios(
            catalog.sparkSession.range(1, numPartitions=1).toDF("store_id")
        )
    item_limits = {
        "min_items": F.lit(limits.min_items),
        "max_items": F.lit(limits.max_items),
    }
    # Materialize so that line numbers are stable across reads and the optimizer keeps the constant as a join key.
    products = materialize(
        catalog.withColumns({"seq": line_no, "store_id": F.expr("0L")})
    )
    scenarios = materialize(
        diets.withColumns({"store_id": F.expr("0L"), **item_limits})
    )
    return _solve_and_publish(
        scenarios, build_candidate_pool(products, limits), root, max_passes
    )


def _solve_and_publish(
    scenarios: DataFrame, candidates: DataFrame, root: str, max_passes: int | None
) -> BasketRun:
    publish = partial(_write_reports, root)
    return publish(
        materialize(
            solve_cheapest_baskets(
                scenarios, candidates, interim=publish, max_passes=max_passes
            )
        )
    )


def _write_reports(root: str, baskets: DataFrame) -> BasketRun:
    return BasketRun(
        *run_concurrently(
            baskets.sparkSession,
            lambda: write_table(baskets.select(OUTCOME_COLUMNS), f"{root}/outcomes"),
            lambda: write_table(build_shopping_list(baskets), f"{root}/lines"),
            lambda: write_table(compute_nutrient_totals(baskets), f"{root}/totals"),
        )
    )
