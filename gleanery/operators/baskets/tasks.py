"""Arrow UDFs for the two basket planning steps that run in Python. Each row holds one problem of bounded size.

A ``request`` has ``min_items``, ``max_items``, the nutrient bounds ``lo`` and ``hi``, and category ``rules``.
``products`` is an array of structs with ``seq``, ``leaf``, ``price_kg``, ``max_kg`` and ``nutrients``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.operators.baskets.search import (
    Offers,
    compute_pricing_scores,
    solve_basket,
)

_CERTIFICATE_FIELDS = (
    "rule_caps",
    "profiles",
    "prices",
    "group_prices",
    "cost_weight",
    "margin",
)
_SOLUTION_TYPE = pa.struct(
    {
        "picks": pa.list_(pa.struct({"place": pa.int32(), "kg": pa.float64()})),
        "proof": pa.struct(dict.fromkeys(_CERTIFICATE_FIELDS, pa.list_(pa.float64()))),
        "pieces": pa.list_(pa.struct({"bound": pa.float64(), "piece": pa.binary()})),
    }
)
_ENTERING_PRODUCTS_TYPE = pa.list_(
    pa.struct({"place": pa.int32(), "promise": pa.float64(), "resembles": pa.int32()})
)


def solve_shortlist(
    request_col: str,
    products_col: str,
    candidates_col: str,
    subproblem_col: str,
    incumbent_cost_col: str,
    node_budget: int,
) -> Column:
    """Solve each row's problem on its shortlist.

    Returns a struct of the cheapest basket found (``picks``), a certificate if there are candidates outside the
    shortlist (``proof``), and the remaining subproblems (``pieces``).
    """

    def solve_row(
        products: pa.ListScalar,
        request: dict,
        num_candidates: int,
        subproblem: bytes | None,
        incumbent_cost: float,
    ) -> tuple:
        rule_caps = _max_rule_portions(request, products.values).max(axis=0)
        kg, certificate, remaining = solve_basket(
            *_build_model(request, products.values, rule_caps),
            subproblem,
            incumbent_cost,
            node_budget,
        )
        picks = None if kg is None else [(idx, kg[idx]) for idx in np.flatnonzero(kg)]
        return (
            picks,
            (
                certificate | {"rule_caps": rule_caps}
                if len(products) < num_candidates
                else None
            ),
            remaining,
        )

    def solve_baskets(product_lists: pa.Array, *other_columns: pa.Array) -> pa.Array:
        return pa.array(
            map(
                solve_row,
                product_lists,
                *(column.to_pylist() for column in other_columns),
            ),
            _SOLUTION_TYPE,
        )

    return F.arrow_udf(solve_baskets, from_arrow_type(_SOLUTION_TYPE))(
        products_col, request_col, candidates_col, subproblem_col, incumbent_cost_col
    )


def find_entering_products(
    request_col: str,
    products_col: str,
    certificate_col: str,
    shortlisted_col: str,
    limit: int,
) -> Column:
    """Return up to ``limit`` non-shortlisted products that might invalidate the certificate, highest score first."""

    def price_row(
        request: dict,
        products: pa.ListScalar,
        certificate: pa.StructScalar,
        shortlisted: pa.ListScalar,
    ) -> list:
        certificate_arrays = {
            field: certificate[field].values.to_numpy() for field in _CERTIFICATE_FIELDS
        }
        offers, _, _ = _build_model(
            request, products.values, certificate_arrays["rule_caps"]
        )
        scores, nearest = compute_pricing_scores(
            offers, certificate_arrays, request["max_items"]
        )
        # Rules that no shortlisted product matched were skipped, so a product that matches one changes the model itself.
        scores[
            (
                _max_rule_portions(request, products.values)
                > certificate_arrays["rule_caps"]
            ).any(axis=1)
        ] = np.inf
        scores[
            np.isin(
                products.values.field("seq").to_numpy(), shortlisted.values.to_numpy()
            )
        ] = 0
        top_indices = np.argsort(-scores, kind="stable")[:limit]
        return [
            (idx, scores[idx], nearest[idx])
            for idx in top_indices[scores[top_indices] > 0]
        ]

    def price_products(
        requests: pa.Array,
        product_lists: pa.Array,
        certificates: pa.Array,
        shortlists: pa.Array,
    ) -> pa.Array:
        return pa.array(
            map(
                price_row, requests.to_pylist(), product_lists, certificates, shortlists
            ),
            _ENTERING_PRODUCTS_TYPE,
        )

    return F.arrow_udf(price_products, from_arrow_type(_ENTERING_PRODUCTS_TYPE))(
        request_col, products_col, certificate_col, shortlisted_col
    )


def _max_rule_portions(request: dict, products: pa.StructArray) -> np.ndarray:
    """Return the maximum kilograms that each product (row) can contribute to each category rule (column)."""
    rule_masks = (
        pc.is_in(products.field("leaf"), pa.array(rule["categories"], pa.string()))
        for rule in request["rules"]
    )
    members = np.reshape(
        [mask.to_numpy(zero_copy_only=False) for mask in rule_masks],
        (-1, len(products)),
    )
    return (members * products.field("max_kg").to_numpy()).T


def _build_model(
    request: dict, products: pa.StructArray, rule_caps: np.ndarray
) -> tuple[Offers, np.ndarray, np.ndarray]:
    """Build the offers and the bounds on nutrients, weight per rule, total item count and item count per rule.

    ``rule_caps`` is the largest portion that any product contributes to each rule. Rules with a zero cap are skipped.
    """
    is_active = rule_caps > 0
    members = _max_rule_portions(request, products)[:, is_active] > 0
    min_kg = np.array([rule["min_kg"] for rule in request["rules"]])[is_active]
    unbounded = np.full(len(min_kg), np.inf)
    weight_bounds = np.array([[*request["lo"], *min_kg], [*request["hi"], *unbounded]])
    min_rule_items = np.ceil(min_kg / rule_caps[is_active] - 1e-9)
    item_bounds = np.array(
        [[request["min_items"], *min_rule_items], [request["max_items"], *unbounded]]
    )

    # Scale each weight constraint by its own bound so that the solver's tolerances are relative.
    scales = np.abs(np.where(np.isfinite(weight_bounds), weight_bounds, 0)).max(axis=0)
    scales[scales == 0] = 1
    nutrients = (
        products.field("nutrients").flatten().to_numpy().reshape(len(products), -1)
    )
    offers = Offers(
        price_kg=products.field("price_kg").to_numpy(),
        max_kg=products.field("max_kg").to_numpy(),
        content=np.hstack([nutrients, members]) / scales,
        counts=np.hstack([np.ones((len(products), 1)), members]),
    )
    return offers, *np.hstack([weight_bounds / scales, item_bounds])
