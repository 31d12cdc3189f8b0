"""Single-basket solver run inside a task: branch and bound over a shortlist, and pricing of the remaining products.

Product quantities are semi-continuous: either zero or between ``MIN_KG`` and ``max_kg``. The LP relaxation combines a
minimum and a maximum portion of each product, and the two shares sum to its fractional item count. Branching is on the
item count of a group of similar products; branching on single products would enumerate near-identical alternatives,
such as every brand of pasta.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

import numpy as np

from gleanery.operators.baskets.simplex import solve_lp_relaxation

MIN_KG = 0.001
COST_TOLERANCE = 1e-5
_EPSILON = 1e-8
# A product is considered potent if its minimum portion already contributes this fraction of a bound.
_POTENCY_THRESHOLD = 0.02
_DISTANCE_BATCH_SIZE = 65_536
_GAIN_BATCH_SIZE = 65_536
# Number of subproblems that an unfinished search splits its open nodes into.
_NUM_SUBPROBLEMS = 4


class Offers(NamedTuple):
    """Product arrays, one row per product. ``content`` holds constraint coefficients per kg, ``counts`` per item."""

    price_kg: np.ndarray
    max_kg: np.ndarray
    content: np.ndarray
    counts: np.ndarray

    def portions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the constraint matrix and cost vector: all minimum portions, followed by all maximum portions."""
        kg = np.concatenate([np.full(len(self.max_kg), MIN_KG), self.max_kg])
        return (
            np.vstack([np.tile(self.content.T, 2) * kg, np.tile(self.counts.T, 2)]),
            np.tile(self.price_kg, 2) * kg,
        )

    def tamed(self) -> Offers:
        """Clip extreme coefficients to where one gram still contributes ten times a bound, whatever else is selected.

        Larger values allow no additional baskets, but let the relaxation meet a bound with a quantity below tolerance.
        """
        max_content = self.content * self.max_kg[:, None]
        lower = -10 - max_content.clip(min=0).sum(axis=0)
        upper = 10 - max_content.clip(max=0).sum(axis=0)
        return self._replace(content=self.content.clip(lower / MIN_KG, upper / MIN_KG))

    def profiles(self) -> np.ndarray:
        """Return feature vectors that are close together for interchangeable products."""
        vectors = self.content * self.max_kg[:, None]
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


class _GroupConstraint(NamedTuple):
    """Bounds on the item count of ``members``. An open group also includes similar products outside the shortlist."""

    members: np.ndarray
    lo: float
    hi: float
    is_open: bool


def solve_basket(
    offers: Offers,
    lo: np.ndarray,
    hi: np.ndarray,
    subproblem: bytes | None,
    incumbent_cost: float,
    node_budget: int,
) -> tuple[np.ndarray | None, dict, list[tuple[float, bytes]]]:
    """Search the full problem, or a ``subproblem`` left by an earlier search, for at most ``node_budget`` nodes.

    Returns the kilograms of each offer in the cheapest basket found below ``incumbent_cost``, if any; the certificate
    of the closed nodes, for ``compute_pricing_scores``; and the remaining subproblems with their lower bounds.
    """
    _, unique_indices, inverse_indices, copies = np.unique(
        np.column_stack(offers),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    branches = (
        _deserialize_branches(subproblem)
        if subproblem
        else [(0.0, 0, (), np.ones(2 * len(copies)))] if (lo <= hi).all() else []
    )
    unique_offers = Offers(*(values[unique_indices] for values in offers.tamed()))
    best, certificate = _branch_and_bound(
        unique_offers,
        copies,
        (lo, hi),
        branches,
        incumbent_cost * (1 - COST_TOLERANCE),
        node_budget,
    )
    remaining = [
        _serialize_branches(sorted(branches)[offset::_NUM_SUBPROBLEMS])
        for offset in range(min(_NUM_SUBPROBLEMS, len(branches)))
    ]
    if best is None:
        return None, certificate, remaining
    (kg, items), basket = best, np.zeros(len(inverse_indices))
    for idx in np.flatnonzero(items):
        basket[np.flatnonzero(inverse_indices == idx)[: int(items[idx])]] = (
            kg[idx] / items[idx]
        )
    return (
        np.where(basket > 0, np.clip(basket, MIN_KG, offers.max_kg), 0),
        certificate,
        remaining,
    )


def _serialize_branches(branches: list[tuple]) -> tuple[float, bytes]:
    payload = [
        (priority, [*map(tuple, constraints)], np.int8(basis_status))
        for priority, _, constraints, basis_status in branches
    ]
    return np.exp(branches[0][0] * COST_TOLERANCE), pickle.dumps(payload)


def _deserialize_branches(subproblem: bytes) -> list[tuple]:
    return [
        (
            priority,
            idx + 1,
            tuple(map(_GroupConstraint._make, constraints)),
            basis_status,
        )
        for idx, (priority, constraints, basis_status) in enumerate(
            pickle.loads(subproblem)
        )
    ]


def _branch_and_bound(
    offers: Offers,
    copies: np.ndarray,
    row_bounds: tuple,
    branches: list[tuple],
    cutoff: float,
    node_budget: int,
) -> tuple[tuple | None, dict]:
    """Run a best-first search over deduplicated offers, each of which can be selected up to ``copies`` times.

    The ``branches`` heap is modified in place. On return it holds the nodes not explored within ``node_budget``.
    """
    lo, hi = row_bounds
    matrix, cost = offers.portions()
    # Perturb the costs to break ties, or the simplex method could cycle among equally good products.
    cost = cost * (1 + 1e-9 * np.sin(np.arange(len(cost))))
    profiles = offers.profiles()
    content_norms = np.linalg.norm(offers.content, axis=1)
    best, closed_nodes, counter = None, [], count()

    while branches and node_budget:
        node_budget -= 1
        _, _, constraints, basis_status = heapq.heappop(branches)
        node_matrix = np.vstack(
            [matrix, *(np.tile(group.members, 2) for group in constraints)]
        )
        node_bounds = np.append(lo, [group.lo for group in constraints]), np.append(
            hi, [group.hi for group in constraints]
        )
        relaxation = solve_lp_relaxation(
            node_matrix, cost, np.tile(copies, 2), *node_bounds, basis_status, cutoff
        )
        children = []
        if relaxation.shares is not None:
            min_shares, max_shares = relaxation.shares.reshape(2, -1)
            shares = min_shares + max_shares
            kg = min_shares * MIN_KG + max_shares * offers.max_kg
            items = np.ceil(shares - _EPSILON)
            children = _branch_on_min_portion(kg, content_norms, constraints)
            if not _is_feasible_basket(offers, copies, kg, items, lo, hi):
                children = (
                    _branch_on_excess_copies(shares, copies)
                    or children
                    or _branch_on_group(shares, kg * content_norms, profiles)
                )
            if not children:
                best = (kg, items)
                cutoff = relaxation.bound * (1 - COST_TOLERANCE)
        for child in children:
            # Explore the newest node first among nearly equal bounds, so the search dives to a feasible basket early.
            priority = np.floor(np.log(max(relaxation.bound, 1e-300)) / COST_TOLERANCE)
            heapq.heappush(
                branches,
                (priority, -next(counter), constraints + child, relaxation.sides),
            )
        if not children:
            closed_nodes.append((relaxation, constraints))
    return best, _build_certificate(closed_nodes, cutoff, len(lo), profiles)


def _is_feasible_basket(
    offers: Offers,
    copies: np.ndarray,
    kg: np.ndarray,
    items: np.ndarray,
    lo: np.ndarray,
    hi: np.ndarray,
) -> bool:
    """Check whether the weights in ``kg`` are feasible with the integer item counts in ``items``."""
    item_totals = items @ offers.counts
    offset = offers.content.shape[1]
    portions_fit = (items <= copies) & (kg >= (items - _EPSILON) * MIN_KG)
    return (
        portions_fit.all()
        and (item_totals >= lo[offset:]).all()
        and (item_totals <= hi[offset:]).all()
    )


def _branch_on_excess_copies(items: np.ndarray, copies: np.ndarray) -> list[tuple]:
    """Return a single branch capping every product whose item count exceeds its ``copies``, if there are any."""
    indices = np.arange(len(items))
    caps = [
        _GroupConstraint(indices == idx, -np.inf, copies[idx], False)
        for idx in indices[items > copies + _EPSILON]
    ]
    return [tuple(caps)] if caps else []


def _branch_on_min_portion(
    kg: np.ndarray, content_norms: np.ndarray, constraints: tuple
) -> list[tuple]:
    """If a potent product is selected below its minimum portion, return one branch excluding it and one requiring it."""
    below_min = (
        (content_norms * MIN_KG > _POTENCY_THRESHOLD)
        & (kg * content_norms > _EPSILON)
        & (kg < MIN_KG * (1 - _EPSILON))
    )
    for group in constraints:
        if not group.is_open and (group.lo == 1 or group.hi == 0):
            below_min &= ~group.members
    product_mask = np.arange(len(kg)) == np.argmax(below_min * kg * content_norms)
    return (
        [
            (_GroupConstraint(product_mask, -np.inf, 0, False),),
            (_GroupConstraint(product_mask, 1, np.inf, False),),
        ]
        if below_min.any()
        else []
    )


def _branch_on_group(
    items: np.ndarray, importance: np.ndarray, profiles: np.ndarray
) -> list[tuple]:
    """If item counts are fractional, return the down and up branches on the count of a group of similar products."""
    selected = np.flatnonzero(items > _EPSILON)
    # Candidate groups are each selected product plus its k nearest selected neighbours. The best group contributes
    # heavily to the basket, has an item count far from an integer, and is well separated from the other selections.
    distances = np.linalg.norm(profiles[selected, None] - profiles[selected], axis=2)
    neighbours = np.argsort(distances - np.eye(len(selected)), axis=1, kind="stable")
    totals = np.cumsum(items[selected][neighbours], axis=1)
    is_fractional = np.abs(totals - np.rint(totals)) > _EPSILON
    if not is_fractional[:, :1].any():
        return []
    separation = (
        np.diff(
            np.sort(distances, axis=1),
            axis=1,
            append=distances.max(axis=1, keepdims=True),
        )
        + 0.01
    )
    weight = np.cumsum(importance[selected][neighbours], axis=1) / totals
    scores = np.where(
        is_fractional, weight * separation * (totals % 1) * (-totals % 1), -1
    )
    product_idx, num_neighbours = np.unravel_index(np.argmax(scores), scores.shape)

    in_group = np.isin(
        np.arange(len(selected)), neighbours[product_idx, : num_neighbours + 1]
    )
    members = in_group[_nearest_centroid(profiles, profiles[selected])]
    members[selected] = in_group
    floor_count = np.floor(totals[product_idx, num_neighbours])
    return [
        (_GroupConstraint(members, -np.inf, floor_count, True),),
        (_GroupConstraint(members, floor_count + 1, np.inf, True),),
    ]


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids * centroids).sum(axis=1) / 2
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCE_BATCH_SIZE + 1
    )
    return np.concatenate(
        [np.argmin(half_sq_norms - batch @ centroids.T, axis=1) for batch in batches]
    )


def _build_certificate(
    closed_nodes: list, cutoff: float, num_base_rows: int, profiles: np.ndarray
) -> dict:
    """Collect each closed node's dual prices, its group constraints' duals, and its ``margin`` before it reopens."""
    group_prices = np.zeros((len(closed_nodes), len(profiles)))
    for node_idx, (relaxation, constraints) in enumerate(closed_nodes):
        for group, price in zip(constraints, relaxation.prices[num_base_rows:]):
            group_prices[node_idx] += group.is_open * price * group.members
    return {
        "profiles": profiles.ravel(),
        "prices": np.ravel(
            [relaxation.prices[:num_base_rows] for relaxation, _ in closed_nodes]
        ),
        "group_prices": group_prices.ravel(),
        "cost_weight": np.array(
            [float(relaxation.bound < np.inf) for relaxation, _ in closed_nodes]
        ),
        "margin": np.array(
            [
                r.bound - cutoff if r.bound < np.inf else r.shortfall
                for r, _ in closed_nodes
            ]
        ),
    }


def compute_pricing_scores(
    offers: Offers, certificate: Mapping[str, np.ndarray], max_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pricing score of each product outside the shortlist, and the index of its nearest shortlisted product.

    A score is positive if ``max_items`` such products could exhaust the margin of some closed node. If no product has
    a positive score, the certificate holds for the whole pool and the shortlist's solution is final.
    """
    num_products = len(offers.max_kg)
    batch_size = max(_GAIN_BATCH_SIZE // max(len(certificate["margin"]), 1), 1)
    batches = (
        Offers(*(values[start : start + batch_size] for values in offers))
        for start in range(0, max(num_products, 1), batch_size)
    )
    profiles = certificate["profiles"].reshape(-1, offers.content.shape[1])
    max_group_price = (
        certificate["group_prices"]
        .reshape(-1, len(profiles))
        .max(axis=1, keepdims=True)
    )
    scores, nearest = zip(
        *(
            _compute_pricing_batch(batch, certificate, max_group_price, max_items)
            for batch in batches
        )
    )
    return np.concatenate(scores), np.concatenate(nearest)


def _compute_pricing_batch(
    offers: Offers,
    certificate: Mapping[str, np.ndarray],
    max_group_price: np.ndarray,
    max_items: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pricing scores for a batch small enough that its gains for all closed nodes fit in memory."""
    matrix, cost = offers.portions()
    # A duplicate of a selected product has zero reduced cost and must not score positive through rounding error.
    cost = cost * (1 + 10 * _EPSILON)
    profiles = certificate["profiles"].reshape(-1, offers.content.shape[1])
    group_prices = certificate["group_prices"].reshape(-1, len(profiles))
    gain = (
        certificate["prices"].reshape(-1, len(matrix)) @ matrix
        - certificate["cost_weight"][:, None] * cost
    )
    excess = np.maximum(*np.hsplit(gain, 2)) - certificate["margin"][:, None] / max(
        max_items, 1
    )
    # Nearest-neighbour search is the expensive step, so limit it to products that score positive in the best group.
    candidates = np.flatnonzero((excess + max_group_price > 0).any(axis=0))
    nearest = np.zeros(len(offers.max_kg), dtype=int)
    nearest[candidates] = _nearest_centroid(offers.profiles()[candidates], profiles)
    return (excess + group_prices[:, nearest]).max(axis=0, initial=0), nearest
