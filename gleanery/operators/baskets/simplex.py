"""LP solver for basket relaxations: a dual simplex for about a dozen rows and many bounded variables."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_FEASIBILITY_TOLERANCE = 1e-9
_PIVOT_TOLERANCE = 1e-9


class RelaxationResult(NamedTuple):
    """A lower ``bound`` on the cost and the dual ``prices`` that certify it. ``shares`` is set only if it is attained.

    If the LP is infeasible, ``shortfall`` is the constraint violation, weighted by the dual prices.
    """

    bound: float
    prices: np.ndarray
    shares: np.ndarray | None = None
    shortfall: float = 0.0
    sides: np.ndarray | None = None


def solve_lp_relaxation(
    matrix: np.ndarray,
    cost: np.ndarray,
    x_max: np.ndarray,
    lo: np.ndarray,
    hi: np.ndarray,
    basis_status: np.ndarray,
    cutoff: float,
    patience: int = 1000,
) -> RelaxationResult:
    """Minimise ``cost @ x`` subject to ``0 <= x <= x_max`` and ``lo <= matrix @ x <= hi``, stopping at ``cutoff``.

    ``basis_status`` is the warm start: 1 for a variable at its lower bound, -1 at its upper bound, 0 if basic. Slack
    variables follow the structural ones, and any that ``basis_status`` does not cover start as basic. If rounding error
    has made that basis singular, the solver starts from ``x = 0``. After ``patience`` iterations it assumes cycling and
    also restarts from ``x = 0``, with a new cost perturbation and twice the iteration limit.
    """
    num_rows, num_cols = matrix.shape
    augmented = np.hstack([matrix, -np.eye(num_rows)])
    lower = np.concatenate([np.zeros(num_cols), lo])
    upper = np.concatenate([x_max, hi])
    cost = np.concatenate([cost, np.zeros(num_rows)])
    basis_status = np.concatenate(
        [basis_status, np.zeros(num_cols + num_rows - len(basis_status))]
    )
    try:
        basis_inv = np.linalg.inv(augmented[:, basis_status == 0])
    except np.linalg.LinAlgError:
        basis_inv, basis_status = -np.eye(num_rows), np.concatenate(
            [np.ones(num_cols), np.zeros(num_rows)]
        )
    basis = np.flatnonzero(basis_status == 0)
    reduced_costs = cost - cost[basis] @ basis_inv @ augmented
    pivot_thresholds = _PIVOT_TOLERANCE * np.abs(augmented).max(axis=0)

    for _ in range(patience):
        x = np.where(basis_status < 0, upper, lower)
        x[basis] = 0
        x[basis] = x_basic = -basis_inv @ (augmented @ x)
        if cost @ x >= cutoff:
            return RelaxationResult(cost @ x, reduced_costs[num_cols:])
        violation = (
            np.maximum(lower[basis] - x_basic, x_basic - upper[basis])
            - _FEASIBILITY_TOLERANCE
        )
        if violation.max() <= 0:
            return RelaxationResult(
                cost @ x, reduced_costs[num_cols:], x[:num_cols], sides=basis_status
            )

        row_norms = np.sqrt((basis_inv * basis_inv).sum(axis=1))
        row = np.argmax(violation / row_norms)
        direction = 1.0 if x_basic[row] > upper[basis[row]] else -1.0
        tableau_row = direction * basis_inv[row] @ augmented
        candidates = np.flatnonzero(
            tableau_row * basis_status > pivot_thresholds * row_norms[row]
        )
        candidates = candidates[
            np.argsort(
                reduced_costs[candidates] / tableau_row[candidates], kind="stable"
            )
        ]
        # Bound-flipping ratio test: the lowest-ratio candidates flip to their opposite bound, and the one that
        # eliminates the remaining violation enters the basis.
        reductions = np.abs(tableau_row[candidates]) * (
            upper[candidates] - lower[candidates]
        )
        num_flips = np.searchsorted(np.cumsum(reductions), violation[row])
        if num_flips == len(candidates):
            return RelaxationResult(
                np.inf,
                direction * basis_inv[row],
                shortfall=violation[row] - reductions.sum(),
            )

        entering = candidates[num_flips]
        reduced_costs -= reduced_costs[entering] / tableau_row[entering] * tableau_row
        basis_status[candidates[:num_flips]] *= -1
        basis_status[basis[row]], basis_status[entering] = -direction, 0
        basis[row] = entering
        pivot_column = basis_inv @ augmented[:, entering]
        pivot_row = basis_inv[row] / pivot_column[row]
        basis_inv -= pivot_column[:, None] * pivot_row
        basis_inv[row] = pivot_row
    perturbed_cost = cost[:num_cols] * np.random.default_rng(patience).uniform(
        1 - 1e-8, 1 + 1e-8, num_cols
    )
    return solve_lp_relaxation(
        matrix, perturbed_cost, x_max, lo, hi, np.ones(num_cols), cutoff, 2 * patience
    )
