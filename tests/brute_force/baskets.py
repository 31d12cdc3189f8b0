"""Reference solver for minimum-cost baskets: branch and bound over products, using a textbook tableau simplex."""

import heapq
from itertools import count

import numpy as np

NUTRIENTS = ("energy", "protein", "fat", "carbs", "fibre", "sugars", "salt")


def demands(scenario, products):
    """Return the scenario's constraints as ``(coefficients, bound)`` pairs, meaning ``coefficients @ kg >= bound``."""
    constraints = []
    for target in filter(None, scenario["targets"] or []):
        if target["nutrient"] in NUTRIENTS:
            coefficients = np.array(
                [product[target["nutrient"]] for product in products]
            )
            bounds = [
                (sign, target.get(side)) for sign, side in ((1, "lo"), (-1, "hi"))
            ]
            constraints += [
                (sign * coefficients, sign * bound)
                for sign, bound in bounds
                if bound is not None
            ]
    for rule in filter(None, scenario["category_rules"] or []):
        category_mask = np.array(
            [
                float(product["leaf"] in (rule["categories"] or []))
                for product in products
            ]
        )
        if category_mask.any() and rule["min_kg"] is not None:
            constraints.append((category_mask, rule["min_kg"]))
    return constraints


def is_feasible(scenario, products, kg):
    selected = [(weight, product) for weight, product in zip(kg, products) if weight]
    return (
        all(
            0.001 - 1e-9 <= weight <= product["max_kg"] + 1e-9
            for weight, product in selected
        )
        and (scenario["min_items"] or 0) <= len(selected)
        and (scenario["max_items"] is None or len(selected) <= scenario["max_items"])
        and all(
            coefficients @ kg >= bound - (1e-6 * abs(bound) or 1e-9)
            for coefficients, bound in demands(scenario, products)
        )
    )


def solve_min_cost(scenario, products):
    """Return the minimum basket cost, or None if infeasible. Variables are kg per product, then selection indicators."""
    if not products:
        return None
    n = len(products)
    identity = np.eye(n)
    zeros = np.zeros(n)
    max_kg = np.diag([product["max_kg"] for product in products])
    # Clip outlier coefficients so they do not dominate their rows. One gram at the limit still exceeds any bound.
    constraints = [
        (np.append(coefficients.clip(-1e7, 1e7), zeros), bound)
        for coefficients, bound in demands(scenario, products)
    ]
    constraints += [(np.append(zeros, zeros + 1), scenario["min_items"] or 0)]
    constraints += [
        (
            np.append(zeros, zeros - 1),
            -(n if scenario["max_items"] is None else scenario["max_items"]),
        )
    ]
    constraints += [
        (row, 0)
        for row in np.block([[identity, -0.001 * identity], [-identity, max_kg]])
    ]
    indicator_rows = np.hstack([0 * identity, identity])
    constraints += [(-row, -1) for row in indicator_rows]
    # Perturb all costs slightly to keep the simplex method from cycling on degenerate pivots.
    costs = np.append([product["price_kg"] for product in products], zeros)
    costs += np.random.default_rng(0).uniform(1e-8, 2e-8, 2 * n)

    open_nodes, node_ids = [], count()

    def enqueue_node(branch_constraints):
        x = _minimise(costs, constraints + branch_constraints)
        if x is not None:
            heapq.heappush(
                open_nodes,
                (round(costs @ x, 5), -next(node_ids), x, branch_constraints),
            )

    enqueue_node([])
    while open_nodes:
        _, _, x, branch_constraints = heapq.heappop(open_nodes)
        if is_feasible(scenario, products, np.where(x[:n] > 1e-8, x[:n], 0)):
            return float(costs[:n] @ x[:n])
        branch_index = np.argmax(np.minimum(x[n:], 1 - x[n:]) * (x[:n] + 1e-4))
        assert len(branch_constraints) < n
        enqueue_node([*branch_constraints, (-indicator_rows[branch_index], 0)])
        enqueue_node([*branch_constraints, (indicator_rows[branch_index], 1)])
    return None


def _minimise(costs, constraints):
    """Return the ``x >= 0`` that minimises ``costs @ x``, or None if infeasible.

    Uses the dual simplex method. Costs are non-negative, so ``x = 0`` is a dual-feasible starting point.
    """
    tableau = np.array(
        [[*coefficients, -bound] for coefficients, bound in constraints], dtype=float
    )
    tableau = np.vstack([tableau / np.maximum(np.abs(tableau[:, -1:]), 1), [*costs, 0]])
    nonbasic = list(range(len(costs)))
    basic = [None] * len(constraints)
    for _ in range(100 * len(constraints)):
        row = np.argmin(tableau[:-1, -1])
        if tableau[row, -1] > -1e-10:
            basic_values = dict(zip(basic, tableau[:-1, -1]))
            return np.array(
                [basic_values.get(variable, 0.0) for variable in range(len(costs))]
            )
        candidates = np.flatnonzero(tableau[row, :-1] > 1e-9)
        if not len(candidates):
            return None
        column = candidates[
            np.argmin(tableau[-1, candidates] / tableau[row, candidates])
        ]
        pivot_row = -tableau[row] / tableau[row, column]
        pivot_row[column] = 1 / tableau[row, column]
        affected_rows = np.flatnonzero(tableau[:, column])
        multipliers = tableau[affected_rows, column]
        tableau[:, column] = 0
        tableau[affected_rows] += np.outer(multipliers, pivot_row)
        tableau[row] = pivot_row
        basic[row], nonbasic[column] = nonbasic[column], basic[row]
    raise ArithmeticError("the simplex method did not converge")
