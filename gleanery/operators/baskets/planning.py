"""Compute the cheapest baskets for many stores and diets, exactly, for product pools of any size.

Identical requests for a store are deduplicated into one problem, which is solved on a shortlist of the store's
candidates. For a typical store the shortlist contains all of them. A larger store is never loaded into a single task:
its products are priced in shards against the certificate of the shortlist's solution, and those that might improve it
are added to the shortlist until none remain (column generation).

Each task also explores only a fixed number of branch-and-bound nodes per problem. Unexplored nodes are returned as
subproblems and added to the materialized *frontier*, from which each pass schedules those with the lowest bounds. This
keeps hard problems from causing straggler tasks and lets easy ones finish first. The state between passes is just three
tables: the open problems with their shortlists, their best solutions, and the frontier. A search can therefore stop
after any pass: the lowest bound in the frontier gives the remaining optimality gap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import with_columns_no_pushdown
from gleanery.operators.baskets.diets import DIET_NUTRIENTS, build_relaxed_scenarios
from gleanery.operators.baskets.search import COST_TOLERANCE
from gleanery.operators.baskets.tasks import find_entering_products, solve_shortlist
from gleanery.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)
from gleanery.operators.keyed import repartition_for_compute, first_per_key, top_per_key
from gleanery.session import get_shuffle_partitions, limit_arrow_batch_size
from gleanery.sources.scratch import materialize, materialize_with_metrics, release

_PRODUCT_STRUCT_SQL = f"struct(seq, name, leaf, price_kg, max_kg, array({', '.join(DIET_NUTRIENTS)}) as nutrients)"
_PRODUCT_LIST_SQL = f"sort_array(collect_list({_PRODUCT_STRUCT_SQL}))"
_COST_SQL = (
    "aggregate(lines, 0d, (total, line) -> total + line.kg * line.product.price_kg)"
)
_PROBLEM_COLUMNS = ("problem", "store_id", "request", "candidates", "products")
_SOLUTION_COLUMNS = ("problem", "candidates", "lines", "merit")
_IS_OPEN = "proof is not null or size(pieces) > 0"
_COVERS_ALL_CANDIDATES = "-merit.shortness = candidates"
_MAX_PER_SIMILAR_PRODUCT = 8


class _SearchConfig(NamedTuple):
    shortlist: int
    shard: int
    budget: int
    width: int
    max_passes: int | None


def solve_cheapest_baskets(
    scenarios: DataFrame,
    pool: DataFrame,
    shortlist: int = 1000,
    shard: int = 10_000,
    budget: int = 1000,
    interim: Callable[[DataFrame], object] | None = None,
    width: int | None = None,
    max_passes: int | None = None,
) -> DataFrame:
    """Return each scenario's ``candidates``, ``status``, ``cost``, nutrient bounds ``lo`` and ``hi``, and ``lines``.

    Both inputs are scanned more than once. ``shortlist`` and ``shard`` set the number of products per task for the
    initial solve and for pricing, ``budget`` the number of nodes a task explores, and ``width`` the number of
    subproblems per problem in each pass (default: one per shuffle partition). They affect runtime, not the cost found.

    While searches exceed their budget, the ``interim`` callback receives the materialized partial results, and is
    called again whenever more scenarios finish. Unfinished scenarios have the status ``searching`` in those results.

    Without ``max_passes``, every search runs until it is ``optimal`` or ``infeasible``. A search still open after
    ``max_passes`` ends as ``feasible``, with the best basket found, or as ``undecided`` if it found none. No basket
    costs less than ``lower_bound``, which is null if no basket exists or the search does not yet cover the whole store.
    """
    if max_passes is not None and max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    limit_arrow_batch_size(scenarios.sparkSession)
    requests = scenarios.select(
        "scenario_id", "store_id", "diet", _build_request().alias("request")
    )
    requests = requests.withColumn(
        "problem", F.expr("sha2(to_json(struct(store_id, request)), 256)")
    )
    problems = repartition_for_compute(
        requests.select("problem", "store_id", "request").distinct(), "problem"
    )
    problems = lookup_join(
        problems, _build_shortlists(pool, shortlist), ["store_id"], "problem"
    ).withColumn(
        "request",
        F.col("request").withField(
            "max_items", F.least("request.max_items", "candidates")
        ),
    )
    config = _SearchConfig(
        shortlist,
        shard,
        budget,
        width or get_shuffle_partitions(pool.sparkSession),
        max_passes,
    )
    for solutions, is_final in _iter_solutions(problems, pool, config):
        if is_final:
            return _join_scenario_results(
                requests, solutions, "if(lines is null, 'undecided', 'feasible')"
            )
        if interim:
            interim_solutions = solutions.withColumn(
                "lines", F.expr("if(searching, null, lines)")
            )
            interim(
                materialize(
                    _join_scenario_results(requests, interim_solutions, "'searching'")
                )
            )


def _join_scenario_results(
    requests: DataFrame, solutions: DataFrame, open_status_sql: str
) -> DataFrame:
    return lookup_join(
        requests, solutions, ["problem"], "scenario_id", "left"
    ).selectExpr(
        "scenario_id",
        "store_id",
        "diet",
        "nvl(candidates, 0) as candidates",
        f"case when searching then {open_status_sql} when lines is null then 'infeasible' else 'optimal' end as status",
        f"{_COST_SQL} as cost",
        f"if(searching, if({_COVERS_ALL_CANDIDATES}, bound, null), {_COST_SQL}) as lower_bound",
        "request.lo",
        "request.hi",
        "lines",
    )


def find_blocking_constraints(scenarios: DataFrame, pool: DataFrame) -> DataFrame:
    """Return each constraint whose removal alone makes an infeasible scenario feasible, with the resulting cost."""
    infeasible = solve_cheapest_baskets(scenarios, pool).filter(
        "status = 'infeasible' and candidates > 0"
    )
    infeasible = materialize(scenarios.join(infeasible, "scenario_id", "left_semi"))
    filtered_pool = lookup_join(
        pool, infeasible.select("store_id").distinct(), ["store_id"], "seq", "left_semi"
    )
    feasible = solve_cheapest_baskets(
        build_relaxed_scenarios(infeasible), materialize(filtered_pool)
    ).filter("status = 'optimal'")
    return feasible.select("scenario_id.*", "store_id", "diet", "cost")


def _build_request() -> Column:
    """Build a scenario's request struct: its tightest bounds on each nutrient and its non-trivial category rules."""

    def build_bounds_sql(agg_func: str, side: str, default: str) -> str:
        bound_exprs = (
            f"{agg_func}(filter(targets, t -> t.nutrient = '{name}').{side})"
            for name in DIET_NUTRIENTS
        )
        return f"transform(array({', '.join(bound_exprs)}), bound -> nvl(bound, double('{default}'))) as {side}"

    return F.expr(
        f"""struct(
            nvl(min_items, 0) as min_items, max_items,
            {build_bounds_sql("array_max", "lo", "-inf")}, {build_bounds_sql("array_min", "hi", "inf")},
            filter(nvl(category_rules, array()), r -> r.min_kg > 0 and r.categories is not null) as rules)"""
    )


def _build_shortlists(pool: DataFrame, size: int) -> DataFrame:
    """Return each store's ``candidates`` count and initial ``products``: all of them, or a sample of about ``size``."""
    store_stats = pool.groupBy("store_id").agg(
        F.count("*").alias("n"), F.min("seq").alias("first_seq")
    )
    with_counts = lookup_join(
        pool, store_stats.filter(F.col("n") > size), ["store_id"], "seq", "left"
    )
    sampled = with_counts.filter(
        f"n is null or seq = first_seq or pmod(xxhash64(seq), n) < {size}"
    )
    return sampled.groupBy("store_id").agg(
        F.expr("nvl(max(n), count(*)) as candidates"),
        F.expr(_PRODUCT_LIST_SQL).alias("products"),
    )


def _iter_solutions(
    problems: DataFrame, pool: DataFrame, config: _SearchConfig
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield ``(solutions, is_final)``: partial results as problems finish while over budget, then the final results."""
    first_pass = _solve_subproblems(
        problems.selectExpr("*", "binary(null) as piece", "double('inf') as to_beat"),
        config.budget,
    )
    first_pass = first_pass.withColumn(
        "products", F.expr(f"if({_IS_OPEN}, products, null)")
    )
    first_pass, num_open, num_certificates = materialize_with_metrics(
        first_pass, F.expr(f"count_if({_IS_OPEN})"), F.count("proof")
    )
    completed = first_pass.filter(f"not ({_IS_OPEN})").selectExpr(
        *_SOLUTION_COLUMNS, "double(null) as bound", "false as searching"
    )
    if not num_open:
        yield completed, True
        return

    open_problems = first_pass.filter(_IS_OPEN)
    last_reported_count = None
    num_passes = 1
    frontier = _SearchFrontier(
        open_problems,
        (
            materialize_with_stats(_shards(pool, open_problems, config.shard))
            if num_certificates
            else None
        ),
        config,
    )
    frontier.take_in(open_problems, num_certificates)
    while frontier.searching and num_passes != config.max_passes:
        if frontier.over_budget and frontier.searching != last_reported_count:
            last_reported_count = frontier.searching
            yield completed.unionByName(frontier.answers()), False
        frontier.advance()
        num_passes += 1
    yield completed.unionByName(frontier.answers()), True


class _SearchFrontier:
    """Search state for problems still open after the first pass. Each table is released once its replacement is stored."""

    def __init__(
        self,
        open_problems: DataFrame,
        shards: MaterializedTable | None,
        config: _SearchConfig,
    ):
        self._shards, self._effort = shards, config
        self._problems = open_problems.select(*_PROBLEM_COLUMNS)
        self._best = open_problems.select(*_SOLUTION_COLUMNS).limit(0)
        self._pieces = self._due = _explode_subproblems(open_problems).limit(0)
        self.searching = self.over_budget = 0

    def answers(self) -> DataFrame:
        """Return the best solutions so far, with the lowest subproblem ``bound`` of each problem still ``searching``."""
        lower_bounds = self._due.filter("rank = 1").select("problem", "bound")
        return self._best.join(lower_bounds, "problem", "left").withColumn(
            "searching", F.isnotnull("bound")
        )

    def advance(self) -> None:
        """Solve the scheduled subproblems. Their shortlist and incumbent cost are joined in only at this point."""
        scheduled = self._pieces.join(self._due, "piece_id", "left_semi")
        subproblems = scheduled.join(self._problems, "problem").join(
            self._best.select("problem", "merit.cost"), "problem"
        )
        subproblems = subproblems.withColumn(
            "to_beat", F.expr("if(piece is null, double('inf'), cost)")
        )
        solved = _solve_subproblems(
            repartition_for_compute(subproblems, "piece_id"), self._effort.budget
        ).select(*_SOLUTION_COLUMNS, "proof", "pieces")
        self.take_in(*materialize_with_metrics(solved, F.count("proof"), as_table=True))

    def take_in(self, solved: DataFrame, num_certificates: int) -> None:
        """Merge the results of a pass into the best solutions and the frontier, then schedule the next subproblems."""
        stale = [solved, self._best, self._pieces, self._due]
        best = materialize_with_stats(
            first_per_key(
                self._best.union(solved.select(*_SOLUTION_COLUMNS)),
                ["problem"],
                "merit",
            ),
            as_table=True,
        )
        subproblems = self._pieces.join(self._due, "piece_id", "left_anti").unionByName(
            _explode_subproblems(solved)
        )
        subproblems = _prune_subproblems(subproblems, best)
        if num_certificates:
            unverified = (
                solved.filter("proof is not null")
                .select("problem", "proof")
                .join(self._problems, "problem")
            )
            entering_products, num_restarts = _select_entering_products(
                unverified, self._shards, self._effort
            )
            stale.append(entering_products)
            if num_restarts:
                subproblems = self._restarted(subproblems, entering_products)

        self._best, self._pieces = best.rows, materialize(subproblems, as_table=True)
        bounds = self._pieces.selectExpr(
            "problem", "piece_id", "bound", "piece is not null as resumed"
        )
        scheduled = top_per_key(
            bounds, ["problem"], ["bound", "piece_id"], self._effort.width
        )
        metrics = F.expr("count_if(rank = 1)"), F.count_if("resumed")
        self._due, self.searching, self.over_budget = materialize_with_metrics(
            scheduled, *metrics, as_table=True
        )
        release(*stale)

    def _restarted(
        self, subproblems: DataFrame, entering_products: DataFrame
    ) -> DataFrame:
        """Add the entering products to their shortlists and restart the affected problems from the root node."""
        previous_problems = self._problems
        extended_products = F.expr("nvl(concat(products, challengers), products)")
        updated_problems = previous_problems.join(
            entering_products, "problem", "left"
        ).withColumn("products", extended_products)
        self._problems = materialize(
            updated_problems.drop("challengers"), as_table=True
        )
        release(previous_problems)
        roots = entering_products.selectExpr(
            "problem", "array(struct(0d as bound, binary(null) as piece)) as pieces"
        )
        return subproblems.join(entering_products, "problem", "left_anti").unionByName(
            _explode_subproblems(roots)
        )


def _explode_subproblems(solved: DataFrame) -> DataFrame:
    subproblems = solved.selectExpr("problem", "inline(pieces)")
    return subproblems.withColumn(
        "piece_id", F.expr("sha2(binary(problem) || nvl(piece, x''), 256)")
    )


def _prune_subproblems(subproblems: DataFrame, best: MaterializedTable) -> DataFrame:
    """Drop subproblems that cannot beat the incumbent. Bounds only prove this if the shortlist has all candidates."""
    cutoff_sql = f"if({_COVERS_ALL_CANDIDATES}, merit.cost * (1 - {COST_TOLERANCE}), double('inf')) as cutoff"
    cutoffs = best.select_expr("problem", cutoff_sql)
    return (
        lookup_join(subproblems, cutoffs, ["problem"], "piece_id")
        .filter("bound < cutoff")
        .drop("cutoff")
    )


def _solve_subproblems(subproblems: DataFrame, budget: int) -> DataFrame:
    """Solve each subproblem. ``merit`` is the sort key for a problem's solutions: longest shortlist first, then cost."""
    solution = solve_shortlist(
        "request", "products", "candidates", "piece", "to_beat", budget
    )
    lines = F.expr(
        "transform(answer.picks, pick -> struct(pick.kg as kg, products[pick.place] as product))"
    )
    solved = with_columns_no_pushdown(subproblems, answer=solution).withColumn(
        "lines", lines
    )
    return solved.selectExpr(
        *_PROBLEM_COLUMNS,
        "answer.proof",
        "answer.pieces",
        "lines",
        f"struct(-size(products) as shortness, nvl({_COST_SQL}, to_beat) as cost, lines is null as is_empty) as merit",
    )


def _shards(pool: DataFrame, solved: DataFrame, size: int) -> DataFrame:
    """Hash-partition the pool of each store that exceeds its shortlist into arrays of about ``size`` products."""
    shard_counts = (
        solved.filter("proof is not null")
        .selectExpr("store_id", f"ceil(candidates / {size}) as shards")
        .distinct()
    )
    sharded = lookup_join(pool, shard_counts, ["store_id"], "seq").withColumn(
        "shard", F.expr("pmod(xxhash64(seq), shards)")
    )
    grouped = repartition_for_compute(sharded, "store_id", "shard").groupBy(
        "store_id", "shard"
    )
    return grouped.agg(F.expr(_PRODUCT_LIST_SQL).alias("others"))


def _select_entering_products(
    unverified: DataFrame, shards: MaterializedTable, config: _SearchConfig
) -> tuple[DataFrame, int]:
    """Return the materialized products to add to each shortlist, and the number of problems affected.

    Only a few products are taken from each group of similar ones; the rest are priced again in a later pass.
    """
    limit = config.shortlist
    shard_count_sql = f"ceil(candidates / {config.shard}) as shards"
    certificates = unverified.selectExpr(
        "* except (products)", "products.seq as shortlisted", shard_count_sql
    )
    certificates = materialize_with_stats(certificates, as_table=True)
    if certificates.is_small:
        pricing_inputs = lookup_join(shards.rows, certificates, ["store_id"], "shard")
    else:
        pricing_inputs = certificates.rows.withColumn(
            "shard", F.expr("explode(sequence(0, shards - 1))")
        )
        pricing_inputs = lookup_join(
            pricing_inputs, shards, ["store_id", "shard"], "problem"
        )
    priced = with_columns_no_pushdown(
        pricing_inputs,
        found=find_entering_products(
            "request", "others", "proof", "shortlisted", limit
        ),
    )
    scored = priced.selectExpr(
        "problem",
        "inline(transform(found, f -> struct(f.promise, f.resembles, others[f.place] as product)))",
    )
    # Deduplicate, since several subproblems of one problem may select the same product.
    scored = scored.groupBy("problem", "product").agg(
        *(F.max(c).alias(c) for c in ("promise", "resembles"))
    )
    order_by = [F.desc("promise"), F.col("product.seq")]
    diversified = top_per_key(
        scored, ["problem", "resembles"], order_by, _MAX_PER_SIMILAR_PRODUCT
    ).drop("rank")
    top_products = top_per_key(diversified, ["problem"], order_by, limit).groupBy(
        "problem"
    )
    entering_products = top_products.agg(
        F.sort_array(F.collect_list("product")).alias("challengers")
    )
    result = materialize_with_metrics(entering_products, F.count("*"), as_table=True)
    release(certificates.rows)
    return result
