"""Resolve ancestor chains in a parent-pointer table that may contain orphans, cycles and very deep hierarchies."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)

# Number of self-joins per iteration while the chains are small enough to broadcast.
_BROADCAST_HOPS = 4
# Target number of chain elements per task when coalescing materialized chains.
_LINKS_PER_TASK = 100_000


def build_ancestor_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``parent_id`` upward from every node in ``(id, label, parent_id, ...)``; ids must be unique.

    Returns ``chain`` and ``labels``, both ordered from the topmost ancestor to the node itself, and ``hits_cycle``. A
    chain ends at a parent that is null, unknown or already visited. Each iteration self-joins the chains, at least
    doubling their length (pointer jumping). Once most are complete, only the incomplete chains and the chains they
    point to are processed.
    """
    kept = [name for name in nodes.columns if name not in ("label", "parent_id")]
    initial_exprs = [
        "array(id) as chain",
        "array(label) as labels",
        "false as hits_cycle",
        "parent_id as _next",
    ]
    chains = _materialize_chains(nodes.selectExpr(*kept, *initial_exprs))
    completed_dfs = []
    while incomplete_count := chains.totals[0]:
        if not chains.is_small and incomplete_count < chains.count / 4:
            active_ids = chains.rows.filter("_next is not null").selectExpr(
                "explode(array(id, _next)) as id"
            )
            active_ids = materialize_with_stats(active_ids.distinct())
            completed_dfs.append(
                lookup_join(chains.rows, active_ids, ["id"], "id", "left_anti")
            )
            chains = _materialize_chains(
                lookup_join(chains.rows, active_ids, ["id"], "id", "left_semi")
            )
        chains = _materialize_chains(_extend_chains(chains, kept))
    return reduce(DataFrame.unionByName, completed_dfs, chains.rows).drop("_next")


def _materialize_chains(chains: DataFrame) -> MaterializedTable:
    """Materialize and coalesce the chains, since every iteration adds partitions even when few chains remain."""
    materialized = materialize_with_stats(
        chains, F.count("_next"), F.expr("nvl(sum(size(chain)), 0)")
    )
    return replace(
        materialized,
        rows=materialized.rows.coalesce(materialized.totals[1] // _LINKS_PER_TASK + 1),
    )


def _extend_chains(chains: MaterializedTable, kept: list[str]) -> DataFrame:
    """Extend the chains by one iteration. Complete chains pass through a broadcast join but bypass a shuffle join."""
    if chains.is_small:
        return _prepend_ancestors(chains.rows, chains, kept, _BROADCAST_HOPS)
    extended_df = _prepend_ancestors(
        chains.rows.filter("_next is not null"), chains, kept, hops=1
    )
    return extended_df.unionByName(chains.rows.filter("_next is null"))


def _prepend_ancestors(
    df: DataFrame, chains: MaterializedTable, kept: list[str], hops: int
) -> DataFrame:
    """Prepend the chain of the ``_next`` ancestor to each chain in ``df``, repeating ``hops`` times."""
    ancestors = chains.select_expr(
        "id as _next", "struct(chain, labels, hits_cycle, _next) as _up"
    )
    for _ in range(hops):
        df = lookup_join(df, ancestors, ["_next"], "id", "left").selectExpr(
            *kept,
            "nvl(concat(_up.chain, chain), chain) as chain",
            "nvl(concat(_up.labels, labels), labels) as labels",
            "nvl(_up.hits_cycle, hits_cycle) as hits_cycle",
            "_up._next",
        )
    # A traversal finds no new nodes after its first repeat, so truncate each chain to its distinct node count.
    with_depth_df = df.selectExpr(
        "*", "size(array_distinct(chain)) as _depth", "size(chain) > _depth as _repeats"
    )
    return with_depth_df.selectExpr(
        *kept,
        "slice(chain, -_depth, _depth) as chain",
        "slice(labels, -_depth, _depth) as labels",
        "hits_cycle or _repeats as hits_cycle",
        "if(_repeats, null, _next) as _next",
    )
