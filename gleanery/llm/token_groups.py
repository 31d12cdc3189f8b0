"""Exact Jaccard self-join of token sets using a token-group matrix, based on Li, Yu and Koudas, "LES3" (2021).

Similar sets are partitioned into groups of bounded weight, and each group stores the union of its tokens. A set's
overlap with that union is an upper bound on its overlap with any member, so most groups can be pruned. The grouping
affects only performance; every matching pair (link) is found regardless.

Groups in the same family have nearly identical unions, so a length filter is applied before groups are shuffled for
comparison. A set's overlap with any other is bounded by its number of non-unique tokens, which limits the size of a
matching set. That limit is its ``reach``. Families are split in order of reach, and two groups are compared only if
the reach of each is at least the size of the other's smallest set.

Candidate groups are verified by matrix multiplication within a task, which returns one row per set rather than per
pair. Clusters of near-duplicates that span many groups also get a lower bound on overlap: sets close enough to the
cluster's common core are guaranteed to match and are counted without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.links import LINK_SUM_COLUMNS, LINK_SUMS_SCHEMA, anchors
from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.sources.scratch import materialize

TOKENS_PER_GROUP = 1 << 17
# Minimum weight of a member as a fraction of group capacity. This also bounds the number of members per group.
_MIN_WEIGHT = 1 / 1024
_MAX_CELLS_PER_BATCH = 1 << 22
# Once a key spans this many groups, computing their common core is cheaper than comparing them pairwise.
_MIN_CLIQUE_SIZE = 4


def jaccard_self_join(
    sets: DataFrame, percent: int, group_tokens: int = TOKENS_PER_GROUP
) -> DataFrame:
    """Return the link sums (see ``links``) for all pairs of sets with a Jaccard similarity of at least ``percent``.

    ``sets`` must be materialized and have a unique ``set_id``, distinct ``tokens``, the token count ``size``, and the
    number of ``copies`` that each set represents.
    """
    weight = F.greatest(F.size("member.tokens") / group_tokens, F.lit(_MIN_WEIGHT))
    weighted_sets = materialize(
        _filter_to_shared_tokens(sets, percent).withColumn("weight", weight)
    )
    assigned_sets = _with_families(_with_cliques(weighted_sets, percent))
    clique_links = assigned_sets.filter("in_clique").selectExpr(
        "set_id", "family as anchor", "copies - member.copies as links"
    )
    groups = materialize(_split_into_groups(assigned_sets))
    self_join_groups = groups.filter(
        "size(members) > 1 and not in_clique and reach >= smallest"
    )
    candidates = self_join_groups.selectExpr(
        "null as queries", "members", "token_union"
    ).unionByName(_visits(groups))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_sums = [
                _compute_group_links(*(cell.values for cell in row), percent)
                for row in zip(*batch.columns)
            ]
            if link_sums:
                yield pa.record_batch(
                    list(np.hstack(link_sums)), names=LINK_SUM_COLUMNS
                )

    return candidates.mapInArrow(verify_candidates, LINK_SUMS_SCHEMA).union(
        clique_links
    )


def _filter_to_shared_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that could have a match, with their non-unique ``tokens``, ``probes`` and a grouping ``key``.

    ``probes`` implements prefix filtering: with tokens ordered by ascending frequency, any two matching sets share a
    probe. The key is the smallest token whose frequency is close to the set's median. Near-duplicates tend to share
    it, because tokens from individual edits are rarer and boilerplate tokens are more frequent.
    """
    set_tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    shared_tokens = (
        set_tokens.groupBy("token").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    ranked = (
        lookup_join(set_tokens, shared_tokens, ["token"], "set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("ranked"))
        .join(sets.drop("tokens").hint("merge"), "set_id")
        .withColumn("spare", F.expr(f"size(ranked) - (size * {percent} + 99) div 100"))
        .withColumn("usual", F.expr("ranked[size(ranked) div 2].sets"))
    )
    return ranked.filter("spare >= 0").selectExpr(
        "struct(set_id, size, copies, ranked.token as tokens) as member",
        "set_id",
        f"bigint(size(ranked)) * {100 + percent} div {percent} - size as reach",
        "slice(ranked.token, 1, int(spare) + 1) as probes",
        "array_min(filter(ranked, cell -> cell.sets between usual / 2 and usual * 2).token) as key",
    )


def _with_cliques(sets: DataFrame, percent: int) -> DataFrame:
    """Add the ``in_clique`` flag and assign the same ``key`` to all sets in a clique.

    A cluster's core consists of the tokens that occur in most of its sets. Two sets with ``a`` and ``b`` core tokens
    overlap by at least ``a + b - core``, so all sets that contribute their half of the required overlap match each
    other. Each set is tested against the largest cluster whose core contains its key, so it is assigned to the right
    cluster even if an edit changed that key.
    """
    clusters = sets.groupBy("key").agg(
        F.count("*").alias("crowd"), F.sum("weight").alias("groups")
    )
    clusters = materialize_with_stats(
        clusters.filter(F.col("groups") >= _MIN_CLIQUE_SIZE)
    )
    if not clusters.count:
        return sets.withColumn("in_clique", F.lit(False))
    cluster_tokens = lookup_join(sets, clusters, ["key"], "set_id").selectExpr(
        "key as home", "crowd", "explode(member.tokens) as key"
    )
    cluster_tokens = materialize(
        cluster_tokens.groupBy("home", "crowd", "key")
        .count()
        .filter("2 * count > crowd")
    )
    key_to_cluster = cluster_tokens.groupBy("key").agg(
        F.expr("max(struct(crowd, home)).home as home")
    )
    cores = cluster_tokens.groupBy("home").agg(F.collect_list("key").alias("core"))

    clustered_sets = lookup_join(
        sets, key_to_cluster, ["key"], "set_id", "left"
    ).withColumn("home", F.coalesce("home", "key"))
    overlap_bound_sql = (
        "2L * array_size(array_intersect(member.tokens, core)) - array_size(core)"
    )
    in_clique = F.expr(
        f"nvl({100 + percent} * ({overlap_bound_sql}) >= {2 * percent} * member.size, false)"
    )
    flagged_sets = lookup_join(
        clustered_sets, cores, ["home"], "set_id", "left"
    ).withColumn("in_clique", in_clique)
    return materialize(
        flagged_sets.withColumn("key", F.expr("if(in_clique, home, key)")).drop(
            "home", "core"
        )
    )


def _with_families(sets: DataFrame) -> DataFrame:
    """Add each set's ``family``, the family's total ``copies``, and the set's bucket within it (``piece``).

    A family is either a clique or the remaining sets with the same key. The running sum covers only the total weight
    per reach value. Sets with the same reach are distributed over that weight range by hash.
    """
    keys = ["key", "in_clique", "reach"]
    family_window = Window.partitionBy("key", "in_clique")
    reach_stats = sets.groupBy(*keys).agg(
        F.min("set_id").alias("first"),
        F.sum("member.copies").alias("copies"),
        F.sum("weight").alias("stretch"),
    )
    reach_stats = reach_stats.select(
        *(*keys, "stretch"),
        F.min("first").over(family_window).alias("family"),
        F.sum("copies").over(family_window).alias("copies"),
        F.sum("stretch").over(family_window.orderBy(F.desc("reach"))).alias("end"),
    )
    bucket = F.expr("int(end - stretch * (0.5 + xxhash64(set_id) / pow(2, 64)))")
    return lookup_join(sets, reach_stats, keys, "set_id").withColumn("piece", bucket)


def _split_into_groups(sets: DataFrame) -> DataFrame:
    """Split each family into groups. A clique's groups share one matrix row (``line``), which skips comparing them."""
    groups = sets.groupBy("family", "in_clique", "piece").agg(
        F.min("set_id").alias("group"),
        F.min("member.size").alias("smallest"),
        F.max("reach").alias("reach"),
        F.collect_list("member").alias("members"),
        F.array_distinct(F.flatten(F.collect_list("probes"))).alias("probes"),
    )
    token_union = F.sort_array(F.array_distinct(F.flatten("members.tokens")))
    return groups.withColumns(
        {"line": F.expr("if(in_clique, family, group)"), "token_union": token_union}
    )


def _visits(groups: DataFrame) -> DataFrame:
    """Return candidate group pairs, with the members of one group as the ``queries`` against the other.

    Two groups are candidates if their matrix rows share a probe token and pass the length filter.
    """
    matrix = groups.select(
        "line", "smallest", "reach", F.explode("probes").alias("token")
    )
    shared_probes = (
        matrix.groupBy("token")
        .agg(F.expr("min(line) < max(line) as shared"))
        .filter("shared")
        .select("token")
    )
    postings = lookup_join(
        matrix, shared_probes, ["token"], "line", "left_semi"
    ).groupBy("line", "token")
    postings = materialize_with_stats(
        postings.agg(F.min("smallest").alias("smallest"), F.max("reach").alias("reach"))
    )
    other_postings = postings.rows.toDF(
        "other", "token", "other_smallest", "other_reach"
    )
    probe_matches = lookup_join(other_postings, postings, ["token"], "other").filter(
        "reach >= other_smallest and other_reach >= smallest"
    )
    line_groups = materialize_with_stats(groups.select("line", "group"))
    pairs = materialize(
        probe_matches.filter("other < line").select("other", "line").distinct()
    )
    pairs = lookup_join(
        pairs,
        line_groups.select_expr("line as other", "group as visitor"),
        ["other"],
        "line",
    )
    pairs = materialize(
        lookup_join(pairs, line_groups, ["line"], "visitor").select("visitor", "group")
    )

    # Each group is shuffled once. Adaptive query execution handles the skew from groups with very many candidates.
    queries = groups.selectExpr("group as visitor", "members as queries").hint("merge")
    candidates = pairs.join(queries, "visitor").join(
        groups.drop("probes").hint("merge"), "group"
    )
    return candidates.select("queries", "members", "token_union")


class _SetTokenMatrix(NamedTuple):
    """Set metadata and a sparse set-by-token matrix over a token union, in COO format (``rows``, ``columns``)."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def against(cls, members: pa.StructArray, union: np.ndarray) -> _SetTokenMatrix:
        ids, sizes, copies, token_lists = members.flatten()
        tokens = token_lists.flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(members)), pc.list_value_length(token_lists).to_numpy()
        )
        columns = np.searchsorted(union, tokens)
        in_union = union.take(columns, mode="clip") == tokens
        return cls(
            ids.to_numpy(),
            sizes.to_numpy(),
            copies.to_numpy(),
            rows[in_union],
            columns[in_union],
        )

    def only(self, mask: np.ndarray) -> _SetTokenMatrix:
        cell_mask = mask[self.rows]
        rows = (np.cumsum(mask) - 1)[self.rows[cell_mask]]
        return _SetTokenMatrix(
            self.ids[mask],
            self.sizes[mask],
            self.copies[mask],
            rows,
            self.columns[cell_mask],
        )

    def block(self, first: int, width: int) -> np.ndarray:
        in_block = (self.columns >= first) & (self.columns < first + width)
        block = np.zeros((len(self.ids), width), np.float32)
        block[self.rows[in_block], self.columns[in_block] - first] = 1
        return block


def _compute_group_links(
    query_sets: pa.Array | None, group: pa.Array, token_union: pa.Array, percent: int
) -> np.ndarray:
    """Return the three link-sum columns for ``group`` against ``query_sets``, or against itself if that is None."""
    union = token_union.to_numpy()
    queries = members = _SetTokenMatrix.against(group, union)
    if query_sets is not None:
        queries = _SetTokenMatrix.against(query_sets, union)
        max_overlaps = np.minimum(
            np.bincount(queries.rows, minlength=len(queries.ids)), members.sizes.max()
        )
        is_candidate = 100 * max_overlaps >= percent * (
            queries.sizes + np.maximum(members.sizes.min() - max_overlaps, 0)
        )
        if not is_candidate.any():
            return np.empty((3, 0), np.int64)
        queries = queries.only(is_candidate)

    overlaps = np.zeros((len(queries.ids), len(members.ids)), np.int64)
    columns_per_block = _MAX_CELLS_PER_BATCH // sum(overlaps.shape)
    for start in range(0, len(union), columns_per_block):
        width = min(columns_per_block, len(union) - start)
        overlaps += (
            queries.block(start, width) @ members.block(start, width).T
        ).astype(np.int64)
    adjacency = 100 * overlaps >= percent * (
        queries.sizes[:, None] + members.sizes - overlaps
    )
    adjacency[queries.ids[:, None] == members.ids] = True

    query_anchors, member_anchors = anchors(adjacency, queries.ids, members.ids)
    if query_sets is None:
        link_sums = np.stack(
            [members.ids, member_anchors, members.copies @ adjacency - members.copies]
        )
    else:
        query_sums = [queries.ids, query_anchors, adjacency @ members.copies]
        link_sums = np.hstack(
            [query_sums, [members.ids, member_anchors, queries.copies @ adjacency]]
        )
    return link_sums[:, link_sums[2] > 0]
