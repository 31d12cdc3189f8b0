"""Tests for the generic operators, with size thresholds lowered so small inputs exercise the large-scale code paths."""

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from gleanery.operators import hierarchy
from gleanery.operators.components import connected_components
from gleanery.operators.hierarchy import build_ancestor_chains
from gleanery.operators.joins import blocked_join, lookup_join, materialize_with_stats
from gleanery.operators.medians import exact_medians
from gleanery.session import overridden
from tests.support import make_df, physical_plan, values


def make_skewed_df(spark, num_rows):
    """Return a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "case when id % 3 = 0 then 0 when id % 6 != 1 then id % 1000 end as key"
    )


def largest_task_share(df):
    with overridden(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = values(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )
    return max(partition_sizes) / sum(partition_sizes)


def test_medians_of_large_groups_are_exact(spark, either_join):
    rng = Random(1)
    groups = {
        "one": [3.0],
        "small": [1.0, 2.0, 3.0, 10.0],
        "odd": [rng.gauss(0, 1) for _ in range(501)],
        "even": [rng.expovariate(1) for _ in range(500)],
        "constant": [7.0] * 40,
        "mostly tied": [1.0, *[2.0] * 50, 3.0, 4.0],
        "two camps": [1.0] * 20 + [1e9] * 20,
        "far outliers": [
            -1e300,
            1e300,
            1e9,
            *(1 + rng.random() * 1e-9 for _ in range(99)),
        ],
        "close middle": [0.0] * 9 + [5.0001, 5.0002, 5.0003, 5.0004] + [1000.0] * 9,
    }
    df = make_df(
        spark,
        "key string, value double",
        [(key, x) for key in groups for x in [None, *groups[key]]],
    )
    medians_df = exact_medians(df, ["key"], "value", group_limit=8)
    assert values(medians_df) == sorted(
        (key, len(group), median(group)) for key, group in groups.items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, without_broadcasts, how):
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(700).selectExpr("int(id % 500) as key", "id as found")
    assert values(lookup_join(df, lookup_df, ["key"], "id", how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, without_broadcasts):
    df = make_skewed_df(spark, 60_000)
    lookup_df = spark.range(1000).toDF("key")
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(df, lookup_df, ["key"], "id", "left")) < 1 / 4


def test_lookup_table_is_broadcast_only_if_measured_size_is_below_threshold(spark):
    def get_join_plan(width):
        lookup_df = spark.range(100).selectExpr(
            "id as key", f"array(repeat('x', {width})) as texts"
        )
        return physical_plan(
            lookup_join(make_skewed_df(spark, 100_000), lookup_df, ["key"], "id")
        )

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "50kb"}):
        assert "BroadcastHashJoin" in get_join_plan(width=10)
        assert "BroadcastHashJoin" not in get_join_plan(width=1000)


def test_materialize_with_stats_computes_extra_aggregates_in_same_pass(spark):
    stats = materialize_with_stats(
        spark.range(10), F.max("id"), F.count_if(F.col("id") > 6)
    )
    assert (stats.count, stats.totals) == (10, [9, 3])


def test_blocked_join_spreads_key_skewed_on_both_sides(spark, either_join):
    left_df = make_skewed_df(spark, 300)
    right_df = make_skewed_df(spark, 900).withColumnRenamed("id", "other")
    joined_df = blocked_join(left_df, right_df, ["key"], ("id", "other"), block=10)
    assert values(joined_df) == values(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 1 / 3


def test_ancestor_chains_of_any_depth_end_at_roots_orphans_and_cycles(
    spark, either_join
):
    path = [(n, str(n), n - 1 if n else None) for n in range(40)]
    star = [(n, "leaf", 39) for n in range(1000, 1010)] + [
        (n, "top", None) for n in range(2000, 2200)
    ]
    malformed = [
        (500, "orphan", 499),
        (600, "a", 601),
        (601, "b", 600),
        (602, "c", 601),
        (700, "self", 700),
    ]
    df = build_ancestor_chains(
        make_df(
            spark, "id bigint, label string, parent_id bigint", path + star + malformed
        )
    )
    chains = {
        node_id: rest
        for node_id, *rest in values(df, "id", "chain", "labels", "hits_cycle")
    }
    assert df.count() == len(path + star + malformed)
    assert chains[1005] == [[*range(40), 1005], [*map(str, range(40)), "leaf"], False]
    assert all(chains[n][0] == list(range(n + 1)) for n in range(40))
    assert chains[500] == [[500], ["orphan"], False]
    assert chains[600] == [[601, 600], ["b", "a"], True]
    assert chains[602] == [[600, 601, 602], ["a", "b", "c"], True]
    assert chains[700] == [[700], ["self"], True]


def test_partition_count_scales_with_chain_size_not_iteration_count(
    spark, without_broadcasts, monkeypatch
):
    schema = "id bigint, label string, parent_id bigint"
    path = [(n, None, n - 1 if n else None) for n in range(6)]
    nodes_df = make_df(
        spark,
        schema,
        [*path, (None, "nameless", 0), (50, "orphan", 49), (70, "self", 70)],
    )
    chains_df = build_ancestor_chains(nodes_df)
    assert chains_df.rdd.getNumPartitions() <= 3
    assert values(chains_df, "id", "chain", "hits_cycle") == [
        *((n, list(range(n + 1)), False) for n in range(6)),
        (50, [50], False),
        (70, [70], True),
        (None, [0, None], False),
    ]
    assert values(build_ancestor_chains(make_df(spark, schema, []))) == []
    monkeypatch.setattr(hierarchy, "_LINKS_PER_TASK", 100)
    roots_df = spark.range(450, numPartitions=8).selectExpr(
        "id", "'top' as label", "bigint(null) as parent_id"
    )
    assert build_ancestor_chains(roots_df).rdd.getNumPartitions() == 5


def test_connected_components_converges_on_long_paths_and_stars(spark):
    nodes = Random(2).sample(range(4000), 4000)
    path, star = nodes[:3000], nodes[3000:]
    edges = [*zip(path, path[1:]), *((node, star[0]) for node in star), (-1, -1)]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert values(components_df) == sorted(
        (node, min(component)) for component in (path, star) for node in component
    )
