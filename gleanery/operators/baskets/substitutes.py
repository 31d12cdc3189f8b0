"""Find each product's nearest nutritional neighbour among cheaper, differently named products in the same store.

A typical store is searched in one task. A larger store is partitioned into cells of nutrient space by a bounding-box
tree. Each query product (``seekers``) is matched against the candidates (``offers``) in its own cell first, then only
in cells that could contain a closer match, so the result is exact although no task sees more than one cell.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)
from gleanery.operators.keyed import repartition_for_compute, first_per_key, top_per_key
from gleanery.sources.scratch import materialize

DISTANCE_NUTRIENTS = ("protein", "fat", "carbs", "fibre", "sugars", "salt")

_CELL_KEYS = ["store_id", "cell"]
_PRODUCT_FIELDS = ["price_kg", "seq", "name_key", *DISTANCE_NUTRIENTS]
_PRICE_SORTED_LIST_SQL = (
    f"sort_array(collect_list(struct({', '.join(_PRODUCT_FIELDS)})))"
)
_MATCH_SCHEMA = {
    "product_seq": "bigint",
    "substitute_seq": "bigint",
    "distance": "double",
    "saving_kg": "double",
}
_DISTANCE_BATCH_SIZE = 65_536


def find_cheaper_substitutes(pool: DataFrame, cell_size: int = 8192) -> DataFrame:
    """Return the nearest substitute for each product that has one, with its Euclidean ``distance`` and saving per kg."""
    products = pool.withColumn("name_key", F.xxhash64("name")).select(
        "store_id", *_PRODUCT_FIELDS
    )
    large_stores = materialize_with_stats(
        products.groupBy("store_id").count().filter(F.col("count") > cell_size)
    )
    small_store_offers = _collect_sorted_by_price(
        lookup_join(products, large_stores, ["store_id"], "seq", "left_anti"),
        ["store_id"],
        "offers",
    )
    matches = _match_substitutes(
        small_store_offers.withColumn("seekers", F.col("offers"))
    )
    if large_stores.count:
        large_store_products = materialize(
            lookup_join(products, large_stores, ["store_id"], "seq", "left_semi")
        )
        matches = matches.unionByName(
            _match_in_large_stores(large_store_products, cell_size)
        )
    return matches.select(
        "product_seq", "store_id", "substitute_seq", "distance", "saving_kg"
    )


def _collect_sorted_by_price(
    products: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Collect each group into an array sorted by price. The caller must ensure that group sizes are bounded."""
    return (
        repartition_for_compute(products, *keys)
        .groupBy(*keys)
        .agg(F.expr(_PRICE_SORTED_LIST_SQL).alias(output_col))
    )


def _match_substitutes(product_lists: DataFrame) -> DataFrame:
    """Match each product in a row's ``seekers`` to the nearest valid substitute in its ``offers``."""

    def match_batch(seekers: pa.Array, offers: pa.Array) -> pa.Array:
        rows = list(map(_find_nearest_substitutes, seekers, offers))
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, rows)]), pa.concat_arrays(rows)
        )

    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in _MATCH_SCHEMA.items()
    )
    match_udf = F.arrow_udf(match_batch, f"array<struct<{fields_ddl}>>")
    return product_lists.select("store_id", F.inline(match_udf("seekers", "offers")))


def _find_nearest_substitutes(
    seekers: pa.ListScalar, offers: pa.ListScalar
) -> pa.StructArray:
    price, seq, name, *coords = (field.to_numpy() for field in seekers.values.flatten())
    offer_price, offer_seq, offer_name, *offer_coords = (
        field.to_numpy() for field in offers.values.flatten()
    )
    nearest = np.zeros(len(seq), dtype=int)
    min_sq_dist = np.full(len(seq), np.inf)
    batch_size = _DISTANCE_BATCH_SIZE // len(offer_seq) + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(seq), batch_size)
    ):
        cheaper = slice(np.searchsorted(offer_price, price[batch].max()) + 1)
        sq_dists = sum(
            (coord[batch, None] - offer_coord[cheaper]) ** 2
            for coord, offer_coord in zip(coords, offer_coords)
        )
        sq_dists[
            (offer_price[cheaper] >= price[batch, None])
            | (offer_name[cheaper] == name[batch, None])
        ] = np.inf
        nearest[batch], min_sq_dist[batch] = sq_dists.argmin(axis=1), sq_dists.min(
            axis=1
        )
    columns = (
        seq,
        offer_seq[nearest],
        np.sqrt(min_sq_dist),
        price - offer_price[nearest],
    )
    return pa.StructArray.from_arrays(
        [column[min_sq_dist < np.inf] for column in columns], list(_MATCH_SCHEMA)
    )


def _match_in_large_stores(products: DataFrame, cell_size: int) -> DataFrame:
    # Among products with identical nutrients, the two cheapest with distinct names cover every possible match.
    point_keys = ["store_id", *DISTANCE_NUTRIENTS]
    deduplicated = first_per_key(
        products, [*point_keys, "name_key"], F.struct("price_kg", "seq")
    )
    offers, levels = _build_cell_tree(
        top_per_key(deduplicated, point_keys, ["price_kg", "seq"], 2), cell_size
    )
    cells = materialize_with_stats(
        _collect_sorted_by_price(offers, _CELL_KEYS, "offers")
    )

    seekers = materialize(
        lookup_join(
            products,
            offers.filter("rank = 1").select(*point_keys, "cell"),
            point_keys,
            "seq",
        )
    )
    same_cell_matches = materialize(_search_cells(seekers, cells, cell_size))
    sq_radii = same_cell_matches.selectExpr(
        "product_seq as seq", "distance * distance as reach"
    )
    seekers = (
        seekers.withColumnRenamed("cell", "home")
        .join(sq_radii, "seq", "left")
        .fillna(float("inf"), ["reach"])
    )
    cross_cell_matches = _search_cells(
        _find_cells_in_radius(seekers, levels), cells, cell_size
    )
    return first_per_key(
        same_cell_matches.unionByName(cross_cell_matches),
        ["product_seq"],
        F.struct("distance", "substitute_seq"),
    )


def _build_cell_tree(
    offers: DataFrame, cell_size: int
) -> tuple[DataFrame, list[MaterializedTable]]:
    """Return the offers with their assigned ``cell``, and the bounding boxes of each tree level.

    An oversized cell is split at its mean along its high-variance axes. A cell ID is its parent's plus a digit per axis.
    """
    max_spread_sql = (
        f"greatest({', '.join(f'spread_{axis}' for axis in DISTANCE_NUTRIENTS)})"
    )
    split_bit_exprs = [
        f"int(spread_{axis} * 2 >= {max_spread_sql} and {axis} > low_{axis} and {axis} >= least(mean_{axis}, high_{axis}))"
        for axis in DISTANCE_NUTRIENTS
    ]
    aggregations = {"low": "min", "high": "max", "mean": "avg", "spread": "stddev_pop"}
    assigned, levels = [], []
    pending = materialize(offers.withColumn("cell", F.lit("")))
    while True:
        boxes = pending.groupBy(*_CELL_KEYS).agg(
            F.expr(f"count(*) > {max(cell_size, 2)} as full"),
            F.expr(f"min(struct({', '.join(_PRODUCT_FIELDS)})) as cheapest"),
            *(
                F.expr(f"{agg_func}({axis}) as {prefix}_{axis}")
                for prefix, agg_func in aggregations.items()
                for axis in DISTANCE_NUTRIENTS
            ),
        )
        levels.append(materialize_with_stats(boxes, F.count_if("full")))
        if not levels[-1].totals[0]:
            return materialize(reduce(DataFrame.unionByName, assigned, pending)), levels
        with_boxes = lookup_join(pending, levels[-1], _CELL_KEYS, "seq")
        assigned.append(with_boxes.filter("not full").select(pending.columns))
        subdivided = with_boxes.filter("full").withColumn(
            "cell", F.expr(f"concat(cell, {', '.join(split_bit_exprs)})")
        )
        pending = materialize(subdivided.select(pending.columns), as_table=True)


def _find_cells_in_radius(
    seekers: DataFrame, levels: list[MaterializedTable]
) -> DataFrame:
    """Traverse the tree for cells that hold a cheaper product and lie within each query's squared radius, ``reach``."""
    box_sq_dist_sql = " + ".join(
        f"power(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in DISTANCE_NUTRIENTS
    )
    cheapest_sq_dist_sql = " + ".join(
        f"power({axis} - cheapest.{axis}, 2)" for axis in DISTANCE_NUTRIENTS
    )
    # The cheapest product in a box is itself a candidate substitute, which tightens the radius during traversal.
    sq_radius_bound = F.min(
        F.expr(f"if(cheapest.name_key != name_key, {cheapest_sq_dist_sql}, null)")
    ).over(Window.partitionBy("seq"))
    frontier = seekers.filter("reach > 0").withColumn("parent", F.lit(""))
    leaf_queries = []
    for boxes in levels[1:]:
        children = boxes.select_expr(
            "*", f"left(cell, length(cell) - {len(DISTANCE_NUTRIENTS)}) as parent"
        )
        in_radius = (
            lookup_join(frontier, children, ["store_id", "parent"], "seq")
            .withColumn("gap", F.expr(box_sq_dist_sql))
            .filter("cheapest.price_kg < price_kg and gap <= reach")
            .withColumn("reach", F.least("reach", sq_radius_bound))
            .filter("gap <= reach and cell != home")
        )
        in_radius = materialize(in_radius.select(*seekers.columns, "cell", "full"))
        leaf_queries.append(in_radius.filter("not full"))
        frontier = (
            in_radius.filter("full").drop("full").withColumnRenamed("cell", "parent")
        )
    return reduce(DataFrame.unionByName, leaf_queries).select(
        *_CELL_KEYS, *_PRODUCT_FIELDS
    )


def _search_cells(
    queries: DataFrame, cells: MaterializedTable, cell_size: int
) -> DataFrame:
    """Match each query against the offers in its cell. Cells with many queries are salted to run in parallel."""
    salt_counts = queries.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") * 4 / cell_size).alias("parties")
    )
    salted = lookup_join(queries, salt_counts, _CELL_KEYS, "seq").withColumn(
        "party", F.expr("pmod(xxhash64(seq), parties)")
    )
    return _match_substitutes(
        lookup_join(
            _collect_sorted_by_price(salted, [*_CELL_KEYS, "party"], "seekers"),
            cells,
            _CELL_KEYS,
            "party",
        )
    )
