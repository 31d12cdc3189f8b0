"""Cluster near-duplicate embeddings using cross-polytope LSH and cosine similarity.

Exact duplicates are collapsed first. The LSH tables are then processed one at a time, so the shuffle never holds more
than one. Each bucket is verified with a matrix product inside a task, which emits one row per vector rather than per
pair; a pair is counted only in the first bucket where it collides. Skewed buckets are split into blocks, and each pair
of blocks forms an independent unit of work, a *tile*. Vectors are serialised as binary, which Spark copies in bulk,
whereas arrays are converted element by element.

A large group of near-duplicates would still produce a quadratic number of tiles. However, vectors within half the
threshold angle of a common centroid are guaranteed to be linked, so links within such a *clique* are counted without
pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from gleanery.llm.frames import low_disk_usage, with_kernel_columns
from gleanery.llm.links import (
    LINK_SUM_COLUMNS,
    LINK_SUMS_SCHEMA,
    anchors,
    find_connected_components,
)
from gleanery.llm.polytopes import AXES, CrossPolytopeLSH
from gleanery.llm.words import lengths_to_offsets
from gleanery.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)
from gleanery.sources.scratch import materialize, release

# Vectors of different dimensions never share a bucket.
_BUCKET_KEYS = ["width", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "tile"]
_NO_CLIQUE = -1
# Safety margin on the clique membership threshold, so that rounding errors cannot create a false link.
_ROUNDING_TOLERANCE = 1e-9
_SLICE_SIZE = 1 << 18
_TILES_PER_BATCH = 256
_NUMPY_DTYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)


@dataclass(frozen=True)
class CosineConfig:
    """Settings for linking vectors whose cosine similarity is at least ``cosine``.

    A pair exactly at the threshold is found with probability ``recall``, and closer pairs with higher probability.
    Each vector probes ``probes`` buckets per table, and the bucket count targets about ``bucket_size`` vectors per
    bucket; the number of tables is derived from these. Each tile compares two blocks of about ``block`` vectors; the
    block size does not affect which pairs are verified.
    """

    cosine: float = 0.9
    recall: float = 0.99
    probes: int = 3
    bucket_size: int = 256
    block: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.cosine <= 1 and 0 < self.recall < 1 and 0 < self.probes <= AXES
        ):
            raise ValueError(
                f"cosine must lie in (0, 1], recall in (0, 1), and probes in 1 to {AXES}"
            )


def cluster_vectors(
    vectors: DataFrame, config: CosineConfig = CosineConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``n_links`` counts the other rows found with a cosine similarity at or above the threshold, in double precision.
    ``component_id`` is the smallest ``vec_id`` in the row's connected component, and the row with that id is ``kept``.
    Only ``vec_id`` and ``embedding`` are read, so other columns cannot cause name collisions.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Repeated rows are treated like any other duplicates. A row with a null ``vec_id`` has
    no links, gets a null component and is kept. Empty input produces empty output.
    """
    element_type = (
        "float"
        if vectors.select("embedding").schema[0].dataType.elementType == FloatType()
        else "double"
    )
    df = vectors.select(
        "vec_id", F.col("embedding").cast(f"array<{element_type}>").alias("vector")
    )
    df = df.withColumn("digest", _vector_digest())
    num_buckets = df.count() * config.probes / config.bucket_size
    lsh = CrossPolytopeLSH.reaching(
        config.recall, config.cosine, num_buckets, config.probes, config.seed
    )
    with low_disk_usage(df.sparkSession):
        nodes = _assign_cliques(
            materialize(_build_lsh_nodes(df, element_type, lsh), as_table=True),
            element_type,
            config,
        )
        blocks = materialize_with_stats(_split_skewed_buckets(nodes, config.block))
        table_links = (
            _count_links_in_table(table_index, nodes, blocks, element_type, config)
            for table_index in range(lsh.tables)
        )
        link_dfs = [materialize(links, as_table=True) for links in table_links]
        components = find_connected_components(
            nodes, reduce(DataFrame.union, link_dfs, _count_clique_links(nodes))
        )
        clustered = lookup_join(
            df.drop("vector"), components, ["digest"], "vec_id", "left"
        )
        release(nodes, *link_dfs)
    result = clustered.selectExpr(
        "vec_id",
        "nvl(n_links, 0) as n_links",
        "nvl(component_id, vec_id) as component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _vector_digest() -> Column:
    """Return a 128-bit hash of the vector, or null if the row cannot be linked. Spark orders NaN above infinity."""
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    is_valid = f"vec_id is not null and {max_abs} > 0 and {max_abs} < double('inf') and forall(vector, x -> x is not null)"
    return F.expr(
        f"if({is_valid}, unhex(hex(xxhash64(vector)) || lpad(hex(xxhash64(1, vector)), 16, '0')), null)"
    )


def _build_lsh_nodes(
    df: DataFrame, element_type: str, lsh: CrossPolytopeLSH
) -> DataFrame:
    """Deduplicate and pack vectors, adding ``buckets`` and ``norm``. Scale each by a power of two to avoid overflow."""

    def hash_vectors(
        vectors: pa.Array,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
        widths = pc.list_value_length(vectors).to_numpy()
        values = vectors.flatten().to_numpy()
        offsets = lengths_to_offsets(widths)
        _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
        values = np.ldexp(values, -exponents.repeat(widths))
        buckets = np.empty((len(vectors), lsh.tables * lsh.probes), np.int64)
        for width in np.unique(widths):
            buckets[widths == width] = lsh.buckets(
                values[(widths == width).repeat(widths)].reshape(-1, width)
            )
        norms = np.sqrt(np.add.reduceat(values.astype(float) ** 2, offsets[:-1]))
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), buckets.shape[1]
        )
        return _pack_arrays(values, offsets, element_type), widths, norms, bucket_lists

    distinct = df.filter("digest is not null").groupBy("digest", "vector")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = with_kernel_columns(
        distinct,
        "vector",
        hash_vectors,
        "vector binary, width int, norm double, buckets array<bigint>",
        _SLICE_SIZE,
    )
    return nodes.selectExpr(
        "*", "monotonically_increasing_id() as node", f"bigint({_NO_CLIQUE}) as clique"
    )


def _pack_arrays(
    values: np.ndarray, offsets: np.ndarray, element_type: str
) -> pa.Array:
    """Serialise each slice of ``values`` between consecutive ``offsets`` as one binary value."""
    byte_offsets = np.int32(offsets * _NUMPY_DTYPES[element_type].itemsize)
    data = values.astype(_NUMPY_DTYPES[element_type], copy=False)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def _unpack_arrays(packed: pa.Array, element_type: str) -> pa.ListArray:
    packed = packed.cast(pa.binary())
    dtype = _NUMPY_DTYPES[element_type]
    _, byte_offsets, data = packed.buffers()
    offsets = (
        np.frombuffer(byte_offsets, np.int32, packed.offset + len(packed) + 1)[
            packed.offset :
        ]
        // dtype.itemsize
    )
    return pa.ListArray.from_arrays(offsets, np.frombuffer(data, dtype, offsets[-1]))


def _assign_cliques(
    nodes: DataFrame, element_type: str, config: CosineConfig
) -> DataFrame:
    """Assign each node's ``clique``, identified by a bucket id. The materialised result replaces ``nodes``.

    A node's candidate clique is the largest bucket it probes in any table, as that bucket holds its whole group of
    near-duplicates. The centroid is the mean direction of all candidates for the same bucket.
    """
    node_buckets = nodes.selectExpr("node", "width", "explode(buckets) as bucket")
    skewed_buckets = materialize_with_stats(
        node_buckets.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(F.col("count") > config.block)
    )
    if not skewed_buckets.count:
        return nodes
    largest_buckets = lookup_join(
        node_buckets, skewed_buckets, _BUCKET_KEYS, "node"
    ).groupBy("node")
    largest_buckets = largest_buckets.agg(
        F.expr("max(struct(count, bucket)).bucket as bucket")
    )
    candidates = nodes.select("node", "width", "vector", "norm").join(
        largest_buckets, "node"
    )
    candidates = with_kernel_columns(
        candidates,
        "vector",
        lambda packed: [_unpack_arrays(packed, element_type)],
        f"vector array<{element_type}>",
    )
    candidates = materialize(candidates, as_table=True)

    by_dimension = candidates.selectExpr(
        *_BUCKET_KEYS, "norm", "posexplode(vector)"
    ).groupBy(*_BUCKET_KEYS, "pos")
    centroids = by_dimension.agg(F.expr("sum(col / norm) as total")).groupBy(
        *_BUCKET_KEYS
    )
    centroids = centroids.agg(
        F.expr("sort_array(collect_list(struct(pos, total))).total as centre"),
        F.expr("sqrt(sum(total * total)) as centre_norm"),
    )
    dot_product = F.expr(
        "aggregate(zip_with(vector, centre, (x, y) -> x * y), 0d, (total, term) -> total + term)"
    )
    half_angle_cosine = ((1 + config.cosine) / 2) ** 0.5 + _ROUNDING_TOLERANCE
    members = lookup_join(candidates, centroids, _BUCKET_KEYS, "node").filter(
        dot_product > half_angle_cosine * F.expr("norm * centre_norm")
    )
    assigned = nodes.drop("clique").join(
        members.selectExpr("node", "bucket as clique").hint("merge"), "node", "left"
    )
    assigned = materialize(assigned.fillna(_NO_CLIQUE, ["clique"]), as_table=True)
    release(nodes, candidates)
    return assigned


def _count_clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(F.col("clique") != _NO_CLIQUE).select(
        "node", "width", "clique", "copies"
    )
    cliques = members.groupBy("width", "clique").agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("total")
    )
    return lookup_join(members, cliques, ["width", "clique"], "node").selectExpr(
        "node", "anchor", "total - copies as links"
    )


def _split_skewed_buckets(nodes: DataFrame, block_size: int) -> DataFrame:
    """Assign a range of blocks to each clique in a skewed bucket, and to the bucket's remaining nodes.

    Each range starts at ``first`` and spans ``pieces`` of the bucket's ``blocks``.
    """
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    return (
        nodes.selectExpr("width", "clique", "explode(buckets) as bucket")
        .groupBy(*_BUCKET_KEYS, "clique")
        .agg(
            F.count("*").alias("count"),
            F.ceil(F.count("*") / block_size).cast("int").alias("pieces"),
        )
        .withColumns(
            {
                "count": F.sum("count").over(bucket_window),
                "blocks": F.sum("pieces").over(bucket_window),
            }
        )
        .withColumn(
            "first",
            F.sum("pieces").over(bucket_window.orderBy("clique")) - F.col("pieces"),
        )
        .filter(F.col("count") > block_size)
        .drop("count")
    )


def _count_links_in_table(
    table_index: int,
    nodes: DataFrame,
    blocks: MaterializedTable,
    element_type: str,
    config: CosineConfig,
) -> DataFrame:
    """Count links for pairs that first collide in this LSH table. Nodes are compared with all blocks but their clique's."""
    num_probes = config.probes
    node_buckets = nodes.selectExpr(
        *("node", "width", "clique", "copies", "vector", "norm"),
        f"slice(buckets, 1, {(table_index + 1) * num_probes}) as probed",
        f"explode(slice(buckets, {table_index * num_probes + 1}, {num_probes})) as bucket",
    )
    tile_assignments = (
        lookup_join(node_buckets, blocks, [*_BUCKET_KEYS, "clique"], "node", "left")
        .withColumn("skipped", F.expr(f"if(clique = {_NO_CLIQUE}, 0, nvl(pieces, 0))"))
        .fillna({"first": 0, "pieces": 1, "blocks": 1})
        .withColumn("own", F.expr("first + pmod(xxhash64(node), pieces)"))
        .selectExpr("*", "posexplode(array_repeat(true, int(blocks - skipped)))")
        .withColumn("other", F.expr("(first + skipped + pos) % blocks"))
        .withColumn("tile", F.expr("least(own, other) * blocks + greatest(own, other)"))
        .selectExpr(*node_buckets.columns, "tile", "tinyint(sign(own - other)) as side")
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for link_sums in batched(
            (
                _verify_tile_links(tile, config)
                for tile in _iter_tiles(batches, element_type)
            ),
            _TILES_PER_BATCH,
        ):
            yield pa.record_batch(list(np.hstack(link_sums)), names=LINK_SUM_COLUMNS)

    return (
        tile_assignments.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(verify_partition, LINK_SUMS_SCHEMA)
    )


def _iter_tiles(
    batches: Iterable[pa.RecordBatch], element_type: str
) -> Iterator[np.ndarray]:
    """Yield the records of each tile. Batches must be sorted by tile; a tile may span several batches."""
    records_by_width = (
        _to_structured_array(chunk, element_type)
        for batch in batches
        for chunk in _split_on_key_change(batch, ["width"])
    )
    chunks = (
        chunk
        for records in records_by_width
        for chunk in _split_on_key_change(records, _TILE_KEYS)
    )
    for _, (first, *rest) in groupby(
        chunks, key=lambda chunk: [chunk[name][0] for name in _TILE_KEYS]
    ):
        yield np.concatenate([first, *rest]) if rest else first


def _split_on_key_change(
    rows: pa.RecordBatch | np.ndarray, key_columns: Sequence[str]
) -> list:
    """Split ``rows`` wherever any of the ``key_columns`` changes. Key values must be non-negative."""
    starts = np.flatnonzero(
        np.any([np.diff(rows[name], prepend=-1) for name in key_columns], axis=0)
    )
    return [rows[start:end] for start, end in pairwise([*starts.tolist(), len(rows)])]


def _to_structured_array(batch: pa.RecordBatch, element_type: str) -> np.ndarray:
    """Convert a batch of equal-width vectors to a structured array, adding the float32 unit vector as ``unit``."""
    columns = {
        name: batch[name].to_numpy()
        for name in (*_TILE_KEYS, "side", "node", "clique", "copies", "norm")
    }
    for name, list_array in (
        ("probed", batch["probed"]),
        ("vector", _unpack_arrays(batch["vector"], element_type)),
    ):
        columns[name] = list_array.flatten().to_numpy().reshape(len(batch), -1)
    columns["unit"] = np.float32(columns["vector"] / columns["norm"][:, None])
    record_dtype = np.dtype(
        [(name, values.dtype, values.shape[1:]) for name, values in columns.items()],
        align=True,
    )
    records = np.empty(len(batch), record_dtype)
    for name, values in columns.items():
        records[name] = values
    return records


def _verify_tile_links(tile: np.ndarray, config: CosineConfig) -> np.ndarray:
    """Verify and sum each node's links between sides -1 and 1 of a tile, or within side 0."""
    left, right = _prefilter_candidates(tile, config.cosine)
    if not len(left):
        return np.empty((3, 0), np.int64)

    dot_products = left["vector"].astype(float) @ right["vector"].astype(float).T
    linked = dot_products / np.outer(left["norm"], right["norm"]) >= config.cosine
    linked &= (left["node"][:, None] < right["node"]) | (right["side"] > 0)
    linked &= (left["clique"][:, None] != right["clique"]) | (
        right["clique"] == _NO_CLIQUE
    )
    linked = _filter_first_collisions(linked, left, right, config.probes)

    left_anchors, right_anchors = anchors(linked, left["node"], right["node"])
    left_sums = [left["node"], left_anchors, linked @ right["copies"]]
    link_sums = np.hstack(
        [left_sums, [right["node"], right_anchors, left["copies"] @ linked]]
    )
    return link_sums[:, link_sums[2] > 0]


def _prefilter_candidates(
    tile: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's records that pass a float32 similarity check, allowing twice the worst-case rounding error."""
    sides = tile["side"]
    tolerance = (int(tile["width"][0]) + 3) * _FLOAT32_EPSILON
    left, right = (tile[sides < 0], tile[sides > 0]) if sides[0] else (tile, tile)
    is_candidate = left["unit"] @ right["unit"].T.copy() >= threshold - tolerance
    if not sides[0]:
        np.fill_diagonal(is_candidate, False)
    return left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]


def _filter_first_collisions(
    linked: np.ndarray, left: np.ndarray, right: np.ndarray, num_probes: int
) -> np.ndarray:
    """Keep only the ``linked`` pairs that do not collide in any bucket before the current one."""
    rows, columns = np.nonzero(linked)
    earlier_buckets = np.where(
        left["probed"] < left["bucket"][:, None], left["probed"], -1
    )
    for start in range(0, earlier_buckets.shape[1], num_probes):
        left_buckets = earlier_buckets[rows, start : start + num_probes]
        right_buckets = right["probed"][columns, start : start + num_probes]
        no_collision = (left_buckets[:, :, None] != right_buckets[:, None]).all(
            axis=(1, 2)
        )
        rows = rows[no_collision]
        columns = columns[no_collision]
        if not len(rows):
            break
    first_collisions = np.zeros_like(linked)
    first_collisions[rows, columns] = True
    return first_collisions
