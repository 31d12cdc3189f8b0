"""Cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

Each vector is randomly rotated and hashed to the nearest vertex of the cross-polytope, given by the index and sign of
its largest-magnitude coordinate. The rotation is three rounds of random sign flips and a fast Hadamard transform. A
bucket combines one vertex from each of several polytopes, and each vector probes its few nearest buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log, log2

import numpy as np

# A full polytope has 64 axes and therefore 2^7 vertices.
AXES, _CORNER_BITS = 64, 7
# Bucket ids store the table index from this bit upwards, so buckets of earlier tables have smaller ids.
_TABLE_SHIFT = 48
_NUM_TRIALS = 4000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``tables`` independent hash tables of ``2^bits`` buckets and ``probes`` probes per table."""

    bits: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def reaching(
        cls,
        recall: float,
        cosine: float,
        min_buckets: float,
        probes: int,
        seed: int = 0,
    ) -> CrossPolytopeLSH:
        """Create an LSH with enough tables that a pair with similarity ``cosine`` collides with probability ``recall``.

        Each table has at least ``min_buckets`` buckets. The collision probability in one table depends only on the
        angle, so it is estimated from random pairs.
        """
        single_table = cls(
            max(ceil(log2(max(min_buckets, 1))), _CORNER_BITS), 1, probes, seed
        )
        vectors, normals = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(_NUM_TRIALS, AXES, 2))
        ).Q.transpose(2, 0, 1)
        neighbours = cosine * vectors + (1 - cosine**2) ** 0.5 * normals
        collided = (
            single_table.buckets(vectors)[:, :, None]
            == single_table.buckets(neighbours)[:, None]
        ).any(axis=(1, 2))
        return replace(
            single_table,
            tables=ceil(
                log(1 - recall) / log(1 - (collided.sum() + 1) / (_NUM_TRIALS + 2))
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids probed by each row of ``vectors`` in ascending order, ``probes`` per table."""
        num_full_polytopes, remaining_bits = divmod(self.bits, _CORNER_BITS)
        dims = [AXES] * num_full_polytopes + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        rotations = _iter_random_rotations(vectors, np.random.default_rng(self.seed))
        probed = (
            _nearest_vertices([next(rotations)[:n].T for n in dims], self.probes)
            for _ in range(self.tables)
        )
        return np.hstack(
            [
                table << _TABLE_SHIFT | bucket_ids
                for table, bucket_ids in enumerate(probed)
            ]
        )


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Hadamard transform to each column in ``n log n`` additions. ``n`` must be a power of two."""
    columns = np.multiply(columns, len(columns) ** -0.5, order="C")
    for level in range(len(columns).bit_length() - 1):
        low, high = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        low[:], high[:] = low + high, low - high
    return columns


def _iter_random_rotations(
    vectors: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield an infinite stream of blocks of ``AXES`` rotated coordinates, with one column per vector.

    For high-dimensional vectors, each rotation yields several blocks.
    """
    padded_dim = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
    rotated = np.pad(
        vectors.T.astype(np.float32), ((0, padded_dim - vectors.shape[1]), (0, 0))
    )
    while True:
        for signs in rng.choice(np.float32([-1, 1]), (3, padded_dim, 1)):
            rotated = hadamard_transform(signs * rotated)
        yield from np.split(rotated, padded_dim // AXES)


def _nearest_vertices(polytopes: list[np.ndarray], probes: int) -> np.ndarray:
    """Return each vector's top ``probes`` bucket ids (one vertex per polytope), selected by summed inner product."""
    num_vectors = len(polytopes[0])
    scores = np.zeros((num_vectors, 1), np.float32)
    bucket_ids = np.zeros((num_vectors, 1), np.int64)
    for coordinates in polytopes:
        top_axes = np.argsort(np.abs(coordinates), axis=1)[:, -probes:]
        projections = np.take_along_axis(coordinates, top_axes, axis=1)
        scores = (scores[:, :, None] + np.abs(projections)[:, None]).reshape(
            num_vectors, -1
        )
        vertices = 2 * top_axes + (projections < 0)
        bucket_ids = (
            2 * coordinates.shape[1] * bucket_ids[:, :, None] + vertices[:, None]
        ).reshape(num_vectors, -1)
        top_k = np.argsort(scores, axis=1)[:, -probes:]
        scores = np.take_along_axis(scores, top_k, axis=1)
        bucket_ids = np.take_along_axis(bucket_ids, top_k, axis=1)
    return np.sort(bucket_ids, axis=1)
