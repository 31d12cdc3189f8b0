"""Word shingle sets for the Jaccard similarity join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from gleanery.llm.frames import with_kernel_columns
from gleanery.llm.words import (
    lengths_to_offsets,
    split_words,
    hash_strings,
    rolling_hashes,
)


def with_shingles(
    docs: DataFrame, width: int, prefix_fraction: float = 1.0
) -> DataFrame:
    """Add the ``size``, 128-bit ``digest`` and sorted ``tokens`` of each text's shingle set.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle, and a text with no
    words yields none. Tokens are 64-bit shingle hashes, so the collision probability for two sets of 100,000 is below
    one in a billion. If ``prefix_fraction`` is below 1, ``tokens`` is truncated to that fraction of the set plus one
    token, keeping the lowest hashes.
    """

    def shingle_batch(texts: pa.Array) -> tuple[list, list, pa.Array]:
        sets = compute_shingle_sets(texts, width)
        prefixes = [
            tokens[: int(np.ceil(prefix_fraction * len(tokens))) + 1] for tokens in sets
        ]
        token_lists = pa.ListArray.from_arrays(
            lengths_to_offsets([len(tokens) for tokens in prefixes]),
            np.concatenate(prefixes),
        )
        return (
            [len(tokens) for tokens in sets],
            [xxhash.xxh3_128_digest(tokens) for tokens in sets],
            token_lists,
        )

    return with_kernel_columns(
        docs, "text", shingle_batch, "size bigint, digest binary, tokens array<bigint>"
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's single window does not extend into the next text.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = rolling_hashes(padded, width).view(np.int64)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _deduplicate_sorted(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
