"""Vectorised tokenisation and hashing for batches of text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd integer nearest to 2^64 divided by the golden ratio; multiplying by it mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, so that expensive operations run once per distinct word.

    Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        return segment_sums(np.asarray(vocab_values)[self.codes], self.bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts on ASCII whitespace. A null text yields no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return dictionary_encode_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def dictionary_encode_lists(lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode lists of arbitrary strings, such as lines, treating each string as a token."""
    encoded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integer ``values``. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    return reduce(
        mixed,
        (hashes[shift : shift + num_windows] for shift in range(window_size)),
        np.zeros(num_windows, np.uint64),
    )


def mixed(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence hash in ``hashes`` with the corresponding value in ``following``."""
    combined = (hashes * _HASH_MULTIPLIER + following) * _HASH_MULTIPLIER
    combined ^= combined >> np.uint64(32)
    return combined
