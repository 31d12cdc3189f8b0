"""Align two tokenisations of the same text, as needed to map a model's outputs to another vocabulary.

Token boundaries shared by both tokenisations split the text into *groups*, and every token on one side is *linked* to
every token on the other side in its group. Both tokenizers encode the whole text first. A shared boundary where both
tokens start with a space is an *anchor*, and the anchors split the ids into windows of about one word. Most windows
recur, so each is aligned once and cached by its ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gleanery.llm.chunks import TOKEN_IDS_TYPE, ChunkCache
from gleanery.llm.frames import with_kernel_columns
from gleanery.llm.pieces import SPACE_MARKER, load_piece_model, word_starts
from gleanery.llm.words import lengths_to_offsets, segment_sums

# An id pair is packed into one integer: the first id in the high bits, the second in this many low bits.
ID_BITS = 20

_ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
_SLICE_SIZE = 2 << 20
_MAX_CACHE_BYTES = 32 << 20


class Encoder(Protocol):
    """Encodes texts that start with a space. ``surfaces`` maps each token id to its bytes."""

    surfaces: Sequence[bytes]

    def encode(self, texts: pa.Array) -> pa.ListArray: ...


class SentencePieceAdapter:
    """Adapts a SentencePiece BPE model to ``Encoder``. The model's dummy prefix replaces the text's leading space."""

    def __init__(self, path: str):
        self.surfaces = load_piece_model(path).surfaces
        self._library = SentencePieceProcessor(model_file=path)
        self._chunks = ChunkCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._chunks.ids(
            pc.replace_substring(texts, SPACE_MARKER, " "),
            word_starts,
            self._encode_words,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.array(
            (
                self._library.encode([word[1:] for word in words], num_threads=1)
                if words
                else []
            ),
            TOKEN_IDS_TYPE,
        )


def with_alignments(docs: DataFrame, first: Encoder, second: Encoder) -> DataFrame:
    """Add columns that align the two encodings of the full ``text``, prefixed with a space. Needs no shuffle.

    ``n_a`` and ``n_b`` are the token counts from ``first`` and ``second``; ``n_groups`` and ``n_links`` count the
    groups and links. ``groups`` serialises the ids, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` lists the distinct linked
    id pairs in ascending order, and ``times`` holds the link count of each pair.

    A text that is null, empty, or does not round-trip through both tokenizers has no tokens: its counts are 0 and the
    other columns are empty. Identical texts get identical results, existing columns with the same names are replaced,
    and empty input gives empty output.
    """
    return with_kernel_columns(
        docs, "text", Aligner(first, second), _ALIGNMENT_SCHEMA, _SLICE_SIZE
    )


class _Vocabulary(NamedTuple):
    """Lookup arrays indexed by token id: bytes, byte length, leading-space flag, and the id as a string."""

    surfaces: pa.Array
    sizes: np.ndarray
    marked: np.ndarray
    names: pa.Array

    @classmethod
    def of(cls, encoder: Encoder) -> _Vocabulary:
        surfaces = pa.array(encoder.surfaces, pa.binary())
        if len(surfaces) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have {1 << ID_BITS} ids at most")
        sizes = np.asarray(pc.binary_length(surfaces))
        starts_with_space = np.asarray(pc.starts_with(surfaces, " "))
        return cls(
            surfaces,
            sizes,
            starts_with_space,
            pa.array(np.arange(len(surfaces))).cast(pa.string()),
        )

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        return pc.equal(
            _join_strings(self.surfaces.take(ids.values), ids.offsets, b""),
            texts.cast(pa.binary()),
        )


class Aligner:
    """Computes the ``with_alignments`` columns for a batch of texts, using a bounded cache of aligned windows."""

    def __init__(
        self, first: Encoder, second: Encoder, remembered_bytes: int = _MAX_CACHE_BYTES
    ):
        self._encoders = (first, second)
        self._capacity = remembered_bytes
        self._keys, self._aligned = [], []

    def __call__(self, texts: pa.Array) -> tuple:
        encodings = self._verified_ids(texts.cast(pa.string()))
        windows = self._windows(encodings)
        window_offsets = np.searchsorted(windows[0].offsets, encodings[0].offsets)
        n_groups, groups, pairs, counts = self._recalled(windows).flatten()
        link_offsets = pairs.offsets.to_numpy()[window_offsets]
        return (
            *(pc.list_value_length(ids) for ids in encodings),
            segment_sums(n_groups.to_numpy(), window_offsets),
            segment_sums(counts.values.to_numpy(), link_offsets),
            _join_strings(groups, window_offsets, ";"),
            *_sum_by_key(
                pairs.values.to_numpy(), counts.values.to_numpy(), link_offsets
            ),
        )

    @cached_property
    def _vocabularies(self) -> list[_Vocabulary]:
        return [_Vocabulary.of(encoder) for encoder in self._encoders]

    def _verified_ids(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each encoder's token ids, left empty for texts that do not round-trip through both."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        ).fill_null("")
        encodings = [encoder.encode(prefixed) for encoder in self._encoders]
        is_valid = np.asarray(
            pc.and_(
                *(
                    vocab.spells(ids, prefixed)
                    for vocab, ids in zip(self._vocabularies, encodings)
                )
            )
        )
        return [
            _to_list_array(
                ids.filter(is_valid).flatten(),
                lengths_to_offsets(np.diff(ids.offsets) * is_valid),
            )
            for ids in encodings
        ]

    def _windows(self, encodings: list[pa.ListArray]) -> list[pa.ListArray]:
        """Split both encodings into windows at the anchors. Every text starts with an anchor."""
        space_masks = [
            vocab.marked[ids.values]
            for vocab, ids in zip(self._vocabularies, encodings)
        ]
        return [
            _to_list_array(ids.values, anchors)
            for ids, anchors in zip(
                encodings, self._shared_starts(encodings, space_masks)
            )
        ]

    def _shared_starts(
        self, encodings: list[pa.ListArray], masks: Sequence = (True, True)
    ) -> list[np.ndarray]:
        """Return each encoding's indices of tokens that start at a shared byte offset, followed by its end index.

        Only tokens selected by ``masks`` are considered.
        """
        byte_offsets = [
            lengths_to_offsets(vocab.sizes[ids.values])
            for vocab, ids in zip(self._vocabularies, encodings)
        ]
        start_counts = np.zeros(byte_offsets[0][-1] + 1, np.uint8)
        for starts, mask in zip(byte_offsets, masks):
            start_counts[starts[:-1]] += mask
        start_counts[-1] = len(encodings)
        return [
            np.flatnonzero(start_counts[starts] == len(encodings))
            for starts in byte_offsets
        ]

    def _recalled(self, windows: list[pa.ListArray]) -> pa.StructArray:
        """Return the alignment of each window, computing it only on a cache miss."""
        if sum(array.nbytes for array in self._keys + self._aligned) > self._capacity:
            self._keys, self._aligned = [], []
        num_cached = sum(map(len, self._keys))
        # No token id is -1, so its four bytes are a safe separator between the two encodings.
        keys = pc.binary_join_element_wise(*map(_to_binary_array, windows), b"\xff" * 4)
        dict_encoded = pa.concat_arrays([*self._keys, keys]).dictionary_encode()
        cache_indices = dict_encoded.indices[num_cached:]
        window_index_by_key = np.empty(len(dict_encoded.dictionary), np.int64)
        window_index_by_key[cache_indices] = np.arange(len(cache_indices))
        new_alignments = self._align(
            [ids.take(window_index_by_key[num_cached:]) for ids in windows]
        )
        self._keys, self._aligned = [dict_encoded.dictionary], [
            pa.concat_arrays([*self._aligned, new_alignments])
        ]
        return self._aligned[0].take(cache_indices)

    def _align(self, windows: list[pa.ListArray]) -> pa.StructArray:
        """Compute each window's group count, serialised groups, and linked id pairs with their counts."""
        group_starts = self._shared_starts(windows)
        group_offsets = np.searchsorted(group_starts[0], windows[0].offsets)
        id_strings = (
            vocab.names.take(ids.values)
            for vocab, ids in zip(self._vocabularies, windows)
        )
        joined_ids = (
            _join_strings(strings, starts, ",")
            for strings, starts in zip(id_strings, group_starts)
        )
        groups = _join_strings(
            pc.binary_join_element_wise(*joined_ids, "|"), group_offsets, ";"
        )
        pairs, counts, link_offsets = _count_links(
            *(
                _to_list_array(ids.values, starts)
                for ids, starts in zip(windows, group_starts)
            )
        )
        columns = [
            np.diff(group_offsets),
            groups,
            _to_list_array(pairs, link_offsets[group_offsets]),
            _to_list_array(counts, link_offsets[group_offsets]),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_groups", "groups", "pairs", "times"]
        )


def _count_links(
    left_groups: pa.ListArray, right_groups: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the linked id pairs of all groups, their counts, and each group's offsets.

    Repeated ids are deduplicated before the cross product, and their counts are multiplied.
    """
    (left_ids, left_counts), (right_ids, right_counts) = (
        _sum_by_key(
            ids.values.to_numpy(),
            np.ones(len(ids.values), np.int64),
            ids.offsets.to_numpy(),
        )
        for ids in (left_groups, right_groups)
    )
    group_indices = left_ids.value_parent_indices()
    linked_ids = right_ids.take(group_indices)
    left_indices = linked_ids.value_parent_indices()
    pairs = (
        left_ids.values.to_numpy()[left_indices] << ID_BITS
        | linked_ids.values.to_numpy()
    )
    counts = (
        left_counts.values.to_numpy()[left_indices]
        * right_counts.take(group_indices).values.to_numpy()
    )
    return pairs, counts, linked_ids.offsets.to_numpy()[left_ids.offsets]


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the sorted distinct ``keys`` and their summed ``counts`` for each segment delimited by ``offsets``."""
    segment_prefixes = np.arange(len(offsets)) << 2 * ID_BITS
    packed_keys = segment_prefixes[:-1].repeat(np.diff(offsets)) | keys
    order = np.argsort(packed_keys)
    packed_keys = packed_keys[order]
    key_starts = np.flatnonzero(np.diff(packed_keys, prepend=-1))
    sums = segment_sums(counts[order], np.append(key_starts, len(packed_keys)))
    packed_keys = packed_keys[key_starts]
    output_offsets = np.searchsorted(packed_keys, segment_prefixes)
    return _to_list_array(
        packed_keys & (1 << 2 * ID_BITS) - 1, output_offsets
    ), _to_list_array(sums, output_offsets)


def _to_list_array(
    values: pa.Array | np.ndarray, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values)


def _join_strings(
    strings: pa.Array, offsets: pa.Array | np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(_to_list_array(strings, offsets), separator)


def _to_binary_array(ids: pa.ListArray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(4 * ids.offsets.to_numpy()),
        pa.py_buffer(ids.values.to_numpy()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)
