"""Cached tokenisation. Texts are split at boundaries that no token crosses, and most of the resulting chunks recur."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

SplitFn = Callable[[np.ndarray], np.ndarray]
EncodeFn = Callable[[list[str]], pa.ListArray]

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class ChunkCache:
    """Caches the token ids of each distinct chunk. The cache is cleared when it exceeds ``capacity`` bytes."""

    def __init__(self, capacity: int = 32 << 20):
        self._capacity = capacity
        self._forget()

    def ids(
        self, texts: pa.Array, split_fn: SplitFn, encode_fn: EncodeFn
    ) -> pa.ListArray:
        """Return the token ids of non-null ``texts``. ``split_fn`` flags each UTF-8 byte that starts a chunk."""
        chunks, text_offsets = _split_into_chunks(texts.cast(pa.string()), split_fn)
        if self._chunks.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, encode_fn(self._chunks[num_cached:].to_pylist())]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.string()), pa.array(
            [], TOKEN_IDS_TYPE
        )


def _split_into_chunks(
    texts: pa.StringArray, split_fn: SplitFn
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the chunks as a zero-copy view of ``texts``, and the index of each text's first chunk."""
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = content[int(offsets[0]) : int(offsets[-1])]
    offsets = offsets - offsets[0]
    is_chunk_start = np.append(split_fn(np.frombuffer(content, np.uint8)), True)
    # Never split at a text's last byte: the lookahead byte belongs to the next text and must not affect the result.
    is_chunk_start[offsets - 1] = False
    is_chunk_start[offsets] = True
    starts = np.flatnonzero(is_chunk_start).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), content
    ), np.searchsorted(starts, offsets)
