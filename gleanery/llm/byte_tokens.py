"""Byte-level BPE encoding from a ``tokenizers`` JSON file, with a cache so each distinct word is encoded once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gleanery.llm.chunks import ChunkCache
from gleanery.llm.words import lengths_to_offsets

_PUNCTUATION = ".,;:!?"
# Character class implied by each UTF-8 byte. All non-ASCII whitespace starts with C2, E1, E2 or E3.
_UNSURE, _VISIBLE, _STOP, _LETTER = range(4)
_BYTE_CLASSES = np.full(256, _VISIBLE, np.uint8)
_BYTE_CLASSES[[*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_BYTE_CLASSES[list(_PUNCTUATION.encode())] = _STOP
_BYTE_CLASSES[list(ascii_letters.encode())] = _LETTER
_WORDS_PER_RUN = _RUNS_PER_CALL = 64
# Byte-level vocabularies map the bytes that are unprintable in Latin-1 to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        256,
    )
)


class ByteEncoder:
    """Byte-level BPE encoder. The file is read on the driver, and the tokenizer is built lazily in each task.

    With ``plain_specials``, special-token strings in the input are encoded as ordinary text, not as special tokens.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_specials = plain_specials
        _require_byte_level(json.loads(self._definition))
        self._chunks = ChunkCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text, without adding special tokens. A null text gives an empty list."""
        return self._chunks.ids(
            texts.fill_null(""), _find_safe_splits, self._encode_chunks
        )

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The bytes of each token, indexed by id."""
        bytes_by_id = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        for token, token_id in self._tokenizer.get_vocab().items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(_UNPRINTABLE_BYTES).encode(
                    "latin-1"
                )
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.array([len(surface) for surface in self.surfaces])

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Encode chunks in batches, then recover the chunk boundaries from the tokens' byte lengths."""
        batches = batched(_concat_chunks(chunks), _RUNS_PER_CALL)
        encodings = (
            encoding
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        chunk_offsets = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._sizes[ids]), chunk_offsets), ids
        )


def _find_safe_splits(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where a byte-level tokenizer always splits.

    These are before a space followed by a visible character, between a letter and punctuation, and before a letter
    that follows punctuation and a newline.
    """
    byte_classes = _BYTE_CLASSES.take(content)
    is_split = content == ord(" ")
    is_punctuation = byte_classes == _STOP
    is_letter = byte_classes == _LETTER
    is_split[:-1] &= byte_classes[1:] != _UNSURE
    is_split[1:] |= is_letter[:-1] & is_punctuation[1:]
    is_split[2:] |= is_punctuation[:-2] & (content[1:-1] == ord("\n")) & is_letter[2:]
    return is_split


def _concat_chunks(chunks: list[str]) -> Iterator[str]:
    """Concatenate adjacent chunks wherever the tokenizer is guaranteed to split them again."""
    start = 0
    for i, chunk in enumerate(chunks):
        if i - start >= _WORDS_PER_RUN or chunk[0] != " " or not chunk[1:2].strip():
            yield "".join(chunks[start:i])
            start = i
    yield "".join(chunks[start:])


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            set(token["content"]) & {" ", *_PUNCTUATION}
            or token["lstrip"]
            or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "this is no plain byte-level tokenizer, whose tokens never reach across words"
        )
