"""Encoding and decoding with a SentencePiece BPE model, using a table of the last token of each prefix.

A token list is the encoding of its text if and only if every adjacent pair is the encoding of its own text. Each prefix
therefore has exactly one possible last token: among the tokens ending there, found with an Aho-Corasick automaton, the
one that is compatible with the last token of the preceding prefix. Backtracking through this table from the end gives
the encoding in linear time (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).

The SentencePiece library is only used to load the model file on the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gleanery.llm.chunks import TOKEN_IDS_TYPE, ChunkCache
from gleanery.llm.frames import with_kernel_columns
from gleanery.llm.words import lengths_to_offsets

SPACE_MARKER = "▁"

_PROBE_TEXT = (
    "  Ｆull-width ﬁrst,\tthen   12 unaffordable hippopotamuses \U0001f99b <s>\n "
)
_MAX_CACHED_PAIRS = 1 << 18
_SLICE_SIZE = 2 << 20


@dataclass(frozen=True)
class PieceModel:
    """``pieces`` maps each regular piece to its id and score; ``surfaces`` holds the decoded bytes of each id."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalisation beyond escaping spaces; reject any other model."""
    processor = SentencePieceProcessor(model_file=path)
    pieces, byte_ids, surfaces = {}, {}, []
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids[surfaces[-1]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
            pieces[piece.replace(SPACE_MARKER, " ")] = (
                piece_id,
                processor.get_score(piece_id),
            )
    model = PieceModel(pieces, [byte_ids[byte] for byte in sorted(byte_ids)], surfaces)
    if (
        len(byte_ids) < 256
        or any(
            " " in piece.lstrip(" ") or processor.is_unused(piece_id)
            for piece, (piece_id, _) in pieces.items()
        )
        or PieceEncoder(model).encode(pa.array([_PROBE_TEXT])).to_pylist()
        != [processor.encode(_PROBE_TEXT)]
    ):
        raise ValueError(
            f"{path} is not a merge model with byte fallback and without normalisation"
        )
    return model


def with_piece_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text`` without BOS or EOS. Null and empty texts give an empty list.

    Like ``with_decoded`` and ``with_round_trip``, this runs row by row without a shuffle. An existing column with the
    same name is replaced, and empty input produces empty output.
    """
    encoder = PieceEncoder(model)
    return with_kernel_columns(
        docs,
        "text",
        lambda texts: [encoder.encode(texts)],
        "ids array<int>",
        _SLICE_SIZE,
    )


def with_decoded(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of ``ids``. A null list is treated as empty; null or out-of-range ids are an error."""
    decoder = PieceDecoder(model)
    return with_kernel_columns(
        df, "ids", lambda ids: [decoder.decode(ids)], "decoded string", _SLICE_SIZE
    )


def with_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add both ``ids`` and the text ``decoded`` from them, in a single pass through the Python worker."""
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = encoder.encode(texts)
        return ids, decoder.decode(ids)

    return with_kernel_columns(
        docs, "text", encode_and_decode, "ids array<int>, decoded string", _SLICE_SIZE
    )


class PieceEncoder:
    """BPE encoder with bounded caches. The automaton is built lazily, inside the task."""

    def __init__(self, model: PieceModel):
        self._pieces = model.pieces
        self._byte_ids = model.byte_ids
        self._automaton = None
        self._chunks = ChunkCache()
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each word separately with its leading spaces, as no piece has a space after a non-space character."""
        normalised = pc.replace_substring(texts.fill_null(""), SPACE_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(normalised, ""),
            normalised,
            pc.binary_replace_slice(normalised, 0, 0, " "),
        )
        return self._chunks.ids(prefixed, word_starts, self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for piece in self._pieces:
                if len(piece) > 1:
                    self._automaton.add_word(piece, piece)
            self._automaton.make_automaton()
        return pa.array(
            [self._recovered(self._last_tokens(word)) for word in words], TOKEN_IDS_TYPE
        )

    def _last_tokens(self, text: str) -> list[str]:
        """Return the last token of each prefix, which is its last character if no longer match is compatible."""
        last_tokens = list(text)
        pair_cache = self._pairs
        resolved_end = -1
        for end, token in self._automaton.iter(text):
            if end > resolved_end:
                pair = (
                    last_tokens[end - len(token)] if end >= len(token) else "",
                    token,
                )
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair] = self._compatible(*pair)
                if is_compatible:
                    last_tokens[end], resolved_end = token, end
        return last_tokens

    def _recovered(self, last_tokens: list[str]) -> list[int]:
        ids, end = [], len(last_tokens)
        while end:
            token = last_tokens[end - 1]
            end -= len(token)
            if entry := self._pieces.get(token):
                ids.append(entry[0])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(token.encode()))
        return ids[::-1]

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` gives the same two tokens. ``left`` is empty at the start.

        Each side merges as it would in isolation, highest score first and leftmost on a tie, unless at some stage the
        best merge is between the two symbols adjacent to the token boundary.
        """
        left_history = self._history(left)
        right_history = self._history(right)
        if right_history[-1][0] != right:
            return False
        i = j = 0
        while left:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_merge = self._pieces.get(tail + head)
            if (
                boundary_merge
                and boundary_merge[1] > left_score
                and boundary_merge[1] >= right_score
            ):
                return False
            if left_score == right_score == -inf:
                break
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return True

    def _history(self, token: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each stage of merging a token's characters."""
        if len(token) < 2:
            return [(token, token, -inf)]
        if token not in self._histories:
            symbols, stages, best_score = list(token), [], 0.0
            while best_score > -inf:
                scores = [
                    self._pieces.get(a + b, (0, -inf))[1]
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=-inf)
                stages.append((symbols[0], symbols[-1], best_score))
                if best_score > -inf:
                    index = scores.index(best_score)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[token] = stages
        return self._histories[token]


class PieceDecoder:
    """Decoder that drops control ids and the leading space added by encoding. Invalid UTF-8 bytes become U+FFFD."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._opens_word = np.zeros(len(model.surfaces), bool)
        self._opens_word[
            [
                piece_id
                for piece, (piece_id, _) in model.pieces.items()
                if piece.startswith(" ")
            ]
        ] = True

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        surfaces = self._surfaces.take(ids)
        is_control = self._is_control[ids]

        # A control id terminates a byte sequence, so the spans between control ids are decoded separately.
        span_offsets = np.union1d(offsets, np.flatnonzero(is_control))
        span_bytes = pc.binary_join(
            pa.ListArray.from_arrays(span_offsets, surfaces), b""
        )
        span_texts = pa.array(
            [_decode_utf8_lossy(raw) for raw in span_bytes.to_pylist()], pa.string()
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(span_offsets, offsets), span_texts
            ),
            "",
        )

        non_control = np.flatnonzero(np.append(~is_control, True))
        has_leading_space = np.append(self._opens_word[ids], False)[
            non_control[np.searchsorted(non_control, offsets[:-1])]
        ]
        return pc.if_else(
            pa.array(has_leading_space), pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )


def word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a run of spaces. No piece spans such a boundary."""
    is_space = content == ord(" ")
    return is_space & ~np.roll(is_space, 1)


def _decode_utf8_lossy(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
