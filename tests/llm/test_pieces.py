"""Tests for encoding with the last-token table and for decoding, checked against the SentencePiece library."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gleanery.llm.chunks import TOKEN_IDS_TYPE, ChunkCache
from gleanery.llm.corpus import PIECE_MODEL, get_tokenizer_path
from gleanery.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    load_piece_model,
    with_decoded,
    with_piece_ids,
    with_round_trip,
)
from tests.llm.examples import documents, edge_case_documents
from tests.support import rows_of, values


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁\nab=-."), min_size=1))
def test_encoding_matches_sentencepiece_for_arbitrary_text(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_matches_sentencepiece_for_single_repeated_and_concatenated_pieces(
    library, model, encoder
):
    rng, pieces = Random(13), list(model.pieces)
    texts = [*pieces, *("".join(rng.choices(pieces, k=4)) for _ in range(5000))]
    texts += [
        char * count + suffix
        for char in " -=a."
        for count in range(70)
        for suffix in ("", "x", "the")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_handles_tied_scores_and_scores_out_of_merge_order():
    rng = Random(14)
    for _ in range(60):
        vocabulary = sorted(
            {
                " ",
                "a",
                "b",
                *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(14)),
            }
        )
        scores = {piece: rng.randint(0, 4) for piece in vocabulary}
        encoder = PieceEncoder(
            PieceModel(
                {piece: (n, scores[piece]) for n, piece in enumerate(vocabulary)},
                [],
                [],
            )
        )
        texts = ["".join(rng.choices("ab", k=25)) for _ in range(20)]
        for text, ids in zip(texts, encoder.encode(pa.array(texts)).to_pylist()):
            symbols = list(f" {text}")
            while merge_positions := [
                i
                for i in range(len(symbols) - 1)
                if symbols[i] + symbols[i + 1] in scores
            ]:
                best = max(
                    merge_positions, key=lambda i: scores[symbols[i] + symbols[i + 1]]
                )
                symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
            assert [vocabulary[token_id] for token_id in ids] == symbols


def test_decoding_matches_sentencepiece_for_arbitrary_ids(library, model):
    rng = Random(15)
    special_ids = [0, 1, 2, *(model.byte_ids[byte] for byte in "é€ ▁".encode())]
    special_ids += [model.pieces[spaces][0] for spaces in (" ", "  ")]
    id_lists = [
        rng.choices([*special_ids, *rng.sample(range(32_000), 6)], k=rng.randint(0, 7))
        for _ in range(3000)
    ]
    decoded = PieceDecoder(model).decode(pa.array([*id_lists, None], TOKEN_IDS_TYPE))
    assert decoded.to_pylist() == [library.decode(ids) for ids in [*id_lists, []]]


def test_chunk_cache_is_cleared_when_full():
    cache, cache_misses = ChunkCache(capacity=40), []

    def encode(chunks):
        cache_misses.extend(chunks)
        return pa.array([list(chunk.encode()) for chunk in chunks], TOKEN_IDS_TYPE)

    for text in ("a b b", "a b c", "a b"):
        assert cache.ids(
            pa.array([text]), lambda content: content == 32, encode
        ).to_pylist() == [list(text.encode())]
    assert cache_misses == ["a", " b", " c", "a", " b"]


def test_handles_edge_cases_and_empty_input(spark, library, model):
    docs = edge_case_documents(spark, "ids", "decoded")
    rows = rows_of(with_decoded(with_piece_ids(docs, model), model))
    assert len(rows) == docs.count() and values(with_round_trip(docs, model)) == values(
        rows
    )
    for row in rows:
        assert (row["ids"], row["decoded"]) == (
            library.encode(row["text"] or ""),
            library.decode(row["ids"]),
        )
    assert (
        rows_of(with_decoded(with_piece_ids(documents(spark, []), model), model)) == []
    )
    assert rows_of(with_round_trip(documents(spark, []), model)) == []
