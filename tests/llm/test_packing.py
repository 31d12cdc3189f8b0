"""Tests for sequence packing, checked against token ids from the tokenizers library."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gleanery.llm.corpus import BYTE_TOKENIZER, get_tokenizer_path
from gleanery.llm.packing import PackingConfig, assemble_sequences, pack_documents
from gleanery.session import overridden
from tests.llm.examples import documents, edge_case_documents
from tests.support import physical_plan, rows_of, values

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1f",
    "'s",
    "'",
    "a",
    "Word",
    "12",
    "€",
    "«",
    "!?",
]
TEXT_FRAGMENTS += [".\n", "<|endoftext|>"]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_packed(pieces, docs, sequence_length):
    """Assert that the pieces, ordered by position, fill the sequences without gaps and reconstruct every document."""
    actual, position = [], 0
    for piece in sorted(
        rows_of(pieces), key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert (
            0
            < piece["length"]
            == len(unpack_token_ids(piece["ids"]))
            <= sequence_length - piece["offset"]
        )
        if piece["start"] == 0:
            actual.append((piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["doc_id"], piece["start"]) == (actual[-1][0], len(actual[-1][2]))
        actual[-1][2].extend(unpack_token_ids(piece["ids"]))
        position += piece["length"]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    encoded = [
        (row["doc_id"], tokenizer.encode(row["text"] or "", add_special_tokens=False))
        for row in rows_of(docs)
    ]
    assert sorted(actual, key=repr) == sorted(
        ((key, len(enc) + 1, [*enc.ids, 1]) for key, enc in encoded), key=repr
    )


@pytest.mark.parametrize("size", [1, 16])
def test_every_token_is_packed_exactly_once(spark, size, either_join):
    rng = Random(16)
    docs = documents(
        spark, ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 23)) for n in range(900)], 5
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_packed(
            pack_documents(
                docs, PackingConfig(get_tokenizer_path(BYTE_TOKENIZER), size)
            ),
            docs,
            size,
        )


def test_sequences_are_padded_and_record_document_boundaries(spark):
    config = PackingConfig(
        get_tokenizer_path(BYTE_TOKENIZER), sequence_length=4, pad_id=70_000
    )
    docs = documents(spark, ["a b", None, "a b a b"], 1).sortWithinPartitions("doc_id")
    sequences = values(assemble_sequences(pack_documents(docs, config), config))
    assert [unpack_token_ids(ids) for _, ids, _ in sequences] == [
        [64, 275, 1, 1],
        [64, 275, 257, 275],
        [1, *[70_000] * 3],
    ]
    assert [
        [tuple(record.values()) for record in boundaries]
        for _, _, boundaries in sequences
    ] == [
        [(0, 3, 0, 0), (3, 1, 1, 0)],
        [(0, 4, 2, 0)],
        [(0, 1, 2, 4)],
    ]


def test_handles_edge_cases_and_empty_input(spark):
    config = PackingConfig(get_tokenizer_path(BYTE_TOKENIZER))
    docs = edge_case_documents(spark, "ids", "part", "offset", "first")
    pieces = pack_documents(docs, config)
    assert_packed(pieces, docs, 2048)
    assert "Python" not in physical_plan(pieces)
    empty_pieces = pack_documents(documents(spark, []), config)
    assert (
        rows_of(empty_pieces) == rows_of(assemble_sequences(empty_pieces, config)) == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), PackingConfig(get_tokenizer_path("word_bpe_49k.json"))
        )
