"""Tests for aligning two tokenizers, checked against a linear scan of the libraries' full-text encodings."""

from random import Random

import pyarrow as pa
import pytest

from gleanery.llm.alignment import (
    ID_BITS,
    Aligner,
    SentencePieceAdapter,
    with_alignments,
)
from gleanery.llm.byte_tokens import ByteEncoder
from gleanery.llm.corpus import BYTE_TOKENIZER, PIECE_MODEL, get_tokenizer_path
from gleanery.llm.link_counts import count_pairs, with_link_counts
from tests.llm import brute_force
from tests.llm.examples import documents, edge_case_documents, prose
from tests.support import rows_of, values

ALIGNMENT_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)
FRAGMENTS = [
    *"   \n\n\t\r.,'é\xa0 日🏠\0",
    "'s",
    "'ll",
    "the",
    "Un",
    "believ",
    "able",
    "2024",
    "<s>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def files():
    return get_tokenizer_path(BYTE_TOKENIZER), get_tokenizer_path(PIECE_MODEL)


@pytest.fixture
def encoders(files):
    return ByteEncoder(files[0], plain_specials=True), SentencePieceAdapter(files[1])


def make_random_texts(count):
    rng = Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)]


class PairTokenizer:
    """Stub tokenizer that splits a run of x into pairs, after a leading token that optionally includes one x."""

    surfaces = (b" ", b" x", b"xx", b"x")

    def __init__(self, n_leading_x):
        self._along = n_leading_x

    def encode(self, texts):
        splits = (divmod(len(text) - 1 - self._along, 2) for text in texts.to_pylist())
        return pa.array(
            [[self._along] + [2] * pairs + [3] * odd for pairs, odd in splits],
            pa.list_(pa.int32()),
        )


@pytest.mark.parametrize("shared_pairs", [10**6, 0], ids=["shared", "joined"])
def test_alignments_and_link_counts_match_brute_force(
    spark, files, encoders, shared_pairs, without_broadcasts
):
    texts = [*make_random_texts(1500), None, "a▁b", *[prose(Random(2))] * 2]
    actual = with_link_counts(
        with_alignments(documents(spark, texts), *encoders), shared_pairs
    )
    expected = brute_force.alignments(texts, *files)
    assert values(actual, "doc_id", *ALIGNMENT_COLUMNS) == [
        (doc_id, *row) for doc_id, row in enumerate(expected)
    ]


def test_windows_are_cached_and_eviction_does_not_change_results(encoders, monkeypatch):
    window_counts, align = [], Aligner._align
    monkeypatch.setattr(
        Aligner,
        "_align",
        lambda self, sides: window_counts.append(len(sides[0])) or align(self, sides),
    )
    aligner = Aligner(*encoders)
    for texts in (["to be or not to be", "be quick"], ["not so quick"]):
        aligner(pa.array(texts))
    assert window_counts == [5, 1]

    uncached = Aligner(*encoders, remembered_bytes=0)
    batch = pa.array(make_random_texts(300))
    for texts in (batch[:200], batch[100:]):
        assert all(
            pa.array(left) == pa.array(right)
            for left, right in zip(aligner(texts), uncached(texts))
        )


def test_large_group_links_are_counted_without_enumeration():
    n_a, n_b, n_groups, n_links, _, pairs, counts = Aligner(
        PairTokenizer(0), PairTokenizer(1)
    )(pa.array(["x" * 400_000]))
    assert (n_a[0].as_py(), n_b[0].as_py(), n_groups[0], n_links[0]) == (
        200_001,
        200_001,
        1,
        200_001**2,
    )
    assert (
        len(pairs[0]) == 6
        and dict(zip(pairs[0].as_py(), counts[0].as_py()))[2 << ID_BITS | 2]
        == 200_000 * 199_999
    )


def test_pairs_count_once_per_document_and_all_ties_are_marked_best(spark):
    aligned = spark.createDataFrame(
        [([1, 2, 3],), ([1, 2],), ([1 << ID_BITS],), ([],)], "pairs array<bigint>"
    )
    expected = [(0, 1, 2, True), (0, 2, 2, True), (0, 3, 1, False), (1, 0, 1, True)]
    assert values(count_pairs(aligned), "a", "b", "count", "is_best") == expected


def test_handles_edge_cases_and_empty_input(spark, files, encoders):
    docs = edge_case_documents(spark, "groups", "pairs", "N_BEST", "row_id", "count")
    rows = rows_of(with_link_counts(with_alignments(docs, *encoders)))
    assert len(rows) == docs.count() and {
        (row["row"], row["row_id"], row["a.b"]) for row in rows
    } == {("own",) * 3}
    expected = brute_force.alignments([row["text"] for row in rows], *files)
    assert [tuple(row[name] for name in ALIGNMENT_COLUMNS) for row in rows] == expected
    assert expected.count((0, 0, 0, 0, 0, 0, "")) == 3
    assert (
        rows_of(with_link_counts(with_alignments(documents(spark, []), *encoders)))
        == []
    )
