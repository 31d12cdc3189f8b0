"""Tests for dynamic itemset counting and collocation scoring, checked against exhaustive counting."""

from random import Random

import pytest

from gleanery.llm import phrase_counts
from gleanery.llm.collocations import score_phrases, top_collocations
from gleanery.llm.phrase_counts import PhraseCountConfig, find_frequent_phrases
from gleanery.session import overridden
from tests.llm import brute_force
from tests.llm.examples import documents, edge_case_documents
from tests.support import make_df, rows_of, values


def make_phrase_rows(seed, count=150):
    """Generate (lang, text) rows with phrase counts above, below and exactly at the threshold."""
    rng = Random(seed)
    vocabulary = [
        "The",
        "the",
        "É",
        "é",
        "z",
        "🏠",
        "～",
        *(f"w{n}" for n in range(40)),
    ]
    separators = [" "] * 25 + [*"\t.,;:!?\n\v\f\r", "  ", "\xa0"]
    samples = (
        rng.choices(
            vocabulary, [1 / (rank + 1) for rank in range(len(vocabulary))], k=60
        )
        for _ in range(count)
    )
    texts = (
        "".join(word + rng.choice(separators) for word in words) for words in samples
    )
    return [(rng.choice(["en", "en", "und", "", None]), text) for text in texts]


def make_corpus(spark, rows):
    return documents(spark, [text for _, text in rows], lang=[lang for lang, _ in rows])


@pytest.mark.parametrize(
    "counting",
    [
        PhraseCountConfig(4, shards=1),
        PhraseCountConfig(4, slot_bits=5),
        PhraseCountConfig(3, 4),
    ],
    ids=str,
)
def test_counts_are_exact_for_any_shard_count_and_with_slot_collisions(spark, counting):
    rows = make_phrase_rows(1)
    counts = brute_force.phrase_counts(rows, counting.max_words).items()
    expected = sorted(
        (lang, " ".join(words), count)
        for (lang, words), count in counts
        if count >= counting.min_count
    )
    assert values(find_frequent_phrases(make_corpus(spark, rows), counting)) == expected


def test_counts_are_exact_across_many_slices_parts_and_batches(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_SLICE_SIZE", 500)
    monkeypatch.setattr(phrase_counts, "_PART_SIZE", 500)
    rows = make_phrase_rows(3)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = values(
            find_frequent_phrases(make_corpus(spark, rows), PhraseCountConfig(shards=2))
        )
    counts = brute_force.phrase_counts(rows).items()
    assert actual == sorted(
        (lang, " ".join(words), count) for (lang, words), count in counts if count >= 10
    )


def test_phrase_lengths_share_scans_and_phrases_with_rare_subphrases_are_pruned(
    spark, monkeypatch
):
    original_scan, scans = phrase_counts._scanned, []

    def spy_scan(*args):
        counts_df = original_scan(*args)
        scans.append(set("\n".join(values(counts_df, "phrases")).split("\n")))
        return counts_df

    monkeypatch.setattr(phrase_counts, "_scanned", spy_scan)
    find_frequent_phrases(
        documents(spark, [f"a b c rare{number}" for number in range(30)], partitions=1)
    )
    active_scans = {
        phrase: [n for n, seen in enumerate(scans) if phrase in seen]
        for phrase in ("a", "a b", "a b c")
    }
    assert (
        active_scans == {"a": [0, 1, 2], "a b": [1, 2, 3], "a b c": [2, 3, 4]}
        and len(scans) == 5
    )
    assert not any(" rare" in phrase for seen in scans for phrase in seen)


def test_collocations_match_brute_force(spark, either_join):
    rows = (
        make_phrase_rows(2)
        + [("it", "z x. é x1. ～ x2. 🏠 x3. new york city. new york")] * 10
    )
    actual = top_collocations(
        make_corpus(spark, rows), 30, PhraseCountConfig(5, max_words=4, shards=2)
    )
    assert values(actual) == brute_force.collocations(
        rows, 30, min_count=5, max_words=4
    )
    assert [row[2] for row in values(actual) if row[0] == "it"] == [
        "z x",
        "é x1",
        "～ x2",
        "🏠 x3",
        "new york city",
    ]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 3 * 10**14
    counts = {
        "": 9 * large_count,
        "a": large_count,
        "b": large_count + 1,
        "a b": large_count,
    }
    counts |= {"x": 10**9, "y": 10**9, "z": 10**10, "x y": 11, "y z": 12, "x y z": 10}
    counts_df = make_df(
        spark,
        "lang string, phrase string, count bigint",
        [("en", *entry) for entry in counts.items()],
    )
    assert values(score_phrases(counts_df)) == [
        (
            "en",
            "a b",
            large_count,
            large_count,
            large_count + 1,
            9 * large_count,
            999_999,
        ),
        ("en", "x y z", 10, 10**9, 12, 9 * large_count, 0),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark, "phrase", "count", "shard", "rank", "start")
    assert (
        values(top_collocations(docs))
        == brute_force.collocations(values(docs, "lang", "text"))
        != []
    )
    assert rows_of(top_collocations(documents(spark, []))) == []
