"""Tests for the Jaccard similarity join, checked against an all-pairs comparison."""

from math import comb
from random import Random

import pytest

from gleanery.llm import token_groups
from gleanery.llm.near_duplicates import (
    JaccardConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gleanery.llm.token_groups import jaccard_self_join
from gleanery.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.examples import EDGE_CASE_TEXTS, documents, edge_case_documents, words
from tests.support import rows_of, values


def assert_equals_brute_force(docs, config):
    expected = brute_force.duplicate_classes(
        values(docs, "doc_id", "text"), config.width, config.percent
    )
    assert sorted(values(cluster_near_duplicates(docs, config)), key=repr) == sorted(
        expected, key=repr
    )


def make_near_duplicate_texts(rng, count):
    """Generate texts derived from each other by small edits, so that many pairs fall near the similarity threshold."""
    boilerplate = words(rng, 12)
    texts = [
        words(rng, rng.choice([1, 3, 8, 40, 150])) + boilerplate * rng.randint(0, 1)
        for _ in range(25)
    ]
    while len(texts) < count:
        text = list(rng.choice(texts))
        position = rng.choice([0, len(text), rng.randint(0, len(text))])
        text[position : position + rng.randint(0, 3)] = words(rng, rng.randint(0, 3))
        texts.append(text)
    return [
        rng.choice([" ", "\n", " \t"]).join(text) for text in rng.sample(texts, count)
    ]


@pytest.mark.parametrize(
    "likeness",
    [
        JaccardConfig(4, 85),
        JaccardConfig(5, 80, group_tokens=200),
        JaccardConfig(2, 50),
    ],
)
def test_clusters_and_links_match_brute_force(spark, likeness):
    assert_equals_brute_force(
        documents(spark, make_near_duplicate_texts(Random(22), 500)), likeness
    )


def test_handles_edge_cases_and_empty_input_without_broadcasts(
    spark, without_broadcasts
):
    duplicates = [
        "ONE two",
        "one\tTWO",
        "É",
        "é",
        "same id",
        "other text",
        "other text",
        "other text",
    ]
    extra_docs = documents(
        spark, duplicates, doc_id=[-(2**63), 2**63 - 1, 50, 51, 52, 52, 53, None]
    )
    docs = edge_case_documents(
        spark, "size", "digest", "tokens", "component_id"
    ).unionByName(extra_docs, allowMissingColumns=True)
    assert_equals_brute_force(docs, JaccardConfig())
    assert rows_of(cluster_near_duplicates(documents(spark, []))) == []


def test_threshold_is_inclusive_and_transitive_duplicates_keep_one_row(spark):
    # Overlaps of 16/20 and 20/25 words are exactly at the 80% threshold; 25/32 is below it.
    texts = [" ".join(f"w{n}" for n in range(count)) for count in (32, 25, 16, 20)]
    chain_docs = documents(spark, texts, doc_id=range(100, 104))
    docs = edge_case_documents(spark, "place").unionByName(
        chain_docs, allowMissingColumns=True
    )
    deduplicated = drop_near_duplicates(docs, JaccardConfig(width=1))
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [
        *range(len(EDGE_CASE_TEXTS) + 1),
        100,
        101,
        None,
    ]


def test_join_output_is_linear_in_cluster_size(spark):
    cluster_df = spark.range(3000).selectExpr(
        "id as set_id",
        "array_append(sequence(1L, 50L), -id) as tokens",
        "51L as size",
        "1L as copies",
    )
    links = materialize(jaccard_self_join(materialize(cluster_df), 80))
    assert links.count() <= 4 * 3000
    assert values(links.groupBy("node").sum("links"), "sum(links)") == [2999] * 3000


def test_large_dense_cluster_is_resolved_without_pairwise_comparisons(spark):
    cluster_df = spark.range(30_000).selectExpr(
        "id as set_id",
        "array_remove(sequence(0L, 39L), id % 40) as tokens",
        "39L as size",
        "2L as copies",
    )
    assert (
        values(jaccard_self_join(materialize(cluster_df), 85), "anchor", "links")
        == [(0, 59_998)] * 30_000
    )


def test_cluster_with_borderline_members_matches_brute_force(spark, either_join):
    rng = Random(25)
    original = words(rng, 60)
    edit_rates = rng.choices([0.01, 0.03, 0.08], k=200)
    texts = [
        " ".join(
            word if rng.random() > rate else rng.choice("xyz") for word in original
        )
        for rate in edit_rates
    ]
    assert_equals_brute_force(
        documents(spark, texts), JaccardConfig(2, 80, group_tokens=600)
    )


def test_most_group_pairs_in_sparse_cluster_are_pruned_before_comparison(
    spark, monkeypatch
):
    rng = Random(26)
    original_visits = token_groups._visits
    counts = []
    original = words(rng, 400)
    texts = [
        " ".join(w if rng.random() > 0.025 else f"{rng.random()}" for w in original)
        for _ in range(300)
    ]

    def spy_visits(groups):
        candidate_pairs = original_visits(groups)
        counts.extend([groups.count(), candidate_pairs.count()])
        return candidate_pairs

    monkeypatch.setattr(token_groups, "_visits", spy_visits)
    assert_equals_brute_force(
        documents(spark, texts), JaccardConfig(4, 85, group_tokens=4000)
    )
    n_groups, n_pairs = counts
    assert n_groups > 15 and n_pairs < comb(n_groups, 2) / 4


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        JaccardConfig(percent=0)
