"""Tests for scaled fingerprints, checked against exact shingle sets."""

from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.llm.fingerprints import (
    ScaledSketch,
    fingerprint_to_hex,
    with_fingerprints,
)
from tests.llm.brute_force import shingles
from tests.llm.examples import collect_by_id, documents, edge_case_documents, words
from tests.support import evaluate_expression, physical_plan, rows_of

SKETCH = ScaledSketch()
EVERYTHING = ScaledSketch(scale=1)
LONG_TEXT = words(Random(1), 30_000)


def compared(spark, operation, pairs, sketch=SKETCH):
    texts = [[" ".join(left), " ".join(right)] for left, right in pairs]
    return evaluate_expression(
        spark,
        lambda pair: operation(sketch.of(pair[0]), sketch.of(pair[1])),
        texts,
        "array<string>",
    )


def test_fingerprint_contains_hashes_below_threshold_and_minimum_hash(spark):
    texts = [" ".join(LONG_TEXT[:count]) for count in (0, 1, 4, 5, 6, 9, 3000)]
    full_sketches, scaled_sketches = (
        evaluate_expression(spark, sketch.of, texts) for sketch in (EVERYTHING, SKETCH)
    )
    for text, all_hashes, actual in zip(
        texts, (full["hashes"] for full in full_sketches), scaled_sketches
    ):
        assert len(all_hashes) == len(shingles(text, 5))
        assert actual == {
            "hashes": [h for h in all_hashes if h < 2**61 - 2**63],
            "lowest": min(all_hashes, default=None),
        }


def test_resemblance_estimates_jaccard_index(spark):
    pairs = [
        (LONG_TEXT[:4004], LONG_TEXT[start : start + 4004])
        for start in (0, 1000, 3000, 5000)
    ]
    assert compared(spark, EVERYTHING.resemblance, pairs, EVERYTHING) == [
        1,
        3 / 5,
        1 / 7,
        0,
    ]
    assert compared(spark, SKETCH.resemblance, pairs) == pytest.approx(
        [1, 3 / 5, 1 / 7, 0], abs=0.05
    )
    short_pairs = [([], []), ([], ["a"]), (["A"], ["a"]), (["a"], ["b"])]
    assert compared(spark, SKETCH.resemblance, short_pairs) == [1, 0, 1, 0]


def test_containment_detects_passage_in_long_document(spark):
    passage = LONG_TEXT[700:1100]
    unrelated = words(Random(2), 400)
    pairs = [
        (query, LONG_TEXT) for query in (passage, passage + unrelated, unrelated, [])
    ]
    assert compared(spark, SKETCH.containment, pairs) == [
        1,
        pytest.approx(0.5, abs=0.15),
        0,
        None,
    ]
    assert compared(spark, SKETCH.resemblance, pairs[:1]) < [0.03]


def test_merged_fingerprints_equal_fingerprint_of_union(spark):
    splits = [(6, 1), (12, 3), (3000, 1000), (3000, 2995)]
    merged = compared(
        spark,
        SKETCH.merged,
        [(LONG_TEXT[: split + 4], LONG_TEXT[split:end]) for end, split in splits],
    )
    assert merged == evaluate_expression(
        spark, SKETCH.of, [" ".join(LONG_TEXT[:end]) for end, _ in splits]
    )
    sizes = evaluate_expression(
        spark,
        lambda text: SKETCH.shingles(SKETCH.of(text)),
        ["", " ".join(LONG_TEXT[:3000])],
    )
    assert sizes == [0, pytest.approx(2996, rel=0.15)]


def test_edge_cases_preserve_columns_and_plan_has_no_python_udf_or_shuffle(spark):
    docs = edge_case_documents(spark, "fingerprint")
    hex_df = with_fingerprints(docs).withColumn(
        "written", fingerprint_to_hex(F.col("fingerprint"))
    )
    rows = collect_by_id(hex_df)
    assert [len(rows[key]["written"]) for key in range(5)] == [0, 0, 0, 16, 16]
    assert hex_df.count() == docs.count() and rows[None]["a.b"] == "own"
    assert rows_of(with_fingerprints(documents(spark, []))) == []
    plan = physical_plan(
        with_fingerprints(spark.range(3).selectExpr("string(id) as text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
