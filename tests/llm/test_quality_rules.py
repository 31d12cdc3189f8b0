"""Tests for text statistics, robust covariance estimates and the quality flags derived from them."""

from random import Random

import numpy as np
import pytest

from gleanery.llm.quality_rules import with_quality_flags
from gleanery.llm.robust import (
    McdConfig,
    chi_square_quantile,
    fit_mcd_estimates,
    with_mahalanobis_distances,
)
from gleanery.llm.text_statistics import STATISTICS, with_statistics
from tests.llm.brute_force import base_counts
from tests.llm.examples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    edge_case_documents,
    prose,
    words,
)
from tests.llm.plain_models import robust_distances
from tests.support import make_df, rows_of, values


def test_base_counts_match_brute_force(spark):
    rng = Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", " ", "#é\t"], [9, 9, 2, 1, 1], k=n))
        for n in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *["same eight words in two texts are no repeat"] * 2,
    ]
    counts = values(
        with_statistics(documents(spark, texts)), "doc_id", *list(STATISTICS)[:5]
    )
    assert counts == [(doc_id, *base_counts(text)) for doc_id, text in enumerate(texts)]


def test_additional_counts_match_expected_values(spark):
    (counts,) = values(
        with_statistics(documents(spark, ["So so so, OK 42!!\n \n(It's so.)"])),
        *list(STATISTICS)[5:],
    )
    assert counts == (2, 1, 9, 4, 1, 0, 7, 1)


def test_mcd_estimates_resist_masking_with_one_third_outliers(spark):
    rng = np.random.default_rng(4)
    covariance = np.array([[400, 360], [360, 400]])
    centers = {"a": np.array([0, 0]), "b": np.array([900, -500])}
    rows = [
        (stratum, index, (center + offset).tolist())
        for stratum, center in centers.items()
        for index, offset in enumerate(
            [
                *rng.multivariate_normal([0, 0], covariance, 2000),
                *rng.normal([50, -50], 3, (1000, 2)),
            ]
        )
    ]
    points_df = make_df(
        spark, "stratum string, spread int, point array<double>", rows
    ).repartition(4)
    points_df = points_df.selectExpr("*", "array(1d, 1d) as noise")
    estimates = fit_mcd_estimates(
        points_df, 2, McdConfig(center_weight=0, shape_weight=0.1)
    )
    for stratum, estimate in collect_by_id(estimates.rows, "stratum").items():
        whitening = np.array(estimate["whitening"])
        assert estimate["center"] == pytest.approx(centers[stratum], abs=2)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, rel=0.2
        )
    outliers_df = with_mahalanobis_distances(points_df, estimates, 2).filter(
        f"distance > {chi_square_quantile(1 - 1e-6, 2)}"
    )
    assert values(outliers_df, "spread") == sorted([*range(2000, 3000)] * 2)
    assert chi_square_quantile(0.975, 8) == pytest.approx(17.535, rel=0.01)


def test_outliers_are_detected_per_source(spark, either_join):
    rng = Random(5)
    news_texts = [prose(rng, rng.choice([25, 120, 5000])) for _ in range(70)] + [
        junk(rng) for _ in range(25)
    ]
    null_source_texts = [prose(rng).upper() for _ in range(60)] + [prose(rng)]
    small_source_texts = [prose(rng) for _ in range(10)] + [junk(rng)]
    sources = ["news"] * 95 + [None] * 61 + [f"small {n}" for n in range(11)]
    result_df = with_quality_flags(
        with_statistics(
            documents(
                spark,
                news_texts + null_source_texts + small_source_texts,
                source=sources,
            )
        )
    )
    assert values(result_df.filter("not kept"), "doc_id", "base_failed") == [
        (n, False) for n in (*range(70, 95), 155, 166)
    ]
    assert dict(values(result_df, "doc_id", "distance")) == pytest.approx(
        robust_distances(rows_of(result_df)), rel=1e-6
    )


def test_quality_flags_are_stable_across_source_sizes(spark):
    rng, sizes = Random(6), (10, 49, 50, 51)
    uppercase_texts = [prose(rng).upper() for _ in range(max(sizes))]
    texts = [text for size in sizes for text in uppercase_texts[:size]] + [
        prose(rng) for _ in range(400)
    ]
    sources = [f"loud {size}" for size in sizes for _ in range(size)] + [
        f"small {n % 40}" for n in range(400)
    ]
    rows = rows_of(
        with_quality_flags(with_statistics(documents(spark, texts, source=sources)))
    )
    assert all(row["kept"] for row in rows)
    distance_by_source = {
        row["source"]: row["distance"]
        for row in rows
        if row["text"] == uppercase_texts[0]
    }
    assert distance_by_source["loud 49"] == pytest.approx(
        distance_by_source["loud 50"], rel=0.05
    )


def test_rejects_multivariate_outlier_with_typical_individual_statistics(spark):
    def make_text(uppercase_rate, digit_level):
        tokens = [
            word.upper() if rng.random() < uppercase_rate else word
            for word in words(rng, 1500)
        ]
        return " ".join(
            word + "7" * (1 + int(8 * digit_level + rng.random())) for word in tokens
        )

    rng = Random(7)
    inlier_texts = [make_text(level, level) for level in np.linspace(0.1, 0.9, 150)]
    rows = collect_by_id(
        with_quality_flags(
            with_statistics(documents(spark, [*inlier_texts, make_text(0.85, 0.15)]))
        )
    )
    assert [doc_id for doc_id, row in rows.items() if not row["kept"]] == [150]
    for numerator, denominator in (
        ("n_capitals", "word_chars"),
        ("n_marks", "word_chars"),
        ("word_chars", "n_words"),
    ):
        *inlier_ratios, outlier_ratio = (
            rows[doc_id][numerator] / rows[doc_id][denominator] for doc_id in range(151)
        )
        assert abs(outlier_ratio - np.mean(inlier_ratios)) < 6 * np.std(inlier_ratios)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words, n_repeated=0):
        distinct_words = [f"w{n}" for n in range(n_words - n_repeated)]
        return " ".join(distinct_words + distinct_words[:n_repeated])

    docs_df = documents(
        spark,
        [make_text(19), make_text(20), make_text(60, 9), make_text(59, 9)],
        lang="abcd",
    )
    flags = values(
        with_quality_flags(with_statistics(docs_df)), "doc_id", "base_failed", "kept"
    )
    assert flags == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = edge_case_documents(
        spark, "kept", "N_WORDS", "point", "stratum", "count", "center"
    )
    rows = rows_of(with_quality_flags(with_statistics(docs_df)))
    assert len(rows) == docs_df.count() and {row["stratum"] for row in rows} == {"own"}
    assert values([row for row in rows if row["kept"]], "doc_id") == [
        len(EDGE_CASE_TEXTS)
    ] * 2 + [None]
    assert all(row["base_failed"] == (row["distance"] is None) for row in rows)
    assert rows_of(with_quality_flags(with_statistics(documents(spark, [])))) == []
