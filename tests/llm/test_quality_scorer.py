"""Tests for the weak-supervision label model and the quality scorer trained on its labels."""

from random import Random

import numpy as np
import pytest

from gleanery.llm import quality_scorer
from gleanery.llm.quality_scorer import train_quality_scorer, with_quality_scores
from gleanery.llm.weak_labels import LabelingFunction, fit_label_model
from tests.llm.examples import (
    collect_by_id,
    documents,
    junk,
    edge_case_documents,
    prose,
)
from tests.support import make_df, rows_of, values


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.85, 0.7, 0.65, 0.6])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 5)) < accuracies, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.8
    votes_df = make_df(
        spark,
        "truth int, votes array<int>",
        list(zip(true_labels.tolist(), votes.tolist())),
    )

    model = fit_label_model(
        votes_df,
        [
            LabelingFunction(f"voter{n}", f"votes[{n}] > 0", f"votes[{n}] < 0")
            for n in range(5)
        ],
    )
    assert (model.documents, model.good_share) == (20_000, pytest.approx(0.7, abs=0.03))
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracies] * 2, abs=0.04
    )
    n_correct = votes_df.filter(
        (model.posterior() >= 0.5) == (votes_df["truth"] > 0)
    ).count()
    assert n_correct > ((votes.sum(axis=1) >= 0) == (true_labels > 0)).sum() + 500


def test_label_model_rejects_too_many_labeling_functions(spark):
    with pytest.raises(ValueError, match="at most"):
        fit_label_model(
            spark.range(1), [LabelingFunction("same", "true", "false")] * 13
        )


@pytest.mark.parametrize("sample_size", [150, 6000])
def test_scorer_rejects_held_out_junk_and_keeps_prose(spark, sample_size):
    rng = Random(7)
    train_texts = [
        make_text(rng, rng.randint(30, 300))
        for make_text in [prose] * 400 + [junk] * 100
    ]
    scorer = train_quality_scorer(
        documents(spark, train_texts), sample_size=sample_size
    )
    held_out_texts = [
        make_text(rng, n_words)
        for make_text in (prose, junk)
        for n_words in [12, 100, 5000] * 10
    ]
    assert scorer.labels.documents == 500
    assert values(
        with_quality_scores(documents(spark, held_out_texts), scorer).filter("kept"),
        "doc_id",
    ) == list(range(30))


def test_training_sample_stays_within_feature_budget_for_long_texts(spark, monkeypatch):
    rng = Random(9)
    samples = []
    original_fit = quality_scorer._fit_regression
    monkeypatch.setattr(
        quality_scorer,
        "_fit_regression",
        lambda *args: samples.append(args[0]) or original_fit(*args),
    )
    with pytest.warns(UserWarning, match="of 40 drawn"):
        train_quality_scorer(
            documents(spark, [prose(rng, 5000) for _ in range(40)]), sample_cells=30_000
        )
    assert 25_000 < sum(map(len, samples[0]["buckets"])) <= 30_000


def test_label_model_warns_when_not_converged(spark):
    with pytest.warns(UserWarning, match="not converged"):
        fit_label_model(
            spark.range(9),
            [LabelingFunction("even", "id % 2 = 0", "id % 2 = 1")],
            max_steps=1,
        )


def test_scorer_keeps_all_documents_in_clean_corpus(spark):
    rng = Random(8)
    docs_df = documents(
        spark, [prose(rng, rng.choice([3, 20, 400])) for _ in range(300)]
    )
    assert (
        with_quality_scores(docs_df, train_quality_scorer(docs_df))
        .filter("not kept")
        .isEmpty()
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = edge_case_documents(spark, "score", "draw", "label", "buckets")
    empty_df = documents(spark, [])
    for scorer in (train_quality_scorer(docs_df), train_quality_scorer(empty_df)):
        scored_df = with_quality_scores(docs_df, scorer)
        rows = collect_by_id(scored_df)
        assert [
            (rows[doc_id]["score"], rows[doc_id]["kept"]) for doc_id in range(3)
        ] == [(0, False)] * 3
        assert (
            rows[None]["kept"]
            and rows[None]["label"] == "own"
            and scored_df.count() == docs_df.count()
        )
        assert all(0 <= row["score"] <= 1 for row in rows.values())
        assert rows_of(with_quality_scores(empty_df, scorer)) == []
