"""Tests that the models avoid label leakage and handle empty or tiny training sets."""

from datetime import date
from random import Random

import pytest

from gleanery.models.categories import classify_products
from gleanery.models.fibre import impute_fibre
from gleanery.models.profiles import cluster_nutrition_profiles
from gleanery.models.resale import predict_resale_prices
from tests.examples import home
from tests.odd_tables import FOODS, make_food_product
from tests.support import make_df, values

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def make_products_df(spark, **holdout_overrides):
    rng = Random(4)
    rows = [
        make_food_product(rng, rng.choice(list(FOODS))) | {"id": str(n)}
        for n in range(200)
    ]
    return make_df(
        spark,
        "products",
        [row | holdout_overrides if row["id"][-1] in "05" else row for row in rows],
    )


def test_held_out_categories_do_not_leak_into_predictions(spark):
    original, masked = (
        classify_products(make_products_df(spark, **labels))
        for labels in ({}, {"category": "Other"})
    )
    assert values(original.predictions, "id", "predicted_leaf") == values(
        masked.predictions, "id", "predicted_leaf"
    )
    assert (original.error, masked.error) == (0, 1) and original.baseline_error > 0.7


def test_held_out_fibre_does_not_leak_into_predictions(spark):
    original, masked = (
        impute_fibre(make_products_df(spark, **labels))
        for labels in ({}, {"fibre": 50.0})
    )
    assert values(original.predictions, "id", "predicted_fibre") == values(
        masked.predictions, "id", "predicted_fibre"
    )
    assert original.error < original.baseline_error / 4


def test_resale_model_combines_zone_and_title_features(spark):
    train_rows = [
        home(
            f"p{zone}{title}{n}",
            base_price * factor,
            title=title,
            zone=zone,
            first_seen=MAY,
        )
        for zone, base_price in (("cheap", 2000), ("dear", 4000))
        for title, factor in (("Casa", 1), ("Attico", 2))
        for n in range(15)
    ]
    unseen_rows = [
        home("p-later", 77, title="Attico", zone="cheap"),
        home("f1", 77, title="casa", zone="dear"),
    ]
    model = predict_resale_prices(
        make_df(spark, "listings", train_rows + unseen_rows), JUNE
    )
    assert values(
        model.predictions.filter("split != 'train'"), "split", "predicted_sqm"
    ) == [
        ("apply", pytest.approx(4000, rel=0.03)),
        ("test", pytest.approx(4000, rel=0.03)),
    ]


def test_resale_model_uses_rare_token_in_large_vocabulary(spark):
    rng = Random(8)
    vocab = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(600)]
    common = [
        home(f"p{n}", 2000, title=" ".join(rng.sample(vocab, 9)), first_seen=MAY)
        for n in range(1500)
    ]
    rare = [
        home(f"p-rare{n}", 4000, title="castello", first_seen=MAY) for n in range(9)
    ]
    model = predict_resale_prices(
        make_df(spark, "listings", [*common, *rare, home("f1", 1, title="Castello")]),
        JUNE,
    )
    assert values(model.predictions.filter("split = 'apply'"), "predicted_sqm") > [3000]


def test_single_training_row_predicts_its_label_and_empty_training_set_predicts_null(
    spark,
):
    unlabeled = {"id": "2", "fat": 1.0, "carbs": 1.0, "protein": 1.0}
    labeled = {
        "id": "1",
        "fat": 90.0,
        "carbs": 90.0,
        "protein": 90.0,
        "fibre": 900.0,
        "category": "a -> b",
    }
    for rows, expected_leaf, expected_fibre in (
        ([unlabeled], None, None),
        ([unlabeled, labeled], "b", 100),
    ):
        products_df = make_df(spark, "products", rows)
        assert set(
            values(classify_products(products_df).predictions, "predicted_leaf")
        ) == {expected_leaf}
        assert set(
            values(impute_fibre(products_df).predictions, "predicted_fibre")
        ) == {expected_fibre}
    homes_df = make_df(
        spark,
        "listings",
        [home("p1", 3000, first_seen=MAY), home("f1", 1, title=None, zone="new")],
    )
    assert values(
        predict_resale_prices(homes_df, JUNE).predictions, "predicted_sqm"
    ) == pytest.approx([3000, 3000])
    assert values(
        predict_resale_prices(homes_df, MAY).predictions, "predicted_sqm"
    ) == [None, None]


def test_identical_points_share_a_cluster(spark):
    product = make_food_product(Random(5), "Pasta")
    clusters_df = cluster_nutrition_profiles(
        make_df(spark, "products", [product | {"id": key} for key in "abc"])
    )
    assert (
        values(clusters_df, "cluster_size", "distance") == [(3, pytest.approx(0))] * 3
    )
