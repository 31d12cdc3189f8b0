"""Check that the models beat their baselines on held-out data and return a valid prediction for every row."""

from math import dist, inf
from statistics import fmean, median

import pytest

from gleanery.plans import listings_sql, models
from tests.brute_force import group_rows, sort_and_deduplicate
from tests.brute_force.catalog import NO_CATEGORY
from tests.brute_force.listings import is_zone
from tests.support import rows_of


def first_product_by_id(tables):
    rows_by_id = group_rows(sort_and_deduplicate(tables["products"], "seq"), "id")
    return {key: rows[0] for key, rows in rows_by_id.items() if key is not None}


def expected_split(key, target):
    return (
        "apply" if target is None else "test" if key.endswith(("0", "5")) else "train"
    )


def test_resale_price_model_beats_zone_median_baseline(run, tables):
    def assign_split(listing):
        return (
            "apply"
            if listing["market"] == "flipping"
            else "train" if listing["first_seen"].month < 6 else "test"
        )

    master_rows = tables.sql(listings_sql.FIRST_SIGHTINGS)
    listings = {
        (row["market"], row["id"]): row
        for row in master_rows
        if is_zone(row["zone"]) and (row["price_sqm"] or 0) > 0
    }
    predictions = rows_of(run(models.resale_price_model))
    assert sorted(
        (row["market"], row["id"], row["split"], row["price_sqm"])
        for row in predictions
    ) == sorted(
        (*key, assign_split(listing), listing["price_sqm"])
        for key, listing in listings.items()
    )
    assert all(0 < row["predicted_sqm"] < inf for row in predictions)

    splits = group_rows(
        [listings[row["market"], row["id"]] | row for row in predictions], "split"
    )
    if len(splits["train"]) >= 1000:
        global_median = median(row["price_sqm"] for row in splits["train"])
        zone_medians = {
            zone: median(r["price_sqm"] for r in rows)
            for zone, rows in group_rows(splits["train"], "zone").items()
        }
        error = median(
            abs(row["predicted_sqm"] / row["price_sqm"] - 1) for row in splits["test"]
        )
        baseline = median(
            abs(zone_medians.get(row["zone"], global_median) / row["price_sqm"] - 1)
            for row in splits["test"]
        )
        assert error <= 0.75 * baseline


def test_category_classifier_meets_holdout_accuracy_threshold(run, tables):
    def extract_leaf(category):
        return (
            None
            if category in NO_CATEGORY or category.startswith("Unknown_ID_")
            else category.split(" -> ")[-1]
        )

    predictions = rows_of(run(models.category_classifier))
    leaves = {
        key: extract_leaf(product["category"])
        for key, product in first_product_by_id(tables).items()
    }
    assert len(predictions) == len(leaves)
    assert all(
        (row["leaf"], row["split"])
        == (leaves[row["id"]], expected_split(row["id"], row["leaf"]))
        for row in predictions
    )
    splits = group_rows(predictions, "split")
    assert {row["predicted_leaf"] for row in predictions} <= {
        row["leaf"] for row in splits["train"]
    }
    if len(splits["train"]) >= 500:
        assert (
            fmean(row["predicted_leaf"] == row["leaf"] for row in splits["test"]) >= 0.8
        )


def test_fibre_imputation_beats_median_baseline(run, tables):
    products = first_product_by_id(tables).items()
    fibre = {
        key: row["fibre"]
        for key, row in products
        if None not in (row["fat"], row["carbs"], row["protein"])
    }
    predictions = rows_of(run(models.fibre_imputation))
    assert len(predictions) == len(fibre)
    assert all(
        (row["fibre"], row["split"])
        == (fibre[row["id"]], expected_split(row["id"], row["fibre"]))
        for row in predictions
    )
    assert all(0 <= row["predicted_fibre"] <= 100 for row in predictions)
    splits = group_rows(predictions, "split")
    if len(splits["train"]) >= 500:
        train_median = median(row["fibre"] for row in splits["train"])
        error = fmean(
            abs(row["predicted_fibre"] - row["fibre"]) for row in splits["test"]
        )
        assert error <= 0.4 * fmean(
            abs(train_median - row["fibre"]) for row in splits["test"]
        )


def test_twelve_clusters_explain_ninety_percent_of_variance(run, tables):
    def compute_centroid(points):
        return [fmean(axis) for axis in zip(*points)]

    features = ("fat", "carbs", "sugars", "protein", "fibre")
    points = {
        key: [product[feature] for feature in features]
        for key, product in first_product_by_id(tables).items()
    }
    points = {
        key: point
        for key, point in points.items()
        if all(x is not None and 0 <= x <= 100 for x in point)
    }
    assignments = rows_of(run(models.nutrition_clusters))
    assert sorted(row["id"] for row in assignments) == sorted(points)
    for cluster_no, rows in group_rows(assignments, "cluster_no").items():
        centroid = compute_centroid([points[row["id"]] for row in rows])
        assert 1 <= cluster_no <= 12 and {row["cluster_size"] for row in rows} == {
            len(rows)
        }
        assert [row["distance"] for row in rows] == pytest.approx(
            [dist(points[row["id"]], centroid) for row in rows]
        )
    global_centroid = compute_centroid(points.values())
    assert sum(row["distance"] ** 2 for row in assignments) <= 0.1 * sum(
        dist(p, global_centroid) ** 2 for p in points.values()
    )
