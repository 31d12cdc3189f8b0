"""Predict leaf categories for uncategorised products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.models.clues import explode_features, split_by_id
from gleanery.models.evaluation import EvaluationResult
from gleanery.operators.catalog.categories import known_leaf_category
from gleanery.operators.joins import lookup_join
from gleanery.sources.scratch import materialize, materialize_with_metrics


def classify_products(products: DataFrame, min_share: float = 0.1) -> EvaluationResult:
    """Train on the categorised ``products`` and predict a leaf category for every product. Ids must be unique.

    Each feature votes for a leaf, weighted by how far that leaf's share of the feature's products exceeds
    ``min_share``. Weights rise continuously from zero, and each feature votes for only a few leaves. The error is the
    misclassification rate on the test split. The baseline always predicts the most common leaf, which is also the
    fallback for products with no informative feature.
    """
    labelled = products.withColumn("leaf", known_leaf_category(F.col("category"))).drop(
        "category"
    )
    labelled = materialize(labelled.withColumn("split", split_by_id("leaf")))
    train_df = labelled.filter("split = 'train'")
    majority_class = (
        train_df.groupBy("leaf")
        .count()
        .agg(F.expr("max(struct(count, leaf)).leaf"))
        .first()[0]
    )

    votes = lookup_join(
        explode_features(labelled, ["id"]),
        _compute_vote_weights(train_df, min_share),
        ["clue"],
        "id",
    )
    scores = votes.groupBy("id", "leaf").agg(F.sum("weight").alias("weight"))
    top_categories = scores.groupBy("id").agg(
        F.expr("max(struct(weight, leaf)).leaf as winner")
    )
    predictions = labelled.join(top_categories, "id", "left").select(
        "id",
        "split",
        "leaf",
        F.coalesce("winner", F.lit(majority_class)).alias("predicted_leaf"),
    )
    test_label = F.expr("if(split = 'test', leaf, null)")
    errors = (
        F.avg((test_label != prediction).cast("int"))
        for prediction in (F.col("predicted_leaf"), F.lit(majority_class))
    )
    return EvaluationResult(*materialize_with_metrics(predictions, *errors))


def _compute_vote_weights(train_df: DataFrame, min_share: float) -> DataFrame:
    """Compute the vote ``weight`` per feature and leaf. Weights are integers, so their sums are order-independent."""
    pair_counts = materialize(
        explode_features(train_df, ["leaf"]).groupBy("clue", "leaf").count()
    )
    feature_totals = pair_counts.groupBy("clue").agg(F.sum("count").alias("total"))
    # Smooth with two pseudo-counts to avoid overconfidence in rare features.
    shares = lookup_join(pair_counts, feature_totals, ["clue"], "leaf").withColumn(
        "share", F.expr("count / (total + 2)")
    )
    weight_sql = f"bigint(1e6 * ln((1 - {min_share}) / (1 - share))) as weight"
    return shares.selectExpr("clue", "leaf", weight_sql).filter("weight > 0")
