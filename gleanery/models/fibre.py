"""Impute missing fibre values, which exclude otherwise complete products from basket planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.models.clues import explode_features, split_by_id
from gleanery.models.evaluation import EvaluationResult, training_median
from gleanery.operators.catalog.categories import known_leaf_category
from gleanery.operators.joins import lookup_join
from gleanery.sources.scratch import materialize, materialize_with_metrics


def impute_fibre(products: DataFrame) -> EvaluationResult:
    """Predict fibre for all ``products`` with known fat, carbohydrates and protein. Ids must be unique.

    Each feature, including the leaf category, contributes the typical fibre of its products, with more weight for
    lower variance. The error is the mean absolute error in grams; the baseline always predicts the median.
    """
    eligible = products.filter(
        "fat is not null and carbs is not null and protein is not null"
    )
    eligible = materialize(eligible.withColumn("split", split_by_id("fibre")))
    median = F.lit(training_median(eligible, "fibre")).cast("double")

    leaf_feature = F.concat_ws(
        " ", F.lit("leaf:"), known_leaf_category(F.col("category"))
    )
    features = explode_features(
        eligible, ["id", "split", "fibre"], hidden="fibre", extra=[leaf_feature]
    )
    # The square root dampens outliers, and the 1 / n term avoids overconfidence in rare features.
    sqrt_fibre = F.sqrt(_clip_grams(F.col("fibre")))
    weight = F.pow(F.var_pop(sqrt_fibre) + 1 / F.count("*"), -3)
    feature_stats = (
        features.filter("split = 'train'")
        .groupBy("clue")
        .agg(F.avg(sqrt_fibre).alias("root"), weight.alias("weight"))
    )
    estimate = F.coalesce(F.expr("power(sum(weight * root) / sum(weight), 2)"), median)
    predictions = lookup_join(features, feature_stats, ["clue"], "id", "left").groupBy(
        "id", "split", "fibre"
    )
    predictions = predictions.agg(
        F.round(_clip_grams(estimate), 3).alias("predicted_fibre")
    )
    test_label = F.expr("if(split = 'test', fibre, null)")
    errors = (
        F.avg(F.abs(test_label - prediction))
        for prediction in (F.col("predicted_fibre"), median)
    )
    return EvaluationResult(*materialize_with_metrics(predictions, *errors))


def _clip_grams(grams: Column) -> Column:
    return F.when(grams < 0, 0).when(grams > 100, 100).otherwise(grams)
