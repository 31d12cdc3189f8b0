"""Predict the resale price per square metre of renovated homes, including in zones with no premium comparables.

Log price is modelled as a zone level plus the effect of the listing's features: floor area, room count and every word
in the title, such as "penthouse" or "ground floor". Word effects are learnt by aggregation and applied with a join,
so there is no vocabulary to collect or truncate.

All training rows are used, but likely data-entry errors and rows from sparse zones are down-weighted.
"""

from __future__ import annotations

from datetime import date
from math import log

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import distinct_lowercase_words
from gleanery.models.evaluation import EvaluationResult, training_median
from gleanery.operators.joins import lookup_join
from gleanery.operators.listings.valuation import LISTING_KEY
from gleanery.operators.listings.zones import province
from gleanery.operators.medians import exact_medians
from gleanery.sources.scratch import materialize, materialize_with_metrics

# Log residual (about a factor of three) at which a price is treated as 50% likely to be a data-entry error.
_OUTLIER_RESIDUAL_SCALE = 1.1
# Weight, in listings, of the parent area's level when estimating the level of a province or zone.
_PRIOR_WEIGHT = 0.3
# Pseudo-count of zero-premium listings, which shrinks the effects of rare words towards zero.
_WORD_PRIOR_WEIGHT = 20
# Correlated words initially share their effect; each further iteration fits the remaining residuals.
_NUM_ITERATIONS = 2
_SIZE_FEATURES = {
    "log_area": "if(area > 0, ln(area / 90), 0)",
    "no_area": "if(area > 0, 0, 1)",
    "log_rooms": "if(rooms > 0, ln(rooms / 3), 0)",
}


def predict_resale_prices(
    valid_listings: DataFrame, test_from: date
) -> EvaluationResult:
    """Train on premium listings first seen before ``test_from`` and compute ``predicted_sqm`` for every listing.

    The error is the median relative error on the later premium listings. The baseline is the zone median, or the
    overall median for unseen zones. ``valid_listings`` is read more than once.
    """
    split_sql = f"case when market != 'premium' then 'apply' when first_seen < '{test_from}' then 'train' else 'test' end"
    listings = valid_listings.withColumn("split", F.expr(split_sql))
    train_df = listings.filter("split = 'train'")
    overall_median = training_median(listings, "price_sqm")
    output_columns = ["market", "id", "split", "price_sqm"]
    if overall_median is None:
        return EvaluationResult(
            listings.selectExpr(*output_columns, "double(null) as predicted_sqm"),
            None,
            None,
        )

    listings = lookup_join(
        listings, exact_medians(train_df, ["zone"], "price_sqm"), ["zone"], "id", "left"
    )
    listings = _with_feature_effect(
        listings.withColumn("premium", F.expr("ln(price_sqm / median)"))
    )
    listings = materialize(
        listings.select(
            *output_columns,
            "zone",
            province("zone").alias("province"),
            "median",
            "n",
            "traits",
        )
    )
    listings = _update_area_level(
        listings.withColumn("level", F.lit(log(overall_median))),
        "province",
        expected="level",
    )
    listings = _update_area_level(
        listings, "zone", expected="ln(median) + (level - ln(median)) / (n * n)"
    )
    predictions = materialize(
        listings.selectExpr(
            *output_columns,
            "exp(level + traits) as predicted_sqm",
            f"nvl(median, {overall_median!r}d) as baseline",
        )
    )
    test_predictions = predictions.filter("split = 'test'").unpivot(
        "price_sqm", ["predicted_sqm", "baseline"], "guess", "value"
    )
    errors = dict(
        exact_medians(test_predictions, ["guess"], "abs(value - price_sqm) / price_sqm")
        .drop("n")
        .collect()
    )
    return EvaluationResult(
        predictions.drop("baseline"),
        errors.get("predicted_sqm"),
        errors.get("baseline"),
    )


def _with_feature_effect(listings: DataFrame) -> DataFrame:
    """Add ``traits``: the listing's expected ``premium`` over its zone, regressed on its size and title words."""
    features_df = listings.withColumns(
        {"words": distinct_lowercase_words("title"), "traits": F.lit(0.0)}
    ).drop("title")
    features_df = features_df.withColumns(
        {name: F.expr(feature_sql) for name, feature_sql in _SIZE_FEATURES.items()}
    )
    # A listing contributes to its own zone median, so a zone's only listing carries no signal about feature effects.
    weight = F.expr(
        f"if(split = 'train', (1 - 1 / n) * {_robust_weight_sql('premium')}, 0)"
    )
    features_df = features_df.withColumn("weight", weight)
    features_df, num_examples = materialize_with_metrics(
        features_df, F.expr("count_if(weight > 0 and premium != 0)")
    )
    stages = [
        VectorAssembler(inputCols=["wording", *_SIZE_FEATURES], outputCol="features"),
        LinearRegression(
            labelCol="gap", weightCol="weight", regParam=0.001, solver="normal"
        ),
    ]
    for _ in range(_NUM_ITERATIONS if num_examples > 1 else 0):
        encoded_df = _with_word_effect(
            features_df.withColumn(
                "gap", F.expr("if(weight > 0, premium - traits, null)")
            )
        )
        fitted_df = (
            Pipeline(stages=stages)
            .fit(encoded_df.filter("gap is not null"))
            .transform(encoded_df)
        )
        features_df = fitted_df.withColumn(
            "traits", F.expr("traits + prediction")
        ).select(features_df.columns)
    # Dampen large totals so that additional title words have diminishing returns.
    return features_df.withColumn("traits", F.asinh("traits"))


def _robust_weight_sql(residual: str) -> str:
    """Return SQL for a weight that is about 1 for a small log ``residual`` and decays smoothly for a large one."""
    return f"1 / (1 + pow(({residual}) / {_OUTLIER_RESIDUAL_SCALE}, 8))"


def _with_word_effect(listings: DataFrame) -> DataFrame:
    """Add ``wording``: the sum, over a listing's ``words``, of each word's smoothed mean residual (``gap``)."""
    listing_words = listings.select(
        *LISTING_KEY, "gap", "weight", F.explode("words").alias("word")
    )
    word_effects = listing_words.filter("gap is not null").groupBy("word")
    word_effects = word_effects.agg(
        F.expr(f"sum(weight * gap) / (sum(weight) + {_WORD_PRIOR_WEIGHT}) as effect")
    )
    title_effects = (
        lookup_join(listing_words, word_effects, ["word"], "id")
        .groupBy(*LISTING_KEY)
        .agg(F.sum("effect").alias("wording"))
    )
    return materialize(
        listings.join(title_effects.hint("merge"), list(LISTING_KEY), "left").fillna(
            0.0, ["wording"]
        )
    )


def _update_area_level(
    listings: DataFrame, area_column: str, expected: str
) -> DataFrame:
    """Shift ``level`` by each area's weighted mean training residual, with more shrinkage for areas with few listings."""
    robust_weight = F.expr(_robust_weight_sql(f"ln(price_sqm) - traits - ({expected})"))
    weighted_df = listings.filter("split = 'train'").withColumn("trust", robust_weight)
    shift = F.expr(
        f"sum(trust * (ln(price_sqm) - traits - level)) / (sum(trust) + {_PRIOR_WEIGHT}) as shift"
    )
    joined = lookup_join(
        listings,
        weighted_df.groupBy(area_column).agg(shift),
        [area_column],
        "id",
        "left",
    )
    return joined.withColumn("level", F.expr("level + nvl(shift, 0)")).drop("shift")
