"""Cluster products by nutritional composition, regardless of how the store labels them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import lookup_join
from gleanery.sources.scratch import materialize_with_metrics

PROFILE_NUTRIENTS = ("fat", "carbs", "sugars", "protein", "fibre")


def cluster_nutrition_profiles(
    products: DataFrame, num_clusters: int = 12, seed: int = 42
) -> DataFrame:
    """Run k-means on the products whose nutrient values are all between 0 and 100 g per 100 g.

    Returns each product's 1-based ``cluster_no``, the ``cluster_size`` and its ``distance`` from the centroid.
    """
    valid_df = products.filter(
        " and ".join(f"{nutrient} between 0 and 100" for nutrient in PROFILE_NUTRIENTS)
    ).select("id", *PROFILE_NUTRIENTS)
    nutrient_array = F.array(*PROFILE_NUTRIENTS)
    points, row_count, has_distinct_points = materialize_with_metrics(
        valid_df, F.count("*"), F.min(nutrient_array) != F.max(nutrient_array)
    )
    if not has_distinct_points:
        return points.selectExpr(
            "id", "1 as cluster_no", f"{row_count}L as cluster_size", "0d as distance"
        )
    points = points.withColumn("features", array_to_vector(nutrient_array))
    clustered = (
        KMeans(k=num_clusters, seed=seed, initSteps=3, tol=0.5)
        .fit(points)
        .transform(points)
    )
    means = (
        F.avg(nutrient).alias(f"mean_{nutrient}") for nutrient in PROFILE_NUTRIENTS
    )
    cluster_stats = clustered.groupBy("prediction").agg(
        F.count("*").alias("cluster_size"), *means
    )
    distance_sql = f"sqrt({' + '.join(f'power({nutrient} - mean_{nutrient}, 2)' for nutrient in PROFILE_NUTRIENTS)}) as distance"
    joined = lookup_join(clustered, cluster_stats, ["prediction"], "id")
    return joined.selectExpr(
        "id", "prediction + 1 as cluster_no", "cluster_size", distance_sql
    )
