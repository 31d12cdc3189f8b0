"""Housing market statistics: trends, roll-ups, price percentiles and outliers.

Operators may scan ``valid_listings`` more than once, so it should be a materialized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.operators.listings.zones import district, province
from gleanery.operators.medians import GROUP_LIMIT, exact_medians, median_of_sorted_sql
from gleanery.sources.scratch import materialize

_ZONE_MARKET_KEYS = ["zone", "market"]


def compute_monthly_medians(
    valid_listings: DataFrame, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Compute the monthly and cumulative median price per square metre for each zone and market."""
    prices = valid_listings.selectExpr(
        *_ZONE_MARKET_KEYS, "price_sqm", "trunc(first_seen, 'month') as month_start"
    )
    monthly_counts = prices.groupBy(*_ZONE_MARKET_KEYS, "month_start").count()
    zones = monthly_counts.groupBy(*_ZONE_MARKET_KEYS).agg(
        F.sum("count").alias("n"), F.collect_list("month_start").alias("months")
    )
    hot_keys = materialize_with_stats(zones.filter(F.col("n") > group_limit).drop("n"))
    if hot_keys.count:
        small_zones = _monthly_medians_small_zones(
            lookup_join(prices, hot_keys, _ZONE_MARKET_KEYS, "price_sqm", "left_anti")
        )
        large_zones = _monthly_medians_large_zones(
            lookup_join(prices, hot_keys, _ZONE_MARKET_KEYS, "price_sqm"), group_limit
        )
        medians = small_zones.unionByName(large_zones)
    else:
        medians = _monthly_medians_small_zones(prices)
    window = Window.partitionBy(*_ZONE_MARKET_KEYS).orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    return medians.withColumn(
        "month_ratio",
        F.when(is_consecutive, F.col("median_sqm") / F.lag("median_sqm").over(window)),
    )


def _monthly_medians_small_zones(prices: DataFrame) -> DataFrame:
    """Compute the medians by sorting all prices of each zone and market within a single task."""
    by_month = prices.repartition(*_ZONE_MARKET_KEYS).groupBy(
        *_ZONE_MARKET_KEYS, "month_start"
    )
    cumulative_prices = F.collect_list("own").over(
        Window.partitionBy(*_ZONE_MARKET_KEYS).orderBy("month_start")
    )
    return (
        by_month.agg(F.expr("sort_array(collect_list(price_sqm)) as own"))
        .withColumn("so_far", F.sort_array(F.flatten(cumulative_prices)))
        .selectExpr(
            *_ZONE_MARKET_KEYS,
            "month_start",
            "bigint(size(own)) as listings",
            f"{median_of_sorted_sql('own')} as median_sqm",
            f"{median_of_sorted_sql('so_far')} as running_median_sqm",
        )
    )


def _monthly_medians_large_zones(prices: DataFrame, group_limit: int) -> DataFrame:
    """Compute the medians by replicating each price into its monthly group and every cumulative group it falls in."""
    monthly = prices.selectExpr(
        *_ZONE_MARKET_KEYS, "price_sqm", "month_start", "false as running"
    )
    cumulative = prices.withColumn("until", F.explode("months")).filter(
        "until >= month_start"
    )
    combined = monthly.unionByName(
        cumulative.selectExpr(
            *_ZONE_MARKET_KEYS, "price_sqm", "until as month_start", "true as running"
        )
    )
    return (
        exact_medians(
            combined,
            [*_ZONE_MARKET_KEYS, "month_start", "running"],
            "price_sqm",
            group_limit,
        )
        .groupBy(*_ZONE_MARKET_KEYS, "month_start")
        .agg(
            F.expr("max(if(running, null, n)) as listings"),
            F.expr("max(if(running, null, median)) as median_sqm"),
            F.expr("max(if(running, median, null)) as running_median_sqm"),
        )
    )


def summarize_regions(valid_listings: DataFrame, deals: DataFrame) -> DataFrame:
    """Roll up listing counts, exact median prices and deals by district, by province and overall."""
    keys = ["scope", "province", "district"]

    def expand_scopes(df: DataFrame, *columns: str) -> DataFrame:
        with_region = df.select(
            province("zone").alias("p"), district("zone").alias("d"), *columns
        )
        scopes = "stack(3, 'district', p, d, 'province', p, 'ALL', 'all', 'ALL', 'ALL') as (scope, province, district)"
        return with_region.selectExpr(scopes, *columns)

    prices = (
        exact_medians(
            expand_scopes(valid_listings, "market", "price_sqm"),
            [*keys, "market"],
            "price_sqm",
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(if(market = 'premium', n, 0)) as premium_count"),
            F.expr("sum(if(market = 'flipping', n, 0)) as flipping_count"),
            F.expr("max(if(market = 'premium', median, null)) as premium_median"),
            F.expr("max(if(market = 'flipping', median, null)) as flipping_median"),
        )
    )
    profits = expand_scopes(deals, "profit").groupBy(*keys)
    profits = profits.agg(
        F.count("*").alias("deals"), F.sum("profit").alias("deal_profit")
    )
    return prices.join(profits, keys, "left").fillna(0, ["deals", "deal_profit"])


def compute_price_percentiles(
    valid_listings: DataFrame, accuracy: int = 400
) -> DataFrame:
    """Approximate p10, p50 and p90 unit prices per zone and market in one pass, with rank error ``1 / accuracy``."""
    percentiles = F.percentile_approx("price_sqm", [0.1, 0.5, 0.9], accuracy)
    stats = valid_listings.groupBy(*_ZONE_MARKET_KEYS).agg(
        F.count("*").alias("listings"), percentiles.alias("band")
    )
    return stats.selectExpr(
        "market",
        "zone",
        "listings",
        "band[0] as p10",
        "band[1] as p50",
        "band[2] as p90",
    )


def find_price_outliers(
    valid_listings: DataFrame, min_listings: int = 5, max_score: float = 5
) -> DataFrame:
    """Find listings more than ``max_score`` median absolute deviations (``mad``) from their zone and market median."""
    medians = exact_medians(valid_listings, _ZONE_MARKET_KEYS, "price_sqm").filter(
        F.col("n") >= min_listings
    )
    medians = medians.selectExpr(*_ZONE_MARKET_KEYS, "median as median_sqm")
    with_median = lookup_join(
        valid_listings.select(*_ZONE_MARKET_KEYS, "id", "price_sqm"),
        medians,
        _ZONE_MARKET_KEYS,
        "id",
    )
    deviations = materialize(
        with_median.selectExpr("*", "price_sqm - median_sqm as gap")
    )
    mads = (
        exact_medians(deviations, _ZONE_MARKET_KEYS, "abs(gap)")
        .filter("median > 0")
        .selectExpr(*_ZONE_MARKET_KEYS, "median as mad")
    )
    outliers = lookup_join(deviations, mads, _ZONE_MARKET_KEYS, "id").filter(
        F.abs("gap") > F.col("mad") * max_score
    )
    return outliers.selectExpr(
        "market", "id", "zone", "price_sqm", "median_sqm", "mad", "gap / mad as score"
    )
