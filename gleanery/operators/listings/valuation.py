"""Value homes to renovate (market ``flipping``) against renovated homes in the same zone (market ``premium``)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import round_half_up
from gleanery.operators.joins import lookup_join
from gleanery.operators.keyed import first_per_key, top_rows
from gleanery.operators.listings.zones import (
    PROVINCE_CENTRES,
    geocode_provinces,
    province,
    invalid_zone_reason,
)
from gleanery.operators.medians import exact_medians, weighted_medians
from gleanery.sources.scratch import materialize

LISTING_KEY = ("id", "market")
DEAL_LABEL = "Arbitrage"
NEAR_MISS_LABEL = "Near-Miss / Best Available"


@dataclass(frozen=True)
class DealRules:
    """Renovation cost and the thresholds a valued home must meet to qualify as a deal. Amounts are in euros."""

    renovation_sqm: float = 1000
    min_profit: float = 40_000
    min_zone_density: int = 2
    min_area: int = 40
    max_premium_median: float = 12_000
    max_deviation_pct: float = 0

    def trusts_figures(self) -> Column:
        """Check that the zone has enough peers and a plausible benchmark, and the home is large enough to resell."""
        return (
            (F.col("zone_density") >= self.min_zone_density)
            & (F.col("area") >= self.min_area)
            & (F.col("premium_median") <= self.max_premium_median)
        )

    def is_fairly_priced(self) -> Column:
        return self.trusts_figures() & (
            F.col("deviation_pct") <= self.max_deviation_pct
        )

    def is_deal(self) -> Column:
        return self.is_fairly_priced() & (F.col("profit") >= self.min_profit)


def deduplicate_sightings(listings: DataFrame) -> DataFrame:
    """Deduplicate sightings into master records, keeping the first ingested row per market and id."""
    return first_per_key(listings, LISTING_KEY, "seq")


def verdict() -> Column:
    """Return ``valid`` if the listing is eligible for valuation, otherwise the first rejection reason."""
    return F.coalesce(
        invalid_zone_reason(F.col("zone")),
        F.expr("if(price_sqm > 0, 'valid', 'no_unit_price')"),
    )


def filter_valid_listings(master_listings: DataFrame) -> DataFrame:
    return master_listings.filter(
        (F.col("price_sqm") > 0) & invalid_zone_reason(F.col("zone")).isNull()
    )


def compute_zone_stats(listings: DataFrame) -> DataFrame:
    """Compute each market's exact median price per square metre and listing count, with one row per zone."""
    return pivot_by_market(
        exact_medians(listings, ["zone", "market"], "price_sqm"), ["zone"]
    )


def count_listings_by_price(listings: DataFrame) -> DataFrame:
    """Count listings by zone, market and price per square metre."""
    return listings.groupBy("zone", "market", "price_sqm").agg(
        F.count("*").alias("listings")
    )


def zone_stats_from_counts(price_counts: DataFrame) -> DataFrame:
    """Derive the ``compute_zone_stats`` result from one or more stored outputs of ``count_listings_by_price``."""
    return pivot_by_market(
        weighted_medians(price_counts, ["zone", "market"], "price_sqm", "listings"),
        ["zone"],
    )


def pivot_by_market(
    medians: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot the ``median`` and count ``n`` of both markets into one row per key, along with any ``extra_aggs``."""
    return medians.groupBy(*keys).agg(
        F.expr("max(if(market = 'premium', median, null)) as premium_median"),
        F.expr("sum(if(market = 'premium', n, 0)) as premium_count"),
        F.expr("max(if(market = 'flipping', median, null)) as peer_median"),
        F.expr("sum(if(market = 'flipping', n, 0)) as zone_density"),
        *extra_aggs,
    )


def with_profit(homes: DataFrame, renovation_sqm: float | Column) -> DataFrame:
    """Add renovation cost, resale value at ``premium_median``, total investment, profit and ROI."""
    return homes.withColumn(
        "renovation", F.expr("double(area)") * renovation_sqm
    ).selectExpr(
        "*",
        "premium_median * area as resale_value",
        "price + renovation as total_investment",
        "resale_value - total_investment as profit",
        "if(total_investment = 0, 0, profit / total_investment * 100) as roi_pct",
    )


def peer_deviation() -> Column:
    """Return the percentage deviation of the asking price per square metre from the peer median, or 0 if unknown."""
    deviation_pct = F.expr(
        "if(peer_median > 0, (price_sqm - peer_median) / peer_median * 100, null)"
    )
    return F.coalesce(round_half_up(deviation_pct, 2), F.lit(0.0))


def value_listings(
    valid_listings: DataFrame, rules: DealRules = DealRules()
) -> DataFrame:
    """Value every home to renovate whose zone has a premium comparable. Scans ``valid_listings`` more than once."""
    return value_with_zone_stats(
        valid_listings, compute_zone_stats(valid_listings), rules
    )


def value_with_zone_stats(
    valid_listings: DataFrame, zone_stats: DataFrame, rules: DealRules = DealRules()
) -> DataFrame:
    """Value homes using precomputed ``zone_stats``. Scans ``valid_listings`` once, and only its ``flipping`` rows."""
    zone_stats = zone_stats.filter("zone_density > 0")
    homes = lookup_join(
        valid_listings.filter("market = 'flipping'"),
        zone_stats,
        ["zone"],
        "id",
        counts="zone_density",
    )
    return with_valuation(homes, rules)


def with_valuation(homes: DataFrame, rules: DealRules) -> DataFrame:
    """Add profit and peer deviation to homes already joined to zone stats, dropping any with no premium comparable."""
    homes = homes.filter("premium_count > 0").drop("premium_count")
    return with_profit(homes, rules.renovation_sqm).withColumn(
        "deviation_pct", peer_deviation()
    )


def screen_deals(valuations: DataFrame, rules: DealRules = DealRules()) -> DataFrame:
    return valuations.filter(rules.is_deal())


def select_deals_or_near_misses(
    valuations: DataFrame, rules: DealRules = DealRules(), near_miss_limit: int = 3
) -> DataFrame:
    """Return the deals, falling back to the top near misses if there are none. Adds ``label``."""
    deals = select_labelled_deals(valuations, rules)
    return (
        select_near_misses(valuations, rules, near_miss_limit)
        if deals.isEmpty()
        else deals
    )


def select_labelled_deals(
    valuations: DataFrame, rules: DealRules = DealRules()
) -> DataFrame:
    return screen_deals(valuations, rules).withColumn("label", F.lit(DEAL_LABEL))


def select_near_misses(
    valuations: DataFrame, rules: DealRules = DealRules(), limit: int = 3
) -> DataFrame:
    """Return the most profitable homes with a reliable valuation, labelled as near misses."""
    top_homes = top_by_profit(valuations.filter(rules.trusts_figures()), limit)
    return top_homes.drop("rank").withColumn("label", F.lit(NEAR_MISS_LABEL))


def top_by_profit(valuations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` homes by profit with their ``rank``, breaking ties by id."""
    return top_rows(
        valuations.filter("profit is not null"), [-F.col("profit"), F.col("id")], limit
    )


def compute_offer_limits(
    valuations: DataFrame, rules: DealRules = DealRules()
) -> DataFrame:
    """Compute how far each input can worsen, holding the others fixed, before a home stops qualifying as a deal.

    ``limited_by`` names the binding constraint on the price: ``profit`` or ``peers``. A home is part of its own peer
    group, so raising its price also raises the median, up to the lowest price in the upper half of the zone. That
    limit is exact if no deviation is allowed (ignoring the screen's rounding), and conservative otherwise.
    ``valuations`` must contain every home in its zones, and is scanned twice.
    """
    next_price_expr = "if(2 * count_if(price_sqm <= peer_median) > count(*) + 1, max(peer_median), min(dearer)) as next_up"
    by_zone = valuations.withColumn(
        "dearer", F.expr("if(price_sqm > peer_median, price_sqm, null)")
    ).groupBy("zone")
    deals = lookup_join(
        screen_deals(valuations, rules),
        by_zone.agg(F.expr(next_price_expr)),
        ["zone"],
        "id",
    )

    allowed_sqm = F.col("peer_median") * (1 + rules.max_deviation_pct / 100)
    max_fair_sqm = (
        F.greatest(allowed_sqm, "next_up")
        if rules.max_deviation_pct >= 0
        else allowed_sqm
    )
    peer_limit = F.when(
        F.col("zone_density") > 1, F.greatest("price", max_fair_sqm * F.col("area"))
    )
    return deals.withColumns(
        {"slack": F.col("profit") - rules.min_profit, "peer_limit": peer_limit}
    ).selectExpr(
        "id",
        "price",
        "profit",
        "least(price + slack, peer_limit) as max_price",
        "if(peer_limit < price + slack, 'peers', 'profit') as limited_by",
        "(renovation + slack) / area as max_renovation_sqm",
        "premium_median - slack / area as min_resale_sqm",
        "slack / resale_value * 100 as safety_pct",
    )


def compute_sensitivity_grid(
    valuations: DataFrame,
    renovation_costs: Sequence[int],
    min_profits: Sequence[int],
    rules: DealRules = DealRules(),
) -> DataFrame:
    """Compute deal count, zone count, and total and median profit for each renovation cost and profit threshold."""
    keys = ["renovation_sqm", "min_profit"]
    pairs = [
        f"struct({int(cost)}, {int(profit)})"
        for cost in renovation_costs
        for profit in min_profits
    ]
    grid_expr = f"inline(array({', '.join(pairs)})) as (renovation_sqm, min_profit)"
    homes = materialize(
        valuations.filter(rules.is_fairly_priced()).select(
            "zone", "price", "area", "premium_median"
        )
    )
    deals = with_profit(
        homes.selectExpr("*", grid_expr), F.col("renovation_sqm")
    ).filter("profit >= min_profit")
    totals = deals.groupBy(*keys).agg(
        F.count("*").alias("deals"),
        F.count_distinct("zone").alias("zones"),
        F.sum("profit").alias("total_profit"),
    )
    medians = exact_medians(deals, keys, "profit").select(
        *keys, F.col("median").alias("median_profit")
    )
    grid = valuations.sparkSession.range(1, numPartitions=1).selectExpr(grid_expr)
    return grid.join(totals, keys, "left").fillna(0).join(medians, keys, "left")


def find_profitable_homes(
    master_listings: DataFrame, rules: DealRules = DealRules()
) -> DataFrame:
    """Find profitable homes for the profit map using relaxed rules. Scans ``master_listings`` more than once.

    The map shows where margins are rather than what to buy, so any positive profit qualifies and zone validation
    excludes only nulls and HTTP errors. Adds ``province`` and ``on_map``.
    """
    zoned_listings = master_listings.filter(~F.col("zone").startswith("ERROR"))
    medians = exact_medians(
        zoned_listings.filter("market = 'premium'"), ["zone"], "price_sqm"
    )
    medians = medians.filter(F.col("median") <= rules.max_premium_median).selectExpr(
        "zone", "median as premium_median"
    )
    homes = lookup_join(
        zoned_listings.filter("market = 'flipping'"), medians, ["zone"], "id"
    )
    homes = (
        with_profit(homes, rules.renovation_sqm)
        .filter("profit > 0")
        .withColumn("province", province("zone"))
    )
    return homes.withColumn("on_map", F.col("province").isin(*PROVINCE_CENTRES))


def profit_by_province(homes: DataFrame) -> DataFrame:
    """Compute the heat map weights: home count and total profit per province, with its centre coordinates."""
    totals = homes.groupBy("province").agg(
        F.count("*").alias("points"), F.sum("profit").alias("total_profit")
    )
    return geocode_provinces(totals).select(
        "province", "lat", "lon", "points", "total_profit"
    )
