"""Point-in-time backtest of the deal screen, evaluating each home as of the day it was first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import lookup_join
from gleanery.operators.listings.valuation import (
    DealRules,
    screen_deals,
    pivot_by_market,
    with_valuation,
)
from gleanery.operators.medians import medians_as_of
from gleanery.operators.running import BLOCK_BITS

_ZONE_DAY_KEYS = ["zone", "first_seen"]


def past_deals(
    listings: DataFrame, rules: DealRules = DealRules(), block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return the homes that qualified as deals on their ``first_seen`` date, with the zone stats as of that date.

    ``later_count`` is the number of premium homes in the zone first seen after that date. ``later_median`` is their
    median unit price, ``later_profit`` is the profit at that median, and ``held`` is whether it still meets the
    threshold. The last three are null if there are no such homes.
    ``listings`` must contain only valid listings and is scanned more than once.
    """
    homes = listings.filter("market = 'flipping'")
    stack_expr = "stack(3, 'flipping', false, 'premium', false, 'premium', true) as (market, later)"
    as_of_dates = homes.select(*_ZONE_DAY_KEYS).distinct().selectExpr("*", stack_expr)
    medians = medians_as_of(
        listings,
        as_of_dates,
        ["zone", "market"],
        "price_sqm",
        "first_seen",
        "id",
        block_bits,
    )
    zone_stats = pivot_by_market(
        medians.withColumn("market", F.expr("if(later, null, market)")),
        _ZONE_DAY_KEYS,
        F.expr("sum(if(later, n, 0)) as later_count"),
        F.expr("max(if(later, median, null)) as later_median"),
    )
    deals = screen_deals(
        with_valuation(lookup_join(homes, zone_stats, _ZONE_DAY_KEYS, "id"), rules),
        rules,
    )
    return deals.selectExpr(
        *(
            "id",
            *_ZONE_DAY_KEYS,
            "premium_median",
            "peer_median",
            "zone_density",
            "profit",
            "later_count",
            "later_median",
        ),
        "later_median * area - total_investment as later_profit",
    ).withColumn("held", F.col("later_profit") >= rules.min_profit)
