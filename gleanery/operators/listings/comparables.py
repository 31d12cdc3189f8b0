"""Comparables for a resale estimate: the premium homes in the same zone that are closest in area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import lookup_join
from gleanery.operators.keyed import top_per_key
from gleanery.operators.running import running_totals
from gleanery.sources.scratch import materialize


def find_comparables_by_area(
    deals: DataFrame, valid_listings: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each deal's ``limit`` nearest premium homes by area, with the profit implied by their unit prices.

    Ties go to the latest ``first_seen``. To avoid a cross join within each zone, the distinct premium areas are
    ranked and each distinct deal area is joined only to neighbouring ranks. Intermediate steps keep ``limit + 1``
    candidates because a deal may also be listed as a premium home. ``deals`` is scanned more than once.
    """
    keys = ["zone", "area"]
    homes = top_per_key(
        valid_listings.filter("market = 'premium' and area > 0"),
        keys,
        [F.desc("first_seen"), "seq"],
        limit + 1,
    )
    homes = homes.selectExpr(
        *keys, "struct(-unix_date(first_seen) as age, seq, id, area, price_sqm) as home"
    )
    areas = homes.unionByName(deals.select(*keys).distinct(), allowMissingColumns=True)
    areas = areas.groupBy(*keys).agg(
        F.collect_list("home").alias("homes"), F.expr("bool_or(home is null) as asked")
    )
    areas = materialize(
        running_totals(
            areas, ["zone"], "area", sums={"place": F.expr("int(size(homes) > 0)")}
        )
    )

    nearby_ranks = F.explode(
        F.sequence(F.col("place") - limit, F.col("place") + limit + 1)
    ).alias("place")
    premium_areas = areas.filter("size(homes) > 0").select("zone", "place", "homes")
    candidates = lookup_join(
        areas.filter("asked").select(*keys, nearby_ranks),
        premium_areas,
        ["zone", "place"],
        "area",
    )
    area_diffs = F.expr(
        "transform(homes, home -> struct(abs(home.area - area) as gap, home))"
    )
    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list(area_diffs))), 1, limit + 1
    ).alias("nearest")

    comparables_expr = f"posexplode(slice(filter(nearest, other -> other.home.id != id), 1, {limit})) as (n, other)"
    return (
        lookup_join(deals, candidates.groupBy(*keys).agg(nearest), keys, "id")
        .selectExpr("*", comparables_expr)
        .selectExpr(
            "id",
            "n + 1 as rank",
            "zone",
            "other.home.id as comparable_id",
            "other.home.area as comparable_area",
            "other.home.price_sqm as comparable_sqm",
            "other.gap as area_gap",
            "other.home.price_sqm * area - total_investment as implied_profit",
        )
    )
