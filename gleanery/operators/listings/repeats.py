"""Detect price changes and homes listed under multiple ids, which the insert-only master tables do not track."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.components import connected_components
from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.operators.listings.valuation import LISTING_KEY
from gleanery.sources.scratch import materialize


def summarize_price_changes(listings: DataFrame, stretch_bits: int = 20) -> DataFrame:
    """Return the number of price changes, the last change date and the overall change for each repriced advert.

    Only the few adverts with more than one price are sorted. Their sightings are pre-aggregated into buckets
    (one day, ``2^stretch_bits`` values of ``seq``) that are then merged in order, so no single task holds the full
    history of a frequently seen advert.
    """
    priced = listings.filter("price > 0").select(
        *LISTING_KEY, "first_seen", "seq", "price"
    )
    adverts = priced.groupBy(*LISTING_KEY).agg(
        F.expr("min(price) < max(price) as differs")
    )
    repriced = materialize_with_stats(adverts.filter("differs").drop("differs"))
    deduplicated = (
        priced.distinct() if repriced.is_small else materialize(priced.distinct())
    )
    sightings = lookup_join(
        deduplicated, repriced, LISTING_KEY, "seq", "left_semi"
    ).selectExpr(
        "* except (price)",
        f"shiftright(seq, {stretch_bits}) as stretch",
        "1L as sightings",
        "0L as changes",
        "0L as cuts",
        "price as first_price",
        "price as last_price",
        "date(null) as last_change_on",
    )
    bucket_summaries = _merge_price_summaries(
        sightings, [*LISTING_KEY, "first_seen", "stretch"], ["seq"]
    )
    advert_summaries = _merge_price_summaries(
        bucket_summaries, ["market", "id"], ["first_seen", "stretch"]
    )
    return advert_summaries.withColumn(
        "change_pct", F.expr("(last_price - first_price) / first_price * 100")
    )


def _merge_price_summaries(
    summaries: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Merge consecutive price summaries, counting a change when ``first_price`` differs from the prior last price."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    with_adjacent_prices = summaries.withColumns(
        {
            "before": F.lag("last_price").over(window),
            "after": F.lead("first_price").over(window),
        }
    )
    return with_adjacent_prices.groupBy(*keys).agg(
        F.expr("sum(sightings) as sightings"),
        F.expr("sum(changes) + count_if(first_price != before) as changes"),
        F.expr("sum(cuts) + count_if(first_price < before) as cuts"),
        F.expr("max(if(before is null, first_price, null)) as first_price"),
        F.expr("max(if(after is null, last_price, null)) as last_price"),
        F.expr(
            "max(coalesce(last_change_on, if(first_price != before, first_seen, null))) as last_change_on"
        ),
    )


def group_duplicate_listings(valid_listings: DataFrame) -> DataFrame:
    """Cluster listings that advertise the same home under different ids. Scans ``valid_listings`` more than once.

    Listings with the same market, zone and area match on title, or on price and rooms. To avoid all-pairs edges,
    each is linked only to the first listing with the same match key. The clusters are the connected components.
    """
    homes = valid_listings.filter("area > 0")
    title_key = "if(title not in ('', 'N/A'), concat('title ', lower(title)), null)"
    offer_key = (
        "if(price > 0 and rooms > 0, concat_ws(' ', 'offer', price, rooms), null)"
    )
    match_keys = homes.selectExpr(
        "seq", "market", "zone", "area", f"stack(2, {title_key}, {offer_key}) as mark"
    ).dropna()
    keys = ["market", "zone", "area", "mark"]
    duplicate_keys = (
        match_keys.groupBy(*keys)
        .agg(F.min("seq").alias("b"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    components = connected_components(
        lookup_join(match_keys, duplicate_keys, keys, "seq").selectExpr("seq as a", "b")
    )
    members = homes.select(*LISTING_KEY, "seq", "first_seen").join(
        components.withColumnRenamed("node", "seq"), "seq"
    )
    members = materialize(members)
    clusters = members.groupBy("root").agg(
        F.min_by("id", "seq").alias("home_id"),
        F.count("*").alias("home_size"),
        F.min("first_seen").alias("first_advertised"),
    )
    return lookup_join(members, clusters, ["root"], "seq").select(
        "market", "id", "home_id", "home_size", "first_advertised"
    )
