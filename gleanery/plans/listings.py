"""Queries on real estate listings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.jobs import listings as jobs
from gleanery.jobs.listings import ListingStore
from gleanery.operators.keyed import flag_members, unseen
from gleanery.operators.listings import (
    comparables,
    market,
    pages,
    repeats,
    reports,
    valuation,
    zones,
)
from gleanery.operators.listings.valuation import LISTING_KEY, DealRules
from gleanery.session import run_concurrently
from gleanery.sources.history import conform_to_schema
from gleanery.sources.scratch import materialize, create_scratch_folder
from gleanery.sources.tables import read_documents, read_table

RUN_TIME = datetime(2025, 7, 1, 8, 30, tzinfo=UTC)
EARLIER_RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)

MASTER_COLUMNS = ["market", "id", "seq", "first_seen", *pages.CARD_FIELDS, "zone"]
DEAL_METRIC_COLUMNS = [
    "zone",
    "premium_median",
    "peer_median",
    "zone_density",
    "profit",
    "deviation_pct",
]


def _create_store(spark: SparkSession) -> ListingStore:
    return ListingStore(spark, create_scratch_folder(spark, "listings"))


def _create_populated_store(spark: SparkSession, data_dir: str) -> ListingStore:
    store = _create_store(spark)
    jobs.insert_new_listings(store, read_table(spark, data_dir, "listings"))
    return store


def _load_masters(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the first sighting of each listing, pruned to its key, ``seq``, zone, unit price and ``columns``."""
    listings_df = read_table(spark, data_dir, "listings")
    return valuation.deduplicate_sightings(
        listings_df.select(*LISTING_KEY, "seq", "zone", "price_sqm", *columns)
    )


def _load_valid_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return materialize(
        valuation.filter_valid_listings(_load_masters(spark, data_dir, *columns))
    )


def _load_valued_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return valuation.value_listings(
        _load_valid_listings(spark, data_dir, "price", "area", *columns)
    )


def _compute_deals(valid_df: DataFrame) -> DataFrame:
    return valuation.screen_deals(valuation.value_listings(valid_df))


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(read_documents(spark, data_dir, "listing_pages"))


def _read_zone_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "zone_responses")


def _read_crawl_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_documents(spark, data_dir, "listing_pages"), _read_zone_responses(
        spark, data_dir
    )


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every advert card on the result pages into a typed listing row."""
    cards_df = pages.select_cards(_read_parsed_pages(spark, data_dir))
    return cards_df.select(
        "crawl_id", "page_no", "position", "market", "id", *pages.CARD_FIELDS
    ).distinct()


def crawl_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the pages a routine crawl keeps: those before its first empty page and within its market's page limit."""
    pages_df = pages.mark_crawl_end(
        materialize(pages.select_distinct_pages(_read_parsed_pages(spark, data_dir)))
    )
    return pages_df.withColumn("kept", F.col("before_end") & pages.within_page_limit())


def zone_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone or status code from each advert's first lookup."""
    return zones.resolve_zones(_read_zone_responses(spark, data_dir))


def zone_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverts excluded from valuation by a failed first lookup, with a later response's zone or for retry."""
    return zones.find_failed_lookups(_read_zone_responses(spark, data_dir))


def listing_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scans into the insert-only master table and return it with each listing's sighting count."""
    listings_df = read_table(spark, data_dir, "listings")
    sighting_counts_df = listings_df.groupBy(*LISTING_KEY).agg(
        F.count_distinct("seq").alias("sightings")
    )
    masters_df = _create_populated_store(spark, data_dir).masters.read()
    return masters_df.join(sighting_counts_df, list(LISTING_KEY)).select(
        *MASTER_COLUMNS, "sightings"
    )


def listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawled pages into the master table and return it; ``is_new`` flags the inserted rows."""
    pages_df, responses_df = _read_crawl_tables(spark, data_dir)
    store, adverts = run_concurrently(
        spark,
        lambda: _create_populated_store(spark, data_dir),
        lambda: jobs.extract_adverts(pages_df),
    )
    existing_df = conform_to_schema(store.masters.read(), jobs.LISTING_SCHEMA)
    inserted_df = conform_to_schema(
        jobs.store_new_adverts(store, adverts, responses_df).added, jobs.LISTING_SCHEMA
    )
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        inserted_df.withColumn("is_new", F.lit(True))
    )


def crawl_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, cards, new listings and failed zone lookups per crawl."""
    pages_df = pages.mark_crawl_end(
        materialize(_read_parsed_pages(spark, data_dir).distinct())
    )
    existing_keys_df = (
        read_table(spark, data_dir, "listings").select(*LISTING_KEY).distinct()
    )
    new_adverts_df = unseen(
        pages.deduplicate_adverts(pages.select_cards(pages_df.filter("before_end"))),
        existing_keys_df,
        LISTING_KEY,
    )
    return pages.compute_crawl_stats(
        pages_df,
        zones.attach_zones(new_adverts_df, _read_zone_responses(spark, data_dir)),
    )


def master_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master records to CSV and read them back."""
    path = f"{create_scratch_folder(spark, 'exchange')}/masters"
    jobs.export_masters(
        valuation.deduplicate_sightings(read_table(spark, data_dir, "listings")), path
    )
    return jobs.read_exported_masters(spark, path)


def listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored listing as valid for valuation or with its rejection reason."""
    masters_df = _load_masters(spark, data_dir)
    return masters_df.select(
        "market", "id", "zone", "price_sqm", valuation.verdict().alias("verdict")
    )


def zone_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's exact median price per square metre and listing count for both markets."""
    return valuation.compute_zone_stats(_load_valid_listings(spark, data_dir))


def listing_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resale value, investment, profit, ROI and peer deviation for every home with a premium comparable."""
    input_columns = [
        "id",
        "zone",
        "price",
        "area",
        "premium_median",
        "peer_median",
        "zone_density",
    ]
    derived_columns = [
        "renovation",
        "resale_value",
        "total_investment",
        "profit",
        "roi_pct",
        "deviation_pct",
    ]
    return _load_valued_listings(spark, data_dir).select(
        *input_columns, *derived_columns
    )


def arbitrage_deals(
    spark: SparkSession, data_dir: str, rules: DealRules = DealRules()
) -> DataFrame:
    """Run the deal job with all its reports, and return the deals it recorded."""
    result = jobs.find_deals(_create_populated_store(spark, data_dir), RUN_TIME, rules)
    return result.deals.drop("renovation", "url", "recorded_on")


def arbitrage_rerun(
    spark: SparkSession, data_dir: str, first_run: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Run the deal job on the listings seen before ``first_run``, then on all listings; return the deals table."""
    store = _create_store(spark)
    masters_df = materialize(
        valuation.deduplicate_sightings(read_table(spark, data_dir, "listings"))
    )
    is_before_first_run = F.col("first_seen") < first_run.date()
    for run_time, batch_filter in (
        (first_run, is_before_first_run),
        (RUN_TIME, ~is_before_first_run),
    ):
        store.masters.append(masters_df.filter(batch_filter))
        jobs.find_deals(store, run_time, charts=False)
    run_no = F.when(F.col("recorded_on") == first_run.date(), 1).otherwise(2)
    return store.deals.read().select("id", run_no.alias("run_no"), *DEAL_METRIC_COLUMNS)


def pages_to_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return its deals, flagging new listings and those that were already deals."""
    store = _create_populated_store(spark, data_dir)
    existing_df = valuation.filter_valid_listings(store.masters.read())
    previous_deals_df, (ingest_result, deal_result) = run_concurrently(
        spark,
        lambda: _compute_deals(existing_df),
        lambda: jobs.run_daily(
            store, *_read_crawl_tables(spark, data_dir), RUN_TIME, charts=False
        ),
    )
    deals_df = deal_result.deals.select("id", *DEAL_METRIC_COLUMNS)
    deals_df = flag_members(
        deals_df, ingest_result.added.filter("market = 'flipping'"), ["id"], "is_new"
    )
    return flag_members(deals_df, previous_deals_df, ["id"], "was_deal")


def top_deals(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most profitable deals, with labels truncated to fit a chart."""
    valued_df = materialize(_load_valued_listings(spark, data_dir, "title"))
    return reports.profit_ranking(
        valued_df, valuation.select_deals_or_near_misses(valued_df), limit
    )


def near_miss_fallback(
    spark: SparkSession,
    data_dir: str,
    min_profits: Sequence[int] = (40_000, 1_000_000_000),
) -> DataFrame:
    """Return the deals a run would publish at each profit threshold, falling back to near misses if there are none."""
    valued_df = materialize(_load_valued_listings(spark, data_dir))
    selected_dfs = [
        valuation.select_deals_or_near_misses(
            valued_df, DealRules(min_profit=threshold)
        ).select(
            F.lit(threshold).cast("bigint").alias("min_profit"),
            "id",
            "label",
            "profit",
            "deviation_pct",
        )
        for threshold in min_profits
    ]
    return reduce(DataFrame.unionByName, selected_dfs)


def deal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one message per deal to the alert outbox, excluding auctions, garages and limited ownership."""
    deals_df = valuation.screen_deals(
        _load_valued_listings(spark, data_dir, "title", "url")
    )
    return _create_store(spark).outbox.add(reports.build_alert_messages(deals_df))


def deal_case_studies(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the Markdown report on the three most profitable deals, and return its sections."""
    selected_df = valuation.select_deals_or_near_misses(
        materialize(_load_valued_listings(spark, data_dir, "title", "url"))
    )
    return jobs.publish_case_studies(_create_store(spark), selected_df, run_time)


def deviation_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Build a histogram of the valued homes' asking price deviations from their zone medians."""
    return reports.build_deviation_histogram(
        materialize(_load_valued_listings(spark, data_dir).select("deviation_pct")),
        bins,
    )


def price_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price-versus-area scatter data for all valued homes, with the selected ones as a second series."""
    valued_df = materialize(_load_valued_listings(spark, data_dir))
    return reports.build_price_area_scatter(
        valued_df, valuation.select_deals_or_near_misses(valued_df)
    )


def deal_offer_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum price, maximum renovation cost and minimum resale price at which each deal qualifies."""
    return valuation.compute_offer_limits(
        materialize(_load_valued_listings(spark, data_dir))
    )


def deal_comparables(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find the premium homes in each deal's zone that are closest to it in area, with the profit each implies."""
    valid_df = _load_valid_listings(spark, data_dir, "price", "area", "first_seen")
    return comparables.find_comparables_by_area(
        materialize(_compute_deals(valid_df)), valid_df, limit
    )


def deal_sensitivity(
    spark: SparkSession,
    data_dir: str,
    renovation_costs: Sequence[int] = (600, 800, 1000, 1200, 1500),
    min_profits: Sequence[int] = (20_000, 40_000, 80_000),
) -> DataFrame:
    """Compute the deal count and profit for each combination of renovation cost and profit threshold."""
    return valuation.compute_sensitivity_grid(
        _load_valued_listings(spark, data_dir), renovation_costs, min_profits
    )


def deal_backtest(
    spark: SparkSession, data_dir: str, rules: DealRules = DealRules()
) -> DataFrame:
    """Backtest the homes that were deals on the day they were first seen against later premium prices."""
    return jobs.backtest_deals(_create_populated_store(spark, data_dir), rules).deals


def province_profit_map(
    spark: SparkSession, data_dir: str, rules: DealRules = DealRules()
) -> DataFrame:
    """Run the profit map job, and return the map's data."""
    store = _create_populated_store(spark, data_dir)
    jobs.create_masters(store)
    return jobs.write_profit_by_province(store, rules)


def profit_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the homes used for the profit map, flagging those that also pass the strict deal screen."""
    masters_df = materialize(_load_masters(spark, data_dir, "price", "area", "title"))
    profitable_df, deals_df = run_concurrently(
        spark,
        lambda: valuation.find_profitable_homes(masters_df),
        lambda: _compute_deals(valuation.filter_valid_listings(masters_df)),
    )
    points_df = profitable_df.select(
        "id", "title", "zone", "province", "premium_median", "profit", "on_map"
    )
    return flag_members(points_df, deals_df, ["id"], "is_deal")


def zone_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly median price and its running median over all months to date."""
    return market.compute_monthly_medians(
        _load_valid_listings(spark, data_dir, "first_seen")
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prices and deals by district, by province and overall."""
    valid_df = _load_valid_listings(spark, data_dir, "price", "area")
    return market.summarize_regions(valid_df, _compute_deals(valid_df))


def zone_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per zone and market."""
    return market.compute_price_percentiles(
        valuation.filter_valid_listings(_load_masters(spark, data_dir))
    )


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverts whose asking price changed after the sighting stored in the master table."""
    return repeats.summarize_price_changes(read_table(spark, data_dir, "listings"))


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price outliers in each zone, flagging those that passed the deal screen."""
    valid_df = _load_valid_listings(spark, data_dir, "price", "area")
    outliers_df, deals_df = run_concurrently(
        spark,
        lambda: market.find_price_outliers(valid_df),
        lambda: _compute_deals(valid_df),
    )
    return flag_members(outliers_df, deals_df, LISTING_KEY, "is_deal")


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings that advertise the same home under different ids."""
    return repeats.group_duplicate_listings(
        _load_valid_listings(
            spark, data_dir, "first_seen", "title", "price", "rooms", "area"
        )
    )
