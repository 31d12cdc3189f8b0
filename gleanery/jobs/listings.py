"""Property jobs: ingest listings into the master tables, find and publish deals, and report profit by province."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.joins import MaterializedTable, materialize_with_stats
from gleanery.operators.keyed import first_per_key, flag_members, unseen
from gleanery.operators.listings import pages as result_pages
from gleanery.operators.listings import reports, valuation
from gleanery.operators.listings.backtest import past_deals
from gleanery.operators.listings.valuation import LISTING_KEY, DealRules
from gleanery.operators.listings.zones import attach_zones
from gleanery.session import run_concurrently
from gleanery.sources.delimited import COMMA, read_csv, write_csv
from gleanery.sources.exports import write_lines, write_table
from gleanery.sources.history import AppendOnlyTable, BatchKeys, conform_to_schema
from gleanery.sources.scratch import materialize, materialize_with_metrics
from gleanery.sources.storage import Folder

log = logging.getLogger(__name__)

MARKETS = ("flipping", "premium")

LISTING_SCHEMA = (
    "market string, id string, first_seen date, title string, price bigint, price_sqm double, rooms bigint,"
    " area bigint, url string, zone string"
)
DEAL_SCHEMA = (
    "id string, title string, zone string, price bigint, area bigint, price_sqm double, premium_median double,"
    " peer_median double, zone_density bigint, resale_value double, total_investment double, profit double,"
    " deviation_pct double, renovation double, url string, recorded_on date"
)
PRICE_SCHEMA = "zone string, market string, price_sqm double, listings bigint"
ALERT_SCHEMA = (
    "id string, title string, price bigint, renovation bigint, resale_value bigint, profit bigint,"
    " profit_text string, deviation_pct double, zone string, zone_density bigint, url string, message string"
)


class ListingStore:
    """Storage for the property jobs: a master table per market, the deals table, the alert outbox and the reports.

    ``prices`` holds counts of valid master listings by zone, market and price, which is enough to compute medians.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        master_schema = f"{LISTING_SCHEMA}, seq bigint"
        self.masters = AppendOnlyTable(
            spark,
            f"{root}/masters",
            master_schema,
            LISTING_KEY,
            "market",
            bucketed=True,
            searched=["id", "zone"],
        )
        self.prices = AppendOnlyTable(
            spark, f"{root}/prices", PRICE_SCHEMA, ["zone", "market", "price_sqm"]
        )
        self.deals = AppendOnlyTable(
            spark, f"{root}/deals", DEAL_SCHEMA, ["id"], bucket_merges=True
        )
        self.outbox = AppendOnlyTable(
            spark, f"{root}/outbox", ALERT_SCHEMA, ["id"], bucket_merges=True
        )

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def has_master(self, market: str) -> bool:
        return Folder(self.spark, f"{self.masters.path}/market={market}").exists()


@dataclass(frozen=True)
class IngestRun:
    cards_found: int
    listings_added: int
    added: DataFrame = field(repr=False)


@dataclass(frozen=True)
class DealRun:
    analysed: int
    deals_found: int
    valued: DataFrame = field(repr=False)
    deals: DataFrame = field(repr=False)


@dataclass(frozen=True)
class BacktestRun:
    held: int
    failed: int
    unchecked: int
    deals: DataFrame = field(repr=False)


def insert_new_listings(store: ListingStore, listings: DataFrame) -> DataFrame:
    """Insert the first occurrence of each listing that is not yet in the master tables, and return the new rows."""
    return store.masters.add(valuation.deduplicate_sightings(listings))


def ingest_pages(
    store: ListingStore,
    pages: DataFrame,
    responses: DataFrame,
    market: str | None = None,
    limit_pages: bool = False,
) -> IngestRun:
    """Ingest new adverts from crawled pages into the master table of one ``market``, or of all markets.

    With ``limit_pages``, only the first few pages of each crawl are processed, as in a routine daily scan.
    """
    return store_new_adverts(
        store, extract_adverts(pages, market, limit_pages), responses
    )


def extract_adverts(
    pages: DataFrame, market: str | None = None, limit_pages: bool = False
) -> MaterializedTable:
    """Return the deduplicated adverts and the total card count. This first ingest step does not need the store."""
    if market is not None:
        pages = pages.filter(F.col("market") == market)
    if limit_pages:
        pages = pages.filter(result_pages.within_page_limit())
    parsed = materialize(result_pages.parse_pages(pages).distinct())
    cards = result_pages.select_cards(
        result_pages.mark_crawl_end(parsed).filter("before_end")
    )
    return materialize_with_stats(
        result_pages.deduplicate_adverts(cards), F.expr("nvl(sum(cards), 0)")
    )


def store_new_adverts(
    store: ListingStore, adverts: MaterializedTable, responses: DataFrame
) -> IngestRun:
    """Enrich the new ``adverts`` with their zones and append them to the master tables (the second ingest step)."""
    added = store.masters.append(attach_zones(store.masters.unseen(adverts), responses))
    run = IngestRun(adverts.totals[0], added.count(), added)
    log.info("%s", run)
    return run


def update_price_counts(store: ListingStore) -> int:
    """Incrementally update ``store.prices`` from new master table batches, and return its latest batch id."""
    last_counted_batch = store.prices.note().get("counted_lot", 0)
    latest_batch = store.masters.last_lot()
    if last_counted_batch < latest_batch:
        new_listings = valuation.filter_valid_listings(
            store.masters.read(last_counted_batch + 1, latest_batch)
        )
        store.prices.append(
            valuation.count_listings_by_price(new_listings), counted_lot=latest_batch
        )
    return store.prices.last_lot()


def find_deals(
    store: ListingStore,
    run_time: datetime,
    rules: DealRules = DealRules(),
    charts: bool = True,
) -> DealRun:
    """Value the homes that are not yet recorded as deals, then publish and record the new deals.

    Recorded homes still count as peers. The deals table is written last, so a rerun after a failure finds the same
    deals again, and the outbox deduplicates their alerts.
    """
    latest_batch = update_price_counts(store)
    valid_listings = valuation.filter_valid_listings(store.masters.read())
    valuations = valuation.value_with_zone_stats(
        valid_listings, valuation.zone_stats_from_counts(store.prices.read()), rules
    )
    valuations, analysed_count, deal_count = materialize_with_metrics(
        unseen(valuations, store.deals.read(), ["id"]),
        F.count("*"),
        F.count_if(rules.is_deal()),
    )
    deals = with_recorded_on(valuation.screen_deals(valuations, rules), run_time.date())
    steps = [
        lambda: write_csv(
            conform_to_schema(deals, DEAL_SCHEMA), store.report("daily_deals"), COMMA
        ),
        lambda: store.outbox.add(reports.build_alert_messages(deals)),
    ]
    if charts:
        selected = (
            valuation.select_labelled_deals(valuations, rules)
            if deal_count
            else valuation.select_near_misses(valuations, rules)
        )
        steps.append(lambda: publish_charts(store, valuations, selected, run_time))
    run_concurrently(store.spark, *steps)
    run = DealRun(
        analysed_count,
        deal_count,
        valuations,
        store.deals.append(deals, scored_lot=latest_batch, rules=asdict(rules)),
    )
    log.info("%s", run)
    return run


def record_new_deals(
    store: ListingStore, day: date, rules: DealRules = DealRules()
) -> DataFrame:
    """Record and return the same deals as ``find_deals``, valuing only the zones that have changed.

    Whether a home is a deal depends only on its zone and the rules. The deals table checkpoints the rules and the last
    price batch it processed. Zones in later batches are revalued, whichever job wrote them; if the rules have changed,
    all zones are.
    """
    latest_batch = update_price_counts(store)
    checkpoint = store.deals.note()
    last_scored_batch = (
        checkpoint["scored_lot"] if checkpoint.get("rules") == asdict(rules) else 0
    )
    zones = BatchKeys(store.prices.read(last_scored_batch + 1, latest_batch), "zone")
    deals = with_recorded_on(
        valuation.screen_deals(value_zones(store, zones, rules), rules), day
    )
    log.info(
        "valuing %d zone(s) after lot %d of %d",
        zones.values.count,
        last_scored_batch,
        latest_batch,
    )
    return store.deals.add(deals, scored_lot=latest_batch, rules=asdict(rules))


def value_zones(
    store: ListingStore, zones: BatchKeys, rules: DealRules = DealRules()
) -> DataFrame:
    """Value the homes in ``zones``, reading only the parts of the master and price tables that contain those zones.

    Other zones in those parts are filtered out in the join with the zone statistics. Statistics are computed for them
    too, so that the join can detect every skewed zone.
    """
    zone_stats = valuation.zone_stats_from_counts(zones.rows_of(store.prices.read()))
    zone_stats = flag_members(zone_stats, zones.values.rows, ["zone"], "_due")
    valid_listings = zones.rows_of(
        valuation.filter_valid_listings(store.masters.read())
    )
    return (
        valuation.value_with_zone_stats(valid_listings, zone_stats, rules)
        .filter("_due")
        .drop("_due")
    )


def enqueue_alerts(store: ListingStore) -> None:
    """Add an outbox message for each deal recorded since the last checkpoint that qualifies for an alert."""
    last_alerted_batch = store.outbox.note().get("alerted_lot", 0)
    latest_batch = store.deals.last_lot()
    store.outbox.add(
        reports.build_alert_messages(
            store.deals.read(last_alerted_batch + 1, latest_batch)
        ),
        alerted_lot=latest_batch,
    )


def with_recorded_on(deals: DataFrame, day: date) -> DataFrame:
    return deals.withColumn("recorded_on", F.lit(day))


def publish_charts(
    store: ListingStore, valuations: DataFrame, selected: DataFrame, run_time: datetime
) -> None:
    """Write the chart data and case studies for the ``selected`` homes, which are either deals or near misses."""
    run_concurrently(
        store.spark,
        lambda: write_csv(
            reports.profit_ranking(valuations, selected),
            store.report("profit_ranking"),
            COMMA,
        ),
        lambda: write_csv(
            reports.build_price_area_scatter(valuations, selected),
            store.report("price_against_area"),
            COMMA,
        ),
        lambda: write_csv(
            reports.build_deviation_histogram(valuations),
            store.report("deviation_histogram"),
            COMMA,
        ),
        lambda: publish_case_studies(store, selected, run_time),
    )


def publish_case_studies(
    store: ListingStore, selected: DataFrame, run_time: datetime
) -> DataFrame:
    """Write the Markdown report, with a name that indicates whether it covers deals or near misses."""
    case_studies, name = materialize_with_metrics(
        reports.build_case_studies(selected, run_time), F.max("report_name")
    )
    if name is not None:
        write_lines(
            case_studies.coalesce(1),
            store.report(name),
            reports.render_case_study(),
            "rank",
        )
    return case_studies


def run_daily(
    store: ListingStore,
    pages: DataFrame,
    responses: DataFrame,
    run_time: datetime,
    rules: DealRules = DealRules(),
    charts: bool = True,
) -> tuple[IngestRun, DealRun]:
    """Ingest the pages of both markets, then find deals in the updated master tables."""
    return ingest_pages(store, pages, responses), find_deals(
        store, run_time, rules, charts
    )


def backtest_deals(store: ListingStore, rules: DealRules = DealRules()) -> BacktestRun:
    """Write the deals the rules would have selected as of each home's first day, and count those later confirmed."""
    deals, *outcome_counts = materialize_with_metrics(
        past_deals(valuation.filter_valid_listings(store.masters.read()), rules),
        *(
            F.expr(f"count_if(held <=> {outcome})")
            for outcome in ("true", "false", "null")
        ),
    )
    run = BacktestRun(
        *outcome_counts, write_table(deals, store.report("deal_backtest"))
    )
    log.info("%s", run)
    return run


def write_profit_by_province(
    store: ListingStore, rules: DealRules = DealRules()
) -> DataFrame:
    """Write the profit per province. Fail if a master table is missing, because the map would be misleading."""
    for market in MARKETS:
        if not store.has_master(market):
            raise FileNotFoundError(
                f"there is no {market} master in {store.masters.path}"
            )
    province_profits = valuation.profit_by_province(
        valuation.find_profitable_homes(store.masters.read(), rules)
    )
    return write_table(province_profits, store.report("profit_map"))


def create_masters(store: ListingStore) -> None:
    """Create an empty master table for each market that does not have one."""
    for market in MARKETS:
        Folder(store.spark, f"{store.masters.path}/market={market}").create()


def export_masters(masters: DataFrame, path: str) -> None:
    """Export the master tables as CSV partitioned by market. Each file keeps that column so it is self-contained."""
    write_csv(
        conform_to_schema(masters, LISTING_SCHEMA).withColumn(
            "master", F.col("market")
        ),
        path,
        COMMA,
        partition="master",
    )


def read_exported_masters(spark: SparkSession, path: str) -> DataFrame:
    """Read a master table export, or a single file from one."""
    return read_csv(spark, path, LISTING_SCHEMA, COMMA, required=LISTING_KEY)


def import_master(
    store: ListingStore,
    path: str,
    market: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert the new listings from an external master CSV, and return them.

    ``renames`` maps its headers to the master table's columns. Rows are deduplicated by id, keeping the earliest seen.
    """
    listings = read_csv(
        store.spark, path, LISTING_SCHEMA, COMMA, required=["id"], renames=renames
    ).filter("id is not null")
    sort_key = F.struct("first_seen", *result_pages.CARD_FIELDS, "zone")
    return store.masters.add(
        first_per_key(
            listings.withColumn("market", F.lit(market)), LISTING_KEY, sort_key
        )
    )
