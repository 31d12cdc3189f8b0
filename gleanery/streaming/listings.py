"""Streaming jobs for listings: ingestion, deal alerts, recent supply and zone lookups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.jobs.listings import (
    ListingStore,
    insert_new_listings,
    record_new_deals,
    enqueue_alerts,
)
from gleanery.operators.listings import valuation
from gleanery.operators.listings.pages import select_cards, parse_pages
from gleanery.operators.listings.valuation import DealRules
from gleanery.operators.listings.zones import province, parse_response_zone
from gleanery.session import run_concurrently
from gleanery.sources.exports import upsert_report
from gleanery.sources.history import AppendOnlyTable
from gleanery.sources.scratch import materialize
from gleanery.streaming.redeliveries import deduplicate_stream
from gleanery.streaming.runs import append_table, for_each_batch

SUPPLY_SCHEMA = "window_start date, market string, province string, listings bigint, mean_sqm double, min_sqm double"
LOOKUP_SCHEMA = "crawl_id bigint, page_no int, position int, response_seq bigint, id string, zone string, delay_seconds bigint"


def ingest_listings(store: ListingStore, listings: DataFrame) -> None:
    """Insert each listing once. Batches are deduplicated against the master table, so keys never expire."""
    for_each_batch(
        listings,
        f"{store.root}/checkpoints/ingest",
        lambda batch_df: insert_new_listings(store, batch_df),
    )


def alert_on_deals(
    store: ListingStore, listings: DataFrame, rules: DealRules = DealRules()
) -> None:
    """Ingest each micro-batch, recompute valuations for the changed zones, and enqueue one alert per deal.

    The deals match what ``find_deals`` would return after each batch, and are recorded under its latest scan date. Each
    step persists its progress, so a batch that fails between steps is completed when it is replayed.
    """

    def process_batch(batch_df: DataFrame) -> None:
        _, (scan_date,) = run_concurrently(
            store.spark,
            lambda: insert_new_listings(store, batch_df),
            batch_df.agg(F.max("first_seen")).first,
        )
        record_new_deals(store, scan_date, rules)
        enqueue_alerts(store)

    for_each_batch(listings, f"{store.root}/checkpoints/alerts", process_batch)


def aggregate_supply_windows(listings: DataFrame, days: int = 2) -> DataFrame:
    """Aggregate counts and prices of valid listings over sliding windows of ``days`` days, with a one-day slide."""
    window_starts = F.explode(
        F.sequence(F.date_sub("first_seen", days - 1), "first_seen")
    )
    windowed_df = valuation.filter_valid_listings(listings).withColumn(
        "window_start", window_starts
    )
    return windowed_df.groupBy(
        "window_start", "market", province("zone").alias("province")
    ).agg(
        F.count("*").alias("listings"),
        F.avg("price_sqm").alias("mean_sqm"),
        F.min("price_sqm").alias("min_sqm"),
    )


def track_supply(store: ListingStore, listings: DataFrame) -> None:
    """Ingest each micro-batch, then update the ``recent_supply`` report with the new rows of the master table.

    Partial aggregates are stored with the last lot they cover, which prevents double counting, and only the affected
    windows are re-aggregated. There is no watermark: a listing counts toward its windows however late it arrives.
    """
    increments = AppendOnlyTable(
        store.spark,
        f"{store.root}/supply_gains",
        SUPPLY_SCHEMA,
        ["window_start", "market", "province"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        insert_new_listings(store, batch_df)
        counted_lot = increments.note().get("counted_lot", 0)
        last_lot = store.masters.last_lot()
        increment_df = materialize(
            aggregate_supply_windows(store.masters.read(counted_lot + 1, last_lot))
        )
        windows = (
            increments.near(increment_df)
            .unionByName(increment_df)
            .groupBy(*increments.keys)
        )
        windows = windows.agg(
            F.sum("listings").alias("listings"),
            F.expr("sum(mean_sqm * listings) / sum(listings) as mean_sqm"),
            F.min("min_sqm").alias("min_sqm"),
        )
        upsert_report(
            materialize(windows),
            store.report("recent_supply"),
            "window_start",
            F.col("window_start"),
        )
        increments.append(increment_df, counted_lot=last_lot)

    for_each_batch(listings, f"{store.root}/checkpoints/supply", process_batch)


def join_cards_to_responses(
    pages: DataFrame,
    responses: DataFrame,
    max_delay: timedelta = timedelta(minutes=60),
    max_lateness: timedelta = timedelta(days=3),
) -> DataFrame:
    """Join a stream of result pages with a stream of zone responses that follow them within ``max_delay``.

    Watermarks bound the state. The join key includes a time bucket to reduce skew: the cards of a frequently shown
    listing are spread across tasks and compared only with responses close to them in event time.
    """
    max_delay_seconds = int(max_delay.total_seconds())
    card_keys = ["crawl_id", "page_no", "position"]
    cards_df = select_cards(parse_pages(pages)).selectExpr(
        *card_keys, "id", "fetched_at as shown_at"
    )
    cards_df = deduplicate_stream(
        cards_df, card_keys, "shown_at", max_lateness
    ).selectExpr(
        "*",
        f"explode(transform(array(0, 1), n -> floor(unix_seconds(shown_at) / {max_delay_seconds}) + n)) as slot",
    )
    zones_df = responses.withColumn("zone", parse_response_zone())
    zones_df = zones_df.selectExpr(
        "seq as response_seq", "id as asked_id", "zone", "fetched_at as answered_at"
    )
    zones_df = deduplicate_stream(
        zones_df, ["response_seq"], "answered_at", max_lateness
    ).selectExpr(
        "*", f"floor(unix_seconds(answered_at) / {max_delay_seconds}) as answer_slot"
    )
    time_condition = f"answered_at >= shown_at and answered_at <= shown_at + interval {max_delay_seconds} seconds"
    joined_df = cards_df.join(
        zones_df, F.expr(f"id = asked_id and slot = answer_slot and {time_condition}")
    )
    delay_expr = "(unix_micros(answered_at) - unix_micros(shown_at)) div 1000000 as delay_seconds"
    return joined_df.selectExpr(*card_keys, "response_seq", "id", "zone", delay_expr)


def append_zone_lookups(
    store: ListingStore, pages: DataFrame, responses: DataFrame
) -> None:
    """Append each matched card and zone response to the ``zone_lookups`` report, exactly once."""
    append_table(
        join_cards_to_responses(pages, responses),
        f"{store.root}/checkpoints/lookups",
        store.report("zone_lookups"),
    )
