"""Queries that replay a stored table through a streaming job, which stops and resumes after each delivery of input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.jobs.catalog import CatalogStore, build_category_map
from gleanery.jobs.listings import ListingStore
from gleanery.operators.feeds.collection import explode_admitted_titles
from gleanery.operators.keyed import flag_members
from gleanery.plans.listings import DEAL_METRIC_COLUMNS, MASTER_COLUMNS
from gleanery.sources.exports import read_report
from gleanery.sources.scratch import create_scratch_folder
from gleanery.sources.tables import read_documents, read_table
from gleanery.streaming import catalog, feeds, listings
from gleanery.streaming.replay import equal_width_bucket, replay

NUM_DELIVERIES = 3


def _replay_table(
    df: DataFrame,
    table_name: str,
    delivery_key: Column,
    job: Callable[[DataFrame], None],
) -> None:
    replay(
        {table_name: df},
        delivery_key,
        create_scratch_folder(df.sparkSession, "inbox"),
        job,
    )


def _delivery_by_seq(df: DataFrame) -> Column:
    return equal_width_bucket(df, F.col("seq"), NUM_DELIVERIES)


def stream_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of overlapping scans and return the deduplicated master table."""
    store = ListingStore(spark, create_scratch_folder(spark, "listings"))
    scans_df = read_table(spark, data_dir, "listings")
    _replay_table(
        scans_df,
        "listings",
        _delivery_by_seq(scans_df),
        lambda stream: listings.ingest_listings(store, stream),
    )
    return store.masters.read().select(MASTER_COLUMNS)


def stream_deal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals found in each monthly batch, with their metrics as of that batch and an ``alerted`` flag."""
    store = ListingStore(spark, create_scratch_folder(spark, "listings"))
    scans_df = read_table(spark, data_dir, "listings")
    _replay_table(
        scans_df,
        "listings",
        F.trunc("first_seen", "month"),
        lambda stream: listings.alert_on_deals(store, stream),
    )
    deals_df = store.deals.read().select(
        "id", F.trunc("recorded_on", "month").alias("batch_month"), *DEAL_METRIC_COLUMNS
    )
    return flag_members(deals_df, store.outbox.read(), ["id"], "alerted")


def stream_recent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new listings per market and province over 48-hour sliding windows."""
    store = ListingStore(spark, create_scratch_folder(spark, "listings"))
    scans_df = read_table(spark, data_dir, "listings")
    _replay_table(
        scans_df,
        "listings",
        _delivery_by_seq(scans_df),
        lambda stream: listings.track_supply(store, stream),
    )
    return read_report(spark, store.report("recent_supply"), listings.SUPPLY_SCHEMA)


def stream_zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join advert cards to their zone lookups as pages and responses arrive on two streams."""
    store = ListingStore(spark, create_scratch_folder(spark, "listings"))
    input_dir = create_scratch_folder(spark, "inbox")
    tables = {
        name: read_documents(spark, data_dir, name)
        for name in ("listing_pages", "zone_responses")
    }
    delivery_key = equal_width_bucket(
        read_table(spark, data_dir, "zone_responses"),
        F.unix_seconds("fetched_at"),
        NUM_DELIVERIES,
    )
    replay(
        tables,
        delivery_key,
        input_dir,
        lambda *streams: listings.append_zone_lookups(store, *streams),
    )
    return read_report(spark, store.report("zone_lookups"), listings.LOOKUP_SCHEMA)


def stream_catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated products to the catalogue as their responses arrive, and return the appended rows."""
    store = CatalogStore(spark, create_scratch_folder(spark, "catalog"))
    existing_df = read_table(spark, data_dir, "products")
    build_category_map(store, read_table(spark, data_dir, "category_nodes"))
    delivery_key = _delivery_by_seq(read_table(spark, data_dir, "fetch_log"))
    responses_df = read_documents(spark, data_dir, "fetch_log")
    _replay_table(
        responses_df,
        "fetch_log",
        delivery_key,
        lambda stream: catalog.append_products(store, stream, existing_df),
    )
    return store.collected.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product requests by hour, flagging hours with timeouts or persistent rate limiting."""
    store = CatalogStore(spark, create_scratch_folder(spark, "catalog"))
    requests_df = read_table(spark, data_dir, "fetch_log")
    _replay_table(
        requests_df,
        "fetch_log",
        _delivery_by_seq(requests_df),
        lambda stream: catalog.update_fetch_health(store, stream),
    )
    return read_report(spark, store.report("fetch_health"), catalog.HEALTH_SCHEMA)


def stream_feed_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's titles in collection order, replaying passes 1 to 4, then 5 to 8, then the rest."""
    root_dir = create_scratch_folder(spark, "feeds")
    snapshots_df = read_documents(spark, data_dir, "feed_snapshots")
    delivery_key = F.expr("int(pass_no > 4) + int(pass_no > 8)")
    _replay_table(
        snapshots_df,
        "feed_snapshots",
        delivery_key,
        lambda stream: feeds.collect_titles(root_dir, stream),
    )
    return explode_admitted_titles(feeds.open_pass_history(spark, root_dir).read())
