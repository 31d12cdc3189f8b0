"""Check that the streaming queries match the equivalent batch computation over the full table."""

import pytest
from pyspark.sql import functions as F

from gleanery.plans import catalog_sql, listings_sql, streams
from tests.brute_force import catalog, feeds, listings
from tests.support import assert_same_rows

SQL_REFERENCES = {
    streams.stream_listing_ingest: listings_sql.FIRST_SIGHTINGS,
    streams.stream_deal_alerts: listings_sql.DEALS_BY_MONTH_FOUND,
    streams.stream_recent_listings: listings_sql.RECENT_SUPPLY,
}
BRUTE_FORCE_QUERIES = {
    streams.stream_zone_enrichment: listings.stream_zone_enrichment,
    streams.stream_catalog_append: catalog.stream_catalog_append,
    streams.stream_feed_collect: feeds.stream_feed_collect,
}


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_matches_reference_sql(run, tables, query):
    assert_same_rows(run(query), tables.sql(SQL_REFERENCES[query]))


@pytest.mark.parametrize("query", BRUTE_FORCE_QUERIES)
def test_matches_brute_force(run, tables, query):
    assert_same_rows(run(query), BRUTE_FORCE_QUERIES[query](tables))


def test_fetch_health_matches_reference_sql(run, tables):
    hourly_df = run(streams.stream_fetch_health)
    utc_df = hourly_df.withColumn(
        "hour_start", F.col("hour_start").cast("timestamp_ntz")
    )
    assert_same_rows(utc_df, tables.sql(catalog_sql.HOURLY_FETCH_HEALTH))
