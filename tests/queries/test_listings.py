"""Check the property listing queries against reference SQL and brute-force implementations."""

from bisect import bisect_left, bisect_right

import pytest

from gleanery.plans import listings, listings_sql
from tests.brute_force import group_rows, pick
from tests.brute_force import listings as brute_force
from tests.support import assert_same_rows, rows_of

SQL_REFERENCES = {
    listings.listing_master: listings_sql.LISTING_MASTER,
    listings.master_csv_exchange: listings_sql.MASTER_CSV_EXCHANGE,
    listings.listing_validation: listings_sql.LISTING_VALIDATION,
    listings.zone_benchmarks: listings_sql.ZONE_BENCHMARKS,
    listings.listing_valuation: listings_sql.LISTING_VALUATION,
    listings.arbitrage_deals: listings_sql.ARBITRAGE_DEALS,
    listings.arbitrage_rerun: listings_sql.ARBITRAGE_RERUN,
    listings.top_deals: listings_sql.TOP_DEALS,
    listings.near_miss_fallback: listings_sql.NEAR_MISS_FALLBACK,
    listings.deviation_histogram: listings_sql.DEVIATION_HISTOGRAM,
    listings.price_area_series: listings_sql.PRICE_AREA_SERIES,
    listings.deal_sensitivity: listings_sql.DEAL_SENSITIVITY,
    listings.deal_offer_limits: listings_sql.DEAL_OFFER_LIMITS,
    listings.deal_comparables: listings_sql.DEAL_COMPARABLES,
    listings.deal_backtest: listings_sql.DEAL_BACKTEST,
    listings.province_profit_map: listings_sql.PROVINCE_PROFIT_MAP,
    listings.profit_map_points: listings_sql.PROFIT_MAP_POINTS,
    listings.zone_price_trend: listings_sql.ZONE_PRICE_TREND,
    listings.market_rollup: listings_sql.MARKET_ROLLUP,
    listings.listing_price_changes: listings_sql.LISTING_PRICE_CHANGES,
    listings.listing_price_outliers: listings_sql.LISTING_PRICE_OUTLIERS,
    listings.relisted_homes: listings_sql.RELISTED_HOMES,
}
BRUTE_FORCE_QUERIES = [
    "listing_cards",
    "crawl_page_cutoff",
    "zone_resolution",
    "zone_recovery",
    "listing_ingest",
    "crawl_run_counts",
]


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_matches_reference_sql(run, tables, query):
    assert_same_rows(run(query), tables.sql(SQL_REFERENCES[query]))


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_matches_brute_force(run, tables, name):
    assert_same_rows(run(getattr(listings, name)), getattr(brute_force, name)(tables))


def test_pages_to_deals_screens_updated_master_tables(run, tables):
    master_rows = brute_force.listing_ingest(tables)
    new_ids = {
        row["id"]
        for row in master_rows
        if row["is_new"] and row["market"] == "flipping"
    }
    previous_deal_ids = {row["id"] for row in tables.sql(listings_sql.ARBITRAGE_DEALS)}
    columns = "id zone premium_median peer_median zone_density profit deviation_pct"
    expected = [
        pick(
            deal,
            columns,
            is_new=deal["id"] in new_ids,
            was_deal=deal["id"] in previous_deal_ids,
        )
        for deal in tables.sql(listings_sql.ARBITRAGE_DEALS, listings=master_rows)
    ]
    assert_same_rows(run(listings.pages_to_deals), expected)


def test_deal_alerts_include_all_metrics(run, tables):
    alerts_df = run(listings.deal_alerts)
    assert_same_rows(alerts_df.drop("message"), tables.sql(listings_sql.ALERT_FIGURES))
    for alert in rows_of(alerts_df):
        amounts = [
            f"€{alert[name]:,}"
            for name in ("price", "renovation", "resale_value", "profit")
        ]
        details = [
            str(alert[name])
            for name in ("deviation_pct", "zone", "zone_density", "url")
        ]
        assert all(
            text in alert["message"]
            for text in [alert["title"] or "", *amounts, *details]
        )


def test_deal_case_studies_include_all_metrics(run, tables):
    studies_df = run(listings.deal_case_studies)
    assert_same_rows(
        studies_df.drop("section"), tables.sql(listings_sql.CASE_STUDY_FIGURES)
    )
    valuations_by_id = group_rows(tables.sql(listings_sql.LISTING_VALUATION), "id")
    for study in rows_of(studies_df):
        (valuation,) = valuations_by_id[study["id"]]
        amount_columns = (
            "price",
            "renovation",
            "total_investment",
            "resale_value",
            "profit",
        )
        amounts = [f"€{int(valuation[name]):,}" for name in amount_columns]
        assert study["section"].startswith(f"### #{study['rank']}")
        assert all(
            text in study["section"]
            for text in [valuation["zone"], "https://", *amounts]
        )


def test_zone_quantile_rank_error_is_within_one_percent(run, tables):
    valid_rows = [
        row
        for row in tables.sql(listings_sql.LISTING_VALIDATION)
        if row["verdict"] == "valid"
    ]
    groups = group_rows(valid_rows, "market", "zone")
    bands = rows_of(run(listings.zone_quantiles_approx))
    assert len(bands) == len(groups)
    for band in bands:
        prices = sorted(
            row["price_sqm"] for row in groups[band["market"], band["zone"]]
        )
        assert band["listings"] == len(prices)
        for quantile, estimate in (
            (0.1, band["p10"]),
            (0.5, band["p50"]),
            (0.9, band["p90"]),
        ):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.01) * len(prices) + 1
            assert bisect_right(prices, estimate) >= (quantile - 0.01) * len(prices) - 1
