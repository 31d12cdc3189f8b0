"""Tests for the tables and reports written by the listing jobs, including crash recovery."""

from datetime import date
from pathlib import Path

import pytest

from gleanery.jobs import listings as jobs
from gleanery.operators.listings import reports, valuation
from gleanery.operators.listings.valuation import DealRules
from tests.examples import HOMES, NOW, ZONE, home, result_page, zone_response
from tests.support import list_part_files, make_df, text_lines, values


@pytest.fixture
def store(spark, tmp_path):
    return jobs.ListingStore(spark, str(tmp_path))


def populate_store(store, rows):
    jobs.insert_new_listings(store, make_df(store.spark, "listings", rows))
    return store


def test_find_deals_publishes_deals_then_near_misses_on_rerun(store):
    run = jobs.find_deals(populate_store(store, HOMES), NOW)
    assert (run.analysed, run.deals_found) == (5, 2)
    assert values(store.deals.read(), "id", "profit", "deviation_pct") == [
        ("f1", 150000, 0),
        ("f4", 120000, -25),
    ]
    assert values(store.outbox.read(), "id", "profit_text") == [("f1", "€150,000")]
    assert {line[:2] for line in text_lines(store.report("daily_deals"))} == {
        "id",
        "f1",
        "f4",
    }
    assert (
        text_lines(store.report("profit_ranking"))[1]
        == "1,f1,Casa in centro,150000.0,true"
    )
    assert "Selected (Arbitrage),f4,60,90000" in text_lines(
        store.report("price_against_area")
    )
    assert "20,45.0,50.0,1" in text_lines(store.report("deviation_histogram"))
    headings = [
        line
        for line in text_lines(store.report("case_studies_arbitrage"))
        if line.startswith("#")
    ]
    assert headings[0] == "# Arbitrage case studies, 2025-07-01 08:30"
    assert headings[1:] == ["### #1 Casa in centro", "### #2 Casale a Castagneto"]

    rerun = jobs.find_deals(store, NOW)
    assert (rerun.analysed, rerun.deals_found) == (3, 0)
    assert (store.deals.read().count(), store.outbox.read().count()) == (2, 1)
    assert {line[:2] for line in text_lines(store.report("daily_deals"))} == {"id"}
    assert text_lines(store.report("profit_ranking"))[1:] == [
        "1,f5,Casa,50000.0,false",
        "2,f2,Casa,40000.0,false",
    ]
    assert text_lines(store.report("case_studies_near-miss___best_available"))[
        0
    ].startswith("# Near-Miss")


def test_retry_after_failed_deals_write_does_not_duplicate_alerts(store, stop_once):
    stop_once("deals")
    with pytest.raises(InterruptedError):
        jobs.find_deals(populate_store(store, HOMES), NOW, charts=False)
    jobs.find_deals(store, NOW, charts=False)
    assert (values(store.deals.read(), "id"), values(store.outbox.read(), "id")) == (
        ["f1", "f4"],
        ["f1"],
    )


def test_higher_renovation_cost_and_profit_threshold_yield_fewer_deals(store):
    run = jobs.find_deals(
        populate_store(store, HOMES),
        NOW,
        DealRules(renovation_sqm=2000, min_profit=60_000),
        charts=False,
    )
    assert values(run.deals, "id", "profit") == [("f4", 60000)]


def test_price_counts_are_incremental_and_medians_use_only_counts(store):
    jobs.update_price_counts(populate_store(store, HOMES[:5]))
    # Corrupt the premium partition to verify that it is not read again.
    for part_file in list_part_files(f"{store.masters.path}/market=premium"):
        Path(part_file).write_bytes(b"not Parquet")
    store.masters.append(make_df(store.spark, "listings", HOMES[5:]))
    run = jobs.find_deals(store, NOW, charts=False)
    assert values(run.deals, "id", "premium_median", "peer_median") == [
        ("f1", 4500, 2000),
        ("f4", 4500, 2000),
    ]
    assert [store.prices.read(batch_id, batch_id).count() for batch_id in (1, 2)] == [
        5,
        2,
    ]


def test_backtest_counts_held_failed_and_unchecked_deals(store):
    july, august = date(2025, 7, 9), date(2025, 8, 9)
    later_listings = [
        home("p3", 3300, first_seen=july),
        home("f6", 1000, first_seen=august),
    ]
    run = jobs.backtest_deals(populate_store(store, HOMES + later_listings))
    assert (run.held, run.failed, run.unchecked) == (1, 1, 1)
    assert values(
        run.deals, "id", "premium_median", "zone_density", "later_profit", "held"
    ) == [
        ("f1", 4500, 5, 30_000, False),
        ("f4", 4500, 5, 48_000, True),
        ("f6", 4000, 6, None, None),
    ]


def test_charts_fall_back_to_all_valued_listings_without_deals_or_near_misses(spark):
    valued_df = valuation.value_listings(
        make_df(spark, "listings", [home("p1", 4000), home("f1", 3500)])
    )
    ranking_df = reports.profit_ranking(
        valued_df, valuation.select_deals_or_near_misses(valued_df)
    )
    assert values(ranking_df) == [(1, "f1", "Casa", -50000, False)]
    assert values(reports.build_deviation_histogram(valued_df, bins=2)) == [
        (1, -0.5, 0, 0),
        (2, 0, 0.5, 1),
    ]


def test_profit_by_province_requires_both_master_tables(store):
    with pytest.raises(FileNotFoundError, match="premium"):
        jobs.write_profit_by_province(populate_store(store, HOMES[2:]))
    assert values(jobs.write_profit_by_province(populate_store(store, HOMES))) == [
        ("FI", 43.7696, 11.2558, 5, 447500)
    ]


def test_ingest_deduplicates_listings_per_market(spark, store):
    pages = [
        result_page(1, ["f1", "n1", "n1"]),
        result_page(4, ["n2"]),
        result_page(1, ["n1"], "premium"),
    ]
    input_dfs = make_df(spark, "listing_pages", pages * 2), make_df(
        spark, "zone_responses", [zone_response(1, "n1")]
    )
    run = jobs.ingest_pages(
        populate_store(store, HOMES), *input_dfs, market="flipping", limit_pages=True
    )
    assert (run.cards_found, run.listings_added) == (3, 1)
    assert values(run.added, "market", "id", "price_sqm", "zone") == [
        ("flipping", "n1", 1000, ZONE)
    ]
    assert values(jobs.ingest_pages(store, *input_dfs).added, "market", "zone") == [
        ("flipping", "PENDING"),
        ("premium", ZONE),
    ]
    rerun = jobs.ingest_pages(store, *input_dfs)
    assert (rerun.cards_found, rerun.listings_added) == (5, 0)


def test_ingest_reports_zero_counts_for_empty_input(spark, store):
    run = jobs.ingest_pages(
        store, make_df(spark, "listing_pages", []), make_df(spark, "zone_responses", [])
    )
    assert (run.cards_found, run.listings_added, values(run.added)) == (0, 0, [])


def test_import_master_applies_column_mapping(store, tmp_path):
    (tmp_path / "old.csv").write_text(
        "Ref,Seen,price\n07,2025-02-01,2\n07,2025-01-01,1\n"
    )
    added_df = jobs.import_master(
        store, str(tmp_path / "old.csv"), "premium", {"Ref": "id", "Seen": "first_seen"}
    )
    assert values(added_df, "market", "id", "price") == [("premium", "07", 1)]
