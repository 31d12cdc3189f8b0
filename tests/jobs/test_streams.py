"""Tests for the streaming jobs with duplicate deliveries, late data, crashes and replayed micro-batches."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from gleanery.jobs import listings as listing_jobs
from gleanery.jobs.catalog import CatalogStore
from gleanery.jobs.listings import ListingStore, find_deals, insert_new_listings
from gleanery.operators.feeds.collection import StopRules, explode_admitted_titles
from gleanery.operators.listings.valuation import DealRules
from gleanery.sources import history
from gleanery.sources.tables import read_inbox_stream
from gleanery.streaming import catalog, feeds, listings
from tests.examples import (
    HOMES,
    NOW,
    ZONE,
    home,
    payload,
    result_page,
    snapshot,
    zone_response,
)
from tests.support import list_part_files, make_df, physical_plan, values


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a table's inbox and returns a stream over the whole inbox."""

    def append_and_read_stream(table_name, rows):
        make_df(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox/{table_name}"
        )
        return read_inbox_stream(spark, f"{tmp_path}/inbox/{table_name}", table_name)

    return append_and_read_stream


def delete_last_commit(root, stream_name):
    """Delete the latest checkpoint commit to simulate a crash just before the last micro-batch was committed."""
    commit_file = max((root / "checkpoints" / stream_name / "commits").glob("[0-9]*"))
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink()


def test_supply_includes_late_listings_without_double_counting(
    spark, tmp_path, deliver
):
    store = ListingStore(spark, str(tmp_path))
    late_date = date(2020, 1, 2)
    listings.track_supply(
        store, deliver("listings", [home("f1", 9, seq=2), home("f1", 1000)])
    )
    listings.track_supply(
        store,
        deliver(
            "listings",
            [home("f1", 1000), home("f2", 3000, seq=3, first_seen=late_date)],
        ),
    )
    delete_last_commit(tmp_path, "supply")
    listings.track_supply(store, deliver("listings", [home("f3", 2000, seq=4)]))
    assert values(store.masters.read(), "id", "price_sqm") == [
        ("f1", 1000),
        ("f2", 3000),
        ("f3", 2000),
    ]
    assert values(
        spark.read.parquet(store.report("recent_supply")),
        "window_start",
        "listings",
        "mean_sqm",
    ) == [
        (date(2020, 1, 1), 1, 3000),
        (date(2020, 1, 2), 1, 3000),
        (date(2025, 6, 29), 2, 1500),
        (date(2025, 6, 30), 2, 1500),
    ]


def test_retry_after_failed_outbox_write_sends_alerts_exactly_once(
    spark, tmp_path, deliver, stop_once
):
    store = ListingStore(spark, str(tmp_path))
    stop_once("outbox")
    with pytest.raises(StreamingQueryException, match="stopped before writing"):
        listings.alert_on_deals(store, deliver("listings", HOMES))
    listings.alert_on_deals(
        store, deliver("listings", [home("f6", 9000), home("f7", 9000)])
    )
    assert values(store.deals.read(), "id", "peer_median") == [
        ("f1", 2000),
        ("f4", 2000),
        ("f5", 2500),
    ]
    assert values(store.outbox.read(), "id") == ["f1", "f5"]


def test_streaming_alerts_match_batch_job_on_prepopulated_store(
    spark, tmp_path, deliver, either_join
):
    stream_store, batch_store = (
        ListingStore(spark, f"{tmp_path}/{name}") for name in ("streamed", "batched")
    )
    other_zone_rows = [home("f9", 1000, zone="0-EU-IT-LU-01")]
    insert_new_listings(stream_store, make_df(spark, "listings", HOMES))
    listings.alert_on_deals(stream_store, deliver("listings", other_zone_rows))
    insert_new_listings(
        batch_store, make_df(spark, "listings", HOMES + other_zone_rows)
    )
    find_deals(batch_store, NOW - timedelta(days=1), charts=False)
    assert values(stream_store.deals.read()) == values(batch_store.deals.read())
    assert values(stream_store.outbox.read()) == values(batch_store.outbox.read())
    assert (
        values(stream_store.deals.read(), "id"),
        values(stream_store.outbox.read(), "id"),
    ) == (["f1", "f4"], ["f1"])


def test_revalues_only_updated_zones_unless_rules_change(
    spark, tmp_path, deliver, monkeypatch
):
    stream_store, batch_store = (
        ListingStore(spark, f"{tmp_path}/{name}") for name in ("streamed", "batched")
    )
    lucca = "0-EU-IT-LU-01"
    siena = "0-EU-IT-SI-01"
    valued_zones = []
    original_value_zones = listing_jobs.value_zones

    def spy_value_zones(store, zones, rules):
        valued_zones.append(values(zones.values.rows))
        return original_value_zones(store, zones, rules)

    def ingest_and_compare(rows, rules):
        listings.alert_on_deals(stream_store, deliver("listings", rows), rules)
        insert_new_listings(batch_store, make_df(spark, "listings", rows))
        find_deals(batch_store, NOW - timedelta(days=1), rules, charts=False)
        assert values(stream_store.deals.read()) == values(batch_store.deals.read())
        return values(stream_store.deals.read(), "id")

    monkeypatch.setattr(listing_jobs, "value_zones", spy_value_zones)
    strict_rules = DealRules(min_profit=130_000)
    assert ingest_and_compare(
        [*HOMES, home("f6", 1000, zone=lucca), home("f7", 9000, zone=lucca)],
        strict_rules,
    ) == ["f1"]
    for store in (stream_store, batch_store):
        insert_new_listings(
            store, make_df(spark, "listings", [home("p3", 5000, zone=lucca)])
        )
    assert ingest_and_compare(
        [HOMES[0], home("f8", 1000, zone=siena)], strict_rules
    ) == ["f1", "f6"]
    assert ingest_and_compare(HOMES[:1], DealRules()) == ["f1", "f4", "f6"]
    assert valued_zones == [[ZONE, lucca], [lucca, siena], [ZONE, lucca, siena]]
    assert values(stream_store.outbox.read()) == values(batch_store.outbox.read())


def test_valuing_many_zones_uses_single_salted_join_when_unrelated_zone_is_skewed(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(history, "_LISTED_KEYS", 1)
    store = ListingStore(spark, str(tmp_path))
    lucca = "0-EU-IT-LU-01"
    siena = "0-EU-IT-SI-01"
    skewed_rows = [
        home(f"{market}l{n}", 1000 + n, zone=lucca)
        for market in "fp"
        for n in range(200)
    ]
    edge_cases = [
        HOMES[2],
        home("f6", 900, zone=None),
        home("f7", 0),
        home("f8", 800, zone=siena) | {"area": None},
    ]
    insert_new_listings(
        store,
        make_df(
            spark,
            "listings",
            [*HOMES, *skewed_rows, *edge_cases, home("p3", 3000, zone=siena)],
        ),
    )
    listing_jobs.update_price_counts(store)
    zones = history.BatchKeys(
        make_df(spark, "zone string", [(ZONE,), (siena,), (siena,), (None,)]), "zone"
    )
    valued_df = listing_jobs.value_zones(store, zones)
    plan = physical_plan(valued_df)
    assert values(valued_df, "id", "premium_median", "peer_median", "zone_density") == [
        *((f"f{n}", 4500, 2000, 5) for n in range(1, 6)),
        ("f8", 3000, 800, 1),
    ]
    assert plan.count("Join") == 1 and "_salt" in plan


@pytest.mark.parametrize("table", ["prices", "deals"])
def test_retry_after_failed_write_does_not_double_count_prices(
    spark, tmp_path, deliver, stop_once, table
):
    store = ListingStore(spark, str(tmp_path))
    stop_once(table)
    with pytest.raises(StreamingQueryException, match="stopped before writing"):
        listings.alert_on_deals(store, stream := deliver("listings", HOMES))
    listings.alert_on_deals(store, stream)
    assert values(store.deals.read(), "id", "zone_density") == [("f1", 5), ("f4", 5)]


def test_ingests_backlog_in_size_limited_micro_batches(spark, tmp_path, deliver):
    store = ListingStore(spark, str(tmp_path))
    for seq in range(5):
        deliver("listings", [home("f9", 1000, seq=seq), home(f"f{seq}", 1000, seq=seq)])
    max_file_size = max(
        file.stat().st_size for file in (tmp_path / "inbox").rglob("part-*")
    )
    listings.ingest_listings(
        store,
        read_inbox_stream(
            spark, f"{tmp_path}/inbox/listings", "listings", 2 * max_file_size
        ),
    )
    ids_per_batch = [
        values(store.masters.read(batch_id, batch_id), "id")
        for batch_id in range(1, store.masters.last_lot() + 1)
    ]
    assert ids_per_batch == [["f0", "f1", "f9"], ["f2", "f3"], ["f4"]]


def test_supply_overwrites_only_month_partitions_with_new_listings(
    spark, tmp_path, deliver, stop_once
):
    store = ListingStore(spark, str(tmp_path))
    january_date = date(2025, 1, 9)
    listings.track_supply(
        store,
        deliver(
            "listings", [home("f1", 1000, first_seen=january_date), home("f2", 1000)]
        ),
    )
    january_files = list_part_files(f"{store.report('recent_supply')}/month=2025-01")
    stop_once("supply_gains")
    with pytest.raises(StreamingQueryException, match="stopped before writing"):
        listings.track_supply(
            store,
            stream := deliver(
                "listings", [home("f3", 3000, first_seen=date(2025, 6, 29))]
            ),
        )
    listings.track_supply(store, stream)
    assert (
        list_part_files(f"{store.report('recent_supply')}/month=2025-01")
        == january_files
        != []
    )
    report = values(
        spark.read.parquet(store.report("recent_supply")), "window_start", "listings"
    )
    assert [(window_start.day, count) for window_start, count in report] == [
        (8, 1),
        (9, 1),
        (28, 1),
        (29, 2),
        (30, 1),
    ]


def test_supply_handles_empty_inbox_and_includes_listings_from_other_jobs(
    spark, tmp_path, deliver
):
    store = ListingStore(spark, str(tmp_path))
    (tmp_path / "inbox/listings").mkdir(parents=True)
    listings.track_supply(
        store, read_inbox_stream(spark, f"{tmp_path}/inbox/listings", "listings")
    )
    insert_new_listings(store, make_df(spark, "listings", [home("f1", 1000)]))
    listings.track_supply(store, deliver("listings", [home("f2", 2000)]))
    assert (
        values(
            spark.read.parquet(store.report("recent_supply")), "listings", "mean_sqm"
        )
        == [(2, 1500)] * 2
    )


def test_lookups_join_cards_to_responses_arriving_three_days_late_or_early(
    spark, tmp_path, deliver
):
    store = ListingStore(spark, str(tmp_path))
    three_days_later = NOW + timedelta(days=3)
    first_batch = (
        [result_page(1, "a"), result_page(2, "z", fetched_at=three_days_later)],
        [zone_response(1, "b"), zone_response(2, "y", three_days_later)],
    )
    late_batch = [result_page(3, "b")], [
        zone_response(3, "a"),
        zone_response(4, "a", NOW + timedelta(minutes=61)),
    ]
    for pages, responses in (first_batch, first_batch, late_batch, late_batch):
        listings.append_zone_lookups(
            store, deliver("listing_pages", pages), deliver("zone_responses", responses)
        )
    assert values(
        spark.read.parquet(store.report("zone_lookups")), "id", "response_seq"
    ) == [("a", 3), ("b", 1)]
    state_suffixes = {
        file.suffix for file in (tmp_path / "checkpoints/lookups/state").rglob("*")
    }
    assert (
        ".changelog" in state_suffixes and ".delta" not in state_suffixes
    ), "the state was restored from RocksDB's files"


def test_lookups_skip_malformed_rows_and_read_state_once_per_row(
    spark, tmp_path, deliver, monkeypatch
):
    store = ListingStore(spark, str(tmp_path))
    state_operators = []
    original_await_termination = StreamingQuery.awaitTermination

    def spy_await_termination(query):
        original_await_termination(query)
        state_operators.extend(
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )

    monkeypatch.setattr(StreamingQuery, "awaitTermination", spy_await_termination)
    pages = [
        result_page(1, "aab"),
        result_page(1, "aab"),
        result_page(2, ""),
        result_page(3, "a") | {"html": None},
    ]
    responses = [
        zone_response(1, "a"),
        zone_response(1, "a"),
        zone_response(2, None),
        zone_response(3, "b") | {"body": None},
    ]
    listings.append_zone_lookups(
        store, deliver("listing_pages", pages), deliver("zone_responses", responses[:1])
    )
    read_counts = [
        operator.customMetrics["rocksdbGetCount"]
        for operator in state_operators
        if operator.operatorName == "dedupe"
    ]
    assert sorted(read_counts) == [1, 3], "one response and three cards"
    delete_last_commit(tmp_path, "lookups")
    listings.append_zone_lookups(
        store, deliver("listing_pages", pages), deliver("zone_responses", responses)
    )
    assert values(
        spark.read.parquet(store.report("zone_lookups")),
        "position",
        "response_seq",
        "zone",
    ) == [
        (1, 1, ZONE),
        (2, 1, ZONE),
        (3, 3, "TIMEOUT_OR_PARSE_FAIL"),
    ]


def test_append_products_accepts_retry_of_rejected_code_without_duplicates(
    spark, tmp_path, deliver
):
    store = CatalogStore(spark, str(tmp_path))
    catalog.append_products(
        store, deliver("fetch_log", [payload(1, "1", code="9"), payload(2, "2", {})])
    )
    delete_last_commit(tmp_path, "products")
    catalog.append_products(
        store,
        deliver("fetch_log", [payload(3, "1"), payload(2, "2", {}), payload(4, "2")]),
    )
    assert values(store.collected.read(), "code", "seq") == [("1", 1), ("2", 4)]
    assert values(store.catalog(), "id") == ["2", "9"]
    assert values(catalog.rejected_payloads(store).read(), "seq", "reason") == [
        (2, "no_nutrients")
    ]


def test_fetch_health_buckets_late_requests_by_event_time_and_deduplicates(
    spark, tmp_path, deliver
):
    store = CatalogStore(spark, str(tmp_path))
    late_timestamp = NOW - timedelta(days=400)
    catalog.update_fetch_health(store, deliver("fetch_log", [payload(1, "1")]))
    delete_last_commit(tmp_path, "health")
    catalog.update_fetch_health(
        store, deliver("fetch_log", [payload(1, "1"), (2, "2", 5, late_timestamp, 429)])
    )
    hourly_df = spark.read.parquet(store.report("fetch_health"))
    assert values(hourly_df, "hour_start", "requests", "needs_attention") == [
        (late_timestamp.replace(minute=0), 1, True),
        (NOW.replace(minute=0), 1, False),
    ]
    assert not (tmp_path / "checkpoints/health/state").exists()


def test_idle_streak_and_stopped_state_persist_across_micro_batches(
    spark, tmp_path, deliver
):
    batches = [
        [snapshot(1, "BA"), snapshot(2, "A"), snapshot(1, "A", feed_id=2)],
        [snapshot(2, "A"), snapshot(3, "B"), snapshot(4, "C")],
        [snapshot(4, "C"), snapshot(5, "D"), snapshot(2, "AE", feed_id=2)],
    ]
    for batch in batches:
        feeds.collect_titles(
            str(tmp_path), deliver("feed_snapshots", batch), StopRules(patience=2)
        )
        delete_last_commit(tmp_path, "titles")
    titles_df = explode_admitted_titles(
        feeds.open_pass_history(spark, str(tmp_path)).read()
    )
    assert values(titles_df) == [
        (1, "A", 1, 1),
        (1, "B", 1, 2),
        (2, "A", 1, 1),
        (2, "E", 2, 2),
    ]
