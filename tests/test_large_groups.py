"""Check that splitting a skewed group (zone, listing, store, feed or document) into blocks does not change results."""

from datetime import timedelta
from random import Random
from statistics import median

import pytest

from gleanery.operators.baskets import diets
from gleanery.operators.baskets.planning import solve_cheapest_baskets
from gleanery.operators.baskets.substitutes import find_cheaper_substitutes
from gleanery.operators.cards.documents import assemble_documents, split_paragraphs
from gleanery.operators.catalog.menus import detect_category_changes, parse_menus
from gleanery.operators.catalog.versions import observations, build_product_versions
from gleanery.operators.feeds.titles import parse_snapshots, compute_pass_novelty
from gleanery.operators.listings.backtest import past_deals
from gleanery.operators.listings.market import compute_monthly_medians
from gleanery.operators.listings.repeats import summarize_price_changes
from gleanery.operators.listings.valuation import (
    deduplicate_sightings,
    filter_valid_listings,
)
from gleanery.operators.medians import weighted_medians
from gleanery.plans import baskets_sql, cards_sql, catalog, listings, listings_sql
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import read_table
from tests.brute_force.baskets import solve_min_cost
from tests.brute_force.catalog import catalog_build, product_history
from tests.brute_force.feeds import feed_novelty
from tests.brute_force.menus import menu_changes
from tests.examples import NOW, payload
from tests.odd_tables import FOODS, make_food_product, make_edge_case_tables
from tests.support import assert_same_rows, make_df, values, write_tables


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=2))


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Build one skewed store: a third of the rows repeat one product, and only one is in the "Tartufi" category."""
    rng = Random(3)
    rows = [
        make_food_product(rng, leaf) | {"name": f"{leaf} {n % 9}"}
        for leaf in FOODS
        for n in range(15)
    ]
    rows += [rows[0] | {"price_kg": 3 + n / 100} for n in range(60)] + [
        rows[1] | {"category": "Tartufi"}
    ]
    products = [row | {"seq": seq, "store_id": 1} for seq, row in enumerate(rows)]
    return write_tables(tmp_path_factory.mktemp("store"), products=products)


def test_monthly_medians_of_large_zones(spark, odd):
    valid_df = materialize(
        filter_valid_listings(
            deduplicate_sightings(read_table(spark, odd.path, "listings"))
        )
    )
    assert_same_rows(
        compute_monthly_medians(valid_df, group_limit=15),
        odd.sql(listings_sql.ZONE_PRICE_TREND),
    )


@pytest.mark.parametrize("group_limit", [3, 1000])
def test_weighted_medians_with_many_distinct_prices(spark, group_limit):
    rng = Random(4)
    counts = [
        (n % 7, rng.choice([1, 2, 1 + rng.random() / 1e6]), rng.choice([1, 1, 9]))
        for n in range(300)
    ]
    counts += [(7, 5.0, 2), (7, 9.0, 1), (7, 8.0, 1), (7, None, 4), (8, 1.0, 1)]
    counts_df = make_df(spark, "zone int, price double, times bigint", counts)
    prices_by_zone = [
        [
            p
            for row_zone, p, weight in counts
            if row_zone == zone and p
            for _ in range(weight)
        ]
        for zone in range(9)
    ]
    actual_df = weighted_medians(counts_df, ["zone"], "price", "times", group_limit)
    assert values(actual_df) == [
        (zone, len(prices), median(prices))
        for zone, prices in enumerate(prices_by_zone)
    ]


def test_backtest_medians_across_price_blocks(spark, odd, without_broadcasts):
    valid_df = materialize(
        filter_valid_listings(
            deduplicate_sightings(read_table(spark, odd.path, "listings"))
        )
    )
    expected = odd.sql(listings_sql.DEAL_BACKTEST)
    assert_same_rows(past_deals(valid_df, block_bits=1), expected)
    assert len(expected) > 10


def test_product_versions_across_observation_blocks(spark):
    rng = Random(5)
    fetch_log = [
        payload(
            seq,
            rng.choice("1112"),
            label=rng.choice(["4,50 € / kg"] * 5 + ["0,0045 € / g", None]),
        )
        | {"fetched_at": NOW + timedelta(hours=rng.randrange(100))}
        for seq in range(200)
    ]
    observations_df = materialize(observations(make_df(spark, "fetch_log", fetch_log)))
    assert_same_rows(
        build_product_versions(observations_df, block_bits=1),
        product_history({"fetch_log": fetch_log}),
    )


def test_menu_changes_across_response_blocks(spark, odd):
    responses = [row | {"menu_id": row["menu_id"] % 2} for row in odd["menu_responses"]]
    actual_df = detect_category_changes(
        materialize(parse_menus(make_df(spark, "menu_responses", responses))),
        block_bits=1,
    )
    assert_same_rows(actual_df, menu_changes({"menu_responses": responses}))


def test_price_changes_across_log_blocks(spark, odd):
    listing_rows = [row | {"id": row["id"][-1]} for row in odd["listings"]]
    actual_df = summarize_price_changes(
        make_df(spark, "listings", listing_rows), stretch_bits=9
    )
    assert_same_rows(
        actual_df, odd.sql(listings_sql.LISTING_PRICE_CHANGES, listings=listing_rows)
    )


@pytest.mark.parametrize("block_bits", [0, 1])
def test_paragraphs_across_page_blocks(spark, odd, block_bits):
    pages_df = read_table(spark, odd.path, "doc_pages")
    paragraphs_df = split_paragraphs(pages_df, block_bits=block_bits).drop(
        "path", "paragraphs_total"
    )
    assert_same_rows(paragraphs_df, odd.sql(cards_sql.DOCUMENT_PARAGRAPHS))
    assert_same_rows(
        assemble_documents(pages_df, block_bits), odd.sql(cards_sql.DOCUMENT_ASSEMBLY)
    )


def test_feed_novelty_across_snapshot_blocks(spark, odd):
    snapshots_df = parse_snapshots(read_table(spark, odd.path, "feed_snapshots"))
    assert_same_rows(
        compute_pass_novelty(snapshots_df, block_bits=2), feed_novelty(odd)
    )


def test_deals_and_catalog_without_broadcast_joins(spark, odd, without_broadcasts):
    assert_same_rows(
        listings.arbitrage_rerun(spark, odd.path), odd.sql(listings_sql.ARBITRAGE_RERUN)
    )
    assert_same_rows(catalog.catalog_build(spark, odd.path), catalog_build(odd))


def test_substitutes_across_cells(spark, large_store):
    pool_df = diets.build_candidate_pool(
        read_table(spark, large_store.path, "products")
    )
    actual_df = find_cheaper_substitutes(pool_df, cell_size=12).select(
        "product_seq", "store_id", "distance"
    )
    assert_same_rows(actual_df, large_store.sql(baskets_sql.SUBSTITUTE_DISTANCES))


def test_shortlisted_baskets_are_optimal_over_full_pool(spark, large_store):
    overrides = [
        {},
        {"min_items": 2, "max_items": 4, "category_rules": None},
        {"min_items": 11},
        {
            "category_rules": [
                {"rule": "rare", "categories": ["Tartufi"], "min_kg": 0.4}
            ]
        },
        {"targets": [{"nutrient": "protein", "lo": 5000}]},
    ]
    scenarios = [
        diets.STANDARD_DIET | override | {"scenario_id": n, "store_id": 1}
        for n, override in enumerate(overrides)
    ]
    pool_df = diets.build_candidate_pool(
        read_table(spark, large_store.path, "products")
    )
    actual_df = solve_cheapest_baskets(
        make_df(spark, "scenarios", scenarios), pool_df, shortlist=10, shard=50
    )
    products = large_store.sql(baskets_sql.BASKET_CANDIDATE_POOL)
    expected = [
        {"scenario_id": n, "cost": solve_min_cost(scenario, products)}
        for n, scenario in enumerate(scenarios)
    ]
    assert_same_rows(actual_df.select("scenario_id", "cost"), expected, tolerance=1e-4)
