"""Check the catalog queries against reference SQL and brute-force implementations."""

import pytest

from gleanery.plans import catalog, catalog_sql
from tests.brute_force import catalog as brute_force
from tests.brute_force import menus
from tests.support import assert_same_rows, rows_of, values

SQL_REFERENCES = {
    catalog.category_map_build: catalog_sql.CATEGORY_MAP,
    catalog.menu_faults: catalog_sql.MENU_FAULTS,
    catalog.store_price_index: catalog_sql.STORE_PRICE_INDEX,
    catalog.catalog_csv_exchange: catalog_sql.CATALOG_CSV_EXCHANGE,
    catalog.nutrition_plausibility: catalog_sql.NUTRITION_PLAUSIBILITY,
}
BRUTE_FORCE_QUERIES = [
    "sitemap_product_codes",
    "category_url_export",
    "catalog_coverage",
    "product_headers",
    "nutrient_cells_json",
    "nutrient_cells_html",
    "label_cleaning",
    "label_fuzzy_match",
    "label_normalization",
    "nutrient_readings",
    "product_nutrition",
    "payload_quarantine",
    "fetch_outcomes",
    "category_subtree_totals",
    "catalog_build",
    "catalog_resume",
    "product_history",
    "category_product_links",
    "category_backfill",
    "category_link_counts",
]


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_matches_reference_sql(run, tables, query):
    assert_same_rows(run(query), tables.sql(SQL_REFERENCES[query]))


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_matches_brute_force(run, tables, name):
    assert_same_rows(run(getattr(catalog, name)), getattr(brute_force, name)(tables))


@pytest.mark.parametrize("name", ["menu_entries", "menus_to_map", "menu_changes"])
def test_raw_menu_queries_match_brute_force(run, tables, name):
    assert_same_rows(run(getattr(catalog, name)), getattr(menus, name)(tables))


def test_sitemap_health_reports_error_for_each_malformed_sitemap(run, tables):
    health_df = run(catalog.sitemap_health)
    assert_same_rows(health_df.drop("fault"), brute_force.sitemap_health(tables))
    assert all(
        row["well_formed"] == (row["fault"] is None) for row in rows_of(health_df)
    )


def test_pending_sample_returns_distinct_pending_codes(run, tables):
    pending = brute_force.pending_codes(tables)
    sample = rows_of(run(catalog.pending_sample))
    assert (
        len(sample)
        == len(pending.intersection(values(sample, "code")))
        == min(100, len(pending))
    )
    assert all(row["pending_total"] == len(pending) for row in sample)


def test_weighted_match_covers_unresolved_labels_and_preserves_strict_matches(
    run, tables
):
    unresolved = [
        row
        for row in brute_force.label_normalization(tables)
        if row["method"] in ("fuzzy", "unrecognised")
    ]
    matches = rows_of(run(catalog.label_weighted_match))
    assert values(matches, "label", "cells", "strict_nutrient") == values(
        unresolved, "label", "cells", "nutrient"
    )
    for match in matches:
        assert match["accepted"] == (match["score"] >= 85)
        assert (
            match["strict_nutrient"] is None
            or match["accepted"]
            and match["nutrient"] == match["strict_nutrient"]
        )
