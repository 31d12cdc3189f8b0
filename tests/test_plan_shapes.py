"""Tests for the physical plan properties that determine how the queries scale."""

import os
import re

import pytest

from gleanery.operators.catalog import categories, payloads, sitemaps
from gleanery.operators.feeds.titles import parse_snapshots
from gleanery.operators.joins import lookup_join
from gleanery.operators.listings.pages import parse_pages
from gleanery.plans import baskets, feeds, listings
from gleanery.sources.tables import read_table
from tests.support import physical_plan

PARSERS = {
    "listing_pages": parse_pages,
    "fetch_log": lambda df: payloads.accepted(payloads.parse_payloads(df)),
    "sitemaps": lambda df: sitemaps.category_urls(sitemaps.parse_sitemaps(df)),
    "category_pages": categories.product_links,
    "feed_snapshots": parse_snapshots,
}


@pytest.fixture
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.mark.parametrize("table", PARSERS)
def test_raw_documents_are_parsed_once_without_shuffle(spark, data_dir, table):
    plan = physical_plan(PARSERS[table](read_table(spark, data_dir, table)))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_filters_and_projections_are_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(status,200)" in physical_plan(
        payloads.decode_payloads(read_table(spark, data_dir, "fetch_log"))
    )
    (schema,) = re.findall(
        "ReadSchema: struct<(.*)>",
        physical_plan(listings.listing_validation(spark, data_dir)),
    )
    assert schema == "seq:bigint,id:string,market:string,price_sqm:double,zone:string"


def test_deduplication_and_top_n_are_partially_applied_before_shuffle(spark, data_dir):
    assert "partial_min_by" in physical_plan(
        listings.listing_validation(spark, data_dir)
    )
    for query in (baskets.protein_value_ranking, feeds.feed_stop):
        assert re.search(
            "WindowGroupLimit .*Partial", physical_plan(query(spark, data_dir))
        )


def test_precomputed_counts_salt_hot_key_without_scanning_input(
    spark, without_broadcasts
):
    unreadable_df = spark.range(900).selectExpr(
        "id", "if(id < 0, id, raise_error('scanned')) as key"
    )
    lookup_df = spark.range(100).selectExpr("id as key", "if(id = 0, 801, 1) as n")
    assert "_salt" in physical_plan(
        lookup_join(unreadable_df, lookup_df, ["key"], "id", counts="n")
    )
    df = spark.range(900).selectExpr("id", "if(id < 100, id, 0) as key")
    assert sorted(
        row.id
        for row in lookup_join(df, lookup_df, ["key"], "id", counts="n").collect()
    ) == list(range(900))
