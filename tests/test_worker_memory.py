"""Tests that Python worker memory does not grow with partition size. All documents are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleanery.functions.html_pages import Selector, select_elements
from gleanery.functions.xml_documents import extract_xml_elements
from gleanery.jobs.catalog import CatalogStore, build_catalog
from gleanery.operators.baskets.search import Offers, compute_pricing_scores
from gleanery.operators.catalog import sitemaps
from gleanery.operators.catalog.categories import product_links
from gleanery.operators.feeds.titles import parse_snapshots
from gleanery.operators.listings.pages import parse_pages
from gleanery.session import overridden
from tests.examples import category_page, payload, result_page, sitemap, snapshot
from tests.support import make_df, rows_of, values

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def plain(spark):
    """Return the Spark session after clearing any Arrow batch size limit set by an earlier parser."""
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    return spark


def make_padded_df(spark, table, column, rows):
    """Return a single-partition DataFrame with each document padded by 512 KB. Arrow batches over 5 MB fail on read."""

    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 5 << 20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    padded = [row | {column: row[column] + " " * (1 << 19)} for row in rows]
    return (
        make_df(spark, table, padded)
        .coalesce(1)
        .withColumn(column, F.arrow_udf(check_batch_size, "string")(column))
    )


@pytest.fixture
def in_process(monkeypatch):
    """Patch ``arrow_udf`` so column functions run directly on Arrow arrays, as they do in a Python worker."""
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: func)


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("table", "parse", "page"),
    [
        ("listing_pages", parse_pages, lambda n: result_page(n, [n])),
        ("category_pages", product_links, lambda n: category_page(n, "Eggs", n)),
        ("feed_snapshots", parse_snapshots, lambda n: snapshot(n, [n])),
    ],
)
def test_page_parsers_use_small_arrow_batches(plain, table, parse, page):
    pages = [page(n) for n in range(20)]
    parsed_rows = rows_of(parse(make_padded_df(plain, table, "html", pages)))
    assert len(parsed_rows) == 20 and parsed_rows == rows_of(
        parse(make_df(plain, table, pages))
    )


def test_configured_arrow_batch_limit_is_preserved(spark):
    with overridden(spark, {ARROW_BATCH_BYTES_KEY: "32MB"}):
        parse_pages(make_df(spark, "listing_pages", []))
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32MB"


def test_html_parsing_peak_memory_does_not_scale_with_page_count(in_process):
    def measure_parse_peak(num_pages):
        pages = [None] * 50 + [
            f"<div id={n}>" + f"<p>{'x' * 250}</p>" * 1000 for n in range(num_pages)
        ]
        batch = pa.array(pages)
        result, peak_bytes = measure_peak_memory(
            lambda: select_elements(batch, [Selector("div")], lines=Selector("p"))
        )
        assert result.value_lengths().to_pylist() == [0] * 50 + [1] * num_pages
        assert result.flatten().field("attribute").to_pylist() == [
            str(n) for n in range(num_pages)
        ]
        return peak_bytes

    measure_parse_peak(1)
    assert measure_parse_peak(30) < 2 * measure_parse_peak(5)


def test_xml_parsing_peak_memory_does_not_scale_with_document_count(in_process):
    def measure_parse_peak(num_docs):
        batch = pa.array(
            [None]
            + ["<a>" + f"<loc>{n:0250}</loc>" * 1000 + "</a>" for n in range(num_docs)]
        )
        result, peak_bytes = measure_peak_memory(
            lambda: extract_xml_elements(batch, "loc")
        )
        assert (
            result.field("fault").is_null().to_pylist() == [False] + [True] * num_docs
        )
        texts = result.field("elements").flatten().field("text").to_pylist()
        assert [int(text) for text in texts] == [
            n for n in range(num_docs) for _ in range(1000)
        ]
        return peak_bytes

    measure_parse_peak(1)
    assert measure_parse_peak(30) < 2 * measure_parse_peak(5)


def test_pricing_shard_against_many_branches_uses_bounded_memory():
    rand = np.random.default_rng(1).random
    offers = Offers(
        3 * rand(10_000), rand(10_000), rand((10_000, 3)), np.ones((10_000, 1))
    )
    certificate = {
        "profiles": rand(50 * 3),
        "prices": rand(300 * 4) - 0.7,
        "group_prices": rand(300 * 50) / 10,
    }
    certificate |= {"cost_weight": np.ones(300), "margin": 8 + rand(300)}
    (scores, nearest_profiles), peak_bytes = measure_peak_memory(
        lambda: compute_pricing_scores(offers, certificate, 20)
    )
    assert peak_bytes < 10 << 20
    assert len(scores) == 10_000 and 0 < np.count_nonzero(scores) < 10_000
    for i in range(0, 10_000, 101):
        single_result = compute_pricing_scores(
            Offers(*(column[[i]] for column in offers)), certificate, 20
        )
        assert [scores[i], nearest_profiles[i]] == pytest.approx(
            np.concatenate(single_result)
        )


def make_padded_sitemaps(spark):
    return make_padded_df(
        spark, "sitemaps", "xml", [sitemap(f"prodotto/{code}") for code in range(20)]
    )


def test_resumed_catalog_build_reads_sitemaps_in_small_batches(plain, tmp_path):
    store = CatalogStore(plain, str(tmp_path))
    for fetch_log_rows in ([payload(1, "0")], [payload(2, "0"), payload(3, "19")]):
        plain.conf.unset(ARROW_BATCH_BYTES_KEY)
        build_catalog(
            store,
            make_padded_sitemaps(plain),
            make_df(plain, "fetch_log", fetch_log_rows),
        )
    assert values(store.runs.read()) == [(1, 20, 1, 0, 19), (2, 19, 1, 0, 18)]


def test_catalog_build_reads_sitemaps_and_payloads_in_small_batches(plain, tmp_path):
    fetch_log_df = make_padded_df(
        plain, "fetch_log", "body", [payload(code, str(code)) for code in range(8, 20)]
    )
    run = build_catalog(
        CatalogStore(plain, str(tmp_path)), make_padded_sitemaps(plain), fetch_log_df
    )
    assert values(run.rows, "code", "protein") == sorted(
        (str(code), 7.5) for code in range(8, 20)
    )


def test_sample_is_unchanged_when_sitemaps_are_read_in_small_batches(plain):
    codes_df = sitemaps.extract_product_codes(
        sitemaps.parse_sitemaps(make_padded_sitemaps(plain))
    )
    sample = values(
        sitemaps.sample_codes(
            sitemaps.pending_codes(codes_df, make_df(plain, "id string", [("0",)])),
            5,
            42,
        )
    )
    pending_df = make_df(plain, "code string", [(str(code),) for code in range(1, 20)])
    assert len(sample) == 5 and sample == values(
        sitemaps.sample_codes(pending_df, 5, 42)
    )
