"""Streaming jobs that update the product catalog and request health metrics from product responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import utc_hour
from gleanery.jobs.catalog import CatalogStore
from gleanery.operators.catalog.labels import Vocabulary
from gleanery.operators.catalog.payloads import (
    MAX_ATTEMPTS,
    materialize_parsed_payloads,
    get_rejected_payloads,
)
from gleanery.operators.catalog.products import catalog_rows
from gleanery.session import run_concurrently
from gleanery.sources.exports import upsert_report
from gleanery.sources.history import AppendOnlyTable
from gleanery.sources.scratch import materialize
from gleanery.streaming.runs import for_each_batch

REJECT_SCHEMA = "seq bigint, code string, reason string, body string"
REQUEST_SCHEMA = (
    "hour_start timestamp, seq bigint, attempt int, status int, error string"
)
HEALTH_SCHEMA = (
    "hour_start timestamp, requests bigint, ok bigint, not_found bigint, throttled bigint, timeouts bigint,"
    " other bigint, needs_attention boolean"
)


def rejected_payloads(store: CatalogStore) -> AppendOnlyTable:
    """Return the dead-letter table of payloads rejected by the stream, with their rejection reasons."""
    return AppendOnlyTable(
        store.spark, f"{store.root}/rejected", REJECT_SCHEMA, ["seq"]
    )


def append_products(
    store: CatalogStore,
    fetch_log: DataFrame,
    products: DataFrame | None = None,
    vocabulary: Vocabulary = Vocabulary(),
) -> None:
    """Append each product not already in the store or in ``products``, using its first valid payload."""

    def process_batch(batch_df: DataFrame) -> None:
        parsed = materialize_parsed_payloads(batch_df, vocabulary)
        run_concurrently(
            store.spark,
            lambda: store.record(
                catalog_rows(parsed, store.category_map(), store.other_ids(products))
            ),
            lambda: rejected_payloads(store).add(get_rejected_payloads(parsed)),
        )

    for_each_batch(fetch_log, f"{store.root}/checkpoints/products", process_batch)


def compute_hourly_health(requests_df: DataFrame) -> DataFrame:
    """Count deduplicated requests by hour and outcome, flagging hours with a timeout or a throttled final attempt."""
    is_timeout = "status is null and error <=> 'timeout'"
    return requests_df.groupBy("hour_start").agg(
        F.count("*").alias("requests"),
        F.expr("count_if(status = 200) as ok"),
        F.expr("count_if(status = 404) as not_found"),
        F.expr("count_if(status = 429) as throttled"),
        F.expr(f"count_if({is_timeout}) as timeouts"),
        F.expr(
            f"count(*) - count_if(status in (200, 404, 429) or {is_timeout}) as other"
        ),
        F.expr(
            f"count_if({is_timeout} or status = 429 and attempt >= {MAX_ATTEMPTS}) > 0 as needs_attention"
        ),
    )


def update_fetch_health(store: CatalogStore, fetch_log: DataFrame) -> None:
    """Maintain the ``fetch_health`` report, counting each request once in its UTC hour, however late it arrives.

    The stream keeps no in-memory state. Requests are stored by hour, and a redelivered request has the same hour as
    the original, so each micro-batch only needs to read and re-aggregate the hours it affects.
    """
    request_history = AppendOnlyTable(
        store.spark, f"{store.root}/requests", REQUEST_SCHEMA, ["hour_start", "seq"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        requests_df = batch_df.select(
            utc_hour("fetched_at").alias("hour_start"),
            "seq",
            "attempt",
            "status",
            "error",
        )
        requests_df = materialize(requests_df.distinct())
        request_history.add(requests_df)
        health_df = materialize(
            compute_hourly_health(request_history.near(requests_df))
        )
        utc_day = F.expr(
            "date_from_unix_date(int(floor(unix_seconds(hour_start) / 86400)))"
        )
        upsert_report(health_df, store.report("fetch_health"), "hour_start", utc_day)

    for_each_batch(fetch_log, f"{store.root}/checkpoints/health", process_batch)
