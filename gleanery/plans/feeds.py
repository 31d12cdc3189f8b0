"""Queries on infinite-scroll feeds."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.jobs import feeds as jobs
from gleanery.operators.feeds import collection, titles
from gleanery.operators.feeds.collection import StopRules
from gleanery.operators.keyed import top_rows
from gleanery.sources.scratch import materialize, create_scratch_folder
from gleanery.sources.tables import read_documents

RUN_TIME = datetime(2025, 7, 1, 8, 30, tzinfo=UTC)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "feed_snapshots")


def _read_parsed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.parse_snapshots(_read_snapshots(spark, data_dir))


def feed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles in each scroll snapshot."""
    return titles.extract_titles(_read_parsed_snapshots(spark, data_dir))


def feed_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new title count, running total and idle streak for each scroll pass."""
    return titles.compute_pass_novelty(_read_parsed_snapshots(spark, data_dir))


def feed_collect(
    spark: SparkSession,
    data_dir: str,
    rules: StopRules = StopRules(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the feed job and return the exported titles."""
    return jobs.export_feeds(
        _read_snapshots(spark, data_dir),
        create_scratch_folder(spark, "feeds"),
        run_time,
        rules,
    )


def feed_stop(
    spark: SparkSession, data_dir: str, rules: StopRules = StopRules()
) -> DataFrame:
    """Return each feed's stopping point and stop reason, with and without the title cap."""
    return collection.compare_stop_rules(
        _read_parsed_snapshots(spark, data_dir), [rules, replace(rules, cap=None)]
    )


def title_preview(spark: SparkSession, data_dir: str, lines: int = 20) -> DataFrame:
    """Export all collected titles as one sorted list and return the first ``lines`` rows with the remaining row count."""
    exported_df = jobs.export_all_titles(
        _read_snapshots(spark, data_dir), create_scratch_folder(spark, "feeds")
    )
    remaining = (
        F.lit(max(exported_df.count() - lines, 0)).cast("bigint").alias("remaining")
    )
    return top_rows(exported_df, ["title"], lines).select(
        F.col("rank").alias("line_no"), "title", remaining
    )


def channel_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed in which each title first appeared on its channel."""
    return titles.find_first_seen_by_channel(
        materialize(_read_parsed_snapshots(spark, data_dir))
    )


def channel_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's monthly and cumulative distinct title counts."""
    return titles.estimate_monthly_distinct_titles(
        _read_parsed_snapshots(spark, data_dir)
    )
