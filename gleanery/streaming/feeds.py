"""Streaming job that collects titles from feed scroll snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.feeds.collection import StopRules, apply_stop_rules
from gleanery.operators.feeds.titles import parse_snapshots
from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.operators.keyed import first_per_key, unseen
from gleanery.sources.history import AppendOnlyTable
from gleanery.sources.scratch import materialize
from gleanery.streaming.runs import for_each_batch

PASS_SCHEMA = "feed_id bigint, pass_no int, has_tiles boolean, titles array<string>, total bigint, reason string"


def open_pass_history(spark: SparkSession, root: str) -> AppendOnlyTable:
    """Return the table of processed scroll passes and the titles accepted in each."""
    return AppendOnlyTable(spark, f"{root}/passes", PASS_SCHEMA, ["feed_id", "pass_no"])


def collect_titles(
    root: str, snapshots: DataFrame, rules: StopRules = StopRules()
) -> None:
    """Store each pass with its new titles until its feed ends. Except for redeliveries, passes must arrive in order.

    The stored passes are both output and state. Replaying them with a micro-batch accepts the same titles and ends
    the feed at the same pass, so seen titles, idle streaks and stop status need no separate state store.
    """
    pass_history = open_pass_history(snapshots.sparkSession, root)

    def process_batch(batch_df: DataFrame) -> None:
        feeds = materialize_with_stats(batch_df.select("feed_id").distinct())
        stored_df = materialize(
            lookup_join(
                pass_history.near(feeds.rows),
                feeds,
                ["feed_id"],
                "pass_no",
                "left_semi",
            )
        )
        passes_df = stored_df.unionByName(
            parse_snapshots(batch_df), allowMissingColumns=True
        )
        deduped_df = first_per_key(passes_df, pass_history.keys, F.isnull("total"))
        pass_history.append(
            unseen(apply_stop_rules(deduped_df, rules), stored_df, pass_history.keys)
        )

    for_each_batch(snapshots, f"{root}/checkpoints/titles", process_batch)
