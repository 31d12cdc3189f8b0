"""Feed jobs: collect titles from scroll snapshots and export them as sorted lists."""

from __future__ import annotations

from datetime import datetime
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import EXPORT_TIMESTAMP_FORMAT, format_run_time
from gleanery.functions.text import single_line
from gleanery.operators.feeds.collection import (
    StopRules,
    explode_admitted_titles,
    apply_stop_rules,
    collect_sorted_titles,
)
from gleanery.operators.feeds.titles import parse_snapshots
from gleanery.sources.exports import write_lines, write_text_files
from gleanery.sources.scratch import materialize, materialize_with_metrics


def export_feeds(
    snapshots: DataFrame, root: str, run_time: datetime, rules: StopRules = StopRules()
) -> DataFrame:
    """Export the sorted titles of each non-empty feed to a file named by feed id, title count and run time."""
    feeds, feed_count = materialize_with_metrics(
        collect_sorted_titles(apply_stop_rules(parse_snapshots(snapshots), rules)),
        F.count("*"),
    )
    timestamp = format_run_time(run_time, EXPORT_TIMESTAMP_FORMAT)
    file_name = F.format_string(
        f"feed_%d_top_%d_{timestamp}", "feed_id", F.size("lines")
    )
    content = F.array_join(F.transform("lines.title", single_line), "\n")
    write_text_files(
        feeds,
        f"{root}/exports/{timestamp}",
        file_name,
        content,
        shards=isqrt(feed_count) + 1,
    )
    return feeds.selectExpr("feed_id", "posexplode(lines)").selectExpr(
        "feed_id", "col.*", "pos + 1 as line_no"
    )


def export_all_titles(
    snapshots: DataFrame, root: str, rules: StopRules = StopRules()
) -> DataFrame:
    """Export the distinct titles of all feeds as one sorted list, and return them."""
    titles = materialize(
        explode_admitted_titles(apply_stop_rules(parse_snapshots(snapshots), rules))
        .select("title")
        .distinct()
    )
    write_lines(titles, f"{root}/all_titles", single_line("title"), "title")
    return titles
