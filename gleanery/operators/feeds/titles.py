"""Extract titles from scroll snapshots and track when they first appear in each feed and channel.

A feed is one scroll session on a channel; a pass is a snapshot of the page after one scroll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.binding import with_columns_no_pushdown
from gleanery.functions.dates import utc_date
from gleanery.functions.html_pages import Selector, select_elements
from gleanery.functions.text import trim
from gleanery.operators.joins import lookup_join
from gleanery.operators.keyed import first_per_key
from gleanery.operators.running import running_totals
from gleanery.session import limit_arrow_batch_size

# The HTML selector for a tile and the attribute that holds its title.
TILE_SELECTOR = Selector("div", attribute=("data-testid", "titleItem"))
TILE_TITLE_ATTRIBUTE = "data-title"


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace ``html`` with ``has_tiles`` and the non-blank tile ``titles``. Requires no shuffle."""
    limit_arrow_batch_size(snapshots.sparkSession)
    tile_titles = F.transform(
        select_elements("html", [TILE_SELECTOR], TILE_TITLE_ATTRIBUTE)["attribute"],
        trim,
    )
    return with_columns_no_pushdown(snapshots, _tiles=tile_titles).selectExpr(
        "* except (html, _tiles)",
        "size(_tiles) > 0 as has_tiles",
        "filter(_tiles, title -> title != '') as titles",
    )


def extract_titles(passes: DataFrame) -> DataFrame:
    """Return one row per pass and distinct title, with the number of ``tiles`` that show it."""
    deduplicated_df = passes.select("feed_id", "pass_no", "titles").dropDuplicates(
        ["feed_id", "pass_no"]
    )
    tiles_df = deduplicated_df.select(
        "feed_id", "pass_no", F.explode("titles").alias("title")
    )
    return tiles_df.groupBy("feed_id", "pass_no", "title").agg(
        F.count("*").cast("int").alias("tiles")
    )


def find_first_seen_titles(passes: DataFrame, *pass_columns: str) -> DataFrame:
    """Return each title with its first ``pass_no`` in the feed, plus one sentinel row per pass with a null title.

    ``pass_columns`` are preserved on the sentinel rows and are null on the title rows.
    """
    exploded_df = passes.selectExpr(
        "feed_id",
        "pass_no",
        *pass_columns,
        "explode(array_append(titles, null)) as title",
    )
    pass_aggs = (
        F.expr(f"max(if(title is null, {name}, null)) as {name}")
        for name in pass_columns
    )
    grouped = exploded_df.groupBy(
        "feed_id", "title", F.expr("if(title is null, pass_no, null) as own_pass")
    )
    return grouped.agg(F.min("pass_no").alias("pass_no"), *pass_aggs).drop("own_pass")


def compute_pass_novelty(passes: DataFrame, block_bits: int = 12) -> DataFrame:
    """Compute per-pass counts: titles shown, new titles, their running total, and passes since the last new title.

    Running totals are computed in blocks, so a long feed is never processed by a single task.
    """
    keys = ["feed_id", "pass_no"]
    first_seen_df = find_first_seen_titles(
        passes.selectExpr("*", "bigint(size(array_distinct(titles))) as shown"), "shown"
    )
    counts_df = first_seen_df.groupBy(*keys).agg(
        F.max("shown").alias("shown"), F.count("title").alias("new_titles")
    )
    sums = {"total_titles": F.col("new_titles"), "step": F.lit(1)}
    cumulative_df = running_totals(
        counts_df, ["feed_id"], "pass_no", sums=sums, block_bits=block_bits
    )
    maxima = {"last_productive": F.expr("if(new_titles > 0, step, 0)")}
    return running_totals(
        cumulative_df, ["feed_id"], "pass_no", maxima=maxima, block_bits=block_bits
    ).selectExpr(
        *keys,
        "shown",
        "new_titles",
        "total_titles",
        "step - last_productive as idle_passes",
    )


def find_first_seen_by_channel(passes: DataFrame) -> DataFrame:
    """Return the earliest feed and the number of later feeds for each channel and title. Reads ``passes`` twice."""
    pass_times_df = passes.selectExpr(
        "feed_id", "pass_no", "channel", "captured_at as started_at"
    )
    feeds_df = first_per_key(pass_times_df, ["feed_id"], "pass_no").drop("pass_no")
    feed_titles_df = lookup_join(
        passes.selectExpr("feed_id", "explode(titles) as title").distinct(),
        feeds_df,
        ["feed_id"],
        "title",
    )
    later_feed_count = (F.count("*") - 1).alias("later_feeds")
    return first_per_key(
        feed_titles_df,
        ["channel", "title"],
        F.struct("started_at", "feed_id"),
        later_feed_count,
    )


def estimate_monthly_distinct_titles(
    passes: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate monthly (UTC) and cumulative distinct title counts per channel, in a single scan of ``passes``.

    Uses HyperLogLog sketches with ``2^precision`` registers; at precision 14 the standard error is 0.8%.
    """
    deduplicated_df = passes.select(
        "feed_id",
        "pass_no",
        "channel",
        F.trunc(utc_date("captured_at"), "month").alias("month_start"),
        "titles",
    ).distinct()
    monthly_df = (
        deduplicated_df.selectExpr(
            "channel", "month_start", "posexplode_outer(titles) as (n, title)"
        )
        .groupBy("channel", "month_start")
        .agg(
            F.expr("count_if(nvl(n, 0) = 0) as snapshots"),
            F.hll_sketch_agg("title", precision).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("channel").orderBy("month_start")
    )
    return monthly_df.select(
        *("channel", "month_start", "snapshots"),
        F.hll_sketch_estimate("sketch").alias("titles_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("running_estimate"),
    )
