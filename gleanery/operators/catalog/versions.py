"""Track changes to a product's name, price and nutrients across fetches as an SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.catalog.labels import NUTRIENTS, Vocabulary
from gleanery.operators.catalog.payloads import accepted, parse_payloads
from gleanery.operators.running import BLOCK_BITS, collect_sorted_blocks
from gleanery.sources.scratch import materialize

_NUMERIC_COLUMNS = ("price_kg", *NUTRIENTS)
TRACKED_COLUMNS = ("name", *_NUMERIC_COLUMNS)
TRACKED_SCHEMA = ", ".join(
    ["name string", *(f"{column} double" for column in _NUMERIC_COLUMNS)]
)
# Numeric values are rounded to this many decimal places before comparison.
_DECIMALS = 6


def observations(
    fetch_log: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Return ``TRACKED_COLUMNS`` for each distinct accepted payload, ignoring failed fetches and rejected payloads."""
    return (
        accepted(parse_payloads(fetch_log, vocabulary))
        .select("code", "seq", "fetched_at", *TRACKED_COLUMNS)
        .distinct()
    )


def build_product_versions(
    observations_df: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Build one version per run of a code's stored observations, in time order, with equal ``TRACKED_COLUMNS``.

    A version takes the values of its first observation and is valid from then until the next version. Runs are
    detected within each block, and only block boundaries are compared to merge runs that span blocks.
    """
    comparison_key = F.struct(
        "name",
        *(F.round(column, _DECIMALS).alias(column) for column in _NUMERIC_COLUMNS),
    )
    tracked_df = observations_df.select(
        "code",
        "fetched_at",
        "seq",
        F.struct(*TRACKED_COLUMNS).alias("facts"),
        comparison_key.alias("compared"),
    )
    run_starts_sql = """filter(transform(_rows, (row, place) -> struct(place, row.fetched_at, row.facts, row.compared)),
                       start -> not start.compared <=> get(_rows, start.place - 1).compared) as starts"""
    blocks_df = collect_sorted_blocks(
        tracked_df, ["code"], ["fetched_at", "seq"], block_bits
    )
    blocks_df = materialize(
        blocks_df.selectExpr("code", "_block", "size(_rows) as size", run_starts_sql)
    )

    version_starts = F.expr("slice(starts, 2 - int(opens), size(starts))")
    versions_sql = """inline(transform(starts, (start, n) -> struct(
        int(versions_before + n + 1) as version_no,
        start.fetched_at as valid_from,
        nvl(get(starts, n + 1).fetched_at, following.fetched_at) as valid_to,
        coalesce(before + get(starts, n + 1).place, following.place, total) - before - start.place as observations,
        start.facts)))"""
    versions_df = (
        blocks_df.join(_compute_block_boundaries(blocks_df), ["code", "_block"])
        .withColumn("starts", version_starts)
        .selectExpr("code", versions_sql)
    )
    return versions_df.select("*", "facts.*").drop("facts")


def _compute_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Return each block's offsets, whether its first row ``opens`` a version, and the ``following`` version start."""
    code_window = Window.partitionBy("code")
    running_window = code_window.orderBy("_block")
    following_window = code_window.orderBy(F.desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundaries_df = blocks_df.selectExpr(
        *("code", "_block", "size", "size(starts) as runs"),
        "starts[0].compared as first",
        "element_at(starts, -1).compared as last",
        "transform(slice(starts, 1, 2), start -> struct(start.place, start.fetched_at)) as leading",
    ).withColumns(
        {
            "opens": ~F.col("first").eqNullSafe(F.lag("last").over(running_window)),
            "before": F.sum("size").over(running_window) - F.col("size"),
            "total": F.sum("size").over(code_window),
        }
    )
    new_version_count = F.expr("runs - 1 + int(opens)")
    first_start = F.expr("get(leading, 1 - int(opens))")
    return boundaries_df.select(
        *("code", "_block", "opens", "before", "total"),
        (F.sum(new_version_count).over(running_window) - new_version_count).alias(
            "versions_before"
        ),
        F.min(first_start.withField("place", F.col("before") + first_start["place"]))
        .over(following_window)
        .alias("following"),
    )
