"""Reporting outputs of a deal run: alerts, case studies and chart data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import REPORT_TIMESTAMP_FORMAT, format_run_time
from gleanery.functions.numbers import euro_text, truncate_to_euros
from gleanery.functions.text import contains_any, short_label, slugify
from gleanery.operators.listings.valuation import DEAL_LABEL, top_by_profit

# Title keywords for bare ownership, usufruct, garages and auctions, whose low prices would trigger false positives.
ALERT_EXCLUDED_TERMS = ("nuda proprietà", "usufrutto", "box", "garage", "asta")

_ALERT_TEMPLATE = """New deal: {title}
Buy for {price:€}, renovate for {renovation:€}, resell for {resale_value:€}.
Expected profit: {profit:€}
Asking price against its peers: {deviation_pct}% (zone {zone}, {zone_density} homes to renovate)
{url}"""

_CASE_STUDY_TEMPLATE = """### #{rank} {title}

| Figure | Value |
| --- | --- |
| Zone | {zone}, with {zone_density} homes to renovate |
| Asking price | {price:€} for {area} m² |
| Median of the homes to renovate | {peer_median:€} per m² |
| Deviation from that median | {deviation_pct}% |
| Median of the premium homes | {premium_median:€} per m² |
| Renovation | {renovation:€} |
| Total investment | {total_investment:€} |
| Resale value | {resale_value:€} |
| Profit | {profit:€} |
| Return on investment | {roi_pct:.1f}% |

{url}
"""


def _render_template(template: str) -> Column:
    """Substitute column values for the ``{column}`` placeholders. ``{column:€}`` formats as whole euros."""
    format_str, values = "", []
    for literal, column, format_spec, _ in Formatter().parse(template):
        format_str += literal.replace("%", "%%")
        if column:
            value = (
                F.expr("nvl(title, '(untitled)')")
                if column == "title"
                else F.col(column)
            )
            format_str += "%s" if format_spec in ("", "€") else f"%{format_spec}"
            values.append(euro_text(value) if format_spec == "€" else value)
    return F.format_string(format_str, *values)


def is_alert_eligible(excluded_terms: Sequence[str] = ALERT_EXCLUDED_TERMS) -> Column:
    """Return whether the title is null or, once lowercased, contains none of ``excluded_terms`` as a substring."""
    return F.col("title").isNull() | ~contains_any(F.lower("title"), excluded_terms)


def build_alert_messages(
    deals: DataFrame, excluded_terms: Sequence[str] = ALERT_EXCLUDED_TERMS
) -> DataFrame:
    """Build one outbox row with a rendered ``message`` for each deal eligible for an alert."""
    return deals.filter(is_alert_eligible(excluded_terms)).select(
        "id",
        "title",
        "price",
        *(
            truncate_to_euros(name).alias(name)
            for name in ("renovation", "resale_value", "profit")
        ),
        euro_text("profit").alias("profit_text"),
        "deviation_pct",
        "zone",
        "zone_density",
        "url",
        _render_template(_ALERT_TEMPLATE).alias("message"),
    )


def build_case_studies(
    selected_homes: DataFrame, run_time: datetime, limit: int = 3
) -> DataFrame:
    """Build a Markdown ``section`` for each of the top homes by profit. ``report_name`` derives from their label."""
    return top_by_profit(selected_homes, limit).select(
        "rank",
        "id",
        "label",
        "profit",
        "roi_pct",
        F.concat(F.lit("case_studies_"), slugify("label", " /")).alias("report_name"),
        F.lit(format_run_time(run_time, REPORT_TIMESTAMP_FORMAT)).alias("stamp"),
        _render_template(_CASE_STUDY_TEMPLATE).alias("section"),
    )


def render_case_study() -> Column:
    """Render a ``build_case_studies`` row as report text, prepending the report heading to the top-ranked row."""
    heading = F.format_string("# %s case studies, %s\n\n", "label", "stamp")
    return F.concat(F.when(F.col("rank") == 1, heading).otherwise(""), "section")


def profit_ranking(
    valuations: DataFrame, selected_homes: DataFrame, limit: int = 10
) -> DataFrame:
    """Build the bar chart data: the top selected homes by profit, falling back to all homes if none is selected."""
    if selected_homes.isEmpty():
        homes = valuations.withColumn("is_deal", F.lit(False))
    else:
        homes = selected_homes.withColumn("is_deal", F.col("label") == DEAL_LABEL)
    return top_by_profit(
        homes.select(
            "id", short_label("title").alias("short_label"), "profit", "is_deal"
        ),
        limit,
    )


def build_price_area_scatter(
    valuations: DataFrame, selected_homes: DataFrame
) -> DataFrame:
    """Build the scatter plot data: one series for all valued homes and a second for the selected homes."""
    point_cols = ["id", "area", "price"]
    all_points = valuations.select(F.lit("All candidates").alias("series"), *point_cols)
    return all_points.unionByName(
        selected_homes.select(
            F.format_string("Selected (%s)", "label").alias("series"), *point_cols
        )
    )


def build_deviation_histogram(valuations: DataFrame, bins: int = 20) -> DataFrame:
    """Build an equal-width histogram of ``deviation_pct`` from its minimum to its maximum. Scans ``valuations`` twice.

    Deviations have two decimal places, so binning uses integer hundredths to avoid floating-point errors at bin edges.
    """
    values = valuations.selectExpr(
        "cast(rint(deviation_pct * 100) as decimal(34, 0)) as hundredths"
    ).dropna()
    low, high = values.agg(F.min("hundredths"), F.max("hundredths")).first()
    last_bin = 0 if low is None else bins
    low, high = int(low or 0), int(high or 0)
    if low == high:
        low, high = low - 50, high + 50
    bin_no = F.expr(
        f"cast(least((hundredths - ({low})) * {bins} div {high - low} + 1, {bins}) as int) as bin"
    )
    empty_bins = valuations.sparkSession.range(
        1, last_bin + 1, numPartitions=1
    ).selectExpr("int(id) as bin", "0 as n")
    counts = (
        empty_bins.union(values.select(bin_no, F.lit(1)))
        .groupBy("bin")
        .agg(F.sum("n").alias("listings"))
    )
    return counts.select(
        "bin",
        (low / 100 + (F.col("bin") - 1) * (high / 100 - low / 100) / bins).alias(
            "lower_edge"
        ),
        (low / 100 + F.col("bin") * (high / 100 - low / 100) / bins).alias(
            "upper_edge"
        ),
        "listings",
    )
