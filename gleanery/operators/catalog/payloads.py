"""Parse raw product payloads into products with a price, a category id and eight nutrients.

A payload's nutrition cells stay in an array column, so the pipeline runs in a single pass without a shuffle and
supports both streaming and batch input. The caller is responsible for deduplicating redelivered payloads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once, with_columns_no_pushdown
from gleanery.functions.html_pages import Selector, select_elements
from gleanery.functions.json_objects import parse_json_map, member, parse_json_struct
from gleanery.functions.numbers import extract_quantity, price_per_kg
from gleanery.functions.text import trim
from gleanery.operators.catalog.labels import (
    NUTRIENTS,
    Vocabulary,
    match_distinct_labels,
    match_labels,
)
from gleanery.operators.keyed import last_per_key
from gleanery.session import limit_arrow_batch_size
from gleanery.sources.scratch import materialize

# Identify a payload's structured nutrition table (by type) and its HTML nutrition table (by label).
STRUCTURED_TYPE = "SPM_VALORI_NUTRIZIONALI"
HTML_LABEL = "Valori nutrizionali"

MAX_ATTEMPTS = 5

_ENTRY_SCHEMA_TEMPLATE = (
    "struct<type: string, label: string, value: string, cells: {cells}>"
)
_TYPED_ENTRY_SCHEMA = _ENTRY_SCHEMA_TEMPLATE.format(cells="map<string, array<string>>")
_PAYLOAD_SCHEMA = f"displayableProduct: map<string, string>, informations: array<{_TYPED_ENTRY_SCHEMA}>"
# Matches JSON text that may contain the key ``error``, including Unicode-escaped spellings.
_ERROR_KEY_PATTERN = r'"error"|\\u00(65|6[fF]|72)'


def decode_payloads(fetch_log: DataFrame) -> DataFrame:
    """Decode each HTTP 200 response into product header fields and ``entries``, or a rejection ``reason``.

    A body that matches the schema is parsed once. The fallback parser runs only on bodies with no product, an
    unexpected structure or a possible error key.
    """

    def to_decoded_struct(body: Column) -> Column:
        result = _opened(
            F.lit(None).cast("string"), body["displayableProduct"], body["informations"]
        )
        return F.when(F.size(body["displayableProduct"]) > 0, result)

    fast_path = F.when(
        ~F.col("body").rlike(_ERROR_KEY_PATTERN),
        bind_once(parse_json_struct("body", _PAYLOAD_SCHEMA), to_decoded_struct),
    )
    decoded = F.coalesce(
        fast_path, bind_once(F.map_keys(parse_json_map("body")), _parse_irregular_body)
    )
    product = F.col("_opened.product")
    menu_path = F.from_json(member(product, "menuItemPath"), "array<string>")
    return with_columns_no_pushdown(
        fetch_log.filter("status = 200"), _opened=decoded
    ).select(
        *fetch_log.columns,
        "_opened.reason",
        member(product, "code").alias("id"),
        member(product, "description").alias("name"),
        price_per_kg(member(product, "label")).alias("price_kg"),
        F.try_element_at(menu_path, F.lit(-1)).alias("leaf_id"),
        "_opened.entries",
    )


def _opened(reason: Column, product: Column, entries: Column) -> Column:
    return F.struct(
        reason.alias("reason"), product.alias("product"), entries.alias("entries")
    )


def _parse_irregular_body(keys: Column) -> Column:
    """Parse a body with the given top-level ``keys`` field by field, so a malformed field does not affect others."""

    def parse_entry_cells(entry: Column) -> Column:
        cells = F.from_json(entry["cells"], "map<string,string>")
        return entry.withField(
            "cells",
            F.transform_values(
                cells, lambda _, values_json: F.from_json(values_json, "array<string>")
            ),
        )

    def to_decoded_struct(product: Column) -> Column:
        reason = (
            F.when(
                F.isnull(keys) & F.col("body").rlike(r"\P{IsWhite_Space}"),
                "invalid_json",
            )
            .when(F.isnull(keys) | (F.size(keys) == 0), "empty")
            .when(F.array_contains(keys, "error"), "error_key")
            .when(F.isnull(product) | (F.size(product) == 0), "no_product")
        )
        raw_entries = F.from_json("body", "informations array<string>")["informations"]
        entries = F.transform(
            raw_entries,
            lambda entry_json: F.from_json(
                entry_json, _ENTRY_SCHEMA_TEMPLATE.format(cells="string")
            ),
        )
        return _opened(
            reason,
            product,
            F.when(F.isnull(reason), F.transform(entries, parse_entry_cells)),
        )

    product = F.from_json("body", "displayableProduct map<string, string>")[
        "displayableProduct"
    ]
    return bind_once(F.when(F.isnotnull(keys), product), to_decoded_struct)


def with_cells(
    payloads: DataFrame,
    sources: Sequence[str] = ("json", "html"),
    suffices: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace ``entries`` with ``cells``: the ``source``, ``position``, ``label`` and ``value`` of each nutrition row.

    HTML parsing is skipped when any row of the structured table satisfies the ``suffices`` predicate.
    """
    tables_df = with_columns_no_pushdown(payloads, _json=_parse_structured_rows())
    html = _first_entry("label", HTML_LABEL, "value")
    if suffices:
        html = F.when(F.exists("_json", suffices), None).otherwise(html)
    if "html" in sources:
        limit_arrow_batch_size(payloads.sparkSession)
        tables_df = with_columns_no_pushdown(tables_df, _html=_parse_html_rows(html))
    cell_exprs = (
        f"transform(_{source}, (row, n) -> struct('{source}' as source, n + 1 as position, row.label, row.value))"
        for source in sources
    )
    return tables_df.selectExpr(
        *payloads.drop("entries").columns, f"concat({', '.join(cell_exprs)}) as cells"
    )


def _first_entry(match_field: str, match_value: str, result_field: str) -> Column:
    return F.expr(
        f"get(entries, int(array_position(entries.{match_field}, '{match_value}')) - 1).{result_field}"
    )


def _parse_structured_rows() -> Column:
    """Return each label with its first value. A duplicate label keeps its first position and its last value list."""

    def to_rows(table: Column) -> Column:
        labels = F.array_distinct(F.map_keys(table))
        deduplicated = F.transform(
            labels,
            lambda label: F.struct(
                label.alias("key"), member(table, label).alias("value")
            ),
        )
        entries = F.when(
            F.size(labels) == F.size(table), F.map_entries(table)
        ).otherwise(deduplicated)
        non_empty = F.filter(entries, lambda row: F.size(row["value"]) > 0)
        return F.transform(
            non_empty,
            lambda row: F.struct(
                row["key"].alias("label"), row["value"][0].alias("value")
            ),
        )

    return F.coalesce(
        bind_once(_first_entry("type", STRUCTURED_TYPE, "cells"), to_rows), F.array()
    )


def _parse_html_rows(html: Column) -> Column:
    """Return the first two cells of each table row whose second cell contains a digit."""

    def extract_label_and_value(cells: Column) -> Column:
        label = F.array_join(
            F.array_remove(F.transform(F.get(cells, 0), trim), ""), " "
        )
        return F.struct(
            label.alias("label"), trim(F.array_join(F.get(cells, 1), "")).alias("value")
        )

    table = select_elements(html, [Selector("tr")], cells=Selector("td"))
    return F.filter(
        F.transform(table["cells"], extract_label_and_value),
        lambda row: row["value"].rlike("[0-9]"),
    )


def with_readings(
    payloads: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    label_matcher: Callable[..., DataFrame] = match_labels,
) -> DataFrame:
    """Replace ``cells`` with ``readings`` (``nutrient`` and ``amount``) and list the ``unrecognised`` labels.

    HTML tables often put kilojoules beside the label and kilocalories on the next, unlabelled row. Such a row is
    flagged as ``carried`` and treated as energy if the nearest recognised label above it is energy.
    """
    preceding_sql = "array_compact(slice(matches.nutrient, n + 2 - cell.position, cell.position - 1))"
    is_carried_sql = f"cell.label = '' and cell.source = 'html' and try_element_at({preceding_sql}, -1) <=> 'energy'"
    raw_readings = F.expr(f"""transform(cells, (cell, n) -> struct(
                cell.source, cell.position, nvl(matches[n].nutrient, if({is_carried_sql}, 'energy', null)) as nutrient,
                cell.value as amount, {is_carried_sql} as carried))""")

    def parse_amount(cell: Column) -> Column:
        nutrient, text = cell["nutrient"], cell["amount"]
        amount = F.when(nutrient == "energy", extract_quantity(text, "kcal"))
        return cell.withField(
            "amount", amount.when(F.isnotnull(nutrient), extract_quantity(text, "g"))
        )

    unrecognised = F.expr(
        "filter(cells.label, (label, n) -> matches[n].method = 'unrecognised')"
    )
    matched_df = label_matcher(payloads, F.col("cells.label"), vocabulary).withColumn(
        "unrecognised", unrecognised
    )
    return with_columns_no_pushdown(
        matched_df, readings=F.transform(raw_readings, parse_amount)
    ).drop("cells", "matches")


def with_nutrition(payloads: DataFrame) -> DataFrame:
    """Pivot ``readings`` into one column per nutrient from one ``source``: the structured table if it has any amount.

    Each nutrient takes its first amount, except that the last ``carried`` reading takes precedence for energy.
    """
    with_source_df = with_columns_no_pushdown(
        payloads,
        source=F.expr("get(filter(readings, r -> r.amount is not null), 0).source"),
    )
    source_readings = F.expr(
        "filter(readings, r -> r.amount is not null and r.source = source)"
    )
    amount_exprs = {
        name: f"get(_used, int(array_position(_used.nutrient, '{name}')) - 1).amount"
        for name in NUTRIENTS
    }
    amount_exprs["energy"] = (
        f"nvl(try_element_at(filter(_used, r -> r.carried), -1).amount, {amount_exprs['energy']})"
    )
    columns = (f"{amount} as {name}" for name, amount in amount_exprs.items())
    return with_source_df.withColumn("_used", source_readings).selectExpr(
        "* except (_used, readings)", *columns
    )


def parse_payloads(
    fetch_log: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Parse each payload into header fields and nutrients, setting ``reason`` if it yields no product."""
    cells_df = with_cells(
        decode_payloads(fetch_log), suffices=_make_amount_predicate(vocabulary)
    )
    return _finalize_payloads(with_readings(cells_df, vocabulary))


def materialize_parsed_payloads(
    fetch_log: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Parse, deduplicate and materialize payloads, keeping the raw body only for rejected ones.

    The intermediate cells are also materialized, so each distinct label is resolved only once.
    """
    has_amount = _make_amount_predicate(vocabulary)
    cells_df = with_cells(
        decode_payloads(fetch_log.select("seq", "code", "status", "body")),
        suffices=has_amount,
    )
    retained_body = F.when(
        F.isnull("reason") & F.exists("cells", has_amount), None
    ).otherwise(F.col("body"))
    cells_df = materialize(cells_df.withColumn("body", retained_body))
    parsed_df = _finalize_payloads(
        with_readings(cells_df, vocabulary, match_distinct_labels)
    )
    return materialize(
        parsed_df.withColumn(
            "body", F.expr("if(reason is null, null, body)")
        ).distinct()
    )


def _make_amount_predicate(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Build a predicate that checks whether a table row has a nutrient amount in grams, by dictionary lookup only."""
    gram_labels = {
        label for nutrient in NUTRIENTS for label in vocabulary.sure_labels(nutrient)
    }
    gram_labels = sorted(gram_labels.difference(vocabulary.sure_labels("energy")))

    def has_amount(row: Column) -> Column:
        return F.lower(row["label"]).isin(gram_labels) & F.isnotnull(
            extract_quantity(row["value"], "g")
        )

    return has_amount


def _finalize_payloads(readings_df: DataFrame) -> DataFrame:
    parsed_df = with_nutrition(readings_df)
    return parsed_df.withColumn(
        "reason", F.expr("coalesce(reason, if(source is null, 'no_nutrients', null))")
    )


def accepted(payloads: DataFrame) -> DataFrame:
    return payloads.filter("reason is null")


def get_rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return the distinct rejected payloads, with the raw body for inspection."""
    return (
        payloads.filter("reason is not null")
        .select("seq", "code", "reason", "body")
        .distinct()
    )


def summarize_requests(
    fetch_log: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Return the latest request outcome and the total and throttled request counts for each product code."""
    responses_df = parse_payloads(fetch_log, vocabulary).selectExpr(
        "code",
        "seq",
        "false as slowed",
        "if(reason is null, 'success', 'parse_failure') as outcome",
    )
    failures_df = fetch_log.filter("not status <=> 200").selectExpr(
        "code",
        "seq",
        "status <=> 429 as slowed",
        f"""case when status = 404 then 'not_found'
                 when status = 429 then if(attempt >= {MAX_ATTEMPTS}, 'rate_limited', 'interrupted')
                 when status is null and error = 'timeout' then 'timeout'
                 else 'other_error' end as outcome""",
    )
    requests_df = responses_df.unionByName(failures_df).distinct()
    count_aggs = F.count("*").alias("requests"), F.count_if("slowed").alias("throttled")
    latest_df = last_per_key(requests_df, ["code"], "seq", *count_aggs)
    return latest_df.selectExpr(
        "code", "seq as last_seq", "outcome", "requests", "throttled"
    )
