"""Strict parsing of JSON objects with an unknown schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "gleanery:end-of-document"


def parse_json_map(text: Column | str) -> Column:
    """Parse exactly one complete JSON object into a map of strings; return null for any other input.

    Nested values remain JSON strings. Spark's parser ignores trailing content after a complete value, so the text
    is parsed as the first element of an array, followed by a sentinel that is reached only if nothing is left over.
    """
    return bind_once(
        F.from_json(
            _append_sentinel(text), "array<map<string,string>>", _STRICT_JSON_OPTIONS
        ),
        lambda values: F.when(_ends_with_sentinel(values), F.get(values, 0)),
    )


def parse_json_struct(text: Column | str, fields: str) -> Column:
    """Parse ``fields`` from one complete JSON object in one pass; return null for other input or a schema mismatch."""
    wrapped = F.concat(F.lit('{"values":'), _append_sentinel(text), F.lit("}"))
    schema = (
        f"values array<struct<{fields}, `{_SENTINEL_KEY}`: string>>, misshapen string"
    )
    return bind_once(
        F.from_json(
            wrapped,
            schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misshapen"},
        ),
        lambda parsed: F.when(
            F.isnull(parsed["misshapen"]) & _ends_with_sentinel(parsed["values"]),
            F.get(parsed["values"], 0),
        ),
    )


def member(json_map: Column | str, key: Column | str) -> Column:
    """Return the value for ``key``. If the key is duplicated, return its last value."""
    position_from_end = F.array_position(F.reverse(F.map_keys(json_map)), key).cast(
        "int"
    )
    return F.get(F.map_values(json_map), F.size(json_map) - position_from_end)


def _append_sentinel(text: Column | str) -> Column:
    # Failed parses are slow, so skip text that is not enclosed in braces.
    in_braces = F.like(text, F.lit("{%}")) | F.regexp_like(
        text, F.lit(r"(?s)\A\s*+\{.*\}\s*+\z")
    )
    return F.when(
        in_braces, F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":""}}]'))
    )


def _ends_with_sentinel(values: Column) -> Column:
    return (F.array_size(values) == 2) & F.get(values, 1)[_SENTINEL_KEY].isNotNull()
