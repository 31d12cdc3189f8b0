"""Helpers for building test inputs and comparing results."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.tables import SCHEMAS


class Tables:
    """A directory of Parquet source tables. Use ``path`` for Spark, ``sql`` for DuckDB, or indexing for dict rows."""

    def __init__(self, path):
        self.path = str(path)

    @cache
    def __getitem__(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def sql(self, query, **overrides):
        """Run ``query`` in DuckDB, optionally overriding tables with lists of rows."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                rows = overrides.get(name)
                relation = connection.read_parquet(f"{self.path}/{name}.parquet")
                connection.register(
                    name,
                    relation if rows is None else _to_arrow_table(SCHEMAS[name], rows),
                )
            return connection.sql(query).to_arrow_table().to_pylist()


def write_tables(folder, **tables):
    """Write lists of rows as Parquet source tables. Omitted columns are null and omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return Tables(folder)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or the name of a source table."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS.get(schema, schema), rows))


def _to_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def rows_of(result):
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def values(result, *columns):
    """Return sorted values for a single column, or sorted tuples for several. Defaults to all columns."""
    tuples = [tuple(row[name] for name in columns or row) for row in rows_of(result)]
    return [
        row[0] if len(row) == 1 else row for row in sorted(tuples, key=_nulls_last_key)
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both results have the same columns in the same order, and the same rows in any order."""
    actual, expected = (
        sorted(rows_of(result), key=_exact_values_first_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Apply a single-column expression to each input and return the results in input order."""
    input_df = make_df(spark, f"n int, given {data_type}", list(enumerate(inputs)))
    results = rows_of(
        input_df.select("n", expression(input_df["given"]).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["n"])]


def text_lines(folder):
    """Return the lines of all part files under ``folder``, reading the files in path order."""
    part_files = sorted(Path(folder).rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def list_part_files(folder):
    return sorted(str(path) for path in Path(folder).rglob("part-*"))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-9)
    return actual == expected and isinstance(actual, float) == isinstance(
        expected, float
    )


def _nulls_last_key(row):
    return [(value is None, value) for value in row]


def _exact_values_first_key(row):
    exact_values = [
        None if isinstance(value, float) else repr(value) for value in row.values()
    ]
    return _nulls_last_key(
        [
            *exact_values,
            *(f"{value:.6g}" for value in row.values() if isinstance(value, float)),
        ]
    )
