"""Read and write UTF-8 CSV with a header for spreadsheets: comma-separated, or semicolons with decimal commas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gleanery.functions.numbers import parse_decimal
from gleanery.sources.history import conform_to_schema, empty_table
from gleanery.sources.storage import Folder, Writer
from gleanery.sources.tables import require_columns

# Cell values that are read as null.
NULL_MARKERS = ("", "N/A")
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Dialect:
    separator: str
    decimal_comma: bool
    byte_order_mark: bool = False

    @property
    def options(self) -> dict:
        """CSV options for a header row and doubled quotes. Without ``charToEscapeQuoteEscaping``, reads drop NULs."""
        return {
            "header": True,
            "sep": self.separator,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
        }


COMMA = Dialect(",", decimal_comma=False)
SEMICOLON = Dialect(";", decimal_comma=True)


def write_csv(
    df: DataFrame, path: str, dialect: Dialect, partition: str | None = None
) -> None:
    """Overwrite the CSV at ``path``. The optional ``partition`` column appears in folder names, not in the files."""
    Folder(df.sparkSession, path).replace(_build_writer(df, dialect, partition))


def append_csv(
    df: DataFrame, path: str, dialect: Dialect, lot_name: str | None = None
) -> None:
    """Append ``df`` as a new ``lot=<name>`` folder of files, each with a header. Existing files are not modified."""
    Folder(df.sparkSession, path).add_lot(_build_writer(df, dialect), lot_name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    dialect: Dialect,
    required: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV into the declared ``schema``, matching columns by header name after applying ``renames``.

    A missing or empty path returns an empty DataFrame, and a byte order mark is accepted. Empty cells and ``N/A`` are
    null. The read fails on a missing ``required`` column, a row with the wrong field count or an uncastable value.
    """
    raw_df = read_raw_csv(spark, [path], dialect)
    if raw_df is None:
        return empty_table(spark, schema)
    raw_df = raw_df.withColumnsRenamed(dict(renames or {}))
    require_columns(raw_df.columns, required, path)
    fields = [
        field for field in StructType.fromDDL(schema) if field.name in raw_df.columns
    ]
    return conform_to_schema(
        raw_df.select(
            [_cast_field(field, dialect).alias(field.name) for field in fields]
        ),
        schema,
    )


def read_keys(
    spark: SparkSession, paths: Sequence[str], key: str, dialect: Dialect
) -> DataFrame:
    """Read only the ``key`` column as strings, skipping rows with the wrong field count or a missing key."""
    raw_df = read_raw_csv(spark, paths, dialect, [key], mode="DROPMALFORMED")
    if raw_df is None:
        return empty_table(spark, f"{key} string")
    return raw_df.select(key).filter(~F.col(key).isin(*NULL_MARKERS))


def read_raw_csv(
    spark: SparkSession,
    paths: Sequence[str],
    dialect: Dialect,
    required: Sequence[str] = (),
    mode: str = "FAILFAST",
) -> DataFrame | None:
    """Read all columns as strings, or return None if no header is found."""
    paths = [path for path in paths if Folder(spark, path).exists()]
    column_names = _read_header(spark, paths, dialect) if paths else []
    if not column_names:
        return None
    require_columns(column_names, required, paths[0])
    raw_schema = StructType([StructField(name, StringType()) for name in column_names])
    return (
        _build_reader(spark, dialect)
        .schema(raw_schema)
        .options(mode=mode, enforceSchema=False)
        .csv(paths)
    )


def has_byte_order_mark(raw_df: DataFrame) -> bool:
    """Return whether the first input file of ``raw_df`` starts with the UTF-8 BOM that spreadsheets look for."""
    bom = BYTE_ORDER_MARK.encode()
    return (
        Folder(raw_df.sparkSession, unquote(min(raw_df.inputFiles()))).head(len(bom))
        == bom
    )


def format_for_csv(df: DataFrame, dialect: Dialect) -> DataFrame:
    """Format double columns with a decimal comma if the dialect uses one."""
    double_cols = [
        field.name
        for field in df.schema
        if dialect.decimal_comma and isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {
            name: F.translate(F.col(name).cast("string"), ".", ",")
            for name in double_cols
        }
    )


def _read_header(spark: SparkSession, paths: list[str], dialect: Dialect) -> list[str]:
    try:
        return _build_reader(spark, dialect).csv(paths).columns
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        raise


def _build_reader(spark: SparkSession, dialect: Dialect) -> DataFrameReader:
    # Disable column pruning so the parser validates every row's field count, whichever columns a query selects.
    return spark.read.options(
        **dialect.options, multiLine=True, columnPruning=False, recursiveFileLookup=True
    )


def _build_writer(
    df: DataFrame, dialect: Dialect, partition: str | None = None
) -> Writer:
    df = format_for_csv(df, dialect)
    if dialect.byte_order_mark:
        df = df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    writer = df.write.partitionBy(partition) if partition else df.write
    return writer.options(
        **dialect.options, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv


def _cast_field(field: StructField, dialect: Dialect) -> Column:
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.when(~text.isin(*NULL_MARKERS), text)
    uses_decimal_comma = dialect.decimal_comma and isinstance(
        field.dataType, DoubleType
    )
    value = parse_decimal(text) if uses_decimal_comma else text.try_cast(field.dataType)
    cast_error = F.raise_error(
        F.concat(F.lit(f"unreadable {field.name} in CSV: "), text)
    )
    return F.when(~text.isin(*NULL_MARKERS), F.coalesce(value, cast_error))
