"""Helpers that avoid re-evaluating an expensive expression that is referenced several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once, even in lambdas, where Spark does not reuse subexpressions."""
    return F.get(F.transform(F.array(value), func), 0)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Predicate pushdown copies an ordinary column's expression into the filter, which would re-parse every
    document for each condition. Filters on a generator's output are not pushed down.
    """
    fields = F.named_struct(
        *(arg for name, column in columns.items() for arg in (F.lit(name), column))
    )
    return df.select("*", F.inline_outer(F.array(fields)))
