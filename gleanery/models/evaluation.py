"""The result type and median baseline shared by the models."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gleanery.operators.medians import exact_medians


@dataclass(frozen=True)
class EvaluationResult:
    """Materialised predictions with the test errors of the model and a naive baseline (None without test rows)."""

    predictions: DataFrame = field(repr=False)
    error: float | None
    baseline_error: float | None


def training_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of ``column`` over the ``train`` split, or None if it has no values."""
    medians = exact_medians(df.filter("split = 'train'"), ["split"], column).collect()
    return medians[0].median if medians else None
