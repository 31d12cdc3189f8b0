"""Product features: words from the product name, and grid cells of binned nutrient values.

The product models are tables of per-feature statistics, trained by aggregation and applied with a join. These tables
are never collected to the driver, so they scale to any number of words and categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import distinct_lowercase_words

# Each grid is a (log-scale bin width, columns) pair. Finer grids are more precise, but their cells are often empty.
_NUTRIENT_GRIDS = [
    (1.2, ["fat", "carbs", "protein"]),
    (0.6, ["fat", "carbs", "protein"]),
    (0.9, ["fat", "carbs", "protein", "sugars", "salt"]),
    (0.7, ["carbs", "sugars", "fibre", "salt", "price_kg"]),
    (0.5, ["fat", "protein", "fibre", "price_kg"]),
    (0.4, ["energy", "sugars", "salt"]),
]


def explode_features(
    products: DataFrame,
    keep_columns: Sequence[str],
    hidden: str = "",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per product and feature (``clue``), with ``keep_columns``. The grids omit the ``hidden`` column."""

    def build_grid_feature(
        grid_index: int, bin_width: float, columns: list[str]
    ) -> Column:
        bins = (
            f"nvl(string(floor(log1p({name}) / {bin_width}d)), '?')"
            for name in columns
            if name != hidden
        )
        return F.expr(f"concat_ws(' ', 'grid {grid_index}', {', '.join(bins)})")

    features = F.array(
        *(
            build_grid_feature(grid_index, *grid)
            for grid_index, grid in enumerate(_NUTRIENT_GRIDS)
        ),
        *extra,
    )
    return products.select(
        *keep_columns,
        F.explode(F.concat(distinct_lowercase_words("name"), features)).alias("clue"),
    )


def split_by_id(target: str) -> Column:
    """Assign a split: ``apply`` if the target is null, else ``test`` if the id ends in 0 or 5, else ``train``."""
    is_test = "endswith(id, '0') or endswith(id, '5')"
    return F.expr(
        f"case when {target} is null then 'apply' when {is_test} then 'test' else 'train' end"
    )
