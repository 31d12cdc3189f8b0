"""Minimum covariance determinant (MCD) estimation for many strata at once, without sampling.

The MCD estimate is the mean and covariance of the most compact subset of a stratum. It is computed with concentration
steps (Rousseeuw and Van Driessen, 1999): select the points closest to the current estimate, then refit on them.

All strata use the same regularised formula regardless of size, in the spirit of Boudt et al. (2020). The prior is the
global median together with the pooled covariance estimate of all points, each centred on its stratum's median. It is
weighted as a fixed number of points, so its influence decreases as a stratum grows. A constant feature would make the
covariance singular, so each variance is floored at the points' sampling noise.

Each step is a single aggregation. Points are partially aggregated by stratum and distance bin before the shuffle, and
the innermost bins produce the next estimate, so no task needs to hold all the points of a stratum.
"""

from __future__ import annotations

from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
)
from gleanery.sources.scratch import materialize, release

_BINS_PER_DOUBLING = 8
_REWEIGHTING_LEVEL = 0.975
_ESTIMATE_SCHEMA = (
    "center array<double>, whitening array<array<double>>, log_determinant double"
)


class McdConfig(NamedTuple):
    """MCD settings. ``support`` is the fraction of a stratum used for its estimate; the rest may be outliers.

    The prior is weighted as ``center_weight`` points for a stratum's centre and ``shape_weight`` for its covariance.
    A stratum has converged once a step fails to reduce its log determinant by at least ``tolerance``.
    """

    support: float = 0.6
    center_weight: float = 1
    shape_weight: float = 100
    tolerance: float = 0.05


class _Prior(NamedTuple):
    center: np.ndarray
    covariance: np.ndarray


def fit_mcd_estimates(
    points: DataFrame, dimensions: int, config: McdConfig = McdConfig()
) -> MaterializedTable:
    """Return one row per ``stratum`` with its robust ``center`` and the ``whitening`` matrix of its covariance.

    ``points`` is scanned once and must contain ``stratum``, ``point`` (a vector without nulls), ``noise`` (the positive
    sampling variance of each coordinate) and ``spread`` (any value that varies across rows).
    """
    # Rebalance by stratum, splitting large strata, so that each task emits few partial aggregates in every step.
    points = points.select("stratum", "point", "noise", "spread").hint(
        "rebalance", "stratum"
    )
    points = materialize(points, as_table=True)
    center, noise = np.array(
        points.agg(*_median_and_noise_aggs(dimensions)).first(), float
    )
    prior = _Prior(center, np.diag(noise))
    initial_fits = _compute_initial_fits(points, dimensions)

    centered_expr = (
        "zip_with(point, fit.center, (own, middle) -> own - middle) as point"
    )
    pooled_df = lookup_join(points, initial_fits, ["stratum"], "spread").selectExpr(
        "'' as stratum", centered_expr, "noise", "spread"
    )
    pooled_df = materialize(pooled_df, as_table=True)
    pooled_config = config._replace(center_weight=0, shape_weight=1)
    for estimate in _run_concentration_steps(
        pooled_df, _compute_initial_fits(pooled_df, dimensions), prior, pooled_config
    ).rows.collect():
        cholesky_factor = np.linalg.inv(estimate["whitening"])
        prior = _Prior(center, cholesky_factor @ cholesky_factor.T)
    estimates = _run_concentration_steps(points, initial_fits, prior, config)
    release(points, pooled_df)
    return estimates


def with_mahalanobis_distances(
    points: DataFrame, estimates: MaterializedTable, dimensions: int
) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance under the stratum's estimate, or null if it has none."""
    axes = range(dimensions)
    whitened_exprs = (
        " + ".join(
            f"whitening[{i}][{j}] * (point[{j}] - center[{j}])" for j in axes[: i + 1]
        )
        for i in axes
    )
    distance = F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))
    return lookup_join(points, estimates, ["stratum"], "spread", "left").withColumn(
        "distance", distance
    )


def chi_square_quantile(level: float, dof: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(level) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def _consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its innermost ``support_fraction``."""
    cutoff = chi_square_quantile(support_fraction, dimensions) / (dimensions + 2)
    return support_fraction / _wilson_hilferty_distribution(dimensions + 2).cdf(
        cutoff ** (1 / 3)
    )


def _median_and_noise_aggs(dimensions: int) -> list[Column]:
    medians = (
        F.percentile_approx(F.col("point")[axis], 0.5, 1000)
        for axis in range(dimensions)
    )
    noise = (F.avg(F.col("noise")[axis]) for axis in range(dimensions))
    return [F.array(*medians).alias("center"), F.array(*noise).alias("noise")]


def _compute_initial_fits(points: DataFrame, dimensions: int) -> MaterializedTable:
    """Compute each stratum's initial ``fit``, centred on its medians and scaled by its sampling noise."""
    whitening_expr = "transform(noise, (own, i) -> transform(noise, (other, j) -> if(i = j, 1 / sqrt(own), 0)))"
    fit_expr = f"struct(center, {whitening_expr} as whitening, double('inf') as log_determinant) as fit"
    stats_df = points.groupBy("stratum").agg(*_median_and_noise_aggs(dimensions))
    return materialize_with_stats(
        stats_df.selectExpr("stratum", fit_expr, "true as moved"),
        F.count("*"),
        as_table=True,
    )


def _run_concentration_steps(
    points: DataFrame, fits: MaterializedTable, prior: _Prior, config: McdConfig
) -> MaterializedTable:
    """Run concentration steps until every stratum converges, then a reweighting step on all non-outlier points.

    Termination is guaranteed: the prior bounds the determinant from below, and a step is accepted only if it reduces
    the log determinant by at least the tolerance.
    """
    while fits.totals[0]:
        improved_expr = f"nvl(fit.log_determinant - next.log_determinant >= {config.tolerance}, false)"
        updated_df = fits.rows.join(
            _concentration_step(points, fits, prior, config, is_last=False),
            "stratum",
            "left",
        )
        updated_df = updated_df.selectExpr(
            "stratum",
            f"if({improved_expr}, next, fit) as fit",
            f"{improved_expr} as moved",
        )
        prev_fits = fits
        fits = materialize_with_stats(updated_df, F.count_if("moved"), as_table=True)
        release(prev_fits.rows)
    return materialize_with_stats(
        _concentration_step(points, fits, prior, config, is_last=True).select(
            "stratum", "next.center", "next.whitening"
        )
    )


def _concentration_step(
    points: DataFrame,
    fits: MaterializedTable,
    prior: _Prior,
    config: McdConfig,
    is_last: bool,
) -> DataFrame:
    """Compute the ``next`` estimate for unconverged strata, or for all strata in the final reweighting step."""
    dimensions = len(prior.center)
    distances_df = with_mahalanobis_distances(
        points,
        fits.select_expr("stratum", "fit.center", "fit.whitening", "moved"),
        dimensions,
    )
    factors = ["1d", *(f"point[{axis}]" for axis in range(dimensions))]
    sum_exprs = [f"sum(noise[{axis}])" for axis in range(dimensions)]
    sum_exprs += [
        f"sum({factors[i]} * {factors[j]})"
        for i, j in zip(*np.triu_indices(dimensions + 1))
    ]
    if is_last:
        distance_bin = F.col("distance") > chi_square_quantile(
            _REWEIGHTING_LEVEL, dimensions
        )
    else:
        distances_df = distances_df.filter("moved")
        distance_bin = F.floor(F.log2(F.col("distance") + 0.01) * _BINS_PER_DOUBLING)
    bins_df = distances_df.groupBy("stratum", distance_bin.alias("ring")).agg(
        F.expr(f"array({', '.join(sum_exprs)}) as sums")
    )

    @F.arrow_udf(_ESTIMATE_SCHEMA)
    def estimate(strata: pa.Array) -> pa.Array:
        return pa.array(
            [
                _estimate_from_bins(np.array(bin_sums), prior, config, is_last)
                for bin_sums in strata.to_pylist()
            ]
        )

    strata_df = bins_df.groupBy("stratum").agg(
        F.expr("sort_array(collect_list(struct(ring, sums))).sums as rings")
    )
    return strata_df.select("stratum", estimate("rings").alias("next"))


def _estimate_from_bins(
    bin_sums: np.ndarray, prior: _Prior, config: McdConfig, is_last: bool
) -> dict:
    """Compute a stratum's estimate from its per-bin aggregates.

    ``bin_sums`` has one row per distance bin, innermost first: the noise sums, then the moments of (1, point).
    """
    dimensions = len(prior.center)
    counts = bin_sums[:, dimensions]
    support_size = counts[0] if is_last else np.ceil(config.support * counts.sum())
    noise, flat_moments = np.split(
        np.clip((support_size - counts.cumsum() + counts) / counts, 0, 1)
        @ bin_sums
        / support_size,
        [dimensions],
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.triu_indices(dimensions + 1)] = flat_moments
    moments += np.triu(moments, 1).T
    mean = moments[0, 1:]
    support_fraction = _REWEIGHTING_LEVEL if is_last else config.support
    scatter = (
        support_size
        * (moments[1:, 1:] - np.outer(mean, mean))
        * _consistency_factor(support_fraction, dimensions)
    )
    covariance = (scatter + config.shape_weight * prior.covariance) / (
        support_size + config.shape_weight
    )
    cholesky_factor = np.linalg.cholesky(
        covariance + np.diag(np.maximum(noise - covariance.diagonal(), 0))
    )
    # Concentration steps search around the subset's own mean, so shrink the centre to the prior only in the last step.
    shrinkage = is_last * config.center_weight / (support_size + config.center_weight)
    return {
        "center": (mean + shrinkage * (prior.center - mean)).tolist(),
        "whitening": np.linalg.inv(cholesky_factor).tolist(),
        "log_determinant": 2 * np.log(cholesky_factor.diagonal()).sum(),
    }
