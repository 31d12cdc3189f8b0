"""Adaptive quality rules that reject documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import nest_input_columns, unnest_input_columns
from gleanery.llm.robust import McdConfig, fit_mcd_estimates, with_mahalanobis_distances
from gleanery.llm.text_statistics import REPEAT_WINDOW, share

# Ratio features as (numerator, denominator, granularity). The numerator increases in steps of the granularity.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 1),
    ("n_marks", "word_chars", 1),
    ("n_capitals", "word_chars", 1),
    ("n_odd_words", "n_words", 1),
    ("n_echo_words", "n_words", 1),
    ("n_repeat_words", "n_words", 2 * REPEAT_WINDOW),
    ("n_dup_lines", "n_lines", 1),
)
NUM_FEATURES = len(RATIO_FEATURES) + 1


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. ``min_words`` and ``max_repeat_pct`` define the fixed base rules.

    A document is rejected if it is more than ``max_distance`` robust standard deviations from its stratum's centre.
    The default is far beyond the usual cutoffs for a normal distribution, because short, legitimate texts containing
    an address or a key also have large distances.
    """

    min_words: int = 20
    max_repeat_pct: int = 30
    max_distance: float = 15
    concentration: McdConfig = McdConfig()


def with_quality_flags(
    stats_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the Mahalanobis ``distance`` to documents with precomputed statistics.

    A minimum covariance determinant (MCD) estimate is fitted per ``lang`` and ``source`` on all documents that pass
    the base rules. Smaller strata are shrunk more strongly towards the corpus-wide prior. ``stats_df`` is the output
    of ``with_statistics`` and is scanned twice. Only its statistics are shuffled, unless there are too many strata to
    broadcast.

    Null and empty texts fail the base rules, and rows that fail them have a null distance. A null language or source
    is treated as a regular value. Duplicate rows each contribute to the fit and get the same result, and the document
    in a single-document corpus is kept. Added columns overwrite existing columns of the same name, and empty input
    returns an empty DataFrame.
    """
    base_failed = F.expr(
        f"n_words < {rules.min_words} or 100 * n_repeat_words > {rules.max_repeat_pct} * n_words"
    )
    features_df = nest_input_columns(
        stats_df,
        F.to_json(F.struct("lang", "source")).alias("stratum"),
        F.col("doc_id").alias("spread"),
        F.when(~base_failed, _feature_vector()).alias("point"),
        _sampling_noise().alias("noise"),
    )
    estimates = fit_mcd_estimates(
        features_df.filter("point is not null"), NUM_FEATURES, rules.concentration
    )
    distance = F.sqrt("distance")
    is_inlier = F.coalesce(distance <= rules.max_distance, F.lit(False))
    distances_df = with_mahalanobis_distances(features_df, estimates, NUM_FEATURES)
    return unnest_input_columns(
        distances_df, base_failed=F.isnull("point"), kept=is_inlier, distance=distance
    )


def _feature_vector() -> Column:
    """Return the arcsine square root of each ratio, which stabilises its variance, and the log mean word length."""
    transformed_ratios = (
        F.asin(F.sqrt(share(numerator, denominator)))
        for numerator, denominator, _ in RATIO_FEATURES
    )
    return F.array(
        *transformed_ratios, F.log(F.greatest(share("word_chars", "n_words"), F.lit(1)))
    )


def _sampling_noise() -> Column:
    ratio_variances = (
        granularity / 4 / F.greatest(denominator, F.lit(1))
        for _, denominator, granularity in RATIO_FEATURES
    )
    return F.array(*ratio_variances, 1 / F.greatest("word_chars", F.lit(1)))
