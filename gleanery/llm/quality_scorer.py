"""A weakly supervised quality classifier that needs no annotated documents.

The label model from ``weak_labels`` is fitted on the full corpus. Its posterior labels are then used to train a
logistic regression on hashed words and word shapes, which generalises to texts that the heuristics do not cover.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import bounded_sample, with_kernel_columns
from gleanery.llm.text_statistics import with_statistics
from gleanery.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    fit_label_model,
)
from gleanery.llm.words import (
    lengths_to_offsets,
    split_words,
    hash_strings,
    rolling_hashes,
)
from gleanery.operators.keyed import repartition_for_compute
from gleanery.sources.scratch import materialize

BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS

# A word shape preserves punctuation and collapses each run of capitals, other letters or digits to one character.
_WORD_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "9"))
_SLICE_SIZE = 2 << 20


@dataclass(frozen=True)
class QualityScorer:
    """Logistic regression weights per hash bucket, and the label model whose posteriors they were trained on."""

    weights: np.ndarray
    bias: float
    labels: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        row_indices, buckets, values = hash_features(texts)
        logits = (
            np.bincount(row_indices, self.weights[buckets] * values, len(texts))
            + self.bias
        )
        return _sigmoid(logits) * (np.bincount(row_indices, minlength=len(texts)) > 0)


def train_quality_scorer(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_size: int = 6000,
    sample_cells: int = 4_000_000,
    steps: int = 120,
) -> QualityScorer:
    """Train a quality scorer on the ``text`` of unlabelled documents.

    The label model aggregates votes over all documents. The regression is fitted on at most ``sample_size`` of them,
    sampled by a hash of ``doc_id`` and ``text``; only their hashed features are collected to the driver. If the sample
    has more than ``sample_cells`` non-zero features in total, it is truncated and a warning reports the new size.
    Texts without words are ignored, and a scorer trained on no words rejects only such texts.
    """
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("draw"))
    label_model = fit_label_model(
        with_statistics(texts).filter("n_words > 0"), labeling_functions
    )
    non_blank_df = texts.filter(F.col("text").rlike(r"\S"))
    sample = repartition_for_compute(
        bounded_sample(non_blank_df, F.col("draw"), sample_size, label_model.documents),
        "draw",
    )
    # Materialize between the two kernels: in a single stage they would leave a second Python worker alive on each core.
    labelled_df = materialize(
        with_statistics(sample).select(
            "draw", "text", label_model.posterior().alias("label")
        )
    )
    features_df = with_kernel_columns(
        labelled_df,
        "text",
        _build_feature_arrays,
        "buckets array<int>, values array<float>",
    )
    train_df = _limit_to_cell_budget(
        materialize(features_df.drop("text")), sample_cells
    )
    return QualityScorer(
        *_fit_regression(train_df.toArrow().sort_by("draw"), steps), label_model
    )


def with_quality_scores(
    docs: DataFrame, scorer: QualityScorer, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, from 0 (lowest quality) to 1, and ``kept`` (``score >= threshold``), without a shuffle.

    The score depends only on the full text, so equal texts get equal scores. Null or blank text scores 0. Added
    columns overwrite existing columns of the same name, and empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = scorer.scores(texts)
        return scores, scores >= threshold

    return with_kernel_columns(
        docs, "text", score_batch, "score double, kept boolean", _SLICE_SIZE
    )


def hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features as a sparse matrix in COO format (text index, bucket, value), sorted by text index.

    Each word contributes three features: the word itself, its shape, and the bigram of the previous and current shape.
    A repeat of the previous word gets a distinct shape. Values are square roots of relative frequencies, so long and
    short texts are comparable.
    """
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()

    row_indices = words.owners
    is_repeat = np.diff(row_indices << 32 | words.codes, prepend=-1) == 0
    shape_hashes = (
        ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][words.codes]
        + is_repeat
    )
    bigram_hashes = rolling_hashes(np.concatenate([shape_hashes[:1], shape_hashes]), 2)
    bigram_hashes[np.diff(row_indices, prepend=-1) > 0] = 0
    hashes = np.stack(
        [hash_strings(words.vocabulary)[words.codes], shape_hashes, bigram_hashes]
    ).view(np.int64)

    cells, counts = np.unique(
        row_indices << BUCKET_BITS | hashes & NUM_BUCKETS - 1, return_counts=True
    )
    row_indices = cells >> BUCKET_BITS
    return (
        row_indices,
        cells & NUM_BUCKETS - 1,
        np.sqrt(counts / (len(hashes) * words.counts[row_indices])),
    )


def _limit_to_cell_budget(sample: DataFrame, cells: int) -> DataFrame:
    """Truncate a materialized sample, in ``draw`` order, to at most ``cells`` non-zero features in total."""
    sample_hashes, feature_counts = (
        sample.selectExpr("draw", "size(buckets)").toArrow().sort_by("draw").columns
    )
    row_limit = int(
        np.searchsorted(
            np.cumsum(feature_counts.to_numpy(), dtype=np.int64), cells, "right"
        )
    )
    if row_limit == len(sample_hashes):
        return sample
    warnings.warn(
        f"the texts are so long that only {row_limit} of {len(sample_hashes)} drawn train the scorer",
        stacklevel=3,
    )
    return sample.filter(F.col("draw") < sample_hashes[row_limit].as_py())


def _build_feature_arrays(texts: pa.Array) -> list[pa.Array]:
    row_indices, buckets, values = hash_features(texts)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return [
        pa.ListArray.from_arrays(offsets, cells)
        for cells in (buckets.astype(np.int32), values.astype(np.float32))
    ]


def _fit_regression(
    sample: pa.Table, steps: int, rate: float = 8.0, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy against soft labels using Nesterov accelerated gradient descent.

    Rows have unit norm, so one learning rate works for any sample.
    """
    if not len(sample):
        return np.zeros(NUM_BUCKETS, np.float32), 0.0
    labels = sample["label"].to_numpy()
    feature_counts = pc.list_value_length(sample["buckets"]).to_numpy()
    buckets = pc.list_flatten(sample["buckets"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(sample["values"]).to_numpy()
    row_starts = lengths_to_offsets(feature_counts)[:-1]

    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    weights = lookahead = np.zeros(NUM_BUCKETS, np.float32)
    for step in range(steps):
        errors = (
            _sigmoid(np.add.reduceat(lookahead[buckets] * values, row_starts) + bias)
            - labels
        ) / len(labels)
        gradient = (
            np.bincount(
                buckets, np.repeat(errors, feature_counts) * values, NUM_BUCKETS
            )
            + decay * lookahead
        )
        prev_weights = weights
        weights = (lookahead - rate * gradient).astype(np.float32)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights, bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
