"""Weak supervision for document quality: heuristic labeling functions vote, and their agreement estimates their accuracy.

The label model follows Dawid and Skene (1979) and is fitted by expectation-maximisation. It needs only the count of
each vote pattern, and ``n`` labeling functions produce at most ``3^n`` patterns regardless of corpus size.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELING_FUNCTIONS = 12
# Prior: each labeling function is assumed correct on 8 of 10 good documents and 6 of 10 bad ones.
_PRIOR_VOTES = 10
_PRIOR_ON_GOOD = 0.8
_PRIOR_ON_BAD = 0.6


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes -1 if the SQL condition ``bad`` holds, else 1 if ``good`` holds, else 0 (abstain)."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# Conditions on the columns of ``text_statistics``.
LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols", "n_symbols < 0.02 * n_words", "n_symbols > 2 + 0.1 * n_words"
    ),
    LabelingFunction(
        "marks", "n_marks < 0.08 * word_chars", "n_marks > 20 + 0.12 * word_chars"
    ),
    LabelingFunction(
        "capitals",
        "n_capitals < 0.15 * word_chars",
        "n_capitals > 10 + 0.4 * word_chars",
    ),
    LabelingFunction(
        "odd_words", "n_odd_words < 0.1 * n_words", "n_odd_words > 4 + 0.3 * n_words"
    ),
    LabelingFunction(
        "word_length",
        "word_chars between 3 * n_words and 8 * n_words",
        "word_chars > 60 + 10 * n_words",
    ),
    LabelingFunction(
        "line_ends",
        "n_ended_lines > 0.9 * n_lines",
        "n_words >= 20 and n_ended_lines < 0.5 * n_lines",
    ),
    LabelingFunction(
        "echoes", "n_echo_words < 0.05 * n_words", "n_echo_words > 2 + 0.2 * n_words"
    ),
    LabelingFunction(
        "top_word", "n_top_word < 0.1 * n_words", "n_top_word > 4 + 0.2 * n_words"
    ),
    LabelingFunction(
        "variety",
        "n_distinct_words > 3.5 * sqrt(n_words)",
        "n_distinct_words + 4 < 2.5 * sqrt(n_words)",
    ),
    LabelingFunction(
        "passages", "n_repeat_words < 0.1 * n_words", "n_repeat_words > 0.6 * n_words"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model: the corpus size, class prior (``good_share``) and per-class labeling function accuracies."""

    labellers: Sequence[LabelingFunction]
    documents: int
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self) -> Column:
        """Return the probability that a document is good, given all votes on it."""
        log_odds = F.lit(_log_odds(self.good_share))
        for lf, positive_weight, negative_weight in zip(
            self.labellers, *_vote_weights(self.accuracy_on_good, self.accuracy_on_bad)
        ):
            log_odds += F.array(
                F.lit(-negative_weight), F.lit(0.0), F.lit(positive_weight)
            )[lf.vote() + 1]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    df: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_steps: int = 10_000,
) -> LabelModel:
    """Estimate labeling function accuracies from their votes on ``df``. Empty input yields the prior accuracies.

    Abstentions carry no evidence, and a vote never counts towards the opposite class. This keeps a corpus with no bad
    documents from being split on an irrelevant difference. Warns if the fit has not converged after ``max_steps``.
    """
    if len(labeling_functions) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS} labellers keep the table of vote patterns small"
        )
    patterns = (
        df.groupBy(*(lf.vote().alias(lf.name) for lf in labeling_functions))
        .count()
        .collect()
    )
    pattern_matrix = np.array(patterns, float).reshape(-1, len(labeling_functions) + 1)
    positive_votes = pattern_matrix[:, :-1] > 0
    negative_votes = pattern_matrix[:, :-1] < 0
    counts = pattern_matrix[:, -1]

    p_good = 0.5 ** negative_votes.sum(axis=1)
    for _ in range(max_steps):
        good_share = (counts @ p_good + 1) / (counts.sum() + 2)
        accuracy_on_good = _smoothed_accuracy(
            counts * p_good, positive_votes, negative_votes, _PRIOR_ON_GOOD
        )
        accuracy_on_bad = _smoothed_accuracy(
            counts * (1 - p_good), negative_votes, positive_votes, _PRIOR_ON_BAD
        )
        positive_weights, negative_weights = _vote_weights(
            accuracy_on_good, accuracy_on_bad
        )
        prev_p_good = p_good
        p_good = 1 / (
            1
            + np.exp(
                negative_votes @ negative_weights
                - positive_votes @ positive_weights
                - _log_odds(good_share)
            )
        )
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
            break
    else:
        warnings.warn(
            f"the label model has not converged in {max_steps} steps", stacklevel=2
        )
    return LabelModel(
        tuple(labeling_functions),
        int(counts.sum()),
        float(good_share),
        accuracy_on_good,
        accuracy_on_bad,
    )


def _smoothed_accuracy(
    weights: np.ndarray, correct: np.ndarray, incorrect: np.ndarray, prior: float
) -> np.ndarray:
    return (weights @ correct + _PRIOR_VOTES * prior) / (
        weights @ (correct | incorrect) + _PRIOR_VOTES
    )


def _vote_weights(
    accuracy_on_good: np.ndarray, accuracy_on_bad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds weights of each labeling function's positive and negative votes."""
    return np.log(accuracy_on_good / (1 - accuracy_on_bad)).clip(0), np.log(
        accuracy_on_bad / (1 - accuracy_on_good)
    ).clip(0)


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
