"""Fuzzy matching against a short list of candidates. Scores range from 0 to 100; ties go to the first candidate."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Fuzzy score weights for reordered words, a partial match in a longer text, and a partial match in a much longer
# text, followed by the length ratio thresholds for "longer" and "much longer".
_REORDERED = 0.95
_PARTIAL = 0.9
_FAR_PARTIAL = 0.6
_LONGER, _FAR_LONGER = 1.5, 8


def best_levenshtein_match(text: Column, candidates: Sequence[str]) -> Column:
    """Return the best candidate's ``score`` and ``place`` (0-based index) by normalised Levenshtein similarity."""

    def score_candidate(candidate: Column, index: Column) -> Column:
        max_length = F.greatest(F.length(text), F.length(candidate))
        score = (max_length - F.levenshtein(text, candidate)) * 100.0 / max_length
        return F.struct(
            (-score).alias("order"), index.alias("place"), score.alias("score")
        )

    return F.array_min(F.transform(F.lit(list(candidates)), score_candidate))


def best_fuzzy_match(texts: Column, candidates: Sequence[str]) -> Column:
    """Return the best candidate's ``score`` and ``place`` for each text, allowing partial matches and reordered words.

    Null texts are skipped at no cost. Spark has no longest common subsequence function, so scoring runs in Python.
    """
    result_type = pa.list_(pa.struct([("place", pa.int32()), ("score", pa.float64())]))

    def find_best_match(text: str) -> tuple[int, float]:
        scores = [fuzzy_score(text, candidate) for candidate in candidates]
        return scores.index(max(scores)), float(round(max(scores)))

    def match_leniently(batch: pa.Array) -> pa.Array:
        matches = {
            text: find_best_match(text)
            for text in batch.flatten().drop_null().unique().to_pylist()
        }
        return pa.array(
            [[matches.get(text) for text in row or ()] for row in batch.to_pylist()],
            result_type,
        )

    return F.arrow_udf(match_leniently, from_arrow_type(result_type))(texts)


def fuzzy_score(first: str, second: str) -> float:
    """Return the highest of the plain, token-based and partial similarities, with the last two weighted down."""
    shorter, longer = sorted((first.strip(), second.strip()), key=len)
    if not shorter:
        return 0.0
    shorter_tokens = set(shorter.split())
    longer_tokens = set(longer.split())
    common_tokens = sorted(shorter_tokens & longer_tokens)
    token_sort_pair = [" ".join(sorted(text.split())) for text in (shorter, longer)]
    if len(longer) < _LONGER * len(shorter):
        token_set_pair = [
            " ".join(common_tokens + sorted(tokens.difference(common_tokens)))
            for tokens in (shorter_tokens, longer_tokens)
        ]
        pairs = [
            token_sort_pair,
            token_set_pair,
            *((" ".join(common_tokens), text) for text in token_set_pair),
        ]
        return max(
            _lcs_ratio(shorter, longer),
            _REORDERED * max(_lcs_ratio(*pair) for pair in pairs),
        )
    weight = _PARTIAL if len(longer) <= _FAR_LONGER * len(shorter) else _FAR_PARTIAL
    token_score = (
        100.0 if common_tokens else _partial_ratio(*sorted(token_sort_pair, key=len))
    )
    return max(
        _lcs_ratio(shorter, longer),
        weight * _partial_ratio(shorter, longer),
        weight * _REORDERED * token_score,
    )


def _partial_ratio(shorter: str, longer: str) -> float:
    starts = range(1 - len(shorter), len(longer))
    return max(
        _lcs_ratio(shorter, longer[max(start, 0) : start + len(shorter)])
        for start in starts
    )


def _lcs_ratio(first: str, second: str) -> float:
    """Return the percentage of both texts in their longest common subsequence (Hyyrö's bit-vector algorithm)."""
    char_masks: dict[str, int] = {}
    for index, char in enumerate(first):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    unmatched = full_mask = (1 << len(first)) - 1
    for char in second:
        matched = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return 200 * (len(first) - unmatched.bit_count()) / (len(first) + len(second))
