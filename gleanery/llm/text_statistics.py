"""Character, word and line statistics shared by both text quality operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import with_kernel_columns
from gleanery.llm.words import (
    TokenizedTexts,
    dictionary_encode_lists,
    segment_sums,
    split_words,
    rolling_hashes,
)

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that occurs twice or more, its first occurrence included",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines that end like a sentence",
    "n_marks": "code points in words that are no letters",
    "n_capitals": "upper-case letters",
    "n_odd_words": "words that are not letters with ordinary punctuation",
    "n_echo_words": "words that equal the word before",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
}
REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PLAIN_WORD_PATTERN = (
    r"""^["'(“«¿¡]?[\pL\pM]+(?:['’-][\pL\pM]+)*["')”»]?[.,;:!?]?["')”»]?$"""
)
_SENTENCE_END_PATTERN = r"""[\pL\pM\pN"')”»][.!?。]["')”»]?$"""


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for the full ``text`` without a shuffle. All are 0 for null or blank text."""
    return with_kernel_columns(
        docs, "text", _count, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def share(part: str, total: str) -> Column:
    """Return the ratio of two count columns, or 0 if both counts are 0."""
    return F.col(part) / F.greatest(F.col(total), F.lit(1))


def _count(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    counts = _character_counts(words) | _repetition_counts(words) | _line_counts(texts)
    return [counts[name] for name in STATISTICS]


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_marks": words.total(
            pc.count_substring_regex(words.vocabulary, r"[^\pL\pM]")
        ),
        "n_capitals": words.total(
            pc.count_substring_regex(words.vocabulary, r"\p{Lu}")
        ),
        "n_odd_words": words.total(
            pc.invert(pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN))
        ),
    }


def _repetition_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    num_texts, keys = len(words.counts), _keys(words)
    distinct_keys, occurrences = np.unique(keys, return_counts=True)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, distinct_keys >> 32, occurrences)
    return {
        "n_repeat_words": segment_sums(_in_repeated_window(keys), words.bounds),
        "n_echo_words": segment_sums(np.diff(keys, prepend=-1) == 0, words.bounds),
        "n_distinct_words": np.bincount(distinct_keys >> 32, minlength=num_texts),
        "n_top_word": top_word_counts,
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    suffixes = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.vocabulary), -3)
    has_word = np.asarray(pc.binary_length(suffixes)) > 0
    distinct_keys = np.unique(_keys(lines)[has_word[lines.codes]])
    non_blank_counts = lines.total(has_word)
    return {
        "n_lines": non_blank_counts,
        "n_dup_lines": non_blank_counts
        - np.bincount(distinct_keys >> 32, minlength=len(texts)),
        "n_ended_lines": lines.total(
            pc.match_substring_regex(suffixes, _SENTENCE_END_PATTERN)
        ),
    }


def _keys(words: TokenizedTexts) -> np.ndarray:
    """Return a composite key per word, with the text index in the upper 32 bits and the word code in the lower 32."""
    return words.owners << 32 | words.codes


def _in_repeated_window(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window.

    Keys include the text index, so a window that spans two texts never matches another window.
    """
    hashes = rolling_hashes(keys.view(np.uint64), REPEAT_WINDOW)
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = np.concatenate([order[duplicates], order[duplicates + 1]])
    covered = np.zeros(len(keys), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
