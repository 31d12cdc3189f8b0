"""Secret detection using known regex patterns and a classifier that separates random strings from identifiers.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary words and
identifiers. Each long token is then scored by its likelihood ratio. Training and scanning use Spark SQL throughout,
and scanning requires no shuffle.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once, with_columns_no_pushdown
from gleanery.llm.frames import bounded_sample, nest_input_columns, unnest_input_columns

RANDOM_KIND = "random"

# Valid token characters, grouped by character class.
_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/", "_-")
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Interpolation weight of the character-class model. This smoothing keeps unseen spellings from scoring as random.
_CLASS_WEIGHT = 0.3


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule: leftmost non-overlapping matches of ``pattern`` whose ``group`` has length ``least`` or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    def accepts(self, match: Column) -> Column:
        return (
            F.length(
                F.regexp_extract(match, self.pattern, self.group)
                if self.group
                else match
            )
            >= self.least
        )


# Built-in patterns: assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, least=12),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-ratios of the transition probabilities in random versus ordinary strings, one per ASCII bigram.

    A token is classified as random if it has at least ``min_length`` characters and a log-likelihood ratio of at least
    ``min_evidence``.
    """

    log_ratios: Sequence[float]
    min_length: int = 16
    min_evidence: float = 10.0

    def evidence(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio: positive for random strings, negative for ordinary ones."""
        lookup_table = F.from_json(
            F.lit(json.dumps(list(self.log_ratios))), "array<double>"
        )
        return F.aggregate(
            _encode_bigrams(token),
            F.lit(0.0),
            lambda acc, bigram: acc + lookup_table[bigram],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on all ``samples``, which must have a ``token`` column and an ``is_random`` label.

    Spark counts the character bigrams, of which there are at most 66 x 66 per label. Samples with nulls or characters
    outside the token alphabet are ignored. If either label has no samples, the model classifies no token as random.
    """
    valid_samples = samples.filter(
        F.col("token").rlike(rf"\A{_TOKEN_CHARACTER}+\z") & F.isnotnull("is_random")
    )
    bigram_counts = (
        valid_samples.select("is_random", F.explode(_encode_bigrams(F.col("token"))))
        .groupBy("is_random", "col")
        .count()
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in bigram_counts.collect():
        counts[is_random][chr(bigram // 128), chr(bigram % 128)] = count

    log_ratios = [0.0] * 128**2
    if counts[True] and counts[False]:
        p_random = _transition_probabilities(counts[True])
        p_ordinary = _transition_probabilities(counts[False])
        for first, second in p_random:
            log_ratios[128 * ord(first) + ord(second)] = round(
                log(p_random[first, second] / p_ordinary[first, second]), 4
            )
    return RandomnessModel(log_ratios)


def generate_training_samples(docs: DataFrame, sample_size: int = 500) -> DataFrame:
    """Generate synthetic labelled samples from at most ``sample_size`` documents of the corpus to be scanned.

    Use this when no labelled data is available. Negative samples are corpus words combined in common identifier styles,
    so the model learns the corpus's languages. Positive samples are hash digests in common key encodings. Null texts
    and IDs are tolerated.
    """
    hashed_docs = docs.select("text", F.xxhash64("doc_id").alias("draw"))
    sample = bounded_sample(
        hashed_docs, F.col("draw"), sample_size, docs.count()
    ).repartition("draw")
    phrases = sample.selectExpr(
        "draw", r"posexplode(regexp_extract_all(text, '\\b[a-z]+ [a-z]+ [a-z]+\\b', 0))"
    )
    phrases = phrases.withColumn("digest", F.expr("sha2(concat(draw, ':', pos), 256)"))
    phrases = phrases.withColumn("coded", F.expr("left(base64(unhex(digest)), 40)"))
    ordinary_exprs = (
        "replace(col, ' ', '')",
        "replace(initcap(col), ' ', '')",
        "replace(col, ' ', '_')",
        "replace(col, ' ', '-') || '-' || pos",
        "replace(col, ' ', '/')",
        "replace(upper(col), ' ', '_')",
        "replace(initcap(col), ' ', '') || pos",
    )
    random_exprs = (
        "digest",
        "upper(digest)",
        "coded",
        "translate(coded, '+/', '-_')",
        "upper(coded)",
        "lower(coded)",
    )
    return phrases.selectExpr(
        f"stack(2, elt(pos % {len(ordinary_exprs)} + 1, {', '.join(ordinary_exprs)}), false,"
        f" elt(pos % {len(random_exprs)} + 1, {', '.join(random_exprs)}), true) as (token, is_random)"
    )


def with_secret_spans(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of every secret in the full ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. The kind comes from ``patterns``, or is
    ``random`` for tokens flagged by ``model``; spans of different kinds may overlap. Spans are sorted by start and then
    by kind, in the order listed. Null or empty text has no spans. Rows are scanned independently, an existing ``spans``
    column is replaced, and empty input produces empty output.
    """
    detectors = [(rule.kind, rule.pattern, rule.accepts) for rule in patterns]
    long_token_pattern = f"{_TOKEN_CHARACTER}{{{model.min_length},}}"
    detectors.append(
        (
            RANDOM_KIND,
            long_token_pattern,
            lambda token: model.evidence(token) >= model.min_evidence,
        )
    )

    kinds = F.lit([kind for kind, _, _ in detectors])
    raw_spans = F.concat(
        *(
            _find_spans(F.col("text"), rank, *detector[1:])
            for rank, detector in enumerate(detectors)
        )
    )
    spans = F.transform(
        F.sort_array(raw_spans),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            *(span[field].alias(field) for field in ("start", "end")),
        ),
    )
    nested_docs = nest_input_columns(docs, F.coalesce("text", F.lit("")).alias("text"))
    return unnest_input_columns(
        with_columns_no_pushdown(nested_docs, spans=spans), spans=F.col("spans")
    )


def _find_spans(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the ``pattern`` matches that satisfy ``predicate``.

    Spark returns matches without their offsets, so these are derived from the lengths of the matches and the gaps.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.when(predicate(match), _make_span(match, rank, end)),
        )
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda span: span.isNotNull())
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def _make_span(match: Column, rank: int, end: Column) -> Column:
    return F.struct(
        (end - F.length(match)).alias("start"),
        F.lit(rank).alias("rank"),
        end.alias("end"),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending element by element would take quadratic time."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(
        F.expr(f"array({', '.join(str(1 << bit) for bit in range(31))})"),
        values,
        scan_step,
    )


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram as an integer. Non-ASCII characters are clamped to 127, whose log-ratio is 0."""

    def to_bigrams(codes: Column) -> Column:
        return F.transform(
            F.slice(codes, 2, F.size(codes)), lambda code, i: 128 * codes[i] + code
        )

    return bind_once(
        F.transform(
            F.split(token, ""), lambda char: F.least(F.ascii(char), F.lit(127))
        ),
        to_bigrams,
    )


def _transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Return character transition probabilities, interpolated with those of the character classes."""
    char_to_class = {
        char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
    }
    char_totals = Counter()
    class_bigrams = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_bigrams[char_to_class[first], char_to_class[second]] += count
        class_totals[char_to_class[first]] += count

    def smoothed_probability(first: str, second: str) -> float:
        source = char_to_class[first]
        target = char_to_class[second]
        p_class = (
            (class_bigrams[source, target] + 1)
            / (class_totals[source] + len(_CHARACTER_CLASSES))
            / len(target)
        )
        p_char = (counts[first, second] + p_class) / (char_totals[first] + 1)
        return _CLASS_WEIGHT * p_class + (1 - _CLASS_WEIGHT) * p_char

    return {
        (first, second): smoothed_probability(first, second)
        for first in _ALPHABET
        for second in _ALPHABET
    }
