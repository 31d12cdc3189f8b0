"""Map free-text nutrition table labels to eight standard nutrients."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import with_columns_no_pushdown
from gleanery.functions.similarity import best_levenshtein_match, best_fuzzy_match
from gleanery.functions.text import any_term_pattern, contains_any, sql_text, trim

# The standard Italian name of each nutrient, in catalog order.
STANDARD_NAMES = {
    "saturated_fat": "grassi saturi",
    "sugars": "zuccheri",
    "fat": "grassi",
    "carbs": "carboidrati",
    "energy": "energia",
    "protein": "proteine",
    "fibre": "fibre",
    "salt": "sale",
}
NUTRIENTS = tuple(STANDARD_NAMES)

# Cleaned labels that map to a nutrient by exact match.
EXACT_LABELS = {
    "saturated_fat": (
        "acidi grassi saturi",
        "di cui acidi grassi saturi",
        "di cui saturi",
    ),
    "sugars": ("zuccheri", "di cui zuccheri"),
    "fat": ("grassi",),
    "carbs": ("carboidrati",),
    "energy": ("energia", "energia kcal", "valore energetico"),
    "protein": ("proteine",),
    "fibre": ("fibra", "fibre"),
    "salt": ("sale", "sodio"),
}

# Substrings that identify a nutrient. Checked in order, so subtypes take precedence (e.g. saturated fat over fat).
LABEL_FRAGMENTS = {
    "saturated_fat": ("saturi",),
    "sugars": ("zuccheri",),
    "fat": ("grassi",),
    "carbs": ("carboidrati",),
    "energy": ("energi", "kcal", "kj"),
    "protein": ("proteine",),
    "fibre": ("fibra", "fibre"),
    "salt": ("sale", "sodio"),
}

# Substrings that mark a label as out of scope: vitamins, minerals, water analyses, supplements and serving sizes.
IGNORED_FRAGMENTS = (
    "additivi",
    "anidride carbonica",
    "biancospino",
    "bicarbonato",
    "bifidobacterium",
    "biotina",
    "calcio",
    "carnitina",
    "ceneri",
    "cloruro",
    "colina",
    "componenti",
    "conducibilit",
    "cromo",
    "durezza",
    "ferro",
    "fluoruro",
    "folico",
    "fosforo",
    "grezza",
    "griffonia",
    "iodio",
    "istidina",
    "lactobacillus",
    "lisina",
    "magnesio",
    "manganese",
    "melatonina",
    "melissa",
    "metionina",
    "molibdeno",
    "niacina",
    "nitrato",
    "nrv",
    "omega",
    "pantotenico",
    "passiflora",
    "ph",
    "polioli",
    "porzion",
    "potassio",
    "rame",
    "residuo fisso",
    "riboflavina",
    "riferimento",
    "selenio",
    "silice",
    "solfato",
    "sorgente",
    "taurina",
    "tiamina",
    "tiglio",
    "triptofano",
    "umidit",
    "valeriana",
    "valori nutritivi",
    "vit",
    "vnr",
    "zinco",
)

# Maximum count and character length of the most frequent labels, which are resolved up front and shipped with tasks.
KNOWN_LABELS, _KNOWN_LENGTH = 20_000, 100

_CLEAN_LABEL_PATTERN = "[a-z0-9]+( [a-z0-9]+)*"


@dataclass(frozen=True)
class Vocabulary:
    """Label matching configuration. With ``lenient``, fuzzy matching also scores partial and reordered matches."""

    names: Mapping[str, str] = field(default_factory=STANDARD_NAMES.copy)
    exact: Mapping[str, Sequence[str]] = field(default_factory=EXACT_LABELS.copy)
    fragments: Mapping[str, Sequence[str]] = field(default_factory=LABEL_FRAGMENTS.copy)
    ignored: Sequence[str] = IGNORED_FRAGMENTS
    min_similarity: float = 85
    lenient: bool = False

    def sure_labels(self, nutrient: str) -> list[str]:
        """Return the nutrient's exact-match labels that are already in cleaned form and contain no ignored term."""
        candidates = (
            label
            for label in self.exact.get(nutrient, ())
            if re.fullmatch(_CLEAN_LABEL_PATTERN, label)
        )
        return [
            label
            for label in candidates
            if not any(term in label for term in self.ignored)
        ]

    def nutrient_at(self, index_sql: str) -> str:
        """Return a SQL expression for the nutrient at the given zero-based index in ``names``."""
        return f"get(array({', '.join(map(sql_text, self.names))}), {index_sql})"


def clean_label(label: Column) -> Column:
    """Lowercase and trim, then keep only ASCII letters, digits and single spaces. Null becomes an empty string."""
    sanitized = F.regexp_replace(trim(F.lower(label)), r"(?U)[^a-z0-9\s]+", "")
    return F.coalesce(F.regexp_replace(sanitized, r"(?U)\s+", " "), F.lit(""))


def match_labels(rows: DataFrame, labels: Column, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``matches`` array with the ``nutrient`` and match ``method`` for each element of ``labels``.

    The first matching rule applies: blank, ignored, exact, pattern, fuzzy, otherwise unrecognised. The rules are column
    expressions rather than a lookup join, so the few very frequent labels cause no shuffle or skew.
    """
    names = list(vocabulary.names.values())
    exact_labels = [
        text
        for texts in vocabulary.exact.values()
        for text in texts
        if re.fullmatch(_CLEAN_LABEL_PATTERN, text)
    ]

    def clean_if_needed(label: Column) -> Column:
        # Fast path: most labels match an exact entry once lowercased and need no further cleaning.
        return F.when(F.lower(label).isin(exact_labels), F.lower(label)).otherwise(
            clean_label(label)
        )

    df = with_columns_no_pushdown(rows, _cleaned=F.transform(labels, clean_if_needed))
    df = with_columns_no_pushdown(
        df, _ruled=F.expr(f"transform(_cleaned, text -> {_rule_match_sql(vocabulary)})")
    )
    unmatched = F.expr(
        "zip_with(_cleaned, _ruled, (text, ruled) -> if(ruled is null, text, null))"
    )
    if vocabulary.lenient:
        best_matches = best_fuzzy_match(unmatched, names)
    else:
        best_matches = F.transform(
            unmatched,
            lambda text: F.when(F.isnotnull(text), best_levenshtein_match(text, names)),
        )
    fuzzy_sql = _match_struct_sql(vocabulary.nutrient_at("best.place"), "fuzzy")
    unrecognised_sql = _match_struct_sql("null", "unrecognised")
    match_sql = f"nvl(ruled, if(best.score >= {vocabulary.min_similarity}, {fuzzy_sql}, {unrecognised_sql}))"
    matches = F.expr(f"zip_with(_ruled, _closest, (ruled, best) -> {match_sql})")
    return with_columns_no_pushdown(
        df.withColumn("_closest", best_matches), matches=matches
    ).select(*rows.columns, "matches")


def match_distinct_labels(
    rows: DataFrame, labels: Column, vocabulary: Vocabulary, limit: int = KNOWN_LABELS
) -> DataFrame:
    """Return the same result as ``match_labels`` for materialized ``rows``, resolving each frequent label only once.

    The ``limit`` most frequent labels form a bounded hash table that is embedded in the query plan as a literal. Only
    rows containing some other label fall back to the matching rules, so the rows are never shuffled.
    """
    exploded = rows.select(F.explode(labels).alias("label")).filter(
        F.length("label") <= _KNOWN_LENGTH
    )
    top_labels = (
        exploded.groupBy("label").count().orderBy(F.desc("count"), "label").limit(limit)
    )
    resolved = (
        normalize_labels(top_labels, vocabulary)
        .select(F.hash("label"), "label", "nutrient", "method")
        .collect()
    )
    buckets = [{} for _ in range(len(resolved) + 1)]
    for label_hash, label, nutrient, method in resolved:
        buckets[label_hash % len(buckets)][label] = {
            "nutrient": nutrient,
            "method": method,
        }
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)),
        "array<map<string, struct<nutrient: string, method: string>>>",
    )

    def lookup_match(label: Column) -> Column:
        return hash_table[F.pmod(F.hash(label), F.lit(len(buckets)))][label]

    looked_up = with_columns_no_pushdown(rows, _known=F.transform(labels, lookup_match))
    matched = match_labels(
        looked_up, F.when(F.exists("_known", F.isnull), labels), vocabulary
    )
    return matched.select(
        *rows.columns, F.coalesce("matches", "_known").alias("matches")
    )


def _match_struct_sql(nutrient_sql: str, method: str) -> str:
    return f"struct({nutrient_sql} as nutrient, '{method}' as method)"


def _rule_match_sql(vocabulary: Vocabulary) -> str:
    """Build a SQL CASE expression that applies the non-fuzzy rules to the cleaned ``text``; null if none matches."""

    def contains_sql(substrings: Sequence[str]) -> str:
        return f"text rlike {sql_text(any_term_pattern(substrings))}"

    def equals_sql(labels: Sequence[str]) -> str:
        allowed = [
            label
            for label in labels
            if not any(term in label for term in vocabulary.ignored)
        ]
        return f"text in ({', '.join(map(sql_text, allowed))})" if allowed else "false"

    # Exact matches are most common, so test them first, excluding entries that the ignore list would override.
    rules = [
        ("text = ''", None, "blank"),
        *(
            (equals_sql(labels), nutrient, "exact")
            for nutrient, labels in vocabulary.exact.items()
        ),
        (contains_sql(vocabulary.ignored), None, "ignored"),
        *(
            (contains_sql(substrings), nutrient, "pattern")
            for nutrient, substrings in vocabulary.fragments.items()
        ),
    ]
    cases = (
        f"when {condition} then {_match_struct_sql(sql_text(nutrient), method)}"
        for condition, nutrient, method in rules
    )
    return f"case {' '.join(cases)} end"


def clean_labels(labels: DataFrame, vocabulary: Vocabulary = Vocabulary()) -> DataFrame:
    """Add the ``cleaned`` form of each ``label`` and an ``ignored`` flag."""
    cleaned = labels.withColumn("cleaned", clean_label(F.col("label")))
    return cleaned.withColumn(
        "ignored", contains_any(F.col("cleaned"), vocabulary.ignored)
    )


def normalize_labels(
    labels: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Add the matched ``nutrient`` (null if none) and the match ``method`` for each ``label``."""
    return (
        match_labels(labels, F.array("label"), vocabulary)
        .selectExpr("*", "inline(matches)")
        .drop("matches")
    )


def fuzzy_match_nutrients(
    cleaned_labels: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Add the ``nutrient`` whose name best matches the ``cleaned`` text, its ``score`` and an ``accepted`` flag."""
    names = list(vocabulary.names.values())
    text = F.col("cleaned")
    best_match = (
        best_fuzzy_match(F.array(text), names)[0]
        if vocabulary.lenient
        else best_levenshtein_match(text, names)
    )
    nutrient_sql = f"{vocabulary.nutrient_at('_best.place')} as nutrient"
    scored = with_columns_no_pushdown(cleaned_labels, _best=best_match).selectExpr(
        *cleaned_labels.columns, nutrient_sql, "_best.score"
    )
    return scored.withColumn("accepted", F.col("score") >= vocabulary.min_similarity)
