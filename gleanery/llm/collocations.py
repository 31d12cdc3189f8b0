"""Collocation extraction: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.phrase_counts import PhraseCountConfig, find_frequent_phrases
from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.operators.keyed import top_per_key
from gleanery.session import overridden
from gleanery.sources.scratch import materialize

MAX_SCORE = 1_000_000

# Number of salt buckets per language for the partial top-k that precedes the final ranking.
_NUM_SALTS = 64


def top_collocations(
    docs: DataFrame,
    limit: int = 2000,
    count_config: PhraseCountConfig = PhraseCountConfig(),
    subsumption_pct: int = 50,
) -> DataFrame:
    """Return the top ``limit`` collocations per language, with the ``score_phrases`` columns and a 1-based ``rank``.

    Phrases are ranked by descending score, then descending count, then their UTF-8 bytes. Only ``lang`` and the full
    ``text`` are read, so other columns cannot cause name collisions. A null language becomes ``und``, a null text is
    treated as empty, and duplicate rows are all counted. Languages without a frequent phrase are omitted, and empty
    input gives empty output.
    """
    scored = score_phrases(find_frequent_phrases(docs, count_config), subsumption_pct)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = scored.withColumn("heat", F.pmod(F.xxhash64("phrase"), F.lit(_NUM_SALTS)))
    candidates = top_per_key(salted, ["lang", "heat"], order, limit).drop("rank")
    ranked = top_per_key(candidates, ["lang"], order, limit).withColumn(
        "rank", F.col("rank").cast("long")
    )
    # Enable window group limit pushdown for any limit, so each task shuffles only its own top rows.
    with overridden(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(limit)}
    ):
        return materialize(ranked.select("lang", "rank", *scored.columns[1:]))


def score_phrases(counts: DataFrame, subsumption_pct: int = 50) -> DataFrame:
    """Score the multi-word phrases in the output of ``find_frequent_phrases``.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. A phrase occurs ``a`` times in ``n`` words.
    Split in two, its parts occur ``l`` and ``r`` times, and the score is ``MAX_SCORE * a * a / (l * r)``, rounded down
    in exact arithmetic. The lowest-scoring split is used, with ties going to the leftmost. A phrase is dropped if a
    longer phrase containing it accounts for at least ``subsumption_pct`` percent of its occurrences.
    """
    materialized_counts = materialize_with_stats(counts)
    phrases = counts.selectExpr(
        "lang", "phrase", "count as a", "size(split(phrase, ' ')) as words"
    ).filter("words > 1")
    splits = _drop_subsumed_phrases(phrases, subsumption_pct).withColumn(
        "cut", F.expr("explode(sequence(1, words - 1))")
    )
    for count_col, index_expr in (("l", "cut"), ("r", "cut - words")):
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        part_counts = materialized_counts.select_expr(
            "lang", "phrase as part", f"count as {count_col}"
        )
        splits = lookup_join(
            materialize(splits), part_counts, ["lang", "part"], "phrase"
        )
    score_expr = f"cast(a as decimal(19)) * a * {MAX_SCORE} div (cast(l as decimal(19)) * r) as score"
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({score_expr}, cut, l, r)) as weakest")
    )
    word_totals = counts.filter("phrase = ''").selectExpr("lang", "count as n")
    return lookup_join(min_scores, word_totals, ["lang"], "phrase").select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def _drop_subsumed_phrases(phrases: DataFrame, subsumption_pct: int) -> DataFrame:
    """Drop phrases that occur within one longer phrase at least ``subsumption_pct`` percent of the time.

    Checking one-word extensions is enough, since no longer extension can be more frequent.
    """
    subphrase_expr = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))) as phrase"
    subphrases = (
        phrases.filter("words > 2")
        .selectExpr("lang", subphrase_expr, "a")
        .groupBy("lang", "phrase")
    )
    subphrases = subphrases.agg(F.max("a").alias("longer")).hint("merge")
    return phrases.join(subphrases, ["lang", "phrase"], "left").filter(
        f"longer is null or 100 * longer < {subsumption_pct} * a"
    )
