"""Convert raw model replies into flashcard notes. Cloze deletions use the syntax ``{{c1::word}}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import with_columns_no_pushdown
from gleanery.functions.text import file_stem, slugify, trim_to_null, words
from gleanery.operators.keyed import first_per_key

DEFAULT_DECK = "University Studies"
NOTE_MODEL = "Cloze"
FIXED_TAG = "automated"

# Matches a cloze deletion with one or more braces on each side.
_CLOZE_PATTERN = r"(?<!\{)\{++(c[0-9]++::[^\n}]*+)\}++"


def repair_gaps(text: Column | str) -> Column:
    """Normalize every cloze deletion to exactly two braces on each side. Idempotent."""
    return F.regexp_replace(text, _CLOZE_PATTERN, "{{$1}}")


def count_cloze_deletions(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_CLOZE_PATTERN)), F.lit(0))


def validate_cards(drafts: DataFrame) -> DataFrame:
    """Assign each draft a ``status`` and, if it is usable, its card ``text``.

    A reply with no cloze deletion gets a ``fallback`` card that hides the first three words of the explanation.
    """
    replies = with_columns_no_pushdown(
        drafts, _explanation=trim_to_null("explanation"), _cloze=trim_to_null("cloze")
    )
    tokens = words("_explanation")
    status = (
        F.when(F.col("_explanation").isNull(), "no_explanation")
        .when(F.col("_cloze").isNull(), "no_cloze")
        .when(F.col("_cloze").rlike(_CLOZE_PATTERN), "ok")
        .when(F.size(tokens) >= 3, "fallback")
        .otherwise("too_short")
    )
    hidden = F.slice(tokens, 1, 3)
    visible = F.slice(tokens, 4, F.length("_explanation"))
    fallback = F.format_string(
        "{{c1::%s}} %s", F.array_join(hidden, " "), F.array_join(visible, " ")
    )
    text = F.when(F.col("status") == "ok", repair_gaps("_cloze")).when(
        F.col("status") == "fallback", fallback
    )
    return with_columns_no_pushdown(replies, status=status).select(
        "doc_id",
        "para_no",
        "status",
        text.alias("text"),
        F.col("_explanation").alias("explanation"),
    )


def join_paragraphs_to_cards(paragraphs: DataFrame, cards: DataFrame) -> DataFrame:
    """Left join paragraphs to their validated cards. ``status`` is null for paragraphs with no draft."""
    return paragraphs.select("doc_id", "para_no", "path").join(
        cards, ["doc_id", "para_no"], "left"
    )


def deduplicate_notes(
    paragraph_cards: DataFrame, deck: str = DEFAULT_DECK
) -> DataFrame:
    """Return one note per distinct card text, keeping the earliest paragraph and tagging it with its source file."""
    deduplicated = first_per_key(
        paragraph_cards.filter("text is not null"),
        ["text"],
        F.struct("doc_id", "para_no"),
    )
    return deduplicated.select(
        "doc_id",
        "para_no",
        F.lit(deck).alias("deck"),
        F.lit(NOTE_MODEL).alias("model"),
        "text",
        F.col("explanation").alias("extra"),
        F.concat(F.lit("source_"), slugify(file_stem("path"), " -")).alias(
            "source_tag"
        ),
        "status",
    )


def build_note_payloads(notes: DataFrame, tag: str = FIXED_TAG) -> DataFrame:
    """Convert notes to the nested import schema of the flashcard application."""
    duplicate_scope = F.struct(
        F.col("deck").alias("deckName"), F.lit(False).alias("checkChildren")
    )
    options = F.struct(
        F.lit(False).alias("allowDuplicate"),
        F.lit("deck").alias("duplicateScope"),
        duplicate_scope.alias("duplicateScopeOptions"),
    )
    return notes.select(
        F.col("deck").alias("deckName"),
        F.col("model").alias("modelName"),
        F.struct(F.col("text").alias("Text"), F.col("extra").alias("Extra")).alias(
            "fields"
        ),
        options.alias("options"),
        F.array(F.lit(tag), "source_tag").alias("tags"),
    )


def compute_card_stats(pages: DataFrame, paragraph_cards: DataFrame) -> DataFrame:
    """Count each document's paragraphs, added notes and dropped paragraphs by reason.

    Scans ``paragraph_cards`` twice.
    """
    draft_counts = paragraph_cards.groupBy("doc_id").agg(
        F.count("*").alias("paragraphs"),
        F.count("status").alias("answered"),
        F.count("text").alias("usable"),
    )
    note_counts = deduplicate_notes(paragraph_cards).groupBy("doc_id")
    note_counts = note_counts.agg(
        F.count("*").alias("added"),
        F.expr("count_if(status = 'fallback') as fallbacks"),
    )
    counts = (
        pages.select("doc_id")
        .distinct()
        .join(draft_counts, "doc_id", "left")
        .join(note_counts, "doc_id", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "doc_id",
        "paragraphs",
        "paragraphs - answered as unanswered",
        "answered - usable as rejected",
        "usable - added as duplicates",
        "added",
        "fallbacks",
    )
