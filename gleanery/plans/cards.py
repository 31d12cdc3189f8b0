"""Queries on study documents and their flashcards."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.jobs import cards as jobs
from gleanery.jobs.cards import CardStore
from gleanery.operators.cards import documents, notes
from gleanery.operators.cards.inference import (
    Model,
    ModelUnavailableError,
    PromptTemplates,
)
from gleanery.operators.cards.rehearsal import MockModel
from gleanery.sources.scratch import materialize, create_scratch_folder
from gleanery.sources.tables import read_table

NOTE_COLUMNS = ("doc_id", "para_no", "deck", "model", "text", "extra", "source_tag")
# Two decks built from the same documents: a basic deck and a concise exam deck.
OWN_DECKS = {
    "Base": PromptTemplates("Spiega: {text_content}", "Completa: {explained_text}"),
    "Esame": PromptTemplates(
        "Spiega: {text_content} Sii breve.", "Ricorda bene: {explained_text}"
    ),
}


def _create_temp_store(spark: SparkSession) -> CardStore:
    return CardStore(spark, create_scratch_folder(spark, "cards"))


def _load_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.split_paragraphs(read_table(spark, data_dir, "doc_pages"))


def _load_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_drafts").distinct()


def document_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of each document."""
    return documents.assemble_documents(read_table(spark, data_dir, "doc_pages"))


def document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paragraphs that are long enough to become flashcards."""
    return _load_paragraphs(spark, data_dir).select(
        "doc_id", "para_no", "words", "text"
    )


def trial_prompts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 5,
    template: str = PromptTemplates().explain,
) -> DataFrame:
    """Render explanation prompts for the first ``limit`` paragraphs of each document, for a low-cost trial run."""
    prompts = documents.render_prompts(
        documents.limit_paragraphs(_load_paragraphs(spark, data_dir), limit), template
    )
    return prompts.select("doc_id", "para_no", "paragraphs_total", "prompt")


def card_generation(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    prompts: PromptTemplates = PromptTemplates(),
) -> DataFrame:
    """Run both inference stages on every paragraph, using ``MockModel`` if no ``model`` is given."""
    return jobs.draft_cards(
        _create_temp_store(spark),
        _load_paragraphs(spark, data_dir),
        model or MockModel(prompts),
        prompts,
    )


def cloze_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft's cloze text with malformed braces repaired."""
    repaired = notes.repair_gaps("cloze")
    return _load_drafts(spark, data_dir).select(
        *(
            "doc_id",
            "para_no",
            repaired.alias("repaired"),
            notes.count_cloze_deletions("cloze").alias("gaps"),
        ),
        (~repaired.eqNullSafe(F.col("cloze"))).alias("changed"),
    )


def card_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each draft, marking it as accepted, replaced with a fallback cloze, or rejected."""
    return notes.validate_cards(_load_drafts(spark, data_dir))


def study_cards_build(
    spark: SparkSession, data_dir: str, deck: str = notes.DEFAULT_DECK
) -> DataFrame:
    """Run the deck job and return the added notes."""
    pages = read_table(spark, data_dir, "doc_pages")
    drafts = read_table(spark, data_dir, "card_drafts")
    added_notes = jobs.build_deck(_create_temp_store(spark), pages, drafts, deck).notes
    return added_notes.select(*NOTE_COLUMNS)


def documents_to_deck(
    spark: SparkSession, data_dir: str, deck: str = notes.DEFAULT_DECK
) -> DataFrame:
    """Return the deck after three end-to-end runs in which the model is unavailable, fails midway, then succeeds."""
    store = _create_temp_store(spark)
    pages = read_table(spark, data_dir, "doc_pages")
    note_dfs = []
    for available_stages in (0, 1, 2):
        with suppress(ModelUnavailableError):
            note_dfs.append(
                jobs.build_deck_from_pages(
                    store, pages, MockModel(stages=available_stages), deck
                ).notes
            )
    return reduce(DataFrame.union, note_dfs).selectExpr(
        *NOTE_COLUMNS, "status = 'fallback' as fallback"
    )


def custom_prompt_decks(
    spark: SparkSession, data_dir: str, decks: Mapping[str, PromptTemplates] = OWN_DECKS
) -> DataFrame:
    """Build decks sequentially in a shared store, each with its own prompt templates, and return their notes."""
    store = _create_temp_store(spark)
    pages = read_table(spark, data_dir, "doc_pages")
    note_dfs = (
        jobs.build_deck_from_pages(
            store, pages, MockModel(prompts, whole_prompt=True), deck, prompts=prompts
        ).notes
        for deck, prompts in decks.items()
    )
    return reduce(DataFrame.union, note_dfs).select(
        "deck", "doc_id", "para_no", "text", "extra", "source_tag"
    )


def card_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the paragraphs that became notes and those dropped at each stage."""
    paragraph_cards = notes.join_paragraphs_to_cards(
        _load_paragraphs(spark, data_dir), card_validation(spark, data_dir)
    )
    return notes.compute_card_stats(
        read_table(spark, data_dir, "doc_pages"), materialize(paragraph_cards)
    )
