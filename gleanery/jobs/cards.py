"""Flashcard jobs: generate a draft card for each paragraph with a model, and add the valid drafts to a deck."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import PLACEHOLDER, fill_template
from gleanery.operators.cards import notes
from gleanery.operators.cards.documents import limit_paragraphs, split_paragraphs
from gleanery.operators.cards.inference import (
    PROBE_TEXT,
    Model,
    ModelUnavailableError,
    PromptTemplates,
    run_inference,
    repartition_prompts,
)
from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.operators.keyed import unseen
from gleanery.sources.history import AppendOnlyTable, empty_table
from gleanery.sources.journal import Journal
from gleanery.sources.scratch import materialize, materialize_with_metrics
from gleanery.sources.storage import Folder

log = logging.getLogger(__name__)

# Approximate number of prompts a task sends before it commits their replies.
PROMPT_BATCH_SIZE = 500
REPLY_SCHEMA = "prompt_id string, reply string"


class CardStore:
    """Storage for the flashcard jobs: the cached replies of each model stage, and all decks' notes as JSON Lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.notes_path = f"{root}/notes"
        self.explanations = AppendOnlyTable(
            spark, f"{root}/explanations", REPLY_SCHEMA, ["prompt_id"], bucketed=True
        )
        self.clozes = AppendOnlyTable(
            spark, f"{root}/clozes", REPLY_SCHEMA, ["prompt_id"], bucketed=True
        )

    def card_texts(self) -> DataFrame:
        """Return the ``deck`` and ``text`` of the stored notes."""
        if not Folder(self.spark, self.notes_path).exists():
            return empty_table(self.spark, "deck string, text string")
        reader = self.spark.read.schema(
            "deckName string, fields struct<Text: string>"
        ).option("mode", "FAILFAST")
        return reader.json(self.notes_path).selectExpr(
            "deckName as deck", "fields.Text as text"
        )


@dataclass(frozen=True)
class DeckRun:
    deck: str
    added: int
    skipped: int
    notes: DataFrame = field(repr=False)


def draft_cards(
    store: CardStore,
    paragraphs: DataFrame,
    model: Model,
    prompts: PromptTemplates = PromptTemplates(),
    batch_size: int = PROMPT_BATCH_SIZE,
) -> DataFrame:
    """Use ``model`` to explain each paragraph and turn the explanation into a cloze sentence.

    Replies are cached by prompt hash, so duplicate paragraphs are sent once and a rerun sends only the prompts that
    have no reply yet.

    Each model stage is one Spark job, regardless of the prompt count. Each task sends about ``batch_size`` prompts and
    commits its replies independently, so a crash loses at most that many per core. If the model becomes unavailable,
    no replies are lost and the run raises ``ModelUnavailableError``.
    """
    texts = materialize(paragraphs.select("doc_id", "para_no", "text"))
    explanations = _with_model_replies(
        texts, "text", prompts.explain, model, store.explanations, batch_size
    )
    explanations = materialize(
        explanations.selectExpr("doc_id", "para_no", "reply as explanation")
    )
    drafts = _with_model_replies(
        explanations, "explanation", prompts.cloze, model, store.clozes, batch_size
    )
    status_expr = "case when explanation is null then 'no_explanation' when reply is null then 'no_cloze' else 'ok' end"
    return drafts.selectExpr(
        "doc_id", "para_no", "explanation", "reply as cloze", f"{status_expr} as status"
    )


def _with_model_replies(
    df: DataFrame,
    text_col: str,
    template: str,
    model: Model,
    reply_cache: AppendOnlyTable,
    batch_size: int,
) -> DataFrame:
    requests = df.withColumn("prompt", fill_template(template, F.col(text_col)))
    requests = requests.selectExpr(
        "*", "sha2(prompt, 256) as prompt_id", "xxhash64(doc_id, para_no) as place"
    )
    journal = Journal(reply_cache)
    journal.settle()
    prompts = materialize_with_stats(
        requests.filter(f"{text_col} is not null")
        .select("prompt_id", "prompt")
        .distinct()
    )
    pending, pending_count = materialize_with_metrics(
        reply_cache.unseen(prompts), F.count("*")
    )
    if pending_count:
        replies = run_inference(
            repartition_prompts(pending, pending_count, batch_size),
            model,
            template.replace(PLACEHOLDER, PROBE_TEXT),
        )
        replies = replies.observe(
            observation := Observation(), F.max("outage").alias("outage")
        )
        journal.record(replies.filter("reply is not null").drop("outage"))
        if outage := observation.get["outage"]:
            raise ModelUnavailableError(
                f"the model is unusable: {outage}. Its replies so far are stored; run again to go on"
            )
    return lookup_join(
        requests.drop("prompt"),
        reply_cache.matching(prompts),
        ["prompt_id"],
        "place",
        "left",
    )


def build_deck_from_pages(
    store: CardStore,
    pages: DataFrame,
    model: Model,
    deck: str = notes.DEFAULT_DECK,
    max_paragraphs: int = 0,
    prompts: PromptTemplates = PromptTemplates(),
    batch_size: int = PROMPT_BATCH_SIZE,
) -> DeckRun:
    """Run pages through both model stages, and update the deck only after every paragraph has been processed.

    For a trial run, set ``max_paragraphs`` to limit how many paragraphs of each document are sent to the model. Decks
    with different ``prompts`` can share a store, because a cached reply is reused only for an identical prompt.
    """
    paragraphs = materialize(split_paragraphs(pages))
    drafts = draft_cards(
        store, limit_paragraphs(paragraphs, max_paragraphs), model, prompts, batch_size
    )
    return _add_notes(store, paragraphs, drafts, deck)


def build_deck(
    store: CardStore,
    pages: DataFrame,
    drafts: DataFrame,
    deck: str = notes.DEFAULT_DECK,
) -> DeckRun:
    """Add a note for each valid draft of a paragraph, skipping card texts that are already in the deck."""
    return _add_notes(store, split_paragraphs(pages), drafts, deck)


def _add_notes(
    store: CardStore, paragraphs: DataFrame, drafts: DataFrame, deck: str
) -> DeckRun:
    cards = notes.validate_cards(
        drafts.select("doc_id", "para_no", "explanation", "cloze").distinct()
    )
    joined = notes.join_paragraphs_to_cards(paragraphs, cards)
    valid_cards, valid_count = materialize_with_metrics(
        joined.filter("text is not null"), F.count("*")
    )
    new_notes = unseen(
        notes.deduplicate_notes(valid_cards, deck), store.card_texts(), ["deck", "text"]
    )
    added_notes, added_count = materialize_with_metrics(new_notes, F.count("*"))
    Folder(store.spark, store.notes_path).add_lot(
        notes.build_note_payloads(added_notes).write.json
    )
    run = DeckRun(deck, added_count, valid_count - added_count, added_notes)
    log.info("%s", run)
    return run
