"""Check the study document and flashcard queries against reference SQL."""

import pytest

from gleanery.plans import cards, cards_sql
from tests.support import assert_same_rows

SQL_REFERENCES = {
    cards.document_assembly: cards_sql.DOCUMENT_ASSEMBLY,
    cards.document_paragraphs: cards_sql.DOCUMENT_PARAGRAPHS,
    cards.trial_prompts: cards_sql.TRIAL_PROMPTS,
    cards.card_generation: cards_sql.REHEARSED_CARDS,
    cards.cloze_repair: cards_sql.CLOZE_REPAIR,
    cards.card_validation: cards_sql.CARD_VALIDATION,
    cards.study_cards_build: cards_sql.STUDY_NOTES,
    cards.documents_to_deck: cards_sql.REHEARSED_DECK,
    cards.custom_prompt_decks: cards_sql.OWN_DECKS,
    cards.card_run_counts: cards_sql.CARD_RUN_COUNTS,
}


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_matches_reference_sql(run, tables, query):
    assert_same_rows(run(query), tables.sql(SQL_REFERENCES[query]))
