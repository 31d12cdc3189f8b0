"""End-to-end tests for the corpus pipeline. All PII is synthetic."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gleanery.llm import text_statistics
from gleanery.llm.corpus import (
    BYTE_TOKENIZER,
    DOCUMENT_COLUMNS,
    KEY_SETTING,
    get_tokenizer_path,
)
from gleanery.llm.feistel import KeyedPermutation
from gleanery.llm.pseudonyms import rewrite_pii
from gleanery.session import overridden
from tests.brute_force import group_rows
from tests.llm.examples import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    edge_case_documents,
    prose,
)
from tests.support import rows_of, values


@pytest.fixture(autouse=True)
def with_a_key(spark):
    with overridden(spark, {KEY_SETTING: "made up"}):
        yield


def test_pipeline_filters_deduplicates_and_pseudonymises_documents(spark, tmp_path):
    rng = Random(23)
    clean = [prose(rng, rng.choice([100, 300, 3000])) for _ in range(80)]
    clean[5] += " Write to ann@example.com or call +1 (212) 555-0147."
    rejected = [
        None,
        "Too short.",
        *(junk(rng) for _ in range(12)),
        clean[0],
        clean[1] + " One more sentence.",
    ]
    documents(spark, clean + rejected).write.parquet(f"{tmp_path}/documents.parquet")

    pieces = values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    unpacked = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(ids for _, _, ids in doc_pieces), "<u4")[
                :-1
            ].tolist()
        )
        for doc_id, doc_pieces in group_rows(pieces, 0).items()
    }
    assert unpacked == dict(enumerate(clean)) | {
        5: rewrite_pii(clean[5], KeyedPermutation(b"made up"))[0]
    }
    assert "ann@" not in unpacked[5] and "555-0147" not in unpacked[5]


def test_main_refuses_to_write_without_a_secret_key(spark, tmp_path):
    with overridden(spark, {KEY_SETTING: ""}), pytest.raises(
        RuntimeError, match=KEY_SETTING
    ):
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/pieces"])


def test_quality_rules_stage_computes_statistics_once_per_text(spark, monkeypatch):
    n_processed = spark.sparkContext.accumulator(0)
    original_count = text_statistics._count
    monkeypatch.setattr(
        text_statistics,
        "_count",
        lambda texts: n_processed.add(len(texts)) or original_count(texts),
    )
    docs = documents(spark, [prose(Random(seed)) for seed in range(30)])
    assert (
        corpus_pipeline.apply_quality_rules(spark, docs, "").count()
        == n_processed.value
        == 30
    )


def test_n_chars_is_updated_after_dates_are_rewritten(spark):
    texts = [f"Born on {day} September 1990." for day in range(1, 9)]
    pseudonymised = corpus_pipeline.pseudonymise(
        spark, documents(spark, texts, n_chars=map(len, texts)), ""
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in values(pseudonymised, "text", "n_chars")
    )


def test_classifier_stage_drops_low_quality_documents(spark):
    rng = Random(24)
    docs = documents(
        spark, [make_text(rng) for make_text in [prose] * 100 + [junk] * 30]
    )
    assert values(
        corpus_pipeline.apply_quality_classifier(spark, docs, ""), "doc_id"
    ) == list(range(100))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    result = stage(
        spark,
        edge_case_documents(spark, "kept", "score", "place", "n_email", "ids"),
        "",
    )
    ids = values(result, "doc_id")
    assert name == "packing" or tuple(result.columns) == DOCUMENT_COLUMNS
    assert (
        ids.count(len(EDGE_CASE_TEXTS)) == (1 if name == "ngram_jaccard_join" else 2)
        and ids.count(None) == 1
    )
    assert (0 in ids) == (1 in ids) == (not name.startswith("quality"))
    assert rows_of(stage(spark, documents(spark, []), "")) == []
