"""Tests for corpus queries on landed tables, using reference implementations, tokenizers and held-out labels."""

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gleanery.llm import queries
from gleanery.llm.corpus import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    read_corpus,
    get_tokenizer_path,
)
from gleanery.llm.secret_scan import generate_training_samples
from gleanery.llm.text_statistics import with_statistics
from gleanery.llm.weak_labels import LABELING_FUNCTIONS
from tests.llm import brute_force, plain_models
from tests.llm.examples import collect_by_id
from tests.support import Tables, rows_of, values


@pytest.fixture(scope="module")
def landed():
    return Tables(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="module")
def texts(landed):
    return {row["doc_id"]: row["text"] or "" for row in landed["documents"]}


@pytest.fixture
def run(spark, landed, texts):
    def run_per_document_query(query):
        rows = rows_of(query(spark, landed.path))
        assert values(rows, "doc_id") == sorted(texts)
        return collect_by_id(rows)

    return run_per_document_query


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_quality_verdicts_match_reference_estimate_and_labels(
    spark, run, landed, texts
):
    rows = run(queries.quality_verdicts)
    assert all(
        tuple(row.values())[1:6] == brute_force.base_counts(texts[doc_id])
        for doc_id, row in rows.items()
    )
    eligible_labels = [
        label for label in landed["labels"] if not rows[label["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [
                rows[label["doc_id"]]["kept"] == label["quality"]
                for label in eligible_labels
            ]
        )
        >= 0.98
    )

    stats_rows = rows_of(with_statistics(read_corpus(spark, landed.path)))
    expected = plain_models.robust_distances(
        [row for row in stats_rows if not rows[row["doc_id"]]["base_failed"]]
    )
    assert {doc_id: rows[doc_id]["distance"] for doc_id in expected} == pytest.approx(
        expected, rel=0.01
    )
    assert all(
        row["kept"] == (expected.get(doc_id, np.inf) <= 15)
        for doc_id, row in rows.items()
    )


def test_quality_scores_match_reference_model_and_unseen_labels(
    spark, run, landed, texts
):
    rows = run(queries.quality_scores)
    assert (
        np.mean(
            [
                rows[label["doc_id"]]["kept"] == label["quality"]
                for label in landed["labels"]
            ]
        )
        >= 0.98
    )

    non_empty_df = with_statistics(read_corpus(spark, landed.path)).filter(
        "n_words > 0"
    )
    votes = values(
        non_empty_df.select(
            "doc_id", *(lf.vote().alias(lf.name) for lf in LABELING_FUNCTIONS)
        )
    )
    expected = plain_models.quality_scores(
        [texts[row[0]] for row in votes], [row[1:] for row in votes]
    )
    assert [rows[row[0]]["score"] for row in votes] == pytest.approx(expected, abs=1e-3)


def test_toxicity_scores_rank_held_out_documents_without_label_leakage(
    spark, run, landed, texts, tmp_path, monkeypatch
):
    models = []
    original_train = queries.train_toxicity
    monkeypatch.setattr(
        queries,
        "train_toxicity",
        lambda *args: models.append(original_train(*args)) or models[-1],
    )
    rows = run(queries.toxicity_scores)
    for doc_id, row in rows.items():
        assert (row["held_out"], row["predicted"]) == (
            crc32(str(doc_id).encode()) % 5 == 0,
            row["score"] >= 0.5,
        )
    held_out = [
        label for label in landed["labels"] if rows[label["doc_id"]]["held_out"]
    ]
    clean_scores, toxic_scores = (
        [rows[row["doc_id"]]["score"] for row in held_out if row["toxic"] == label]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() >= 0.8
    for doc_id in values(held_out, "doc_id"):
        assert rows[doc_id]["score"] == pytest.approx(
            plain_models.toxicity(texts[doc_id], models[0]), abs=1e-4
        )

    # The flipped labels are synthetic, used only to check for label leakage.
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row in held_out else row
        for row in landed["labels"]
    ]
    for name, table in (("labels", flipped_labels), ("documents", landed["documents"])):
        schema = pq.read_schema(f"{landed.path}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(table, schema), tmp_path / f"{name}.parquet"
        )
    assert collect_by_id(queries.toxicity_scores(spark, str(tmp_path))) == rows


def test_piece_digests_match_sentencepiece_library(run, texts):
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    for doc_id, row in run(queries.piece_round_trips).items():
        token_ids = processor.encode(texts[doc_id])
        assert tuple(row.values()) == (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(processor.decode(token_ids)),
        )


def test_packed_checksums_match_tokenizers_library(spark, landed, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER)).encode_batch(
        list(texts.values())
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = rows_of(queries.packed_pieces(spark, landed.path))
    assert sum(values(pieces, "length")) == sum(map(len, token_ids.values()))
    assert all(
        row["ids_crc32"]
        == crc32(token_ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in pieces
    )


def test_secret_findings_include_known_patterns_and_match_reference_markov_model(
    spark, run, landed, texts
):
    score_token = plain_models.markov_evidence(
        values(generate_training_samples(read_corpus(spark, landed.path)))
    )
    for doc_id, row in run(queries.secret_findings).items():
        known_spans = [
            "{}:{}:{}".format(*span)
            for span in brute_force.find_known_secrets(texts[doc_id])
        ]
        assert row["base_sha256"] == digest(",".join(known_spans)) and set(
            known_spans
        ) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == ",".join(known_spans).count(kind)
            for kind in ("assign", "access", "hex")
        )
        tokens = re.finditer("[A-Za-z0-9+/_-]{16,}", texts[doc_id])
        flagged_spans = [
            f"random:{token.start()}:{token.end()}"
            for token in tokens
            if score_token(token[0]) >= 10
        ]
        assert [
            span for span in row["spans"].split(",") if span.startswith("random")
        ] == flagged_spans


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
def test_pseudonymised_texts_replace_pii_and_leave_other_documents_unchanged(
    run, texts
):
    for doc_id, row in run(queries.pseudonymised_texts).items():
        _, text, *counts = row.values()
        assert len(text) == len(texts[doc_id]) and (text != texts[doc_id]) == any(
            counts
        )
        assert not any("@" in word and word in text for word in texts[doc_id].split())
        assert not any(
            value in text for value in brute_force.find_pii_numbers(texts[doc_id])
        )


def test_near_duplicate_clusters_match_brute_force(run, texts):
    actual = sorted(
        tuple(row.values()) for row in run(queries.near_copy_classes).values()
    )
    assert actual == sorted(brute_force.duplicate_classes(list(texts.items()), 4, 85))


def test_embedding_clusters_match_brute_force(spark, landed):
    rows = sorted(landed["embeddings"], key=lambda row: row["vec_id"])
    clusters = brute_force.vector_classes([row["embedding"] for row in rows])
    expected = [
        (rows[idx]["vec_id"], links, rows[root_idx]["vec_id"], is_kept)
        for idx, links, root_idx, is_kept in clusters
    ]
    assert values(queries.embedding_clusters(spark, landed.path)) == expected


def test_phrase_collocations_match_brute_force(spark, landed):
    expected = brute_force.collocations(values(landed["documents"], "lang", "text"))
    assert values(queries.phrase_collocations(spark, landed.path)) == expected


def test_token_alignments_match_brute_force(run, texts):
    expected = brute_force.alignments(
        list(texts.values()),
        get_tokenizer_path(BYTE_TOKENIZER),
        get_tokenizer_path(PIECE_MODEL),
    )
    rows = run(queries.token_alignments)
    for doc_id, (*metrics, groups) in zip(texts, expected):
        assert tuple(rows[doc_id].values()) == (
            doc_id,
            *metrics,
            groups and digest(groups),
        )
