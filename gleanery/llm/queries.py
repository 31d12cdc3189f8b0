"""Queries that apply the corpus operators to full landed tables. Each takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.alignment import SentencePieceAdapter, with_alignments
from gleanery.llm.byte_tokens import ByteEncoder
from gleanery.llm.collocations import top_collocations
from gleanery.llm.corpus import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    get_pseudonym_key,
    read_corpus,
    get_tokenizer_path,
)
from gleanery.llm.link_counts import with_link_counts
from gleanery.llm.near_duplicates import JaccardConfig, cluster_near_duplicates
from gleanery.llm.packing import PackingConfig, pack_documents
from gleanery.llm.pieces import load_piece_model, with_round_trip
from gleanery.llm.pseudonyms import with_pseudonyms
from gleanery.llm.quality_rules import with_quality_flags
from gleanery.llm.quality_scorer import train_quality_scorer, with_quality_scores
from gleanery.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RANDOM_KIND,
    generate_training_samples,
    train_randomness_model,
    with_secret_spans,
)
from gleanery.llm.text_statistics import with_statistics
from gleanery.llm.toxicity import train_toxicity, with_toxicity_scores
from gleanery.llm.vector_duplicates import cluster_vectors
from gleanery.sources.scratch import materialize


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rules for its language and source."""
    stats_df = materialize(
        with_statistics(read_corpus(spark, data_dir)).drop("text", "n_chars"),
        as_table=True,
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_quality_flags(stats_df).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on weak labels from the same corpus."""
    docs = _read_texts(spark, data_dir)
    return with_quality_scores(docs, train_quality_scorer(docs)).select(
        "doc_id", "score", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels for 20% of ids so that accuracy can be evaluated."""
    docs = _read_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return with_toxicity_scores(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_window"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return with_round_trip(
        _read_texts(spark, data_dir), load_piece_model(get_tokenizer_path(PIECE_MODEL))
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    packed_df = pack_documents(
        _read_texts(spark, data_dir), PackingConfig(get_tokenizer_path(BYTE_TOKENIZER))
    )
    return packed_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""
    docs = _read_texts(spark, data_dir)
    scanned_df = with_secret_spans(
        docs, train_randomness_model(generate_training_samples(docs))
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and a count for each PII kind."""
    return with_pseudonyms(_read_texts(spark, data_dir), get_pseudonym_key(spark))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linked by a Jaccard similarity of at least 85% on four-word shingles."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), JaccardConfig(width=4, percent=85)
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings (cosine similarity >= 0.9) and pick a representative for each cluster."""
    return cluster_vectors(read_corpus(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams for each language."""
    return top_collocations(read_corpus(spark, data_dir))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the links are in the corpus."""
    byte_encoder = ByteEncoder(get_tokenizer_path(BYTE_TOKENIZER), plain_specials=True)
    aligned_df = with_alignments(
        _read_texts(spark, data_dir),
        byte_encoder,
        SentencePieceAdapter(get_tokenizer_path(PIECE_MODEL)),
    )
    hashed_df = aligned_df.withColumn(
        "groups_sha256", F.expr("if(groups = '', '', sha2(groups, 256))")
    )
    return with_link_counts(hashed_df.drop("text", "groups")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")
