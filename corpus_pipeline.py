"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of input tables. All stages but the
last return exactly the five document columns; extra columns are dropped to avoid name collisions. Null languages,
sources and sizes pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.corpus import (
    BYTE_TOKENIZER,
    DOCUMENT_COLUMNS,
    get_pseudonym_key,
    read_corpus,
    get_tokenizer_path,
)
from gleanery.llm.frames import low_disk_usage
from gleanery.llm.near_duplicates import drop_near_duplicates
from gleanery.llm.packing import PackingConfig, pack_documents
from gleanery.llm.pseudonyms import with_pseudonyms
from gleanery.llm.quality_rules import with_quality_flags
from gleanery.llm.quality_scorer import train_quality_scorer, with_quality_scores
from gleanery.llm.text_statistics import with_statistics
from gleanery.session import build_session
from gleanery.sources.exports import write_table
from gleanery.sources.scratch import materialize, materialize_step, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Duplicates get the same result."""
    with low_disk_usage(spark):
        stats_df = materialize(
            with_statistics(docs.select(*DOCUMENT_COLUMNS)), as_table=True
        )
    return with_quality_flags(stats_df).filter("kept").select(*DOCUMENT_COLUMNS)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null and blank texts, and those rejected by a scorer trained on ``docs``. Duplicates get the same result."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        with_quality_scores(docs, train_quality_scorer(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the row with the smallest id.

    Texts without words and rows with a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and adjust ``n_chars`` to match. All rows are kept, including null texts."""
    with_length_df = docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("before"))
    masked_df = with_pseudonyms(with_length_df, get_pseudonym_key(spark))
    return masked_df.withColumn(
        "n_chars", F.expr("n_chars + nvl(length(text) - before, 0)")
    ).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequence chunks with token ids and a checksum. Null or empty text yields one end token."""
    return pack_documents(
        docs, PackingConfig(get_tokenizer_path(BYTE_TOKENIZER))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        previous_docs = docs
        docs = materialize_step(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return STAGES[-1][1](spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed chunks. The output is persistent, so a pseudonym key is required."""
    parser = argparse.ArgumentParser(
        description="From a raw corpus to packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("pieces", help="where the pieces of the sequences are to go")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    get_pseudonym_key(spark, required=True)
    write_table(run(spark, args.data), args.pieces)


if __name__ == "__main__":
    main()
