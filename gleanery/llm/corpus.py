"""Inputs for text corpus jobs: source tables, tokenizer files and the pseudonymisation key."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.tables import read_repartitioned

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
KEY_SETTING = "spark.gleanery.pseudonyms.secret"
TRIAL_KEY = "a public key for trial runs"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_repartitioned(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver, and its contents are serialised with the tasks.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def get_pseudonym_key(spark: SparkSession, required: bool = False) -> str:
    """Return the pseudonymisation key from the ``KEY_SETTING`` config, whose name makes Spark redact it in logs.

    If it is unset, raise when ``required``; otherwise warn and fall back to the public ``TRIAL_KEY``.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key and required:
        raise RuntimeError(
            f"set {KEY_SETTING} to a key of your own, or anyone could undo the pseudonyms"
        )
    if not key:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anyone can undo the pseudonyms", stacklevel=2
        )
    return key or TRIAL_KEY
