"""Sequence packing: concatenate all documents into one stream of token ids and split it into fixed-length sequences.

The first pass tokenises each partition locally, records each document's offset within the partition, and materializes
the result. Prefix sums over the partition totals then give global offsets, and the second pass splits documents at
sequence boundaries. Token ids are never shuffled, and only the final sequence needs padding.

Ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that training code memory-maps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.byte_tokens import ByteEncoder
from gleanery.llm.frames import low_disk_usage, with_kernel_columns
from gleanery.llm.words import lengths_to_offsets
from gleanery.operators.joins import lookup_join
from gleanery.sources.scratch import materialize

ID_BYTES = 4


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``tokenizer_path`` points to a byte-level BPE file from the tokenizers library. ``end_id`` is appended to each
    document.
    """

    tokenizer_path: str
    sequence_length: int = 2048
    end_id: int = 1
    pad_id: int = 0


def pack_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Pack documents into sequences and return one row per segment, the part of a document within one sequence.

    ``start`` is the segment's token offset in its document, ``length`` is its token count, and ``doc_tokens`` is the
    document's token count including the end id. ``ids`` begin at ``offset`` in sequence ``sequence_id``. Sequences are
    numbered from 0, and all but the last are full. Documents stay in partition order.

    Only ``doc_id`` and ``text`` are read. A null or empty text produces just the end id. Every row is packed, including
    duplicates and rows with a null ``doc_id``. Empty input produces empty output.
    """
    tokeniser = _PartitionTokeniser(ByteEncoder(config.tokenizer_path), config.end_id)
    schema = "part int, before bigint, doc_tokens bigint, ids binary"
    with low_disk_usage(docs.sparkSession):
        # Materialize so that both downstream reads see the same offsets even if tasks are retried.
        tokenised = with_kernel_columns(
            docs.select("doc_id", "text"), "text", tokeniser, schema
        )
        tokenised = materialize(tokenised.drop("text"), as_table=True)

    totals = tokenised.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    base_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"),
    )
    with_offsets = lookup_join(tokenised, base_offsets, ["part"], "before").withColumn(
        "first", F.expr("base + before")
    )

    seq_len = config.sequence_length
    sequence_ids = F.expr(
        f"sequence(first div {seq_len}, (first + doc_tokens - 1) div {seq_len})"
    )
    return (
        with_offsets.withColumn("sequence_id", F.explode(sequence_ids))
        .withColumn("start", F.expr(f"greatest(sequence_id * {seq_len} - first, 0)"))
        .withColumn(
            "length",
            F.expr(f"least((sequence_id + 1) * {seq_len} - first, doc_tokens) - start"),
        )
        .withColumn("offset", F.expr(f"(first + start) % {seq_len}"))
        .withColumn(
            "ids",
            F.expr(
                f"substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * length))"
            ),
        )
        .select(
            "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
        )
    )


def assemble_sequences(segments: DataFrame, config: PackingConfig) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the segment ``boundaries`` for an attention mask.

    Columns not produced by ``pack_documents`` are dropped. Empty input produces empty output.
    """
    segment = F.struct(
        F.struct("offset", "length", "doc_id", "start").alias("boundary"), "ids"
    )
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        ID_BYTES * config.sequence_length,
        F.lit(config.pad_id.to_bytes(ID_BYTES, "little")),
    )
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.boundary").alias("boundaries")
    )


class _PartitionTokeniser:
    """Tokenise one task's texts, returning each text's partition id, offset in the partition, token count and ids."""

    def __init__(self, encoder: ByteEncoder, end_id: int):
        self._encoder, self._end_id = encoder, end_id
        self._written = 0

    def __call__(self, texts: pa.Array) -> tuple:
        id_lists = self._encoder.encode(texts)
        end_offsets = id_lists.offsets.to_numpy()[1:]
        ids = np.insert(id_lists.values.to_numpy(), end_offsets, self._end_id).astype(
            "<u4"
        )
        token_counts = np.diff(end_offsets, prepend=0) + 1
        offsets = lengths_to_offsets(token_counts)
        buffers = [None, pa.py_buffer(ID_BYTES * offsets), pa.py_buffer(ids)]
        doc_offsets, self._written = (
            self._written + offsets[:-1],
            self._written + offsets[-1],
        )
        partition_ids = np.full(len(texts), TaskContext.get().partitionId())
        return (
            partition_ids,
            doc_offsets,
            token_counts,
            pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
        )
