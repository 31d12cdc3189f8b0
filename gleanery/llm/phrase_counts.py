"""Exact counts of all frequent phrases using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split into shards, which are scanned round-robin, one per step. Words are counted from the first step.
A longer phrase becomes active in the step after both its subphrases (without its first word, and without its last)
reach the threshold, and is then counted for one full cycle over the shards. Phrases of all lengths therefore share the
same scans, and phrases with an infrequent subphrase are never shuffled.

Active phrases are not stored explicitly. Each task derives a phrase's start step from the *timetable*, a fixed-size
hash table that records per slot when a subphrase first reached the threshold. A hash collision can only activate a
phrase earlier than necessary; it is still counted for exactly one cycle, keyed by its own words. Collisions therefore
make pruning less effective but never change a count.

Most counts are 1, and with one row per phrase the row overhead would far exceed the size of the words. So phrases are
hash-partitioned into *parts*, and those with the same part, language, start step and count are packed into one row as
a newline-delimited string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import low_disk_usage, iter_slices
from gleanery.llm.words import mixed, split_words, hash_strings
from gleanery.session import overridden, get_shuffle_partitions
from gleanery.sources.history import empty_table
from gleanery.sources.scratch import materialize, release, create_scratch_folder
from gleanery.sources.storage import Folder

UNKNOWN_LANGUAGE = "und"

# Characters that end a text segment. Phrases never span a delimiter.
_DELIMITERS = b".,;:!?\n\v\f\r"
_DELIMITERS_TO_NEWLINES = bytes.maketrans(_DELIMITERS, b"\n" * len(_DELIMITERS))
_COUNTER_SCHEMA = (
    "part bigint, lang string, start tinyint, count bigint, phrases string"
)
_NEVER_STEP = np.iinfo(np.int8).max
_SLICE_SIZE = 8 << 20
# Bytes of input text per hash partition. This bounds the number of distinct phrases a task holds in memory.
_PART_SIZE = 16 << 20


@dataclass(frozen=True)
class PhraseCountConfig:
    """A phrase of up to ``max_words`` words is frequent if it occurs at least ``min_count`` times in its language.

    ``shards`` is the number of corpus shards, and the timetable uses ``2^slot_bits`` bytes per subphrase length.
    Neither affects the result.
    """

    min_count: int = 10
    max_words: int = 3
    shards: int = 3
    slot_bits: int = 24

    def __post_init__(self):
        if (
            self.min_count < 1
            or self.max_words < 2
            or not 0 < self.shards * self.max_words < _NEVER_STEP
        ):
            raise ValueError(
                f"phrases need two words and an occurrence, and all circles fewer than {_NEVER_STEP} steps"
            )


def find_frequent_phrases(
    docs: DataFrame, counting: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for every frequent word and phrase. The result is materialized.

    ASCII letters are lowercased. Texts are split into segments on punctuation and line breaks, and segments into words
    on spaces and tabs. The words of a phrase are joined by spaces. Overlapping occurrences are all counted. The count
    of the empty phrase is the total number of words in its language.

    Only ``lang`` and the full ``text`` are read. A null language becomes ``und``, and a null text is treated as empty.
    Duplicate rows are counted separately, and empty input produces empty output.
    """
    spark = docs.sparkSession
    timetable = np.full(
        (counting.max_words - 1, 1 << counting.slot_bits), _NEVER_STEP, np.int8
    )
    counters = empty_table(spark, _COUNTER_SCHEMA)
    step = 0
    end_step = counting.shards
    with low_disk_usage(spark):
        folder = Folder(spark, create_scratch_folder(spark, "shards"))
        shards, total_bytes = _write_shards(
            docs, counting.shards, f"{folder.path}/texts"
        )
        parts = max(total_bytes // _PART_SIZE + 1, get_shuffle_partitions(spark))
        while step < end_step:
            timetable_bc = spark.sparkContext.broadcast(timetable)
            new_counts = _scanned(
                shards.filter(F.col("shard") == step % counting.shards),
                step,
                timetable_bc,
                parts,
                counting,
            )
            previous, counters = counters, materialize(
                _merge_counters(counters, new_counts, step, counting), as_table=True
            )
            release(previous)
            timetable_bc.destroy()
            step += 1
            slots = _collect_frequent_slots(
                counters.filter(F.col("start") >= step - counting.shards), counting
            )
            if len(slots := slots[timetable.flat[slots] == _NEVER_STEP]):
                timetable.flat[slots], end_step = step, step + counting.shards
        folder.discard()
    return counters.select(
        "lang", F.explode(F.split("phrases", "\n")).alias("phrase"), "count"
    )


def _write_shards(docs: DataFrame, shards: int, path: str) -> tuple[DataFrame, int]:
    """Write the texts partitioned by ``shard`` so each step reads only one; return them and their total byte size."""
    texts = docs.filter("text != ''").select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        "text",
        F.octet_length("text").alias("size"),
        (F.monotonically_increasing_id() % shards).alias("shard"),
    )
    # One concurrent writer per shard avoids sorting the texts.
    with overridden(
        docs.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(shards + 1)}
    ):
        texts.write.partitionBy("shard").parquet(path)
    sharded_df = docs.sparkSession.read.schema(texts.schema).parquet(path)
    return sharded_df, sharded_df.agg(F.sum("size")).first()[0] or 0


def _scanned(
    shard: DataFrame,
    step: int,
    timetable: Broadcast,
    parts: int,
    counting: PhraseCountConfig,
) -> DataFrame:
    """Count the occurrences in one shard of the phrases active in ``step``, along with their ``start`` step."""

    def count_active_phrases(batch: _WordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.zeros(len(batch.room), np.int8)
        for length, hashes in zip(range(counting.max_words + 1), batch.hashes()):
            positions = np.flatnonzero(
                (batch.room >= length)
                & (starts <= step)
                & (starts > step - counting.shards)
            )
            if len(positions):
                yield batch.counters(
                    positions,
                    length,
                    hashes[positions].view(np.int64) % parts,
                    starts[positions],
                )
            if 0 < length < counting.max_words:
                frequent_since = timetable.value[length - 1].take(
                    _hash_to_slots(hashes, counting)
                )
                starts = np.maximum(frequent_since, np.roll(frequent_since, -1))

    return _map_word_batches(
        shard.select("lang", "text"), count_active_phrases, _COUNTER_SCHEMA
    )


def _merge_counters(
    counters: DataFrame, new_counts: DataFrame, step: int, counting: PhraseCountConfig
) -> DataFrame:
    """Merge the counts from ``step`` into the counters, pruning those that end a full cycle below the threshold."""

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        phrases = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        for batch in _coalesce_batches(batches, _PART_SIZE):
            phrase_lists = pc.split_pattern(batch["phrases"].cast(pa.string()), "\n")
            encoded = pa.concat_arrays(
                [phrases, phrase_lists.flatten()]
            ).dictionary_encode()
            partial_counts = np.append(
                counts, batch["count"].take(phrase_lists.value_parent_indices())
            )
            phrases = encoded.dictionary
            counts = np.zeros(len(encoded.dictionary), np.int64)
            np.add.at(counts, encoded.indices.to_numpy(), partial_counts)
        keep_mask = (counts >= counting.min_count) | (
            key[-1].as_py() > step + 1 - counting.shards
        )
        if keep_mask.any():
            arrays = _group_phrases_by_key(
                pa.table({"count": counts[keep_mask]}), phrases.filter(keep_mask)
            )
            yield pa.record_batch(
                [*(pa.repeat(value, len(arrays[0])) for value in key), *arrays],
                names=columns,
            )

    is_finished = F.col("start") <= step - counting.shards
    columns = new_counts.columns
    active_groups = (
        counters.filter(~is_finished).union(new_counts).groupBy("part", "lang", "start")
    )
    return active_groups.applyInArrow(merge_group, _COUNTER_SCHEMA).union(
        counters.filter(is_finished)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches until they reach ``size`` bytes, so that the running totals are rehashed less often."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= size:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _group_phrases_by_key(keys: pa.Table, phrases: pa.Array) -> list[pa.Array]:
    """Return the columns of the distinct ``keys``, followed by each key's ``phrases`` joined with newlines."""
    groups = keys.append_column("place", [np.arange(len(keys))]).group_by(
        keys.column_names, use_threads=False
    )
    *key_columns, indices = (
        column.combine_chunks()
        for column in groups.aggregate([("place", "list")]).columns
    )
    return [
        *key_columns,
        pc.binary_join(
            pa.ListArray.from_arrays(indices.offsets, phrases.take(indices.values)),
            "\n",
        ),
    ]


def _hash_to_slots(hashes: np.ndarray, counting: PhraseCountConfig) -> np.ndarray:
    return (hashes >> np.uint64(64 - counting.slot_bits)).view(np.int64)


def _collect_frequent_slots(
    counters: DataFrame, counting: PhraseCountConfig
) -> np.ndarray:
    """Return the flat timetable indices of the counters that reached the threshold, collected as a bitmap."""

    def compute_slots(batch: _WordBatch) -> Iterator[pa.RecordBatch]:
        for length, hashes in islice(enumerate(batch.hashes()), 1, counting.max_words):
            slots = _hash_to_slots(hashes[batch.room >= length], counting)
            yield pa.record_batch(
                {"slot": length - 1 << counting.slot_bits | pc.unique(slots).to_numpy()}
            )

    frequent = counters.filter(F.col("count") >= counting.min_count)
    slots = _map_word_batches(
        frequent.select("lang", "phrases"), compute_slots, "slot bigint"
    )
    bitmap = slots.groupBy(F.expr("slot div 64 as word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) as bits")
    )
    word_indices, bits = (column.to_numpy() for column in bitmap.toArrow().columns)
    set_bits = np.flatnonzero(
        np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
    )
    return word_indices[set_bits // 64] * 64 + set_bits % 64


def _map_word_batches(
    texts: DataFrame,
    func: Callable[[_WordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Split (language, text) rows into words and apply ``func`` to them one slice at a time."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch.to_struct_array(), _SLICE_SIZE):
                yield from func(_WordBatch(*batch_slice.flatten()))
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(process_batches, schema)


def _pieces(texts: pa.Array) -> pa.ListArray:
    """Split texts into segments. Translating delimiters to newlines first is many times faster than a regex split."""
    *other_buffers, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_DELIMITERS_TO_NEWLINES))
    translated = pa.Array.from_buffers(
        texts.type, len(texts), [*other_buffers, data], offset=texts.offset
    )
    return pc.split_pattern(translated, "\n")


class _WordBatch:
    """The flattened words of a batch of texts. ``room`` is the maximum length of a phrase starting at each word."""

    def __init__(self, languages: pa.Array, texts: pa.Array):
        segments = _pieces(pc.ascii_lower(texts))
        self._words = split_words(segments.flatten())
        languages = languages.dictionary_encode()
        segment_indices = self._words.owners
        self._names = languages.dictionary
        self._languages = languages.indices.take(
            segments.value_parent_indices()
        ).to_numpy()[segment_indices]
        self._hashes = hash_strings(self._words.vocabulary)[self._words.codes]
        self.room = self._words.bounds[segment_indices + 1] - np.arange(
            len(segment_indices)
        )

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield the n-gram hashes at every position for n = 0, 1, 2, ..., each seeded with the language hash."""
        hashes = hash_strings(self._names)[self._languages]
        next_word_hashes = self._hashes
        while True:
            yield hashes
            hashes = mixed(hashes, next_word_hashes)
            next_word_hashes = np.roll(next_word_hashes, -1)

    def counters(
        self, positions: np.ndarray, length: int, parts: np.ndarray, starts: np.ndarray
    ) -> pa.RecordBatch:
        """Count the phrases of ``length`` words at ``positions``. Only distinct phrases are decoded to strings."""
        keys = {"part": parts, "lang": self._languages[positions], "start": starts}
        word_codes = {
            f"word_{offset}": self._words.codes[positions + offset]
            for offset in range(length)
        }
        counts = (
            pa.table(keys | word_codes)
            .group_by([*keys, *word_codes], use_threads=False)
            .aggregate([([], "count_all")])
        )
        words = [
            self._words.vocabulary.take(counts[name].combine_chunks())
            for name in word_codes
        ]
        phrases = pc.binary_join_element_wise(
            *words or [pa.repeat("", len(counts))], " "
        )
        part, language, *rest = _group_phrases_by_key(
            counts.drop_columns(list(word_codes)), phrases
        )
        return pa.record_batch(
            [part, self._names.take(language), *rest], names=[*keys, "count", "phrases"]
        )
