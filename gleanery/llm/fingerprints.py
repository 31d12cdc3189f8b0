"""FracMinHash fingerprints: the shingle hashes of a text that fall in a fixed lowest fraction of the hash range.

Unlike a fixed-size sketch, the fingerprint grows with the text, and the same shingles are sampled from every text.
This supports containment queries, such as finding a paragraph in a book, and merging fingerprints by union (Irber et
al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Everything here is a Spark SQL
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once


@dataclass(frozen=True)
class ScaledSketch:
    """Samples one in ``scale`` of the distinct shingles of ``width`` lowercased words.

    A fingerprint holds the sampled ``hashes`` in ascending order, which may be empty for a very short text. To
    distinguish such texts, it also holds the minimum hash as ``lowest``, whether sampled or not. Fingerprints are only
    comparable if they were built with the same sketch parameters.
    """

    scale: int = 8
    width: int = 5

    @property
    def threshold(self) -> int:
        """The largest hash value that is sampled."""
        return 2**64 // self.scale - 2**63 - 1

    def of(self, text: Column) -> Column:
        """Fingerprint a full text. Fewer than ``width`` words form one shingle; a null or blank text has none."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        return bind_once(bind_once(words, self._shingle_hashes), self._retained)

    def merged(self, *fingerprints: Column) -> Column:
        """Merge fingerprints into the fingerprint of the union of their texts' shingles."""
        hash_arrays = (
            hashes
            for fingerprint in fingerprints
            for hashes in (fingerprint["hashes"], F.array(fingerprint["lowest"]))
        )
        return bind_once(F.concat(*hash_arrays), self._retained)

    def shingles(self, fingerprint: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        return F.size(fingerprint["hashes"]).cast("long") * self.scale

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard index, from 0 to 1. If neither has sampled hashes, it is 1 when ``lowest`` matches."""

        def jaccard(intersection_size: Column) -> Column:
            similarity = F.try_divide(
                intersection_size,
                F.size(left["hashes"]) + F.size(right["hashes"]) - intersection_size,
            )
            return F.coalesce(
                similarity, left["lowest"].eqNullSafe(right["lowest"]).cast("double")
            )

        return bind_once(
            F.size(F.array_intersect(left["hashes"], right["hashes"])), jaccard
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles in ``reference``; null if ``query`` has no sampled hashes."""
        return F.try_divide(
            F.size(F.array_intersect(query["hashes"], reference["hashes"])),
            F.size(query["hashes"]),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        num_shingles = F.least(
            F.size(words), F.greatest(F.size(words) - self.width + 1, F.lit(1))
        )
        return F.transform(
            F.array_repeat(F.lit(0), num_shingles),
            lambda _, start: F.xxhash64(
                *(F.get(words, start + offset) for offset in range(self.width))
            ),
        )

    def _retained(self, hashes: Column) -> Column:
        sampled_hashes = F.sort_array(
            F.array_distinct(F.filter(hashes, lambda value: value <= self.threshold))
        )
        return F.struct(
            sampled_hashes.alias("hashes"), F.array_min(hashes).alias("lowest")
        )


def with_fingerprints(
    docs: DataFrame,
    sketch: ScaledSketch = ScaledSketch(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``output_col``, row by row and without a shuffle.

    Identical texts get identical fingerprints, regardless of other columns. An existing ``output_col`` is replaced,
    and empty input gives empty output.
    """
    return docs.withColumn(output_col, sketch.of(F.col(text_col)))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Serialise a fingerprint as 16 hex digits per hash, ``lowest`` first, for stores without array types."""
    hashes = F.array_prepend(fingerprint["hashes"], fingerprint["lowest"])
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
