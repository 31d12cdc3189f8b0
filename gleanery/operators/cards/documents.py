"""Assemble the page text of study documents into full documents, paragraphs and prompts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.binding import with_columns_no_pushdown
from gleanery.functions.text import fill_template, trim, word_count
from gleanery.sources.scratch import materialize

_BLANK_LINE_PATTERN = r"(?U)\n\s*\n"
_BLOCK_KEYS = ["doc_id", "block", "path"]


def _group_pages_into_blocks(pages: DataFrame, block_bits: int) -> DataFrame:
    """Group each document into blocks of up to ``2^block_bits`` pages. Every non-empty page ends with a newline."""
    blocks = pages.groupBy(
        "doc_id", F.shiftright("page_no", block_bits).alias("block")
    ).agg(
        F.min_by("path", "page_no").alias("path"),
        F.sort_array(F.collect_set(F.struct("page_no", "text"))).alias("all_pages"),
    )
    with_texts = blocks.withColumn(
        "texts", F.expr("filter(all_pages.text, text -> text != '')")
    )
    count_exprs = ["size(all_pages) as pages", "size(texts) as text_pages"]
    return with_texts.selectExpr(
        *_BLOCK_KEYS, *count_exprs, r"array_join(array_append(texts, ''), '\n') as text"
    )


def _concat_in_block_order(text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("block", text_col)))[text_col], ""
    )


def assemble_documents(pages: DataFrame, block_bits: int = 8) -> DataFrame:
    """Concatenate each document's text in page order. Only the final result has to fit in a single row."""
    return (
        _group_pages_into_blocks(pages, block_bits)
        .groupBy("doc_id")
        .agg(
            F.min_by("path", "block").alias("path"),
            F.sum("pages").cast("int").alias("pages"),
            F.sum("text_pages").cast("int").alias("text_pages"),
            _concat_in_block_order("text").alias("text"),
        )
    )


def split_paragraphs(
    pages: DataFrame, min_words: int = 11, block_bits: int = 8
) -> DataFrame:
    """Split documents on blank lines into paragraphs of at least ``min_words`` words, numbered per document.

    Full documents are never assembled. Each block of pages is split locally, and only its first and last segments,
    which may continue in an adjacent block, are shuffled and merged. Each merged boundary paragraph (a ``seam``) is
    followed by the inner paragraphs of the block in which it ends.
    """
    # Prepend a newline to represent the one that ends the previous block; it is stripped from `head` below.
    segments = F.split(F.concat(F.lit("\n"), "text"), _BLANK_LINE_PATTERN)
    inner = _filter_by_min_words(
        F.expr("slice(pieces, 2, greatest(size(pieces) - 2, 0))"), min_words
    )
    blocks = materialize(
        with_columns_no_pushdown(
            _group_pages_into_blocks(pages, block_bits), pieces=segments
        ).select(
            *_BLOCK_KEYS,
            inner.alias("inner"),
            F.expr("size(pieces) > 1 as breaks"),
            F.expr("substr(pieces[0], 2) as head"),
            F.expr("if(size(pieces) > 1, element_at(pieces, -1), '') as tail"),
        )
    )
    joined = _merge_boundary_paragraphs(blocks, min_words).join(
        blocks.select("doc_id", "block", "inner"), ["doc_id", "block"], "left"
    )
    exploded = joined.selectExpr(
        "doc_id",
        "path",
        "before",
        "total",
        "posexplode(concat(sewn, nvl(inner, array())))",
    )
    return exploded.selectExpr(
        "doc_id",
        "int(before + pos + 1) as para_no",
        "col.words",
        "col.text",
        "path",
        "int(total) as paragraphs_total",
    )


def _merge_boundary_paragraphs(blocks: DataFrame, min_words: int) -> DataFrame:
    """Merge paragraph fragments across block boundaries.

    Each row has the ``block`` in which the paragraph ends, the number of paragraphs ``before`` it and the document's
    ``total`` paragraph count.
    """
    block_window = Window.partitionBy("doc_id").orderBy("block")
    boundaries = blocks.withColumn("inner", F.size("inner")).withColumns(
        {
            "after": F.count_if("breaks").over(block_window),
            "path": F.first("path").over(block_window),
        }
    )
    fragments = boundaries.selectExpr(
        *_BLOCK_KEYS,
        """stack(2, after - int(breaks), head, if(breaks, block, null), inner,
                    after, tail, null, 0) as (seam, fragment, ends_in, followers)""",
    )
    merged = fragments.groupBy("doc_id", "path", "seam").agg(
        _filter_by_min_words(
            F.array(_concat_in_block_order("fragment")), min_words
        ).alias("sewn"),
        F.max("ends_in").alias("block"),
        F.sum("followers").alias("followers"),
    )
    count = F.expr("size(sewn) + followers")
    doc_window = Window.partitionBy("doc_id")
    return merged.withColumns(
        {
            "before": F.sum(count).over(doc_window.orderBy("seam")) - count,
            "total": F.sum(count).over(doc_window),
        }
    )


def _filter_by_min_words(segments: Column, min_words: int) -> Column:
    def to_paragraph(segment: Column) -> Column:
        text = F.replace(trim(segment), F.lit("\n"), F.lit(" "))
        return F.struct(word_count(segment).alias("words"), text.alias("text"))

    return F.filter(
        F.transform(segments, to_paragraph),
        lambda paragraph: paragraph["words"] >= min_words,
    )


def limit_paragraphs(paragraphs: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` paragraphs per document for a cheap trial run, or all if ``limit`` is not positive."""
    return paragraphs.filter(F.col("para_no") <= limit) if limit > 0 else paragraphs


def render_prompts(paragraphs: DataFrame, template: str) -> DataFrame:
    return paragraphs.withColumn("prompt", fill_template(template, F.col("text")))
