"""Near-duplicate clustering based on the exact Jaccard similarity of word shingles.

Each of three stages reduces the input to the next. Documents with identical shingle sets are deduplicated. A prefix
filter then drops sets that have too many unique shingles to match any other set. The remaining candidates go through
the similarity join in ``token_groups``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.frames import nest_input_columns, low_disk_usage
from gleanery.llm.links import find_connected_components
from gleanery.llm.shingles import with_shingles
from gleanery.llm.token_groups import TOKENS_PER_GROUP, jaccard_self_join
from gleanery.operators.joins import lookup_join
from gleanery.sources.scratch import materialize, release

# Extra prefix length for the prefix filter, in percent of the set size, beyond the share by which matches may differ.
# It does not affect the result. It must exceed the share of common phrases that any text shares with a large corpus.
_PREFIX_MARGIN = 10


@dataclass(frozen=True)
class JaccardConfig:
    """Two texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    ``group_tokens`` is the approximate number of tokens per join group. It does not affect the result.
    """

    width: int = 5
    percent: int = 80
    group_tokens: int = TOKENS_PER_GROUP

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must lie in 1 to 100 percent"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own, and ``n_links`` is
    the number of other rows it is directly linked to. The similarity threshold is inclusive. Only ``doc_id`` and
    ``text`` are read, in two scans, and texts are compared in full.

    Null or blank texts have no shingles and no links. Repeated rows are treated like any other duplicates. Rows with a
    null ``doc_id`` cannot be identified, so they have no links and a null component. Empty input produces empty output.
    """
    docs = docs.select("doc_id", "text")
    with low_disk_usage(docs.sparkSession):
        prefixes = with_shingles(
            docs, config.width, (100 - config.percent + _PREFIX_MARGIN) / 100
        ).drop("text")
        df = materialize(
            prefixes.withColumn("row_id", F.monotonically_increasing_id()),
            as_table=True,
        )
        df = df.withColumn(
            "digest", F.expr("if(size > 0 and doc_id is not null, digest, null)")
        )
        sets = materialize(_deduplicate_sets(df), as_table=True)
        candidates = materialize(
            _apply_prefix_filter(sets, config.percent), as_table=True
        )
        full_sets = materialize(
            _recompute_full_shingles(docs, candidates, config.width), as_table=True
        )
        links = materialize(
            jaccard_self_join(full_sets, config.percent, config.group_tokens),
            as_table=True,
        )
        release(candidates, full_sets)
        clusters = find_connected_components(
            sets.selectExpr("set_id as node", "digest", "copies", "doc_id as first_id"),
            links,
        )
        clustered_df = lookup_join(
            df.drop("tokens"), clusters, ["digest"], "row_id", "left"
        )
        release(sets, links)
    return clustered_df.selectExpr(
        "doc_id",
        "size as n_shingles",
        "nvl(component_id, doc_id) as component_id",
        "nvl(n_links, 0) as n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_near_duplicates`` cluster, with all its columns.

    If several rows share a ``doc_id``, only the one whose text sorts first is kept. Rows with a null ``doc_id`` are all
    kept, as are texts without words.
    """
    canonical_ids = (
        cluster_near_duplicates(docs, config)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    df = nest_input_columns(docs, "doc_id")
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduped = (
        df.join(canonical_ids.hint("merge"), "doc_id", "left_semi")
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return deduped.select("row.*").union(docs.filter("doc_id is null"))


def _deduplicate_sets(df: DataFrame) -> DataFrame:
    return (
        df.filter("digest is not null")
        .groupBy("digest", "size", "tokens")
        .agg(
            F.min("row_id").alias("set_id"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )


def _apply_prefix_filter(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Keep the sets whose prefix (their smallest tokens) shares enough tokens with the prefixes of other sets.

    If two sets share ``n`` tokens, the smallest ``k`` of these are among the smallest ``size - n + k`` tokens of each
    set. So the prefixes of two linked sets both contain either the whole intersection or at least as many of its
    tokens as the margin of the larger set.
    """
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("sets"), F.min("set_id").alias("set_id")
    )
    unique_counts = (
        token_counts.filter("sets = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )
    stats = (
        sets.withColumn("listed", F.size("tokens"))
        .drop("tokens")
        .join(unique_counts.hint("merge"), "set_id", "left")
    )
    candidates = stats.filter(
        f"100 * (bigint(listed) - nvl(unshared, 0)) >= {min(_PREFIX_MARGIN, threshold_percent)} * size"
    )
    return candidates.selectExpr("set_id", "doc_id", "copies", "digest as wanted")


def _recompute_full_shingles(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute full shingle sets for the few candidates, since shingles take more space to store than their text."""
    shingled = with_shingles(
        docs.join(candidates.hint("merge"), "doc_id"), width
    ).filter("digest = wanted")
    return (
        shingled.select("doc_id", "set_id", "size", "copies", "tokens")
        .distinct()
        .drop("doc_id")
    )
