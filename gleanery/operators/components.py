"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import lookup_join, materialize_with_stats
from gleanery.sources.scratch import materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with ``root``, the minimum node in its component.

    ``edges`` has the columns ``a`` and ``b``. Links are directed from the larger node to the smaller one and are
    repeatedly redirected to smaller nodes until the graph is a forest of stars, following Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The link count never grows, and each iteration roughly halves path
    lengths.
    """
    links = edges.filter("a != b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as root"
    )
    links, changed_count = materialize_with_metrics(links, F.count("*"))
    while changed_count:
        previous_links = links
        links, changed_count = materialize_with_metrics(
            _relink_to_min_neighbor(previous_links), F.count_if("moved"), as_table=True
        )
        release(previous_links)
    return links.select("node", "root").unionByName(
        links.selectExpr("root as node", "root").distinct()
    )


def _relink_to_min_neighbor(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum, or to that node's own minimum neighbour, if any."""
    min_neighbors = materialize_with_stats(
        links.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    next_hops = min_neighbors.select_expr("node as lowest", "lowest as onward")
    joined_df = lookup_join(
        lookup_join(links, min_neighbors, ["node"], "root"),
        next_hops,
        ["lowest"],
        "node",
        "left",
    )
    relinked_df = joined_df.selectExpr(
        "if(root = lowest, node, root) as node",
        "nvl(onward, lowest) as root",
        "nvl(onward, lowest) != root as moved",
    )
    return relinked_df.groupBy("node", "root").agg(F.bool_or("moved").alias("moved"))
