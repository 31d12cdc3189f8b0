"""Connected components of linked rows, computed without materializing one row per link.

A similarity join aggregates its links into (``node``, ``anchor``, ``links``) rows. A node represents all duplicates of
one value and may appear in several rows. Its ``links`` values sum to the total number of copies of all other nodes it
is linked to, and the ``node`` to ``anchor`` edges have the same connectivity as the full link graph.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.components import connected_components
from gleanery.operators.joins import lookup_join
from gleanery.sources.scratch import materialize

LINK_SUM_COLUMNS = ("node", "anchor", "links")
LINK_SUMS_SCHEMA = ", ".join(f"{name} bigint" for name in LINK_SUM_COLUMNS)


def find_connected_components(nodes: DataFrame, link_sums: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` per ``digest`` for nodes that have a duplicate or a link.

    ``nodes`` has the columns ``node``, ``digest``, ``copies`` and ``first_id``, the smallest id among the copies. Each
    component is identified by its smallest id. Both inputs should be materialized.
    """
    roots = connected_components(
        link_sums.selectExpr("node as a", "anchor as b").distinct()
    )
    linked_nodes = materialize(
        nodes.join(roots, "node", "left")
        .join(
            link_sums.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "digest",
            "first_id",
            "nvl(root, node) as root",
            "copies - 1 + nvl(links, 0) as n_links",
        )
        .filter("n_links > 0"),
        as_table=True,
    )
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(linked_nodes, component_ids, ["root"], "digest").select(
        "digest", "component_id", "n_links"
    )


def anchors(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest node reachable from each row and each column of an adjacency matrix, by label propagation."""
    while True:
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, row_labels[:, None]).min(axis=1)
        )
        new_col_labels = np.minimum(
            col_labels,
            np.where(adjacency, new_row_labels[:, None], col_labels).min(axis=0),
        )
        if np.array_equal(new_col_labels, col_labels):
            return new_row_labels, new_col_labels
        row_labels = new_row_labels
        col_labels = new_col_labels
