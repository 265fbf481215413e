"""Connected components of a link table, as alternating star contractions.

Every round rewires the links so that each node points at a smaller node it can
reach, until all nodes of a component point at its smallest member.  Links stay
in shared work tables; the driver only compares a count and a checksum.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.storage import stored


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Rows ``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node id reachable, the node itself included.
    Self links, repeated links and links with a null end add nothing; an empty
    link table gives an empty result.
    """
    ends = links.select(F.col(first).cast("long").alias("a"), F.col(second).cast("long").alias("b"))
    edges = stored(ends.where("a <> b")
                   .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    # At the end every link runs from a member to the root of its component.
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    around = edges.unionByName(edges.select(F.col("component").alias("node"),
                                            F.col("node").alias("component")))
    smallest = around.groupBy("node").agg(F.min("component").alias("least"))
    return (around.join(smallest, "node").where("component > node")
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = (edges.join(smallest, "node").where("component <> least")
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return moved.unionByName(smallest.withColumnRenamed("least", "component")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def merge_labels(labels: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Join the groups of linked positions; each group is named by its smallest position.

    ``labels[i]`` names the group of position ``i`` and is itself a position of
    that group.  Serves one task's share of links inside an operator.
    """
    while True:
        a, b = labels[first], labels[second]
        apart = a != b
        if not apart.any():
            return labels
        first, second, a, b = first[apart], second[apart], a[apart], b[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            nearer = labels[labels]
            if np.array_equal(nearer, labels):
                break
            labels = nearer
