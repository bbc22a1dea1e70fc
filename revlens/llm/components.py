"""Connected components: inside one task with numpy, and across a cluster with DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]`` for every i; a set is named by its smallest index.

    ``parent`` maps each index to its set's name and is returned updated.
    """
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One round over undirected edges (a > b): hang neighbours on the smallest node around them.

    ``larger``: every node hangs its larger neighbours on the smallest of all its neighbours and
    itself. Otherwise it hangs itself and its smaller neighbours on the smallest of those.
    """
    if larger:
        seen = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = seen.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = (edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least.select("a", F.col("m").alias("b"))))
    return hung.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the long-typed edges ``(a, b)``.

    The component is the smallest node reachable. Alternates large-star and small-star rounds
    until the edges are stars around those smallest nodes. The number of rounds grows with the
    logarithm of the longest chain. Nodes without an edge do not appear.
    """
    def mark(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = mark(edges)
    while before[0]:
        edges = stored(_stars(_stars(edges, True), False), "edges")
        after = mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
