"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer edges with the same components: each node but the smallest of its component,
    linked to that smallest one. Linear in the nodes, however many edges came in."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a bigint, b bigint).

    ``component`` is the smallest node that can be reached. Works by alternating star
    contraction: every node hangs its larger neighbours, then its smaller ones, on the
    smallest node next to it, until each component is one star. The number of rounds
    grows with the logarithm of the longest chain, and the edges never grow in number.
    """
    spark = edges.sparkSession
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    seen = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                         F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("e"))
                 .select(F.col("e.b").alias("a"), F.col("e.low").alias("b")))
        stars = stored(small.where("a <> b").distinct(), "edges")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
