"""Distributed and in-memory connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from loanstrata.llm.scratch import ScratchDir
from loanstrata.operators.skew import HotKeys, lookup_join


def local_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the connected component of each node from 0 to ``size - 1``."""
    roots = np.arange(size)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def component_roots(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Reduce edges from ``item`` to a smaller ``root`` to one edge per item, pointing to its component's minimum.

    Each iteration links every item to its grandparent and moves its other edges to its parent, as in the
    large-star and small-star steps of Kiveris et al. (2014). Path lengths halve and the edge count never grows.
    """
    edges = scratch.store(edges.select("item", "root").distinct())
    while True:
        parents = scratch.store(
            edges.groupBy("item").agg(F.min("root").alias("parent"))
        )
        grandparents = parents.toDF("root", "grandparent")
        joined = lookup_join(edges, parents, HotKeys(edges, "item"), "root")
        joined = lookup_join(
            joined, grandparents, HotKeys(edges, "root"), "item", "left"
        )
        src = when(col("root") == col("parent"), col("item")).otherwise(col("parent"))
        dst = coalesce("grandparent", "root")
        changed = (src != col("item")) | (dst != col("root"))
        next_edges = joined.filter(src != dst).select(
            greatest(src, dst).alias("item"),
            least(src, dst).alias("root"),
            changed.alias("moved"),
        )
        edges = scratch.store(
            next_edges.groupBy("item", "root").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
