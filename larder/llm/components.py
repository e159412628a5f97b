"""Connected components: in one task with numpy, and over all tasks with DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] for every i. `parent` points every index at the smallest
    index of its set, before and after the call."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = ra[apart], rb[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent[:] = up


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of `edges` (columns a and b, long): component is the
    smallest node that can be reached.

    Alternates two steps until the edges are stars around their component's smallest node: link
    every larger neighbour of a node to the node's smallest neighbour, then every smaller one.
    The number of rows never exceeds the number of edges, no node's neighbours are gathered in
    one place, and each round is stored, so it survives lost executors. An edge from a node to
    itself makes the node a component of its own; null ends are ignored."""
    nodes = edges.filter("a IS NOT NULL AND b IS NOT NULL")
    links = stored(
        nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    selfs = links.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = links.filter("a > b")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), name)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.union(centres).union(selfs).groupBy("node").agg(F.min("component").alias("component"))


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Replace each node's links to its larger (or smaller) neighbours by links from these to
    the node's smallest neighbour."""
    if larger:
        ends = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.a", "e.b")
    return moved.filter("a > b").distinct()
