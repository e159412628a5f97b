"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random direction; vectors close
to a split go to both sides (spill overlap). Vectors are compared within leaves only, and links
from all trees are verified and united.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components, unite
from larder.llm.nearest import usable
from larder.llm.storage import stored

LINKS = "node long, root long, links long"


class Tree:
    """Random directions and thresholds, fitted on a sample down to 2^depth leaves."""

    def __init__(self, sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator):
        self.depth, self.spill = depth, spill
        self.directions = rng.standard_normal(((1 << depth) - 1, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.thresholds = np.zeros(len(self.directions))
        self._fit(sample, 0)

    def _fit(self, sample: np.ndarray, node: int) -> None:
        if node >= len(self.directions):
            return
        values = sample @ self.directions[node]
        self.thresholds[node] = middle = np.median(values) if len(values) else 0.0
        self._fit(sample[values <= middle], 2 * node + 1)
        self._fit(sample[values > middle], 2 * node + 2)

    def leaves(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows in it); a row is in every leaf that its spilled splits reach."""
        front = [(0, np.arange(len(vectors)))]
        while front:
            node, rows = front.pop()
            if node >= len(self.directions):
                yield node - len(self.directions), rows
            elif len(rows):
                apart = vectors[rows] @ self.directions[node] - self.thresholds[node]
                front += [(2 * node + 1, rows[apart <= self.spill]), (2 * node + 2, rows[apart > -self.spill])]


def _route(trees: list[Tree]):
    @F.pandas_udf("array<int>")
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[list[int]] = [[] for _ in range(len(batch))]
            if len(batch):
                vectors = np.stack(batch.to_numpy())
                for number, tree in enumerate(trees):
                    for leaf, rows in tree.leaves(vectors):
                        for row in rows:
                            found[row].append((number << tree.depth) + leaf)
            yield pd.Series(found)

    return leaves


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of two padded leaf tables, the smallest leaf in both."""
    same = (a[:, :, None] == b[:, None, :]).any(2) & (a >= 0)
    return np.where(same, a, np.iinfo(a.dtype).max).min(1)


def _compare(least: float):
    def leaf(rows: pd.DataFrame) -> pd.DataFrame:
        """The links found between two parts of one leaf (or inside one part).

        A pair that shares several leaves counts in the smallest of them alone. Returns per row
        how many vectors it is linked to, and a root of the rows that these links join."""
        rows = rows.sort_values(["part", "node"]).reset_index(drop=True)
        here, low, high = (int(rows[c][0]) for c in ("leaf", "low", "high"))
        vectors, copies = np.stack(rows["vector"].to_numpy()), rows["copies"].to_numpy()
        width = rows["leaves"].map(len).max()
        leaves = np.stack([np.pad(x, (0, width - len(x)), constant_values=-1) for x in rows["leaves"]])
        nodes, parts = rows["node"].to_numpy(), rows["part"].to_numpy()
        left, right = np.flatnonzero(parts == low), np.flatnonzero(parts == high)
        parent, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        step = max(1, (1 << 20) // max(1, len(right)))
        for at in range(0, len(left), step):
            i, j = np.nonzero(vectors[left[at : at + step]] @ vectors[right].T >= least)
            i, j = left[i + at], right[j]
            i, j = (x[i < j] for x in (i, j)) if low == high else (i, j)
            for cut in range(0, len(i), 1 << 16):
                a, b = i[cut : cut + (1 << 16)], j[cut : cut + (1 << 16)]
                first = _first_shared(leaves[a], leaves[b]) == here
                a, b = a[first], b[first]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                unite(parent, a, b)
        # the smallest node of each set, not the first row
        root = nodes.copy()
        np.minimum.at(root, parent, nodes)
        held = links > 0
        return pd.DataFrame({"node": nodes[held], "root": root[parent[held]], "links": links[held]})

    return leaf


def near_duplicates(
    rows: DataFrame, key: str, vector: str, label: str, least: float = 0.98, trees: int = 4, leaf: int = 256, part: int = 4096, sample: int = 32768, seed: int = 3
) -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    n_links counts the other rows with the same label found at a cosine of at least `least`;
    component_id is the smallest key reachable over such links; kept marks the row that stays.
    Equal vectors of a label are compared once and counted as often as they occur.

    Vectors that are null, zero, or hold null or non-finite components, and rows without label,
    link with nothing, nor do vectors of another length than most. Keys identify rows: rows with
    equal keys count as one vector each, but share a component. An empty table gives an empty
    result, and other columns are ignored.

    Trees are fitted on about `sample` rows and split until a leaf holds about `leaf` rows, or the
    sample is used up. A leaf of one label with more than `part` rows is compared part by part, so
    no leaf has to fit a task."""
    given = rows.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("raw"))
    good = usable("raw") & F.col("label").isNotNull() & F.col("key").isNotNull()
    sizes = given.filter(good).groupBy(F.size("raw").alias("length")).count().orderBy(F.desc("count"), "length").first()
    alone = [F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept")]
    if sizes is None:
        return given.select(*alone)
    good = F.coalesce(good & (F.size("raw") == sizes["length"]), F.lit(False))
    # two hashes, 96 bits in all, stand for a vector; the label is compared as it is
    prints = [F.xxhash64("raw").alias("print"), F.hash("raw").alias("check")]
    same = ["label", "print", "check"]
    marked = given.filter(good).select("key", "label", *prints, "raw")
    classes = stored(marked.groupBy(*same).agg(F.min("key").alias("node"), F.count("*").alias("copies"), F.first("raw").alias("raw")), "vector-classes")

    largest = F.array_max(F.transform("raw", F.abs))
    scaled = F.transform("raw", lambda x: x / largest)
    unit = classes.select("label", "node", "copies", scaled.alias("scaled"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    unit = unit.select("label", "node", "copies", F.transform("scaled", lambda x: x / length).alias("vector"))
    count = classes.count()
    places = 1_000_000
    chosen = unit.filter(F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(places)) < -(-places * sample // count)).select("node", "vector")
    points = np.array([r["vector"] for r in sorted(chosen.collect())]).reshape(-1, sizes["length"])
    depth = max(0, math.ceil(math.log2(max(1, min(count / leaf, len(points) / 16)))))
    # twice the typical distance, along a random direction, of two vectors that just count
    spill = math.sqrt(2 - 2 * least) / math.sqrt(sizes["length"])
    rng = np.random.default_rng(seed)
    forest = [Tree(points, depth, spill, rng) for _ in range(trees)]

    routed = stored(unit.withColumn("leaves", _route(forest)("vector")), "vector-leaves")
    spread = routed.select("*", F.explode("leaves").alias("leaf"))
    groups = ["label", "leaf"]
    crowds = routed.select("label", F.explode("leaves").alias("leaf")).groupBy(*groups).agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    spread = spread.join(crowds, groups).withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    spread = spread.select("node", "vector", "copies", "leaves", *groups, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = [*groups, "low", "high"]
    found = stored(spread.repartition(tasks, *pair).groupBy(*pair).applyInPandas(_compare(least), LINKS), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), "vector-components")
    named = classes.drop("raw").join(links, "node", "left").join(components, "node", "left")
    named = named.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = marked.drop("raw").join(named, same).select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
    return linked.union(given.filter(~good).select(*alone))
