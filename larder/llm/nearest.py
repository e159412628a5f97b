"""Approximate nearest neighbours by collision counting (query-aware hashing).

Each hash is a single projection, kept as a sorted array. A query looks at the window around its
own value in every array and counts how often each vector falls in; windows grow (virtual
rehashing) until enough vectors collide often, and these are verified with exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score double"
# A vector is verified once it collides with the query in this share of the arrays.
AGREEING = 0.85
# Half the width of the first windows, in standard deviations, and the factor by which they grow.
START, GROWTH = 1.2, 1.1


def usable(vector: str) -> Column:
    """Vectors that take part: not null, not zero, without null or non-finite components."""
    value = F.col(vector)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return value.isNotNull() & ~F.exists(value, bad) & F.exists(value, lambda x: x != 0)


class SortedProjections:
    """The sorted arrays of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        # one more coordinate gives all vectors one length, so that the nearest vector is the one
        # with the largest inner product
        self.radius = norms.max()
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))]) / self.radius
        size = lifted.shape[1]
        self.axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
        values = lifted @ self.axes
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(values, self.order.T, axis=0).T.copy()

    def nearest(self, queries: np.ndarray, wanted: int, share: float, together: int = 256) -> Iterator[np.ndarray]:
        """For each query, at least 16 times `wanted` vectors and about `share` of the block: those that
        collide in AGREEING of the arrays, once the windows are wide enough to give so many."""
        count = len(self.vectors)
        target = min(count, max(16 * wanted, int(share * count)))
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        values = np.column_stack([queries / lengths, np.zeros(len(queries))]) @ self.axes
        for at in range(0, len(values), together):
            yield from self._grow(values[at : at + together], target)

    def _grow(self, values: np.ndarray, target: int) -> list[np.ndarray]:
        """Widen the windows of each query until `target` vectors collide often enough."""
        hashes, count = self.sorted.shape
        allowed, width = hashes - int(np.ceil(AGREEING * hashes)), START / np.sqrt(hashes)
        # in how many arrays a vector lies outside the window
        misses, windows = np.empty((len(values), count), np.int32), self._windows(values, width)
        for query, (lows, highs) in enumerate(windows):
            outside = [part for order, low, high in zip(self.order, lows, highs, strict=True) for part in (order[:low], order[high:])]
            misses[query] = np.bincount(np.concatenate(outside), minlength=count)
        growing = np.arange(len(values))
        # windows of twice the unit length hold every vector
        while len(growing := growing[(misses[growing] <= allowed).sum(1) < target]) and width <= 2:
            width *= GROWTH
            wider = self._windows(values[growing], width)
            for query, (lows, highs) in zip(growing, wider, strict=True):
                old = windows[query]
                added = [part for order, a, b, c, d in zip(self.order, lows, old[0], old[1], highs, strict=True) for part in (order[a:b], order[c:d])]
                misses[query] -= np.bincount(np.concatenate(added), minlength=count)
            windows[growing] = wider
        return [np.flatnonzero(row <= allowed) for row in misses]

    def _windows(self, values: np.ndarray, width: float) -> np.ndarray:
        """The first place and the end of each query's window in every array (query, 2, array)."""
        return np.stack([np.searchsorted(line, (own - width, own + width)) for line, own in zip(self.sorted, values.T, strict=True)]).transpose(2, 1, 0).copy()


def _search(wanted: int, share: float):
    def block(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("vec_id")
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
        asked, out = np.stack(queries["vector"].to_numpy()).astype(float), []
        for query, vector, near in zip(queries["vec_id"], asked, SortedProjections(vectors).nearest(asked, wanted + 1, share), strict=True):
            near = near[ids[near] != query]
            scores = vectors[near] @ vector
            if len(near) > wanted:
                least = np.partition(scores, len(near) - wanted)[len(near) - wanted]
                near, scores = near[scores >= least], scores[scores >= least]
            best = np.lexsort((ids[near], -scores))[:wanted]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(out)

    return block


def search(queries: DataFrame, vectors: DataFrame, key: str, vector: str, wanted: int = 20, share: float = 0.2, block: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the `wanted` vectors found with the
    largest inner product, itself left out; ties go to the smaller key.

    Vectors are indexed in blocks of about `block` rows, and queries are cut into blocks as well;
    each pair of blocks is one task, so neither side has to fit one place. `share` of each block is
    verified, which trades time for recall. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do null keys and vectors of another length than most. Repeated
    rows are separate neighbours; an empty table gives an empty result."""
    clean = lambda df: df.filter(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    vectors, queries = clean(vectors), clean(queries)
    sizes = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, count = sizes or (0, 0)
    asked = queries.count()
    vectors, queries = (df.filter(F.size("vector") == length) for df in (vectors, queries))
    parts, query_parts = max(1, -(-count // block)), max(1, -(-asked // block))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", part(query_parts).alias("query_part"), every(parts).alias("part"))
    right = vectors.select("*", every(query_parts).alias("query_part"), part(parts).alias("part"))
    pair = ["part", "query_part"]
    tasks = min(parts * query_parts, 10 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    near = left.repartition(tasks, *pair).groupBy(*pair).cogroup(right.repartition(tasks, *pair).groupBy(*pair)).applyInPandas(_search(wanted, share), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
