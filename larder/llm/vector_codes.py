"""Vectors compressed to short codes: each part of a vector becomes the number of its nearest entry in
that part's codebook.

Codebooks are fitted in rounds (assign every part to its nearest entry, move each entry to the mean
of its parts) with metric trees, so that most parts are assigned without being looked at. Each block
of vectors gets a tree per part. Trees grow from the middle: anchors gather the points nearest to
them, anchors join in pairs up to one ball, and large anchors are divided the same way. A ball keeps
the sum and count of its points. An assignment walks down from the top with a list of the entries
that may still own a point; a ball drops entries that are farther than another from all of it, and
once a single one is left, its sum and count go to that entry as a whole.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored

# Components beyond +-65,536 count as that, so that squared distances stay exact integers.
LARGEST = 1 << 24


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1))


class Ball:
    """Points of a tree below one node: the places of its points, or two balls that make it up."""

    def __init__(self, points: np.ndarray, copies: np.ndarray, places: np.ndarray | None, halves: tuple[Ball, Ball] | None = None):
        self.places, self.halves = places, halves
        if halves:
            self.total, self.count = halves[0].total + halves[1].total, halves[0].count + halves[1].count
        else:
            self.total, self.count = (points[places] * copies[places, None]).sum(0), int(copies[places].sum())
        self.center = self.total / self.count
        if halves:
            self.radius = max(_distances(self.center, h.center) + h.radius for h in halves)
        else:
            self.radius = _distances(self.center, points[places]).max()


def grow(points: np.ndarray, copies: np.ndarray, places: np.ndarray, leaf: int) -> Ball:
    """A tree of balls over different points, built from about the square root of their number."""
    if len(places) <= leaf:
        return Ball(points, copies, places)
    own = points[places].astype(float)
    anchors, owner = own[:1], np.zeros(len(own), np.int64)
    far = _distances(own, own[0])
    for new in range(1, math.isqrt(len(own)) + 1):
        # the point farthest from its anchor is the next anchor; points nearer than half way stay
        anchor = own[far.argmax()]
        near = np.flatnonzero(far > _distances(anchors, anchor)[owner] / 2)
        distance = _distances(own[near], anchor)
        taken = distance < far[near]
        owner[near[taken]], far[near[taken]] = new, distance[taken]
        anchors = np.concatenate([anchors, anchor[None]])
    order = np.argsort(owner, kind="stable")
    groups = np.split(places[order], np.flatnonzero(np.diff(owner[order])) + 1)
    return join([grow(points, copies, g, leaf) for g in groups])


def join(balls: list[Ball]) -> Ball:
    """One ball from several, always joining the two that together make the smallest ball."""
    centers, radii = np.array([b.center for b in balls]), np.array([b.radius for b in balls])
    counts = np.array([b.count for b in balls], float)
    size = np.full((len(balls), len(balls)), np.inf)

    def measure(i: int) -> None:
        apart = _distances(centers, centers[i])
        share = counts / (counts + counts[i])
        row = np.maximum(apart * share + radii[i], apart * (1 - share) + radii)
        row[[b is None for b in balls]] = np.inf
        row[i] = np.inf
        size[i], size[:, i] = row, row

    for i in range(len(balls)):
        measure(i)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(size.argmin()), len(balls))
        balls[i], balls[j] = Ball(None, None, None, (balls[i], balls[j])), None
        centers[i], radii[i], counts[i] = balls[i].center, balls[i].radius, balls[i].count
        size[j], size[:, j] = np.inf, np.inf
        measure(i)
    return next(b for b in balls if b is not None)


class Tree:
    """The metric tree of one part of a block of vectors, laid out in arrays.

    Equal parts are one point with a number of copies; `point` tells each row's point."""

    def __init__(self, rows: np.ndarray, leaf: int):
        points, self.point, copies = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
        self.point = self.point.reshape(-1)
        balls, order = [grow(points, copies, np.arange(len(points)), leaf)], []
        below, at = [], 0
        while at < len(balls):  # breadth first: a ball's halves follow each other
            below.append(len(balls) if balls[at].halves else -1)
            balls.extend(balls[at].halves or ())
            at += 1
        spans = np.zeros((len(balls), 2), np.int64)
        stack, filled = [(0, False)], 0
        while stack:  # points in the order of the leaves, so every ball owns a stretch of them
            i, seen = stack.pop()
            if seen:
                spans[i, 1] = filled
                continue
            spans[i, 0] = filled
            stack.append((i, True))
            if below[i] < 0:
                order.append(balls[i].places)
                filled += len(balls[i].places)
            else:
                stack += [(below[i] + 1, False), (below[i], False)]
        order = np.concatenate(order)
        self.points, self.copies = points[order], copies[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.point = place[self.point].astype(np.int32)
        self.below, self.spans = np.array(below), spans
        self.totals, self.counts = np.array([b.total for b in balls]), np.array([b.count for b in balls])
        self.centers, self.radii = np.array([b.center for b in balls]), np.array([b.radius for b in balls])

    def assign(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Every point's nearest entry, of equally near ones the first.

        Yields (entry, lowest point, number of points, ball or -1) for balls and for single points."""
        balls, possible = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
        between = _distances(entries[:, None].astype(float), entries[None])
        while len(balls):
            centers, radii = self.centers[balls], self.radii[balls]
            squares = ((centers[:, None] - entries[None]) ** 2).sum(-1)
            best = np.where(possible, squares, np.inf).argmin(1)
            least = squares[np.arange(len(balls)), best][:, None]
            # farther than the best entry from every point of the ball, rounding errors allowed for
            possible &= ~(squares - least > (2 * radii[:, None] * between[best] + 1e-3) * (1 + 1e-9) + 1e-9 * squares)
            owned = possible.sum(1) == 1
            spans = self.spans[balls]
            yield best[owned], spans[owned, 0], np.diff(spans[owned])[:, 0], balls[owned]
            ends = ~owned & (self.below[balls] < 0)
            if ends.any():
                yield self._compare(entries, spans[ends], possible[ends])
            deeper = ~owned & ~ends
            halves = self.below[balls[deeper]]
            balls, possible = np.concatenate([halves, halves + 1]), np.tile(possible[deeper], (2, 1))

    def _compare(self, entries: np.ndarray, spans: np.ndarray, possible: np.ndarray):
        """The nearest entry of each point of some leaves, of those that each leaf has left."""
        sizes = np.diff(spans)[:, 0]
        points = np.arange(sizes.sum()) + np.repeat(spans[:, 0] - np.cumsum(sizes) + sizes, sizes)
        leaf, entry = np.nonzero(possible)
        width = possible.sum(1)
        per_point = np.repeat(width, sizes)
        first = np.cumsum(per_point) - per_point
        offset = np.repeat(np.repeat(np.cumsum(width) - width, sizes) - first, per_point)
        candidates = entry[np.arange(per_point.sum()) + offset]
        squares = ((self.points[np.repeat(points, per_point)] - entries[candidates]) ** 2).sum(1)
        hit = np.flatnonzero(squares == np.repeat(np.minimum.reduceat(squares, first), per_point))
        nearest = candidates[hit[np.searchsorted(hit, first)]]
        return nearest, points, np.ones(len(points), np.int64), np.full(len(points), -1)

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the sum of the parts that it owns and their number."""
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        for entry, lowest, _, ball in self.assign(entries):
            whole = ball >= 0
            np.add.at(out, entry[whole], np.column_stack([self.totals[ball[whole]], self.counts[ball[whole]]]))
            copies = self.copies[lowest[~whole], None]
            np.add.at(out, entry[~whole], np.hstack([self.points[lowest[~whole]] * copies, copies]))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row, the nearest entry and the squared distance to it."""
        code = np.zeros(len(self.points), np.int64)
        for entry, lowest, number, _ in self.assign(entries):
            steps = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            code[np.repeat(lowest, number) + steps] = np.repeat(entry, number)
        error = ((self.points - entries[code]) ** 2).sum(1)
        return code[self.point], error[self.point]


def compress(
    vectors: DataFrame, key: str, vector: str, carry: tuple[str, ...] = (), parts: int = 16, entries: int = 64, rounds: int = 2, block: int = 4096, leaf: int = 96
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    A component x counts as floor(256 x). The codebook of a part starts as that part of the vectors
    with the `entries` smallest keys (all vectors, if fewer) and is refitted `rounds` times; an entry
    that owns nothing stays. Returns (key, carried columns, code, error): `code` has the entry per
    part, `error` the squared distance to the vector that the code stands for. Codebooks are integers,
    part by entry by component.

    Vectors that are null or hold null or non-finite components are left out. Vectors of another
    length than most have no code and no error; a length that `parts` doesn't divide is filled up with
    zeros. Rows with equal or null keys count one by one, null keys last. An empty table gives an
    empty result.

    Only codebooks and their sums reach the driver. Trees are stored once, per `block` vectors."""
    names = ["key", *(f"carried_{i}" for i in range(len(carry)))]
    bad = F.exists("raw", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = vectors.select(*[F.col(c).alias(n) for c, n in zip([key, *carry], names)], F.col(vector).cast("array<double>").alias("raw"))
    given = given.where(F.col("raw").isNotNull() & ~bad)
    renamed = [F.col(n).alias(c) for c, n in zip([key, *carry], names)]
    common = given.groupBy(F.size("raw").alias("length")).count().orderBy(F.desc("count"), "length").first()
    none = [F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error")]
    if common is None:
        return given.select(*renamed, *none), np.zeros((parts, 0, 0), np.int64)
    length = common["length"]
    width = max(1, -(-length // parts))
    cell = lambda x: F.floor(F.greatest(F.least(x * 256, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    cells = given.where(F.size("raw") == length).select(F.struct(*names).alias("row"), F.transform("raw", cell).alias("cells"))

    def cut(values: np.ndarray) -> np.ndarray:
        """Rows of components as part by row by component."""
        full = np.zeros((len(values), parts * width), np.int64)
        full[:, :length] = values
        return full.reshape(-1, parts, width).swapaxes(0, 1)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                piece = batch.slice(at, block)
                flat = piece.column(1).flatten().to_numpy(zero_copy_only=False)
                trees = [Tree(part, leaf) for part in cut(flat.reshape(piece.num_rows, length))]
                rows = pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), pa.concat_arrays([piece.column(0)]))
                yield pa.RecordBatch.from_arrays([rows, pa.array([pickle.dumps(trees)], pa.binary())], names=["rows", "trees"])

    row_type = cells.schema["row"].dataType.simpleString()
    forest = stored(cells.mapInArrow(plant, f"rows array<{row_type}>, trees binary"), "vector-trees")

    smallest = cells.orderBy(F.col("row.key").asc_nulls_last(), "cells").limit(entries).select("cells").collect()
    books = cut(np.array([r["cells"] for r in smallest]).reshape(len(smallest), length))
    for _ in range(rounds):
        sums = _sums(forest, books)
        owned = sums[..., -1:] > 0
        books = np.where(owned, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                coded = [tree.codes(book) for tree, book in zip(pickle.loads(batch.column(1)[i].as_py()), books)]
                codes, errors = np.stack([c for c, _ in coded], 1), reduce(np.add, [e for _, e in coded])
                bounds = np.arange(len(codes) + 1, dtype=np.int32) * parts
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(codes.astype(np.int32).reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1).flatten(), lists, pa.array(errors)], names=["row", "code", "error"])

    coded = forest.mapInArrow(code, f"row {row_type}, code array<int>, error long").select("row.*", "code", "error")
    others = given.where(F.size("raw") != length).select(*names, *none)
    return coded.unionAll(others).select(*renamed, "code", "error"), books


def _sums(forest: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part and entry, the sum of all parts that the entry owns, and their number."""
    shape = (*books.shape[:2], books.shape[2] + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for trees in batch.column(1):
                total += np.stack([tree.sums(book) for tree, book in zip(pickle.loads(trees.as_py()), books)])
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.reshape(-1)[cell])], names=["cell", "total"])

    total = np.zeros(math.prod(shape), np.int64)
    for r in forest.mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        total[r["cell"]] = r["total"]
    return total.reshape(shape)
