"""Stretches of text that repeat themselves with a fixed period, found and collapsed.

A run is a stretch of consecutive words in which words a period apart are equal, of at least `least`
words and two periods. Every word of a run occurs at least twice in it. So a word that occurs just
once within a segment splits it, its parts are looked at again by themselves, and so on until no
segment changes. Ordinary prose falls apart within a few such steps; the segments that survive are
scanned at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.slices import by_bytes

RUNS = "array<struct<start: long, length: long, period: long>>"


def surviving_segments(words: np.ndarray, documents: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the segments in which every word occurs at least twice.

    `words` numbers the words of several documents in a row, `documents` tells which is whose."""
    place, segment = np.arange(len(words)), documents
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(place):
        _, entry, often = np.unique(segment * (len(words) + 1) + words[place], return_inverse=True, return_counts=True)
        frequent = often[entry] > 1
        # a segment that lost no word is stable
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        whole = np.logical_and.reduceat(frequent, first)
        sizes = np.diff(first, append=len(place))
        done = whole & (sizes >= least)
        starts.append(place[first[done]])
        ends.append(place[first[done]] + sizes[done])
        left = frequent & ~np.repeat(whole, sizes)
        place, segment = place[left], segment[left]
        new = (np.diff(place, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)
        segment = np.cumsum(new)
        long = np.bincount(segment)[segment] >= least if len(place) else np.zeros(0, bool)
        place, segment = place[long], segment[long]
    return np.concatenate(starts), np.concatenate(ends)


class Blocks:
    """Numbers for all blocks of 1, 2, 4, ... words, equal just for equal blocks."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [words]
        while 2 ** len(self.levels) <= longest:
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            # a block that would reach past the end equals no other
            pairs = np.arange(-len(words), 0)
            pairs[: len(words) - half] = last[: len(words) - half] * (2 * len(words) + 1) + last[half:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1])

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words from places `a` and `b` on are equal; with step -1, how many before them."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            size, numbers = 2**level, self.levels[level]
            x, y = (a + length, b + length) if step > 0 else (a - length - size, b - length - size)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(numbers))
            length += size * (inside & (numbers[np.where(inside, x, 0)] == numbers[np.where(inside, y, 0)]))
        return length


def scan_lags(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs within the segments, by start, then period.

    At a run's period, at least `need` words in a row equal the word a lag further. Such a stretch
    holds a whole aligned block of half that size, so each lag looks at aligned blocks only, and
    the work grows with n log n, not with the square of a segment's length."""
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    if not len(sizes):
        return np.zeros((0, 3), np.int64)
    # segments in a row, the longest first, each between marks that equal nothing
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    row = np.arange(offsets[-1] + 1) + len(words)
    inner = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1), sizes)
    source = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
    row[inner] = words[source]
    blocks = Blocks(np.unique(row, return_inverse=True)[1], int(sizes[0]))
    found = []
    for lag in range(1, int(sizes[0]) // 2 + 1):
        reach = offsets[np.searchsorted(-sizes, -max(least, 2 * lag), side="right")]
        need = max(least - lag, lag)
        level = ((need + 1) // 2).bit_length() - 1
        numbers = blocks.levels[level]
        further = numbers[lag : reach + lag : 2**level]
        equal = np.flatnonzero(numbers[:reach : 2**level][: len(further)] == further)
        if len(equal):
            equal = equal[np.diff(equal, prepend=-2) != 1] * 2**level
            found.append(np.stack([equal, np.full(len(equal), lag)]))
    if not found:
        return np.zeros((0, 3), np.int64)
    at, lag = np.concatenate(found, axis=1)
    before = blocks.common(at, at + lag, -1)
    length = before + blocks.common(at, at + lag, 1) + lag
    good = length >= np.maximum(least, 2 * lag)
    at, lag, length = (at - before)[good], lag[good], length[good]
    segment = np.searchsorted(offsets, at, side="left") - 1
    runs = np.stack([at - offsets[segment] - 1 + starts[segment], length, lag], axis=1)
    # a run is found again at the multiples of its period: keep the smallest
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes | None], least: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of several texts, where each text's runs begin, and the texts without repetitions."""
    split = [(t or b"").split() for t in texts]  # at blanks, tabs and the four line and page breaks
    first = np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype(np.int64)
    known: dict[bytes, int] = {}
    number, fresh = known.setdefault, count()
    words = np.fromiter((number(w, next(fresh)) for s in split for w in s), np.int64, first[-1])
    documents = np.repeat(np.arange(len(split)), np.diff(first))
    runs = scan_lags(words, *surviving_segments(words, documents, least), least)
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeated)[:-1] == 0
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(split) + 1))
    collapsed = [b" ".join(s if bounds[i] == bounds[i + 1] else compress(s, kept[first[i] : first[i + 1]])) for i, s in enumerate(split)]
    runs[:, 0] -= first[owner]
    return runs, bounds, collapsed


def collapse_runs(texts: DataFrame, key: str, text: str, least: int = 12) -> DataFrame:
    """(key, runs, collapsed) of every whole text.

    `runs` lists start (word number from 0), length and smallest period of every run, by start, then
    period; runs may overlap. `collapsed` has the words joined by blanks, without those that any
    run contains after its first period.

    Words are parted by ASCII white space. A null text has no words: no runs, an empty text. Repeated
    rows, and equal or null keys, are treated row by row; an empty table gives an empty result, and
    other columns are ignored. Tasks work on about 1 MB of text at a time, or on one longer text."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(rows, 1):
            runs, bounds, collapsed = _collapse(part.column(1).cast(pa.binary()).to_pylist(), least)
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, i])) for i in range(3)], ["start", "length", "period"])
            listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields)
            yield pa.RecordBatch.from_arrays([part.column(0), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["key", "runs", "collapsed"])

    kind = texts.schema[key].dataType.simpleString()
    rows = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(batches, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)


def run_digests(found: DataFrame, key: str) -> DataFrame:
    """One row per text of `collapse_runs`: how many runs, the longest (then first, then shortest in
    period) with how often it repeats in thousandths, and digests of all runs and of the kept words."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", longest).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(F.expr("1000 * best.length div -best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
