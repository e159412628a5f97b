"""Passages that occur more than once in a corpus, found with suffix arrays and cut out.

Every string of `width` bytes that starts at two places, in one text or in two, is repeated. Places
are compared in small suffix arrays, each over the pieces of text that can match one another: a
string's smallest gram, by a hash, is the same wherever the string stands, so pieces meet by it.
Only grams that were picked at two places or more matter, so ordinary text is not moved at all.

A suffix array is sorted in two stages. Only suffixes smaller than their successors are compared
directly; scanning the buckets of first bytes in order then puts all others in place. Neighbours
with a common prefix of `width` bytes are repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.slices import by_bytes
from larder.llm.storage import stored

# A fixed odd base and letters for hashing grams; any values would do.
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the `gram` bytes from every place on."""
    powers = np.full(len(data) + 1, BASE, np.uint64)
    powers[0] = 1
    inverse = np.full(len(data) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * np.cumprod(powers)[:-1], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * np.cumprod(inverse)[: len(data) - gram + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def pick_grams(data: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of `width` bytes, the place of its smallest gram (of equal ones the first),
    and the hashes of all grams."""
    hashes = gram_hashes(data, gram)
    low = np.uint64(0xFFFFFFFF)
    smallest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    size, grams = 1, width - gram + 1
    while 2 * size <= grams:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    if size < grams:
        smallest = np.minimum(smallest[: len(hashes) - grams + 1], smallest[grams - size :])
    return (smallest & low).astype(np.int64), hashes


def sort_suffixes(data: bytes, starts: np.ndarray, stops: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The places from starts to stops of several pieces, sorted by the `width` bytes from there on.

    `ends` tells where each piece ends; places of equal strings are neighbours, in any order."""
    text = np.frombuffer(data, np.uint8)
    piece_end = np.zeros(len(text), bool)
    piece_end[ends - 1] = True
    # a suffix is smaller than its successor if the next different byte is larger
    turn = np.flatnonzero(piece_end | (text != np.append(text[1:], 0)))
    rises = piece_end[turn] | (text[turn] < np.append(text, 0)[turn + 1])
    smaller = np.repeat(rises, np.diff(turn, prepend=-1))
    # every other suffix needs its successors up to the next smaller one
    until = np.flatnonzero(smaller)
    last = until[np.searchsorted(until, stops - 1)] + 1
    wanted = np.zeros(len(text) + 1, np.int64)
    np.add.at(wanted, starts, 1)
    np.add.at(wanted, last, -1)
    wanted = np.cumsum(wanted)[:-1] > 0
    limit = ends[np.searchsorted(ends, until, side="right")]
    direct = wanted[until]
    until, limit = until[direct], np.minimum(limit[direct], until[direct] + width)
    keys = [data[a:b] for a, b in zip(until.tolist(), limit.tolist())]
    until = until[sorted(range(len(keys)), key=keys.__getitem__)]
    bounds = np.searchsorted(text[until], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger = wanted & ~smaller

    def before(places: np.ndarray) -> np.ndarray:
        """Larger suffixes that start one byte before the given ones, in their order."""
        places = places[places > 0] - 1
        return places[larger[places]]

    order = []
    for byte in range(256):
        bucket, wave = [], np.concatenate([*induced[byte], np.zeros(0, np.int64)])
        while len(wave):
            bucket.append(wave)
            wave = before(wave)
            wave = wave[text[wave] == byte]
        bucket = np.concatenate([*bucket, until[bounds[byte] : bounds[byte + 1]]])
        order.append(bucket)
        ahead = before(bucket)
        ahead = ahead[text[ahead] > byte]
        by_byte = ahead[np.argsort(text[ahead], kind="stable")]
        for group in np.split(by_byte, np.flatnonzero(np.diff(text[by_byte])) + 1):
            if len(group):
                induced[text[group[0]]].append(group)
    order = np.concatenate(order)
    asked = np.zeros(len(text) + 1, np.int64)
    np.add.at(asked, starts, 1)
    np.add.at(asked, stops, -1)
    return order[np.cumsum(asked)[order] > 0]


def repeated_places(pieces: list[bytes], width: int) -> list[np.ndarray]:
    """For every piece, whether the `width` bytes from each place on start at another place too."""
    data = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    starts, stops = ends - sizes, ends - width + 1
    order = sort_suffixes(data, starts, stops, ends, width)
    a, b = order[:-1], order[1:]
    # common prefixes of neighbours, eight bytes at a time, as far as they agree
    words = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
    for at in [*range(0, width - 8, 8), width - 8]:
        same = words[a + at] == words[b + at]
        a, b = a[same], b[same]
    repeated = np.zeros(len(data), bool)
    repeated[a] = repeated[b] = True
    return [repeated[i:j] for i, j in zip(starts, stops)]


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true flags begin and end."""
    steps = np.diff(flags.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def cut_repeats(texts: DataFrame, key: str, text: str, width: int = 200, gram: int = 48, crowd: int = 2000) -> DataFrame:
    """(key, n_bytes, spans, kept): every text as UTF-8 bytes, without those that a repeated string covers.

    `spans` lists start and end (exclusive) of the removed stretches; `kept` has the other bytes in
    their order. Strings are judged on the texts as given, overlapping ones included, and never reach
    from one text into the next; no copy stays. A null text is empty. Repeated rows are texts of
    their own, so they remove each other; keys may be null or repeated. An empty table gives an
    empty result, and other columns are ignored.

    More than `crowd` different pieces around one gram, as at the edges of a passage that very many
    texts share, are too many for one suffix array: their strings are told apart by 128-bit digests,
    dealt over all tasks. `width` must exceed `gram` and be at least 8."""
    given = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # two 64-bit hashes of key and text tell rows apart; equal rows have equal results
    marks = [F.xxhash64("key", "text").alias("print"), F.xxhash64(F.lit(1), "text", "key").alias("check")]
    given = given.select("key", *marks, F.col("text").cast("binary").alias("text"))

    def strings(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of whole strings in texts that follow each other, their texts, their grams' places, and the hashes."""
        picked, hashes = pick_grams(data, width, gram)
        counts = np.maximum(sizes - width + 1, 0)
        first = np.cumsum(sizes) - sizes
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return places, np.repeat(np.arange(len(sizes)), counts), picked[places], hashes

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, 1):
            own = [t for t in part.column(1).to_pylist()]
            sizes = np.array([len(t) for t in own])
            if not len(sizes) or sizes.max() < width:
                continue
            _, owner, picked, hashes = strings(np.frombuffer(b"".join(own), np.uint8), sizes)
            new = np.diff(picked, prepend=-1) != 0
            owner, picked = owner[new], picked[new]
            at = picked - (np.cumsum(sizes) - sizes)[owner]
            prints = part.column(0).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([prints, pa.array(at.astype(np.int32)), pa.array(hashes[picked].view(np.int64))], names=["print", "at", "gram"])

    picks = given.select("print", "text").mapInArrow(pick, "print long, at int, gram long")
    # stored, so that a gram with very many places can be dealt to several tasks in the join
    often = stored(picks.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "shared-grams")
    shared = picks.join(often, "gram").groupBy("print").agg(F.collect_set("at").alias("places"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts compressed, since they are moved between tasks."""
        for part in by_bytes(batches, 3):
            packed = pa.array([zstandard.compress(t) for t in part.column(3).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:3], packed], names=["key", "print", "check", "packed"])

    kind = given.schema["key"].dataType.simpleString()
    packed = given.mapInArrow(pack, f"key {kind}, print long, check long, packed binary")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of text whose strings have one gram, if that gram is shared."""
        for batch in batches:
            for row in range(batch.num_rows):
                data = zstandard.decompress(batch.column(2)[row].as_py())
                size = np.array([len(data)])
                places, _, picked, hashes = strings(np.frombuffer(data, np.uint8), size)
                shared_at = np.zeros(len(data), bool)
                shared_at[batch.column(3)[row].values.to_numpy()] = True
                first = np.flatnonzero(np.diff(picked, prepend=-1))
                stop = np.append(first[1:], len(picked))
                good = shared_at[picked[first]]
                first, stop = first[good], stop[good]
                cut = [data[a : b + width - 1] for a, b in zip(first.tolist(), stop.tolist())]
                same = lambda i: pa.array(np.full(len(cut), batch.column(i)[row].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [same(0), same(1), pa.array(first.astype(np.int64)), pa.array(hashes[picked[first]].view(np.int64)), pa.array(cut, pa.binary())],
                    names=["print", "check", "start", "gram", "piece"],
                )

    digests = [F.xxhash64("piece").alias("d1"), F.xxhash64(F.lit(1), "piece").alias("d2")]
    found = packed.select("print", "check", "packed").join(shared, "print").select("print", "check", "packed", "places")
    found = found.mapInArrow(pieces, "print long, check long, start long, gram long, piece binary")
    found = stored(found.select("*", *digests), "repeated-pieces", "zstd")

    different = stored(found.groupBy("gram", "piece").agg(F.count("*").alias("copies")).select("gram", "piece", "copies", *digests), "different-pieces", "zstd")
    crowds = different.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("gram")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, 1 << 18):
            own = group.column("piece").to_pylist()
            spans = [_ranges(flags) for flags in repeated_places(own, width)]
            row = np.repeat(np.arange(len(own)), [len(a) for a, _ in spans])
            d1, d2 = (group.column(c).combine_chunks().take(pa.array(row)) for c in ("d1", "d2"))
            first, stop = (pa.array(np.concatenate([s[i] for s in spans]).astype(np.int64)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([d1, d2, first, stop], names=["d1", "d2", "first", "stop"])

    span = "d1 long, d2 long, first long, stop long"
    alone = different.select("gram", "piece", "d1", "d2").repartition("gram").join(crowds, "gram", "left_anti")
    alone = alone.sortWithinPartitions("gram").mapInArrow(compare, span)
    single = different.join(crowds, "gram", "left_semi").withColumn("first", F.explode(F.expr(f"sequence(0, length(piece) - {width})")))
    string = F.expr(f"substring(piece, first + 1, {width})")
    single = single.select("d1", "d2", F.col("first").cast("long"), F.xxhash64(string).alias("s1"), F.xxhash64(F.lit(1), string).alias("s2"))
    twice = single.groupBy("s1", "s2").agg(F.count("*").alias("n")).where("n > 1").select("s1", "s2")
    single = single.join(twice, ["s1", "s2"]).select("d1", "d2", "first", (F.col("first") + 1).alias("stop"))
    copied = different.where("copies > 1").select("d1", "d2", F.lit(0).cast("long").alias("first"), (F.length("piece") - width + 1).cast("long").alias("stop"))

    repeats = found.select("print", "check", "start", "d1", "d2").join(alone.unionAll(single).unionAll(copied), ["d1", "d2"])
    covered = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("stop") + width - 1).alias("end"))
    covered = repeats.groupBy("print", "check").agg(F.collect_set(covered).alias("covered"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, 1, 1 << 18):
            sizes, spans, kept = [], [], []
            for packed_text, ranges in zip(part.column(1).to_pylist(), part.column(2)):
                data = zstandard.decompress(packed_text)
                gone = np.zeros(len(data) + 1, np.int64)
                if ranges.is_valid:
                    np.add.at(gone, ranges.values.field(0).to_numpy(), 1)
                    np.add.at(gone, ranges.values.field(1).to_numpy(), -1)
                gone = np.cumsum(gone)[:-1] > 0
                sizes.append(len(data))
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(*_ranges(gone))])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if spans[-1] else data)
            listed = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), listed, pa.array(kept, pa.binary())], names=["key", "n_bytes", "spans", "kept"])

    rows = packed.join(covered, ["print", "check"], "left").select("key", "packed", "covered")
    return rows.mapInArrow(cut, f"key {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary").withColumnRenamed("key", key)


def _whole_groups(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Rows sorted by `gram`, in tables of whole groups with about `limit` bytes of pieces."""
    held, size = [], 0
    for part in by_bytes(batches, 1, limit):
        grams = part.column(0).to_numpy()
        if held and size >= limit:
            # the group that the held rows end with may go on here
            same = int(np.searchsorted(grams != held[-1].column(0)[-1].as_py(), True))
            if same < len(grams):
                yield pa.Table.from_batches([*held, part.slice(0, same)])
                held, size, part = [], 0, part.slice(same)
        held.append(part)
        size += part.column(1).nbytes
    if held:
        yield pa.Table.from_batches(held)
