"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Documents fall into blocks by a hash of their key. Each source draws as many blocks as its
target needs, passing over all of its blocks again for repeats. The tree splits these exact
quotas among the output shards; the shards then draw disjoint blocks in a permuted order and
shuffle their rows locally.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"
OUTPUT = (("size", "long"), ("source_size", "long"), ("target", "double"), ("draws", "array<struct<shard:int,position:long>>"))


def word_count(text: str) -> Column:
    """Runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> dict[str | None, float]:
    """Share the total of `sizes` by weight, none above `most` times its own size.

    Sources take the weights in code point order, null last, repeating. What a full source
    leaves is shared by weight among the others until none is above its bound."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    bound = {s: float(most * sizes[s]) for s in names}
    full: set[str | None] = set()
    left = float(sum(sizes.values()))
    while True:
        rest = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and left * weight[s] / rest > bound[s]}
        if not over:
            return {s: bound[s] if s in full else left * weight[s] / rest for s in names}
        full |= over
        left = float(sum(sizes.values())) - sum(bound[s] for s in full)


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal the blocks counted in `quotas` (one number per source) to the shards: a row per shard.

    Each node of the tree draws the blocks of its left half without replacement, so every source's
    counts add up to its quota and shards hold equally many blocks, give or take one."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.vstack([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def mix(
    docs: DataFrame,
    key: str,
    text: str,
    source: str,
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
    shards: int = 16,
    blocks: int = 1024,
    seed: int = 7,
) -> DataFrame:
    """Every row with its size in words, its source's size and target, and its draws.

    Columns: row (the input row as a struct, so its column names can't clash), size, source_size,
    target, and draws, an array of (shard, position): one entry per time that the mix takes the
    row, at most `most`. The words taken of each source come within half a document of its target.
    Equal inputs and seeds give equal mixes. Null texts have no words; null sources form one
    source; rows with equal or null keys are drawn together. An empty table gives an empty result.

    `blocks` is a power of two; a source's documents / blocks must fit a task. The driver holds one
    row per source, never per document."""
    hashed = [F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(blocks)).alias("block"), F.xxhash64(F.lit(seed + 1), F.col(key)).alias("order")]
    keyed = docs.select(
        F.col(source).alias("source"),
        *hashed,
        F.col(text).alias("text"),
    )
    words = stored(keyed.groupBy("source", "block").agg(F.sum(word_count("text")).alias("words")), "mix-blocks")
    sizes = {r["source"]: r["words"] for r in words.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    if not sizes:
        return docs.select(F.struct("*").alias("row"), *[F.lit(None).cast(t).alias(n) for n, t in OUTPUT])
    goals, rng = targets(sizes, weights, most), np.random.default_rng(seed)
    plan = []
    for name in sorted(sizes, key=lambda s: (s is None, s or "")):
        passes = int(goals[name] // sizes[name]) if sizes[name] else 0
        plan.append({
            "name": name, "source_size": sizes[name], "target": goals[name], "passes": passes,
            "rest": goals[name] - passes * sizes[name],
            # an odd factor permutes the blocks, in another way for every pass
            "factor": (2 * rng.integers(blocks // 2, size=most + 1) + 1).tolist(),
            "shift": rng.integers(blocks, size=most + 1).tolist(),
        })
    last = _last_blocks(keyed, words, _table(docs, plan), blocks)
    for row in plan:
        row |= last.get(row["name"], {"last": -1, "cut": 0})
    quotas = np.array([r["passes"] * blocks + r["last"] + 1 for r in plan])
    ends = split_quotas(quotas, shards, rng).cumsum(0).T.tolist()
    table = _table(docs, [row | {"ends": e} for row, e in zip(plan, ends, strict=True)])

    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), *hashed, word_count(text).alias("size"))
    place = lambda e: F.pmod(F.get("factor", e) * F.col("block") + F.get("shift", e), F.lit(blocks))
    rank = place(F.col("passes"))
    again = (rank < F.col("last")) | ((rank == F.col("last")) & (F.col("order") <= F.col("cut")))
    passes = F.filter(F.sequence(F.lit(0), F.col("passes")), lambda e: (e < F.col("passes")) | again)
    draws = F.transform(passes, lambda e: F.struct(
        F.size(F.filter("ends", lambda end: end <= e * blocks + place(e))).alias("shard"),
        F.xxhash64(F.lit(seed + 2), e, F.col("order")).alias("position"),
    ))
    return rows.join(table, rows["source"].eqNullSafe(table["name"])).select("row", "size", "source_size", "target", draws.alias("draws"))


def _table(docs: DataFrame, plan: list[dict]) -> DataFrame:
    """One row per source, as a local table whose size Spark knows when it picks the join."""
    kinds = {"name": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "passes": pa.int32(), "rest": pa.float64(), "factor": pa.list_(pa.int64()), "shift": pa.list_(pa.int64()), "last": pa.int64(), "block": pa.int64(), "open": pa.float64(), "cut": pa.int64(), "ends": pa.list_(pa.int64())}
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(plan, pa.schema([(k, kinds[k]) for k in plan[0]])))


def _last_blocks(keyed: DataFrame, words: DataFrame, sources: DataFrame, blocks: int) -> dict[str | None, dict]:
    """For each source, the place of the last block of its unfinished pass, and the last document
    (by a hash) that this pass takes of it."""
    at = F.pmod(F.get("factor", F.col("passes")) * F.col("block") + F.get("shift", F.col("passes")), F.lit(blocks))
    ranked = words.join(sources.filter("rest > 0"), words["source"].eqNullSafe(sources["name"])).select("name", "block", "words", "rest", at.alias("last"))
    upto = F.sum("words").over(Window.partitionBy("name").orderBy("last"))
    ranked = ranked.withColumn("upto", upto).filter("upto >= rest")
    ends = ranked.groupBy("name").agg(F.min_by(F.struct("last", "block", (F.col("rest") - F.col("upto") + F.col("words")).alias("open")), "last").alias("end")).select("name", "end.*")
    # one block per source, as a local table: the join keeps these documents and moves no others
    ends = _table(keyed, [r.asDict() for r in ends.collect()] or [{"name": None, "last": -1, "block": -1, "open": 0.0}])
    inside = keyed.join(ends, keyed["source"].eqNullSafe(ends["name"]) & (keyed["block"] == ends["block"])).select("name", "last", "open", "order", word_count("text").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("name").orderBy("order"))
    taken = F.when(upto - F.col("size") / 2 <= F.col("open"), F.col("order"))
    cuts = inside.withColumn("taken", taken).groupBy("name").agg(F.min("last").alias("last"), F.coalesce(F.max("taken"), F.lit(-(1 << 63))).alias("cut"))
    return {r["name"]: {"last": r["last"], "cut": r["cut"]} for r in cuts.collect()}


def mixed_rows(mixed: DataFrame, pieces: int = 64) -> DataFrame:
    """The rows of a mix as the shards hold them: a row per draw, in random order per shard.

    Returns the input's columns alone. A shard is cut into `pieces` that are shuffled and sorted
    one by one, so no shard has to fit a task."""
    rows = mixed.select("row", F.explode("draws").alias("draw"))
    rows = rows.repartition("draw.shard", F.pmod("draw.position", F.lit(pieces)))
    return rows.sortWithinPartitions("draw.shard", "draw.position").select("row.*")
