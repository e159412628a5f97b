"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components, unite
from larder.llm.storage import stored

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits; a bit is 1 if set in over half the hashes of the text's word shingles.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words
    than a shingle is one shingle; a text without words (or null) has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    ones, total = np.zeros(BITS, np.int64), len(words) - width + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    while len(part := np.fromiter(islice(hashes, 65536), "<u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = 4) -> DataFrame:
    """(key, fingerprint as a signed long) of every row."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(key).alias("key"), of_texts(F.col(text)).alias("fingerprint"))


def _compare(distance: int):
    def pair(rows: pd.DataFrame) -> pd.DataFrame:
        """All links between two tiles (or inside one), as links to the first node of each
        group that these links join."""
        prints = [np.asarray(x, np.int64) for x in rows.sort_values("tile")["prints"]]
        left, right = prints[0], prints[-1]
        nodes = np.concatenate(prints)
        parent, shift = np.arange(len(nodes)), len(nodes) - len(right)
        a, b = left.view(np.uint64), right.view(np.uint64)
        step = max(1, (1 << 21) // max(1, len(b)))
        for at in range(0, len(a), step):
            near = np.bitwise_count(a[at : at + step, None] ^ b[None, :]) <= distance
            i, j = np.nonzero(near)
            unite(parent, i + at, j + shift)
        moved = np.flatnonzero(parent != np.arange(len(nodes)))
        return pd.DataFrame({"a": nodes[moved], "b": nodes[parent[moved]]})

    return pair


def near_prints(prints: DataFrame, distance: int, tile: int = 16384) -> DataFrame:
    """(a, b): links that join the same groups as all pairs of distinct fingerprints that differ
    in at most `distance` bits.

    Fingerprints with equal population count are cut into tiles of about `tile` rows. Two
    fingerprints within the distance have population counts within it too, so only such pairs
    of tiles meet; each is compared whole, in one task. A task emits fewer links than it has
    rows, however many of its pairs are close."""
    spark = prints.sparkSession
    counted = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    # at most 65 rows, one per population count
    sizes = {r["ones"]: r["count"] for r in counted.groupBy("ones").count().collect()}
    tiles = [-(-sizes.get(n, 0) // tile) for n in range(BITS + 1)]
    parts = F.array(*map(F.lit, tiles))
    wide = F.lit(1 << 32)
    part = F.pmod(F.xxhash64("fingerprint"), F.greatest(F.lit(1), F.element_at(parts, F.col("ones") + 1)))
    packed = counted.groupBy("ones", part.alias("part")).agg(F.collect_list("fingerprint").alias("prints"))
    others = F.flatten(
        F.transform(
            F.sequence(F.greatest(F.col("ones") - distance, F.lit(0)), F.least(F.col("ones") + distance, F.lit(BITS))),
            lambda n: F.transform(
                F.filter(F.sequence(F.lit(0), F.element_at(parts, n + 1)), lambda k: k < F.element_at(parts, n + 1)),
                lambda k: n * wide + k,
            ),
        )
    )
    met = packed.select((F.col("ones") * wide + F.col("part")).alias("tile"), "prints", F.explode(others).alias("other"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = met.select("tile", "prints", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    return met.repartition(tasks, "low", "high").groupBy("low", "high").applyInPandas(_compare(distance), "a long, b long")


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(key, fingerprint, component_id) of every row: component_id is the smallest key that can
    be reached over fingerprints at most `distance` bits apart, the row's own included.

    Rows without words (null, empty, white space) share fingerprint 0 and are linked like any
    others. Rows with null keys are fingerprinted and grouped too, but name no group unless all
    of its keys are null. An empty table gives an empty result; other columns are ignored."""
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("least")), "fingerprint-classes")
    groups = connected_components(near_prints(classes.select("fingerprint"), distance), "fingerprint-links")
    named = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = stored(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
