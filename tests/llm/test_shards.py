import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from larder.llm.shards import MULTIPLIER, jump_hash, shard_rows


def jump(key, shards):
    key, at, target = (key or 0) % 2**64, -1, 0
    while target < shards:
        at = target
        key = (key * MULTIPLIER + 1) % 2**64
        target = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


def test_jump_hash_matches_the_published_loop(spark):
    keys = [0, 1, 42, 256, -1, 2**63 - 1, -(2**63), None, *range(1000, 1400)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 2, 16, 17, 100):
        got = df.select("k", jump_hash(F.col("k"), shards).alias("s")).collect()
        assert all(r.s == jump(r.k, shards) for r in got)


def test_odd_rows_and_slots(spark, odd_documents):
    rows = shard_rows(odd_documents, "doc_id", "text", 3, pieces=4).collect()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.shard == jump(r.doc_id, 3) and r.grown_shard in (r.shard, 3)
        slots[r.shard].append(r.slot)
    assert len(rows) == odd_documents.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(odd_documents.limit(0), "doc_id", "text", 3).count() == 0
