import random

import xxhash

from larder.llm.components import connected_components
from larder.llm.simhash import fingerprint, near_duplicates, near_prints


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    while True:
        new = dict(group)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == group:
            return group
        group = new


def test_fingerprints(odd_documents):
    for r in odd_documents.collect():
        assert fingerprint(r.text) % 2**64 == plain_fingerprint(r.text)


def test_links_join_the_groups_of_all_pairs(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for p in list(prints):
        for _ in range(rng.randrange(6)):
            for b in rng.sample(range(64), rng.randrange(1, 5)):
                p ^= 1 << b
            prints.add(p)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.node: r.component for r in connected_components(near_prints(df, 4, tile=7)).collect()}
    links = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % 2**64).count("1") <= 4]
    want = smallest_reachable(signed, links)
    assert {n: got.get(n, n) for n in signed} == want


def test_groups_of_odd_documents(odd_documents):
    rows = near_duplicates(odd_documents, "doc_id", "text").collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_documents.count()
    assert group[0] == group[1] == group[2] == 0 and group[4] == group[5] == group[6] == 4 and group[3] == 3
    assert near_duplicates(odd_documents.limit(0), "doc_id", "text").count() == 0
    alone = near_duplicates(odd_documents.filter("doc_id = 7"), "doc_id", "text").collect()
    assert [r.component_id for r in alone] == [7]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 50)] + [(7, 7), (60, 60), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 50)}, 60: 60}
