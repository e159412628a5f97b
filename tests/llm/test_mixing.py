from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm.mixing import mix, mixed_rows, split_quotas, targets


def test_targets_respect_weights_and_bounds():
    got = targets({"b": 100, "a": 1000, None: 10, "c": 0}, (5, 2, 1), 3)
    # a weighs 5, b 2, c 1, null 5; b, c and null are full at three times their size
    assert got == {"a": 780.0, "b": 300.0, "c": 0.0, None: 30.0}
    assert sum(got.values()) == pytest.approx(1110)


def test_splitting_tree_keeps_quotas():
    quotas = np.array([1000, 3, 0, 517])
    parts = split_quotas(quotas, 7, np.random.default_rng(1))
    assert parts.shape == (7, 4) and (parts.sum(0) == quotas).all() and (parts >= 0).all()
    assert np.ptp(parts.sum(1)) <= 7


def test_mix_takes_the_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "hot" if i % 3 else f"s{i % 7}", "x") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, draws string")
    mixed = mix(df, "doc_id", "text", "source", blocks=64).collect()
    taken, goal = defaultdict(int), {}
    for r in mixed:
        assert r.size == len(r.row.text.split()) and len(r.draws) <= 3 and all(0 <= d.shard < 16 for d in r.draws)
        taken[r.row.source] += r.size * len(r.draws)
        goal[r.row.source] = r.target
    assert len(mixed) == 3000 and all(abs(taken[s] - goal[s]) <= 9 for s in goal)
    again = mix(df.repartition(5), "doc_id", "text", "source", blocks=64)
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed))
    drawn = Counter(r.doc_id for r in mixed_rows(again).collect())
    assert drawn == Counter({r.row.doc_id: len(r.draws) for r in mixed if r.draws})


def test_odd_rows(odd_documents):
    mixed = mix(odd_documents, "doc_id", "text", "source").collect()
    assert len(mixed) == odd_documents.count() and all(len(r.draws) <= 3 for r in mixed)
    assert mix(odd_documents.limit(0), "doc_id", "text", "source").count() == 0
