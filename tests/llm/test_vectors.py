import math

import numpy as np
import pytest

from larder.llm.nearest import SortedProjections, search
from larder.llm.vector_dedup import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, links int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with groups of near copies and of equal ones, and rows that can't take part."""
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((900, 24))
    for i in range(100, 300):
        rows[i] = rows[i % 20] + rng.standard_normal(24) * 0.1 * rng.random()
    rows[300:400] = rows[5]
    made = [(i, [float(x) for x in v], i % 2, 0) for i, v in enumerate(rows.astype(np.float32))]
    made += [(1000, None, 1, 0), (1001, [0.0] * 24, 1, 0), (1002, [math.nan] * 24, 1, 0), (1003, [None] * 24, 1, 0), (1004, made[5][1], None, 0), (1005, [1.0], 1, 0), (1006, [math.inf] + [1.0] * 23, 1, 0)]
    return spark.createDataFrame(made, SCHEMA)


def test_links_and_components_match_all_pairs(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 1000]
    unit = np.array([r.embedding for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r.label for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    group = np.arange(len(rows))
    for _ in range(20):
        group = np.where(near, group[None, :], len(rows)).min(1)
    got = {r.vec_id: r for r in near_duplicates(vectors, "vec_id", "embedding", "label", leaf=64, part=50, sample=2000).collect()}
    assert len(got) == vectors.count()
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= near.sum(1) - 1).all() and found.sum() >= 0.97 * (near.sum() - len(rows))
    assert np.mean([got[i].component_id == group[i] for i in range(len(rows))]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1007))
    assert near_duplicates(vectors.limit(0), "vec_id", "embedding", "label").count() == 0


def test_search_recall_and_ties(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 1000]
    values, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
    got: dict = {}
    for r in search(vectors.filter("vec_id % 20 = 0"), vectors, "vec_id", "embedding", wanted=10, block=300).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    assert set(got) == set(range(0, 900, 20))
    for q, found in got.items():
        scores = values @ values[q]
        assert all(abs(s - scores[i]) < 1e-9 and i != q for i, s in found.values())
        ordered = [found[k] for k in range(1, 11)]
        assert ordered == sorted(ordered, key=lambda x: (-x[1], x[0]))
        scores[q] = -np.inf
        hits += len({i for i, _ in ordered} & set(ids[np.lexsort((ids, -scores))[:10]]))
    assert hits >= 0.9 * 10 * len(got)
    assert search(vectors, vectors.limit(0), "vec_id", "embedding").count() == 0
    assert search(vectors.filter("vec_id = 3"), vectors.filter("vec_id in (3, 4, 1001)"), "vec_id", "embedding").count() == 1


def test_windows_grow_until_a_small_share_collides():
    vectors = np.random.default_rng(2).standard_normal((3000, 48))
    queries, hits, seen = vectors[:60], 0, 0
    for query, near in zip(queries, SortedProjections(vectors).nearest(queries, 10, 0.2, together=25), strict=True):
        assert len(near) >= 600
        seen += len(near)
        hits += len(np.intersect1d(near, np.argsort(-(vectors @ query))[:10]))
    assert hits >= 0.9 * 600 and seen <= 0.35 * 60 * 3000
