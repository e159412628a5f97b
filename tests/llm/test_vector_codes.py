import math

import numpy as np

from larder.llm.vector_codes import compress


def brute_force(values, parts, entries, rounds):
    """The same codebooks and codes with every part compared with every entry."""
    cells = np.floor(256 * values).astype(np.int64).reshape(len(values), parts, -1)
    books = cells[:entries].copy()
    for step in range(rounds + 1):
        squares = ((cells[:, None] - books[None]) ** 2).sum(-1)
        code = squares.argmin(1)
        if step == rounds:
            return code, squares.min(1).sum(1), books.swapaxes(0, 1)
        for p in range(parts):
            for e in range(len(books)):
                own = cells[code[:, p] == e, p]
                if len(own):
                    books[e, p] = own.sum(0) // len(own)


def test_codes_equal_all_distances(spark):
    rng = np.random.default_rng(4)
    values = rng.standard_normal((3000, 16)).astype(np.float32) / 4
    values[500:1500] = values[7]  # a large group of copies
    values[1500:2000, :8] = 0.25
    values[2000:2300] = np.round(values[2000:2300] * 8) / 8  # many equal distances
    values[5] = values[3]  # two equal entries at the start
    rows = spark.createDataFrame([(i, [float(x) for x in v], i % 3) for i, v in enumerate(values)], "vec_id long, embedding array<float>, label int").repartition(5)
    found, books = compress(rows, "vec_id", "embedding", ("label",), parts=4, entries=40, rounds=2, block=700, leaf=12)
    got = sorted(found.collect())
    code, error, wanted = brute_force(values.astype(float), 4, 40, 2)
    assert (books == wanted).all()
    assert [r.code for r in got] == code.tolist() and [r.error for r in got] == error.tolist()
    assert [(r.vec_id, r.label) for r in got] == [(i, i % 3) for i in range(3000)]


def test_odd_vectors(spark):
    good = [0.5, -0.5, 1e30]
    rows = [(1, good, 1), (1, good, 1), (None, good, None), (2, None, 1), (3, [math.nan, 1.0, 1.0], 1), (4, [None, 1.0, 1.0], 1), (5, [math.inf, 1.0, 1.0], 1), (6, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code int")
    found, books = compress(table, "vec_id", "embedding", ("code",), parts=2, entries=64)
    assert books.shape == (2, 3, 2) and books[1, 0].tolist() == [1 << 24, 0]
    assert sorted(map(str, found.select("vec_id", "error").collect())) == sorted(map(str, [*found.sparkSession.createDataFrame([(1, 0), (1, 0), (None, 0), (6, None)], "vec_id long, error long").collect()]))
    for none in (table.limit(0), table.where("vec_id = 2")):
        found, books = compress(none, "vec_id", "embedding")
        assert found.count() == 0 and books.size == 0
