import random

from larder.llm.periodic_runs import collapse_runs, run_digests


def brute_force(words, least):
    """All runs by trying every lag at every place, and the words that stay."""
    runs = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            stop = at
            while stop + lag < len(words) and words[stop] == words[stop + lag]:
                stop += 1
            if stop + lag - at >= max(least, 2 * lag):
                runs.setdefault((at, stop + lag - at), lag)
            at = stop + 1
    listed = sorted((s, n, p) for (s, n), p in runs.items())
    listed.sort(key=lambda r: (r[0], r[2]))
    gone = {i for s, n, p in listed for i in range(s + p, s + n)}
    return listed, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_every_lag_tried(spark):
    rng = random.Random(5)
    texts = []
    for size in [0, 1, 5, 11, 12, 13, 30, 60, 200] * 25:
        words = rng.choices("abcdefgh"[: rng.randrange(1, 9)], k=size)
        for _ in range(rng.randrange(3)):
            at, period, length = rng.randrange(size + 1), rng.randrange(1, 20), rng.randrange(1, 80)
            unit = rng.choices([f"w{i}" for i in range(rng.randrange(1, 30))], k=period)
            words[at:at] = (unit * length)[:length]
        texts.append(rng.choice([" ", "\t", "\n\x0b "]).join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(rows, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        runs, kept = brute_force(text.split(), 12)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == kept
    assert sum(len(r.runs) for r in got.values()) > 200


def test_odd_rows(spark, odd_documents):
    found = collapse_runs(odd_documents, "doc_id", "text")
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert len(rows) == odd_documents.count()
    by_key = {r[0]: r for r in rows}
    assert by_key[0] == (0, [], "") and by_key[2] == (2, [], "") and by_key[None][2] == "null key"
    assert by_key[8] == (8, [(0, 10000, 2)], "long words")
    assert by_key[7][1] == [(0, 12, 4)]
    best = {r.doc_id: r for r in run_digests(found, "doc_id").collect()}
    assert (best[8].n_runs, best[8].start, best[8].length, best[8].period, best[8].exponent_milli) == (1, 0, 10000, 2, 5_000_000)
    assert best[0].start is None and best[0].exponent_milli is None and len(best[0].runs_sha256) == 64
    assert collapse_runs(odd_documents.limit(0), "doc_id", "text").count() == 0


def test_equally_long_runs_report_the_first(spark):
    rows = spark.createDataFrame([(1, "a b " * 6 + "x " + "c d e " * 4)], "doc_id long, text string")
    row = run_digests(collapse_runs(rows, "doc_id", "text"), "doc_id").first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 12, 2)
