import random

import numpy as np

from larder.llm.toxicity import EVIDENCE, WINDOW, Network, learn, score, windows


def loss(network, evidence, shares, there, wanted):
    p = network.forward(network.embed(evidence, shares), there)[0]
    return -np.mean(wanted * np.log(p) + (1 - wanted) * np.log(1 - p))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(3)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, shares = rng.standard_normal((6, 5, EVIDENCE)), rng.random((6, 5, 256))
    there, wanted = np.arange(6)[:, None] < np.array([6, 1, 3, 6, 4]), rng.integers(0, 2, 5)
    for name, slope in network.gradients(x, shares, there, wanted).items():
        weights = network.weights[name]
        for at in list(np.ndindex(weights.shape))[:12]:
            kept, ends = weights[at], []
            for change in (1e-5, -1e-5):
                weights[at] = kept + change
                ends.append(loss(network, x, shares, there, wanted))
            weights[at] = kept
            assert abs((ends[0] - ends[1]) / 2e-5 - slope[at]) < 1e-6


def test_windows_cover_every_word():
    counts = np.array([0, 1, WINDOW, WINDOW + 1, 500, 0])
    starts, owners, ends = windows(counts)
    seen = np.zeros(counts.sum(), int)
    for a, b in zip(starts, ends):
        seen[a : min(a + WINDOW, b)] += 1
    assert seen.min() >= 1 and set(owners) == {1, 2, 3, 4}


def test_learns_words_and_stems(spark, odd_documents):
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randrange(40, 200))
        if i % 4 == 0:  # invented insults: one fixed word, and a stem with changing ends
            words[rng.randrange(len(words))] = rng.choice(["zorkil", "zorkil!", "vuxum" + rng.choice(plain)])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn(df, df.filter("doc_id < 400"), "doc_id", "text", "toxic")
    found = {r.doc_id: r.score for r in score(df.filter("doc_id >= 400"), "doc_id", "text", model).collect()}
    right = [(found[i] >= 0.3) == bool(y) for i, _, y in rows if i >= 400]
    assert np.mean(right) > 0.95
    odd = score(odd_documents, "doc_id", "text", model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert score(odd_documents.limit(0), "doc_id", "text", model).count() == 0
    assert learn(df, df.filter("toxic = 0"), "doc_id", "text", "toxic") is None


def test_sample_size_leaves_toxic_share(spark, monkeypatch):
    monkeypatch.setattr(Network, "train", lambda *_, **__: None)  # leaves the bias at its correction
    # made-up texts, a tenth of them labelled toxic
    df = spark.range(1000).selectExpr("id AS doc_id", "concat('word', id % 50, ' and more') AS text", "int(id % 10 = 0) AS toxic")
    for per_label in (2500, 50):
        model = learn(df, df, "doc_id", "text", "toxic", per_label=per_label)
        assert np.isclose(model.network.weights["bias"][0], np.log(0.1 / 0.9))
