import random

import numpy as np

from larder.llm.language import PRODUCT, SPACE, WINDOW, Model, learn, ngrams, predict

# Made-up words in the manner of two languages.
WORDS = {"xa": ["the", "with", "shing", "tion"], "xb": ["ñado", "que", "ción", "los"]}


def test_learns_and_handles_odd_rows(spark, odd_documents):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=30)), lang) for i in range(120) for lang in WORDS]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn(df.filter("doc_id < 60"), "doc_id", "text", "lang")
    found = predict(df.filter("doc_id >= 60"), "doc_id", "text", model).join(df.dropDuplicates(["doc_id"]).select("doc_id"), "doc_id").collect()
    wanted = sorted(lang for i, _, lang in rows if i >= 60)
    assert sorted(r.lang_pred for r in found) == wanted and all(0 <= r.score <= 1 for r in found)
    odd = predict(odd_documents, "doc_id", "text", model).collect()
    assert len(odd) == odd_documents.count()
    assert all((r.lang_pred == "und") == (r.doc_id in (0, 1, 2)) for r in odd)
    assert predict(odd_documents.limit(0), "doc_id", "text", model).count() == 0


def test_no_labels_means_unknown(spark):
    df = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = learn(df, "doc_id", "text", "lang")
    assert model is None and predict(df, "doc_id", "text", model).first().lang_pred == "und"


def test_batches_score_as_single_windows_do():
    """Short texts and one that fills several matrix products, against plain sums of weights."""
    rng = random.Random(4)
    model = Model(("xa", "xb"), np.random.default_rng(4).standard_normal((SPACE, 2)).astype(np.float32))
    texts = ["".join(rng.choices("abcdeñ ", k=n)) + "a" for n in (0, 5, 700, WINDOW * (PRODUCT + 40), 3)]
    wanted = [np.mean([model.weights[w].sum(0) / np.sqrt(len(w)) for w in ngrams(t)], axis=0) for t in texts]
    assert np.allclose(model.scores(texts), wanted, atol=1e-3)
