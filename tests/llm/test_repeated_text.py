import random
from collections import Counter

import pytest

from larder.llm.repeated_text import cut_repeats, repeated_places


def brute_force(texts, width):
    """Removed stretches and kept bytes, from a count of all strings of `width` bytes."""
    counts = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if counts[t[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        edges = [i for i in range(len(t) + 1) if (i and gone[i - 1]) != (i < len(t) and gone[i])]
        yield list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)


def test_suffix_arrays_find_every_repeated_string():
    rng = random.Random(1)
    for letters in (b"ab", b"a", b"\x00\xff", b"abcdefgh") * 40:
        pieces = [bytes(rng.choices(letters, k=rng.randrange(12, 60))) for _ in range(rng.randrange(1, 12))]
        pieces += [pieces[0][:20] + b"zz"] * rng.randrange(3)
        counts = Counter(p[i : i + 12] for p in pieces for i in range(len(p) - 11))
        assert [f.tolist() for f in repeated_places(pieces, 12)] == [[counts[p[i : i + 12]] > 1 for i in range(len(p) - 11)] for p in pieces]


@pytest.mark.parametrize("crowd", [2000, 3])
def test_cuts_equal_a_count_of_all_strings(spark, crowd):
    rng = random.Random(3)
    words = [f"{rng.randrange(10**6):x}" for _ in range(4000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = prose(60), [None, "", "short", "ab" * 500, "é" * 150]
    for i in range(120):
        text = prose(rng.randrange(5, 120))
        if i % 3 == 0:  # a passage that many texts share, cut off at different places
            at = rng.randrange(len(text))
            text = text[:at] + passage[rng.randrange(60) : len(passage) - rng.randrange(60)] + text[at:]
        if i % 10 == 1:  # an exact copy or a near one
            text = texts[-1][: rng.choice([None, 300, 500])] + rng.choice(["", "!"])
        texts.append(text)
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    rows += [rows[20], (None, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    got = {(r.doc_id, bytes(r.kept), tuple(map(tuple, r.spans)), r.n_bytes): 1 for r in cut_repeats(docs, "doc_id", "text", width=80, gram=24, crowd=crowd).collect()}
    data = [(t or "").encode() for _, t, _ in rows]
    wanted = {(i, kept, tuple(spans), len(d)): 1 for (i, _, _), d, (spans, kept) in zip(rows, data, brute_force(data, 80))}
    assert got == wanted and sum(len(k[2]) for k in got) > 50


def test_odd_rows(spark, odd_documents):
    rows = {r.doc_id: r for r in cut_repeats(odd_documents, "doc_id", "text").collect()}
    assert rows[0].n_bytes == 0 and rows[9].kept == b"" and rows[8].kept == b"" and rows[4].spans == []
    assert cut_repeats(odd_documents, "doc_id", "text").count() == odd_documents.count()
    assert cut_repeats(odd_documents.limit(0), "doc_id", "text").count() == 0
