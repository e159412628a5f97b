import base64
import gzip
import io
import random
import tracemalloc
from collections import Counter
from functools import partial
from hashlib import sha1

from pyspark.sql import functions as F

from larder.llm import warc
from larder.llm.warc import LoserTree, capture_history, read_archives, write_pages

# Made-up pages: repeated and empty payloads, text that looks like a record, odd URLs.
PAGES = [
    (1, "https://www.b.example/x", "<p>same</p>"),
    (2, "http://a.example/é b\r\nWARC-Type: fake", "é\r\n\r\nWARC/1.1\r\n\r\n😀"),
    (3, None, None),
    (4, "https://www.b.example/x", "<p>same</p>"),
    (5, "", ""),
    (6, "http://a.example", "long " * 50000),
]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    at = F.timestamp_seconds(F.col("page_id"))
    write_pages(pages, "page_id", "url", "html", at, str(tmp_path / "archives"), per_file=2)
    read = {r.page_id: r for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {i: r.payload for i, r in read.items() if r.record_type == "response"} == {1: PAGES[0][2], 2: PAGES[1][2], 3: "", 6: PAGES[5][2]}
    assert {i: r.refers_to for i, r in read.items() if r.record_type == "revisit"} == {4: 1, 5: 3}
    for i, _, html in PAGES:
        data = (html or "").encode()
        assert (read[i].payload_bytes, read[i].payload_digest) == (len(data), base64.b32encode(sha1(data).digest()).decode())


def test_few_huge_pages_are_read_one_at_a_time():
    """Records made up for the test: 60 pages of 2 MB in one archive, of which only one is unpacked."""
    block = b"Content-Length: 2000000\r\n\r\n" + b"x" * 2000000
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\nWARC-Date: x\r\nWARC-Payload-Digest: sha1:x\r\nContent-Length: {}\r\n\r\n"
    record = lambda i: head.format(i, len(block)).encode() + block + b"\r\n\r\n"
    packed = gzip.compress(b"".join(map(record, range(60))), 1)
    tracemalloc.start()
    try:
        for i, found in enumerate(warc._records(gzip.open(io.BytesIO(packed)))):
            assert (found["page_id"], len(found["payload"])) == (i, 2000000)
        assert i == 59 and tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()


def test_repeated_page_ids_keep_their_rows(spark):
    """A page given twice has two captures, both responses."""
    pages = spark.createDataFrame([PAGES[0], PAGES[0], PAGES[3]], "page_id long, url string, html string")
    rows = capture_history(pages, "page_id", "url", "html", F.timestamp_seconds("page_id")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows) == [(1, "response", None), (1, "response", None), (4, "revisit", 1)]


def test_history_is_ordered(spark):
    pages = spark.createDataFrame(PAGES * 1, "page_id long, url string, html string")
    rows = capture_history(pages, "page_id", "url", "html", F.timestamp_seconds(100 - F.col("page_id"))).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert len(keys) == len(PAGES) and keys == sorted(keys)
    assert capture_history(pages.limit(0), "page_id", "url", "html", F.timestamp_seconds("page_id")).count() == 0


def test_history_merges_a_run_per_archive(spark, monkeypatch):
    runs, order = Counter(), warc.ordered_captures

    def ordered(captures, run, ranges):
        runs.update(str(r[0]) for r in captures.select(run).collect())
        return order(captures, run, ranges)

    monkeypatch.setattr(warc, "ordered_captures", ordered)
    monkeypatch.setattr(warc, "write_pages", partial(write_pages, per_file=2))
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = capture_history(pages, "page_id", "url", "html", F.timestamp_seconds(100 - F.col("page_id"))).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert len(keys) == len(PAGES) and keys == sorted(keys)
    assert len(runs) >= 3 and all(run.endswith(".gz") and n <= 2 for run, n in runs.items())


def test_loser_tree_merges_any_runs():
    rng = random.Random(6)
    for count in range(9):
        runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(30))) for _ in range(count)]
        assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)
