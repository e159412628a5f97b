"""Web archives: write pages as WARC 1.1 records, read archives back, and order their captures.

Spark writes the archives itself, so commits are safe against lost tasks and any storage that Spark
knows will do. Repeated payloads are stored once and revisited. The capture index is an external
merge: every archive gives a run sorted by URL key and time, and runs are merged with a loser tree
into one globally ordered history.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import checkpoint_root

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, url_key string, captured_at string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string, archive string"
# The most captures, on average, that one task merges.
RANGE = 100_000
# RFC 4648 alphabet, and the digits that conv() uses for base 32
BASE32, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the UTF-8 payload in upper-case base 32: 8 letters for every 10 hex digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def url_key(url: Column) -> Column:
    """The host's labels in reverse order, then path and query in lower case: equal sites sort
    together. A null URL has an empty key."""
    plain = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(plain, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)", 1)
    path = F.regexp_replace(plain, r"^[a-z][a-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def write_pages(pages: DataFrame, key: str, url: str, html: str, captured_at: Column, folder: str, per_file: int = 5000) -> None:
    """Write a WARC record for every page to gzipped archives of at most `per_file` records.

    Of pages with equal payloads, the one with the smallest key is a response and the others are
    revisits of it, without payload. A null payload is empty. Pages that share a key have a record each. White space
    and control characters in URLs are percent-encoded, so they can't end a header."""
    rows = pages.select(
        F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumn("digest", payload_digest(F.col("html")))
    first = pages.select(payload_digest(F.coalesce(F.col(html), F.lit(""))).alias("digest"), F.col(key).cast("long").alias("id"))
    first = first.groupBy("digest").agg(F.min("id").alias("first"))
    rows = rows.join(first, "digest")
    again = F.col("id") > F.col("first")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length("html"), F.lit(LINE * 2))
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c), F.lit(">"))
    safe = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), safe),  # null without URL, so left out
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: "), name("first"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws(LINE, *lines), F.lit(LINE * 2), block)
    # a record ends with two line ends: the separator that Spark writes after each row
    rows.select(record.alias("value")).write.option("maxRecordsPerFile", per_file).option("compression", "gzip").text(folder, lineSep=LINE * 2)


def _records(archive: BinaryIO) -> Iterator[dict]:
    """The records of one archive, unpacked one at a time; lengths in the headers say where each ends."""
    while archive.readline():  # the version line
        head = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        http, _, payload = archive.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        archive.read(4)  # the two line ends after a record
        number = lambda name: int(head[name].rpartition(":")[2].rstrip(">")) if name in head else None
        yield {
            "page_id": number("WARC-Record-ID"), "url": head.get("WARC-Target-URI"), "captured_at": head["WARC-Date"],
            "record_type": head["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload": payload.decode() if head["WARC-Type"] == "response" else None,
        }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row per record of all archives in a folder, with the archive's path. Revisits have no
    payload of their own; without `payloads`, no row has one.

    A task holds one packed archive and about a megabyte of records (or one longer record)."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "captured_at": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.string(), "archive": pa.string()}
    schema = pa.schema(kinds.items())

    def batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for path, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for record in _records(gzip.open(pa.BufferReader(content.as_buffer()))):
                    if not payloads:
                        record["payload"] = None
                    rows.append(record | {"archive": path.as_py()})
                    size += 1000 + len(record["payload"] or "")
                    if size >= 1 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    columns = ", ".join(c for c in RECORD.split(", ") if not c.startswith("url_key"))
    return files.mapInArrow(batches, columns)


class LoserTree:
    """Merges sorted runs. Each inner node keeps the run that lost there, so the next smallest row
    costs one comparison per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs, self.heads = runs, [next(r, None) for r in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._replay(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's head comes first; a run that has ended comes last."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return self.heads[a] <= self.heads[b]

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.losers[0]] is not None:
            winner = self.losers[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def ordered_captures(captures: DataFrame, run: str, ranges: int) -> DataFrame:
    """The captures in the order of URL key, time and page, over all partitions.

    The column `run` says which archive a row comes from, and is left out of the result. The key space
    is cut into as many `ranges`, by URL key and time together, so a site with very many captures is
    spread too. Each task merges the sorted runs of its range, which it holds in memory."""
    key = ["url_key", "captured_at", "page_id"]
    rows = captures.select(*key, *[c for c in captures.columns if c not in key])
    # each archive's part of a range arrives as a sorted run
    runs = rows.repartitionByRange(ranges, *key).sortWithinPartitions(run, *key)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        columns = [table[c].to_pylist() for c in key]
        names = table[run].to_pylist()
        starts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]] + [len(names)]
        ranges = [zip(*(c[a:b] for c in columns), range(a, b), strict=True) for a, b in zip(starts, starts[1:], strict=False)]
        merged = table.take(pa.array([row[-1] for row in LoserTree(ranges)])).drop_columns(run)
        yield from merged.to_batches(max_chunksize=10000)

    return runs.mapInArrow(merge, rows.drop(run).schema)


def capture_history(pages: DataFrame, key: str, url: str, html: str, captured_at: Column) -> DataFrame:
    """Archive all pages, read the archives back, and list the captures in global order.

    Columns: url_key, captured_at, page_id, url, record_type, refers_to, payload_digest and
    payload_bytes. Null URLs come first, null payloads are empty, and an empty table gives an
    empty result. The archives stay in a new folder below the shared checkpoint folder."""
    spark = pages.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_pages(pages, key, url, html, captured_at, folder)
    captures = read_archives(spark, folder, payloads=False).drop("payload").withColumn("url_key", url_key(F.col("url")))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-pages.count() // RANGE))
    return ordered_captures(captures, "archive", ranges)
