"""The operators applied to the tables of an input folder, a row per document, page or vector."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, language, mixing, nearest, repeated_text, secret_scan, shards, simhash, toxicity, vector_codes, vector_dedup, warc
from larder.llm.storage import stored


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 16, its place in the shard, and its shard of 17."""
    return shards.shard_rows(_read(spark, data_dir, "documents"), "doc_id", "text", 16)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(_read(spark, data_dir, "documents"), "doc_id", "text", vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secret_scan.scan(_read(spark, data_dir, "documents"), "doc_id", "text")
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = secret_scan.as_text(F.filter("spans", lambda s: s["kind"].isin(*base)))
    return found.select("doc_id", *map(count, base), F.sha2(listed, 256).alias("base_sha256"), secret_scan.as_text(F.col("spans")).alias("spans"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, at weights 5, 2, 1, and the output
    shard and the place in it of every time that it is drawn."""
    mixed = mixing.mix(_read(spark, data_dir, "documents").select("doc_id", "text", "source"), "doc_id", "text", "source")
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of 4-word shingles, and groups within 4 bits."""
    groups = simhash.near_duplicates(_read(spark, data_dir, "documents"), "doc_id", "text", shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label linked at a cosine of 0.98 or more, and the one of each group to keep."""
    return vector_dedup.near_duplicates(_read(spark, data_dir, "embeddings"), "vec_id", "embedding", "label", least=0.98)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the rows that are not held out."""
    docs = _read(spark, data_dir, "documents")
    held_out = language.held_out("doc_id")
    model = language.learn(docs.filter(~held_out), "doc_id", "text", "lang")
    return language.predict(docs, "doc_id", "text", model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives, read back, and listed by site and time.

    The pages carry no capture time, so each counts as captured a second after the one before."""
    captured_at = F.timestamp_seconds(F.lit(1704067200) + F.col("page_id"))
    history = warc.capture_history(_read(spark, data_dir, "pages"), "page_id", "url", "html", captured_at)
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _read(spark, data_dir, "embeddings")
    return nearest.search(vectors.filter("vec_id % 20 = 0"), vectors, "vec_id", "embedding", wanted=20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score per document, learnt from the labelled rows that are not held out."""
    docs, held_out = _read(spark, data_dir, "documents"), language.held_out("doc_id")
    labels = _read(spark, data_dir, "labels").filter(~language.held_out("doc_id"))
    model = toxicity.learn(docs, labels, "doc_id", "text", "toxic")
    scores = toxicity.score(docs, "doc_id", "text", model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_codes_of_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as 16 codes, with its error, that of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(_read(spark, data_dir, "embeddings"), "vec_id", "embedding", ("label",))
    codes = stored(codes, "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats, in strings of 200 bytes, and a digest of the rest."""
    cut = repeated_text.cut_repeats(_read(spark, data_dir, "documents"), "doc_id", "text", width=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
