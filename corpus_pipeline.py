"""From raw documents to training tokens in five stages.

Each stage takes the documents that the one before kept, works on all of them, and returns them
with the same columns; the last returns tokens. `run` writes every stage to the shared checkpoint
folder and reads it again, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, language, mixing, secret_scan, simhash
from larder.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language from its text; documents without any letter go."""
    model = language.learn(docs.filter(~language.held_out("doc_id")), "doc_id", "text", "lang")
    found = docs.withColumn("lang", language.predicted(F.col("text"), model)["lang_pred"])
    return found if model is None else found.filter(F.col("lang") != language.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near copies.

    A document is known by its doc_id and text together, so different texts under one doc_id are
    separate documents; a null doc_id counts as the smallest."""
    known = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("print")).alias("document"), "text")
    groups = simhash.near_duplicates(known, "document", "text", shingle=4, distance=4)
    kept = groups.filter(F.col("document") == F.col("component_id")).select("document")
    # the join deals the rows by document already, so repeated rows go without another shuffle
    return known.select("row", "document").join(kept, "document", "left_semi").dropDuplicates(["document"]).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redact(docs, "doc_id", "text").withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources weigh 5, 2, 1, repeating; a repeated one has several rows."""
    return mixing.mixed_rows(mixing.mix(docs, "doc_id", "text", "source"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode(docs, "doc_id", "text", vocabulary, decoded=False)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
