import corpus_pipeline
from pyspark.sql import functions as F

# Made up for the test, credentials included.
CLEAN = "the quick brown fox number {} jumps over the lazy dog and runs {} miles away from {}"


def test_stages_take_effect(spark, tmp_path):
    rows = [(i, CLEAN.format(i * 7919, i * i, "xyz"[i % 3] * (i % 11)), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, "123 456", "en", "s0", 7), (101, None, "en", "s0", 0), (102, rows[3][1], None, None, 1)]
    rows += [(103, "my password = hunter2hunter2 is safe with you and nobody else here", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["language"](spark, docs, "")
    assert kept.columns == docs.columns and kept.filter("doc_id in (100, 101)").count() == 0 and kept.count() == 62
    single = stages["near duplicates"](spark, kept, "")
    ids = {r.doc_id for r in single.collect()}
    assert single.columns == docs.columns and 3 in ids and 102 not in ids
    masked = stages["secrets"](spark, single, "")
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and set(texts) == ids
    assert texts[103] == "my [secret] is safe with you and nobody else here" and texts[3] == rows[3][1]
    mixed = stages["mix"](spark, masked, "")
    assert mixed.columns == docs.columns
    tokens = stages["tokens"](spark, mixed, "")
    assert tokens.count() == mixed.count() and tokens.filter(F.size("ids") != F.col("n_tokens")).count() == 0


def test_different_texts_under_one_id_stay(spark):
    texts = [(7, CLEAN.format(1, 2, "a")), (7, "entirely other words are written here under the same number"), (7, CLEAN.format(1, 2, "a")), (8, CLEAN.format(1, 2, "a"))]
    texts += [(None, "a third text without any number to know it by"), (None, "and a fourth one that has nothing in common with it")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    single = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, "")
    assert sorted(map(str, single.collect())) == sorted(map(str, [docs.collect()[i] for i in (0, 1, 4, 5)]))
    assert single.columns == docs.columns


def test_whole_run_on_a_table(spark, tmp_path, odd_documents):
    rows = odd_documents.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.lit(1).cast("long").alias("n_chars"))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "n_tokens", "ids"]
    rows.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
