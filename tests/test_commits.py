"""Stored attempts, broker positions and the shared folder rule, on rows made up for the tests."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.quality import checked_part, warehouse_violations
from larder.session import checkpoint_root
from larder.sources.commits import read_attempts, write_attempt
from larder.sources.history import Change, TableHistory
from larder.sources.warehouse import TableStore

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_the_latest_attempt_counts_even_without_rows(spark, tmp_path):
    place = str(tmp_path / "table")
    read = lambda: sorted((r.batch_id, r.k) for r in read_attempts(spark, place, SCHEMA).collect())
    assert read() == []
    write_attempt(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), place, 0)
    write_attempt(spark.createDataFrame([(3, "c")], SCHEMA), place, 1)
    assert read() == [(0, 1), (0, 2), (1, 3)]
    write_attempt(spark.createDataFrame([], SCHEMA), place, 0)
    assert read() == [(1, 3)]


def test_the_rows_of_one_load_are_read_by_many_tasks(spark, tmp_path):
    place = str(tmp_path / "table")
    write_attempt(spark.range(1000).selectExpr("id AS k", "'v' AS v").repartition(4), place, 0)
    size, broadcast = "spark.sql.files.maxPartitionBytes", "spark.sql.autoBroadcastJoinThreshold"
    before = {key: spark.conf.get(key) for key in (size, broadcast)}
    try:
        spark.conf.set(size, "4k")
        spark.conf.set(broadcast, "-1")
        tasks = read_attempts(spark, place, SCHEMA).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(tasks) >= 4 and sum(t["count"] for t in tasks) == 1000


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    store, key = TableHistory(spark, str(tmp_path), buckets=1), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    orders = spark.range(20_000).selectExpr("id AS order_id", "timestamp_ntz'2024-01-01' AS load_dt", "timestamp_ntz'2024-01-01' AS order_dt", "timestamp_ntz'2024-01-01' AS written_at")
    change = Change(dt.datetime(2024, 1, 1))
    try:
        spark.conf.set(key, "16k")
        store.write(change, "h_order", orders.repartition(8))
    finally:
        spark.conf.set(key, before)
    store.commit(change)
    assert store.read("h_order").count() == 20_000
    assert len(list(tmp_path.glob("h_order/commit=*/bucket=0/*.parquet"))) > 1


def test_only_a_missing_path_is_an_empty_table(spark):
    with pytest.raises(Exception, match="nowhere"):
        read_attempts(spark, "nowhere://host/table", SCHEMA)


def test_a_cluster_needs_a_shared_folder():
    session = lambda master: SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=SimpleNamespace(master=master))
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError):
            checkpoint_root(session(master))


def test_stored_rows_have_surrogate_and_hub_keys(spark, tmp_path):
    store, at = TableStore(spark, str(tmp_path)), dt.datetime(2024, 1, 1)
    store.write("h_order", spark.createDataFrame([(7, at, at)], "order_id long, load_dt timestamp_ntz, order_dt timestamp_ntz"), 0)
    store.write("l_order_user", spark.createDataFrame([(7, "u", at)], "order_id long, user_id string, load_dt timestamp_ntz"), 0)
    order, link = (store.read(t, stored_keys=True).first() for t in ("h_order", "l_order_user"))
    assert link.h_order_pk == order.h_order_pk and link.load_src == order.load_src and link.l_order_user_pk != link.h_user_pk


def test_each_constraint_reports_its_seeded_fault(spark):
    """One wrong row per kind of rule: a missing value, a repeated key, a dangling reference, two
    open versions and a negative count."""
    at, end = dt.datetime(2024, 1, 1), dt.datetime(4000, 1, 1)
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    hub = lambda k, rows: make([(r, at) for r in rows], f"{k} string, load_dt timestamp_ntz")
    link = lambda a, b, rows: make([(*r, at) for r in rows], f"{a} string, {b} string, load_dt timestamp_ntz")
    version = lambda k, rows: make([(r, "n", at, e) for r, e in rows], f"{k} string, name string, start_dt timestamp_ntz, end_dt timestamp_ntz")
    tables = {
        "order_events": make([("1", "p")], "object_id string, payload string"),
        "h_order": hub("order_id", ["1"]), "h_user": hub("user_id", ["u", "u"]), "h_product": hub("product_id", ["p"]),
        "h_restaurant": make([("r", None)], "restaurant_id string, load_dt timestamp_ntz"), "h_category": hub("category_name", ["c"]),
        "l_order_product": link("order_id", "product_id", [("1", "p")]), "l_order_user": link("order_id", "user_id", [("1", "nobody")]),
        "l_product_category": link("product_id", "category_name", [("p", "c")]), "l_product_restaurant": link("product_id", "restaurant_id", [("p", "r")]),
        "s_order_cost": version("order_id", [("1", end)]), "s_user_names": version("user_id", [("u", end)]),
        "s_product_names": version("product_id", [("p", end), ("p", end)]), "s_restaurant_names": version("restaurant_id", [("r", end)]),
        "s_order_status": version("order_id", [("1", end)]),
        "user_product_counters": make([("u", "p", -1)], "user_id string, product_id string, order_cnt long"),
        "user_category_counters": make([("u", "c", 1)], "user_id string, category_name string, order_cnt long"),
    }
    found = {(r.table_name, r.rule): r.violations for r in warehouse_violations(tables).collect()}
    assert found == {
        ("h_user", "unique:user_id"): 1,
        ("h_restaurant", "not_null:load_dt"): 1,
        ("l_order_user", "references:h_user.user_id"): 1,
        ("s_product_names", "unique:product_id,end_dt"): 1,
        ("s_product_names", "one_open_version"): 1,
        ("user_product_counters", "order_cnt >= 0"): 1,
    }
    parts = {name: checked_part(name, table) for name, table in tables.items()}
    assert {(r.table_name, r.rule): r.violations for r in warehouse_violations(parts).collect()} == found
    assert dict(parts["order_events"].dtypes) == {"object_id": "string", "payload": "boolean"}
