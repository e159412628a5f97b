"""What the batch jobs store and publish, read back by other means than the jobs' own results."""

import json

from pyspark.sql import functions as F

from larder import entrypoints as E
from larder.operators import quality as Q
from larder.plans import vault as V
from larder.plans.staging import canonical_json
from larder.sources.warehouse import TableStore


def same(left, right):
    left = left.select(*right.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_changed_orders_reach_the_staging_table(spark, smallest, tmp_path):
    changes = E.upsert_order_events(spark, smallest, str(tmp_path))
    stored = TableStore(spark, str(tmp_path)).read("order_events")
    columns = ("object_id", "object_type", "sent_dttm", canonical_json(F.col("payload")).alias("payload"))
    assert same(stored.select(*columns), E.warehouse(spark, smallest).stage_orders().select(*columns))
    assert changes.count() > 0 and changes.select("object_id").exceptAll(stored.select("object_id")).count() == changes.count() - changes.select("object_id").distinct().count()


def test_change_counts_compute_each_table_once(spark, smallest):
    kept = []
    wh = E.warehouse(spark, smallest, lambda rows, name: kept.append(name) or spark.createDataFrame([], rows.schema))
    Q.batch_change_counts(wh)
    tables = set(V.VAULT_TABLES) - {"s_order_status"}  # its writes are counted straight from the feed
    assert sorted(kept) == sorted([*tables, "assessed", "feed", "product-ranges", "category-ranges"])


def test_second_load_of_a_batch_is_compared_once(spark, smallest):
    kept = []
    wh = E.warehouse(spark, smallest, lambda rows, name: kept.append(name) or spark.createDataFrame([], rows.schema))
    Q.rerun_last_batch(wh)
    assert len(kept) == len(set(kept)) and {*V.VAULT_TABLES, *(f"changed-{t}" for t in V.VAULT_TABLES)} <= set(kept)
