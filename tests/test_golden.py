"""A hand-worked two-batch example: three orders, then a re-sent order with a renamed item,
a higher cost and a late closing. All names and values are made up for the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder import entrypoints as E
from larder.plans.warehouse import OrderWarehouse
from larder.sources.tables import DOC_LOG_SCHEMA, MESSAGE_SCHEMA, STAGING_SCHEMA

LOAD_1 = dt.datetime(2024, 2, 1)
LOAD_2 = dt.datetime(2024, 2, 2)
OPEN_END = dt.datetime(4000, 1, 1)


def order(oid, user, items, cost, statuses, final, sent):
    return json.dumps(
        {
            "object_id": oid,
            "object_type": "order",
            "sent_dttm": sent,
            "payload": {
                "date": statuses[-1][1] if oid == 1 else statuses[0][1],
                "cost": cost,
                "payment": cost,
                "final_status": final,
                "user": {"id": user},
                "restaurant": {"id": "r1"},
                "order_items": [{"id": i, "name": n} for i, n in items],
                "statuses": [{"status": s, "dttm": d} for s, d in statuses],
            },
        }
    )


MESSAGES = [
    (1, order(1, "u1", [("p1", "Borscht"), ("p2", "Ramen"), ("p1", "Borscht")], 300,
              [("CLOSED", "2024-01-31 11:00:00"), ("OPEN", "2024-01-31 10:00:00")], "CLOSED", "2024-01-31 11:00:05"), 1),
    (2, order(2, "u1", [("p1", "Borscht"), ("p3", "Tea")], 150, [("OPEN", "2024-01-31 12:00:00")], "OPEN", "2024-01-31 12:00:05"), 1),
    (3, order(3, "u2", [], 0, [("OPEN", "2024-01-31 13:00:00"), ("CLOSED", "2024-01-31 13:30:00")], "CLOSED", "2024-01-31 13:30:05"), 1),
    (4, order(2, "u1", [("p1", "Borscht XL"), ("p3", "Tea")], 160,
              [("OPEN", "2024-01-31 12:00:00"), ("CLOSED", "2024-02-01 09:00:00")], "CLOSED", "2024-02-01 09:00:05"), 2),
]

USERS = [
    ("u1", json.dumps({"_id": "u1", "name": "Ann", "login": "ann"}), dt.datetime(2024, 1, 1)),
    ("u2", json.dumps({"_id": "u2", "name": "Bob", "login": "bob"}), dt.datetime(2024, 1, 1)),
]
RESTAURANTS = [
    ("r1", json.dumps({"_id": "r1", "name": "Cafe", "menu": [
        {"_id": "p1", "category": "Soup"}, {"_id": "p2", "category": "Soup"}, {"_id": "p3", "category": "Drink"}]}),
     dt.datetime(2024, 1, 1)),
]


def warehouse(spark, through):
    rows = []
    for seq, value, batch in MESSAGES:
        if batch > through:
            continue
        load = LOAD_1 if batch == 1 else LOAD_2
        rows.append((seq, value, load - dt.timedelta(hours=6), (load - dt.timedelta(days=1)).date(), load))
    msgs = spark.createDataFrame(rows, "seq bigint, value string, kafka_ts timestamp_ntz, batch_day date, load_ts timestamp_ntz")
    users = spark.createDataFrame(USERS, DOC_LOG_SCHEMA)
    rests = spark.createDataFrame(RESTAURANTS, DOC_LOG_SCHEMA)
    return OrderWarehouse(msgs, users, rests, spark.createDataFrame([], STAGING_SCHEMA))


@pytest.fixture(scope="module")
def batches(spark):
    return warehouse(spark, 1), warehouse(spark, 2)


def count(wh, table):
    return wh.table(table).count()


def test_hub_and_link_rows(batches):
    for wh in batches:
        assert [count(wh, t) for t in ["h_order", "h_user", "h_product", "h_restaurant", "h_category"]] == [3, 2, 3, 1, 2]
        assert [count(wh, t) for t in ["l_order_product", "l_order_user", "l_product_category", "l_product_restaurant"]] == [4, 3, 3, 3]


def test_satellite_rows(batches):
    sats = ["s_order_cost", "s_order_status", "s_product_names", "s_restaurant_names", "s_user_names"]
    assert [count(batches[0], t) for t in sats] == [3, 5, 3, 1, 2]
    assert [count(batches[1], t) for t in sats] == [4, 6, 4, 1, 2]


def test_order_2_history(batches):
    wh = batches[1]
    cost = wh.table("s_order_cost").where("order_id = 2").orderBy("start_dt").collect()
    assert [(r.cost, r.start_dt, r.end_dt) for r in cost] == [
        (Decimal("150.00000"), LOAD_1, dt.datetime(2024, 2, 1, 23, 59, 59)),
        (Decimal("160.00000"), LOAD_2, OPEN_END),
    ]
    status = wh.table("s_order_status").where("order_id = 2").orderBy("start_dt").collect()
    assert [(r.status, r.end_dt) for r in status] == [
        ("OPEN", dt.datetime(2024, 2, 1, 8, 59, 59)),
        ("CLOSED", OPEN_END),
    ]


def test_marts(batches):
    first, second = batches
    prod = lambda wh: sorted((r.user_id, r.product_name, r.order_cnt) for r in wh.table("user_product_counters").collect())
    cat = lambda wh: sorted((r.user_id, r.category_name, r.order_cnt) for r in wh.table("user_category_counters").collect())
    assert prod(first) == [("u1", "Borscht", 1), ("u1", "Ramen", 1)]
    assert cat(first) == [("u1", "Soup", 1)]
    assert prod(second) == [("u1", "Borscht XL", 2), ("u1", "Ramen", 1), ("u1", "Tea", 1)]
    assert cat(second) == [("u1", "Drink", 1), ("u1", "Soup", 2)]


def test_recounts_that_find_nothing_new_are_no_writes(batches):
    products, categories = batches[1].mart_writes
    # Ann's order of Ramen is counted again with the second batch, and is as it was
    assert sorted((r.product_id, r.load_ts) for r in products.collect()) == [("p1", LOAD_1), ("p1", LOAD_2), ("p2", LOAD_1), ("p3", LOAD_2)]
    assert sorted((r.category_name, r.load_ts) for r in categories.collect()) == [("Drink", LOAD_2), ("Soup", LOAD_1), ("Soup", LOAD_2)]


def test_events(batches):
    ev = batches[1].closed_order_events().select("seq", "object_id", F.size("products").alias("n")).collect()
    assert sorted((r.object_id, r.n) for r in ev) == [(1, 3), (2, 2), (3, 0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The same example as an input folder, with one message that is no order."""
    place = tmp_path_factory.mktemp("example")
    arrived = lambda batch: (LOAD_1 if batch == 1 else LOAD_2) - dt.timedelta(hours=6)
    messages = [(seq, value, arrived(batch)) for seq, value, batch in MESSAGES] + [(5, '{"object_type": "note"}', arrived(2))]
    for name, rows, schema in (
        ("order_messages", messages, MESSAGE_SCHEMA), ("user_docs", USERS, DOC_LOG_SCHEMA),
        ("restaurant_docs", RESTAURANTS, DOC_LOG_SCHEMA), ("staged_orders", [], STAGING_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{place}/{name}.parquet")
    return str(place)


JAN_31, FEB_1 = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
EXPECTED = {
    ("filter_orders", "seq"): {(1,), (2,), (3,), (4,)},
    ("decode_messages", "seq, kind, object_id, n_items, n_statuses"): {
        (1, "order", 1, 3, 2), (2, "order", 2, 2, 1), (3, "order", 3, 0, 2), (4, "order", 2, 2, 2), (5, "other", None, None, None),
    },
    ("current_restaurant_menus", "*"): {("r1", "p1", "Cafe", "Soup", 0), ("r1", "p2", "Cafe", "Soup", 1), ("r1", "p3", "Cafe", "Drink", 2)},
    ("order_headers", "order_id, int(cost), final_status, user_login, restaurant_name, n_items"): {
        (1, 300, "CLOSED", "ann", "Cafe", 3), (2, 160, "CLOSED", "ann", "Cafe", 2), (3, 0, "CLOSED", "bob", "Cafe", 0),
    },
    ("order_items", "order_id, position, product_id, product_name, category"): {
        (1, 0, "p1", "Borscht", "Soup"), (1, 1, "p2", "Ramen", "Soup"), (1, 2, "p1", "Borscht", "Soup"),
        (2, 0, "p1", "Borscht XL", "Soup"), (2, 1, "p3", "Tea", "Drink"),
    },
    ("order_statuses", "order_id, position, status, hour(dttm)"): {
        (1, 0, "CLOSED", 11), (1, 1, "OPEN", 10), (2, 0, "OPEN", 12), (2, 1, "CLOSED", 9), (3, 0, "OPEN", 13), (3, 1, "CLOSED", 13),
    },
    ("upsert_order_events", "batch_day, object_id, action"): {(JAN_31, 1, "insert"), (JAN_31, 2, "insert"), (JAN_31, 3, "insert"), (FEB_1, 2, "update")},
    ("restaurant_product_popularity", "*"): {("r1", "p1", "Borscht XL", 2), ("r1", "p2", "Ramen", 1), ("r1", "p3", "Tea", 1)},
    ("user_doc_history", "user_id, name, login, valid_to"): {("u1", "Ann", "ann", None), ("u2", "Bob", "bob", None)},
}


@pytest.mark.parametrize("query, columns", EXPECTED)
def test_queries_give_the_rows_worked_out_by_hand(spark, folder, query, columns):
    found = [tuple(r) for r in getattr(E, query)(spark, folder).selectExpr(*columns.split(", ")).collect()]
    assert len(found) == len(set(found)) and set(found) == EXPECTED[query, columns]


def test_changes_per_batch(spark, folder):
    """The second batch re-sends order 2: its text, cost, status and an item's name change."""
    found = {(r.batch_day, r.table_name): (r.inserted, r.updated) for r in E.batch_change_counts(spark, folder).collect()}
    assert len(found) == 34
    second = {table: n for (day, table), n in found.items() if day == FEB_1 and n != (0, 0)}
    assert second == {
        "order_events": (0, 1), "s_order_cost": (1, 1), "s_product_names": (1, 1), "s_order_status": (1, 1),
        "user_product_counters": (1, 1), "user_category_counters": (1, 1),
    }
    assert found[JAN_31, "order_events"] == (3, 0) and found[JAN_31, "l_order_product"] == (4, 0) and found[JAN_31, "s_order_status"] == (5, 0)
