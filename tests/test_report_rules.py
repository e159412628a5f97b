"""Reports on small hand-worked inputs, all made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from larder.plans import reports as R

D = dt.datetime
HEADERS = "order_id long, restaurant_id string, user_id string, order_dt timestamp_ntz, cost decimal(19,5), payment decimal(19,5), final_status string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def headers(spark):
    made = [
        (1, "r1", "u1", D(2024, 1, 1, 10), 10, 9, "CLOSED"),
        (2, "r1", "u1", D(2024, 1, 7, 23), 20, 20, "CANCELLED"),
        (3, "r1", "u2", D(2024, 1, 8), 30, 30, "CLOSED"),
        (4, "r1", "u1", D(2024, 3, 31, 1), 5, 5, "CLOSED"),
        (5, "r2", "u2", D(2024, 2, 1), 7, 7, "CLOSED"),
        (6, "r2", "u3", D(2024, 2, 1, 5), 8, 8, "OPEN"),
    ]
    return spark.createDataFrame([(*r[:4], Decimal(r[4]), Decimal(r[5]), r[6]) for r in made], HEADERS)


@pytest.fixture(scope="module")
def items(spark):
    made = [(1, "p1", "soup"), (1, "p1", "soup"), (1, "p2", "tea"), (2, "p1", "soup"), (3, "p1", "soup"), (4, "p3", "tea"), (5, "p1", None)]
    return spark.createDataFrame(made, "order_id long, product_id string, category string")


@pytest.fixture
def summer_time_zone(spark):
    """A session zone whose clocks skip 2024-03-31 02:00 to 03:00."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_delivery_times_ignore_the_session_zone(spark, headers, summer_time_zone):
    made = [
        (1, "OPEN", D(2024, 1, 1, 10)), (1, "OPEN", D(2024, 1, 1, 10, 5)), (1, "CLOSED", D(2024, 1, 1, 10, 20)), (1, "CLOSED", D(2024, 1, 1, 10, 30)),
        (3, "OPEN", D(2024, 1, 8)), (3, "CLOSED", D(2024, 1, 8, 0, 30)),
        (4, "OPEN", D(2024, 3, 31, 1, 30)), (4, "CLOSED", D(2024, 3, 31, 3, 30)),
        (5, "OPEN", D(2024, 2, 1)), (2, "OPEN", D(2024, 1, 7)), (2, "CLOSED", D(2024, 1, 9)),
    ]
    statuses = spark.createDataFrame(made, "order_id long, status string, dttm timestamp_ntz")
    assert rows(R.delivery_time_stats(headers, statuses)) == [("r1", 3, 30.0, 120.0, 120.0)]


def test_status_durations_keep_the_last_entry_of_an_instant(spark, summer_time_zone):
    a, b, c = D(2024, 3, 31, 1, 30), D(2024, 3, 31, 3, 30), D(2024, 3, 31, 3, 31)
    made = [(1, 2, "CLOSED", c), (1, 0, "OPEN", a), (1, 1, "COOKING", a), (1, 3, "DELIVERING", b), (2, 0, "OPEN", a), (2, 1, "COOKING", None)]
    statuses = spark.createDataFrame(made, "order_id long, position int, status string, dttm timestamp_ntz")
    assert rows(R.order_status_durations(statuses)) == [(1, a, "COOKING", 7200), (1, b, "DELIVERING", 60)]


def test_orphans_count_an_id_once_per_message(spark):
    order = lambda user, restaurant, *ids: json.dumps({"payload": {"user": {"id": user}, "restaurant": {"id": restaurant}, "order_items": [{"id": i} for i in ids]}})
    orders = spark.createDataFrame([(1, order("u1", "r9", "p9", "p9", "p1")), (2, order("u9", "r9", "p9", None)), (3, order(None, "r1")), (4, '{"payload": {}}')], "seq long, value string")
    docs = lambda *d: spark.createDataFrame(list(d), "doc_key string, doc string, saved_at timestamp_ntz")
    menu = json.dumps({"menu": [{"_id": "p1", "category": "soup"}]})
    found = R.orphan_references(orders, docs(("u1", None, None), (None, "x", None)), docs(("r1", menu, None), ("r2", "no json", None)))
    assert rows(found) == [("product", "p9", 2), ("restaurant", "r9", 2), ("user", "u9", 1)]


def test_hourly_summary_counts_repeats_where_they_arrive(spark):
    at = lambda hour, minute: D(2024, 1, 1, hour, minute)
    made = [(1, "a", at(1, 0), "order", None), (2, "a", at(1, 9), "order", None), (3, "", at(1, 59), "unreadable", "bad"), (4, "a", at(2, 0), "order", "bad"),
            (5, "", at(2, 1), "unreadable", "bad"), (6, None, at(2, 2), "unreadable", "bad"), (7, None, at(3, 0), "other", None), (8, "b", at(0, 30), "other", None)]
    table = spark.createDataFrame(made, "seq long, value string, kafka_ts timestamp_ntz, kind string, reason string")
    found = R.ingest_hourly_summary(table.select("seq", "value", "kafka_ts"), table.drop("value"))
    assert rows(found) == [(at(0, 0), 1, 1, 0, 0, 0), (at(1, 0), 3, 0, 1, 2, 1), (at(2, 0), 3, 0, 3, 0, 2), (at(3, 0), 1, 1, 0, 0, 0)]


def test_revenue_cancellations_and_cohorts(headers):
    day = dt.date
    assert rows(R.daily_restaurant_revenue(headers))[0] == ("r1", day(2024, 1, 1), 1, Decimal("10.00000"), Decimal("9.00000"))
    assert rows(R.cancellation_rate_weekly(headers)) == [
        ("r1", day(2024, 1, 1), 2, 1, 0.5), ("r1", day(2024, 1, 8), 1, 0, 0.0), ("r1", day(2024, 3, 25), 1, 0, 0.0), ("r2", day(2024, 1, 29), 2, 0, 0.0),
    ]
    assert rows(R.user_cohort_retention(headers)) == [
        (day(2024, 1, 1), day(2024, 1, 1), 2, 2), (day(2024, 1, 1), day(2024, 2, 1), 1, 2), (day(2024, 1, 1), day(2024, 3, 1), 1, 2),
    ]


def test_products_and_categories_count_orders(headers, items):
    assert rows(R.restaurant_top_products(headers, items, top=2)) == [("r1", 1, "p1", 2), ("r1", 2, "p2", 1), ("r2", 1, "p1", 1)]
    assert rows(R.category_share_by_restaurant(headers, items)) == [("r1", "soup", 2, 2 / 3), ("r1", "tea", 2, 2 / 3), ("r2", None, 1, 1.0)]


def test_missing_fields_include_those_of_missing_parents(spark):
    full = {"object_id": 1, "sent_dttm": "t", "payload": {"date": "d", "cost": 0, "payment": 1, "final_status": "", "user": {"id": "u"}, "restaurant": {"id": "r"}, "order_items": []}}
    values = [full, full | {"object_id": None}, {k: v for k, v in full.items() if k != "payload"}]
    found = dict(rows(R.missing_required_fields(spark.createDataFrame([(json.dumps(v),) for v in values], "value string"))))
    assert len(found) == 10 and found.pop("sent_dttm") == 0 and set(found.values()) == {1}


def test_user_history_skips_equal_and_invalid_saves(spark):
    at = lambda day: D(2024, 1, day)
    doc = lambda name, **more: json.dumps({"_id": "u", "name": name, "login": "l"} | more)
    saves = [("u", doc("a"), at(1)), ("u", doc("a"), at(1)), ("u", doc("a", phone=1), at(2)), ("u", "{", at(3)), ("u", doc("b"), at(4)), ("u", None, at(5)), ("u", doc("b"), at(6)), ("v", doc("b"), at(1))]
    found = R.user_doc_history(spark.createDataFrame(saves, "doc_key string, doc string, saved_at timestamp_ntz"))
    before = lambda day: at(day) - dt.timedelta(microseconds=1)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [("u", at(1), "a", "l", before(4)), ("u", at(4), "b", "l", before(5)), ("u", at(6), "b", "l", None)]


def test_category_changes_compare_with_the_last_save_that_lists_the_product(spark):
    at = lambda day: D(2024, 1, day)
    doc = lambda *menu: json.dumps({"_id": "r", "name": "n", "menu": [{"_id": p, "category": c} for p, c in menu]})
    saves = [("r", doc(("p", "x"), ("p", "a"), ("q", "a")), at(1)), ("r", doc(("q", "a")), at(2)), ("r", doc(("p", "b"), ("s", "c")), at(3)), ("r", None, at(4))]
    found = R.menu_category_changes(spark.createDataFrame(saves, "doc_key string, doc string, saved_at timestamp_ntz"))
    assert rows(found) == [("r", "p", at(3), "a", "b")]


def exchanges(df):
    """Shuffles in a plan, before any is found to be the same as another."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_category_changes_shuffle_documents_once(spark):
    saves = spark.createDataFrame([], "doc_key string, doc string, saved_at timestamp_ntz")
    assert exchanges(R.menu_category_changes(saves)) == 1


def test_cohorts_read_the_orders_once(spark, headers):
    plan = R.user_cohort_retention(headers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1 and "Join" not in plan


def test_rename_history_and_snapshot(spark):
    at = lambda day: D(2024, 1, day)
    names = spark.createDataFrame([("p", "new", at(3)), ("p", "old", at(1)), ("p", "old", at(5)), ("q", "one", at(1))], "product_id string, productname string, start_dt timestamp_ntz")
    assert [tuple(r) for r in R.product_rename_history(names).collect()] == [("p", 3, ["old", "new", "old"], at(1))]

    from pyspark.sql import functions as F

    orders = spark.createDataFrame([(1, at(1)), (2, at(2)), (3, at(9))], "order_id long, order_dt timestamp_ntz")
    users = spark.createDataFrame([(1, "b"), (1, "a")], "order_id long, user_id string")
    status = spark.createDataFrame([(1, at(1), at(4), "OPEN"), (1, at(3), at(3), "COOKING"), (1, at(4), at(8), "CLOSED")], "order_id long, start_dt timestamp_ntz, end_dt timestamp_ntz, status string")
    cost = spark.createDataFrame([(1, at(1), at(2), 1, 1), (1, at(3), at(8), 2, 2)], "order_id long, start_dt timestamp_ntz, end_dt timestamp_ntz, cost int, payment int")
    found = R.order_snapshot_as_of(orders, users, status, cost, F.lit(at(3)).cast("timestamp_ntz"))
    assert rows(found) == [(1, "a", "COOKING", 2, 2), (2, None, None, None, None)]


def test_statistics_of_every_column(spark):
    found = R.table_statistics(spark.createDataFrame([(1, "b"), (1, None), (3, "a")], "n int, s string"))
    assert rows(found) == [("n", 3, 0, 2, "1", "3"), ("s", 3, 1, 2, "a", "b")]
