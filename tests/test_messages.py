"""Decoding and validation rules on messages and documents made up for the test."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from larder.plans import staging as S
from larder.sources.tables import DOC_LOG_SCHEMA

LOAD = dt.datetime(2024, 2, 1)


def msg(**over):
    body = {
        "object_id": 12,
        "object_type": "order",
        "sent_dttm": "2024-01-31 10:00:00",
        "payload": {
            "date": "2024-01-31 09:00:00",
            "cost": 10,
            "payment": 10,
            "final_status": "OPEN",
            "user": {"id": "u1", "extra": 1},
            "restaurant": {"id": "r1"},
            "order_items": [{"id": "p1", "name": "Soup", "note": "x"}],
            "statuses": [{"status": "OPEN", "dttm": "2024-01-31 09:00:00"}],
        },
    }
    for path, value in over.items():
        node = body
        parts = path.split("__")
        for p in parts[:-1]:
            node = node[p]
        if value is None:
            node.pop(parts[-1], None)
        else:
            node[parts[-1]] = value
    return json.dumps(body)


def assess(spark, values):
    rows = [(i, v, LOAD - dt.timedelta(hours=2)) for i, v in enumerate(values)]
    m = S.assign_day_batches(spark.createDataFrame(rows, "seq bigint, value string, kafka_ts timestamp_ntz"))
    users = spark.createDataFrame([("u1", json.dumps({"_id": "u1", "name": "Ann", "login": "ann"}), dt.datetime(2024, 1, 1))], DOC_LOG_SCHEMA)
    menu = [{"_id": "p1", "category": "Old"}, {"_id": "p1", "category": "Soup"}]
    rests = spark.createDataFrame([("r1", json.dumps({"_id": "r1", "name": "Cafe", "menu": menu}), dt.datetime(2024, 1, 1))], DOC_LOG_SCHEMA)
    return {r.seq: r for r in S.assess(S.decode(m), users, rests).collect()}


def test_rules(spark):
    values = [
        msg(),                                       # 0 accepted
        msg(object_id="12"),                         # 1 digit text id
        msg(object_type="user"),                     # 2 dropped, not rejected
        msg(object_type=None),                       # 3 dropped
        msg(payload__cost=1.234565),                 # 4 rounds half away from zero
        msg(payload__cost=1e15),                     # 5 rejected
        '{"object_id": 1, "obj',                     # 6 truncated
        "",                                          # 7 empty
        msg(payload__user={"id": "nobody"}),          # 8 unknown user
        msg(payload__order_items=[{"id": "p9", "name": "X"}]),  # 9 not on the menu
        msg(payload__statuses=None),                 # 10 no timeline, accepted
        msg(payload__date="31.01.2024 09:00"),       # 11 foreign date format
        msg(payload__order_items=[]),                # 12 empty items, accepted
        msg(payload__cost=None),                     # 13 missing cost
        msg(object_type="ORDER"),                    # 14 case matters: dropped
    ]
    r = assess(spark, values)
    assert r[0].reason is None and r[0].object_id == 12
    assert r[1].reason is None and r[1].object_id == 12
    assert r[2].kind == "other" and r[2].reason is None
    assert r[3].kind == "other"
    assert r[4].cost == Decimal("1.23457")
    assert r[5].reason == "bad_cost"
    assert r[6].reason == "unreadable" and r[7].reason == "unreadable"
    assert r[8].reason == "unknown_user"
    assert r[9].reason == "item_not_on_menu"
    assert r[10].reason is None
    assert r[11].reason == "bad_date"
    assert r[12].reason is None and r[12].items_enriched == []
    assert r[13].reason == "bad_cost"
    assert r[14].kind == "other"
    # A product listed twice on the menu keeps the later category.
    assert [i.category for i in r[0].items_enriched] == ["Soup"]


def test_enriched_json_keeps_unknown_fields_and_replaces_user(spark):
    r = assess(spark, [msg()])
    rows = [(0, msg(), LOAD - dt.timedelta(hours=2))]
    m = S.assign_day_batches(spark.createDataFrame(rows, "seq bigint, value string, kafka_ts timestamp_ntz"))
    users = spark.createDataFrame([("u1", json.dumps({"_id": "u1", "name": "Ann", "login": "ann"}), dt.datetime(2024, 1, 1))], DOC_LOG_SCHEMA)
    rests = spark.createDataFrame([("r1", json.dumps({"_id": "r1", "name": "Cafe", "menu": [{"_id": "p1", "category": "Soup"}]}), dt.datetime(2024, 1, 1))], DOC_LOG_SCHEMA)
    out = S.accepted(S.assess(S.decode(m), users, rests)).select(S.enriched_json().alias("j")).first().j
    doc = json.loads(out)
    assert r[0].reason is None
    assert doc["payload"]["user"] == {"id": "u1", "name": "Ann", "login": "ann"}
    assert doc["payload"]["restaurant"] == {"id": "r1", "name": "Cafe"}
    assert doc["payload"]["order_items"] == [{"id": "p1", "name": "Soup", "note": "x", "category": "Soup"}]
    assert doc["payload"]["statuses"][0]["status"] == "OPEN"


def test_deleted_user_document_hides_older_save(spark):
    log = spark.createDataFrame(
        [
            ("u1", json.dumps({"_id": "u1", "name": "Ann", "login": "ann"}), dt.datetime(2024, 1, 1)),
            ("u1", None, dt.datetime(2024, 1, 5)),
            ("u2", "{not json", dt.datetime(2024, 1, 1)),
        ],
        DOC_LOG_SCHEMA,
    )
    at = lambda d: sorted(r.user_id for r in S.current_user_docs(log, F.lit(d).cast("timestamp_ntz")).collect())
    assert at(dt.datetime(2024, 1, 2)) == ["u1"]
    assert at(dt.datetime(2024, 1, 6)) == []


def test_messages_are_shuffled_once_to_be_enriched(spark):
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for limit in limits:
        spark.conf.set(limit, "-1")
    try:
        m = S.assign_day_batches(spark.createDataFrame([(1, msg(), LOAD)], "seq bigint, value string, kafka_ts timestamp_ntz"))
        docs = spark.createDataFrame([], DOC_LOG_SCHEMA)
        plan = S.assess(S.slim(S.decode(m)), docs, docs)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    exchanges = [step for step in plan.split("\n\n") if ") Exchange\n" in step]
    assert len(exchanges) > 3 and sum("statuses#" in step for step in exchanges) == 1
