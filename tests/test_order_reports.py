"""Product pairs and order reconciliation on orders made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

from pyspark.sql import functions as F

from larder.plans import reports as R
from larder.session import checkpoint_root


def test_pairs_equal_all_combinations(spark):
    """One product is in most orders; items repeat, and some have no id."""
    rng = random.Random(2)
    orders = {i: (rng.choice(["CLOSED", "CLOSED", "closed", None]), ["hot"] * (i % 5 > 0) + rng.choices([None, *"abcdefgh"], k=rng.randrange(6))) for i in range(300)}
    headers = spark.createDataFrame([(i, s) for i, (s, _) in orders.items()], "order_id long, final_status string")
    items = spark.createDataFrame([(i, p) for i, (_, ps) in orders.items() for p in ps], "order_id long, product_id string")
    baskets = [sorted(set(ps) - {None}) for s, ps in orders.values() if s == "CLOSED"]
    single, pairs = Counter(p for b in baskets for p in b), Counter(c for b in baskets for c in combinations(b, 2))
    got = {(r.product_a, r.product_b): r for r in R.products_bought_together(headers, items).collect()}
    assert set(got) == set(pairs)
    for (a, b), r in got.items():
        assert (r.orders_together, r.orders_a, r.orders_b) == (pairs[a, b], single[a], single[b])
        assert abs(r.lift - pairs[a, b] * len(baskets) / (single[a] * single[b])) < 1e-9


def test_each_cause_of_a_difference(spark):
    at, end = dt.datetime(2024, 4, 1), dt.datetime(4000, 1, 1)
    day = lambda n: at + dt.timedelta(days=n)
    final = {1: "CLOSED", 2: "OPEN", 3: "CLOSED", 4: "CLOSED", 5: "CLOSED", 6: "CLOSED", 7: "OPEN"}
    status = [(1, "CLOSED", day(-1), end), (2, "CLOSED", day(-1), end), (3, "OPEN", day(-1), end), (4, "CLOSED", day(1), end), (5, "CLOSED", day(-3), day(-2)), (6, "CLOSED", day(-1), end), (7, "OPEN", day(-1), end)]
    tables = [
        spark.createDataFrame([(i,) for i in final], "order_id long"),
        spark.createDataFrame(status, "order_id long, status string, start_dt timestamp_ntz, end_dt timestamp_ntz"),
        spark.createDataFrame([(i, "p") for i in final if i != 6], "order_id long, product_id string"),
        spark.createDataFrame([(i, "u", s) for i, s in final.items()], "order_id long, user_id string, final_status string").withColumn("cost", F.lit(1).cast("decimal(19,5)")),
    ]
    got = {r.order_id: (r.counted, r.cause) for r in R.closed_order_reconciliation(*tables, F.lit(at).cast("timestamp_ntz")).collect()}
    assert got == {2: (True, "not_final"), 3: (False, "no_closed_status"), 4: (False, "closed_later"), 5: (False, "superseded"), 6: (False, "no_products")}


def test_a_local_session_without_a_checkpoint_folder_keeps_one():
    """The setting of a running session can't be changed, so the folder is kept beside it."""
    context = SimpleNamespace(master="local[2]", applicationId="made-up-for-the-test", setCheckpointDir=lambda path: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)
    root = checkpoint_root(session)
    assert os.path.isdir(root) and checkpoint_root(session) == root
