"""Approximate reports against exact brute-force answers computed from the same rows."""

import math

from pyspark.sql import functions as F

from larder import entrypoints as E


def test_daily_active_users_within_three_percent(spark, smallest):
    est = {r.batch_day: r.users_est for r in E.approx_daily_active_users(spark, smallest).collect()}
    acc = E.warehouse(spark, smallest).accepted
    exact = {r.batch_day: r.n for r in acc.groupBy("batch_day").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.03 * n


def test_cost_quantiles_are_costs_of_the_right_rank(spark, smallest):
    headers = E.order_headers(spark, smallest).where("final_status = 'CLOSED'")
    costs = {}
    for r in headers.select("restaurant_id", F.col("cost").cast("double").alias("c")).collect():
        costs.setdefault(r.restaurant_id, []).append(r.c)
    for r in E.approx_cost_quantiles(spark, smallest).collect():
        values = sorted(costs[r.restaurant_id])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and any(abs(k - q * n) <= tol + 1 for k in ranks)


def test_heavy_hitters_match_exact_counts(spark, smallest):
    typed = E.warehouse(spark, smallest).staged_typed().where("final_status = 'CLOSED'")
    per_order = typed.select("order_id", F.explode("items").alias("it")).select("order_id", F.col("it.id").alias("p")).distinct()
    n = typed.count()
    exact = {r.p: r["count"] for r in per_order.groupBy("p").count().collect()}
    got = {r.product_id: r.orders_est for r in E.heavy_hitter_products(spark, smallest).collect()}
    assert {p for p, f in exact.items() if f >= 0.01 * n} <= set(got)
    for p, f in got.items():
        assert exact[p] >= 0.009 * n and abs(f - exact[p]) <= math.ceil(0.001 * n)


def test_timeline_anomalies_match_pairwise_check(spark, smallest):
    sat = E.warehouse(spark, smallest).vault_table("s_order_status").select("order_id", "end_dt", "start_dt").collect()
    by_order = {}
    for r in sat:
        by_order.setdefault(r.order_id, []).append(r)
    expected = {}
    for oid, rows in by_order.items():
        for a in rows:
            if a.end_dt < a.start_dt:
                expected[(oid, a.end_dt)] = "inverted"
                continue
            for b in rows:
                if b is a or b.end_dt < b.start_dt:
                    continue
                if a.start_dt <= b.end_dt and b.start_dt <= a.end_dt:
                    expected[(oid, a.end_dt)] = "overlap"
    got = {(r.order_id, r.end_dt): r.anomaly for r in E.status_timeline_anomalies(spark, smallest).collect()}
    assert got == expected


def test_status_per_day_matches_point_lookups(spark, smallest):
    import datetime as dt

    wh = E.warehouse(spark, smallest)
    rows = wh.vault_table("s_order_status").select("order_id", "start_dt", "end_dt", "status").collect()
    orders = {r.order_id: r.order_dt for r in wh.vault_table("h_order").select("order_id", "order_dt").collect()}
    by_order = {}
    for r in rows:
        by_order.setdefault(r.order_id, []).append(r)
    got = {(r.order_id, r.day): r.status for r in E.order_status_daily(spark, smallest).collect()}
    last = dt.date(2024, 3, 31)
    n = 0
    for oid, odt in orders.items():
        day = odt.date()
        while day <= last:
            t = dt.datetime.combine(day, dt.time(23, 59, 59))
            valid = [r for r in by_order.get(oid, []) if r.start_dt <= t <= r.end_dt]
            want = max(valid, key=lambda r: (r.start_dt, r.end_dt)).status if valid else None
            assert got[(oid, day)] == want
            n += 1
            day += dt.timedelta(days=1)
    assert n == len(got)
