"""The generic operators on small inputs built in the tests, against brute-force versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from larder.functions.columns import open_end
from larder.operators.temporal import event_intervals, join_as_of
from larder.operators.vault import load_hub, load_scd2, upsert_changes, valid_versions
from larder.plans import marts as M
from larder.plans.vault import status_writes

D = dt.datetime


def ts(h):
    return D(2024, 1, 1) + dt.timedelta(hours=h)


def test_event_intervals_end_one_second_before_next(spark):
    df = spark.createDataFrame([(1, "a", ts(1)), (1, "a", ts(2)), (1, "b", ts(2)), (2, "c", ts(5))], "k int, e string, t timestamp_ntz")
    out = event_intervals(df, "k", "t", [F.col("t"), F.col("e")]).orderBy("k", "t", "e").collect()
    assert [(r.k, r.e, r.end_dt) for r in out] == [
        (1, "a", ts(2) - dt.timedelta(seconds=1)),
        (1, "a", ts(2) - dt.timedelta(seconds=1)),
        (1, "b", D(4000, 1, 1)),
        (2, "c", D(4000, 1, 1)),
    ]


def test_join_as_of_is_inclusive_at_both_ends(spark):
    rows = spark.createDataFrame([(1,), (2,)], "k int")
    versions = spark.createDataFrame([(1, "x", ts(0), ts(1)), (1, "y", ts(2), ts(3)), (2, "z", ts(5), ts(6))], "k int, v string, start_dt timestamp_ntz, end_dt timestamp_ntz")
    at = lambda h: sorted((r.k, r.v) for r in join_as_of(rows, versions, "k", F.lit(ts(h)).cast("timestamp_ntz")).collect())
    assert at(1) == [(1, "x")]
    assert at(2) == [(1, "y")]
    assert at(1.5) == []


def test_scd2_one_batch_at_a_time_equals_all_at_once(spark):
    rnd = random.Random(7)
    rows = [(k, ts(24 * b), rnd.choice(["a", "b"])) for b in range(6) for k in range(5) if rnd.random() < 0.7]
    schema = "k int, load_ts timestamp_ntz, v string"
    all_at_once = load_scd2(None, spark.createDataFrame(rows, schema), "k", ["v"]).select("k", "v", "start_dt", "end_dt").collect()
    table = None
    for b in range(6):
        batch = spark.createDataFrame([r for r in rows if r[1] == ts(24 * b)] or [], schema)
        changed = load_scd2(table, batch, "k", ["v"])
        if table is None:
            table = changed
        else:
            table = table.join(changed.select("k", "start_dt"), ["k", "start_dt"], "left_anti").unionByName(changed)
        table = spark.createDataFrame(table.collect(), table.schema)
    key = lambda r: (r.k, r.start_dt)
    cols = ["k", "v", "start_dt", "end_dt"]
    incremental = table.select(*cols).collect()
    assert sorted(map(tuple, all_at_once), key=repr) == sorted(map(tuple, incremental), key=repr)
    # One open version per key, versions do not overlap.
    by_key = {}
    for r in all_at_once:
        by_key.setdefault(r.k, []).append(r)
    for versions in by_key.values():
        versions.sort(key=key)
        assert sum(v.end_dt == D(4000, 1, 1) for v in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.end_dt < b.start_dt


def test_reloading_changes_nothing(spark):
    rows = spark.createDataFrame([(1, ts(0)), (2, ts(0)), (1, ts(24))], "k int, load_ts timestamp_ntz")
    hub = load_hub(None, rows, "k")
    assert load_hub(hub, rows, "k").count() == 0
    cand = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    assert upsert_changes(cand, cand, "k", ["v"]).count() == 0
    assert [r.action for r in upsert_changes(cand.where("k = 1"), cand, "k", ["v"]).collect()] == ["insert"]


def test_sweep_counts_match_brute_force(spark):
    rnd = random.Random(3)
    ranges = []
    for k in range(4):
        for _ in range(rnd.randint(0, 6)):
            lo = rnd.randint(0, 20)
            ranges.append((k, ts(lo), ts(lo + rnd.randint(1, 8))))
    points = [(k, ts(p)) for k in range(4) for p in range(0, 30, 3)]
    r = spark.createDataFrame(ranges, "k int, lo timestamp_ntz, hi timestamp_ntz")
    p = spark.createDataFrame(points, "k int, t timestamp_ntz")
    got = {(x.k, x.t): x.level for x in M._sweep(r, p, ["k"]).collect()}
    for k, t in points:
        assert got[(k, t)] == sum(1 for kk, lo, hi in ranges if kk == k and lo <= t < hi)
    merged = M.merge_ranges(r, ["k"]).collect()
    for k, t in points:
        inside = sum(1 for m in merged if m.k == k and m.lo <= t < m.hi)
        assert inside == (1 if any(kk == k and lo <= t < hi for kk, lo, hi in ranges) else 0)


def test_open_end_literal(spark):
    assert spark.range(1).select(open_end().alias("e")).first().e == D(4000, 1, 1)


def test_scd2_reloads_and_split_days(spark):
    """Loading a batch again writes nothing; a day in two loads ends as one load of the last values."""
    schema = "k int, load_ts timestamp_ntz, v string"
    cols = ["k", "v", "start_dt", "end_dt"]

    def load(table, rows):
        changed = spark.createDataFrame(load_scd2(table, spark.createDataFrame(rows, schema), "k", ["v"]).collect(), "k int, v string, start_dt timestamp_ntz, end_dt timestamp_ntz")
        if table is None:
            return changed, changed.count()
        kept = table.join(changed.select("k", "start_dt"), ["k", "start_dt"], "left_anti").select(*cols)
        return valid_versions(kept.unionByName(changed)), changed.count()

    table, _ = load(None, [(1, ts(0), "a"), (2, ts(0), "x")])
    table, wrote = load(table, [(1, ts(24), "b"), (2, ts(24), "x")])
    assert wrote == 2
    assert load(table, [(1, ts(24), "b"), (2, ts(24), "x")])[1] == 0
    for later in ("c", "a"):  # the day's second load changes the value, or takes the change back
        split, _ = load(table, [(1, ts(24), later)])
        whole = load_scd2(None, spark.createDataFrame([(1, ts(0), "a"), (2, ts(0), "x"), (1, ts(24), later)], schema), "k", ["v"])
        assert sorted(map(tuple, split.select(*cols).collect())) == sorted(map(tuple, whole.select(*cols).collect()))


def test_status_timelines_need_no_shuffle(spark):
    """Statuses made up for the test: newest first, two at one instant."""
    at = lambda minute: dt.datetime(2024, 1, 1, 10, minute)
    sent = [("CLOSED", "2024-01-01 10:30:00"), ("OPEN", "2024-01-01 10:00:00"), ("COOKING", "2024-01-01 10:00:00")]
    feed = spark.createDataFrame([(1, at(59), sent), (2, at(59), None), (3, at(59), [])], "order_id long, load_ts timestamp_ntz, statuses array<struct<status string, dttm string>>")
    writes = status_writes(feed)
    assert sorted(map(tuple, writes.collect()), key=lambda r: r[4]) == [
        (1, at(59), at(30) - dt.timedelta(seconds=1), "COOKING", at(0)), (1, at(59), dt.datetime(4000, 1, 1), "CLOSED", at(30)),
    ]
    assert "Exchange" not in writes._jdf.queryExecution().executedPlan().toString()
