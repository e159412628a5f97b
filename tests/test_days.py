"""Loads into stored tables: days loaded later, again, in parts, taken back, rebuilt and blanked."""

import datetime as dt
import glob
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder import entrypoints as E
from larder.plans import days as D
from larder.plans.warehouse import ALL_TABLES
from larder.sources.history import TableHistory
from larder.sources.tables import read_inputs

CUT = dt.datetime(2024, 3, 25)


@pytest.fixture(scope="module")
def inputs(spark, smallest):
    return read_inputs(spark, smallest)


@pytest.fixture(scope="module")
def early(spark, inputs, tmp_path_factory):
    """A store with all days before the cut."""
    root = str(tmp_path_factory.mktemp("early"))
    D.load_days(TableHistory(spark, root, 4), inputs, until=CUT)
    return root


@pytest.fixture(scope="module")
def whole(spark, smallest, early, tmp_path_factory):
    """The same store after the remaining days, with the rows that their load reported."""
    root = str(tmp_path_factory.mktemp("whole") / "store")
    shutil.copytree(early, root)
    return root, rows(E.load_new_days(spark, smallest, root=root))


def rows(df):
    return Counter(map(tuple, df.collect()))


def state(spark, root):
    store = TableHistory(spark, root)
    return rows(D.side_by_side({t: store.read(t) for t in ALL_TABLES}))


def test_days_loaded_later_give_the_tables_of_one_load(spark, smallest, early, whole):
    root, reported = whole
    wh = E.warehouse(spark, smallest)
    wanted = rows(D.side_by_side({t: wh.table(t) for t in ALL_TABLES}))
    assert state(spark, root) == wanted
    assert reported == wanted - state(spark, early) and len(reported) > 100
    assert E.load_new_days(spark, smallest, root=root).isEmpty()
    quarantine = TableHistory(spark, root).read("quarantine")
    assert rows(quarantine.select("seq", "reason")) == rows(wh.quarantine().select("seq", "reason"))


def test_days_taken_back_leave_the_tables_before_them(spark, smallest, early, whole, tmp_path):
    root = str(tmp_path / "store")
    shutil.copytree(whole[0], root)
    full, before = state(spark, root), state(spark, early)
    reader = TableHistory(spark, root)
    undone = rows(E.roll_back_days(spark, smallest, bad_day="2024-03-25", root=root))
    assert undone == Counter({(*r, "removed"): n for r, n in (full - before).items()}) + Counter({(*r, "restored"): n for r, n in (before - full).items()})
    assert state(spark, root) == before
    assert reader.read("h_order").count() == sum(r[0] == "h_order" for r in full)  # still sees what it saw
    assert E.roll_back_days(spark, smallest, bad_day="2024-03-25", root=root).isEmpty()


def test_a_read_for_some_keys_opens_their_buckets_only(spark, whole):
    store = TableHistory(spark, whole[0])
    key = store.read("h_order").select("order_id").limit(1)
    few = store.read("s_order_cost", keys=spark.createDataFrame(key.collect(), key.schema))
    assert few.count() == 1
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rebuild_from_staging_alone(spark, smallest, whole, tmp_path):
    root = str(tmp_path / "store")
    shutil.copytree(whole[0], root)
    reader, old = TableHistory(spark, root), TableHistory(spark, root).read("s_user_names").count()
    built = E.rebuild_from_staging(spark, smallest, root=root)
    first = rows(built)
    assert reader.read("s_user_names").count() == old
    by_table = Counter()
    for r, n in first.items():
        by_table[r[0]] += n
    staged = TableHistory(spark, root).read("order_events")
    assert by_table["h_order"] == staged.count()  # every staged order has a date here
    versions = built.where(F.col("table_name").isin("s_order_cost", "s_user_names", "s_product_names", "s_restaurant_names"))
    assert versions.groupBy("table_name", "key_1").count().where("count > 1").isEmpty()
    assert versions.where(F.col("end_dt") < "4000-01-01").isEmpty()
    assert by_table["user_category_counters"] > 0 and by_table["user_product_counters"] > 0
    assert rows(E.rebuild_from_staging(spark, smallest, root=root)) == first


def test_names_of_deleted_users_leave_every_file(spark, inputs, tmp_path):
    store = TableHistory(spark, str(tmp_path), 2)
    D.load_days(store, inputs, tables=["order_events", "s_user_names"])
    names = store.read("s_user_names")
    # made up for the test: the two users with the most versions are gone
    gone = [r[0] for r in names.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(2).collect()]
    former = {x for r in names.where(F.col("user_id").isin(gone)).collect() for x in (r.username, r.userlogin)}
    users = spark.createDataFrame([(u,) for u in gone], "user_id string")
    before = {t: store.read(t).collect() for t in ("order_events", "s_user_names")}
    blanked, left = D.erase_users(store, users)
    counts = {r.user_id: (r.staged_rows, r.name_versions) for r in blanked.collect()}
    assert set(counts) == set(gone) and left == []
    own = lambda r: any(u in r.payload for u in gone)
    assert sum(c[0] for c in counts.values()) == sum(map(own, before["order_events"]))
    assert sum(c[1] for c in counts.values()) == sum(r.user_id in gone for r in before["s_user_names"])
    kept = lambda table, same: Counter(r for r in store.read(table).collect() if same(r))
    assert kept("s_user_names", lambda r: r.user_id not in gone) == Counter(r for r in before["s_user_names"] if r.user_id not in gone)
    assert kept("order_events", lambda r: not own(r)) == Counter(r for r in before["order_events"] if not own(r))
    others = {x for r in before["s_user_names"] if r.user_id not in gone for x in (r.username, r.userlogin)}
    owned = F.expr(" OR ".join(f"payload LIKE '%{u}%'" for u in gone))
    for table, texts in (("order_events", lambda df: df.where(owned).select("payload")), ("s_user_names", lambda df: df.select(F.concat_ws(" ", "username", "userlogin")))):
        files = glob.glob(f"{tmp_path}/{table}/**/*.parquet", recursive=True)
        assert not any(name in r[0] for r in texts(spark.read.parquet(*files)).collect() for name in former - others)
    again, _ = D.erase_users(store, users)
    assert again.isEmpty()
    assert D.erase_users(TableHistory(spark, str(tmp_path)), users)[1] == []


def test_quarantined_messages_pass_once_their_documents_are_there(spark, inputs, tmp_path):
    """Documents of some users arrive late (made up for the test by leaving them out of the first load)."""
    users = inputs["user_docs"].select("doc_key").distinct().orderBy("doc_key").limit(12)
    late = inputs | {"user_docs": inputs["user_docs"].join(users, "doc_key", "left_anti")}
    store = TableHistory(spark, str(tmp_path), 2)
    tables = ["order_events", "quarantine"]
    change = D.load_days(store, late, tables=tables)
    held, staged = store.read("quarantine").count(), store.read("order_events")
    stood = {r.object_id: r.seq for r in staged.collect()}
    recovered, _ = D.retry_quarantine(store, inputs, change.until)
    found = recovered.select("seq", "object_id", "staged", "user_name").collect()
    assert found and all(r.user_name for r in found)
    assert store.read("quarantine").count() == held - len(found)
    best = {}
    for r in found:
        best[r.object_id] = max(best.get(r.object_id, -1), r.seq)
    for r in found:
        assert r.staged == (r.seq == best[r.object_id] and r.seq > (stood.get(r.object_id) if stood.get(r.object_id) is not None else -1))
    now = {r.object_id: r.seq for r in store.read("order_events").collect()}
    assert all(now[r.object_id] == r.seq for r in found if r.staged) and len(now) >= len(stood)
    again, _ = D.retry_quarantine(store, inputs, change.until)
    assert again.isEmpty()
