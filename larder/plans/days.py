"""Loads of one or more days into tables that stand already, and what such loads are good for.

A day's load depends on the days before it and on all of its own messages. So a day that got more
messages is loaded again as a whole, from the tables as they stood before it, and the new load
replaces the old one. Loading days one by one, several at once, or a day in any number of parts gives
the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import one_second, open_end, parse_time, ts_literal
from larder.operators.vault import latest_write
from larder.plans import marts as M
from larder.plans import orders as O
from larder.plans import staging as S
from larder.plans import vault as V
from larder.plans.warehouse import ALL_TABLES, MARTS, STAGING, OrderWarehouse
from larder.sources.history import BEGINNING, Change, TableHistory

QUARANTINE = "quarantine"
# A load time that no load reaches.
NEVER = dt.datetime(9999, 1, 1)


def _together(jobs: list[Callable[[], None]]) -> None:
    """Run independent writes side by side: small ones are mostly planning."""
    with ThreadPoolExecutor(8) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


def _versions_written(versions: DataFrame, since: dt.datetime) -> DataFrame:
    """The writes that type-2 versions took: one that opens a version, and one that closes it."""
    at = lambda t, end: F.struct(t.alias("written_at"), end.alias("end_dt"))
    opened = F.when(F.col("start_dt") >= ts_literal(since), at(F.col("start_dt"), open_end()))
    closed = F.when(F.col("end_dt") < open_end(), at(F.col("end_dt") + one_second(), F.col("end_dt")))
    return versions.withColumn("_w", F.explode(F.array_compact(F.array(opened, closed)))).drop("end_dt").select("*", "_w.*").drop("_w")


def load_vault(store: TableHistory, change: Change, orders: DataFrame, tables: Collection[str] = V.VAULT_TABLES) -> None:
    """Write the vault tables' changes. `orders` holds all accepted messages since the change's day."""
    feed = V.vault_feed(orders).persist(StorageLevel.MEMORY_AND_DISK)
    items = V.feed_items(feed)

    def load(table: str) -> None:
        if table == "s_order_status":
            store.write(change, table, V.status_writes(feed).withColumn("written_at", F.col("load_ts")))
            return
        # only the stored rows of what these messages name can matter
        names = [k for k in V.TABLE_KEYS[table] if not k.endswith("_dt")]
        source = feed if set(names) <= set(feed.columns) else items
        stood = store.read(table, before=change.since, keys=source.select(*names).distinct())
        rows = V.load_table(table, feed, stood, items)
        store.write(change, table, _versions_written(rows, change.since) if table in V.SAT_SPECS else rows.withColumn("written_at", F.col("load_dt")))

    try:
        _together([lambda table=table: load(table) for table in V.VAULT_TABLES if table in tables])
    finally:
        feed.unpersist()


def refresh_marts(store: TableHistory, change: Change, affected: DataFrame) -> None:
    """Write the marts' changes: every user counted again at each of its refreshes (user_id, load_ts)
    since the change's day, all in one sweep over the orders of these users."""
    read = lambda table, keys: store.read(table, keys=keys.distinct(), change=change)
    users = read("l_order_user", affected.select("user_id"))
    statuses = store.rows("s_order_status", keys=users.select("order_id").distinct(), change=change).withColumn("load_ts", F.col("written_at"))
    products = read("l_order_product", users.select("order_id"))
    categories = read("l_product_category", products.select("product_id"))
    names = read("s_product_names", products.select("product_id"))
    by_product = M.count_changes(M.product_ranges(statuses, users, products), affected, "product_id", names)
    by_category = M.count_changes(M.category_ranges(statuses, users, products, categories), affected, "category_name")
    marts = {"user_product_counters": M.with_product_names(by_product, names), "user_category_counters": by_category}
    _together([lambda mart=mart: store.write(change, mart[0], mart[1].withColumn("written_at", F.col("load_ts"))) for mart in marts.items()])


def load_days(
    store: TableHistory,
    inputs: dict[str, DataFrame],
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
    tables: Collection[str] = (*ALL_TABLES, QUARANTINE),
) -> Change | None:
    """Load the days from `since` (default: those not loaded yet) to `until` (exclusive) into the
    given tables. No message of another day is read.

    Returns the committed change, or None if there is no such day."""
    since = since or store.loaded_until or BEGINNING
    arrived = F.col("kafka_ts") >= ts_literal(since)
    if until:
        arrived &= F.col("kafka_ts") < ts_literal(until)
    messages = inputs["order_messages"].where(arrived)
    wh = OrderWarehouse(messages, inputs["user_docs"], inputs["restaurant_docs"], inputs["staged_orders"])
    first, last = wh.messages.agg(F.min("load_ts"), F.max("load_ts")).first()
    if not store.commits and STAGING in tables:
        base = Change(BEGINNING)
        store.write(base, STAGING, inputs["staged_orders"].select("*", F.lit(None).alias("seq"), ts_literal(BEGINNING).alias("written_at")))
        store.commit(base)
    if first is None:
        return None
    change = Change(first, last)
    try:
        if STAGING in tables:
            staged = S.attach_documents(latest_write(wh.accepted, ["object_id", "load_ts"], [F.col("seq")]), messages)
            staged = staged.select("object_id", S.enriched_json().alias("payload"), F.lit("order").alias("object_type"), "sent_dttm", "seq", "load_ts")
            store.write(change, STAGING, staged.withColumn("written_at", F.col("load_ts")))
        if QUARANTINE in tables:
            store.write(change, QUARANTINE, wh.quarantine().withColumn("written_at", F.date_add("batch_day", 1)))
        load_vault(store, change, wh.accepted, tables)
        if set(MARTS) <= set(tables):
            refresh_marts(store, change, wh.affected_users())
        store.commit(change)
    finally:
        wh.assessed.unpersist()
        wh.decoded.unpersist()
    return change


def roll_back(store: TableHistory, bad_day: dt.date) -> Change:
    """Take all loads from a day on back out of every table and out of the quarantine."""
    since = dt.datetime.combine(bad_day, dt.time()) + dt.timedelta(days=1)
    change = Change(since, since - dt.timedelta(days=1), cleared=True, tables=[*ALL_TABLES, QUARANTINE])
    store.commit(change)
    return change


# ---------------------------------------------------------------------------------------------
# Tables side by side


def _flat_columns(table: str) -> list[Column]:
    """One shape for the rows of all tables: two keys, validity and two values, as text."""
    none = F.lit(None).cast("string")
    start = end = F.lit(None).cast("timestamp_ntz")
    if table == STAGING:
        keys, start, values = ["object_id"], F.col("sent_dttm"), [S.canonical_json(F.col("payload")), F.col("object_type")]
    elif table in MARTS:
        keys = ["user_id", "product_id" if table == "user_product_counters" else "category_name"]
        values = [F.col("order_cnt"), *([F.col("product_name")] if table == "user_product_counters" else [])]
    else:
        keys = [k for k in V.TABLE_KEYS[table] if not k.endswith("_dt")]
        start = F.col("load_dt") if table in V.HUBS + V.LINKS else F.col("start_dt")
        end = F.col("end_dt") if table in V.SATELLITES else end
        values = {"h_order": [F.col("order_dt")], "s_order_status": [F.col("status")]}.get(table, [F.col(c) for c in V.SAT_SPECS.get(table, ("", []))[1]])
    pad = lambda cells: [*(c.cast("string") for c in cells), none, none][:2]
    names = ["table_name", "key_1", "key_2", "start_dt", "end_dt", "value_1", "value_2"]
    return [c.alias(n) for c, n in zip([F.lit(table), *pad([F.col(k) for k in keys]), start, end, *pad(values)], names)]


def side_by_side(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of several warehouse tables in one shape: table_name, key_1, key_2, start_dt (for hubs
    and links the load time, for staging the send time), end_dt, value_1, value_2."""
    out = None
    for name, rows in tables.items():
        flat = rows.select(*_flat_columns(name))
        out = flat if out is None else out.unionAll(flat)
    return out


def differences(store: TableHistory, old: list[Change], since: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows that stand now but didn't after the `old` commits, and the other way round.

    Only rows written since a load time can differ, in either state, so only these and their
    predecessors are compared."""
    before = TableHistory(store.spark, store.root)
    before.commits = old
    now, then = {}, {}
    for table in ALL_TABLES:
        key = IDENTITY_KEYS[table]
        touched = [s.rows(table).where(F.col("written_at") >= ts_literal(since)).select(*key) for s in (store, before)]
        touched = touched[0].unionAll(touched[1]).distinct()
        now[table], then[table] = (s.read(table).join(touched, key, "left_semi") for s in (store, before))
    now, then = side_by_side(now), side_by_side(then)
    return now.exceptAll(then), then.exceptAll(now)


IDENTITY_KEYS = {STAGING: ["object_id"], "user_product_counters": ["user_id", "product_id"], "user_category_counters": ["user_id", "category_name"]} | V.TABLE_KEYS


# ---------------------------------------------------------------------------------------------
# Rewrites of stored tables


def rebuild(store: TableHistory, load_ts: dt.datetime) -> Change:
    """Build the vault and both marts anew from the staging table alone, as one load at `load_ts`,
    and put them in the place of the stored ones, all sixteen at once.

    Of several names for one user, product or restaurant, that of the order sent last counts, then
    that of the largest order id. A row that lacks a value is left out of the table that needs it."""
    typed = O.typed_orders(store.read(STAGING), carry=("sent_dttm",))
    items = F.transform("items", lambda i, n: F.struct(n.alias("position"), i["id"].alias("id"), i["name"].alias("name"), i["quantity"].alias("quantity"), i["category"].alias("category")))
    timed = F.filter("statuses", lambda s: s["status"].isNotNull() & parse_time(s["dttm"]).isNotNull())
    feed = typed.select("*", ts_literal(load_ts).alias("load_ts"), F.struct("sent_dttm", "order_id").alias("seq"), items.alias("items_enriched"))
    feed = feed.withColumn("statuses", timed).persist(StorageLevel.MEMORY_AND_DISK)
    change = Change(BEGINNING, load_ts)
    # of the names that are there, the latest; so rows without one don't hide it
    named = {
        "s_user_names": feed.where(F.col("user_name").isNotNull() & F.col("user_login").isNotNull()),
        "s_restaurant_names": feed.where(F.col("restaurant_name").isNotNull()),
    }
    products = V.feed_items(feed)

    def load(table: str) -> None:
        source = products.where(F.col("productname").isNotNull()) if table == "s_product_names" else products
        rows = V.load_table(table, named.get(table, feed), None, source)
        store.write(change, table, rows.dropna().withColumn("written_at", ts_literal(load_ts)))

    _together([lambda table=table: load(table) for table in V.VAULT_TABLES])
    everyone = store.read("l_order_user", change=change).select("user_id", ts_literal(load_ts).alias("load_ts")).distinct()
    refresh_marts(store, change, everyone)
    store.commit(change)
    feed.unpersist()
    return change


def erase_users(store: TableHistory, users: DataFrame) -> tuple[DataFrame, list[str]]:
    """Blank the names and logins of some users (user_id) in all stored staging rows and name versions,
    then delete the files that held them.

    Returns per user the rows blanked in either table, as the tables stand, and folders that an
    earlier run wrote: they still hold the names, and deleting them is left to whoever keeps the store."""
    owner = F.try_variant_get(F.try_parse_json("payload"), "$.payload.user.id", "string")
    held = lambda field: F.coalesce(F.try_variant_get(F.try_parse_json("payload"), f"$.payload.user.{field}", "string"), F.lit(""))
    listed = users.select("user_id", F.lit(True).alias("_gone")).distinct()
    marked = {
        STAGING: lambda df: df.withColumn("user_id", owner).join(listed, "user_id", "left").withColumn("_blank", F.col("_gone") & ((held("name") != "") | (held("login") != ""))),
        "s_user_names": lambda df: df.join(listed, "user_id", "left").withColumn("_blank", F.col("_gone") & ((F.col("username") != "") | (F.col("userlogin") != ""))),
    }
    count = lambda table, name: marked[table](store.read(table)).where("_blank").groupBy("user_id").agg(F.count("*").alias(name))
    found = count(STAGING, "staged_rows").join(count("s_user_names", "name_versions"), "user_id", "full").na.fill(0)
    change = Change(BEGINNING)
    found = _noted(store, found, f"erased/{change.id}")  # the files it comes from go
    if found.isEmpty():
        return found, store.erase_replaced([STAGING, "s_user_names"])
    blank = lambda column: F.when(F.col("_blank"), F.lit("")).otherwise(F.col(column)).alias(column)
    staged = marked[STAGING](store.rows(STAGING))
    store.write(change, STAGING, staged.withColumn("payload", F.when(F.col("_blank"), without_names()).otherwise(F.col("payload"))))
    versions = marked["s_user_names"](store.rows("s_user_names"))
    store.write(change, "s_user_names", versions.withColumns({c: blank(c) for c in ("username", "userlogin")}))
    store.commit(change)
    return found, store.erase_replaced([STAGING, "s_user_names"])


def _noted(store: TableHistory, rows: DataFrame, name: str) -> DataFrame:
    """Rows written beside the tables and read back: what they were when a change was made."""
    rows.write.parquet(f"{store.root}/{name}")
    return store.spark.read.schema(rows.schema).parquet(f"{store.root}/{name}")


def without_names() -> Column:
    """A staged payload with an empty name and login of its user, and everything else as it was."""
    return F.expr(
        """
        to_json(to_variant_object(map_concat(
          map_filter(cast(parse_json(payload) as map<string, variant>), (k, x) -> k != 'payload'),
          map('payload', to_variant_object(map_concat(
            map_filter(cast(variant_get(parse_json(payload), '$.payload') as map<string, variant>), (k, x) -> k != 'user'),
            map('user', to_variant_object(map_concat(
              map_filter(cast(variant_get(parse_json(payload), '$.payload.user') as map<string, variant>), (k, x) -> k NOT IN ('name', 'login')),
              map('name', cast('' as variant), 'login', cast('' as variant)))))))))))
        """
    )


def retry_quarantine(store: TableHistory, inputs: dict[str, DataFrame], as_of: dt.datetime) -> tuple[DataFrame, Change]:
    """Check the quarantined messages again with the documents as of `as_of`; load those that pass.

    A recovered message leaves the quarantine and is forwarded, enriched, in a folder of its own. It becomes its order's row in staging, unless a later
    message of the order, loaded or recovered, is there. Returns the recovered messages, enriched, with
    `staged`, and the committed change."""
    held = store.read(QUARANTINE).select("seq", "value", F.lit(None).cast("timestamp_ntz").alias("kafka_ts"), "batch_day", ts_literal(as_of).alias("load_ts"))
    passed = S.accepted(S.assess(S.slim(S.decode(held)), inputs["user_docs"], inputs["restaurant_docs"]))
    passed = S.attach_documents(passed, held).withColumn("payload", S.enriched_json())
    newest = store.read(STAGING, keys=passed.select("object_id").distinct()).select("object_id", F.col("seq").alias("_stored"))
    passed = passed.join(newest, "object_id", "left").drop("_v")
    last = F.max("seq").over(Window.partitionBy("object_id"))
    passed = passed.withColumn("staged", (F.col("seq") == last) & (F.col("_stored").isNull() | (F.col("seq") > F.col("_stored"))))
    change = Change(None)
    passed = _noted(store, passed, f"recovered/{change.id}")
    at = ts_literal(as_of).alias("written_at")
    store.write(change, STAGING, passed.where("staged").select("object_id", "payload", F.lit("order").alias("object_type"), "sent_dttm", "seq", at))
    store.write(change, QUARANTINE, passed.select("seq", F.lit(None).alias("value"), "batch_day", F.lit(None).alias("reason"), at))
    store.commit(change)
    return passed, change
