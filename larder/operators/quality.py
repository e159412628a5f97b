"""Data-quality checks and load accounting for the warehouse tables.

Constraints that a database would enforce on write (required columns, unique keys, foreign
keys to hubs, value predicates) are queries here that return the violations; a correct load
returns nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import one_second, open_end


def _violation_rows(table: str, rule: str, count: Column, df: DataFrame) -> DataFrame:
    return df.agg(count.alias("violations")).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def check_not_null(table: str, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: (table_name, rule 'not_null:<col>', violations)."""
    cols = list(columns or df.columns)
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"c{i}") for i, c in enumerate(cols)]
    stack = "stack({n}, {args}) as (rule, violations)".format(
        n=len(cols), args=", ".join(f"'not_null:{c}', c{i}" for i, c in enumerate(cols))
    )
    return df.agg(*aggs).selectExpr(f"'{table}' as table_name", stack)


def check_unique(table: str, df: DataFrame, keys: Sequence[str], rule: str | None = None) -> DataFrame:
    """Number of keys held by more than one row."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _violation_rows(table, rule or "unique:" + ",".join(keys), F.count(F.lit(1)), dup)


def check_foreign_key(table: str, child: DataFrame, hub_name: str, hub: DataFrame, key: str) -> DataFrame:
    """Child rows whose key has no row in the hub."""
    orphans = child.select(key).where(F.col(key).isNotNull()).join(hub.select(key).distinct(), key, "left_anti")
    return _violation_rows(table, f"references:{hub_name}.{key}", F.count(F.lit(1)), orphans)


def check_predicate(table: str, df: DataFrame, predicate: Column, rule: str) -> DataFrame:
    """Rows that do not satisfy the predicate."""
    return _violation_rows(table, rule, F.count(F.when(~predicate, 1)), df)


# Unique keys per table (business keys; surrogate keys are hashes of them).
UNIQUE_KEYS = {
    "order_events": ["object_id"],
    "h_order": ["order_id"],
    "h_user": ["user_id"],
    "h_product": ["product_id"],
    "h_restaurant": ["restaurant_id"],
    "h_category": ["category_name"],
    "l_order_product": ["order_id", "product_id"],
    "l_order_user": ["order_id", "user_id"],
    "l_product_category": ["product_id", "category_name"],
    "l_product_restaurant": ["product_id", "restaurant_id"],
    "s_order_cost": ["order_id", "end_dt"],
    "s_user_names": ["user_id", "end_dt"],
    "s_product_names": ["product_id", "end_dt"],
    "s_restaurant_names": ["restaurant_id", "end_dt"],
    "s_order_status": ["order_id", "end_dt"],
    "user_product_counters": ["user_id", "product_id"],
    "user_category_counters": ["user_id", "category_name"],
}

# References from links and satellites to hubs: (child, key column, hub).
REFERENCES = [
    ("l_order_product", "order_id", "h_order"),
    ("l_order_product", "product_id", "h_product"),
    ("l_order_user", "order_id", "h_order"),
    ("l_order_user", "user_id", "h_user"),
    ("l_product_category", "product_id", "h_product"),
    ("l_product_category", "category_name", "h_category"),
    ("l_product_restaurant", "product_id", "h_product"),
    ("l_product_restaurant", "restaurant_id", "h_restaurant"),
    ("s_order_cost", "order_id", "h_order"),
    ("s_user_names", "user_id", "h_user"),
    ("s_product_names", "product_id", "h_product"),
    ("s_restaurant_names", "restaurant_id", "h_restaurant"),
    ("s_order_status", "order_id", "h_order"),
]

VERSIONED = {
    "s_order_cost": "order_id",
    "s_user_names": "user_id",
    "s_product_names": "product_id",
    "s_restaurant_names": "restaurant_id",
}


def checked_part(table: str, df: DataFrame) -> DataFrame:
    """What the checks read of a warehouse table, to keep it in little space: of columns that only must
    not be null, such as the text of an order, just whether they have a value."""
    read = {*UNIQUE_KEYS[table], *(key for child, key, _ in REFERENCES if child == table), "end_dt", "order_cnt"}
    return df.select(*[F.col(c) if c in read else F.when(F.col(c).isNotNull(), True).alias(c) for c in df.columns])


def warehouse_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every constraint of the warehouse; one row per (table_name, rule) with violations."""
    parts: list[DataFrame] = []
    for name, df in tables.items():
        parts.append(check_not_null(name, df))
        parts.append(check_unique(name, df, UNIQUE_KEYS[name]))
    for sat, key in VERSIONED.items():
        open_rows = tables[sat].where(F.col("end_dt") == open_end())
        parts.append(check_unique(sat, open_rows, [key], rule="one_open_version"))
    for child, key, hub in REFERENCES:
        parts.append(check_foreign_key(child, tables[child], hub, tables[hub], key))
    for mart in ("user_product_counters", "user_category_counters"):
        parts.append(check_predicate(mart, tables[mart], F.col("order_cnt") >= 0, "order_cnt >= 0"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") >= 1)


# ---------------------------------------------------------------------------------------------
# Load accounting


def batch_change_counts(wh) -> DataFrame:
    """Per day batch and warehouse table, rows inserted and rows changed by that batch's load
    (zeros included). Satellite versions closed by a batch count as changed."""
    from larder.plans import marts as M
    from larder.plans import vault as V
    from larder.plans.warehouse import ALL_TABLES, STAGING

    batches = wh.messages.select("batch_day", "load_ts").distinct()
    counts: list[DataFrame] = []

    def add(table: str, df: DataFrame, ts_col: str, action: Column) -> None:
        counts.append(df.select(F.lit(table).alias("table_name"), F.col(ts_col).alias("load_ts"), action.alias("action")))

    add(STAGING, wh.staging_changes(), "load_ts", F.col("action"))
    rows = wh.vault_rows
    for t in V.HUBS + V.LINKS:
        add(t, rows[t], "load_dt", F.lit("insert"))
    for t in ("s_order_cost", "s_user_names", "s_product_names", "s_restaurant_names"):
        sat = rows[t]
        add(t, sat, "start_dt", F.lit("insert"))
        closed = sat.where(F.col("end_dt") != open_end()).withColumn("_closed_at", F.col("end_dt") + one_second())
        add(t, closed, "_closed_at", F.lit("update"))
    writes = wh.status_writes.select("order_id", "end_dt", "load_ts", "status", "start_dt")
    add("s_order_status", M.write_changes(writes, ["order_id", "end_dt"], ["status", "start_dt"]), "load_ts", F.col("action"))
    prod, cat = wh.mart_writes
    add("user_product_counters", M.write_changes(prod, ["user_id", "product_id"], ["product_name", "order_cnt"]), "load_ts", F.col("action"))
    add("user_category_counters", M.write_changes(cat, ["user_id", "category_name"], ["order_cnt"]), "load_ts", F.col("action"))

    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    per = allc.groupBy("table_name", "load_ts").agg(
        F.count(F.when(F.col("action") == "insert", 1)).alias("inserted"),
        F.count(F.when(F.col("action") == "update", 1)).alias("updated"),
    )
    grid = batches.select("batch_day", "load_ts", F.explode(F.array(*[F.lit(t) for t in ALL_TABLES])).alias("table_name"))
    return grid.join(per, ["table_name", "load_ts"], "left").select(
        "batch_day",
        "table_name",
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.col("updated"), F.lit(0)).cast("bigint").alias("updated"),
    )


def rerun_last_batch(wh) -> DataFrame:
    """Load the last batch again, with the same load time, onto the tables after all
    batches, using the incremental loads; returns the rows each table would change (all 0
    for idempotent loads)."""
    from larder.plans import marts as M
    from larder.plans import staging as S
    from larder.plans import vault as V
    from larder.plans.warehouse import ALL_TABLES, STAGING
    from larder.operators.vault import latest_write, upsert_changes

    last = wh.messages.agg(F.max("load_ts").alias("load_ts"))
    last_acc = wh.accepted.join(last, "load_ts", "left_semi")
    feed = V.vault_feed(last_acc)
    current = {t: wh.vault_rows[t] for t in V.VAULT_TABLES}
    feed = wh.once(feed, "last-feed")
    changed = {t: wh.once(rows, f"changed-{t}") for t, rows in V.load_vault(feed, current).items()}
    vault_after = {t: V.merge_rows(t, current[t], changed[t]) for t in V.VAULT_TABLES}

    # Staging: the batch's candidate per order against the stored row, payloads compared as JSON.
    staged = wh.stage_orders()
    cand = S.attach_documents(latest_write(last_acc, ["object_id"], [F.col("seq")]), wh.messages).select(
        "object_id", S.enriched_json().alias("payload"), F.lit("order").alias("object_type"), "sent_dttm"
    )
    staging_changes = upsert_changes(
        staged, cand, ["object_id"],
        {"payload": S.canonical_json(F.col("payload")), "object_type": F.col("object_type"), "sent_dttm": F.col("sent_dttm")},
    )

    events = V.closed_order_events(last_acc)
    users = events.select("user_id").distinct()
    as_of = wh.messages.agg(F.max("load_ts")).first()[0]
    prod_changes, cat_changes = M.refresh_marts(
        vault_after, users, F.lit(as_of).cast("timestamp_ntz"), wh.user_product_counters(), wh.user_category_counters()
    )

    per_table = {STAGING: staging_changes, "user_product_counters": prod_changes, "user_category_counters": cat_changes}
    per_table.update(changed)
    parts = [per_table[t].agg(F.count(F.lit(1)).alias("changed_rows")).select(F.lit(t).alias("table_name"), "changed_rows") for t in ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
