"""Vault job: five hubs, four links and five satellites from each batch's staged orders.

The feed holds, for every batch (identified by its load time) and every order with an
accepted message in it, that order's staged row after the batch: its accepted message with
the largest seq. One call of `load_vault` applies one batch to the current tables, or all
batches at once to empty tables; both give the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import LOAD_SRC, format_ts, one_second, open_end, parse_time, surrogate_key
from larder.operators.vault import latest_write, load_hub, load_scd2, upsert_changes, valid_versions

HUBS = ["h_order", "h_user", "h_product", "h_restaurant", "h_category"]
LINKS = ["l_order_product", "l_order_user", "l_product_category", "l_product_restaurant"]
SATELLITES = ["s_order_cost", "s_user_names", "s_product_names", "s_restaurant_names", "s_order_status"]
VAULT_TABLES = HUBS + LINKS + SATELLITES

# Business key columns of every vault table, as returned by the queries.
TABLE_KEYS = {
    "h_order": ["order_id"],
    "h_user": ["user_id"],
    "h_product": ["product_id"],
    "h_restaurant": ["restaurant_id"],
    "h_category": ["category_name"],
    "l_order_product": ["order_id", "product_id"],
    "l_order_user": ["order_id", "user_id"],
    "l_product_category": ["product_id", "category_name"],
    "l_product_restaurant": ["product_id", "restaurant_id"],
    "s_order_cost": ["order_id", "start_dt"],
    "s_user_names": ["user_id", "start_dt"],
    "s_product_names": ["product_id", "start_dt"],
    "s_restaurant_names": ["restaurant_id", "start_dt"],
    "s_order_status": ["order_id", "end_dt"],
}

SAT_SPECS = {
    # table: (entity key, value columns)
    "s_order_cost": ("order_id", ["cost", "payment"]),
    "s_user_names": ("user_id", ["username", "userlogin"]),
    "s_product_names": ("product_id", ["productname"]),
    "s_restaurant_names": ("restaurant_id", ["restaurantname"]),
}


def vault_feed(accepted: DataFrame) -> DataFrame:
    """Per batch and order, the accepted message with the largest seq (the staged row after
    the batch, since a larger seq never arrives in an earlier batch)."""
    rows = accepted.select(
        F.col("object_id").alias("order_id"),
        "load_ts",
        "seq",
        "sent_dttm",
        "order_dt",
        "cost",
        "payment",
        "final_status",
        "user_id",
        "user_name",
        "user_login",
        "restaurant_id",
        "restaurant_name",
        "items_enriched",
        "statuses",
    )
    return latest_messages(rows, ["order_id", "load_ts"])


def latest_messages(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the message with the largest seq. Found by keys and seq alone, so that messages, which
    are wide, need no sorting by key."""
    last = messages.groupBy(*keys).agg(F.max("seq").alias("seq"))
    return messages.join(last.select("seq"), "seq", "left_semi")


def feed_items(feed: DataFrame) -> DataFrame:
    """One row per item of every fed order: order_id, load_ts, seq, position, product_id,
    productname, category_name, restaurant_id."""
    return feed.select(
        "order_id", "load_ts", "seq", "restaurant_id", F.explode("items_enriched").alias("it")
    ).select(
        "order_id",
        "load_ts",
        "seq",
        "restaurant_id",
        F.col("it.position").alias("position"),
        F.col("it.id").alias("product_id"),
        F.col("it.name").alias("productname"),
        F.col("it.category").alias("category_name"),
    )


def status_writes(feed: DataFrame) -> DataFrame:
    """Each fed order's timeline per batch: entries with equal dttm keep the last in array
    order, sorted by dttm; each ends one second before the next, the last at the open end.
    Columns: order_id, load_ts, end_dt, status, start_dt.

    An order's statuses come in one row, so its timeline is made within that row, without a shuffle."""
    entry = lambda s, n: F.struct(parse_time(s["dttm"]).alias("start_dt"), n.alias("pos"), s["status"].alias("status"))
    following = lambda entries, n: F.get(F.col(entries), n + 1)["start_dt"]
    last_of_instant = lambda e, n: (n + 1 == F.size("_sent")) | ~e["start_dt"].eqNullSafe(following("_sent", n))
    interval = lambda e, n: F.struct(
        F.coalesce(following("_kept", n) - one_second(), open_end()).alias("end_dt"), e["status"].alias("status"), e["start_dt"].alias("start_dt")
    )
    sent = feed.select("order_id", "load_ts", F.array_sort(F.transform("statuses", entry)).alias("_sent"))
    kept = sent.select("order_id", "load_ts", F.filter("_sent", last_of_instant).alias("_kept"))
    return kept.select("order_id", "load_ts", F.inline(F.transform("_kept", interval)))


def load_table(name: str, feed: DataFrame, target: DataFrame | None = None, items: DataFrame | None = None) -> DataFrame:
    """Rows vault table `name` gains or changes when the fed batches are applied to `target`
    (None: an empty table). Hubs and links only gain rows; satellites of names and cost gain
    versions and close open ones; the status satellite upserts on (order_id, end_dt)."""
    if items is None and name in ("h_product", "h_category", "l_order_product", "l_product_category", "l_product_restaurant", "s_product_names"):
        items = feed_items(feed)
    if name == "h_order":
        return load_hub(target, feed, "order_id", carry=["order_dt"])
    if name == "h_user":
        return load_hub(target, feed.select("user_id", "load_ts"), "user_id")
    if name == "h_product":
        return load_hub(target, items.select("product_id", "load_ts"), "product_id")
    if name == "h_restaurant":
        return load_hub(target, feed.select("restaurant_id", "load_ts"), "restaurant_id")
    if name == "h_category":
        return load_hub(target, items.where(F.col("category_name").isNotNull()).select("category_name", "load_ts"), "category_name")
    if name == "l_order_product":
        return load_hub(target, items, ["order_id", "product_id"])
    if name == "l_order_user":
        return load_hub(target, feed, ["order_id", "user_id"])
    if name == "l_product_category":
        return load_hub(target, items.where(F.col("category_name").isNotNull()), ["product_id", "category_name"])
    if name == "l_product_restaurant":
        return load_hub(target, items, ["product_id", "restaurant_id"])
    if name in SAT_SPECS:
        # One value per key and batch: the fed row with the largest seq (then the last item).
        if name == "s_order_cost":
            rows = feed.select("order_id", "load_ts", "cost", "payment")
        elif name == "s_user_names":
            rows = latest_write(feed, ["user_id", "load_ts"], [F.col("seq")]).select(
                "user_id", "load_ts", F.col("user_name").alias("username"), F.col("user_login").alias("userlogin")
            )
        elif name == "s_product_names":
            rows = latest_write(items, ["product_id", "load_ts"], [F.col("seq"), F.col("position")]).select(
                "product_id", "load_ts", "productname"
            )
        else:
            rows = latest_write(feed, ["restaurant_id", "load_ts"], [F.col("seq")]).select(
                "restaurant_id", "load_ts", F.col("restaurant_name").alias("restaurantname")
            )
        key, values = SAT_SPECS[name]
        return load_scd2(target, rows, key, values)
    if name == "s_order_status":
        latest = latest_write(status_writes(feed), ["order_id", "end_dt"], [F.col("load_ts")])
        return upsert_changes(
            target, latest.select("order_id", "end_dt", "status", "start_dt"), ["order_id", "end_dt"], ["status", "start_dt"]
        ).drop("action")
    raise KeyError(name)


def load_vault(feed: DataFrame, current: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Rows each of the fourteen vault tables gains or changes (see `load_table`)."""
    cur = current or {}
    items = feed_items(feed)
    return {name: load_table(name, feed, cur.get(name), items) for name in VAULT_TABLES}


class LazyTables(dict):
    """A mapping that builds each table's plan only when it is first asked for."""

    def __init__(self, build):
        super().__init__()
        self._build = build

    def __missing__(self, name: str) -> DataFrame:
        df = self._build(name)
        self[name] = df
        return df


def stored_keys(table: str) -> dict[str, Column]:
    """What a stored vault row has besides its business columns: its surrogate key, the keys of
    the hubs that a link or satellite refers to, and the record source."""
    parts = [format_ts(F.col(k)) if k.endswith("_dt") else F.col(k) for k in TABLE_KEYS[table]]
    hubs = {TABLE_KEYS[h][0]: h for h in HUBS}
    referred = [] if table in HUBS else [k for k in TABLE_KEYS[table] if k in hubs]
    return (
        {f"{table}_pk": surrogate_key(table, *parts)}
        | {f"{hubs[k]}_pk": surrogate_key(hubs[k], F.col(k)) for k in referred}
        | {"load_src": F.lit(LOAD_SRC)}
    )


def merge_rows(name: str, current: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Vault table `name` after a load: changed rows replace rows with the same key."""
    merged = changed
    if current is not None:
        keys, cols = TABLE_KEYS[name], current.columns
        merged = current.join(changed.select(*keys), keys, "left_anti").select(*cols).unionByName(changed.select(*cols))
    return valid_versions(merged) if name in SAT_SPECS else merged


def closed_order_events(accepted: DataFrame, emitted_at: F.Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """A slim event for every accepted message whose final status is CLOSED, repeats kept,
    with the products in item order. `carry` names extra columns to keep (such as the batch)."""
    sent = emitted_at if emitted_at is not None else F.current_timestamp()
    return accepted.where(F.col("final_status") == F.lit("CLOSED")).select(
        "seq",
        "object_id",
        F.col("date_text").alias("order_date"),
        "user_id",
        F.transform(
            "items_enriched",
            lambda i: F.struct(i["id"].alias("product_id"), i["category"].alias("category_name")),
        ).alias("products"),
        F.col("final_status"),
        F.date_format(sent, "yyyy-MM-dd HH:mm:ss.SSS").alias("sent_dttm"),
        *carry,
    )


def event_messages(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Closed-order events as one JSON message each, null fields written as null. `carry` names
    extra columns to keep."""
    body = F.struct(
        F.col("object_id"),
        F.lit("order").alias("object_type"),
        F.col("sent_dttm"),
        F.struct(
            F.col("final_status"),
            F.col("order_date").alias("date"),
            F.col("user_id"),
            F.col("products"),
        ).alias("payload"),
    )
    return events.select("seq", "object_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"), *carry)


def read_events(messages: DataFrame) -> DataFrame:
    """Closed-order events from their messages, the inverse of `event_messages`."""
    products = "array<struct<product_id: string, category_name: string>>"
    body = F.from_json("value", f"sent_dttm string, payload struct<final_status: string, date: string, user_id: string, products: {products}>")
    return messages.select("seq", "object_id", body.alias("event")).select(
        "seq", "object_id", F.col("event.payload.date").alias("order_date"), "event.payload.user_id", "event.payload.products", "event.payload.final_status", "event.sent_dttm"
    )


def affected_users(events: DataFrame) -> DataFrame:
    """Users named by a closed-order event, once per batch."""
    return events.select("batch_day", "load_ts", "user_id").where(F.col("user_id").isNotNull()).distinct()

