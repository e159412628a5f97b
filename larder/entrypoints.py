"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds order_messages, user_docs,
restaurant_docs and staged_orders (Parquet), loads every day batch of the order topic, and
returns the requested result as a DataFrame (nothing is collected).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal
from larder.plans import days as D
from larder.plans import marts as M
from larder.plans import orders as O
from larder.plans import planning as P
from larder.plans import reports as R
from larder.plans import staging as S
from larder.plans import vault as V
from larder.plans.message_fields import message_fields as _message_fields
from larder.plans.warehouse import ALL_TABLES, STAGING, OrderWarehouse
from larder.operators.temporal import choose_at, resolve_save_log
from larder.operators.temporal import event_intervals as _event_intervals
from larder.operators import quality as Q
from larder.operators.vault import latest_write
from larder.sources.history import TableHistory
from larder.sources.messages import message_source as read_topic
from larder.sources.messages import read_messages, write_messages
from larder.sources.tables import read_inputs, read_table, table_path
from larder.sources.warehouse import TableStore
from larder.streaming.alerts import StalledOrders
from larder.streaming.jobs import OrderStream, run_until_drained

# Default instants of the point-in-time queries.
END_OF_DATA = "2024-04-01 00:00:00"
MID_FEBRUARY = "2024-02-15 12:00:00"


def warehouse(spark: SparkSession, data_dir: str, keep: Callable[[DataFrame, str], DataFrame] | None = None) -> OrderWarehouse:
    t = read_inputs(spark, data_dir)
    return OrderWarehouse(t["order_messages"], t["user_docs"], t["restaurant_docs"], t["staged_orders"], keep)


# -- staging ----------------------------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decode_messages(read_table(spark, data_dir, "order_messages"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.filter_orders(read_table(spark, data_dir, "order_messages"))


def current_user_docs(spark: SparkSession, data_dir: str, as_of: str = END_OF_DATA) -> DataFrame:
    return S.current_user_docs(read_table(spark, data_dir, "user_docs"), ts_literal(as_of))


def current_restaurant_menus(spark: SparkSession, data_dir: str, as_of: str = END_OF_DATA) -> DataFrame:
    return S.current_restaurant_menus(read_table(spark, data_dir, "restaurant_docs"), ts_literal(as_of))


def quarantine_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store rejected messages with their reason in the quarantine table and return it."""
    return _stored(spark, "quarantine", warehouse(spark, data_dir).quarantine(), root)


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = warehouse(spark, data_dir).accepted
    return acc.select(
        "seq",
        "object_id",
        "user_id",
        "user_name",
        "user_login",
        "restaurant_id",
        "restaurant_name",
        F.transform("items_enriched", lambda i: i["id"]).alias("item_ids"),
        F.transform("items_enriched", lambda i: i["category"]).alias("item_categories"),
    )


def stage_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The staging job over all batches: quarantine rejected messages, forward accepted ones
    enriched, and store and return the staging table."""
    wh, root = warehouse(spark, data_dir), root or _scratch(spark, "warehouse")
    _stored(spark, "quarantine", wh.quarantine(), root)
    _stored(spark, "enriched_messages", wh.enriched_messages(), root)
    staged = wh.stage_orders().withColumn("seq", F.lit(None).cast("long"))
    return _stored(spark, "order_events", staged, root).drop("seq")


def upsert_order_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every batch's accepted orders into the staging table, stored below `root`; returns the rows
    that each batch inserted or updated."""
    wh, store = warehouse(spark, data_dir), TableStore(spark, root or _scratch(spark, "warehouse"))
    changes = kept(spark, wh.staging_changes().withColumn("object_type", F.lit("order")), "staging-changes")
    store.write(STAGING, wh.staged_orders.withColumn("seq", F.lit(None).cast("long")), 0)
    store.write(STAGING, latest_write(changes, ["object_id"], [F.col("load_ts")]), 1)
    return changes.select("batch_day", "object_id", "action", "sent_dttm")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).staged_typed()


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.headers(_typed(spark, data_dir))


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.items(_typed(spark, data_dir))


def order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.statuses(_typed(spark, data_dir))


# -- vault ------------------------------------------------------------------------------------

_VAULT_COLUMNS = {
    "h_order": ["order_id", "order_dt", "load_dt", "load_src"],
    "h_user": ["user_id", "load_dt", "load_src"],
    "h_product": ["product_id", "load_dt", "load_src"],
    "h_restaurant": ["restaurant_id", "load_dt", "load_src"],
    "h_category": ["category_name", "load_dt", "load_src"],
    "l_order_product": ["order_id", "product_id", "load_dt", "load_src"],
    "l_order_user": ["order_id", "user_id", "load_dt", "load_src"],
    "l_product_category": ["product_id", "category_name", "load_dt", "load_src"],
    "l_product_restaurant": ["product_id", "restaurant_id", "load_dt", "load_src"],
    "s_order_cost": ["order_id", "cost", "payment", "start_dt", "end_dt", "load_src"],
    "s_user_names": ["user_id", "username", "userlogin", "start_dt", "end_dt", "load_src"],
    "s_product_names": ["product_id", "productname", "start_dt", "end_dt", "load_src"],
    "s_restaurant_names": ["restaurant_id", "restaurantname", "start_dt", "end_dt", "load_src"],
    "s_order_status": ["order_id", "end_dt", "status", "start_dt", "load_src"],
}


def _stored(spark: SparkSession, table: str, rows: DataFrame, root: str | None) -> DataFrame:
    """Store a full load of a table below `root` and return the table as read back.

    Loading again supersedes the earlier load. Without a root, a fresh folder is used."""
    store = TableStore(spark, root or _scratch(spark, "warehouse"))
    store.write(table, rows, 0)
    return store.read(table, stored_keys=True)


def kept(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Rows written once and read back, for a job that uses them several times."""
    path = _scratch(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _publish_closed_orders(spark: SparkSession, wh: OrderWarehouse, root: str | None) -> DataFrame:
    """Publish an event per closed order to the topic `closed-orders` below `root`; returns the messages
    as its readers get them. Publishing again supersedes what was there."""
    topic = f"{root or _scratch(spark, 'topics')}/closed-orders"
    write_messages(V.event_messages(wh.closed_order_events()), topic, 0)
    return read_messages(spark, topic, "seq bigint, object_id bigint, value string")


def _vault(name: str):
    def job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
        rows = warehouse(spark, data_dir).vault_rows[name]
        return _stored(spark, name, rows, root).select(*_VAULT_COLUMNS[name])

    job.__name__ = name
    job.__doc__ = f"Load the {name} table from every day batch, store it and return it."
    return job


h_order = _vault("h_order")
h_user = _vault("h_user")
h_product = _vault("h_product")
h_restaurant = _vault("h_restaurant")
h_category = _vault("h_category")
l_order_product = _vault("l_order_product")
l_order_user = _vault("l_order_user")
l_product_category = _vault("l_product_category")
l_product_restaurant = _vault("l_product_restaurant")
s_order_cost = _vault("s_order_cost")
s_user_names = _vault("s_user_names")
s_product_names = _vault("s_product_names")
s_restaurant_names = _vault("s_restaurant_names")
s_order_status = _vault("s_order_status")


def load_vault(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The vault job over all batches: stores the fourteen tables, publishes the closed-order events,
    and returns, per table, its rows and its distinct surrogate keys (equal when every business key has
    exactly one key)."""
    wh = warehouse(spark, data_dir)
    _publish_closed_orders(spark, wh, root)
    stored = {t: _stored(spark, t, wh.vault_rows[t], root) for t in V.VAULT_TABLES}
    parts = []
    for t in V.VAULT_TABLES:
        pk = f"{t}_pk"
        parts.append(
            stored[t].agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(pk).alias("keys")).select(
                F.lit(t).alias("table_name"), "rows", "keys"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    sat = warehouse(spark, data_dir).vault_table("s_product_names")
    return sat.where(F.col("end_dt") == F.lit(_dt.datetime(4000, 1, 1)).cast("timestamp_ntz")).select("product_id", "productname", "start_dt")


def closed_order_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish an event for every accepted message of a closed order; returns the events as read back."""
    return V.read_events(_publish_closed_orders(spark, warehouse(spark, data_dir), root))


def affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).affected_users().select("batch_day", "user_id")


def event_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point events of the shared events table turned into validity intervals per user."""
    ev = read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc_nulls_first(), F.col("event_type").asc_nulls_first()]
    if "value" in ev.columns:
        order.append(F.col("value").asc_nulls_first())
    return _event_intervals(ev, "user_id", "ts", order).select("event_id", "user_id", "start_dt", "end_dt")


# -- marts ------------------------------------------------------------------------------------


def _vault_dict(wh: OrderWarehouse) -> dict[str, DataFrame]:
    return {t: wh.vault_table(t) for t in V.VAULT_TABLES}


def closed_order_products(spark: SparkSession, data_dir: str, as_of: str = END_OF_DATA) -> DataFrame:
    v = _vault_dict(warehouse(spark, data_dir))
    return M.closed_order_products(v["l_order_user"], v["s_order_status"], v["l_order_product"], v["l_product_category"], ts_literal(as_of))


def count_orders_by_category(spark: SparkSession, data_dir: str, as_of: str = END_OF_DATA) -> DataFrame:
    return M.count_orders_by_category(closed_order_products(spark, data_dir, as_of))


def count_orders_by_product(spark: SparkSession, data_dir: str, as_of: str = END_OF_DATA) -> DataFrame:
    v = _vault_dict(warehouse(spark, data_dir))
    return M.count_orders_by_product(v["l_order_user"], v["s_order_status"], v["l_order_product"], v["s_product_names"], ts_literal(as_of))


def user_product_counters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load, store and return the product mart."""
    return _stored(spark, "user_product_counters", warehouse(spark, data_dir).user_product_counters(), root)


def user_category_counters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load, store and return the category mart."""
    return _stored(spark, "user_category_counters", warehouse(spark, data_dir).user_category_counters(), root)


def refresh_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The mart job over all batches: stores both marts below `root` and returns, per batch and mart, the
    rows inserted and updated."""
    root = root or _scratch(spark, "warehouse")
    prod, cat = (kept(spark, writes, "mart-writes") for writes in warehouse(spark, data_dir).mart_writes)
    _stored(spark, "user_product_counters", latest_write(prod, ["user_id", "product_id"], [F.col("load_ts")]), root)
    _stored(spark, "user_category_counters", latest_write(cat, ["user_id", "category_name"], [F.col("load_ts")]), root)
    pc = M.write_changes(prod, ["user_id", "product_id"], ["product_name", "order_cnt"]).withColumn("mart", F.lit("user_product_counters"))
    cc = M.write_changes(cat, ["user_id", "category_name"], ["order_cnt"]).withColumn("mart", F.lit("user_category_counters"))
    both = pc.select("mart", "load_ts", "action").unionByName(cc.select("mart", "load_ts", "action"))
    return both.groupBy(F.date_sub(F.to_date("load_ts"), 1).alias("batch_day"), "mart").agg(
        F.count(F.when(F.col("action") == "insert", 1)).alias("inserted"),
        F.count(F.when(F.col("action") == "update", 1)).alias("updated"),
    )


def order_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = user_category_counters(spark, data_dir)
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy(F.col("order_cnt").desc(), F.col("category_name"))
    return mart.withColumn("rank", F.row_number().over(w)).select("user_id", "category_name", "order_cnt", "rank")


def product_names_as_of(spark: SparkSession, data_dir: str, as_of: str = MID_FEBRUARY) -> DataFrame:
    wh = warehouse(spark, data_dir)
    link = wh.vault_table("l_order_product").select("order_id", "product_id")
    names = wh.vault_table("s_product_names").select("product_id", "productname", "start_dt", "end_dt")
    from larder.operators.temporal import join_as_of

    return join_as_of(link, names, "product_id", ts_literal(as_of)).select("order_id", "product_id", "productname")


def mart_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    last_load = wh.messages.agg(F.max("load_ts")).first()[0]
    v = _vault_dict(wh)
    rebuild = M.count_orders_by_category(
        M.closed_order_products(v["l_order_user"], v["s_order_status"], v["l_order_product"], v["l_product_category"], ts_literal(last_load))
    )
    mart = wh.user_category_counters()
    return (
        mart.withColumnRenamed("order_cnt", "mart_cnt")
        .join(rebuild.withColumnRenamed("order_cnt", "rebuild_cnt"), ["user_id", "category_name"], "full")
        .where(~F.col("mart_cnt").eqNullSafe(F.col("rebuild_cnt")))
        .select("user_id", "category_name", "mart_cnt", "rebuild_cnt")
    )


# -- reports ----------------------------------------------------------------------------------


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_headers(spark, data_dir)


def approx_distinct_users_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_users_per_restaurant(_headers(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_cost_quantiles(_headers(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir)
    return R.heavy_hitter_products(O.headers(typed), O.items(typed))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_daily_active_users(warehouse(spark, data_dir).accepted)


def user_doc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_doc_history(read_table(spark, data_dir, "user_docs"))


def menu_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.menu_category_changes(read_table(spark, data_dir, "restaurant_docs"))


def cancellation_rate_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cancellation_rate_weekly(_headers(spark, data_dir))


def category_share_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir)
    return R.category_share_by_restaurant(O.headers(typed), O.items(typed))


def daily_restaurant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_restaurant_revenue(_headers(spark, data_dir))


def delivery_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir)
    return R.delivery_time_stats(O.headers(typed), O.statuses(typed))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_deliveries(read_table(spark, data_dir, "order_messages"))


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_required_fields(filter_orders(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return R.orphan_references(S.filter_orders(t["order_messages"]), t["user_docs"], t["restaurant_docs"])


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_arrivals(warehouse(spark, data_dir).accepted)


def status_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_timeline_anomalies(warehouse(spark, data_dir).vault_table("s_order_status"))


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_status_durations(order_statuses(spark, data_dir))


def order_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = MID_FEBRUARY) -> DataFrame:
    v = _vault_dict(warehouse(spark, data_dir))
    return R.order_snapshot_as_of(v["h_order"], v["l_order_user"], v["s_order_status"], v["s_order_cost"], ts_literal(as_of))


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _vault_dict(warehouse(spark, data_dir))
    return R.order_status_daily(v["h_order"], v["s_order_status"])


def restaurant_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir)
    return R.restaurant_top_products(O.headers(typed), O.items(typed))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir)
    return R.products_bought_together(O.headers(typed), O.items(typed))


def closed_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders closed for revenue reports but not for the marts, or the other way round, at the last load."""
    wh = warehouse(spark, data_dir)
    tables = [wh.vault_table(t) for t in ("h_order", "s_order_status", "l_order_product")]
    return R.closed_order_reconciliation(*tables, O.headers(wh.staged_typed()), ts_literal(_midnight(spark, data_dir)))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_cohort_retention(_headers(spark, data_dir))


def product_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_rename_history(warehouse(spark, data_dir).vault_table("s_product_names"))


def restaurant_product_popularity(spark: SparkSession, data_dir: str, as_of: str = END_OF_DATA) -> DataFrame:
    wh = warehouse(spark, data_dir)
    v = _vault_dict(wh)
    rest = O.headers(wh.staged_typed()).select("order_id", "restaurant_id")
    return R.restaurant_product_popularity(v["l_order_user"], v["s_order_status"], v["l_order_product"], v["s_product_names"], rest, ts_literal(as_of))


def ingest_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return R.ingest_hourly_summary(wh.messages, wh.assessed)


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_statistics(order_headers(spark, data_dir))


# -- checks -----------------------------------------------------------------------------------


def vault_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark import StorageLevel

    wh = warehouse(spark, data_dir)
    # Each table feeds several checks (and hubs are referenced by many), so compute it once.
    tables = {name: Q.checked_part(name, wh.table(name)).persist(StorageLevel.MEMORY_AND_DISK) for name in ALL_TABLES}
    return Q.warehouse_violations(tables)


def batch_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.batch_change_counts(warehouse(spark, data_dir, partial(kept, spark)))


def rerun_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rerun_last_batch(warehouse(spark, data_dir, partial(kept, spark)))


# -- messages and streams ---------------------------------------------------------------------


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    import uuid

    from larder.session import checkpoint_root

    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted order as one enriched JSON message, written to a folder topic and
    read back."""
    out = _scratch(spark, "enriched")
    write_messages(warehouse(spark, data_dir).enriched_messages().select("seq", "value"), out)
    return spark.read.schema("seq bigint, value string").parquet(out)


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-order events published as one JSON message each to a folder topic, read back."""
    return _publish_closed_orders(spark, warehouse(spark, data_dir), None).select("object_id", "value")


def message_source(spark: SparkSession, data_dir: str, max_per_batch: int = 50) -> DataFrame:
    """Read the order topic as a stream in micro-batches of at most `max_per_batch` messages,
    stopping once after the second micro-batch and resuming from the checkpoint; returns
    every message the stream delivered to its sink. A second failure is raised."""
    sink = _scratch(spark, "source-sink")
    ckpt = _scratch(spark, "source-ckpt")
    pause = _Pause()

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_messages(batch, sink, batch_id)
        pause(batch_id, "source", at=(1, "source"))

    run_until_drained(lambda: read_topic(spark, table_path(data_dir, "order_messages"), max_per_batch), deliver, ckpt, max_restarts=1)
    return read_messages(spark, sink, "seq bigint, value string, kafka_ts timestamp_ntz")


class _Pause:
    """Stops a stream once, right after a given write, to resume it from its checkpoint."""

    REASON = "paused on purpose"

    def __init__(self):
        self.done = False

    def __call__(self, batch_id: int, table: str, at: tuple[int, str] = (0, "enriched_messages")) -> None:
        if (batch_id, table) == at and not self.done:
            self.done = True
            raise RuntimeError(self.REASON)


def _kept_versions(spark: SparkSession, inputs: dict[str, DataFrame]) -> S.DocumentVersions:
    """The document logs, resolved once for all micro-batches of a stream."""
    versions = S.document_versions(inputs["user_docs"], inputs["restaurant_docs"])
    return S.DocumentVersions(*(kept(spark, rows, f"versions-of-{name}") for name, rows in versions._asdict().items()))


def _run_order_streams(spark: SparkSession, data_dir: str, jobs: tuple[str, ...], max_per_batch: int, on_written=None) -> OrderStream:
    """Let every job drain the order messages in micro-batches of at most `max_per_batch` messages. `jobs` names methods of OrderStream, each fed by the one before."""
    t = read_inputs(spark, data_dir)
    store = TableStore(spark, _scratch(spark, "warehouse"))
    stream = OrderStream(store, t["user_docs"], t["restaurant_docs"], t["staged_orders"], on_written=on_written, versions=_kept_versions(spark, t))
    topic = table_path(data_dir, "order_messages")
    sources = {
        "load_vault": lambda: store.stream("enriched_messages", max_loads=1),
        "refresh_marts": lambda: store.stream("closed_order_events", max_loads=1),
    }
    for job in jobs:
        run_until_drained(sources.get(job, lambda: read_topic(spark, topic, max_per_batch)), getattr(stream, job), _scratch(spark, f"ckpt-{job}"))
    return stream


def stream_staging(spark: SparkSession, data_dir: str, max_per_batch: int = 1000) -> DataFrame:
    """The staging job under a stream; returns the staging table once the topic is drained."""
    job = _run_order_streams(spark, data_dir, ("stage",), max_per_batch)
    return job.current_staging().select("object_id", "payload", "object_type", "sent_dttm")


def stream_replay(spark: SparkSession, data_dir: str, max_per_batch: int = 1000) -> DataFrame:
    """The staging job stopped between two writes of a micro-batch and restarted from its
    checkpoint; returns the final staging table."""
    job = _run_order_streams(spark, data_dir, ("stage",), max_per_batch, on_written=_Pause())
    return job.current_staging().select("object_id", "payload", "object_type", "sent_dttm")


def stream_vault(spark: SparkSession, data_dir: str, max_per_batch: int = 3000) -> DataFrame:
    """The vault job under the stream of enriched messages; returns the rows of all vault tables."""
    history = _run_order_streams(spark, data_dir, ("stage", "load_vault"), max_per_batch).history
    return D.side_by_side({t: history.read(t) for t in V.VAULT_TABLES})


def stream_marts(spark: SparkSession, data_dir: str, max_per_batch: int = 3000) -> DataFrame:
    """The mart refresh under the stream of closed-order events; returns the category mart."""
    return _run_order_streams(spark, data_dir, ("stage", "load_vault", "refresh_marts"), max_per_batch).history.read("user_category_counters")


def stream_chain(spark: SparkSession, data_dir: str, max_per_batch: int = 3000) -> DataFrame:
    """Every micro-batch through staging, vault and marts before the next; returns the rows of all tables."""
    stream = _run_order_streams(spark, data_dir, ("chain",), max_per_batch)
    return D.side_by_side({t: stream.current_staging() if t == STAGING else stream.history.read(t) for t in ALL_TABLES})


# -- stored warehouse -------------------------------------------------------------------------


def _midnight(spark: SparkSession, data_dir: str) -> _dt.datetime:
    """The midnight after the last message."""
    return S.assign_day_batches(read_table(spark, data_dir, "order_messages")).agg(F.max("load_ts")).first()[0]


def _history(spark: SparkSession, root: str | None) -> TableHistory:
    return TableHistory(spark, root or _scratch(spark, "history"))


def load_new_days(spark: SparkSession, data_dir: str, first_day: str = "2024-03-25", root: str | None = None) -> DataFrame:
    """The nightly job: bring a stored warehouse up to date with the days since its last load.

    `root` holds the store; a store without loads first gets the days before `first_day`. Returns every
    table row that is new or changed."""
    store, inputs = _history(spark, root), read_inputs(spark, data_dir)
    if not store.commits:
        D.load_days(store, inputs, until=_dt.datetime.fromisoformat(first_day))
    before = list(store.commits)
    change = D.load_days(store, inputs)
    return D.differences(store, before, change.since if change else D.NEVER)[0]


def roll_back_days(spark: SparkSession, data_dir: str, bad_day: str = "2024-03-18", root: str | None = None) -> DataFrame:
    """Take a bad day's load and all later ones back out of a stored warehouse (a new store first gets all
    days). Returns the rows that went (`removed`) and those that stand again (`restored`)."""
    store = _history(spark, root)
    if not store.commits:
        D.load_days(store, read_inputs(spark, data_dir))
    before = list(store.commits)
    change = D.roll_back(store, _dt.date.fromisoformat(bad_day))
    restored, removed = D.differences(store, before, change.since)
    return removed.withColumn("change", F.lit("removed")).unionAll(restored.withColumn("change", F.lit("restored")))


def rebuild_from_staging(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the vault and both marts from the staging table alone; returns the rows of all sixteen."""
    store = _history(spark, root)
    if not store.commits:
        D.load_days(store, read_inputs(spark, data_dir), tables=[STAGING])
    D.rebuild(store, _midnight(spark, data_dir))
    return D.side_by_side({t: store.read(t) for t in ALL_TABLES if t != STAGING})


def erase_deleted_users(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Blank the names and logins of deleted users in the staging table and the name history, older
    copies included; returns per user how many rows of each held one."""
    store, inputs = _history(spark, root), read_inputs(spark, data_dir)
    if not store.commits:
        D.load_days(store, inputs, tables=[STAGING, "s_user_names"])
    saves = choose_at(resolve_save_log(inputs["user_docs"]), ts_literal(_midnight(spark, data_dir)))
    blanked, left = D.erase_users(store, saves.where(F.col("doc").isNull()).select(F.col("doc_key").alias("user_id")))
    if left:
        raise RuntimeError(f"names are gone from the tables, but replaced files of earlier runs still hold them; delete {', '.join(left)}")
    return blanked


def reprocess_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Check quarantined messages again with today's documents and load those that pass; returns them."""
    store, inputs = _history(spark, root), read_inputs(spark, data_dir)
    if not store.commits:
        D.load_days(store, inputs, tables=[STAGING, D.QUARANTINE])
    recovered, _ = D.retry_quarantine(store, inputs, _midnight(spark, data_dir))
    categories = F.transform("items_enriched", lambda i: i["category"]).alias("item_categories")
    return recovered.select("seq", "object_id", "user_name", "user_login", "restaurant_name", categories, "staged")


def quarantine_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per arrival day and reason, next to the day's message count, to watch
    the quality of the feed over time."""
    wh = warehouse(spark, data_dir)
    per_day = wh.messages.groupBy("batch_day").agg(F.count(F.lit(1)).alias("messages"))
    rejected = wh.quarantine().groupBy("batch_day", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return rejected.join(per_day, "batch_day").select(
        "batch_day", "reason", "rejected", "messages", (F.col("rejected") / F.col("messages")).alias("share")
    )


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that order messages carry, with its JSON kinds and the time it was seen."""
    return _message_fields(read_table(spark, data_dir, "order_messages"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per user that the user's closed orders never held and similar orders did."""
    typed = _typed(spark, data_dir)
    headers = kept(spark, O.headers(typed).select("order_id", "user_id", "final_status"), "order-headers")
    items = kept(spark, O.items(typed).select("order_id", "product_id"), "order-items")
    # scores, of which there are far more than orders, go by numbers in place of ids
    users = kept(spark, P.numbered(headers, "user_id"), "user-numbers")
    products = kept(spark, P.numbered(items, "product_id"), "product-numbers")
    best = P.recommend_products(P.by_number(headers, users, "user_id"), P.by_number(items, products, "product_id"))
    return P.by_id(P.by_id(best, products, "product_id"), users, "user_id").select("user_id", "rank", "product_id", "score")


def forecast_orders(spark: SparkSession, data_dir: str, from_day: str = "2024-03-25") -> DataFrame:
    """Expected orders per restaurant and hour of the week from `from_day`, beside the actual ones."""
    headers = kept(spark, O.headers(_typed(spark, data_dir)).select("restaurant_id", "order_dt"), "order-times")
    return P.forecast_orders(headers, from_day)


def stalled_orders(spark: SparkSession, data_dir: str, patience: str = "2 hours", max_per_batch: int = 3000, on_written=None) -> DataFrame:
    """Alerts on open orders without a message for over `patience`, raised while the topic streams in."""
    t = read_inputs(spark, data_dir)
    job = StalledOrders(spark, _scratch(spark, "stalled-orders"), t["user_docs"], t["restaurant_docs"], patience, on_written)
    topic = table_path(data_dir, "order_messages")
    run_until_drained(lambda: read_topic(spark, topic, max_per_batch), job, _scratch(spark, "ckpt-stalled-orders"))
    return job.rows("alerts").drop("batch_id")
