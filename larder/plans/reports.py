"""Reports over the staging table, the vault, the marts and the raw inputs.

All are ordinary DataFrame aggregations and windows; approximate ones use Spark's sketches
(HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles), which merge partial
states across partitions instead of collecting groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import CLOSED, seconds_between
from larder.operators.temporal import join_as_of
from larder.plans import staging as S


def _closed(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("final_status") == F.lit(CLOSED))


def approx_distinct_users_per_restaurant(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        _closed(headers)
        .groupBy("restaurant_id", F.trunc("order_dt", "month").alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"))
    )


def approx_cost_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col("cost").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        _closed(headers)
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("restaurant_id", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_hitter_products(headers: DataFrame, items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products in at least `share` of closed orders, with their order counts.

    Counts are exact: a product's count is a plain partial aggregation, so the hot products
    cost no more than the others."""
    closed = _closed(headers).select("order_id")
    per_product = (
        items.join(closed, "order_id", "left_semi")
        .select("product_id", "order_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders_est"))
    )
    # The number of closed orders, as a scalar subquery evaluated once.
    total = closed.agg(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("orders_est") >= F.lit(share) * total).select("product_id", "orders_est")


def approx_daily_active_users(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    return accepted.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")
    )


def user_doc_history(user_docs: DataFrame) -> DataFrame:
    """Versions of each user's (name, login) in event time, from the document save log."""
    saves = user_docs.where(F.col("doc_key").isNotNull() & F.col("saved_at").isNotNull()).distinct()
    v = F.try_parse_json(F.col("doc"))
    saves = saves.withColumn("_v", v)
    name = S._json_text(F.col("_v"), "$.name")
    login = S._json_text(F.col("_v"), "$.login")
    valid = S._is_json_object(F.col("doc"), F.col("_v")) & (S._json_text(F.col("_v"), "$._id") == F.col("doc_key")) & name.isNotNull() & login.isNotNull()
    events = saves.select(
        "doc_key", "saved_at", "doc", name.alias("name"), login.alias("login"),
        F.coalesce(valid, F.lit(False)).alias("_valid"), F.col("doc").isNull().alias("_deleted"),
    ).where(F.col("_valid") | F.col("_deleted"))
    w = Window.partitionBy("doc_key").orderBy("saved_at", F.col("doc").asc_nulls_first())
    prev_deleted = F.lag("_deleted").over(w)
    changed = prev_deleted.isNull() | prev_deleted | ~F.lag("name").over(w).eqNullSafe(F.col("name")) | ~F.lag("login").over(w).eqNullSafe(F.col("login"))
    marked = events.withColumn("_keep", F.col("_deleted") | (F.col("_valid") & changed)).where("_keep")
    w2 = Window.partitionBy("doc_key").orderBy("saved_at", F.col("doc").asc_nulls_first())
    ends = marked.withColumn("valid_to", F.lead("saved_at").over(w2) - F.expr("INTERVAL '0.000001' SECOND"))
    return ends.where(~F.col("_deleted")).select(
        F.col("doc_key").alias("user_id"), F.col("saved_at").alias("valid_from"), "name", "login", "valid_to"
    )


def menu_category_changes(restaurant_docs: DataFrame) -> DataFrame:
    """Where a restaurant's menu gave a product another category than the previous valid
    save that listed it.

    Saves are numbered per restaurant before their menus are taken apart, so that documents are
    shuffled once and menu entries not at all. A repeated save follows its twin and changes nothing."""
    # Each valid save is its own version here (not only the one valid at an instant).
    saves = Window.partitionBy("doc_key").orderBy("saved_at", "doc")
    numbered = restaurant_docs.where(F.col("doc").isNotNull()).withColumn("version", F.row_number().over(saves))
    valid = numbered.withColumn("_v", F.try_parse_json("doc"))
    name = S._json_text(F.col("_v"), "$.name")
    menu_ok = F.schema_of_variant(F.try_variant_get(F.col("_v"), "$.menu", "variant")).startswith("ARRAY")
    ok = S._is_json_object(F.col("doc"), F.col("_v")) & (S._json_text(F.col("_v"), "$._id") == F.col("doc_key")) & name.isNotNull() & F.coalesce(menu_ok, F.lit(False))
    entries = valid.where(ok).select(
        "doc_key", "saved_at", "version", F.posexplode(F.try_variant_get(F.col("_v"), "$.menu", S.MENU_TYPE)).alias("pos", "e")
    ).select("doc_key", "saved_at", "version", "pos", F.col("e._id").alias("product_id"), F.col("e.category").alias("category"))
    last = entries.where(F.col("product_id").isNotNull()).groupBy("doc_key", "saved_at", "version", "product_id").agg(
        F.max(F.struct("pos", "category")).alias("_e")
    ).select("doc_key", "saved_at", "version", "product_id", F.col("_e.category").alias("category"))
    w = Window.partitionBy("doc_key", "product_id").orderBy("version")
    marked = last.withColumn("old_category", F.lag("category").over(w)).withColumn("_first", F.lag("saved_at").over(w).isNull())
    return marked.where(~F.col("_first") & ~F.col("old_category").eqNullSafe(F.col("category"))).select(
        F.col("doc_key").alias("restaurant_id"), "product_id", F.col("saved_at").alias("changed_at"), "old_category", F.col("category").alias("new_category")
    )


def cancellation_rate_weekly(headers: DataFrame) -> DataFrame:
    week = F.date_trunc("week", F.col("order_dt")).cast("date")
    return (
        headers.groupBy("restaurant_id", week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("final_status") == F.lit("CANCELLED"), 1)).alias("cancelled"),
        )
        .withColumn("rate", F.col("cancelled") / F.col("orders"))
    )


def category_share_by_restaurant(headers: DataFrame, items: DataFrame) -> DataFrame:
    closed = _closed(headers).select("order_id", "restaurant_id")
    per_cat = (
        items.select("order_id", "category").join(closed, "order_id").select("restaurant_id", "category", "order_id").distinct()
        .groupBy("restaurant_id", "category").agg(F.count(F.lit(1)).alias("orders"))
    )
    totals = closed.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_total"))
    return per_cat.join(totals, "restaurant_id").select(
        "restaurant_id", "category", "orders", (F.col("orders") / F.col("_total")).alias("share")
    )


def daily_restaurant_revenue(headers: DataFrame) -> DataFrame:
    return (
        _closed(headers)
        .groupBy("restaurant_id", F.to_date("order_dt").alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("cost").cast("decimal(29,5)").alias("cost_sum"),
            F.sum("payment").cast("decimal(29,5)").alias("payment_sum"),
        )
    )


def delivery_time_stats(headers: DataFrame, statuses: DataFrame) -> DataFrame:
    """Minutes from opening to closing per closed order; count and exact percentiles per
    restaurant.

    Orders are counted per restaurant and duration before they are ranked, so a busy restaurant
    sorts its distinct durations, not its orders."""
    per_order = (
        statuses.groupBy("order_id")
        .agg(
            F.min(F.when(F.col("status") == "OPEN", F.col("dttm"))).alias("_open"),
            F.max(F.when(F.col("status") == "CLOSED", F.col("dttm"))).alias("_closed"),
        )
        .where(F.col("_open").isNotNull() & F.col("_closed").isNotNull())
    )
    minutes = seconds_between(F.col("_open"), F.col("_closed")).cast("double") / 60
    counts = (
        _closed(headers).select("order_id", "restaurant_id").join(per_order, "order_id")
        .groupBy("restaurant_id", minutes.alias("m")).agg(F.count(F.lit(1)).alias("n"))
    )
    restaurant = Window.partitionBy("restaurant_id")
    ranked = counts.select(
        "restaurant_id", "m", "n", F.sum("n").over(restaurant.orderBy("m")).alias("_upto"), F.sum("n").over(restaurant).alias("_all")
    )
    percentile = lambda p: F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col("m")))
    return ranked.groupBy("restaurant_id").agg(
        F.sum("n").alias("orders"), percentile(50).alias("p50"), percentile(90).alias("p90"), F.max("m").alias("max_minutes")
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    # Texts are grouped by their SHA-256 digest: the shuffle carries 32 bytes, not the text.
    return (
        messages.where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy(F.sha2(F.col("value"), 256).alias("_digest"))
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_seq", "last_seq", "copies")
    )


def missing_required_fields(orders: DataFrame) -> DataFrame:
    """Per required field, the order messages where it is absent or JSON null."""
    fields = [
        ("object_id", "$.object_id"),
        ("sent_dttm", "$.sent_dttm"),
        ("payload", "$.payload"),
        ("payload.date", "$.payload.date"),
        ("payload.cost", "$.payload.cost"),
        ("payload.payment", "$.payload.payment"),
        ("payload.final_status", "$.payload.final_status"),
        ("payload.user.id", "$.payload.user.id"),
        ("payload.restaurant.id", "$.payload.restaurant.id"),
        ("payload.order_items", "$.payload.order_items"),
    ]
    v = F.try_parse_json(F.col("value"))
    parsed = orders.select(v.alias("_v"))
    aggs = [
        F.count(F.when(F.try_variant_get(F.col("_v"), path, "string").isNull(), 1)).alias(f"f{i}")
        for i, (_, path) in enumerate(fields)
    ]
    wide = parsed.agg(*aggs)
    stack = "stack({n}, {args}) as (field, missing)".format(
        n=len(fields), args=", ".join(f"'{name}', f{i}" for i, (name, _) in enumerate(fields))
    )
    return wide.selectExpr(stack)


def orphan_references(orders: DataFrame, user_docs: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Ids referenced by order messages that no document ever described.

    Each message names an id once, and ids are counted before they meet the known ones, so a
    restaurant with very many orders is a single row there."""
    read = lambda path, kind: F.try_variant_get(F.col("_v"), path, kind)
    reference = lambda kind, ref_id: F.struct(F.lit(kind).alias("kind"), ref_id.alias("ref_id"))
    items = F.coalesce(read("$.payload.order_items", "array<struct<id:string>>"), F.array().cast("array<struct<id:string>>"))
    named = F.concat(
        F.array(reference("user", read("$.payload.user.id", "string")), reference("restaurant", read("$.payload.restaurant.id", "string"))),
        F.transform(items, lambda item: reference("product", item["id"])),
    )
    counts = (
        orders.select(F.try_parse_json(F.col("value")).alias("_v"))
        .select(F.explode(F.array_distinct(named)).alias("_r"))
        .select("_r.kind", "_r.ref_id").where(F.col("ref_id").isNotNull())
        .groupBy("kind", "ref_id").agg(F.count(F.lit(1)).alias("messages"))
    )
    known_users = user_docs.select(F.lit("user").alias("kind"), F.col("doc_key").alias("ref_id"))
    known_rests = restaurant_docs.select(F.lit("restaurant").alias("kind"), F.col("doc_key").alias("ref_id"))
    menus = restaurant_docs.select(
        F.explode(F.try_variant_get(F.try_parse_json("doc"), "$.menu", S.MENU_TYPE)).alias("_e")
    ).select(F.lit("product").alias("kind"), F.col("_e._id").alias("ref_id"))
    known = known_users.unionByName(known_rests).unionByName(menus)
    return counts.join(known, ["kind", "ref_id"], "left_anti")


def late_arrivals(accepted: DataFrame) -> DataFrame:
    """Accepted messages that arrived after a newer message of the same order."""
    w = Window.partitionBy("object_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        accepted.select("seq", "object_id", "sent_dttm", F.max("sent_dttm").over(w).alias("newest_before"))
        .where(F.col("newest_before") > F.col("sent_dttm"))
    )


def status_timeline_anomalies(s_order_status: DataFrame) -> DataFrame:
    """Inverted rows, and rows overlapping another row of their order.

    Rows of an order sorted by start: a row overlaps another exactly when an earlier row ends
    at or after its start, or the next row starts at or before its end. One sort per order,
    no pairs."""
    rows = s_order_status.select("order_id", "end_dt", "start_dt", "status")
    inverted = rows.where(F.col("end_dt") < F.col("start_dt")).withColumn("anomaly", F.lit("inverted"))
    ok = rows.where(F.col("end_dt") >= F.col("start_dt"))
    w = Window.partitionBy("order_id").orderBy("start_dt", "end_dt")
    marked = ok.withColumn("_prev_max_end", F.max("end_dt").over(w.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "_next_start", F.lead("start_dt").over(w)
    )
    overlap = (
        marked.where((F.col("_prev_max_end") >= F.col("start_dt")) | (F.col("_next_start") <= F.col("end_dt")))
        .drop("_prev_max_end", "_next_start")
        .withColumn("anomaly", F.lit("overlap"))
    )
    return inverted.unionByName(overlap)


def order_status_durations(statuses: DataFrame) -> DataFrame:
    """Time spent in each status: entries with one dttm keep the last in array order."""
    last = statuses.where(F.col("dttm").isNotNull()).groupBy("order_id", "dttm").agg(
        F.max(F.struct("position", "status")).alias("_e")
    ).select("order_id", "dttm", F.col("_e.status").alias("status"))
    w = Window.partitionBy("order_id").orderBy("dttm")
    nxt = F.lead("dttm").over(w)
    seconds = seconds_between(F.col("dttm"), nxt).cast("long")
    return last.select("order_id", F.col("dttm").alias("start_dt"), "status", seconds.alias("seconds")).where(
        F.col("seconds").isNotNull()
    )


def order_snapshot_as_of(
    h_order: DataFrame, l_order_user: DataFrame, s_order_status: DataFrame, s_order_cost: DataFrame, as_of: Column
) -> DataFrame:
    orders = h_order.where(F.col("order_dt") <= as_of).select("order_id")
    users = l_order_user.groupBy("order_id").agg(F.min("user_id").alias("user_id"))
    status = (
        s_order_status.where(as_of.between(F.col("start_dt"), F.col("end_dt")))
        .groupBy("order_id")
        .agg(F.max(F.struct("start_dt", "end_dt", "status")).alias("_s"))
        .select("order_id", F.col("_s.status").alias("status"))
    )
    cost = s_order_cost.where(as_of.between(F.col("start_dt"), F.col("end_dt"))).select("order_id", "cost", "payment")
    return (
        orders.join(users, "order_id", "left")
        .join(status, "order_id", "left")
        .join(cost, "order_id", "left")
        .select("order_id", "user_id", "status", "cost", "payment")
    )


def order_status_daily(h_order: DataFrame, s_order_status: DataFrame, last_day: str = "2024-03-31") -> DataFrame:
    """Every order's status at the end of each day (D 23:59:59), from its creation day to
    `last_day`; of several valid rows, the one that starts (then ends) last.

    An order's few status rows travel as one array and every day picks its status in place, so
    rows are shuffled per order, never per order and day."""
    last = F.to_date(F.lit(last_day))
    orders = h_order.select("order_id", F.to_date("order_dt").alias("_first")).where(F.col("_first") <= last)
    held = s_order_status.groupBy("order_id").agg(F.collect_list(F.struct("start_dt", "end_dt", "status")).alias("_rows"))

    def status_on(day: Column) -> Column:
        at = day.cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
        valid = F.filter("_rows", lambda r: at.between(r["start_dt"], r["end_dt"]))
        return F.struct(day.alias("day"), F.array_max(valid)["status"].alias("status"))

    days = F.transform(F.sequence("_first", last), status_on)
    return orders.join(held, "order_id", "left").select("order_id", F.inline(days))


def restaurant_top_products(headers: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    closed = _closed(headers).select("order_id", "restaurant_id")
    counts = (
        items.select("order_id", "product_id").join(closed, "order_id").distinct()
        .groupBy("restaurant_id", "product_id").agg(F.count(F.lit(1)).alias("orders"))
    )
    w = Window.partitionBy("restaurant_id").orderBy(F.col("orders").desc(), F.col("product_id"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "restaurant_id", "rank", "product_id", "orders"
    )


def user_cohort_retention(headers: DataFrame) -> DataFrame:
    """Users by the month of their first closed order, counted in every month with one.

    One pass over the orders: a user's months fit an array, and everybody is active in the first."""
    month = F.trunc("order_dt", "month").alias("month")
    users = _closed(headers).select("user_id", month).groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set(F.struct("month")).alias("months"))
    counts = users.where(F.col("cohort").isNotNull()).select("user_id", "cohort", F.inline("months")).groupBy("cohort", "month").agg(
        F.count("user_id").alias("active_users"), F.count(F.lit(1)).alias("_all")
    )
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("_all"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).where(F.col("active_users") > 0).select("cohort", "month", "active_users", "cohort_size")


def product_rename_history(s_product_names: DataFrame) -> DataFrame:
    return (
        s_product_names.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_list(F.struct("start_dt", "productname"))).alias("_v"),
            F.min("start_dt").alias("first_start"),
        )
        .where(F.col("versions") >= 2)
        .select("product_id", "versions", F.transform("_v", lambda x: x["productname"]).alias("names"), "first_start")
    )


def restaurant_product_popularity(
    l_order_user: DataFrame,
    s_order_status: DataFrame,
    l_order_product: DataFrame,
    s_product_names: DataFrame,
    staged_restaurants: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Closed orders per restaurant and product (each valid CLOSED row counts, per linked
    user as in the per-user recount), with the product name valid at `as_of`."""
    closed = (
        s_order_status.where((F.col("status") == F.lit(CLOSED)) & as_of.between(F.col("start_dt"), F.col("end_dt")))
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("closed_rows"))
    )
    users = l_order_user.groupBy("order_id").agg(F.count(F.lit(1)).alias("_users"))
    counts = (
        closed.join(users, "order_id")
        .join(l_order_product.select("order_id", "product_id"), "order_id")
        .join(staged_restaurants.select("order_id", "restaurant_id"), "order_id")
        .groupBy("restaurant_id", "product_id")
        .agg(F.sum(F.col("closed_rows") * F.col("_users")).alias("order_cnt"))
    )
    names = s_product_names.select("product_id", "productname", "start_dt", "end_dt")
    return join_as_of(counts, names, "product_id", as_of).select(
        "restaurant_id", "product_id", F.col("productname").alias("product_name"), "order_cnt"
    )


def ingest_hourly_summary(messages: DataFrame, assessed: DataFrame) -> DataFrame:
    """Per arrival hour: messages, dropped (not orders), rejected, accepted and repeats (text
    seen before under a smaller seq).

    Repeats are an hour's texts less those first seen in it. Texts are compared by their SHA-256
    digest, which is grouped before the shuffle, so even a text sent very often is a few rows."""
    hour = F.date_trunc("hour", F.col("kafka_ts")).cast("timestamp_ntz").alias("hour")
    outcomes = assessed.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("kind") == "other", 1)).alias("dropped"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when((F.col("kind") == "order") & F.col("reason").isNull(), 1)).alias("accepted"),
    )
    texts = messages.where(F.col("value").isNotNull())
    sent = texts.groupBy(hour).agg(F.count(F.lit(1)).alias("_sent"))
    first = texts.groupBy(F.sha2("value", 256).alias("_digest")).agg(F.min_by(hour, "seq").alias("hour"))
    new = first.groupBy("hour").agg(F.count(F.lit(1)).alias("_new"))
    repeats = F.coalesce("_sent", F.lit(0)) - F.coalesce("_new", F.lit(0))
    return outcomes.join(sent, "hour", "left").join(new, "hour", "left").select(
        "hour", "messages", "dropped", "rejected", "accepted", repeats.alias("repeats")
    )


def table_statistics(df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every column, as text."""
    from pyspark.sql import types as T

    def text(c: Column, dtype) -> Column:
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        if isinstance(dtype, T.DecimalType):
            return c.cast("decimal(38,5)").cast("string")
        return c.cast("string")

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
            F.count_distinct(c).alias(f"d{i}"),
            text(F.min(c), f.dataType).alias(f"lo{i}"),
            text(F.max(c), f.dataType).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    stack = "stack({n}, {args}) as (column_name, nulls, distinct_values, min_value, max_value)".format(
        n=len(df.schema.fields),
        args=", ".join(f"'{f.name}', n{i}, d{i}, lo{i}, hi{i}" for i, f in enumerate(df.schema.fields)),
    )
    return wide.selectExpr("_rows as rows", stack).select("column_name", "rows", "nulls", "distinct_values", "min_value", "max_value")



def products_bought_together(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products found in one closed order: orders with both, with each, and the lift, which is
    how many times as often as chance would have them together.

    Pairs are made within each order and counted before they are shuffled, so a product that most
    orders hold costs no more than others."""
    closed = headers.where(F.col("final_status") == "CLOSED").select("order_id")
    products = F.array_sort(F.collect_set("product_id")).alias("products")
    baskets = items.where(F.col("product_id").isNotNull()).join(closed, "order_id", "left_semi").groupBy("order_id").agg(products)
    single = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    rest = F.expr("slice(products, at + 2, size(products))")
    pairs = first.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    of = lambda side: single.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    total = closed.agg(F.count(F.lit(1)).alias("n"))
    lift = F.col("orders_together") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    counted = pairs.join(of("a"), "product_a").join(of("b"), "product_b").crossJoin(F.broadcast(total))  # one row
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def closed_order_reconciliation(h_order: DataFrame, s_order_status: DataFrame, l_order_product: DataFrame, headers: DataFrame, as_of: Column) -> DataFrame:
    """Orders that reports by final status and the marts treat differently at `as_of`, and why.

    Marts count an order whose timeline says CLOSED and that has products."""
    closed = s_order_status.where(F.col("status") == "CLOSED").groupBy("order_id").agg(
        F.max(as_of.between(F.col("start_dt"), F.col("end_dt"))).alias("valid"), F.min(F.col("start_dt") > as_of).alias("later")
    )
    stocked = l_order_product.select("order_id").distinct().withColumn("stocked", F.lit(True))
    known = headers.select("order_id", "user_id", "final_status", "cost")
    rows = h_order.select("order_id").join(known, "order_id", "left").join(closed, "order_id", "left").join(stocked, "order_id", "left")
    counted = F.coalesce(F.col("valid") & F.col("stocked"), F.lit(False))
    reported = F.coalesce(F.col("final_status") == "CLOSED", F.lit(False))
    cause = (
        F.when(counted, "not_final")
        .when(F.col("valid").isNull(), "no_closed_status")
        .when(F.col("later"), "closed_later")
        .when(~F.col("valid"), "superseded")
        .otherwise("no_products")
    )
    return rows.where(counted != reported).select("order_id", "user_id", "final_status", "cost", counted.alias("counted"), cause.alias("cause"))
