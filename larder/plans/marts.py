"""Mart job: closed orders per user and product, and distinct closed orders per user and category.

An order counts when its status timeline says CLOSED at the instant of the refresh. Marts are
refreshed only for users named by a closed-order event of the batch, and rows are never
deleted, so a mart can go stale for users who were not refreshed.

Two ways to compute them share the same definitions:

* `refresh_marts` recounts the affected users of one batch over the current vault, then
  upserts (the incremental job);
* `count_changes` gives, in one pass, every write of refreshing batch after batch that can change
  a row, without replaying batches. Each CLOSED status row, link and product-category pair is valid
  over a range of load times; an order's contribution to a (user, category) or (user,
  product) count is the intersection of those ranges, and a sweep over range ends evaluates
  the counts at each affected user's batches. Work grows with the vault, not with the number
  of batches times each user's history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import CLOSED
from larder.operators.temporal import join_as_of
from larder.operators.vault import upsert_changes

FAR_FUTURE = _dt.datetime(9999, 12, 31)


def _one_microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def closed_rows_at(s_order_status: DataFrame, as_of: Column) -> DataFrame:
    """Per order, the number of CLOSED status rows valid at `as_of` (both ends inclusive)."""
    return (
        s_order_status.where((F.col("status") == F.lit(CLOSED)) & as_of.between(F.col("start_dt"), F.col("end_dt")))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("closed_rows"))
    )


def closed_order_products(
    l_order_user: DataFrame,
    s_order_status: DataFrame,
    l_order_product: DataFrame,
    l_product_category: DataFrame,
    as_of: Column,
    users: DataFrame | None = None,
) -> DataFrame:
    """(user, order, product, category) rows of orders whose timeline says CLOSED at `as_of`.

    `users` (a user_id column) restricts the join to those users with a semi join."""
    ou = l_order_user.select("order_id", "user_id")
    if users is not None:
        ou = ou.join(users.select("user_id").distinct(), "user_id", "left_semi")
    closed = closed_rows_at(s_order_status, as_of)
    return (
        ou.join(closed, "order_id")
        .join(l_order_product.select("order_id", "product_id"), "order_id")
        .join(l_product_category.select("product_id", "category_name"), "product_id")
        .select("user_id", "order_id", "product_id", "category_name", "closed_rows")
    )


def count_orders_by_category(closed_products: DataFrame) -> DataFrame:
    """Distinct closed orders per user and category."""
    return (
        closed_products.select("user_id", "category_name", "order_id")
        .distinct()
        .groupBy("user_id", "category_name")
        .agg(F.count(F.lit(1)).alias("order_cnt"))
    )


def count_orders_by_product(
    l_order_user: DataFrame,
    s_order_status: DataFrame,
    l_order_product: DataFrame,
    s_product_names: DataFrame,
    as_of: Column,
    users: DataFrame | None = None,
) -> DataFrame:
    """Closed orders per user and product (each valid CLOSED row counts), with the product
    name valid at `as_of`. The count is aggregated before the name join."""
    ou = l_order_user.select("order_id", "user_id")
    if users is not None:
        ou = ou.join(users.select("user_id").distinct(), "user_id", "left_semi")
    closed = closed_rows_at(s_order_status, as_of)
    counts = (
        ou.join(closed, "order_id")
        .join(l_order_product.select("order_id", "product_id"), "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.sum("closed_rows").alias("order_cnt"))
    )
    names = s_product_names.select("product_id", "productname", "start_dt", "end_dt")
    return join_as_of(counts, names, "product_id", as_of).select(
        "user_id", "product_id", F.col("productname").alias("product_name"), "order_cnt"
    )


def refresh_marts(
    vault: dict[str, DataFrame],
    users: DataFrame,
    as_of: Column,
    product_mart: DataFrame | None,
    category_mart: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Recount the given users over the vault at `as_of` and return the rows that insert or
    change each mart (product mart, category mart), with an `action` column."""
    cop = closed_order_products(
        vault["l_order_user"], vault["s_order_status"], vault["l_order_product"], vault["l_product_category"], as_of, users
    )
    cat = count_orders_by_category(cop)
    prod = count_orders_by_product(
        vault["l_order_user"], vault["s_order_status"], vault["l_order_product"], vault["s_product_names"], as_of, users
    )
    prod_changes = upsert_changes(product_mart, prod, ["user_id", "product_id"], ["product_name", "order_cnt"])
    cat_changes = upsert_changes(category_mart, cat, ["user_id", "category_name"], ["order_cnt"])
    return prod_changes, cat_changes


# ---------------------------------------------------------------------------------------------
# All batches in one pass


def closed_write_ranges(status_writes: DataFrame) -> DataFrame:
    """For each CLOSED status write, the range of refresh instants [lo, hi) at which it is
    the order's valid row: written at or before the instant, not yet overwritten, and
    start_dt <= instant <= end_dt. Columns: order_id, lo, hi."""
    w = Window.partitionBy("order_id", "end_dt").orderBy("load_ts")
    nxt = status_writes.withColumn("_next", F.lead("load_ts").over(w))
    closed = nxt.where(F.col("status") == F.lit(CLOSED))
    lo = F.greatest(F.col("load_ts"), F.col("start_dt"))
    hi = F.least(F.col("end_dt") + _one_microsecond(), F.coalesce(F.col("_next"), F.lit(FAR_FUTURE).cast("timestamp_ntz")))
    return closed.select("order_id", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") < F.col("hi"))


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping [lo, hi) ranges per key into disjoint ones (gaps and islands)."""
    w = Window.partitionBy(*keys).orderBy("lo", "hi")
    prev_hi = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.withColumn("_new", F.when(prev_hi.isNull() | (F.col("lo") > prev_hi), 1).otherwise(0))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_island")


def _sweep(ranges: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """Number of ranges [lo, hi) of each key that contain each of its points `t`."""
    starts = ranges.select(*keys, F.col("lo").alias("t"), F.lit(1).alias("delta"))
    ends = ranges.select(*keys, F.col("hi").alias("t"), F.lit(-1).alias("delta"))
    deltas = starts.unionByName(ends).groupBy(*keys, "t").agg(F.sum("delta").alias("delta"))
    events = deltas.select(*keys, "t", "delta", F.lit(0).alias("_point")).unionByName(
        points.select(*keys, "t", F.lit(0).alias("delta"), F.lit(1).alias("_point"))
    )
    w = Window.partitionBy(*keys).orderBy("t", "_point").rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("level", F.sum("delta").over(w)).where(F.col("_point") == 1).select(*keys, "t", "level")


def category_ranges(status_writes: DataFrame, l_order_user: DataFrame, l_order_product: DataFrame, l_product_category: DataFrame) -> DataFrame:
    """When each order counts for a user and category: user_id, category_name, lo, hi.

    Link tables carry load_dt; `status_writes` has every status row written per batch. Orders
    count once per category, so each order's CLOSED ranges are merged first."""
    merged = merge_ranges(closed_write_ranges(status_writes), ["order_id"])
    ou = l_order_user.select("order_id", "user_id", F.col("load_dt").alias("lu"))
    op = l_order_product.select("order_id", "product_id", F.col("load_dt").alias("lop"))
    pc = l_product_category.select("product_id", "category_name", F.col("load_dt").alias("lpc"))
    # The first load time at which the order reaches the category through some product.
    order_cat = op.join(pc, "product_id").groupBy("order_id", "category_name").agg(F.min(F.greatest("lop", "lpc")).alias("lc"))
    return (
        ou.join(merged, "order_id")
        .join(order_cat, "order_id")
        .select("user_id", "category_name", F.greatest("lo", "lu", "lc").alias("lo"), "hi")
        .where(F.col("lo") < F.col("hi"))
    )


def product_ranges(status_writes: DataFrame, l_order_user: DataFrame, l_order_product: DataFrame) -> DataFrame:
    """When each CLOSED row of an order counts for a user and product: user_id, product_id, lo, hi."""
    ou = l_order_user.select("order_id", "user_id", F.col("load_dt").alias("lu"))
    op = l_order_product.select("order_id", "product_id", F.col("load_dt").alias("lop"))
    return (
        ou.join(closed_write_ranges(status_writes), "order_id")
        .join(op, "order_id")
        .select("user_id", "product_id", F.greatest("lo", "lu", "lop").alias("lo"), "hi")
        .where(F.col("lo") < F.col("hi"))
    )


def count_history(ranges: DataFrame, affected: DataFrame, key: str) -> DataFrame:
    """Every write of a mart over all batches: user_id, `key`, load_ts, order_cnt, one row
    wherever a batch's recount of a refreshed user has the row.

    `affected` has user_id and load_ts (one row per batch and refreshed user)."""
    keys = ["user_id", key]
    points = ranges.select(*keys).distinct().join(affected.select("user_id", F.col("load_ts").alias("t")).distinct(), "user_id")
    counts = _sweep(ranges, points, keys).where(F.col("level") >= 1)
    return counts.select(*keys, F.col("t").alias("load_ts"), F.col("level").cast("bigint").alias("order_cnt"))


def count_changes(ranges: DataFrame, affected: DataFrame, key: str, names: DataFrame | None = None) -> DataFrame:
    """The writes of `count_history` at which a count can be new, so all that change a mart.

    A refresh finds a new count only if it is the user's first since one of the ranges began or ended.
    `names` (`key`, start_dt) adds the first refresh since each of these."""
    keys = ["user_id", key]
    refreshes = affected.groupBy("user_id").agg(F.collect_set("load_ts").alias("refreshes"))
    turns = ranges.select(*keys, F.explode(F.array("lo", "hi")).alias("turn"))
    if names is not None:
        turns = turns.unionByName(ranges.select(*keys).distinct().join(names.select(key, F.col("start_dt").alias("turn")), key))
    first = F.array_min(F.filter("refreshes", lambda t: t >= F.col("turn")))
    points = turns.distinct().join(refreshes, "user_id").select(*keys, first.alias("t")).where(F.col("t").isNotNull()).distinct()
    counts = _sweep(ranges, points, keys).where(F.col("level") >= 1)
    return counts.select(*keys, F.col("t").alias("load_ts"), F.col("level").cast("bigint").alias("order_cnt"))


def last_counts(ranges: DataFrame, affected: DataFrame, key: str) -> DataFrame:
    """The last write of each row in `count_history`, without the writes before it.

    A range counts last at the latest refresh that it holds. The latest of these instants over a
    key's ranges is the key's last write, and just the ranges with that instant hold it. A user's
    refreshes are one per batch at most, so they fit an array."""
    refreshes = affected.groupBy("user_id").agg(F.collect_set("load_ts").alias("refreshes"))
    last = F.array_max(F.filter("refreshes", lambda t: (t >= F.col("lo")) & (t < F.col("hi"))))
    counts = ranges.join(refreshes, "user_id").select("user_id", key, last.alias("load_ts")).where(F.col("load_ts").isNotNull())
    counts = counts.groupBy("user_id", key, "load_ts").agg(F.count(F.lit(1)).alias("order_cnt"))
    return counts.groupBy("user_id", key).agg(F.max(F.struct("load_ts", "order_cnt")).alias("_w")).select("user_id", key, "_w.*")


def with_product_names(counts: DataFrame, s_product_names: DataFrame) -> DataFrame:
    """Product counts with the name that was valid at each count's load time."""
    names = s_product_names.select("product_id", "productname", "start_dt", "end_dt")
    return join_as_of(counts, names, "product_id", F.col("_r.load_ts")).select(
        "user_id", "product_id", "load_ts", F.col("productname").alias("product_name"), "order_cnt"
    )


def write_changes(writes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per write, whether it inserted the key, changed its values, or changed nothing.
    Columns: keys, load_ts, action ('insert', 'update' or null)."""
    w = Window.partitionBy(*keys).orderBy("load_ts")
    first = F.lag("load_ts").over(w).isNull()
    same = F.lit(True)
    for v in values:
        same = same & F.lag(v).over(w).eqNullSafe(F.col(v))
    action = F.when(first, F.lit("insert")).when(~same, F.lit("update"))
    return writes.select(*keys, "load_ts", action.alias("action"))
