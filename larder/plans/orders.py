"""Typed views of staged orders: headers, items and status entries.

All three read one typed layout of the staging table (`typed_orders`): order fields plus an
items array and a statuses array. A staging table read from storage is parsed from its JSON
payload once (as a VARIANT); inside a load the typed columns of the accepted messages are used
directly, so no JSON is written and parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import parse_amount, parse_time

STAGED_ITEM_TYPE = "array<struct<id:string,name:string,category:string,quantity:string>>"
STAGED_STATUS_TYPE = "array<struct<status:string,dttm:string>>"

TYPED_COLUMNS = [
    "order_id",
    "order_dt",
    "cost",
    "payment",
    "final_status",
    "user_id",
    "user_name",
    "user_login",
    "restaurant_id",
    "restaurant_name",
    "items",
    "statuses",
]


def typed_orders(staged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The typed layout of a staging table (object_id, payload, ...). `carry` names columns to keep."""
    v = F.try_parse_json("payload")

    def get(path: str, type_name: str = "string"):
        return F.try_variant_get(F.col("_v"), path, type_name)

    return staged.select("object_id", v.alias("_v"), *carry).select(
        F.col("object_id").alias("order_id"),
        parse_time(get("$.payload.date")).alias("order_dt"),
        parse_amount(get("$.payload.cost")).alias("cost"),
        parse_amount(get("$.payload.payment")).alias("payment"),
        get("$.payload.final_status").alias("final_status"),
        get("$.payload.user.id").alias("user_id"),
        get("$.payload.user.name").alias("user_name"),
        get("$.payload.user.login").alias("user_login"),
        get("$.payload.restaurant.id").alias("restaurant_id"),
        get("$.payload.restaurant.name").alias("restaurant_name"),
        get("$.payload.order_items", STAGED_ITEM_TYPE).alias("items"),
        get("$.payload.statuses", STAGED_STATUS_TYPE).alias("statuses"),
        *carry,
    )


def typed_from_messages(accepted: DataFrame) -> DataFrame:
    """The typed layout of accepted, enriched messages (one row per message)."""
    return accepted.select(
        F.col("object_id").alias("order_id"),
        "order_dt",
        "cost",
        "payment",
        "final_status",
        "user_id",
        "user_name",
        "user_login",
        "restaurant_id",
        "restaurant_name",
        F.transform(
            "items_enriched",
            lambda i: F.struct(i["id"].alias("id"), i["name"].alias("name"), i["category"].alias("category"), i["quantity"].alias("quantity")),
        ).alias("items"),
        "statuses",
    )


def headers(typed: DataFrame) -> DataFrame:
    return typed.select(
        *TYPED_COLUMNS[:10], F.when(F.col("items").isNotNull(), F.size("items")).alias("n_items")
    )


def items(typed: DataFrame) -> DataFrame:
    return typed.select("order_id", "restaurant_id", F.posexplode("items").alias("position", "it")).select(
        "order_id",
        F.col("position").cast("int").alias("position"),
        F.col("it.id").alias("product_id"),
        F.col("it.name").alias("product_name"),
        F.col("it.category").alias("category"),
        "restaurant_id",
        F.col("it.quantity").try_cast("bigint").alias("quantity"),
    )


def statuses(typed: DataFrame) -> DataFrame:
    return typed.select("order_id", F.posexplode("statuses").alias("position", "s")).select(
        "order_id",
        F.col("position").cast("int").alias("position"),
        F.col("s.status").alias("status"),
        parse_time(F.col("s.dttm")).alias("dttm"),
    )


def order_headers(staged: DataFrame) -> DataFrame:
    """Typed order, user and restaurant fields of every staged order."""
    return headers(typed_orders(staged))


def order_items(staged: DataFrame) -> DataFrame:
    """One row per item of every staged order, with its restaurant and menu category."""
    return items(typed_orders(staged))


def order_statuses(staged: DataFrame) -> DataFrame:
    """One row per status entry of every staged order, as sent."""
    return statuses(typed_orders(staged))
