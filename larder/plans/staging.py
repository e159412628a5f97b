"""Staging job: decode, filter, validate and enrich order messages, keep the latest per order.

Messages are parsed once into a VARIANT; typed fields are read from it with `try_variant_get`,
so a field of the wrong JSON type becomes null instead of failing the batch. Enrichment
resolves user and restaurant documents at each batch's load time by joining distinct
(id, load time) pairs against the document save logs, then joining the result back, so hot
users and restaurants are resolved once per batch and not once per message.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import day_load_ts, parse_amount, parse_id, parse_time
from larder.operators.temporal import resolve_save_log

ITEM_TYPE = "array<struct<id:string,name:string,quantity:string>>"
ENRICHED_ITEM_TYPE = "array<struct<id:string,name:string,quantity:string,category:string>>"
STATUS_TYPE = "array<struct<status:string,dttm:string>>"
MENU_TYPE = "array<struct<_id:string,category:string>>"

# Why a message was rejected, in the order the checks apply.
REASONS = [
    ("unreadable", "value is null, empty or not a JSON object"),
    ("bad_object_id", "object_id is neither an integer nor digit text"),
    ("bad_sent_dttm", "sent_dttm is not a message time"),
    ("bad_date", "payload.date is not a message time"),
    ("bad_cost", "cost is missing, not numeric or out of range"),
    ("bad_payment", "payment is missing, not numeric or out of range"),
    ("no_final_status", "final_status is missing"),
    ("no_user", "payload.user.id is missing"),
    ("no_restaurant", "payload.restaurant.id is missing"),
    ("no_items", "order_items is missing"),
    ("bad_item", "an item lacks id or name"),
    ("bad_status", "a status entry lacks a status or a valid dttm"),
    ("unknown_user", "no user document at load time"),
    ("unknown_restaurant", "no restaurant document at load time"),
    ("item_not_on_menu", "an item is not on the restaurant's menu at load time"),
]


def _get(v: Column, path: str, type_name: str = "string") -> Column:
    return F.try_variant_get(v, path, type_name)


def _is_json_object(text: Column, v: Column) -> Column:
    return text.isNotNull() & text.rlike(r"^\s*\{") & v.isNotNull()


def assign_day_batches(messages: DataFrame) -> DataFrame:
    """Each message belongs to the batch of its arrival day (UTC); the batch loads at the
    following midnight."""
    return messages.withColumn("batch_day", F.to_date("kafka_ts")).withColumn(
        "load_ts", day_load_ts(F.col("batch_day"))
    )


def decode(messages: DataFrame, text_col: str = "value") -> DataFrame:
    """Parse each message once and extract typed envelope and payload fields.

    Adds `kind` ('unreadable', 'order' or 'other') and, for orders, the raw text and the typed
    value of every field that validation needs."""
    text = F.col(text_col)
    v = F.try_parse_json(text)
    df = messages.withColumn("_v", v)
    v = F.col("_v")
    readable = _is_json_object(text, v)
    obj_type = _get(v, "$.object_type")
    kind = F.when(~readable, F.lit("unreadable")).when(obj_type == F.lit("order"), F.lit("order")).otherwise(
        F.lit("other")
    )
    df = df.withColumn("kind", kind)
    is_order = F.col("kind") == "order"

    def of_order(c: Column) -> Column:
        return F.when(is_order, c)

    return df.select(
        "*",
        of_order(_get(v, "$.object_id")).alias("object_id_text"),
        of_order(_get(v, "$.sent_dttm")).alias("sent_text"),
        of_order(_get(v, "$.payload.date")).alias("date_text"),
        of_order(_get(v, "$.payload.cost")).alias("cost_text"),
        of_order(_get(v, "$.payload.payment")).alias("payment_text"),
        of_order(_get(v, "$.payload.final_status")).alias("final_status"),
        of_order(_get(v, "$.payload.user.id")).alias("user_id"),
        of_order(_get(v, "$.payload.restaurant.id")).alias("restaurant_id"),
        of_order(_get(v, "$.payload.order_items", ITEM_TYPE)).alias("items"),
        of_order(_get(v, "$.payload.statuses", STATUS_TYPE)).alias("statuses"),
    ).select(
        "*",
        parse_id(F.col("object_id_text")).alias("object_id"),
        parse_time(F.col("sent_text")).alias("sent_dttm"),
        parse_time(F.col("date_text")).alias("order_dt"),
        parse_amount(F.col("cost_text")).alias("cost"),
        parse_amount(F.col("payment_text")).alias("payment"),
    )


DOCUMENT_COLUMNS = ["value", "_v"]


def slim(decoded: DataFrame) -> DataFrame:
    """Decoded messages without the message text and its parsed document.

    Validation, the vault and the marts need only the typed fields, which are a small part of
    a message (free-text fields can be several KB), so this is what gets kept and shuffled."""
    return decoded.drop(*DOCUMENT_COLUMNS)


def attach_documents(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Join the message text back to rows (by seq) and parse it, for the few outputs that
    rebuild the JSON document."""
    return rows.join(messages.select("seq", "value"), "seq").withColumn("_v", F.try_parse_json(F.col("value")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every delivered message as a typed order envelope, marking unreadable and non-order rows."""
    d = decode(messages)
    return d.select(
        "seq",
        "kind",
        "object_id",
        "sent_dttm",
        "order_dt",
        "cost",
        "payment",
        "final_status",
        "user_id",
        "restaurant_id",
        F.when(F.col("items").isNotNull(), F.size("items")).alias("n_items"),
        F.when(F.col("statuses").isNotNull(), F.size("statuses")).alias("n_statuses"),
    )


def filter_orders(messages: DataFrame) -> DataFrame:
    """Messages whose type is exactly 'order'; other types and unreadable rows leave silently."""
    d = decode(messages)
    return d.where(F.col("kind") == "order").select("seq", "value")


# ---------------------------------------------------------------------------------------------
# Documents


def _json_text(v: Column, path: str) -> Column:
    """A JSON string field as text; null when absent or not a string."""
    sub = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(sub) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def user_versions(user_docs: DataFrame) -> DataFrame:
    """Validity intervals of user documents: doc_key, saved_at, valid_to, known, name, login.

    A save that is a deletion, unparsable or incomplete is kept as `known = false` so that it
    hides older good saves."""
    iv = resolve_save_log(user_docs)
    v = F.try_parse_json(F.col("doc"))
    iv = iv.withColumn("_v", v)
    v = F.col("_v")
    name = _json_text(v, "$.name")
    login = _json_text(v, "$.login")
    known = _is_json_object(F.col("doc"), v) & (_json_text(v, "$._id") == F.col("doc_key")) & name.isNotNull() & login.isNotNull()
    return iv.select(
        "doc_key", "saved_at", "valid_to", F.coalesce(known, F.lit(False)).alias("known"), name.alias("name"), login.alias("login")
    )


def restaurant_versions(restaurant_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validity intervals of restaurant documents and the menu entries of each known save.

    Returns (saves, menu): saves has doc_key, saved_at, valid_to, known, name; menu has
    doc_key, saved_at, valid_to, product_id, category, position, one row per product of a known save
    (a product listed twice keeps its later entry)."""
    iv = resolve_save_log(restaurant_docs)
    v = F.try_parse_json(F.col("doc"))
    iv = iv.withColumn("_v", v)
    v = F.col("_v")
    name = _json_text(v, "$.name")
    menu_ok = F.schema_of_variant(F.try_variant_get(v, "$.menu", "variant")).startswith("ARRAY")
    known = _is_json_object(F.col("doc"), v) & (_json_text(v, "$._id") == F.col("doc_key")) & name.isNotNull() & F.coalesce(menu_ok, F.lit(False))
    iv = iv.withColumn("known", F.coalesce(known, F.lit(False))).withColumn("name", name)
    saves = iv.select("doc_key", "saved_at", "valid_to", "known", "name")
    entries = iv.where("known").select(
        "doc_key", "saved_at", "valid_to", F.posexplode(F.try_variant_get(v, "$.menu", MENU_TYPE)).alias("position", "entry")
    )
    entries = entries.select(
        "doc_key", "saved_at", "valid_to", "position", F.col("entry._id").alias("product_id"), F.col("entry.category").alias("category")
    ).where(F.col("product_id").isNotNull())
    last = entries.groupBy("doc_key", "saved_at", "valid_to", "product_id").agg(
        F.max(F.struct("position", "category")).alias("_e")
    )
    menu = last.select("doc_key", "saved_at", "valid_to", "product_id", F.col("_e.category").alias("category"), F.col("_e.position").alias("position"))
    return saves, menu


class DocumentVersions(NamedTuple):
    """What the document logs say, as `user_versions` and `restaurant_versions` give it."""

    users: DataFrame
    restaurants: DataFrame
    menus: DataFrame

    def named_in(self, decoded: DataFrame) -> DocumentVersions:
        """Only the versions that the messages of a micro-batch refer to. These are few, so they are
        sent to every task, and looking them up shuffles nothing."""
        named = decoded.select("user_id", "restaurant_id", F.explode_outer("items.id").alias("product_id"))

        def of(versions: DataFrame, id_column: str, *more: str) -> DataFrame:
            keys = named.select(F.col(id_column).alias("doc_key"), *more).distinct()
            return F.broadcast(versions.join(F.broadcast(keys), ["doc_key", *more], "left_semi"))

        return DocumentVersions(of(self.users, "user_id"), of(self.restaurants, "restaurant_id"), of(self.menus, "restaurant_id", "product_id"))


def document_versions(user_docs: DataFrame, restaurant_docs: DataFrame) -> DocumentVersions:
    return DocumentVersions(user_versions(user_docs), *restaurant_versions(restaurant_docs))


def current_user_docs(user_docs: DataFrame, as_of: Column) -> DataFrame:
    """Each user's document as it stood at `as_of`; unknown users give no row."""
    iv = user_versions(user_docs)
    chosen = iv.where((F.col("saved_at") <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of)))
    return chosen.where("known").select(
        F.col("doc_key").alias("user_id"), "name", "login", "saved_at"
    )


def current_restaurant_menus(restaurant_docs: DataFrame, as_of: Column) -> DataFrame:
    """Each known restaurant's name and menu categories at `as_of`, one row per menu product."""
    saves, menu = restaurant_versions(restaurant_docs)
    chosen = saves.where(
        (F.col("saved_at") <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of)) & F.col("known")
    )
    return chosen.join(menu, ["doc_key", "saved_at"]).select(
        F.col("doc_key").alias("restaurant_id"),
        "product_id",
        F.col("name").alias("restaurant_name"),
        "category",
        F.col("position").cast("int").alias("position"),
    )


def _resolve_at(keys: DataFrame, key_col: str, saves: DataFrame) -> DataFrame:
    """For distinct (id, load_ts) pairs, the save valid at load_ts (known or not)."""
    k = keys.alias("k")
    s = saves.alias("s")
    cond = (
        (F.col(f"k.{key_col}") == F.col("s.doc_key"))
        & (F.col("s.saved_at") <= F.col("k.load_ts"))
        & (F.col("s.valid_to").isNull() | (F.col("s.valid_to") > F.col("k.load_ts")))
    )
    return k.join(s, cond, "inner").select("k.*", *[F.col(f"s.{c}") for c in saves.columns if c != "doc_key"])


# ---------------------------------------------------------------------------------------------
# Validation and enrichment


# Fields that only validation reads: amounts and times as sent, and items before enrichment.
_CHECKED_ONLY = ["object_id_text", "sent_text", "cost_text", "payment_text"]


def _first_reason(checks: dict[str, Column]) -> Column:
    """The first reason whose check fails, in the order of `REASONS`."""
    return F.coalesce(*[F.when(checks[code], F.lit(code)) for code, _ in REASONS if code in checks])


def assess(decoded: DataFrame, user_docs: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Validate and enrich every decoded message with the documents that its load time finds in the logs."""
    return assess_by_versions(decoded, document_versions(user_docs, restaurant_docs))


def assess_by_versions(decoded: DataFrame, versions: DocumentVersions) -> DataFrame:
    """Validate and enrich every decoded message of a batch or of many day batches.

    `decoded` needs seq, load_ts and the output of `decode`. Adds `reason` (null when
    accepted; only for unreadable and order rows) and, for orders, the enrichment columns:
    user_name, user_login, restaurant_name, and items_enriched (id, name, quantity, category,
    position per item, in item order).

    Documents are looked up with ids alone. What they say comes together per message, so the
    messages themselves are shuffled once."""
    orders = decoded.where(F.col("kind") == "order")
    users, saves, menu = versions

    user_keys = orders.where(F.col("user_id").isNotNull()).select("user_id", "load_ts").distinct()
    users_at = _resolve_at(user_keys, "user_id", users).where("known").select(
        "user_id", "load_ts", F.col("name").alias("user_name"), F.col("login").alias("user_login")
    )
    rest_keys = orders.where(F.col("restaurant_id").isNotNull()).select("restaurant_id", "load_ts").distinct()
    rest_at = _resolve_at(rest_keys, "restaurant_id", saves).where("known").select(
        "restaurant_id", "load_ts", F.col("name").alias("restaurant_name")
    )
    names = (
        orders.select("seq", "user_id", "restaurant_id", "load_ts")
        .join(rest_at, ["restaurant_id", "load_ts"], "left")
        .join(users_at, ["user_id", "load_ts"], "left")
        .select("seq", "user_name", "user_login", "restaurant_name")
    )

    # Items: look up each product on the menu that its restaurant had at load time.
    items = orders.select(
        "seq", "restaurant_id", "load_ts", F.posexplode(F.transform("items", lambda i: i["id"])).alias("position", "item_id")
    )
    on_menu = (
        (F.col("restaurant_id") == F.col("doc_key"))
        & (F.col("item_id") == F.col("product_id"))
        & (F.col("saved_at") <= F.col("load_ts"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("load_ts")))
    )
    categories = items.join(menu.drop("position"), on_menu, "left").select(
        "seq", F.struct("position", "category").alias("item"), F.col("product_id").isNotNull().alias("on_menu")
    )
    found = names.unionByName(categories, allowMissingColumns=True).groupBy("seq").agg(
        *[F.max(c).alias(c) for c in ("user_name", "user_login", "restaurant_name")],
        F.array_sort(F.collect_set("item")).alias("_categories"),
        F.min("on_menu").alias("_all_on_menu"),
    )

    is_order = F.col("kind") == "order"
    bad_item = F.exists(F.col("items"), lambda i: i["id"].isNull() | i["name"].isNull())
    bad_status = F.exists(
        F.col("statuses"), lambda s: s["status"].isNull() | parse_time(s["dttm"]).isNull()
    )
    of_message = _first_reason(
        {
            "unreadable": F.col("kind") == "unreadable",
            "bad_object_id": is_order & F.col("object_id").isNull(),
            "bad_sent_dttm": is_order & F.col("sent_dttm").isNull(),
            "bad_date": is_order & F.col("order_dt").isNull(),
            "bad_cost": is_order & F.col("cost").isNull(),
            "bad_payment": is_order & F.col("payment").isNull(),
            "no_final_status": is_order & F.col("final_status").isNull(),
            "no_user": is_order & F.col("user_id").isNull(),
            "no_restaurant": is_order & F.col("restaurant_id").isNull(),
            "no_items": is_order & F.col("items").isNull(),
            "bad_item": is_order & bad_item,
            "bad_status": is_order & bad_status,
        }
    )
    of_documents = _first_reason(
        {
            "unknown_user": is_order & F.col("user_name").isNull(),
            "unknown_restaurant": is_order & F.col("restaurant_name").isNull(),
            "item_not_on_menu": is_order & ~F.col("_all_on_menu"),
        }
    )
    enriched = F.transform(
        "items",
        lambda item, n: F.struct(
            n.alias("position"),
            *[item[c].alias(c) for c in ("id", "name", "quantity")],
            F.get(F.col("_categories"), n)["category"].alias("category"),
        ),
    )
    checked = decoded.withColumn("_reason", of_message).drop(*_CHECKED_ONLY)
    return (
        checked.join(found, "seq", "left")
        .withColumns({"reason": F.coalesce("_reason", of_documents), "items_enriched": enriched})
        .drop("items", "_reason", "_categories", "_all_on_menu")
    )


def accepted(assessed: DataFrame) -> DataFrame:
    return assessed.where((F.col("kind") == "order") & F.col("reason").isNull())


def rejected(assessed: DataFrame) -> DataFrame:
    """Rejected rows with their reason; non-orders are not here (they are dropped)."""
    return assessed.where(F.col("reason").isNotNull())


def enriched_json() -> Column:
    """The enriched message as JSON text: user and restaurant replaced by their documents,
    a category on every item, every other field (unknown ones included) kept as sent."""
    return F.expr(
        """
        to_json(map_concat(
          map_filter(cast(_v as map<string, variant>), (k, x) -> k != 'payload'),
          map('payload', to_variant_object(map_concat(
            map_filter(cast(variant_get(_v, '$.payload') as map<string, variant>),
                       (k, x) -> k NOT IN ('user', 'restaurant', 'order_items')),
            map('user', to_variant_object(named_struct('id', user_id, 'name', user_name, 'login', user_login)),
                'restaurant', to_variant_object(named_struct('id', restaurant_id, 'name', restaurant_name)),
                'order_items', to_variant_object(zip_with(
                    cast(variant_get(_v, '$.payload.order_items') as array<map<string, variant>>),
                    items_enriched,
                    (m, e) -> map_concat(map_filter(m, (k, x) -> k != 'category'),
                                         map('category', cast(e.category as variant))))))
          )))
        ))
        """
    )


def enriched_orders(messages: DataFrame) -> DataFrame:
    """Enriched messages read back as accepted orders, with the columns that the vault loads."""
    d = decode(messages)
    text = lambda path: _get(F.col("_v"), path)
    items = F.transform(
        _get(F.col("_v"), "$.payload.order_items", ENRICHED_ITEM_TYPE),
        lambda item, n: F.struct(n.alias("position"), *[item[c].alias(c) for c in ("id", "name", "quantity", "category")]),
    )
    return slim(
        d.select(
            "*",
            text("$.payload.user.name").alias("user_name"),
            text("$.payload.user.login").alias("user_login"),
            text("$.payload.restaurant.name").alias("restaurant_name"),
            items.alias("items_enriched"),
        )
    )


def canonical_json(text: Column) -> Column:
    """JSON text in a canonical form, so that key order, blanks and number spelling do not
    matter when two documents are compared."""
    return F.to_json(F.try_parse_json(text))
