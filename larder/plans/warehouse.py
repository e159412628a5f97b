"""The whole warehouse after every batch of the order topic, computed in one pass.

`OrderWarehouse` ties the staging, vault and mart jobs together over the full message
history. Each batch's load time comes from the batching of the messages (by default one batch
per UTC arrival day, loaded at the next midnight); every table is what loading those batches
one after another would produce, but each is computed with one set of shuffles over all
batches instead of one job per batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import LOAD_SRC
from larder.plans import marts as M
from larder.plans import orders as O
from larder.plans import staging as S
from larder.plans import vault as V

STAGING = "order_events"
MARTS = ["user_product_counters", "user_category_counters"]
ALL_TABLES = [STAGING] + V.VAULT_TABLES + MARTS


class OrderWarehouse:
    """Tables of the order warehouse after loading all batches.

    `messages` has seq, value and kafka_ts, and optionally batch_day and load_ts (when absent,
    messages are batched by UTC arrival day). The document logs and the initial staging table
    are the other inputs.

    `keep` stores rows under a name and gives them back as read from there. Jobs that read many tables
    should pass it: each table and step is then computed once, and not by every table that reads it."""

    def __init__(
        self,
        messages: DataFrame,
        user_docs: DataFrame,
        restaurant_docs: DataFrame,
        staged_orders: DataFrame,
        keep: Callable[[DataFrame, str], DataFrame] | None = None,
    ):
        if "load_ts" not in messages.columns:
            messages = S.assign_day_batches(messages)
        self.messages = messages
        self.user_docs = user_docs
        self.restaurant_docs = restaurant_docs
        self.staged_orders = staged_orders
        self.keep = keep

    def once(self, rows: DataFrame, name: str) -> DataFrame:
        """Rows that several tables read, stored if this warehouse keeps what it computes."""
        return self.keep(rows, name) if self.keep else rows

    # -- staging -----------------------------------------------------------------------------

    @cached_property
    def decoded(self) -> DataFrame:
        """Typed fields of every message, parsed once and kept (without the message text),
        since validation reads them four times (user ids, restaurant ids, items, rows)."""
        return S.slim(S.decode(self.messages)).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def assessed(self) -> DataFrame:
        """Every message, decoded, validated and enriched (kept in memory or on disk, since
        most tables read it; a lost copy is recomputed from its lineage)."""
        df = S.assess(self.decoded, self.user_docs, self.restaurant_docs)
        if not self.keep:
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        stored = self.keep(df, "assessed")
        self.decoded.unpersist()
        return stored

    @cached_property
    def accepted(self) -> DataFrame:
        return S.accepted(self.assessed)

    def quarantine(self) -> DataFrame:
        rejected = S.rejected(self.assessed).select("seq", "batch_day", "reason")
        return rejected.join(self.messages.select("seq", "value"), "seq").select("seq", "value", "batch_day", "reason")

    def enriched_messages(self) -> DataFrame:
        """Every accepted order message as it is forwarded."""
        return S.attach_documents(self.accepted, self.messages).select("seq", "object_id", S.enriched_json().alias("value"), "kafka_ts")

    def stage_orders(self) -> DataFrame:
        """The staging table: last accepted message per order, else the initial row."""
        latest = V.latest_messages(self.accepted, ["object_id"])
        new_rows = S.attach_documents(latest, self.messages).select(
            "object_id", S.enriched_json().alias("payload"), F.lit("order").alias("object_type"), "sent_dttm"
        )
        kept = self.staged_orders.join(latest.select("object_id"), "object_id", "left_anti")
        return kept.select("object_id", "payload", "object_type", "sent_dttm").unionByName(new_rows)

    def staged_typed(self) -> DataFrame:
        """The staging table in typed form: typed columns of the winning messages, and the
        initial rows parsed from their payloads."""
        latest = V.latest_messages(self.accepted, ["object_id"])
        kept = self.staged_orders.join(latest.select("object_id"), "object_id", "left_anti")
        return O.typed_orders(kept).unionByName(O.typed_from_messages(latest))

    def staging_changes(self) -> DataFrame:
        """Per batch, the staging rows the upsert inserted or changed: batch_day, load_ts,
        object_id, action, sent_dttm, payload, seq."""
        # payloads are compared by digest, so that those before them need not be shuffled
        digest = lambda payload: F.unhex(F.sha2(S.canonical_json(payload), 256))
        cand = S.attach_documents(V.latest_messages(self.accepted, ["object_id", "load_ts"]), self.messages).select(
            "object_id",
            "batch_day",
            "load_ts",
            "sent_dttm",
            "seq",
            S.enriched_json().alias("payload"),
        ).withColumn("_payload", digest(F.col("payload")))
        initial = self.staged_orders.select(
            "object_id",
            F.col("sent_dttm").alias("_init_sent"),
            F.col("object_type").alias("_init_type"),
            digest(F.col("payload")).alias("_init_payload"),
        )
        w = Window.partitionBy("object_id").orderBy("load_ts")
        with_prev = cand.join(initial, "object_id", "left").select(
            "*",
            F.lag("_payload").over(w).alias("_prev_payload"),
            F.lag("sent_dttm").over(w).alias("_prev_sent"),
            F.lag("load_ts").over(w).isNull().alias("_first"),
        )
        prev_payload = F.when(F.col("_first"), F.col("_init_payload")).otherwise(F.col("_prev_payload"))
        prev_sent = F.when(F.col("_first"), F.col("_init_sent")).otherwise(F.col("_prev_sent"))
        prev_type = F.when(F.col("_first"), F.col("_init_type")).otherwise(F.lit("order"))
        exists = ~F.col("_first") | F.col("_init_payload").isNotNull() | F.col("_init_sent").isNotNull()
        same = (
            prev_payload.eqNullSafe(F.col("_payload"))
            & prev_sent.eqNullSafe(F.col("sent_dttm"))
            & prev_type.eqNullSafe(F.lit("order"))
        )
        action = F.when(~exists, F.lit("insert")).when(~same, F.lit("update"))
        return with_prev.select("batch_day", "load_ts", "object_id", action.alias("action"), "sent_dttm", "payload", "seq").where(
            F.col("action").isNotNull()
        )

    # -- vault -------------------------------------------------------------------------------

    @cached_property
    def feed(self) -> DataFrame:
        feed = V.vault_feed(self.accepted)
        return self.keep(feed, "feed") if self.keep else feed.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def vault_rows(self) -> dict[str, DataFrame]:
        """Each vault table after all batches; a table's plan is built when first used."""
        return V.LazyTables(lambda name: self.once(V.load_table(name, self.feed), name))

    @cached_property
    def status_writes(self) -> DataFrame:
        return V.status_writes(self.feed)

    def vault_table(self, name: str) -> DataFrame:
        """A vault table with business keys, as loaded after all batches."""
        return self.vault_rows[name].withColumn("load_src", F.lit(LOAD_SRC))

    def vault(self) -> dict[str, DataFrame]:
        return {name: self.vault_table(name) for name in V.VAULT_TABLES}

    # -- events and marts --------------------------------------------------------------------

    def closed_order_events(self, emitted_at=None) -> DataFrame:
        return V.closed_order_events(self.accepted, emitted_at, carry=("batch_day", "load_ts"))

    def affected_users(self) -> DataFrame:
        return V.affected_users(self.closed_order_events())

    @cached_property
    def _product_ranges(self) -> DataFrame:
        v = self.vault_rows
        return self.once(M.product_ranges(self.status_writes, v["l_order_user"], v["l_order_product"]), "product-ranges")

    @cached_property
    def _category_ranges(self) -> DataFrame:
        v = self.vault_rows
        ranges = M.category_ranges(self.status_writes, v["l_order_user"], v["l_order_product"], v["l_product_category"])
        return self.once(ranges, "category-ranges")

    @cached_property
    def mart_writes(self) -> tuple[DataFrame, DataFrame]:
        """The writes of the product mart and of the category mart over all batches that can change a row."""
        users, names = self.affected_users(), self.vault_rows["s_product_names"]
        products = M.count_changes(self._product_ranges, users, "product_id", names)
        return M.with_product_names(products, names), M.count_changes(self._category_ranges, users, "category_name")

    def user_product_counters(self) -> DataFrame:
        counts = M.last_counts(self._product_ranges, self.affected_users(), "product_id")
        return M.with_product_names(counts, self.vault_rows["s_product_names"]).drop("load_ts")

    def user_category_counters(self) -> DataFrame:
        return M.last_counts(self._category_ranges, self.affected_users(), "category_name").drop("load_ts")

    def table(self, name: str) -> DataFrame:
        """Any of the seventeen warehouse tables after all batches."""
        if name == STAGING:
            return self.stage_orders()
        if name == "user_product_counters":
            return self.user_product_counters()
        if name == "user_category_counters":
            return self.user_category_counters()
        return self.vault_table(name)
