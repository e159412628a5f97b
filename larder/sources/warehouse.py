"""Warehouse tables stored as Parquet, one partition per load.

Load N writes the rows it inserted or changed to a new folder `batch_id=N/attempt=<stamp>`
and reads only loads below N. When a load is retried (after a crash, even between two table
writes) its new attempt supersedes the earlier one: readers keep only the latest attempt of
each load, so a retry never adds rows and nothing is deleted. A table's current state is the
latest row per row identity.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.vault import latest_write, valid_versions
from larder.plans.vault import SAT_SPECS, VAULT_TABLES
from larder.plans.vault import stored_keys as key_columns
from larder.sources.commits import read_attempts, stream_attempts, write_attempt

# Row identity used to read the current state of each table (None: every row is distinct).
ROW_IDENTITY = {
    "order_events": ["object_id"],
    "h_order": None,
    "h_user": None,
    "h_product": None,
    "h_restaurant": None,
    "h_category": None,
    "l_order_product": None,
    "l_order_user": None,
    "l_product_category": None,
    "l_product_restaurant": None,
    "s_order_cost": ["order_id", "start_dt"],
    "s_user_names": ["user_id", "start_dt"],
    "s_product_names": ["product_id", "start_dt"],
    "s_restaurant_names": ["restaurant_id", "start_dt"],
    "s_order_status": ["order_id", "end_dt"],
    "user_product_counters": ["user_id", "product_id"],
    "user_category_counters": ["user_id", "category_name"],
    "quarantine": None,
    "enriched_messages": None,
    "closed_order_events": ["seq"],
}

_TS = T.TimestampNTZType()
_DEC = T.DecimalType(19, 5)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Forwarded messages: the order they are about, and when the original message arrived.
_MESSAGE = _s(("seq", T.LongType()), ("object_id", T.LongType()), ("value", T.StringType()), ("kafka_ts", _TS))

# Business columns of the stored tables; vault tables also store surrogate keys and load_src.
SCHEMAS = {
    "order_events": _s(("object_id", T.LongType()), ("payload", T.StringType()), ("object_type", T.StringType()), ("sent_dttm", _TS), ("seq", T.LongType())),
    "h_order": _s(("order_id", T.LongType()), ("load_dt", _TS), ("order_dt", _TS)),
    "h_user": _s(("user_id", T.StringType()), ("load_dt", _TS)),
    "h_product": _s(("product_id", T.StringType()), ("load_dt", _TS)),
    "h_restaurant": _s(("restaurant_id", T.StringType()), ("load_dt", _TS)),
    "h_category": _s(("category_name", T.StringType()), ("load_dt", _TS)),
    "l_order_product": _s(("order_id", T.LongType()), ("product_id", T.StringType()), ("load_dt", _TS)),
    "l_order_user": _s(("order_id", T.LongType()), ("user_id", T.StringType()), ("load_dt", _TS)),
    "l_product_category": _s(("product_id", T.StringType()), ("category_name", T.StringType()), ("load_dt", _TS)),
    "l_product_restaurant": _s(("product_id", T.StringType()), ("restaurant_id", T.StringType()), ("load_dt", _TS)),
    "s_order_cost": _s(("order_id", T.LongType()), ("cost", _DEC), ("payment", _DEC), ("start_dt", _TS), ("end_dt", _TS)),
    "s_user_names": _s(("user_id", T.StringType()), ("username", T.StringType()), ("userlogin", T.StringType()), ("start_dt", _TS), ("end_dt", _TS)),
    "s_product_names": _s(("product_id", T.StringType()), ("productname", T.StringType()), ("start_dt", _TS), ("end_dt", _TS)),
    "s_restaurant_names": _s(("restaurant_id", T.StringType()), ("restaurantname", T.StringType()), ("start_dt", _TS), ("end_dt", _TS)),
    "s_order_status": _s(("order_id", T.LongType()), ("end_dt", _TS), ("status", T.StringType()), ("start_dt", _TS)),
    "user_product_counters": _s(("user_id", T.StringType()), ("product_id", T.StringType()), ("product_name", T.StringType()), ("order_cnt", T.LongType())),
    "user_category_counters": _s(("user_id", T.StringType()), ("category_name", T.StringType()), ("order_cnt", T.LongType())),
    "quarantine": _s(("seq", T.LongType()), ("value", T.StringType()), ("batch_day", T.DateType()), ("reason", T.StringType())),
    "enriched_messages": _MESSAGE,
    "closed_order_events": _MESSAGE,
}


class TableStore:
    """Batch-partitioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def rows(self, table: str, stored_keys: bool = False) -> DataFrame:
        """Every row that the committed loads wrote, with its batch_id."""
        fields = list(SCHEMAS[table].fields)
        if stored_keys and table in VAULT_TABLES:
            fields += [T.StructField(k, T.StringType()) for k in key_columns(table)]
        return read_attempts(self.spark, self.path(table), T.StructType(fields))

    def read(self, table: str, before: int | None = None, keys: DataFrame | None = None, stored_keys: bool = False) -> DataFrame:
        """Current state of a table from loads below `before` (all loads when None).

        `keys` restricts the read to those row keys before the latest-row window, so a load
        reads only the history of the keys it touches. `stored_keys` adds a vault table's
        surrogate keys and record source to its business columns."""
        df = self.rows(table, stored_keys)
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        if keys is not None:
            df = df.join(keys, list(keys.columns), "left_semi")
        ident = ROW_IDENTITY[table]
        if ident is not None:
            df = latest_write(df, ident, [F.col("batch_id")])
        if table in SAT_SPECS:
            df = valid_versions(df)
        return df.drop("batch_id")

    def load(self, table: str, batch_id: int) -> DataFrame:
        """The rows that one load wrote."""
        return self.rows(table).where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")

    def stream(self, table: str, max_loads: int | None = None) -> DataFrame:
        """The rows of all loads as a stream, new loads as they come, in micro-batches of about
        `max_loads` loads if given. The table needs one load at least; a load that was retried may
        deliver its rows twice."""
        return stream_attempts(self.spark, self.path(table), SCHEMAS[table], max_loads)

    def write(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Write `rows` as a new attempt of load `batch_id`; it supersedes earlier attempts."""
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])
        if table in VAULT_TABLES:
            out = out.withColumns(key_columns(table))
        write_attempt(out, self.path(table), batch_id)
