"""Warehouse tables that keep every change with its load time.

Days can be loaded again, continued or taken back without touching the files of other days. A change
writes rows of one or more tables to new folders and then adds one small record, its commit. Readers
go by the commits, so they see all tables of a change or none. A change made `since` a load time
replaces everything that earlier commits wrote to its tables from then on; so a retried change
replaces its first attempt. A table's state at a load time is the latest write of each row up to it.

Rows are dealt to buckets by their leading key, a folder each, so a read for some keys opens only the
buckets that they fall into. Choose as many buckets as the largest table has files of usual size.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import ts_literal
from larder.operators.vault import latest_write
from larder.plans.vault import TABLE_KEYS
from larder.sources.warehouse import ROW_IDENTITY, SCHEMAS

# Load time of rows that were there before the first day.
BEGINNING = dt.datetime(1900, 1, 1)

# What a row is known by, where it differs from the identity within one load's tables.
IDENTITY = ROW_IDENTITY | {"quarantine": ["seq"]}

# The column that deals a table's rows to buckets: the key by which loads look rows up.
BUCKET_KEY = {t: keys[0] for t, keys in TABLE_KEYS.items()} | {
    "order_events": "object_id",
    "quarantine": "seq",
    "l_order_user": "user_id",
    "user_product_counters": "user_id",
    "user_category_counters": "user_id",
}

_COMMIT = "id string, since timestamp_ntz, until timestamp_ntz, cleared boolean, buckets int, tables array<string>"


@dataclass
class Change:
    """Rows on their way into the store; readers see them once it is committed."""

    since: dt.datetime | None
    until: dt.datetime | None = None
    # whether it only takes earlier rows away, without any of its own
    cleared: bool = False
    tables: list[str] = field(default_factory=list)
    # names of later changes sort after those of earlier ones
    id: str = field(default_factory=lambda: f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


class TableHistory:
    """The warehouse tables below one folder. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8, on_written: Callable[[str], None] | None = None):
        """`buckets` counts for a new store; an existing one keeps its number. `on_written` is
        called with the table's name after each table write."""
        self.spark, self.root, self.on_written = spark, root.rstrip("/"), on_written
        self.made: list[tuple[str, str]] = []
        self.buckets = buckets
        self.refresh()

    def refresh(self) -> None:
        """Take note of commits that others made."""
        try:
            rows = self.spark.read.schema(_COMMIT).json(f"{self.root}/commits/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self.commits = [Change(r["since"], r["until"], r["cleared"], r["tables"], r["id"]) for r in sorted(rows)]
        self.buckets = rows[0]["buckets"] if rows else self.buckets

    @property
    def loaded_until(self) -> dt.datetime | None:
        """The load time up to which days are loaded."""
        until = None
        for c in self.commits:
            if c.until is not None:
                until = c.until
        return until

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.buckets)).cast("int")

    def write(self, change: Change, table: str, rows: DataFrame) -> None:
        """Write a table's new rows; `written_at` holds their load time."""
        cells = [F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields]
        out = rows.select(*cells, F.col("written_at").cast("timestamp_ntz")).withColumn("bucket", self._bucket(BUCKET_KEY[table]))
        # a bucket too large for one task is split, so it may get several files
        out.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.root}/{table}/commit={change.id}")
        self.made.append((table, change.id))
        change.tables.append(table)
        if self.on_written:
            self.on_written(table)

    def commit(self, change: Change) -> None:
        """Let readers see a change, all its tables at once."""
        record = (change.id, change.since, change.until, change.cleared, self.buckets, change.tables)
        self.spark.createDataFrame([record], _COMMIT).coalesce(1).write.json(f"{self.root}/commits/{change.id}")
        self.commits.append(change)

    def _counted(self, table: str, change: Change | None) -> tuple[list[tuple[str, dt.datetime | None]], list[str]]:
        """Changes whose rows count, each with the load time from which on they no longer do; and the replaced ones."""
        limit, counted, replaced = None, [], []
        for c in reversed([*self.commits, *([change] if change else [])]):
            if table in c.tables:
                gone = limit is not None and (limit <= BEGINNING or (c.since is not None and c.since >= limit))
                if gone:
                    replaced.append(c.id)
                elif not c.cleared:
                    counted.append((c.id, limit))
                if c.since is not None:
                    limit = c.since if limit is None else min(limit, c.since)
        return counted, replaced

    def rows(self, table: str, before: dt.datetime | None = None, keys: DataFrame | None = None, change: Change | None = None) -> DataFrame:
        """Every write that counts, with `written_at` and its `commit`: those before a load time, and
        for the given keys only, if wanted. `change` includes a change not committed yet."""
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("written_at", T.TimestampNTZType())])
        full = T.StructType([*schema.fields, T.StructField("commit", T.StringType()), T.StructField("bucket", T.IntegerType())])
        counted, _ = self._counted(table, change)
        if not counted:
            return self.spark.createDataFrame([], full).drop("bucket")
        paths = [f"{self.root}/{table}/commit={c}" for c, _ in counted]
        df = self.spark.read.schema(full).option("basePath", f"{self.root}/{table}").parquet(*paths)
        for c, limit in counted:
            if limit is not None:
                df = df.where((F.col("commit") != c) | (F.col("written_at") < ts_literal(limit)))
        if before is not None:
            df = df.where(F.col("written_at") < ts_literal(before))
        if keys is not None:
            if BUCKET_KEY[table] in keys.columns:
                hit = [r[0] for r in keys.select(self._bucket(BUCKET_KEY[table])).distinct().collect()]
                df = df.where(F.col("bucket").isin(hit))
            df = df.join(keys, list(keys.columns), "left_semi")
        return df.drop("bucket")

    def read(self, table: str, before: dt.datetime | None = None, keys: DataFrame | None = None, change: Change | None = None, written: bool = False) -> DataFrame:
        """A table as it stands, or stood before a load time. `written` keeps each row's load time."""
        df = self.rows(table, before, keys, change)
        if IDENTITY[table]:
            df = latest_write(df, IDENTITY[table], [F.col("written_at"), F.col("commit")])
        if table == "quarantine":
            df = df.where(F.col("reason").isNotNull())  # without a reason, a later write took the message out
        return df.drop("commit") if written else df.drop("commit", "written_at")

    def erase_replaced(self, tables: list[str]) -> list[str]:
        """Delete the files of replaced changes that this object wrote; return the folders of others.

        Those were written by an earlier run, so deleting them is left to whoever keeps the store."""
        left = []
        for table in tables:
            for commit in self._counted(table, None)[1]:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/commit={commit}")
                files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
                if (table, commit) in self.made:
                    files.delete(path, True)
                elif files.exists(path):
                    left.append(path.toString())
        return left
