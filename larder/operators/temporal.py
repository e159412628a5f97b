"""Time operators: point events to intervals, as-of joins and save-log resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import one_second, open_end


def event_intervals(
    events: DataFrame,
    key: str | Sequence[str],
    ts: str,
    order_by: Sequence[Column] | None = None,
    start_col: str = "start_dt",
    end_col: str = "end_dt",
) -> DataFrame:
    """Give each point event an interval: it starts at its time and ends one second before the
    next event of its key, the last one at the open end. One window, partitioned by the key."""
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order_by) if order_by else [F.col(ts)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return events.withColumn(start_col, F.col(ts)).withColumn(
        end_col, F.coalesce(F.lead(F.col(ts)).over(w) - one_second(), open_end())
    )


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    on: str | Sequence[str],
    as_of: Column,
    start_col: str = "start_dt",
    end_col: str = "end_dt",
    how: str = "inner",
) -> DataFrame:
    """Join each row to the version of its key valid at `as_of`, both interval ends inclusive.

    `as_of` may be a literal or a column of `rows`; with a literal the range becomes a filter
    on the versions before an ordinary equi-join."""
    keys = [on] if isinstance(on, str) else list(on)
    v = versions.alias("_v")
    r = rows.alias("_r")
    cond = [F.col(f"_r.{k}") == F.col(f"_v.{k}") for k in keys]
    cond.append(as_of.between(F.col(f"_v.{start_col}"), F.col(f"_v.{end_col}")))
    joined = r.join(v, cond, how)
    keep = [F.col(f"_r.{c}") for c in rows.columns] + [
        F.col(f"_v.{c}") for c in versions.columns if c not in keys and c not in rows.columns
    ]
    return joined.select(*keep)


def resolve_save_log(log: DataFrame, key: str = "doc_key", ts: str = "saved_at", doc: str = "doc") -> DataFrame:
    """Turn a save log into validity intervals per key.

    Among saves with one time the greatest text wins (exact repeats collapse). Each kept save
    is valid from its time until the next save of the key (exclusive; null when none). A
    deletion (null document) is kept as a save so that it ends the previous one."""
    one_per_instant = log.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts).agg(
        F.max(doc).alias(doc)
    )
    w = Window.partitionBy(key).orderBy(ts)
    return one_per_instant.withColumn("valid_to", F.lead(ts).over(w))


def choose_at(intervals: DataFrame, as_of: Column, ts: str = "saved_at") -> DataFrame:
    """The save of each key that is valid at `as_of` (latest save not after it)."""
    return intervals.where((F.col(ts) <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of)))


# Intervals of the shared events table per user, stated in SQL (DuckDB dialect) for tests.
EVENT_INTERVALS_SQL = """
SELECT event_id, user_id, ts AS start_dt,
       COALESCE(lead(ts) OVER (PARTITION BY user_id
                               ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST, value NULLS FIRST)
                - INTERVAL 1 SECOND,
                TIMESTAMP '4000-01-01 00:00:00') AS end_dt
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""
