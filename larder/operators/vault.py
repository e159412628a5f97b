"""Generic warehouse loads: insert-only hubs and links, type-2 history, keyed upserts.

Every load takes the rows of one or many batches, each tagged with its load time, and returns
what applying those batches in load-time order would write. With one batch and the current
table this is an incremental load; with all batches and an empty table it rebuilds the whole
history in one pass (one shuffle per table instead of one job per batch).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import one_second, open_end


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_seen(
    rows: DataFrame,
    keys: str | Sequence[str],
    load_col: str = "load_ts",
    carry: Sequence[str] = (),
    tie: Sequence[str] = (),
) -> DataFrame:
    """One row per key with the earliest load time, as `load_dt`.

    `carry` columns come from the earliest row; `tie` orders rows with one load time (smallest
    first). Partial aggregation runs before the shuffle, so repeated keys cost little."""
    keys = _names(keys)
    first = F.min(F.struct(F.col(load_col).alias("load_dt"), *[F.col(c) for c in tie], *[F.col(c) for c in carry]))
    return rows.groupBy(*keys).agg(first.alias("_f")).select(
        *keys, "_f.load_dt", *[F.col(f"_f.{c}").alias(c) for c in carry]
    )


def insert_if_absent(target: DataFrame | None, rows: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keep only rows whose key the target lacks (insert-only, conflicts do nothing)."""
    if target is None:
        return rows
    keys = _names(keys)
    return rows.join(target.select(*keys).distinct(), keys, "left_anti")


def load_hub(
    target: DataFrame | None,
    rows: DataFrame,
    keys: str | Sequence[str],
    load_col: str = "load_ts",
    carry: Sequence[str] = (),
    tie: Sequence[str] = (),
) -> DataFrame:
    """New hub or link rows: first appearance of each key not already in the target."""
    return insert_if_absent(target, first_seen(rows, keys, load_col, carry, tie), keys)


def load_scd2(
    target: DataFrame | None,
    rows: DataFrame,
    keys: str | Sequence[str],
    values: Sequence[str],
    load_col: str = "load_ts",
) -> DataFrame:
    """Type-2 history on load time.

    `rows` hold at most one row per key and load time. A key without versions opens
    [load_ts, open end]; a value that differs from the key's open version closes it at
    load_ts minus one second and opens a new one; an equal value changes nothing. Returns the
    rows to write, new or changed by (keys, start_dt). Columns: keys, values, start_dt, end_dt.

    Loading a batch again, or a day in several parts, gives what one load of the last values
    gives. If a later write takes back the value that opened a version, that version is
    returned with an end before its start, and the one before it is open again:
    `valid_versions` leaves the former out."""
    keys = _names(keys)
    values = list(values)
    incoming = rows.select(*keys, F.col(load_col).alias("start_dt"), F.struct(*values).alias("_new"))
    if target is None:
        merged = incoming.withColumn("_old", F.lit(None).cast("struct<end_dt:timestamp_ntz>"))
        stored = F.lit(False)
    else:
        # Only versions that still held when the key's first incoming row was loaded matter.
        since = incoming.groupBy(*keys).agg((F.min("start_dt") - one_second()).alias("_since"))
        prior = valid_versions(target).join(since, keys).where(F.col("end_dt") >= F.col("_since"))
        prior = prior.select(*keys, "start_dt", F.struct("end_dt", F.struct(*values).alias("value")).alias("_old"))
        merged = prior.join(incoming, [*keys, "start_dt"], "full").withColumn("_new", F.coalesce("_new", "_old.value"))
        stored = F.col("_old.value").eqNullSafe(F.col("_new")) & (F.col("_old.end_dt") == F.col("end_dt"))
    w = Window.partitionBy(*keys).orderBy("start_dt")
    opens = F.lag("start_dt").over(w).isNull() | ~F.lag("_new").over(w).eqNullSafe(F.col("_new"))
    merged = merged.withColumn("_opens", opens)
    following = Window.partitionBy(*keys).orderBy("start_dt").rowsBetween(1, Window.unboundedFollowing)
    next_start = F.min(F.when(F.col("_opens"), F.col("start_dt"))).over(following)
    ends = F.when(F.col("_opens"), F.coalesce(next_start - one_second(), open_end())).otherwise(F.col("start_dt") - one_second())
    versions = merged.withColumn("end_dt", ends).where((F.col("_opens") | F.col("_old").isNotNull()) & ~F.coalesce(stored, F.lit(False)))
    return versions.select(*keys, *[F.col(f"_new.{v}").alias(v) for v in values], "start_dt", "end_dt")


def valid_versions(versions: DataFrame) -> DataFrame:
    """Type-2 versions without those that a later write took back."""
    return versions.where(F.col("start_dt") <= F.col("end_dt"))


def latest_write(
    rows: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """One row per key: the row that sorts last by `order` (the last write wins)."""
    keys = _names(keys)
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert_changes(
    target: DataFrame | None,
    candidates: DataFrame,
    keys: str | Sequence[str],
    compare: dict[str, Column] | Sequence[str],
) -> DataFrame:
    """Rows of `candidates` (one per key) that insert or change the target, with `action`.

    `compare` names the columns to compare, or maps a name to the expression that normalises
    it (for example JSON text compared as a JSON value). Equal rows are left out, so loading
    the same rows twice yields nothing the second time."""
    keys = _names(keys)
    if not isinstance(compare, dict):
        compare = {c: F.col(c) for c in compare}
    if target is None:
        return candidates.withColumn("action", F.lit("insert"))
    cand = candidates.select("*", *[e.alias(f"_n_{n}") for n, e in compare.items()])
    tgt = target.select(*keys, F.lit(True).alias("_exists"), *[e.alias(f"_o_{n}") for n, e in compare.items()])
    joined = cand.join(tgt, keys, "left")
    same = F.lit(True)
    for n in compare:
        same = same & F.col(f"_n_{n}").eqNullSafe(F.col(f"_o_{n}"))
    out = joined.where(F.col("_exists").isNull() | ~same).withColumn(
        "action", F.when(F.col("_exists").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    )
    return out.select(*candidates.columns, "action")
