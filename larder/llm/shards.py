"""Sharding by jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The published generator of the hash: key = key * MULTIPLIER + 1, modulo 2^64.
MULTIPLIER = 2862933555777941757
LOW_16, LOW_32 = 0xFFFF, 0xFFFFFFFF


def _times(x: Column, factor: int) -> Column:
    """x * factor modulo 2^32, both below 2^32, without overflow of a signed long."""
    high = (x * F.lit(factor >> 16)).bitwiseAND(F.lit(LOW_16))
    return (x * F.lit(factor & LOW_16) + F.shiftleft(high, 16)).bitwiseAND(F.lit(LOW_32))


def _next_key(key: Column) -> Column:
    low, high = key.bitwiseAND(F.lit(LOW_32)), F.shiftrightunsigned(key, 32)
    factor_low, factor_high = MULTIPLIER & LOW_32, MULTIPLIER >> 32
    middle = low * F.lit(factor_low >> 16)
    bottom = low * F.lit(factor_low & LOW_16) + F.shiftleft(middle.bitwiseAND(F.lit(LOW_16)), 16) + F.lit(1)
    top = F.shiftright(bottom, 32) + F.shiftright(middle, 16) + _times(low, factor_high) + _times(high, factor_low)
    return F.shiftleft(top.bitwiseAND(F.lit(LOW_32)), 32).bitwiseOR(bottom.bitwiseAND(F.lit(LOW_32)))


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (0 to shards - 1) of a long key; a null key counts as 0.

    Only the key and the number of shards decide. With one more shard, a key stays where it is
    or moves into the new shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        room = F.shiftrightunsigned(state["key"], 33) + F.lit(1)
        target = F.floor((state["shard"] + 1) * (F.lit(float(1 << 31)) / room)).cast("long")
        return F.when(target < shards, F.struct(_next_key(state["key"]).alias("key"), target.alias("shard"))).otherwise(state)

    start = F.struct(_next_key(F.coalesce(key.cast("long"), F.lit(0).cast("long"))).alias("key"), F.lit(0).cast("long").alias("shard"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def shard_rows(rows: DataFrame, key: str, text: str, shards: int, pieces: int = 1024) -> DataFrame:
    """Put every row into one of `shards` shards and number the rows of each shard from 0.

    Returns the key, size (UTF-8 bytes of the text plus 1; a null text has none), text_crc32
    (0 for a null text), law ('key'), shard, slot and grown_shard, the shard with one shard more.
    Rows with equal keys share a shard; equal rows are numbered in any order. An empty table
    gives an empty result, and other columns are ignored.

    Slots need no sort of a whole shard: each shard is cut into `pieces` by a hash of the key,
    a first pass counts the pieces, and a row's slot is its place in its piece plus the rows of
    the pieces before. Choose pieces so that rows / (shards * pieces) fit a task."""
    number = F.col(key).cast("long")
    piece = F.pmod(F.xxhash64(number), F.lit(pieces)).cast("int")
    where = [jump_hash(number, shards).alias("shard"), piece.alias("piece")]
    counts = rows.select(*where).groupBy("shard", "piece").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = rows.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
        *where,
        jump_hash(number, shards + 1).alias("grown_shard"),
    )
    within = Window.partitionBy("shard", "piece").orderBy("key", "text_crc32", "size")
    return placed.join(starts, ["shard", "piece"]).select(
        F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.row_number().over(within) - 1).alias("slot"), "grown_shard",
    )
