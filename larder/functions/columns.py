"""Column expressions shared by every job: constants, typed parsing of message text, keys.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a version or interval that has not been closed yet.
OPEN_END_VALUE = _dt.datetime(4000, 1, 1, 0, 0, 0)
# Record source written into every warehouse row.
LOAD_SRC = "stg-service-orders"
# The status that makes an order count in the marts.
CLOSED = "CLOSED"
# Message times: 'yyyy-MM-dd HH:mm:ss', optionally followed by a fraction of a second.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# Amounts at or above this absolute value are rejected.
AMOUNT_LIMIT = 1e14
AMOUNT_TYPE = "decimal(19,5)"


def one_second() -> Column:
    return F.expr("INTERVAL 1 SECOND")


def open_end() -> Column:
    return F.lit(OPEN_END_VALUE).cast("timestamp_ntz")


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Message time text to TIMESTAMP_NTZ; null unless it has the message time format."""
    return F.when(text.rlike(TIME_PATTERN), _try_cast(text, "timestamp_ntz"))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_amount(text: Column) -> Column:
    """Number or numeric text to decimal(19,5), rounded half away from zero.

    Null when missing, not numeric, or at least 1e14 in absolute value.
    """
    as_double = _try_cast(text, "double")
    return F.when(F.abs(as_double) < F.lit(AMOUNT_LIMIT), _try_cast(text, AMOUNT_TYPE))


def parse_id(text: Column) -> Column:
    """Text of an integer to BIGINT, else null. Only digits and a leading minus count."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), _try_cast(text, "bigint"))


def surrogate_key(table: str, *parts: Column) -> Column:
    """Deterministic 36-character key: MD5 of the table name and key parts, laid out 8-4-4-4-12.

    Replaces random UUIDs so that reruns and independent checks produce the same keys.
    """
    h = F.md5(F.concat_ws("|", F.lit(table), *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def format_ts(c: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' text (used where the open end must survive pandas)."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def day_load_ts(batch_day: Column) -> Column:
    """Load time of a day batch: the midnight after its day."""
    return F.date_add(batch_day, 1).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one zone-free time to another, as a decimal; no session time zone plays a part."""
    return (end - start).cast("interval second").cast("decimal(18,6)")
