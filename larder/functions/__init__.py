"""Column expressions: constants, parsing of message fields, surrogate keys."""

from larder.functions.columns import (
    AMOUNT_TYPE,
    CLOSED,
    LOAD_SRC,
    one_second,
    OPEN_END_VALUE,
    day_load_ts,
    format_ts,
    open_end,
    parse_amount,
    parse_id,
    parse_time,
    surrogate_key,
    ts_literal,
)

__all__ = [
    "AMOUNT_TYPE",
    "CLOSED",
    "LOAD_SRC",
    "one_second",
    "OPEN_END_VALUE",
    "day_load_ts",
    "format_ts",
    "open_end",
    "parse_amount",
    "parse_id",
    "parse_time",
    "surrogate_key",
    "ts_literal",
]
