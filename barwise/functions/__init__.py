"""Scalar column functions: text parsing, returns, truncation and rounding."""

from barwise.functions.parsing import parse_date, parse_double, parse_long, parse_price
from barwise.functions.numeric import (
    intraday_return_pct,
    round_half_up,
    truncate_to_long,
)

__all__ = [
    "parse_date",
    "parse_double",
    "parse_long",
    "parse_price",
    "intraday_return_pct",
    "round_half_up",
    "truncate_to_long",
]
