"""Numeric column functions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def intraday_return_pct(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """Same-day open-to-close return in percent: ``(close - open) / open * 100``.

    It is not a return on the previous close. A zero or NULL open, or a NULL
    close, gives NULL (never an error, whatever the ANSI setting).
    """
    o, c = _col(open_), _col(close)
    return F.try_divide(c - o, o) * F.lit(100.0)


def total_long(column: str) -> Column:
    """Sum of a whole-number column, taken wide; NULL where it does not fit a 64-bit integer."""
    return F.sum(F.col(column).cast("decimal(20,0)")).try_cast("long")


def truncate_to_long(c: str | Column) -> Column:
    """Drop the fraction toward zero and give a 64-bit integer (NULL on overflow)."""
    return _col(c).try_cast("long")


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero, on the shortest
    decimal form of the double, so 1.005 rounds to 1.01."""
    return F.round(_col(c), scale)
