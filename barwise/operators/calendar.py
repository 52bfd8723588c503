"""Months, trading days and gaps of clean bars.

Clean bars have one row per ticker and day, so a ticker has no more rows than
there are days in the calendar, some 6,500 in 25 years. Windows over one ticker are therefore
small whatever the size of the table, and tables with one row for each day may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and calendar month: the first open, highest high, lowest low, last close and total volume.

    A total volume that does not fit 64 bits is NULL.
    """
    return bars.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
        F.sum(F.col("volume").cast("decimal(19,0)")).try_cast("long").alias("volume"), F.count(F.lit(1)).alias("n_bars"))


def trading_days(bars: DataFrame) -> DataFrame:
    """The days on which any ticker has a bar: date, its number, and the trading days before and after it."""
    # The whole calendar goes through one task: one row for each day.
    in_order = Window.orderBy("date")
    return bars.select("date").distinct().select(
        "date", F.row_number().over(in_order).alias("number"), F.lag("date").over(in_order).alias("day_before"), F.lead("date").over(in_order).alias("day_after"))


def missing_runs(bars: DataFrame) -> DataFrame:
    """The trading days between a ticker's first and last bar for which it has none, as runs without a break.

    Neighbouring bars of a ticker whose trading days are not numbered in sequence have a run between
    them. So no table of all tickers and days is needed.
    """
    numbered = bars.select("ticker", "date").join(F.broadcast(trading_days(bars)), "date")
    by_day = Window.partitionBy("ticker").orderBy("date")
    skipped = F.col("number") - F.lag("number").over(by_day) - 1
    return (numbered.select("ticker", F.lag("day_after").over(by_day).alias("first_missing"), F.col("day_before").alias("last_missing"),
                            skipped.cast("long").alias("n_missing"))
            .where(F.col("n_missing") > 0))
