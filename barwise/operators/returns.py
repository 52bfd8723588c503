"""Intraday returns, per-ticker running return statistics and return rankings.

Per-ticker statistics follow two orders inside each ticker (exact text; the
NULL ticker is one group):

* return order: ``daily_return`` descending (NULLs last), then ``date``
  ascending (NULLs first), then ``record_id``. Running mean, maximum and
  minimum follow this *value* order, not time, so the running maximum is the
  ticker's best return on every row and the running minimum is the row's own
  return (the ticker's minimum on a NULL-return row).
* date order: ``date`` ascending (NULLs first), then ``record_id``. The
  cumulative return adds percentages along it without compounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.numeric import intraday_return_pct, round_half_up
from barwise.operators.ordering import report_head
from barwise.operators.running import RunningAgg, running_aggregates, running_passes

RETURN_STATS = {"avg": "average_daily_return", "max": "max_daily_return", "min": "min_daily_return"}
CUMULATIVE_RETURN = RunningAgg("daily_return_CumSal", "sum", "daily_return")


def return_order() -> list[Column]:
    """Return order inside a ticker: best return first, NULL returns last."""
    return [F.col("daily_return").desc_nulls_last(), F.col("date").asc_nulls_first(),
            F.col("record_id").asc_nulls_first()]


def date_order() -> list[Column]:
    """Date order inside a ticker: oldest first, NULL dates first."""
    return [F.col("date").asc_nulls_first(), F.col("record_id").asc_nulls_first()]

TICKER_DAY_COLUMNS = [
    "record_id", "date", "open", "close", "daily_return", "average_daily_return",
    "max_daily_return", "min_daily_return", "daily_return_CumSal", "volume", "ticker",
]


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` (same-day open-to-close, percent) and
    ``percentage_rounded`` (display value, 2 decimals, halves away from zero)."""
    r = intraday_return_pct("open", "close")
    return bars.withColumns({"daily_return": r}).withColumns(
        {"percentage_rounded": round_half_up("daily_return", 2)})


def with_ticker_substring(df: DataFrame, text: str) -> DataFrame:
    """Keep rows whose ticker contains ``text`` anywhere, case-sensitively,
    without trimming. NULL tickers never match; ``''`` keeps every non-NULL ticker."""
    return df.where(F.col("ticker").contains(F.lit(text)))


def return_stats(which: tuple[str, ...] = ("avg", "max", "min")) -> list[RunningAgg]:
    """The running mean, maximum and minimum of the returns, or those of them in ``which``."""
    return [RunningAgg(RETURN_STATS[f], f, "daily_return") for f in which]


def with_return_order_stats(returns: DataFrame, which: tuple[str, ...] = ("avg", "max", "min"),
                            num_blocks: int | None = None) -> DataFrame:
    """Add running ``average_daily_return``, ``max_daily_return`` and
    ``min_daily_return`` per ticker in return order (see module docs)."""
    return running_aggregates(returns, "ticker", return_order(), return_stats(which), num_blocks)


def with_cumulative_return(returns: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Add ``daily_return_CumSal``: per ticker, the running sum of returns in
    date order. NULL returns are skipped; NULL while none has been seen."""
    return running_aggregates(returns, "ticker", date_order(), [CUMULATIVE_RETURN], num_blocks)


def ticker_day_report(returns: DataFrame, num_blocks: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Each bar beside its ticker's running return statistics.

    Columns: record_id, date, open, close, daily_return, average_daily_return,
    max_daily_return, min_daily_return, daily_return_CumSal, volume, ticker.
    Unordered; use :func:`newest_first` where order matters (exports).
    ``counted`` is a plainer table to count the tickers in (see ``running_passes``).
    """
    base = returns.select("record_id", "date", "open", "close", "daily_return", "volume", "ticker")
    passes = [(return_order(), return_stats()), (date_order(), [CUMULATIVE_RETURN])]
    return running_passes(base, "ticker", passes, num_blocks, counted).select(*TICKER_DAY_COLUMNS)


def newest_first(report: DataFrame) -> DataFrame:
    """The ticker-day report's delivery order: newest date first, NULL dates
    last, ties by ticker and record_id so the order is repeatable."""
    return report.orderBy(F.col("date").desc_nulls_last(), F.col("ticker").asc_nulls_first(),
                          F.col("record_id").asc_nulls_first())


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a per-partition top-k
    followed by a merge, never a full sort."""
    return report_head(df, order, k)


def _tie_break() -> list[Column]:
    return [F.col("ticker").asc_nulls_first(), F.col("date").asc_nulls_first(),
            F.col("record_id").asc_nulls_first()]


def top_returns(returns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` bars with the highest ``daily_return`` (NULLs last)."""
    cols = ["record_id", "date", "open", "close", "daily_return", "percentage_rounded",
            "volume", "ticker"]
    return top_k(returns.select(*cols), [F.col("daily_return").desc_nulls_last(), *_tie_break()], k)


def lowest_return(returns: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` bars with the lowest ``daily_return``; a NULL return is never
    reported while numbers remain."""
    cols = ["record_id", "date", "daily_return", "ticker"]
    return top_k(returns.select(*cols), [F.col("daily_return").asc_nulls_last(), *_tie_break()], k)


def lowest_cumulative_return(returns: DataFrame, text: str = "GOOG", k: int = 5,
                             num_blocks: int | None = None) -> DataFrame:
    """Among tickers containing ``text``, the ``k`` ticker-day report rows with
    the lowest cumulative return (NULLs last).

    Every statistic is per ticker, so selecting tickers first keeps each chosen
    ticker's full history: the report is only computed for the chosen tickers,
    with the filter pushed to the scan.
    """
    report = ticker_day_report(with_ticker_substring(returns, text), num_blocks)
    return top_k(report, [F.col("daily_return_CumSal").asc_nulls_last(), *_tie_break()], k)
