"""Calendar and per-ticker reports: grouped statistics, pivots and profiles.

Every report here is a hash aggregate with a map-side partial step, so a
hot group (a busy day, a big ticker, the NULL group) is combined inside each
task before the shuffle and never lands whole on one reducer. Truncated
means are truncated toward zero to 64-bit integers after averaging.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.numeric import total_long, truncate_to_long

PERIODS = {
    "year": lambda: F.year("date"),
    "quarter": lambda: F.quarter("date"),
    "month": lambda: F.month("date"),
}


def period_column(period: str) -> Column:
    """Calendar year, quarter (1-4, no year) or month (1-12, no year) of ``date``."""
    return PERIODS[period]().alias(period)


def return_stats(prefix: str = "avg") -> list[Column]:
    """Mean, maximum, minimum and sum of ``daily_return``."""
    r = F.col("daily_return")
    return [F.avg(r).alias(f"{prefix}_daily_return"), F.max(r).alias("max_daily_return"),
            F.min(r).alias("min_daily_return"), F.sum(r).alias("sum_daily_return")]


# ---- return reports -------------------------------------------------------

def returns_by_date(returns: DataFrame) -> DataFrame:
    """Unweighted market return per trading day (NULL dates form one group)."""
    return returns.groupBy("date").agg(*return_stats("average"))


def returns_by_period_ticker(returns: DataFrame, period: str) -> DataFrame:
    """Return statistics per calendar ``period`` and ticker; quarter and month
    pool the same period across all years."""
    return returns.groupBy(period_column(period), "ticker").agg(*return_stats("avg"))


def returns_by_ticker(returns: DataFrame) -> DataFrame:
    """Whole-history return profile per ticker."""
    r = F.col("daily_return")
    return returns.groupBy("ticker").agg(
        F.avg(r).alias("avg_daily_return"), F.max(r).alias("max_daily_return"),
        F.min(r).alias("min_daily_return"), F.avg("open").alias("avg_open"),
        F.avg("close").alias("avg_close"))


def yearly_ticker_measures(returns: DataFrame) -> DataFrame:
    """Six measures per calendar year and ticker, in long form."""
    return returns.groupBy(period_column("year"), "ticker").agg(
        F.avg("open").alias("avg_open"), F.avg("close").alias("avg_close"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.sum("daily_return").alias("sum_daily_return"),
        total_long("volume").alias("sum_volume"),
        F.avg("volume").alias("avg_volume"))


PIVOT_MEASURES = ("avg_open", "avg_close", "avg_daily_return", "sum_daily_return",
                  "sum_volume", "avg_volume")


def yearly_ticker_pivot(returns: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """One row per year, one column per ticker and measure (``AAPL_avg_open``...).

    The measures are aggregated once in long form (one row per year and
    ticker, with a partial step before the shuffle). Only that small table is
    then folded into columns, so the wide step never touches the bars. The
    ticker list is an argument: the output width grows with it, so the caller
    chooses the universe to lay out; ``yearly_ticker_measures`` holds the same
    values for any universe. A year without bars for a ticker gives NULLs.
    """
    long = yearly_ticker_measures(returns)
    return long.groupBy("year").pivot("ticker", list(tickers)).agg(
        *[F.first(m).alias(m) for m in PIVOT_MEASURES])


def ticker_scorecard(returns: DataFrame) -> DataFrame:
    """Whole-history profile per ticker: bar count, date range, return
    extremes and mean, mean open and close."""
    r = F.col("daily_return")
    return returns.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.avg(r).alias("avg_daily_return"),
        F.max(r).alias("max_daily_return"), F.min(r).alias("min_daily_return"),
        F.avg("open").alias("avg_open"), F.avg("close").alias("avg_close"))


def return_quantiles_by_ticker(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each ticker's returns.

    ``percentile_approx`` keeps a mergeable sketch per group, so a huge
    ticker is summarised inside each task and merged, never gathered; each
    quartile is a value of the group within ``1/accuracy`` of its rank.
    """
    r = F.col("daily_return")
    q = F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy)
    out = returns.groupBy("ticker").agg(F.count(r).alias("n"), q.alias("_q"))
    return out.select("ticker", "n", *[F.col("_q")[i].alias(name)
                                        for i, name in enumerate(["p25", "p50", "p75"])])


# ---- volume reports -------------------------------------------------------

def volume_by_date(returns: DataFrame) -> DataFrame:
    """Market volume per trading day; ``_avg_volume_exact`` (untruncated mean)
    is kept for ordering and dropped by the caller."""
    return returns.groupBy("date").agg(
        total_long("volume").alias("sum_volume"),
        F.avg("volume").alias("_avg_volume_exact"),
        F.avg("daily_return").alias("avg_daily_return"),
    ).withColumn("avg_volume", truncate_to_long("_avg_volume_exact")).select(
        "date", "sum_volume", "avg_volume", "avg_daily_return", "_avg_volume_exact")


def volume_by_month(returns: DataFrame) -> DataFrame:
    """Market volume per month of the year, pooled across years."""
    return returns.groupBy(period_column("month")).agg(
        total_long("volume").alias("sum_volume"),
        F.avg("volume").alias("_avg_volume_exact"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.max("daily_return").alias("max_daily_return"),
    ).withColumn("avg_volume", truncate_to_long("_avg_volume_exact")).select(
        "month", "sum_volume", "avg_volume", "avg_daily_return", "max_daily_return",
        "_avg_volume_exact")


def volume_by_quarter_ticker(returns: DataFrame) -> DataFrame:
    """Volume per ticker and quarter of the year, pooled across years."""
    return returns.groupBy(period_column("quarter"), "ticker").agg(
        total_long("volume").alias("sum_volume"),
        truncate_to_long(F.avg("volume")).alias("avg_volume"),
        F.max("volume").alias("max_volume"), F.min("volume").alias("min_volume"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.max("daily_return").alias("max_daily_return"))


def frequency_by_period_ticker(frequency: DataFrame, period: str) -> DataFrame:
    """Trading-frequency statistics per ``period`` and ticker, over the already
    truncated per-bar figures."""
    tf = F.col("trading_frequency")
    return frequency.groupBy(period_column(period), "ticker").agg(
        truncate_to_long(F.avg(tf)).alias("avg_trading_frequency"),
        total_long("trading_frequency").alias("sum_trading_frequency"), F.max(tf).alias("max_trading_frequency"),
        F.min(tf).alias("min_trading_frequency"),
        F.avg("daily_return").alias("avg_daily_return"))


# ---- profiles ---------------------------------------------------------------

SUMMARY_COLUMNS = ("open", "high", "low", "close", "volume", "daily_return")


def summary_stats(df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS,
                  accuracy: int = 10000) -> DataFrame:
    """Typed profile: one row per column with count, mean, sample standard
    deviation, min, approximate quartiles and max, all as double.

    All columns are profiled in one aggregation pass (partial sketches per
    task), then unpivoted with ``stack``.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    parts = []
    for c in columns:
        parts += [F.lit(c), F.col(f"{c}__count"), F.col(f"{c}__mean"), F.col(f"{c}__stddev"),
                  F.col(f"{c}__min"), F.col(f"{c}__q")[0], F.col(f"{c}__q")[1],
                  F.col(f"{c}__q")[2], F.col(f"{c}__max")]
    names = ["column", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]
    return wide.select(F.inline(F.array(*[
        F.struct(*[parts[i * 9 + j].alias(names[j]) for j in range(9)])
        for i in range(len(columns))])))


def raw_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Spark's own ``summary()`` of the raw text columns: count, mean, stddev,
    min, quartiles, max, all as strings. On text, min and max compare
    lexicographically and mean is taken over the values that parse as numbers."""
    cols = list(columns) if columns else [f.name for f in df.schema.fields]
    return df.select(*cols).summary()
