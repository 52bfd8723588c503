"""Return reports of a data folder: running statistics, rankings and calendar
aggregates. Each query takes ``(spark, data_dir)``; the SQL constants give
the same result in DuckDB over the folder's tables."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.numeric import truncate_to_long
from barwise.operators import reports
from barwise.operators import returns as ops
from barwise.operators.lookup import with_profile
from barwise.operators.ordering import sort_desc, sort_period_then_measure
from barwise.operators.running import with_group_extreme
from barwise.plans import tables
from barwise.plans.tables import DATE_ONLY, DATE_TICKER, DATE_VOLUME_TICKER, TICKER_ONLY
from barwise.plans.bars import TYPED_BARS_CTE

_RETURN_WINDOW = ("PARTITION BY ticker ORDER BY daily_return DESC NULLS LAST, date ASC NULLS FIRST, "
                  "record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
_DATE_WINDOW = ("PARTITION BY ticker ORDER BY date ASC NULLS FIRST, record_id "
                "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

# The ticker-day report in DuckDB, shared by the queries built on it.
TICKER_DAY_CTE = TYPED_BARS_CTE + f""",
report AS (
  SELECT record_id, date, open, close, daily_return,
    avg(daily_return) OVER ({_RETURN_WINDOW}) AS average_daily_return,
    max(daily_return) OVER ({_RETURN_WINDOW}) AS max_daily_return,
    min(daily_return) OVER ({_RETURN_WINDOW}) AS min_daily_return,
    sum(daily_return) OVER ({_DATE_WINDOW}) AS daily_return_CumSal,
    volume, ticker
  FROM returns
)
"""

RUNNING_AVG_RETURN_SQL = "WITH " + TICKER_DAY_CTE + """
SELECT record_id, ticker, date, daily_return, average_daily_return FROM report"""
RUNNING_MAX_RETURN_SQL = "WITH " + TICKER_DAY_CTE + """
SELECT record_id, ticker, date, daily_return, max_daily_return FROM report"""
RUNNING_MIN_RETURN_SQL = "WITH " + TICKER_DAY_CTE + """
SELECT record_id, ticker, date, daily_return, min_daily_return FROM report"""
CUMULATIVE_RETURN_SQL = "WITH " + TICKER_DAY_CTE + """
SELECT record_id, ticker, date, daily_return, daily_return_CumSal FROM report"""
TICKER_DAY_REPORT_SQL = "WITH " + TICKER_DAY_CTE + """
SELECT * FROM report ORDER BY date DESC NULLS LAST"""

TOP_RETURNS_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT record_id, date, open, close, daily_return, percentage_rounded, volume, ticker
FROM returns
ORDER BY daily_return DESC NULLS LAST, ticker ASC NULLS FIRST, date ASC NULLS FIRST, record_id
LIMIT 10"""

LOWEST_RETURN_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT record_id, date, daily_return, ticker
FROM returns
ORDER BY daily_return ASC NULLS LAST, ticker ASC NULLS FIRST, date ASC NULLS FIRST, record_id
LIMIT 1"""

LOWEST_CUMULATIVE_RETURN_SQL = "WITH " + TICKER_DAY_CTE + """
SELECT * FROM report WHERE contains(ticker, 'GOOG')
ORDER BY daily_return_CumSal ASC NULLS LAST, ticker ASC NULLS FIRST, date ASC NULLS FIRST, record_id
LIMIT 5"""

RETURNS_BY_DATE_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT date, avg(daily_return) AS average_daily_return, max(daily_return) AS max_daily_return,
  min(daily_return) AS min_daily_return, sum(daily_return) AS sum_daily_return
FROM returns GROUP BY date
ORDER BY average_daily_return DESC NULLS LAST, date ASC NULLS FIRST"""

RETURNS_BY_YEAR_TICKER_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, ticker, avg(daily_return) AS avg_daily_return,
  max(daily_return) AS max_daily_return, min(daily_return) AS min_daily_return,
  sum(daily_return) AS sum_daily_return
FROM returns GROUP BY 1, 2
ORDER BY year ASC NULLS FIRST, avg_daily_return DESC NULLS LAST"""

RETURNS_BY_QUARTER_TICKER_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT CAST(quarter(date) AS INTEGER) AS quarter, ticker, avg(daily_return) AS avg_daily_return,
  max(daily_return) AS max_daily_return, min(daily_return) AS min_daily_return,
  sum(daily_return) AS sum_daily_return
FROM returns GROUP BY 1, 2
ORDER BY quarter ASC NULLS FIRST, avg_daily_return DESC NULLS LAST"""

RETURNS_BY_TICKER_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT ticker, avg(daily_return) AS avg_daily_return, max(daily_return) AS max_daily_return,
  min(daily_return) AS min_daily_return, avg(open) AS avg_open, avg(close) AS avg_close
FROM returns GROUP BY ticker
ORDER BY max_daily_return DESC NULLS LAST"""

YEARLY_TICKER_MEASURES_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, ticker, avg(open) AS avg_open, avg(close) AS avg_close,
  avg(daily_return) AS avg_daily_return, sum(daily_return) AS sum_daily_return,
  CAST(sum(volume) AS BIGINT) AS sum_volume, avg(volume) AS avg_volume
FROM returns GROUP BY 1, 2"""

TOP_MARKET_DAYS_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT date, avg(daily_return) AS average_daily_return, max(daily_return) AS max_daily_return,
  min(daily_return) AS min_daily_return, sum(daily_return) AS sum_daily_return
FROM returns GROUP BY date
ORDER BY average_daily_return DESC NULLS LAST, date ASC NULLS FIRST
LIMIT 10"""


def _running_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.returns(spark, data_dir, DATE_TICKER).select(
        "record_id", "ticker", "date", "daily_return")


def running_avg_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, running mean of returns in return order."""
    df = _running_input(spark, data_dir)
    return ops.with_return_order_stats(df, ("avg",))


def running_max_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, running maximum of returns in return order (the ticker's best)."""
    return with_group_extreme(_running_input(spark, data_dir), "ticker", "daily_return", "max_daily_return", "max")


def running_min_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, running minimum of returns in return order (the row's own; without one, the worst)."""
    out = with_group_extreme(_running_input(spark, data_dir), "ticker", "daily_return", "min_daily_return", "min")
    return out.withColumn("min_daily_return", F.coalesce("daily_return", "min_daily_return"))


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, running sum of returns in date order."""
    df = _running_input(spark, data_dir)
    return ops.with_cumulative_return(df)


def ticker_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar with its ticker's running return statistics, in no order; exports sort it."""
    return ops.ticker_day_report(tables.returns(spark, data_dir, DATE_VOLUME_TICKER), counted=tables.raw_history(spark, data_dir))


def top_returns(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest daily returns across all stocks."""
    return ops.top_returns(tables.returns(spark, data_dir, DATE_VOLUME_TICKER), k)


def lowest_return(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` lowest daily returns across all stocks."""
    return ops.lowest_return(tables.returns(spark, data_dir, DATE_TICKER), k)


def lowest_cumulative_return(spark: SparkSession, data_dir: str, text: str = "GOOG",
                             k: int = 5) -> DataFrame:
    """For tickers containing ``text``, the days of lowest cumulative return."""
    return ops.lowest_cumulative_return(tables.returns(spark, data_dir, DATE_VOLUME_TICKER), text, k)


def returns_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-day summary, best average return first."""
    return sort_desc(reports.returns_by_date(tables.returns(spark, data_dir, DATE_ONLY)),
                     "average_daily_return", F.col("date").asc_nulls_first())


def returns_by_year_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per calendar year and ticker."""
    by_year = reports.returns_by_period_ticker(tables.returns(spark, data_dir, DATE_TICKER), "year")
    return sort_period_then_measure(by_year, "year", "avg_daily_return")


def returns_by_quarter_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per quarter of the year (all years pooled) and ticker."""
    by_quarter = reports.returns_by_period_ticker(tables.returns(spark, data_dir, DATE_TICKER),
                                                  "quarter")
    return sort_period_then_measure(by_quarter, "quarter", "avg_daily_return")


def returns_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history return profile per ticker, best maximum first."""
    return sort_desc(reports.returns_by_ticker(tables.returns(spark, data_dir, TICKER_ONLY)),
                     "max_daily_return")


def yearly_ticker_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six yearly measures per ticker, in long form."""
    return reports.yearly_ticker_measures(tables.returns(spark, data_dir, DATE_VOLUME_TICKER))


def yearly_ticker_pivot(spark: SparkSession, data_dir: str, tickers: Sequence[str]) -> DataFrame:
    """Yearly measures with one column per listed ticker and measure.

    :func:`yearly_ticker_measures` has the same values for every ticker.
    """
    return reports.yearly_ticker_pivot(tables.returns(spark, data_dir, DATE_VOLUME_TICKER), tickers)


def top_market_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` days with the best average return across all stocks."""
    by_date = reports.returns_by_date(tables.returns(spark, data_dir, DATE_ONLY))
    return ops.top_k(by_date, [F.col("average_daily_return").desc_nulls_last(),
                               F.col("date").asc_nulls_first()], k)


def return_quantiles_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each ticker's daily returns."""
    return reports.return_quantiles_by_ticker(tables.returns(spark, data_dir, TICKER_ONLY))


SECTOR_RETURNS_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT sector, date, avg(daily_return) AS average_daily_return, max(daily_return) AS max_daily_return,
  min(daily_return) AS min_daily_return
FROM returns r LEFT JOIN company_profiles p ON r.ticker = p.ticker GROUP BY 1, 2"""

LISTING_AGE_RETURNS_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT CAST(year(date) - year(listed_on) - CASE WHEN month(date) * 100 + day(date) < month(listed_on) * 100 + day(listed_on)
                                           THEN 1 ELSE 0 END AS INTEGER) AS listing_age,
  avg(daily_return) AS avg_daily_return, CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume
FROM returns r LEFT JOIN company_profiles p ON r.ticker = p.ticker GROUP BY 1"""


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per sector and trading day; stocks without a known sector share the NULL sector."""
    bars = with_profile(tables.returns(spark, data_dir, DATE_TICKER), tables.profiles(spark, data_dir), "sector")
    r = F.col("daily_return")
    return bars.groupBy("sector", "date").agg(F.avg(r).alias("average_daily_return"), F.max(r).alias("max_daily_return"),
                                              F.min(r).alias("min_daily_return"))


def listing_age_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return and volume by whole years since a stock's listing; NULL where either date is unknown."""
    bars = with_profile(tables.returns(spark, data_dir, DATE_VOLUME_TICKER), tables.profiles(spark, data_dir), "listed_on")
    before = F.month("date") * 100 + F.day("date") < F.month("listed_on") * 100 + F.day("listed_on")
    age = F.year("date") - F.year("listed_on") - before.cast("int")
    return bars.groupBy(age.alias("listing_age")).agg(F.avg("daily_return").alias("avg_daily_return"),
                                                      truncate_to_long(F.avg("volume")).alias("avg_volume"))
