"""Volume and trading-activity reports of a data folder, with company lookups.
Each query takes ``(spark, data_dir)``; the SQL constants give the same
result in DuckDB over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import total_long
from barwise.operators import reports
from barwise.operators import returns as return_ops
from barwise.operators import volume as ops
from barwise.operators.lookup import ticker_descriptions, with_description
from barwise.operators.ordering import sort_desc, sort_period_then_measure
from barwise.operators.running import RunningAgg, running_aggregates, with_group_extreme
from barwise.operators.returns import with_daily_return
from barwise.plans import tables
from barwise.plans.tables import DATE_TICKER, DATE_VOLUME, DATE_VOLUME_TICKER
from barwise.plans.bars import TYPED_BARS_CTE
from barwise.plans.returns import TICKER_DAY_CTE
from barwise.session import materialize
from barwise.sources.deliveries import typed_bars

_VOLUME_WINDOW = ("PARTITION BY ticker ORDER BY volume DESC NULLS LAST, date ASC NULLS FIRST, "
                  "record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

# The volume-day report and trading frequency in DuckDB.
VOLUME_DAY_CTE = TICKER_DAY_CTE + f""",
vrep AS (
  SELECT record_id, date, open, close, daily_return, average_daily_return, volume,
    CAST(trunc(avg(volume) OVER ({_VOLUME_WINDOW})) AS BIGINT) AS average_volume,
    CAST(sum(volume) OVER ({_VOLUME_WINDOW}) AS BIGINT) AS sum_volume,
    max(volume) OVER ({_VOLUME_WINDOW}) AS max_volume,
    min(volume) OVER ({_VOLUME_WINDOW}) AS min_volume,
    ticker
  FROM report
),
vol AS (
  SELECT v.*, coalesce(p.Company_description, 'not value') AS Company_description
  FROM vrep v LEFT JOIN company_profiles p ON v.ticker = p.ticker
),
freq AS (
  SELECT record_id, date, open, close, daily_return, average_daily_return, volume, average_volume,
    CAST(trunc(close * CAST(volume AS DOUBLE) - CAST(average_volume AS DOUBLE)) AS BIGINT)
      AS trading_frequency,
    ticker, Company_description
  FROM vol
)
"""

_RUNNING_VOLUME_CTE = TYPED_BARS_CTE + f""",
vrun AS (
  SELECT record_id, ticker, date, volume,
    CAST(trunc(avg(volume) OVER ({_VOLUME_WINDOW})) AS BIGINT) AS average_volume,
    CAST(sum(volume) OVER ({_VOLUME_WINDOW}) AS BIGINT) AS sum_volume,
    max(volume) OVER ({_VOLUME_WINDOW}) AS max_volume,
    min(volume) OVER ({_VOLUME_WINDOW}) AS min_volume
  FROM returns
)
"""

RUNNING_AVG_VOLUME_SQL = "WITH " + _RUNNING_VOLUME_CTE + """
SELECT record_id, ticker, date, volume, average_volume FROM vrun"""
RUNNING_SUM_VOLUME_SQL = "WITH " + _RUNNING_VOLUME_CTE + """
SELECT record_id, ticker, date, volume, sum_volume FROM vrun"""
RUNNING_MAX_VOLUME_SQL = "WITH " + _RUNNING_VOLUME_CTE + """
SELECT record_id, ticker, date, volume, max_volume FROM vrun"""
RUNNING_MIN_VOLUME_SQL = "WITH " + _RUNNING_VOLUME_CTE + """
SELECT record_id, ticker, date, volume, min_volume FROM vrun"""

VOLUME_DAY_REPORT_SQL = "WITH " + VOLUME_DAY_CTE + """
SELECT * FROM vol ORDER BY average_volume DESC NULLS LAST"""

TRADING_FREQUENCY_SQL = "WITH " + VOLUME_DAY_CTE + """
SELECT * FROM freq ORDER BY trading_frequency DESC NULLS LAST"""

TOP_TRADING_FREQUENCY_SQL = "WITH " + VOLUME_DAY_CTE + """
SELECT * FROM freq
ORDER BY trading_frequency DESC NULLS LAST, ticker ASC NULLS FIRST, date ASC NULLS FIRST, record_id
LIMIT 10"""

TOP_VOLUME_DAYS_SQL = "WITH " + VOLUME_DAY_CTE + """
SELECT * FROM vol
ORDER BY average_volume DESC NULLS LAST, ticker ASC NULLS FIRST, date ASC NULLS FIRST, record_id
LIMIT 10"""

TICKER_DESCRIPTION_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT t.ticker, coalesce(p.Company_description, 'not value') AS Company_description
FROM (SELECT DISTINCT ticker FROM bars) t LEFT JOIN company_profiles p ON t.ticker = p.ticker"""

TICKER_SCORECARD_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT s.*, coalesce(p.Company_description, 'not value') AS Company_description
FROM (
  SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
    avg(daily_return) AS avg_daily_return, max(daily_return) AS max_daily_return,
    min(daily_return) AS min_daily_return, avg(open) AS avg_open, avg(close) AS avg_close
  FROM returns GROUP BY ticker) s
LEFT JOIN company_profiles p ON s.ticker = p.ticker
ORDER BY max_daily_return DESC NULLS LAST"""

VOLUME_BY_DATE_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT date, CAST(sum(volume) AS BIGINT) AS sum_volume,
  CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume, avg(daily_return) AS avg_daily_return
FROM returns GROUP BY date ORDER BY avg(volume) DESC NULLS LAST"""

VOLUME_BY_MONTH_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT CAST(month(date) AS INTEGER) AS month, CAST(sum(volume) AS BIGINT) AS sum_volume,
  CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume, avg(daily_return) AS avg_daily_return,
  max(daily_return) AS max_daily_return
FROM returns GROUP BY 1 ORDER BY avg(volume) DESC NULLS LAST"""

BUSIEST_MONTHS_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT CAST(month(date) AS INTEGER) AS month, CAST(sum(volume) AS BIGINT) AS sum_volume,
  CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume, avg(daily_return) AS avg_daily_return,
  max(daily_return) AS max_daily_return
FROM returns GROUP BY 1 ORDER BY avg(volume) DESC NULLS LAST, month ASC NULLS FIRST LIMIT 5"""

VOLUME_BY_QUARTER_TICKER_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT CAST(quarter(date) AS INTEGER) AS quarter, ticker, CAST(sum(volume) AS BIGINT) AS sum_volume,
  CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume, max(volume) AS max_volume,
  min(volume) AS min_volume, avg(daily_return) AS avg_daily_return,
  max(daily_return) AS max_daily_return
FROM returns GROUP BY 1, 2 ORDER BY quarter ASC NULLS FIRST, avg_volume DESC NULLS LAST"""

FREQUENCY_BY_QUARTER_TICKER_SQL = "WITH " + VOLUME_DAY_CTE + """
SELECT CAST(quarter(date) AS INTEGER) AS quarter, ticker,
  CAST(trunc(avg(trading_frequency)) AS BIGINT) AS avg_trading_frequency,
  CAST(sum(trading_frequency) AS BIGINT) AS sum_trading_frequency,
  max(trading_frequency) AS max_trading_frequency, min(trading_frequency) AS min_trading_frequency,
  avg(daily_return) AS avg_daily_return
FROM freq GROUP BY 1, 2 ORDER BY quarter ASC NULLS FIRST, avg_trading_frequency DESC NULLS LAST"""

FREQUENCY_BY_YEAR_TICKER_SQL = "WITH " + VOLUME_DAY_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, ticker,
  CAST(trunc(avg(trading_frequency)) AS BIGINT) AS avg_trading_frequency,
  CAST(sum(trading_frequency) AS BIGINT) AS sum_trading_frequency,
  max(trading_frequency) AS max_trading_frequency, min(trading_frequency) AS min_trading_frequency,
  avg(daily_return) AS avg_daily_return
FROM freq GROUP BY 1, 2 ORDER BY year ASC NULLS FIRST, avg_trading_frequency DESC NULLS LAST"""


def _volume_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.bars(spark, data_dir, DATE_VOLUME_TICKER).select("record_id", "ticker", "date", "volume")


def running_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, truncated running mean volume in volume order."""
    return ops.with_volume_order_stats(_volume_input(spark, data_dir)).select(
        "record_id", "ticker", "date", "volume", "average_volume")


def running_sum_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, volume accumulated from the busiest day down."""
    return ops.with_volume_order_stats(_volume_input(spark, data_dir)).select(
        "record_id", "ticker", "date", "volume", "sum_volume")


def running_max_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, running maximum volume in volume order (the largest)."""
    return with_group_extreme(_volume_input(spark, data_dir), "ticker", "volume", "max_volume", "max")


def running_min_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, running minimum volume in volume order (the row's own; without one, the smallest)."""
    out = with_group_extreme(_volume_input(spark, data_dir), "ticker", "volume", "min_volume", "min")
    return out.withColumn("min_volume", F.coalesce("volume", "min_volume"))


def _volume_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume-day report without descriptions.

    Only the running mean return of the ticker-day report is needed here, so
    the date-order pass for the cumulative return is skipped.
    """
    base = tables.returns(spark, data_dir, DATE_VOLUME_TICKER).select(
        "record_id", "date", "open", "close", "daily_return", "volume", "ticker")
    return ops.with_volume_order_stats(base, others=[(return_ops.return_order(), return_ops.return_stats(("avg",)))],
                                       counted=tables.raw_history(spark, data_dir))


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered volume-day report of a data folder."""
    stats = with_description(_volume_statistics(spark, data_dir), tables.profiles(spark, data_dir))
    return stats.select(*ops.VOLUME_DAY_COLUMNS)


def volume_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with running volume statistics and descriptions, in no order; exports sort them."""
    return volume_report(spark, data_dir)


def trading_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar trading-frequency figure, largest first."""
    return sort_desc(ops.with_trading_frequency(volume_report(spark, data_dir)), "trading_frequency")


def _tie_break():
    return [F.col("ticker").asc_nulls_first(), F.col("date").asc_nulls_first(),
            F.col("record_id").asc_nulls_first()]


def _top_described(spark: SparkSession, data_dir: str, report: DataFrame, measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; only they are looked up."""
    order = [F.col(measure).desc_nulls_last(), *_tie_break()]
    top = return_ops.top_k(report, order, k)
    return with_description(top, tables.profiles(spark, data_dir)).orderBy(*order)


def top_trading_frequency(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stock-days with the largest trading frequency."""
    freq = _volume_statistics(spark, data_dir).withColumn("trading_frequency", ops.trading_frequency_value())
    return _top_described(spark, data_dir, freq, "trading_frequency", k).select(*ops.TRADING_FREQUENCY_COLUMNS)


def top_volume_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` volume-day report rows with the largest running average volume."""
    return _top_described(spark, data_dir, _volume_statistics(spark, data_dir), "average_volume", k).select(*ops.VOLUME_DAY_COLUMNS)


def ticker_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each traded ticker with its company description or the fallback."""
    return ticker_descriptions(tables.bars(spark, data_dir, ("ticker",)), tables.profiles(spark, data_dir))


def ticker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history profile per ticker with its description, best maximum first."""
    card = reports.ticker_scorecard(tables.returns(spark, data_dir, DATE_TICKER))
    return sort_desc(with_description(card, tables.profiles(spark, data_dir)), "max_daily_return")


def volume_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market volume per day, highest mean volume first."""
    out = reports.volume_by_date(tables.returns(spark, data_dir, DATE_VOLUME))
    return sort_desc(out, "_avg_volume_exact").drop("_avg_volume_exact")


def volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market volume per month of the year, highest mean volume first."""
    out = reports.volume_by_month(tables.returns(spark, data_dir, DATE_VOLUME))
    return sort_desc(out, "_avg_volume_exact").drop("_avg_volume_exact")


def busiest_months(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` months of the year with the highest mean volume per bar."""
    out = reports.volume_by_month(tables.returns(spark, data_dir, DATE_VOLUME))
    return return_ops.top_k(out, [F.col("_avg_volume_exact").desc_nulls_last(),
                                  F.col("month").asc_nulls_first()], k).drop("_avg_volume_exact")


def volume_by_quarter_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per quarter of the year and ticker."""
    by_quarter = reports.volume_by_quarter_ticker(tables.returns(spark, data_dir, DATE_VOLUME_TICKER))
    return sort_period_then_measure(by_quarter, "quarter", "avg_volume")


def _frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading frequency of every bar, from volume statistics alone."""
    stats = ops.with_volume_order_stats(tables.returns(spark, data_dir, DATE_VOLUME_TICKER).drop("percentage_rounded"))
    return stats.withColumn("trading_frequency", ops.trading_frequency_value())


def frequency_by_quarter_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading-frequency statistics per quarter of the year and ticker."""
    freq = _frequencies(spark, data_dir)
    return sort_period_then_measure(reports.frequency_by_period_ticker(freq, "quarter"),
                                    "quarter", "avg_trading_frequency")


def frequency_by_year_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading-frequency statistics per calendar year and ticker."""
    freq = _frequencies(spark, data_dir)
    return sort_period_then_measure(reports.frequency_by_period_ticker(freq, "year"),
                                    "year", "avg_trading_frequency")


# Typed bars keeping the listing venue, in DuckDB.
_VENUE_BARS_CTE = TYPED_BARS_CTE.replace("    ticker\n  FROM raw_once",
                                         "    ticker, exchange\n  FROM raw_once")

VENUE_MONTHLY_VOLUME_SQL = "WITH " + _VENUE_BARS_CTE + """
SELECT exchange, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_bars,
  CAST(sum(volume) AS BIGINT) AS sum_volume, avg(daily_return) AS avg_daily_return
FROM returns GROUP BY 1, 2"""


def venue_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading activity per listing venue and calendar month: bar count, total
    volume and mean return. A venue that lists a large share of all bars is
    combined inside each task before the shuffle (partial aggregation)."""
    typed = typed_bars(tables.raw_history(spark, data_dir), keep=("exchange",),
                       columns=("date", "open", "close", "volume"))
    return with_daily_return(typed).groupBy(
        "exchange", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_bars"), total_long("volume").alias("sum_volume"),
        F.avg("daily_return").alias("avg_daily_return"))


VENUE_LEADERS_SQL = "WITH " + _VENUE_BARS_CTE + """,
monthly AS (
  SELECT exchange, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_bars,
    CAST(sum(volume) AS BIGINT) AS sum_volume
  FROM returns GROUP BY 1, 2
)
SELECT month, rank, exchange, sum_volume, n_bars FROM (
  SELECT *, row_number() OVER (PARTITION BY month
                               ORDER BY sum_volume DESC NULLS LAST, exchange ASC NULLS FIRST) AS rank
  FROM monthly)
WHERE rank <= 3"""


def venue_leaders(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest listing venues of each calendar month by total volume
    (ties by venue name, NULL venue first).

    The bars are aggregated to one row per venue and month first, so the
    ranking window only sees a table of venues times months.
    """
    monthly = venue_monthly_volume(spark, data_dir).select(
        "exchange", "month", "n_bars", "sum_volume")
    by_month = Window.partitionBy("month").orderBy(
        F.col("sum_volume").desc_nulls_last(), F.col("exchange").asc_nulls_first())
    ranked = monthly.withColumn("rank", F.row_number().over(by_month))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("long").alias("rank"), "exchange", "sum_volume", "n_bars")


HALT_RUNS_SQL = "WITH " + TYPED_BARS_CTE + """,
seq AS (
  SELECT ticker, date, volume,
    row_number() OVER (PARTITION BY ticker ORDER BY date, record_id) AS n_all,
    count(CASE WHEN volume = 0 THEN 1 END) OVER (PARTITION BY ticker ORDER BY date, record_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS n_halted
  FROM bars WHERE ticker IS NOT NULL AND date IS NOT NULL
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars
FROM seq WHERE volume = 0 GROUP BY ticker, n_all - n_halted"""


def halt_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading halts: each maximal run of consecutive zero-volume bars of a
    ticker (in date order, restated records included), with its first and last
    date and its length.

    Runs are islands: along a ticker's bars, "bars so far" minus "halted bars so
    far" stays constant inside a run. Both counts come from the skew-safe
    running scan, so a ticker with a very long history is spread over many
    tasks; the runs are then a partial aggregate.
    """
    bars = (tables.bars(spark, data_dir, DATE_VOLUME_TICKER)
            .where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
            .withColumn("_one", F.lit(1))
            .withColumn("_halted", F.when(F.col("volume") == 0, F.lit(1))))
    order = [F.col("date").asc(), F.col("record_id").asc()]
    counted = running_aggregates(bars, "ticker", order, [
        RunningAgg("_n_all", "count", "_one"), RunningAgg("_n_halted", "count", "_halted")])
    halted = counted.where(F.col("volume") == 0)
    return halted.groupBy("ticker", (F.col("_n_all") - F.col("_n_halted")).alias("_run")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars")).drop("_run")


HALT_IMPACT_SQL = "WITH " + TYPED_BARS_CTE + """,
seq AS (
  SELECT ticker, volume, daily_return,
    row_number() OVER (PARTITION BY ticker ORDER BY date, record_id) AS pos,
    count(CASE WHEN volume = 0 THEN 1 END) OVER (PARTITION BY ticker ORDER BY date, record_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS n_halted
  FROM returns WHERE ticker IS NOT NULL AND date IS NOT NULL
),
runs AS (SELECT ticker, max(pos) AS end_pos FROM seq WHERE volume = 0 GROUP BY ticker, pos - n_halted),
after AS (SELECT s.ticker, s.daily_return FROM runs r JOIN seq s
          ON s.ticker = r.ticker AND s.pos = r.end_pos + 1),
overall AS (SELECT ticker, avg(daily_return) AS avg_return_overall FROM seq GROUP BY ticker)
SELECT a.ticker, count(*) AS n_resumptions, avg(a.daily_return) AS avg_return_after_halt,
  any_value(o.avg_return_overall) AS avg_return_overall,
  avg(a.daily_return) - any_value(o.avg_return_overall) AS return_gap
FROM after a JOIN overall o ON a.ticker = o.ticker GROUP BY a.ticker"""


def halt_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How trading resumes after halts: per ticker, the number of bars that
    directly follow a run of zero-volume bars, their mean return, the
    ticker's overall mean return and the gap between the two.

    Bar positions come from the skew-safe running scan. Each run's end
    position plus one is joined back to the bar at that position: an
    equi-join on (ticker, position), where every key is unique on both sides.
    """
    bars = (tables.returns(spark, data_dir, DATE_VOLUME_TICKER)
            .where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
            .withColumn("_one", F.lit(1))
            .withColumn("_halted", F.when(F.col("volume") == 0, F.lit(1))))
    order = [F.col("date").asc(), F.col("record_id").asc()]
    counted = materialize(running_aggregates(bars, "ticker", order, [
        RunningAgg("_pos", "count", "_one"), RunningAgg("_n_halted", "count", "_halted")]))
    runs = (counted.where(F.col("volume") == 0)
            .groupBy("ticker", (F.col("_pos") - F.col("_n_halted")).alias("_run"))
            .agg((F.max("_pos") + 1).alias("_pos")))
    after = runs.select("ticker", "_pos").join(
        counted.select("ticker", "_pos", "daily_return"), ["ticker", "_pos"])
    overall = counted.groupBy("ticker").agg(F.avg("daily_return").alias("avg_return_overall"))
    per_ticker = after.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_resumptions"),
        F.avg("daily_return").alias("avg_return_after_halt"))
    return per_ticker.join(overall, "ticker").select(
        "ticker", "n_resumptions", "avg_return_after_halt", "avg_return_overall",
        (F.col("avg_return_after_halt") - F.col("avg_return_overall")).alias("return_gap"))


VOLUME_REPORT_MEASURES = ("open", "close", "daily_return", "average_daily_return", "volume",
                          "average_volume", "sum_volume", "max_volume", "min_volume")
FREQUENCY_MEASURES = ("open", "close", "daily_return", "average_daily_return", "volume",
                      "average_volume", "trading_frequency")


def volume_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the measures of the volume-day and the trading-frequency report, from one pass over the bars.

    Both reports have the same rows, so a measure that stands in both is profiled once.
    """
    stats = _volume_statistics(spark, data_dir).withColumn("trading_frequency", ops.trading_frequency_value())
    profile = reports.summary_stats(stats, list(dict.fromkeys(VOLUME_REPORT_MEASURES + FREQUENCY_MEASURES)))
    names = [F.when(F.col("column").isin(*columns), F.lit(name))
             for name, columns in (("volume_day_report", VOLUME_REPORT_MEASURES), ("trading_frequency", FREQUENCY_MEASURES))]
    return profile.select(F.explode(F.array_compact(F.array(*names))).alias("report"), "*")
