"""Risk, forecast and momentum reports over the clean bars of a data folder.

Each query takes ``(spark, data_dir)``. The SQL beside a query states its result
in DuckDB's dialect over the folder's tables.
"""

from __future__ import annotations

import dataclasses
import datetime
import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import calendar, correlation, grouped_regression, models, signals
from barwise.plans import tables
from barwise.plans.history import CLEAN_BARS_CTE, clean_bars, clean_closes
from barwise.session import stored

FORECAST_SETTINGS = models.FitSettings(max_iter=10, reg_param=0.3, elastic_net_param=0.8)

TICKER_RISK_REPORT_SQL = "WITH " + CLEAN_BARS_CTE + """,
steps AS (
  SELECT ticker, date, (close - lag(close) OVER w) / lag(close) OVER w * 100 AS r,
    (max(close) OVER w - close) / max(close) OVER w * 100 AS fall
  FROM clean WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
market AS (SELECT date, avg(r) AS m FROM steps GROUP BY date),
stats AS (
  SELECT ticker, count(r) AS n_returns, stddev_samp(r) AS volatility, max(fall) AS max_drawdown,
    CASE WHEN max(m) FILTER (r IS NOT NULL) > min(m) FILTER (r IS NOT NULL)
         THEN covar_samp(r, m) / var_samp(m) FILTER (r IS NOT NULL) END AS beta
  FROM steps JOIN market USING (date) GROUP BY ticker
)
SELECT ticker, coalesce(n_returns, 0) AS n_returns, volatility, beta, max_drawdown
FROM (SELECT DISTINCT ticker FROM clean) LEFT JOIN stats USING (ticker)"""


def ticker_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, sensitivity to the market and worst loss from a peak of every ticker."""
    return signals.ticker_risk(clean_bars(spark, data_dir))


def return_forecast(spark: SparkSession, data_dir: str, cutoff: datetime.date = datetime.date(2024, 10, 1),
                    out_dir: str | None = None) -> DataFrame:
    """A forecast of each ticker's next return from what is known on the day.

    The regression is fitted on returns before ``cutoff`` and tested on later ones. Writes the scored rows
    and the RMSE and R^2 of each split to ``out_dir`` (see ``ModelRun.publish``). Without any
    return before ``cutoff`` there is nothing to learn from, and the forecast is 0.
    """
    return _forecast(stored(signals.forecast_rows(clean_bars(spark, data_dir), cutoff), "forecast-rows"), FORECAST_SETTINGS, out_dir)


def _forecast(rows: DataFrame, settings: models.FitSettings, out_dir: str | None) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    columns = ["ticker", "date", "target_date", "split", "label", "prediction"]
    if train.isEmpty():
        return rows.withColumn("prediction", F.lit(0.0)).select(columns)
    model = models.vector_pipeline(signals.FORECAST_FEATURES, "label", settings).fit(train)
    scored = model.transform(rows).select(columns)
    return models.ModelRun(model, scored, models.error_metrics(scored, ["split"])).publish(out_dir)


def forecast_tuning(spark: SparkSession, data_dir: str, years: Sequence[int] = range(2020, 2025),
                    cutoff: datetime.date = datetime.date(2024, 10, 1), out_dir: str | None = None) -> DataFrame:
    """The error of the return forecast for several penalties, each tested on years after those that it was fitted on.

    One row per setting and year with rows before it and in it. The setting with the lowest error over all years is ``chosen``; the
    forecast is then fitted with it on all returns before ``cutoff`` and written to ``out_dir``, with its error on later ones.
    """
    rows = stored(signals.forecast_rows(clean_bars(spark, data_dir), cutoff), "forecast-rows")
    train = rows.where(F.col("split") == "train").withColumn("year", F.year("target_date"))
    columns = [*signals.FORECAST_FEATURES, "label"]
    _, means, deviations = grouped_regression.column_units(train, columns)
    # One small matrix for each year. Those of the years before add up to all that a fit needs to know.
    sums = {row.year: grouped_regression.full_matrix(row.moments, len(columns) + 1)
            for row in grouped_regression.group_moments(train, "year", columns, means, deviations).collect()}
    found = []
    for year in years:
        before = sum(matrix for other, matrix in sums.items() if other < year)
        if year not in sums or not np.any(before):
            continue
        for reg_param, elastic_net_param in itertools.product((0.1, 0.3), (0.1, 0.6, 0.8)):
            settings = dataclasses.replace(FORECAST_SETTINGS, reg_param=reg_param, elastic_net_param=elastic_net_param)
            intercept, weights = grouped_regression.fit_moments(before, settings, means, deviations)
            found.append((reg_param, elastic_net_param, year, round(before[0, 0]), intercept, weights))
    fits = spark.createDataFrame(found, "reg_param double, elastic_net_param double, year int, n_train long, intercept double, weights array<double>")
    prediction = sum((F.get("weights", F.lit(i)) * F.col(name) for i, name in enumerate(signals.FORECAST_FEATURES)), F.col("intercept"))
    # A row for each setting and year, so it fits every executor, and all fits are tested in one pass.
    tested = stored(train.join(F.broadcast(fits), "year").groupBy("reg_param", "elastic_net_param", "year", "n_train").agg(
        F.count(F.lit(1)).alias("n_validation"), F.sum((F.col("label") - prediction)**2).alias("squares")), "forecast-errors")
    best = tested.groupBy("reg_param", "elastic_net_param").agg(F.sum("squares").alias("squares")).orderBy("squares", "reg_param", "elastic_net_param").first()
    chosen = F.lit(False)
    if best is not None:
        chosen = (F.col("reg_param") == best.reg_param) & (F.col("elastic_net_param") == best.elastic_net_param)
        _forecast(rows, dataclasses.replace(FORECAST_SETTINGS, reg_param=best.reg_param, elastic_net_param=best.elastic_net_param), out_dir)
    return tested.select("reg_param", "elastic_net_param", "year", "n_train", "n_validation",
                         F.sqrt(F.col("squares") / F.col("n_validation")).alias("rmse"), chosen.alias("chosen"))


MOMENTUM_BACKTEST_SQL = "WITH " + CLEAN_BARS_CTE + """,
monthly AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close FROM clean GROUP BY ALL),
priced AS (SELECT * FROM monthly WHERE close > 0),
ranked AS (
  SELECT months.month, n.close / l.close * 100 - 100 AS change,
    row_number() OVER (PARTITION BY months.month ORDER BY l.close / e.close, l.ticker) AS r, count(*) OVER (PARTITION BY months.month) AS n
  FROM (SELECT DISTINCT month FROM monthly) months
  JOIN priced l ON l.month = months.month - INTERVAL 1 MONTH
  JOIN priced e ON e.ticker = l.ticker AND e.month = months.month - INTERVAL 7 MONTH
  LEFT JOIN priced n ON n.ticker = l.ticker AND n.month = months.month
),
buckets AS (
  SELECT month, CAST(10 * (r - 1) // n + 1 AS INTEGER) AS bucket, count(*) AS n_tickers, avg(change) AS avg_return FROM ranked GROUP BY ALL
)
SELECT *, coalesce(product(1 + avg_return / 100) OVER (PARTITION BY bucket ORDER BY month), 1) AS growth FROM buckets"""


def momentum_backtest(spark: SparkSession, data_dir: str, lookback: int = 6) -> DataFrame:
    """What ten groups of stocks, formed each month by past return, earned in that month and since the start."""
    return signals.momentum_buckets(calendar.monthly_bars(clean_bars(spark, data_dir)), lookback)


CORRELATED_STOCKS_SQL = "WITH " + CLEAN_BARS_CTE + """,
steps AS (
  SELECT ticker, date, (close - lag(close) OVER w) / lag(close) OVER w * 100 AS r
  FROM clean WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, count(*) AS n_days,
    CASE WHEN max(a.r) > min(a.r) AND max(b.r) > min(b.r) THEN covar_pop(a.r, b.r) / (stddev_pop(a.r) * stddev_pop(b.r)) END AS correlation
  FROM steps a JOIN steps b ON a.date = b.date AND a.ticker <> b.ticker
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY ALL HAVING count(*) >= 120
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS INTEGER) AS rank, peer, n_days, correlation
FROM pairs WHERE correlation IS NOT NULL QUALIFY rank <= 5"""


def correlated_stocks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The stocks whose returns move most closely with each stock's own, so that they carry the same risk."""
    return correlation.correlated_tickers(signals.close_returns(clean_closes(spark, data_dir)), k)


def portfolio_loss_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much an equally weighted portfolio of each sector could lose within 20 trading days, by simulation."""
    returns = signals.close_returns(clean_bars(spark, data_dir)).select("ticker", "date", "close_return")
    return signals.portfolio_losses(returns, tables.profiles(spark, data_dir))
