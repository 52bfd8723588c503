"""Regression workflows over a data folder.

Return models learn ``daily_return`` from the ticker-day report. Price
models learn ``open`` from the same day's typed bar. Each workflow fits,
scores every row and reports RMSE and R^2. :func:`model_comparison` puts all
seven side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import models as ml
from barwise.operators import returns as return_ops
from barwise.plans import tables
from barwise.plans.tables import DATE_VOLUME_TICKER
from barwise.plans.bars import TYPED_BARS_CTE
from barwise.session import stored

ASSEMBLE_FEATURES_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT record_id, date, ticker, [high, low, close] AS features, open AS label
FROM bars WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""

SCALE_FEATURES_SQL = "WITH " + TYPED_BARS_CTE + """,
rows AS (SELECT * FROM bars
         WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL),
dev AS (SELECT stddev_samp(high) AS sh, stddev_samp(low) AS sl, stddev_samp(close) AS sc FROM rows)
SELECT record_id,
  [CASE WHEN coalesce(sh, 0) = 0 THEN 0.0 ELSE high / sh END,
   CASE WHEN coalesce(sl, 0) = 0 THEN 0.0 ELSE low / sl END,
   CASE WHEN coalesce(sc, 0) = 0 THEN 0.0 ELSE close / sc END] AS features,
  [high, low, close] AS old_features, open AS label
FROM rows, dev"""

_ONE_FEATURE_CTE = TYPED_BARS_CTE + """,
rows AS (SELECT open, close, record_id FROM bars WHERE open IS NOT NULL AND close IS NOT NULL),
m AS (SELECT count(*) AS n, avg(close) AS mx, avg(open) AS my, stddev_pop(close) AS sx,
             stddev_pop(open) AS sy, corr(close, open) AS rho FROM rows),
coef AS (
  SELECT n, CASE WHEN sx > 0 AND sy > 0 THEN
      sign(rho) * greatest(abs(rho) - 0.1 * 0.1 / sy, 0) / (1 + 0.1 * (1 - 0.1) / sy) * sy / sx
    ELSE 0.0 END AS slope, mx, my FROM m
),
fit AS (SELECT n, slope, my - slope * mx AS intercept FROM coef)
"""

ELASTIC_NET_ONE_FEATURE_SQL = "WITH " + _ONE_FEATURE_CTE + """
SELECT any_value(fit.n) AS n, any_value(slope) AS slope, any_value(intercept) AS intercept,
  sqrt(avg(power(open - (intercept + slope * close), 2))) AS rmse,
  CASE WHEN var_pop(open) > 0 THEN
    1 - sum(power(open - (intercept + slope * close), 2)) / (var_pop(open) * count(*)) END AS r2
FROM rows, fit"""

ONE_FEATURE_RESIDUALS_SQL = "WITH " + _ONE_FEATURE_CTE + """
SELECT record_id, open AS label, intercept + slope * close AS prediction,
  open - (intercept + slope * close) AS residual,
  CAST(round(CAST(CAST(intercept + slope * close AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
    AS prediction_round
FROM rows, fit"""

RETURN_FORMULA = ml.formula("daily_return", ml.RETURN_NUMERIC, ml.RETURN_CROSSED)
PRICE_FORMULA = ml.formula("open", ml.PRICE_NUMERIC, ml.PRICE_CROSSED)


# ---- model rows -------------------------------------------------------------

def return_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-day report rows with every return-model input present."""
    report = return_ops.ticker_day_report(tables.returns(spark, data_dir, DATE_VOLUME_TICKER), counted=tables.raw_history(spark, data_dir))
    cols = ["daily_return", *ml.RETURN_NUMERIC, "ticker"]
    return ml.complete_rows(report, cols).select("record_id", "date", *cols)


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars with every price-model input present."""
    bars = tables.bars(spark, data_dir)
    cols = ["open", *ml.PRICE_NUMERIC, "ticker"]
    return ml.complete_rows(bars, cols).select("record_id", "date", *cols)


# ---- features ---------------------------------------------------------------

def _encoded(rows: DataFrame, formula_text: str) -> DataFrame:
    stage = ml.formula_stage(formula_text)
    # The encoder reads the rows several times.
    rows = stored(rows, "feature-rows")
    encoded = stage.fit(rows).transform(rows)
    return encoded.select("record_id", "date", "ticker", "features", "label")


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return model's label and features (ticker indicators and ticker
    interactions).

    The vector stays an MLlib sparse vector: its width grows with the number
    of tickers (four slots per ticker), while each row fills only a few.
    """
    return _encoded(return_rows(spark, data_dir), RETURN_FORMULA)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price model's label and features, as a sparse vector."""
    return _encoded(price_rows(spark, data_dir), PRICE_FORMULA)


def assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with ``features`` = [high, low, close] (vector) and ``label`` = open."""
    return ml.assemble(tables.bars(spark, data_dir)).select(
        "record_id", "date", "ticker", "features", "label")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """[high, low, close] as an array with the opening price as label."""
    return assembled(spark, data_dir).select(
        "record_id", "date", "ticker", ml.as_array("features").alias("features"), "label")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled features divided by their sample deviations, unscaled kept."""
    rows = assembled(spark, data_dir).withColumnRenamed("features", "old_features")
    scaled = ml.scaler_stage().fit(rows).transform(rows)
    return scaled.select("record_id", ml.as_array("features").alias("features"),
                         ml.as_array("old_features").alias("old_features"), "label")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 2020) -> DataFrame:
    """Every assembled row tagged 'train' (about 70%) or 'test'."""
    return ml.split_rows(assembled(spark, data_dir).select("record_id"), (0.7, 0.3), seed)


# ---- one-feature fit ----------------------------------------------------------

def elastic_net_one_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening price on closing price alone: n, slope, intercept, RMSE, R^2."""
    s = ml.PRICE_SETTINGS
    return ml.one_feature_fit(tables.bars(spark, data_dir, ("open", "close")), "close", "open", s.reg_param,
                              s.elastic_net_param)


def one_feature_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row predictions and residuals of the one-feature fit."""
    s = ml.PRICE_SETTINGS
    bars = tables.bars(spark, data_dir, ("open", "close"))
    _, slope, intercept = ml.one_feature_coefficients(bars, "close", "open", s.reg_param,
                                                      s.elastic_net_param)
    scored = ml.one_feature_predictions(bars, "close", "open", slope or 0.0, intercept or 0.0)
    return ml.with_rounded_prediction(ml.with_residuals(scored)).select(
        "record_id", "label", "prediction", "residual", "prediction_round")


# ---- workflows ------------------------------------------------------------------

def return_model_run(rows: DataFrame, scaled: bool = False) -> ml.ModelRun:
    return ml.fit_and_score(rows, ml.formula_pipeline("daily_return", ml.RETURN_NUMERIC, ml.RETURN_CROSSED, ml.RETURN_SETTINGS, scaled))


def return_holdout_run(rows: DataFrame, seed: int = 2020) -> ml.ModelRun:
    return ml.fit_holdout(rows, "daily_return", ml.RETURN_NUMERIC, ml.RETURN_CROSSED, ml.RETURN_SETTINGS, seed)


def price_model_run(rows: DataFrame, scaled: bool = False) -> ml.ModelRun:
    return ml.fit_and_score(rows, ml.formula_pipeline("open", ml.PRICE_NUMERIC, ml.PRICE_CROSSED, ml.PRICE_SETTINGS, scaled))


def price_holdout_run(rows: DataFrame, seed: int = 2020) -> ml.ModelRun:
    return ml.fit_holdout(rows, "open", ml.PRICE_NUMERIC, ml.PRICE_CROSSED, ml.PRICE_SETTINGS, seed)


def price_vector_run(bars: DataFrame) -> ml.ModelRun:
    rows = ml.complete_rows(bars, ["open", "high", "low", "close"])
    rows = ml.with_label(rows, "open").select("record_id", "date", "ticker", "high", "low",
                                              "close", "label")
    pipeline = ml.vector_pipeline(["high", "low", "close"], "open", ml.VECTOR_SETTINGS)
    return ml.fit_and_score(rows, pipeline, keys=("record_id", "date", "ticker", "features"))


# Each workflow writes its scored rows, with residuals, and its RMSE and R^2 to
# ``out_dir`` (see ModelRun.publish) and returns the scored rows.

def return_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return regression fitted and scored on all rows."""
    return return_model_run(return_rows(spark, data_dir)).publish(out_dir)


def return_model_scaled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return regression on scaled features, scored by the scaled model."""
    return return_model_run(return_rows(spark, data_dir), scaled=True).publish(out_dir)


def return_model_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return regression fitted on a seeded 70% split, both splits scored."""
    return return_holdout_run(return_rows(spark, data_dir)).publish(out_dir)


def price_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening-price regression fitted and scored on all bars."""
    return price_model_run(price_rows(spark, data_dir)).publish(out_dir)


def price_model_scaled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening-price regression on scaled features."""
    return price_model_run(price_rows(spark, data_dir), scaled=True).publish(out_dir)


def price_model_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening-price regression fitted on a seeded 70% split, both splits scored."""
    return price_holdout_run(price_rows(spark, data_dir)).publish(out_dir)


def price_model_vector(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening price on [high, low, close] with predictions rounded to cents."""
    scored = price_vector_run(tables.bars(spark, data_dir)).publish(out_dir)
    return ml.with_rounded_prediction(scored).select(
        "record_id", "date", "ticker", ml.as_array("features").alias("features"), "label",
        "prediction", "prediction_round")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R^2 of all seven workflows, per split. The input rows are built once."""
    returns, prices = stored(return_rows(spark, data_dir), "return-rows"), stored(price_rows(spark, data_dir), "price-rows")
    runs = {
        "return_model": return_model_run(returns),
        "return_model_scaled": return_model_run(returns, scaled=True),
        "return_model_holdout": return_holdout_run(returns),
        "price_model": price_model_run(prices),
        "price_model_scaled": price_model_run(prices, scaled=True),
        "price_model_holdout": price_holdout_run(prices),
        "price_model_vector": price_vector_run(tables.bars(spark, data_dir)),
    }
    parts = [run.metrics.select(F.lit(name).alias("model"), "split",
                                F.col("n_rows").cast("long").alias("n_rows"), "rmse", "r2")
             for name, run in runs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
