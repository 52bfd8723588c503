"""Elastic-net regressions of returns and opening prices on Spark MLlib.

Feature stages, fitting, scoring and metrics are separate functions that a
workflow chains. All heavy work is distributed: models with terms for every ticker
are fitted by ``grouped_regression``, whose driver side does not grow with the tickers,
``LinearRegression`` runs tree-aggregated passes, and the metrics are DataFrame
aggregates, so rows are never collected.

These regressions are fits, not forecasts. The return model's features include
the running minimum of returns, which equals the label on every row, and the
price models use the same day's high, low and close.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.numeric import round_half_up
from barwise.operators.grouped_regression import FitSettings, GroupedModel, GroupedRegression
from barwise.session import scratch_path, stored

RETURN_NUMERIC = ("open", "close", "average_daily_return", "max_daily_return",
                  "min_daily_return", "daily_return_CumSal", "volume")
RETURN_CROSSED = ("average_daily_return", "max_daily_return", "min_daily_return")
PRICE_NUMERIC = ("high", "low", "close", "volume")
PRICE_CROSSED = ("high", "low", "close")


RETURN_SETTINGS = FitSettings(10, 0.3, 0.8)
PRICE_SETTINGS = FitSettings(10, 0.1, 0.1)
VECTOR_SETTINGS = FitSettings(6, 0.1, 0.6)


def formula(label: str, numeric: Sequence[str], crossed: Sequence[str], group: str = "ticker") -> str:
    """An R-style formula: numeric terms, the group as indicators, and the
    group crossed with each ``crossed`` term."""
    terms = [*numeric, group, *[f"{group}:{c}" for c in crossed]]
    return f"{label} ~ " + " + ".join(terms)


def as_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the named columns to text so a formula one-hot encodes them.

    Numbers are kept numeric by default. Encoding a column such as ``volume``
    or ``date`` by level gives one feature per distinct value, so the width
    grows with the data. Use it only where that is wanted.
    """
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every named column is present; a missing feature or label
    cannot enter a fit."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def formula_stage(text: str, features_col: str = "features") -> RFormula:
    """Encode a formula. Strings become indicators: most frequent level first,
    ties alphabetical, and the last level dropped (it is the all-zero case).
    Levels must have been seen in fitting."""
    return RFormula(formula=text, featuresCol=features_col, labelCol="label",
                    stringIndexerOrderType="frequencyDesc")


def scaler_stage(input_col: str = "old_features", output_col: str = "features") -> StandardScaler:
    """Divide each feature by its sample standard deviation, without centring
    (a feature with deviation 0 becomes 0)."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True)


def regression_stage(settings: FitSettings) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                            maxIter=settings.max_iter, regParam=settings.reg_param,
                            elasticNetParam=settings.elastic_net_param, fitIntercept=True)


def formula_pipeline(label: str, numeric: Sequence[str], crossed: Sequence[str], settings: FitSettings,
                     scaled: bool = False, group: str = "ticker") -> GroupedRegression:
    """The elastic-net fit of :func:`formula`'s features, scaled first if wanted."""
    return GroupedRegression(label, list(numeric), list(crossed), settings, group, scaled)


def vector_pipeline(inputs: Sequence[str], label: str, settings: FitSettings) -> Pipeline:
    """Plain numeric features packed into one vector, then the fit."""
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return Pipeline(stages=[assembler, regression_stage(settings)])


def with_label(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def assemble(df: DataFrame, inputs: Sequence[str] = ("high", "low", "close"),
             label: str = "open") -> DataFrame:
    """Pack ``inputs`` into ``features`` (as a vector) and copy ``label``."""
    rows = complete_rows(df, [*inputs, label])
    vec = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows)
    return with_label(vec, label)


def split_rows(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 2020,
               names: Sequence[str] = ("train", "test"), key: str = "record_id") -> DataFrame:
    """Tag every row with a random split name; each row is in exactly one.

    The draw is a hash of ``key`` and ``seed``, so membership depends on the
    row alone and not on partitions, file layout or row order.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    choice = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        choice = F.when(u < F.lit(edge), F.lit(name)).otherwise(choice)
    return df.withColumn("split", choice)


def error_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count, RMSE and R^2 of ``prediction`` against ``label``, per group.

    R^2 is 1 - SSE/SST, with SST about the group's own mean label; NULL when
    SST is 0. One aggregation pass with a partial step per task.
    """
    err = F.col("label") - F.col("prediction")
    stats = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(err * err).alias("_sse"),
        F.var_pop("label").alias("_var"))
    sst = F.col("_var") * F.col("n_rows")
    return stats.select(
        *by, "n_rows", F.sqrt(F.col("_sse") / F.col("n_rows")).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


@dataclass
class ModelRun:
    """A fitted workflow: its model, the scored rows and their metrics."""

    model: PipelineModel | GroupedModel
    scored: DataFrame
    metrics: DataFrame

    def publish(self, out_dir: str | None = None) -> DataFrame:
        """Write the scored rows with their residuals, and the metrics, and return the scored rows.

        They go to the tables ``scored`` and ``metrics`` of ``out_dir``, by default a
        fresh folder on the session's shared storage.
        """
        folder = out_dir or scratch_path(self.scored.sparkSession, "model-run")
        with_residuals(self.scored).write.mode("overwrite").parquet(f"{folder}/scored")
        written = self.scored.sparkSession.read.parquet(f"{folder}/scored")
        by = [c for c in ("split",) if c in written.columns]
        metrics = error_metrics(written, by)
        metrics = metrics if by else metrics.withColumn("split", F.lit("all"))
        metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
        return written.drop("residual")


def fit_and_score(rows: DataFrame, pipeline: Pipeline | GroupedRegression,
                  keys: Sequence[str] = ("record_id", "date", "ticker")) -> ModelRun:
    """Fit on all rows and score them."""
    rows = stored(rows, "model-rows")
    model = pipeline.fit(rows)
    scored = model.transform(rows)
    out = scored.select(*keys, "label", "prediction")
    return ModelRun(model, out, error_metrics(out).withColumn("split", F.lit("all")))


def fit_holdout(rows: DataFrame, label: str, numeric: Sequence[str], crossed: Sequence[str],
                settings: FitSettings, seed: int = 2020, weights: Sequence[float] = (0.7, 0.3),
                keys: Sequence[str] = ("record_id", "date", "ticker"),
                group: str = "ticker") -> ModelRun:
    """Fit on the training split only and score both splits.

    Indicator levels come from the training rows. A ``group`` value seen only
    in test rows has no indicator and no interaction: the numeric terms alone score it.
    """
    tagged = stored(split_rows(rows, weights, seed), "model-rows")
    model = formula_pipeline(label, numeric, crossed, settings, group=group).fit(tagged.where(F.col("split") == "train"))
    out = model.transform(tagged).select(*keys, "split", "label", "prediction")
    return ModelRun(model, out, error_metrics(out, ["split"]))


def with_rounded_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction_round``: the prediction to 2 decimals, halves away from zero."""
    return scored.withColumn("prediction_round", round_half_up("prediction", 2))


def with_residuals(scored: DataFrame) -> DataFrame:
    """Add ``residual`` = label - prediction, beside the row keys."""
    return scored.withColumn("residual", F.col("label") - F.col("prediction"))


def as_array(col: str):
    return vector_to_array(F.col(col), "float64")


def one_feature_coefficients(df: DataFrame, x: str, y: str, reg_param: float,
                             elastic_net_param: float) -> tuple[int, float, float]:
    """Exact elastic-net solution with one feature and an intercept.

    With the feature and label standardised internally, the solution has a
    closed form, computed from one pass of moments:
    ``slope = sign(rho) * max(|rho| - l*a/sy, 0) / (1 + l*(1-a)/sy) * sy/sx``
    and ``intercept = mean(y) - slope * mean(x)``, where ``rho`` is the
    correlation and ``sx``, ``sy`` are population standard deviations. The
    slope is 0 when either deviation is 0. Returns (n, slope, intercept); only
    these three numbers reach the driver.
    """
    rows = complete_rows(df, [x, y])
    m = rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
        F.corr(x, y).alias("rho")).first()
    n = int(m.n)
    if n == 0:
        return 0, None, None
    sx, sy, rho = m.sx or 0.0, m.sy or 0.0, m.rho
    if sx > 0 and sy > 0 and rho is not None:
        lam, alpha = float(reg_param), float(elastic_net_param)
        shrunk = max(abs(rho) - lam * alpha / sy, 0.0) / (1.0 + lam * (1.0 - alpha) / sy)
        slope = (1.0 if rho > 0 else -1.0 if rho < 0 else 0.0) * shrunk * sy / sx
    else:
        slope = 0.0
    return n, slope, m.my - slope * m.mx


def one_feature_predictions(df: DataFrame, x: str, y: str, slope: float, intercept: float) -> DataFrame:
    """Rows with both values, with ``label`` = y and ``prediction`` =
    intercept + slope * x."""
    rows = complete_rows(df, [x, y])
    return with_label(rows, y).withColumn(
        "prediction", F.lit(intercept) + F.lit(slope) * F.col(x))


def one_feature_fit(df: DataFrame, x: str, y: str, reg_param: float,
                    elastic_net_param: float) -> DataFrame:
    """One row: n, slope, intercept, and RMSE and R^2 on the same rows (taken
    from the actual residuals in a second pass)."""
    spark = df.sparkSession
    n, slope, intercept = one_feature_coefficients(df, x, y, reg_param, elastic_net_param)
    schema = "n long, slope double, intercept double, rmse double, r2 double"
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None)], schema)
    metrics = error_metrics(one_feature_predictions(df, x, y, slope, intercept))
    return metrics.select(F.col("n_rows").cast("long").alias("n"), F.lit(slope).alias("slope"),
                          F.lit(intercept).alias("intercept"), "rmse", "r2")
