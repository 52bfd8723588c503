import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from barwise.operators import models as ml
from barwise.plans import models, tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def mean_label_rmse(pdf):
    return float(np.sqrt(np.mean((pdf["label"] - pdf["label"].mean()) ** 2)))


def test_price_model_beats_the_mean_and_scaling_keeps_the_fit(spark, folder):
    plain = models.price_model(spark, folder).toPandas().sort_values("record_id")
    scaled = models.price_model_scaled(spark, folder).toPandas().sort_values("record_id")
    rmse = float(np.sqrt(np.mean((plain["label"] - plain["prediction"]) ** 2)))
    assert rmse <= mean_label_rmse(plain)
    assert np.allclose(plain["prediction"].values, scaled["prediction"].values, rtol=1e-3, atol=1e-2)
    assert len(plain) == plain["record_id"].nunique()


def test_return_model_beats_the_mean(spark, folder):
    pdf = models.return_model(spark, folder).toPandas()
    rmse = float(np.sqrt(np.mean((pdf["label"] - pdf["prediction"]) ** 2)))
    assert rmse <= mean_label_rmse(pdf)


def test_holdout_split_is_complete_disjoint_and_near_70_percent(spark, folder):
    pdf = models.price_model_holdout(spark, folder).toPandas()
    n = len(pdf)
    assert pdf["record_id"].nunique() == n
    share = (pdf["split"] == "train").mean()
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n) + 1 / n
    train = pdf[pdf["split"] == "train"]
    assert float(np.sqrt(np.mean((train["label"] - train["prediction"]) ** 2))) <= mean_label_rmse(train)


def test_same_seed_same_membership(spark, folder):
    a = {r.record_id: r.split for r in models.train_test_split(spark, folder).collect()}
    b = {r.record_id: r.split for r in models.train_test_split(spark, folder).collect()}
    assert a == b


def test_one_feature_closed_form_matches_mllib(spark, folder):
    bars = tables.bars(spark, folder)
    n, slope, intercept = ml.one_feature_coefficients(bars, "close", "open", 0.1, 0.1)
    rows = ml.assemble(bars, ("close",), "open")
    fitted = LinearRegression(maxIter=100, regParam=0.1, elasticNetParam=0.1, tol=1e-12).fit(rows)
    assert slope == pytest.approx(float(fitted.coefficients[0]), rel=1e-6)
    assert intercept == pytest.approx(float(fitted.intercept), rel=1e-6, abs=1e-6)
    fit = models.elastic_net_one_feature(spark, folder).first()
    res = models.one_feature_residuals(spark, folder).toPandas()
    assert fit.n == n == len(res)
    assert fit.rmse == pytest.approx(float(np.sqrt(np.mean(res["residual"] ** 2))), rel=1e-9)


def test_vector_model_rounds_to_cents(spark, folder):
    pdf = models.price_model_vector(spark, folder).toPandas()
    assert all(len(f) == 3 for f in pdf["features"])
    assert np.allclose(pdf["prediction_round"], np.round(pdf["prediction"], 2), atol=0.0051)


def test_scaled_features_divide_by_sample_deviation(spark, folder):
    pdf = models.scale_features(spark, folder).toPandas()
    old = np.stack(pdf["old_features"].values)
    new = np.stack(pdf["features"].values)
    sd = old.std(axis=0, ddof=1)
    assert np.allclose(new, old / sd, rtol=1e-9)


def test_model_comparison_has_every_model_and_split(spark, folder):
    compared = models.model_comparison(spark, folder)
    assert "Broadcast" not in compared._jdf.queryExecution().executedPlan().toString()
    rows = compared.collect()
    keys = {(r.model, r.split) for r in rows}
    assert ("return_model_holdout", "test") in keys and ("price_model", "all") in keys
    assert len(keys) == 9
    for r in rows:
        assert r.rmse >= 0 and r.r2 <= 1
        if r.split in ("all", "train"):
            assert r.r2 >= 0


def test_categorical_columns_are_encoded_by_level(spark):
    rows = spark.createDataFrame([(1.0, 2, "A"), (2.0, 3, "B"), (3.0, 2, "A"), (4.0, 5, "B")],
                                 "y double, k long, ticker string")
    plain = ml.formula_stage("y ~ k + ticker").fit(rows).transform(rows).first().features.size
    coded = ml.as_categorical(rows, ["k"])
    wide = ml.formula_stage("y ~ k + ticker").fit(coded).transform(coded).first().features.size
    assert plain == 2 and wide == 3


def test_holdout_scores_new_tickers_by_numeric_terms_alone(spark):
    # Made-up rows: tickers differ in slope, and "NEW" has a single row; some seeds put it in test only.
    rows = [(i, f"2020-01-{i % 28 + 1:02d}", "OLD" if i % 3 else "MID", float(i), float(i) * (2 if i % 3 else 5) + 1)
            for i in range(60)] + [(99, "2020-02-01", "NEW", 50.0, 11.0)]
    df = spark.createDataFrame(rows, "record_id long, date string, ticker string, x double, y double")
    tested = 0
    for seed in range(8):
        run = ml.fit_holdout(df, "y", ["x"], ["x"], ml.FitSettings(10, 0.01, 0.0), seed=seed)
        got = {r.record_id: r for r in run.scored.collect()}
        assert len(got) == 61 and got[99].ticker == "NEW"
        if got[99].split == "test":
            fit = run.model.stages[-1]
            assert got[99].prediction == pytest.approx(fit.intercept + fit.coefficients[0] * 50.0)
            tested += 1
    assert tested


def test_split_depends_on_the_row_alone(spark):
    rows = spark.range(5000).withColumnRenamed("id", "record_id")
    one = {r.record_id: r.split for r in ml.split_rows(rows).collect()}
    other = {r.record_id: r.split for r in ml.split_rows(rows.repartition(7, "record_id").orderBy("record_id", ascending=False)).collect()}
    assert one == other
    assert 0.65 < sum(v == "train" for v in one.values()) / 5000 < 0.75


def test_model_queries_write_metrics_and_residuals(spark, folder, out_dir):
    scored = models.price_model_holdout(spark, folder, out_dir).toPandas()
    stored = spark.read.parquet(f"{out_dir}/scored").toPandas()
    assert np.allclose(stored["residual"], stored["label"] - stored["prediction"])
    for row in spark.read.parquet(f"{out_dir}/metrics").collect():
        own = scored[scored["split"] == row.split]
        error = own["label"] - own["prediction"]
        assert row.n_rows == len(own) and row.rmse == pytest.approx(np.sqrt(np.mean(error**2)))
        assert row.r2 == pytest.approx(1 - (error**2).sum() / ((own["label"] - own["label"].mean())**2).sum())


def expected_features(row, x_cols, crossed, levels):
    """Brute-force encoding: numbers, indicators for all but the last level,
    then each crossed number times an indicator for every level."""
    vec = [row[c] for c in x_cols]
    vec += [1.0 if row["ticker"] == lv else 0.0 for lv in levels[:-1]]
    for c in crossed:
        vec += [row[c] if row["ticker"] == lv else 0.0 for lv in levels]
    return vec


def test_formula_encoding_matches_brute_force(spark):
    # Made-up bars: three tickers with distinct frequencies and one tie broken by name.
    data = [(float(i), 10.0 + i, 20.0 - i, t) for i, t in enumerate("AAABBCDD")]
    df = spark.createDataFrame(data, "y double, high double, low double, ticker string")
    stage = ml.formula_stage(ml.formula("y", ["high", "low"], ["high", "low"]))
    got = stage.fit(df).transform(df).collect()
    levels = ["A", "B", "D", "C"]  # frequency descending, ties alphabetical
    for r in got:
        assert list(r.features.toArray()) == expected_features(
            r.asDict(), ["high", "low"], ["high", "low"], levels)


def test_feature_builders_width_follows_the_ticker_count(spark, folder):
    ret = models.return_features(spark, folder)
    levels = ret.select("ticker").distinct().count()
    width = ret.first().features.size
    assert width == len(ml.RETURN_NUMERIC) + (levels - 1) + len(ml.RETURN_CROSSED) * levels
    price = models.price_features(spark, folder)
    plevels = price.select("ticker").distinct().count()
    assert price.first().features.size == len(ml.PRICE_NUMERIC) + (plevels - 1) + 3 * plevels


def made_up_groups(spark, groups):
    # Made-up rows: each group has its own slope, level and length.
    rng = np.random.default_rng(3)
    rows = [(f"G{g:04}", float(x), float(x) * (1 + g % 3) + g % 5 + float(e)) for g in range(groups)
            for x, e in zip(rng.normal(5, 2, 4 + g % 7), rng.normal(0, 0.1, 11))]
    return spark.createDataFrame([(i, None, *row) for i, row in enumerate(rows)], "record_id long, date date, ticker string, x double, y double")


def test_grouped_fit_equals_a_fit_of_the_encoded_features(spark):
    rows = made_up_groups(spark, 6).cache()
    for settings in (ml.FitSettings(20, 0.05, 0.0), ml.FitSettings(20, 0.1, 0.5)):
        encoded = ml.formula_stage(ml.formula("y", ["x"], ["x"])).fit(rows).transform(rows)
        want = LinearRegression(maxIter=2000, tol=1e-12, regParam=settings.reg_param, elasticNetParam=settings.elastic_net_param).fit(encoded).transform(encoded)
        want = {r.record_id: r.prediction for r in want.collect()}
        for scaled in (False, True):
            got = {r.record_id: r.prediction for r in ml.formula_pipeline("y", ["x"], ["x"], settings, scaled).fit(rows).transform(rows).collect()}
            assert got.keys() == want.keys()
            assert max(abs(got[i] - want[i]) for i in want) < 0.01


def test_a_fit_holds_nothing_as_long_as_the_list_of_tickers(spark):
    few, many = (ml.fit_and_score(made_up_groups(spark, n), ml.formula_pipeline("y", ["x"], ["x"], ml.FitSettings(3, 0.1, 0.5))) for n in (5, 500))
    assert len(many.model.coefficients) == len(few.model.coefficients) == 1
    assert {f.name for f in many.model.transform(made_up_groups(spark, 5)).schema if f.metadata} == set()


def test_scaled_model_keeps_unscaled_terms_beside_scaled_ones(spark):
    rows = made_up_groups(spark, 4)
    got = ml.formula_pipeline("y", ["x"], ["x"], ml.FitSettings(5, 0.1, 0.5), scaled=True).fit(rows).transform(rows).collect()
    deviation = np.std([r.x for r in got], ddof=1)
    for r in got:
        assert r.old_features == [r.x, 1.0, r.x]
        assert r.features[0] == pytest.approx(r.x / deviation)


@pytest.mark.parametrize("rows,run,options,numbers", [
    (models.return_rows, models.return_holdout_run, {}, ml.RETURN_NUMERIC),
    (models.return_rows, models.return_model_run, {"scaled": True}, ml.RETURN_NUMERIC),
    (models.price_rows, models.price_model_run, {}, ml.PRICE_NUMERIC),
    (models.price_rows, models.price_model_run, {"scaled": True}, ml.PRICE_NUMERIC),
    (models.price_rows, models.price_holdout_run, {}, ml.PRICE_NUMERIC),
], ids=["return_model_holdout", "return_model_scaled", "price_model", "price_model_scaled", "price_model_holdout"])
def test_driver_keeps_one_weight_for_each_plain_number(spark, folder, rows, run, options, numbers):
    model = run(rows(spark, folder), **options).model.stages[-1]
    assert len(model.coefficients) == len(model.deviations) == len(numbers)


def test_scoring_sends_no_table_of_tickers_through_the_driver(spark, folder):
    prices, returns = models.price_rows(spark, folder), models.return_rows(spark, folder)
    for run in (
        models.return_holdout_run(returns),
        models.return_model_run(returns, scaled=True),
        models.price_model_run(prices),
        models.price_model_run(prices, scaled=True),
        models.price_holdout_run(prices),
    ):
        assert "Broadcast" not in run.scored._jdf.queryExecution().executedPlan().toString()
