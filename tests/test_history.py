"""Clean bars and the reports built on them keep their laws, also on rows made up for a case."""

import datetime
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from barwise.operators import calendar, curation, signals
from barwise.plans import history, monitoring, signals as reports, tables
from barwise.sources.deliveries import RAW_HISTORY_SCHEMA, RAW_UPDATES_SCHEMA

DAY = datetime.date(2024, 1, 1)


def delivered(spark, history_rows, update_rows):
    """Raw tables from made-up lines: (id, date, close, ticker), and for updates also the hour of arrival."""
    old = [(i, date, "1,234.50", "2000", "1", close, "10", ticker, "KSX", "f") for i, date, close, ticker in history_rows]
    new = [(i, 0, datetime.datetime(2024, 10, 1, hour), date, "5", "6", "4", close, "10", ticker, None) for i, date, close, ticker, hour in update_rows]
    return curation.delivered_records(spark.createDataFrame(old, RAW_HISTORY_SCHEMA), spark.createDataFrame(new, RAW_UPDATES_SCHEMA))


def test_faults_are_repaired_and_broken_corrections_change_nothing(spark):
    records = delivered(spark, [(1, "01/02/2024", "7", " abcde "), (2, "2024-01-03", "8", "ABCDE.b"), (3, "13/13/2024", "9", "ABCDE")],
                        [(1, "2024-01-02", "N/A", "ABCDE", 9), (2, "2024-01-03", "11", "ABCDE.B", 8), (2, "2024-01-03", "11", "ABCDE.B", 8), (3, "2024-01-02", "1", "ABCDEF", 9)])
    bars = {(r.ticker, r.date.day): (r.open, r.close, r.source, r.source_id) for r in curation.clean_bars(records).collect()}
    assert bars == {("ABCDE", 2): (1234.5, 7.0, "history", 1), ("ABCDE.B", 3): (5.0, 11.0, "update", 2)}
    rejected = {(r.source, r.source_id): (r.reason, r.raw_ticker) for r in curation.rejected_records(records).collect()}
    assert rejected == {("history", 3): ("date", "ABCDE"), ("update", 1): ("price", "ABCDE"), ("update", 3): ("ticker", "ABCDEF")}


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return history.clean_bars(spark, os.path.join(data_root, "odd")).cache()


def test_months_and_missing_runs_add_up(clean):
    assert calendar.monthly_bars(clean).agg(F.sum("n_bars")).first()[0] == clean.count()
    days = sorted(r.date for r in clean.select("date").distinct().collect())
    missing = {r.ticker: r.n for r in calendar.missing_runs(clean).groupBy("ticker").agg(F.sum("n_missing").alias("n")).collect()}
    for r in clean.groupBy("ticker").agg(F.count("*").alias("n"), F.min("date").alias("first"), F.max("date").alias("last")).collect():
        assert r.n + missing.get(r.ticker, 0) == days.index(r.last) - days.index(r.first) + 1


def test_bars_as_known_equal_a_replay(spark, data_root):
    folder = os.path.join(data_root, "odd")
    versions = history.bars_as_known(spark, folder)
    moment = tables.raw_updates(spark, folder).agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    moment = F.timestamp_micros(F.lit(moment))
    known = curation.as_known_at(versions, moment)
    updates = tables.raw_updates(spark, folder).where(F.col("received_at") <= moment)
    replayed = curation.clean_bars(curation.delivered_records(tables.raw_history(spark, folder), updates))
    assert known.exceptAll(replayed).isEmpty() and replayed.exceptAll(known).isEmpty()


def test_clean_history_is_stored_with_its_quarantine(spark, data_root, out_dir):
    bars = history.clean_bar_history(spark, os.path.join(data_root, "odd"), out_dir)
    assert bars.count() == spark.read.parquet(f"{out_dir}/bars").count() > 0
    assert {r.reason for r in spark.read.parquet(f"{out_dir}/quarantine").select("reason").distinct().collect()} == {"ticker", "date", "price", "volume"}


def walk(ticker, days, seed):
    """A made-up random walk of closes, some of them 0."""
    draw, close, rows = random.Random(seed), 100.0, []
    for day in range(days):
        close *= 1 + draw.uniform(-0.05, 0.05)
        rows.append((ticker, DAY + datetime.timedelta(day), close, 0.0 if draw.random() < 0.05 else close * draw.uniform(0.9, 1.1), day))
    return rows


def test_risk_of_one_long_and_some_short_histories(spark):
    rows = walk("LONGX", 3000, 1) + walk("ABCDE", 2, 2) + walk("ABCDF", 40, 3) + [("ZEROS", DAY, 1.0, 0.0, 0), ("ALONE", DAY, 1.0, 5.0, 0)]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, close double, volume long")
    found = {r.ticker: r for r in signals.ticker_risk(bars).collect()}
    closes, returns = {}, {}
    for ticker, date, _, close, _ in rows:
        if close > 0:
            closes.setdefault(ticker, []).append((date, close))
    for ticker, own in closes.items():
        returns[ticker] = {d: (b - a) / a * 100 for (_, a), (d, b) in zip(own, own[1:])}
    market = {d: [r[d] for r in returns.values() if d in r] for r in returns.values() for d in r}
    market = {d: sum(x) / len(x) for d, x in market.items()}
    for ticker, own in returns.items():
        n, r = len(own), found[ticker]
        worst = max((a - b) / a * 100 for i, (_, a) in enumerate(closes[ticker]) for _, b in closes[ticker][i:])
        assert r.n_returns == n and math.isclose(r.max_drawdown, worst, abs_tol=1e-9)
        if n < 2:
            assert r.volatility is None and r.beta is None
            continue
        mean, mean_market = sum(own.values()) / n, sum(market[d] for d in own) / n
        assert math.isclose(r.volatility, math.sqrt(sum((x - mean) ** 2 for x in own.values()) / (n - 1)), rel_tol=1e-9)
        spread = sum((market[d] - mean_market) ** 2 for d in own)
        assert math.isclose(r.beta, sum((x - mean) * (market[d] - mean_market) for d, x in own.items()) / spread, rel_tol=1e-6)
    assert found["ZEROS"].n_returns == 0 and found["ZEROS"].max_drawdown is None and found["ALONE"].max_drawdown == 0


def test_later_bars_change_no_earlier_forecast(spark):
    bars = spark.createDataFrame(walk("ABCDE", 60, 1) + walk("ABCDF", 50, 2), "ticker string, date date, open double, close double, volume long")
    cutoff, day = DAY + datetime.timedelta(30), DAY + datetime.timedelta(35)
    changed = bars.withColumn("close", F.when(F.col("date") > day, F.col("close") * 3).otherwise(F.col("close")))
    before, after = signals.forecast_rows(bars, cutoff), signals.forecast_rows(changed, cutoff)
    for rows in (lambda df: df.where("split = 'train'"), lambda df: df.where(F.col("date") <= day).select("ticker", "date", *signals.FORECAST_FEATURES)):
        assert rows(before).count() and rows(before).exceptAll(rows(after)).isEmpty()


def test_forecast_is_no_worse_than_the_mean(spark, data_root, out_dir):
    scored = reports.return_forecast(spark, os.path.join(data_root, "sf0.001"), out_dir=out_dir)
    assert scored.where("prediction is null").isEmpty()
    train = scored.where("split = 'train'").agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"), F.stddev_pop("label").alias("mean_rmse")).first()
    assert train.rmse <= 1.001 * train.mean_rmse
    assert {"train", "test"} <= {r.split for r in spark.read.parquet(f"{out_dir}/metrics").where("rmse is not null and r2 is not null").collect()}


def test_momentum_groups_follow_from_earlier_months_alone(spark, clean):
    months = calendar.monthly_bars(clean)
    late = datetime.date(2015, 6, 1)
    changed = months.withColumn("close", F.when(F.col("month") >= late, F.lit(1.0)).otherwise(F.col("close")))
    first, second = ({(r.month, r.bucket): r for r in signals.momentum_buckets(m).where(F.col("month") <= late).collect()} for m in (months, changed))
    assert len(first) > 100 and {k: r.n_tickers for k, r in first.items()} == {k: r.n_tickers for k, r in second.items()}
    assert all(r == second[k] for k, r in first.items() if r.month < late)


def test_quantiles_of_other_ranges_come_from_the_same_summaries(clean):
    summaries = monitoring.monthly_return_summaries(clean)
    whole = monitoring.trailing_quantiles(summaries, months=1)
    assert whole.where("n > 0 and not (p05 <= p25 and p25 <= p50 and p50 <= p75)").isEmpty()
    assert whole.agg(F.sum("n")).first()[0] == clean.where("open <> 0").count()


def test_a_zero_close_is_a_spike(spark):
    rows = [("ABCDE", DAY + datetime.timedelta(i), 10.0, 10.0, 10.0, close, volume, "history", i) for i, (close, volume) in
            enumerate([(0.0, 5), (10.0, 5), (10.0, 501), (21.0, 0), (10.0, 5)])] + [("ALONE", DAY, 1.0, 1.0, 1.0, 1.0, 9, "history", 9)]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume long, source string, source_id long")
    found = {r.source_id: (r.bad_range, r.price_spike, r.volume_spike) for r in monitoring.implausible_bars(bars).collect()}
    # The last bar has only the one before it to be compared with.
    assert found == {0: (True, True, False), 2: (False, False, True), 3: (True, True, False), 4: (False, True, False)}
