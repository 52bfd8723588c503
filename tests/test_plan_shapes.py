"""The physical plans the reports rely on: narrow scans, pushed filters, no
Python in the hot path, and map-side partial aggregation."""

import os

import pytest

from barwise.operators.correlation import correlated_tickers
from barwise.operators.signals import close_returns
from barwise.plans import bars, history, models, returns, volume


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_market_summary_reads_only_needed_columns(spark, folder):
    df = returns.returns_by_date(spark, folder)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schema_lines = [line for line in text.split("\n") if line.startswith("ReadSchema")]
    assert schema_lines and all("high" not in s and "volume" not in s and "ticker" not in s
                                for s in schema_lines)
    assert "partial_avg" in text


def test_ticker_filter_reaches_the_scan(spark, folder):
    df = bars.ticker_substring_filter(spark, folder, "ABC")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "StringContains(ticker,ABC)" in text


@pytest.mark.parametrize("query", [returns.returns_by_year_ticker, volume.volume_by_quarter_ticker,
                                   volume.ticker_scorecard, bars.daily_returns])
def test_no_python_in_report_plans(spark, folder, query):
    plan = plan_of(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_running_report_uses_broadcast_offsets(spark, folder):
    plan = plan_of(returns.running_avg_return(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_volume_profile_takes_one_pass(spark, folder):
    # One aggregate with its partial step, for both reports.
    assert plan_of(volume.volume_report_profile(spark, folder)).count("ObjectHashAggregate") == 2


def test_features_are_encoded_from_stored_bars(spark, folder):
    plan = plan_of(models.price_features(spark, folder))
    assert "Exchange" not in plan and "price_history" not in plan


def test_comparing_stocks_moves_returns_once_and_no_pairs(spark, folder):
    returns_by_ticker = close_returns(history.clean_closes(spark, folder))
    assert plan_of(returns_by_ticker.groupBy("ticker").count()).count("Exchange hashpartitioning") == 1
    plan = plan_of(correlated_tickers(returns_by_ticker))
    assert "CartesianProduct" in plan and "FlatMapGroupsInArrow" not in plan
