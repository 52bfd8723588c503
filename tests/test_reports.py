"""Reports without a SQL statement, checked against pandas on the odd-row copy."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from barwise.operators import reports
from barwise.plans import bars, returns, tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def daily(spark, odd):
    return bars.daily_returns(spark, odd).toPandas()


def rank_ok(values, got, q, slack):
    """``got`` is one of ``values`` and its rank is near ceil(q * n)."""
    vals = np.sort(np.asarray(values, dtype=float))
    n = len(vals)
    target = math.ceil(q * n)
    lo = np.searchsorted(vals, got, side="left") + 1
    hi = np.searchsorted(vals, got, side="right")
    return got in vals and (lo - slack <= target <= hi + slack)


def test_pivot_matches_long_form(spark, odd):
    rets = tables.returns(spark, odd, ("date", "volume", "ticker"))
    long = reports.yearly_ticker_measures(rets).toPandas()
    some = sorted(t for t in long["ticker"].dropna().unique())[:5]
    wide = reports.yearly_ticker_pivot(rets, some).toPandas().set_index("year")
    chosen = long[long["ticker"].isin(some) & long["year"].notna()]
    assert len(chosen) > 0
    for _, row in chosen.iterrows():
        for m in reports.PIVOT_MEASURES:
            got = wide.loc[row["year"], f"{row['ticker']}_{m}"]
            want = row[m]
            assert (pd.isna(got) and pd.isna(want)) or got == pytest.approx(want)


def test_return_quartiles_are_ranked_values(spark, odd, daily):
    got = returns.return_quantiles_by_ticker(spark, odd).toPandas()
    for _, row in got.iterrows():
        sel = daily[daily["ticker"].isna()] if row["ticker"] is None else daily[daily["ticker"] == row["ticker"]]
        vals = sel["daily_return"].dropna().values
        assert row["n"] == len(vals)
        if len(vals) == 0:
            assert pd.isna(row["p50"])
            continue
        slack = 0.01 * len(vals) + 1
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert rank_ok(vals, row[col], q, slack), (row["ticker"], col)


def test_profile_matches_pandas(spark, odd, daily):
    got = bars.summary_stats(spark, odd).toPandas().set_index("column")
    for col in ("open", "high", "low", "close", "volume", "daily_return"):
        vals = daily[col].dropna().astype(float).values
        row = got.loc[col]
        assert row["count"] == len(vals)
        assert row["mean"] == pytest.approx(vals.mean(), rel=1e-9)
        assert row["stddev"] == pytest.approx(vals.std(ddof=1), rel=1e-9)
        assert row["min"] == vals.min() and row["max"] == vals.max()
        for q, c in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert rank_ok(vals, row[c], q, 0.001 * len(vals) + 1), (col, c)


def test_raw_profile_has_eight_statistics(spark, odd):
    got = bars.raw_summary_stats(spark, odd).toPandas()
    assert list(got["summary"]) == ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
