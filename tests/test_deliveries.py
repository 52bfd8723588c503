"""CSV hand-offs and deliveries keep every row, and huge volumes stop no report."""

import os

import pytest
from barwise.plans import bars, returns, volume
from barwise.sources.deliveries import RAW_HISTORY_SCHEMA, read_price_history


def test_delivery_columns_are_matched_by_name(spark, out_dir):
    row = {name: name for name in RAW_HISTORY_SCHEMA.names} | {"record_id": "7"}
    order = ["record_id", "ticker", *[n for n in row if n not in ("record_id", "ticker")]]
    df = spark.createDataFrame([[row[name] for name in order]], order)
    df.write.option("header", True).csv(f"{out_dir}/all")
    assert read_price_history(spark, f"{out_dir}/all", "csv").first().asDict() == row | {"record_id": 7}
    df.drop("close").write.option("header", True).csv(f"{out_dir}/less")
    with pytest.raises(ValueError, match="close"):
        read_price_history(spark, f"{out_dir}/less", "csv")


def test_substring_takes_both_share_classes(spark, data_root):
    folder = os.path.join(data_root, "odd")
    name = next(r.ticker for r in bars.daily_returns(spark, folder).filter("ticker like '%.B'").select("ticker").take(1))[:-2]
    every = bars.daily_returns(spark, folder).toPandas()
    want = every[every["ticker"].fillna("").str.contains(name, regex=False)]
    got = bars.ticker_substring_filter(spark, folder, name).toPandas()
    assert 0 < len(got) < len(every) and sorted(got["record_id"]) == sorted(want["record_id"])
    low = returns.lowest_cumulative_return(spark, folder, name).toPandas()
    assert len(low) and low["ticker"].str.contains(name, regex=False).all()


def test_reports_come_in_their_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    means = [r.average_daily_return for r in returns.returns_by_date(spark, folder).collect()]
    known = [m for m in means if m is not None]
    assert known == sorted(known, reverse=True) and means[:len(known)] == known
    years = [r.year for r in returns.returns_by_year_ticker(spark, folder).collect() if r.year is not None]
    assert years == sorted(years) and len(set(years)) > 1
    top = [r.average_volume for r in volume.top_volume_days(spark, folder).collect()]
    assert len(top) == 10 and top == sorted(top, reverse=True)


def test_volume_profile_counts_every_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = volume.volume_report_profile(spark, folder).toPandas()
    report = volume.volume_report(spark, folder).toPandas()
    assert len(got) == 16
    for row in got[got["report"] == "volume_day_report"].itertuples():
        values = report[row.column].dropna().astype(float)
        assert row.count == len(values) and row.mean == pytest.approx(values.mean()) and row.max == values.max()
