"""Dirty delivery rows through typing, returns and the ticker-day report, with
ANSI mode on and off. The rows are made up for the test."""

import datetime

import pytest

from barwise.operators.returns import ticker_day_report, with_daily_return
from barwise.sources.deliveries import RAW_HISTORY_SCHEMA, typed_bars

DIRTY = [
    (1, "2016-01-04", "0", "1", "0", "1", "10", "AAPL"),
    (2, "2016-01-05", "abc", "2", "1", "2", "12.7", "AAPL"),
    (3, "01/06/2016", "10", "11", "9", "11", "3000000000", "AAPL"),
    (4, "2016-01-07", "10", "11", "9", None, None, None),
    (5, "2016-01-08", "10", "11", None, None, None, None),
    (6, "2016-01-11", "1,234.50", "N/A", "-", "", "0", " aapl "),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dirty_rows_type_to_nulls(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        raw = spark.createDataFrame([(*r, None, "f") for r in DIRTY], RAW_HISTORY_SCHEMA)
        rows = {r.record_id: r for r in with_daily_return(typed_bars(raw)).collect()}
        assert rows[1].daily_return is None and rows[1].open == 0.0
        assert rows[2].open is None and rows[2].volume is None and rows[2].daily_return is None
        assert rows[3].date is None and rows[3].volume == 3000000000 and rows[3].daily_return == 10.0
        assert rows[4].close is None and rows[4].ticker is None and rows[4].daily_return is None
        assert rows[5].low is None and rows[5].volume is None
        assert rows[6].open is None and rows[6].high is None and rows[6].low is None
        assert rows[6].close is None and rows[6].volume == 0 and rows[6].ticker == " aapl "
        assert rows[1].date == datetime.date(2016, 1, 4)
        report = {r.record_id: r for r in
                  ticker_day_report(with_daily_return(typed_bars(raw)), num_blocks=3).collect()}
        assert len(report) == 6
        # Only record 3 has a return among the AAPL rows: it is max, min and mean.
        assert report[3].max_daily_return == 10.0 and report[1].min_daily_return == 10.0
        assert report[4].average_daily_return is None  # NULL ticker group has no returns
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
