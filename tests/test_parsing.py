import datetime

import pytest
from pyspark.sql import functions as F

from barwise.functions.numeric import intraday_return_pct, round_half_up, truncate_to_long
from barwise.functions.parsing import parse_date, parse_double, parse_long, parse_price, tidy_ticker

CASES = [
    # text, date, price, volume
    ("2016-01-04", datetime.date(2016, 1, 4), None, None),
    ("2016-02-30", None, None, None),
    ("0000-00-00", None, None, None),
    ("01/06/2016", None, None, None),
    ("2016-1-4", None, None, None),
    ("2016-01-04 ", None, None, None),
    ("", None, None, None),
    ("N/A", None, None, None),
    ("-", None, None, None),
    ("abc", None, None, None),
    ("1,234.50", None, None, None),
    ("NaN", None, None, None),
    ("12.7", None, 12.7, None),
    ("1234.5", None, 1234.5, None),
    ("0", None, 0.0, 0),
    ("3000000000", None, 3.0e9, 3000000000),
    (None, None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_fields_parse_strictly_without_errors(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
        got = df.select(parse_date("s").alias("d"), parse_price("s").alias("p"),
                        parse_long("s").alias("v")).collect()
        for case, row in zip(CASES, got):
            assert (row.d, row.p, row.v) == case[1:], case[0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_machine_written_doubles_keep_exponent(spark):
    df = spark.createDataFrame([("6.950258942298354E-4",), ("-1.5e3",), ("x",)], "s string")
    got = [r.v for r in df.select(parse_double("s").alias("v")).collect()]
    assert got == [6.950258942298354e-4, -1500.0, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_return_truncation_and_rounding(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [(100.0, 110.0), (0.0, 1.0), (None, 2.0), (10.0, None), (50.0, 50.0)],
            "open double, close double")
        got = [r.r for r in df.select(intraday_return_pct().alias("r")).collect()]
        assert got == [10.0, None, None, None, 0.0]
        nums = spark.createDataFrame([(2.9,), (-2.9,), (1.005,), (-1.005,), (None,)], "x double")
        rows = nums.select(truncate_to_long("x").alias("t"), round_half_up("x").alias("r")).collect()
        assert [r.t for r in rows] == [2, -2, 1, -1, None]
        assert [r.r for r in rows] == [2.9, -2.9, 1.01, -1.01, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_fractional_volume_is_malformed(spark):
    df = spark.createDataFrame([("12.7",), ("1234.5",), ("12",)], "s string")
    assert [r.v for r in df.select(parse_long("s").alias("v")).collect()] == [None, None, 12]
    assert df.select(F.lit(1)).count() == 3


def test_a_line_break_after_a_value_is_a_fault(spark):
    row = spark.range(1).select(parse_long(F.lit("12\n")).alias("n"), parse_price(F.lit("1.5\n")).alias("p"),
                                parse_date(F.lit("2024-01-02\n")).alias("d"), tidy_ticker(F.lit("ABCDE\n")).alias("t")).first()
    assert (row.n, row.p, row.d, row.t) == (None, None, None, None)
