"""Typed bars, validation with quarantine, returns and profiles of a data folder.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The SQL
constants beside them state the same results in DuckDB's dialect over the
folder's tables (registered as views under their names); the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.quality import route_records, validate_bars
from barwise.operators.reports import raw_summary, summary_stats as profile_columns
from barwise.operators.returns import with_ticker_substring
from barwise.plans import tables
from barwise.session import scratch_path

# Typed bars in DuckDB: one row per distinct record, strict text parsing.
TYPED_BARS_CTE = """
raw_once AS (SELECT DISTINCT * FROM price_history),
bars AS (
  SELECT record_id,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(open, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(open AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(high, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(high AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(low AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(close, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(close AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+') THEN TRY_CAST(volume AS BIGINT) END AS volume,
    ticker
  FROM raw_once
),
returns AS (
  SELECT *, (close - open) / NULLIF(open, 0) * 100 AS daily_return,
    CAST(round(CAST(CAST((close - open) / NULLIF(open, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
      AS percentage_rounded
  FROM bars
)
"""

PRICE_BARS_TYPED_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT record_id, date, open, high, low, close, volume, ticker FROM bars
"""

DAILY_RETURNS_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT record_id, date, open, high, low, close, volume, ticker, daily_return, percentage_rounded
FROM returns
"""

TICKER_SUBSTRING_FILTER_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT record_id, date, open, high, low, close, volume, ticker, daily_return, percentage_rounded
FROM returns WHERE contains(ticker, 'GOOG')
"""

BAR_VALIDATION_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT record_id,
  CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM (
  SELECT record_id,
    CASE WHEN ticker IS NULL THEN 'ticker'
         WHEN date IS NULL THEN 'date'
         WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'price'
         WHEN volume IS NULL THEN 'volume' END AS reason
  FROM bars)
"""


def price_bars_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars: one per distinct record, malformed text as NULL."""
    return tables.bars(spark, data_dir)


def bar_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every record, route valid ones to the typed bar table and rejected
    ones (raw text and reason) to a quarantine table, and report the status of
    each record as read back from the two tables."""
    out = out_dir or scratch_path(spark, "validation")
    checked = validate_bars(tables.raw_history(spark, data_dir))
    valid_path, quarantine_path = f"{out}/bars", f"{out}/quarantine"
    route_records(checked, valid_path, quarantine_path)
    valid = spark.read.parquet(valid_path).select(
        "record_id", F.lit("valid").alias("status"), F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(quarantine_path).select(
        "record_id", F.lit("rejected").alias("status"), "reason")
    return valid.unionByName(rejected)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars with ``daily_return`` and ``percentage_rounded``."""
    return tables.returns(spark, data_dir)


def ticker_substring_filter(spark: SparkSession, data_dir: str, text: str = "GOOG") -> DataFrame:
    """Bars whose ticker contains ``text`` (case-sensitive, anywhere)."""
    return with_ticker_substring(tables.returns(spark, data_dir), text)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile of open, high, low, close, volume and daily_return."""
    return profile_columns(tables.returns(spark, data_dir))


def raw_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's ``summary()`` of the raw, uncast delivery columns."""
    raw = tables.raw_history(spark, data_dir)
    return raw_summary(raw, ["date", "open", "high", "low", "close", "volume", "ticker"])
