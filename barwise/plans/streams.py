"""Streams over the update lines of a data folder.

A stream reads files from a landing folder. The queries here land the lines as delivery
files, one folder per batch, in two drops. The stream runs once per drop with the same
checkpoint, as after a stop. The SQL beside a query states its result in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans import tables
from barwise.plans.history import CLEAN_BARS_CTE
from barwise.plans.upkeep import TYPED_UPDATES_CTE
from barwise.session import scratch_path
from barwise.streaming.halts import current_halts, start_halt_alerts
from barwise.streaming.ingest import ingested_lines, start_bar_ingest
from barwise.streaming.market_summary import current_summary, start_market_summary

STREAMING_BAR_INGEST_SQL = "WITH " + TYPED_UPDATES_CTE + """
SELECT update_id, batch_id, received_at, date, open, high, low, close, volume, ticker,
  CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM (
  SELECT *,
    CASE WHEN ticker IS NULL THEN 'ticker'
         WHEN date IS NULL THEN 'date'
         WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'price'
         WHEN volume IS NULL THEN 'volume' END AS reason
  FROM upd)"""

STREAMING_MARKET_SUMMARY_SQL = "WITH " + TYPED_UPDATES_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY received_at DESC, update_id DESC) AS rn
    FROM upd WHERE ticker IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
)
SELECT date, count(*) AS n_bars,
  avg((close - open) / NULLIF(open, 0) * 100) AS average_daily_return,
  max((close - open) / NULLIF(open, 0) * 100) AS max_daily_return,
  min((close - open) / NULLIF(open, 0) * 100) AS min_daily_return,
  sum((close - open) / NULLIF(open, 0) * 100) AS sum_daily_return
FROM latest GROUP BY date"""


def land_in_two_drops(spark: SparkSession, data_dir: str, landing: str) -> list:
    """Two callables: the first lands the update lines of the first half of the
    batches as files (one folder per batch), the second lands the rest."""
    raw = tables.raw_updates(spark, data_dir)
    mid = raw.agg(F.percentile_approx("batch_id", 0.5).alias("m")).first().m
    mid = -1 if mid is None else int(mid)

    def drop(cond):
        def write():
            part = raw.where(cond)
            # Large delivery days are split over several tasks, small ones share one.
            part.hint("rebalance", F.col("batch_id")).write.mode("append").partitionBy("batch_id").parquet(landing)
        return write

    return [drop(F.col("batch_id") <= mid), drop(F.col("batch_id") > mid)]


def streaming_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update line once, typed and marked valid or rejected, as the ingest stream stored it."""
    base = scratch_path(spark, "ingest")
    landing, ckpt = f"{base}/landing", f"{base}/checkpoint"
    valid, quarantine = f"{base}/bars", f"{base}/quarantine"
    for land in land_in_two_drops(spark, data_dir, landing):
        land()
        query = start_bar_ingest(spark, landing, valid, quarantine, ckpt, max_files_per_trigger=32)
        query.awaitTermination()
    return ingested_lines(spark, valid, quarantine)


def streaming_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics of each day over the latest versions of its bars, kept by the summary stream."""
    base = scratch_path(spark, "summary-stream")
    landing, ckpt = f"{base}/landing", f"{base}/checkpoint"
    latest, summary = f"{base}/latest", f"{base}/summary"
    for land in land_in_two_drops(spark, data_dir, landing):
        land()
        query = start_market_summary(spark, landing, latest, summary, ckpt, max_files_per_trigger=32)
        query.awaitTermination()
    return current_summary(spark, summary)


LIVE_HALT_ALERTS_SQL = "WITH " + CLEAN_BARS_CTE + """,
days AS (
  SELECT ticker, date, min(received_at) AS received_at FROM accepted
  WHERE source = 'update' AND volume = 0 AND CAST(received_at AS DATE) - date BETWEEN 0 AND 14 GROUP BY ALL
),
marked AS (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY ticker ORDER BY date) > 4 THEN 1 ELSE 0 END AS apart FROM days),
numbered AS (SELECT *, sum(apart) OVER (PARTITION BY ticker ORDER BY date) AS halt FROM marked)
SELECT ticker, min(date) AS halted_from, max(date) AS halted_to, count(*) AS n_days, min(received_at) AS raised_at
FROM numbered GROUP BY ticker, halt"""


def live_halt_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trading halt that the update lines report, followed by the alert stream."""
    base = scratch_path(spark, "halt-alerts")
    for land in land_in_two_drops(spark, data_dir, f"{base}/landing"):
        land()
        start_halt_alerts(spark, f"{base}/landing", f"{base}/halts", max_files_per_trigger=32).awaitTermination()
    return current_halts(spark, f"{base}/halts")
