"""Keeping bars and the ticker-day report current as update batches arrive.

``bar_upsert`` merges deliveries into a stored table of bars. :class:`TickerReportStore` keeps a
stored bar table and report current batch by batch and can resume after a
stop. Both tables are partitioned by a hash bucket of the ticker. A step
rewrites only the buckets its updates touch. A ticker's value-ordered running
statistics change when any of its bars changes, so the whole history of a
touched ticker is recomputed, and nothing of an untouched bucket is.

Each step first writes the new content of its buckets to a staging folder,
then logs ``staged``, then copies the staged buckets over the store's
buckets (a dynamic partition overwrite), then logs ``committed``. A restart
finishes a staged step from its staging copy before it takes new batches.
No batch is lost or applied twice, and a stop during the copy loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.numeric import intraday_return_pct
from barwise.operators.merge import MERGED_COLUMNS, history_versions, latest_versions, update_versions
from barwise.operators.returns import CUMULATIVE_RETURN, return_stats
from barwise.operators.running import running_passes
from barwise.plans import tables
from barwise.plans.bars import TYPED_BARS_CTE
from barwise.session import scratch_path, stored
from barwise.sources.bar_table import BarTable
from barwise.sources.files import read_parquet_if_present

# Typed update lines in DuckDB, one per distinct update_id.
TYPED_UPDATES_CTE = """
upd_once AS (SELECT DISTINCT * FROM price_updates),
upd AS (
  SELECT update_id, batch_id, CAST(received_at AS TIMESTAMP) AS received_at,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(open, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(open AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(high, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(high AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(low AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(close, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(close AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+') THEN TRY_CAST(volume AS BIGINT) END AS volume,
    ticker
  FROM upd_once
)
"""

_MERGED_CTE = TYPED_BARS_CTE + "," + TYPED_UPDATES_CTE + """,
versions AS (
  SELECT ticker, date, open, high, low, close, volume, 'history' AS source, record_id AS source_id,
    CAST(NULL AS TIMESTAMP) AS received_at, 0 AS u
  FROM bars WHERE ticker IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT ticker, date, open, high, low, close, volume, 'update', update_id, received_at, 1
  FROM upd WHERE ticker IS NOT NULL AND date IS NOT NULL
),
merged AS (
  SELECT ticker, date, open, high, low, close, volume, source, source_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY u DESC, received_at DESC NULLS LAST, source_id DESC) AS rn
    FROM versions) WHERE rn = 1
)
"""

BAR_UPSERT_SQL = "WITH " + _MERGED_CTE + "SELECT * FROM merged"

INCREMENTAL_TICKER_REPORT_SQL = "WITH " + _MERGED_CTE + """,
mret AS (SELECT *, (close - open) / NULLIF(open, 0) * 100 AS daily_return FROM merged)
SELECT ticker, date, open, close, daily_return,
  avg(daily_return) OVER w AS average_daily_return,
  max(daily_return) OVER w AS max_daily_return,
  min(daily_return) OVER w AS min_daily_return,
  sum(daily_return) OVER (PARTITION BY ticker ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS daily_return_CumSal,
  volume
FROM mret
WINDOW w AS (PARTITION BY ticker ORDER BY daily_return DESC NULLS LAST, date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

REPORT_COLUMNS = ["ticker", "date", "open", "close", "daily_return", "average_daily_return",
                  "max_daily_return", "min_daily_return", "daily_return_CumSal", "volume"]

_PROGRESS_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()),
    T.StructField("first_batch", T.LongType()),
    T.StructField("last_batch", T.LongType()),
    T.StructField("phase", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])


def merged_report(bars: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Ticker-day report over merged bars, where (ticker, date) is unique."""
    ret = bars.withColumn("daily_return", intraday_return_pct("open", "close"))
    by_return = [F.col("daily_return").desc_nulls_last(), F.col("date").asc_nulls_first()]
    by_date = [F.col("date").asc_nulls_first()]
    stats = running_passes(ret, "ticker", [(by_return, return_stats()), (by_date, [CUMULATIVE_RETURN])], num_blocks)
    return stats.select(*REPORT_COLUMNS, *[c for c in bars.columns if c == "bucket"])


class TickerReportStore:
    """Stored merged bars and ticker-day report under ``root``, kept current
    by applying update batches in ``batch_id`` order."""

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.num_buckets = num_buckets

    # -- layout ------------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def bucket_of(self, ticker_col: str = "ticker"):
        return F.pmod(F.xxhash64(F.col(ticker_col)), F.lit(self.num_buckets)).cast("int")

    def _progress(self) -> list:
        log = read_parquet_if_present(self.spark, self._path("progress"), _PROGRESS_SCHEMA)
        return [] if log is None else log.orderBy("step", F.col("phase").desc()).collect()

    def _log(self, step: int, first: int, last: int, phase: str) -> None:
        row = self.spark.createDataFrame(
            [(step, first, last, phase)], "step long, first_batch long, last_batch long, phase string")
        row.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(
            self._path("progress"))

    def state(self) -> tuple[int, int | None, dict | None]:
        """(next step number, last committed batch or None, pending staged step)."""
        rows = self._progress()
        committed = [r for r in rows if r.phase == "committed"]
        staged = [r for r in rows if r.phase == "staged"]
        done_steps = {r.step for r in committed}
        pending = [r for r in staged if r.step not in done_steps]
        last = max((r.last_batch for r in committed), default=None)
        next_step = max((r.step for r in rows), default=-1) + 1
        return next_step, last, (pending[-1].asDict() if pending else None)

    # -- writing -----------------------------------------------------------
    def _write_buckets(self, df: DataFrame, table: str) -> None:
        # A bucket is written by few tasks, and a large one by several.
        df.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(self._path(table))

    def _finish(self, step: int, first: int, last: int) -> None:
        """Copy a staged step over the store's buckets and log it committed."""
        for table in ("bars", "report"):
            # The staged files hold one bucket each, so they are copied as they are.
            staged = self.spark.read.parquet(self._path("staging", table))
            staged.write.mode("overwrite").partitionBy("bucket").option("partitionOverwriteMode", "dynamic").parquet(self._path(table))
        self._log(step, first, last, "committed")

    def initialize(self, typed_history: DataFrame) -> bool:
        """Build the store from the history if no step was committed yet."""
        if self.state()[1] is not None:
            return False
        bars = latest_versions(history_versions(typed_history)).withColumn("bucket", self.bucket_of())
        self._write_buckets(bars, "bars")
        self._write_buckets(merged_report(self.spark.read.parquet(self._path("bars"))), "report")
        self._log(0, -1, -1, "committed")
        return True

    def apply(self, typed_updates: DataFrame, first: int, last: int) -> None:
        """Apply the update batches ``first..last`` as one step."""
        step, committed, pending = self.state()
        if pending:
            self._finish(pending["step"], pending["first_batch"], pending["last_batch"])
            step, committed, _ = self.state()
        if committed is not None and first <= committed:
            raise ValueError(f"batch {first} is already applied (last committed {committed})")
        chosen = typed_updates.where(F.col("batch_id").between(first, last))
        incoming = stored(update_versions(chosen).withColumn("bucket", self.bucket_of()), "incoming-bars")
        touched = sorted(r.bucket for r in incoming.select("bucket").distinct().collect())
        current = self.spark.read.parquet(self._path("bars")).where(F.col("bucket").isin(touched))
        merged = latest_versions(current.select(*MERGED_COLUMNS).unionByName(
            incoming.select(*MERGED_COLUMNS))).withColumn("bucket", self.bucket_of())
        # One staging slot: a pending step is always finished before a new one.
        self._write_buckets(merged, "staging/bars")
        staged = self.spark.read.parquet(self._path("staging", "bars"))
        self._write_buckets(merged_report(staged), "staging/report")
        self._log(step, first, last, "staged")
        self._finish(step, first, last)

    def run(self, typed_updates: DataFrame, until_batch: int | None = None,
            batches_per_step: int | None = None) -> int:
        """Apply every pending batch up to ``until_batch`` (all when None),
        after finishing any staged step. Batches go in ``batch_id`` order,
        ``batches_per_step`` at a time (all pending ones in one step when None).
        Progress is logged per step. Returns the last applied batch."""
        step, committed, pending = self.state()
        if pending:
            self._finish(pending["step"], pending["first_batch"], pending["last_batch"])
            step, committed, _ = self.state()
        start = -1 if committed is None else committed
        window = typed_updates.where(F.col("batch_id") > start)
        if until_batch is not None:
            window = window.where(F.col("batch_id") <= until_batch)
        # One row per pending delivery day: a calendar-sized list.
        ids = [r.batch_id for r in window.select("batch_id").distinct().orderBy("batch_id").collect()]
        if not ids:
            return start
        size = batches_per_step or len(ids)
        for i in range(0, len(ids), size):
            chunk = ids[i:i + size]
            self.apply(typed_updates, chunk[0], chunk[-1])
        return ids[-1]

    def report(self) -> DataFrame:
        return self.spark.read.parquet(self._path("report")).select(*REPORT_COLUMNS)

    def bars(self) -> DataFrame:
        return self.spark.read.parquet(self._path("bars")).select(*MERGED_COLUMNS)


def bar_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """History merged with every update: one latest version per (ticker, date).

    The bars are kept in a :class:`BarTable` under ``root`` (a new scratch folder if none is given). It
    starts from the history, and the updates change it in place. If it is there already, only the updates are merged.
    It is stored by year: the corrections in all updates together touch every month anyway.
    """
    table = BarTable(spark, root or scratch_path(spark, "bar-table"), period="yyyy")
    if table.read() is None:
        table.merge(history_versions(tables.bar_records(spark, data_dir)))
    table.merge(update_versions(tables.updates(spark, data_dir)))
    return table.read()


def incremental_ticker_report(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    """The ticker-day report kept current batch by batch.

    The store is built from the history, updated with the first half of the
    batches, then reopened (as after a stop) and brought up to date with the
    rest. The final report equals a full recompute.
    """
    store_root = root or scratch_path(spark, "report-store")
    updates = stored(tables.updates(spark, data_dir), "updates")
    store = TickerReportStore(spark, store_root)
    store.initialize(tables.bar_records(spark, data_dir))
    ids = updates.agg(F.percentile_approx("batch_id", 0.5).alias("mid")).first()
    if ids.mid is not None:
        store.run(updates, until_batch=int(ids.mid))
    reopened = TickerReportStore(spark, store_root)
    reopened.run(updates)
    return reopened.report()


RESTATED_BARS_SQL = "WITH " + TYPED_BARS_CTE + """
SELECT ticker, date, count(*) AS n_versions, max(record_id) AS kept_record_id,
  arg_max(close, record_id) AS kept_close, min(close) AS min_close, max(close) AS max_close,
  min(volume) AS min_volume, max(volume) AS max_volume
FROM bars WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ticker, date HAVING count(*) > 1"""


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of restated history: every (ticker, date) delivered as more than
    one distinct record, with the number of versions, the version the merge
    keeps (the largest record_id) and the spread of close and volume.

    One partial aggregate per key, so a key with many versions is combined
    before the shuffle.
    """
    bars = tables.bars(spark, data_dir, ("date", "close", "volume", "ticker"))
    keyed = bars.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    return (keyed.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_versions"), F.max("record_id").alias("kept_record_id"),
        F.max_by("close", "record_id").alias("kept_close"), F.min("close").alias("min_close"),
        F.max("close").alias("max_close"), F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"))
        .where(F.col("n_versions") > 1))


CORRECTION_AUDIT_SQL = "WITH " + _MERGED_CTE + """,
hist AS (
  SELECT ticker, date, max(record_id) AS history_record_id,
    arg_max(close, record_id) AS history_close
  FROM bars WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
),
upd_keys AS (
  SELECT ticker, date, count(*) AS n_update_lines,
    arg_max(update_id, (received_at, update_id)) AS latest_update_id,
    arg_max(close, (received_at, update_id)) AS latest_close
  FROM upd WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
)
SELECT h.ticker, h.date, history_record_id, history_close, n_update_lines, latest_update_id,
  latest_close, latest_close - history_close AS close_change
FROM hist h JOIN upd_keys u ON h.ticker = u.ticker AND h.date = u.date"""


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the history that later deliveries touch again: the history
    version kept (largest record_id), the number of distinct update lines, the
    latest update (latest arrival, ties to the larger update_id) and the change
    of the close.

    Both sides are reduced to one row per (ticker, date) with partial
    aggregates before they are joined, so the join sees unique keys.
    """
    hist = (tables.bars(spark, data_dir, ("date", "close", "ticker"))
            .where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
            .groupBy("ticker", "date").agg(
                F.max("record_id").alias("history_record_id"),
                F.max_by("close", "record_id").alias("history_close")))
    rank = F.struct("received_at", "update_id")
    upd = (tables.updates(spark, data_dir)
           .where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
           .groupBy("ticker", "date").agg(
               F.count(F.lit(1)).alias("n_update_lines"),
               F.max_by("update_id", rank).alias("latest_update_id"),
               F.max_by("close", rank).alias("latest_close")))
    return hist.join(upd, ["ticker", "date"]).select(
        "ticker", "date", "history_record_id", "history_close", "n_update_lines",
        "latest_update_id", "latest_close",
        (F.col("latest_close") - F.col("history_close")).alias("close_change"))


LATE_DELIVERY_REPORT_SQL = "WITH " + TYPED_UPDATES_CTE + """,
lag AS (SELECT batch_id, date, date_diff('day', date, CAST(received_at AS DATE)) AS days_late FROM upd)
SELECT batch_id, count(*) AS n_lines, count(date) AS n_dated,
  count(*) FILTER (WHERE days_late > 0) AS n_late,
  CAST(max(days_late) FILTER (WHERE days_late > 0) AS INTEGER) AS max_days_late,
  avg(days_late) FILTER (WHERE days_late > 0) AS avg_days_late
FROM lag GROUP BY batch_id"""


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor timeliness per delivery day: distinct lines received, lines with a
    valid date, lines whose bar date is before the day they arrived (UTC), and
    the largest and mean delay in days of those late lines."""
    lines = tables.updates(spark, data_dir).withColumn(
        "days_late", F.datediff(F.to_date("received_at"), F.col("date")))
    late = F.col("days_late") > 0
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("date").alias("n_dated"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.max(F.when(late, F.col("days_late"))).alias("max_days_late"),
        F.avg(F.when(late, F.col("days_late"))).alias("avg_days_late"))
