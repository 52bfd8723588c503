"""Market return summary per trading day, kept current from a stream of lines.

For every (ticker, date) only the latest version counts: the latest
``received_at``, ties to the larger ``update_id``. A correction replaces its
key's earlier version, a repeat or re-send changes nothing, and a late line
counts whenever it arrives.

State: a ``latest`` table holds the current version of every key seen,
partitioned by month of ``date``. Each micro-batch:

1. reduces its lines to one candidate per key (a partial aggregate),
2. reads only the months it touches from ``latest``,
3. merges by version rank and writes the merged months, and their summary
   rows, whole to a staging folder, then logs them as staged,
4. copies the staged months over ``latest`` and ``summary`` (dynamic
   partition overwrite), then logs them as committed.

Version merging is idempotent, so a micro-batch replayed after a stop
leaves both tables as they were and nothing is counted twice. A stop in the
middle of a copy is repaired by copying again from the complete staged months.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.functions.numeric import intraday_return_pct
from barwise.operators.merge import MERGED_COLUMNS, latest_versions, update_versions
from barwise.sources.deliveries import typed_updates
from barwise.sources.files import read_parquet_if_present
from barwise.streaming.ingest import read_line_stream

SUMMARY_COLUMNS = ["date", "n_bars", "average_daily_return", "max_daily_return",
                   "min_daily_return", "sum_daily_return"]


def _month(col: str = "date"):
    return F.date_format(F.col(col), "yyyy-MM")


def daily_summary(latest: DataFrame) -> DataFrame:
    """One row per date over current versions: key count and return stats."""
    r = intraday_return_pct("open", "close")
    return latest.withColumn("daily_return", r).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.avg("daily_return").alias("average_daily_return"),
        F.max("daily_return").alias("max_daily_return"),
        F.min("daily_return").alias("min_daily_return"),
        F.sum("daily_return").alias("sum_daily_return"))


def _read_months(spark: SparkSession, path: str, months: list) -> DataFrame | None:
    table = read_parquet_if_present(spark, path)
    return None if table is None else table.where(F.col("month").isin(months))


def _overwrite_months(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def _pending_stages(spark: SparkSession, staging: str) -> list[str]:
    """Staged writes that are complete but not yet copied over: one at most."""
    log = read_parquet_if_present(spark, f"{staging}/_stages", "stage string, phase string")
    if log is None:
        return []
    phases = log.groupBy("stage").agg(F.max((F.col("phase") == "committed").cast("int")).alias("done"))
    return [r.stage for r in phases.where("done = 0").collect()]


def _log(spark: SparkSession, staging: str, stage: str, phase: str) -> None:
    spark.createDataFrame([(stage, phase)], "stage string, phase string").coalesce(1).write.mode(
        "append").parquet(f"{staging}/_stages")


def _copy_staged(spark: SparkSession, staging: str, stage: str, latest_path: str,
                 summary_path: str) -> None:
    _overwrite_months(spark.read.parquet(f"{staging}/slot/latest"), latest_path)
    _overwrite_months(spark.read.parquet(f"{staging}/slot/summary"), summary_path)
    _log(spark, staging, stage, "committed")


def summarize_micro_batch(batch: DataFrame, latest_path: str, summary_path: str,
                          staging: str) -> None:
    """Fold one micro-batch of raw lines into the state and the summary.

    The touched months are first written whole to ``staging`` and logged,
    then copied over the state and summary tables. A stop during the copy is
    repaired by copying the staged months again on the next micro-batch. Every
    staged write has an id of its own, so a micro-batch that is replayed, or
    counted anew from another checkpoint, is repaired like any other.
    """
    spark = batch.sparkSession
    for pending in _pending_stages(spark, staging):
        _copy_staged(spark, staging, pending, latest_path, summary_path)
    incoming = latest_versions(update_versions(typed_updates(batch)))
    incoming = incoming.withColumn("month", _month()).persist()
    try:
        months = [r.month for r in incoming.select("month").distinct().collect()]
        if not months:
            return
        current = _read_months(spark, latest_path, months)
        versions = incoming.select(*MERGED_COLUMNS)
        if current is not None:
            versions = current.select(*MERGED_COLUMNS).unionByName(versions)
        merged = latest_versions(versions).withColumn("month", _month())
        # One staging slot: a pending stage is always copied before a new one.
        slot, stage = f"{staging}/slot", uuid.uuid4().hex
        merged.write.mode("overwrite").partitionBy("month").parquet(f"{slot}/latest")
        staged = spark.read.parquet(f"{slot}/latest")
        (daily_summary(staged).withColumn("month", _month())
         .write.mode("overwrite").partitionBy("month").parquet(f"{slot}/summary"))
        _log(spark, staging, stage, "staged")
        _copy_staged(spark, staging, stage, latest_path, summary_path)
    finally:
        incoming.unpersist()


def start_market_summary(spark: SparkSession, landing_dir: str, latest_path: str,
                         summary_path: str, checkpoint_location: str,
                         max_files_per_trigger: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start the summary stream over delivery files under ``landing_dir``.
    Staged months live beside the summary table, under ``<summary>_staging``."""
    staging = summary_path.rstrip("/") + "_staging"
    stream = read_line_stream(spark, landing_dir, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _: summarize_micro_batch(
                  df, latest_path, summary_path, staging))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The summary table as it stands."""
    return spark.read.parquet(summary_path).select(*SUMMARY_COLUMNS)
