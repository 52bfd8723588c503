"""Streaming ingest of delivered bar lines into a typed table and a quarantine.

Lines land as Parquet files in a folder. A Structured Streaming query picks
up new files, types and validates each line, and appends valid lines to the
typed bar table and rejected ones to the quarantine table. Both tables are
partitioned by ``batch_id``.

Exactly once: the stream's checkpoint records which files each micro-batch
covered, and the micro-batch writer is idempotent. Before appending, it
drops lines whose ``update_id`` is already in either table. It only reads
the ``batch_id`` partitions that the micro-batch touches, since copies of a
line share its ``batch_id``. So a replayed micro-batch after a stop, or a line
repeated in a later file, is never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barwise.operators.quality import validate_bars
from barwise.sources.deliveries import BAR_TEXT_FIELDS, RAW_UPDATES_SCHEMA
from barwise.sources.files import read_parquet_if_present

TYPED_LINE_COLUMNS = ["update_id", "batch_id", "received_at", "date", "open", "high", "low",
                      "close", "volume", "ticker"]

VALID_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("ticker", T.StringType()), T.StructField("batch_id", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType(
    VALID_SCHEMA.fields[:-1]
    + [T.StructField(f"raw_{c}", T.StringType()) for c in BAR_TEXT_FIELDS]
    + [T.StructField("reason", T.StringType()), VALID_SCHEMA.fields[-1]])


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A sink table with its declared schema; empty when nothing was written."""
    table = read_parquet_if_present(spark, path, schema)
    return table if table is not None else spark.createDataFrame([], schema)


def _existing_ids(spark: SparkSession, path: str, schema: T.StructType, batch_ids: list) -> DataFrame:
    table = read_sink(spark, path, schema)
    return table.where(F.col("batch_id").isin(batch_ids)).select("update_id")


def ingest_micro_batch(batch: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Type, validate and append one micro-batch of raw lines, skipping lines
    already present in either table."""
    spark = batch.sparkSession
    checked = validate_bars(batch, key="update_id", stamps=("batch_id", "received_at")).persist()
    try:
        batch_ids = [r.batch_id for r in checked.select("batch_id").distinct().collect()]
        if not batch_ids:
            return
        fresh = checked
        for path, schema in ((valid_path, VALID_SCHEMA), (quarantine_path, QUARANTINE_SCHEMA)):
            fresh = fresh.join(_existing_ids(spark, path, schema, batch_ids), "update_id", "left_anti")
        fresh = fresh.persist()
        raw_cols = [c for c in fresh.columns if c.startswith("raw_")]
        (fresh.where(F.col("status") == "valid").select(*TYPED_LINE_COLUMNS)
         .write.mode("append").partitionBy("batch_id").parquet(valid_path))
        (fresh.where(F.col("status") == "rejected")
         .select(*TYPED_LINE_COLUMNS, *raw_cols, "reason")
         .write.mode("append").partitionBy("batch_id").parquet(quarantine_path))
        fresh.unpersist()
    finally:
        checked.unpersist()


def read_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """New delivery files under ``landing_dir`` as a stream of raw lines."""
    return (spark.readStream.schema(RAW_UPDATES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def start_bar_ingest(spark: SparkSession, landing_dir: str, valid_path: str, quarantine_path: str,
                     checkpoint_location: str, max_files_per_trigger: int = 1,
                     available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream. With ``available_now`` it processes every file
    present, in several micro-batches, and then stops."""
    stream = read_line_stream(spark, landing_dir, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _epoch: ingest_micro_batch(df, valid_path, quarantine_path))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_lines(spark: SparkSession, valid_path: str, quarantine_path: str) -> DataFrame:
    """Every ingested line with its status and reason, from both tables."""
    valid = read_sink(spark, valid_path, VALID_SCHEMA).select(
        *TYPED_LINE_COLUMNS, F.lit("valid").alias("status"),
        F.lit(None).cast("string").alias("reason"))
    rejected = read_sink(spark, quarantine_path, QUARANTINE_SCHEMA).select(
        *TYPED_LINE_COLUMNS, F.lit("rejected").alias("status"), "reason")
    return valid.unionByName(rejected).select(*TYPED_LINE_COLUMNS, "status", "reason")
