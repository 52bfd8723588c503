"""Alerts for trading halts, raised while delivered lines stream in.

A line reports a halt if its volume is 0 and it arrives soon after its date.
Halted days of a ticker that lie close together are one halt.

All files live under one root folder, the stream's checkpoint included:

* ``days``: the halted days that each micro-batch reported;
* ``alerts``: the halts that began with each micro-batch.

Both are partitioned by micro-batch. One that is repeated after a stop reads only
what earlier ones stored, and replaces its own partitions by the same rows. So no
alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.operators.curation import repaired_fields
from barwise.operators.quality import rejection_reason
from barwise.sources.files import read_parquet_if_present
from barwise.streaming.ingest import read_line_stream

#: Days after its date on which a line is still news; later ones are corrections.
NEWS_DAYS = 14
#: Days between two halted days of the same halt at most, so that a weekend does not split it.
GAP_DAYS = 4

DAYS_SCHEMA = "ticker string, date date, received_at timestamp, month string, micro_batch long"
ALERTS_SCHEMA = "ticker string, halted_from date, halted_to date, n_days long, raised_at timestamp, micro_batch long"


def halted_days(lines: DataFrame) -> DataFrame:
    """The ticker and day of each halt that raw lines report, with the first arrival. Unreadable lines report none."""
    typed = lines.select("received_at", *repaired_fields())
    age = F.datediff(F.to_date("received_at"), "date")
    news = typed.where(rejection_reason().isNull() & (F.col("volume") == 0) & age.between(0, NEWS_DAYS))
    return news.groupBy("ticker", "date").agg(F.min("received_at").alias("received_at"))


def halts(days: DataFrame, *more: Column) -> DataFrame:
    """One row per halt from rows of ``halted_days``; ``more`` adds aggregates over a halt's days.

    A day that is reported repeatedly counts once. A ticker has no more halted days than the calendar
    has days, so its window is small.
    """
    by_day = Window.partitionBy("ticker").orderBy("date")
    apart = F.datediff("date", F.lag("date").over(by_day)) > GAP_DAYS
    numbered = days.withColumn("apart", apart.cast("int")).withColumn("halt", F.coalesce(F.sum("apart").over(by_day), F.lit(0)))
    return numbered.groupBy("ticker", "halt").agg(
        F.min("date").alias("halted_from"), F.max("date").alias("halted_to"), F.countDistinct("date").alias("n_days"),
        F.min("received_at").alias("raised_at"), *more).drop("halt")


def _month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def raise_alerts(lines: DataFrame, micro_batch: int, root: str) -> None:
    """Store the halted days of a micro-batch, and an alert for each halt of which no day was known before."""
    spark = lines.sparkSession
    own = f"micro_batch={micro_batch}"
    halted_days(lines).withColumn("month", _month(F.col("date"))).write.mode("overwrite").partitionBy("month").parquet(f"{root}/days/{own}")
    new = read_parquet_if_present(spark, f"{root}/days/{own}", "ticker string, date date, received_at timestamp, month string")
    span = None if new is None else new.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span is None or span["first"] is None:
        return
    # Only days that can belong to the same halts are read.
    first, last = F.date_sub(F.lit(span["first"]), GAP_DAYS), F.date_add(F.lit(span["last"]), GAP_DAYS)
    stored = spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days")
    near = stored.where(F.col("month").between(_month(first), _month(last)) & F.col("date").between(first, last)
                        & (F.col("micro_batch") <= micro_batch))
    known = (F.col("micro_batch") < micro_batch).alias("known")
    days = near.select("ticker", "date", "received_at", known).join(new.select("ticker").distinct(), "ticker", "left_semi")
    begun = halts(days, F.max("known").alias("known")).where(~F.col("known")).drop("known")
    begun.write.mode("overwrite").parquet(f"{root}/alerts/{own}")


def start_halt_alerts(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start the alert stream over delivery files under ``landing_dir``; call it again with the same ``root`` after a stop.
    With ``available_now`` it processes every file present and then stops."""
    writer = (read_line_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(lambda lines, micro_batch: raise_alerts(lines, micro_batch, root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert as it was raised, with its micro-batch."""
    alerts = read_parquet_if_present(spark, f"{root}/alerts", ALERTS_SCHEMA)
    return alerts if alerts is not None else spark.createDataFrame([], ALERTS_SCHEMA)


def current_halts(spark: SparkSession, root: str) -> DataFrame:
    """One row per halt by all lines so far. Late lines can lengthen a halt, or join two, after the alert."""
    days = read_parquet_if_present(spark, f"{root}/days", DAYS_SCHEMA)
    return halts(days if days is not None else spark.createDataFrame([], DAYS_SCHEMA))
