"""Clean bars from raw deliveries: readable faults are repaired, the rest is rejected.

Three faults in the text are repaired before a field is typed: dates written
``MM/DD/YYYY``, commas between the thousands of a price, and tickers in lower
case or between spaces. A record of which some field stays unreadable is
rejected. It never stands for its ticker and day, so a broken correction leaves the good bar in place.

What decides over a record is in the record itself. Rejected records are
therefore filtered in the scan, before any shuffle, and copies of accepted ones
disappear when the latest version of each day is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.parsing import parse_date, parse_grouped_price, parse_long, parse_us_date, tidy_ticker
from barwise.operators.merge import PAYLOAD, latest_versions
from barwise.operators.quality import rejection_reason
from barwise.sources.deliveries import BAR_TEXT_FIELDS

CLEAN_COLUMNS = ["ticker", "date", *PAYLOAD, "source", "source_id"]


def repaired_fields() -> list[Column]:
    """The typed bar columns over the raw text columns, with readable faults repaired."""
    prices = [parse_grouped_price(name).alias(name) for name in ("open", "high", "low", "close")]
    return [tidy_ticker("ticker").alias("ticker"), F.coalesce(parse_date("date"), parse_us_date("date")).alias("date"),
            *prices, parse_long("volume").alias("volume")]


def delivered_records(raw_history: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """All delivered lines of both tables with their repaired fields, raw text and the reason to reject them, if any.

    Lines that were written twice come twice.
    """
    text = [F.col(name).alias(f"raw_{name}") for name in BAR_TEXT_FIELDS]
    history = raw_history.select(F.lit("history").alias("source"), F.col("record_id").alias("source_id"),
                                 F.lit(None).cast("timestamp").alias("received_at"), *repaired_fields(), *text)
    updates = raw_updates.select(F.lit("update").alias("source"), F.col("update_id").alias("source_id"),
                                 "received_at", *repaired_fields(), *text)
    return history.unionByName(updates).withColumn("reason", rejection_reason())


def clean_bars(records: DataFrame) -> DataFrame:
    """One bar per ticker and day: the latest accepted record of ``delivered_records``. No field is NULL."""
    return latest_versions(records.where(F.col("reason").isNull())).select(*CLEAN_COLUMNS)


def clean_closes(records: DataFrame) -> DataFrame:
    """Ticker, date and close of ``clean_bars``, with each ticker in one partition.

    For steps that follow each ticker through time: they need no exchange of their own, and only what decides over a close is moved.
    """
    accepted = records.where(F.col("reason").isNull()).select("ticker", "date", "close", "source", "source_id", "received_at")
    return latest_versions(accepted.repartition("ticker"), ["close"])


def rejected_records(records: DataFrame) -> DataFrame:
    """Each rejected record once, with its raw text and the reason."""
    raw = [f"raw_{name}" for name in BAR_TEXT_FIELDS]
    return records.where(F.col("reason").isNotNull()).select("source", "source_id", "received_at", *raw, "reason").distinct()


def known_versions(records: DataFrame) -> DataFrame:
    """Every version of each bar, with the time from which and until which it counted.

    The latest accepted history record of a ticker and day counts from the start (``known_from`` is NULL), each accepted update
    from its arrival, and each until the next version arrives (``known_until`` is NULL for the last one).
    Of updates that arrive together only the one with the largest id counts.
    """
    payload = F.struct(*PAYLOAD, "source", "source_id")
    versions = (records.where(F.col("reason").isNull())
                .groupBy("ticker", "date", F.col("received_at").alias("known_from"))
                .agg(F.max_by(payload, "source_id").alias("version")))
    # One row for each arrival of a single bar, so the windows are small.
    arrivals = Window.partitionBy("ticker", "date").orderBy(F.col("known_from").asc_nulls_first())
    return versions.select("ticker", "date", "known_from", F.lead("known_from").over(arrivals).alias("known_until"), "version.*")


def as_known_at(versions: DataFrame, moment: Column) -> DataFrame:
    """The clean bars as they were known at ``moment``, from ``known_versions``."""
    begun = F.col("known_from").isNull() | (F.col("known_from") <= moment)
    return versions.where(begun & (F.col("known_until").isNull() | (F.col("known_until") > moment))).select(*CLEAN_COLUMNS)
