"""Record validation and quarantine routing.

A record is checked in a fixed order and the first failing check names the
rejection reason: ``ticker`` (NULL ticker), ``date`` (no valid ISO date),
``price`` (any of open, high, low, close unparsable) and ``volume``
(unparsable volume). Everything else is valid: odd case or padding, long
tickers, zero opens or volumes and restated records are left to the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize
from barwise.sources.deliveries import BAR_TEXT_FIELDS, typed_fields

REASON_ORDER = ("ticker", "date", "price", "volume")


def rejection_reason() -> Column:
    """The first failing check over typed bar columns, NULL when all pass."""
    price_missing = (F.col("open").isNull() | F.col("high").isNull()
                     | F.col("low").isNull() | F.col("close").isNull())
    return (F.when(F.col("ticker").isNull(), F.lit("ticker"))
            .when(F.col("date").isNull(), F.lit("date"))
            .when(price_missing, F.lit("price"))
            .when(F.col("volume").isNull(), F.lit("volume")))


def with_status(typed: DataFrame) -> DataFrame:
    """Add ``reason`` and ``status`` ('valid' or 'rejected')."""
    return typed.withColumn("reason", rejection_reason()).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))


def validate_bars(raw_history: DataFrame, key: str = "record_id",
                  stamps: tuple[str, ...] = ()) -> DataFrame:
    """Type and check each distinct record, keeping the raw text of a rejected one beside it.

    Raw fields are kept as ``raw_<name>`` so a quarantined record can be
    inspected exactly as delivered. They are NULL for valid records, which
    therefore take less memory while repeated records are removed.
    """
    text = [c for c in BAR_TEXT_FIELDS if c in raw_history.columns]
    typed = raw_history.select(key, *stamps, *typed_fields(), F.struct(*text).alias("_raw"))
    once = typed.withColumn("_raw", F.when(rejection_reason().isNotNull(), F.col("_raw"))).distinct()
    return with_status(once.select("*", *[F.col(f"_raw.{c}").alias(f"raw_{c}") for c in text]).drop("_raw"))


def route_records(checked: DataFrame, valid_path: str, quarantine_path: str,
                  mode: str = "overwrite", key: str = "record_id",
                  stamps: tuple[str, ...] = ()) -> None:
    """Write valid records as typed bars and rejected ones, with their typed
    fields, raw text and reason, to the quarantine table.

    ``checked`` is checkpointed first, so the source is scanned and
    de-duplicated once and both tables come from the same rows.
    """
    checked = materialize(checked)
    typed_cols = [key, *stamps, "date", "open", "high", "low", "close", "volume", "ticker"]
    raw_cols = [c for c in checked.columns if c.startswith("raw_")]
    (checked.where(F.col("status") == "valid").select(*typed_cols)
     .write.mode(mode).parquet(valid_path))
    (checked.where(F.col("status") == "rejected")
     .select(*typed_cols, *raw_cols, "reason")
     .write.mode(mode).parquet(quarantine_path))
