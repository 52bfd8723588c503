"""Validation routes every distinct record to exactly one table, and the
quarantine keeps the delivered text unchanged."""

import os

from pyspark.sql import functions as F

from barwise.operators.quality import REASON_ORDER, route_records, validate_bars
from barwise.plans import tables


def test_only_rejected_records_carry_their_text(spark, data_root):
    checked = validate_bars(tables.raw_history(spark, os.path.join(data_root, "odd")))
    text = F.coalesce(*[F.col(c) for c in checked.columns if c.startswith("raw_")])
    assert {(r.status, r.text) for r in checked.select("status", text.isNotNull().alias("text")).distinct().collect()} == {
        ("valid", False), ("rejected", True)}


def test_quarantine_keeps_raw_text_and_nothing_is_lost(spark, data_root, out_dir):
    folder = os.path.join(data_root, "odd")
    raw = tables.raw_history(spark, folder)
    valid_path, quarantine_path = f"{out_dir}/bars", f"{out_dir}/quarantine"
    route_records(validate_bars(raw), valid_path, quarantine_path)
    valid = spark.read.parquet(valid_path)
    rejected = spark.read.parquet(quarantine_path)
    distinct = raw.select("record_id").distinct().count()
    assert valid.count() + rejected.count() == distinct
    assert valid.join(rejected, "record_id").count() == 0
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= set(REASON_ORDER)
    once = raw.dropDuplicates(["record_id"])
    raw_cols = [c for c in rejected.columns if c.startswith("raw_")]
    joined = rejected.select("record_id", *raw_cols).join(once, "record_id")
    for field in ("date", "open", "high", "low", "close", "volume", "ticker", "exchange"):
        mismatch = joined.where(~F.col(f"raw_{field}").eqNullSafe(F.col(field))).count()
        assert mismatch == 0, field
    assert valid.where(F.col("ticker").isNull() | F.col("date").isNull()
                       | F.col("open").isNull() | F.col("volume").isNull()).count() == 0
