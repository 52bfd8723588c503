import datetime
import os

from pyspark.sql import functions as F

from barwise.sources.deliveries import RAW_UPDATES_SCHEMA
from barwise.streaming.ingest import ingest_micro_batch, ingested_lines, start_bar_ingest
from barwise.streaming.market_summary import current_summary, start_market_summary


def ts(day):
    return datetime.datetime(2024, 10, day, 20, 0, 0)


FIRST = [
    (1, 0, ts(1), "2024-10-01", "10", "11", "9", "10.5", "100", "AAA", "X"),
    (1, 0, ts(1), "2024-10-01", "10", "11", "9", "10.5", "100", "AAA", "X"),  # exact repeat
    (2, 0, ts(1), "2024-10-01", "20", "21", "19", "19", "50", "BBB", "X"),
    (3, 0, ts(1), "bad-date", "20", "21", "19", "19", "50", "BBB", "X"),
    (4, 0, ts(1), "2024-10-01", "N/A", "21", "19", "19", "50", None, "X"),
]
SECOND = [
    (1, 0, ts(1), "2024-10-01", "10", "11", "9", "10.5", "100", "AAA", "X"),  # repeat, later file
    (5, 1, ts(2), "2024-10-01", "20", "22", "19", "22", "70", "BBB", "X"),  # correction
    (6, 1, ts(2), "2024-10-02", "10", "11", "9", "11", "12.5", "AAA", "X"),  # fractional volume
    (7, 2, ts(3), "2024-10-01", "20", "22", "19", "22", "70", "BBB", "X"),  # re-send
]


def land_partitioned(spark, rows, folder):
    spark.createDataFrame(rows, RAW_UPDATES_SCHEMA).coalesce(1).write.mode("append").partitionBy(
        "batch_id").parquet(folder)


def test_ingest_exactly_once_across_restart_and_replay(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    valid, quarantine = os.path.join(out_dir, "bars"), os.path.join(out_dir, "quarantine")
    ckpt = os.path.join(out_dir, "ckpt")
    land_partitioned(spark, FIRST, landing)
    start_bar_ingest(spark, landing, valid, quarantine, ckpt).awaitTermination()
    land_partitioned(spark, SECOND, landing)
    start_bar_ingest(spark, landing, valid, quarantine, ckpt).awaitTermination()
    # Replaying a micro-batch (as after a failure before the checkpoint commit) adds nothing.
    ingest_micro_batch(spark.createDataFrame(SECOND, RAW_UPDATES_SCHEMA), valid, quarantine)
    rows = {r.update_id: r for r in ingested_lines(spark, valid, quarantine).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert ingested_lines(spark, valid, quarantine).count() == 7
    assert rows[3].reason == "date" and rows[4].reason == "ticker" and rows[6].reason == "volume"
    assert rows[1].status == "valid" and rows[7].status == "valid"


def test_market_summary_replaces_corrections(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    latest, summary = os.path.join(out_dir, "latest"), os.path.join(out_dir, "summary")
    ckpt = os.path.join(out_dir, "ckpt")
    land_partitioned(spark, FIRST, landing)
    start_market_summary(spark, landing, latest, summary, ckpt).awaitTermination()
    first = {r.date.isoformat(): r for r in current_summary(spark, summary).collect()}
    assert first["2024-10-01"].n_bars == 2
    land_partitioned(spark, SECOND, landing)
    start_market_summary(spark, landing, latest, summary, ckpt).awaitTermination()
    got = {r.date.isoformat(): r for r in current_summary(spark, summary).collect()}
    day = got["2024-10-01"]
    assert day.n_bars == 2
    # AAA +5%, BBB corrected to +10% (the re-send carries the same values).
    assert abs(day.sum_daily_return - 15.0) < 1e-9
    assert abs(day.max_daily_return - 10.0) < 1e-9
    assert got["2024-10-02"].n_bars == 1


def test_summary_finishes_a_staged_copy_after_a_stop_and_a_replay(spark, out_dir, monkeypatch):
    from barwise.streaming import market_summary as ms

    latest, summary = os.path.join(out_dir, "latest"), os.path.join(out_dir, "summary")
    staging = os.path.join(out_dir, "staging")
    def batch(rows):
        return spark.createDataFrame(rows, RAW_UPDATES_SCHEMA)

    ms.summarize_micro_batch(batch(FIRST), latest, summary, staging)

    real_copy = ms._copy_staged

    def stop_in_copy(spark, staging, stage, latest_path, summary_path):
        # Made-up stop: the state table is copied, the summary is not.
        ms._overwrite_months(spark.read.parquet(f"{staging}/slot/latest"), latest_path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(ms, "_copy_staged", stop_in_copy)
    try:
        ms.summarize_micro_batch(batch(SECOND), latest, summary, staging)
    except RuntimeError:
        pass
    monkeypatch.setattr(ms, "_copy_staged", real_copy)
    assert len(ms._pending_stages(spark, staging)) == 1
    ms.summarize_micro_batch(batch([SECOND[0]]), latest, summary, staging)
    got = {r.date.isoformat(): r for r in ms.current_summary(spark, summary).collect()}
    assert abs(got["2024-10-01"].sum_daily_return - 15.0) < 1e-9
    assert got["2024-10-02"].n_bars == 1
    assert ms._pending_stages(spark, staging) == []


def test_each_halt_is_alerted_once_in_any_order(spark, out_dir):
    from barwise.streaming.halts import current_halts, raise_alerts, raised_alerts

    def line(number, received, day, ticker="AAAAA", volume="0"):
        return (number, 0, ts(received), f"2024-10-{day:02}", "10", "11", "9", "10", volume, ticker, "X")

    def state(root):
        alerts = sorted((r.ticker, r.halted_from.day, r.halted_to.day) for r in raised_alerts(spark, root).collect())
        found = sorted((r.ticker, r.halted_from.day, r.halted_to.day, r.n_days, r.raised_at.day) for r in current_halts(spark, root).collect())
        return alerts, found

    # A halt over a weekend, one that a late line joins to it, a correction that is too old, a bar that is no halt.
    batches = [[line(1, 4, 4), line(2, 4, 4, " bbbbb")], [line(3, 7, 7), line(3, 7, 7), line(4, 7, 7, "CCCCC", "5")],
               [line(5, 14, 14), line(6, 20, 4, "CCCCC")], [line(7, 15, 10), line(8, 16, 4, None)], []]
    want = [("AAAAA", 4, 14, 4, 4), ("BBBBB", 4, 4, 1, 4)]
    root = f"{out_dir}/halts"
    for number, rows in enumerate(batches):
        raise_alerts(spark.createDataFrame(rows, RAW_UPDATES_SCHEMA), number, root)
    once = state(root)
    assert once == ([("AAAAA", 4, 4), ("AAAAA", 14, 14), ("BBBBB", 4, 4)], want)
    # The last micro-batches are repeated, as after a stop before they were committed.
    for number in (3, 4):
        raise_alerts(spark.createDataFrame(batches[number], RAW_UPDATES_SCHEMA), number, root)
    assert state(root) == once
    backwards = f"{out_dir}/backwards"
    for number, rows in enumerate(reversed(batches)):
        raise_alerts(spark.createDataFrame(rows, RAW_UPDATES_SCHEMA), number, backwards)
    assert state(backwards)[1] == want
