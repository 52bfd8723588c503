import datetime

import pytest
from pyspark.sql import functions as F

from barwise.operators.merge import history_versions, latest_versions, update_versions, upsert
from barwise.plans.upkeep import TickerReportStore, merged_report
from barwise.sources.bar_table import BarTable
from barwise.sources.deliveries import RAW_HISTORY_SCHEMA, RAW_UPDATES_SCHEMA, typed_bars, typed_updates


def ts(day, hour=18):
    return datetime.datetime(2024, 10, day, hour, 0, 0)


@pytest.fixture()
def history(spark):
    rows = [
        (1, "2024-09-30", "10", "11", "9", "10.5", "100", "AAA", "X", "f"),
        (2, "2024-09-30", "10", "11", "9", "10.7", "120", "AAA", "X", "restated"),
        (3, "2024-09-30", "20", "21", "19", "20", "50", "BBB", "X", "f"),
        (4, "2024-09-27", "20", "21", "19", "19", "50", "BBB", "X", "f"),
        (5, None, "1", "1", "1", "1", "1", "BBB", "X", "f"),
        (6, "2024-09-30", "1", "1", "1", "1", "1", None, "X", "f"),
    ]
    return typed_bars(spark.createDataFrame(rows, RAW_HISTORY_SCHEMA))


@pytest.fixture()
def updates(spark):
    rows = [
        (10, 0, ts(1), "2024-10-01", "10", "12", "9", "11", "200", "AAA", "X"),
        (10, 0, ts(1), "2024-10-01", "10", "12", "9", "11", "200", "AAA", "X"),  # exact repeat
        (11, 1, ts(2), "2024-09-30", "20", "22", "19", "21", "70", "BBB", "X"),  # correction
        (12, 2, ts(3), "2024-10-01", "10", "12", "9", "11.5", "210", "AAA", "X"),  # correction
        (13, 2, ts(3), "2024-10-01", "10", "12", "9", "11.4", "205", "AAA", "X"),  # tie, smaller id
        (14, 3, ts(4), "2024-10-03", "5", "6", "4", "5.5", "9", "CCC", "X"),  # new key
        (15, 3, ts(4), None, "5", "6", "4", "5.5", "9", "CCC", "X"),
    ]
    return typed_updates(spark.createDataFrame(rows, RAW_UPDATES_SCHEMA))


def as_dict(df):
    return {(r.ticker, r.date.isoformat()): r.asDict() for r in df.collect()}


def test_latest_version_wins(history, updates):
    merged = as_dict(latest_versions(history_versions(history).unionByName(update_versions(updates))))
    assert len(merged) == 5
    assert merged[("AAA", "2024-09-30")]["source_id"] == 2
    assert merged[("BBB", "2024-09-30")]["source_id"] == 11
    assert merged[("BBB", "2024-09-27")]["source"] == "history"
    assert merged[("CCC", "2024-10-03")]["source"] == "update"


def test_tie_on_arrival_goes_to_larger_update_id(history, updates):
    merged = as_dict(latest_versions(history_versions(history).unionByName(update_versions(updates))))
    assert merged[("AAA", "2024-10-01")]["source_id"] == 13


def test_upsert_is_idempotent_and_batch_order_free(history, updates):
    base = latest_versions(history_versions(history))
    inc = update_versions(updates)
    once = as_dict(upsert(base, inc))
    twice = as_dict(upsert(upsert(base, inc), inc))
    stepwise = base
    for b in range(4):
        stepwise = upsert(stepwise, update_versions(updates.where(F.col("batch_id") == b)))
    assert once == twice == as_dict(stepwise)


def test_store_resumes_after_stop_and_equals_full_recompute(spark, history, updates, out_dir):
    full = latest_versions(history_versions(history).unionByName(update_versions(updates)))
    expected = as_dict(merged_report(full, num_blocks=2))

    store = TickerReportStore(spark, out_dir, num_buckets=4)
    assert store.initialize(history)
    store.run(updates, until_batch=1)
    # Simulate a stop after staging: stage batch 2 by hand, without the copy.
    reopened = TickerReportStore(spark, out_dir, num_buckets=4)
    step, committed, pending = reopened.state()
    assert committed == 1 and pending is None
    reopened._log(step, 2, 2, "staged")
    stage = reopened._path("staging")
    cur = reopened.bars().withColumn("bucket", reopened.bucket_of())
    merged = upsert(cur, update_versions(updates.where(F.col("batch_id") == 2)))
    merged = merged.withColumn("bucket", reopened.bucket_of())
    merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{stage}/bars")
    merged_report(merged).write.mode("overwrite").partitionBy("bucket").parquet(f"{stage}/report")
    again = TickerReportStore(spark, out_dir, num_buckets=4)
    assert again.state()[2]["step"] == step
    assert again.run(updates) == 3
    assert again.state()[1] == 3
    got = as_dict(again.report())
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        for col, value in row.items():
            if isinstance(value, float):
                assert got[key][col] == pytest.approx(value, rel=1e-9), (key, col)
            else:
                assert got[key][col] == value, (key, col)
    with pytest.raises(ValueError):
        again.apply(updates, 3, 3)


def test_batch_by_batch_equals_one_step(spark, history, updates, out_dir):
    one = TickerReportStore(spark, out_dir + "/one", num_buckets=3)
    one.initialize(history)
    one.run(updates)
    each = TickerReportStore(spark, out_dir + "/each", num_buckets=3)
    each.initialize(history)
    assert each.run(updates, batches_per_step=1) == 3
    assert each.state()[0] == 5  # the initial step plus one step per batch
    a, b = as_dict(one.report()), as_dict(each.report())
    assert a.keys() == b.keys()
    for key, row in a.items():
        for col, value in row.items():
            if isinstance(value, float):
                assert b[key][col] == pytest.approx(value, rel=1e-9), (key, col)
            else:
                assert b[key][col] == value, (key, col)


def test_stored_bars_are_updated_month_by_month(spark, history, updates, out_dir):
    table = BarTable(spark, out_dir)
    assert table.read() is None and table.merge(history_versions(history.limit(0))) == []
    assert table.merge(history_versions(history)) == ["2024-09"]
    for batch in range(4):
        months = table.merge(update_versions(updates.where(F.col("batch_id") == batch)))
        assert months == (["2024-09"] if batch == 1 else ["2024-10"])
    everything = as_dict(latest_versions(history_versions(history).unionByName(update_versions(updates))))
    assert as_dict(table.read()) == everything
    table.merge(update_versions(updates))
    assert as_dict(table.read()) == everything and table.read().count() == len(everything)


def test_a_merge_that_stopped_is_finished_by_the_next_one(spark, history, updates, out_dir, monkeypatch):
    table = BarTable(spark, out_dir)
    table.merge(history_versions(history))
    with monkeypatch.context() as patch:
        patch.setattr(BarTable, "_replace", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.merge(update_versions(updates.where("batch_id < 3")))
    BarTable(spark, out_dir).merge(update_versions(updates.where("batch_id = 3")))
    assert as_dict(table.read()) == as_dict(latest_versions(history_versions(history).unionByName(update_versions(updates))))
