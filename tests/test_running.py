"""Skew-safe running aggregates against a brute-force Python computation."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwise.operators.running import RunningAgg, running_aggregates, running_passes

AGGS = [RunningAgg("s", "sum", "v"), RunningAgg("c", "count", "v"), RunningAgg("mx", "max", "v"),
        RunningAgg("mn", "min", "v"), RunningAgg("a", "avg", "v")]


def brute_force(rows):
    """rows: (id, g, v). Order inside g: v descending NULLs last, then id."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for items in groups.values():
        items.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0]))
        seen = []
        for rid, _, v in items:
            if v is not None:
                seen.append(v)
            out[rid] = (sum(seen) if seen else None, len(seen), max(seen) if seen else None,
                        min(seen) if seen else None, sum(seen) / len(seen) if seen else None)
    return out


def run(spark, rows, blocks):
    df = spark.createDataFrame(rows, "id long, g string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = running_aggregates(df, "g", order, AGGS, num_blocks=blocks).collect()
    return {r.id: (r.s, r.c, r.mx, r.mn, r.a) for r in got}


def same(a, b):
    for x, y in zip(a, b):
        if x is None or y is None:
            assert x is None and y is None
        else:
            assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


def test_hot_group_spread_over_blocks_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One group holds a third of the rows, the NULL group a sixth; ties are common.
        g = "HOT" if i % 3 == 0 else (None if i % 6 == 1 else f"T{rng.randint(0, 40)}")
        v = None if rng.random() < 0.1 else float(rng.randint(-5, 5))
        rows.append((i, g, v))
    expected = brute_force(rows)
    for blocks in (1, 5, 23):
        got = run(spark, rows, blocks)
        assert got.keys() == expected.keys()
        for k in expected:
            same(got[k], expected[k])


def test_all_null_values_give_null_and_zero_count(spark):
    rows = [(1, "A", None), (2, "A", None), (3, None, None)]
    got = run(spark, rows, 3)
    assert got[1] == (None, 0, None, None, None)
    assert got[3] == (None, 0, None, None, None)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]),
                          st.one_of(st.none(), st.integers(-3, 3).map(float))),
                min_size=1, max_size=40),
       st.integers(1, 6))
def test_property_matches_brute_force(spark, pairs, blocks):
    rows = [(i, g, v) for i, (g, v) in enumerate(pairs)]
    expected = brute_force(rows)
    got = run(spark, rows, blocks)
    for k in expected:
        same(got[k], expected[k])


def test_offset_table_is_broadcast_not_shuffled(spark):
    df = spark.range(200).select(F.col("id"), (F.col("id") % 3).cast("string").alias("g"),
                                 (F.col("id") % 7).cast("double").alias("v"))
    out = running_aggregates(df, "g", [F.col("v").desc_nulls_last(), F.col("id").asc()], AGGS, 4)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("blocks", [2, 9])
def test_row_count_preserved(spark, blocks):
    df = spark.range(500).select("id", F.lit(None).cast("string").alias("g"),
                                 F.col("id").cast("double").alias("v"))
    out = running_aggregates(df, "g", [F.col("v").desc_nulls_last(), F.col("id").asc()], AGGS, blocks)
    assert out.count() == 500
    last = out.where(F.col("id") == 0).first()
    assert last.c == 500 and last.s == sum(range(500))


def test_result_does_not_depend_on_input_partitioning(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["A", "B", None]), float(rng.randint(-3, 3))) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    base = {r.id: (r.s, r.c) for r in running_aggregates(df, "g", order, AGGS, 4).collect()}
    for parts in (1, 13):
        again = running_aggregates(df.repartition(parts), "g", order, AGGS, 7).collect()
        for r in again:
            assert r.c == base[r.id][1]
            assert math.isclose(r.s, base[r.id][0], rel_tol=1e-12, abs_tol=1e-12)


def test_hot_group_is_spread_evenly_over_blocks(spark):
    from barwise.operators.running import number_blocks

    # Half the rows belong to one ticker, a sixth to the NULL ticker.
    df = spark.range(60000).select(
        "id",
        F.when(F.col("id") % 2 == 0, F.lit("HOT"))
        .when(F.col("id") % 6 == 1, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("T"), (F.col("id") % 97).cast("string"))).alias("g"),
        (F.col("id") % 5).cast("double").alias("v"))
    blocks = number_blocks(df, "g", [F.col("v").desc_nulls_last(), F.col("id").asc()], 12)
    sizes = [r["count"] for r in blocks.groupBy("_rb_block").count().collect()]
    assert sum(sizes) == 60000
    assert max(sizes) <= 2.5 * (60000 / 12)
    hot_blocks = blocks.where(F.col("g") == "HOT").select("_rb_block").distinct().count()
    assert hot_blocks >= 5


def test_small_groups_move_once_for_all_orders_and_large_ones_are_cut(spark, monkeypatch):
    from barwise.operators import running

    # Made-up groups: "big" outweighs a task's share, the others do not.
    rows = [("big" if i % 3 else f"g{i % 7}", i * 37 % 101, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    passes = [([F.col("v").desc(), F.col("id").asc()], [RunningAgg("top", "sum", "v")]), ([F.col("id").asc()], [RunningAgg("far", "avg", "v")])]
    plan = running.running_passes(df, "g", passes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(g#") == 1
    monkeypatch.setattr(running, "SMALL_GROUP", 100)
    got = {r.id: (r.top, r.far) for r in running.running_passes(df, "g", passes).collect()}
    want = {}
    for group in {g for g, _, _ in rows}:
        own = [(v, i) for g, v, i in rows if g == group]
        total = 0
        for v, i in sorted(own, key=lambda r: (-r[0], r[1])):
            total += v
            want[i] = [total]
        total = 0
        for n, (v, i) in enumerate(sorted(own, key=lambda r: r[1]), 1):
            total += v
            want[i].append(total / n)
    assert got.keys() == want.keys()
    assert all(got[i][0] == want[i][0] and abs(got[i][1] - want[i][1]) < 1e-9 for i in want)


def test_groups_are_counted_in_the_plainer_table_alone(spark):
    rows = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 3.0), (None, 3, 5.0)], "g string, i long, x double")
    passes = [([F.col("i").asc()], [RunningAgg("total", "sum", "x")])]
    got = running_passes(rows, "g", passes, counted=rows.union(rows)).select("i", "total").collect()
    assert sorted(map(tuple, got)) == [(1, 2.0), (2, 5.0), (3, 5.0)]
    # These made-up rows fail as soon as they are read.
    running_passes(rows.where(F.assert_true(F.col("i") < 0).isNull()), "g", passes, counted=rows)
