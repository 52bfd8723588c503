"""Running (cumulative) aggregates per group that stay balanced under skew.

A plain ``Window.partitionBy(group)`` puts every row of a group into one task.
That is the cheapest way for groups that are small beside a task's usual share, and
several orders of the same groups then share one exchange. It breaks when one group is huge, for
example the group of rows whose ticker is NULL, which grows with the data. The groups are therefore
counted first, and for the large ones the same ``ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW``
result is computed as a parallel prefix scan:

1. ``repartitionByRange`` on (group, order) cuts the total order into
   ``num_blocks`` contiguous blocks of similar size; Spark samples the keys, so a
   hot group is spread over many blocks.
2. A window over ``(group, block)`` gives each row its running value inside
   its block. No window group is larger than a block.
3. Block totals (a partial aggregate, one row per group and block) go through
   a small window to give each block the aggregate of the same group's earlier
   blocks. Only the first group of a block can have earlier blocks, so this
   offset table has fewer than ``num_blocks`` rows. That bound is why it may be broadcast.
4. Each row combines its in-block value with its block's offset.

Steps 2 and 3 must see the same block of every row. Two reads of one range
exchange need not agree, since the bounds come from a sample. So the
block-numbered rows are stored once as Parquet in the session's shared
scratch folder, and both steps read the columns they need from that copy. The copy also cuts the
lineage, so a lost executor recomputes from it and not from the raw scan.
The order must be total, so end it with a unique key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwise.session import stored

_BLOCK = "_rb_block"
_FUNCS = ("sum", "count", "max", "min", "avg")
#: A group of so many rows is never large: a ticker has no more days.
SMALL_GROUP = 10_000


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: ``output`` = ``func`` of ``column`` so far.

    ``func`` is one of sum, count, max, min, avg. NULL inputs are skipped;
    sum, max, min and avg are NULL while no value has been seen, count is 0.
    """

    output: str
    func: str
    column: str

    def __post_init__(self) -> None:
        if self.func not in _FUNCS:
            raise ValueError(f"unsupported running aggregate {self.func!r}")


def _partial_names(agg: RunningAgg) -> dict[str, str]:
    base = f"_rb_{agg.column}"
    needs = {"sum": ["sum"], "count": ["count"], "max": ["max"], "min": ["min"],
             "avg": ["sum", "count"]}[agg.func]
    return {kind: f"{base}_{kind}" for kind in needs}


def _agg_fn(kind: str):
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind]


def number_blocks(df: DataFrame, group: str, order: Sequence[Column], num_blocks: int) -> DataFrame:
    """Rows of ``df`` with ``_rb_block``: the index of their contiguous range of
    (group, order), stored so that every later read sees the same blocks.
    Blocks have similar row counts whatever the group sizes."""
    ranged = df.repartitionByRange(num_blocks, F.col(group).asc_nulls_first(), *order)
    return stored(ranged.withColumn(_BLOCK, F.spark_partition_id()), "blocks")


def running_aggregates(df: DataFrame, group: str, order: Sequence[Column],
                       aggs: Sequence[RunningAgg], num_blocks: int | None = None) -> DataFrame:
    """Add running aggregates per ``group`` along ``order``.

    ``group`` may hold NULLs; the NULL rows form one group. ``order`` is a list
    of sort expressions (with explicit null placement) ending with a unique
    key. The result has the input's rows and columns plus one column per
    aggregate. Row order is not kept. With ``num_blocks``, every group is cut into
    blocks, whatever its size.
    """
    return running_passes(df, group, [(order, aggs)], num_blocks)


def running_passes(df: DataFrame, group: str, passes: Sequence[tuple[Sequence[Column], Sequence[RunningAgg]]],
                   num_blocks: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Like :func:`running_aggregates` for several orders, each with its own aggregates.

    Groups are counted once, and small ones are moved once for all orders. If ``df`` takes work to build, ``counted`` may name
    a plainer table to count instead, in which every group has at least as many rows.
    """
    if num_blocks is not None:
        return _in_blocks(df, group, passes, num_blocks)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = stored((df if counted is None else counted).groupBy(F.col(group).alias("_rb_group")).agg(F.count(F.lit(1)).alias("_rb_rows")), "group-sizes")
    facts = sizes.agg(F.sum("_rb_rows").alias("total"), F.max("_rb_rows").alias("largest")).first()
    limit = max(SMALL_GROUP, (facts.total or 0) // tasks)
    # A group is large if it outweighs a task's share, so there are fewer of them than tasks.
    large = F.broadcast(sizes.where(F.col("_rb_rows") > limit))
    same = F.col(group).eqNullSafe(F.col("_rb_group"))
    out = df.join(large, same, "left_anti")
    for order, aggs in passes:
        rows = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.select("*", *[_running(agg, rows).alias(agg.output) for agg in aggs])
    if (facts.largest or 0) <= limit:
        return out
    return out.unionByName(_in_blocks(df.join(large, same, "left_semi"), group, passes, tasks))


def _running(agg: RunningAgg, rows: WindowSpec) -> Column:
    if agg.func == "avg":
        return F.try_divide(F.sum(agg.column).over(rows).cast("double"), F.count(agg.column).over(rows))
    return _agg_fn(agg.func)(agg.column).over(rows)


def _in_blocks(df: DataFrame, group: str, passes: Sequence[tuple[Sequence[Column], Sequence[RunningAgg]]], num_blocks: int) -> DataFrame:
    for order, aggs in passes:
        df = _prefix_scan(df, group, order, aggs, num_blocks)
    return df


def _prefix_scan(df: DataFrame, group: str, order: Sequence[Column], aggs: Sequence[RunningAgg], num_blocks: int) -> DataFrame:
    partials: dict[str, tuple[str, str]] = {}
    for agg in aggs:
        for kind, name in _partial_names(agg).items():
            partials[name] = (kind, agg.column)

    keyed = number_blocks(df, group, order, num_blocks)

    in_block = (Window.partitionBy(group, _BLOCK).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed.select(
        "*", *[_agg_fn(kind)(col).over(in_block).alias(name)
               for name, (kind, col) in partials.items()])

    totals = keyed.groupBy(group, _BLOCK).agg(
        *[_agg_fn(kind)(col).alias(name) for name, (kind, col) in partials.items()])
    earlier = (Window.partitionBy(group).orderBy(_BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    combine = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
    offsets = (totals
               .select(group, _BLOCK,
                       F.count(F.lit(1)).over(earlier).alias("_rb_prior_blocks"),
                       *[combine[kind](name).over(earlier).alias(name + "_prior")
                         for name, (kind, _) in partials.items()])
               .where(F.col("_rb_prior_blocks") > 0)
               .drop("_rb_prior_blocks"))

    off = offsets.alias("_rb_off")
    joined = local.alias("_rb_loc").join(
        F.broadcast(off),
        (F.col(f"_rb_loc.{group}").eqNullSafe(F.col(f"_rb_off.{group}")))
        & (F.col(f"_rb_loc.{_BLOCK}") == F.col(f"_rb_off.{_BLOCK}")),
        "left",
    )

    def merged(name: str) -> Column:
        kind, _ = partials[name]
        loc, prior = F.col(f"_rb_loc.{name}"), F.col(f"_rb_off.{name}_prior")
        if kind == "count":
            return loc + F.coalesce(prior, F.lit(0))
        if kind == "sum":
            return F.when(loc.isNull() & prior.isNull(), F.lit(None)).otherwise(
                F.coalesce(loc, F.lit(0)) + F.coalesce(prior, F.lit(0)))
        if kind == "max":
            return F.greatest(loc, prior)
        return F.least(loc, prior)

    outputs = []
    for agg in aggs:
        names = _partial_names(agg)
        if agg.func == "avg":
            total, count = merged(names["sum"]), merged(names["count"])
            value = F.when(count > 0, total.cast("double") / count)
        else:
            value = merged(names[agg.func])
        outputs.append(value.alias(agg.output))

    return joined.select(*[F.col(f"_rb_loc.{c}") for c in df.columns], *outputs)


def with_group_extreme(df: DataFrame, group: str, column: str, output: str, func: str) -> DataFrame:
    """Add the ``max`` or ``min`` of ``column`` over each row's group.

    This is what a running maximum in descending order shows on every row. It
    needs one partial aggregate and a join, no ordered pass. NULLs form one group.
    """
    extremes = df.groupBy(F.col(group).alias("_ge_group")).agg(_agg_fn(func)(column).alias(output))
    return df.join(extremes, F.col(group).eqNullSafe(F.col("_ge_group")), "left").drop("_ge_group")
