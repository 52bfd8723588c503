"""Stocks whose returns move together.

Two stocks are compared only if they can share enough days. The histories are sorted by start and end and stored in slices of some hundred
stocks. Every two slices that share enough time meet in a join that reads the stored slices again and moves none of them, so what is
written grows with the returns and not with the pairs. Matrix products over tickers times days then compare the
stocks of two slices, and only the nearest peers of each ticker are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import stored

#: Histories that start in the same period of so many days are sorted by their end.
PERIOD_DAYS = 180
#: Returns in a stored part, on average. A part holds one or more slices.
PART_RETURNS = 250_000
#: Tickers in a slice, at most.
SLICE_TICKERS = 500
SLICE_SCHEMA = "first_day int, last_day int, tickers array<string>, sizes array<int>, days binary, changes binary"
PEERS_SCHEMA = "ticker string, peer string, n_days long, correlation double, rounded double"


def _correlations(left: np.ndarray, right: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of every row of ``left`` with every row of ``right``; NaN where there is none.

    Rows hold NaN on days without a return.
    """
    def parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        has = ~np.isnan(rows)
        # Taking off each row's mean changes no correlation, and keeps the sums small.
        mean = np.nansum(rows, axis=1, keepdims=True) / np.maximum(has.sum(axis=1, keepdims=True), 1)
        centred = np.nan_to_num(rows - mean)
        return has.astype(float), centred, centred**2

    (has_l, l, ll), (has_r, r, rr) = parts(left), parts(right)
    days = has_l @ has_r.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_l, sum_r, squares_l, squares_r = l @ has_r.T, has_l @ r.T, ll @ has_r.T, has_l @ rr.T
        spread_l, spread_r = squares_l - sum_l**2 / days, squares_r - sum_r**2 / days
        found = (l @ r.T - sum_l * sum_r / days) / np.sqrt(spread_l * spread_r)
    enough = days >= least_days
    # Where hardly any spread is left, rounding decides: these few pairs are computed from their own days.
    unsure = enough & ~((spread_l > 1e-6 * squares_l) & (spread_r > 1e-6 * squares_r))
    for i, j in np.argwhere(unsure):
        both = ~np.isnan(left[i]) & ~np.isnan(right[j])
        x, y = left[i][both], right[j][both]
        found[i, j] = np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
    return days.astype(np.int64), np.where(enough, found, np.nan)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one ticker each as slices of up to ``SLICE_TICKERS``, with the tickers of a slice in order of their symbols."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_TICKERS):
            part = batch.slice(at, SLICE_TICKERS).sort_by("ticker")
            days, changes = (part[name].flatten().to_numpy() for name in ("day", "change"))
            values = [days.min(), days.max(), part["ticker"].to_pylist(), part["day"].value_lengths().to_pylist(),
                      days.astype(np.int32).tobytes(), changes.tobytes()]
            types = [pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                             ["first_day", "last_day", "tickers", "sizes", "days", "changes"])


@dataclass(frozen=True)
class _Slice:
    """The tickers of a slice in order of their symbols. ``rows`` has a column for each day of ``calendar``, NaN where there is no return."""

    tickers: pa.Array
    calendar: np.ndarray
    rows: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int, side: str) -> _Slice:
        tickers, sizes = (batch[f"{side}_{name}"][row].values for name in ("tickers", "sizes"))
        days, changes = (np.frombuffer(batch[f"{side}_{name}"][row].as_buffer(), kind) for name, kind in (("days", np.int32), ("changes", float)))
        calendar, columns = np.unique(days, return_inverse=True)
        rows = np.full((len(tickers), len(calendar)), np.nan)
        rows[np.repeat(np.arange(len(tickers)), sizes.to_numpy()), columns] = changes
        return cls(tickers, calendar, rows)


def _nearest(tickers: pa.Array, peers: pa.Array, days: np.ndarray, values: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest of ``peers`` for each of ``tickers``, in the columns of ``PEERS_SCHEMA``."""
    rounded = np.round(values, 9)
    # NaN comes last. ``peers`` is in order of the symbols, which a stable sort keeps among ties.
    near = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(tickers)), near.shape[1])
    column = near.ravel()
    kept = np.isfinite(values[row, column])
    row, column = row[kept], column[kept]
    return pa.RecordBatch.from_arrays([tickers.take(pa.array(row)), peers.take(pa.array(column)), pa.array(days[row, column]),
                                       pa.array(values[row, column]), pa.array(rounded[row, column])],
                                      ["ticker", "peer", "n_days", "correlation", "rounded"])


def correlated_tickers(returns: DataFrame, k: int = 5, least_days: int = 120, period_days: int = PERIOD_DAYS,
                       part_returns: int = PART_RETURNS) -> DataFrame:
    """The ``k`` tickers whose returns correlate most with each ticker's own: ticker, rank, peer, n_days and correlation.

    ``returns`` has one row per ticker and date with its close_return, which may be NULL. Two tickers are compared over the dates on
    which both have a return. Pairs with fewer than ``least_days`` of them, or with a constant return on either side, have no
    correlation. Correlations that are equal to 9 decimals tie, and ties go by the peer's symbol.
    """
    dated = returns.where(F.col("close_return").isNotNull())
    day = F.unix_date("date")
    series = dated.groupBy("ticker").agg(F.collect_list(F.struct(day.alias("day"), F.col("close_return").alias("change"))).alias("steps"),
                                         F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                                         (F.min("close_return") < F.max("close_return")).alias("varies"))
    # A ticker has no more returns than the calendar has days. Those that cannot have a peer are left out.
    series = stored(series.where((F.size("steps") >= least_days) & F.col("varies")).drop("varies"), "return-series")
    total = series.agg(F.sum(F.size("steps"))).first()[0] or 0
    sorted_by = [F.floor(F.col("first_day") / period_days), F.col("last_day"), F.col("ticker")]
    parts = series.repartitionByRange(total // part_returns + 1, *sorted_by).sortWithinPartitions(*sorted_by)
    slices = stored(parts.select("ticker", "steps.day", "steps.change").mapInArrow(_packed, SLICE_SCHEMA)
                    .withColumn("slice", F.monotonically_increasing_id()), "return-slices")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, left = None, None
        for batch in batches:
            for row in range(len(batch)):
                here, there = batch["left_slice"][row].as_py(), batch["right_slice"][row].as_py()
                # One slice meets many others in a row.
                if here != seen:
                    seen, left = here, _Slice.read(batch, row, "left")
                right = left if here == there else _Slice.read(batch, row, "right")
                shared, own, other = np.intersect1d(left.calendar, right.calendar, assume_unique=True, return_indices=True)
                if len(shared) < least_days:
                    continue
                days, values = _correlations(left.rows[:, own], right.rows[:, other], least_days)
                if here == there:
                    np.fill_diagonal(values, np.nan)
                else:
                    yield _nearest(right.tickers, left.tickers, days.T, values.T, k)
                yield _nearest(left.tickers, right.tickers, days, values, k)

    left, right = (slices.select([F.col(name).alias(f"{side}_{name}") for name in slices.columns]) for side in ("left", "right"))
    shared_time = F.least("left_last_day", "right_last_day") - F.greatest("left_first_day", "right_first_day") + 1
    # Every pair of partitions is a task, which reads both from storage.
    pairs = left.join(right.hint("shuffle_replicate_nl"), (F.col("left_slice") <= F.col("right_slice")) & (shared_time >= least_days))
    peers = pairs.mapInArrow(compared, PEERS_SCHEMA)
    order = Window.partitionBy("ticker").orderBy(F.desc("rounded"), "peer")
    ranked = peers.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("ticker", "rank", "peer", "n_days", "correlation")
