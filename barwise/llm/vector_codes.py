"""Compression of vectors to short codes, with one codebook for each part of the vector.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks are fitted by k-means.
Few parts change their entry after the first round, so most are not compared
with all entries again: each part keeps the distance to its second nearest entry
and the round in which that was measured. As every codebook since then is kept,
it is known how far the entries have moved in all since that round, which is less
than the sum of their steps. Only a part that another entry may have come
nearer to is scanned anew. The results are those of a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import stored

#: Largest size of a component after scaling; squared distances stay exact up to it.
LARGEST = 1 << 22
#: Stands for the distance to a second entry where there is only one.
_NONE = 1 << 60
_STATE = ["codes", "rounds", "others"]
_STATE_TYPES = "codes array<int>, rounds array<int>, others array<bigint>"


def is_finite(vector: Column) -> Column:
    """True for vectors without NULL, NaN and infinite components; NULL vectors give NULL."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def displacements(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far entries moved from each round to the last one.

    ``history`` is (rounds, entries, components). The result holds, for each
    round and entry, the net displacement of that entry, and the largest one among the others.
    """
    moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=2).astype(float))
    others = np.zeros_like(moved)
    if moved.shape[1] > 1:
        order = np.argsort(-moved, axis=1)
        rows = np.arange(len(moved))
        others[:] = moved[rows, order[:, 0]][:, None]
        others[rows, order[:, 0]] = moved[rows, order[:, 1]]
    return moved, others


def scan(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``parts``, and the squared distance to the second nearest."""
    # Whole numbers below 2**53, so floating point is exact.
    x, entries = parts.astype(float), book.astype(float)
    distances = (x**2).sum(1)[:, None] - 2 * x @ entries.T + (entries**2).sum(1)
    nearest = distances.argmin(1)
    distances[np.arange(len(x)), nearest] = _NONE
    return nearest, distances.min(1).astype(np.int64)


def assign(parts: np.ndarray, history: np.ndarray, codes: np.ndarray, rounds: np.ndarray, others: np.ndarray) -> int:
    """Bring the nearest entries of one part position up to date, in place; returns how many parts were scanned.

    ``codes`` and ``others`` are what ``scan`` found in the codebook of each part's
    round in ``rounds``; -1 marks parts that were never scanned.
    """
    own = np.sqrt(((parts - history[-1][codes]) ** 2).sum(1).astype(float))
    _, drift = displacements(history)
    unsure = np.flatnonzero((rounds < 0) | (own + 1e-3 >= np.sqrt(others.astype(float)) - drift[rounds, codes]))
    codes[unsure], others[unsure] = scan(parts[unsure], history[-1])
    rounds[unsure] = len(history) - 1
    return len(unsure)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _assigned(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """Add the codes under the last codebooks of ``history`` (parts, rounds, entries, components), with their bounds."""
    first = "codes" not in vectors.columns
    count, width = history.shape[0], history.shape[3]
    names = [c for c in vectors.columns if c not in (*_STATE, "error")]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch["vector"], count * width).reshape(-1, count, width)
            if np.abs(parts).max(initial=0) > LARGEST:
                raise ValueError(f"a scaled component is larger than {LARGEST}")
            shape = (len(parts), count)
            if first:
                codes, rounds, others = np.zeros(shape, np.int32), np.full(shape, -1, np.int32), np.zeros(shape, np.int64)
            else:
                codes, rounds, others = (_matrix(batch[name], count).copy() for name in _STATE)
            error = np.zeros(len(parts), np.int64)
            for i in range(count):
                assign(parts[:, i], history[i], codes[:, i], rounds[:, i], others[:, i])
                error += ((parts[:, i] - history[i, -1][codes[:, i]]) ** 2).sum(1)
            columns = [*(batch[name] for name in names), _lists(codes), _lists(rounds), _lists(others), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, [*names, *_STATE, "error"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields if f.name in names)
    return stored(vectors.mapInArrow(update, f"{kept}, {_STATE_TYPES}, error bigint"), "vector-codes")


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The floor of the mean of each entry's parts; entries without parts stay."""
    count, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count * entries, width + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = _matrix(batch["codes"], count) + np.arange(count) * entries
            parts = _matrix(batch["vector"], count * width).reshape(-1, width)
            for i in range(width):
                # Sums of a batch stay below 2**53, so the weights are added exactly.
                totals[:, i] += np.bincount(cells.ravel(), parts[:, i], count * entries).astype(np.int64)
            totals[:, width] += np.bincount(cells.ravel(), minlength=count * entries)
        used = np.flatnonzero(totals[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), _lists(totals[used])], ["cell", "totals"])

    partial = assigned.select("vector", "codes").mapInArrow(add, "cell bigint, totals array<bigint>")
    sums = partial.groupBy("cell").agg(F.array(*[F.sum(F.col("totals")[i]) for i in range(width + 1)]).alias("totals"))
    means = books.reshape(-1, width).copy()
    # One row for each entry of the codebooks at most.
    for cell, totals in sums.collect():
        means[cell] = [total // totals[width] for total in totals[:width]]
    return means.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks as an array (parts, entries, components).

    Takes the columns vec_id and embedding, an array of numbers. Each component
    x counts as the whole number floor(scale * x), at most ``LARGEST`` in size. The codebooks start
    as the parts of the vectors with the lowest vec_ids and are fitted in ``rounds`` rounds; entries stand for
    the floors of the means. Ties go to the lower entry. Returns vec_id, the columns named by ``keep`` (none of
    them vector, codes, rounds, others or error), codes (an entry number for each part) and error, the
    squared distance between the vector and its code.

    Vectors that are NULL or have NULL, NaN or infinite components are left out. Rows without a vec_id
    and repeated rows count like others. With fewer vectors than ``entries`` the codebooks are shorter. An empty table
    gives an empty result and empty codebooks. Vectors of different lengths, or of a length that ``parts`` does
    not divide, raise an error.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.filter(is_finite(F.col("embedding")))
    table = stored(usable.select("vec_id", *keep, scaled.alias("vector")), "scaled-vectors")
    lowest = [row.vector for row in table.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields if f.name != "vector")
    if not lowest:
        return table.sparkSession.createDataFrame([], f"{kinds}, codes array<int>, error bigint"), np.zeros((parts, 0, 0), np.int64)
    length = len(lowest[0])
    if length % parts or table.filter(F.size("vector") != length).limit(1).count():
        raise ValueError(f"vectors must all have the same length, a multiple of {parts}")

    books = np.array(lowest, np.int64).reshape(len(lowest), parts, -1).swapaxes(0, 1)
    history = books[:, None]
    assigned = _assigned(table, history)
    for _ in range(rounds):
        history = np.concatenate([history, _means(assigned, history[:, -1])[:, None]], axis=1)
        assigned = _assigned(assigned, history)
    return assigned.select("vec_id", *keep, "codes", "error"), history[:, -1]
