"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Both halves of a vector are quantised on their own, so few centroids make many
cells: one for each pair. A query visits the pairs in order of their summed
score, taken from a heap, until they hold enough vectors. Every vector in the visited
cells is then scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.words import whole_groups
from barwise.session import stored

#: Vectors that the centroids are fitted on at most, the lowest by a hash of the vector.
SAMPLE_VECTORS = 20_000
CENTROIDS = 16
#: Vectors or queries of one cell that a task compares at a time.
BLOCK = 256


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids, starting from evenly spaced vectors."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        nearest = (vectors @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)
        for i in range(len(centroids)):
            if (own := nearest == i).any():
                centroids[i] = vectors[own].mean(0)
    return centroids


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by descending sum of ``left`` and ``right`` scores, until they hold ``enough`` vectors."""
    first, second = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, cells, held = [(-(left[first[0]] + right[second[0]]), 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(first[i] * len(right) + second[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        # Each pair is reached once: down the first column, and along every row.
        if j + 1 < len(second):
            heapq.heappush(heap, (-(left[first[i]] + right[second[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-(left[first[i + 1]] + right[second[0]]), i + 1, 0))
    return cells


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


class MultiIndex:
    """Centroids of both halves, the sample they were fitted on, and the share of all vectors to visit."""

    def __init__(self, sample: np.ndarray, recall: float, nearest: int, centroids: int):
        self.sample, self.half, self.nearest = sample, sample.shape[1] // 2, nearest
        self.left, self.right = fit_centroids(sample[:, :self.half], centroids), fit_centroids(sample[:, self.half:], centroids)
        self.cells = self.cell_of(sample)
        self.share = self.needed_share(recall)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        parts = [(half @ own.T - (own**2).sum(1) / 2).argmax(1) for half, own in
                 ((vectors[:, :self.half], self.left), (vectors[:, self.half:], self.right))]
        return parts[0] * len(self.right) + parts[1]

    def visit(self, vector: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
        return visited_cells(self.left @ vector[:self.half], self.right @ vector[self.half:], sizes, enough)

    def needed_share(self, recall: float, queries: int = 200) -> float:
        """The share of the sample that some of its vectors must visit to find ``recall`` of their nearest."""
        asked = self.sample[::max(1, len(self.sample) // queries)]
        true = np.argsort(-(asked @ self.sample.T), axis=1)[:, :self.nearest]
        sizes = np.bincount(self.cells, minlength=len(self.left) * len(self.right))
        for share in np.geomspace(0.001, 1, 25):
            enough = math.ceil(share * len(self.sample))
            found = [np.isin(self.cells[own], self.visit(query, sizes, enough)).mean() for query, own in zip(asked, true)]
            if np.mean(found) >= recall:
                return float(share)
        return 1.0


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 20, recall: float = 0.95,
                       centroids: int = CENTROIDS) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` for each row of ``queries``, by inner product.

    Both have the columns vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, ties to the lower vec_id; a query does not find its own vec_id. Vectors
    that are NULL, zero, of another length than the longest, or hold NULL or non-finite numbers take no part.

    How much of the index a query visits is measured on the sample, so that ``recall`` of the
    true neighbours is expected there. Equal vectors are searched for once, and of equal vectors
    only those with the lowest ids are indexed, as many as can be in a result.
    """
    spark, empty = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    length = vectors.filter(_usable(F.col("embedding"))).agg(F.max(F.size("embedding"))).first()[0]
    if length is None:
        return spark.createDataFrame([], empty)
    fits = _usable(F.col("embedding")) & (F.size("embedding") == length) & F.col("vec_id").isNotNull()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = vectors.select("vec_id", "embedding").filter(fits).distinct()
    rows = stored(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= nearest + 1), "vectors")
    asked = stored(queries.select("vec_id", "embedding").filter(fits).distinct(), "queries")
    sample = rows.filter("copy = 1").orderBy(F.xxhash64("embedding"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], empty)
    index = MultiIndex(_matrix(sample["embedding"]), recall, nearest + 1, centroids)
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = shared.value.cell_of(_matrix(batch["embedding"])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(cell)], ["id", "embedding", "cell"])

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = stored(rows.select("vec_id", "embedding").mapInArrow(place, f"id long, embedding {kind}, cell int"), "cells")
    sizes = np.zeros(len(index.left) * len(index.right), np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    enough = math.ceil(index.share * sizes.sum())

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                matrix = _matrix(part["embedding"])
                known = matrix @ index.sample.T
                best = np.argsort(-known, axis=1)[:, :index.nearest]
                # The sample is part of the index, so its best scores bound the result from below.
                least = known[np.arange(len(known)), best[:, -1]] - 1e-9 if best.shape[1] == index.nearest else np.full(len(known), -np.inf)
                cells = [sorted({*index.visit(query, sizes, enough), *index.cells[own].tolist()}) for query, own in zip(matrix, best)]
                at = np.repeat(np.arange(len(cells)), list(map(len, cells)))
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(at)), part["embedding"].take(pa.array(at)), pa.array(least[at]),
                                                  pa.array(np.concatenate(cells).astype(np.int32))], ["id", "embedding", "least", "cell"])

    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("id"))
    visits = stored(distinct.select("id", "embedding").mapInArrow(plan, f"id long, embedding {kind}, least double, cell int"), "visits")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("vector_blocks")).join(
        visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "cell")
    blocks = F.broadcast(blocks)  # one row for each cell at most

    def pieces(df: DataFrame, own: str, other: str) -> DataFrame:
        spread = df.join(blocks, "cell").withColumn(own, F.pmod(F.xxhash64("id"), own).cast("int"))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).withColumn("piece", F.xxhash64("cell", "vector_blocks", "query_blocks"))

    both = pieces(visits, "query_blocks", "vector_blocks").select("piece", "id", "embedding", "least").unionByName(
        pieces(placed, "vector_blocks", "query_blocks").select("piece", "id", "embedding"), allowMissingColumns=True)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            piece, ids, least = (table[name].to_numpy() for name in ("piece", "id", "least"))
            matrix, asks = _matrix(table["embedding"]), table["least"].is_valid().to_numpy()
            edges = [*np.flatnonzero(np.diff(piece, prepend=piece[0] - 1)), len(piece)]
            for start, end in zip(edges, edges[1:]):
                asking, held = start + np.flatnonzero(asks[start:end]), start + np.flatnonzero(~asks[start:end])
                if not len(asking) or not len(held):
                    continue
                scores = matrix[asking] @ matrix[held].T
                bound = least[asking]
                if len(held) > nearest + 1:
                    bound = np.maximum(bound, np.partition(scores, -nearest - 1, axis=1)[:, -nearest - 1] - 1e-9)
                row, column = np.nonzero(scores >= bound[:, None])
                # Summed anew one by one, so that equal vectors have equal scores.
                exact = (matrix[asking[row]] * matrix[held[column]]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[asking[row]]), pa.array(ids[held[column]]), pa.array(exact)], ["id", "vec_id", "score"])

    found = both.repartition("piece").sortWithinPartitions("piece").mapInArrow(score, "id long, vec_id long, score double")
    of = asked.join(distinct, "embedding").select(F.col("vec_id").alias("query_id"), "id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.join(of, "id").filter("query_id <> vec_id").withColumn("rank", rank).filter(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
