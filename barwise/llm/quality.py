"""Text quality: hashed word n-gram logistic regression, trained with FTRL-proximal updates.

Each text is a sparse vector over hashed words and word pairs. Training runs in
several tasks, each over its share of the labelled rows, and the
weights are averaged. A score is a sparse dot product, taken for whole batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.words import runs_of, slices, word_hashes

#: Hashed features. The weights take 4 bytes each, on the driver and in every Python worker.
FEATURES = 1 << 18
#: Labelled documents that a model is trained on at most, the lowest by a hash of their id.
TRAINING_ROWS = 20_000
#: Documents that one task trains on; the weights of several tasks are averaged.
SHARE_ROWS = 2_500


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, text index and value of every word and word pair.

    Words are split at white space and keep case and punctuation. A word that
    repeats the one before it counts as a repetition, not as that word. The
    values of a text have the sum 1.
    """
    hashes, sizes = [], []
    for text in texts:
        found = word_hashes((text or "").encode().split())
        found[1:][found[1:] == found[:-1]] = 0
        hashes.append(found)
        sizes.append(len(found))
    if not sum(sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    owner, single = np.repeat(np.arange(len(texts)), sizes), np.concatenate(hashes)
    pair, pair_owner = runs_of(single, owner, 2)
    index = np.concatenate([runs_of(single, owner, 1)[0], pair]) % np.uint64(FEATURES)
    owner = np.concatenate([owner, pair_owner])
    return index.astype(np.int64), owner, (1 / np.bincount(owner, minlength=len(texts))[owner]).astype(np.float32)


def train(texts: list[str | None], labels: np.ndarray, passes: int = 3, rate: float = 20.0, smooth: float = 0.01,
          l1: float = 1e-5, l2: float = 1e-4) -> np.ndarray:
    """Weights after FTRL-proximal updates, one text at a time; the last weight is the intercept."""
    sums, squares = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(sums[at]) * l1 - sums[at]
        return np.where(np.abs(sums[at]) <= l1, 0, pull / ((smooth + np.sqrt(squares[at])) / rate + l2))

    rows = []
    for text in texts:
        index, _, value = features([text])
        index, place = np.unique(index, return_inverse=True)
        rows.append((np.append(index, FEATURES), np.append(np.bincount(place, value, len(index)), 0.1)))
    for _ in range(passes):
        for (at, value), label in zip(rows, labels):
            now = weights(at)
            gradient = (1 / (1 + np.exp(-(now @ value))) - label) * value
            grown = squares[at] + gradient**2
            sums[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    return weights(np.arange(FEATURES + 1))


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks with 0 or 1.

    At most ``training_rows`` labels are used, so they can be broadcast and no
    text is shuffled but theirs. Without any labelled text every score is 0.5.
    """
    known = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    order = F.xxhash64("doc_id")
    sample = known.select("doc_id", F.col("label").cast("int").alias("label"), order.alias("at")).orderBy("at", "label").limit(training_rows)
    shares = math.ceil(max(1, sample.count()) / SHARE_ROWS)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        found = train(table["text"].to_pylist(), table["label"].to_numpy()).astype(np.float32)
        return pa.table({"rows": [table.num_rows], "weights": pa.array([found.tobytes()], pa.binary())})

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label", "at", F.pmod("at", F.lit(shares)).alias("share"))
    models = texts.groupBy("share").applyInArrow(fit, "rows long, weights binary").collect()
    if not models:
        return np.zeros(FEATURES + 1, np.float32)
    every = np.array([np.frombuffer(model["weights"], np.float32) for model in models])
    return np.average(every, axis=0, weights=[model["rows"] for model in models]).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add score (0 to 1, higher is better text) and predicted (1 from 0.5 on) to ``docs``.

    Reads the column text; columns named score or predicted are replaced.
    Texts that are NULL or have no words get the score of the intercept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = [name for name in docs.columns if name not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            index, owner, value = features(batch["text"].to_pylist())
            total = np.bincount(owner, shared.value[index] * value, batch.num_rows) + shared.value[-1] * 0.1
            found = 1 / (1 + np.exp(-total))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                             [*kept, "score", "predicted"])

    schema = docs.select(kept).withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return docs.select(kept).mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))
