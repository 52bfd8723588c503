"""Near-duplicate classes of documents: a set similarity join over chosen paths.

Every text becomes the set of its word shingles, and every set a row of
minimum hashes. A tree splits the sets: each node samples a few positions of
that row, and sets which hold the same value there go on to the same child.
Small nodes are compared pair by pair. In a node that is still large, all sets
are first compared with one of them, the pivot; what is like the pivot is done,
and the rest is split again. One tree misses some similar pairs, so the
sampling is repeated until the wanted share of them is expected. A node whose
sketches fit into one task is split to the end there; only larger ones are split by all tasks together.

What the trees link is only a candidate. Sets of linked candidates are then
compared exactly, each pair once, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.joins import broadcast_if_small
from barwise.llm.words import SHINGLE_WORDS, lowest_linked, mix, shingles, slices, whole_groups
from barwise.session import stored

POSITIONS = 64
SMALL_NODE = 250
#: Sets in a node that one task takes; their sketches take 256 bytes each.
TASK_NODE = 10_000
#: Splits that the first trees allow for, the last of them within a task; sets whose nodes need more get further trees.
TREE_DEPTH = 3
#: Sketches of 64 values miss the true similarity by less than this in all but a few of a thousand pairs.
SKETCH_ERROR = 0.15
#: What is as similar as this to the pivot of a large node is not split further.
NEAR_PIVOT = 0.6

_SEEDS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64))
_FACTORS, _MASKS = (_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1), _SEEDS.astype(np.uint32)


def min_hashes(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owners that have shingles, and a row of minimum hashes for each."""
    owners, starts = np.unique(owner, return_index=True)
    rows = np.empty((len(owners), POSITIONS), np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for i in range(POSITIONS if len(owners) else 0):
        rows[:, i] = np.minimum.reduceat((short ^ _MASKS[i]) * _FACTORS[i], starts)
    return owners, rows


def trees_needed(recall: float, depth: int = TREE_DEPTH) -> int:
    """Trees that find a pair at the threshold with probability ``recall``, if its nodes are small at ``depth``."""
    found = 1.0
    for _ in range(depth):
        found = 1 - math.exp(-found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found) - 1e-9) if depth else 1


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, POSITIONS)


def _children(node: np.ndarray, key: np.ndarray, rows: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The child nodes that each set goes on to, about 1 / threshold of them."""
    chosen = mix(node[:, None] ^ _SEEDS) < np.uint64(2**64 / (threshold * POSITIONS))
    at, position = np.nonzero(chosen)
    return mix(mix(node[at] ^ _SEEDS[position]) + rows[at, position]), key[at]


def _near_pivot(rows: np.ndarray, pivots: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Which sets may be similar to a pivot or to a set that is done with it, and which ones are not done yet."""
    like = (rows == pivots).mean(axis=1)
    # Distances add up: what is similar to a set near the pivot is not much farther from the pivot.
    return like >= NEAR_PIVOT + threshold - 1 - SKETCH_ERROR, like < NEAR_PIVOT


def _close_pairs(node: np.ndarray, at: np.ndarray, rows: np.ndarray, threshold: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the same node, in sorted nodes, whose sketches are alike."""
    pairs = []
    for apart in range(1, len(node)):
        first = np.flatnonzero(node[apart:] == node[:-apart])
        if not len(first):
            break
        left, right = at[first], at[first + apart]
        like = (rows[left] == rows[right]).mean(axis=1) >= threshold - SKETCH_ERROR
        pairs.append((left[like], right[like]))
    return pairs


def _tree(node: np.ndarray, at: np.ndarray, rows: np.ndarray, threshold: float) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Split the nodes that the sets ``at`` are in until all are small: probably similar pairs, and the number of splits."""
    pairs, splits = [], 0
    while True:
        order = np.lexsort((at, node))
        node, at = node[order], at[order]
        starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])[:len(node)])
        size = np.diff(starts, append=len(node))
        large = np.repeat(size > SMALL_NODE, size)
        pairs += _close_pairs(node[~large], at[~large], rows, threshold)
        if not large.any():
            return pairs, splits
        pivot, node, at = np.repeat(at[starts], size)[large], node[large], at[large]
        near, rest = _near_pivot(rows[at], rows[pivot], threshold)
        pairs.append((at[near], pivot[near]))
        node, at = _children(node[rest], at[rest], rows[at[rest]], threshold)
        splits += 1


def similar_in_nodes(node: np.ndarray, rows: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets in the same node that are probably similar, as two arrays of positions.

    Large nodes go through several trees, so that a similar pair is found as surely as after a single split.
    """
    pairs, splits = _tree(node, np.arange(len(node)), rows, threshold)
    _, number, size = np.unique(node, return_inverse=True, return_counts=True)
    large, tree = np.flatnonzero(size[number] > SMALL_NODE), 1
    while splits and tree < trees_needed(1 - math.exp(-1), splits):
        more, depth = _tree(mix(node[large] + np.uint64(tree)), large, rows, threshold)
        pairs, splits, tree = pairs + more, max(splits, depth), tree + 1
    none = np.empty(0, np.int64)
    return np.concatenate([none, *(left for left, _ in pairs)]), np.concatenate([none, *(right for _, right in pairs)])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sketches(texts: DataFrame, length: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owners, rows = min_hashes(*shingles(batch["text"].to_pylist(), length))
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(owners)), pa.array([row.tobytes() for row in rows], pa.binary())], ["key", "sketch"])

    return texts.mapInArrow(sketch, "key long, sketch binary").groupBy("key").agg(F.first("sketch").alias("sketch"))


def _candidates(sketches: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (node, root) between keys that are probably similar."""
    def planted(sketches: DataFrame, roots: range) -> DataFrame:
        # The roots of all trees sample the positions in turn, so none is sampled again before all others.
        def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _matrix(batch["sketch"])
                for root in roots:
                    seed = mix(np.array([root + 1], np.uint64))
                    yield pa.RecordBatch.from_arrays([_signed(mix(seed + rows[:, root % POSITIONS])), batch["key"]], ["tree_node", "key"])

        return stored(sketches.mapInArrow(plant, "tree_node long, key long"), "level")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tree_node"):
            key = table["key"].to_numpy()
            pairs = similar_in_nodes(table["tree_node"].to_numpy().view(np.uint64), _matrix(table["sketch"]), threshold)
            lowest = key[lowest_linked(len(key), *pairs)]
            linked = np.flatnonzero(lowest != key)
            yield pa.RecordBatch.from_arrays([pa.array(key[linked]), pa.array(lowest[linked])], ["node", "root"])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node, key, pivot = (batch[name].to_numpy() for name in ("tree_node", "key", "pivot"))
            rows = _matrix(batch["sketch"])
            near, rest = _near_pivot(rows, _matrix(batch["pivot_sketch"]), threshold)
            child, owner = _children(node.view(np.uint64)[rest], key[rest], rows[rest], threshold)
            none = pa.nulls(int(near.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(key[near]), pa.array(pivot[near])], ["tree_node", "key", "pivot"])
            yield pa.RecordBatch.from_arrays([_signed(child), pa.array(owner), pa.nulls(len(owner), pa.int64())], ["tree_node", "key", "pivot"])

    links, done, roots = [], 0, math.ceil(trees_needed(recall) / threshold)
    while done < roots:
        level, splits, deep = planted(sketches, range(done, roots)), 0, None
        while True:
            nodes = stored(level.groupBy("tree_node").agg(F.count("*").alias("n"), F.min("key").alias("pivot")).filter("n > 1"), "nodes")
            held = level.join(nodes.filter(F.col("n") <= TASK_NODE).select("tree_node"), "tree_node").join(sketches, "key")
            held = held.select("tree_node", "key", "sketch").repartition("tree_node").sortWithinPartitions("tree_node", "key")
            links.append(stored(held.mapInArrow(compare, "node long, root long"), "links"))
            large = nodes.filter(F.col("n") > TASK_NODE)
            if large.isEmpty():
                break
            # What a task does with a node counts as one split.
            if splits == TREE_DEPTH - 1:
                deep = level.join(large.select("tree_node"), "tree_node").select("key").distinct()
                deep = stored(sketches.join(deep, "key", "left_semi"), "deep")
            splits += 1
            pivots = large.join(sketches.select(F.col("key").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot")
            swept = level.join(pivots, "tree_node").join(sketches, "key").select("tree_node", "key", "pivot", "sketch", "pivot_sketch")
            swept = stored(swept.mapInArrow(sweep, "tree_node long, key long, pivot long"), "swept")
            links.append(swept.filter("tree_node is null").select(F.col("key").alias("node"), F.col("pivot").alias("root")))
            level = swept.filter("tree_node is not null").select("tree_node", "key")
            # Few sets go on, so the next levels move only their sketches.
            sketches = stored(sketches.join(level.select("key").distinct(), "key", "left_semi"), "sketches")
        # The deeper a tree, the fewer pairs it finds. Sets in deep nodes go through as many more trees as that takes.
        done, sketches = roots, deep
        if splits >= TREE_DEPTH:
            roots = max(roots, math.ceil(trees_needed(recall, splits + 1) / threshold))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))


def shared_counts(values: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many values each pair of sets has in common."""
    _, column, seen = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(values)), [len(x) for x in values])
    row, column = row[seen[column] > 1], column[seen[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(values), len(values)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        block = np.zeros((len(values), width), np.float32)
        block[row[part], column[part] - start] = 1
        total += block @ block.T
    return total


def _verified(sets: DataFrame, threshold: float) -> DataFrame:
    """Compare the sets of each piece: (key, root, links), root being the lowest key linked in the piece."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            piece, keys, block, copies = (table[name].to_numpy() for name in ("piece", "key", "block", "copies"))
            values = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
            edges = [*np.flatnonzero(np.diff(piece, prepend=piece[0] - 1)), len(piece)]
            roots, links = keys.copy(), np.zeros(len(keys), np.int64)
            for start, end in zip(edges, edges[1:]):
                own = slice(start, end)
                shared, size = shared_counts(values[own]), np.array([len(x) for x in values[own]])
                alike = shared >= threshold * (size[:, None] + size - shared) - 1e-9
                if block[start] != block[end - 1] or (block[own] != block[start]).any():
                    alike &= block[own][:, None] != block[own]
                np.fill_diagonal(alike, False)
                roots[own] = keys[own][lowest_linked(end - start, *np.nonzero(alike))]
                links[own] = alike @ copies[own]
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (keys, roots, links)], ["key", "root", "links"])

    ordered = sets.repartition("piece").sortWithinPartitions("piece", "key")
    return ordered.mapInArrow(verify, "key long, root long, links long")


def similarity_classes(docs: DataFrame, threshold: float = 0.8, shingle_words: int = SHINGLE_WORDS,
                       recall: float = 0.99, block_texts: int = 100) -> DataFrame:
    """The class of near duplicates of every document, and its number of links.

    Takes the columns doc_id and text, others are ignored. Returns one row per
    input row: doc_id, class_id (the lowest doc_id of the class) and n_links (the other
    rows whose text has a Jaccard similarity of ``threshold`` or more to it).
    A class holds all that is linked over any path; a row alone in its class
    has no links. Equal texts are always linked, also empty ones; a NULL text
    counts as empty. Texts without words are linked to their copies only. Rows
    without a doc_id take part like others, and class_id is NULL only if no row of a class has one.

    Copies are counted, never paired. Different texts within a class are
    compared in blocks of ``block_texts``, so a task holds two blocks at most. The work
    for one class grows with the square of its different texts.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    copies = stored(keyed.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), "copies")
    sketches = stored(_sketches(keyed.select("key", "text"), shingle_words), "sketches")
    near = connected_components(_candidates(sketches, threshold, recall))
    groups = near.union(near.select("root", "root").distinct()).toDF("key", "near")
    blocks = near.groupBy(F.col("root").alias("near")).agg(F.ceil((F.count("*") + 1) / block_texts).cast("int").alias("blocks"))
    members = stored(groups.join(blocks, "near").join(copies, "key").select("key", "near", "blocks", "copies"), "members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, owner = shingles(batch["text"].to_pylist(), shingle_words)
            parts = np.split(values, np.searchsorted(owner, np.arange(1, batch.num_rows)))
            found = pa.array([np.unique(part).tobytes() for part in parts][:batch.num_rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"], found], ["key", "shingles"])

    texts = keyed.select("key", "text").join(broadcast_if_small(members.select("key")), "key", "left_semi")
    texts = texts.groupBy("key").agg(F.first("text").alias("text")).mapInArrow(sets, "key long, shingles binary")
    block = F.pmod(F.xxhash64("key", F.lit(1)), "blocks").cast("int")
    pieces = members.withColumn("block", block).join(texts, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pieces = pieces.withColumn("piece", F.xxhash64("near", F.least("block", "other"), F.greatest("block", "other")))
    linked = stored(_verified(pieces.select("piece", "key", "block", "copies", "shingles"), threshold), "linked")

    roots = connected_components(linked.select(F.col("key").alias("node"), "root"))
    classes = copies.join(linked.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
    classes = classes.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    ids = classes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = classes.join(ids, "root").select("key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return keyed.select("doc_id", "key").join(classes, "key").select("doc_id", "class_id", "n_links")
