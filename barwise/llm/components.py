"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.joins import broadcast_if_small
from barwise.llm.words import lowest_linked, whole_groups
from barwise.session import stored

#: Edges that a task links at a time.
EDGES_AT_ONCE = 1 << 20


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches into ones of about EDGES_AT_ONCE rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= EDGES_AT_ONCE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if rows:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _stars(edges: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Link all nodes that these edges connect to the lowest of them."""
    names, at = np.unique(np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()]), return_inverse=True)
    lowest = lowest_linked(len(names), at[:edges.num_rows], at[edges.num_rows:])
    linked = np.flatnonzero(lowest != np.arange(len(names)))
    return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[lowest[linked]])], ["node", "root"])


def _contracted(edges: DataFrame) -> DataFrame:
    """Replace edges by fewer and lower ones that connect the same nodes.

    Each task links what it holds, first as the edges come and then with all
    edges of a node together. The first pass leaves a node one edge for each
    batch, so no node gathers many in one task.
    """
    def as_they_come(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_stars, _gathered(batches))

    def by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_stars, whole_groups(_gathered(batches), "node"))

    schema = "node long, root long"
    return edges.mapInArrow(as_they_come, schema).repartition("node").sortWithinPartitions("node").mapInArrow(by_node, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``: the lowest node of its component, for every node but the roots.

    ``edges`` has the columns node and root, numbers in any order; edges with a
    NULL end are ignored. Every step links nodes to lower ones, so the steps
    come to an end: when each node has one edge, to a root without any. No edges give an empty result.
    """
    edges = stored(_contracted(edges.select("node", "root").filter("node <> root")), "edges")
    while True:
        ends = edges.select("node", F.col("root").alias("low")).union(edges.select("root", F.lit(None).cast("long")))
        found = ends.groupBy("node").agg(F.min("low").alias("low"), F.count("low").alias("up"), F.count("*").alias("all"))
        open_nodes = stored(found.filter("up > 1 or up = 1 and all > 1"), "open-nodes")
        if open_nodes.isEmpty():
            return edges
        lower = broadcast_if_small(open_nodes.select(F.col("node").alias("root"), "low"))
        moved = edges.join(lower, "root", "left").select("node", F.coalesce("low", "root").alias("root"))
        edges = stored(_contracted(moved), "edges")
