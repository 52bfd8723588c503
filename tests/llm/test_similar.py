"""The similarity join against a comparison of all pairs, and connected components against union-find."""

import random

import numpy as np

from barwise.llm import similar
from barwise.llm.components import connected_components
from barwise.llm.similar import shared_counts, similarity_classes
from barwise.llm.words import shingles


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def invented_texts():
    """Made-up documents: families of edited copies, which share a notice with unrelated ones."""
    rng = random.Random(5)
    notice, texts = " ".join(f"notice{i}" for i in range(12)), []
    for family in range(120):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 120, 400]))]
        texts += [notice + " " + edited(words, rng.randrange(1 + len(words) // 30), rng) for _ in range(rng.choice([1, 1, 2, 4]))]
    words = [f"x{i}" for i in range(200)]
    return texts + [edited(words, rng.randrange(1, 7), rng) for _ in range(300)]


def all_pairs(texts):
    values, owner = shingles(texts)
    sets = [set(values[owner == i].tolist()) for i in range(len(texts))]
    linked = {i: {i} for i in range(len(texts))}
    for i, own in enumerate(sets):
        for j in range(i):
            if texts[i] == texts[j] or own and len(own & sets[j]) >= 0.8 * len(own | sets[j]):
                linked[i].add(j)
                linked[j].add(i)
    classes = {}
    for i in linked:
        reach, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()] - reach:
                reach.add(j)
                todo.append(j)
        classes[i] = min(reach)
    return classes, {i: len(own) - 1 for i, own in linked.items()}


def test_finds_what_all_pairs_find(spark):
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: (row.class_id, row.n_links) for row in similarity_classes(docs).collect()}
    classes, links = all_pairs(texts)
    same = sum(got[i] == (classes[i], links[i]) for i in classes)
    assert same >= 0.99 * len(texts)
    assert all(got[i][1] <= links[i] for i in classes)


def common_sketches():
    """1000 sketches and similar partners 1000 rows on; every minimum hash is one of three, as in texts made of common passages."""
    rng = np.random.default_rng(7)
    rows = rng.integers(0, 3, (1000, similar.POSITIONS)).astype(np.uint32)
    other = np.where(rng.permuted(np.tile(np.arange(similar.POSITIONS) < 51, (1000, 1)), axis=1), rows, rows + 3).astype(np.uint32)
    # As real hashes do, the values lie anywhere in 32 bits.
    return rng.integers(0, 2**32, 6).astype(np.uint32)[np.concatenate([rows, other])]


def test_deep_trees_find_as_many_pairs(spark, monkeypatch):
    # Small nodes make the trees deep.
    monkeypatch.setattr(similar, "SMALL_NODE", 4)
    monkeypatch.setattr(similar, "TASK_NODE", 4)
    sketches = spark.createDataFrame([(i, bytearray(row.tobytes())) for i, row in enumerate(common_sketches())], "key long, sketch binary")
    found = {(row.node, row.root) for row in similar._candidates(sketches, 0.8, 0.99).collect()}
    assert sum((i + 1000, i) in found for i in range(1000)) >= 970


def test_a_task_finds_pairs_of_a_deep_node_as_surely_as_after_one_split(monkeypatch):
    monkeypatch.setattr(similar, "SMALL_NODE", 4)
    rows, found = common_sketches(), []
    for node in range(10):
        pairs = similar.similar_in_nodes(np.full(len(rows), node, np.uint64), rows, 0.8)
        found.append({(min(pair), max(pair)) for pair in zip(*(side.tolist() for side in pairs))})
    assert np.mean([(i, i + 1000) in own for own in found for i in range(1000)]) >= 1 - np.exp(-1)
    assert similar.similar_in_nodes(np.empty(0, np.uint64), rows[:0], 0.8)[0].size == 0


def test_odd_rows(spark):
    rows = [(1, "a b", 9), (2, "a b", 9), (3, None, 9), (4, "", 9), (5, "!!", 9), (6, "a c", 9), (7, "word " * 50_000, 9), (7, "word " * 50_000, 9),
            (None, "a b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    got = sorted((row.doc_id or 0, row.class_id, row.n_links) for row in similarity_classes(docs).collect())
    assert got == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 3, 1), (5, 5, 0), (6, 6, 0), (7, 7, 1), (7, 7, 1)]
    assert similarity_classes(docs.limit(0)).collect() == []


def test_shared_counts_equal_set_intersections():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 300, n).astype(np.uint64)) for n in (0, 5, 80, 200, 200)]
    want = [[len(np.intersect1d(a, b)) if min(len(a), len(b)) else 0 for b in sets] for a in sets]
    got = shared_counts(sets, width=32)
    assert all(got[i, j] == want[i][j] for i in range(5) for j in range(5) if i != j)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(i, 100) for i in range(101, 300)] + [(500, 450), (500, 460), (470, 460)]
    got = {row.node: row.root for row in connected_components(spark.createDataFrame(edges, "node long, root long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 300)} | {500: 450, 460: 450, 470: 450}


def test_components_of_random_graphs_equal_a_search(spark):
    rng = random.Random(8)
    # Sparse graphs have long winding components; the last edges lead from very many nodes to one.
    edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1600)] + [(i, 9000) for i in range(9001, 11000)] + [(9000, 2999), (None, 1)]
    near = {}
    for a, b in edges[:-1]:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want, seen = {}, set()
    for first in sorted(near):
        todo = [] if first in seen else [first]
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                want[node] = first
                todo += near[node]
    got = connected_components(spark.createDataFrame(edges, "node long, root long").repartition(7)).collect()
    assert sorted(map(tuple, got)) == sorted((node, root) for node, root in want.items() if node != root)
