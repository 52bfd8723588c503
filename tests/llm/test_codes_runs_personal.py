"""Vector codes, periodic runs and personal data against plain versions of their rules."""

import math
import random
import re

import numpy as np
import pytest

from barwise.llm.periodic_runs import find_runs, periodic_runs
from barwise.llm.personal_data import find_personal_data
from barwise.llm.vector_codes import assign, compress_vectors, scan


def plain_codes(vectors, parts, entries, rounds):
    """k-means of each part with a full scan in every round."""
    cut = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for left in range(rounds, -1, -1):
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        codes = distances.argmin(2)
        for i, k in np.ndindex(*books.shape[:2]) if left else ():
            if (own := codes[:, i] == k).any():
                books[i, k] = cut[own, i].sum(0) // own.sum()
    return codes.tolist(), distances.min(2).sum(1).tolist(), books


def test_codes_equal_those_of_full_scans(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(0, 6, (900, 1)) + rng.normal(0, 0.3, (900, 8))).tolist()
    rows = [(i, vector, "x", 1) for i, vector in enumerate(vectors)]
    odd = [(-1, None, "x", 1), (-2, [math.nan] * 8, "x", 1), (-3, [None] * 8, "x", 1), (-4, [math.inf] * 8, "x", 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string, codes int").repartition(5)
    coded, books = compress_vectors(table, parts=4, entries=16, rounds=3, keep=("label",))
    got = coded.orderBy("vec_id").collect()
    codes, errors, want = plain_codes(vectors, 4, 16, 3)
    assert [row.codes for row in got] == codes and [row.error for row in got] == errors and np.array_equal(books, want)


def test_codes_of_few_repeated_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    coded, books = compress_vectors(spark.createDataFrame([(None, [1.0, -1.0]), (7, [0.5, 0.5]), (7, [0.5, 0.5])], schema), parts=2)
    assert sorted((row.vec_id or 0, row.codes, row.error) for row in coded.collect()) == [(0, [2, 2], 0), (7, [0, 0], 0), (7, [0, 0], 0)]
    coded, books = compress_vectors(spark.createDataFrame([(1, None)], schema))
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], schema), parts=2)


def test_most_parts_are_not_scanned_again():
    rng = np.random.default_rng(4)
    parts = rng.integers(0, 8, 2000)[:, None] * 500 + rng.integers(-40, 40, (2000, 4))
    first = np.arange(8)[:, None] * 500 + np.zeros((8, 4), int)
    codes, others = scan(parts, first)
    rounds = np.zeros(2000, int)
    moved = first + rng.integers(-5, 6, first.shape)
    assert assign(parts, np.stack([first, first + 90, moved]), codes, rounds, others) < 20
    assert np.array_equal(codes, scan(parts, moved)[0])


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(3)):
            start, period = rng.randrange(len(words) + 1), rng.randint(1, 9)
            words[start:] = [words[start + i % period] if start + period < len(words) else word for i, word in enumerate(words[start:])]
        assert [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "a b " * 50_000 + "c", "la la la la la la", "la la la la la", "so a b a b a b a b\u00a0c", "x " * 6 + "y " * 6]
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)] + [(4, texts[4], "old")], "doc_id long, text string, runs string")
    got = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in periodic_runs(docs).collect()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 100_000, 2)], "a b c"), 4: ([(0, 6, 1)], "la"), 5: ([], texts[5]),
                   # A no-break space is part of a word.
                   6: ([], texts[6]), 7: ([(0, 6, 1), (6, 6, 1)], "x y")}
    assert periodic_runs(docs.limit(0)).collect() == []


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = [int(digit) for digit in re.sub("[^0-9]", "", value)]
        if kind == "card":
            doubled = [sum(divmod(2 * digit, 10)) if i % 2 else digit for i, digit in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return {"email": True, "ip": all(int(part) <= 255 for part in value.split(".")) if kind == "ip" else None, "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, match.start(), match.end()) for kind, pattern in PLAIN.items() for match in re.finditer(pattern, text) if valid(kind, match.group())]


def test_personal_data_of_known_and_unknown_forms(spark):
    """All names, addresses and numbers here are made up for the test."""
    rng = random.Random(2)
    known = [f"please ask the desk on line +1 (202) 555-01{i:02} today" for i in range(12)]
    new = [f"please ask the desk on line QX-{i:04}-77 today" for i in range(3)]
    noise = ["".join(rng.choice("a1 .@+-()4é\U0001f600") for _ in range(rng.randrange(80))) for _ in range(400)]
    odd = [None, "", "made in 1234567", "a@b.c_d@e.f 1.2.3.4.5.6.7.8 a@b@c.d 256.1.1.1 4111 1111 1111 1111", "q@w.ee " * 3000]
    texts = known + new + noise + odd
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, email string, spans int")
    got = {row.doc_id: [tuple(span) for span in row.spans] for row in find_personal_data(docs).collect()}
    assert all([span for span in got[i] if span[0] != "other"] == plain_spans(text or "") for i, text in enumerate(texts))
    assert [got[i] for i in range(12, 15)] == [[("other", 28, 38)]] * 3
    assert got[texts.index("made in 1234567")] == []
    assert find_personal_data(docs.limit(0)).collect() == []


def test_very_long_words_are_searched_in_linear_time(spark):
    text = "a" * 300_000 + " " + "1" * 200_000 + " x@y.z"
    row = find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(span) for span in row.spans] == [("email", len(text) - 5, len(text))]
