"""Words and word shingles of texts as NumPy arrays, for Python code in tasks.

A word is a run of characters between white space and ASCII punctuation,
in lower case. NULL texts have no words.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_PUNCTUATION = string.punctuation.encode()
_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_TO_SPACES).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, tokens), np.uint64, len(tokens))


def runs_of(hashes: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` neighbouring values with the same owner."""
    last = len(hashes) - length + 1
    if last <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    starts = np.flatnonzero(owner[length - 1:] == owner[:last])
    value = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        value = mix(value + hashes[starts + offset])
    return value, owner[starts]


def shingles(texts: Iterable[str | None], length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles and, for each, the index of its text.

    A text with fewer words than ``length`` has one shingle of all its words.
    """
    parts = []
    for text in texts:
        found = words(text)
        if 0 < len(found) < length:
            found += [b""] * (length - len(found))
        parts.append(word_hashes(found))
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    return runs_of(np.concatenate(parts), owner, length)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut batches so that few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is split between two."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def lowest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the lowest item it is linked to over any path."""
    lowest = np.arange(count)
    while True:
        both = np.minimum(lowest[left], lowest[right])
        after = lowest.copy()
        np.minimum.at(after, left, both)
        np.minimum.at(after, right, both)
        after = after[after]
        if np.array_equal(after, lowest):
            return lowest
        lowest = after
