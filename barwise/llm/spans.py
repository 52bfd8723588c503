"""Repeated passages: sliding spans of sentences that occur more than once.

Every run of a few consecutive sentences is hashed. The document with the
lowest id keeps a run; wherever else it occurs, its sentences go. Long sentences
are compared in pieces, so that long passages are found also without full stops. Parts of
a sentence go only with a long passage; a phrase within a sentence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.words import mix, slices

#: Sentences and words that a span has at least.
SPAN_SENTENCES, SPAN_WORDS = 3, 10
#: A longer sentence is cut into pieces of PIECE_WORDS words at most, so that long passages always have enough of them.
SENTENCE_WORDS, PIECE_WORDS = 16, 8
#: Words of a repeated stretch that goes even if it cuts sentences: 50, less the pieces at its ends that other words may have changed.
PASSAGE_WORDS = 50 - 2 * PIECE_WORDS

#: Words with the white space behind them, up to a full stop or the end of a line.
_SENTENCE = re.compile(r"\s*(?:\S*[^\s.!?][ \t]+)*\S+\s*|\s+")
_WORD = re.compile(r"\s*\S+\s*")


def _cut(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces: the hashes of all words, the word behind each piece, its text, and whether it ends a sentence.

    A long sentence is cut after the word with the lowest hash of every PIECE_WORDS neighbouring ones. Only the words
    around a place decide whether it is cut, so a passage is cut alike whatever stands before it.
    """
    found = [[sentence.split() for sentence in _SENTENCE.findall((text or "").lower())] for text in texts]
    sizes = np.fromiter((len(sentence) for text in found for sentence in text), np.int64)
    hashes = np.fromiter(map(crc32, map(str.encode, chain.from_iterable(chain.from_iterable(found)))), np.uint64)
    owner = np.repeat(np.arange(len(found)), [sum(map(len, text)) for text in found])
    ends = stops = np.cumsum(sizes)
    if len(hashes) >= PIECE_WORDS:
        sentence = np.repeat(np.where(sizes > SENTENCE_WORDS, np.arange(len(sizes)), -1), sizes)
        within = np.flatnonzero((sentence[PIECE_WORDS - 1:] == sentence[:1 - PIECE_WORDS]) & (sentence[PIECE_WORDS - 1:] >= 0))
        # Of equal words the last counts, so a word said over and over is cut each time.
        back = np.lib.stride_tricks.sliding_window_view(hashes, PIECE_WORDS)[within, ::-1].argmin(axis=1)
        ends = np.concatenate([ends, within + PIECE_WORDS - back])
    ends = np.unique(ends[ends > 0])
    return hashes, ends, owner[ends - 1], np.isin(ends, stops)


def _parts(text: str, ends: list[int]) -> list[str]:
    words = _WORD.findall(text)
    return ["".join(words[start:end]) for start, end in zip([0, *ends], ends)]


def sentences(text: str | None) -> list[str]:
    """Cut a text into sentences that together are the whole text."""
    return _parts(text or "", _cut([text])[1].tolist()) or [text] * bool(text)


def _hash_runs(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for the values from each start up to its end."""
    value = np.zeros(len(start), np.uint64)
    for offset in range(int((end - start).max(initial=0))):
        within = np.flatnonzero(start + offset < end)
        value[within] = mix(value[within] + hashes[start[within] + offset])
    return value


def span_hashes(words: np.ndarray, ends: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every span of sentences: its hash, its first sentence and the one behind it, counted over all texts, and its text.

    A span has ``length`` sentences, or as many more as it takes to reach SPAN_WORDS words.
    """
    total = np.concatenate([[0], ends]).astype(np.int64)
    start = np.arange(len(ends))
    end = np.maximum(start + length, np.searchsorted(total, total[:-1] + SPAN_WORDS))
    whole = end <= np.searchsorted(owner, owner, side="right")
    start, end = start[whole], end[whole]
    return _hash_runs(_hash_runs(words, total[:-1], total[1:]), start, end), start, end, owner[start]


def _whole(gone: np.ndarray, ends: np.ndarray, owner: np.ndarray, closes: np.ndarray, length: int) -> np.ndarray:
    """Of the pieces that repeat, those that lie in long stretches, or in whole sentences of which a stretch has ``length`` or more.

    ``closes`` tells which pieces end a sentence.
    """
    if not gone.any():
        return gone
    sizes = np.diff(ends, prepend=0)
    sentence = np.cumsum(closes) - closes
    covered = np.bincount(sentence, ~gone) == 0
    stretch = np.cumsum((np.diff(gone, prepend=False) != 0) | (np.diff(owner, prepend=-1) != 0))
    long = np.bincount(stretch, sizes) >= PASSAGE_WORDS
    several = np.bincount(stretch, closes & covered[sentence]) >= length
    return gone & (long[stretch] | several[stretch] & covered[sentence])


def remove_repeated_spans(docs: DataFrame, length: int = SPAN_SENTENCES) -> DataFrame:
    """Remove the sentences that a repeated span covers, except where the span occurs first.

    Takes doc_id and text; returns doc_id, text and n_removed, the number of characters
    removed, for every input row. First is the lowest doc_id, and in one text the
    first position. Case and white space do not distinguish spans. Parts of sentences go only in repeated stretches of PASSAGE_WORDS words or more. A span of short sentences has
    more than ``length`` of them, so that it has SPAN_WORDS words. Texts with fewer sentences or words than that stay. Rows that repeat a doc_id are one document, so
    both keep a span. Rows without a doc_id lose only what repeats within them. A NULL text stays NULL.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value, _, _, text = span_hashes(*_cut(batch["text"].to_pylist())[:3], length)
            _, first = np.unique(np.stack([value, text.astype(np.uint64)]), axis=1, return_index=True) if len(value) else (0, np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(value[first].view(np.int64)), batch["doc_id"].take(pa.array(text[first]))], ["span", "doc_id"])

    named = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    spans = named.mapInArrow(hashes, "span long, doc_id long")
    repeated = spans.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    later = spans.join(repeated.select("span", "first"), "span").filter("doc_id > first")
    marks = later.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            before = batch["text"].to_pylist()
            words, ends, owner, closes = _cut(before)
            value, start, end, text = span_hashes(words, ends, owner, length)
            pairs = np.stack([value, text.astype(np.uint64)])
            _, first = np.unique(pairs, axis=1, return_index=True) if len(value) else (0, np.empty(0, np.int64))
            again = np.ones(len(value), bool)
            again[first] = False
            marked = [set(spans or ()) for spans in batch["spans"].to_pylist()]
            again |= np.fromiter((span in marked[at] for span, at in zip(value.view(np.int64).tolist(), text.tolist())), bool, len(value))
            count = len(ends) + 1
            gone = np.cumsum(np.bincount(start[again], minlength=count) - np.bincount(end[again], minlength=count))[:-1] > 0
            gone = _whole(gone, ends, owner, closes, length)
            after = list(before)
            for at in np.unique(owner[gone]).tolist():
                own = slice(*np.searchsorted(owner, [at, at + 1]))
                parts = _parts(before[at], (ends[own] - (ends[own.start - 1] if own.start else 0)).tolist())
                after[at] = "".join([part for part, out in zip(parts, gone[own].tolist()) if not out])
            removed = [len(old or "") - len(new or "") for old, new in zip(before, after)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(after, pa.string()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_removed"])

    return docs.select("doc_id", "text").join(marks, "doc_id", "left").mapInArrow(remove, "doc_id long, text string, n_removed long")
