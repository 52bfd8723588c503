"""Token counts under a unigram model, with one forward pass over a trie of distinct words.

The best segmentation of a word's first characters does not depend on what
follows. So words that start alike share the scores of their common prefix:
they are visited in sorted order, which walks the trie of all words depth first,
and only the part below the last common prefix is computed anew.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.words import slices

#: Characters of distinct words that a task keeps counts for, 50 more for each word.
TABLE_CHARACTERS = 30_000_000
#: Distinct words whose occurrences a task adds up before it passes them on.
TABLE_WORDS = 300_000


def piece_scores(docs: DataFrame, model_path: str | os.PathLike) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary in the texts of ``docs``.

    Every distinct word is cut once by the model, and its pieces count as often as the word occurs. One is added to each
    count, so that pieces that do not occur have a score too. Words are what white space separates. The driver gets one
    number for each piece.
    """
    with open(model_path, "rb") as file:
        proto = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            counts.update(chain.from_iterable((text or "").split() for text in batch["text"].to_pylist()))
            if len(counts) > TABLE_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "times"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "times"])

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sentencepiece.SentencePieceProcessor(model_proto=proto)
        totals = np.zeros(own.get_piece_size(), np.int64)
        for batch in slices(batches, 10_000):
            ids = own.encode(batch["word"].to_pylist())
            np.add.at(totals, np.fromiter(chain.from_iterable(ids), np.int64), np.repeat(batch["times"].to_numpy(), list(map(len, ids))))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["piece", "times"])

    words = docs.select("text").mapInArrow(count_words, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    found = words.mapInArrow(count_pieces, "piece long, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    times = dict(found.collect())
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(times.get(i, 0) + 1 for i in kept)
    return {model.id_to_piece(i): math.log((times.get(i, 0) + 1) / total) for i in kept}


class WordTrie:
    """Scores pieces over sorted words and keeps the number of tokens of each whole word."""

    def __init__(self, scores: dict[str, float]):
        #: With None for the ends of pieces that are no pieces themselves: where neither is known, no longer piece fits.
        self.scores = {piece[at:]: None for piece in scores for at in range(1, len(piece))} | scores
        self.unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}
        self.held = 0

    def add(self, words: Iterable[str]) -> None:
        """Count the tokens of each word's best segmentation; of equal scores the one with fewer tokens."""
        scores, unknown = self.scores, self.unknown
        best, tokens, last = [0.0], [0], ""
        for word in sorted(words):
            same = len(os.path.commonprefix((last, word)))
            del best[same + 1:], tokens[same + 1:]
            for end in range(same + 1, len(word) + 1):
                # A character that no piece covers is a token of its own, so there is always a way.
                top, fewest = best[end - 1] + unknown, tokens[end - 1] + 1
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in scores:
                        break
                    score = scores[piece]
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and tokens[start] < fewest:
                            top, fewest = score, tokens[start] + 1
                best.append(top)
                tokens.append(fewest)
            self.counts[word] = tokens[-1]
            self.held += len(word) + 50
            last = word

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, whose words are marked like ``▁word``."""
        if self.held > TABLE_CHARACTERS:
            self.counts, self.held = {}, 0
        words = [["▁" + word for word in (text or "").split()] for text in texts]
        self.add(set(chain.from_iterable(words)).difference(self.counts))
        return [sum(map(self.counts.__getitem__, own)) for own in words]


@lru_cache(maxsize=1)
def _trie(pieces: tuple, values: bytes) -> WordTrie:
    return WordTrie(dict(zip(pieces, np.frombuffer(values).tolist())))


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Add n_tokens to ``docs``, which has a column text.

    Words are what white space separates. ``scores`` holds the log-probability
    of each piece; a character that none covers counts as one token. NULL texts and texts without words have
    no tokens. A column named n_tokens is replaced.
    """
    pieces, values = tuple(scores), np.array(list(scores.values()), float).tobytes()
    kept = [name for name in docs.columns if name != "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(pieces, values)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(trie.count(batch["text"].to_pylist()), pa.int64())], [*kept, "n_tokens"])

    return docs.select(kept).mapInArrow(count, docs.select(kept).withColumn("n_tokens", F.lit(0).cast("long")).schema)
