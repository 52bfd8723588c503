"""Encode texts with a SentencePiece model, and decode them, through a table of distinct chunks.

If no piece of a model holds a white-space marker after another character, no
piece crosses the start of a marked word. A text is then the sequence of its
marked words, each of which is segmented once and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.words import slices

_CHUNK = re.compile("▁(▁*[^▁]*)")
_CROSSING = re.compile("[^▁]▁")
#: Characters of distinct chunks that a task keeps, 50 more counted for each; then its table starts anew, with the same results.
TABLE_CHARACTERS = 30_000_000


class ChunkTable:
    """The ids, and the text they decode to, of each distinct marked word met so far.

    A chunk is named by what follows its first mark.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(map(_CROSSING.search, pieces)) or self.model.normalize("a") != "▁a":
            raise ValueError("marked words cannot be segmented on their own with this model")
        self.marked = np.array([piece[0] == "▁" for piece in pieces])
        self.begin, self.end, self.mark = (np.array([i], "<u4").tobytes() for i in
                                           (self.model.bos_id(), self.model.eos_id(), self.model.piece_to_id("▁")))
        self.clear()

    def clear(self) -> None:
        self.ids, self.decoded, self.held = {"": self.mark}, {"": ""}, 0

    def learn(self, chunks: list[str]) -> None:
        """Segment new chunks, those with one mark as the words of short texts."""
        every = [chunk for chunk in chunks if chunk[0] != "▁"]
        for start in range(0, len(every), 100):
            single = every[start:start + 100]
            ids = self.model.encode(" ".join(single))
            packed = np.array(ids, "<u4")
            edges = [*(4 * np.flatnonzero(self.marked[packed])).tolist(), 4 * len(packed)]
            packed = packed.tobytes()
            self.ids.update(zip(single, [packed[start:end] for start, end in zip(edges, edges[1:])]))
            self.decoded.update(zip(single, self.model.decode(ids).split(" ")))
        for chunk in chunks:
            if chunk[0] == "▁":
                ids = self.model.encode(chunk)
                self.ids[chunk], self.decoded[chunk] = np.array(ids, "<u4").tobytes(), self.model.decode(ids)
        self.held += sum(map(len, chunks)) + 50 * len(chunks)

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        """All ids of each text as little-endian 32-bit integers, and their decoded texts."""
        if self.held > TABLE_CHARACTERS:
            self.clear()
        marked = [self.model.normalize(text or "") for text in texts]
        chunked = [_CHUNK.findall(text) if "▁▁" in text else text.split("▁")[1:] for text in marked]
        self.learn(list(set(chain.from_iterable(chunked)).difference(self.ids)))
        return ([self.begin + b"".join(map(self.ids.__getitem__, chunks)) + self.end for chunks in chunked],
                [" ".join(map(self.decoded.__getitem__, chunks)) for chunks in chunked])


@lru_cache(maxsize=1)
def chunk_table(model: bytes) -> ChunkTable:
    """The table of this Python worker, which its later tasks go on with."""
    return ChunkTable(model)


def encode_pieces(docs: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Add ids and decoded to ``docs``, which has a column text.

    ids holds the begin id, the ids of the whole text and the end id as
    little-endian unsigned 32-bit integers; decoded is the text that the model
    makes of them. Both equal what the library returns for the whole text. A
    NULL text counts as empty. Columns named ids or decoded are replaced. The
    driver reads the model file, which tasks get with the code.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    kept = [name for name in docs.columns if name not in ("ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model)
        for batch in slices(batches):
            ids, decoded = table.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                             [*kept, "ids", "decoded"])

    schema = docs.select(kept).withColumns({"ids": F.lit(b""), "decoded": F.lit("")}).schema
    return docs.select(kept).mapInArrow(encode, schema)
