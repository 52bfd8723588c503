"""Periodic runs of words in texts, found in a grammar that compresses the texts.

A run is a stretch of words that repeats its first few words over and over, such
as a menu copied many times. The texts of a batch are compressed together by
recursive pairing: frequent pairs of neighbouring symbols become new symbols. A
run lies across the border between the two halves of some symbol, or between
symbols that stay unpaired. So the runs across each border are looked for once, where the
symbol occurs first, and then hold wherever it occurs. Texts that repeat
have few symbols, however long they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.words import mix

#: A run has this many words at least, and repeats its period this often.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text that are compressed together, and cells of a table that are compared at a time.
TEXT_BYTES, CELLS = 2_000_000, 1 << 20

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _hashes(words: np.ndarray) -> np.ndarray:
    # Zero would vanish when hashes are combined.
    return mix(words.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))


def pair_up(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace repeated pairs by new symbols until none is left.

    Returns the symbol of every pair made, its start, middle and end among the words (a row each), and the
    borders between the symbols that are left. Equal symbols stand for equal words.
    """
    symbols, starts = _hashes(words), np.arange(len(words) + 1)
    live = np.ones(len(words), bool)
    made, places = [np.empty(0, np.uint64)], [np.empty((0, 3), np.int64)]
    while True:
        at = np.flatnonzero(live[:-1])
        pairs = mix(mix(symbols[at]) + symbols[at + 1])
        _, pair, count = np.unique(pairs, return_inverse=True, return_counts=True)
        often = count[pair] > 1
        live[at[~often]] = False
        at, pairs = at[often], pairs[often]
        if not len(at):
            return np.concatenate(made), np.concatenate(places), starts[1:-1]
        # Frequent pairs come first. Neighbours of the same rank are the same pair, in a row of equal symbols.
        rank = np.zeros(len(symbols) + 1, np.int64)
        rank[at] = count[pair[often]] * len(symbols) + pair[often]
        best = (rank[at] >= rank[at - 1]) & (rank[at] >= rank[at + 1])
        at, pairs = at[best], pairs[best]
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        odd = (at - np.repeat(at[first], np.diff(first, append=len(at)))) % 2 == 1
        at, pairs = at[~odd], pairs[~odd]

        made.append(pairs)
        places.append(np.stack([starts[at], starts[at + 1], starts[at + 2]], axis=1))
        symbols[at] = pairs
        live[at] = live[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(starts), bool)
        kept[at + 1] = False
        symbols, live, starts = symbols[kept[:-1]], live[kept[:-1]], starts[kept]


def _common(words: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on, ``limit`` at most."""
    same, width = np.zeros(len(left), np.int64), 4
    open_ = np.flatnonzero(limit > 0)
    while len(open_):
        going = []
        for part in np.array_split(open_, len(open_) * width // CELLS + 1):
            steps = same[part][:, None] + np.arange(width)
            equal = words[np.minimum(left[part][:, None] + steps, len(words) - 1)] == words[np.minimum(right[part][:, None] + steps, len(words) - 1)]
            whole = equal.all(1)
            same[part] += np.where(whole, width, equal.argmin(1))
            going.append(part[whole & (same[part] < limit[part])])
        open_, width = np.concatenate(going), width * 2
    return np.minimum(same, limit)


def _places(border: np.ndarray, low: np.ndarray, high: np.ndarray, length: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Every ``step``-th place near the borders where ``length`` words and a repetition fit in, and its border's number."""
    steps = np.arange(-2 * LEAST_PERIODS, LEAST_PERIODS + 1)
    if len(low) == 1:
        # Borders that share one range share their places, too.
        near, cells = np.zeros((2, int(high[0]) // step + len(steps) + 1), bool)
        cells[border // step] = True
        cells = np.flatnonzero(cells)
        for shift in steps:
            near[np.maximum(cells + shift, 0)] = True
        place, owner = np.flatnonzero(near) * step, np.zeros(near.sum(), np.int64)
    else:
        place = ((border // step)[:, None] + steps).ravel() * step
        owner = np.repeat(np.arange(len(border)), len(steps))
    inside = (place >= low[owner]) & (place + length + step <= high[owner])
    return place[inside], owner[inside]


def runs_across(words: np.ndarray, low: np.ndarray, border: np.ndarray, high: np.ndarray, longest: int) -> np.ndarray:
    """Runs of up to ``longest`` words across each border, as far as they lie from ``low`` to ``high``.

    There is a range for each border, or one for all. Returns rows of the range's number, start, end and period.

    Periods are looked for in ranges that double. A run with a period of more
    than ``length`` / 2 and at most ``length`` words has a place near the border,
    among those that are ``length`` / 2 apart, whose next ``length`` words recur first after just one period.
    """
    found, grams, length, numbers = [np.empty((0, 4), np.int64)], _hashes(words), 1, np.arange(len(low))
    while longest > 2 * length and len(border):
        step = max(length // 2, 1)
        place, owner = _places(border, low, high, length, step)
        padded = np.concatenate([grams, np.zeros(length, np.uint64)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, length + 1)
        period = np.zeros(len(place), np.int64)
        for part in np.array_split(np.arange(len(place)), len(place) * length // CELLS + 1):
            near = windows[place[part]]
            again = near[:, 1:] == near[:, :1]
            period[part] = np.where(again.any(1), again.argmax(1) + 1, 0)
        hit = np.flatnonzero((period > length // 2) & (place + period + length <= high[owner]))
        place, owner, period = place[hit], owner[hit], period[hit]
        # Of neighbouring places in one run the first is enough.
        follows = (np.diff(place, prepend=-1) == step) & (np.diff(owner, prepend=-1) == 0) & (np.diff(period, prepend=-1) == 0)
        place, owner, period = place[~follows], owner[~follows], period[~follows]

        after = _common(words, place, place + period, high[owner] - place - period)
        back = len(words) - place
        before = _common(words[::-1], back, back - period, place - low[owner])
        start, end = place - before, place + period + after
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([numbers[owner], start, end, period], axis=1)[long])
        grams, length = mix(grams + mix(np.concatenate([grams[length:], np.zeros(length, np.uint64)]))), length * 2
        if len(low) > 1:
            wide = high - low > 2 * length
            numbers, border, low, high = numbers[wide], border[wide], low[wide], high[wide]
    return np.concatenate(found)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs among numbered words, in rows of start, end and period, by start, then period.

    A run keeps its smallest period and reaches as far as that holds. None has more than ``longest`` words (if known).
    """
    longest = longest or len(words)
    if len(words) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    symbols, places, borders = pair_up(words)
    rules, first, rule = np.unique(symbols, return_index=True, return_inverse=True)
    wide = np.flatnonzero(np.diff(places[first][:, ::2])[:, 0] >= LEAST_WORDS)
    inner = runs_across(words, *places[first[wide]].T, longest)
    inner[:, 0] = wide[inner[:, 0]]
    # Carry the runs of a symbol to all places where it occurs.
    order = np.argsort(rule, kind="stable")
    count = np.bincount(rule, minlength=len(rules))
    begin = np.cumsum(count) - count
    times = count[inner[:, 0]]
    copy = np.repeat(np.arange(len(inner)), times)
    nth = np.arange(len(copy)) - np.repeat(np.cumsum(times) - times, times)
    shift = places[order[begin[inner[copy, 0]] + nth], 0] - places[first[inner[copy, 0]], 0]
    carried = inner[copy, 1:] + np.stack([shift, shift, np.zeros_like(shift)], axis=1)
    outer = runs_across(words, np.array([0]), borders, np.array([len(words)]), longest)

    runs = np.concatenate([carried, outer[:, 1:]])
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # What a symbol holds of a run that goes on outside lies within the whole run.
    reach = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    runs = runs[reach > np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]])] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _by_size(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts reach ``limit`` bytes; a longer text stays whole."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, before + limit, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def _examined(texts: list[str | None]) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and the text without the repetitions in them."""
    split = [(text or "").encode().split() for text in texts]
    numbers = _Numbers()
    known = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    # A number of its own ends each text, so no run goes on into the next one.
    ends = np.cumsum([len(words) + 1 for words in split])
    runs = find_runs(np.concatenate([part for i, words in enumerate(known) for part in (words, [len(numbers) + i])]), max(map(len, split)))
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    spans: list[list[dict]] = [[] for _ in texts]
    for i, (start, end, period) in zip(owner.tolist(), runs.tolist()):
        begin = int(ends[i]) - len(split[i]) - 1
        spans[i].append({"start": start - begin, "length": end - start, "period": period})
    kept = []
    for words, own in zip(split, spans):
        if own:
            stays = np.ones(len(words), bool)
            for run in own:
                stays[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(stays)]
        kept.append(b" ".join(words).decode())
    return spans, kept


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add the columns runs and collapsed to ``docs``, which has a column text.

    Words are what white space (ASCII) separates, numbered from 0. A run is a stretch of six words or more, and
    of four periods or more, in which all words one period apart are equal; it has the smallest such period and
    cannot be extended. ``runs`` lists them as start, length and period, by start, then period. Runs may
    overlap. ``collapsed`` has the words joined by single spaces, without those that a run holds after its
    first period.

    NULL and empty texts have no runs and are empty when collapsed. Equal rows get equal results. Columns that are already named
    runs or collapsed are replaced; others stay as they are. A task holds the words of about 2 MB of text at a time, or of one longer text.
    """
    kept = docs.drop("runs", "collapsed")

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in _by_size(batches, TEXT_BYTES):
            spans, collapsed = _examined(batch["text"].to_pylist())
            columns = [*batch.columns, pa.array(spans, kind), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "runs", "collapsed"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema.fields)
    return kept.mapInArrow(examine, f"{fields}, runs {_RUNS}, collapsed string")
