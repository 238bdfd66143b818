"""Periodic runs of words, found on a grammar that Re-Pair builds of the texts.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
the same) that no neighbouring word extends. Runs of at least 24 words and
three periods are reported: stuck generators, repeated menus, copied lines.

1. Re-Pair replaces adjacent symbols that occur together repeatedly, the most
   frequent ones first, by a new symbol, until no pair is left twice. What is
   then left of each text is paired up to a single symbol.
2. Every run crosses the boundary between the two halves of some symbol that
   contains it whole. The runs across a boundary are computed once for each
   symbol, however often the texts contain it, and carried to all its places.
3. Parts of longer runs with the same period are merged into them.

A run that crosses a boundary reaches at least four words further than one
period to its left or its right, so the four words beside the boundary recur
one period away. Only such distances are compared, word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.words import mix

LEAST_WORDS = 24
LEAST_TIMES = 3
BLOCK_BYTES = 2 << 20
_BESIDE = 4

RUNS = "array<struct<start: long, length: long, period: long>>"


class _Places:
    """Where symbols of 24 words or more stand: symbol, first word, first word of its second half, end."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []

    def add(self, symbol: np.ndarray, start: np.ndarray, at: np.ndarray) -> None:
        rows = np.stack([symbol, start[at], start[at + 1], start[at + 2]])
        self.parts.append(rows[:, rows[3] - rows[1] >= LEAST_WORDS])

    def all(self) -> np.ndarray:
        return np.concatenate(self.parts, axis=1) if self.parts else np.zeros((4, 0), np.int64)


def _to_replace(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the pairs at ``at`` to replace: those ranked above the pairs they overlap.

    In a row of equal symbols the pairs overlap each other; every second one is taken.
    """
    beside = at[1:] == at[:-1] + 1
    opens = np.concatenate([[True], ~(beside & (rank[1:] == rank[:-1]))])
    first = np.flatnonzero(opens)
    row = np.cumsum(opens) - 1
    left = np.concatenate([[0], np.where(beside, rank[:-1], 0)])[first]
    right = np.concatenate([np.where(beside, rank[1:], 0), [0]])[np.append(first[1:], len(at)) - 1]
    wins = (rank[first] > left) & (rank[first] > right)
    return wins[row] & ((np.arange(len(at)) - first[row]) % 2 == 0)


def symbol_places(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Re-Pair the word ids of texts that end at ``ends``; places of all long symbols of the grammar."""
    places, symbol, symbols = _Places(), words.copy(), int(words.max(initial=0)) + 1
    start = np.arange(len(words) + 1)
    joined = np.ones(len(words), dtype=bool)  # the next symbol belongs to the same text
    joined[ends[ends > 0] - 1] = False
    fresh = joined.copy()  # pairs that may occur twice; one found only once never does again

    def replace(at: np.ndarray) -> None:
        nonlocal symbol, start, joined, fresh
        fresh[at] = True
        fresh[at[at > 0] - 1] = True
        joined[at] = joined[at + 1]
        keep = np.ones(len(symbol), dtype=bool)
        keep[at + 1] = False
        symbol, start, joined = symbol[keep], start[np.append(keep, True)], joined[keep]
        fresh = fresh[keep] & joined

    while len(at := np.flatnonzero(fresh)):
        pairs, which, times = np.unique(symbol[at] * symbols + symbol[at + 1], return_inverse=True, return_counts=True)
        often = times[which] > 1
        at, which = at[often], which[often]
        fresh[:] = False
        fresh[at] = True
        if not len(at):
            break
        taken = _to_replace(at, times[which] * len(pairs) + which)
        at, which = at[taken], which[taken]
        places.add(symbols + which, start, at)
        symbol[at] = symbols + which
        symbols += len(pairs)
        replace(at)
    while joined.any():
        first = np.concatenate([[True], ~joined[:-1]])
        place = np.arange(len(symbol)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        at = np.flatnonzero(joined & (place % 2 == 0))
        places.add(symbols + np.arange(len(at)), start, at)
        symbols += len(at)
        replace(at)
    return places.all()


def _same_words(words: np.ndarray, one: np.ndarray, two: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from ``one`` and ``two`` on, forwards or backwards, ``most`` at most."""
    equal, on, width = np.zeros(len(one), np.int64), np.flatnonzero(most > 0), 8
    while len(on):
        ahead = equal[on][:, None] + np.arange(width)
        inside = ahead < most[on][:, None]
        ahead = np.where(inside, ahead, 0)
        alike = (words[one[on][:, None] + step * ahead] == words[two[on][:, None] + step * ahead]) & inside
        whole = alike.all(axis=1)
        equal[on] += np.where(whole, width, alike.argmin(axis=1))
        on, width = on[whole], min(2 * width, 4096)
    return equal


def _runs_to_the_right(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs (symbol number, start, end, period) that reach a period and four words beyond the middle."""
    size = len(words)
    grams = np.zeros(size, dtype=np.uint64)
    for k in range(_BESIDE):
        grams[: size - k] += mix(words[k:].astype(np.uint64) * np.uint64(_BESIDE) + np.uint64(k + 1))
    order = np.argsort(grams, kind="stable")
    kind = np.cumsum(np.concatenate([[0], grams[order][1:] != grams[order][:-1]])) if size else order
    where = kind * size + order
    kind_at = np.empty(size, np.int64)
    kind_at[order] = kind
    found = [np.zeros((4, 0), np.int64)]
    on, gap = np.arange(len(start)), np.zeros(len(start), np.int64)
    known, reach = np.full(len(start), size), np.zeros(len(start), np.int64)  # period and reach of the last run found
    while len(on):
        # Up to its reach, longer periods than twice a run's own are multiples of it, or seen from the left.
        skip = gap[on] + 1 >= 2 * known[on]
        gap[on] = np.where(skip, np.maximum(gap[on], reach[on] - known[on]), gap[on])
        next_one = np.searchsorted(where, kind_at[middle[on]] * size + np.minimum(middle[on] + gap[on], size - 1), side="right")
        there = where[np.minimum(next_one, size - 1)]
        gap[on] = there % size - middle[on]
        fits = (next_one < size) & (there // size == kind_at[middle[on]]) & (LEAST_TIMES * gap[on] <= end[on] - start[on])
        on = on[fits & (middle[on] + gap[on] + _BESIDE <= end[on])]
        here, period = middle[on], gap[on]
        after = _same_words(words, here, here + period, end[on] - here - period, 1)
        before = _same_words(words, here - 1, here + period - 1, here - start[on], -1)
        good = before + after + period >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append(np.stack([on, here - before, here + period + after, period])[:, good])
        # A multiple of the last run's period that reaches as far is that run again.
        good &= (period % known[on] != 0) | (period + after != reach[on])
        known[on[good]], reach[on[good]] = period[good], (period + after)[good]
    return np.concatenate(found, axis=1)


def word_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) in texts given as word ids, by start and then period.

    Texts follow each other in ``words`` and end at ``ends``; positions count from the first text's start.
    """
    symbol, start, middle, end = symbol_places(words, ends)
    if not len(symbol):
        return np.zeros((3, 0), np.int64)
    order = np.argsort(symbol, kind="stable")
    _, first, places = np.unique(symbol[order], return_index=True, return_counts=True)
    own = order[first]
    size = len(words)
    right = _runs_to_the_right(words, start[own], middle[own], end[own])
    left = _runs_to_the_right(words[::-1], size - end[own], size - middle[own], size - start[own])
    left[1:3] = size - left[2], size - left[1]
    which, begin, stop, period = np.concatenate([right, left], axis=1)
    # From the one place where a symbol was looked at to all its places.
    copies = places[which]
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    shift = start[order[np.repeat(first[which], copies) + nth]] - np.repeat(start[own][which], copies)
    begin, stop, period = np.repeat(begin, copies) + shift, np.repeat(stop, copies) + shift, np.repeat(period, copies)
    # Parts of a longer run with the same period lie inside it.
    by_period = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[by_period], stop[by_period], period[by_period]
    furthest = np.maximum.accumulate(period * (size + 1) + stop)
    whole = np.concatenate([[True], furthest[1:] > furthest[:-1]])[: len(begin)]
    begin, stop, period = begin[whole], stop[whole], period[whole]
    return np.array(_smallest_periods(zip(begin.tolist(), stop.tolist(), period.tolist(), strict=True)), np.int64).reshape(-1, 3).T


def _smallest_periods(runs: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The runs without multiples of smaller periods, by start and then period.

    A stretch of three periods inside a run of a smaller period has that one too.
    """
    kept, around = [], []
    for begin, stop, period in sorted(runs, key=lambda run: (run[0], -run[1], run[2])):
        around = [run for run in around if run[1] > begin]  # few: long runs hardly overlap
        if not any(run[1] >= stop and run[2] < period for run in around):
            around.append((begin, stop, period))
            kept.append((begin, stop, period))
    return sorted(kept, key=lambda run: (run[0], run[2]))


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for block in _blocks(batch["text"].fill_null("").cast(pa.binary()).to_pylist()):
            split = [text.split() for text in block]  # bytes are split at ASCII white space only
            number = defaultdict(count().__next__)
            bounds = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
            words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, bounds[-1])
            begin, end, period = word_runs(words, bounds[1:])
            again = np.zeros(len(words) + 1, np.int64)
            np.add.at(again, begin + period, 1)
            np.add.at(again, end, -1)
            kept = np.cumsum(again) == 0
            text_of = np.searchsorted(bounds, begin, side="right") - 1
            for i in np.unique(text_of):
                split[i] = [word for word, keep in zip(split[i], kept[bounds[i] : bounds[i + 1]], strict=False) if keep]
            spans = pa.StructArray.from_arrays([pa.array(begin - bounds[text_of]), pa.array(end - begin), pa.array(period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(block) + 1)), pa.int32()), spans)
            collapsed = pa.array([b" ".join(words) for words in split], pa.binary()).cast(pa.string())
            ids = batch["doc_id"].slice(row, len(block))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), runs, collapsed], ["doc_id", "n_words", "runs", "collapsed"])
            row += len(block)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, ``runs`` and the ``collapsed`` text.

    ``runs`` lists start (word number from 0), length and period of every run,
    by start and then period. In ``collapsed`` each run keeps its first period
    only, and one space stands between words. A null or blank text has no runs
    and an empty collapsed text. Rows with null or repeated ids are treated
    like others; further columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_find_runs, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_summaries(found: DataFrame) -> DataFrame:
    """One short row per document of ``periodic_runs``, for monitoring and for comparing versions of a corpus.

    ``start``, ``length`` and ``period`` describe the run with the most periods
    (ties: the first, then the shorter period), ``exponent_milli`` its periods in
    thousandths; all four are null without runs. ``runs_sha256`` is the digest of
    the runs as lines ``start,length,period``, ``collapsed_sha256`` that of the
    collapsed text.
    """
    times = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("first"), (-r.period).alias("short"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    best = found.withColumn("best", F.array_max(times))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.first")).alias("start"),
        "best.length",
        (-F.col("best.short")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.short")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
