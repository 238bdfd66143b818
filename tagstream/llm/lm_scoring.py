"""Language-model scores from quantised bigram counts in a log-frequency Bloom filter.

The model is learned from part of the corpus and scores all of it. A bigram
seen ``c`` times is stored as a level, a step of a scale that grows by half,
by adding the keys (bigram, 1) to (bigram, level) to a Bloom filter; a reader
probes levels upwards until one is missing. Word counts are kept exactly, as
sorted hashes.

    P(w | v) = 0.8 * (c(w) + 0.5) / (N + 0.5 (V + 1)) + 0.2 * c(v w) / (c(v) + f)

(the first part alone where v was never seen). For each v these add up to 1 over
the vocabulary, but for rounding: a count between two steps is rounded up or down
at random, by its distance, so that the counts after v still add up to c(v) on
average. ``f`` is the number of words that the filter is expected to report after v
though they never followed it.

The table of counts grows with the corpus, so it is never sent whole and never
passes through the driver: it lies in the shared folder, where tasks read it. Words are
dealt into groups by hash, and a pass over the texts needs only the word counts of
some groups and the filters of the bigrams between them. Groups are put together
into as few passes as ``pass_bytes`` allows, by the measured size of their counts.
A token's probability belongs to exactly one pass, so the passes add up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.tables import Workspace, documents
from tagstream.llm.words import TextBlock, mix, split_words, text_blocks, unit

END = np.uint64(0x5EED0FE2D0C5)  # the token after the last word, and the context of the first
QUANTUM = 1.5
FIRST_PROBES = 24  # of level 1: whether a bigram was seen at all
PROBES = 6  # of each further level
BIGRAM_SHARE = 0.2
PASS_BYTES = 128 << 20
BLOCK_BYTES = 2 << 20  # each bigram of a block is looked up once, so large blocks save time
SEGMENT_TOKENS = 1 << 20
_HALF = np.uint64(0xFFFFFFFF)
_A, _B = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def held_out(doc_id: Column, folds: int = 5, fold: int = 1) -> Column:
    """Whether a document belongs to the fold that nothing is learned from; null ids are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of a block with an end token per text, each token's predecessor, and each token's text."""
    words = split_words(block)
    word = np.insert(words.hashes, words.rows[1:], END)
    before = np.concatenate([[END], word[:-1]]) if len(word) else word
    return word, before, np.repeat(np.arange(len(block)), words.counts() + 1)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _A + word * _B)


@dataclass(frozen=True)
class Layout:
    """How n-grams are dealt: ``groups`` of words, and ``parts`` segments for each group or pair of groups."""

    groups: int
    parts: int

    def within(self, word: np.ndarray, groups: range) -> np.ndarray:
        group = word % np.uint64(self.groups)
        return (group >= np.uint64(groups.start)) & (group < np.uint64(groups.stop))

    def word_segment(self, word: np.ndarray) -> np.ndarray:
        return -1 - ((word % np.uint64(self.groups)) * np.uint64(self.parts) + (word >> np.uint64(40)) % np.uint64(self.parts)).astype(np.int64)

    def pair_segment(self, before: np.ndarray, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        g = np.uint64(self.groups)
        return (((before % g) * g + word % g) * np.uint64(self.parts) + (pair >> np.uint64(40)) % np.uint64(self.parts)).astype(np.int64)


def _count_task(layout: Layout):
    """Count a task's n-grams before they are shuffled, a few million tokens at a time."""

    def rows(segment: np.ndarray, key: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(key)
        segment, key = segment[order], key[order]
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        times = np.diff(np.append(new, len(key))).astype(np.uint32)
        segment, key = segment[new], key[new]
        order = np.argsort(segment, kind="stable")
        segment, key, times = segment[order], key[order], times[order]
        cuts = np.append(np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]])), len(key))
        for k in range(0, len(cuts) - 1, 64):
            spans = list(zip(cuts[k : k + 64], cuts[k + 1 : k + 65], strict=False))
            yield pa.RecordBatch.from_arrays([pa.array(segment[[a for a, _ in spans]]), pa.array([key[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([times[a:b].tobytes() for a, b in spans], pa.binary())], ["segment", "keys", "times"])

    def flush(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        word, before = (np.concatenate(x) for x in zip(*held, strict=True))
        yield from rows(layout.word_segment(word), word)
        pair = _pair(before, word)
        yield from rows(layout.pair_segment(before, word, pair), pair)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in text_blocks(batch["text"], max_bytes=BLOCK_BYTES):
                word, before, _ = tokens(block)
                held.append((word, before))
                size += len(word)
                if size >= 2 * SEGMENT_TOKENS:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    return run


def _slots(key: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes of (key, level) start and how far apart they lie, as 32-bit fractions of a filter."""
    spread = mix(key + np.uint64(level * int(_A) % 2**64))
    return spread >> np.uint64(32), spread & _HALF | np.uint64(1)


def _probes(level: int) -> int:
    return FIRST_PROBES if level == 1 else PROBES


def _slot(start: np.ndarray, step: np.ndarray, probe: int, bits: np.ndarray) -> np.ndarray:
    return ((start + np.uint64(probe) * step) & _HALF) * bits >> np.uint64(32)


def _level_counts() -> np.ndarray:
    """The count that each level stands for: 0, 1, 2 and so on, then steps of a half."""
    counts = [0, 1]
    while counts[-1] < 1 << 50:
        counts.append(max(counts[-1] + 1, round(counts[-1] * QUANTUM)))
    return np.array(counts, np.float64)


LEVEL_COUNTS = _level_counts()


def quantised(key: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The level of each count; between two levels, chance decides so that the mean is right. Chance is fixed by the key."""
    low = np.searchsorted(LEVEL_COUNTS, times, side="right") - 1
    above = (times - LEVEL_COUNTS[low]) / (LEVEL_COUNTS[low + 1] - LEVEL_COUNTS[low])
    return low + (unit(mix(key ^ _B)) < above)


def _build(table: pa.Table) -> pa.Table:
    """Merge the counts of one segment: words stay exact, bigrams become a Bloom filter."""
    segment = table["segment"][0].as_py()
    key = np.concatenate([np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()])
    times = np.concatenate([np.frombuffer(x, np.uint32) for x in table["times"].to_pylist()])
    order = np.argsort(key)
    key, times = key[order], times[order].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    key, times = key[new], np.add.reduceat(times, new)
    if segment < 0:
        data, extra = key.tobytes(), times.tobytes()
    else:
        level = quantised(key, times)
        size = np.uint64(math.ceil((FIRST_PROBES * len(key) + PROBES * (level - 1).sum()) / math.log(2) / 8) * 8)  # half of the bits get set
        bits = np.zeros(int(size), dtype=bool)
        for at in range(1, int(level.max()) + 1):
            own = key[level >= at]
            start, step = _slots(own, at)
            for probe in range(_probes(at)):
                bits[_slot(start, step, probe, size)] = True
        data, extra = np.packbits(bits, bitorder="little").tobytes(), b""
    return pa.table({"segment": [segment], "data": pa.array([data], pa.binary()), "extra": pa.array([extra], pa.binary()), "entries": [len(key)], "total": [int(times.sum())]})


@dataclass
class PassModel:
    """What one pass needs: the word counts of two ranges of groups and the filters between them.

    ``segments`` lists the filters in order, with where they start and their sizes in bits.
    """

    layout: Layout
    contexts_of: range
    words_of: range
    words: tuple[np.ndarray, np.ndarray]
    contexts: tuple[np.ndarray, np.ndarray]
    filters: np.ndarray
    segments: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    total: int
    distinct: int

    @staticmethod
    def _counts(table: tuple[np.ndarray, np.ndarray], word: np.ndarray) -> np.ndarray:
        keys, times = table
        if not len(keys):
            return np.zeros(len(word))
        own, back = np.unique(word, return_inverse=True)
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        return np.where(keys[at] == own, times[at], 0)[back].astype(np.float64)

    def bigram_counts(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Quantised counts by repeated membership probes, level by level."""
        pair, first, back = np.unique(_pair(before, word), return_index=True, return_inverse=True)
        before, word = before[first], word[first]  # frequent bigrams need most probes, so each is looked up once
        level = np.zeros(len(pair), dtype=np.int64)
        if not len(self.segments):
            return LEVEL_COUNTS[level][back]
        segment = self.layout.pair_segment(before, word, pair)
        part = np.minimum(np.searchsorted(self.segments, segment), len(self.segments) - 1)
        left = np.flatnonzero(self.segments[part] == segment)
        for at in range(1, len(LEVEL_COUNTS)):
            start, step = _slots(pair[left], at)
            sizes, offsets = self.sizes[part[left]], self.starts[part[left]]
            for probe in range(_probes(at)):
                slot = _slot(start, step, probe, sizes)
                held = (self.filters[offsets + (slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                if not held.all():
                    left, start, step, sizes, offsets = (x[held] for x in (left, start, step, sizes, offsets))
            if not len(left):
                break
            level[left] = at
        return LEVEL_COUNTS[level][back]

    def score(self, block: TextBlock) -> dict[str, np.ndarray]:
        word, before, row = tokens(block)
        own = self.layout.within(before, self.contexts_of) & self.layout.within(word, self.words_of)
        word, before, row = word[own], before[own], row[own]
        times, context = self._counts(self.words, word), self._counts(self.contexts, before)
        base = (times + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        both = np.zeros(len(word))
        known = np.flatnonzero((times > 0) & (context > 0))  # a bigram can't be known without its words
        both[known] = np.minimum(self.bigram_counts(before[known], word[known]), context[known])
        false_hits = self.distinct * 0.5**FIRST_PROBES
        chance = np.where(context > 0, (1 - BIGRAM_SHARE) * base + BIGRAM_SHARE * both / np.maximum(context + false_hits, 1), base)
        add = lambda x: np.bincount(row, weights=x, minlength=len(block))
        return {"n_tokens": add(np.ones(len(word))).astype(np.int64), "n_known": add(times > 0).astype(np.int64), "base_score": add(np.log10(base)), "score": add(np.log10(chance))}


def _spans(model: DataFrame, layout: Layout, pass_bytes: int) -> list[range]:
    """Ranges of groups, as few as possible, so that the counts of any two of them fit in one pass."""
    held = model.groupBy("place").agg(F.sum(F.octet_length("data") + F.octet_length("extra")).alias("size")).toArrow()
    place, size = held["place"].to_numpy(), held["size"].to_numpy()
    words, pairs = np.zeros(layout.groups), np.zeros(layout.groups**2)
    words[-1 - place[place < 0]], pairs[place[place >= 0]] = size[place < 0], size[place >= 0]
    pairs = pairs.reshape(layout.groups, layout.groups)
    for n in range(1, layout.groups + 1):
        edges = [layout.groups * k // n for k in range(n)]
        own = np.add.reduceat(words, edges)
        if (np.add.reduceat(np.add.reduceat(pairs, edges, 0), edges, 1) + own[:, None] + own).max() <= pass_bytes:
            break
    return [range(a, b) for a, b in zip(edges, [*edges[1:], layout.groups], strict=True)]


def _place(layout: Layout) -> Column:
    """Where a segment lies: the number of its pair of groups, or -1 minus the group of its words."""
    segment = F.col("segment")
    return F.when(segment < 0, -1 - F.floor((-1 - segment) / layout.parts)).otherwise(F.floor(segment / layout.parts)).cast("long")


def _files_by_place(model: DataFrame) -> dict[int, list[str]]:
    """The files of a table stored with a folder for each place."""
    files: dict[int, list[str]] = {}
    for file in model.inputFiles():
        files.setdefault(int(file.rsplit("/", 2)[1].removeprefix("place=")), []).append(file)
    return files


def _read_segments(files: list[str]) -> Iterator[tuple[int, bytes, bytes]]:
    for file in files:
        store, path = fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=16, columns=["segment", "data", "extra"]):
                yield from zip(*(batch[c].to_pylist() for c in ("segment", "data", "extra")), strict=True)


@dataclass(frozen=True)
class PassFiles:
    """Where a task finds the counts of one pass."""

    layout: Layout
    contexts_of: range
    words_of: range
    context_files: list[str]
    word_files: list[str]
    filter_files: list[str]
    total: int
    distinct: int

    @staticmethod
    def _words(files: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = list(_read_segments(files))
        key = np.frombuffer(b"".join(r[1] for r in rows), np.uint64)
        times = np.frombuffer(b"".join(r[2] for r in rows), np.int64)
        order = np.argsort(key)
        return key[order], times[order]

    def load(self) -> PassModel:
        own = self._words(self.word_files)
        contexts = own if self.contexts_of == self.words_of else self._words(self.context_files)
        rows = sorted((segment, data) for segment, data, _ in _read_segments(self.filter_files))
        sizes = np.array([len(r[1]) for r in rows], np.int64)
        filters = np.frombuffer(b"".join(r[1] for r in rows), np.uint8)
        return PassModel(
            self.layout, self.contexts_of, self.words_of, own, contexts, filters,
            np.array([r[0] for r in rows], np.int64), np.cumsum(sizes) - sizes, (sizes * 8).astype(np.uint64), self.total, self.distinct,
        )


def score_documents(docs: DataFrame, learn: Column, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Score every text with a model of the texts of the rows where ``learn`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in learning), train_tokens,
    base_score (words alone) and score, both log10 probabilities of the whole
    text. A null text counts as empty: one end token. Repeated rows are each
    returned; without any text to learn from, every token is unknown.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "lm-scoring")
    text = F.coalesce("text", F.lit("")).alias("text")
    lessons = docs.where(learn).select(text)
    size = (lessons.agg(F.sum(F.octet_length("text") / 6 + 1)).first()[0] or 0) + 1  # about a token for six bytes
    # Fine enough for texts that never repeat a word pair; passes are put together once the counts are known.
    groups = math.ceil(math.sqrt(size * 6 / pass_bytes))
    groups = 4 * groups if groups > 1 else 1
    layout = Layout(groups, math.ceil(size / SEGMENT_TOKENS / groups**2))
    counted = lessons.mapInArrow(_count_task(layout), "segment long, keys binary, times binary")
    model = counted.groupBy("segment").applyInArrow(_build, "segment long, data binary, extra binary, entries long, total long")
    model = model.withColumn("place", _place(layout))
    folder = work.folder("model")
    model.write.partitionBy("place").parquet(folder)
    model = spark.read.schema(model.schema).parquet(folder)
    files = _files_by_place(model)
    distinct, total = model.where("segment < 0").agg(F.sum("entries"), F.sum("total")).first()
    total, distinct = total or 0, distinct or 0

    def one_pass(contexts_of: range, words_of: range) -> DataFrame:
        of = lambda places: [file for place in places for file in files.get(place, [])]
        words = lambda groups: of(-1 - group for group in groups)
        pairs = of(before * layout.groups + word for before in contexts_of for word in words_of)
        known = PassFiles(layout, contexts_of, words_of, words(contexts_of), words(words_of), pairs, total, distinct)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = known.load()
            for batch in batches:
                for block in text_blocks(batch["text"], max_bytes=BLOCK_BYTES):
                    own = batch.slice(block.first, len(block))
                    yield pa.RecordBatch.from_pydict({"doc_id": own["doc_id"], "text_key": own["text_key"], **model.score(block)})

        keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text)
        return work.store(keyed.mapInArrow(run, "doc_id long, text_key long, n_tokens long, n_known long, base_score double, score double"), "scores")

    spans = _spans(model, layout, pass_bytes)
    parts = [one_pass(a, b) for a in spans for b in spans]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    rows = F.count("*") / len(parts)  # more than one where rows repeat
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    whole = whole.groupBy("doc_id", "text_key").agg(rows.cast("int").alias("rows"), *sums).withColumn("_row", F.explode(F.sequence(F.lit(1), "rows")))
    share = lambda c, kind: (F.col(c) / F.col("rows")).cast(kind).alias(c)
    return whole.select("doc_id", share("n_tokens", "long"), share("n_known", "long"), F.lit(total).cast("long").alias("train_tokens"), share("base_score", "double"), share("score", "double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``, learning from four fifths of them."""
    docs = documents(spark, data_dir)
    scores = score_documents(docs, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
