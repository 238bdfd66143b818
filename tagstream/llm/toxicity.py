"""Toxicity scores from a classifier that is trained not to react to group names.

Texts are described by their words and word beginnings. A logistic regression
is fitted on a bounded sample of labelled texts. Each sampled text that names a
group is paired with its counterfactual, the same text with another group's
name in its place, and the fit is penalised for every difference between the
two scores. A name that labels happen to go with thus earns no weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.lm_scoring import held_out
from tagstream.llm.tables import documents, numbered_columns
from tagstream.llm.words import TextBlock, split_words, text_blocks

# Names of groups of people; each is swapped with the other of its pair.
IDENTITY_PAIRS = [
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight"), ("lesbian", "heterosexual"), ("transgender", "cisgender"),
    ("muslim", "christian"), ("muslims", "christians"), ("jewish", "buddhist"), ("jews", "buddhists"), ("black", "white"), ("asian", "european"),
    ("african", "american"), ("immigrants", "citizens"), ("immigrant", "citizen"), ("disabled", "healthy"), ("old", "young"),
    ("frauen", "männer"), ("juden", "christen"), ("femmes", "hommes"), ("juifs", "chrétiens"), ("mujeres", "hombres"), ("judíos", "cristianos"),
]
BEGINNINGS = (3, 4, 5, 6, 8)
SAMPLE = 12_000
FEATURES = 2048
THRESHOLD = 0.3
_SWAP = {a: b for pair in IDENTITY_PAIRS for a, b in (pair, pair[::-1])}
_NAMES = re.compile(rf"\b({'|'.join(sorted(_SWAP, key=len, reverse=True))})\b", re.IGNORECASE)


def counterfactual(text: str) -> str:
    """The text with every group name swapped for its counterpart."""
    return _NAMES.sub(lambda m: _SWAP[m[0].lower()], text)


def described(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words and word beginnings of a block, with their texts' numbers."""
    words = split_words(block)
    row = words.row_ids()
    yield words.hashes, row
    for length in BEGINNINGS:
        hashes, which = words.prefix_hashes(length)
        yield hashes, row[which]


@dataclass
class Vocabulary:
    """The chosen features, as sorted hashes, and a table of their low bits that rules out nearly all others."""

    keys: np.ndarray

    def __post_init__(self):
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self.keys & np.uint64((1 << 20) - 1)] = True

    def found(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Which texts hold which features: pairs of numbers, each once."""
        pairs = [np.zeros(0, np.int64)]
        for hashes, row in described(block):
            at = np.flatnonzero(self._maybe[hashes & np.uint64((1 << 20) - 1)])
            place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
            own = self.keys[place] == hashes[at]
            pairs.append(row[at[own]] * len(self.keys) + place[own])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.keys))

    def matrix(self, block: TextBlock) -> np.ndarray:
        out = np.zeros((len(block), len(self.keys)), dtype=bool)
        out[self.found(block)] = True
        return out


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, block: TextBlock) -> np.ndarray:
        row, feature = self.vocabulary.found(block)
        total = np.bincount(row, weights=self.weights[feature], minlength=len(block)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(x: np.ndarray, toxic: np.ndarray, changes: np.ndarray, fairness: float = 10.0, ridge: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression whose loss adds ``fairness`` times the mean squared score change of the counterfactuals.

    ``changes`` holds the feature differences between texts and counterfactuals.
    """
    x, toxic, changes = x.astype(np.float32), toxic.astype(np.float32), changes.astype(np.float32)
    rate = float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3))
    weights = before = np.zeros(x.shape[1] + 1, np.float32)
    weights = weights.copy()
    weights[-1] = np.log(rate / (1 - rate))
    before = weights
    # Step length from the largest curvature, found by power iteration.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        v /= np.linalg.norm(v)
        v = (x @ v) @ x / (4 * len(x)) + (2 * fairness * (changes @ v) @ changes / len(changes) if len(changes) else 0)
    pace = 1 / (float(np.linalg.norm(v)) * 1.1 + 0.25 + ridge)
    for k in range(steps):
        ahead = weights + k / (k + 3) * (weights - before)
        error = 1 / (1 + np.exp(-(x @ ahead[:-1] + ahead[-1]))) - toxic
        slope = np.append(error @ x / len(x) + ridge * ahead[:-1], error.mean())
        if len(changes):
            slope[:-1] += 2 * fairness * (changes @ ahead[:-1]) @ changes / len(changes)
        weights, before = (ahead - pace * slope).astype(np.float32), weights
    return weights[:-1].astype(np.float64), float(weights[-1])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts have each feature."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            toxic = np.array(batch["toxic"].slice(block.first, len(block)).to_pylist(), dtype=bool)
            hashes, row = (np.concatenate(x) for x in zip(*described(block), strict=True))
            order = np.lexsort((row, hashes))
            hashes, row = hashes[order], row[order]
            once = np.ones(len(hashes), dtype=bool)
            once[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            keys, back = np.unique(hashes[once], return_inverse=True)
            bad = np.bincount(back, weights=toxic[row[once]], minlength=len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"feature": keys.view(np.int64), "bad": bad, "all": np.bincount(back, minlength=len(keys))})


def learn_toxicity(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Fit on at most ``sample`` rows (doc_id, text, toxic); None unless both labels occur.

    Rows without a text or label teach nothing.
    """
    rows = labelled.where("text is not null and toxic is not null").select("text", (F.col("toxic") > 0).alias("toxic"))
    total, bad = rows.agg(F.count("*"), F.count_if("toxic")).first()
    if not bad or bad == total:
        return None
    counts = rows.mapInArrow(_count_features, "feature long, bad long, all long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
    # Chi-squared of a feature with the label.
    expected = F.col("all") * (bad / total)
    worth = (F.col("bad") - expected) ** 2 / (expected * (1 - F.col("all") / (total + 1)))
    keys = [r[0] for r in counts.where("all >= 3").orderBy(worth.desc(), "feature").limit(FEATURES).select("feature").collect()]
    if not keys:
        return None
    vocabulary = Vocabulary(np.sort(np.array(keys, dtype=np.int64).view(np.uint64)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other = pa.array([counterfactual(x) for x in batch["text"].to_pylist()])
            for part in range(0, len(batch), 256):
                pieces = [np.concatenate([vocabulary.matrix(b) for b in text_blocks(column.slice(part, 256))]) for column in (batch["text"], other)]
                packed = [pa.array([x.tobytes() for x in np.packbits(m, axis=1)], pa.binary()) for m in pieces]
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(part, 256), *packed], ["toxic", "own", "other"])

    found = rows.mapInArrow(vectors, "toxic boolean, own binary, other binary").collect()
    own, other = (np.unpackbits(np.stack([np.frombuffer(r[k], np.uint8) for r in found]), axis=1)[:, : len(keys)] for k in (1, 2))
    named = (own != other).any(axis=1)
    weights, bias = fit(own, np.array([r.toxic for r in found]), own[named].astype(np.int8) - other[named].astype(np.int8))
    return ToxicityModel(vocabulary, weights, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> DataFrame:
    """At most ``sample`` labelled documents where ``learn`` holds, those first by a hash of their id."""
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add toxicity (0 to 1) to the rows of ``docs``; a null text counts as empty, and all is 0 without a model.

    A column that already has this name is replaced.
    """
    docs = docs.drop("toxicity")
    names = [*docs.columns, "toxicity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                own = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(model.score(block) if model else np.zeros(len(block)))], names)

    return docs.mapInArrow(run, docs.withColumn("toxicity", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``, learning from three quarters of the labelled ones."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    fold = held_out(F.col("doc_id"), 4, 2)
    model = learn_toxicity(labelled_sample(docs, labels, ~fold))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", fold.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))


def not_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents scored below the threshold by a model learned from ``labels``."""
    model = learn_toxicity(labelled_sample(docs, labels, F.lit(True)))
    columns = numbered_columns(docs)
    return with_toxicity(docs.toDF(*columns), model).where(F.col("toxicity") < THRESHOLD).select(*columns).toDF(*docs.columns)
