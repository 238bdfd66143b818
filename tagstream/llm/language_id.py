"""Language identification: the language family first, then the language within it.

A text is a histogram of its hashed byte triples. Linear support vector
machines tell the families apart, one against the rest; within the winning
family one machine for every two languages votes. Training uses a bounded
sample of labelled texts, so the model is small however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.lm_scoring import held_out
from tagstream.llm.tables import documents, numbered_columns
from tagstream.llm.words import TextBlock, text_blocks

# Families of ISO 639-1 codes; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr mk pl ru sk sl sr uk",
}
UNKNOWN = "und"
CELLS = 2048
SAMPLE = 2400
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def profiles(block: TextBlock) -> np.ndarray:
    """A line of unit length per text: square roots of the shares of its hashed byte triples."""
    data = block.data.astype(np.uint32)
    data[(data >= 65) & (data <= 90)] += 32
    size = len(block)
    if len(data) < 3:
        return np.zeros((size, CELLS), np.float32)
    cell = (data[:-2] * np.uint32(2654435761) + data[1:-1] * np.uint32(2246822519) + data[2:] * np.uint32(3266489917)) >> np.uint32(21)
    row = np.repeat(np.arange(size), np.diff(block.bounds))
    whole = row[:-2] == row[2:]  # a triple at a text's end would take bytes of the next text
    counts = np.bincount(row[:-2][whole] * CELLS + cell[whole], minlength=size * CELLS).reshape(size, CELLS)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


def train_svm(x: np.ndarray, sign: np.ndarray, strength: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss; both classes count alike. The last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    importance = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(x.dtype)
    weights = step = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):  # Nesterov's gradient method; the loss has curvature of 4 at most
        ahead = weights + k / (k + 3) * (weights - step)
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        weights, step = ahead - 0.25 * (strength * ahead - 2 * (importance * sign * slack) @ x), weights
    return weights


@dataclass
class LanguageModel:
    """Weights by family and by pair of related languages."""

    families: dict[str, list[str]]
    names: list[tuple[str, ...]]
    weights: np.ndarray

    @staticmethod
    def train(x: np.ndarray, lang: np.ndarray) -> LanguageModel:
        families: dict[str, list[str]] = {}
        for code in sorted(set(lang)):
            families.setdefault(_FAMILY_OF.get(code, code), []).append(code)
        names, weights = [], []
        for family, codes in families.items():
            names.append((family,))
            weights.append(train_svm(x, np.where(np.isin(lang, codes), 1, -1).astype(x.dtype)))
            for a, b in combinations(codes, 2):
                own = np.isin(lang, [a, b])
                names.append((a, b))
                weights.append(train_svm(x[own], np.where(lang[own] == a, 1, -1).astype(x.dtype)))
        return LanguageModel(families, names, np.array(weights))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each profile, and how clearly it won (0 to 1)."""
        margin = dict(zip(self.names, (x @ self.weights[:, :-1].T + self.weights[:, -1]).T, strict=True))
        sure = lambda m: 1 / (1 + np.exp(-4 * m))
        chances = np.stack([sure(margin[(family,)]) for family in self.families])
        chances /= chances.sum(axis=0)
        best, lang, score = chances.argmax(axis=0), np.empty(len(x), dtype=object), chances.max(axis=0)
        for k, codes in enumerate(self.families.values()):
            votes = np.ones((len(codes), len(x)))
            if len(codes) > 1:
                votes[:] = 0
                for a, b in combinations(range(len(codes)), 2):
                    won = sure(margin[(codes[a], codes[b])])
                    votes[a] += won / (len(codes) - 1)
                    votes[b] += (1 - won) / (len(codes) - 1)
            own = best == k
            lang[own] = np.array(codes, dtype=object)[votes.argmax(axis=0)[own]]
            score[own] *= votes.max(axis=0)[own]
        return lang, score


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"], max_rows=256):
            yield pa.RecordBatch.from_pydict({"lang": batch["lang"].slice(block.first, len(block)), "profile": pa.array([x.tobytes() for x in profiles(block)], pa.binary())})


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Train on at most ``sample`` labelled texts, as many of each language; None without any.

    Rows with a null language or no letter teach nothing.
    """
    docs = docs.where(F.col("lang").isNotNull() & _has_letter()).select("lang", "text", F.xxhash64("doc_id", "text").alias("place"))
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size"))
    languages = sizes.count()
    if not languages:
        return None
    share = max(1, sample // languages)
    # Places are spread evenly, so the first ones of a language lie below a bound that
    # follows from its size: only about twice the rows wanted are sorted, at any scale.
    early = F.col("place") / 2.0**64 + 0.5 <= (2 * share + 50) / F.col("size")
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    taken = docs.join(F.broadcast(sizes), "lang").where(early).withColumn("n", first).where(F.col("n") <= share)
    rows = taken.select("lang", "text").mapInArrow(_profile_rows, "lang string, profile binary").collect()
    return LanguageModel.train(np.stack([np.frombuffer(r.profile, np.float32) for r in rows]), np.array([r.lang for r in rows], dtype=object))


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and lang_score to the rows of ``docs``, which keep their columns.

    A text that is null or has no letter is ``und`` with score 0. Columns that
    already have these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    names = [*docs.columns, "lang_pred", "lang_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], max_rows=256):
                own = batch.slice(block.first, len(block))
                lang, score = model.predict(profiles(block)) if model else (np.full(len(block), UNKNOWN, object), np.zeros(len(block)))
                known = np.array(own["_letters"].to_pylist())
                lang, score = np.where(known, lang, UNKNOWN), np.where(known, score, 0.0)
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], pa.array(lang, pa.string()), pa.array(score.astype(np.float64))], names)

    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("lang_score", F.lit(0.0)).schema
    return docs.withColumn("_letters", _has_letter()).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents``, learning from three quarters of them."""
    docs = documents(spark, data_dir)
    fold = held_out(F.col("doc_id"), 4, 2)
    model = learn_languages(docs.where(~fold))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", fold.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """Keep the documents whose text is in a language, with ``lang`` set where it was null.

    Without labelled texts to learn from, ``lang`` stays as it is.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(_has_letter())
    columns = numbered_columns(docs)
    kept = with_language(docs.toDF(*columns), model).where(F.col("lang_pred") != UNKNOWN)
    lang = columns[docs.columns.index("lang")]
    return kept.withColumn(lang, F.coalesce(lang, "lang_pred")).select(*columns).toDF(*docs.columns)
