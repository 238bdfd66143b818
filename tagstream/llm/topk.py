"""Exact top-k search by inner product, with thresholds found from score histograms.

All candidates are scored against a block of queries. Tasks send histograms of
their scores, not the scores; their sum tells in which bin each query's k-th
best score lies. That bin becomes the range of the next, finer histogram, until
the score is known exactly. A last pass keeps the candidates that reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.tables import Workspace

SCALE = 256
BINS = 1024
BLOCK_QUERIES = 4096
_CHUNK = 1024


def integer_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) with components floor(256 x); rows with a null id, vector or component, or one that isn't finite, are left out."""
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col(column).isNotNull() & F.forall(column, finite)
    return vectors.where(usable).select("vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as lines of a matrix; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    flat = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


class _Scorer:
    """Integer scores of candidates against a block of queries, a chunk at a time."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, exact: bool):
        self.ids, self.queries, self.exact = ids, queries, exact

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scores (queries by candidates), candidate ids, and which pairs are a query with itself."""
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                part = batch.slice(at, _CHUNK)
                vectors, ids = _matrix(part["vector"], self.queries.shape[1]), part["vec_id"].to_numpy()
                if self.exact:
                    scores = self.queries @ vectors.T
                else:  # beyond 2**53: Python's integers, held within the range of a long
                    whole = np.vectorize(int, otypes=[object])
                    scores = np.clip(whole(self.queries) @ whole(vectors).T, -(2**63), 2**63 - 1)
                yield scores.astype(np.int64), ids, self.ids[:, None] == ids[None, :]


def _histogram_task(scorer: _Scorer, low: np.ndarray, width: np.ndarray, k: int):
    """Count a task's scores by bins above ``low``; bins under the task's own k-th best can't matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(low), BINS), dtype=np.int64)
        for scores, _, own in scorer.chunks(batches):
            query, at = np.nonzero((scores >= low[:, None]) & ~own)
            value = np.minimum((scores[query, at] - low[query]) // width[query], BINS - 1)
            counts += np.bincount(query * BINS + value, minlength=counts.size).reshape(counts.shape)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_pydict({"query": query, "bin": place, "n": counts[query, place]})

    return run


def _winner_task(scorer: _Scorer, least: np.ndarray, k: int):
    """Candidates that reach the k-th best score; of equal ones a task needs to send only k."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for scores, ids, own in scorer.chunks(batches):
            query, at = np.nonzero((scores >= least[:, None]) & ~own)
            best = [np.concatenate(x) for x in zip(best, (query, scores[query, at], ids[at]), strict=True)]
            order = np.lexsort((best[2], ~best[1], best[0]))
            best = [x[order] for x in best]
            first = np.searchsorted(best[0], best[0])
            best = [x[np.arange(len(first)) - first < k] for x in best]
        yield pa.RecordBatch.from_pydict({"query_id": scorer.ids[best[0]], "vec_id": best[2], "score": best[1]})

    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best other rows of every query row, by inner product, ties to the smaller id.

    ``vectors`` has vec_id and integer-valued ``vector``. Returns query_id,
    rank (from 1), vec_id and score; all candidates if fewer than k. Repeated
    candidates each count; a repeated query id is searched once.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "top-matches")
    vectors = work.store(vectors, "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest, width = vectors.agg(F.max(norm), F.max(F.size("vector"))).first()
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = math.ceil(queries.count() / BLOCK_QUERIES)
    best = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for block in range(blocks):  # a bounded set of queries against all rows at a time
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not len(rows):
            continue
        points = _matrix(rows["vector"].combine_chunks(), width)
        reach = np.ceil(np.linalg.norm(points, axis=1) * longest) + 1
        scorer = _Scorer(rows["vec_id"].to_numpy(), points, bool(reach.max() < 2**53))
        reach = np.minimum(reach, 2.0**62)
        low, span, found_bin = -reach.astype(np.int64), 2 * reach.astype(np.int64) + 1, np.zeros(len(points), dtype=bool)
        while span.max() > 1:
            bins = -(-span // BINS)
            found = vectors.mapInArrow(_histogram_task(scorer, low, bins, k), "query long, bin long, n long")
            down = Window.partitionBy("query").orderBy(F.desc("bin"))
            found = found.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("total", F.sum("n").over(down))
            # The k-th best lies in the highest bin with k scores in or above it; with fewer than k scores all count.
            found = found.groupBy("query").agg(F.max(F.when(F.col("total") >= k, F.col("bin"))).alias("bin")).where("bin is not null").toArrow()
            at, place = found["query"].to_numpy(), found["bin"].to_numpy()
            low[at] += place * bins[at]
            found_bin[at] = True
            span = np.where(found_bin, bins, 1)
        best = best.union(vectors.mapInArrow(_winner_task(scorer, low, k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all ``embeddings``."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0, 5)
