"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Each row stores its angles to some reference directions. The angle between two
vectors is at least the difference of their angles to a direction and at most
the sum, so these bound its cosine; times the norms, they bound the score. Rows
that point alike are kept together in chunks, and a chunk's angles are ranges.
A chunk is scored for an anchor only if its bounds overlap the scores that the
anchor still looks for. Scores are integers and exact.

The anchors are a stated set of queries. They are taken in blocks of bounded
size, each compared with all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.llm.tables import Workspace

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # a negative's score, in percent of the positive's
DIRECTIONS = 16
DIRECTION_SAMPLE = 1024  # rows among which the reference directions are chosen
BLOCK_ANCHORS = 4096
_CHUNK = 256


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as lines of a matrix; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _spread_out(points: np.ndarray) -> np.ndarray:
    """Unit vectors of up to 16 of the points, each far from those before it."""
    norms = np.linalg.norm(points, axis=1)
    points = points[norms > 0] / norms[norms > 0][:, None]
    if not len(points):
        return np.eye(1, max(1, points.shape[1]))
    chosen = points[:1]
    while len(chosen) < min(DIRECTIONS, len(points)):
        chosen = np.vstack([chosen, points[np.argmin((points @ chosen.T).max(axis=1))]])
    return chosen


def angles_to(points: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles of each point to each direction, and the norms; a zero vector is at right angles to all."""
    norms = np.linalg.norm(points, axis=1)
    return np.arccos(np.clip(points @ directions.T / np.maximum(norms, 1e-300)[:, None], -1, 1)), norms


def score_bounds(angles: np.ndarray, norms: np.ndarray, least: np.ndarray, most: np.ndarray, norm_range: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each anchor with any vector whose angles and norm lie in the given ranges."""
    nearest = np.maximum(np.maximum(angles - most, least - angles), 0).max(axis=1)
    furthest = np.minimum(np.minimum(angles + most, 2 * math.pi - angles - least), math.pi).min(axis=1)
    short, long = norm_range
    low, high = np.cos(furthest), np.cos(nearest)
    low, high = norms * low * np.where(low < 0, long, short), norms * high * np.where(high > 0, long, short)
    slack = 1 + 1e-6 * norms * long  # far above the rounding of angles and products
    return low - slack, high + slack


def integer_scores(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued vectors, held within the range of a long."""
    if np.linalg.norm(one, axis=1).max(initial=0) * np.linalg.norm(two, axis=1).max(initial=0) < 2.0**52:
        return (one @ two.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(one) @ whole(two).T, -(2**63), 2**63 - 1).astype(np.int64)


@dataclass
class _Search:
    """A block of anchors and the scores each looks for, in one or more windows.

    A window holds the ``k`` best scores from ``low`` to ``high`` among the rows
    with the anchor's label (``alike``) or among all others.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    alike: bool
    k: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        angles, norms = angles_to(self.points, self.directions)
        low, windows = self.low.copy(), self.low.shape[1]
        best = [np.zeros(0, np.int64)] * 3  # window, score, row
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                part = batch.slice(at, _CHUNK)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                own, norm = part["angles"].flatten().to_numpy().reshape(len(part), -1), part["norm"].to_numpy()
                least, most = score_bounds(angles, norms, own.min(axis=0), own.max(axis=0), (norm.min(), norm.max()))
                open_ = ((most[:, None] >= low) & (least[:, None] <= self.high) & (low <= self.high)).any(axis=1)
                rows = np.flatnonzero(open_)
                if not len(rows):
                    continue
                scores = integer_scores(self.points[rows], _matrix(part["vector"], self.points.shape[1]))
                fits = ((self.labels[rows][:, None] == labels) == self.alike) & (self.ids[rows][:, None] != ids)
                for w in range(windows):
                    row, col = np.nonzero(fits & (scores >= low[rows, w][:, None]) & (scores <= self.high[rows, w][:, None]))
                    if len(row):
                        best = [np.concatenate(x) for x in zip(best, (rows[row] * windows + w, scores[row, col], ids[col]), strict=True)]
                order = np.lexsort((best[2], ~best[1], best[0]))
                best = [x[order] for x in best]
                place = np.arange(len(order)) - np.searchsorted(best[0], best[0])
                full = place == self.k - 1
                low.ravel()[best[0][full]] = best[1][full]
                best = [x[place < self.k] for x in best]
        anchor = best[0] // windows
        yield pa.RecordBatch.from_pydict({"anchor": anchor, "window": best[0] % windows, "score": best[1], "vec_id": best[2]})

    def run(self, rows: DataFrame) -> DataFrame:
        """The best rows of each window: anchor (number in the block), window, rank, score, vec_id."""
        found = rows.mapInArrow(self, "anchor long, window long, score long, vec_id long")
        rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= self.k)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to three hard negatives for each anchor and each of its five best positives.

    ``vectors`` has vec_id, ``label`` and ``embedding``; components are taken as
    floor(256 x) and scores are inner products. Positives are the best other rows
    of the anchor's label. Their negatives are the best rows of other labels that
    score 50 to 95 percent of the positive; ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null id, label, vector or component, or a
    component that isn't finite, take no part. Repeated rows each count, but
    never beside an anchor with their own id; a repeated anchor id is searched
    once. Scores beyond the range of a long are held at its ends.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    anchor = F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    rows = work.store(vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"), anchor), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("vec_id"), "vector").limit(DIRECTION_SAMPLE).select("vector").toArrow()
    directions = _spread_out(_matrix(sample["vector"].combine_chunks(), width))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles, norms = angles_to(_matrix(batch["vector"], width), directions)
            bounds = np.arange(len(batch) + 1, dtype=np.int32) * len(directions)
            lists = pa.ListArray.from_arrays(bounds, angles.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(norms), pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))], [*batch.schema.names, "angles", "norm", "nearest", "angle"])

    measured = rows.mapInArrow(measure, "vec_id long, label long, vector array<double>, anchor boolean, angles array<double>, norm double, nearest long, angle double")
    alike = ["nearest", "angle", "vec_id"]
    rows = work.store(measured.repartitionByRange(*alike).sortWithinPartitions(*alike).drop("nearest", "angle"), "by-direction")

    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    blocks = math.ceil(anchors.count() / BLOCK_ANCHORS)
    found = work.folder("found")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    vectors.sparkSession.createDataFrame([], columns).write.parquet(found)
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "own.*").orderBy("vec_id").toArrow()
        if not len(own):
            continue
        ids, labels, points = own["vec_id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"].combine_chunks(), width)
        every = np.full((len(ids), 1), 2**63 - 1)
        positives = _Search(ids, labels, points, directions, -every - 1, every, True, POSITIVES).run(rows).toArrow()
        at, place = positives["anchor"].to_numpy(), positives["rank"].to_numpy() - 1
        score = np.zeros((len(ids), POSITIVES), np.int64)
        low, high = score + 1, score.copy()  # a window without a positive is empty
        score[at, place] = positives["score"].to_numpy()
        # 100 n >= 50 p and 100 n <= 95 p in whole numbers, without overflow; no score lies between for p < 0.
        low[at, place] = -(-score[at, place] // 2)
        high[at, place] = score[at, place] + -score[at, place] // 20
        negatives = _Search(ids, labels, points, directions, low, high, False, NEGATIVES).run(rows)
        names = pa.table({"anchor": at, "window": place.astype(np.int64), "anchor_id": ids[at], "positive_id": positives["vec_id"], "positive_score": positives["score"]})
        names = vectors.sparkSession.createDataFrame(names)
        pairs = negatives.join(names, ["anchor", "window"])
        pairs.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(found)
    return vectors.sparkSession.read.schema(columns).parquet(found)
