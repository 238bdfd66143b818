"""Near-duplicate documents by weighted MinHash, banding and verified overlap.

Two texts are near duplicates when the multisets of their five-word shingles
have a weighted Jaccard similarity (shared shingles over all shingles, each
counted as often as it occurs) of 0.8 or more. Classes are the connected
groups of such texts.

1. BagMinHash gives every text a signature. A shingle that occurs ``w`` times
   owns a Poisson process on (time, weight) whose weight axis is cut into the
   intervals 0-1, 1-2, 2-4, 4-8, ...; a signature component is the earliest
   point that falls to it below ``w``. Two signatures agree in a component
   with probability equal to the weighted Jaccard similarity.
2. Equal texts are merged, and texts sharing a band of six components meet.
   In each band the text that shares most bands with others is compared with the
   rest; what this leaves open among the others follows from their differences
   to it (``set_groups``). No near duplicates within a band are missed, and pairs
   are never listed.
3. All comparisons are made on the full shingle multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.set_groups import linked_sets, texts_of
from tagstream.llm.tables import Workspace, documents
from tagstream.llm.words import Words, mix, split_words, text_blocks, unit

SHINGLE_WORDS = 5
PERCENT = 80
BANDS = 24
BAND_SIZE = 6

_ODD = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F)]


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 32-bit code and occurrences.

    A text of one to four words is one shingle; a text without words has none.
    """
    h, first, n = words.hashes, words.rows[:-1], words.counts()
    whole = np.zeros(max(0, len(h) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        whole += h[k : len(whole) + k] * _ODD[k]
    row = words.row_ids()[: len(whole)]
    fits = np.arange(len(whole)) + SHINGLE_WORDS <= words.rows[1:][row]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    part = np.zeros(len(short), dtype=np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        has = n[short] > k
        part[has] += h[first[short[has]] + k] * _ODD[k]
    codes = mix(np.concatenate([whole[fits], part])) >> np.uint64(32)
    rows = np.concatenate([row[fits], short]).astype(np.uint64)
    keys, times = np.unique((rows << np.uint64(32)) | codes, return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF), times


def bag_minhash(row: np.ndarray, code: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures, one line of ``size`` times for each of ``rows`` bags.

    Bags without items keep infinite times. Points are made in time order and
    only up to a time by which a bag's components are all but surely filled;
    the few bags left with gaps are done again up to twice that time.
    """
    low = np.zeros(len(row))
    items = [(row, code, low, np.ones(len(row)), weight)]
    high, heavy = 1, np.flatnonzero(weight > 1)
    while len(heavy):
        items.append((row[heavy], code[heavy], np.full(len(heavy), high), np.full(len(heavy), high), weight[heavy]))
        high *= 2
        heavy = heavy[weight[heavy] > high]
    row, code, low, width, weight = (np.concatenate(x) for x in zip(*items, strict=True))
    share = np.minimum(1.0, (weight - low) / width)
    seed = mix(code + np.uint64(1) + (low.astype(np.uint64) << np.uint64(33)))
    total = np.bincount(row, weights=width * share, minlength=rows)
    limit = (np.log(size) + 3) / np.maximum(total, 1)
    out = np.full(rows * size, np.inf)
    left = total > 0
    while left.any():
        at = np.flatnonzero(left[row])
        done, chunk, time = 0, 1, np.zeros(len(at))
        while len(at):  # points done..done+chunk of every item that has not passed its limit
            steps = np.arange(done, done + chunk, dtype=np.uint64) * _ODD[0]
            state = mix(seed[at][:, None] + steps)
            times = time[:, None] + np.cumsum(-np.log(unit(state)), axis=1) / (size * width[at])[:, None]
            draw = mix(state ^ _ODD[1])
            use = times <= limit[row[at]][:, None]
            cut = np.flatnonzero(share[at] < 1)  # only part of the last interval lies below the weight
            use[cut] &= unit(mix(draw[cut] ^ _ODD[2])) < share[at[cut]][:, None]
            slot = row[at][:, None] * size + (draw % np.uint64(size)).astype(np.int64)
            np.minimum.at(out, slot[use], times[use])
            time = times[:, -1]
            on = time <= limit[row[at]]
            at, time, done, chunk = at[on], time[on], done + chunk, min(2 * chunk, 256)
        left &= np.isinf(out.reshape(rows, size)).any(axis=1)
        limit[left] *= 2
    return out.reshape(rows, size)


def _bands(signature: np.ndarray) -> np.ndarray:
    parts = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_SIZE)
    mixed = np.zeros(parts.shape[:2], dtype=np.uint64)
    for k in range(BAND_SIZE):
        mixed += mix(parts[:, :, k]) * _ODD[k]
    return mix(mixed + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            row, code, times = shingles(split_words(block))
            weight = np.bincount(row, weights=times, minlength=len(block)).astype(np.int64)
            bands = _bands(bag_minhash(row, code, times, len(block), BANDS * BAND_SIZE))
            sizes = np.where(weight > 0, BANDS, 0)
            own = batch.slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays([own["doc_id"], own["text_key"], pa.array(weight), _lists(bands[weight > 0].ravel(), sizes)], ["doc_id", "text_key", "weight", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as distinct numbers; the n-th occurrence of one has its own number."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            row, code, times = shingles(split_words(block))
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            values = (mix(np.repeat(code, times) + (nth.astype(np.uint64) << np.uint64(32))) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            sizes = np.bincount(row, weights=times, minlength=len(block)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["node"].slice(block.first, len(block)), _lists(values, sizes)], ["node", "items"])


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")


def near_duplicate_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signatures (doc_id, text_key, weight, bands) of all rows, and each text with its class.

    The texts have text_key, least_id (the least doc_id with the text) and label,
    which near duplicates have in common. ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored. Null ids and repeated rows are fine, since texts are
    told apart by their key.
    """
    work = Workspace(docs.sparkSession, "near-dedup")
    docs = _with_key(docs)
    signed = work.store(docs.mapInArrow(_sign, "doc_id long, text_key binary, weight long, bands array<long>"), "signatures")
    texts = signed.where("weight > 0").groupBy("text_key").agg(F.min("doc_id").alias("least_id"), F.any_value("bands").alias("bands"))
    texts = work.store(texts.select(F.monotonically_increasing_id().alias("node"), "*"), "texts")

    members = texts.select("node", F.explode("bands").alias("bucket"))
    members = members.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1")
    members = work.store(members, "shared-bands")
    shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
    leaders = members.join(shared, "node").groupBy("bucket").agg(F.max(F.struct("shared", "node")).alias("leader"))
    pairs = members.join(leaders.select("bucket", F.col("leader.node").alias("leader")), "bucket")
    pairs = work.store(pairs.where("node <> leader").select("leader", "node").distinct(), "pairs")

    involved = texts.join(members.select("node").distinct(), "node").select("node", F.col("text_key").alias("key"), "least_id")
    involved = work.store(involved, "involved")
    items = work.store(texts_of(docs, involved).mapInArrow(_shingle_sets, "node long, items array<int>"), "shingles")
    if items.count() > involved.count():  # a row with its id and text is repeated
        items = work.store(items.dropDuplicates(["node"]), "shingles")
    labels = linked_sets(pairs, items, PERCENT, work)
    return signed, texts.join(labels, "node", "left").select("text_key", "least_id", F.coalesce("label", "node").alias("label"))


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The signatures, and for each text its class and whether it stands for the class."""
    signed, texts = near_duplicate_texts(docs)
    first = texts.groupBy("label").agg(F.min(F.struct(F.col("least_id").isNull(), "least_id", "text_key")).alias("first"))
    return signed, texts.join(first, "label").select("text_key", "least_id", F.col("first.least_id").alias("class_id"), (F.col("first.text_key") == F.col("text_key")).alias("keeper"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the least doc_id among its near duplicates.

    Exact and near copies share a class. A text that is null or has no words
    has no near duplicates: its class is its own id. Rows without an id get
    the class of their text.
    """
    signed, classes = _classes(docs)
    own = signed.select("doc_id", "text_key", "weight")
    found = own.where("weight > 0").join(classes.select("text_key", "class_id"), "text_key").select("doc_id", "class_id")
    return found.union(own.where("weight = 0").select("doc_id", F.col("doc_id").alias("class_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each class: the one with the least id.

    Texts that are null or have no words are all kept.
    """
    _, classes = _classes(docs)
    kept = classes.where("keeper").select(F.col("text_key").alias("_key"), F.col("least_id").alias("_id"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.where(has_words).withColumn("_text_key", F.unhex(F.md5("text")))
    same = (keyed["_text_key"] == kept["_key"]) & keyed["doc_id"].eqNullSafe(kept["_id"])
    once = keyed.join(kept, same, "left_semi").dropDuplicates(["_text_key", "doc_id"])
    return once.drop("_text_key").unionByName(docs.where(~has_words))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(documents(spark, data_dir))
