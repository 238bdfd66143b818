"""Exact similarity join of texts on their sets of four-word shingles.

Texts are linked when their sets have a Jaccard similarity of 0.85 or more.

1. All shingles get one order, rarest first. Two similar sets have their first
   common shingle early in both, so index lists hold only each set's first ones.
   Similar sets even share several of their first shingles, so a set that has
   fewer in common with all others together, such as a text with one quoted
   passage, is left out before its text is read again.
2. Most lists hold a few sets. Their pairs are counted, and only those that share
   enough first shingles are compared: in a large corpus many long texts have
   some shingle in common by chance.
3. Long lists are cut into blocks by set size, and a block is skipped from the
   position on where the rest of a set is too short for any partner in it.
   One set of each block, the one that shares most with others, is compared with
   the rest of the block in full. This gives it its answers, and each other set
   of the block its difference to it.
   Before that, small sketches of the sets tell which can be similar at all. Sets
   that can't be similar to any other of their block are left out, and the rest are
   split into smaller groups, each with a set of its own to compare with.
4. The answers of the others follow from those: the overlap of two sets is known
   from their differences to the third, which are short. Only texts that are not
   yet linked to the compared set, directly or by others, need this step. It is
   done in blocks of bounded size and returns groups, not pairs.

Nothing is left out: every pair of similar sets has its first common shingle in a
short list and is compared, or meets in a block and is decided in step 3 or 4, or is
already linked through others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.set_groups import least_overlap, linked_sets, possible_pairs, sketch, texts_of
from tagstream.llm.tables import Workspace, documents
from tagstream.llm.words import TextBlock, mix, split_words, text_blocks

SHINGLE_WORDS = 4
PERCENT = 85
_CELLS = 1 << 18
_SPARE = 32  # one more first shingle for so many shingles of a set
_SHORT = 8  # sets in a list whose pairs are counted
_SIZE_STEP = 0.84  # a little below the least ratio of sizes, so rounding can't part two similar sets

_FACTORS = [np.uint64(x) for x in (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def shingle_sets(block: TextBlock) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes."""
    words = split_words(block)
    h, rows = words.hashes, words.rows.tolist()
    grams = np.zeros(max(0, len(h) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        grams += h[k : len(grams) + k] * _FACTORS[k]
    grams = mix(grams)
    sets = []
    for first, end in zip(rows[:-1], rows[1:], strict=True):
        if end - first >= SHINGLE_WORDS:
            sets.append(np.unique(grams[first : end - SHINGLE_WORDS + 1]))
        else:  # all words as one shingle, if there are any
            own = sum((h[first + k : first + k + 1] * _FACTORS[k] for k in range(end - first)), np.uint64(end - first))
            sets.append(mix(own) if end > first else grams[:0])
    return sets


def _several(size):
    """How many first shingles two sets share at least, if they are similar and the smaller has ``size`` items."""
    return size // _SPARE + 1


def _lists(values: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(bounds, flat.astype(np.uint64).view(np.int64))


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CELLS, dtype=np.int64)
    for batch in batches:
        for block in text_blocks(batch["text"]):
            counts += np.bincount((np.concatenate(shingle_sets(block)) % np.uint64(_CELLS)).astype(np.int64), minlength=_CELLS)
    cell = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"cell": cell, "n": counts[cell]})


def _first_shingles(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each set's size, its sketch and its rarest shingles: as many as it can lack and still be similar to another, and several."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            sets = shingle_sets(block)
            sizes = np.array([len(s) for s in sets], np.int64)
            early = []
            for own in sets:
                order = np.argsort(common[(own % np.uint64(_CELLS)).astype(np.int64)], kind="stable")
                early.append(own[order[: len(own) - -(-PERCENT * len(own) // 100) + _several(len(own))]])
            rows = batch.slice(block.first, len(block))
            columns = {"doc_id": rows["doc_id"], "text_key": rows["text_key"], "size": pa.array(sizes), "sketch": _lists([sketch(s) for s in sets]), "early": _lists(early)}
            yield pa.RecordBatch.from_pydict(columns)


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["node"].slice(block.first, len(block)), _lists(shingle_sets(block))], ["node", "items"])


def _least_shared(one, two):
    """How many first shingles two similar sets of these sizes share at least.

    All that they have in common up to the end of one's first shingles is among
    the first of both, so only the rest of that one can add to their overlap.
    """
    rest = lambda size: F.ceil(size * PERCENT / 100) - F.floor(size / _SPARE) - 1
    return least_overlap(one, two, PERCENT) - F.greatest(rest(one), rest(two))


def _counted_pairs(index: DataFrame) -> DataFrame:
    """Pairs (leader, node) from short lists: those that can share enough first shingles, if they share all the long lists they can."""
    lists = index.where(F.col("length") <= _SHORT).groupBy("item").agg(F.collect_list(F.struct("node", "size", "far")).alias("sets"))
    pairs = lists.select("sets", F.explode("sets").alias("a")).select("a", F.explode("sets").alias("b")).where("a.node < b.node")
    pairs = pairs.where(least_overlap(F.col("a.size"), F.col("b.size"), PERCENT) <= F.least("a.size", "b.size"))
    least = _least_shared(F.col("a.size"), F.col("b.size")) - F.least("a.far", "b.far")
    pairs = pairs.select(F.col("a.node").alias("leader"), F.col("b.node").alias("node"), least.alias("least"))
    return pairs.groupBy("leader", "node").agg(F.count("*").alias("n"), F.max("least").alias("least")).where("n >= least").select("leader", "node")


def _block_pairs(index: DataFrame) -> DataFrame:
    """Pairs (leader, node) from long lists: the sets of every block with the one they are compared with."""
    # For the blocks, the first shingle that two sets share is enough.
    index = index.where((F.col("length") > _SHORT) & (F.col("place") <= F.col("size") - F.ceil(F.col("size") * PERCENT / 100)))
    # Sets whose first shingles are mostly shared lie in the middle of their group.
    weight = index.groupBy("node").agg((F.sum("length") / F.max("size")).alias("shared"))
    step = F.floor(-F.log("size") / F.log(F.lit(_SIZE_STEP)))
    # A block holds the sets of one size step, as shorter partners, and those of the next as longer ones.
    index = index.join(weight, "node").withColumn("step", F.explode(F.array(step, step - 1)))
    early = F.col("size") - F.col("place") >= least_overlap(F.col("size"), F.col("size"), PERCENT)
    block = index.groupBy("item", "step").agg(
        F.min(F.when(early & (step == F.col("step")), F.col("size"))).alias("shortest"),
        F.max(F.struct("shared", "node")).alias("leader"),
        F.count("*").alias("length"),
    )
    block = block.where("length > 1 and shortest is not null").select("item", "step", "shortest", F.col("leader.node").alias("leader"))
    meets = early | (F.col("size") > F.col("shortest"))
    return index.drop("length").join(block, ["item", "step"]).where(meets & (F.col("node") != F.col("leader"))).select("leader", "node")


def _candidates(rows: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """Pairs (leader, node) of sets to compare."""
    rows = rows.where("size > 0").withColumnRenamed("row", "node")
    # Stored first, so that its size is known: few copies spare the first shingles a shuffle.
    copies = work.store(rows.select("node").join(texts, "node", "left_anti"), "copies")
    index = rows.join(copies, "node", "left_anti").select("node", "size", F.posexplode("early").alias("place", "item"))
    # Most shingles occur once. Counted in a window, they are shuffled once and left out there.
    index = index.withColumn("length", F.count("*").over(Window.partitionBy("item")))
    index = work.store(index.where("length > 1"), "index")
    least_partner = F.ceil(F.max("size") * PERCENT / 100)
    likely = index.groupBy("node").agg(F.count("*").alias("n"), F.floor(least_partner / _SPARE).alias("spare"), F.count_if(F.col("length") > _SHORT).alias("far"))
    index = work.store(index.join(likely.where("n > spare").select("node", "far"), "node"), "likely")
    return _counted_pairs(index).union(_block_pairs(index)).distinct()


def similar_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sets (doc_id, text_key, size) of all rows, (node, text_key) of all texts, and (node, label) of linked ones."""
    spark = docs.sparkSession
    work = Workspace(spark, "shingle-join")
    docs = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")
    cells = docs.select("text").mapInArrow(_count_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(_CELLS, np.int64)
    common[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    rows = docs.mapInArrow(lambda batches: _first_shingles(batches, common), "doc_id long, text_key binary, size long, sketch array<long>, early array<long>")
    rows = work.store(rows.withColumn("row", F.monotonically_increasing_id()), "first-shingles")
    # A text is known by the number of its first row.
    texts = rows.where("size > 0").groupBy("text_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"))
    texts = work.store(texts, "texts")
    # Nodes are stored first, so that their size is known and few of them spare sketches and texts a shuffle.
    nodes_of = lambda pairs: pairs.select("node").union(pairs.select("leader")).distinct()
    pairs = work.store(_candidates(rows, texts, work), "candidates")
    sketches = rows.select(F.col("row").alias("node"), "size", "sketch").join(work.store(nodes_of(pairs), "nodes"), "node")
    pairs = work.store(possible_pairs(pairs, work.store(sketches, "sketches"), PERCENT, work), "possible")

    involved = work.store(nodes_of(pairs), "nodes")
    involved = work.store(texts.join(involved, "node").select("node", F.col("text_key").alias("key"), "least_id"), "involved")
    items = texts_of(docs, involved).mapInArrow(_whole_sets, "node long, items array<long>")
    items = work.store(items, "sets")
    if items.count() > involved.count():  # a row with its id and text is repeated
        items = work.store(items.dropDuplicates(["node"]), "sets")
    return rows, texts, linked_sets(pairs, items, PERCENT, work)


def similar_document_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the least doc_id that links lead to.

    Words are compared without regard to the case of A to Z; a text of one to
    three words is one shingle. Texts that are null or without words have no
    shingles and are linked with nothing. Rows without an id get the component of
    their text, or null; repeated rows are linked with each other.
    """
    rows, texts, labels = similar_texts(docs)
    texts = texts.join(labels, "node", "left").select("text_key", F.coalesce("label", "node").alias("label"))
    least = rows.where("size > 0").groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).join(texts, "text_key")
    first = least.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = least.join(first, "label").select("text_key", "component_id")
    filled = rows.where("size > 0").join(found, "text_key").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return filled.union(rows.where("size = 0").select("doc_id", "size", "doc_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked groups of every row of ``documents``."""
    return similar_document_groups(documents(spark, data_dir))
