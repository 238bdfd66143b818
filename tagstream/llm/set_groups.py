"""Groups of similar sets, from comparisons with one set of each candidate group.

Candidate groups come from an index or from signatures. Comparing all pairs
within them would take the square of their size. Instead one set of a group, its
leader, is compared with the rest in full. The answers for the others follow from
that: the overlap of two sets is known from their differences to the leader, which
are short. Only sets that are not yet linked to the leader, directly or by others,
need this second step. It is done in blocks of bounded size and returns groups.

In a large corpus most sets of a candidate group meet by chance. ``possible_pairs``
splits the groups by small sketches first, so that few whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tagstream.llm.tables import Workspace

_QUERIES, _MEMBERS = 1024, 4096
_WORDS = 1 << 20  # of 64 bits


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """Connected groups of an undirected graph: (node, label), the label being its least node.

    Large-star and small-star steps turn every group into a star around its
    least node; each round is written, so lineage stays short.
    """
    edges = work.store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(edges.select("v", "v").distinct())
        before = mark
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = work.store(small.union(least).distinct(), "edges")


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, text) of ``nodes`` (node, key, least_id), from ``docs`` (doc_id, text_key, text); repeated rows give repeated nodes.

    Usually few texts are wanted. A bit map of their keys and ids, of at most 64 million
    bits, leaves out nearly all others before texts are shuffled, other copies of a
    wanted text too.
    """
    of = lambda *row: (F.pmod(F.xxhash64(*row), F.lit(_WORDS)), F.shiftrightunsigned(F.xxhash64(*row), 58).cast("int"))
    word, bit = of("key", F.col("least_id").cast("long"))
    wanted = nodes.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    word, bit = of("text_key", F.col("doc_id").cast("long"))
    likely = docs.withColumn("word", word).join(F.broadcast(wanted), "word").where(F.getbit("bits", bit) == 1)
    same = (likely["text_key"] == nodes["key"]) & likely["doc_id"].eqNullSafe(nodes["least_id"])
    return likely.join(nodes, same).select("node", "text")


def least_overlap(one, two, percent: int):
    """Common items that sets of these sizes need to be similar; takes columns or arrays."""
    enough = percent * (one + two)
    return -(-enough // (100 + percent)) if isinstance(enough, np.ndarray) else F.ceil(enough / (100 + percent))


def _groups(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Connected groups of a two-sided graph given as a matrix: numbers of rows and of columns."""
    left = linked.any(axis=1)
    while left.any():
        rows, size = np.arange(len(left)) == left.argmax(), 0
        while rows.sum() > size:
            size = rows.sum()
            columns = linked[rows].any(axis=0)
            rows = linked[:, columns].any(axis=1)
        left &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def answers_from_differences(whole: int, query_sets: list[tuple[np.ndarray, int]], member_sets: list[tuple[np.ndarray, int]], sizes: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Which queries are similar to which members, from their differences to one set of ``whole`` items.

    Each side lists differences (items on one side only) with the number of
    those that the set itself has and the other lacks.
    """
    lacks = [np.array([n for _, n in side], np.int64) for side in (query_sets, member_sets)]
    adds = [np.array([len(d) for d, _ in side], np.int64) - n for side, n in zip((query_sets, member_sets), lacks, strict=True)]
    need = least_overlap(sizes[0][:, None], sizes[1], percent)
    most = whole - np.maximum(lacks[0][:, None], lacks[1]) + np.minimum(adds[0][:, None], adds[1])
    if not (most >= need).any():
        return most >= need
    flat = [np.concatenate([d for d, _ in side]) for side in (query_sets, member_sets)]
    row = [np.repeat(np.arange(len(side)), [len(d) for d, _ in side]) for side in (query_sets, member_sets)]
    order = [np.argsort(f, kind="stable") for f in flat]
    flat, row = [f[o] for f, o in zip(flat, order, strict=True)], [r[o] for r, o in zip(row, order, strict=True)]
    both = np.intersect1d(*flat)
    spans = [[np.searchsorted(f, both, side=s) for s in ("left", "right")] for f in flat]
    overlap = whole - lacks[0][:, None] - lacks[1]
    for a, b, c, d in np.stack([*spans[0], *spans[1]], axis=1).tolist():
        overlap[row[0][a:b, None], row[1][c:d]] += 1
    return overlap >= need


def sketch(items: np.ndarray) -> np.ndarray:
    """A few bits of a set of 64-bit hashes, about one for each item: whether a cell has an odd number of them.

    Each item that only one of two sets has changes one bit, so two sketches never
    differ in more bits than their sets do in items.
    """
    cells = 64 << max(0, (len(items) - 1).bit_length() - 6)
    odd = np.bincount((items % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches, one per line, as they would be with so many words."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, words), axis=1)


def _most_different(one, two, percent: int):
    """In how many items similar sets of these sizes can differ; negative, or too few for their sizes, if they can't be similar."""
    return one + two - 2 * least_overlap(one, two, percent)


def can_be_similar(sketches: tuple[list[np.ndarray], list[np.ndarray]], sizes: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Which sets of one side may be similar to which of the other, by their sketches; no similar ones are missed."""
    most = _most_different(sizes[0][:, None], sizes[1], percent)
    possible = np.abs(sizes[0][:, None] - sizes[1]) <= most
    words = [np.array([len(s) for s in side]) for side in sketches]
    for m in np.unique(words[0]):
        for n in np.unique(words[1]):
            at = np.ix_(words[0] == m, words[1] == n)
            if possible[at].any():
                one, two = (_folded(np.stack([side[i] for i in x.ravel()]), min(m, n)) for side, x in zip(sketches, at, strict=True))
                differ = np.zeros((len(one), len(two)), np.int32)
                for k in range(min(m, n)):
                    differ += np.bitwise_count(one[:, k, None] ^ two[:, k])
                possible[at] &= differ <= most[at]
    return possible


def _sketches(column: pa.Array) -> list[np.ndarray]:
    return [x.values.to_numpy().view(np.uint64) for x in column]


def _ask_leader(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Mark sets that can't be similar to their leader: they ask the others."""
    for batch in batches:
        most = _most_different(batch["size"].to_numpy(), batch["whole"].to_numpy(), percent)
        differ = []
        for one, two in zip(_sketches(batch["sketch"]), _sketches(batch["of_leader"]), strict=True):
            words = min(len(one), len(two))
            differ.append(int(np.bitwise_count(_folded(one[None], words) ^ _folded(two[None], words)).sum()))
        columns = ["leader", "node", "size", "sketch"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(np.array(differ, np.int64) > most)], [*columns, "asks"])


def _split(rows: pa.Table, percent: int) -> pa.Table:
    """Smaller candidate groups (leader, node) of the sets that ask and those that may be similar to them."""
    node, size, asks = (rows[c].to_numpy() for c in ("node", "size", "asks"))
    sketches = _sketches(rows["sketch"].combine_chunks())
    query, member = np.flatnonzero(asks), np.flatnonzero(~asks)
    leaders, nodes = [], []
    if len(query) and len(member):
        possible = can_be_similar(([sketches[i] for i in query], [sketches[i] for i in member]), (size[query], size[member]), percent)
        possible &= node[query][:, None] != node[member]
        for some, others in _groups(possible):
            group = np.unique(np.concatenate([node[query[some]], node[member[others]]]))
            # The set with most possible partners is likely to settle most.
            first = node[query[some[possible[some].sum(axis=1).argmax()]]]
            leaders += [first] * (len(group) - 1)
            nodes += group[group != first].tolist()
    return pa.table({"leader": pa.array(leaders, pa.int64()), "node": pa.array(nodes, pa.int64())})


def _derive(rows: pa.Table, percent: int) -> pa.Table:
    """Links among sets that were all compared with the same set, one link for each text of a group."""
    node, size, whole = rows["node"].to_numpy(), rows["size"].to_numpy(), rows["whole"][0].as_py()
    asks = rows["asks"].to_numpy()
    lacks, adds = (rows[c].combine_chunks() for c in ("lacks", "adds"))
    sets = [(np.concatenate([x.values.to_numpy(), y.values.to_numpy()]), len(x)) for x, y in zip(lacks, adds, strict=True)]
    query, member = np.flatnonzero(asks), np.flatnonzero(~asks)
    a, b = [], []
    if len(query) and len(member):
        linked = answers_from_differences(whole, [sets[i] for i in query], [sets[i] for i in member], (size[query], size[member]), percent)
        for some, others in _groups(linked):
            group = np.unique(np.concatenate([node[query[some]], node[member[others]]]))
            a += [group[0]] * (len(group) - 1)
            b += group[1:].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _spread(df: DataFrame, key: str, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``share`` to both sides of a join on ``key``: the pairs of a key with many are dealt to several tasks."""
    shares = pairs.groupBy(key).agg(F.ceil(F.count("*") / F.lit(_MEMBERS)).cast("int").alias("shares"))
    copied = df.join(shares, key).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    return copied, pairs.join(shares, key).withColumn("share", F.pmod(F.xxhash64("node"), F.col("shares")).cast("int")).drop("shares")


def _dealt(known: DataFrame) -> GroupedData:
    """Blocks of bounded size in which each set that ``asks`` meets all others with the same leader."""
    counts = known.groupBy("leader").agg(F.ceil(F.count_if("asks") / F.lit(_QUERIES)).alias("askers"), F.ceil(F.count("*") / F.lit(_MEMBERS)).alias("members"), F.count("*").alias("n"))
    known = known.join(counts.where("askers > 0 and n > 1"), "leader")
    deal = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    asking = known.where("asks").withColumn("i", deal("askers")).withColumn("j", every("members"))
    asked = known.withColumn("asks", F.lit(False)).withColumn("i", every("askers")).withColumn("j", deal("members"))
    return asking.unionByName(asked).groupBy("leader", "i", "j")


def possible_pairs(pairs: DataFrame, sketches: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Split candidate groups (leader, node) into those of sets that may be similar, by their ``sketches`` (node, size, sketch).

    Any two similar sets that have a leader in common, or of which one leads the
    other, do so afterwards too. Sets without a possible partner are left out.
    """
    leaders, members = _spread(sketches.select(F.col("node").alias("leader"), F.col("size").alias("whole"), F.col("sketch").alias("of_leader")), "leader", pairs)
    known = members.join(leaders, ["leader", "share"]).join(sketches, "node")
    known = known.mapInArrow(lambda batches: _ask_leader(batches, percent), "leader long, node long, size long, sketch array<long>, asks boolean")
    known = work.store(known, "sketched")
    split = _dealt(known).applyInArrow(lambda rows: _split(rows, percent), "leader long, node long")
    return known.where("not asks").select("leader", "node").union(split).distinct()


def linked_sets(pairs: DataFrame, items: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """(node, label) of all sets that are linked with another; the label is the least node of their group.

    ``pairs`` lists each candidate group as (leader, node), ``items`` the distinct
    items of every node in it. Sets are linked when they share ``percent`` of all
    their items. Every pair of sets with a leader in common is decided.
    """
    leaders, members = _spread(items.select(F.col("node").alias("leader"), F.col("items").alias("whole")), "leader", pairs)
    compared = members.join(leaders, ["leader", "share"]).join(items, "node")
    compared = compared.select(
        "leader", "node", F.size("items").cast("long").alias("size"), F.size("whole").cast("long").alias("whole"), F.array_except("whole", "items").alias("lacks"), F.array_except("items", "whole").alias("adds")
    )
    compared = work.store(compared, "compared")
    similar = F.col("whole") - F.size("lacks") >= least_overlap(F.col("size"), F.col("whole"), percent)
    links = compared.where(similar).select(F.col("leader").alias("a"), F.col("node").alias("b"))
    labels = components(links, work)

    # A text outside its leader's group asks all others that were compared with that leader.
    of = lambda name, key: labels.select(F.col("node").alias(key), F.col("label").alias(name))
    known = compared.join(of("own", "node"), "node", "left").join(of("settled", "leader"), "leader", "left")
    known = known.withColumn("asks", ~F.coalesce("own", "node").eqNullSafe(F.coalesce("settled", "leader"))).drop("own", "settled")
    derived = _dealt(known).applyInArrow(lambda rows: _derive(rows, percent), "a long, b long")
    derived = work.store(derived, "derived")
    return labels if derived.isEmpty() else components(links.union(derived), work)
