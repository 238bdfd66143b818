"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words, and every document an expected number
of copies, so that the expected words of a source are its target. Documents that
hold more words are expected more often, by the logarithm of their length: a
repeated fragment teaches less than a repeated article. No document is expected
more than three times.

Of an expected number such as 1.4, the whole copy is certain and the rest, 0.4, is
the chance of one more. Pareto sampling ranks the documents of a source by the odds
of a random number over the odds of their chance and takes them in that order until
the words of the target are reached, so the sample has a fixed size in words, not
just on average. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.tables import Workspace, documents

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BINS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"

_before = Window.unboundedPreceding, -1


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _random(seed: int) -> Column:
    """A number in (0, 1) fixed by the document's id and text; equal rows share it."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)


def _length_class() -> Column:
    """Documents whose numbers of words have equally many binary digits share a chance."""
    return F.length(F.bin("size"))


def _shares(rows: DataFrame, total: Column, group: list[str], order: str) -> DataFrame:
    """Add ``share``: each row's share of ``total`` by ``weight``, at most its ``most``; what is cut off goes to the others by weight.

    The rows that reach their limit are those with the least limit for their
    weight, so one pass in that order finds what a unit of weight gets.
    """
    everything = Window.partitionBy(*group)
    limit = F.col("most") / F.col("weight")
    by_limit = everything.orderBy(limit, F.col(order).asc_nulls_last())
    spent = F.coalesce(F.sum("most").over(by_limit.rowsBetween(*_before)), F.lit(0))
    unit = (total - spent) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("unit", unit).withColumn("full", F.col("most") <= F.col("unit") * F.col("weight"))
    share = F.min(F.when(~F.col("full"), F.struct(limit, "unit"))).over(everything)["unit"]
    return rows.withColumn("share", F.when(F.col("full"), F.col("most").cast("double")).otherwise(share * F.col("weight"))).drop("unit", "full")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, have the given weights in turn and
    share all words. No target exceeds three times its source; what is cut off
    goes to the other sources by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = reduce(lambda rest, k: F.when(place % len(weights) == k, weights[k]).otherwise(rest), range(len(weights)), F.lit(0))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * MAX_REPEATS)
    return _shares(sources, F.sum("source_size").over(Window.partitionBy()), [], "source").select("source", "source_size", F.col("share").alias("target"))


def mixing_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per source and class of lengths.

    source, source_size and target in words, length_class, the whole ``copies`` of
    each document, its ``chance`` of one more, and the last rank that gets one.
    ``docs`` needs doc_id, text and source. A source without words gets
    nothing. Equal rows are taken or left together.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sized = docs.select("source", _size().alias("size"), _random(seed).alias("random")).withColumn("length_class", _length_class())
    sized = work.store(sized, "sizes")
    classes = work.store(sized.groupBy("source", "length_class").agg(F.sum("size").alias("words")), "classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size"))).withColumnRenamed("source", "_source")
    classes = classes.join(targets, classes["source"].eqNullSafe(targets["_source"])).drop("_source")
    # A class weighs as much as its words, times the logarithm of its documents' length.
    classes = classes.withColumns({"weight": F.greatest("words", F.lit(1)) * F.col("length_class"), "most": F.col("words") * MAX_REPEATS})
    classes = _shares(classes, F.col("target"), ["source"], "length_class")
    ratio = F.when(F.col("words") > 0, F.least(F.col("share") / F.col("words"), F.lit(float(MAX_REPEATS)))).otherwise(0.0)
    classes = classes.withColumn("copies", F.floor(ratio + 1e-12).cast("int")).withColumn("chance", F.greatest(F.lit(0.0), ratio - F.col("copies")))
    rest = F.col("target") - F.sum(F.col("copies") * F.col("words")).over(Window.partitionBy("source"))
    sources = work.store(classes.withColumn("rest", rest).select("source", "source_size", "target", "length_class", "copies", "chance", "rest"), "chances")

    chances = sources.select(F.col("source").alias("_source"), F.col("length_class").alias("_class"), "chance", "rest").where("chance > 0")
    same = sized["source"].eqNullSafe(chances["_source"]) & (sized["length_class"] == chances["_class"])
    ranked = sized.join(chances, same).withColumn("rank", _rank())
    # Sum words by bins of the rank first: only the bin in which the target is reached needs its documents in order.
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") / (F.col("rank") + 1) * BINS))
    bins = ranked.groupBy("source", "bin", "rest").agg(F.sum("size").alias("words"))
    earlier = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("bin").rowsBetween(*_before)), F.lit(0))
    bins = bins.withColumn("earlier", earlier).where("earlier <= rest").groupBy(F.col("source").alias("_source2")).agg(F.max(F.struct("bin", "earlier")).alias("last"))
    edge = ranked.join(bins, ranked["source"].eqNullSafe(bins["_source2"]) & (ranked["bin"] == bins["last.bin"]))
    middle = F.col("last.earlier") + F.sum("size").over(Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    edge = edge.withColumn("middle", middle).groupBy(F.col("source").alias("_source3")).agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("rank"))).alias("inside"), F.min("rank").alias("first"))
    # With no document of the last bin inside, everything ranked before its first one is taken.
    edge = edge.select("_source3", F.coalesce("inside", F.col("first") * (1 - 1e-15)).alias("last_rank"))
    plan = sources.join(edge, sources["source"].eqNullSafe(edge["_source3"]), "left").drop("_source3", "rest")
    return work.store(plan, "plan")


def _rank() -> Column:
    """Odds of the random number over the odds of inclusion."""
    return F.col("random") / (1 - F.col("random")) / (F.col("chance") / (1 - F.col("chance")))


def with_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents (doc_id, text, source and others) with their ``size`` in words, ``_copies``, how often the mix takes each, and their source's figures."""
    plan = mixing_plan(docs, seed).withColumnRenamed("source", "_source")
    docs = docs.withColumns({"random": _random(seed), "size": _size()}).withColumn("_class", _length_class())
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["_source"]) & (docs["_class"] == plan["length_class"]))
    more = F.coalesce((F.col("chance") > 0) & (_rank() <= F.col("last_rank")), F.lit(False))
    return joined.withColumn("_copies", F.col("copies") + more.cast("int"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged."""
    own = with_copies(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row")), seed)
    return own.where("_copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every row of ``documents``."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("_copies") * F.col("size")).alias("taken"))
