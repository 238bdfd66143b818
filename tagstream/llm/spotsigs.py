"""SpotSigs fingerprints: what is said right after common words.

Common words are spread evenly over running text but rare in headlines, menus
and lists. Each of them anchors a signature, the chain of the next three
content words, and a text's fingerprint is its set of signatures. A fixed share of
all other words starts a chain too, so that texts without common words, such as
those in another language, are covered by the same rule. Fingerprints are compared
by Jaccard similarity. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.tables import Workspace, documents

# The anchors: common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
das der die ein eine für ist mit nicht und von zu
dans des du est et la le les pour que qui sur un une
como con de del el en las los no para por se su y
""".split()
CHAIN = 3
ONE_IN = 2  # content words of one in so many hash classes start a chain themselves
NEIGHBOURS = 2048
_MARK = "\x01"


def signatures(text: Column) -> Column:
    """The set of a text's signatures, as sorted 32-bit hashes.

    The start of a text is an anchor too, so every text has a signature; near
    the end, chains have fewer words.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    starts = lambda word: F.pmod(F.hash(word), F.lit(ONE_IN)) == 0
    mark = lambda word: F.when(word.isin(ANCHORS), _MARK).when(starts(word), F.concat(F.lit(f"{_MARK} "), word)).otherwise(word)
    marked = F.array_join(F.transform(words, mark), " ")
    glued = F.regexp_replace(F.concat(F.lit(f"{_MARK} "), marked), rf"{_MARK}(?: {_MARK})* ", _MARK)
    chains = F.regexp_extract_all(glued, F.lit(rf"{_MARK}(?=([^ ]*(?: [^ ]+){{0,{CHAIN - 1}}}))"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda chain: F.hash(chain))))


def size_class(found: Column) -> Column:
    """The class of a set's size; sizes of one class differ by less than half."""
    return F.floor(F.log2(F.size(found).cast("double"))).cast("int")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(one, other))
    return shared / (F.size(one) + F.size(other) - shared)


def fingerprint(found: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(docs: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Add signatures (found) and those and the text of the next row by doc_id, null first; the first row follows the last.

    ``docs`` has doc_id and text. Rows are dealt into runs of ids of about
    ``neighbours`` rows; the first row of each run is also sent to the run before
    it, so no run is ever read as a whole by another. The width of a run follows
    from where ids lie densely, so a few ids far from the others don't widen it.
    """
    parts = 100
    rows, *cuts = docs.agg(F.count("doc_id"), F.percentile_approx("doc_id", [k / parts for k in range(parts + 1)])).first()
    gaps = sorted(b - a for a, b in zip(cuts[0] or [], (cuts[0] or [])[1:], strict=False))
    # Of a hundred equal shares of the rows, the width suits all but the ten densest.
    width = max(1, gaps[parts // 10] * parts * neighbours // rows) if gaps else 1
    docs = docs.withColumn("run", F.coalesce(F.floor(F.col("doc_id") / F.lit(float(width))), F.lit(-(2**63))))
    runs = docs.groupBy("run").agg(F.min("doc_id").alias("first_id"))
    order = Window.orderBy("run")
    runs = runs.withColumn("earlier", F.coalesce(F.lag("run").over(order), F.max("run").over(Window.partitionBy())))
    runs = Workspace(docs.sparkSession, "fingerprints").store(runs.withColumnRenamed("run", "_run"), "runs")
    guests = docs.join(runs, (docs["run"] == runs["_run"]) & docs["doc_id"].eqNullSafe(runs["first_id"]))
    guests = guests.select("doc_id", "text", F.col("earlier").alias("run"), F.lit(True).alias("guest"))
    place = Window.partitionBy("run").orderBy("guest", "doc_id", "text")
    both = docs.withColumn("guest", F.lit(False)).unionByName(guests).withColumn("found", signatures(F.col("text")))
    return both.withColumns({"next_text": F.lead("text").over(place), "next_found": F.lead("found").over(place)}).where("not guest").drop("run", "guest")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all ``documents`` and a copy of each whose second half comes from the next document.

    The copy shows how fast the likeness falls as texts are changed, and the
    next document how alike unrelated texts are.
    """
    text = F.coalesce("text", F.lit(""))
    docs = with_next(documents(spark, data_dir).select("doc_id", text.alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.withColumn("edited", edited).withColumn("edited_found", signatures(F.col("edited")))
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("found")).alias("fingerprint"),
        fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
        size_class(F.col("found")).alias("size_class"),
    )
