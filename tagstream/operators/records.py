"""Record-level transforms: repeated deliveries, decoding, tag extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import decode_text, hashtags
from tagstream.sources.records import RECORD_KEY


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset).

    Landing is at-least-once, and a repeated delivery is an exact copy of
    the record in every column, so a whole-row ``distinct`` equals a
    de-duplication by key. It plans as a hash aggregate keyed by the row
    (no per-column ``first`` buffers, so no sort-based fallback for the
    binary payload), with map-side de-duplication before the shuffle.
    """
    return records.distinct()


def with_text(records: DataFrame, value: str = "value", out: str = "text") -> DataFrame:
    """Add the decoded tweet text of each record."""
    return records.withColumn(out, decode_text(value))


def with_tags(records: DataFrame, text: str = "text", out: str = "tags") -> DataFrame:
    """Add the array of hashtag matches of each record's text."""
    return records.withColumn(out, hashtags(text))


def tag_arrays(records: DataFrame) -> DataFrame:
    """Record identity plus its hashtag array, straight from the value bytes.

    Projecting to the tag array before any shuffle means the repeated
    delivery check and the batch join move a few short strings per record
    instead of the whole post.
    """
    return records.select(*RECORD_KEY, hashtags(decode_text("value")).alias("tags"))


def may_have_tags(records: DataFrame, value: str = "value") -> DataFrame:
    """Records whose value holds a '#' byte: the only ones that can carry a tag.

    '#' is byte 0x23, which never occurs inside a multi-byte UTF-8 sequence
    and is never produced by replacing invalid bytes, so the test is exact.
    It is a plain byte search on the binary value (a string search would
    step over bytes after an invalid lead byte), run before any pattern
    matching or shuffle; use it only where records without tags do not
    count.
    """
    return records.where(F.contains(F.col(value), F.lit(bytearray(b"#"))))


def tag_occurrences(df: DataFrame, tags: str = "tags", keep: list[str] | None = None) -> DataFrame:
    """One row per hashtag occurrence: ``pos`` (1-based, text order), ``hashtag``.

    Exploded with the outer form and filtered afterwards: a plain explode
    would make the optimizer add a non-empty filter below the projection
    that computes the tags, and run the pattern match twice per record.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != tags]
    return (
        df.select(*keep, F.posexplode_outer(tags).alias("pos", "hashtag"))
        .where(F.col("hashtag").isNotNull())
        .withColumn("pos", (F.col("pos") + 1).cast("int"))
    )


def tag_uses(df: DataFrame, tags: str = "tags", keep: list[str] | None = None) -> DataFrame:
    """One row per distinct tag of each record: ``hashtag`` and ``k``, its uses there.

    Counting within the record (array functions, no shuffle) lets a later
    aggregate by tag get both uses (sum of ``k``) and records using the tag
    (row count) with partial aggregation, instead of grouping by tag and
    record first.
    """
    keep = keep if keep is not None else []
    pairs = F.transform(
        F.array_distinct(tags),
        lambda t: F.struct(
            t.alias("hashtag"), F.size(F.filter(tags, lambda x: x == t)).cast("long").alias("k")
        ),
    )
    # Outer form, filtered after: see tag_occurrences.
    return (
        df.select(*keep, F.explode_outer(pairs).alias("_u"))
        .where(F.col("_u").isNotNull())
        .select(*keep, "_u.hashtag", "_u.k")
    )


def repeat_deliveries(records: DataFrame) -> DataFrame:
    """Records landed more than once, with their number of copies.

    A key-only aggregate: partial counts are combined map-side, so a hot
    partition or account does not inflate the shuffle.
    """
    return (
        records.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
