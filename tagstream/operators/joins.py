"""Conditions that let scans skip data."""

from __future__ import annotations

from functools import reduce
from itertools import zip_longest
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_of(conditions: list[Column]) -> Column:
    """True where one of the conditions holds; a balanced tree, so long lists stay shallow."""
    while len(conditions) > 1:
        pairs = zip_longest(conditions[::2], conditions[1::2], fillvalue=F.lit(False))
        conditions = [a | b for a, b in pairs]
    return conditions[0] if conditions else F.lit(False)


def within_spans(df: DataFrame, groups: list[str], value: str, low: Column | str, high: Column | str) -> Column:
    """Condition: ``value`` lies between the least ``low`` and greatest ``high`` of its group in ``df``.

    The spans are read as literals, which Parquet scans and partition
    pruning can use, so ``groups`` must name something with few values: topic
    partitions. Rows of groups that ``df`` does not hold fail the condition.
    """
    spans = df.groupBy(*groups).agg(F.min(low).alias("_low"), F.max(high).alias("_high")).collect()
    return any_of(
        [
            reduce(and_, [F.col(g) == F.lit(span[g]) for g in groups], F.col(value).between(span["_low"], span["_high"]))
            for span in spans
            if None not in span
        ]
    )
