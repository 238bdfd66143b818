"""Which offsets of a topic have been read, as ranges in stream state.

Offsets arrive nearly in order and nearly complete, so what was read is a few
ranges per partition. Keeping those instead of every offset makes the state grow
with the gaps, not with the records. Both uses here need it: telling repeated
deliveries from new records, and reporting holes in what has landed.

A partition's offsets are dealt to blocks of about a million, each with a state of
its own, so a partition that holds a third of all records is spread over tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagstream.sources.records import RECORD_KEY

# Ship this module's code with its functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BITS = 20
STATE = "firsts array<long>, lasts array<long>, repeats array<long>"
RANGES = "topic string, partition int, block long, firsts array<long>, lasts array<long>, repeats array<long>"

Ranges = tuple[np.ndarray, np.ndarray, np.ndarray]


def read_ranges(state: GroupState) -> Ranges:
    """First and last offset (both inclusive) and repeated deliveries of each range in a state."""
    if not state.exists:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.array(part, dtype=np.int64) for part in state.get)


def known(ranges: Ranges, offsets: np.ndarray) -> np.ndarray:
    """Which offsets lie in a range."""
    firsts, lasts, _ = ranges
    at = np.searchsorted(firsts, offsets, side="right") - 1
    return (at >= 0) & (offsets <= lasts[np.maximum(at, 0)]) if len(firsts) else np.zeros(len(offsets), bool)


def with_offsets(ranges: Ranges, offsets: np.ndarray) -> Ranges:
    """The ranges after reading more offsets, in any order and with repeats."""
    own, times = np.unique(offsets, return_counts=True)
    old = known(ranges, own)
    firsts = np.concatenate([ranges[0], own[~old]])
    lasts = np.concatenate([ranges[1], own[~old]])
    repeats = np.concatenate([ranges[2], times[~old] - 1])
    order = np.argsort(firsts)
    firsts, lasts, repeats = firsts[order], lasts[order], repeats[order]
    opens = np.flatnonzero(np.concatenate([[True], firsts[1:] != lasts[:-1] + 1])) if len(firsts) else np.zeros(0, np.int64)
    merged = (firsts[opens], lasts[np.append(opens[1:], len(firsts)) - 1], np.add.reduceat(repeats, opens)) if len(firsts) else ranges
    np.add.at(merged[2], np.searchsorted(merged[0], own[old], side="right") - 1, times[old])
    return merged


def _save(state: GroupState, ranges: Ranges) -> None:
    state.update(tuple(part.tolist() for part in ranges))


def _first_deliveries(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = read_ranges(state)
    for frame in frames:
        offsets = frame["offset"].to_numpy()
        fresh = ~known(ranges, offsets) & ~frame["offset"].duplicated().to_numpy()
        ranges = with_offsets(ranges, offsets)
        yield frame[fresh].drop(columns="_block")
    _save(state, ranges)


def _range_update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = read_ranges(state)
    for frame in frames:
        ranges = with_offsets(ranges, frame["offset"].to_numpy())
    _save(state, ranges)
    yield pd.DataFrame([[*key, *(part.tolist() for part in ranges)]], columns=["topic", "partition", "block", "firsts", "lasts", "repeats"])


def _by_block(records: DataFrame):
    return records.withColumn("_block", F.shiftright("offset", BLOCK_BITS)).groupBy("topic", "partition", "_block")


def first_deliveries(records: DataFrame) -> DataFrame:
    """The records of a stream without repeated deliveries, across batches and restarts.

    All columns are kept. They go through Python, so leave out what isn't needed.
    """
    return _by_block(records).applyInPandasWithState(_first_deliveries, records.schema, STATE, "append", GroupStateTimeout.NoTimeout)


def range_updates(records: DataFrame) -> DataFrame:
    """Per batch, the ranges of every block of offsets that the batch touched."""
    return _by_block(records.select(*RECORD_KEY)).applyInPandasWithState(_range_update, RANGES, STATE, "update", GroupStateTimeout.NoTimeout)


def joined_ranges(blocks: DataFrame) -> DataFrame:
    """The longest runs of read offsets: topic, partition, first_offset, last_offset, repeats.

    ``blocks`` has the ranges of each block. Only ranges that touch a block's edge
    can go on in the next, two per block at most; the others are final.
    """
    ranges = blocks.select("topic", "partition", F.explode(F.arrays_zip("firsts", "lasts", "repeats")).alias("r"))
    ranges = ranges.select("topic", "partition", F.col("r.firsts").alias("first_offset"), F.col("r.lasts").alias("last_offset"), "r.repeats")
    size = 1 << BLOCK_BITS
    at_edge = (F.col("first_offset") % size == 0) | ((F.col("last_offset") + 1) % size == 0)
    order = Window.partitionBy("topic", "partition").orderBy("first_offset")
    opens = F.coalesce(F.col("first_offset") != F.lag("last_offset").over(order) + 1, F.lit(True))
    edges = ranges.where(at_edge).withColumn("_opens", opens.cast("long"))
    runs = edges.withColumn("_run", F.sum("_opens").over(order)).groupBy("topic", "partition", "_run")
    runs = runs.agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("repeats").alias("repeats"))
    return ranges.where(~at_edge).unionByName(runs.drop("_run"))
