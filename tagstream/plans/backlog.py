"""Repair of an outage: the backlog of a restarted job, cut into the batches it missed.

A job that was down reads all that arrived meanwhile as one batch: one huge
report instead of one every ten seconds. The replay reads that stretch of the
topic again, bounded by offsets, and deals its records to the intervals in which
the job would have read them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.text import BATCH_SECONDS, INPUT_TOPIC, REPORT_TOPIC, decode_text, hashtags
from tagstream.operators.batches import batches, topic_ranges
from tagstream.operators.hashtags import reports
from tagstream.operators.records import distinct_records
from tagstream.operators.totals import running_sum
from tagstream.sinks.writers import batch_messages, deliver
from tagstream.sources.records import RECORD_KEY


@dataclass(frozen=True)
class Outage:
    """A stop of the job: its last batch before, the batch that read the backlog, and what that batch read.

    ``starts`` and ``ends`` (exclusive) are offsets by partition; times are
    microseconds since 1970 UTC.
    """

    batch_id: int
    stopped: int
    restarted: int
    starts: dict[int, int]
    ends: dict[int, int]


def outages(log: DataFrame, interval_seconds: int = BATCH_SECONDS, topic: str = INPUT_TOPIC) -> list[Outage]:
    """The stops that an offset log shows: a row per stop and partition, so few rows reach the driver."""
    spine = batches(log).select("batch_id", F.unix_micros("batch_time").alias("restarted"))
    before = spine.select((F.col("batch_id") + 1).alias("batch_id"), F.col("restarted").alias("stopped"))
    stops = spine.join(before, "batch_id").where(F.col("restarted") - F.col("stopped") > interval_seconds * 1_000_000)
    ranges = topic_ranges(log, topic).select("batch_id", "partition", "from_offset", "until_offset")
    found: dict[int, Outage] = {}
    for row in stops.join(ranges, "batch_id").orderBy("batch_id").toLocalIterator():
        stop = found.setdefault(row.batch_id, Outage(row.batch_id, row.stopped, row.restarted, {}, {}))
        stop.starts[row.partition], stop.ends[row.partition] = row.from_offset, row.until_offset
    return list(found.values())


def interval_results(records: DataFrame, stopped: int, restarted: int, total_before: int, interval_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Count, report and running total of each interval between two times: interval_end, n, report, total.

    Intervals end every ``interval_seconds`` after ``stopped``, the last one at
    ``restarted``. A record belongs to the first interval that ends after its
    timestamp, or to the last. Repeated deliveries count once, and intervals
    without records are listed too.
    """
    step = interval_seconds * 1_000_000
    last = -(-(restarted - stopped) // step) - 1
    late = F.floor((F.unix_micros("timestamp") - F.lit(stopped)) / F.lit(step))
    slot = F.greatest(F.lit(0), F.least(F.lit(last), F.coalesce(late, F.lit(last)))).cast("long")
    # Only the interval and the tags of a record are shuffled, never its text.
    dealt = distinct_records(records.select(*RECORD_KEY, slot.alias("slot"), hashtags(decode_text("value")).alias("tags")))
    rows = dealt.select("slot", F.posexplode_outer("tags").alias("pos", "hashtag"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    stats = rows.groupBy("slot", "hashtag").agg(F.count("hashtag").alias("n"), F.count(F.when(first, 1)).alias("records"))
    report = reports(stats.where("hashtag IS NOT NULL").select("slot", "hashtag", "n"), "slot")
    counts = stats.groupBy("slot").agg(F.sum("records").alias("n"))
    every = records.sparkSession.range(last + 1).withColumnRenamed("id", "slot")
    every = every.join(counts, "slot", "left").fillna({"n": 0})
    end = F.timestamp_micros(F.least(F.lit(stopped) + (F.col("slot") + 1) * step, F.lit(restarted)))
    return running_sum(every, "slot", "n", "total").join(report, "slot", "left").select(
        end.alias("interval_end"), "n", F.coalesce("report", F.lit("")).alias("report"), (F.col("total") + total_before).alias("total")
    )


def send_intervals(intervals: DataFrame, out_dir: str, brokers: str | None = None) -> DataFrame:
    """Send each interval's report as one null-key message to the report topic; returns the intervals.

    Messages are kept in ``out_dir`` under the interval's end in seconds, so a
    repeated repair replaces its earlier messages there.
    """
    named = intervals.withColumn("batch_id", F.unix_seconds("interval_end"))
    sent = deliver(batch_messages(named, REPORT_TOPIC, "report", keep=("interval_end", "n", "total")), out_dir, brokers)
    return sent.select("interval_end", "n", F.col("value").alias("report"), "total")


def no_intervals(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "interval_end timestamp, n long, report string, total long")


def micros(time: dt.datetime) -> int:
    """Microseconds since 1970 UTC; times without a zone are taken as UTC."""
    time = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
