"""Command line: run a named job over a folder of tables, or the live job.

    python -m tagstream list
    python -m tagstream run hashtag_report --data /data/stream --out /data/reports
    python -m tagstream live --checkpoint /shared/ck/hashtags --brokers broker:9092
    python -m tagstream live --checkpoint /shared/ck/hashtags --files /landing/tweets \\
        --output /shared/out/messages

``run`` writes the job's result as Parquet to a new folder ``--out`` (or
shows the first rows); ``live`` runs until stopped, or with
``--available-now`` processes what has landed and exits. The session comes from ``spark-submit``
or the environment; jobs that keep state use its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tagstream.functions.text import COUNT_TOPIC, INPUT_TOPIC, REPORT_TOPIC, RESET_TOPIC
from tagstream.plans import jobs
from tagstream.session import configure
from tagstream.sinks.writers import MAX_REQUEST_SIZE


def job_names() -> list[str]:
    """Public job functions of ``tagstream.plans.jobs`` taking ``(spark, data_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name.startswith("load_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder with tweet_records, reset_records, batch_offsets")
    run.add_argument("--out", help="write the result here as Parquet (must not exist yet)")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    live = sub.add_parser("live", help="run the standing hashtag job until stopped")
    live.add_argument("--checkpoint", required=True, help="shared folder for offsets, state and ledger")
    live.add_argument("--brokers", default=None, help="Kafka bootstrap servers (default 127.0.0.1:9092)")
    live.add_argument("--output-brokers", default=None, help="Kafka servers of the output topics, if others")
    live.add_argument("--group-id", default=None, help="Kafka consumer group")
    live.add_argument("--max-request-size", type=int, default=MAX_REQUEST_SIZE, help="largest message in bytes")
    live.add_argument("--files", default=None, help="read landed record files from this folder instead")
    live.add_argument("--output", default=None, help="also write messages to this folder")
    live.add_argument("--input-topic", default=INPUT_TOPIC)
    live.add_argument("--interval", default="10 seconds")
    live.add_argument("--report-topic", default=REPORT_TOPIC)
    live.add_argument("--count-topic", default=COUNT_TOPIC)
    live.add_argument("--reset-topic", default=None, help=f"enable resets, e.g. {RESET_TOPIC}")
    live.add_argument("--max-per-trigger", type=int, default=None,
                      help="bound a batch: Kafka offsets, or landed files with --files")
    live.add_argument("--available-now", action="store_true",
                      help="process what is available, then stop (for scheduled runs and backfills)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    spark = configure(SparkSession.builder.appName("tagstream").getOrCreate())
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.data)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0

    from tagstream.sources.records import stream_kafka, stream_records
    from tagstream.streaming.live_job import LiveJob

    brokers = args.brokers or "127.0.0.1:9092"
    job = LiveJob(
        checkpoint=args.checkpoint,
        brokers=None if args.files else (args.output_brokers or brokers),
        max_request_size=args.max_request_size,
        input_topic=args.input_topic,
        interval=args.interval,
        report_topic=args.report_topic,
        count_topic=args.count_topic,
        reset_topic=args.reset_topic,
        output=args.output,
    )
    if args.files:
        source, dedupe = stream_records(spark, args.files, max_files_per_trigger=args.max_per_trigger), True
    else:
        topics = [args.input_topic] + ([args.reset_topic] if args.reset_topic else [])
        source, dedupe = stream_kafka(spark, brokers, topics, args.max_per_trigger, args.group_id), False
    job.start(source, available_now=args.available_now, dedupe=dedupe).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
