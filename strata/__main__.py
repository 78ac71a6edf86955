"""Command line: run the scheduled jobs against landed tables and a lake folder.

    python -m strata nightly --source <landed tables> --lake <lake root>
    python -m strata star    --source <landed tables> --lake <lake root>
    python -m strata stream  --records <captured broker records> --lake <lake root> [--trigger "30 seconds"]
    python -m strata stream  --kafka <bootstrap servers> --lake <lake root>

Spark settings (master, memory, ``spark.checkpoint.dir``) come from ``spark-submit`` or
the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("nightly", "star"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder of landed <table>.parquet datasets")
        p.add_argument("--lake", required=True, help="root folder of the bronze / silver / gold tables")
        p.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="day that activity counts back from (today)")
    p = sub.add_parser("stream")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--records", help="folder (or file) of captured broker records")
    src.add_argument("--kafka", help="Kafka bootstrap servers")
    p.add_argument("--lake", required=True)
    p.add_argument("--trigger", default="availableNow", help='"availableNow" or an interval such as "30 seconds"')
    p.add_argument("--watermark", default=None, help="bound deduplication state, e.g. \"2 hours\"")
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="day that activity counts back from (today)")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()

    from strata.plans.batch import Lake, nightly_batch, star_schema_refresh

    if args.command in ("nightly", "star"):
        job = nightly_batch if args.command == "nightly" else star_schema_refresh
        run = job(spark, args.source, Lake(args.lake), args.as_of)
        for table, rows in run.rows:
            print(f"{table}\t{rows}")
        if run.failed_stage:
            print(f"stopped at stage {run.failed_stage}: {run.error}", file=sys.stderr)
            return 1
        return 0

    from strata.streaming.flow import FlowPaths, refresh_stream_marts, refresh_while_running, run_event_flow
    from strata.streaming.kafka import RAW_TOPIC, read_captured_records, read_kafka

    records = (read_captured_records(spark, args.records) if args.records
               else read_kafka(spark, args.kafka, topics=[RAW_TOPIC]))
    paths = FlowPaths(args.lake)
    run = run_event_flow(spark, records, paths, args.trigger, args.watermark)
    if args.trigger != "availableNow":
        refresh_while_running(spark, run, args.as_of)
        return 0
    for name, counts in sorted(run.metrics.items()):
        print(f"{name}\t{counts}")
    for table, rows in refresh_stream_marts(spark, paths, args.as_of or dt.datetime.now(dt.timezone.utc).date()).items():
        print(f"{table}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
