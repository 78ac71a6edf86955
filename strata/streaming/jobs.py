"""Streaming jobs over captured broker records, each run into a new folder until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_folder
from strata.sinks.tables import read_table
from strata.sources.landed import landed_path
from strata.streaming.events import PARSED_COLUMNS, expectation_report, parse_raw_events
from strata.streaming.flow import (
    FlowPaths,
    daily_model_metrics,
    refresh_stream_marts,
    run_event_flow,
    run_to_end,
    stream_events_to_bronze,
    stream_raw_capture,
    user_360,
)
from strata.streaming.kafka import read_captured_records

BRONZE_STREAM_COLUMNS = (
    "event_id", "user_id", "event_type", "model", "provider", "tokens_used", "cost_usd", "latency_ms",
    "session_id", "tenant_id", "timestamp", "kafka_timestamp", "topic", "partition", "offset",
    "_ingest_timestamp", "event_timestamp", "event_date",
)
CLEAN_COLUMNS = PARSED_COLUMNS + ("event_date",)


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_captured_records(spark, landed_path(source_dir, "event_messages"))


def _flow(spark: SparkSession, source_dir: str, watermark: str | None = None):
    paths = FlowPaths(run_folder(spark, "event_flow"))
    return run_event_flow(spark, _records(spark, source_dir), paths, "availableNow", watermark)


def run_kafka_events_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = FlowPaths(run_folder(spark, "bronze_stream"))
    run_to_end(stream_events_to_bronze(_records(spark, source_dir), paths.table("events"),
                                       paths.checkpoint("events"), trigger="availableNow"))
    return read_table(spark, paths.table("events")).select(*BRONZE_STREAM_COLUMNS)


def run_kafka_raw_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = FlowPaths(run_folder(spark, "raw_capture"))
    run_to_end(stream_raw_capture(_records(spark, source_dir), paths.table("raw_events"),
                                  paths.checkpoint("raw_events")))
    return read_table(spark, paths.table("raw_events"))


def run_stream_parse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed view's rows: the same transformation over the captured raw table."""
    raw = run_kafka_raw_capture(spark, source_dir)
    return parse_raw_events(raw)


def run_stream_clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _flow(spark, source_dir)
    return read_table(spark, run.paths.table("clean_events")).select(*CLEAN_COLUMNS)


def run_stream_expectation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return expectation_report(_flow(spark, source_dir).metrics, spark)


def run_daily_model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _flow(spark, source_dir)
    return daily_model_metrics(read_table(spark, run.paths.table("clean_events")))


def run_user_360(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _flow(spark, source_dir)
    return user_360(read_table(spark, run.paths.table("clean_events")))


def run_streaming_events_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the flow until caught up, refresh the marts, and report rows per stored dataset."""
    run = _flow(spark, source_dir)
    counts = {
        "raw_events": read_table(spark, run.paths.table("raw_events")).count(),
        "clean_events": read_table(spark, run.paths.table("clean_events")).count(),
    }
    counts.update(refresh_stream_marts(spark, run.paths))
    return spark.createDataFrame(sorted(counts.items()), "dataset string, row_count bigint")


def run_stream_dedup_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver stream with a two-hour watermark bounding the deduplication state."""
    run = _flow(spark, source_dir, watermark="2 hours")
    return read_table(spark, run.paths.table("clean_events")).select(*CLEAN_COLUMNS)
