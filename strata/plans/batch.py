"""The nightly batch: bronze ingest, staging and dimensions, gold marts, quality.

Stages run in order and each starts only after the previous one succeeded; the
first failure stops the run, so later tables are not written. Each written table's
rows are reported. The run takes an exclusive lock file in the lake so only one run
writes at a time. Scheduling itself belongs to the platform's scheduler, which is
given ``NIGHTLY_SCHEDULE``.
"""

from __future__ import annotations

import datetime as dt
import logging
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import gate, validation_report
from strata.plans.bronze import bronze_events, bronze_users
from strata.plans.marts import (
    DEFAULT_AS_OF,
    daily_request_metrics,
    daily_usage_metrics,
    dim_users,
    hourly_model_performance,
)
from strata.plans.staging import stg_events, stg_users
from strata.plans.star import check_and_enforce, dim_models, dim_models_constraints
from strata.session import run_folder, shared_dir
from strata.sinks.layout import register_table, table_statistics, write_clustered
from strata.sinks.tables import read_table, table_exists, write_table
from strata.sources.landed import landed_files, read_landed, stream_landed
from strata.streaming.flow import run_to_end, start_append

log = logging.getLogger(__name__)

# Daily at 02:00 in Sao Paulo, never two runs at once (for the platform scheduler).
NIGHTLY_SCHEDULE = {"cron": "0 0 2 * * ?", "timezone": "America/Sao_Paulo", "max_concurrent_runs": 1}

GOLD_EXPECTATIONS = {
    "daily_request_metrics": [{"type": "range", "column": "total_requests", "min": 1}],
    "daily_usage_metrics": [{"type": "range", "column": "total_events", "min": 1}],
    "hourly_model_performance": [{"type": "range", "column": "total_calls", "min": 1}],
    "dim_users": [{"type": "not_null", "column": "user_key"}, {"type": "unique", "column": "user_key"},
                  {"type": "in_set", "column": "tier", "values": ["free", "pro", "business", "enterprise"]}],
}


@dataclass
class Lake:
    """Table folders under one root: ``<root>/<layer>/<table>``."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"


@dataclass
class BatchRun:
    rows: list[tuple[str, int]] = field(default_factory=list)
    failed_stage: str | None = None
    error: str | None = None
    left_out: dict[str, int] = field(default_factory=dict)


class RunLock:
    """Exclusive lock file created atomically in the lake; removed when the run ends."""

    def __init__(self, spark: SparkSession, lake: Lake, name: str = "_nightly_batch.lock"):
        jvm = spark.sparkContext._jvm
        self.path = jvm.org.apache.hadoop.fs.Path(f"{lake.root.rstrip('/')}/{name}")
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def __enter__(self):
        if not self.fs.createNewFile(self.path):
            raise RuntimeError(f"another run holds {self.path.toString()}")
        return self

    def __exit__(self, *exc):
        self.fs.delete(self.path, False)


def _count(spark: SparkSession, path: str) -> int:
    return read_table(spark, path).count()


def load_new_files(spark: SparkSession, source_dir: str, landed: str, typed: Callable[[DataFrame], DataFrame],
                   lake: Lake, table: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append the files of a landed table that no earlier call has loaded to a bronze table.

    A loaded file that was replaced under its name stops the load, as its old rows are in
    the table already; land changed rows under a new name. Each file's length and time are
    noted after its load, so a file replaced after a run that broke off before that passes unseen.
    """
    shared_dir(spark)
    files, noted = landed_files(spark, source_dir, landed).checkpoint(eager=True), lake.path("_loaded_files", table)
    if table_exists(spark, noted):
        loaded = read_table(spark, noted).withColumnsRenamed({"length": "old_length", "modificationTime": "old_time"})
        replaced = (files.join(loaded, "path")
                    .where((F.col("length") != F.col("old_length")) | (F.col("modificationTime") != F.col("old_time")))
                    .agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("path")).first())
        if replaced["n"]:
            raise ValueError(f"{replaced['n']} loaded files of {landed} were replaced, the first {replaced['path']}")
        files = files.join(loaded, "path", "left_anti").checkpoint(eager=True)
    rows = typed(stream_landed(spark, source_dir, landed))
    run_to_end(start_append(rows, lake.path("bronze", table), lake.path("_loaded", table), partition_by=partition_by))
    if not files.isEmpty():
        write_table(files, noted, mode="append")


def nightly_batch(spark: SparkSession, source_dir: str, lake: Lake, as_of: dt.date | None = None) -> BatchRun:
    """Run the stages in order; activity bands count back from ``as_of``, by default today.

    Bronze tables take each landed file once, so a repeated run adds only what is new.
    """
    run, as_of = BatchRun(), as_of or dt.date.today()
    p = lake.path

    def ingest():
        load_new_files(spark, source_dir, "api_events", bronze_events, lake, "events", ("event_date",))
        run.rows.append(("bronze_events_load", _count(spark, p("bronze", "events"))))
        load_new_files(spark, source_dir, "user_records", bronze_users, lake, "users")
        run.rows.append(("bronze_users_load", _count(spark, p("bronze", "users"))))

    def silver():
        events = stg_events(read_table(spark, p("bronze", "events")))
        run.rows.append(("stg_events", write_table(events, p("silver", "stg_events"),
                                                   partition_by=["event_date"]).rows_written))
        users = stg_users(read_table(spark, p("bronze", "users")))
        run.rows.append(("stg_users", write_table(users, p("silver", "stg_users")).rows_written))
        models = dim_models(read_landed(spark, source_dir, "model_catalog"))
        check_and_enforce(dim_models_constraints(models))
        run.rows.append(("dim_models", write_table(models, p("silver", "dim_models")).rows_written))

    def gold():
        events = read_table(spark, p("silver", "stg_events"))
        users = read_table(spark, p("silver", "stg_users"))
        requests = daily_request_metrics(events)
        written = write_clustered(requests, p("gold", "daily_request_metrics"),
                                  ["tenant_id", "model", "provider"], partition_by=["event_date"])
        run.rows.append(("daily_request_metrics", written.rows_written))
        run.rows.append(("daily_usage_metrics", write_table(
            daily_usage_metrics(events, stamp=True), p("gold", "daily_usage_metrics")).rows_written))
        run.rows.append(("hourly_model_performance", write_clustered(
            hourly_model_performance(events), p("gold", "hourly_model_performance"), ["model", "hour"]).rows_written))
        run.rows.append(("dim_users", write_clustered(
            dim_users(users, events, as_of), p("gold", "dim_users"), ["user_id"]).rows_written))

    def quality():
        for table, expectations in GOLD_EXPECTATIONS.items():
            gate(validation_report(read_table(spark, p("gold", table)), expectations), "warn")
        for table in ("daily_request_metrics", "dim_users"):
            name = f"gold_{table}_{zlib.crc32(lake.root.encode())}"
            register_table(spark, name, p("gold", table))
            table_statistics(spark, name)

    stages: list[tuple[str, Callable[[], None]]] = [
        ("ingest", ingest), ("silver", silver), ("gold", gold), ("quality", quality),
    ]
    with RunLock(spark, lake):
        for name, stage in stages:
            try:
                stage()
            except Exception as err:  # the run stops at the first failed stage
                log.error("stage %s failed: %s", name, err)
                run.failed_stage, run.error = name, str(err)
                break
    return run


def star_schema_refresh(spark: SparkSession, source_dir: str, lake: Lake, as_of: dt.date | None = None) -> BatchRun:
    """Silver dimensions and events, then the gold star schema, each with its layout.

    Silver tables are checked against their constraints before they are written (a
    violation stops the run); gold facts read the written silver tables and are
    range-clustered on their declared keys. Activity counts back from ``as_of``, by
    default today.
    """
    from strata.plans.star import (
        agg_hourly_metrics,
        clean_events,
        clean_events_constraints,
        clean_users,
        clean_users_constraints,
        dim_date,
        dim_user_360,
        event_day_span,
        fact_daily_usage,
        fact_sessions,
    )

    run, as_of = BatchRun(), as_of or dt.date.today()
    p = lake.path

    def silver():
        models = dim_models(read_landed(spark, source_dir, "model_catalog"))
        check_and_enforce(dim_models_constraints(models))
        run.rows.append(("dim_models", write_table(models, p("silver", "dim_models")).rows_written))
        users = clean_users(stg_users(read_landed(spark, source_dir, "user_records")))
        check_and_enforce(clean_users_constraints(users))
        run.rows.append(("clean_users", write_table(users, p("silver", "clean_users")).rows_written))
        events = clean_events(stg_events(read_landed(spark, source_dir, "api_events")),
                              read_table(spark, p("silver", "clean_users")))
        check_and_enforce(clean_events_constraints(events))
        run.rows.append(("clean_events", write_table(events, p("silver", "clean_events"),
                                                     partition_by=["event_date"]).rows_written))
        dates = dim_date(event_day_span(read_table(spark, p("silver", "clean_events"))))
        run.rows.append(("dim_date", write_table(dates, p("silver", "dim_date")).rows_written))

    def gold():
        events = read_table(spark, p("silver", "clean_events"))
        users = read_table(spark, p("silver", "clean_users"))
        models = read_table(spark, p("silver", "dim_models"))
        seen = {name: Observation(name) for name in
                ("fact_daily_usage", "fact_daily_usage_by_user", "fact_sessions", "agg_hourly_metrics")}
        layouts = [
            ("fact_daily_usage", fact_daily_usage(events, models, observation=seen["fact_daily_usage"]),
             ["date_key", "model_key"]),
            ("fact_daily_usage_by_user", fact_daily_usage(events, models, by_user=True,
                                                          observation=seen["fact_daily_usage_by_user"]),
             ["date_key", "model_key"]),
            ("fact_sessions", fact_sessions(events, observation=seen["fact_sessions"]), ["date_key", "user_key"]),
            ("dim_user_360", dim_user_360(users, events, as_of), ["user_key"]),
            ("agg_hourly_metrics", agg_hourly_metrics(events, models, observation=seen["agg_hourly_metrics"]),
             ["hour_key"]),
        ]
        for name, df, cluster in layouts:
            run.rows.append((name, write_clustered(df, p("gold", name), cluster).rows_written))
            if name in seen:
                metrics = seen[name].get
                run.left_out[name] = int(next(iter(metrics.values()), 0) or 0)
                log.info("%s left out %d events", name, run.left_out[name])

    with RunLock(spark, lake, "_star_schema.lock"):
        for name, stage in (("silver", silver), ("gold", gold)):
            try:
                stage()
            except Exception as err:  # the run stops at the first failed stage
                log.error("stage %s failed: %s", name, err)
                run.failed_stage, run.error = name, str(err)
                break
    return run


def run_star_schema_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    run = star_schema_refresh(spark, source_dir, Lake(run_folder(spark, "star")), DEFAULT_AS_OF)
    if run.failed_stage:
        raise RuntimeError(f"star schema refresh stopped at {run.failed_stage}: {run.error}")
    return run_report(spark, run)


def run_report(spark: SparkSession, run: BatchRun) -> DataFrame:
    return spark.createDataFrame(run.rows, "table_name string, rows_written bigint")


def run_nightly_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake(run_folder(spark, "lake"))
    run = nightly_batch(spark, source_dir, lake, DEFAULT_AS_OF)
    if run.failed_stage:
        raise RuntimeError(f"nightly batch stopped at {run.failed_stage}: {run.error}")
    return run_report(spark, run).orderBy(F.col("table_name"))
