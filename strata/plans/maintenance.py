"""Layout maintenance jobs over written tables: Z-order, clustering and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.bronze import load_bronze_events
from strata.plans.marts import daily_usage_metrics
from strata.plans.staging import stg_events
from strata.plans.star import fact_sessions, silver_inputs
from strata.session import run_folder
from strata.sinks.layout import register_table, table_statistics, write_clustered, zorder_table
from strata.sinks.tables import read_table, write_table
from strata.sources.landed import read_landed

DAILY_USAGE_ZORDER = ("tenant_id", "model")
SESSION_CLUSTER = ("date_key", "user_key")


def write_daily_usage_metrics(events: DataFrame, path: str):
    """The gold daily usage table, overwritten and partitioned by day."""
    return write_table(daily_usage_metrics(events), path, mode="overwrite", partition_by=["event_date"])


def run_zorder_table(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_folder(spark, "daily_usage_metrics")
    write_daily_usage_metrics(stg_events(read_landed(spark, source_dir, "api_events")), path)
    zorder_table(spark, path, DAILY_USAGE_ZORDER, partition_by=["event_date"], files_per_partition=4)
    return read_table(spark, path).select(*daily_usage_metrics_columns())


def daily_usage_metrics_columns() -> list[str]:
    return ["event_date", "tenant_id", "model", "provider", "total_events", "total_requests",
            "total_responses", "total_tokens", "avg_latency_ms", "total_cost", "unique_users"]


def run_cluster_table(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_folder(spark, "fact_sessions")
    sessions = fact_sessions(silver_inputs(spark, source_dir)[1])
    write_clustered(sessions, path, SESSION_CLUSTER)
    return read_table(spark, path).select(*sessions.columns)


def run_table_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_folder(spark, "bronze_events")
    load_bronze_events(read_landed(spark, source_dir, "api_events"), path)
    name = "bronze_events_" + path.rsplit("-", 1)[-1]
    register_table(spark, name, path)
    return table_statistics(spark, name)
