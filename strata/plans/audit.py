"""Audit log activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.sources.landed import read_landed


def status_class(code: str = "status_code"):
    """First digit of the HTTP status followed by 'xx' ('2xx', '4xx', ...)."""
    return F.concat(F.substring(F.col(code).cast("string"), 1, 1), F.lit("xx"))


def audit_daily_activity(audit: DataFrame) -> DataFrame:
    """Lines, users and mean response time per day, action and status class.

    Repeated lines share a log_id and are identical, so one row per log_id is kept
    (a hash aggregate with map-side combine) before grouping.
    """
    lines = audit.dropDuplicates(["log_id"])
    return (lines.withColumn("log_date", utc_date("log_timestamp"))
            .withColumn("status_class", status_class())
            .groupBy("log_date", "action", "status_class")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("user_id").alias("users"),
                 F.avg("response_time_ms").alias("avg_response_time_ms")))


def run_audit_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_daily_activity(read_landed(spark, source_dir, "audit_records"))
