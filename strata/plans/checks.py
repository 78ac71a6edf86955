"""Data-quality jobs: expectation reports, gates, constraint checks and data tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators.cleaning import USER_CLEANING_RULES, Rule, apply_rules
from strata.operators.quality import (
    USER_EXPECTATIONS,
    Expectation,
    constraint_report,
    duplicate_values,
    gate,
    null_key_rows,
    validation_report,
)
from strata.plans.staging import processing_time, stg_users
from strata.plans.star import event_checks
from strata.session import run_folder, shared_dir
from strata.sinks.layout import compact_table
from strata.sinks.tables import WriteResult, read_table, write_table
from strata.sources.landed import read_landed

RAW_USERS_TABLE = "user_records"


def clean_bronze_users(
    users: DataFrame,
    rules: Sequence[Rule] = USER_CLEANING_RULES,
    source_table: str = RAW_USERS_TABLE,
    now: Column | None = None,
) -> DataFrame:
    """Bronze users through the rule list, stamped with transform time and source table."""
    cleaned = apply_rules(users, rules)
    return (cleaned.withColumn("_transform_timestamp", processing_time(now))
            .withColumn("_source_table", F.lit(source_table)))


def gated_report(df: DataFrame, expectations: Sequence[Expectation] = USER_EXPECTATIONS,
                 on_failure: str = "warn") -> DataFrame:
    """Compute the report once, apply the gate, and return the report.

    In ``fail`` mode a failed expectation raises ``QualityError`` after the report is
    computed, so nothing downstream is written.
    """
    report = validation_report(df, expectations).cache()
    gate(report, on_failure)
    return report


def write_gated(df: DataFrame, path: str, expectations: Sequence[Expectation] = USER_EXPECTATIONS,
                on_failure: str = "warn") -> tuple[DataFrame, WriteResult]:
    """Report on ``df`` first; in ``fail`` mode a failed expectation stops before writing.

    Returns the report and the write's result (rows written).
    """
    report = gated_report(df, expectations, on_failure)
    return report, write_table(df, path, mode="overwrite")


def transform_bronze_to_silver(
    users: DataFrame,
    path: str,
    rules: Sequence[Rule] = USER_CLEANING_RULES,
    expectations: Sequence[Expectation] = USER_EXPECTATIONS,
    on_failure: str = "warn",
    source_table: str = RAW_USERS_TABLE,
) -> tuple[DataFrame, WriteResult]:
    """Clean with the rule list, validate, stamp lineage, overwrite the table, compact it.

    The cleaned rows are pinned with a reliable checkpoint so the report and the write
    see the same rows (the deduplication keeps one row per email).
    """
    shared_dir(users.sparkSession)
    cleaned = clean_bronze_users(users, rules, source_table).checkpoint(eager=True)
    report, written = write_gated(cleaned, path, expectations, on_failure)
    compact_table(users.sparkSession, path)
    return report, written


RAW_EVENT_REQUIRED = ("event_id", "user_id", "event_type", "model", "event_timestamp", "event_date")


def constraint_violations(raw_events: DataFrame) -> DataFrame:
    """Violations per silver-events constraint over raw rows (repeats count each time)."""
    dated = raw_events.withColumn("event_date", utc_date("event_timestamp"))
    return constraint_report(dated, list(RAW_EVENT_REQUIRED), event_checks())


def run_bronze_to_silver_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, validate, write and compact silver users; return the written table."""
    path = run_folder(spark, "silver_users")
    transform_bronze_to_silver(read_landed(spark, source_dir, "user_records"), path)
    return read_table(spark, path)


def run_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation_report(clean_bronze_users(read_landed(spark, source_dir, "user_records")), USER_EXPECTATIONS)


def run_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report on staged users before writing them (warn mode: the write goes ahead)."""
    report, _ = write_gated(stg_users(read_landed(spark, source_dir, "user_records")),
                            run_folder(spark, "stg_users_gated"))
    return report


def run_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraint_violations(read_landed(spark, source_dir, "api_events"))


def run_test_null_user_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_key_rows(stg_users(read_landed(spark, source_dir, "user_records")), "user_id")


def run_test_duplicate_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_values(stg_users(read_landed(spark, source_dir, "user_records")), "email")
