"""Bronze loads: landed rows typed to the declared bronze tables, stamped and appended.

Nothing is dropped, deduplicated or corrected in bronze. Event and audit tables get a
derived UTC date and are partitioned by it; billing is partitioned by period start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.functions.schemas import (
    BRONZE_AUDIT_DDL,
    BRONZE_BILLING_DDL,
    BRONZE_EVENTS_DDL,
    BRONZE_USERS_DDL,
    schema,
)
from strata.session import run_folder
from strata.sinks.tables import SUPPORTED_FORMATS, WriteResult, read_table, write_table
from strata.sources.landed import read_landed


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema(ddl).fields])


def bronze_events(df: DataFrame) -> DataFrame:
    typed = conform(df, BRONZE_EVENTS_DDL)
    return typed.withColumn("event_date", utc_date("event_timestamp"))


def bronze_users(df: DataFrame) -> DataFrame:
    return conform(df, BRONZE_USERS_DDL)


def bronze_billing(df: DataFrame) -> DataFrame:
    return conform(df, BRONZE_BILLING_DDL)


def bronze_audit_logs(df: DataFrame) -> DataFrame:
    return conform(df, BRONZE_AUDIT_DDL).withColumn("log_date", utc_date("log_timestamp"))


def load_bronze_events(df: DataFrame, path: str) -> WriteResult:
    return write_table(bronze_events(df), path, mode="append", partition_by=["event_date"])


def load_bronze_users(df: DataFrame, path: str) -> WriteResult:
    return write_table(bronze_users(df), path, mode="append")


def load_bronze_billing(df: DataFrame, path: str) -> WriteResult:
    return write_table(bronze_billing(df), path, mode="append", partition_by=["billing_period_start"])


def load_bronze_audit_logs(df: DataFrame, path: str) -> WriteResult:
    return write_table(bronze_audit_logs(df), path, mode="append", partition_by=["log_date"])


def read_prefix(spark: SparkSession, prefix: str, fmt: str = "parquet") -> DataFrame:
    """Read every file under a storage prefix; an unknown format fails before any read.

    JSON lines keep inferred types; CSV has a header row and every column as text.
    """
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    if fmt == "parquet":
        return spark.read.parquet(prefix)
    if fmt == "json":
        return spark.read.json(prefix)
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("multiLine", True).csv(prefix))


def ingest_prefix(
    spark: SparkSession,
    prefix: str,
    table_path: str,
    fmt: str = "parquet",
    load_time: Column | None = None,
) -> WriteResult:
    """Read a prefix, stamp load time and the prefix as source, and overwrite the table."""
    df = read_prefix(spark, prefix, fmt)
    stamped = df.withColumns({
        "_ingest_timestamp": load_time if load_time is not None else F.current_timestamp(),
        "_source_file": F.lit(prefix),
    })
    return write_table(stamped, table_path, mode="overwrite")


# Jobs over the landed tables: each loads into a new table folder and reads it back.

def _load_and_read(spark: SparkSession, name: str, loader, df: DataFrame) -> DataFrame:
    path = run_folder(spark, name)
    loader(df, path)
    return read_table(spark, path)


def run_bronze_events_load(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _load_and_read(spark, "bronze_events", load_bronze_events, read_landed(spark, source_dir, "api_events"))
    return df.select(*bronze_events(df).columns)


def run_bronze_users_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, "bronze_users", load_bronze_users, read_landed(spark, source_dir, "user_records"))


def run_bronze_billing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _load_and_read(spark, "bronze_billing", load_bronze_billing,
                        read_landed(spark, source_dir, "billing_records"))
    return df.select(*bronze_billing(df).columns)


def run_bronze_audit_logs_load(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _load_and_read(spark, "bronze_audit_logs", load_bronze_audit_logs,
                        read_landed(spark, source_dir, "audit_records"))
    return df.select(*bronze_audit_logs(df).columns)


def run_parquet_prefix_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_folder(spark, "bronze_events_prefix")
    prefix = f"{source_dir.rstrip('/')}/api_events.parquet"
    ingest_prefix(spark, prefix, path, "parquet")
    return read_table(spark, path).select(*schema(BRONZE_EVENTS_DDL).fieldNames())


def flatten_payload(events: DataFrame) -> DataFrame:
    """Nested fields the typed event columns lack, recovered from the raw JSON payload.

    A missing field, a field of another JSON type, or a NULL or malformed payload
    gives NULL; error text is kept whole.
    """
    from strata.functions.columns import iso_timestamp
    from strata.functions.schemas import PAYLOAD_DDL
    from strata.streaming.kafka import json_object

    p = json_object(F.col("payload"), PAYLOAD_DDL)
    parsed = events.select("event_id", "_ingest_timestamp", p.alias("__p"))
    return parsed.select(
        "event_id", "_ingest_timestamp",
        F.col("__p.usage.prompt_tokens").alias("prompt_tokens"),
        F.col("__p.usage.completion_tokens").alias("completion_tokens"),
        F.col("__p.client.sdk").alias("client_sdk"),
        F.col("__p.client.version").alias("client_version"),
        F.col("__p.error.message").alias("error_message"),
        iso_timestamp(F.col("__p.timestamp")).alias("payload_time"),
    )


def run_flatten_event_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_payload(read_landed(spark, source_dir, "api_events"))
