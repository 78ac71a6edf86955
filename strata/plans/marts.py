"""Gold marts over the staging tables.

Each mart is one grouped aggregate: Spark runs a partial aggregate in every map task
and shuffles only the partial results on the group keys, so a hot tenant or user
adds one partial row per task, not its raw rows. Latency percentiles use one
bounded sketch per group; distinct counts are exact.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import (
    band_recency,
    band_spend,
    days_between,
    utc_date,
    utc_hour,
)
from strata.operators.keys import dense_keys
from strata.operators.stats import count_where, percentiles
from strata.plans.staging import processing_time, stg_events, stg_users
from strata.sources.landed import read_landed

# Recency measures count days up to this date when no date is given.
DEFAULT_AS_OF = dt.date(2025, 5, 1)

DAILY_KEYS = ("event_date", "tenant_id", "model", "provider")


def daily_request_metrics(events: DataFrame) -> DataFrame:
    """Request-only metrics per day, tenant, model and provider."""
    lat = percentiles("latency_ms", [0.5, 0.95, 0.99])
    out = (events.where(F.col("event_type") == "request")
           .groupBy(*DAILY_KEYS)
           .agg(F.count(F.lit(1)).alias("total_requests"),
                F.sum("tokens_used").cast("long").alias("total_tokens"),
                F.avg("latency_ms").alias("avg_latency_ms"),
                lat.alias("__lat"),
                F.max("latency_ms").alias("max_latency_ms"),
                F.sum("cost_usd").alias("total_cost_usd"),
                F.count_distinct("user_id").alias("unique_users"),
                F.count_distinct("session_id").alias("unique_sessions")))
    return out.select(
        *DAILY_KEYS,
        "total_requests",
        F.col("total_requests").alias("total_requests_count"),
        # Always 0 here, since only requests are counted; daily_usage_metrics has responses.
        F.lit(0).cast("long").alias("total_responses_count"),
        "total_tokens", "avg_latency_ms",
        F.col("__lat")[0].alias("p50_latency_ms"),
        F.col("__lat")[1].alias("p95_latency_ms"),
        F.col("__lat")[2].alias("p99_latency_ms"),
        "max_latency_ms",
        F.col("total_cost_usd").cast("decimal(28,6)").alias("total_cost_usd"),
        "unique_users", "unique_sessions",
    )


def daily_usage_metrics(events: DataFrame, now: Column | None = None, stamp: bool = False) -> DataFrame:
    """All-event metrics per day, tenant, model and provider."""
    out = (events.groupBy(*DAILY_KEYS)
           .agg(F.count(F.lit(1)).alias("total_events"),
                count_where(F.col("event_type") == "request").alias("total_requests"),
                count_where(F.col("event_type") == "response").alias("total_responses"),
                F.sum("tokens_used").cast("long").alias("total_tokens"),
                F.avg("latency_ms").alias("avg_latency_ms"),
                F.sum("cost_usd").cast("decimal(28,6)").alias("total_cost"),
                F.count_distinct("user_id").alias("unique_users")))
    if stamp:
        out = out.withColumn("_computed_at", processing_time(now))
    return out


def hourly_model_performance(events: DataFrame) -> DataFrame:
    """Latency, volume and cost per model, provider and UTC hour."""
    lat = percentiles("latency_ms", [0.5, 0.95, 0.99])
    out = (events.withColumn("hour", utc_hour("event_timestamp"))
           .groupBy("model", "provider", "hour")
           .agg(F.count(F.lit(1)).alias("total_calls"),
                F.avg("latency_ms").alias("avg_latency"),
                lat.alias("__lat"),
                F.max("latency_ms").alias("max_latency"),
                F.sum("tokens_used").cast("long").alias("total_tokens"),
                F.sum("cost_usd").cast("decimal(28,6)").alias("total_cost")))
    return out.select(
        "model", "provider", "hour", "total_calls", "avg_latency",
        F.col("__lat")[0].alias("p50_latency"),
        F.col("__lat")[1].alias("p95_latency"),
        F.col("__lat")[2].alias("p99_latency"),
        "max_latency", "total_tokens", "total_cost",
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Lifetime activity per non-NULL user_id from staged events.

    ``stg_events`` holds one row per event_id, so counting non-NULL ids equals
    counting distinct ids without a distinct aggregate.
    """
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min("event_timestamp").alias("first_activity"),
                 F.max("event_timestamp").alias("last_activity"),
                 F.count("event_id").alias("lifetime_events"),
                 F.sum("tokens_used").cast("long").alias("lifetime_tokens"),
                 F.sum("cost_usd").cast("decimal(28,6)").alias("lifetime_cost"),
                 F.count_distinct("model").alias("models_used"),
                 F.count_distinct("event_date").alias("active_days")))


def dim_users(users: DataFrame, events: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """User dimension: profile, lifetime usage, recency segment, spend tier, dense key.

    Events are aggregated per user before the join, so the join sees one row per user
    on each side. ``days_since_signup`` keeps its established name but measures the
    span from the first to the last activity day; ``dim_user_360`` has the true value.
    """
    profile_cols = ["user_id", "first_name", "last_name", "email", "country", "created_at"]
    profiles = users.select(*profile_cols).dropDuplicates()
    activity = user_activity(events)
    joined = profiles.join(activity, "user_id", "left")
    as_of_col = F.lit(as_of)
    last_day = utc_date("last_activity")
    shaped = joined.select(
        "user_id", "first_name", "last_name", "email", "country",
        F.col("created_at").alias("signup_date"),
        "first_activity", "last_activity",
        days_between(utc_date("first_activity"), last_day).alias("days_since_signup"),
        days_between(last_day, as_of_col).alias("days_since_last_activity"),
        F.coalesce("lifetime_events", F.lit(0)).cast("long").alias("lifetime_events"),
        "lifetime_tokens", "lifetime_cost",
        F.coalesce("models_used", F.lit(0)).cast("long").alias("models_used"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        "created_at",
    ).withColumn("user_segment", band_recency("days_since_last_activity")) \
     .withColumn("tier", band_spend("lifetime_cost"))
    keyed = dense_keys(shaped, profile_cols, "user_key")
    return keyed.select(
        "user_key", "user_id", "first_name", "last_name", "email", "country", "signup_date",
        "first_activity", "last_activity", "days_since_signup", "days_since_last_activity",
        "lifetime_events", "lifetime_tokens", "lifetime_cost", "models_used", "active_days",
        "user_segment", "tier",
    )


def build_dimension(source: DataFrame, dim_name: str, keys: list[str], attributes: list[str]) -> DataFrame:
    """Distinct (keys + attributes) rows with a dense ``<dim_name>_key`` in natural order.

    The key orders by the key columns, then the attributes, so a key seen with two
    attribute values gets two stable rows.
    """
    cols = list(keys) + list(attributes)
    distinct = source.select(*cols).dropDuplicates()
    return dense_keys(distinct, cols, f"{dim_name}_key")


def approx_daily_active_users(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct users per day and tenant.

    A sketch grows with the users it has seen, up to a fixed size set by ``rsd``, so the
    many tenants with few users take little memory.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.106 / rsd))))
    # Sketches leave out empty text, so they count hashes.
    user = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return (events.groupBy("event_date", "tenant_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(user, size)), F.lit(0)).alias("active_users_est")))


def late_event_audit(events: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Per event day: events, those ingested more than the threshold after they happened, worst lag."""
    lag_micros = F.unix_micros("_ingest_timestamp") - F.unix_micros("event_timestamp")
    threshold = threshold_hours * 3_600_000_000
    out = (events.where(F.col("event_timestamp").isNotNull())
           .withColumn("__lag", lag_micros)
           .groupBy("event_date")
           .agg(F.count(F.lit(1)).alias("events"),
                count_where(F.col("__lag") > threshold).alias("late_events"),
                F.max("__lag").alias("__max_lag")))
    return out.select(
        "event_date", "events", "late_events",
        F.floor(F.col("__max_lag") / 1_000_000).cast("long").alias("max_lag_seconds"),
        (F.col("late_events") / F.col("events")).cast("double").alias("late_share"),
    )


VERSION_COLUMNS = ("user_id", "event_type", "model", "provider", "tokens_used", "cost_usd",
                   "latency_ms", "event_timestamp")


def event_resend_conflicts(raw_events: DataFrame, staged: DataFrame) -> DataFrame:
    """Event ids delivered more than once: deliveries, distinct versions, and whether staging kept them.

    Versions are counted by first collapsing identical deliveries per (id, version)
    with a grouped aggregate, then counting those groups per id; no distinct
    aggregate over wide tuples is needed.
    """
    per_version = (raw_events.where(F.col("event_id").isNotNull())
                   .groupBy("event_id", *VERSION_COLUMNS)
                   .agg(F.count(F.lit(1)).alias("__n"),
                        F.min("_ingest_timestamp").alias("__first"),
                        F.max("_ingest_timestamp").alias("__last")))
    per_id = (per_version.groupBy("event_id")
              .agg(F.sum("__n").cast("long").alias("deliveries"),
                   F.count(F.lit(1)).alias("versions"),
                   F.min("__first").alias("first_ingest"),
                   F.max("__last").alias("last_ingest"))
              .where(F.col("deliveries") > 1))
    kept_ids = staged.select("event_id").where(F.col("event_id").isNotNull()) \
        .withColumn("kept", F.lit(True))
    return (per_id.join(kept_ids, "event_id", "left")
            .select("event_id", "deliveries", "versions", "first_ingest", "last_ingest",
                    F.coalesce("kept", F.lit(False)).alias("kept")))


def fact_rename(source: DataFrame, mapping: dict[str, str], now: Column | None = None) -> DataFrame:
    """Rename natural-key columns to key names (no lookup) and stamp the fact time.

    A mapped column missing from the input is ignored.
    """
    present = {k: v for k, v in mapping.items() if k in source.columns}
    return source.withColumnsRenamed(present).withColumn("_fact_timestamp", processing_time(now))


# Jobs over the landed tables -------------------------------------------------------

def _staged_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_events(read_landed(spark, source_dir, "api_events"))


def run_daily_request_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_request_metrics(_staged_events(spark, source_dir))


def run_daily_usage_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_usage_metrics(_staged_events(spark, source_dir))


def run_hourly_model_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_model_performance(_staged_events(spark, source_dir))


def run_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    users = stg_users(read_landed(spark, source_dir, "user_records"))
    return dim_users(users, _staged_events(spark, source_dir))


def run_build_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_dimension(_staged_events(spark, source_dir), "model", ["model"], ["provider"])


def run_approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_active_users(_staged_events(spark, source_dir))


def run_late_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_event_audit(_staged_events(spark, source_dir))


def run_event_resend_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_landed(spark, source_dir, "api_events")
    return event_resend_conflicts(raw, stg_events(raw))


def run_fact_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_rename(_staged_events(spark, source_dir), {"user_id": "user_key", "model": "model_key"})
