"""Staging tables: latest delivery per key, validated and normalised.

``stg_events`` deduplicates before it validates: the latest delivery of an event id
wins even when it is invalid, so an invalid resend removes a valid original.
``stg_users`` keeps each user's latest version and normalises its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import (
    digits_only,
    is_valid_event_type,
    normalise_email,
    title_words,
    utc_date,
)
from strata.operators.dedup import latest_per_key
from strata.sources.landed import read_landed

# Columns that break ties between deliveries landing at the same instant, so that
# reruns pick the same survivor.
EVENT_TIE_BREAK = (
    "user_id", "event_type", "model", "provider", "tokens_used", "cost_usd",
    "latency_ms", "event_timestamp", "session_id", "tenant_id",
)
USER_TIE_BREAK = (
    "first_name", "last_name", "email", "phone", "age", "country",
    "created_at", "updated_at", "_source_file",
)

STG_EVENT_COLUMNS = (
    "event_id", "user_id", "event_type", "model", "provider", "tokens_used", "cost_usd",
    "latency_ms", "event_timestamp", "event_date", "tenant_id", "session_id",
    "_ingest_timestamp", "_silver_timestamp",
)


def processing_time(now: Column | None = None) -> Column:
    return now if now is not None else F.current_timestamp()


def valid_event(tokens="tokens_used", cost="cost_usd", latency="latency_ms") -> Column:
    """Batch validity: known type, a user, and non-negative measures (NULL fails)."""
    return F.coalesce(
        F.col("user_id").isNotNull()
        & is_valid_event_type("event_type")
        & (F.col(tokens) >= 0) & (F.col(cost) >= 0) & (F.col(latency) >= 0),
        F.lit(False),
    )


def stg_events(raw_events: DataFrame, now: Column | None = None) -> DataFrame:
    """Latest delivery per event_id, then only valid events, typed and dated."""
    latest = latest_per_key(raw_events, ["event_id"], ["_ingest_timestamp"], tie_break=EVENT_TIE_BREAK)
    return latest.where(valid_event()).select(
        "event_id", "user_id", "event_type", "model", "provider",
        F.col("tokens_used").cast("int").alias("tokens_used"),
        F.col("cost_usd").cast("decimal(18,6)").alias("cost_usd"),
        F.col("latency_ms").cast("int").alias("latency_ms"),
        "event_timestamp",
        utc_date("event_timestamp").alias("event_date"),
        "tenant_id", "session_id", "_ingest_timestamp",
        processing_time(now).alias("_silver_timestamp"),
    )


def user_version_order() -> list[Column]:
    """Latest version first: greatest coalesce(updated_at, created_at), then ingest time."""
    return [F.coalesce(F.col("updated_at"), F.col("created_at")).desc_nulls_last(),
            F.col("_ingest_timestamp").desc_nulls_last()]


def normalise_users(users: DataFrame, now: Column | None = None) -> DataFrame:
    """Clean user text: title-case names and country, lower-case email, digits-only phone."""
    return users.select(
        "user_id",
        title_words("first_name").alias("first_name"),
        title_words("last_name").alias("last_name"),
        normalise_email("email").alias("email"),
        digits_only("phone").alias("phone"),
        "age",
        title_words("country").alias("country"),
        "created_at", "updated_at", "_ingest_timestamp",
        processing_time(now).alias("_silver_timestamp"),
    )


def stg_users(raw_users: DataFrame, now: Column | None = None) -> DataFrame:
    """Latest version per user_id (NULL ids form one group), normalised; nothing is filtered."""
    latest = latest_per_key(raw_users, ["user_id"], user_version_order(), tie_break=USER_TIE_BREAK)
    return normalise_users(latest, now)


def run_stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_events(read_landed(spark, source_dir, "api_events"))


def run_stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_users(read_landed(spark, source_dir, "user_records"))


def load_events_incremental(staged: DataFrame, path: str):
    """Append staged events newer than the newest event time already loaded.

    The mark is the target's largest ``event_timestamp``; late events at or below it
    are not loaded, and rows already written are never changed (an upsert by key is
    the alternative when corrections must replace earlier rows).
    """
    from strata.sinks.tables import load_high_water_mark

    return load_high_water_mark(staged, path, "event_timestamp", partition_by=["event_date"])


def upsert_users(raw_batch: DataFrame, path: str, now: Column | None = None):
    """Merge one batch of raw user rows into the staging users table by user_id.

    Each key keeps the row ``stg_users`` would rank first among the stored row and the
    batch's rows; reapplying a batch changes nothing.
    """
    from strata.sinks.merge import upsert

    cleaned = normalise_users(raw_batch, now)
    return upsert(cleaned, path, "user_id", user_version_order(),
                  tie_break=[c for c in USER_TIE_BREAK if c in cleaned.columns])
