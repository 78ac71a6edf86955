"""Schemas of the event messages and of the declared bronze / silver tables."""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(spec: str) -> T.StructType:
    return T.StructType.fromDDL(spec) if hasattr(T.StructType, "fromDDL") else T._parse_datatype_string(spec)


# Full event message as sent on the broker topics (eleven fields).
EVENT_MESSAGE_DDL = (
    "event_id STRING, user_id STRING, event_type STRING, model STRING, provider STRING, "
    "tokens_used INT, cost_usd DOUBLE, latency_ms INT, session_id STRING, tenant_id STRING, "
    "timestamp STRING"
)

# Short event message parsed by the raw-to-silver stream (six fields).
SHORT_EVENT_DDL = (
    "user_id STRING, event_type STRING, model STRING, tokens_used INT, cost_usd DOUBLE, latency_ms INT"
)

# Fields that appear in event messages later in their life (schema growth).
EVENT_MESSAGE_GROWTH_DDL = "region STRING, cache_hit BOOLEAN"

# Nested fields of the raw payload kept in bronze.
PAYLOAD_DDL = (
    "usage STRUCT<prompt_tokens: INT, completion_tokens: INT>, "
    "client STRUCT<sdk: STRING, version: STRING>, "
    "error STRUCT<message: STRING>, timestamp STRING"
)

# One user record as returned by the user-change REST endpoint (times as text).
REST_USER_DDL = (
    "user_id STRING, first_name STRING, last_name STRING, email STRING, phone STRING, "
    "age STRING, country STRING, created_at STRING, updated_at STRING"
)

BRONZE_EVENTS_DDL = (
    "event_id STRING, user_id STRING, event_type STRING, model STRING, provider STRING, "
    "tokens_used INT, cost_usd DECIMAL(18,6), latency_ms INT, event_timestamp TIMESTAMP, "
    "session_id STRING, tenant_id STRING, payload STRING, _ingest_timestamp TIMESTAMP, "
    "_source_file STRING, _ingestion_batch_id STRING"
)

BRONZE_USERS_DDL = (
    "user_id STRING, first_name STRING, last_name STRING, email STRING, phone STRING, age INT, "
    "country STRING, created_at TIMESTAMP, updated_at TIMESTAMP, _ingest_timestamp TIMESTAMP, "
    "_source_file STRING"
)

BRONZE_BILLING_DDL = (
    "billing_id STRING, user_id STRING, subscription_id STRING, amount DECIMAL(18,6), "
    "currency STRING, status STRING, billing_period_start DATE, billing_period_end DATE, "
    "created_at TIMESTAMP, _ingest_timestamp TIMESTAMP"
)

BRONZE_AUDIT_DDL = (
    "log_id STRING, user_id STRING, action STRING, resource_type STRING, resource_id STRING, "
    "ip_address STRING, user_agent STRING, status_code INT, response_time_ms INT, "
    "log_timestamp TIMESTAMP, _ingest_timestamp TIMESTAMP"
)


def schema(ddl: str) -> T.StructType:
    """StructType from a DDL column list."""
    return _struct(ddl)


def names(ddl: str) -> list[str]:
    return [f.name for f in schema(ddl).fields]
