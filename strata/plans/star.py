"""Silver dimensions and facts and the gold star schema.

Facts look up their surrogate keys with equi-joins. The model dimension is bounded by
the model catalog, so it is broadcast after a row-count check; user-sized tables join
by shuffle (adaptive execution splits a hot user's partition). Measures that need a
user's whole history (new versus returning users) are computed on a pre-aggregated
(group, user) table, never by repartitioning raw events on the user id.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import (
    band_recency,
    band_spend,
    date_key,
    exact_mean,
    hour_key,
    is_valid_event_type,
    utc_date,
)
from strata.operators.dedup import latest_per_key
from strata.operators.joins import bounded_broadcast, lookup_key
from strata.operators.keys import dense_keys
from strata.operators.quality import constraint_report, enforce_constraints
from strata.operators.stats import count_where, percentiles
from strata.plans.marts import DEFAULT_AS_OF
from strata.plans.staging import processing_time, stg_events, stg_users, user_version_order
from strata.sources.landed import read_landed

log = logging.getLogger(__name__)

STAGING_EVENTS_TABLE = "stg_events"

CATALOG_TIE_BREAK = ("model_name", "model_family", "context_window", "input_cost_per_1k",
                     "output_cost_per_1k", "is_active")


# Silver -----------------------------------------------------------------------------

def dim_models(catalog: DataFrame, now: Column | None = None) -> DataFrame:
    """Current catalog row per (model_id, provider) with a dense key in (model_id, provider) order."""
    current = latest_per_key(catalog, ["model_id", "provider"],
                             [F.col("updated_at").desc_nulls_last()], tie_break=CATALOG_TIE_BREAK)
    shaped = current.select("model_id", "model_name", "provider", "model_family", "context_window",
                            "input_cost_per_1k", "output_cost_per_1k", "is_active")
    keyed = dense_keys(shaped, ["model_id", "provider"], "model_key", num_partitions=1)
    return keyed.withColumn("_silver_timestamp", processing_time(now))


def dim_models_constraints(dims: DataFrame) -> DataFrame:
    return constraint_report(dims, ["model_key", "model_id", "model_name", "provider"], {})


def clean_users(users: DataFrame, now: Column | None = None) -> DataFrame:
    """Staged users with an email, one per email, keyed by user_id, with hash and signup date."""
    present = users.where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
    one_per_email = latest_per_key(present, ["email"], user_version_order(), tie_break=["user_id"])
    shaped = one_per_email.select(
        "user_id", "first_name", "last_name", "email",
        F.sha2(F.col("email"), 256).alias("email_hash"),
        "phone", "age", "country",
        utc_date("created_at").alias("signup_date"),
        "_ingest_timestamp",
    )
    keyed = dense_keys(shaped, ["user_id"], "user_key")
    return keyed.select("user_id", "user_key", "first_name", "last_name", "email", "email_hash", "phone",
                        "age", "country", "signup_date", "_ingest_timestamp",
                        processing_time(now).alias("_silver_timestamp"))


def clean_users_constraints(users: DataFrame) -> DataFrame:
    """NOT NULL user_id and email, and UNIQUE email, as one report."""
    report = constraint_report(users, ["user_id", "email"], {})
    repeated = (users.where(F.col("email").isNotNull()).groupBy("email").count()
                .where(F.col("count") > 1)
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations"))
                .select(F.lit("email_unique").alias("constraint_name"), F.lit("unique").alias("kind"),
                        "violations"))
    return report.unionByName(repeated)


EVENT_REQUIRED = ("event_id", "user_id", "event_type", "model", "event_timestamp")


def event_checks() -> dict[str, Column]:
    """CHECK constraints of the silver events table (a NULL passes, as in SQL)."""
    return {
        "event_type_valid": is_valid_event_type("event_type"),
        "tokens_nonnegative": F.col("tokens_used") >= 0,
        "cost_nonnegative": F.col("cost_usd") >= 0,
        "latency_nonnegative": F.col("latency_ms") >= 0,
    }


def clean_events(events: DataFrame, users: DataFrame, source_table: str = STAGING_EVENTS_TABLE) -> DataFrame:
    """Staged events with every required field, plus the silver user key (NULL when none)."""
    required = events
    for c in EVENT_REQUIRED:
        required = required.where(F.col(c).isNotNull())
    keyed = lookup_key(required, users, [("user_id", "user_id")], "user_key")
    return keyed.select(
        "event_id", "user_id", "event_type", "model", "provider", "tokens_used", "cost_usd",
        "latency_ms", "event_timestamp", "event_date", "user_key", "tenant_id", "session_id",
        "_ingest_timestamp", "_silver_timestamp", F.lit(source_table).alias("_source_table"),
    )


def clean_events_constraints(events: DataFrame) -> DataFrame:
    not_null = ["event_id", "user_id", "event_type", "model", "event_timestamp", "event_date"]
    return constraint_report(events, not_null, event_checks())


def check_and_enforce(report: DataFrame) -> DataFrame:
    """Raise before any write when a constraint is violated; return the report."""
    enforce_constraints(report)
    return report


# Gold -------------------------------------------------------------------------------

def model_lookup(dims: DataFrame) -> DataFrame:
    """One model_key per model_id (the smallest when a model id has several providers)."""
    return bounded_broadcast(dims.groupBy("model_id").agg(F.min("model_key").alias("model_key")))


def with_model_key(events: DataFrame, dims: DataFrame, observation: str | Observation) -> DataFrame:
    """Inner lookup of model_key; events without a model row are counted, in the same
    pass, as the observed metric ``unmatched_events`` and left out."""
    looked = lookup_key(events, model_lookup(dims), [("model", "model_id")], "model_key")
    observed = looked.observe(observation, count_where(F.col("model_key").isNull()).alias("unmatched_events"))
    return observed.where(F.col("model_key").isNotNull())


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    joined = left.join(right, cond, "left")
    return joined.select(*[left[c] for c in left.columns],
                         *[right[c] for c in right.columns if c not in keys])


def fact_daily_usage(
    events: DataFrame,
    dims: DataFrame,
    by_user: bool = False,
    now: Column | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Daily usage fact per (date_key, model_key, tenant_id[, user_key]).

    new_users counts a group's users whose first event day across all of ``events``
    is this day; it is computed on distinct (group, user) rows joined to each user's
    first day, both far smaller than the events.
    """
    first_day = events.groupBy("user_id").agg(F.min("event_date").alias("__first_day"))
    matched = with_model_key(events, dims, observation or ("fact_daily_usage_unmatched" + ("_by_user" if by_user else "")))
    matched = matched.withColumn("date_key", date_key("event_date"))
    keys = ["date_key", "model_key", "tenant_id"] + (["user_key"] if by_user else [])
    lat = percentiles("latency_ms", [0.5, 0.95, 0.99])
    measures = matched.groupBy(*keys).agg(
        count_where(F.col("event_type") == "request").alias("total_requests"),
        F.sum("tokens_used").cast("long").alias("total_tokens"),
        F.sum("cost_usd").alias("__cost"),
        F.sum("latency_ms").alias("__lat_sum"),
        F.count("latency_ms").alias("__lat_n"),
        lat.alias("__lat"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    group_users = (matched.where(F.col("user_id").isNotNull())
                   .groupBy(*keys, "user_id").agg(F.min("event_date").alias("__day")))
    user_counts = (group_users.join(first_day, "user_id")
                   .groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("__users"),
                        count_where(F.col("__day") == F.col("__first_day")).alias("__new")))
    joined = _null_safe_join(measures, user_counts, keys)
    user_key = F.col("user_key") if by_user else F.lit(None).cast("long").alias("user_key")
    unique_users = F.coalesce(F.col("__users"), F.lit(0))
    new_users = F.coalesce(F.col("__new"), F.lit(0))
    return joined.select(
        "date_key", "model_key", user_key, "tenant_id",
        "total_requests",
        F.lit(None).cast("long").alias("total_tokens_input"),
        F.lit(None).cast("long").alias("total_tokens_output"),
        "total_tokens",
        F.col("__cost").cast("decimal(18,6)").alias("total_cost_usd"),
        exact_mean("__lat_sum", "__lat_n").alias("avg_latency_ms"),
        F.col("__lat")[0].cast("decimal(18,6)").alias("p50_latency_ms"),
        F.col("__lat")[1].cast("decimal(18,6)").alias("p95_latency_ms"),
        F.col("__lat")[2].cast("decimal(18,6)").alias("p99_latency_ms"),
        "max_latency_ms",
        unique_users.cast("int").alias("unique_users"),
        new_users.cast("int").alias("new_users"),
        (unique_users - new_users).cast("int").alias("returning_users"),
        processing_time(now).alias("_gold_timestamp"),
    )


def fact_sessions(events: DataFrame, now: Column | None = None, observation: Observation | None = None) -> DataFrame:
    """One row per (session_id, user_key); events without a user key are counted (observed
    metric ``unkeyed_events``) and left out."""
    in_session = events.where(F.col("session_id").isNotNull())
    observed = in_session.observe(observation or "fact_sessions_unkeyed",
                                  count_where(F.col("user_key").isNull()).alias("unkeyed_events"))
    sessions = (observed.where(F.col("user_key").isNotNull())
                .groupBy("session_id", "user_key")
                .agg(F.min("event_timestamp").alias("session_start"),
                     F.max("event_timestamp").alias("session_end"),
                     count_where(F.col("event_type") == "request").cast("int").alias("requests_in_session"),
                     F.sum("tokens_used").cast("long").alias("tokens_in_session"),
                     F.sum("cost_usd").cast("decimal(18,6)").alias("cost_in_session_usd"),
                     F.array_sort(F.collect_set("model")).alias("models_used"),
                     count_where(F.col("event_type") == "error").cast("int").alias("error_count")))
    span_micros = F.unix_micros("session_end") - F.unix_micros("session_start")
    shaped = sessions.select(
        "session_id", "user_key",
        date_key(utc_date("session_start")).alias("date_key"),
        "session_start", "session_end",
        F.round(span_micros.cast("decimal(38,0)") / F.lit(60_000_000).cast("decimal(10,0)"), 6)
        .cast("decimal(18,6)").alias("session_duration_minutes"),
        "requests_in_session", "tokens_in_session", "cost_in_session_usd", "models_used", "error_count",
    )
    keyed = dense_keys(shaped, ["session_id", "user_key"], "session_key")
    return keyed.withColumn("_gold_timestamp", processing_time(now))


def dim_user_360(users: DataFrame, events: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                 now: Column | None = None) -> DataFrame:
    """Gold user profile with lifetime and last-30-day measures and a churn risk heuristic."""
    as_of_col = F.lit(as_of)
    in_window = (F.col("event_date") >= F.date_sub(as_of_col, 30)) & (F.col("event_date") < as_of_col)
    is_request = F.col("event_type") == "request"
    activity = (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(count_where(is_request).alias("lifetime_requests"),
                     F.sum("tokens_used").cast("long").alias("lifetime_tokens"),
                     F.sum("cost_usd").cast("decimal(18,6)").alias("lifetime_cost_usd"),
                     F.max("event_date").alias("last_activity_date"),
                     count_where(is_request & in_window).alias("last_30d_requests"),
                     F.sum(F.when(in_window, F.col("cost_usd"))).cast("decimal(18,6)").alias("last_30d_cost_usd")))
    joined = users.join(activity, "user_id", "left")
    idle = F.datediff(as_of_col, F.col("last_activity_date"))
    risk = F.least(F.lit(1).cast("decimal(18,6)"),
                   F.round(idle.cast("decimal(38,0)") / F.lit(90).cast("decimal(10,0)"), 6).cast("decimal(18,6)"))
    return joined.select(
        "user_key", "user_id", "email", "first_name", "last_name", "country", "signup_date",
        F.datediff(as_of_col, F.col("signup_date")).alias("days_since_signup"),
        F.coalesce("lifetime_requests", F.lit(0)).cast("long").alias("lifetime_requests"),
        "lifetime_tokens", "lifetime_cost_usd", "last_activity_date",
        idle.alias("days_since_last_activity"),
        F.coalesce("last_30d_requests", F.lit(0)).cast("int").alias("last_30d_requests"),
        "last_30d_cost_usd",
        band_recency(idle).alias("user_segment"),
        band_spend("lifetime_cost_usd").alias("user_tier"),
        F.when(F.col("last_activity_date").isNull(), F.lit(1).cast("decimal(18,6)"))
        .otherwise(risk).alias("risk_score"),
        processing_time(now).alias("_gold_timestamp"),
    )


def agg_hourly_metrics(events: DataFrame, dims: DataFrame, now: Column | None = None,
                       observation: Observation | None = None) -> DataFrame:
    """Hourly gold metrics per model key; events without a model row are counted and left out."""
    matched = with_model_key(events, dims, observation or "agg_hourly_metrics_unmatched")
    keyed = matched.withColumn("hour_key", hour_key("event_timestamp"))
    out = keyed.groupBy("hour_key", "model_key").agg(
        count_where(F.col("event_type") == "request").alias("total_requests"),
        F.sum("tokens_used").cast("long").alias("total_tokens"),
        F.sum("cost_usd").cast("decimal(18,6)").alias("total_cost_usd"),
        F.sum("latency_ms").alias("__lat_sum"),
        F.count("latency_ms").alias("__lat_n"),
        percentiles("latency_ms", [0.95]).alias("__lat"),
        F.count_distinct("user_id").cast("int").alias("unique_users"),
        count_where(F.col("event_type") == "error").alias("__errors"),
        F.count(F.lit(1)).alias("__events"),
    )
    return out.select(
        "hour_key",
        (F.col("hour_key") / 100).cast("int").alias("date_key"),
        "model_key", "total_requests", "total_tokens", "total_cost_usd",
        exact_mean("__lat_sum", "__lat_n").alias("avg_latency_ms"),
        F.col("__lat")[0].cast("decimal(18,6)").alias("p95_latency_ms"),
        "unique_users",
        exact_mean("__errors", "__events").alias("error_rate"),
        processing_time(now).alias("_gold_timestamp"),
    )


def fact_key_lookup(events: DataFrame, users_dim: DataFrame, models_dim: DataFrame) -> DataFrame:
    """Replace natural keys with dimension keys; unmatched or NULL keys give NULL."""
    with_user = lookup_key(events, users_dim, [("user_id", "user_id")], "user_key")
    with_model = lookup_key(with_user, bounded_broadcast(models_dim.select("model_key", "model", "provider")),
                            [("model", "model"), ("provider", "provider")], "model_key")
    return with_model.select("event_id", "user_key", "model_key", "event_type", "event_timestamp",
                             "event_date", "tokens_used", "cost_usd", "latency_ms")


def surrogate_keys(events: DataFrame) -> DataFrame:
    """Dense user_key for every distinct user_id (NULL included) in natural order."""
    return dense_keys(events.select("user_id").distinct(), ["user_id"], "user_key")


# Jobs over the landed tables -------------------------------------------------------

def silver_inputs(spark: SparkSession, source_dir: str, pin: bool = False) -> tuple[DataFrame, DataFrame]:
    """(clean_users, clean_events) built from the landed tables.

    With ``pin`` the silver events are materialised once with a reliable checkpoint
    (as the pipeline's silver table would be), so a fact that reads them in several
    branches does not repeat the deduplication shuffle for each.
    """
    from strata.session import shared_dir

    users = clean_users(stg_users(read_landed(spark, source_dir, "user_records")))
    events = clean_events(stg_events(read_landed(spark, source_dir, "api_events")), users)
    if pin:
        shared_dir(spark)
        events = events.checkpoint(eager=True)
    return users, events


def run_dim_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_models(read_landed(spark, source_dir, "model_catalog"))


def run_clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_users(stg_users(read_landed(spark, source_dir, "user_records")))


def run_clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_inputs(spark, source_dir)[1]


def run_fact_daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    _, events = silver_inputs(spark, source_dir, pin=True)
    return fact_daily_usage(events, run_dim_models(spark, source_dir))


def run_fact_daily_usage_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    _, events = silver_inputs(spark, source_dir, pin=True)
    return fact_daily_usage(events, run_dim_models(spark, source_dir), by_user=True)


def run_fact_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_sessions(silver_inputs(spark, source_dir)[1])


def run_dim_user_360(spark: SparkSession, source_dir: str) -> DataFrame:
    users, events = silver_inputs(spark, source_dir)
    return dim_user_360(users, events)


def run_agg_hourly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    _, events = silver_inputs(spark, source_dir)
    return agg_hourly_metrics(events, run_dim_models(spark, source_dir))


def run_fact_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    from strata.plans.marts import build_dimension, dim_users

    staged = stg_events(read_landed(spark, source_dir, "api_events"))
    users = stg_users(read_landed(spark, source_dir, "user_records"))
    users_dim = dim_users(users, staged)
    models_dim = build_dimension(staged, "model", ["model"], ["provider"])
    return fact_key_lookup(staged, users_dim, models_dim)


def run_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return surrogate_keys(read_landed(spark, source_dir, "api_events"))


def dim_date(days: DataFrame, fiscal_start_month: int = 1) -> DataFrame:
    """Calendar dimension for a DataFrame of DATE values in column ``date_value``.

    Sunday is day 1; weeks are ISO weeks; the fiscal quarter is ``FYyyyy-Qn``, named
    for the calendar year the fiscal year ends in.
    """
    d = F.col("date_value")
    fiscal_index = F.pmod(F.month(d) - fiscal_start_month, F.lit(12))
    fiscal_year = F.year(d) + F.when((F.lit(fiscal_start_month) > 1) & (F.month(d) >= fiscal_start_month), 1).otherwise(0)
    return days.select(
        date_key(d).alias("date_key"), d.alias("date_value"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        F.format_string("FY%d-Q%d", fiscal_year, (F.floor(fiscal_index / 3) + 1).cast("int")).alias("fiscal_quarter"),
    )


def event_day_span(events: DataFrame) -> DataFrame:
    """Every day from the first to the last event date (one row per day)."""
    bounds = events.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_value"))


def run_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    events = read_landed(spark, source_dir, "api_events").select(utc_date("event_timestamp").alias("event_date"))
    return dim_date(event_day_span(events))
