"""Invoice state, revenue per period and usage-versus-billing reconciliation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import BILLING_CLEANING_RULES, apply_rules
from strata.operators.dedup import latest_per_key
from strata.plans.staging import stg_events
from strata.sources.landed import read_landed

# Months compared by the reconciliation when none are given (first days).
DEFAULT_MONTHS = (dt.date(2025, 3, 1), dt.date(2025, 4, 1))
BILLED_STATUSES = ("paid", "refunded")


def latest_billing_status(billing: DataFrame) -> DataFrame:
    """Most recently ingested row per billing_id; all columns unchanged."""
    return latest_per_key(billing, ["billing_id"], ["_ingest_timestamp"])


def normalised_invoices(invoices: DataFrame) -> DataFrame:
    return (invoices.withColumn("currency", F.upper(F.trim("currency")))
            .withColumn("status", F.lower(F.trim("status"))))


def billing_period_revenue(current: DataFrame) -> DataFrame:
    """Invoices, total amount and paying users per period start, currency and status."""
    return (normalised_invoices(current)
            .groupBy("billing_period_start", "currency", "status")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("amount").cast("decimal(28,6)").alias("total_amount"),
                 F.count_distinct("user_id").alias("users")))


def usage_billing_reconciliation(
    events: DataFrame,
    current: DataFrame,
    months: Sequence[dt.date] = DEFAULT_MONTHS,
    currency: str = "USD",
) -> DataFrame:
    """Metered cost versus billed amount per user and month (full outer on both sides).

    Both sides are aggregated to (user_id, month) before the join, so the join input
    is bounded by users x months whatever the event volume.
    """
    month_values = [F.lit(m) for m in months]
    usage = (events.where(F.col("user_id").isNotNull())
             .withColumn("billing_month", F.trunc("event_date", "month"))
             .where(F.col("billing_month").isin(*month_values))
             .groupBy("user_id", "billing_month")
             .agg(F.sum("cost_usd").cast("decimal(28,6)").alias("usage_cost_usd")))
    billed = (normalised_invoices(current)
              .where(F.col("user_id").isNotNull() & F.col("status").isin(*BILLED_STATUSES) & (F.col("currency") == currency))
              .withColumn("billing_month", F.trunc("billing_period_start", "month"))
              .where(F.col("billing_month").isin(*month_values))
              .groupBy("user_id", "billing_month")
              .agg(F.sum("amount").cast("decimal(28,6)").alias("billed_usd")))
    joined = usage.join(billed, ["user_id", "billing_month"], "full_outer")
    return joined.select(
        "user_id", "billing_month", "usage_cost_usd", "billed_usd",
        (F.col("billed_usd") - F.col("usage_cost_usd")).cast("decimal(29,6)").alias("difference_usd"),
    )


def clean_invoices(billing: DataFrame) -> DataFrame:
    """Invoice rows through the billing rule list (see ``BILLING_CLEANING_RULES``)."""
    return apply_rules(billing, BILLING_CLEANING_RULES)


def run_latest_billing_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_billing_status(read_landed(spark, source_dir, "billing_records"))


def run_billing_period_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing_period_revenue(run_latest_billing_status(spark, source_dir))


def run_usage_billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    events = stg_events(read_landed(spark, source_dir, "api_events"))
    return usage_billing_reconciliation(events, run_latest_billing_status(spark, source_dir))


def run_clean_rules_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_invoices(read_landed(spark, source_dir, "billing_records"))
