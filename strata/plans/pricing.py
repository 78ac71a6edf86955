"""Reported event costs against the catalog price that was valid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.restatement import latest_events
from strata.sources.landed import read_landed
from strata.streaming.kafka import json_object

TOKENS_DDL = "usage STRUCT<prompt_tokens: INT, completion_tokens: INT>"


def price_lists(catalog: DataFrame) -> DataFrame:
    """One row for each model and provider with all its prices, earliest first.

    A price without a date is the earliest. Of prices with equal dates, the greatest comes last.
    """
    price = F.struct("updated_at", "input_cost_per_1k", "output_cost_per_1k")
    return (catalog.groupBy(F.col("model_id").alias("model"), "provider")
            .agg(F.sort_array(F.collect_list(price)).alias("prices")))


def audit_prices(raw_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reported and expected cost for each day, model and provider.

    Each event meets its model's list of prices once and takes the last one that isn't later than the
    event. Events without token counts, a time or a full price are counted as unpriced.
    """
    usage = json_object(F.col("payload"), TOKENS_DDL)["usage"]
    events = latest_events(raw_events).select("event_date", "event_timestamp", "model", "provider", "cost_usd", usage.alias("usage"))
    at = F.col("event_timestamp")
    known = F.filter("prices", lambda p: p["updated_at"].isNull() | (p["updated_at"] <= at))
    price = F.when(at.isNotNull(), F.try_element_at(known, F.lit(-1)))
    priced = events.join(price_lists(catalog), ["model", "provider"], "left").withColumn("price", price)
    # In thousandths, so that no digit is lost before the sum.
    cost = (F.col("usage.prompt_tokens").cast("decimal(10,0)") * F.col("price.input_cost_per_1k")
            + F.col("usage.completion_tokens").cast("decimal(10,0)") * F.col("price.output_cost_per_1k"))
    sums = (priced.withColumn("cost", cost).groupBy("event_date", "model", "provider")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("cost").isNull()).alias("unpriced_events"),
                 F.sum(F.when(F.col("cost").isNotNull(), F.col("cost_usd"))).cast("decimal(28,6)").alias("reported_usd"),
                 F.sum("cost").cast("decimal(30,8)").alias("cost")))
    expected = F.round(F.col("cost") * F.expr("0.001BD"), 6).cast("decimal(28,6)")
    return (sums.withColumn("expected_usd", expected).drop("cost")
            .withColumn("difference_usd", (F.col("reported_usd") - F.col("expected_usd")).cast("decimal(29,6)")))


def run_usage_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_prices(read_landed(spark, source_dir, "api_events"), read_landed(spark, source_dir, "model_catalog"))
