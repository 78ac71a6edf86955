"""Published daily usage, kept right as late and corrected events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators.dedup import latest_per_key
from strata.plans.staging import valid_event
from strata.session import shared_dir
from strata.sinks.catalog import named_table_exists, replace_partitions, write_named

KEYS = ("event_date", "tenant_id")
FIGURES = {"events": "long", "tokens": "long", "cost_usd": "decimal(28,6)"}


def latest_events(raw_events: DataFrame) -> DataFrame:
    """The latest delivery of each event id, if it is valid, with all columns and ``event_date``.

    Of deliveries that came at the same instant, the greatest row stays, column by column.
    """
    greatest = [F.col(c).desc_nulls_last() for c in raw_events.columns]
    latest = latest_per_key(raw_events, ["event_id"], ["_ingest_timestamp", *greatest])
    return latest.where(valid_event()).withColumn("event_date", utc_date("event_timestamp"))


def daily_tenant_usage(raw_events: DataFrame) -> DataFrame:
    """Events, tokens and cost for each day and tenant, NULL being a value of both."""
    needed = raw_events.drop("payload", "_source_file", "_ingestion_batch_id")
    return (latest_events(needed).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("events"), F.sum("tokens_used").cast("long").alias("tokens"),
                 F.sum("cost_usd").cast("decimal(28,6)").alias("cost_usd")))


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and tenants whose figures differ, with both states; a missing state counts as 0."""
    def state(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEYS, *[
            (F.col(c) if name == side else F.lit(0)).cast(kind).alias(f"{c}_{side}")
            for c, kind in FIGURES.items() for side in ("before", "after")])

    columns = [f"{c}_{side}" for c in FIGURES for side in ("before", "after")]
    types = [kind for kind in FIGURES.values() for _ in range(2)]
    both = (state(before, "before").unionByName(state(after, "after")).groupBy(*KEYS)
            .agg(*[F.sum(c).cast(kind).alias(c) for c, kind in zip(columns, types, strict=True)]))
    differs = [F.col(f"{c}_before") != F.col(f"{c}_after") for c in FIGURES]
    return both.where(differs[0] | differs[1] | differs[2])


def restate_daily_usage(raw_events: DataFrame, name: str) -> DataFrame:
    """Bring the table ``name`` up to date with all events, and return what changed.

    Only days with changed figures are written again; with nothing new, none is.
    """
    spark = raw_events.sparkSession
    shared_dir(spark)
    figures = daily_tenant_usage(raw_events).checkpoint(eager=True)
    published = spark.table(name) if named_table_exists(spark, name) else figures.limit(0)
    changes = changed_figures(published, figures).checkpoint(eager=True)
    if not named_table_exists(spark, name):
        write_named(figures, name, partition_by=["event_date"])
    elif not changes.isEmpty():
        replace_partitions(figures, name, "event_date", changes.select("event_date").distinct())
    return changes
