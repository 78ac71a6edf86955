"""Hourly usage summaries, from which days, weeks and months follow without the events.

Counts add up, but distinct users and percentiles don't. So each hour keeps its users as
bitmaps over numbers that never change, and its latencies as a quantile sketch; both merge.
Three named tables belong together: ``<name>_hours``, ``<name>_active`` and ``<name>_users``.
One job at a time may write them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_hour
from strata.operators.keys import dense_keys
from strata.plans.restatement import latest_events
from strata.session import shared_dir
from strata.sinks.catalog import named_table_exists, replace_partitions, write_named

#: What a sketch keeps. Up to so many latencies it is exact; beyond, ranks are wrong by about 0.1 % of the rows.
SKETCH_SIZE = 4096

HOUR = ["event_date", "hour"]
GROUP = ["level", "name"]


def by_level(rows: DataFrame) -> DataFrame:
    """Each row once for everything, once for its tenant and once for its model."""
    def group(level: str, name: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), name.cast("string").alias("name"))

    groups = F.array(group("all", F.lit(None)), group("tenant", F.col("tenant_id")), group("model", F.col("model")))
    return rows.select("*", F.inline(groups)).drop("tenant_id", "model")


def events_by_hour(raw_events: DataFrame) -> DataFrame:
    """The latest valid delivery of each event that has a time, with a hash of what the summaries use."""
    used = ["user_id", "tenant_id", "model", "latency_ms"]
    content = F.xxhash64(*used, *[F.col(c).isNull() for c in used]).cast("decimal(38,0)")
    return (latest_events(raw_events.drop("payload", "_source_file", "_ingestion_batch_id"))
            .where(F.col("event_timestamp").isNotNull())
            .select("event_date", utc_hour("event_timestamp").alias("hour"), *used, content.alias("content")))


def number_users(users: DataFrame, name: str) -> DataFrame:
    """The table ``name`` of users and their numbers from 1, after new ones got the next numbers."""
    spark = users.sparkSession
    new, last = users.select("user_id").distinct(), 0
    if named_table_exists(spark, name):
        known = spark.table(name)
        new = new.join(known.select("user_id"), "user_id", "left_anti")
        last = known.agg(F.max("number")).first()[0] or 0
    numbered = dense_keys(new, ["user_id"], "number").select("user_id", (F.col("number") + last).alias("number"))
    write_named(numbered, name, mode="append")
    return spark.table(name)


def summarise_hours(events: DataFrame) -> DataFrame:
    """Events and a latency sketch for each hour, in all and for each tenant and model."""
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in (("events", "long"), ("content", "decimal(38,0)"))]
    smallest = (events.groupBy(*HOUR, "tenant_id", "model")
                .agg(F.count(F.lit(1)).alias("events"), F.sum("content").alias("content"),
                     F.kll_sketch_agg_bigint(F.col("latency_ms").cast("long"), SKETCH_SIZE).alias("latency")))
    return by_level(smallest).groupBy(*HOUR, *GROUP).agg(*sums, F.kll_merge_agg_bigint("latency", SKETCH_SIZE).alias("latency"))


def active_users(events: DataFrame, numbers: DataFrame) -> DataFrame:
    """Bitmaps of each hour's users, one for each ``bucket`` of user numbers in which somebody was active."""
    seen = events.select(*HOUR, "tenant_id", "model", "user_id").distinct().join(numbers, "user_id").drop("user_id")
    return (by_level(seen).groupBy(*HOUR, *GROUP, F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")))


def refresh_rollups(raw_events: DataFrame, name: str) -> DataFrame:
    """Bring the summaries up to date with all events, and return the hours that changed.

    Only those hours are summarised again; the stored summaries of other hours stay, and days
    without a change aren't written. The summaries of users are written first: a run that stops
    in between leaves the hours as changed for the next one.
    """
    spark, tables = raw_events.sparkSession, [f"{name}_active", f"{name}_hours"]
    shared_dir(spark)
    events = events_by_hour(raw_events).checkpoint(eager=True)
    state = [*HOUR, "events", "content"]
    now = events.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("events"), F.sum("content").cast("decimal(38,0)").alias("content"))
    stored = named_table_exists(spark, tables[1])
    before = spark.table(tables[1]).where("level = 'all'").select(state) if stored else now.limit(0)
    changed = now.subtract(before).union(before.subtract(now)).select(HOUR).distinct().checkpoint(eager=True)
    if changed.isEmpty():
        return changed
    redone = events.join(changed, HOUR, "left_semi")
    numbers = number_users(redone, f"{name}_users")
    for table, rows in zip(tables, [active_users(redone, numbers), summarise_hours(redone)], strict=True):
        if not named_table_exists(spark, table):
            write_named(rows, table, partition_by=["event_date"])
            continue
        days = changed.select("event_date").distinct()
        others = spark.table(table).join(days, "event_date", "left_semi").join(changed, HOUR, "left_anti")
        replace_partitions(rows.unionByName(others), table, "event_date", days)
    return changed


def usage_by_period(spark: SparkSession, name: str) -> DataFrame:
    """Events, distinct users and latency percentiles for each UTC day, week from Monday and month.

    ``level`` says whether a row is for all events, a tenant or a model, and ``name`` for which one;
    NULL is a tenant or model too. Everything comes from the stored summaries.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in (
        ("day", F.col("event_date")), ("week", F.trunc("event_date", "week")), ("month", F.trunc("event_date", "month")))])
    key = ["period", "period_start", *GROUP]
    usage = (spark.table(f"{name}_hours").select("*", F.inline(periods)).groupBy(*key)
             .agg(F.sum("events").alias("events"), F.kll_merge_agg_bigint("latency", SKETCH_SIZE).alias("latency")))
    users = (spark.table(f"{name}_active").select("*", F.inline(periods)).groupBy(*key, "bucket")
             .agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n")).groupBy(*key).agg(F.sum("n").alias("active_users")))
    same = [usage[c].eqNullSafe(users[c]) for c in key]
    quantiles = [F.kll_sketch_get_quantile_bigint("latency", F.lit(q / 100)).cast("int").alias(f"p{q}_latency_ms") for q in (50, 95)]
    return (usage.join(users, same[0] & same[1] & same[2] & same[3])
            .select(*[usage[c] for c in key], "events", "active_users", *quantiles))
