"""User profiles as dated versions.

Two tables are kept. ``<name>_changes`` holds one cleaned row for each user and version time,
also those that changed nothing: an export that arrives late may put another profile between
two equal ones. ``<name>`` holds the periods that follow from it. Both are cut into buckets of
users, and an export touches only the buckets in which it brings something new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.plans.staging import normalise_users
from strata.session import shared_dir
from strata.sinks.catalog import named_table_exists, replace_partitions, write_named

PROFILE = ("first_name", "last_name", "email", "phone", "age", "country")
BUCKETS = 64
HISTORY_COLUMNS = ("user_id", "version", *PROFILE, "valid_from", "valid_to", "is_current")


def latest_changes(rows: DataFrame) -> DataFrame:
    """One row for each user and version time: the one that arrived last."""
    greatest = [F.col(c).desc_nulls_last() for c in PROFILE]
    return latest_per_key(rows, ["user_id", "valid_from"], ["_ingest_timestamp", *greatest])


def user_changes(raw_users: DataFrame) -> DataFrame:
    """Cleaned profiles with the time from which they hold; rows without a user are left out."""
    cleaned = normalise_users(raw_users.where("user_id IS NOT NULL"))
    return latest_changes(cleaned.select("user_id", *PROFILE, F.coalesce("updated_at", "created_at").alias("valid_from"),
                                         "_ingest_timestamp", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int").alias("bucket")))


def user_periods(changes: DataFrame) -> DataFrame:
    """Numbered versions without gaps or overlaps; a profile equal to the one before it is no version."""
    order = Window.partitionBy("user_id").orderBy(F.col("valid_from").asc_nulls_first())
    profile = F.struct(*PROFILE)
    numbered = changes.withColumn("place", F.row_number().over(order)).withColumn("earlier", F.lag(profile).over(order))
    versions = numbered.where((F.col("place") == 1) | ~profile.eqNullSafe(F.col("earlier")))
    return versions.select(
        "user_id", F.row_number().over(order).alias("version"), *PROFILE, "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), F.lead(F.lit(1)).over(order).isNull().alias("is_current"), "bucket")


def merge_user_history(raw_users: DataFrame, name: str) -> int:
    """Merge an export into the history table ``name``; return how many buckets were written.

    The result is the same as from all exports at once, in any order. A repeated export writes nothing.
    """
    spark = raw_users.sparkSession
    shared_dir(spark)
    incoming = user_changes(raw_users).checkpoint(eager=True)
    log = f"{name}_changes"
    if not named_table_exists(spark, log):
        write_named(incoming, log, partition_by=["bucket"])
    else:
        stored = spark.table(log)
        new = incoming.select(stored.columns).exceptAll(stored.join(incoming.select("bucket").distinct(), "bucket", "left_semi")
                                                        .select(stored.columns))
        new = new.checkpoint(eager=True)
        buckets = new.select("bucket").distinct()
        merged = latest_changes(stored.join(buckets, "bucket", "left_semi").select(stored.columns).union(new)).checkpoint(eager=True)
        # An older delivery of a known version is new to the table, but changes nothing.
        changed = merged.exceptAll(stored.select(merged.columns)).select("bucket").distinct().checkpoint(eager=True)
        if changed.isEmpty() and named_table_exists(spark, name):
            return 0
        replace_partitions(merged, log, "bucket", changed)
        if named_table_exists(spark, name):
            replace_partitions(user_periods(spark.table(log)), name, "bucket", changed)
            return changed.count()
    write_named(user_periods(spark.table(log)), name, partition_by=["bucket"])
    return spark.table(name).select("bucket").distinct().count()


def profile_on(history: DataFrame, day: str) -> DataFrame:
    """Each user's profile at the start of a day, such as ``2025-04-01``."""
    at = F.lit(f"{day} 00:00:00+00:00").cast("timestamp")
    began, ended = F.col("valid_from").isNull() | (F.col("valid_from") <= at), F.col("valid_to") <= at
    return history.where(began & ~F.coalesce(ended, F.lit(False)))


def read_history(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(*HISTORY_COLUMNS)
