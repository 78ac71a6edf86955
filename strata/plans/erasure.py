"""Removal of users who asked to be forgotten from stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sinks.catalog import partition_columns, replace_partitions, replace_rows

REPORT = "table_name string, rows_removed bigint, rows_left bigint, users_removed bigint"


def erase_users(requested: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Remove the rows of the ``requested`` users from named tables, and report on each table.

    A row goes if its ``user_id`` equals a requested one exactly. All others stay as they were, also
    those without a user. Only partitions that hold such rows are written again, and their old files
    are deleted. A second run removes nothing. Tables have one partition column or none. A stream may
    write one of them through ``start_named``, and can go on afterwards; stop it while this runs.
    Copies elsewhere, such as checkpoints of other jobs, aren't looked for.
    """
    spark = requested.sparkSession
    users = requested.select("user_id").where(F.col("user_id").isNotNull()).distinct().checkpoint(eager=True)
    report = []
    for name in tables:
        rows = spark.table(name)
        gone = rows.join(users, "user_id", "left_semi")
        removed, people = gone.agg(F.count(F.lit(1)), F.count_distinct("user_id")).first()
        if removed:
            left, partitions = rows.join(users, "user_id", "left_anti"), partition_columns(spark, name)
            if partitions:
                replace_partitions(left, name, partitions[0], gone.select(partitions[0]).distinct().checkpoint(eager=True))
            else:
                replace_rows(left, name)
        report.append((name, removed, spark.table(name).count(), people))
    return spark.createDataFrame(report, REPORT)
