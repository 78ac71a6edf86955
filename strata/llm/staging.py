"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import run_folder


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new table in the shared folder and return that table.

    Later steps read the table instead of computing its rows again, and a lost
    executor costs only the tasks that it was running.
    """
    spark = rows.sparkSession
    path = run_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
