"""Dense surrogate keys without a single-partition window.

``row_number() over (order by k)`` with no partition clause moves every row into one
task. Instead the rows are range-partitioned on the key, sorted inside each range,
and pinned with a reliable checkpoint so that every later pass sees the same range
boundaries. Each range then counts its rows; a running sum over those counts (one
row per range, so its size is bounded by the partition count) gives each range its
starting offset, and a row's key is its offset plus its position in the range.

The input is usually an aggregate over far larger data (a dimension built from all
events), so it is pinned once with a reliable checkpoint first: the count, the range
sampling and the numbering then read the pinned rows instead of recomputing it. An
input whose count is at most ``SINGLE_TASK_ROWS`` is numbered by one ordered window:
one task sorts it, which costs less than the extra jobs of the ranged path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33

# Largest input numbered in a single task (checked with a count before choosing).
SINGLE_TASK_ROWS = 1_000_000


def dense_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    key_name: str,
    num_partitions: int | None = None,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Number the rows 1..N in ascending ``order_cols`` (NULLs first), key column first.

    The ordering columns should identify a row; rows that tie on all of them get
    distinct keys in an arbitrary order. Strings compare by UTF-8 bytes.
    """
    spark = df.sparkSession
    shared_dir(spark)
    columns = df.columns
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    rows = df.checkpoint(eager=True)
    if single_task_rows > 0 and rows.count() <= single_task_rows:
        key = F.row_number().over(Window.orderBy(*ordering)).cast("long").alias(key_name)
        return rows.select(key, *[F.col(c) for c in columns])
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = (rows.repartitionByRange(num_partitions, *ordering)
              .sortWithinPartitions(*ordering)
              .checkpoint(eager=True))
    located = (pinned
               .withColumn("__strata_part", F.spark_partition_id())
               .withColumn("__strata_pos",
                           F.monotonically_increasing_id()
                           - F.shiftleft(F.col("__strata_part").cast("long"), _PARTITION_BITS)))
    running = Window.orderBy("__strata_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (located.groupBy("__strata_part").agg(F.count(F.lit(1)).alias("__strata_rows"))
               .withColumn("__strata_offset", F.coalesce(F.sum("__strata_rows").over(running), F.lit(0)))
               .select("__strata_part", "__strata_offset"))
    keyed = located.join(F.broadcast(offsets), "__strata_part")
    key = (F.col("__strata_offset") + F.col("__strata_pos") + 1).cast("long").alias(key_name)
    return keyed.select(key, *[F.col(c) for c in columns])
