"""Upsert (merge by key) for Parquet tables without a transaction log.

The target is partitioned by a hash bucket of the key. A batch only rewrites the
buckets its keys fall in: the target's rows in those buckets are read (dynamic
partition pruning on the bucket column), unioned with the batch, reduced to one row
per key, pinned with a checkpoint and written back with dynamic partition overwrite.
Buckets the batch does not touch are neither read nor rewritten. One writer per
table at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.session import shared_dir
from strata.sinks.tables import ExclusiveWriter, WriteResult, read_table, refuse_streamed, table_exists, write_table

#: Start of the bucket column's name; the number of buckets follows, so a table tells how it was cut.
BUCKET_COLUMN = "_key_bucket_"
DEFAULT_BUCKETS = 64


def bucket_column(table: DataFrame) -> str:
    """The bucket column of a merged table."""
    found = [c for c in table.columns if c.startswith(BUCKET_COLUMN)]
    if len(found) != 1:
        raise ValueError("the table was not written by upserts")
    return found[0]


def key_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert(
    batch: DataFrame,
    path: str,
    key: str,
    order_by: Sequence[Column],
    tie_break: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> WriteResult:
    """Merge ``batch`` into the table at ``path``: per key keep the row ranked first.

    On a full tie between the stored row and a batch row the stored row stays, so
    applying the same batch again changes nothing. A table keeps its number of ``buckets``;
    another number is refused.
    """
    spark = batch.sparkSession
    shared_dir(spark)
    with ExclusiveWriter(spark, path):
        return _merge(spark, batch, path, key, order_by, tie_break, buckets)


def _merge(spark, batch, path, key, order_by, tie_break, buckets) -> WriteResult:
    bucket = f"{BUCKET_COLUMN}{buckets}"
    incoming = batch.withColumn(bucket, key_bucket(key, buckets)).withColumn("__stored", F.lit(0))
    if table_exists(spark, path):
        refuse_streamed(spark, path)
        stored = read_table(spark, path)
        if bucket_column(stored) != bucket:
            raise ValueError(f"{path} is cut by {bucket_column(stored)}, not into {buckets} buckets")
        touched = incoming.select(bucket).distinct()
        affected = stored.join(touched, bucket, "left_semi").withColumn("__stored", F.lit(1))
        candidates = affected.unionByName(incoming)
    else:
        candidates = incoming
    ranking = list(order_by) + [F.col("__stored").desc()]
    merged = latest_per_key(candidates, [key], ranking, tie_break=tie_break).drop("__stored")
    pinned = merged.checkpoint(eager=True)
    return write_table(pinned, path, mode="overwrite", partition_by=[bucket], dynamic_overwrite=True)


def read_upserted(spark, path: str) -> DataFrame:
    """The merged table without its bucket column."""
    table = read_table(spark, path)
    return table.drop(bucket_column(table))
