"""Sharding of a corpus into parts of near-equal size that keep equal texts together.

The groups of equal texts form a fixed order, that of their digests, and each shard
takes a run of it. The shards are as even as that order allows: a binary search finds
the smallest capacity for which filling the shards one after another, each up to the
last group that fits, places everything.

The search needs the running total at each possible cut. Those totals stay in Spark;
the search gets the last one in each of a bounded number of equal steps. That fixes the
capacity to within one step, and each further pass looks in finer steps at the narrow
ranges where the cuts can still lie, until it can take every total in them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.sources.landed import read_landed

SHARDS = 16
STEPS = 100_000


def in_order(docs: DataFrame) -> DataFrame:
    """The documents in the order of their texts' digests, with running totals.

    Adds ``position`` (from 0) and ``upto`` (bytes of all rows so far, this one included).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = staged(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "sizes")
    # With the id in the key, the ranges split even a group that holds most of the rows.
    ranges = staged(measured.repartitionByRange("digest", "doc_id").withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranges.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
              .select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("rows", "bytes")]))
    within = Window.partitionBy("part").orderBy("digest", "doc_id", "text_crc32")
    return (ranges.withColumn("row", F.row_number().over(within))
            .withColumn("sum", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(F.broadcast(totals), "part")
            .select("doc_id", "size", "text_crc32", "digest",
                    (F.col("rows_before") + F.col("row") - 1).alias("position"),
                    (F.col("bytes_before") + F.col("sum")).alias("upto")))


def fill(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where each shard ends if it takes all that fits; it stops where a group fits no more."""
    cuts, at = [], 0
    for _ in range(shards):
        reach = int(np.searchsorted(ends, at + capacity, "right")) - 1
        if reach < 0 or ends[reach] <= at:
            break
        at = int(ends[reach])
        cuts.append(at)
    return cuts


def smallest_capacity(ends: np.ndarray, shards: int, low: int, high: int) -> int:
    """The smallest capacity in the range for which ``shards`` shards reach the last end."""
    while low < high:
        middle = (low + high) // 2
        if (fill(ends, middle, shards) or [0])[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def choose_cuts(ends: DataFrame, total: int, shards: int, steps: int = STEPS) -> list[int]:
    """The shards' ends for the smallest capacity; ``ends`` has the groups' ends as ``end``."""
    low, high, spans, step = -(-total // shards), total, [(0, total)], total
    while True:
        near = ends.filter(" or ".join(f"end between {a} and {b}" for a, b in spans))
        step = 1 if near.count() <= steps else max(1, min(sum(b - a for a, b in spans) // steps, step // 2))
        last = near.groupBy(F.expr(f"end div {step}")).agg(F.max("end").alias("end")).select("end")
        known = np.sort(np.array([r.end for r in last.collect()], np.int64))
        high = smallest_capacity(known, shards, low, high)
        if step == 1:
            return fill(known, high, shards)
        # Ends that were passed over lie less than a step before a known one.
        low, spans, first, latest = max(low, high - step), [], 0, 0
        for _ in range(shards):
            reach = np.searchsorted(known, first + low, "right") - 1
            first = int(known[reach]) if reach >= 0 and known[reach] > first else first
            latest = min(latest + high, total)
            after = int(np.searchsorted(known, latest, "left"))
            latest = min(latest, int(known[min(after, len(known) - 1)]))
            spans.append((first, latest))


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal the documents to shards 0 to ``shards - 1``, equal texts to the same one.

    Adds to ``doc_id``: ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (the place in the shard, from 0 without gaps). A null text is
    an empty one. Repeated rows are placed as often as they occur. A group of equal texts
    that is larger than an even share makes its shard that much larger.
    """
    rows = staged(in_order(docs), "in-order")
    total = rows.agg(F.max("upto")).first()[0] or 0
    ends = rows.groupBy("digest").agg(F.max("upto").alias("end"))
    cuts = choose_cuts(staged(ends.select("end"), "ends"), total, shards) if total else []
    shard = sum((F.col("upto") > F.lit(cut)).cast("int") for cut in cuts[:-1]) if len(cuts) > 1 else F.lit(0)
    placed = rows.withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # a row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))


def run_sharding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard the whole ``documents`` table by bytes."""
    return shard_by_bytes(read_landed(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
