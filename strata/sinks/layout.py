"""Table layout jobs: compaction, Z-ordering, range clustering and statistics.

A rewrite first pins the current rows with a reliable checkpoint (in the shared
checkpoint folder), so the overwrite never reads the files it replaces. Rewrites are
not atomic: run one writer per table. Folders written by streaming queries keep their
own file log and are refused, as are tables whose new files a stream reads.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.operators.keys import dense_keys
from strata.session import shared_dir
from strata.sinks.tables import ExclusiveWriter, WriteResult, read_table, refuse_streamed, write_table

log = logging.getLogger(__name__)

Z_BITS = 16  # bits per column in the interleaved Z-value; fewer where all would not fit into a long


def _pinned(spark: SparkSession, path: str) -> DataFrame:
    refuse_streamed(spark, path)
    shared_dir(spark)
    return read_table(spark, path).checkpoint(eager=True)


def count_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Data files per partition folder (relative folder name; '' for the root)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    counts: dict[str, int] = {}
    it = fs.listFiles(root, True)
    prefix = fs.makeQualified(root).toString().rstrip("/")
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(".parquet"):
            continue
        folder = status.getPath().getParent().toString()[len(prefix):].strip("/")
        counts[folder] = counts.get(folder, 0) + 1
    return counts


def _partition_filter(folders: Sequence[str], partition_by: Sequence[str]) -> Column:
    """Predicate selecting the given partition folders (``a=1/b=x``; NULL is the Hive default)."""
    from urllib.parse import unquote

    any_of = F.lit(False)
    for folder in folders:
        values = dict(part.split("=", 1) for part in folder.split("/") if "=" in part)
        match = F.lit(True)
        for column in partition_by:
            raw = unquote(values.get(column, ""))
            cond = (F.col(column).isNull() if raw == "__HIVE_DEFAULT_PARTITION__"
                    else F.col(column).cast("string") == F.lit(raw))
            match = match & cond
        any_of = any_of | match
    return any_of


def compact_table(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str] = (),
    min_files: int = 2,
) -> WriteResult:
    """Rewrite small files into fewer, larger ones; rows and partitioning unchanged.

    Only partitions holding at least ``min_files`` data files are read (partition
    pruning) and replaced (dynamic partition overwrite); the others are untouched.
    The rebalance hint lets adaptive execution coalesce small partitions and split
    skewed ones to the advisory partition size, so a hot day is written by several
    tasks while quiet days end in one file.
    """
    with ExclusiveWriter(spark, path):
        if not partition_by:
            rows = _pinned(spark, path)
            return write_table(rows.hint("rebalance"), path, mode="overwrite")
        crowded = [folder for folder, n in count_files(spark, path).items() if n >= min_files]
        if not crowded:
            return WriteResult(path, 0)
        refuse_streamed(spark, path)
        shared_dir(spark)
        rows = read_table(spark, path).where(_partition_filter(crowded, partition_by)).checkpoint(eager=True)
        return write_table(rows.hint("rebalance", *partition_by), path, mode="overwrite",
                           partition_by=partition_by, dynamic_overwrite=True, rebalance=False)


def _interleave(ranks: Sequence[Column], bits: int = Z_BITS) -> Column:
    """Morton code: bit i of column j goes to bit i * len(ranks) + j."""
    z = F.lit(0).cast("long")
    n = len(ranks)
    for i in range(bits):
        for j, r in enumerate(ranks):
            bit = F.shiftright(r, i).bitwiseAND(F.lit(1).cast("long"))
            z = z.bitwiseOR(F.shiftleft(bit, i * n + j))
    return z


def zorder_frame(df: DataFrame, columns: Sequence[str], bits: int = Z_BITS) -> DataFrame:
    """Add ``__z``: each column mapped to its value rank scaled to ``bits`` bits, interleaved.

    Ranks come from the distinct values of each column (dense keys, NULL first); a
    rank table is broadcast only when its row count is checked to be small, else it
    joins by shuffle.
    """
    out, bits = df, min(bits, 63 // len(columns))
    ranks = []
    for i, c in enumerate(columns):
        values = dense_keys(df.select(c).distinct(), [c], f"__rank{i}")
        n = values.count()
        scaled = values.select(
            F.col(c).alias(f"__value{i}"),
            F.floor((F.col(f"__rank{i}") - 1) * F.lit(2 ** bits) / F.lit(max(n, 1))).cast("long").alias(f"__zr{i}"))
        out = out.join(bounded_broadcast(scaled), out[c].eqNullSafe(scaled[f"__value{i}"]), "left") \
            .drop(f"__value{i}")
        ranks.append(F.col(f"__zr{i}"))
    return out.withColumn("__z", _interleave(ranks, bits)).drop(*[f"__zr{i}" for i in range(len(columns))])


def zorder_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    rows_per_file: int = 1_000_000,
    files_per_partition: int | None = None,
) -> WriteResult:
    """Rewrite a table so rows close in all ``columns`` at once share files.

    Files are ranges of (partition columns, Z-value): about ``rows_per_file`` rows
    each, or ``files_per_partition`` files per partition value when that is given.
    """
    with ExclusiveWriter(spark, path):
        return _zorder(spark, path, columns, partition_by, rows_per_file, files_per_partition)


def _zorder(spark, path, columns, partition_by, rows_per_file, files_per_partition) -> WriteResult:
    rows = _pinned(spark, path)
    cols = rows.columns
    if files_per_partition is not None:
        values = rows.select(*partition_by).distinct().count() if partition_by else 1
        num_files = max(1, files_per_partition * values)
    else:
        num_files = max(1, -(-rows.count() // rows_per_file))
    z = zorder_frame(rows, columns)
    ordered = (z.repartitionByRange(num_files, *[F.col(p) for p in partition_by], F.col("__z"))
               .sortWithinPartitions(*partition_by, "__z")
               .select(*cols))
    return write_table(ordered, path, mode="overwrite", partition_by=partition_by, rebalance=False)


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    num_files: int | None = None,
    partition_by: Sequence[str] = (),
) -> WriteResult:
    """Write range-partitioned and sorted on ``cluster_by``: each file covers a narrow,
    non-overlapping key range. With ``partition_by``, ranges run over the partition
    columns first, so each file lies in one partition folder."""
    if num_files is None:
        num_files = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in list(partition_by) + list(cluster_by)]
    ordered = df.repartitionByRange(num_files, *order).sortWithinPartitions(*order)
    return write_table(ordered, path, mode="overwrite", partition_by=partition_by, rebalance=False)


def register_table(spark: SparkSession, name: str, path: str) -> str:
    """Register the Parquet folder as an external catalog table (replacing the entry)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if partitions:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _describe_value(rows, key):
    for r in rows:
        if r[0] == key:
            return r[1]
    return None


def table_statistics(spark: SparkSession, name: str, ndv_max_error: float = 0.02) -> DataFrame:
    """Compute and store row and column statistics, then read them back.

    ``ANALYZE TABLE ... FOR ALL COLUMNS`` is one scan; the statistics are stored in
    the catalog. Reading them back is metadata only: one row per column.
    """
    previous = spark.conf.get("spark.sql.statistics.ndv.maxError")
    spark.conf.set("spark.sql.statistics.ndv.maxError", str(ndv_max_error))
    try:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    finally:
        spark.conf.set("spark.sql.statistics.ndv.maxError", previous)
    table_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    stats_text = _describe_value([(r[0], r[1]) for r in table_rows], "Statistics") or ""
    match = re.search(r"(\d+) rows", stats_text)
    row_count = int(match.group(1)) if match else None
    out = []
    for column in spark.catalog.listColumns(name):
        described = [(r[0], r[1]) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name} `{column.name}`").collect()]
        nulls = _describe_value(described, "num_nulls")
        distinct = _describe_value(described, "distinct_count")
        out.append((column.name, row_count,
                    int(nulls) if nulls not in (None, "NULL") else None,
                    int(distinct) if distinct not in (None, "NULL") else None))
    return spark.createDataFrame(out, "col_name string, row_count bigint, null_count bigint, distinct_count bigint")
