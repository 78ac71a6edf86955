"""Table writes: overwrite, append, partitioned, evolving schema, high-water-mark loads.

Tables are Parquet datasets at a path. Writers report the rows they wrote through an
``Observation`` attached to the written plan, so the count comes from the write job
itself rather than a second scan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SUPPORTED_FORMATS = ("parquet", "json", "csv")


@dataclass(frozen=True)
class WriteResult:
    path: str
    rows_written: int


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the path holds a written table (a success marker or data files)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name == "_SUCCESS" or "=" in name or not name.startswith(("_", ".")):
            return True
    return False


def is_streaming_sink(spark: SparkSession, path: str) -> bool:
    """A folder written by a streaming query keeps its own file log in ``_spark_metadata``."""
    p, fs = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_spark_metadata"))


def _stream_mark(spark: SparkSession, path: str):
    p, fs = _hadoop_path(spark, path.rstrip("/"))
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{p.getName()}.streamed"), fs


def mark_streamed(spark: SparkSession, path: str) -> None:
    """Note beside a table that a stream reads its new files."""
    mark, fs = _stream_mark(spark, path)
    if not fs.exists(mark):
        fs.create(mark, True).close()


def refuse_streamed(spark: SparkSession, path: str) -> None:
    """Stop a rewrite that would break a stream.

    A streaming sink lists its files in its own log, and a stream that reads a table
    would take the rewritten files for new rows.
    """
    if is_streaming_sink(spark, path):
        raise ValueError(f"{path} is a streaming sink; rewrite it only through its stream")
    mark, fs = _stream_mark(spark, path)
    if fs.exists(mark):
        raise ValueError(f"a stream reads {path}; a rewrite would repeat its rows downstream")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: dict[str, Any] | None = None,
    dynamic_overwrite: bool = False,
    rebalance: bool = True,
) -> WriteResult:
    """Write ``df`` as Parquet and return the number of rows written.

    A partitioned write is rebalanced on its partition columns first, so each
    partition value is written by few tasks (adaptive execution splits a hot value
    across several) instead of every task leaving a small file in every partition.
    A table that a stream writes or reads can't be overwritten.
    """
    if mode == "overwrite":
        refuse_streamed(df.sparkSession, path)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    rows = int(obs.get.get("rows", 0))
    log.info("wrote %d rows to %s (%s)", rows, path, mode)
    return WriteResult(path, rows)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a written table; ``merge_schema`` widens to columns added by later appends."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def append_evolving(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> WriteResult:
    """Append a batch that may carry new columns; readers then use ``merge_schema=True``.

    Columns the batch lacks are read as NULL for its rows, and columns it adds read
    as NULL for earlier rows. A column whose type changed is refused.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = {f.name: f.dataType for f in read_table(spark, path, merge_schema=True).schema.fields}
        for f in df.schema.fields:
            if f.name in existing and existing[f.name] != f.dataType:
                raise ValueError(f"column {f.name} changes type from {existing[f.name]} to {f.dataType}")
        added = [f.name for f in df.schema.fields if f.name not in existing]
        if added:
            log.info("appending to %s adds columns %s", path, added)
    return write_table(df, path, mode="append", partition_by=partition_by)


def column_max(df: DataFrame, column: str) -> Any:
    """The largest non-NULL value of a column (one aggregated row to the driver)."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def load_high_water_mark(
    batch: DataFrame,
    path: str,
    mark_column: str | None,
    partition_by: Sequence[str] = (),
) -> WriteResult:
    """Append only batch rows strictly above the target's maximum of ``mark_column``.

    Without a target, or without a mark column, the batch overwrites. A NULL maximum
    (empty target, or all NULL) lets every row through; a zero or empty mark is a
    real mark. Rows with a NULL mark value never pass a non-NULL mark.
    """
    spark = batch.sparkSession
    if mark_column is None or not table_exists(spark, path):
        return write_table(batch, path, mode="overwrite", partition_by=partition_by)
    mark = column_max(read_table(spark, path), mark_column)
    rows = batch if mark is None else batch.where(F.col(mark_column) > F.lit(mark))
    return write_table(rows, path, mode="append", partition_by=partition_by)


class ExclusiveWriter:
    """A lock file created atomically beside a table folder, removed when the write ends.

    Rewrites without a transaction log are safe only with one writer per table; a
    second writer finds the lock and stops before touching the table. The lock sits
    next to the folder (``_<table>.writer.lock``), so an overwrite of the folder
    leaves it in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        table = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
        self.lock = jvm.org.apache.hadoop.fs.Path(table.getParent(), f"_{table.getName()}.writer.lock")
        self.fs = self.lock.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def __enter__(self):
        if not self.fs.createNewFile(self.lock):
            raise RuntimeError(f"another writer holds {self.lock.toString()}")
        return self

    def __exit__(self, *exc):
        self.fs.delete(self.lock, False)
