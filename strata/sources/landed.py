"""Readers for the landed raw tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LANDED_TABLES = (
    "api_events", "event_messages", "user_records", "rest_pages",
    "billing_records", "audit_records", "model_catalog",
)


def landed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table; Parquet keeps pruning and filter pushdown available."""
    return spark.read.parquet(landed_path(source_dir, name))


def landed_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Path, length and modification time of each file of a landed table, without reading the files."""
    files = spark.read.format("binaryFile").load(landed_path(source_dir, name))
    return files.select("path", "length", "modificationTime")


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the files of a folder, or one file: its folder filtered to that file's name."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def stream_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table as a stream, for loads that take each file once."""
    return stream_parquet(spark, landed_path(source_dir, name), read_landed(spark, source_dir, name).schema)
