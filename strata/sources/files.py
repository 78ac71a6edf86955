"""Typed readers for delivered text files (CSV exports, JSON-lines events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import iso_timestamp
from strata.functions.schemas import BRONZE_EVENTS_DDL, BRONZE_USERS_DDL, schema
from strata.operators.cleaning import apply_rules

# Casts applied to user exports read as text: bad text becomes NULL.
CSV_USER_CAST_RULES = (
    {"type": "cast", "column": "age", "target_type": "int"},
    {"type": "cast", "column": "created_at", "target_type": "timestamp"},
    {"type": "cast", "column": "updated_at", "target_type": "timestamp"},
    {"type": "cast", "column": "_ingest_timestamp", "target_type": "timestamp"},
)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column as text (no inference); empty fields read as NULL.

    Quotes within a quoted field are doubled, and such a field may hold line breaks.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("escape", '"').option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])


def read_csv_users(spark: SparkSession, path: str) -> DataFrame:
    """User exports delivered as CSV, typed into the bronze users shape by cast rules."""
    typed = apply_rules(read_text_csv(spark, path), CSV_USER_CAST_RULES)
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema(BRONZE_USERS_DDL).fields])


def _json_text_schema(ddl: str, drop: tuple[str, ...] = ()) -> T.StructType:
    """The table schema with timestamps read as text (parsed as ISO-8601 afterwards)."""
    fields = []
    for f in schema(ddl).fields:
        if f.name in drop:
            continue
        kind = T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType
        fields.append(T.StructField(f.name, kind, True))
    return T.StructType(fields)


def read_json_events(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines usage events (without payload) typed into bronze event columns.

    The schema is given, not inferred: numbers load straight into INT and
    DECIMAL(18,6), and a field missing from a line is NULL.
    """
    text_schema = _json_text_schema(BRONZE_EVENTS_DDL, drop=("payload",))
    df = spark.read.schema(text_schema).option("mode", "PERMISSIVE").json(path)
    timestamps = [f.name for f in schema(BRONZE_EVENTS_DDL).fields if isinstance(f.dataType, T.TimestampType)]
    return df.withColumns({c: iso_timestamp(c) for c in timestamps})
