"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from strata.plans.sql import reference_sql
from strata.sources.landed import LANDED_TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def oracle_rows(source_dir: str, name: str, columns: list[str]):
    con = duck(source_dir)
    sql = reference_sql(name)
    cols = ", ".join(f'"{c}"' for c in columns)
    return normalise(con.execute(f"SELECT {cols} FROM ({sql})").fetchall())


def spark_rows(df, columns: list[str]):
    return normalise(df.select(*columns).collect())


# Columns stamped with processing time, which differ between any two runs.
PROCESSING_TIME = ("_silver_timestamp", "_gold_timestamp", "_fact_timestamp", "_transform_timestamp",
                   "_ingest_time", "processed_at")


def assert_matches(df, source_dir: str, name: str, ignore=PROCESSING_TIME):
    columns = [c for c in df.columns if c not in ignore]
    got = spark_rows(df, columns)
    want = oracle_rows(source_dir, name, columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, DuckDB has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{name}: first difference\n spark {g}\n   ref {w}\n columns {columns}"
