"""Behaviour of writes, rewrites, upserts, statistics, REST loads and streams."""

import datetime as dt
import json
import os
import re
import threading
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators.keys import dense_keys
from strata.plans.batch import Lake, load_new_files
from strata.plans.bronze import bronze_events, bronze_users
from strata.plans.marts import approx_daily_active_users, daily_usage_metrics
from strata.plans.staging import stg_events, stg_users, upsert_users
from strata.plans.star import fact_sessions, silver_inputs
from strata.sinks.layout import compact_table, count_files, register_table, table_statistics, write_clustered, zorder_table
from strata.sinks.merge import read_upserted, upsert
from strata.sinks.tables import read_table, write_table
from strata.sources.landed import read_landed
from tests.conftest import sf_dir

SRC = sf_dir("0.01")


def multiset(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(str(v) for v in r) for r in df.select(*cols).collect()))


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    path = f"{scratch}/events"
    rows = bronze_events(read_landed(spark, SRC, "api_events"))
    write_table(rows.repartition(6), path, partition_by=["event_date"], rebalance=False)
    before_rows, before = multiset(read_table(spark, path)), count_files(spark, path)
    compact_table(spark, path, ["event_date"])
    after = count_files(spark, path)
    assert multiset(read_table(spark, path)) == before_rows
    assert all(after[p] < n for p, n in before.items() if n > 1)
    compact_table(spark, path, ["event_date"])
    assert multiset(read_table(spark, path)) == before_rows


def _file_ranges(df, cols):
    per_file = df.withColumn("f", F.input_file_name()).groupBy("f").agg(
        *[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols])
    return per_file.collect()


def test_zorder_narrows_file_ranges(spark, scratch):
    path = f"{scratch}/daily"
    write_table(daily_usage_metrics(stg_events(read_landed(spark, SRC, "api_events"))), path,
                partition_by=["event_date"])
    before_rows = multiset(read_table(spark, path))
    tenants = {r.tenant_id: i for i, r in enumerate(read_table(spark, path).select("tenant_id").distinct()
                                                     .orderBy(F.col("tenant_id").asc_nulls_first()).collect())}

    def spread():
        ranks = read_table(spark, path).withColumn("f", F.input_file_name())
        per_file = ranks.groupBy("f").agg(F.collect_set("tenant_id").alias("t"), F.collect_set("model").alias("m"))
        rows = per_file.collect()
        return sum(len(r.t) for r in rows) / len(rows), sum(len(r.m) for r in rows) / len(rows)

    t_before, m_before = spread()
    zorder_table(spark, path, ["tenant_id", "model"], partition_by=["event_date"], files_per_partition=4)
    t_after, m_after = spread()
    assert multiset(read_table(spark, path)) == before_rows
    assert t_after < t_before and m_after < m_before
    assert tenants


def test_clustered_files_cover_disjoint_ranges(spark, scratch):
    path = f"{scratch}/sessions"
    sessions = fact_sessions(silver_inputs(spark, SRC)[1])
    write_clustered(sessions, path, ["date_key", "user_key"], num_files=6)
    written = read_table(spark, path)
    assert written.count() == sessions.count()
    per_file = (written.withColumn("f", F.input_file_name())
                .withColumn("k", F.col("date_key").cast("long") * 10**9 + F.col("user_key"))
                .groupBy("f").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect())
    assert len(per_file) > 1
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi < b.lo


def test_table_statistics_within_tolerance(spark, scratch):
    path = f"{scratch}/bronze"
    events = read_landed(spark, SRC, "api_events")
    write_table(bronze_events(events), path, partition_by=["event_date"])
    register_table(spark, "stats_probe", path)
    stats = {r.col_name: r for r in table_statistics(spark, "stats_probe").collect()}
    table = read_table(spark, path)
    total = table.count()
    for c in ["event_id", "user_id", "model", "tenant_id", "latency_ms", "payload", "event_date"]:
        exact = table.where(F.col(c).isNotNull()).select(c).distinct().count()
        nulls = table.where(F.col(c).isNull()).count()
        s = stats[c]
        assert s.row_count == total and s.null_count == nulls
        assert abs(s.distinct_count - exact) <= (1 if exact < 10 else 0.1 * exact), c


def test_approx_active_users_within_tolerance(spark):
    events = stg_events(read_landed(spark, SRC, "api_events"))
    est = {(r.event_date, r.tenant_id): r.active_users_est for r in approx_daily_active_users(events).collect()}
    exact = {(r.event_date, r.tenant_id): r.n for r in
             events.groupBy("event_date", "tenant_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 10 else 0.1 * n)


def test_approx_active_users_take_memory_by_users_not_by_tenants(spark):
    events = spark.createDataFrame([("t", ""), ("t", "a"), ("t", "a"), ("u", None)], "tenant_id string, user_id string")
    est = approx_daily_active_users(events.withColumn("event_date", F.lit("2025-04-01").cast("date")))
    assert sorted((r.tenant_id, r.events, r.active_users_est) for r in est.collect()) == [("t", 3, 2), ("u", 1, 0)]
    # Plain hash aggregates reserve the full size of a sketch for each group.
    assert not re.search(r"(?<!Object)HashAggregate", est._jdf.queryExecution().executedPlan().toString())


def test_upsert_matches_full_build_and_is_idempotent(spark, scratch):
    users = read_landed(spark, SRC, "user_records")
    path = f"{scratch}/users"
    cut = F.lit(dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc))
    upsert_users(users.where(F.col("_ingest_timestamp") < cut), path)
    upsert_users(users.where(F.col("_ingest_timestamp") >= cut), path)
    merged = read_upserted(spark, path)
    cols = [c for c in merged.columns if c != "_silver_timestamp"]
    keys = ["user_id", "created_at", "updated_at", "_ingest_timestamp"]
    assert multiset(merged, keys) == multiset(stg_users(users), keys)
    before = multiset(merged)
    upsert_users(users.where(F.col("_ingest_timestamp") >= cut), path)
    assert multiset(read_upserted(spark, path)) == before
    assert len(cols) == 10


def test_upsert_refuses_another_number_of_buckets(spark, scratch):
    path = f"{scratch}/users"
    rows = spark.range(100).withColumn("v", F.lit(1))
    upsert(rows, path, "id", [F.col("v").desc()])
    with pytest.raises(ValueError, match="32"):
        upsert(rows, path, "id", [F.col("v").desc()], buckets=32)
    assert read_upserted(spark, path).count() == 100 and read_upserted(spark, path).columns == ["id", "v"]


def _brute_force_rest(pages):
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")

    def when(t):
        if not isinstance(t, str) or not iso.match(t):
            return None
        try:
            x = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        except ValueError:
            return None
        x = x if x.tzinfo else x.replace(tzinfo=dt.timezone.utc)
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)

    table, loaded = [], False
    for p in sorted(pages, key=lambda r: (r["fetched_at"], r["request_url"])):
        if p["status_code"] != 200:
            continue
        try:
            records = json.loads(p["body"])
        except (TypeError, ValueError):
            continue
        if not isinstance(records, list):
            continue
        marks = [r[1] for r in table if r[1] is not None]
        mark = max(marks) if marks else None
        rows = [(r.get("user_id"), when(r.get("updated_at"))) for r in records]
        if loaded:
            rows = [r for r in rows if mark is None or (r[1] is not None and r[1] > mark)]
        loaded = True
        table += rows
    return sorted((str(u), str(t)) for u, t in table)


def _capture_parts(scratch):
    """Broker records split into two capture files: those before 10 April, then the rest."""
    table = pq.read_table(os.path.join(SRC, "event_messages.parquet"))
    rows = table.to_pylist()
    cut = dt.datetime(2025, 4, 10, tzinfo=dt.timezone.utc)
    first = [r for r in rows if r["timestamp"] < cut]
    second = [r for r in rows if r["timestamp"] >= cut]
    folder = os.path.join(scratch, "capture")
    os.makedirs(folder)
    return folder, table.schema, first, second


def test_dense_keys_on_landed_users_are_dense(spark):
    keyed = dense_keys(read_landed(spark, SRC, "api_events").select("user_id").distinct(), ["user_id"], "k")
    ks = sorted(r.k for r in keyed.collect())
    assert ks == list(range(1, len(ks) + 1))


def test_fail_mode_gate_stops_the_write(spark, scratch):
    from strata.operators.quality import QualityError
    from strata.plans.checks import write_gated
    from strata.sinks.tables import table_exists

    users = stg_users(read_landed(spark, SRC, "user_records"))
    path = f"{scratch}/gated"
    try:
        write_gated(users, path, on_failure="fail")
        raise AssertionError("fail mode wrote a table with failed expectations")
    except QualityError:
        pass
    assert not table_exists(spark, path)
    report, written = write_gated(users, path, on_failure="warn")
    assert written.rows_written == users.count()
    assert report.where(~F.col("success")).count() > 0


def test_constraints_pass_on_silver_and_fail_on_raw(spark):
    from strata.operators.quality import QualityError
    from strata.plans.checks import constraint_violations
    from strata.plans.star import check_and_enforce, clean_events_constraints, clean_users_constraints

    users, events = silver_inputs(spark, SRC)
    check_and_enforce(clean_events_constraints(events))
    check_and_enforce(clean_users_constraints(users))
    try:
        check_and_enforce(constraint_violations(read_landed(spark, SRC, "api_events")))
        raise AssertionError("raw events passed the silver constraints")
    except QualityError:
        pass


def test_compaction_leaves_single_file_partitions_alone(spark, scratch):
    path = f"{scratch}/mixed"
    rows = bronze_events(read_landed(spark, SRC, "api_events"))
    quiet = F.col("event_date") == F.lit(dt.date(2025, 3, 1))
    write_table(rows.where(quiet).coalesce(1), path, partition_by=["event_date"], rebalance=False)
    write_table(rows.where(~quiet | F.col("event_date").isNull()).repartition(4), path, mode="append",
                partition_by=["event_date"], rebalance=False)

    def files(folder):
        return sorted(f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".parquet"))

    before_quiet = files("event_date=2025-03-01")
    before_rows = multiset(read_table(spark, path))
    compact_table(spark, path, ["event_date"])
    assert files("event_date=2025-03-01") == before_quiet
    assert multiset(read_table(spark, path)) == before_rows
    assert all(n == 1 for n in count_files(spark, path).values())


def test_landed_files_are_loaded_once(spark, scratch):
    lake, source = Lake(f"{scratch}/lake"), sf_dir("0.001")
    for _ in range(2):
        load_new_files(spark, source, "user_records", bronze_users, lake, "users")
    loaded = read_table(spark, lake.path("bronze", "users"))
    assert multiset(loaded) == multiset(bronze_users(read_landed(spark, source, "user_records")))


def test_replaced_landed_files_stop_the_load(spark, scratch):
    lake, folder = Lake(f"{scratch}/lake"), f"{scratch}/user_records.parquet"
    os.makedirs(folder)
    users = pq.read_table(f"{sf_dir('0.001')}/user_records.parquet")
    pq.write_table(users.slice(0, 3), f"{folder}/a.parquet")
    load_new_files(spark, scratch, "user_records", bronze_users, lake, "users")
    pq.write_table(users.slice(3, 4), f"{folder}/b.parquet")
    load_new_files(spark, scratch, "user_records", bronze_users, lake, "users")
    assert read_table(spark, lake.path("bronze", "users")).count() == 7
    pq.write_table(users.slice(0, 5), f"{folder}/a.parquet")
    with pytest.raises(ValueError, match="1 loaded files of user_records were replaced"):
        load_new_files(spark, scratch, "user_records", bronze_users, lake, "users")
