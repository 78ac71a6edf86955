"""Edge cases on small rows built here (all values are made up for the tests)."""

import datetime as dt
import decimal
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import band_recency, band_spend, iso_timestamp
from strata.operators.cleaning import apply_rules
from strata.operators.keys import dense_keys
from strata.operators.quality import constraint_report, duplicate_values, validation_report
from strata.plans.marts import build_dimension, daily_request_metrics, dim_users
from strata.plans.staging import stg_events, stg_users
from strata.sinks.tables import load_high_water_mark, read_table, write_table

UTC = dt.timezone.utc
EVENTS_DDL = (
    "event_id string, user_id string, event_type string, model string, provider string, tokens_used int, "
    "cost_usd decimal(18,6), latency_ms int, event_timestamp timestamp, session_id string, tenant_id string, "
    "payload string, _ingest_timestamp timestamp, _source_file string, _ingestion_batch_id string"
)
USERS_DDL = (
    "user_id string, first_name string, last_name string, email string, phone string, age int, country string, "
    "created_at timestamp, updated_at timestamp, _ingest_timestamp timestamp, _source_file string"
)


def ts(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def event(eid, user="u1", etype="request", tokens=10, cost="0.5", latency=100, day=1, ingest_hour=1,
          model="m1", provider="p1", tenant="t1", session="s1"):
    return (eid, user, etype, model, provider, tokens, None if cost is None else decimal.Decimal(cost), latency,
            ts(day), session, tenant, None, ts(day, ingest_hour), "f", "b")


def test_stg_events_dedups_before_validating(spark):
    rows = [
        event("resent", tokens=10, ingest_hour=1), event("resent", tokens=20, ingest_hour=2),
        event("spoiled", tokens=10, ingest_hour=1), event("spoiled", tokens=-1, ingest_hour=2),
        event("same_time_a"), event("same_time_b"),
        event(None, tokens=1, ingest_hour=1), event(None, tokens=2, ingest_hour=3),
        event("no_user", user=None), event("no_type", etype=None), event("signup", etype="signup"),
        event("no_latency", latency=None), event("neg_latency", latency=-1),
        event("zeros", tokens=0, cost="0", latency=0), event("caps", etype="Request"),
    ]
    out = {r.event_id: r for r in stg_events(spark.createDataFrame(rows, EVENTS_DDL)).collect()}
    assert out["resent"].tokens_used == 20
    assert "spoiled" not in out
    assert {"same_time_a", "same_time_b", "zeros"} <= set(out)
    assert out[None].tokens_used == 2
    for gone in ("no_user", "no_type", "signup", "no_latency", "neg_latency", "caps"):
        assert gone not in out
    assert out["zeros"].event_date == dt.date(2025, 3, 1)


def user(uid, first="  aNA-maria ", email=" A@B.COM ", phone="+55 (11) 9-87", created=ts(1), updated=None,
         ingest=ts(2), last="dA sILVA", country=" brasil\tnorte "):
    return (uid, first, last, email, phone, 30, country, created, updated, ingest, "f")


def test_stg_users_normalises_and_keeps_latest(spark):
    rows = [
        user("a", created=dt.datetime(2025, 3, 1, tzinfo=UTC)),
        user("a", first="older", created=dt.datetime(2025, 1, 1, tzinfo=UTC),
             updated=dt.datetime(2025, 2, 1, tzinfo=UTC)),
        user(None, first="x"), user(None, first="y"), user(None, first="z"),
    ]
    out = stg_users(spark.createDataFrame(rows, USERS_DDL)).collect()
    by_id = {r.user_id: r for r in out}
    assert len(out) == 2
    a = by_id["a"]
    assert (a.first_name, a.last_name, a.email, a.phone) == ("Ana-maria", "Da Silva", "a@b.com", "5511987")
    assert a.country == "Brasil\tnorte"


def test_duplicate_email_after_normalising(spark):
    rows = [user("u1", email="A@b.com"), user("u2", email=" a@B.com"), user("u3", email=None), user("u4", email=None)]
    staged = stg_users(spark.createDataFrame(rows, USERS_DDL))
    assert [tuple(r) for r in duplicate_values(staged, "email").collect()] == [("a@b.com", 2)]


def report_row(df, expectations):
    return {(r.expectation_type, r.column_name): r for r in validation_report(df, expectations).collect()}


def test_expectation_counting(spark):
    df = spark.createDataFrame([("a", -1, "a@b.c"), ("a", 0, "a@b"), ("b", 120, "a@b.c@d"), (None, 121, None),
                                (None, None, None)], "v string, age int, email string")
    r = report_row(df, [{"type": "unique", "column": "v"}, {"type": "range", "column": "age", "min": 0, "max": 120},
                        {"type": "regex", "column": "email", "pattern": r"^[^@]+@[^@]+\.[^@]+"},
                        {"type": "not_null", "column": "v"}])
    assert r[("unique", "v")].unexpected_count == 2
    assert r[("unique", "v")].missing_count == 2
    assert math.isclose(r[("unique", "v")].unexpected_percent, 100 * 2 / 3)
    assert r[("range", "age")].unexpected_count == 2
    assert r[("regex", "email")].unexpected_count == 1
    assert r[("not_null", "v")].unexpected_count == 2
    assert math.isclose(r[("not_null", "v")].unexpected_percent, 40.0)
    assert not r[("not_null", "v")].success


def test_bands(spark):
    df = spark.createDataFrame([(7,), (8,), (30,), (31,), (90,), (91,), (None,)], "d int")
    assert [r[0] for r in df.select(band_recency("d")).collect()] == \
        ["active", "recent", "recent", "dormant", "dormant", "inactive", "inactive"]
    costs = spark.createDataFrame([("9.999999",), ("10",), ("100",), ("1000",), (None,)], "c string") \
        .select(F.col("c").cast("decimal(18,6)").alias("c"))
    assert [r[0] for r in costs.select(band_spend("c")).collect()] == ["free", "pro", "business", "enterprise", "free"]


def test_request_metrics_small_group(spark):
    rows = [event(f"e{i}", latency=lat) for i, lat in enumerate([1, 2, 3, 4])] + \
           [event("resp", etype="response", latency=9)]
    out = daily_request_metrics(stg_events(spark.createDataFrame(rows, EVENTS_DDL))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total_requests, r.total_responses_count, r.p50_latency_ms, r.p95_latency_ms, r.max_latency_ms) == \
        (4, 0, 2, 4, 4)
    assert r.avg_latency_ms == 2.5


def test_build_dimension_order(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "y"), ("a", "x"), ("a", "x"), (None, "x")], "model string, provider string")
    out = [tuple(r) for r in build_dimension(df, "model", ["model"], ["provider"]).orderBy("model_key").collect()]
    assert out == [(1, None, "x"), (2, "a", "x"), (3, "a", "y"), (4, "b", "x")]


def test_dense_keys_do_not_depend_on_partitioning(spark):
    values = [f"k{i:05d}" for i in range(3000)] + ["K", " k", "é", None]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    expected = {r.k: r.n for r in df.select("k", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first()))
                                            .alias("n")).collect()}
    for parts in (1, 3, 16):
        ranged = dense_keys(df.repartition(5), ["k"], "key", num_partitions=parts, single_task_rows=0)
        assert {r.k: r.key for r in ranged.collect()} == expected
    single = dense_keys(df.repartition(5), ["k"], "key")
    assert {r.k: r.key for r in single.collect()} == expected


def test_dim_users_without_events(spark):
    users = stg_users(spark.createDataFrame([user("u9")], USERS_DDL))
    events = stg_events(spark.createDataFrame([event("e1", user="u1")], EVENTS_DDL))
    r = dim_users(users, events).collect()[0]
    assert (r.lifetime_events, r.models_used, r.active_days) == (0, 0, 0)
    assert r.lifetime_tokens is None and r.lifetime_cost is None
    assert (r.user_segment, r.tier, r.user_key) == ("inactive", "free", 1)


def test_high_water_mark(spark, scratch):
    target = f"{scratch}/t"
    write_table(spark.createDataFrame([(5,)], "m int"), target)
    load_high_water_mark(spark.createDataFrame([(4,), (5,), (6,), (None,)], "m int"), target, "m")
    assert sorted(r.m for r in read_table(spark, target).collect()) == [5, 6]
    zero = f"{scratch}/z"
    write_table(spark.createDataFrame([(0,)], "m int"), zero)
    load_high_water_mark(spark.createDataFrame([(1,), (0,)], "m int"), zero, "m")
    assert sorted(r.m for r in read_table(spark, zero).collect()) == [0, 1]
    empty = f"{scratch}/e"
    write_table(spark.createDataFrame([(None,)], "m int"), empty)
    load_high_water_mark(spark.createDataFrame([(3,), (None,)], "m int"), empty, "m")
    assert read_table(spark, empty).count() == 3
    fresh = f"{scratch}/f"
    load_high_water_mark(spark.createDataFrame([(1,), (2,)], "m int"), fresh, "m")
    assert read_table(spark, fresh).count() == 2


def test_cleaning_rules(spark):
    df = spark.createDataFrame([("  a\t ", None, None), (" B ", 3, "x")], "s string, n int, t string")
    out = apply_rules(df, [{"type": "trim", "column": "s"}, {"type": "fillna", "column": "n", "value": ""},
                           {"type": "fillna", "column": "t", "value": "dflt"}, {"type": "upper", "column": "s"}])
    assert [tuple(r) for r in out.collect()] == [("A\t", None, "dflt"), ("B", 3, "x")]
    try:
        apply_rules(df, [{"type": "trimm", "column": "s"}])
        raise AssertionError("unknown rule accepted")
    except ValueError:
        pass
    assert apply_rules(df, [{"type": "trimm", "column": "s"}], strict=False).count() == 2
    casted = apply_rules(spark.createDataFrame([("25",), ("25.7",), ("abc",)], "a string"),
                         [{"type": "cast", "column": "a", "target_type": "int"}])
    assert [r.a for r in casted.collect()] == [25, None, None]


def test_constraint_checks_let_null_pass(spark):
    df = spark.createDataFrame([(None, -1), ("a", None), ("b", 2)], "id string, n int")
    out = {r.constraint_name: r.violations for r in
           constraint_report(df, ["id"], {"n_nonnegative": F.col("n") >= 0}).collect()}
    assert out == {"id": 1, "n_nonnegative": 1}


def test_iso_timestamps(spark):
    texts = ["2025-04-30T21:16:35.599Z", "2025-04-30T23:59:57+00:00", "2025-04-30 16:30:36",
             "2025-04-30T13:00:00-03:00", "1746000723628", "yesterday at noon", "2025-04-30", "2025-02-30T00:00:00Z",
             None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_timestamp("t")).collect()]
    want = [dt.datetime(2025, 4, 30, 21, 16, 35, 599000), dt.datetime(2025, 4, 30, 23, 59, 57),
            dt.datetime(2025, 4, 30, 16, 30, 36), dt.datetime(2025, 4, 30, 16, 0), None, None, None, None, None]
    assert got == want
