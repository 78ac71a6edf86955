"""Tables that change over time: triage of a stream, user history, restated usage, prices and churn."""

import datetime as dt
import json
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.functions.schemas import BRONZE_EVENTS_DDL
from strata.plans.history import merge_user_history, profile_on, read_history
from strata.plans.pricing import audit_prices
from strata.plans.restatement import daily_tenant_usage, restate_daily_usage
from strata.plans.retention import churn_scores, run_user_churn_scores, user_retention
from tests.conftest import sf_dir

UTC = dt.timezone.utc
USERS_DDL = ("user_id string, first_name string, last_name string, email string, phone string, age int, country string, "
             "created_at timestamp, updated_at timestamp, _ingest_timestamp timestamp")


def at(day, hour=0, month=4):
    return dt.datetime(2025, month, day, hour, tzinfo=UTC)


def name():
    return f"t_{uuid.uuid4().hex[:12]}"


def event(event_id, when, landed=None, user="u", tenant="t", tokens=1, model="m", payload=None, kind="request"):
    return (event_id, user, kind, model, "p", tokens, Decimal("0.5"), 10, when, "s", tenant, payload, landed or when, "f", "b")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(spark, table):
    return set(spark.table(table).inputFiles())


def message(offset, topic, **fields):
    value = json.dumps(fields).encode() if fields else b"{"
    return (None, bytearray(value), topic, 0, offset, at(1), 0)


def test_late_and_repeated_exports_give_the_same_history(spark):
    def user(day, city, landed=20, user_id="u"):
        return (user_id, "ann", None, "A@x.org", "1", 3, city, at(1), at(day) if day else None, at(landed))

    exports = [[user(10, "rome"), user(2, "rome"), user(2, "oslo", 21)], [user(5, "paris")], [user(12, "rome"), user(None, "bonn", 22, "v")],
               [(None, *user(3, "x")[1:])]]
    merged, whole = name(), name()
    for export in exports:
        merge_user_history(spark.createDataFrame(export, USERS_DDL), merged)
    merge_user_history(spark.createDataFrame(sum(exports, []), USERS_DDL), whole)
    history = rows(read_history(spark, merged))
    assert history == rows(read_history(spark, whole))
    assert [(r[0], r[1], r[7]) for r in history] == [("u", 1, "Oslo"), ("u", 2, "Paris"), ("u", 3, "Rome"), ("v", 1, "Bonn")]
    before = files(spark, merged)
    assert merge_user_history(spark.createDataFrame(exports[0], USERS_DDL), merged) == 0 and files(spark, merged) == before
    assert [r.country for r in profile_on(read_history(spark, merged), "2025-04-06").orderBy("user_id").collect()] == ["Paris", "Bonn"]


def test_restatement_writes_only_changed_days(spark):
    first = [event("a", at(1)), event("b", at(2)), event("c", at(3)), event("d", None, at(3)), event("e", at(4), tenant=None)]
    late = [event("f", at(1, 5), at(9)), event("c", at(3), at(9), tokens=-1), event("d", None, at(9), tokens=7)]
    table = name()
    events = spark.createDataFrame(first, BRONZE_EVENTS_DDL)
    assert restate_daily_usage(events, table).count() == 5
    before = files(spark, table)
    assert restate_daily_usage(events, table).count() == 0 and files(spark, table) == before
    events = events.union(spark.createDataFrame(late, BRONZE_EVENTS_DDL))
    changes = {r.event_date: (r.events_before, r.events_after, r.tokens_after) for r in restate_daily_usage(events, table).collect()}
    assert changes == {at(1).date(): (1, 2, 2), at(3).date(): (1, 0, 0), None: (1, 1, 7)}
    assert rows(spark.table(table).select("event_date", "tenant_id", "events", "tokens", "cost_usd")) == rows(daily_tenant_usage(events))
    assert len(before & files(spark, table)) == 2
    assert restate_daily_usage(events, table).count() == 0


def test_price_is_the_last_one_not_after_the_event(spark):
    prices = [("m", "p", None, "1", "1"), ("m", "p", at(5), "2", "2"), ("m", "p", at(5), "3", None), ("m", "p", at(8), "3", "4"), ("m", "p", at(8), "3", "5")]
    prices = [(m, p, when, *(v and Decimal(v) for v in cost)) for m, p, when, *cost in prices]
    catalog = spark.createDataFrame(prices, "model_id string, provider string, updated_at timestamp, "
                                            "input_cost_per_1k decimal(18,8), output_cost_per_1k decimal(18,8)")
    used = json.dumps({"usage": {"prompt_tokens": 1000, "completion_tokens": 1000}})
    events = [event("a", at(4), payload=used), event("b", at(5), payload=used), event("c", at(8), payload=used), event("d", at(4), payload="{"),
              event("e", None, at(4), payload=used), event("f", at(4), model="other", payload=used)]
    found = {(r.event_date, r.model): r for r in audit_prices(spark.createDataFrame(events, BRONZE_EVENTS_DDL), catalog).collect()}
    assert (found[at(4).date(), "m"].expected_usd, found[at(4).date(), "m"].unpriced_events) == (2, 1)
    assert found[at(5).date(), "m"].unpriced_events == 1 and found[at(8).date(), "m"].difference_usd == Decimal("-7.5")
    assert found[None, "m"].expected_usd is None and found[at(4).date(), "other"].reported_usd is None


def test_retention_has_rows_for_weeks_without_a_user(spark):
    events = spark.createDataFrame([event("a", at(1)), event("b", at(22)), event("c", at(28), user="v"), event("d", at(9), kind="signup")], BRONZE_EVENTS_DDL)
    found = [(r.cohort_week.day, r.week_number, r.active_users) for r in user_retention(events).orderBy("cohort_week", "week_number").collect()]
    assert found == [(31, 0, 1), (31, 1, 0), (31, 2, 0), (31, 3, 1), (31, 4, 0), (28, 0, 1)]
    assert user_retention(events.limit(0)).collect() == []


def test_churn_scores_rank_and_are_calibrated(spark):
    found = run_user_churn_scores(spark, sf_dir("0.01")).collect()
    gone, stayed = ([r.churn_probability for r in found if r.churned == side] for side in (True, False))
    above = sum((a > b) + (a == b) / 2 for a in gone for b in stayed)
    assert len(gone) >= 100 and above / len(gone) / len(stayed) >= 0.8
    assert abs(sum(gone + stayed) / len(found) - len(gone) / len(found)) <= 0.1


def test_churn_scores_ignore_what_comes_after(spark):
    events = spark.createDataFrame([event(f"{u}{d}", at(d, month=m), user=u) for u, days in [("a", 28), ("b", 9), ("c", 3)]
                                    for m in (3, 4) for d in range(1, days)], BRONZE_EVENTS_DDL)
    known = {r.user_id: r.churn_probability for r in churn_scores(events.where("event_timestamp < '2025-04-16'")).collect()}
    assert {r.user_id: r.churn_probability for r in churn_scores(events).collect()} == pytest.approx(known)
    assert {r.churn_probability for r in churn_scores(events.where("event_timestamp >= '2025-04-10'")).collect()} == {0.5}


def test_churn_scores_after_an_observed_query(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    events = spark.createDataFrame([event(f"{u}{d}", at(d, month=3), user=u) for u, days in [("a", 32), ("b", 9), ("c", 30)]
                                    for d in range(1, days)], BRONZE_EVENTS_DDL)
    found = {r.user_id: r.churn_probability for r in churn_scores(events, at(1).date()).collect()}
    assert 0 < found["a"] < 0.5 < found["b"] < 1
