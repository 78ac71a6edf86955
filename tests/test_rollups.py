"""Usage by day, week and month from hourly summaries, against the events themselves."""

import math
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from strata.plans import rollups
from strata.sources.landed import read_landed
from tests.conftest import sf_dir


def expected(events):
    groups = defaultdict(list)
    for e in events.select("event_date", F.trunc("event_date", "week").alias("week"), F.trunc("event_date", "month").alias("month"),
                           "tenant_id", "model", "user_id", "latency_ms").collect():
        for period, start in (("day", e.event_date), ("week", e.week), ("month", e.month)):
            for level, name in (("all", None), ("tenant", e.tenant_id), ("model", e.model)):
                groups[period, start, level, name].append((e.user_id, e.latency_ms))
    return groups


def test_periods_follow_from_stored_hours(spark, monkeypatch):
    monkeypatch.setattr(rollups, "SKETCH_SIZE", 512)  # Small enough for sketches to be estimates here.
    raw, name = read_landed(spark, sf_dir("0.001"), "api_events"), f"t_{uuid.uuid4().hex[:12]}"
    early = raw.where("_ingest_timestamp < timestamp '2025-04-10 00:00:00'")
    first = rollups.refresh_rollups(early, name).count()
    files = set(spark.table(f"{name}_hours").inputFiles())
    again = rollups.refresh_rollups(early, name)
    assert first > 0 and again.count() == 0 and files == set(spark.table(f"{name}_hours").inputFiles())
    changed = rollups.refresh_rollups(raw, name)
    days = {str(r.event_date) for r in changed.select("event_date").distinct().collect()}
    gone = files - set(spark.table(f"{name}_hours").inputFiles())
    assert {f.split("event_date=")[1][:10] for f in gone if "__HIVE" not in f} <= days

    groups = expected(rollups.events_by_hour(raw))
    got = {(r.period, r.period_start, r.level, r.name): r for r in rollups.usage_by_period(spark, name).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        r, n = got[key], len(rows)
        assert (r.events, r.active_users) == (n, len({user for user, _ in rows}))
        latencies = sorted(ms for _, ms in rows)
        for q, value in ((50, r.p50_latency_ms), (95, r.p95_latency_ms)):
            ranks = [i + 1 for i, ms in enumerate(latencies) if ms == value]
            assert min(abs(rank - math.ceil(q * n / 100)) for rank in ranks) <= max(1, n / 50)
