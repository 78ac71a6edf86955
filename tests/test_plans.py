"""Physical plans: no Python on the hot path, no single-task exchange, pruned scans."""

import pytest

from strata.plans import audit, billing, checks, marts, staging, star
from tests.conftest import sf_dir

SRC = sf_dir("0.01")

JOBS = {
    "stg_events": staging.run_stg_events,
    "stg_users": staging.run_stg_users,
    "daily_request_metrics": marts.run_daily_request_metrics,
    "daily_usage_metrics": marts.run_daily_usage_metrics,
    "hourly_model_performance": marts.run_hourly_model_performance,
    "late_event_audit": marts.run_late_event_audit,
    "event_resend_conflicts": marts.run_event_resend_conflicts,
    "clean_events": star.run_clean_events,
    "agg_hourly_metrics": star.run_agg_hourly_metrics,
    "audit_daily_activity": audit.run_audit_daily_activity,
    "billing_period_revenue": billing.run_billing_period_revenue,
    "usage_billing_reconciliation": billing.run_usage_billing_reconciliation,
    "constraint_violations": checks.run_constraint_violations,
    "validation_report": checks.run_validation_report,
}


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_task_exchange(spark, name):
    plan = physical(JOBS[name](spark, SRC))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, f"{name} runs Python: {marker}"
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        child = lines[i + 1].strip().lstrip(":- +")
        merging_partials = child.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate"))
        counted_dimension = name in DENSE_KEYED and child.startswith(("Project", "Scan", "Window", "Sort"))
        assert merging_partials or counted_dimension, f"{name}: single-task exchange over {child[:80]}"


# Jobs whose dimension keys come from a counted, bounded input numbered in one task.
DENSE_KEYED = ("clean_events", "agg_hourly_metrics")


def test_event_scans_skip_payload_and_lineage_text(spark):
    for name in ("stg_events", "daily_request_metrics", "late_event_audit"):
        scans = [line for line in physical(JOBS[name](spark, SRC)).split("\n") if "FileScan" in line]
        assert scans and all("payload" not in s and "_source_file" not in s for s in scans), name


def test_audit_scan_skips_agents_and_addresses(spark):
    scans = [line for line in physical(JOBS["audit_daily_activity"](spark, SRC)).split("\n") if "FileScan" in line]
    assert scans and all("user_agent" not in s and "ip_address" not in s for s in scans)


def test_latest_row_limits_before_the_shuffle(spark):
    plan = physical(JOBS["stg_events"](spark, SRC))
    assert "WindowGroupLimit" in plan and "Partial" in plan
