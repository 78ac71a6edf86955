"""The command line runs the batches and the event flow."""

import os

from strata.__main__ import main
from tests.conftest import DATA_ROOT


def test_star_refresh_from_the_command_line(spark, scratch, capsys):
    assert main(["star", "--source", os.path.join(DATA_ROOT, "sf0.001"), "--lake", f"{scratch}/lake"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) >= {"dim_models", "clean_events", "fact_daily_usage", "agg_hourly_metrics"}
    assert all(int(v) >= 0 for v in printed.values())


def test_event_flow_from_the_command_line(spark, scratch, capsys):
    records = os.path.join(DATA_ROOT, "sf0.001", "event_messages.parquet")
    assert main(["stream", "--records", records, "--lake", f"{scratch}/flow"]) == 0
    out = capsys.readouterr().out
    assert "valid_json" in out and "user_360" in out
    # The events are from 2025: nobody is active today, but many were on the last day of April.
    assert spark.read.parquet(f"{scratch}/flow/tables/user_360").where("is_active_30d").isEmpty()
    assert main(["stream", "--records", records, "--lake", f"{scratch}/flow", "--as-of", "2025-04-30"]) == 0
    assert not spark.read.parquet(f"{scratch}/flow/tables/user_360").where("is_active_30d").isEmpty()
