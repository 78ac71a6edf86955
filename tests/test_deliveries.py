"""Delivered files and settings as they come in practice."""

import csv
import datetime as dt

import pytest

from strata.plans.billing import usage_billing_reconciliation
from strata.session import shared_dir
from strata.sources.files import read_text_csv


def test_csv_with_quotes_commas_and_line_breaks(spark, scratch):
    rows = [["1", 'Ana "Nina", x'], ["2", "two\nlines"], ["3", "back\\slash"], ["4", " kept "]]
    with open(f"{scratch}/users.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([["user_id", "name"], *rows])
    assert sorted([r.user_id, r.name] for r in read_text_csv(spark, f"{scratch}/users.csv").collect()) == rows


def test_a_month_with_only_unpriced_invoices_is_reported(spark):
    events = spark.createDataFrame([], "user_id string, event_date date, cost_usd decimal(18,6)")
    invoices = spark.createDataFrame(
        [("b1", "u1", None, "USD", "paid", dt.date(2025, 3, 1))],
        "billing_id string, user_id string, amount decimal(18,6), currency string, status string, billing_period_start date")
    rows = usage_billing_reconciliation(events, invoices, [dt.date(2025, 3, 1)]).collect()
    assert [(r.user_id, r.billed_usd) for r in rows] == [("u1", None)]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())
