"""Mistakes that must stop a job instead of passing unseen."""

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import validation_report
from strata.sinks.layout import zorder_frame
from strata.sinks.tables import mark_streamed, read_table, write_table


def test_misspelt_expectations_and_overwritten_streams_are_refused(spark, scratch):
    rows = spark.range(3)
    misspelt = [{"type": "not_nul", "column": "id"}]
    with pytest.raises(ValueError, match="not_nul"):
        validation_report(rows, misspelt)
    write_table(rows, f"{scratch}/t")
    mark_streamed(spark, f"{scratch}/t")
    with pytest.raises(ValueError, match="stream"):
        write_table(rows, f"{scratch}/t")
    write_table(rows, f"{scratch}/t", mode="append")
    assert read_table(spark, f"{scratch}/t").count() == 6


def test_five_columns_interleave_in_order(spark):
    names = list("abcde")
    ordered = zorder_frame(spark.range(40).select(*[F.col("id").alias(c) for c in names]), names).orderBy("__z").collect()
    assert [r.a for r in ordered] == list(range(40)) and ordered[0]["__z"] >= 0
