"""Data-quality checks computed natively in Spark.

Expectations are dicts keyed by ``type``:

* ``not_null``  ``column``                     - a NULL is unexpected
* ``unique``    ``column``                     - every non-NULL row whose value repeats
* ``range``     ``column``, ``min``, ``max``   - inclusive; a missing bound is open
* ``regex``     ``column``, ``pattern``        - Java regex, searched (not full match)
* ``in_set``    ``column``, ``values``         - membership

Apart from ``not_null``, NULLs are ignored, and an expectation succeeds only when no
row is unexpected. All row-level rules share one aggregate pass; each ``unique`` rule
adds one grouped count (partial aggregation before its shuffle). The report is one
small row per expectation.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.stats import count_where

log = logging.getLogger(__name__)

Expectation = Mapping[str, Any]

REPORT_COLUMNS = (
    "expectation_type", "column_name", "success", "element_count",
    "missing_count", "unexpected_count", "unexpected_percent",
)

# Checks run on cleaned silver users before they are written.
USER_EXPECTATIONS: tuple[Expectation, ...] = (
    {"type": "not_null", "column": "user_id"},
    {"type": "unique", "column": "email"},
    {"type": "not_null", "column": "email"},
    {"type": "regex", "column": "email", "pattern": r"^[^@]+@[^@]+\.[^@]+"},
    {"type": "range", "column": "age", "min": 0, "max": 120},
)


class QualityError(RuntimeError):
    """Raised when a gate in fail mode finds a failed expectation or violated constraint."""


def _row_violation(e: Expectation) -> Column | None:
    c = F.col(e["column"])
    kind = e["type"]
    if kind == "not_null":
        return c.isNull()
    if kind == "range":
        parts = []
        if e.get("min") is not None:
            parts.append(c < F.lit(e["min"]))
        if e.get("max") is not None:
            parts.append(c > F.lit(e["max"]))
        if not parts:
            return F.lit(False)
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return c.isNotNull() & out
    if kind == "regex":
        return c.isNotNull() & ~c.rlike(e["pattern"])
    if kind == "in_set":
        return c.isNotNull() & ~c.isin(*e["values"])
    return None


def _known(expectations: Sequence[Expectation], strict: bool) -> list[Expectation]:
    kept = []
    for e in expectations:
        if e.get("type") == "unique" or _row_violation(e) is not None:
            kept.append(e)
        elif strict:
            raise ValueError(f"unknown expectation type: {e.get('type')!r}")
        else:
            log.warning("skipping unknown expectation type %r", e.get("type"))
    return kept


def validation_report(df: DataFrame, expectations: Sequence[Expectation], strict: bool = True) -> DataFrame:
    """One row per expectation with counts and success; the data is unchanged.

    An unknown expectation type raises ``ValueError``, or is skipped if not ``strict``.
    """
    expectations = _known(expectations, strict)
    columns = sorted({e["column"] for e in expectations})
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [count_where(F.col(c).isNull()).alias(f"__missing_{i}") for i, c in enumerate(columns)]
    for i, e in enumerate(expectations):
        if e["type"] != "unique":
            aggs.append(count_where(_row_violation(e)).alias(f"__bad_{i}"))
    totals = df.agg(*aggs)
    for i, e in enumerate(expectations):
        if e["type"] == "unique":
            c = e["column"]
            repeated = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") > 1)
                        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias(f"__bad_{i}")))
            totals = totals.crossJoin(repeated)  # both sides are exactly one row
    entries = []
    for i, e in enumerate(expectations):
        missing = F.col(f"__missing_{columns.index(e['column'])}")
        bad = F.col(f"__bad_{i}")
        denominator = F.col("__rows") if e["type"] == "not_null" else F.col("__rows") - missing
        percent = F.when(denominator > 0, bad * F.lit(100.0) / denominator)
        entries.append(F.struct(
            F.lit(e["type"]).alias("expectation_type"),
            F.lit(e["column"]).alias("column_name"),
            (bad == 0).alias("success"),
            F.col("__rows").cast("long").alias("element_count"),
            missing.cast("long").alias("missing_count"),
            bad.cast("long").alias("unexpected_count"),
            percent.cast("double").alias("unexpected_percent"),
        ))
    return totals.select(F.inline(F.array(*entries)))


def failed_expectations(report: DataFrame) -> list[dict]:
    """The report's failed rows (the report holds one row per expectation)."""
    return [r.asDict() for r in report.where(~F.col("success")).collect()]


def gate(report: DataFrame, on_failure: str = "warn") -> list[dict]:
    """Log failures; in ``fail`` mode raise ``QualityError`` when any expectation failed."""
    if on_failure not in ("warn", "fail"):
        raise ValueError(f"on_failure must be 'warn' or 'fail', not {on_failure!r}")
    failures = failed_expectations(report)
    for f in failures:
        log.warning("expectation failed: %s(%s) unexpected=%s", f["expectation_type"],
                    f["column_name"], f["unexpected_count"])
    if failures and on_failure == "fail":
        names = ", ".join(f"{f['expectation_type']}({f['column_name']})" for f in failures)
        raise QualityError(f"{len(failures)} expectation(s) failed: {names}")
    return failures


def constraint_report(
    df: DataFrame,
    not_null: Sequence[str],
    checks: Mapping[str, Column],
) -> DataFrame:
    """Violations per table constraint in one pass: (constraint_name, kind, violations).

    NOT NULL counts NULL rows; a CHECK counts rows where its predicate is false, a
    NULL result passing as in SQL.
    """
    aggs = [count_where(F.col(c).isNull()).alias(f"__nn_{i}") for i, c in enumerate(not_null)]
    aggs += [count_where(~pred).alias(f"__ck_{i}") for i, pred in enumerate(checks.values())]
    totals = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("constraint_name"), F.lit("not_null").alias("kind"),
                        F.col(f"__nn_{i}").cast("long").alias("violations"))
               for i, c in enumerate(not_null)]
    entries += [F.struct(F.lit(name).alias("constraint_name"), F.lit("check").alias("kind"),
                         F.col(f"__ck_{i}").cast("long").alias("violations"))
                for i, name in enumerate(checks)]
    return totals.select(F.inline(F.array(*entries)))


def enforce_constraints(report: DataFrame) -> None:
    """Raise ``QualityError`` if any constraint has violations."""
    bad = [r.asDict() for r in report.where(F.col("violations") > 0).collect()]
    if bad:
        names = ", ".join(f"{b['constraint_name']}={b['violations']}" for b in bad)
        raise QualityError(f"constraint violations: {names}")


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Data test: rows whose key is NULL (passes when empty)."""
    return df.where(F.col(key).isNull())


def duplicate_values(df: DataFrame, column: str, count_name: str = "duplicates") -> DataFrame:
    """Data test: non-NULL values held by more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def observe_expectations(df: DataFrame, name: str, predicates: Mapping[str, Column]) -> DataFrame:
    """Attach per-expectation violation counts as observed metrics (batch or stream).

    A row violates an expectation when its predicate is not true (NULL included);
    rows are kept. Metrics are named ``<expectation>`` plus ``rows_checked``.
    """
    metrics = [F.count(F.lit(1)).alias("rows_checked")]
    metrics += [count_where(~F.coalesce(p, F.lit(False))).alias(k) for k, p in predicates.items()]
    return df.observe(name, *metrics)
