"""Rule-driven cleaning: a list of rule dicts applied strictly in list order.

Each rule is a dict with a ``type`` key and its parameters:

=================  ===========================================  =====================
type               parameters                                   effect
=================  ===========================================  =====================
``trim``           ``column``                                   strip spaces (tabs stay)
``lower``          ``column``                                   lower-case (Unicode)
``upper``          ``column``                                   upper-case (Unicode)
``fillna``         ``column``, ``value`` (default ``""``)       replace NULL only
``dropna``         ``column``                                   drop rows with NULL / NaN
``deduplicate``    ``subset`` (default: every column)           keep one row per group
``cast``           ``column``, ``target_type`` (``"string"``)   convert; bad text is NULL
``regex_replace``  ``column``, ``pattern``, ``replacement``     replace every match
=================  ===========================================  =====================

An unknown rule type raises ``ValueError`` unless ``strict=False``, in which case
it is skipped. Every rule is a column expression or a ``dropna`` / ``dropDuplicates``
plan node, so the whole list folds into one lazy plan.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import latest_per_key

log = logging.getLogger(__name__)

Rule = Mapping[str, Any]


def _trim(df: DataFrame, rule: Rule) -> DataFrame:
    c = rule["column"]
    return df.withColumn(c, F.trim(F.col(c)))


def _lower(df: DataFrame, rule: Rule) -> DataFrame:
    c = rule["column"]
    return df.withColumn(c, F.lower(F.col(c)))


def _upper(df: DataFrame, rule: Rule) -> DataFrame:
    c = rule["column"]
    return df.withColumn(c, F.upper(F.col(c)))


def _fillna(df: DataFrame, rule: Rule) -> DataFrame:
    c = rule["column"]
    value = rule.get("value", "")
    field = df.schema[c].dataType
    if isinstance(value, str) and not isinstance(field, T.StringType):
        return df  # a text fill value cannot apply to a non-text column
    return df.withColumn(c, F.coalesce(F.col(c), F.lit(value).cast(field)))


def _dropna(df: DataFrame, rule: Rule) -> DataFrame:
    return df.dropna(subset=[rule["column"]])


def _deduplicate(df: DataFrame, rule: Rule) -> DataFrame:
    """One row per subset group: the smallest row by the remaining columns in table
    order (NULLs first), so reruns keep the same row."""
    subset = rule.get("subset")
    if isinstance(subset, str):
        subset = [subset]
    if not subset:
        return df.dropDuplicates()
    others = [c for c in df.columns if c not in subset]
    return latest_per_key(df, list(subset), [], tie_break=others)


def _cast(df: DataFrame, rule: Rule) -> DataFrame:
    c = rule["column"]
    return df.withColumn(c, F.col(c).try_cast(rule.get("target_type", "string")))


def _regex_replace(df: DataFrame, rule: Rule) -> DataFrame:
    c = rule["column"]
    return df.withColumn(c, F.regexp_replace(F.col(c), rule.get("pattern", ""), rule.get("replacement", "")))


RULES: dict[str, Callable[[DataFrame, Rule], DataFrame]] = {
    "trim": _trim,
    "lower": _lower,
    "upper": _upper,
    "fillna": _fillna,
    "dropna": _dropna,
    "deduplicate": _deduplicate,
    "cast": _cast,
    "regex_replace": _regex_replace,
}


def apply_rules(df: DataFrame, rules: Sequence[Rule], strict: bool = True) -> DataFrame:
    """Apply cleaning rules in list order."""
    for rule in rules:
        kind = rule.get("type")
        step = RULES.get(kind)
        if step is None:
            if strict:
                raise ValueError(f"unknown cleaning rule type: {kind!r}")
            log.warning("skipping unknown cleaning rule type %r", kind)
            continue
        df = step(df, rule)
    return df


# Preset for bronze users: normalise email and names, default the phone, type age and
# signup time, then keep one row per email (users without email collapse to one row).
USER_CLEANING_RULES: tuple[Rule, ...] = (
    {"type": "trim", "column": "email"},
    {"type": "lower", "column": "email"},
    {"type": "trim", "column": "first_name"},
    {"type": "trim", "column": "last_name"},
    {"type": "fillna", "column": "phone", "value": ""},
    {"type": "cast", "column": "age", "target_type": "int"},
    {"type": "cast", "column": "created_at", "target_type": "timestamp"},
    {"type": "deduplicate", "subset": ["email"]},
)

# Preset for invoice rows.
BILLING_CLEANING_RULES: tuple[Rule, ...] = (
    {"type": "trim", "column": "status"},
    {"type": "lower", "column": "status"},
    {"type": "upper", "column": "currency"},
    {"type": "fillna", "column": "currency", "value": "USD"},
    {"type": "dropna", "column": "user_id"},
    {"type": "cast", "column": "amount", "target_type": "double"},
    {"type": "regex_replace", "column": "subscription_id", "pattern": "^sub_", "replacement": ""},
    {"type": "deduplicate", "subset": ["billing_id", "_ingest_timestamp"]},
)
