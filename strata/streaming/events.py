"""Raw-to-silver event stream: parse, filter, deduplicate and count expectations.

The functions work on streaming and batch DataFrames alike. Expectation counts are
attached with ``observe``: every micro-batch's progress event carries them, and
``ObservedTotals`` adds them up over a run.
"""

from __future__ import annotations

import logging
import threading
import time

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.columns import is_valid_event_type, utc_date
from strata.functions.schemas import SHORT_EVENT_DDL, schema
from strata.operators.stats import count_where
from strata.streaming.kafka import json_object

log = logging.getLogger(__name__)

#: Seconds between two looks at a running query; it keeps the progress of many more batches than end in that time.
LOOK_EVERY = 0.5

WARN_EXPECTATION_NAMES = ("valid_user_id", "valid_event_type", "valid_tokens", "valid_cost")
PARSED_COLUMNS = ("user_id", "event_type", "model", "tokens_used", "cost_usd", "latency_ms",
                  "event_timestamp", "processed_at")


def warn_expectations() -> dict[str, Column]:
    """Warn-only checks of the cleaned stream; a NULL fails."""
    return {
        "valid_user_id": F.col("user_id").isNotNull(),
        "valid_event_type": is_valid_event_type("event_type"),
        "valid_tokens": F.col("tokens_used") >= 0,
        "valid_cost": F.col("cost_usd") >= 0,
    }


def parse_raw_events(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Drop NULL payloads (counted under ``valid_json``) and decode six event fields."""
    observed = raw.observe(
        "valid_json",
        F.count(F.lit(1)).alias("rows_checked"),
        count_where(F.col("raw_value").isNull()).alias("violations"),
    )
    kept = observed.where(F.col("raw_value").isNotNull())
    decoded = kept.withColumn("__data", json_object(F.col("raw_value"), SHORT_EVENT_DDL))
    return decoded.select(
        *[F.col(f"__data.{f.name}").alias(f.name) for f in schema(SHORT_EVENT_DDL).fields],
        "event_timestamp",
        (now if now is not None else F.current_timestamp()).alias("processed_at"),
    )


def clean_parsed_events(parsed: DataFrame, watermark: str | None = None) -> DataFrame:
    """Silver stream: drop NULL user or type, date by broker time, one row per (user, time).

    Without ``watermark`` the deduplication state keeps every key, so no late row is
    lost but state grows with the stream. With one (e.g. ``"2 hours"``), state for
    times behind the watermark is dropped and later duplicates of them pass.
    The four warn-only checks are counted after deduplication; rows are kept.
    """
    present = parsed.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    dated = present.withColumn("event_date", utc_date("event_timestamp"))
    if watermark:
        dated = dated.withWatermark("event_timestamp", watermark)
    deduped = dated.dropDuplicates(["user_id", "event_timestamp"])
    checks = warn_expectations()
    metrics = [F.count(F.lit(1)).alias("rows_checked")]
    metrics += [count_where(~F.coalesce(p, F.lit(False))).alias(name) for name, p in checks.items()]
    return deduped.observe("warn_expectations", *metrics)


class ObservedTotals:
    """Totals of each observed metric over all batches of the followed queries.

    A query keeps only its last ``spark.sql.streaming.numRecentProgressUpdates`` progress
    events. A thread reads them while the query runs, and each batch is added once. Should
    batches have gone unseen all the same, a warning is logged
    (``expectation_counts_from_tables`` gives the exact totals from the sinks).
    """

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._totals: dict[str, dict[str, int]] = {}
        self._last: dict[StreamingQuery, int | None] = {}

    def follow(self, query: StreamingQuery) -> StreamingQuery:
        with self._lock:
            self._last[query] = None
        threading.Thread(target=self._look, args=(query,), daemon=True).start()
        return query

    def _look(self, query: StreamingQuery) -> None:
        try:
            while query.isActive:
                self._add(query)
                time.sleep(LOOK_EVERY)
        except (Py4JError, OSError):
            log.info("the session of a followed query has ended")

    def _add(self, query: StreamingQuery) -> None:
        with self._lock:
            for progress in query.recentProgress:
                last, batch = self._last[query], progress["batchId"]
                observed = progress["observedMetrics"]
                # Idle triggers report the number of the next batch, without metrics.
                if not observed or (last is not None and batch <= last):
                    continue
                if last is not None and batch > last + 1:
                    log.warning("query %s: no counts seen for batches %d to %d", query.name or query.id, last + 1, batch - 1)
                self._last[query] = batch
                for name, row in observed.items():
                    bucket = self._totals.setdefault(name, {})
                    values = row.asDict() if hasattr(row, "asDict") else dict(row)
                    for k, v in values.items():
                        bucket[k] = bucket.get(k, 0) + int(v or 0)

    def read(self) -> dict[str, dict[str, int]]:
        """The totals up to now."""
        for query in list(self._last):
            self._add(query)
        with self._lock:
            return {name: dict(counts) for name, counts in self._totals.items()}


def expectation_counts_from_tables(raw: DataFrame, clean: DataFrame) -> dict[str, dict[str, int]]:
    """The same totals computed from the stored raw and silver tables.

    Each streamed row is written exactly once, so counting the sinks equals summing the
    per-batch counts over the whole run, however many batches it had.
    """
    drop = raw.agg(F.count(F.lit(1)).alias("rows_checked"),
                   count_where(F.col("raw_value").isNull()).alias("violations")).first().asDict()
    checks = warn_expectations()
    warn = clean.agg(F.count(F.lit(1)).alias("rows_checked"),
                     *[count_where(~F.coalesce(p, F.lit(False))).alias(n) for n, p in checks.items()]).first().asDict()
    return {"valid_json": {k: int(v) for k, v in drop.items()},
            "warn_expectations": {k: int(v) for k, v in warn.items()}}


def expectation_report(totals: dict[str, dict[str, int]], spark) -> DataFrame:
    """One row per expectation: (expectation, action, rows_checked, violations)."""
    rows = []
    drop = totals.get("valid_json", {})
    rows.append(("valid_json", "drop", drop.get("rows_checked", 0), drop.get("violations", 0)))
    warn = totals.get("warn_expectations", {})
    for name in WARN_EXPECTATION_NAMES:
        rows.append((name, "warn", warn.get("rows_checked", 0), warn.get(name, 0)))
    return spark.createDataFrame(rows, "expectation string, action string, rows_checked bigint, violations bigint")
