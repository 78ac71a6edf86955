"""Property tests: operators against brute-force Python on generated small rows."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.dedup import latest_per_key
from strata.operators.quality import validation_report

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é"]))
ORDERS = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(KEYS, ORDERS, st.integers(min_value=0, max_value=5)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sort_key(v):
    return (v is not None, v)


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, t int")
    got = sorted(((r.k, r.o, r.t) for r in latest_per_key(df, ["k"], ["o"], tie_break=["t"]).collect()),
                 key=lambda r: tuple(_sort_key(v) for v in r))
    best = {}
    for k, o, t in rows:
        cur = best.get(k)
        # Greatest order value first (NULL last), then smallest tie-break (NULL first).
        rank = ((o is not None), o if o is not None else 0, -(t if t is not None else -1))
        if cur is None or rank > cur[0]:
            best[k] = (rank, (k, o, t))
    want = sorted((v[1] for v in best.values()), key=lambda r: tuple(_sort_key(v) for v in r))
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", "z", "w"])), max_size=30),
       ages=st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=130)), max_size=30))
def test_unique_and_range_counts_match_brute_force(spark, values, ages):
    n = max(len(values), len(ages))
    values = values + [None] * (n - len(values))
    ages = ages + [None] * (n - len(ages))
    df = spark.createDataFrame(list(zip(values, ages)), "v string, age int")
    report = {(r.expectation_type, r.column_name): r for r in validation_report(
        df, [{"type": "unique", "column": "v"}, {"type": "range", "column": "age", "min": 0, "max": 120}]).collect()}
    counts = Counter(v for v in values if v is not None)
    assert report[("unique", "v")].unexpected_count == sum(c for c in counts.values() if c > 1)
    assert report[("range", "age")].unexpected_count == sum(1 for a in ages if a is not None and not 0 <= a <= 120)
    assert report[("unique", "v")].element_count == n


@SETTINGS
@given(moments=st.lists(st.tuples(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31)),
    st.sampled_from(["T", " "]),
    st.sampled_from(["", "Z", "+00:00", "-03:00", "+05:30"]),
    st.booleans()), min_size=1, max_size=20))
def test_iso_timestamps_match_python(spark, moments):
    from pyspark.sql import functions as F

    from strata.functions.columns import iso_timestamp

    texts, want = [], []
    for moment, sep, zone, fraction in moments:
        text = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + (f".{moment.microsecond:06d}" if fraction else "") + zone
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        parsed = parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)
        texts.append(text)
        want.append(parsed.astimezone(dt.timezone.utc).replace(tzinfo=None))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(iso_timestamp("t"))).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(w - epoch) // dt.timedelta(microseconds=1) for w in want]
