"""Column expressions shared by the jobs.

All are built from Spark's built-in functions, so they stay inside whole-stage
code generation. Calendar helpers work on the instant itself (microseconds since
the epoch), which makes day and hour buckets UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Event types a valid usage event may carry (compared exactly).
VALID_EVENT_TYPES = ("request", "response", "error")

# ISO-8601 date-time: 'T' or a space before the time, optional fraction and offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(micros: Column, unit: int) -> Column:
    """Largest multiple of ``unit`` not above ``micros``, in exact integer arithmetic."""
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    days = (_floor_to(F.unix_micros(col(ts)), MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_to(F.unix_micros(col(ts)), MICROS_PER_HOUR))


def date_key(d: str | Column) -> Column:
    """yyyymmdd integer of a DATE."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hour_key(ts: str | Column) -> Column:
    """yyyymmddhh integer of a timestamp's UTC hour."""
    ts = col(ts)
    within_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    hour_of_day = (_floor_to(within_day, MICROS_PER_HOUR) / MICROS_PER_HOUR).cast("long")
    return (date_key(utc_date(ts)).cast("long") * 100 + hour_of_day).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from one DATE to another."""
    return F.datediff(col(end), col(start))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces only; tabs and other blanks stay."""
    return F.trim(col(c))


def title_words(c: str | Column) -> Column:
    """Trim spaces, then capitalise the first character of each space-separated word."""
    return F.initcap(trim_spaces(c))


def normalise_email(c: str | Column) -> Column:
    return F.lower(trim_spaces(c))


def digits_only(c: str | Column) -> Column:
    """Keep only ASCII digits."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def iso_timestamp(text: str | Column) -> Column:
    """Parse ISO-8601 date-time text; without an offset the text is taken as UTC.

    Anything else (epoch numbers, free text, bare dates) gives NULL, and so does an
    impossible calendar value.
    """
    text = col(text)
    with_zone = F.when(text.rlike(ISO_OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), with_zone.try_cast("timestamp"))


def band_recency(days: str | Column) -> Column:
    """Recency segment from days since last activity; NULL is 'inactive'."""
    days = col(days)
    return (F.when(days <= 7, "active")
            .when(days <= 30, "recent")
            .when(days <= 90, "dormant")
            .otherwise("inactive"))


def band_spend(cost: str | Column) -> Column:
    """Spend tier from lifetime cost; NULL is 'free'."""
    cost = col(cost)
    return (F.when(cost >= 1000, "enterprise")
            .when(cost >= 100, "business")
            .when(cost >= 10, "pro")
            .otherwise("free"))


def round_half_up(c: str | Column, scale: int = 6, precision: int = 18) -> Column:
    """Round to ``scale`` decimals, half away from zero, as DECIMAL(precision, scale)."""
    return F.round(col(c).cast(f"decimal(38,{scale + 4})"), scale).cast(f"decimal({precision},{scale})")


def is_valid_event_type(c: str | Column) -> Column:
    return col(c).isin(*VALID_EVENT_TYPES)


def exact_mean(total: str | Column, count: str | Column, scale: int = 6) -> Column:
    """sum / count as DECIMAL(18, scale), rounded half up; NULL when count is 0."""
    total, count = col(total), col(count)
    quotient = total.cast("decimal(38,0)") / F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    return F.round(quotient, scale).cast(f"decimal(18,{scale})")


#: ``from_json`` options that refuse what standard JSON does not know.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """Whether text is one JSON value with nothing after it.

    Readers stop at the end of the first value. Text that ends a surrounding list early
    gives lists of equal length whether or not a further element follows it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return (alone == 1) & (followed == 2)
