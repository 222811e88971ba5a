"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutewise.config import EPSILON, MISSING_TOKENS, SECONDS_PER_DAY, TRACE_START


# A cast alone would also take "nan", "infinity" and Java's suffixed literals such as "5d".
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Text with the landing format's missing tokens (empty, NA, NaN, null) turned into NULL."""
    c = col(c)
    return F.when(c.isNull() | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def text_number(c: str | Column) -> Column:
    """Text as a double; NULL for missing tokens and for text that is not a plain decimal number."""
    cleaned = clean_text(c)
    return F.when(cleaned.rlike(DECIMAL_NUMBER), cleaned.try_cast("double"))


def is_finite_number(c: str | Column) -> Column:
    """True when the text is a finite number (never NULL)."""
    return is_finite(text_number(c))


def is_finite(x: str | Column) -> Column:
    """True when a double is present and finite (never NULL)."""
    return F.coalesce(F.abs(col(x)) < F.lit(float("inf")), F.lit(False))


def is_bad_number(c: str | Column) -> Column:
    """True when the text is present (not a missing token) but is not a number."""
    cleaned = clean_text(c)
    return F.coalesce(cleaned.isNotNull() & text_number(c).isNull(), F.lit(False))


def base_name(path: str | Column) -> Column:
    """The last path component."""
    return F.substring_index(col(path), "/", -1)


def folder_name(path: str | Column) -> Column:
    """The part of a path before its last '/' (empty text when there is none)."""
    return F.regexp_extract(col(path), r"^(.*)/[^/]*$", 1)


def day_from_file_name(path: str | Column) -> Column:
    """Day number: the integer between the first '_' and the next '_' or '.' of the base name."""
    after = F.split_part(base_name(path), F.lit("_"), F.lit(2))
    return F.substring_index(after, ".", 1).try_cast("int")


def minute_of_day(time_seconds: str | Column) -> Column:
    """Minute of day 0..1439 from seconds; negative and past-midnight times wrap."""
    return F.floor(F.pmod(col(time_seconds), F.lit(float(SECONDS_PER_DAY))) / 60).cast("int")


def cold_flag(cost: str | Column) -> Column:
    """1 when the dependency-deploy cost is above 0; a missing cost is warm."""
    return F.when(col(cost) > 0, 1).otherwise(0)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def eps_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / (denominator + 1e-6), the guarded ratio used for normalised volumes."""
    return col(numerator).cast("double") / (col(denominator) + F.lit(EPSILON))


def event_instant_seconds(day: str | Column, time_seconds: str | Column) -> Column:
    """Seconds since the trace start of a request: its day plus its time within the day."""
    return col(day).cast("double") * SECONDS_PER_DAY + F.pmod(col(time_seconds), F.lit(float(SECONDS_PER_DAY)))


def seconds_since_trace_start(ts: str | Column) -> Column:
    """Seconds from the trace start to a timestamp (zone-free, microsecond exact)."""
    start = F.lit(TRACE_START).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, col(ts).cast("timestamp_ntz")) / 1e6


def minute_start_timestamp(day: str | Column, minute: str | Column) -> Column:
    """Start of a (day, minute) as a timestamp, for event-time streaming."""
    secs = col(day).cast("bigint") * SECONDS_PER_DAY + col(minute).cast("bigint") * 60
    return F.timestamp_add("SECOND", secs, F.lit(TRACE_START).cast("timestamp_ntz")).cast("timestamp")
