"""Calendar expressions in UTC, independent of the session time zone.

A ``timestamp`` value is an instant. Its UTC calendar day comes from integer arithmetic on
microseconds since the epoch, floored toward minus infinity, so 1969-12-31 23:59:59 falls
on 1969-12-31 whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_div(micros: Column, unit: int) -> Column:
    # exact: the numerator is a multiple of unit, and the quotient fits a double mantissa
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(col: Column, dtype: T.DataType | None = None, strict: bool = False) -> Column:
    """The UTC calendar date of ``col`` as ``date``; null stays null.

    ``timestamp`` is taken as an instant, ``timestamp_ntz`` as a UTC wall-clock time,
    ``date`` as it is. Strings are cast leniently (bad text gives null), or with
    ``strict`` so that bad text fails the query.
    """
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(col)
    if isinstance(dtype, T.StringType):
        col = F.to_timestamp(col) if strict else col.try_cast("timestamp")
    return F.date_from_unix_date(_floor_div(F.unix_micros(col), MICROS_PER_DAY).cast("int"))


def utc_date_parts(col: Column, dtype: T.DataType | None = None,
                   strict: bool = False) -> tuple[Column, Column, Column]:
    """UTC (year, month, day of month) of ``col`` as ints; all null when ``col`` is null."""
    day = utc_date(col, dtype, strict)
    return (F.year(day).cast("int"), F.month(day).cast("int"), F.dayofmonth(day).cast("int"))


def utc_hour_start(col: Column) -> Column:
    """The instant ``col`` truncated to its UTC hour."""
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(col: Column) -> Column:
    """UTC hour of day, 0-23, as int."""
    return _floor_div(F.pmod(F.unix_micros(col), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_weekday(col: Column) -> Column:
    """UTC day of week, 1 = Sunday ... 7 = Saturday, as int."""
    return F.dayofweek(utc_date(col)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microseconds, as double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a (fractional) number of seconds, to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + F.round(seconds * F.lit(MICROS_PER_SECOND)).cast("long"))


# Date texts accepted by the strict parser: yyyy-MM-dd, or yyyy-MM-dd then 'T' or a space,
# HH:mm:ss, an optional fraction of 1-6 digits and an optional Z or +HH:MM / -HH:MM offset.
DATE_TEXT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_date_text(text: Column) -> Column:
    """Strictly parse a date text into a ``timestamp``; any other text gives null.

    A bare date means midnight UTC, a missing offset means UTC, and impossible calendar
    dates such as 2023-02-29 give null rather than rolling over.
    """
    # A text that matches has its digits in fixed places; only the end varies in length.
    def digits(at: int, n: int = 2) -> Column:
        return F.substring(text, at, n).cast("int")

    matches = text.rlike(DATE_TEXT_PATTERN)
    has_time = F.length(text) > 10
    ending = F.substring(text, 20, 40)
    fraction = F.rpad(F.regexp_extract(ending, r"^\.(\d+)", 1), 6, "0")
    seconds = F.when(has_time, F.concat(F.substring(text, 18, 2), F.lit("."), fraction)).otherwise(F.lit("0")) \
        .cast("decimal(8,6)")
    zone = F.when(ending.rlike(r"[+-]"), F.right(text, F.lit(6))).otherwise(F.lit("UTC"))
    stamp = F.try_make_timestamp(
        digits(1, 4), digits(6), digits(9), F.when(has_time, digits(12)).otherwise(F.lit(0)),
        F.when(has_time, digits(15)).otherwise(F.lit(0)), seconds, zone)
    return F.when(matches, stamp)
