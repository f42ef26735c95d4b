"""Date and time expressions (session time zone is UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message creation time as text, e.g. ``Sun Mar 01 00:02:38 +0000 2026``.
# The leading day name is dropped before parsing, since Spark's parser
# does not read day-of-week names.
MESSAGE_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"
# Long-form date shown next to a post, e.g. ``March 4, 2026 3:07 PM``.
LONG_DATE_FORMAT = "MMMM d, yyyy h:mm a"
# Row key of a count time series: the time cut to the second.
ROW_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss"
# English month names for long-form dates.
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / F.lit(3600)) * F.lit(3600))


def _utc_parts(ts: Column | str) -> tuple[Column, Column, Column, Column]:
    """(UTC date, hour, minute, second) of an instant from its epoch seconds."""
    secs = F.unix_seconds(_c(ts))
    sod = secs - F.floor(secs / F.lit(86400)) * F.lit(86400)
    return (utc_date(ts), (sod / F.lit(3600)).cast("int"), ((sod / F.lit(60)) % 60).cast("int"),
            (sod % 60).cast("int"))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def message_time(created_at: Column | str) -> Column:
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    return F.try_to_timestamp(F.substring(c, 5, 64), F.lit(MESSAGE_TIME_FORMAT))


def message_day(created_at: Column | str) -> Column:
    return utc_date(message_time(created_at))


def long_date(ts: Column | str) -> Column:
    """``March 4, 2026 3:07 PM`` in UTC (pattern ``LONG_DATE_FORMAT``),
    assembled from UTC parts so no session zone or daylight-saving gap
    can shift it."""
    day, hour, minute, _ = _utc_parts(ts)
    month = F.get(F.array(*[F.lit(m) for m in MONTHS]), F.month(day) - 1)
    hour12 = ((hour + 11) % 12) + 1
    return F.concat(month, F.lit(" "), F.dayofmonth(day).cast("string"), F.lit(", "),
                    F.year(day).cast("string"), F.lit(" "), hour12.cast("string"), F.lit(":"),
                    _two(minute), F.lit(" "), F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")))


def age_seconds(ts: Column | str, as_of: dt.datetime) -> Column:
    """Whole seconds from ``ts`` to ``as_of``, truncated toward zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
    return ((micros - F.unix_micros(c)) / F.lit(1_000_000)).cast("long")


def row_key(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC (pattern ``ROW_KEY_FORMAT``)."""
    day, hour, minute, second = _utc_parts(ts)
    return F.concat(day.cast("string"), F.lit(" "), _two(hour), F.lit(":"), _two(minute), F.lit(":"),
                    _two(second))
