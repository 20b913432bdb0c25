"""Calendar-day arithmetic on order timestamps and yyyyMMdd strings.

Order times are TIMESTAMP_NTZ (local wall time), so a calendar day is simply the
date part; no zone conversion is involved. Spark skips no Parquet row groups by a
TIMESTAMP_NTZ bound; orders landed by day (``aerotag.sources.order_days``) are pruned
by their day instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """A date from a date, a datetime or an ISO-8601 string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(day: DateLike) -> Column:
    """TIMESTAMP_NTZ literal for 00:00:00 of ``day``."""
    return F.lit(as_date(day).isoformat() + " 00:00:00").cast("timestamp_ntz")


def on_or_after_day(ts: Column, day: DateLike) -> Column:
    """``ts`` falls on ``day`` or later."""
    return ts >= midnight(day)


def within_days(ts: Column, first: DateLike, last: DateLike) -> Column:
    """``ts`` falls on a calendar day from ``first`` to ``last`` inclusive."""
    return (ts >= midnight(first)) & (ts < midnight(as_date(last) + dt.timedelta(days=1)))


def age_days(ts: Column, as_of: DateLike) -> Column:
    """Whole calendar days from the date of ``ts`` to ``as_of``; negative for later dates."""
    return F.datediff(F.lit(as_date(as_of)), F.to_date(ts))


def yyyymmdd(ts: Column) -> Column:
    """The calendar date of ``ts`` as an eight-digit yyyyMMdd string."""
    return F.date_format(ts, "yyyyMMdd")


def parse_yyyymmdd(s: Column) -> Column:
    """DATE of a yyyyMMdd string; null for anything that is not a real calendar date."""
    strict = s.rlike("^[0-9]{8}$")
    return F.when(strict, F.try_to_date(s, "yyyyMMdd"))


def day_span(start: Column, end: Column) -> Column:
    """Signed days from ``start`` to ``end`` (yyyyMMdd strings); null if either is invalid."""
    return F.datediff(parse_yyyymmdd(end), parse_yyyymmdd(start))
