"""Calendar helpers for sale timestamps (``timestamp_ntz``, no zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """The first day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def days_until(ts: Column | str, as_of: dt.date | str) -> Column:
    """Calendar days from the date part of ``ts`` to ``as_of`` (negative if later)."""
    return F.datediff(F.lit(_as_date(as_of)), F.to_date(_col(ts)))


def recency_band(days: Column | str) -> Column:
    """``Recent`` up to 30 days, ``Active`` up to 90, ``At Risk`` up to 180, else ``Churned``."""
    d = _col(days)
    return (
        F.when(d <= 30, "Recent")
        .when(d <= 90, "Active")
        .when(d <= 180, "At Risk")
        .otherwise("Churned")
    )


def day_start(value: dt.date | str) -> Column:
    """Midnight at the start of a calendar day, as a ``timestamp_ntz`` literal."""
    return timestamp_literal(dt.datetime.combine(_as_date(value), dt.time()))


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is applied."""
    ts = as_timestamp(value)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Parse a parameter into a naive ``datetime``."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def as_date(value: dt.date | str) -> dt.date:
    return _as_date(value)
