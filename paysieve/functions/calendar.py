"""Calendar helpers: rule weeks, hour spans and load days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(date: Column | str) -> Column:
    """Monday on or before the date: the start of the rule week."""
    return F.trunc(_col(date), "week")


def week_end(start: Column | str) -> Column:
    """Sunday closing the rule week that starts on ``start``."""
    return F.date_add(_col(start), 6)


def hour_span(first: Column | str, last: Column | str) -> Column:
    """Hour boundaries crossed between two zoneless datetimes.

    Counted as ``24 * days + hour(last) - hour(first)`` so Monday 10:59 to
    Wednesday 10:01 is 48, independent of the session time zone.
    """
    f, l_ = _col(first), _col(last)
    days = F.datediff(F.to_date(l_), F.to_date(f))
    return (F.lit(24) * days + F.hour(l_) - F.hour(f)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
