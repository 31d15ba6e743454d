"""Safe parsing of landed text into typed values.

Each parser first checks the exact layout with a regular expression and only
then casts, so a malformed value becomes NULL and the row survives.  The
checks are stricter than Spark's casts alone, which accept partial dates such
as ``2024-01``, surrounding blanks or trailing text.  Casts to zoneless types
make results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LAYOUT = r"^\d{4}-\d{1,2}-\d{1,2}\z"
TIME_LAYOUT = r"^\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?\z"
DECIMAL_LAYOUT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A valid time of day that is written in full already.
FULL_TIME = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
INTEGER_LAYOUT = r"^[+-]?\d+\z"

# A fixed day used to validate a time of day on its own.
_ANCHOR_DAY = "2000-01-01 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """``yyyy-M-d`` with a real calendar date, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DATE_LAYOUT), t.try_cast("date"))


def _time_of_day(t: Column) -> Column:
    # Hour 0-23, minute and second 0-59 are enforced by the cast itself.
    return F.when(t.rlike(TIME_LAYOUT), F.concat(F.lit(_ANCHOR_DAY), t).try_cast("timestamp_ntz"))


def parse_time(text: Column | str) -> Column:
    """``H:M:S`` (hour 0-23, minute and second 0-59, optional fraction) as ``HH:mm:ss``."""
    t = _col(text)
    return F.when(t.rlike(FULL_TIME), t).otherwise(F.substring(_time_of_day(t).cast("string"), 12, 8))


def parse_datetime(date_text: Column | str, time_text: Column | str) -> Column:
    """Zoneless timestamp of a valid date and a valid time, fraction kept; else NULL."""
    d, t = _col(date_text), _col(time_text)
    text = F.concat(d, F.lit(" "), t)
    return F.when(d.rlike(DATE_LAYOUT) & t.rlike(TIME_LAYOUT), text.try_cast("timestamp_ntz"))


def parse_amount(text: Column | str) -> Column:
    """Decimal literal rounded half up to 9 places; NULL beyond 29 integer digits."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_LAYOUT), t.try_cast("decimal(38,9)"))


def parse_label(text: Column | str) -> Column:
    """Optional sign and digits as a bigint; anything else, ``1.0`` included, is NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_LAYOUT), t.try_cast("bigint"))
