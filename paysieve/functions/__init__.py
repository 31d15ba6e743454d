"""Column expressions shared by the screening jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from paysieve.functions.calendar import hour_span, utc_date, week_end, week_start
from paysieve.functions.parse import (
    parse_amount,
    parse_date,
    parse_datetime,
    parse_label,
    parse_time,
)
from paysieve.functions.ratios import percent, ratio, round_half_up
from paysieve.functions.text import strip_ws

__all__ = [
    "hour_span",
    "parse_amount",
    "parse_date",
    "parse_datetime",
    "parse_label",
    "parse_time",
    "percent",
    "ratio",
    "round_half_up",
    "strip_ws",
    "utc_date",
    "week_end",
    "week_start",
]
