"""Ratios and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL on a zero or NULL denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_up(value: Column | str, places: int) -> Column:
    """Round half up (away from zero on ties), as Spark's ``round`` does."""
    return F.round(_col(value), places)


def percent(value: Column | str, places: int = 4) -> Column:
    """A ratio as a percentage rounded half up to ``places`` decimals."""
    return F.round(_col(value) * F.lit(100.0), places)
