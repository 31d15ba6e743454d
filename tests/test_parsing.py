"""Staging parsers on hand-made edge cases, under two session time zones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paysieve.functions import parse_amount, parse_date, parse_datetime, parse_label, parse_time, strip_ws


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_dates_times_and_datetimes(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = [
            ("2024-1-5", "9:05:00"),
            ("2024", "10:35"),
            ("2024-01", "24:00:00"),
            ("2024/01/05", "10:35:19+02:00"),
            ("2024-02-30", "25:61:00"),
            ("2024-01-05 junk", ""),
            ("2024-03-10", "02:30:00"),
            ("2024-03-10", "2:30:00.5"),
        ]
        df = spark.createDataFrame(rows, "d string, t string")
        got = df.select(parse_date("d"), parse_time("t"), parse_datetime("d", "t")).collect()
        assert [tuple(r) for r in got] == [
            (dt.date(2024, 1, 5), "09:05:00", dt.datetime(2024, 1, 5, 9, 5)),
            (None, None, None),
            (None, None, None),
            (None, None, None),
            (None, None, None),
            (None, None, None),
            (dt.date(2024, 3, 10), "02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
            (dt.date(2024, 3, 10), "02:30:00", dt.datetime(2024, 3, 10, 2, 30, 0, 500000)),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_amounts_labels_and_trimming(spark):
    amounts = ["1e3", "0.0000000005", "1,000.5", "1_000", "NaN", "-12.5", "n/a", "1" * 30]
    df = spark.createDataFrame([(a,) for a in amounts], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [Decimal("1000"), Decimal("0.000000001"), None, None, None, Decimal("-12.5"), None, None]

    labels = ["1", "0", "1.0", "0.6", "?", "yes", "+1", ""]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in labels], "l string").select(parse_label("l")).collect()]
    assert got == [1, 0, None, None, None, None, 1, None]

    # Account numbers wrapped in tabs, no-break and ideographic spaces (made up for the test).
    raw = ["\t007\t", " 007 ", "　007 ", " 0 07 "]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in raw], "s string").select(strip_ws("s")).collect()]
    assert got == ["007", "007", "007", "0 07"]
