"""Landing of CSV deliveries written by hand, and the checklist on payments with known faults."""

import datetime as dt
import os

from paysieve.plans.checks import checklist
from paysieve.schemas import CSV_HEADERS, RAW_COLUMNS, RAW_SCHEMA

# Invented payments.
ROW = ["2025-03-06", "09:15:00", "0012345678", "2222222222", "1250.50", "Euro", "Euro", "Spain", "Italy", "Wire", "0", "Normal"]
QUOTED = ['"a, ""b"""', " 09:15 ", '""', "", *ROW[4:]]
QUOTED_VALUES = ['a, "b"', " 09:15 ", "", None, *ROW[4:]]


def deliver(path, header, *rows):
    os.makedirs(path.parent, exist_ok=True)
    path.write_text("\n".join([",".join(header), *(",".join(r) for r in rows), ""]), encoding="utf-8")


def landed(table):
    return sorted((tuple(r[c] for c in RAW_COLUMNS) + (r.source_file,) for r in table.collect()), key=str)


def expected(empty):
    quoted = tuple(empty if v == "" else v for v in QUOTED_VALUES)
    rows = [(*ROW, "a.csv"), (*quoted, "a.csv"), (*ROW, "b.csv"), (*ROW, "parts.csv"), (*ROW, "parts.csv")]
    return sorted(rows, key=str)


def deliveries(folder):
    deliver(folder / "a.csv", CSV_HEADERS, ROW, QUOTED)
    # Columns in another order, with one that nobody needs; and a delivery in two parts.
    deliver(folder / "b.csv", [*reversed(CSV_HEADERS), "Note"], [*reversed(ROW), "x"])
    deliver(folder / "parts.csv" / "part-0.csv", CSV_HEADERS, ROW)
    deliver(folder / "parts.csv" / "part-1.csv", CSV_HEADERS, ROW)
    deliver(folder / "wrong.csv", [*CSV_HEADERS[1:], "Day"], ROW)


def test_checklist_counts_faults(spark):
    changes = [{}, {}, {}, {"date_raw": "2025-02-30"}, {"amount_raw": "n/a"}, {"amount_raw": None}, {"sender_account_raw": None}]
    raw = [tuple((dict(zip(RAW_COLUMNS, ROW)) | change)[c] for c in RAW_COLUMNS) + ("a.csv", dt.datetime(2025, 3, 7)) for change in changes]
    found = {r.check: (r.expected, r.actual, r.passed) for r in checklist(spark.createDataFrame(raw, RAW_SCHEMA)).collect()}
    assert found == {
        "staged_rows": (7, 7, True),
        "null_transaction_date": (0, 1, False),
        "null_sender_account": (0, 1, False),
        "null_receiver_account": (0, 0, True),
        "null_amount": (0, 2, False),
        # Both unreadable amounts are the same payment once staged.
        "exact_duplicates": (0, 3, False),
        "alerts_add_up": (0, 0, True),
        "evaluation_rows": (3, 3, True),
    }
