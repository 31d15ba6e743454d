"""Both rules on made-up payments exactly on and just beyond each bound.

Every case has its own receiver.  The expected alerts follow from the
thresholds in the README and were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from paysieve.operators.evaluation import confusion, evaluate, flagged_counts
from paysieve.operators.rules import smurfing, structuring
from paysieve.operators.staging import stage
from paysieve.schemas import RAW_COLUMNS, RAW_SCHEMA

MON, TUE, WED, THU, SUN = ("2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-07")
POUND = "UK pounds"


def payments(case, amounts, senders, days, times=("10:00:00",), labels=("0",), currencies=(POUND,)):
    """One payment for each amount; the other lists repeat when they are shorter."""
    rows = []
    for i, amount in enumerate(amounts):
        time, day, sender, label, currency = (x[i % len(x)] for x in (times, days, senders, labels, currencies))
        value = dict.fromkeys(RAW_COLUMNS) | {
            "time_raw": time, "date_raw": day, "sender_account_raw": sender, "receiver_account_raw": case, "amount_raw": str(amount),
            "payment_currency_raw": currency, "received_currency_raw": currency, "is_laundering_raw": label,
        }
        rows.append((*(value[c] for c in RAW_COLUMNS), "made_up.csv", None))
    return rows


def fan_in(case, amounts, senders="ABCDEF", days=(TUE,), **other):
    return payments(case, amounts, senders, days, **other)


def repeated(case, amounts, days=(MON, TUE, WED), **other):
    return payments(case, amounts, "A", days, **other)


CASES = [
    fan_in("total at the bound", (3000, 3000, 4000), labels="1"),
    fan_in("total below", (3000, 3000, 3999.99), labels="1"),
    fan_in("single at the bound", (10000, 1, 1)),
    fan_in("single above", (10000.01, 1, 1)),
    fan_in("two senders", [4000] * 3, "AAB"),
    fan_in("two currencies", [4000] * 3, currencies=(POUND, POUND, "Euro")),
    fan_in("two weeks", [4000] * 3, days=(SUN, SUN, "2024-01-08"), times=("23:59:59", "23:59:59", "00:00:00")),
    fan_in("week over new year", [4000] * 3, days=("2024-12-30", "2024-12-31", "2025-01-05")),
    fan_in("amounts that do not count", (3000, 3000, 4000, 0, -50, "n/a")),
    fan_in("no currency", [4000] * 3, currencies=(None,)),
    fan_in("sender missing", [4000] * 3, ("A", "B", None)),
    repeated("all lower bounds", [2000] * 3, labels="?00"),
    repeated("48 hour borders", [2000] * 3, times=("10:59:00", "10:00:00", "10:01:00")),
    repeated("47 hour borders", [2000] * 3, times=("10:00:00", "10:00:00", "09:59:59")),
    repeated("two days", [2000] * 3, days=(MON, MON, THU)),
    repeated("average at the bound", (5000, 4000, 3000)),
    repeated("average above", (5000, 4000, 3000.01)),
    repeated("single payment above", (5000.01, 1000, 1000)),
    repeated("count and total at the bound", [3125] * 8),
    repeated("repeated total above", [3125] * 7 + [3125.01]),
    repeated("count above", [1000] * 9),
    repeated("repeated total below", (2000, 2000, 1999.99)),
    repeated("time missing", [2000] * 3, times=("10:00:00", "10:00:00", "25:61:00")),
    repeated("both rules", [2000] * 3, labels="1") + fan_in("both rules", [2500] * 2, "BC"),
]
FAN_IN = {"total at the bound", "single at the bound", "week over new year", "amounts that do not count", "no currency", "both rules"}
REPEATED = {"all lower bounds", "48 hour borders", "average at the bound", "count and total at the bound", "both rules"}


@pytest.fixture(scope="module")
def staged(spark):
    return stage(spark.createDataFrame([row for case in CASES for row in case], RAW_SCHEMA)).cache()


def test_alerts_at_the_bounds(staged):
    assert sorted(r.alerted_account for r in structuring(staged).collect()) == sorted(FAN_IN)
    assert sorted(r.alerted_account for r in smurfing(staged).collect()) == sorted(REPEATED)


def test_alerts_are_scored_by_payment(staged):
    alerts = structuring(staged), smurfing(staged)
    found = {r.rule_name: r for r in evaluate(confusion(flagged_counts(staged, *alerts))).collect()}
    got = {name: tuple(r[c] for c in ("true_positives", "false_positives", "false_negatives", "true_negatives")) for name, r in found.items()}
    assert got == {"STRUCTURING": (6, 14, 3, 69), "SMURFING": (3, 16, 6, 67), "ALL_RULES": (6, 30, 3, 53)}
