"""Euro amounts are exact at any size."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

from paysieve.operators import fx


def test_euro_amounts_are_exact(spark):
    day = dt.date(2025, 3, 4)
    amounts = ["10000000000000000000", "-12345678901234567890.123456789", "0.000000005", "99999999.999999999",
               "1250000000000000000000000000.000000001", "-0.5", "0", None]
    rate = Decimal("1.1234567891")
    tx = spark.createDataFrame(
        [("s", "r", day, "X", a and Decimal(a)) for a in amounts],
        "sender_account string, receiver_account string, transaction_date date, payment_currency string, amount decimal(38,9)",
    )
    rates = spark.createDataFrame([(day, "X", rate)], "rate_date date, currency string, eur_per_unit decimal(20,10)")
    got = {r.amount: r.amount_eur for r in fx.to_eur(tx, rates).collect()}
    with localcontext(prec=80):
        for a in filter(None, amounts):
            assert got[Decimal(a)] == (Decimal(a) * rate).quantize(Decimal("1e-9"), ROUND_HALF_UP)
    assert got[None] is None
