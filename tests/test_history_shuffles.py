"""The alert history adds up each weekly group where one shuffle has brought it together."""

from __future__ import annotations

import pytest

from paysieve.operators.rules import SMURFING, STRUCTURING
from paysieve.plans.history import _state

ROWS = (
    "sender_account string, receiver_account string, period_start date, payment_currency string, "
    "transaction_date date, transaction_datetime timestamp_ntz, amount decimal(38,9), load_day date"
)


@pytest.mark.parametrize("rule", [STRUCTURING, SMURFING])
def test_state_shuffles_payments_once(spark, rule):
    rows = spark.createDataFrame([("a", "b", None, "Euro", None, None, None, None)], ROWS)
    plan = _state(rows, rule)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
