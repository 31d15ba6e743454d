"""All measures of the rules and their scores come from one shuffle of the payments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paysieve.operators import evaluation as ev
from paysieve.operators import rules as ru

COLUMNS = "sender_account string, receiver_account string, payment_currency string, transaction_date date, transaction_datetime timestamp_ntz, amount decimal(38,9), is_laundering bigint"


def payments(spark):
    """Payments of two weeks with missing accounts, labels beyond 0 and 1, and amounts of 0."""
    rows = []
    for i in range(400):
        day = dt.datetime(2025, 3, 3) + dt.timedelta(days=i % 14, hours=i % 23)
        sender = None if i % 41 == 0 else f"s{i % 9}"
        receiver = None if i % 37 == 0 else f"r{i % 5}"
        rows.append((sender, receiver, "Euro", day.date(), day, Decimal(i % 13 * 150), (0, 1, 0, None, 2)[i % 5 if i % 3 else 0]))
    return spark.createDataFrame(rows, COLUMNS)


def test_groups_shuffle_payments_once(spark):
    for activity in (ru.pair_weeks, ru.pair_activity):
        plan = activity(payments(spark))._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("HashAggregate") == 2 and "Expand" not in plan


def test_payments_are_grouped_after_the_shuffle(spark):
    plan = ru.pair_weeks(payments(spark))._jdf.queryExecution().executedPlan().toString()
    grouped, *before = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in grouped and len(before) == 1 and "HashAggregate" not in before[0]


def test_counts_of_groups_equal_counts_of_payments(spark):
    tx = payments(spark)
    counted = ev.flagged_counts(tx, ru.structuring(tx), ru.smurfing(tx))
    pairs = ru.pair_weeks(tx)
    grouped = ev.group_counts(pairs, *ru.alerted_groups(pairs))
    expected = {tuple(r) for r in ev.confusion(counted).collect()}
    assert {tuple(r) for r in ev.confusion(grouped).collect()} == expected
    assert sum(r[2] for r in expected) > 0
    assert ev.overlap(grouped).collect() == ev.overlap(counted).collect()


def test_alerts_of_both_rules_take_one_shuffle(spark):
    plan = ru.alerted_weeks(ru.pair_weeks(payments(spark)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_alerted_pairs_keep_their_own_measures(spark):
    tx = payments(spark)
    pairs = ru.pair_weeks(tx)
    _, senders = ru.by_rule(ru.alerted_weeks(pairs))
    expected = ru.pair_measures(pairs).where(ru.threshold_condition(ru.SMURFING_DEFAULTS))
    found = {tuple(r) for r in senders.select(*expected.columns).collect()}
    assert found == {tuple(r) for r in expected.collect()} and found
