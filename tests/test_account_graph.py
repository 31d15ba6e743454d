"""Risk and core numbers of accounts against dense solutions on small graphs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from paysieve.operators.cores import core_numbers
from paysieve.operators.risk_spread import risk_spread


def payments(spark, pairs):
    rows = spark.createDataFrame(pairs, "sender_account string, receiver_account string, amount long")
    return rows.withColumn("amount", rows.amount.cast("decimal(38,9)"))


def exact_risk(pairs, seeds):
    weight = Counter()
    for a, b, amount in pairs:
        if a and b and a != b and amount and amount > 0:
            weight[a, b] += 1
            weight[b, a] += 1
    names = sorted({a for a, _ in weight})
    at = {a: i for i, a in enumerate(names)}
    w = np.zeros((len(names),) * 2)
    for (a, b), n in weight.items():
        w[at[a], at[b]] = n
    matrix, right = np.eye(len(names)), np.zeros(len(names))
    for a in names:
        if a in seeds:
            right[at[a]] = 1
        else:
            matrix[at[a]] -= 0.85 * w[at[a]] / w[at[a]].sum()
    return dict(zip(names, np.linalg.solve(matrix, right)))


def graphs():
    draw = random.Random(4)
    star = [("hub", f"s{i}", 1) for i in range(300)] + [("s0", "alerted", 1)]
    chain = [(f"c{i}", f"c{i + 1}", 1 + i % 3) for i in range(60)] + [("c0", "alerted", 2)]
    apart = [("x1", "x2", 1), ("x2", "x3", 1), ("x3", "x1", 1), ("x1", "x1", 1), (None, "x1", 1), ("x9", "x1", 0), ("x9", "x2", None)]
    dense = [(f"d{draw.randrange(40)}", f"d{draw.randrange(40)}", 1) for _ in range(300)] + [("d1", "alerted", 1), ("d2", "alerted2", 1)]
    return star + chain + apart + dense


def test_risk_is_within_one_percent(spark):
    seeds = {"alerted", "alerted2", "d7"}
    pairs = graphs()
    expected = exact_risk(pairs, seeds)
    alerted = spark.createDataFrame([(a,) for a in [*seeds, "alerted", "unknown", None]], "account string")
    found = {r.account: r for r in risk_spread(payments(spark, pairs), alerted).collect()}
    assert set(found) == set(expected)
    for account, r in found.items():
        assert r.alerted == (account in seeds)
        assert r.risk == pytest.approx(expected[account], rel=0.01, abs=0), account
    assert found["x1"].risk == 0 and 0 < found["c60"].risk < 1e-12


def test_risk_without_payments_or_alerts(spark):
    nobody = spark.createDataFrame([], "account string")
    assert risk_spread(payments(spark, []), nobody).count() == 0
    assert {(r.account, r.alerted, r.risk) for r in risk_spread(payments(spark, [("a", "b", 1)]), nobody).collect()} == {("a", False, 0.0), ("b", False, 0.0)}


def peeled(pairs):
    """Core numbers by removing the account with the fewest counterparties again and again."""
    near = defaultdict(set)
    for a, b, amount in pairs:
        if a and b and a != b and amount and amount > 0:
            near[a].add(b)
            near[b].add(a)
    degree, core, k = {a: len(n) for a, n in near.items()}, {}, 0
    while near:
        a = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[a]))
        core[a] = k
        for b in near.pop(a):
            near[b].discard(a)
    return {a: (degree[a], core[a]) for a in core}


def test_core_numbers_equal_peeling(spark):
    draw = random.Random(5)
    clique = [(f"k{i}", f"k{j}", 1) for i in range(9) for j in range(i)]
    hub = [("busy", f"b{i}", 1) for i in range(500)]
    pairs = clique + hub + [("k0", "busy", 1), (None, "k1", 1), ("k1", "k1", 1), ("b1", "b2", -1)] + [(f"r{draw.randrange(60)}", f"r{draw.randrange(60)}", 1) for _ in range(260)]
    found = {r.account: (r.counterparties, r.core_number) for r in core_numbers(payments(spark, pairs)).collect()}
    assert found == peeled(pairs)
    assert found["busy"] == (501, 1) and found["k3"] == (8, 8)
