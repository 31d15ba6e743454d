"""Chains, loops and sources of money against plain searches and queues in Python."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from paysieve.operators import transfers as tr
from paysieve.plans.transfers import screen_transfers
from paysieve.sources.tables import read_transfer_lines
from paysieve.streaming.forwarding import stream_forwarding, transfer_stream

SCHEMA = "line_id long, sender_account string, receiver_account string, payment_currency string, transaction_datetime timestamp_ntz, amount decimal(38,9)"
START = dt.datetime(2025, 3, 3)


def invented(seed, accounts, number):
    """Made-up transfers among few accounts, so that money often moves on and comes back."""
    draw = random.Random(seed)
    names = [f"a{i}" for i in range(accounts)]
    rows = []
    for i in range(number):
        amount = Decimal(draw.choice([1000, 1000, 990, 950, 900, 899, 500])) + Decimal(draw.choice([0, 0, 1])) / 10**9
        rows.append((draw.choice([i, 10_000 - i]), draw.choice(names), draw.choice(names), draw.choice(["Euro", "Euro", "Yen"]), START + dt.timedelta(hours=draw.randrange(300)), amount))
    rows += [(20_000, None, "a1", "Euro", START, Decimal(5)), (20_001, "a1", "a2", None, START, Decimal(5)), (20_002, "a1", "a2", "Euro", None, Decimal(5)), (20_003, "a1", "a2", "Euro", START, None)]
    return list({r[0]: r for r in rows}.values())


def valid(rows):
    return [r for r in rows if None not in r and r[5] > 0 and r[1] != r[2]]


def followers(rows):
    found = defaultdict(list)
    for p in rows:
        for q in rows:
            wait = q[4] - p[4]
            if p[2] == q[1] and q[2] != p[1] and p[3] == q[3] and dt.timedelta(0) < wait <= dt.timedelta(hours=72) and p[5] * 9 / 10 <= q[5] <= p[5]:
                found[p[0]].append(q)
    return found


def every_chain(rows):
    after = {i: min(q, key=lambda r: (r[4], r[0]))[0] for i, q in followers(rows).items()}
    found = []
    for start in set(after) - set(after.values()):
        chain = [start]
        while chain[-1] in after:
            chain.append(after[chain[-1]])
        if len(chain) > 2:
            found.append(chain)
    return sorted(found)


def every_loop(rows):
    """All loops by depth-first search; the first that closes for each start."""
    after, found = followers(rows), {}

    def search(start, chain):
        last = chain[-1]
        if last[2] == start[1]:
            key = (last[4], last[0], len(chain), [r[0] for r in reversed(chain)])
            found[start[0]] = min(found.get(start[0], key), key)
            return
        for q in after[last[0]]:
            search(start, [*chain, q])

    for p in rows:
        search(p, [p])
    return {i: list(reversed(key[3])) for i, key in found.items()}


def queue(rows):
    """Spending from a queue of income, payment by payment."""
    events = defaultdict(list)
    for line, sender, receiver, currency, when, amount in rows:
        events[receiver, currency].append((when, line, amount, True))
        events[sender, currency].append((when, line, amount, False))
    found = []
    for (account, currency), own in events.items():
        waiting = deque()
        for _, line, amount, income in sorted(own):
            if income:
                waiting.append([line, amount])
                continue
            while amount and waiting:
                part = min(amount, waiting[0][1])
                found.append((line, waiting[0][0], account, currency, part))
                amount -= part
                waiting[0][1] -= part
                if not waiting[0][1]:
                    waiting.popleft()
            if amount:
                found.append((line, None, account, currency, amount))
    return found


@pytest.fixture(params=[(1, 4, 60), (2, 6, 120), (3, 12, 250)], ids=["4 accounts", "6 accounts", "12 accounts"])
def rows(request):
    return invented(*request.param)


def test_chains(spark, rows):
    found = tr.layering_chains(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.line_ids for r in found) == every_chain(valid(rows))
    by_id = {r[0]: r for r in rows}
    for r in found:
        first, last = by_id[r.line_ids[0]], by_id[r.line_ids[-1]]
        assert (r.first_line_id, r.hops) == (first[0], len(r.line_ids))
        assert (r.origin_account, r.destination_account, r.started_at, r.ended_at, r.first_amount, r.last_amount) == (first[1], last[2], first[4], last[4], first[5], last[5])


def test_loops(spark, rows):
    found = tr.circular_flows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.first_line_id: r.line_ids for r in found} == every_loop(valid(rows))
    assert len(found) == len({r.first_line_id for r in found})


def test_funds(spark, rows):
    found = [tuple(r) for r in tr.trace_funds(spark.createDataFrame(rows, SCHEMA)).collect()]
    order = lambda r: (r[0], r[1] or -1)
    assert sorted(found, key=order) == sorted(queue(valid(rows)), key=order)


def test_funds_of_landed_lines(spark, odd_dir):
    staged = tr.stage_transfers(read_transfer_lines(spark, odd_dir))
    rows = [tuple(r) for r in tr.usable(staged).select(*tr.PAYMENT).collect()]
    assert len(rows) > 20 and {tuple(r) for r in tr.trace_funds(staged).collect()} == set(queue(rows))


def test_no_transfers(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [f(none).count() for f in (tr.layering_chains, tr.circular_flows, tr.trace_funds)] == [0, 0, 0]


def test_screening_run_keeps_every_line(spark, small_dir):
    for _ in range(2):
        accounts = screen_transfers(read_transfer_lines(spark, small_dir))
    lines = read_transfer_lines(spark, small_dir).count()
    staged, aside, chains, loops = (spark.table(t) for t in ("stg_transfers", "quarantined_transfers", "transfer_chains", "transfer_loops"))
    assert staged.count() + aside.count() == lines and aside.count() > 0
    assert tr.usable(staged).count() == staged.count() and tr.usable(aside).count() == 0
    by_id, rows = {r.line_id: r for r in staged.collect()}, {}
    for chain in chains.collect():
        path = [by_id[i] for i in chain.line_ids]
        roles = {("started", path[0].sender_account), ("ended", path[-1].receiver_account)} | {("forwarded", p.receiver_account) for p in path[:-1]}
        for role, account in roles:
            rows.setdefault(account, defaultdict(int))[role] += 1
    for loop in loops.collect():
        rows.setdefault(loop.account, defaultdict(int))["loops"] += 1
    assert {tuple(r) for r in accounts.collect()} == {(a, n["started"], n["forwarded"], n["ended"], n["loops"]) for a, n in rows.items()}
    assert sum(n["started"] for n in rows.values()) == chains.count() > 0


def test_forwarding_alerts_survive_a_stop(spark, small_dir, tmp_path):
    lines = read_transfer_lines(spark, small_dir)
    middle = lines.selectExpr("percentile_approx(ingested_at, 0.5)").first()[0]
    for i, part in enumerate((lines.where(lines.ingested_at <= middle), lines.where(lines.ingested_at > middle))):
        part.repartitionByRange(3, "ingested_at").write.mode("append").parquet(f"{tmp_path}/landed")
        found = stream_forwarding(transfer_stream(spark, f"{tmp_path}/landed", 2), f"{tmp_path}/out", f"{tmp_path}/progress").collect()
    staged = tr.stage_transfers(lines, keep=("ingested_at",))
    taken = [r for r in tr.usable(staged).select(*tr.PAYMENT, "ingested_at").collect() if (r.ingested_at.date() - r.transaction_datetime.date()).days <= 14]
    by_id = {r.line_id: r for r in taken}
    expected = set()
    for line, after in followers([tuple(r)[:6] for r in taken]).items():
        p, q = by_id[line], min(after, key=lambda r: (r[4], r[0]))
        expected.add((line, p.receiver_account, q[0], p.payment_currency, p.transaction_datetime, q[4], p.amount, q[5]))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
    assert spark.read.parquet(f"{tmp_path}/out/late").count() == tr.usable(staged).count() - len(taken)


def test_few_ways_do_not_shuffle_all_steps(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        steps, ways = spark.range(1000), spark.range(10)
        plans = [tr._few(ways, most).join(steps, "id")._jdf.queryExecution().sparkPlan().toString() for most in (10, 9)]
        assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
