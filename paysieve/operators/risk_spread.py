"""How closely accounts are tied to alerted ones: a risk that spreads along payments.

An alerted account has risk 1.  Any other has 0.85 times the average risk of
those it deals with, weighted by payments.  That is the chance that a walk from
account to account reaches an alerted one when it ends at each step with
probability 0.15, and a sparse system of linear equations.

Accounts with at most two others left to deal with are taken out first, many at
a time: their walks go straight on to their neighbours.  This removes most
accounts of a payment graph and any long chain.  For the rest, a lower and an
upper bound close in on the solution until they are within 1%.  Only positive
numbers are added, multiplied and divided, so tiny risks far from any alert are
as exact as large ones.  No account's payments are ever gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.storage import checkpoint

PASSED_ON = 0.85
#: Upper and lower bounds end up this close to each other, as a share.
CLOSE = 0.01
#: Accounts are taken out as long as a round removes such a share of those left.
WORTHWHILE = 0.02


def counterparties(tx: DataFrame) -> DataFrame:
    """(account, other, payments) for all accounts that deal with each other, in both directions."""
    pairs = tx.where((F.col("amount") > 0) & (F.col("sender_account") != F.col("receiver_account"))).groupBy("sender_account", "receiver_account").agg(
        F.count("*").alias("payments")
    )
    both = pairs.toDF("account", "other", "payments").unionAll(pairs.toDF("other", "account", "payments").select("account", "other", "payments"))
    return both.groupBy("account", "other").agg(F.sum("payments").alias("payments"))


def _take_out(edges: DataFrame, nodes: DataFrame, round_number: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove accounts with one or two neighbours, no two of them neighbours of each other.

    ``edges`` are (src, dst, weight) in both directions and ``nodes`` (node,
    ends, alerted): the weights with which a walk leaves a node.  Returns both
    without the removed nodes, and these with their neighbours.
    """
    few = edges.groupBy("src").agg(F.count("*").alias("n")).where("n <= 2")
    few = few.select(F.col("src").alias("node"), F.xxhash64("src", F.lit(round_number)).alias("turn"))
    own, other = few.toDF("src", "own"), few.toDF("dst", "others")
    first = F.col("others").isNull() | (F.struct("own", "src") < F.struct("others", "dst"))
    out = (
        edges.join(own, "src")
        .join(other, "dst", "left")
        .groupBy(F.col("src").alias("node"))
        .agg(F.collect_list(F.struct("dst", "weight")).alias("near"), F.every(first).alias("chosen"))
        .where("chosen")
        .join(nodes, "node")
        .withColumn("total", F.expr("ends + alerted + aggregate(near, 0d, (sum, x) -> sum + x.weight)"))
        .select("node", "near", "ends", "alerted", "total")
    )
    out = checkpoint(out)
    gone = out.select("node")
    passed = out.select("ends", "alerted", "total", F.inline("near")).select(
        F.col("dst").alias("node"), (F.col("ends") * F.col("weight") / F.col("total")).alias("ends"), (F.col("alerted") * F.col("weight") / F.col("total")).alias("alerted")
    )
    nodes = nodes.join(gone, "node", "left_anti").unionByName(passed).groupBy("node").agg(F.sum("ends").alias("ends"), F.sum("alerted").alias("alerted"))
    a, b = F.col("near")[0], F.col("near")[1]
    through = out.where(F.size("near") == 2).select(a["dst"].alias("src"), b["dst"].alias("dst"), (a["weight"] * b["weight"] / F.col("total")).alias("weight"))
    kept = edges.join(gone.toDF("src"), "src", "left_anti").join(gone.toDF("dst"), "dst", "left_anti").select("src", "dst", "weight")
    edges = kept.unionAll(through).unionAll(through.select("dst", "src", "weight")).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    return checkpoint(edges), checkpoint(nodes), out


def _close_in(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, risk) from bounds that approach the solution from both sides."""
    totals = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("weight"))
    nodes = nodes.join(totals, "node", "left").select("node", "alerted", (F.col("ends") + F.col("alerted") + F.coalesce("weight", F.lit(0.0))).alias("total"))
    nodes = checkpoint(nodes)
    bounds, reached = nodes.select("node", F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), -1
    while True:
        # A few steps at a time keep plans short and checkpoints rare.
        for _ in range(4):
            sums = edges.join(bounds.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node")).agg(
                *(F.sum(F.col("weight") * F.col(c)).alias(c) for c in ("low", "high"))
            )
            bounds = nodes.join(sums, "node", "left").select("node", *(((F.col("alerted") + F.coalesce(c, F.lit(0.0))) / F.col("total")).alias(c) for c in ("low", "high")))
        bounds = checkpoint(bounds)
        now = bounds.agg(F.count_if(F.expr("low > 0")).alias("reached"), F.count_if(F.expr(f"low > 0 and high > low * {1 + CLOSE}")).alias("apart")).first()
        # Where no walk has arrived while others no longer spread, none ever will.
        if now["apart"] == 0 and now["reached"] == reached:
            return bounds.select("node", F.when(F.col("low") > 0, (F.col("low") + F.col("high")) / 2).otherwise(0.0).alias("risk"))
        reached = now["reached"]


def risk_spread(tx: DataFrame, alerted_accounts: DataFrame) -> DataFrame:
    """Risk of every account that pays or is paid by another one.

    ``tx`` are staged payments and ``alerted_accounts`` has the column account.
    Returns account, alerted and risk: 1 for alerted accounts, exactly 0
    without any path to one, and within 1% of the exact solution otherwise.
    Payments without amount above 0 or without one of their accounts, and those
    from an account to itself, don't count; repeated ones count each.
    """
    pairs = checkpoint(counterparties(tx))
    seeds = checkpoint(pairs.select("account").distinct().join(alerted_accounts.select("account").distinct(), "account", "left_semi"))
    free = pairs.join(seeds, "account", "left_anti")
    is_seed = seeds.select(F.col("account").alias("other"), F.lit(True).alias("seed"))
    free = free.join(is_seed, "other", "left")
    weight = F.col("payments").cast("double")
    nodes = checkpoint(free.groupBy(F.col("account").alias("node")).agg(
        (F.sum(weight) * (1 - PASSED_ON)).alias("ends"), F.sum(F.when(F.col("seed"), weight * PASSED_ON).otherwise(0.0)).alias("alerted")
    ))
    edges = checkpoint(free.where(F.col("seed").isNull()).select(F.col("account").alias("src"), F.col("other").alias("dst"), (weight * PASSED_ON).alias("weight")))

    taken_out: list[DataFrame] = []
    left = nodes.count()
    while left:
        edges, nodes, out = _take_out(edges, nodes, len(taken_out))
        taken_out.append(out)
        before, left = left, nodes.count()
        if before - left < WORTHWHILE * before:
            break

    solved = [_close_in(edges, nodes)]
    for out in reversed(taken_out):
        near = out.select("node", "alerted", "total", F.inline("near"))
        known = reduce(DataFrame.unionAll, solved).toDF("dst", "risk")
        risk = near.join(known, "dst").groupBy("node", "alerted", "total").agg(F.sum(F.col("weight") * F.col("risk")).alias("sum"))
        solved.append(checkpoint(risk.select("node", ((F.col("alerted") + F.col("sum")) / F.col("total")).alias("risk"))))
    others = reduce(DataFrame.unionAll, solved).select(F.col("node").alias("account"), F.lit(False).alias("alerted"), "risk")
    return seeds.select("account", F.lit(True).alias("alerted"), F.lit(1.0).alias("risk")).unionAll(others)
