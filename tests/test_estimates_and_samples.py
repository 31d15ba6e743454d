"""Approximate aggregates, samples and the risk model against exact brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paysieve.operators import approx
from paysieve.plans import jobs


def test_heavy_receivers_bounds(spark, odd_dir):
    tx = jobs.staged(spark, odd_dir)
    exact = {r.receiver_account: r.n for r in tx.where(F.col("receiver_account").isNotNull())
             .groupBy("receiver_account").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.receiver_account: r.estimated_payments for r in approx.heavy_receivers(tx.repartition(7)).collect()}
    assert all(c < 0.01 * n or a in got for a, c in exact.items())
    assert all(exact[a] >= 0.005 * n for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.005 * n for a in got)


def test_quantiles_and_distinct_estimates(spark, odd_dir):
    tx = jobs.staged(spark, odd_dir)
    amounts = sorted(float(r.amount) for r in tx.where(F.col("amount").isNotNull()).select("amount").collect())
    n = len(amounts)
    q = approx.approx_quantiles(tx).collect()[0]
    for name, p in zip(["p01", "p25", "p50", "p75", "p99"], approx.PERCENTILES):
        ranks = [i for i, v in enumerate(amounts) if v == q[name]]
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)
    exact = tx.select(F.explode(F.array("sender_account", "receiver_account")).alias("a")).where(
        F.col("a").isNotNull()).distinct().count()
    est = approx.approx_accounts(tx).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_review_sample_is_unflagged_and_exact(spark, small_dir):
    sample = jobs.below_threshold_review_sample(spark, small_dir)
    tx = jobs.staged(spark, small_dir)
    flags = jobs.transaction_flags(spark, small_dir)
    quiet = flags.where((F.col("structuring_alerted") == 0) & (F.col("smurfing_alerted") == 0))
    sizes = {r.payment_type: r["count"] for r in
             jobs.ev.flag(tx, jobs._structuring(tx), jobs._smurfing(tx), extra=("payment_type",))
             .where((F.col("structuring_alerted") == 0) & (F.col("smurfing_alerted") == 0))
             .groupBy("payment_type").count().collect()}
    got = {r.payment_type: r["count"] for r in sample.groupBy("payment_type").count().collect()}
    assert got == {k: math.ceil(v / 1000) for k, v in sizes.items()}
    assert quiet.count() >= sample.count()


def test_risk_model_ranks_later_weeks(spark):
    import os

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from compare import data_root

    scored = jobs.laundering_risk_model(spark, os.path.join(data_root(), "sf0.01"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.70
