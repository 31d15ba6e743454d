"""Cheap estimates for very large inputs: distinct accounts, amount percentiles, hot receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_accounts(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL accounts on either side."""
    accounts = tx.select(F.explode(F.array("sender_account", "receiver_account")).alias("a"))
    return accounts.agg(F.approx_count_distinct("a", rsd).cast("double").alias("approx_account_count"))


def approx_quantiles(tx: DataFrame, column: str = "amount", accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles; rank error at most n / accuracy."""
    q = F.percentile_approx(F.col(column).cast("double"), list(PERCENTILES), accuracy)
    names = ["p01", "p25", "p50", "p75", "p99"]
    return tx.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def heavy_receivers(tx: DataFrame, share: float = 0.01, slack: float = 0.005, tracked: int = 10_000) -> DataFrame:
    """Receivers with at least ``share`` of payments, in one pass with bounded memory.

    Every task keeps a frequent-items sketch of ``tracked`` accounts, whose
    error is a few ``tracked``-ths of all rows at most.  Every receiver at or
    above ``share`` of the rows is reported and none below ``slack``.
    """
    rows = tx.where(F.col("receiver_account").isNotNull())
    # No more than 1 / slack receivers can have a share of slack.
    top = F.expr(f"approx_top_k(receiver_account, {int(1 / slack)}, {tracked})")
    found = rows.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("n", F.inline("top"))
    return found.where(F.col("count") >= F.lit((share + slack) / 2) * F.col("n")).select(
        F.col("item").alias("receiver_account"), F.col("count").cast("double").alias("estimated_payments")
    )
