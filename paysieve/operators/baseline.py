"""Per-account weekly baselines and deviation alerts.

The window runs over weekly totals (one row per account, currency and active
week), so a partition holds at most one row per week however many payments
a hot account receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions import ratio, week_start

BASELINE_WEEKS = 8


def weekly_totals(tx: DataFrame) -> DataFrame:
    """Received total per (receiver, currency, week) of positive payments."""
    return (
        tx.where(
            (F.col("amount") > 0)
            & F.col("receiver_account").isNotNull()
            & F.col("payment_currency").isNotNull()
            & F.col("transaction_date").isNotNull()
        )
        .groupBy("receiver_account", "payment_currency", week_start("transaction_date").alias("period_start"))
        .agg(F.sum("amount").cast("decimal(38,9)").alias("weekly_total"))
    )


def account_baseline(tx: DataFrame, weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Each week's total next to the mean and population deviation of the previous ``weeks``.

    Only weeks on or after the account's first active week (per currency)
    count, inactive ones as zero.
    """
    totals = weekly_totals(tx).withColumn("_w", F.floor(F.unix_date("period_start") / 7).cast("bigint"))
    acct = Window.partitionBy("receiver_account", "payment_currency")
    trailing = acct.orderBy("_w").rangeBetween(-weeks, -1)
    v = F.col("weekly_total").cast("double")
    with_stats = totals.select(
        "*",
        F.min("_w").over(acct).alias("_first"),
        F.coalesce(F.sum(v).over(trailing), F.lit(0.0)).alias("_s"),
        F.count(v).over(trailing).alias("_k"),
        F.coalesce(F.var_pop(v).over(trailing), F.lit(0.0)).alias("_v"),
    )
    n = F.least(F.lit(weeks), F.col("_w") - F.col("_first")).cast("bigint")
    mean = F.when(n > 0, F.col("_s") / n)
    # Active weeks vary around their own mean, and that mean differs from the zero weeks.
    active = F.col("_k") / n
    active_mean = F.col("_s") / F.greatest("_k", F.lit(1))
    var = F.when(n > 0, active * F.col("_v") + active * (1 - active) * active_mean * active_mean)
    return with_stats.select(
        "receiver_account",
        "payment_currency",
        "period_start",
        "weekly_total",
        n.alias("baseline_weeks"),
        mean.alias("baseline_mean"),
        F.sqrt(var).alias("baseline_std"),
    )


def deviation_alerts(baseline: DataFrame, min_weeks: int = 4, min_total: str = "10000", sigmas: float = 3.0) -> DataFrame:
    """Weeks far above the account's own recent normal."""
    return baseline.where(
        (F.col("baseline_weeks") >= min_weeks)
        & (F.col("weekly_total") >= F.lit(min_total).cast("decimal(38,9)"))
        & (F.col("weekly_total").cast("double") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).withColumn("ratio", ratio("weekly_total", "baseline_mean"))
