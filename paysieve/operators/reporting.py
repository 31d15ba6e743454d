"""Report tables behind the investigation queue and the dashboard.

The summary tables hold three rows (one per rule and ALL_RULES), so
everything after the evaluation is tiny.  The alert-level reports group the
alert table, which is far smaller than the payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import percent, ratio
from paysieve.operators.evaluation import queue_order, rule_rank
from paysieve.operators.ordering import top_k, with_position
from paysieve.operators.rules import ALL_RULES, SMURFING, STRUCTURING
from paysieve.schemas import ALERT_COLUMNS

SUMMARY_COLUMNS = (
    "rule_name",
    "total_alerts",
    "total_transactions",
    "total_illicit_transactions",
    "total_normal_transactions",
    "alerted_transactions",
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
    "precision",
    "recall",
    "f1_score",
    "alert_rate",
    "dataset_laundering_rate",
    "precision_lift",
)


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per rule plus an ALL_RULES total that is 0 when there are no alerts."""
    per_rule = alerts.groupBy("rule_name").agg(F.count(F.lit(1)).cast("bigint").alias("total_alerts"))
    total = alerts.agg(F.count(F.lit(1)).cast("bigint").alias("total_alerts")).select(
        F.lit(ALL_RULES).alias("rule_name"), "total_alerts"
    )
    return per_rule.unionByName(total)


def summary(evaluation: DataFrame, alerts: DataFrame) -> DataFrame:
    """Evaluation rows with alert counts, prevalence and precision lift."""
    counts = alert_counts(alerts)
    tp, fn, total = F.col("true_positives"), F.col("false_negatives"), F.col("total_transactions")
    joined = evaluation.join(counts, "rule_name", "left")
    with_rates = joined.select(
        "*",
        (tp + fn).cast("bigint").alias("total_illicit_transactions"),
        (total - tp - fn).cast("bigint").alias("total_normal_transactions"),
        ratio(tp + fn, total).alias("dataset_laundering_rate"),
    )
    return with_rates.withColumn(
        "precision_lift", ratio("precision", "dataset_laundering_rate")
    ).select(*SUMMARY_COLUMNS)


def totals(summary_df: DataFrame) -> DataFrame:
    """The ALL_RULES line without its rule name."""
    return summary_df.where(F.col("rule_name") == ALL_RULES).drop("rule_name")


def by_rule(summary_df: DataFrame) -> DataFrame:
    """The two individual rule lines."""
    return summary_df.where(F.col("rule_name").isin(STRUCTURING, SMURFING))


def summary_report(summary_df: DataFrame) -> DataFrame:
    """Counts, five rates as percentages to 4 places and lift to 2, in report order."""
    return summary_df.orderBy(rule_rank(), "rule_name").select(
        "rule_name",
        "total_alerts",
        "total_transactions",
        "total_illicit_transactions",
        "alerted_transactions",
        "true_positives",
        "false_positives",
        "false_negatives",
        percent("precision").alias("precision_pct"),
        percent("recall").alias("recall_pct"),
        percent("f1_score").alias("f1_score_pct"),
        percent("alert_rate").alias("alert_rate_pct"),
        percent("dataset_laundering_rate").alias("dataset_laundering_rate_pct"),
        F.round("precision_lift", 2).alias("precision_lift"),
    )


def kpis(summary_df: DataFrame) -> DataFrame:
    """The nine headline figures from the ALL_RULES line; one row of NULLs without it."""
    names = [
        "total_transactions",
        "total_illicit_transactions",
        "total_alerts",
        "alerted_transactions",
        "alert_rate",
        "precision_lift",
        "precision",
        "recall",
        "f1_score",
    ]
    return summary_df.where(F.col("rule_name") == ALL_RULES).agg(*[F.max(c).alias(c) for c in names])


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Distinct non-NULL alert ids per rule."""
    return alerts.groupBy("rule_name").agg(F.count_distinct("alert_id").cast("bigint").alias("distinct_alerts"))


def top_accounts(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the most distinct alert ids, ties by account."""
    per_account = (
        alerts.where(F.col("alerted_account").isNotNull())
        .groupBy("alerted_account")
        .agg(F.count_distinct("alert_id").cast("bigint").alias("alerts"))
    )
    ranked = top_k(per_account, [F.col("alerts").desc(), F.col("alerted_account").asc()], k)
    return ranked.select("rank", "alerted_account", "alerts")


def queue(alerts: DataFrame) -> DataFrame:
    """Every alert with its case fields, numbered by total amount, largest first."""
    positioned = with_position(alerts, queue_order(), "queue_position")
    return positioned.select(
        "queue_position",
        "rule_name",
        "alerted_account",
        "related_account",
        "period_start",
        "period_end",
        "payment_currency",
        "alert_reason",
        "transaction_count",
        "total_amount",
        "average_amount",
        "max_individual_amount",
    )


def for_rules(alerts: DataFrame, names: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Alerts of the chosen rules (all when ``names`` is None; none for an empty list)."""
    if names is None:
        return alerts.select(*ALERT_COLUMNS)
    if len(names) == 0:
        return alerts.where(F.lit(False)).select(*ALERT_COLUMNS)
    return alerts.where(F.col("rule_name").isin(list(names))).select(*ALERT_COLUMNS)


def weekly_alert_trend(alerts: DataFrame) -> DataFrame:
    """Alert rows and distinct alerted accounts per rule and week."""
    return alerts.groupBy("rule_name", "period_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.count_distinct("alerted_account").cast("bigint").alias("alerted_accounts"),
    )


def _count_rule(name: str) -> Column:
    return F.count_if(F.col("rule_name") == name).cast("bigint")


def account_alert_profile(alerts: DataFrame) -> DataFrame:
    """Per alerted account: alerts per rule, weeks, first and last week, currencies."""
    return (
        alerts.where(F.col("alerted_account").isNotNull())
        .groupBy("alerted_account")
        .agg(
            _count_rule(STRUCTURING).alias("structuring_alerts"),
            _count_rule(SMURFING).alias("smurfing_alerts"),
            F.count_distinct("period_start").cast("bigint").alias("weeks"),
            F.min("period_start").alias("first_week"),
            F.max("period_start").alias("last_week"),
            F.count_distinct("payment_currency").cast("bigint").alias("currencies"),
        )
    )
