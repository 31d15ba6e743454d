"""Results that are stored and published under stable SQL names.

The staged payments are parsed once and stored; rules, evaluation and summary
start from that table.  A rerun replaces every name it publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import evaluation as ev
from paysieve.operators import reporting as rp
from paysieve.operators import rules as ru
from paysieve.operators import staging as st
from paysieve.sources.tables import read_raw_payments
from paysieve.storage import checkpoint, publish

RELATIONS = (
    "stg_transactions",
    "rule_structuring",
    "rule_smurfing",
    "alerts",
    "rule_evaluation",
    "dashboard_summary",
    "dashboard_summary_totals",
    "dashboard_summary_by_rule",
)


def publish_staged(raw: DataFrame) -> DataFrame:
    """The typed payments, as ``stg_transactions``."""
    return publish(st.stage(raw), "stg_transactions")


def alerted(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The receivers and pairs whose payments raise an alert, found once."""
    return ru.by_rule(checkpoint(ru.alerted_weeks(ru.pair_weeks(tx))))


def publish_alerts(receivers: DataFrame, senders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Structuring alerts, smurfing alerts and both in one table, each under its own name."""
    structuring = publish(ru.structuring_from_activity(receivers), "rule_structuring")
    smurfing = publish(ru.smurfing_from_activity(senders), "rule_smurfing")
    return structuring, smurfing, publish(ru.combine_alerts(structuring, smurfing), "alerts")


def publish_evaluation(tx: DataFrame, receivers: DataFrame, senders: DataFrame) -> DataFrame:
    """The score of each rule against the labels, as ``rule_evaluation``."""
    counts = ev.group_counts(ev.label_totals(tx), receivers, senders)
    return publish(ev.evaluate(ev.confusion(counts)), "rule_evaluation")


def publish_summary(evaluation: DataFrame, alerts: DataFrame) -> DataFrame:
    """The dashboard summary, and its total and per-rule lines under names of their own."""
    summary = publish(rp.summary(evaluation, alerts), "dashboard_summary")
    publish(rp.totals(summary), "dashboard_summary_totals")
    publish(rp.by_rule(summary), "dashboard_summary_by_rule")
    return summary


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every relation of the screening; returns the size of each, read back by name."""
    tx = publish_staged(read_raw_payments(spark, data_dir))
    groups = alerted(tx)
    alerts = publish_alerts(*groups)[2]
    publish_summary(publish_evaluation(tx, *groups), alerts)
    sizes = None
    for name in RELATIONS:
        view = spark.table(name)
        size = view.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count", F.lit(len(view.columns)).cast("bigint").alias("column_count")
        )
        sizes = size if sizes is None else sizes.unionAll(size)
    return sizes
