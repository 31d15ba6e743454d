"""Evaluate many rule settings in one job and pick the best per rule.

Settings are a small configuration table (one row per setting), so every weekly
group is tested against each of them in one pass.  Groups carry their payments
by label: what a setting flags is added up where its alerts are found, and the
unflagged counts follow from the label totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions import ratio
from paysieve.operators.rules import (
    BOUND_TARGETS,
    PAIR_WEEK_KEYS,
    RECEIVER_WEEK_KEYS,
    SMURFING,
    STRUCTURING,
    pair_measures,
    receiver_measures,
    threshold_columns_condition,
)

BOUND_COLUMNS = (
    "min_count",
    "max_count",
    "min_distinct_senders",
    "min_active_days",
    "min_span_hours",
    "min_total",
    "max_total",
    "max_average",
    "max_single",
)


def _settings_for(settings: DataFrame, rule: str) -> DataFrame:
    cols = ["setting_id", *[F.col(c).alias("b_" + c) for c in BOUND_COLUMNS]]
    return settings.where(F.col("rule_name") == rule).select(*cols)


def setting_weeks(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """Per setting and week: its alerts, and the payments these cover, in all and by label.

    ``pairs`` comes from ``rules.pair_weeks``.  As in scoring, a group without
    an account, week or currency raises an alert but covers no payments.
    """
    measures = {STRUCTURING: (receiver_measures(pairs), RECEIVER_WEEK_KEYS), SMURFING: (pair_measures(pairs), PAIR_WEEK_KEYS)}
    found = []
    for rule, (groups, keys) in measures.items():
        missing = {m: F.lit(None).cast("bigint") for m, _ in BOUND_TARGETS.values() if m not in groups.columns}
        known = reduce(Column.__and__, (F.col(k).isNotNull() for k in keys))
        # There are few settings, whatever the number of payments.
        raised = groups.withColumns(missing).join(F.broadcast(_settings_for(settings, rule)), threshold_columns_condition("b_"))
        found.append(raised.groupBy("setting_id", "period_start").agg(
            F.count(F.lit(1)).alias("alerts"),
            *(F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(n) for c, n in (("payments", "alerted"), ("illicit", "tp"), ("normal", "fp"))),
        ))
    return found[0].unionByName(found[1])


def sweep(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """Per setting: alerts, confusion counts, precision, recall and F1, from the groups of ``rules.pair_weeks``."""
    found = setting_weeks(pairs, settings).groupBy("setting_id").agg(*(F.sum(c).alias(c) for c in ("alerts", "alerted", "tp", "fp")))
    labels = pairs.agg(F.sum("illicit").alias("pos"), F.sum("normal").alias("neg"))
    base = settings.select("setting_id", "rule_name")
    out = (
        base.join(found, "setting_id", "left")
        .crossJoin(labels)  # labels is one row
    )
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("bigint")
    pos = F.coalesce(F.col("pos"), F.lit(0)).cast("bigint")
    neg = F.coalesce(F.col("neg"), F.lit(0)).cast("bigint")
    scored = out.select(
        "setting_id",
        "rule_name",
        F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce(F.col("alerted"), F.lit(0)).cast("bigint").alias("alerted_transactions"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        (pos - tp).alias("false_negatives"),
        (neg - fp).alias("true_negatives"),
    )
    tpc, fpc, fnc = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return scored.select(
        "*",
        ratio(tpc, tpc + fpc).alias("precision"),
        ratio(tpc, tpc + fnc).alias("recall"),
        ratio(2 * tpc, 2 * tpc + fpc + fnc).alias("f1_score"),
    )


def best_settings(sweep_df: DataFrame) -> DataFrame:
    """Per rule, the setting with the highest F1 (NULL lowest), ties to the smallest id."""
    w = Window.partitionBy("rule_name").orderBy(F.col("f1_score").desc_nulls_last(), F.col("setting_id").asc())
    return (
        sweep_df.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("rule_name", "setting_id", "alerts", "precision", "recall", "f1_score")
    )
