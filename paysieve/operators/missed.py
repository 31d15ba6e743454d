"""Why a rule misses illicit payments: the limits that their weekly groups fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions import week_start
from paysieve.operators.rules import (
    BOUND_TARGETS,
    PAIR_WEEK_KEYS,
    RECEIVER_WEEK_KEYS,
    SMURFING,
    SMURFING_DEFAULTS,
    STRUCTURING,
    STRUCTURING_DEFAULTS,
    Thresholds,
    pair_activity,
    receiver_activity,
    threshold_condition,
)

NO_GROUP = "no_group"
#: Measures in the order in which failures are named.
STRUCTURING_MEASURES = ("transaction_count", "distinct_senders", "total_amount", "max_individual_amount")
SMURFING_MEASURES = ("transaction_count", "active_days", "total_amount", "average_amount", "max_individual_amount", "activity_span_hours")


def _failures(activity: DataFrame, keys: list[str], measures: tuple[str, ...], thresholds: Thresholds) -> DataFrame:
    """The group keys of ``activity`` with the names of the measures outside their limits; a missing measure is outside."""
    failed = []
    for measure in measures:
        bounds = {name: getattr(thresholds, name) for name, (target, _) in BOUND_TARGETS.items() if target == measure}
        failed.append(F.when(~F.coalesce(threshold_condition(Thresholds(**bounds)), F.lit(False)), F.lit(measure)))
    return activity.select(*keys, F.concat_ws(",", *failed).alias("failed_conditions"))


def missed_reasons(tx: DataFrame) -> DataFrame:
    """Per rule, pattern and set of failed limits: the illicit payments that the rule doesn't flag.

    Payments whose group has no activity, as without an account, week or
    currency, are counted under "no_group".
    """
    weekly = tx.where("is_laundering = 1").withColumn("period_start", week_start("transaction_date"))
    # Illicit payments are counted before they meet their groups.
    illicit = weekly.groupBy(*PAIR_WEEK_KEYS, "transaction_pattern").agg(F.count("*").alias("payments"))
    rules = (
        (STRUCTURING, receiver_activity(tx), list(RECEIVER_WEEK_KEYS), STRUCTURING_MEASURES, STRUCTURING_DEFAULTS),
        (SMURFING, pair_activity(tx), list(PAIR_WEEK_KEYS), SMURFING_MEASURES, SMURFING_DEFAULTS),
    )
    found = [
        illicit.join(_failures(activity, keys, measures, thresholds), keys, "left").select(
            F.lit(rule).alias("rule_name"), "transaction_pattern", F.coalesce("failed_conditions", F.lit(NO_GROUP)).alias("failed_conditions"), "payments"
        )
        for rule, activity, keys, measures, thresholds in rules
    ]
    missed = found[0].unionAll(found[1]).where("failed_conditions != ''")
    return missed.groupBy("rule_name", "transaction_pattern", "failed_conditions").agg(F.sum("payments").alias("missed_payments"))
