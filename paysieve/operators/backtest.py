"""Would the best setting of the past have been a good one for the next week?

Tuning a rule on the same payments it is scored on flatters it.  Here each
week's setting is chosen by the weeks before it, and scored on the week alone.
Payments are reduced to counts for each setting and week first, so all choices
follow from running totals over a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions import ratio
from paysieve.operators.rules import SMURFING, STRUCTURING
from paysieve.operators.thresholds import setting_weeks


def backtest(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """Per rule and week but the first: the setting with the best F1 so far, and its score on that week.

    A missing F1 ranks lowest, and equal ones go to the smallest setting_id.
    ``pairs`` comes from ``rules.pair_weeks``; payments without a date are left out.
    """
    pairs = pairs.where(F.col("period_start").isNotNull())
    found = setting_weeks(pairs, settings)
    weeks = pairs.groupBy("period_start").agg(F.sum("illicit").alias("illicit"))
    rules = settings.where(F.col("rule_name").isin(STRUCTURING, SMURFING)).select("rule_name", "setting_id")
    # Every setting has a score in every week, also where it raises nothing; both tables are as small as their names say.
    each = weeks.crossJoin(rules).join(found, ["setting_id", "period_start"], "left")
    each = each.fillna(0, ["alerted", "tp", "fp", "alerts"])

    earlier = Window.partitionBy("setting_id").orderBy("period_start").rowsBetween(Window.unboundedPreceding, -1)
    tp, fp, illicit = (F.sum(c).over(earlier) for c in ("tp", "fp", "illicit"))
    past = each.withColumn("past_f1", ratio(2 * tp, tp + fp + illicit)).withColumn("weeks_before", F.count("*").over(earlier))
    best = Window.partitionBy("rule_name", "period_start").orderBy(F.desc_nulls_last("past_f1"), "setting_id")
    chosen = past.where("weeks_before > 0").withColumn("place", F.row_number().over(best)).where("place = 1")
    tp, fp, illicit = F.col("tp"), F.col("fp"), F.col("illicit")
    return chosen.select(
        "rule_name",
        "period_start",
        "setting_id",
        "alerts",
        F.col("alerted").alias("alerted_transactions"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        (illicit - tp).alias("false_negatives"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, illicit).alias("recall"),
        ratio(2 * tp, tp + fp + illicit).alias("f1_score"),
    )
