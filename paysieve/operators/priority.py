"""One order for alerts of both rules and all currencies: which to look into first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import week_start
from paysieve.operators.ordering import with_position
from paysieve.operators.rules import SMURFING, STRUCTURING

#: How much likelier an alerted payment is to be illicit than any other, as measured for each rule.
LIFT = {STRUCTURING: 12.62, SMURFING: 10.90}
MONEY = "decimal(38,9)"


def _same(keys: list[str]) -> Column:
    """NULL keys of an alert match NULL keys of its payments."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(f"a.{key}").eqNullSafe(F.col(f"p.{key}"))
    return condition


def prioritise(alerts: DataFrame, payments_in_eur: DataFrame, components: DataFrame) -> DataFrame:
    """Alerts by euros, alerted weeks and network size of their account, weighted by the lift of their rule.

    ``components`` are (account, component_size).  Payments that can't be
    converted add nothing and are counted; a negative sum counts as none.
    """
    keys = ["alerted_account", "related_account", "period_start", "payment_currency"]
    paid = payments_in_eur.where("amount > 0").select(
        F.col("receiver_account").alias("alerted_account"), F.col("sender_account").alias("related_account"), week_start("transaction_date").alias("period_start"), "payment_currency", "amount_eur"
    )
    sums = [F.try_sum("amount_eur").cast(MONEY).alias("total_eur"), F.count_if(F.col("amount_eur").isNull()).alias("unconverted_payments")]
    of_pair = paid.groupBy(*keys).agg(*sums)
    receiver_keys = [k for k in keys if k != "related_account"]
    of_receiver = of_pair.groupBy(*receiver_keys).agg(F.try_sum("total_eur").cast(MONEY).alias("total_eur"), F.sum("unconverted_payments").alias("unconverted_payments"))
    a = alerts.select("rule_name", *keys).alias("a")
    valued = [
        a.where(F.col("rule_name") == rule).join(p.alias("p"), _same(own), "left").select("a.*", F.coalesce("total_eur", F.lit(0)).cast(MONEY).alias("total_eur"), "unconverted_payments")
        for rule, p, own in ((STRUCTURING, of_receiver, receiver_keys), (SMURFING, of_pair, keys))
    ]
    weeks = alerts.groupBy("alerted_account").agg(F.greatest(F.count_distinct("period_start"), F.lit(1)).alias("repeat_weeks"))
    sizes = components.select(F.col("account").alias("alerted_account"), F.col("component_size").alias("network_size"))
    known = valued[0].unionAll(valued[1]).alias("a").join(weeks.alias("p"), _same(["alerted_account"])).select("a.*", "repeat_weeks")
    known = known.join(sizes, "alerted_account", "left").fillna(1, ["network_size"])
    lift = F.when(F.col("rule_name") == STRUCTURING, LIFT[STRUCTURING]).otherwise(LIFT[SMURFING])
    euros = F.greatest(F.col("total_eur").cast("double"), F.lit(0.0))
    score = F.round(lift * (F.log10(1 + euros) + F.log10("repeat_weeks") + F.log10("network_size")), 6)
    order = [F.desc("priority_score"), *(F.asc_nulls_last(k) for k in ("rule_name", *keys))]
    return with_position(known.withColumn("priority_score", score), order, "queue_position").select(
        "queue_position", "rule_name", *keys, "total_eur", "unconverted_payments", "repeat_weeks", "network_size", "priority_score"
    )
