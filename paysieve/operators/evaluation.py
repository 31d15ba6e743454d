"""Scoring the rules against labels, per payment.

A payment is flagged by a rule when an alert of that rule covers its group:
same receiver, week and currency (and sender, for smurfing).  Matching uses
plain equality, so a NULL key never matches; amounts are not re-filtered, so a
zero or negative payment inside an alerted group is flagged too.

Scale notes: the confusion counts only depend on a payment's group keys and
label.  ``flagged_counts`` therefore pre-aggregates payments to one row per
(pair, week, currency, label) with map-side partial aggregation before the two
alert joins, so the joins see groups rather than payments.  Alert key tables
grow with the data and are never force-broadcast; adaptive execution turns a
join into a broadcast only when the runtime size is under its threshold, and
splits skewed partitions of a hot account otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import percent, ratio, week_start
from paysieve.operators.ordering import top_k
from paysieve.operators.rules import ALL_RULES, RULE_ORDER, SMURFING, STRUCTURING

STRUCTURING_JOIN = ["receiver_account", "period_start", "payment_currency"]
SMURFING_JOIN = ["sender_account", "receiver_account", "period_start", "payment_currency"]

FLAG_COLUMNS = (
    "sender_account",
    "receiver_account",
    "transaction_date",
    "payment_currency",
    "amount",
    "is_laundering",
    "transaction_pattern",
    "structuring_alerted",
    "smurfing_alerted",
)


def structuring_keys(structuring_alerts: DataFrame) -> DataFrame:
    """Distinct (receiver, week, currency) keys of structuring alerts."""
    return (
        structuring_alerts.select(
            F.col("alerted_account").alias("receiver_account"), "period_start", "payment_currency"
        )
        .dropDuplicates()
        .withColumn("structuring_alerted", F.lit(1).cast("bigint"))
    )


def smurfing_keys(smurfing_alerts: DataFrame) -> DataFrame:
    """Distinct (sender, receiver, week, currency) keys of smurfing alerts."""
    return (
        smurfing_alerts.select(
            F.col("related_account").alias("sender_account"),
            F.col("alerted_account").alias("receiver_account"),
            "period_start",
            "payment_currency",
        )
        .dropDuplicates()
        .withColumn("smurfing_alerted", F.lit(1).cast("bigint"))
    )


def _attach_flags(df: DataFrame, structuring_alerts: DataFrame, smurfing_alerts: DataFrame) -> DataFrame:
    out = df.join(structuring_keys(structuring_alerts), STRUCTURING_JOIN, "left").join(
        smurfing_keys(smurfing_alerts), SMURFING_JOIN, "left"
    )
    return out.withColumn("structuring_alerted", F.coalesce("structuring_alerted", F.lit(0)).cast("bigint")).withColumn(
        "smurfing_alerted", F.coalesce("smurfing_alerted", F.lit(0)).cast("bigint")
    )


def flag(tx: DataFrame, structuring_alerts: DataFrame, smurfing_alerts: DataFrame,
         extra: tuple[str, ...] = ()) -> DataFrame:
    """Every staged payment with its labels and one 0/1 flag per rule (plus ``extra`` columns)."""
    weekly = tx.withColumn("period_start", week_start("transaction_date"))
    return _attach_flags(weekly, structuring_alerts, smurfing_alerts).select(*extra, *FLAG_COLUMNS)


def flagged_counts(
    tx: DataFrame,
    structuring_alerts: DataFrame,
    smurfing_alerts: DataFrame,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Payment counts per (structuring flag, smurfing flag, label, *by).

    Equivalent to counting ``flag(...)`` rows, but payments are first
    collapsed to their group keys so the alert joins touch far fewer rows.
    """
    keys = list(dict.fromkeys(SMURFING_JOIN + ["is_laundering", *by]))
    weekly = tx.withColumn("period_start", week_start("transaction_date"))
    groups = weekly.groupBy(*keys).agg(F.count(F.lit(1)).alias("payments"))
    flagged = _attach_flags(groups, structuring_alerts, smurfing_alerts)
    return flagged.groupBy("structuring_alerted", "smurfing_alerted", "is_laundering", *by).agg(
        F.sum("payments").cast("bigint").alias("payments")
    )


def label_totals(tx: DataFrame) -> DataFrame:
    """One row: all payments, the illicit and the normal ones, which ``group_counts`` takes for the groups they add up to."""
    label = F.col("is_laundering")
    return tx.agg(F.count(F.lit(1)).alias("payments"), F.count_if(label == 1).alias("illicit"), F.count_if(label == 0).alias("normal"))


def group_counts(pairs: DataFrame, alerted_receivers: DataFrame, alerted_pairs: DataFrame) -> DataFrame:
    """The rows of ``flagged_counts`` from the weekly groups that alerts are raised for.

    ``pairs`` comes from ``rules.pair_weeks`` or ``label_totals`` and the others from
    ``rules.alerted_groups``.  Groups carry their payments by label, so only
    alerted pairs have to meet alerted receivers.  Labels other than 0 and 1
    are counted together as NULL.
    """
    labels = {"1": "illicit", "0": "normal", "NULL": "payments - illicit - normal"}
    receivers, senders = alerted_receivers.dropna(subset=STRUCTURING_JOIN), alerted_pairs.dropna(subset=SMURFING_JOIN)
    parts = {"a": pairs, "s": receivers, "m": senders, "b": senders.join(receivers.select(*STRUCTURING_JOIN), STRUCTURING_JOIN, "left_semi")}
    one = None
    for name, part in parts.items():
        sums = part.agg(*(F.coalesce(F.sum(F.expr(value)), F.lit(0)).alias(f"{name}{i}") for i, value in enumerate(labels.values())))
        one = sums if one is None else one.crossJoin(sums)  # every part is one row
    cells = [
        f"{flags}, {label}, {count.format(i=i)}"
        for i, label in enumerate(labels)
        for flags, count in (("1L, 1L", "b{i}"), ("1L, 0L", "s{i} - b{i}"), ("0L, 1L", "m{i} - b{i}"), ("0L, 0L", "a{i} - s{i} - m{i} + b{i}"))
    ]
    counts = one.select(F.expr(f"stack({len(cells)}, {', '.join(cells)}) as (structuring_alerted, smurfing_alerted, is_laundering, payments)"))
    return counts.where("payments > 0").withColumn("is_laundering", F.col("is_laundering").cast("bigint"))


def _per_rule(counts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Reshape flag counts to one row per rule (plus ALL_RULES = either flag)."""
    return counts.select(
        *extra,
        "is_laundering",
        "payments",
        F.expr(
            "stack(3, 'STRUCTURING', structuring_alerted, 'SMURFING', smurfing_alerted, "
            "'ALL_RULES', greatest(structuring_alerted, smurfing_alerted)) as (rule_name, is_alerted)"
        ),
    )


def flags_long(flags: DataFrame) -> DataFrame:
    """Three rows per payment: (rule_name, is_laundering, is_alerted)."""
    return flags.select(
        "is_laundering",
        F.expr(
            "stack(3, 'STRUCTURING', structuring_alerted, 'SMURFING', smurfing_alerted, "
            "'ALL_RULES', greatest(structuring_alerted, smurfing_alerted)) as (rule_name, is_alerted)"
        ),
    ).select("rule_name", "is_laundering", F.col("is_alerted").cast("bigint"))


def _sum_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("payments"))), F.lit(0)).cast("bigint")


def _confusion_aggs() -> list[Column]:
    alerted = F.col("is_alerted") == 1
    quiet = F.col("is_alerted") == 0
    pos = F.col("is_laundering") == 1
    neg = F.col("is_laundering") == 0
    return [
        F.sum("payments").cast("bigint").alias("total_transactions"),
        _sum_if(alerted).alias("alerted_transactions"),
        _sum_if(alerted & pos).alias("true_positives"),
        _sum_if(alerted & neg).alias("false_positives"),
        _sum_if(quiet & pos).alias("false_negatives"),
        _sum_if(quiet & neg).alias("true_negatives"),
    ]


def confusion(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per rule (and ``by``): total, alerted, TP, FP, FN and TN payments.

    A label other than 0 or 1 counts in the total and alerted figures only.
    No payments give no rows.
    """
    return _per_rule(counts, by).groupBy("rule_name", *by).agg(*_confusion_aggs())


def evaluate(confusion_df: DataFrame) -> DataFrame:
    """Confusion counts plus precision, recall, F1 and alert rate (NULL on a zero denominator)."""
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return confusion_df.select(
        "rule_name",
        "total_transactions",
        "alerted_transactions",
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        ratio("alerted_transactions", "total_transactions").alias("alert_rate"),
    )


def rule_rank(col: str = "rule_name") -> Column:
    """Report order: STRUCTURING, SMURFING, then ALL_RULES."""
    c = F.col(col)
    return F.when(c == STRUCTURING, 1).when(c == SMURFING, 2).when(c == ALL_RULES, 3).otherwise(4)


def evaluation_report(evaluation: DataFrame) -> DataFrame:
    """Counts unchanged and the four ratios as percentages to 4 places, in report order."""
    return evaluation.orderBy(rule_rank(), "rule_name").select(
        "rule_name",
        "total_transactions",
        "alerted_transactions",
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
        percent("precision").alias("precision_pct"),
        percent("recall").alias("recall_pct"),
        percent("f1_score").alias("f1_score_pct"),
        percent("alert_rate").alias("alert_rate_pct"),
    )


def pattern_recall(tx: DataFrame, structuring_alerts: DataFrame, smurfing_alerts: DataFrame) -> DataFrame:
    """Per rule and laundering pattern: illicit payments, how many are flagged, and the ratio."""
    illicit = tx.where(F.col("is_laundering") == 1)
    counts = flagged_counts(illicit, structuring_alerts, smurfing_alerts, by=("transaction_pattern",))
    per_rule = _per_rule(counts, ("transaction_pattern",))
    out = per_rule.groupBy("rule_name", "transaction_pattern").agg(
        F.sum("payments").cast("bigint").alias("illicit_payments"),
        _sum_if(F.col("is_alerted") == 1).alias("flagged_payments"),
    )
    return out.withColumn("recall", ratio("flagged_payments", "illicit_payments"))


def overlap(counts: DataFrame) -> DataFrame:
    """Payments flagged by one rule only, by both, by either and by neither."""
    s, m = F.col("structuring_alerted") == 1, F.col("smurfing_alerted") == 1
    return counts.agg(
        _sum_if(s & ~m).alias("structuring_only"),
        _sum_if(~s & m).alias("smurfing_only"),
        _sum_if(s & m).alias("both"),
        _sum_if(s | m).alias("either"),
        _sum_if(~s & ~m).alias("neither"),
    )


def weekly_performance(tx: DataFrame, structuring_alerts: DataFrame, smurfing_alerts: DataFrame) -> DataFrame:
    """Per rule and week: payments, alerted payments, hits, misses, precision and recall."""
    weekly = tx.withColumn("week", week_start("transaction_date"))
    counts = flagged_counts(weekly, structuring_alerts, smurfing_alerts, by=("week",))
    conf = confusion(counts, ("week",))
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return conf.select(
        "rule_name",
        F.col("week").alias("period_start"),
        "total_transactions",
        "alerted_transactions",
        "true_positives",
        "false_positives",
        "false_negatives",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )


def queue_order() -> list[Column]:
    """Investigation order: largest total first, then the alert key ascending, NULLs last."""
    return [
        F.col("total_amount").desc_nulls_last(),
        F.col("rule_name").asc_nulls_last(),
        F.col("alerted_account").asc_nulls_last(),
        F.col("related_account").asc_nulls_last(),
        F.col("period_start").asc_nulls_last(),
        F.col("payment_currency").asc_nulls_last(),
    ]


def precision_at_k(tx: DataFrame, alerts: DataFrame, ks: tuple[int, ...] = (10, 100, 1000)) -> DataFrame:
    """Share of illicit payments among those covered by the top k queue alerts.

    Only the first max(ks) alerts are kept (a bounded top-k), so their key
    table is broadcast with a proven size bound.
    """
    top = top_k(alerts, queue_order(), max(ks), "queue_rank")
    s_rank = (
        top.where(F.col("rule_name") == STRUCTURING)
        .groupBy(F.col("alerted_account").alias("receiver_account"), "period_start", "payment_currency")
        .agg(F.min("queue_rank").alias("s_rank"))
    )
    m_rank = (
        top.where(F.col("rule_name") == SMURFING)
        .groupBy(
            F.col("related_account").alias("sender_account"),
            F.col("alerted_account").alias("receiver_account"),
            "period_start",
            "payment_currency",
        )
        .agg(F.min("queue_rank").alias("m_rank"))
    )
    weekly = tx.withColumn("period_start", week_start("transaction_date"))
    groups = weekly.groupBy(*SMURFING_JOIN, "is_laundering").agg(F.count(F.lit(1)).alias("payments"))
    ranked = (
        groups.join(F.broadcast(s_rank), STRUCTURING_JOIN, "left")
        .join(F.broadcast(m_rank), SMURFING_JOIN, "left")
        .withColumn("best_rank", F.least("s_rank", "m_rank"))
        .where(F.col("best_rank").isNotNull())
    )
    # One row of conditional sums per k, then reshaped: no join against the k list.
    sums = []
    for k in ks:
        within = F.col("best_rank") <= k
        sums.append(F.coalesce(F.sum(F.when(within, F.col("payments"))), F.lit(0)).cast("bigint").alias(f"p{k}"))
        sums.append(
            F.coalesce(F.sum(F.when(within & (F.col("is_laundering") == 1), F.col("payments"))), F.lit(0))
            .cast("bigint")
            .alias(f"i{k}")
        )
    covered = ranked.agg(*sums)
    taken = alerts.agg(F.count(F.lit(1)).alias("n_alerts"))
    stack = ", ".join(f"{k}L, p{k}, i{k}" for k in ks)
    rows = covered.crossJoin(taken).select(
        "n_alerts", F.expr(f"stack({len(ks)}, {stack}) as (k, payments, illicit)")
    )
    return rows.select(
        F.col("k").cast("bigint"),
        F.least(F.col("k"), F.col("n_alerts")).cast("bigint").alias("alerts"),
        "payments",
        "illicit",
        ratio("illicit", "payments").alias("precision"),
    )
