"""The two weekly detection rules and the alert table.

Both rules aggregate staged payments with a positive amount per calendar week
(Monday to Sunday) and payment currency, never adding amounts across
currencies.  A rule is a value: a name, grouping keys, thresholds and a
reason.  Thresholds only bound measures that labels have no part in, so labels
can never influence an alert.

Scale notes: payments are shuffled once, by receiver, week and currency.  They
are grouped by pair where they arrive, and receivers are added up from these
groups without another shuffle.  A hot receiving account is spread over tasks
by its weeks and currencies.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import hour_span, week_end, week_start
from paysieve.schemas import ALERT_COLUMNS, ALERT_SCHEMA, MONEY

STRUCTURING = "STRUCTURING"
SMURFING = "SMURFING"
ALL_RULES = "ALL_RULES"
RULE_ORDER = (STRUCTURING, SMURFING, ALL_RULES)

# Alert reasons shown to investigators, one fixed sentence per rule.
STRUCTURING_REASON = "Recebimento semanal fragmentado de múltiplos remetentes"
SMURFING_REASON = "Operações fragmentadas e recorrentes entre o mesmo par durante a semana"

RECEIVER_WEEK_KEYS = ("receiver_account", "period_start", "payment_currency")
PAIR_WEEK_KEYS = ("sender_account", "receiver_account", "period_start", "payment_currency")


@dataclass(frozen=True)
class Thresholds:
    """Inclusive bounds of a rule; ``None`` means no bound."""

    min_count: int | None = None
    max_count: int | None = None
    min_distinct_senders: int | None = None
    min_active_days: int | None = None
    min_span_hours: int | None = None
    min_total: Decimal | None = None
    max_total: Decimal | None = None
    max_average: Decimal | None = None
    max_single: Decimal | None = None

    def with_(self, **changes) -> "Thresholds":
        return replace(self, **changes)

    @classmethod
    def names(cls) -> tuple[str, ...]:
        return tuple(f.name for f in fields(cls))


# Default settings of the two rules (exploratory, not regulatory limits).
STRUCTURING_DEFAULTS = Thresholds(
    min_count=3,
    min_distinct_senders=3,
    min_total=Decimal("10000"),
    max_single=Decimal("10000"),
)
SMURFING_DEFAULTS = Thresholds(
    min_count=3,
    max_count=8,
    min_active_days=3,
    min_span_hours=48,
    min_total=Decimal("6000"),
    max_total=Decimal("25000"),
    max_average=Decimal("4000"),
    max_single=Decimal("5000"),
)

# Which activity measure each bound applies to.
BOUND_TARGETS = {
    "min_count": ("transaction_count", ">="),
    "max_count": ("transaction_count", "<="),
    "min_distinct_senders": ("distinct_senders", ">="),
    "min_active_days": ("active_days", ">="),
    "min_span_hours": ("activity_span_hours", ">="),
    "min_total": ("total_amount", ">="),
    "max_total": ("total_amount", "<="),
    "max_average": ("average_amount", "<="),
    "max_single": ("max_individual_amount", "<="),
}


def _bound(measure: Column, op: str, value: Column) -> Column:
    return measure >= value if op == ">=" else measure <= value


def threshold_condition(t: Thresholds) -> Column:
    """A predicate over an activity table: every non-NULL bound holds."""
    cond = F.lit(True)
    for name, (measure, op) in BOUND_TARGETS.items():
        value = getattr(t, name)
        if value is not None:
            lit = F.lit(value).cast(MONEY) if isinstance(value, Decimal) else F.lit(value)
            cond = cond & _bound(F.col(measure), op, lit)
    return cond


def threshold_columns_condition(prefix: str = "") -> Column:
    """The same predicate with bounds read from columns (NULL = no bound).

    Used to evaluate many settings joined to one activity table at once.
    """
    cond = F.lit(True)
    for name, (measure, op) in BOUND_TARGETS.items():
        b = F.col(prefix + name)
        cond = cond & (b.isNull() | _bound(F.col(measure), op, b))
    return cond


def pair_weeks(tx: DataFrame) -> DataFrame:
    """One row per ordered pair, week and currency, which both rules and their scores start from.

    ``payments``, ``illicit`` and ``normal`` count all payments by label and only
    serve to score alerts.  Everything else is measured on positive amounts, and
    ``transaction_count`` is 0 where there are none.  The days of a week fit into
    seven bits, so all measures take a single shuffle of the payments.

    Few payments share a group.  They are shuffled as they are, since groups
    gathered before the shuffle would take more room than the payments and spill.
    All pairs of a receiver's week arrive together, so receivers need no second one.
    """
    paid, label = F.col("amount") > 0, F.col("is_laundering")

    def of_paid(value: str) -> Column:
        return F.when(paid, F.col(value))

    labels = label if "is_laundering" in tx.columns else F.lit(None).cast("bigint").alias("is_laundering")
    day = F.expr("shiftleft(1, weekday(transaction_date))").alias("day")
    rows = tx.select("sender_account", "receiver_account", week_start("transaction_date").alias("period_start"), "payment_currency", day, "transaction_datetime", "amount", labels)
    return rows.repartition(*RECEIVER_WEEK_KEYS).groupBy(*PAIR_WEEK_KEYS).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(label == 1).alias("illicit"),
        F.count_if(label == 0).alias("normal"),
        F.count_if(paid).alias("transaction_count"),
        F.bit_count(F.coalesce(F.bit_or(of_paid("day")), F.lit(0))).cast("bigint").alias("active_days"),
        F.sum(of_paid("amount")).cast(MONEY).alias("total_amount"),
        F.min(of_paid("amount")).alias("min_individual_amount"),
        F.max(of_paid("amount")).alias("max_individual_amount"),
        F.min(of_paid("transaction_datetime")).alias("first_transaction_datetime"),
        F.max(of_paid("transaction_datetime")).alias("last_transaction_datetime"),
    )


def receiver_weeks(pairs: DataFrame, *further: Column) -> DataFrame:
    """The rows of ``pair_weeks`` added up per receiver, week and currency (and ``further`` keys), with the number of senders."""
    sums = ("payments", "illicit", "normal", "transaction_count")
    return pairs.groupBy(*RECEIVER_WEEK_KEYS, *further).agg(
        *(F.sum(c).alias(c) for c in sums),
        F.count_if(F.col("sender_account").isNotNull() & (F.col("transaction_count") > 0)).alias("distinct_senders"),
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        *(F.min(c).alias(c) for c in ("min_individual_amount", "first_transaction_datetime")),
        *(F.max(c).alias(c) for c in ("max_individual_amount", "last_transaction_datetime")),
    )


def _average(total: str = "total_amount", count: str = "transaction_count") -> Column:
    # Exact quotient rounded half up to 9 places: decimal(38,9) / bigint.
    return (F.col(total) / F.col(count)).cast(MONEY)


def receiver_measures(pairs: DataFrame) -> DataFrame:
    """Weekly incoming activity per receiver and currency from ``pair_weeks``, with payments by label."""
    return receiver_weeks(pairs).where(F.col("transaction_count") > 0).withColumn("average_amount", _average())


def pair_measures(pairs: DataFrame) -> DataFrame:
    """Weekly activity per pair and currency from ``pair_weeks``, with payments by label."""
    span = hour_span("first_transaction_datetime", "last_transaction_datetime")
    return pairs.where(F.col("transaction_count") > 0).withColumn("average_amount", _average()).withColumn("activity_span_hours", span)


def receiver_activity(tx: DataFrame) -> DataFrame:
    """Weekly incoming activity per receiver and payment currency."""
    return receiver_measures(pair_weeks(tx)).select(
        *RECEIVER_WEEK_KEYS,
        "transaction_count",
        "distinct_senders",
        "total_amount",
        "average_amount",
        "min_individual_amount",
        "max_individual_amount",
        "first_transaction_datetime",
        "last_transaction_datetime",
    )


def pair_activity(tx: DataFrame) -> DataFrame:
    """Weekly activity per ordered sender-receiver pair and payment currency."""
    return pair_measures(pair_weeks(tx)).select(
        *PAIR_WEEK_KEYS,
        "transaction_count",
        "active_days",
        "activity_span_hours",
        "total_amount",
        "average_amount",
        "min_individual_amount",
        "max_individual_amount",
        "first_transaction_datetime",
        "last_transaction_datetime",
    )


def alerted_weeks(pairs: DataFrame) -> DataFrame:
    """The receivers and pairs of ``pair_weeks`` that raise an alert, in one table that ``by_rule`` takes apart.

    The few pairs that raise one are added up once more as groups of their own,
    next to their receivers, so both rules take a single pass.
    """
    span = hour_span("first_transaction_datetime", "last_transaction_datetime")
    measured = pairs.withColumn("average_amount", _average()).withColumn("activity_span_hours", span)
    raised = (F.col("transaction_count") > 0) & threshold_condition(SMURFING_DEFAULTS)
    both, receiver = F.array(F.lit(False), F.lit(True)), F.array(F.lit(False))
    levels = measured.withColumn("of_pair", F.explode(F.when(raised, both).otherwise(receiver)))
    pair = F.when(F.col("of_pair"), F.struct("sender_account", "active_days")).alias("pair")
    groups = receiver_weeks(levels, F.col("of_pair"), pair).where(F.col("transaction_count") > 0).withColumn("average_amount", _average())
    return groups.where(F.col("of_pair") | threshold_condition(STRUCTURING_DEFAULTS))


def by_rule(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The receivers of ``alerted_weeks`` and its pairs, each with the measures of its rule."""
    senders = found.where("of_pair").select("pair.*", "*").drop("of_pair", "pair", "distinct_senders")
    span = hour_span("first_transaction_datetime", "last_transaction_datetime")
    return found.where("not of_pair").drop("of_pair", "pair"), senders.withColumn("activity_span_hours", span)


def alerted_groups(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The groups of ``pair_weeks`` that raise a structuring or a smurfing alert, with payments by label."""
    return by_rule(alerted_weeks(pairs))


def _id_part(c: str) -> Column:
    return F.col(c)


def structuring_alert_id() -> Column:
    """``STRUCTURING_<receiver>_<week>_<currency>``; NULL if any part is NULL."""
    return F.concat(
        F.lit(STRUCTURING + "_"),
        F.col("receiver_account"),
        F.lit("_"),
        F.date_format("period_start", "yyyy-MM-dd"),
        F.lit("_"),
        F.replace(F.col("payment_currency"), F.lit(" "), F.lit("_")),
    )


def smurfing_alert_id() -> Column:
    """``SMURFING_<sender>_<receiver>_<week>_<currency>``; NULL if any part is NULL."""
    return F.concat(
        F.lit(SMURFING + "_"),
        F.col("sender_account"),
        F.lit("_"),
        F.col("receiver_account"),
        F.lit("_"),
        F.date_format("period_start", "yyyy-MM-dd"),
        F.lit("_"),
        F.replace(F.col("payment_currency"), F.lit(" "), F.lit("_")),
    )


def structuring_from_activity(activity: DataFrame, thresholds: Thresholds = STRUCTURING_DEFAULTS,
                              reason: str = STRUCTURING_REASON) -> DataFrame:
    """Structuring alerts from a receiver_activity table."""
    return activity.where(threshold_condition(thresholds)).select(
        structuring_alert_id().alias("alert_id"),
        F.lit(STRUCTURING).alias("rule_name"),
        F.col("receiver_account").alias("alerted_account"),
        "period_start",
        week_end("period_start").alias("period_end"),
        "payment_currency",
        "transaction_count",
        "distinct_senders",
        "total_amount",
        "average_amount",
        "min_individual_amount",
        "max_individual_amount",
        "first_transaction_datetime",
        "last_transaction_datetime",
        F.lit(reason).alias("alert_reason"),
    )


def smurfing_from_activity(activity: DataFrame, thresholds: Thresholds = SMURFING_DEFAULTS,
                           reason: str = SMURFING_REASON) -> DataFrame:
    """Smurfing alerts from a pair_activity table."""
    return activity.where(threshold_condition(thresholds)).select(
        smurfing_alert_id().alias("alert_id"),
        F.lit(SMURFING).alias("rule_name"),
        F.col("receiver_account").alias("alerted_account"),
        F.col("sender_account").alias("related_account"),
        "period_start",
        week_end("period_start").alias("period_end"),
        "payment_currency",
        "transaction_count",
        "active_days",
        "activity_span_hours",
        "total_amount",
        "average_amount",
        "min_individual_amount",
        "max_individual_amount",
        "first_transaction_datetime",
        "last_transaction_datetime",
        F.lit(reason).alias("alert_reason"),
    )


def structuring(tx: DataFrame, thresholds: Thresholds = STRUCTURING_DEFAULTS) -> DataFrame:
    """Receivers collecting fragmented payments from several senders in one week."""
    return structuring_from_activity(receiver_activity(tx), thresholds)


def smurfing(tx: DataFrame, thresholds: Thresholds = SMURFING_DEFAULTS) -> DataFrame:
    """Pairs where one sender repeatedly pays one receiver small amounts in a week."""
    return smurfing_from_activity(pair_activity(tx), thresholds)


def combine_alerts(*rule_alerts: DataFrame) -> DataFrame:
    """Stack rule alerts into the 18-column layout; missing columns are typed NULLs.

    A union does not shuffle, and nothing is deduplicated.
    """
    cols = []
    for f in ALERT_SCHEMA.fields:
        cols.append(f)
    parts = []
    for df in rule_alerts:
        present = set(df.columns)
        parts.append(
            df.select(
                *[
                    (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in cols
                ]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*ALERT_COLUMNS)


def alert_count(alerts: DataFrame) -> DataFrame:
    """One row: total_alerts, every alert row counted."""
    return alerts.agg(F.count(F.lit(1)).cast("bigint").alias("total_alerts"))


def alerts_per_rule(alerts: DataFrame) -> DataFrame:
    """Alert rows per rule, ordered by rule name."""
    return (
        alerts.groupBy("rule_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_alerts"))
        .orderBy("rule_name")
    )


def alert_id_collisions(alerts: DataFrame) -> DataFrame:
    """Alert identifiers carried by more than one alert row."""
    return (
        alerts.where(F.col("alert_id").isNotNull())
        .groupBy("alert_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("alerts"))
        .where(F.col("alerts") > 1)
    )
