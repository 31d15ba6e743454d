"""Currency conversion to euros with daily reference rates.

Rates are resolved to one per (day, currency), then each rate is offered to
the eight payment dates it may serve (its own day and the seven after), and
the latest serving rate per (date, currency) is kept.  Converting a payment
is then a plain equi-join on (date, currency): an as-of lookup without a
range join.  The rate side grows with days times currencies, not with
payments; adaptive execution broadcasts it when its runtime size is small
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import week_start

MAX_RATE_AGE_DAYS = 7
RATE = "decimal(20,10)"


def latest_rates(fx: DataFrame) -> DataFrame:
    """One rate per (rate_date, currency): the latest published, larger rate on a tie."""
    return fx.groupBy("rate_date", "currency").agg(
        F.max(F.struct("published_at", "eur_per_unit")).alias("latest"),
        (F.count_distinct("eur_per_unit") > 1).alias("restated"),
    ).select(
        "rate_date",
        "currency",
        F.col("latest.eur_per_unit").cast(RATE).alias("eur_per_unit"),
        F.col("latest.published_at").alias("published_at"),
        "restated",
    )


def serving_rates(rates: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS) -> DataFrame:
    """For each (serve_date, currency), the latest rate at most ``max_age_days`` old."""
    offered = rates.select(
        "currency",
        "rate_date",
        "eur_per_unit",
        F.explode(F.sequence(F.lit(0), F.lit(max_age_days))).alias("age"),
    ).withColumn("serve_date", F.date_add("rate_date", F.col("age")))
    best = offered.groupBy("serve_date", "currency").agg(F.max(F.struct("rate_date", "eur_per_unit")).alias("r"))
    return best.select(
        F.col("serve_date").alias("transaction_date"),
        F.col("currency").alias("payment_currency"),
        F.col("r.rate_date").alias("rate_date"),
        F.col("r.eur_per_unit").alias("eur_per_unit"),
    )


def _product(amount: Column, rate: Column) -> Column:
    """``amount`` times ``rate``, rounded half up to 9 places, for amounts of any size.

    A full-width product would lose decimal places.  The part of the amount
    in hundreds of millions and the rest are multiplied apart; both products
    are exact, and the first has two places only, so one rounding is left.
    """
    rest = (amount % F.lit(10**8).cast("decimal(9,0)")).cast("decimal(17,9)")
    high = F.try_multiply((amount - rest).cast("decimal(29,0)"), rate)
    low = rest * rate

    def total(money: str) -> Column:
        return F.try_add(high.try_cast(money), low.cast(money)).try_cast("decimal(38,9)")

    # A sum has one digit more than its parts: 10^28 euros and more keep 8 places.
    return F.coalesce(total("decimal(37,9)"), total("decimal(38,9)"))


def to_eur(tx: DataFrame, rates: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS) -> DataFrame:
    """Staged payments with the serving rate and the amount in euros (9 places, half up)."""
    serving = serving_rates(rates, max_age_days)
    joined = tx.join(serving, ["transaction_date", "payment_currency"], "left")
    has_amount = F.col("amount").isNotNull()
    return joined.select(
        "sender_account",
        "receiver_account",
        "transaction_date",
        "payment_currency",
        "amount",
        F.when(has_amount, F.col("rate_date")).alias("rate_date"),
        F.when(has_amount, F.col("eur_per_unit")).alias("eur_per_unit"),
        _product(F.col("amount"), F.col("eur_per_unit")).alias("amount_eur"),
    )


def rate_coverage(eur: DataFrame) -> DataFrame:
    """Per payment currency: payments with an amount, converted and unconverted."""
    return (
        eur.where(F.col("amount").isNotNull())
        .groupBy("payment_currency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.count("amount_eur").cast("bigint").alias("converted"),
            F.count_if(F.col("amount_eur").isNull()).cast("bigint").alias("unconverted"),
        )
    )


def structuring_in_eur(eur: DataFrame, min_count: int = 3, min_senders: int = 3,
                       min_total: str = "10000", max_single: str = "10000") -> DataFrame:
    """The fan-in rule on euro amounts, adding up every currency a receiver gets in a week."""
    groups = (
        eur.where(F.col("amount_eur") > 0)
        .withColumn("period_start", week_start("transaction_date"))
        .groupBy("receiver_account", "period_start")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
            F.count_distinct("sender_account").cast("bigint").alias("distinct_senders"),
            F.count_distinct("payment_currency").cast("bigint").alias("currencies"),
            F.try_sum("amount_eur").cast("decimal(38,9)").alias("total_amount_eur"),
            F.max("amount_eur").alias("max_individual_amount_eur"),
        )
    )
    money = "decimal(38,9)"
    return groups.where(
        (F.col("transaction_count") >= min_count)
        & (F.col("distinct_senders") >= min_senders)
        & (F.col("total_amount_eur") >= F.lit(min_total).cast(money))
        & (F.col("max_individual_amount_eur") <= F.lit(max_single).cast(money))
    ).select(
        F.col("receiver_account").alias("alerted_account"),
        "period_start",
        "transaction_count",
        "distinct_senders",
        "currencies",
        "total_amount_eur",
        "max_individual_amount_eur",
    )
