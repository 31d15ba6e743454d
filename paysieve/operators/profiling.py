"""Data-quality profiling of landed and staged payments over the whole table.

Each profile is one lazy aggregation (partial on the map side, final after
one small shuffle); nothing is sampled and nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import ratio
from paysieve.operators.ordering import top_k, with_cumulative
from paysieve.schemas import RAW_COLUMNS

TIMESTAMP_LAYOUT = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"


def row_count(df: DataFrame) -> DataFrame:
    """One row: total_rows."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))


def preview(raw: DataFrame, n: int = 10_000) -> DataFrame:
    """The first n landed rows in a repeatable order (a distributed top-n)."""
    order = [F.col(c).asc_nulls_first() for c in ("ingested_at", "source_file", *RAW_COLUMNS)]
    # Tasks first agree on the landing time of the last row, then only send rows up to it.
    last = raw.select("ingested_at").orderBy(order[0]).limit(n).agg(F.max("ingested_at")).first()[0]
    early = F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.lit(last))
    return raw.where(early).orderBy(*order).limit(n)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null and null counts, distinct values with NULL counted once.

    Each column is read and grouped on its own, so a task holds the values of one column at a time.
    """
    rows = F.coalesce(F.sum("n"), F.lit(0))
    filled = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    profiles = []
    for name, data_type in df.dtypes:
        values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        counts = values.agg(filled.alias("non_null_count"), (rows - filled).alias("null_count"), F.count(F.lit(1)).alias("distinct_count"))
        profiles.append(counts.select(F.lit(name).alias("column_name"), F.lit(data_type).alias("data_type"), "*"))
    return reduce(DataFrame.unionAll, profiles)


def untrimmed_timestamp(date_raw: Column | str = "date_raw", time_raw: Column | str = "time_raw") -> Column:
    """Date, a space and time exactly as landed, parsed only if the fixed layout holds."""
    d = F.col(date_raw) if isinstance(date_raw, str) else date_raw
    t = F.col(time_raw) if isinstance(time_raw, str) else time_raw
    text = F.concat(d, F.lit(" "), t)
    parts = F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)
    y, mo, dd, h, mi, s = [parts[i] for i in range(6)]
    canonical = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        y.cast("int"), mo.cast("int"), dd.cast("int"), h.cast("int"), mi.cast("int"), s.cast("int"),
    )
    valid = text.rlike(TIMESTAMP_LAYOUT) & (h.cast("int") <= 23) & (mi.cast("int") <= 59) & (s.cast("int") <= 59)
    return F.when(valid, canonical.try_cast("timestamp_ntz"))


def parse_failures(raw: DataFrame) -> DataFrame:
    """One row: all raw rows and those whose untrimmed date and time do not parse."""
    ts = untrimmed_timestamp()
    return raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(ts.isNull()).cast("bigint").alias("parse_failures"),
    ).select("total_rows", F.coalesce("parse_failures", F.lit(0)).cast("bigint").alias("parse_failures"))


def length_distribution(tx: DataFrame) -> DataFrame:
    """Rows per (side, account length) for senders and receivers; NULL accounts left out."""
    sides = tx.select(
        F.expr("stack(2, 'sender', sender_account, 'receiver', receiver_account) as (side, account)")
    )
    return (
        sides.where(F.col("account").isNotNull())
        .groupBy("side", F.char_length("account").cast("bigint").alias("account_length"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("payments"))
    )


def exact_quantiles(df: DataFrame, column: str, qs: tuple[float, ...]) -> DataFrame:
    """One row of exact quantiles (linear interpolation at (n-1)*q) of a numeric column.

    Values are first counted per distinct value (partial aggregation keeps
    a repeated amount to one row per task), then cumulative counts come from
    a range-partitioned running total.  No task holds all values.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    cum = with_cumulative(counts, [F.col("v").asc()], "c", "before")
    n = values.agg(F.count(F.lit(1)).alias("n"))
    joined = cum.crossJoin(n)  # n is one row
    aggs = []
    for i, q in enumerate(qs):
        pos = (F.col("n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("before") <= lo) & (lo < F.col("before") + F.col("c")), F.col("v"))).alias(f"lo{i}"))
        aggs.append(F.max(F.when((F.col("before") <= hi) & (hi < F.col("before") + F.col("c")), F.col("v"))).alias(f"hi{i}"))
        aggs.append(F.max(pos - lo).alias(f"fr{i}"))
    picked = joined.agg(*aggs)
    return picked.select(
        *[
            (F.col(f"lo{i}") + F.col(f"fr{i}") * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"q{i}")
            for i in range(len(qs))
        ]
    )


def describe(tx: DataFrame, column: str = "amount") -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of a column, NULLs ignored."""
    v = F.col(column).cast("double")
    stats = tx.agg(
        F.count(F.col(column)).cast("bigint").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quart = exact_quantiles(tx, column, (0.25, 0.5, 0.75)).select(
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    # Both sides are single rows; a global aggregate over no input still yields one row.
    quart_one = quart.agg(F.max("p25").alias("p25"), F.max("p50").alias("p50"), F.max("p75").alias("p75"))
    return stats.crossJoin(quart_one).select("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def value_counts(tx: DataFrame, column: str, name: str = "payments") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value."""
    return (
        tx.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc())
    )


def top_values(tx: DataFrame, column: str, k: int = 20, name: str = "payments") -> DataFrame:
    """The k most frequent non-NULL values with their rank."""
    counts = (
        tx.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    )
    return top_k(counts, [F.col(name).desc(), F.col(column).asc()], k).select("rank", column, name)


def pair_count(tx: DataFrame) -> DataFrame:
    """Distinct ordered (sender, receiver) pairs; pairs with NULL count."""
    return tx.select("sender_account", "receiver_account").distinct().agg(
        F.count(F.lit(1)).cast("bigint").alias("pair_count")
    )


def accounts(tx: DataFrame) -> DataFrame:
    """Distinct accounts on either side (NULL kept as one value)."""
    return tx.select(F.explode(F.array("sender_account", "receiver_account")).alias("account")).distinct()


def account_count(tx: DataFrame) -> DataFrame:
    """Distinct accounts on either side; NULL counts once."""
    return accounts(tx).agg(F.count(F.lit(1)).cast("bigint").alias("account_count"))


PROFILE_DISTINCT = (
    ("sender_account", "distinct_sender_accounts"),
    ("receiver_account", "distinct_receiver_accounts"),
    ("payment_currency", "distinct_payment_currencies"),
    ("received_currency", "distinct_received_currencies"),
    ("sender_bank_location", "distinct_sender_locations"),
    ("receiver_bank_location", "distinct_receiver_locations"),
    ("payment_type", "distinct_payment_types"),
    ("transaction_pattern", "distinct_transaction_patterns"),
)


def dataset_profile(tx: DataFrame) -> DataFrame:
    """One row: size, illicit share, period and distinct counts of every category."""
    main = tx.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_transactions"),
        F.count_if(F.col("is_laundering") == 1).cast("bigint").alias("laundering_transactions"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        *[F.count_distinct(c).cast("bigint").alias(name) for c, name in PROFILE_DISTINCT],
    )
    acc = account_count(tx).withColumnRenamed("account_count", "total_distinct_accounts")
    pairs = pair_count(tx).withColumnRenamed("pair_count", "distinct_sender_receiver_pairs")
    one = main.crossJoin(acc).crossJoin(pairs)  # three one-row frames
    laundering = F.coalesce(F.col("laundering_transactions"), F.lit(0))
    return one.select(
        "total_transactions",
        laundering.cast("bigint").alias("laundering_transactions"),
        F.round(ratio(laundering * 100, "total_transactions"), 6).alias("laundering_percentage"),
        "first_transaction_date",
        "last_transaction_date",
        (F.datediff("last_transaction_date", "first_transaction_date") + 1).cast("bigint").alias("dataset_period_days"),
        "distinct_sender_accounts",
        "distinct_receiver_accounts",
        "total_distinct_accounts",
        "distinct_sender_receiver_pairs",
        *[name for _, name in PROFILE_DISTINCT[2:]],
    )


def hourly_activity(tx: DataFrame) -> DataFrame:
    """Payments and illicit payments per hour of day (rows with a valid time)."""
    return (
        tx.where(F.col("transaction_time").isNotNull())
        .groupBy(F.substring("transaction_time", 1, 2).cast("bigint").alias("hour"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.count_if(F.col("is_laundering") == 1).cast("bigint").alias("illicit"),
        )
    )


def top_receivers(tx: DataFrame, k: int = 20) -> DataFrame:
    """The k receivers with the most payments, with their distinct senders."""
    per = (
        tx.where(F.col("receiver_account").isNotNull())
        .groupBy("receiver_account")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.count_distinct("sender_account").cast("bigint").alias("distinct_senders"),
        )
    )
    ranked = top_k(per, [F.col("payments").desc(), F.col("receiver_account").asc()], k)
    return ranked.select("rank", "receiver_account", "payments", "distinct_senders")


def cross_currency_flows(tx: DataFrame) -> DataFrame:
    """Payments whose received currency differs from the paid one, per currency pair."""
    return (
        tx.where(
            F.col("payment_currency").isNotNull()
            & F.col("received_currency").isNotNull()
            & (F.col("payment_currency") != F.col("received_currency"))
        )
        .groupBy("payment_currency", "received_currency")
        .agg(F.count(F.lit(1)).cast("bigint").alias("payments"), F.sum("amount").cast("decimal(38,9)").alias("total_amount"))
    )


def location_corridors(tx: DataFrame) -> DataFrame:
    """Per (sender location, receiver location): payments, illicit, distinct pairs, illicit share."""
    pair = F.when(
        F.col("sender_account").isNotNull() & F.col("receiver_account").isNotNull(),
        F.struct("sender_account", "receiver_account"),
    )
    out = tx.groupBy("sender_bank_location", "receiver_bank_location").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_if(F.col("is_laundering") == 1).cast("bigint").alias("illicit"),
        F.count_distinct(pair).cast("bigint").alias("distinct_pairs"),
    )
    return out.withColumn("illicit_share", ratio("illicit", "payments"))


def daily_volume(tx: DataFrame) -> DataFrame:
    """Payments, illicit payments and amount per day and currency."""
    return (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date", "payment_currency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.count_if(F.col("is_laundering") == 1).cast("bigint").alias("illicit"),
            F.sum("amount").cast("decimal(38,9)").alias("total_amount"),
        )
    )
