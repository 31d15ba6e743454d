"""Keep a stored alert history current as late payments arrive.

A payment's load day is the UTC date it was landed.  The history state of an
alert key after load day D is a function of the rows loaded on or before D:
when it first qualified, whether it qualifies now, its measures, and the
last day any of those changed.  Payments are parsed once.  Each merge reads the
weeks touched by the newly loaded days, shuffles their payments once for each
rule, by weekly group, and adds them up by load day there.  It writes a new
history version in which keys without new payments are carried over.  Alerts are never deleted: a key that stops
qualifying is kept as withdrawn.  Merging a day that is already merged does
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions import hour_span, utc_date, week_start
from paysieve.operators import rules as ru
from paysieve.operators import staging as st
from paysieve.sources.tables import read_raw_payments
from paysieve.storage import run_folder, save_table

HISTORY_KEY = ["rule_name", "alerted_account", "related_account", "period_start", "payment_currency"]
HISTORY_COLUMNS = HISTORY_KEY + [
    "first_raised_on", "last_changed_on", "status", "transaction_count", "total_amount",
]
MONEY = "decimal(38,9)"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def loaded_rule_input(raw: DataFrame) -> DataFrame:
    """Rule input rows (positive amounts) with their load day and week."""
    tx = st.stage(raw, keep=("ingested_at",))
    return (
        tx.where(F.col("amount") > 0)
        .withColumn("load_day", utc_date("ingested_at"))
        .withColumn("period_start", week_start("transaction_date"))
    )


def _state(rows: DataFrame, rule: str) -> DataFrame:
    """Final history state per alert key of one rule, from the rows given."""
    if rule == ru.STRUCTURING:
        keys = ["receiver_account", "period_start", "payment_currency"]
        distinct_col, distinct_name, thresholds = "sender_account", "distinct_senders", ru.STRUCTURING_DEFAULTS
    else:
        keys = ["sender_account", "receiver_account", "period_start", "payment_currency"]
        distinct_col, distinct_name, thresholds = "transaction_date", "active_days", ru.SMURFING_DEFAULTS
    # All later steps work within a weekly group, so they need no further shuffle.
    placed = rows.select(*dict.fromkeys([*keys, distinct_col, "load_day", "amount", "transaction_datetime"])).repartition(*keys)
    first_seen = F.row_number().over(Window.partitionBy(*keys, distinct_col).orderBy("load_day")) == 1
    marked = placed.withColumn("_new", (first_seen & F.col(distinct_col).isNotNull()).cast("int"))
    daily = marked.groupBy(*keys, "load_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("s"),
        F.max("amount").alias("mx"),
        F.min("transaction_datetime").alias("t0"),
        F.max("transaction_datetime").alias("t1"),
        F.sum("_new").alias("new_distinct"),
    )
    upto = Window.partitionBy(*keys).orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select(
        *keys,
        "load_day",
        F.sum("n").over(upto).cast("bigint").alias("transaction_count"),
        F.sum("s").over(upto).cast(MONEY).alias("total_amount"),
        F.max("mx").over(upto).alias("max_individual_amount"),
        F.min("t0").over(upto).alias("first_transaction_datetime"),
        F.max("t1").over(upto).alias("last_transaction_datetime"),
        F.sum("new_distinct").over(upto).cast("bigint").alias(distinct_name),
    )
    cum = cum.withColumn("average_amount", (F.col("total_amount") / F.col("transaction_count")).cast(MONEY))
    if rule == ru.SMURFING:
        cum = cum.withColumn(
            "activity_span_hours", hour_span("first_transaction_datetime", "last_transaction_datetime")
        )
    scored = cum.withColumn("_q", ru.threshold_condition(thresholds))
    per_key = scored.groupBy(*keys).agg(
        F.min(F.when(F.col("_q"), F.col("load_day"))).alias("first_raised_on"),
        F.max("load_day").alias("last_changed_on"),
        F.max_by(F.struct("_q", "transaction_count", "total_amount"), "load_day").alias("_last"),
    )
    raised = per_key.where(F.col("first_raised_on").isNotNull())
    related = F.col("sender_account") if rule == ru.SMURFING else F.lit(None).cast("string")
    return raised.select(
        F.lit(rule).alias("rule_name"),
        F.col("receiver_account").alias("alerted_account"),
        related.alias("related_account"),
        "period_start",
        "payment_currency",
        "first_raised_on",
        "last_changed_on",
        F.when(F.col("_last._q"), "active").otherwise("withdrawn").alias("status"),
        F.col("_last.transaction_count").alias("transaction_count"),
        F.col("_last.total_amount").alias("total_amount"),
    )


def _touched_weeks(rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Rows of every week that received a row in ``new_rows`` (NULL weeks match)."""
    # One row per calendar week.
    weeks = F.broadcast(new_rows.select(F.col("period_start").alias("_week")).distinct())
    return rows.join(weeks, F.col("period_start").eqNullSafe(F.col("_week")), "left_semi")


def current_history(spark: SparkSession, state_dir: str) -> tuple[DataFrame | None, str | None]:
    log_path = f"{state_dir}/merged"
    if not _exists(spark, log_path):
        return None, None
    last = spark.read.parquet(log_path).agg(F.max("through_day").alias("d")).collect()[0].d
    return spark.read.parquet(f"{state_dir}/history/through={last}"), last.isoformat()


def merge_through(raw: DataFrame, state_dir: str, through_day) -> None:
    """Merge every load day up to ``through_day`` into the stored history."""
    _merge_rows(loaded_rule_input(raw), state_dir, through_day)


def _merge_rows(loaded: DataFrame, state_dir: str, through_day) -> None:
    spark = loaded.sparkSession
    history, last = current_history(spark, state_dir)
    if last is not None and last >= through_day.isoformat():
        return
    rows = loaded.where(F.col("load_day") <= F.lit(through_day))
    if last is not None:
        rows = _touched_weeks(rows, rows.where(F.col("load_day") > F.lit(last).cast("date")))
    fresh = _state(rows, ru.STRUCTURING).unionByName(_state(rows, ru.SMURFING))
    if last is not None:
        # Other groups of these weeks got no new payment and keep their state.
        fresh = fresh.where(F.col("last_changed_on") > F.lit(last).cast("date"))
    if history is not None:
        cond = None
        for k in HISTORY_KEY:
            c = history[k].eqNullSafe(fresh[k])
            cond = c if cond is None else cond & c
        kept = history.join(fresh, cond, "left_anti")
        fresh = kept.select(*HISTORY_COLUMNS).unionByName(fresh.select(*HISTORY_COLUMNS))
    fresh.select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(
        f"{state_dir}/history/through={through_day.isoformat()}"
    )
    spark.createDataFrame([(through_day,)], "through_day date").write.mode("append").parquet(f"{state_dir}/merged")


def merge_history(raw: DataFrame, state_dir: str, days_per_merge: int = 60) -> DataFrame:
    """Merge all load days in order, ``days_per_merge`` days per stored version."""
    spark = raw.sparkSession
    # The load-day range is two numbers from a global aggregate.
    bounds = raw.agg(F.min(utc_date("ingested_at")).alias("lo"), F.max(utc_date("ingested_at")).alias("hi")).collect()[0]
    if bounds.lo is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(HISTORY_COLUMNS, ["string"] * 3 + ["date", "string", "date", "date", "string", "bigint", MONEY])
        ))
    import datetime as dt

    columns = ["sender_account", "receiver_account", "period_start", "payment_currency", "transaction_date", "transaction_datetime", "amount", "load_day"]
    loaded = save_table(loaded_rule_input(raw).select(*columns), run_folder(spark, "loaded_payments"))
    day = bounds.lo + dt.timedelta(days=days_per_merge - 1)
    while True:
        _merge_rows(loaded, state_dir, min(day, bounds.hi))
        if day >= bounds.hi:
            break
        day += dt.timedelta(days=days_per_merge)
    history, _ = current_history(spark, state_dir)
    return history.select(*HISTORY_KEY, "first_raised_on", "last_changed_on", "status", "transaction_count", "total_amount")


def alert_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert history of a data folder from its first load day to its last."""
    return merge_history(read_raw_payments(spark, data_dir), run_folder(spark, "alert_history"))
