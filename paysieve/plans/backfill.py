"""Rebuild the alert table week by week, resumable after any stop.

The unit of work is one rule week (plus one unit for payments without a
date).  Staged payments are first stored partitioned by week, so a unit
reads only its own partition.  Units are processed in batches; a batch
writes its weeks' alerts with dynamic partition overwrite (redoing a week
replaces its alerts) and only then records the weeks as complete.  A
restart skips complete weeks and redoes everything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions import week_start
from paysieve.operators import rules as ru
from paysieve.operators import staging as st
from paysieve.schemas import ALERT_COLUMNS, ALERT_SCHEMA
from paysieve.sources.tables import read_raw_payments
from paysieve.storage import run_folder

NULL_WEEK = "none"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _week_key(col) -> F.Column:
    return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(NULL_WEEK))


def prepare(raw: DataFrame, state_dir: str) -> None:
    """Store staged payments partitioned by week key, once."""
    spark = raw.sparkSession
    path = f"{state_dir}/staged"
    if _exists(spark, f"{path}/_SUCCESS"):
        return
    staged = st.stage(raw).withColumn("week_key", _week_key(week_start("transaction_date")))
    staged.write.mode("overwrite").partitionBy("week_key").parquet(path)


def completed_weeks(spark: SparkSession, state_dir: str) -> set[str]:
    path = f"{state_dir}/done"
    if not _exists(spark, path):
        return set()
    return {r.week_key for r in spark.read.parquet(path).select(F.col("week_key").cast("string")).distinct().collect()}


def all_weeks(spark: SparkSession, state_dir: str) -> list[str]:
    # The week list is partition metadata: one value per calendar week.
    staged = spark.read.parquet(f"{state_dir}/staged")
    return sorted(r.week_key for r in staged.select(F.col("week_key").cast("string")).distinct().collect())


def run_batch(spark: SparkSession, state_dir: str, weeks: list[str]) -> None:
    """Compute and store both rules' alerts for ``weeks``, then mark them complete."""
    staged = spark.read.parquet(f"{state_dir}/staged").where(F.col("week_key").isin(weeks)).drop("week_key")
    alerts = ru.combine_alerts(ru.structuring(staged), ru.smurfing(staged)).withColumn(
        "week_key", _week_key(F.col("period_start"))
    )
    (
        alerts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_key")
        .parquet(f"{state_dir}/alerts")
    )
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    done = spark.createDataFrame([(w, stamp) for w in weeks], "week_key string, finished_at timestamp")
    done.write.mode("append").parquet(f"{state_dir}/done")


def backfill(raw: DataFrame, state_dir: str, weeks_per_batch: int = 8, max_batches: int | None = None) -> DataFrame:
    """Run (or resume) the backfill; returns the stored alert table once complete.

    ``max_batches`` stops after that many batches, as an interrupted run would.
    """
    spark = raw.sparkSession
    prepare(raw, state_dir)
    done = completed_weeks(spark, state_dir)
    todo = [w for w in all_weeks(spark, state_dir) if w not in done]
    for i in range(0, len(todo), weeks_per_batch):
        if max_batches is not None and i // weeks_per_batch >= max_batches:
            break
        run_batch(spark, state_dir, todo[i : i + weeks_per_batch])
    return stored_alerts(spark, state_dir)


def stored_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/alerts"
    if not _exists(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.parquet(path).select(*ALERT_COLUMNS)


def weekly_backfill_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert table of a data folder from scratch, week by week."""
    return backfill(read_raw_payments(spark, data_dir), run_folder(spark, "weekly_backfill"))
