"""Structured Streaming versions of staging, alerting and manifest tracking.

The source is a folder where raw payment files (Parquet, the fourteen raw
columns) arrive; the file source processes them oldest first and records
progress in the checkpoint, so a stopped job resumes where it left off.

* ``stream_staging`` appends staged rows through the file sink, whose commit
  log makes every micro-batch land exactly once.
* ``stream_alerts`` keeps accepted rows in a stored table partitioned by rule
  week and, per micro-batch, recomputes the alerts of the weeks it touched.
  A week's alerts are those of the last batch that touched it, so an alert
  that no longer holds disappears.  A replayed batch rewrites its own
  folders, so nothing is counted twice.  Rows landing more than fourteen days
  after their week ended go to a side table.
* ``stream_manifest_counts`` keeps running row counts per file in streaming
  state and republishes each file's status against the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions import utc_date, week_start
from paysieve.operators import feed
from paysieve.operators import rules as ru
from paysieve.operators import staging as st
from paysieve.schemas import ALERT_COLUMNS, ALERT_SCHEMA, RAW_SCHEMA

ACCEPT_DAYS_AFTER_WEEK = 14


def raw_stream(spark: SparkSession, folder: str, files_per_batch: int = 20) -> DataFrame:
    return spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def stream_staging(spark: SparkSession, folder: str, out_path: str, checkpoint: str) -> DataFrame:
    """Stage every arriving row into ``out_path``; returns the stored table once caught up."""
    staged = st.stage(raw_stream(spark, folder), keep=("source_file", "ingested_at"))
    query = (
        staged.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path)


def stream_alerts(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                  accept_days: int = ACCEPT_DAYS_AFTER_WEEK) -> DataFrame:
    """Both rules' weekly alerts, kept current as rows arrive; returns the final alert table."""
    out = out_dir.rstrip("/")

    def write(df: DataFrame, table: str, batch_id: int, *partition: str) -> None:
        df.write.mode("overwrite").partitionBy(*partition).parquet(f"{out}/{table}/batch_id={batch_id}")

    # Both tables exist before the first alert is found.
    write(spark.createDataFrame([], ALERT_SCHEMA), "alerts", -1)
    write(spark.createDataFrame([], "period_start date"), "weeks", -1)

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = st.stage(batch, keep=("ingested_at",)).withColumn("period_start", week_start("transaction_date"))
        in_time = utc_date("ingested_at") <= F.date_add(F.col("period_start"), 6 + accept_days)
        staged = staged.withColumn("_accepted", F.coalesce(in_time, F.lit(False))).persist()
        write(staged.where(~F.col("_accepted")).drop("_accepted"), "late", batch_id)
        accepted = staged.where(F.col("_accepted")).drop("_accepted")
        write(accepted.withColumn("week", F.col("period_start").cast("string")), "accepted", batch_id, "week")
        # The weeks this batch touched: at most one row per calendar week.
        weeks = [r.period_start for r in accepted.select("period_start").distinct().collect()]
        staged.unpersist()
        if not weeks:
            return
        stored = spark.read.parquet(f"{out}/accepted").where(F.col("week").cast("date").isin(weeks))
        # Both rules start from the same groups.
        pairs = ru.pair_weeks(stored).persist()
        receivers, senders = ru.alerted_groups(pairs)
        write(ru.combine_alerts(ru.structuring_from_activity(receivers), ru.smurfing_from_activity(senders)), "alerts", batch_id)
        pairs.unpersist()
        write(spark.createDataFrame([(w,) for w in weeks], "period_start date"), "weeks", batch_id)

    query = (
        raw_stream(spark, folder)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = spark.read.parquet(f"{out}/weeks").groupBy("period_start").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{out}/alerts").join(last, ["period_start", "batch_id"]).select(*ALERT_COLUMNS)


def stream_manifest_counts(spark: SparkSession, folder: str, manifest: DataFrame, out_dir: str,
                           checkpoint: str) -> DataFrame:
    """Running landed rows per file against the manifest; returns the final status table."""
    out = out_dir.rstrip("/")
    counts = raw_stream(spark, folder).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: the batch holds one running count per file seen so far.
        batch.write.mode("overwrite").parquet(f"{out}/counts")
        landed = spark.read.parquet(f"{out}/counts").select("source_file", F.col("n").alias("landed_rows"))
        feed.reconcile_counts(landed, manifest).write.mode("overwrite").parquet(f"{out}/status")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/status")
