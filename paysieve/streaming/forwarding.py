"""Alert while transfers arrive: money that its receiver soon sends on.

Accepted transfers are stored by day.  Each micro-batch is compared with itself
and with the stored days around it only, and writes what it found under its own
number, so a batch that is replayed after a stop replaces its own rows.  An
alert names the earliest transfer that passes its money on.  When an earlier one
lands late, the batch that brings it adds the changed alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions import utc_date
from paysieve.operators.patterns import forwards
from paysieve.operators.transfers import PAYMENT, stage_transfers, usable

ACCEPT_DAYS = 14
#: Days between a transfer and the last that can pass its money on.
REACH = 3


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts of all batches so far, each in its latest state."""
    found = spark.read.parquet(f"{out_dir}/alerts").groupBy("first.line_id").agg(
        F.first("first").alias("first"), F.min_by("second", F.struct("second.transaction_datetime", "second.line_id")).alias("second")
    )
    return found.select(
        "line_id",
        F.col("first.receiver_account").alias("alerted_account"),
        F.col("second.line_id").alias("forward_line_id"),
        F.col("first.payment_currency").alias("payment_currency"),
        F.col("first.transaction_datetime").alias("received_at"),
        F.col("second.transaction_datetime").alias("forwarded_at"),
        F.col("first.amount").alias("received_amount"),
        F.col("second.amount").alias("forwarded_amount"),
    )


def stream_forwarding(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Follow ``lines``, a stream of landed transfers, until caught up; returns the current alerts.

    Transfers landed more than ``ACCEPT_DAYS`` days after their date go to the
    table ``late`` under ``out_dir`` and take no part, whenever they are processed.
    """
    spark = lines.sparkSession

    def write(df: DataFrame, table: str, batch_id: int, *partition: str) -> None:
        df.write.mode("overwrite").partitionBy(*partition).parquet(f"{out_dir}/{table}/batch_id={batch_id}")

    payment = spark.createDataFrame([], "line_id long, sender_account string, receiver_account string, payment_currency string, transaction_datetime timestamp_ntz, amount decimal(38,9)")
    pair = F.struct(*PAYMENT)
    # The table exists before the first alert is found.
    write(payment.select(pair.alias("first"), pair.alias("second")), "alerts", -1)

    def process(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("transaction_datetime")
        staged = usable(stage_transfers(batch, keep=("ingested_at",))).withColumn("day", day.cast("string")).persist()
        in_time = utc_date("ingested_at") <= F.date_add(day, ACCEPT_DAYS)
        write(staged.where(~in_time).select(*PAYMENT, "ingested_at"), "late", batch_id)
        write(staged.where(in_time).select(*PAYMENT, "day"), "accepted", batch_id, "day")
        # One value for each calendar day of the batch.
        days = [r["day"] for r in staged.where(in_time).select(day.alias("day")).distinct().collect()]
        staged.unpersist()
        near = F.lit(False)
        for d in days:
            near = near | F.col("day").cast("date").between(F.date_sub(F.lit(d), REACH), F.date_add(F.lit(d), REACH))
        stored = spark.read.schema("line_id long, sender_account string, receiver_account string, payment_currency string, transaction_datetime timestamp_ntz, amount decimal(38,9), day string, batch_id long").parquet(f"{out_dir}/accepted")
        new = stored.where(F.col("batch_id") == batch_id).select(*PAYMENT)
        old = stored.where((F.col("batch_id") < batch_id) & near).select(*PAYMENT)
        write(forwards(new, new.unionAll(old)).unionAll(forwards(old, new)), "alerts", batch_id)

    query = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return current_alerts(spark, out_dir)


def transfer_stream(spark: SparkSession, folder: str, files_per_batch: int = 10) -> DataFrame:
    """Landed transfers as their Parquet files arrive in ``folder``."""
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
