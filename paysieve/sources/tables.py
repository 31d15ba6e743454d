"""Read the stored Parquet tables the screening jobs start from.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Readers select columns by name with fixed types, so a reordered or
widened file cannot shift values between columns, and Catalyst prunes unread
columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.schemas import RAW_COLUMNS, RAW_SCHEMA

RAW_PAYMENTS = "raw_payments"
BATCH_MANIFEST = "batch_manifest"
FX_RATES = "fx_rates"
RULE_THRESHOLDS = "rule_thresholds"
TRANSFER_LINES = "transfer_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, fields) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A feed stored as one large row group is read by a single task, which
    then parses every row alone.  Large inputs already have more splits than
    cores and are returned unchanged, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed payment feed: twelve text fields, source_file and ingested_at."""
    df = spark.read.parquet(table_path(data_dir, RAW_PAYMENTS))
    return spread(_typed(df, RAW_SCHEMA.fields))


def read_transfer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed of transfers: the fields of a payment without labels, line_id, source_file, line_no and ingested_at."""
    df = spark.read.parquet(table_path(data_dir, TRANSFER_LINES))
    fields = [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[:10]]
    return spread(df.select(F.col("line_id").cast("bigint"), *fields, "source_file", F.col("line_no").cast("bigint"), "ingested_at"))


def read_batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files announced by the sending bank with their expected row counts."""
    df = spark.read.parquet(table_path(data_dir, BATCH_MANIFEST))
    return df.select(
        F.col("source_file").cast("string"),
        F.col("business_date").cast("date"),
        F.col("expected_rows").cast("bigint"),
        F.col("announced_at").cast("timestamp"),
        F.col("feed_name").cast("string"),
    )


def read_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reference rates: euros per unit of each currency."""
    df = spark.read.parquet(table_path(data_dir, FX_RATES))
    return df.select(
        F.col("rate_date").cast("date"),
        F.col("currency").cast("string"),
        F.col("eur_per_unit").cast("decimal(20,10)"),
        F.col("published_at").cast("timestamp"),
    )


def read_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule settings to evaluate, one row per setting_id."""
    df = spark.read.parquet(table_path(data_dir, RULE_THRESHOLDS))
    longs = ["setting_id", "min_count", "max_count", "min_distinct_senders", "min_active_days", "min_span_hours"]
    money = ["min_total", "max_total", "max_average", "max_single"]
    return df.select(
        F.col("setting_id").cast("bigint"),
        F.col("rule_name").cast("string"),
        *[F.col(c).cast("bigint") for c in longs[1:]],
        *[F.col(c).cast("decimal(18,2)") for c in money],
    )
