"""Feed health: delivered files against the manifest, and payment lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions import parse_date, strip_ws, utc_date


def manifest_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per announced or delivered file: expected rows, landed rows and a status."""
    landed = raw.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("landed_rows"))
    return reconcile_counts(landed, manifest)


def reconcile_counts(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Status per file from landed row counts (source_file, landed_rows) and the manifest."""
    expected = manifest.dropDuplicates().groupBy("source_file").agg(
        F.max("expected_rows").cast("bigint").alias("expected_rows")
    )
    joined = expected.join(landed, "source_file", "full_outer")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("expected_rows").isNull(), "unannounced")
        .when(landed_rows == 0, "missing")
        .when(landed_rows == F.col("expected_rows"), "ok")
        .when(landed_rows < F.col("expected_rows"), "short")
        .otherwise("excess")
    )
    return joined.select("source_file", "expected_rows", landed_rows.alias("landed_rows"), status.alias("status"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Rows and files per lateness in days (UTC landing day minus payment date)."""
    d = parse_date(strip_ws("date_raw"))
    lateness = F.datediff(utc_date("ingested_at"), d).cast("bigint")
    return (
        raw.where(d.isNotNull())
        .groupBy(lateness.alias("lateness_days"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.count_distinct("source_file").cast("bigint").alias("files"),
        )
    )
