"""Apply payment file deliveries to the stored raw table, resent files replacing originals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.sources.landing import merge_deliveries, merged_table
from paysieve.sources.tables import read_raw_payments
from paysieve.storage import run_folder


def apply_in_waves(raw: DataFrame, table_path: str, waves: int = 2) -> DataFrame:
    """Merge deliveries in ``waves`` groups of increasing arrival time; returns the table."""
    spark = raw.sparkSession
    # Wave boundaries are a few quantiles of the arrival times.
    cuts = raw.agg(
        F.percentile_approx("ingested_at", [i / waves for i in range(1, waves)]).alias("c")
    ).collect()[0].c or []
    lower = None
    for upper in [*cuts, None]:
        wave = raw
        if lower is not None:
            wave = wave.where(F.col("ingested_at") > F.lit(lower))
        if upper is not None:
            wave = wave.where(F.col("ingested_at") <= F.lit(upper))
        merge_deliveries(wave, table_path)
        lower = upper
    return merged_table(spark, table_path)


def upsert_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after merging every delivery of a data folder, resends replacing originals."""
    return apply_in_waves(read_raw_payments(spark, data_dir), f"{run_folder(spark, 'deliveries')}/raw_table")
