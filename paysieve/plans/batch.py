"""The whole screening batch: land, stage, alert, flag, score and summarise.

Every stage is stored and published under its own SQL name before the next
one starts from it; a rerun replaces them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import evaluation as ev
from paysieve.plans.published import alerted, publish_alerts, publish_evaluation, publish_staged, publish_summary
from paysieve.schemas import RAW_SCHEMA
from paysieve.sources.tables import read_raw_payments
from paysieve.storage import publish


def run_screening(raw: DataFrame) -> DataFrame:
    """Run every stage over ``raw`` and return the stored dashboard summary."""
    tx = publish_staged(publish(raw.select(*RAW_SCHEMA.names), "raw_transactions"))
    groups = alerted(tx)
    structuring, smurfing, alerts = publish_alerts(*groups)
    publish(ev.flag(tx, structuring, smurfing), "transaction_flags")
    return publish_summary(publish_evaluation(tx, *groups), alerts)


def screening_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage, alert, flag, score and summarise the raw payments of a data folder."""
    return run_screening(read_raw_payments(spark, data_dir))
