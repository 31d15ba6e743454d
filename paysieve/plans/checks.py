"""The loading and screening checklist as one job.

Each check is a one-row aggregate; the one-row frames are joined and
reshaped into (check, expected, actual, passed) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import staging as st
from paysieve.plans.published import alerted, publish_alerts, publish_evaluation, publish_staged
from paysieve.sources.tables import read_raw_payments

CHECKS = (
    "staged_rows",
    "null_transaction_date",
    "null_sender_account",
    "null_receiver_account",
    "null_amount",
    "exact_duplicates",
    "alerts_add_up",
    "evaluation_rows",
)


def _one(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def checklist(raw: DataFrame, extra: dict[str, tuple[int, DataFrame]] | None = None) -> DataFrame:
    """The eight standard checks, plus ``extra``: name -> (expected, one-row frame of one count)."""
    tx = publish_staged(raw)
    groups = alerted(tx)
    structuring, smurfing, alerts = publish_alerts(*groups)
    evaluation = publish_evaluation(tx, *groups)
    staged_counts = tx.agg(
        F.count(F.lit(1)).cast("bigint").alias("staged"),
        *[
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}")
            for c in ("transaction_date", "sender_account", "receiver_account", "amount")
        ],
    )
    frames = [
        _one(raw, "raw"),
        staged_counts,
        st.duplicate_count(tx),
        _one(structuring, "n_structuring"),
        _one(smurfing, "n_smurfing"),
        _one(alerts, "n_alerts"),
        _one(evaluation, "n_evaluation"),
    ]
    rows = [
        ("staged_rows", "raw", "staged"),
        ("null_transaction_date", "0", "null_transaction_date"),
        ("null_sender_account", "0", "null_sender_account"),
        ("null_receiver_account", "0", "null_receiver_account"),
        ("null_amount", "0", "null_amount"),
        ("exact_duplicates", "0", "duplicate_rows"),
        ("alerts_add_up", "n_structuring + n_smurfing", "n_alerts"),
        ("evaluation_rows", "3", "n_evaluation"),
    ]
    for i, (name, (expected, frame)) in enumerate(sorted((extra or {}).items())):
        col = frame.columns[0]
        frames.append(frame.select(F.col(col).cast("bigint").alias(f"extra_{i}")))
        rows.append((name, str(int(expected)), f"extra_{i}"))
    one = frames[0]
    for f in frames[1:]:
        one = one.crossJoin(f)  # every frame is a single row
    stack = ", ".join(f"'{n}', CAST({e} AS BIGINT), CAST(coalesce({a}, 0) AS BIGINT)" for n, e, a in rows)
    out = one.select(F.expr(f"stack({len(rows)}, {stack}) as (check, expected, actual)"))
    return out.withColumn("passed", F.col("expected") == F.col("actual"))


def screening_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checklist over the raw payments of a data folder."""
    return checklist(read_raw_payments(spark, data_dir))
