"""Staging: type and clean landed payments without dropping any row.

Every text field is stripped of surrounding Unicode white space; the date,
time, datetime, amount and label are parsed safely so that a bad value turns
into NULL.  The result is a narrow projection evaluated inside one
whole-stage-codegen span, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import (
    parse_amount,
    parse_date,
    parse_datetime,
    parse_label,
    parse_time,
    strip_ws,
)
from paysieve.schemas import RAW_COLUMNS, STAGED_COLUMNS


def staged_columns() -> list[Column]:
    """The thirteen staged columns as expressions over the raw columns."""
    t = {c: strip_ws(c) for c in RAW_COLUMNS}
    return [
        parse_date(t["date_raw"]).alias("transaction_date"),
        parse_time(t["time_raw"]).alias("transaction_time"),
        parse_datetime(t["date_raw"], t["time_raw"]).alias("transaction_datetime"),
        t["sender_account_raw"].alias("sender_account"),
        t["receiver_account_raw"].alias("receiver_account"),
        parse_amount(t["amount_raw"]).alias("amount"),
        t["payment_currency_raw"].alias("payment_currency"),
        t["received_currency_raw"].alias("received_currency"),
        t["sender_bank_location_raw"].alias("sender_bank_location"),
        t["receiver_bank_location_raw"].alias("receiver_bank_location"),
        t["payment_type_raw"].alias("payment_type"),
        parse_label(t["is_laundering_raw"]).alias("is_laundering"),
        t["laundering_type_raw"].alias("transaction_pattern"),
    ]


def stage(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged payments: one row per raw row, repeats kept.

    ``keep`` names raw columns to carry through unchanged, such as
    ``source_file`` and ``ingested_at``.
    """
    return raw.select(*staged_columns(), *[F.col(c) for c in keep])


def null_audit(tx: DataFrame) -> DataFrame:
    """One row: all staged rows and, per typed field, the rows where it is NULL."""
    typed = ["transaction_date", "transaction_time", "transaction_datetime", "amount", "is_laundering"]
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}") for c in typed],
    ).select(
        F.col("total_transactions").cast("bigint"),
        *[F.coalesce(F.col(f"null_{c}"), F.lit(0)).cast("bigint").alias(f"null_{c}") for c in typed],
    )


def duplicate_count(tx: DataFrame, columns: tuple[str, ...] = STAGED_COLUMNS) -> DataFrame:
    """One row: surplus copies of rows equal in every column (NULL equal to NULL).

    Rows are told apart by a fingerprint of 128 bits, so the shuffle carries
    that and not whole payments.  Partial aggregation collapses copies on the
    map side, however many there are of one payment.
    """
    # Hashes pass over NULLs, so where they stand is hashed too.
    values = [*columns, *(F.col(c).isNull() for c in columns)]
    groups = tx.groupBy(*(F.xxhash64(F.lit(part), *values).alias(f"part_{part}") for part in range(2))).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


# Validation checks applied after staging, in reporting order.
VALIDATION_CHECKS = (
    "bad_date",
    "bad_time",
    "bad_amount",
    "bad_label",
    "no_sender",
    "no_receiver",
    "no_currency",
)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def validation_failures() -> Column:
    """Array of failing check names, in check order, for one staged row."""
    conditions = {
        "bad_date": F.col("transaction_date").isNull(),
        "bad_time": F.col("transaction_time").isNull(),
        "bad_amount": F.col("amount").isNull(),
        "bad_label": F.col("is_laundering").isNull() | ~F.col("is_laundering").isin(0, 1),
        "no_sender": _blank("sender_account"),
        "no_receiver": _blank("receiver_account"),
        "no_currency": _blank("payment_currency"),
    }
    flags = [F.when(conditions[name], F.lit(name)) for name in VALIDATION_CHECKS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def validate(raw: DataFrame) -> DataFrame:
    """Raw rows with their staged values and ``reasons`` (empty string when valid)."""
    staged = raw.select("*", *staged_columns())
    return staged.withColumn("reasons", F.array_join(validation_failures(), ","))


def checked(raw: DataFrame) -> DataFrame:
    """Every payment once: staged if it is valid, else as landed, with its reasons."""
    valid = F.col("reasons") == ""
    staged = [F.when(valid, F.col(c)).alias(c) for c in STAGED_COLUMNS]
    return validate(raw).select(*staged, *(F.when(~valid, F.col(c)).alias(c) for c in (*RAW_COLUMNS, "source_file")), "reasons")
