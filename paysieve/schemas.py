"""Column layouts of the tables the screening jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve CSV headers of a payment file, in delivery order.
CSV_HEADERS = (
    "Date",
    "Time",
    "Sender_account",
    "Receiver_account",
    "Amount",
    "Payment_currency",
    "Received_currency",
    "Sender_bank_location",
    "Receiver_bank_location",
    "Payment_type",
    "Is_laundering",
    "Laundering_type",
)

# Landed column name for each header: lower case plus "_raw".
RAW_COLUMNS = tuple(h.lower() + "_raw" for h in CSV_HEADERS)

RAW_DATA_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

RAW_SCHEMA = T.StructType(
    list(RAW_DATA_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MONEY = T.DecimalType(38, 9)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("sender_account", T.StringType()),
        T.StructField("receiver_account", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("payment_currency", T.StringType()),
        T.StructField("received_currency", T.StringType()),
        T.StructField("sender_bank_location", T.StringType()),
        T.StructField("receiver_bank_location", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("is_laundering", T.LongType()),
        T.StructField("transaction_pattern", T.StringType()),
    ]
)
STAGED_COLUMNS = tuple(f.name for f in STAGED_SCHEMA.fields)

# The common alert layout both rules are stacked into.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("alerted_account", T.StringType()),
        T.StructField("related_account", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("payment_currency", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("distinct_senders", T.LongType()),
        T.StructField("active_days", T.LongType()),
        T.StructField("activity_span_hours", T.LongType()),
        T.StructField("total_amount", MONEY),
        T.StructField("average_amount", MONEY),
        T.StructField("min_individual_amount", MONEY),
        T.StructField("max_individual_amount", MONEY),
        T.StructField("first_transaction_datetime", T.TimestampNTZType()),
        T.StructField("last_transaction_datetime", T.TimestampNTZType()),
        T.StructField("alert_reason", T.StringType()),
    ]
)
ALERT_COLUMNS = tuple(f.name for f in ALERT_SCHEMA.fields)

# Keys that identify one alert across both rules.
ALERT_KEY = ("rule_name", "alerted_account", "related_account", "period_start", "payment_currency")
