"""Payments from broken deliveries, where whole CSV lines landed in the date field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.schemas import RAW_COLUMNS


def recover_lines(raw: DataFrame) -> DataFrame:
    """Every line of every broken row, split into the twelve fields of a payment if it has as many.

    A row is broken if date_raw holds a comma and all other fields are NULL.  It
    may hold several lines with semicolons between them; an empty line is
    skipped, and one that repeats another of its row counts once.  Quotes have
    no meaning.  Returns source_file, ingested_at, line, field_count, recovered
    and the fields, empty ones as NULL, all NULL where they are too few or many.
    """
    broken = F.col("date_raw").contains(",")
    for column in RAW_COLUMNS[1:]:
        broken = broken & F.col(column).isNull()
    lines = F.array_distinct(F.filter(F.split("date_raw", ";"), lambda line: line != ""))
    found = raw.where(broken).select("source_file", "ingested_at", F.explode(lines).alias("line")).withColumn("fields", F.split("line", ","))
    recovered = F.size("fields") == len(RAW_COLUMNS)
    return found.select(
        "source_file",
        "ingested_at",
        "line",
        F.size("fields").cast("long").alias("field_count"),
        recovered.alias("recovered"),
        *(F.when(recovered, F.nullif(F.get("fields", F.lit(i)), F.lit(""))).alias(c) for i, c in enumerate(RAW_COLUMNS)),
    )
