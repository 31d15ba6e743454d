"""Jobs over the feed of account-to-account transfers: chains, loops, sources of money, and all of them in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import transfers as tr
from paysieve.sources.tables import read_transfer_lines
from paysieve.storage import publish, publish_folder, run_folder, save_table


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.stage_transfers(read_transfer_lines(spark, data_dir))


def multi_hop_layering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money passed on quickly through three payments or more."""
    return tr.layering_chains(_staged(spark, data_dir))


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that comes back to the account it left."""
    return tr.circular_flows(_staged(spark, data_dir))


def fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incoming payments that each outgoing one was paid from."""
    return tr.trace_funds(_staged(spark, data_dir))


def unusable_reasons() -> dict[str, F.Column]:
    """Why a staged transfer can't be followed, by name; one that has no reason can."""
    return {
        "bad_amount": ~F.coalesce(F.col("amount") > 0, F.lit(False)),
        "no_sender": F.col("sender_account").isNull(),
        "no_receiver": F.col("receiver_account").isNull(),
        "same_account": F.coalesce(F.col("sender_account") == F.col("receiver_account"), F.lit(False)),
        "no_currency": F.col("payment_currency").isNull(),
        "no_time": F.col("transaction_datetime").isNull(),
    }


def screen_transfers(lines: DataFrame) -> DataFrame:
    """Stage ``lines``, set unusable ones aside, find chains and loops, and count them for each account.

    Publishes ``stg_transfers``, ``quarantined_transfers`` (with reasons),
    ``transfer_chains``, ``transfer_loops`` and ``transfer_accounts``, whose rows are
    returned.  Staged transfers are the usable ones, so both tables together
    hold every line once.  A rerun replaces all five.
    """
    reasons = F.concat_ws(",", *(F.when(condition, F.lit(name)) for name, condition in unusable_reasons().items()))
    all_lines = tr.stage_transfers(lines, keep=("source_file", "line_no", "ingested_at")).withColumn("reasons", reasons)
    # Lines are parsed once; each is in one of the two tables.
    path = run_folder(lines.sparkSession, "checked_transfers")
    stored = save_table(all_lines, path)
    staged = publish_folder(lines.sparkSession, path, "stg_transfers", tuple(stored.drop("reasons").columns), "reasons = ''")
    publish(stored.where("reasons != ''"), "quarantined_transfers")
    chains = publish(tr.layering_chains(staged), "transfer_chains")
    loops = publish(tr.circular_flows(staged), "transfer_loops")

    places = chains.select("first_line_id", "hops", F.posexplode("line_ids").alias("at", "line_id")).join(staged.select("line_id", "sender_account", "receiver_account"), "line_id")
    last = F.col("at") == F.col("hops") - 1
    roles = [
        places.where("at = 0").select(F.col("sender_account").alias("account"), "first_line_id", F.lit("chains_started").alias("role")),
        places.select(F.col("receiver_account").alias("account"), "first_line_id", F.when(last, "chains_ended").otherwise("chains_forwarded").alias("role")).distinct(),
        loops.select("account", "first_line_id", F.lit("loops").alias("role")),
    ]
    names = ("chains_started", "chains_forwarded", "chains_ended", "loops")
    accounts = reduce(DataFrame.unionAll, roles).groupBy("account").agg(*(F.count_if(F.col("role") == n).alias(n) for n in names))
    return publish(accounts, "transfer_accounts")


def transfer_screening_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole screening of a data folder's transfers."""
    return screen_transfers(read_transfer_lines(spark, data_dir))
