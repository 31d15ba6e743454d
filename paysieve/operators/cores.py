"""Core numbers: how tightly knit the group is in which an account deals.

An account's core number is the largest k for which it belongs to some set of
accounts that each deal with at least k others of the set.  It starts as the
number of others an account deals with.  Each round lowers it to the largest k
such that at least k of these have k or more themselves, until nothing changes.
Neighbours are only counted by their number, never listed, so an account that
deals with a tenth of all others costs no more than their distinct numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.risk_spread import counterparties
from paysieve.storage import checkpoint


def core_numbers(tx: DataFrame) -> DataFrame:
    """(account, counterparties, core_number) of every account that deals with another one.

    Only payments with an amount above 0 between two different, known accounts
    count, in either direction and once for each pair.
    """
    edges = checkpoint(counterparties(tx).select("account", "other"))
    degree = checkpoint(edges.groupBy("account").agg(F.count("*").alias("counterparties")))
    cores = degree.withColumnRenamed("counterparties", "core")
    while True:
        theirs = cores.toDF("other", "theirs")
        seen = edges.join(theirs, "other").join(cores, "account")
        counts = seen.groupBy("account", "core", F.least("theirs", "core").alias("k")).agg(F.count("*").alias("n"))
        # Neighbours with k or more; one row for each k that occurs.
        above = Window.partitionBy("account").orderBy(F.desc("k"))
        ranked = counts.withColumn("many", F.sum("n").over(above))
        new = checkpoint(ranked.groupBy("account", F.col("core").alias("old")).agg(F.max(F.least("many", "k")).alias("core")))
        cores = new.select("account", "core")
        if new.where("core < old").isEmpty():
            return degree.join(cores, "account").select("account", "counterparties", F.col("core").alias("core_number"))
