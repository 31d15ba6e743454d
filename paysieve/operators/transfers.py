"""Follow money from account to account: chains, loops and where each amount came from.

A payment follows another if it leaves the account that the other reached, in
the same currency, within 72 hours, with 90% to all of its amount, and doesn't
go back to where the other came from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.ordering import earlier, in_order
from paysieve.operators.patterns import forwards
from paysieve.operators.staging import stage
from paysieve.storage import checkpoint

MONEY = "decimal(38,9)"
#: One digit less than amounts, so that Spark keeps all places of a sum.
EXACT = "decimal(37,9)"
PAYMENT = ["line_id", "sender_account", "receiver_account", "payment_currency", "transaction_datetime", "amount"]


def stage_transfers(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed transfers with their line_id, one for each landed line; this feed has no labels."""
    unlabelled = lines.withColumns({c: F.lit(None).cast("string") for c in ("is_laundering_raw", "laundering_type_raw")})
    return stage(unlabelled, keep=("line_id", *keep)).drop("is_laundering", "transaction_pattern")


def usable(transfers: DataFrame) -> DataFrame:
    """Transfers that move money: an amount above 0 between two different accounts, with a currency and a time."""
    known = F.col("payment_currency").isNotNull() & F.col("transaction_datetime").isNotNull()
    return transfers.where((F.col("amount") > 0) & (F.col("sender_account") != F.col("receiver_account")) & known)


def _few(df: DataFrame, most: int = 100_000) -> DataFrame:
    """Stored ``df``, sent to every task if it has few rows, so that a join doesn't shuffle the other side for them."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def layering_chains(transfers: DataFrame, least: int = 3) -> DataFrame:
    """Money passed on through at least ``least`` payments, one row for each chain.

    From each payment the chain goes on with the earliest one that follows it
    (the smallest line_id of several at once), and it starts where no other
    chain comes in.  So no payment starts more than one chain, also at an
    account that thousands of payments pass through.
    """
    pairs = forwards(usable(transfers).select(*PAYMENT)).groupBy(F.col("first.line_id").alias("line_id")).agg(
        F.min_by("first", "first.line_id").alias("first"), F.min_by("second", F.struct("second.transaction_datetime", "second.line_id")).alias("next")
    )
    pairs = checkpoint(pairs)
    followed = pairs.select(F.col("line_id").alias("id"), F.lit(True).alias("more"))
    pairs = checkpoint(pairs.join(followed, F.col("next.line_id") == F.col("id"), "left").drop("id").fillna(False, ["more"]))
    starts = pairs.join(pairs.select(F.col("next.line_id").alias("line_id")), "line_id", "left_anti")
    growing = starts.select("first", F.col("next").alias("last"), F.array("line_id", "next.line_id").alias("line_ids"), "more")
    steps, finished = pairs.select(F.col("line_id").alias("at"), "next", "more"), []
    while True:
        # Time only moves forward, so every chain ends.
        growing = checkpoint(growing)
        finished.append(growing.where("not more").drop("more"))
        on = growing.where("more")
        if on.isEmpty():
            break
        grown = _few(on).drop("more").join(steps, F.col("last.line_id") == F.col("at"))
        growing = grown.select("first", F.col("next").alias("last"), F.array_append("line_ids", F.col("next.line_id")).alias("line_ids"), "more")
    return reduce(DataFrame.unionAll, finished).where(F.size("line_ids") >= least).select(
        F.col("first.line_id").alias("first_line_id"),
        "line_ids",
        F.size("line_ids").cast("long").alias("hops"),
        F.col("first.sender_account").alias("origin_account"),
        F.col("last.receiver_account").alias("destination_account"),
        F.col("first.payment_currency").alias("payment_currency"),
        F.col("first.transaction_datetime").alias("started_at"),
        F.col("last.transaction_datetime").alias("ended_at"),
        F.col("first.amount").alias("first_amount"),
        F.col("last.amount").alias("last_amount"),
    )


def circular_flows(transfers: DataFrame) -> DataFrame:
    """For every payment whose money comes back to its sender, the loop that closes first.

    A loop has at least three payments.  Of several that close with the same
    payment, the shortest counts, then the one with the smallest line_id before
    the last, and so on backwards.  The search goes payment by payment from all
    starts at once.  It keeps only the best way to each payment from each
    start, and none that is later than a loop already found.
    """
    steps = checkpoint(forwards(usable(transfers).select(*PAYMENT)).select(F.col("first.line_id").alias("at"), "first", F.col("second").alias("next")))
    way = steps.select("first", F.col("next").alias("last"), F.array("next.line_id", "at").alias("back"))
    onward = steps.select("at", "next")
    seen, loops = [], []
    way = checkpoint(way)
    while True:
        seen.append(way.select(F.col("first.line_id").alias("start"), F.col("last.line_id").alias("end")))
        closed = F.col("last.receiver_account") == F.col("first.sender_account")
        loops.append(way.where(closed))
        found = reduce(DataFrame.unionAll, loops).groupBy(F.col("first.line_id").alias("start")).agg(F.min("last.transaction_datetime").alias("returned"))
        open_ways = _few(way.where(~closed)).join(onward, F.col("last.line_id") == F.col("at")).select("first", F.col("next").alias("last"), F.concat(F.array("next.line_id"), "back").alias("back"))
        best = open_ways.groupBy(F.col("first.line_id").alias("start"), F.col("last.line_id").alias("end")).agg(F.min_by(F.struct("first", "last", "back"), "back").alias("way"))
        timely = best.join(found, "start", "left").where("returned is null or way.last.transaction_datetime <= returned")
        way = checkpoint(timely)
        known = _few(way.select("start", "end")).join(reduce(DataFrame.unionAll, seen), ["start", "end"])
        way = checkpoint(way.join(known, ["start", "end"], "left_anti").select("way.*"))
        if way.isEmpty():
            break
    first_back = Window.partitionBy("first.line_id").orderBy("last.transaction_datetime", "last.line_id", F.size("back"), "back")
    chosen = reduce(DataFrame.unionAll, loops).withColumn("place", F.row_number().over(first_back)).where("place = 1")
    return chosen.select(
        F.col("first.line_id").alias("first_line_id"),
        F.reverse("back").alias("line_ids"),
        F.size("back").cast("long").alias("hops"),
        F.col("first.sender_account").alias("account"),
        F.col("first.payment_currency").alias("payment_currency"),
        F.col("first.transaction_datetime").alias("sent_at"),
        F.col("last.transaction_datetime").alias("returned_at"),
        F.col("first.amount").alias("sent_amount"),
        F.col("last.amount").alias("returned_amount"),
    )


def _minus(a: Column, b: Column) -> Column:
    return (a - b).cast(EXACT)


def trace_funds(transfers: DataFrame) -> DataFrame:
    """The incoming payments that each outgoing one was paid from, first in, first out.

    Put end to end, the incoming amounts of an account form one line of money,
    and its outgoing payments cut it into pieces from the start.  What an
    outgoing payment lacks comes from unknown funds (in_line_id is NULL), never
    from later income.  The cuts follow from running totals, so no account is
    replayed payment by payment, and a busy one is spread over many tasks.
    """
    payments, account = usable(transfers).select(*PAYMENT), ["account", "payment_currency"]
    amount, zero = F.col("amount").cast(EXACT), F.lit(0).cast(EXACT)
    when = ["transaction_datetime", "line_id"]
    income = payments.select(F.col("receiver_account").alias("account"), "payment_currency", *when, amount.alias("income"), zero.alias("spent"))
    spending = payments.select(F.col("sender_account").alias("account"), "payment_currency", *when, zero.alias("income"), amount.alias("spent"))
    events = in_order(income.unionAll(spending), [*account, *when])
    for name in ("income", "spent"):
        events = earlier(events, account, when, F.sum, F.col(name), f"{name}_before").withColumn(f"{name}_before", F.coalesce(f"{name}_before", zero))
    # The most by which spending has ever exceeded income was paid from unknown funds.
    over = _minus(F.col("spent_before"), F.col("income_before")) + _minus(F.col("spent"), F.col("income"))
    events = events.withColumn("over", over.cast(EXACT))
    events = earlier(events, account, when, F.max, F.col("over"), "unknown_before").withColumn("unknown_before", F.greatest("unknown_before", zero))
    events = checkpoint(events.withColumn("unknown", F.greatest(_minus(F.col("over"), F.col("unknown_before")), zero)).drop("_part"))

    is_income = F.col("income") > 0
    start = F.when(is_income, F.col("income_before")).otherwise(_minus(F.col("spent_before"), F.col("unknown_before")))
    length = F.when(is_income, F.col("income")).otherwise(_minus(F.col("spent"), F.col("unknown")))
    pieces = events.select(*account, "line_id", (~is_income).alias("out"), start.alias("start"), (start + length).cast(EXACT).alias("end")).where("end > start")
    # Where two pieces overlap, one of them starts inside the other: the latest one of the other kind before it.
    pieces = in_order(pieces, [*account, "start", "out"])
    piece = F.struct("start", "end", "line_id")
    pieces = earlier(pieces, account, ["start", "out"], F.max, F.when(~F.col("out"), piece), "last_in")
    pieces = earlier(pieces, account, ["start", "out"], F.max, F.when(F.col("out"), piece), "last_out")
    other = F.when(F.col("out"), F.col("last_in")).otherwise(F.col("last_out"))
    shared = pieces.withColumn("other", other).where("other.end > start")
    ids = [F.when(F.col("out"), a).otherwise(b) for a, b in ((F.col("line_id"), F.col("other.line_id")), (F.col("other.line_id"), F.col("line_id")))]
    known = shared.select(ids[0].alias("out_line_id"), ids[1].alias("in_line_id"), *account, (F.least("end", "other.end") - F.col("start")).cast(MONEY).alias("amount"))
    unknown = events.where("unknown > 0").select(F.col("line_id").alias("out_line_id"), F.lit(None).cast("long").alias("in_line_id"), *account, F.col("unknown").cast(MONEY).alias("amount"))
    return known.unionAll(unknown)
