"""Distributed ordering helpers: numbered positions and top-k."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.storage import checkpoint


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without moving all rows into one task.

    ``row_number`` over an unpartitioned window sorts everything in a single
    partition.  Instead the rows are range-partitioned and sorted in parallel;
    each partition's row count (one small row per partition) gives its
    offset, and each row's position is that offset plus its index within the
    partition.  ``order`` must be a total order for positions to be
    repeatable, because range bounds come from a sample.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # monotonically_increasing_id is (partition << 33) + index within the partition.
    # Positions and partition sizes must come from the same partitioning, so it is stored once.
    tagged = checkpoint(tagged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("bigint")
    )
    return out.drop("_part", "_mono", "_local", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` is planned as a distributed top-k (each task keeps
    k rows), so only k rows per task reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def with_cumulative(df: DataFrame, order: list[Column], weight: str, name: str = "before") -> DataFrame:
    """Add the total ``weight`` of all rows strictly earlier in ``order``.

    Rows are range-partitioned and the running total restarts in each
    partition; per-partition totals (one row per partition) supply the
    offsets.  No task ever holds more than one range partition.
    """
    parted = checkpoint(df.repartitionByRange(*order).select("*", F.spark_partition_id().alias("_part")))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = parted.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    sizes = parted.groupBy("_part").agg(F.sum(weight).alias("_w"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_w").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = with_local.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop("_part", "_local", "_offset")


def in_order(df: DataFrame, columns: list[str]) -> DataFrame:
    """Store ``df`` in ranges of ``columns``, numbered by ``_part``, as ``earlier`` needs it."""
    return checkpoint(df.repartitionByRange(*columns).withColumn("_part", F.spark_partition_id()))


def earlier(df: DataFrame, keys: list[str], order: list[str], function: Callable[[Column], Column], value: Column, name: str) -> DataFrame:
    """Add ``function`` (a sum or maximum) of ``value`` over all earlier rows with the same keys; NULL for the first.

    ``df`` comes from ``in_order`` with the keys and ``order``, which has no
    ties.  A key with very many rows has one window for each of its ranges, and
    only one row for each range is needed to carry totals from one to the next.
    """
    valued = df.withColumn("_value", value)
    # Totals keep the type of their values, so that sums of decimals don't lose places.
    kind = valued.schema["_value"].dataType
    local = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = valued.groupBy(*keys, "_part").agg(function(F.col("_value")).cast(kind).alias("_total"))
    carried = totals.select(*keys, "_part", function(F.col("_total")).over(ranges).cast(kind).alias("_carried"))
    both = valued.withColumn("_local", function(F.col("_value")).over(local).cast(kind)).join(carried, [*keys, "_part"])
    together = F.coalesce(F.col("_carried") + F.col("_local"), "_carried", "_local") if function is F.sum else F.greatest("_carried", "_local")
    return both.withColumn(name, together.cast(kind)).drop("_value", "_local", "_carried")
