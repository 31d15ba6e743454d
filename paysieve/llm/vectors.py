"""Shared steps for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors with a direction: not NULL, every component finite, at least one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sample_vectors(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors of the most common length, those with the smallest hashes.

    ``vectors`` has the columns node (a hash) and vector.  The sample goes
    through the driver; ``rows`` bounds it.
    """
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return np.zeros((0, 1))
    keyed = vectors.where(F.size("vector") == length["n"]).withColumn("order", F.xxhash64("node", F.lit(5)))
    # Only hashes are sorted in one place; the vectors below their limit come straight from where they are stored.
    last = keyed.select("order").orderBy("order").limit(rows).agg(F.max("order")).first()[0]
    found = keyed.where(F.col("order") <= F.lit(last)).orderBy("order").limit(rows)
    return np.array([r[0] for r in found.select("vector").collect()], float)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a double-precision matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
