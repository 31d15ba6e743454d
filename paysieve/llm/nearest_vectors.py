"""Nearest neighbours by inner product along several shifted Hilbert curves.

Each curve runs through another projection of the vectors.  Vectors near each
other are mostly near on some of the curves, so a query only looks at windows
around its own places, takes the best of each and merges them.  The windows
are a share of the curve: vectors without any structure need about the share
given here to find nine of ten neighbours, clustered ones far less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.hilbert import hilbert_keys
from paysieve.llm.similar_text import groups
from paysieve.llm.vectors import matrix, sample_vectors, usable

CURVES = 7
DIMENSIONS = 4
BITS = 8
#: Parts of a curve; a query looks at its own part and the ones beside it.
PARTS = 10
#: Vectors that the projections' ranges and the parts are measured on.
SAMPLE = 20_000
#: Vectors multiplied with queries in one piece.
BLOCK = 4096


class Curves:
    """Projections, shifts and borders of the parts, fitted on a sample."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        random = np.random.default_rng(seed)
        size = sample.shape[1]
        self.axes = [np.linalg.qr(random.normal(size=(size, min(size, DIMENSIONS))))[0] for _ in range(CURVES)]
        self.shift = random.random((CURVES, min(size, DIMENSIONS)))
        at = [sample @ a for a in self.axes]
        self.low = [p.min(axis=0) for p in at]
        self.width = [np.maximum(p.max(axis=0) - p.min(axis=0), 1e-12) for p in at]
        self.border = [np.quantile(self._key(sample, k).astype(float), np.arange(1, PARTS) / PARTS) for k in range(CURVES)]

    def _key(self, x: np.ndarray, curve: int) -> np.ndarray:
        place = np.clip((x @ self.axes[curve] - self.low[curve]) / self.width[curve], 0, 1) + self.shift[curve]
        return hilbert_keys(np.minimum(place / 2 * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS)

    def parts(self, x: np.ndarray) -> np.ndarray:
        """Part of each curve (columns) that each vector lies in."""
        return np.stack([np.searchsorted(self.border[k], self._key(x, k).astype(float), "right") for k in range(CURVES)], axis=1)


def _place(curves: Curves, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.arange(CURVES) * PARTS
        for b in batches:
            part = curves.parts(matrix(b["vector"]))
            ids, asks = b["vec_id"].to_numpy(), b["asks"].to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(b)), CURVES)
            piece = (part + first).ravel() * blocks + np.repeat(ids % blocks, CURVES)
            yield _pieces(b, row, piece, False)
            for step in (-1, 0, 1):
                # At an end of the curve the window reaches further in instead.
                beside = np.where(part + step < 0, 2, np.where(part + step >= PARTS, PARTS - 3, part + step))[asks]
                row = np.repeat(np.flatnonzero(asks), CURVES * blocks)
                piece = np.repeat((beside + first).ravel() * blocks, blocks) + np.tile(np.arange(blocks), beside.size)
                yield _pieces(b, row, piece, True)

    return run


def _pieces(b: pa.RecordBatch, row: np.ndarray, piece: np.ndarray, asks: bool) -> pa.RecordBatch:
    taken = b.select(["vec_id", "vector"]).take(pa.array(row, pa.int64()))
    return taken.append_column("piece", pa.array(piece, pa.int64())).append_column("asks", pa.array(np.full(len(row), asks)))


def best(query: np.ndarray, query_id: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the k largest inner products, ties to smaller ids."""
    if not len(ids):
        return
    for q, own, rough in zip(query, query_id, query @ x.T):
        rough[ids == own] = -np.inf
        least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        # Equal vectors must score equally: products are taken again one by one before sorting.
        near = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else True) & np.isfinite(rough))
        score = (x[near] * q).sum(axis=1)
        order = np.lexsort((ids[near], -score))[:k]
        yield int(own), ids[near][order], score[order]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "piece"):
            asks, x, ids = group["asks"].to_numpy(), matrix(group["vector"]), group["vec_id"].to_numpy()
            found = list(best(x[asks], ids[asks], x[~asks], ids[~asks], k))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), *(pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (1, 2))], ["query_id", "ids", "scores"]
            )

    return run


def _merge(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "query_id"):
            ids = np.frombuffer(b"".join(group["ids"].to_pylist()), "<i8")
            ids, first = np.unique(ids, return_index=True)
            score = np.frombuffer(b"".join(group["scores"].to_pylist()))[first]
            order = np.lexsort((ids, -score))[:k]
            query = np.full(len(order), group["query_id"][0].as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array(np.arange(1, len(order) + 1), pa.int32()), pa.array(ids[order]), pa.array(score[order])], ["query_id", "rank", "vec_id", "score"]
            )

    return run


def nearest_vectors(embeddings: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner products found for each row that ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score, ties to smaller vec_id;
    fewer than ``k`` rows if there are fewer candidates.  A vector is not its
    own neighbour; rows of equal vec_id and vector count once.  NULL ids and
    vectors that are NULL, zero, of an unusual length or hold a NULL or
    non-finite component take no part.  Other columns are ignored.
    """
    rows = embeddings.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"), F.xxhash64("embedding").alias("node")
    )
    sample = sample_vectors(rows, SAMPLE)
    rows = rows.where(F.size("vector") == sample.shape[1]).dropDuplicates(["vec_id", "node"])
    # Of equal vectors only the k + 1 with the smallest ids can be among anyone's k nearest.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    candidates = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).withColumn("asks", F.lit(False))
    asking = rows.where("asks")
    blocks = max(1, -(-rows.count() // (PARTS * BLOCK)))
    if not len(sample):
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    place = _place(Curves(sample), blocks)
    schema = f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, piece long, asks boolean"
    columns = ["vec_id", "vector", "asks"]
    pieces = candidates.select(*columns).mapInArrow(place, schema).union(asking.select(*columns).mapInArrow(place, schema).where("asks"))
    found = pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(_search(k), "query_id long, ids binary, scores binary")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")
