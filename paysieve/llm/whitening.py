"""Whiten embeddings: uncorrelated components of equal spread, the strongest first.

Vectors are first rounded to steps of 1/256.  Then every task adds up its part
of the covariance of the distinct ones; only the finished matrix, whose size is
that of one vector squared, reaches the driver.  There Householder reflections
make it tridiagonal, bisection with Sturm counts finds the greatest eigenvalues,
and inverse iteration their vectors, made orthogonal again where eigenvalues
lie close together.  Every vector is projected on these where it is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.vectors import matrix
from paysieve.storage import run_folder, save_table

#: Vectors are rounded down to multiples of 1 / STEPS.
STEPS = 256
COMPONENTS = 4
#: Vectors multiplied at once.
BLOCK = 4096


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, diagonal beside it, q) with symmetric = q @ T @ q.T, by Householder reflections."""
    a, q = symmetric.astype(float), np.eye(len(symmetric))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def greatest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, number: int) -> np.ndarray:
    """The ``number`` greatest eigenvalues of a tridiagonal matrix, falling.

    The pivots of T - x that are negative are as many as its eigenvalues below
    x (Sturm), so each eigenvalue can be found by halving an interval.
    """
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(number, (diagonal - around).min()), np.full(number, (diagonal + around).max())
    tiny = np.finfo(float).tiny ** 0.5
    wanted = len(diagonal) - np.arange(number)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        pivot, below = diagonal[0] - middle, np.zeros(number, np.int64)
        for a, b in zip(diagonal[1:], beside):
            below += pivot < 0
            pivot = a - middle - b * b / np.where(np.abs(pivot) < tiny, tiny, pivot)
        below += pivot < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)


def leading_components(covariance: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of ``covariance`` and their unit eigenvectors as columns; those without spread are left out."""
    diagonal, beside, q = tridiagonal(covariance)
    values = greatest_eigenvalues(diagonal, beside, min(number, len(diagonal)))
    least = values.max(initial=0) * len(diagonal) * np.finfo(float).eps
    values = values[values > least]
    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    found = np.zeros((len(diagonal), len(values)))
    draw = np.random.default_rng(0)
    for k, value in enumerate(values):
        close = found[:, :k][:, values[:k] - value <= 1e-3 * values[0]]
        # Just beside the eigenvalue, so that the equations can be solved.
        shifted = t - (value + least) * np.eye(len(t))
        x = draw.normal(size=len(t))
        for _ in range(5):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                x -= close @ (close.T @ x)
        found[:, k] = x / np.linalg.norm(x)
    found = q @ found
    return values, found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(values))])


def _add_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` (a matrix of fixed size) over all blocks of the column x."""

    def rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"row": list(total), "cells": list(total.values())}, pa.schema([("row", pa.int32()), ("cells", pa.list_(pa.float64()))]))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            for start in range(0, len(b), BLOCK):
                block = part(matrix(b["x"].slice(start, BLOCK)))
                total = block if total is None else total + block
        if total is not None:
            yield rows(dict(enumerate(total)))

    def all_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for row, cells in zip(b["row"].to_pylist(), matrix(b["cells"])):
                total[row] = total[row] + cells if row in total else cells
        if total:
            yield rows(total)

    schema = "row int, cells array<double>"
    summed = vectors.select("x").mapInArrow(own, schema).repartition("row").mapInArrow(all_tasks, schema)
    return np.array([r["cells"] for r in sorted(summed.collect(), key=lambda r: r["row"])])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading components of all distinct ones and scale these to a variance of 1.

    Returns one row for each vector that takes part: vec_id; whitened, explained
    (the share of each component in the total variance), both arrays of at most
    ``components`` numbers, fewer if the vectors spread in fewer directions;
    n, the distinct vectors; deviation, the exact sum of (n * x - S)^2 over the
    dimensions, where x is the vector in steps and S the sum of the distinct
    ones; and identity_error, how far the covariance of the whitened distinct
    vectors is from the identity in any entry.

    Vectors that are NULL or hold a NULL or non-finite component take no part,
    nor do those of another length than most.  A repeated vector counts once
    for the covariance, and each of its rows gets a result.  A table without
    vectors gives no rows.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where((F.size("embedding") > 0) & finite).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    distinct = save_table(rows.select("x").distinct(), run_folder(embeddings.sparkSession, "whitening"))
    common = distinct.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0
    rows, distinct = (t.where(F.size("x") == length) for t in (rows, distinct))

    # Sums of whole numbers are exact in double precision up to 2^53.
    n, sums = (common["count"], _add_up(distinct, lambda x: x.sum(axis=0, keepdims=True))[0]) if length else (0, np.zeros(0))
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _add_up(distinct, products) / n if length else np.zeros((0, 0))
    values, vectors = leading_components(covariance, components) if length else (np.zeros(0), np.zeros((0, 0)))
    scaled = vectors / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        return ((x - mean) @ scaled).T @ ((x - mean) @ scaled)

    error = float(np.abs(_add_up(distinct, whitened_products) / n - np.eye(len(values))).max()) if len(values) else 0.0
    explained = (values / np.trace(covariance)).tolist() if len(values) else []
    whole_sums = sums.astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                b = whole.slice(start, BLOCK)
                x = matrix(b["x"])
                far = x.astype(np.int64) * n - whole_sums
                if np.abs(far).max(initial=0).astype(float) ** 2 * length < 2.0**62:
                    deviation = pa.array((far * far).sum(axis=1)).cast(pa.decimal128(38, 0))
                else:
                    deviation = pa.array([Decimal(sum(d * d for d in row)) for row in far.tolist()], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())), deviation], ["vec_id", "whitened", "deviation"])

    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    projected = rows.mapInArrow(project, f"vec_id {id_type}, whitened array<double>, deviation decimal(38,0)")
    constants = {"explained": F.lit(explained).cast("array<double>"), "n": F.lit(n).cast("long"), "identity_error": F.lit(error)}
    return projected.withColumns(constants)
