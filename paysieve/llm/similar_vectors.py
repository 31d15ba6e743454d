"""Near-duplicate embeddings: groups of vectors that point almost the same way.

Spherical k-means assigns each vector to a cell.  Vectors at a cosine of 0.98
are 0.2 apart at most, so one of a linked pair that lies in another cell is
near the border between the two cells; vectors also visit the cells whose
border is that near.  No link is lost, and products are only taken within
cells, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.similar_text import groups
from paysieve.llm.vectors import matrix, sample_vectors, usable
from paysieve.operators.network import component_labels, undirected_edges
from paysieve.storage import checkpoint

COSINE = 0.98
#: Vectors that k-means is fitted on, and the vectors aimed at for each cell of a label.
SAMPLE = 20_000
CELL = 8192
MOST_CELLS = 1024
#: Vectors multiplied with each other in one piece.
BLOCK = 2048


def centres(sample: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``number`` cells by spherical k-means."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    found = unit[:number].copy()
    for _ in range(rounds if number > 1 else 0):
        cell = (unit @ found.T).argmax(axis=1)
        for k in range(len(found)):
            total = unit[cell == k].sum(axis=0)
            if np.linalg.norm(total) > 0:
                found[k] = total / np.linalg.norm(total)
    return found


def cells_of(unit: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, at home) of each vector in its own cell and in the earlier cells that it has to visit.

    Of two linked vectors in different cells, the one with the later cell
    visits the other, so that each pair meets once.
    """
    near = unit @ centre.T
    home = near.argmax(axis=1)
    gap = near[np.arange(len(unit)), home][:, None] - near
    apart = np.linalg.norm(centre[home][:, None] - centre[None], axis=2)
    visit = gap <= np.sqrt(2 - 2 * COSINE) * apart + 1e-6
    visit &= np.arange(len(centre)) < home[:, None]
    row, cell = np.nonzero(visit)
    every = np.arange(len(unit))
    return np.concatenate([every, row]), np.concatenate([home, cell]), np.arange(len(unit) + len(row)) < len(unit)


def _assign(centre: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                b = whole.slice(start, 1024)
                same = np.asarray(b["vector"].value_lengths()) == centre.shape[1]
                row, cell, home = np.flatnonzero(~same), np.zeros((~same).sum(), np.int64), np.ones((~same).sum(), bool)
                if same.any():
                    x = matrix(b["vector"].filter(pa.array(same)))
                    r, c, h = cells_of(x / np.linalg.norm(x, axis=1, keepdims=True), centre)
                    row, cell, home = np.concatenate([row, np.flatnonzero(same)[r]]), np.concatenate([cell, c]), np.concatenate([home, h])
                t = b.take(pa.array(row))
                yield t.append_column("cell", pa.array(cell, pa.int64())).append_column("home", pa.array(home))

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a piece, how many others it links with there and one of them in its component."""
    for group in groups(batches, "piece"):
        node, home, weight = (group[c].to_numpy() for c in ("node", "home", "copies"))
        row, column, first, second = (group[c].to_numpy() for c in ("own", "column", "low", "high"))
        x = matrix(group["vector"])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        link = x @ x.T >= COSINE
        np.fill_diagonal(link, False)
        link &= home[:, None] | home[None]
        if first[0] != second[0]:
            link &= row[:, None] != row[None]
        tree = np.full(len(node), -1)
        for root in range(len(node)):
            if tree[root] < 0:
                tree[root], waiting = root, [root]
                for a in waiting:
                    found = np.flatnonzero(link[a] & (tree < 0))
                    tree[found] = root
                    waiting += found.tolist()
        some = link.any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array((link @ weight.astype(float))[some].astype(np.int64)), pa.array(node[tree][some])], ["node", "links", "near"])


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least 0.98, and the groups they form.

    Returns one row for each input row: vec_id, n_links (rows linked directly),
    component_id (the smallest vec_id of its group) and kept (whether it is
    that one).  Rows without label and vectors that are NULL, zero or hold a
    NULL or non-finite component link with nothing, and neither do vectors of
    unlike length.  Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    node = F.when(usable("vector") & F.col("label").isNotNull(), F.xxhash64("label", F.size("vector"), "vector"))
    rows = checkpoint(rows.withColumn("node", node))
    # Exact copies are one vector with a weight from here on.
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    number = min(MOST_CELLS, -(-distinct.count() // CELL))
    centre = centres(sample_vectors(distinct, SAMPLE), number)
    schema = "node long, copies long, label {}, vector {}, cell long, home boolean".format(*(rows.schema[c].dataType.simpleString() for c in ("label", "vector")))
    placed = distinct.mapInArrow(_assign(centre), schema).withColumn("cell", F.xxhash64("label", F.size("vector"), "cell")).drop("label")
    placed = checkpoint(placed)
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    pieces = (
        placed.join(blocks, "cell")
        .withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"))
        .withColumn("column", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "column"), "high": F.greatest("own", "column")})
        .withColumn("piece", F.xxhash64("cell", "low", "high"))
        .drop("cell", "blocks")
    )
    found = checkpoint(pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(_compare, "node long, links long, near long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = component_labels(undirected_edges(found, "node", "near"))
    copies = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    known = copies.join(links, "node", "left").join(labels, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("label", "node").alias("group")
    )
    result = rows.select("vec_id", "node").join(known, "node", "left")
    first = result.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("first"))
    component = F.coalesce("first", "vec_id")
    return result.join(first, "group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
