"""Connected components of accounts linked through alerted payments.

Labels start as the account itself and repeatedly take the smallest label
among neighbours, followed by a pointer-jumping step (a node adopts its
label's label), which shortens long chains geometrically.  Each round is a
join plus a grouped minimum; the labels are checkpointed to the shared
folder every round so lineage stays short and a lost executor only repeats
one round.  The loop stops when no label changes, so components of any size
and diameter are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.storage import checkpoint


def undirected_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges in both directions between two non-NULL, different accounts."""
    e = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(
        F.col(a).alias("src"), F.col(b).alias("dst")
    )
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) of every node on an edge; label is the smallest node of its component.

    ``edges`` holds both directions, as ``undirected_edges`` returns them.
    """
    edges = checkpoint(edges)
    labels = checkpoint(edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near")).select(
        "node", F.least("node", "near").alias("label")
    ))
    while True:
        via_neighbours = (
            edges.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("label"))
        )
        hop = (
            labels.withColumn("old", F.col("label"))
            .unionByName(via_neighbours, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
        jumped = hop.join(parent, "label", "left").select(
            "node", F.least("label", "parent_label").alias("label"), "old"
        )
        new_labels = checkpoint(jumped)
        if new_labels.where(F.col("label") != F.col("old")).isEmpty():
            return new_labels.select("node", "label")
        labels = new_labels.select("node", "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """(account, component_id, component_size) with component_id the smallest account."""
    labels = component_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account"), F.col("label").alias("component_id"), "component_size"
    )
