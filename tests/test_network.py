"""Connected components against a union-find over the same edges."""

from __future__ import annotations

from paysieve.operators.network import connected_components, undirected_edges


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_long_chain_and_odd_edges(spark):
    # A 40-node path (large diameter), a star, repeats, self-loops and NULLs.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    star = [("hub", f"s{i}") for i in range(15)]
    odd = [("x", "x"), (None, "y"), ("z", None), ("c010", "c005"), ("s3", "hub"), ("q", "r"), ("r", "q")]
    pairs = chain + star + odd
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r.account: (r.component_id, r.component_size) for r in connected_components(undirected_edges(df, "a", "b")).collect()}
    assert got == _union_find(pairs)
