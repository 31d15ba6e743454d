"""Near-duplicate texts: groups linked by the Jaccard similarity of their word shingles.

Every text becomes a set of hashed shingles.  Sets are cut into classes by
hash, and a class is summed up by the XOR of its members (a parity sketch):
two similar sets differ in few shingles, so by the pigeonhole principle some
class is the same in both.  Texts that share such a class are compared by
bit sketches, whose Hamming distance is never above the number of shingles in
only one of the sets, and the pairs that remain are verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.text_hash import mix, slices, split_words
from paysieve.operators.network import component_labels, undirected_edges
from paysieve.storage import checkpoint

SHINGLE_WORDS = 5
#: Sets link when intersection / union is at least 4 / 5, so when 9 * difference <= sum of sizes.
#: The sizes of linked sets then differ by a factor of 1.25 at most.
GROWTH = 1.25
#: Classes of a set that are looked up in each size band.  A linked pair at the very
#: threshold shares any one with probability 0.37, and none of 24 with 0.00002.
CLASSES = 24
#: Texts that share a class are compared in blocks of about so many texts and shingles.
BLOCK = 2048
BLOCK_SHINGLES = 1 << 21
#: Hashes of needed document ids that may be broadcast (8 bytes each); beyond that the texts are shuffled.
BROADCAST_ROWS = 4_000_000


def _bands(limit: int = 1 << 40) -> np.ndarray:
    """First size of each band: linked sets lie in the same band or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < limit:
        bounds.append(int(np.ceil(bounds[-1] * GROWTH + 1e-9)))
    return np.array(bounds)


_BAND_START = _bands()


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct hashes of the shingles of each text; a shorter text is one shingle."""
    w = split_words(texts, lower=True)
    at, value = w.windows(SHINGLE_WORDS)
    cut = np.searchsorted(at, w.first)
    found = []
    for i, size in enumerate(np.diff(w.first)):
        if 0 < size < SHINGLE_WORDS:
            short = split_words([b" ".join(texts[i].split())], lower=True)
            found.append(short.windows(int(size))[1])
        else:
            found.append(np.unique(value[cut[i] : cut[i + 1]]))
    return found


def class_keys(members: np.ndarray, every_class: bool = False) -> np.ndarray:
    """Keys of the parity classes of a set, for its own size band and the next one.

    There is one class more than linked sets can differ in, so one is the same in both.
    """
    own = int(np.searchsorted(_BAND_START, len(members), "right")) - 1
    keys = []
    for band in (own, own + 1):
        differing = 2 * (int(_BAND_START[band + 1]) - 1) // 9
        if not differing:
            continue
        classes = differing + 1
        # Small sets have few classes; they are cut several times in different ways.
        rounds = -(-CLASSES // classes)
        value = np.concatenate([mix(members, 100 + r) for r in range(rounds)])
        number = (value >> np.uint64(32)) % np.uint64(classes)
        if rounds > 1:
            number += np.repeat(np.arange(rounds, dtype=np.uint64) * np.uint64(classes), len(members))
        used = number < (rounds * classes if rounds > 1 or every_class else CLASSES)
        order = np.argsort(number[used], kind="stable")
        number, value = number[used][order], value[used][order]
        if len(number):
            first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
            keys.append(mix(np.bitwise_xor.reduceat(value, first) + mix(number[first], band), 3))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def sketch(members: np.ndarray) -> bytes:
    """Parity of the shingles at each of 4 to 8 bits a shingle, 256 to 65,536 bits in all."""
    bits = min(max(256, 1 << (4 * len(members)).bit_length()), 65536)
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def fold(sketches: list[bytes]) -> np.ndarray:
    """The sketches as rows of 64-bit words, all brought to the shortest width by XOR of their halves."""
    width = min(map(len, sketches))
    rows = np.empty((len(sketches), width // 8), "<u8")
    for i, s in enumerate(sketches):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(s, "<u8").reshape(-1, width // 8), axis=0)
    return rows


def likely_links(size: np.ndarray, sketches: list[bytes]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Pairs to verify so that every linked pair ends up in one component.

    A pair whose sketches differ by more than linked sets can is left out.  Of
    those that differ by clearly less, a spanning forest is enough: the first
    result.  The second has the doubtful pairs between its trees, nearest first.
    """
    rows = fold(sketches)
    count, bits = len(rows), rows.shape[1] * 64
    maybe, sure, distance = np.zeros((count, count), bool), np.zeros((count, count), bool), np.zeros((count, count), np.int32)
    step = max(1, 4_000_000 // rows.size)
    for lo in range(0, count, step):
        apart = np.bitwise_count(rows[lo : lo + step, None, :] ^ rows[None]).sum(axis=2, dtype=np.int64)
        total = size[lo : lo + step, None] + size[None]
        smaller = np.minimum(size[lo : lo + step, None], size[None])
        # Two differing shingles on the same bit cancel out; so many do at most, but for one pair in a million.
        hidden = (total / 9) ** 2 / (2 * bits)
        hidden = 2 * (hidden + 4 * np.sqrt(hidden) + 4)
        distance[lo : lo + step] = apart
        maybe[lo : lo + step] = (9 * apart <= total) & (9 * smaller >= 4 * total)
        sure[lo : lo + step] = maybe[lo : lo + step] & (9 * (apart + hidden) <= total)
    tree, forest = np.full(count, -1), []
    for root in range(count):
        if tree[root] >= 0:
            continue
        tree[root], waiting = root, [root]
        for a in waiting:
            found = np.flatnonzero(sure[a] & (tree < 0))
            tree[found] = root
            waiting += found.tolist()
            forest += [(a, b) for b in found.tolist()]
    doubtful = np.argwhere(np.triu(maybe & (tree[:, None] != tree[None]), 1))
    return forest, doubtful[np.argsort(distance[doubtful[:, 0], doubtful[:, 1]], kind="stable")]


def linked(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets have a similarity of 0.8 or more."""
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= 80 * (len(both) - shared)


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Verified links that connect all sets which any links connect."""
    forest, doubtful = likely_links(np.array([len(s) for s in sets]), [sketch(s) for s in sets])
    tree, found = np.arange(len(sets)), []
    for a, b in [*forest, *map(tuple, doubtful.tolist())]:
        if tree[a] != tree[b] and linked(sets[a], sets[b]):
            tree[tree == tree[b]] = tree[a]
            found.append((a, b))
    return found


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of each value of ``key`` from batches sorted by it."""
    rest: list[pa.Table] = []
    for b in batches:
        t = pa.Table.from_batches([b])
        value = b[key].to_numpy(zero_copy_only=False)
        cut = [0, *(np.flatnonzero(value[1:] != value[:-1]) + 1).tolist(), len(value)]
        for lo, hi in zip(cut[:-1], cut[1:]):
            if rest and rest[-1][key][0].as_py() != value[lo]:
                yield pa.concat_tables(rest)
                rest = []
            rest.append(t.slice(lo, hi - lo))
    if rest:
        yield pa.concat_tables(rest)


def set_number(members: np.ndarray) -> int | None:
    """A 64-bit number of the whole set, the same for equal sets; None if it is empty."""
    if not len(members):
        return None
    return int(mix(mix(members, 9).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(members))).astype(np.int64)[0])


def _describe(every_class: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, texts in slices(b["text"]):
                sets = shingle_sets(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(b[c][start : start + len(texts)] for c in ("doc_id", "text_hash")),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_number(s) for s in sets], pa.int64()),
                        pa.array([class_keys(s, every_class).astype(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                        pa.array([sketch(s) for s in sets], pa.binary()),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "node", "keys", "sketch"],
                )

    return run


def _own_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for _, texts in slices(b["text"]):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_number(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "members"]
            )


def _ends(node: np.ndarray, pairs: list[tuple[int, int]]) -> list[pa.Array]:
    ends = np.sort(node[np.array(pairs, np.int64).reshape(-1, 2)], axis=1)
    return [pa.array(ends[:, 0]), pa.array(ends[:, 1])]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to verify, or with many doubtful ones, all nodes of the cell to be compared by whole sets."""
    for group in groups(batches, "cell"):
        node = group["node"].to_numpy()
        forest, doubtful = likely_links(group["n_shingles"].to_numpy(), group["sketch"].to_pylist())
        if len(doubtful) <= 2 * len(node):
            a, b = _ends(node, forest + doubtful.tolist())
            cell = pa.nulls(len(a), pa.int64())
        else:
            a, b, cell = pa.array(node), pa.nulls(len(node), pa.int64()), group["cell"].combine_chunks()
        yield pa.RecordBatch.from_arrays([a, b, cell], ["a", "b", "cell"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        pairs = zip(b["members_a"].to_pylist(), b["members_b"].to_pylist())
        yield b.select(["a", "b"]).filter(pa.array([linked(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")) for x, y in pairs], pa.bool_()))


def _verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, "cell"):
        found = spanning_links([np.frombuffer(s, "<u8") for s in group["members"].to_pylist()])
        yield pa.RecordBatch.from_arrays(_ends(group["a"].to_numpy(), found), ["a", "b"])


def candidates(sets: DataFrame) -> DataFrame:
    """What to verify: distinct pairs (a, b) of nodes, and nodes a of a cell whose b is NULL.

    ``sets`` has one row per node.
    """
    keys = sets.select("node", F.col("n_shingles").cast("int").alias("n"), F.explode("keys").alias("key"))
    shared = (
        keys.groupBy("key")
        .agg(F.count("*").alias("size"), F.sum("n").alias("n"), F.min("node").alias("a"), F.max("node").alias("b"), F.sum(F.hash("node")).alias("who"))
        .where("size > 1")
        # The same texts usually share several classes; one of these is enough.
        .groupBy("size", "n", "a", "b", "who")
        .agg(F.min("key").alias("key"))
    )
    shared = checkpoint(shared.select("key", "size", "n", "a", "b"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("n") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    cells = (
        keys.select("key", "node")
        .join(shared.where("size > 2").select("key", blocks.alias("blocks")), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node")
        .join(sets.select("node", "n_shingles", "sketch"), "node")
    )
    compared = cells.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(_compare, "a long, b long, cell long")
    return shared.where("size = 2").select("a", "b", F.lit(None).cast("long").alias("cell")).union(compared).distinct()


def similar_groups(documents: DataFrame, every_class: bool = False) -> DataFrame:
    """Groups of texts linked by a shingle similarity of at least 0.8, directly or through others.

    Returns one row for each input row: doc_id, n_shingles (distinct runs of
    five lower-cased words; a shorter text is one run), component_id, the
    smallest doc_id of the group, and text_hash, xxhash64 of the text.  Exact copies are in one group.  Texts that
    are NULL or hold no words have no shingles and stand alone, and so do rows
    of equal doc_id with unlike texts.  Texts may be of any length.  Other
    columns are ignored.

    By default 24 classes of each set are looked up, and a pair at the very
    threshold stays unfound with a probability of 0.00002 unless other texts
    connect it.  ``every_class`` looks up all, for about one key for every two
    words of text; then a link is as unlikely to be missed as two hashes are to be alike.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    described = checkpoint(hashed.mapInArrow(_describe(every_class), f"doc_id {id_type}, text_hash long, n_shingles long, node long, keys array<long>, sketch binary"))
    found = checkpoint(candidates(described.where("node is not null").drop("doc_id", "text_hash").dropDuplicates(["node"])))

    needed = found.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    # Ids of any type are told apart by 8 bytes; if two are alike, one more set is read in vain.
    sources = described.join(needed, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sources = checkpoint(sources.select(F.xxhash64("doc_id").alias("source")).distinct())
    if sources.count() <= BROADCAST_ROWS:
        sources = F.broadcast(sources)
    # A doc_id may occur with several texts; each of them then brings its own set.
    wanted = texts.withColumn("source", F.xxhash64("doc_id")).join(sources, "source", "left_semi")
    members = wanted.mapInArrow(_own_sets, "node long, members binary")
    members = checkpoint(members.dropDuplicates(["node"]))
    of_pairs = (
        found.where("b is not null")
        .join(members.select(F.col("node").alias("a"), F.col("members").alias("members_a")), "a")
        .join(members.select(F.col("node").alias("b"), F.col("members").alias("members_b")), "b")
        .mapInArrow(_verify, "a long, b long")
    )
    of_cells = (
        found.where("b is null")
        .join(members.withColumnRenamed("node", "a"), "a")
        .repartition("cell")
        .sortWithinPartitions("cell", "a")
        .mapInArrow(_verify_cells, "a long, b long")
    )
    labels = component_labels(undirected_edges(of_pairs.union(of_cells), "a", "b"))
    rows = described.select("doc_id", "text_hash", "n_shingles", "node").join(labels, "node", "left")
    rows = rows.select("doc_id", "text_hash", "n_shingles", F.coalesce("label", "node").alias("group"))
    first = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"), "text_hash"
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near duplicates: of each group, the text with the smallest doc_id stays.

    Repeated rows become one.  Rows without doc_id stay if no other text is like theirs.
    """
    copies = similar_groups(documents).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    hashed = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    same = hashed["doc_id"].eqNullSafe(copies["doc_id"]) & (hashed["text_hash"] == copies["text_hash"])
    return hashed.join(copies, same, "left_anti").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
