"""Pack tokenised documents into training sequences of a fixed length with little padding.

This is the cutting-stock problem: a sequence is cut into documents.  It only
depends on how many pieces there are of each length, so a linear program over
the length histogram finds how often to use each pattern of lengths.  Patterns
are made when needed (column generation): a knapsack over the program's prices
finds the pattern that would help most.  Ranking the pieces of each length
then tells every piece its pattern, copy and place without a central list.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.text_hash import slices
from paysieve.storage import checkpoint

SEQUENCE = 2048
#: Lengths are counted in steps of so many tokens.
STEP = 8
END_OF_TEXT = 1
#: A text that the vocabulary has as one token of its own, numbered after all others.
ADDED = "<|endoftext|>"
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The fast encoder fails on very long white space, so texts with so much in a row are left to a slower one.
LONG = 1000


@lru_cache(maxsize=1)
def encoder(ranks: str) -> Callable[[str], list[int]]:
    """Token ids of a text, by a file with a base64 token and its rank on each line and the JSON file of the same name beside it."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={ADDED: len(merges)})
    slow = Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")

    def encode(text: str) -> list[int]:
        # White space that long covers two neighbours among every so many characters.
        if re.search(r"\s\s", text[:: LONG // 2]) and re.search(rf"\s{{{LONG}}}", text):
            return slow.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all") if ADDED in text else fast.encode_ordinary(text)

    return encode


def best_pattern(price: np.ndarray, size: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes (ascending) that fits into ``room`` and has the highest price."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(size, np.arange(room + 1), "right").tolist()
    for v in range(1, room + 1):
        value[v] = value[v - 1]
        if k := fitting[v]:
            gain = value[v - size[:k]] + price[:k]
            best = gain.argmax()
            if gain[best] > value[v]:
                value[v], last[v] = gain[best], best
    count, v = np.zeros(len(size)), room
    while v > 0:
        if last[v] < 0:
            v -= 1
        else:
            count[last[v]] += 1
            v -= size[last[v]]
    return value[room], count


def cut_stock(demand: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {size: number}) patterns that use each size exactly as often as asked."""
    size = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(size):
        return []
    wanted = np.array([demand[s] for s in size.tolist()], float)
    # Start with patterns of a single size, then let better ones enter the basis.
    patterns = np.diag((room // size).astype(float))
    inverse, times = np.diag(1 / np.diag(patterns)), wanted / np.diag(patterns)
    for _ in range(40 * len(size)):
        price = inverse.sum(axis=0)
        value, column = best_pattern(price, size, room)
        if value <= 1 + 1e-7:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        times -= ratio[leaving] * change
        times[leaving] = ratio[leaving]
        patterns[:, leaving] = column
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    whole = np.floor(np.maximum(times, 0) + 1e-6).astype(np.int64)
    left = wanted.astype(np.int64) - (patterns @ whole).astype(np.int64)
    while (left < 0).any():
        # Rounding errors only: give back patterns that overshoot.
        p = int(np.flatnonzero((patterns[left < 0] > 0).any(axis=0) & (whole > 0))[0])
        whole[p] -= 1
        left += patterns[:, p].astype(np.int64)
    found = [(int(n), {int(s): int(c) for s, c in zip(size, patterns[:, p]) if c}) for p, n in enumerate(whole) if n]
    # What rounding leaves is at most a few pieces a size: largest first, each where it fits.
    open_patterns: list[list] = []
    for s, n in zip(size[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):
            place = next((o for o in open_patterns if o[0] >= s), None)
            if place is None:
                open_patterns.append(place := [room, {}])
            place[0] -= s
            place[1][s] = place[1].get(s, 0) + 1
    return found + [(1, o[1]) for o in open_patterns]


def _pieces(ranks: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for b in batches:
            for offset, texts in slices(b["text"]):
                found = []
                for doc, text in zip(b["doc_id"][offset : offset + len(texts)].to_pylist(), texts):
                    ids = np.array([*encode(text.decode()), END_OF_TEXT], "<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        found.append((doc, start, len(piece), zlib.crc32(piece), len(ids)))
                # Every text has at least its end mark, so there are always rows.
                doc, *numbers = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, b["doc_id"].type), *(pa.array(n, pa.int64()) for n in numbers)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                )

    return run


def pack(documents: DataFrame, ranks: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Place every token of ``documents`` in a sequence of at most ``length`` tokens.

    A document is its text's tokens and an end mark.  It is cut at multiples of
    ``length``, and what is left over shares sequences with other documents.
    Returns one row for each piece: doc_id, start and length (tokens of its
    document), ids_crc32 (of its ids as little-endian 32-bit numbers, to check
    a later tokenisation), doc_tokens, sequence_id and offset (its place in the
    sequence).  A NULL or empty text is its end mark alone.  Equal rows are
    packed each; other columns are ignored.

    ``ranks`` is the vocabulary: a file that every executor has, by default
    byte_bpe_50k.tiktoken in the folder of the variable TOKENIZER_DIR, with the
    same vocabulary as .json beside it.  Texts may be of any length.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _pieces(ranks, length), f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    )
    pieces = checkpoint(
        pieces.withColumn("size", F.ceil(F.col("length") / STEP).cast("int")).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    )

    # Counts by length are a few hundred numbers, whatever the size of the corpus.
    counts = pieces.groupBy("size", "bucket").agg(F.count("*").alias("n"))
    demand = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    first_rank, slots, sequence = {}, [], 0
    for s in sorted(demand):
        first_rank[s] = sum(demand[x] for x in first_rank)
    used = dict(first_rank)
    for times, pattern in cut_stock(demand, length // STEP):
        for s, each in pattern.items():
            slots.append((used[s], each, sequence))
            used[s] += times * each
        sequence += times
    slot = np.array(sorted(slots), np.int64).reshape(-1, 3)
    base = np.zeros(length // STEP + 1, np.int64)
    base[list(first_rank)] = list(first_rank.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rank = base[b["size"].to_numpy()] + b["rank"].to_numpy()
            at = np.searchsorted(slot[:, 0], rank, "right") - 1
            found = slot[at, 2] + (rank - slot[at, 0]) // slot[at, 1]
            yield b.drop_columns(["size", "rank"]).append_column("sequence_id", pa.array(found, pa.int64()))

    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("size", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("doc_id", "start", "ids_crc32")) - 1
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ranked = pieces.withColumn("own", own).join(earlier, ["size", "bucket"]).select(*columns, "size", (F.col("own") + F.col("earlier")).alias("rank"))
    placed = ranked.mapInArrow(place, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long")
    filled = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(filled), F.lit(0)))
