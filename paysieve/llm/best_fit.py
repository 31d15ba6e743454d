"""Pack whole documents into as few training sequences as possible.

At most two documents above a third of a sequence fit into one, so these are
matched in pairs first: each, largest first, with the largest other that fits,
which leaves the fewest sequences.  Smaller documents then go, largest first,
where they leave the least room.

Only lengths matter for this, and there are no more of them than tokens in a
sequence.  So sequences that are filled alike are handled together, by their
number, and the plan is as small for a billion documents as for a thousand.
Sorted by length, every document then finds its own place in the plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.text_hash import slices
from paysieve.llm.word_tokens import word_tokens
from paysieve.operators.ordering import with_position
from paysieve.storage import checkpoint

SEQUENCE = 4096
END_OF_TEXT = 1


class Plan:
    """Where documents of each length go; ``steps`` are (length, documents before, documents in each sequence, first sequence, offset)."""

    def __init__(self, demand: dict[int, int], room: int):
        self.room, self.sequences = room, 0
        self.left = {s: n for s, n in demand.items() if n}
        self.used = dict.fromkeys(self.left, 0)
        self.steps: list[tuple[int, int, int, int, int]] = []
        #: Sequences by the room left in them: {room: [(first, number)]}, and the rooms in order.
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.gaps: list[int] = []
        self._match_large()
        self._fit_small()

    def _put(self, size: int, each: int, first: int, number: int, gap: int) -> int:
        """Put ``each`` documents into each of ``number`` sequences with ``gap`` tokens of room; returns what is left of it."""
        self.steps.append((size, self.used[size], each, first, self.room - gap))
        self.used[size] += each * number
        self.left[size] -= each * number
        return gap - each * size

    def _keep_open(self, gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in self.open:
                self.open[gap] = []
                insort(self.gaps, gap)
            self.open[gap].append((first, number))

    def _new(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def _match_large(self) -> None:
        large = sorted(s for s in self.left if 3 * s > self.room)
        while large:
            size = large[-1]
            number, partner = self.left[size], bisect_right(large, self.room - size) - 1
            other = large[partner] if partner >= 0 else 0
            if other == size and number == 1:
                # The last one of its length can't be its own partner.
                other = large[partner - 1] if partner else 0
            number = number // 2 if other == size else min(number, self.left[other]) if other else number
            first = self._new(number)
            gap = self._put(size, 1, first, number, self.room)
            if other:
                gap = self._put(other, 1, first, number, gap)
            self._keep_open(gap, first, number)
            large = [s for s in large if self.left[s]]

    def _fit_small(self) -> None:
        for size in sorted((s for s, n in self.left.items() if n), reverse=True):
            while number := self.left[size]:
                at = bisect_left(self.gaps, size)
                if at == len(self.gaps):
                    new = -(-number // (self.room // size))
                    self._keep_open(self.room, self._new(new), new)
                    continue
                gap = self.gaps[at]
                first, alike = self.open[gap].pop()
                if not self.open[gap]:
                    del self.open[gap], self.gaps[at]
                each = min(gap // size, number)
                filled = min(alike, number // each)
                self._keep_open(self._put(size, each, first, filled, gap), first, filled)
                self._keep_open(gap, first + filled, alike - filled)


def _pieces(vocabulary: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabulary)
        for b in batches:
            for offset, texts in slices(b["text"]):
                found = []
                for doc, text in zip(b["doc_id"][offset : offset + len(texts)].to_pylist(), texts):
                    ids = np.append(tokens.encode(text.decode()), np.uint32(END_OF_TEXT)).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        found.append((doc, start // length, start, len(piece), zlib.crc32(piece)))
                # Every text has at least its end mark, so there are always rows.
                doc, piece, *numbers = zip(*found)
                columns = [pa.array(doc, b["doc_id"].type), pa.array(piece, pa.int32()), *(pa.array(n, pa.int64()) for n in numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def pack_whole(documents: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Place every document in a sequence of at most ``length`` tokens, whole if it fits into one.

    A document is its text's tokens and an end mark.  Only a longer one is cut,
    into pieces of ``length`` tokens and a shorter last one, however long it is.
    Returns one row for each piece: doc_id, piece (from 0), start and length
    (tokens of its document), ids_crc32 (of its ids as little-endian 32-bit
    numbers, to check a later tokenisation), sequence_id and offset (its place
    in the sequence, without gaps).  A NULL or empty text is its end mark
    alone.  Equal rows are packed each, an empty table gives no rows, and other
    columns are ignored, whatever their names.

    ``vocabulary`` is a file that every executor has, by default
    word_bpe_49k.json in the folder of the variable TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    columns = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    pieces = checkpoint(texts.mapInArrow(_pieces(vocabulary, length), columns))

    demand = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    before, total = np.zeros(length + 1, np.int64), 0
    for size in sorted(demand):
        before[size], total = total, total + demand[size]
    steps = np.array(Plan(demand, length).steps, np.int64).reshape(-1, 5)
    steps[:, 1] += before[steps[:, 0]]
    steps = steps[steps[:, 1].argsort()]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rank = b["position"].to_numpy() - 1
            size, start, each, first, offset = steps[np.searchsorted(steps[:, 1], rank, "right") - 1].T
            sequence, own = np.divmod(rank - start, each)
            yield b.drop_columns(["position"]).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset + own * size))

    ranked = with_position(pieces, [F.col(c) for c in ("length", "doc_id", "start", "ids_crc32")])
    return ranked.mapInArrow(place, f"{columns}, sequence_id long, offset long")
