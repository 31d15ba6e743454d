"""Encode texts as randomly segmented SentencePiece ids, and decode them without loss.

Training on several segmentations of the same text makes a model robust.  All
ways to cut a word into pieces form a lattice.  Forward filtering adds up the
probabilities of the paths to each place; backward sampling then walks from
the end, choosing each piece in proportion to the paths through it.  The
random numbers come from the row's key and the place in its text, so the same
row gets the same pieces wherever and whenever it is encoded.

The lattice is built over bytes: the vocabulary has a piece for every single
byte, hence every text can be encoded and decoded exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysieve.llm.text_hash import _powers, mix, slices

#: Sums over the paths of a word of more bytes may be too small for a number.
LONG = 48
#: Bytes of text handled at once.
SLICE = 1_000_000
#: Probability of a piece by its rank r in the vocabulary, up to a factor: 1 / (r + FLATTEN).
FLATTEN = 50
#: Probability of a single-byte piece, which is meant for text that no other piece covers.
BYTE = 1e-5


@dataclass
class Vocabulary:
    """Pieces as bytes; ``keys`` are sorted hashes of those that can be sampled.

    ``kind`` tells by the low bits of a hash whether it may be that of a piece
    (1), of the beginning of a longer one (2) or both (3).
    """

    table: np.ndarray
    start: np.ndarray
    length: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    weight: np.ndarray
    kind: np.ndarray
    byte_ids: np.ndarray
    shelf: np.ndarray
    widest: int

    def find(self, key: np.ndarray) -> np.ndarray:
        """Where each hash stands in ``keys``, if it does: looks through those with the same first 18 bits."""
        at = self.shelf[key >> np.uint64(46)]
        for _ in range(self.widest):
            at += self.keys[at] < key
        return at


def _hash(total: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[start]) * down[start], 41)


def _sums(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << int(len(buffer) + 1).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((buffer.astype(np.uint64) + np.uint64(1)) * up[: len(buffer)], dtype=np.uint64)]), down


@lru_cache(maxsize=1)
def vocabulary(model: str) -> Vocabulary:
    """The pieces of a SentencePiece model file with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    text, byte_ids, sampled = [], np.zeros(256, np.int64), []
    for i in range(pieces.get_piece_size()):
        if pieces.is_byte(i):
            text.append(bytes([int(pieces.id_to_piece(i)[1:-1], 16)]))
            byte_ids[text[-1][0]] = i
        elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
            text.append(b"")
        else:
            text.append(pieces.id_to_piece(i).replace("▁", " ").encode())
            sampled.append(i)
    length = np.array([len(t) for t in text])
    start = np.cumsum(length) - length
    table = np.frombuffer(b"".join(text), np.uint8)
    ids = np.array(sampled)
    keys = _hash(*_sums(table), start[ids], start[ids] + length[ids])
    rank = np.argsort(np.argsort([-pieces.get_score(i) for i in sampled], kind="stable"))
    order = np.argsort(keys)
    kind, sums = np.zeros(1 << 22, np.uint8), _sums(table)
    kind[keys & np.uint64(len(kind) - 1)] = 1
    for n in range(1, int(length[ids].max()) + 1):
        longer = start[ids[length[ids] > n]]
        kind[_hash(*sums, longer, longer + n) & np.uint64(len(kind) - 1)] |= 2
    weight = 1 / (rank + FLATTEN)
    on_shelf = np.bincount((keys >> np.uint64(46)).astype(np.int64), minlength=1 << 18)
    # One more key, greater than any, stands for the unknown piece, which is empty and hence never found.
    keys, ids = np.append(keys[order], np.uint64(2**64 - 1)), np.append(ids[order], pieces.unk_id())
    weight = np.append((weight / weight.sum())[order], 0)
    return Vocabulary(table, start, length, keys, ids, weight, kind, byte_ids, np.cumsum(on_shelf) - on_shelf, int(on_shelf.max()))


def _chunks(buffer: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Borders of the lattices: before the spaces of each word and between texts."""
    space = buffer == 32
    border = np.zeros(len(buffer) + 1, bool)
    border[1:-1] = space[1:] & ~space[:-1]
    border[text_start] = border[-1] = True
    return np.flatnonzero(border)


def sample_pieces(texts: list[bytes], seeds: np.ndarray, v: Vocabulary, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts in a row, number of ids of each text)."""
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts], np.int64)
    text_start = np.cumsum(size) - size
    if not len(buffer):
        return np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    total, down = _sums(buffer)
    at = _chunks(buffer, text_start)
    begin, end = at[:-1], at[1:]
    # Equal words have equal lattices: one is enough.
    _, first, lattice = np.unique(_hash(total, down, begin, end) + (end - begin).astype(np.uint64), return_index=True, return_inverse=True)
    # Long words come first and words of one length as in the text, so that neighbours lie close together in memory.
    order = np.lexsort((first, (begin - end)[first]))
    new = np.empty_like(order)
    new[order] = np.arange(len(order))
    first, lattice = first[order], new[lattice]
    length = (end - begin)[first]
    # A node is a place in a word.  Nodes are numbered by depth, so that one step forward is one stretch of numbers.
    active = np.bincount(length)[::-1].cumsum()[::-1]
    level = np.concatenate([[0], np.cumsum(active)])
    depth = np.arange(level[-1]) - np.repeat(np.cumsum(length + 1) - (length + 1), length + 1)
    number = level[depth] + np.repeat(np.arange(len(length)), length + 1)
    place = np.repeat(begin[first], length + 1) + depth
    left_after = np.repeat(length, length + 1) - depth

    on, n = np.flatnonzero(left_after), 1
    byte, weights = buffer[place[on]], v.weight**sharpness
    arcs = [(number[on], number[on + 1], v.byte_ids[byte], BYTE**sharpness)]
    # Pieces of one byte are looked up once for each of the 256.
    key = mix(np.arange(1, 257, dtype=np.uint64), 41)
    found = v.find(key)
    same = (v.keys[found] == key) & (v.length[v.ids[found]] == 1)
    at, found = on[same[byte]], found[byte[same[byte]]]
    arcs.append((number[at], number[at + 1], v.ids[found], weights[found]))
    on = on[(v.kind[key & np.uint64(len(v.kind) - 1)] > 1)[byte]]
    while len(on):
        # ``on`` are the places whose next n bytes begin some longer piece.
        n += 1
        on = on[left_after[on] >= n]
        key = _hash(total, down, place[on], place[on] + n)
        kind = v.kind[key & np.uint64(len(v.kind) - 1)]
        likely = np.flatnonzero(kind & 1)
        found = v.find(key[likely])
        same = (v.keys[found] == key[likely]) & (v.length[v.ids[found]] == n)
        found, at = found[same], on[likely[same]]
        arcs.append((number[at], number[at + n], v.ids[found], weights[found]))
        on = on[kind > 1]

    # Arcs are stored by the node they end at; no two of one length end at the same.
    count = np.bincount(np.concatenate([to for _, to, *_ in arcs]), minlength=level[-1])
    stop = np.cumsum(count)
    first_arc = stop - count
    free = first_arc.copy()
    arc_begin, arc_id, arc_weight = np.empty(stop[-1], np.int64), np.empty(stop[-1], np.int64), np.empty(stop[-1])
    for source, to, piece, weight in arcs:
        slot = free[to]
        free[to] += 1
        arc_begin[slot], arc_id[slot], arc_weight[slot] = source, piece, weight

    # Forward: sums of path probabilities, one depth after another.
    paths = np.ones(level[-1])
    scale = None
    for at_depth, (a, b) in enumerate(zip(level[1:-1], level[2:]), 1):
        if at_depth == LONG + 1:
            # From here on logarithms are kept, and each sum is taken from the greatest of those that it adds.
            scale = np.log(np.maximum(paths, np.finfo(float).tiny))
        lo, hi = first_arc[a], stop[b - 1]
        if scale is None:
            arc_weight[lo:hi] *= paths[arc_begin[lo:hi]]
        else:
            so_far = scale[arc_begin[lo:hi]]
            greatest = np.maximum.reduceat(so_far, first_arc[a:b] - lo)
            arc_weight[lo:hi] *= np.exp(so_far - np.repeat(greatest, count[a:b]))
        paths[a:b] = np.add.reduceat(arc_weight[lo:hi], first_arc[a:b] - lo)
        if scale is not None:
            scale[a:b] = greatest + np.log(paths[a:b])

    # Backward: all words of all texts step to the piece before at once.
    text = np.searchsorted(text_start, begin, "right") - 1
    text_seed, offset = seeds[text], text_start[text]
    chosen = np.full(len(buffer), -1)
    here, left = number[(np.cumsum(length + 1) - 1)[lattice]], end.copy()
    while len(here):
        draw = (mix(text_seed + (left - offset).astype(np.uint64), 43) >> np.uint64(11)) * 2.0**-53
        arc, last = first_arc[here], stop[here] - 1
        rest = draw * paths[here] - arc_weight[arc]
        on = np.flatnonzero((rest >= 0) & (arc < last))
        while len(on):
            arc[on] += 1
            rest[on] -= arc_weight[arc[on]]
            on = on[(rest[on] >= 0) & (arc[on] < last[on])]
        chosen[left - 1] = arc_id[arc]
        here, left = arc_begin[arc], left - v.length[arc_id[arc]]
        on = here >= len(length)
        here, left, text_seed, offset = here[on], left[on], text_seed[on], offset[on]
    count = np.concatenate([[0], np.cumsum(chosen >= 0)])
    return chosen[chosen >= 0], count[text_start + size] - count[text_start]


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_sampled(documents: DataFrame, key: Column, model: str | None = None, sharpness: float = 1.0) -> DataFrame:
    """Add ``pieces``, a sampled segmentation of ``text``, to doc_id and text.

    ``key`` seeds each row; rows of equal key and text get equal pieces.
    ``sharpness`` above 1 favours probable segmentations, below 1 levels them.
    A NULL text has NULL pieces, an empty one none.  Texts and words may be of
    any length and are never cut before sampling.  Other columns are ignored.  ``model`` is a SentencePiece file that every executor has, by
    default piece_bpe_32k.model in the folder of the variable TOKENIZER_DIR.
    """
    path = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, texts in slices(b["text"], SLICE):
                part = b.slice(at, len(texts))
                ids, count = sample_pieces(texts, part["seed"].to_numpy().astype(np.uint64), vocabulary(path), sharpness)
                ends = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32), mask=np.append(np.asarray(part["text"].is_null()), False))
                yield part.drop_columns(["seed"]).append_column("pieces", pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64(key).alias("seed"))
    return rows.mapInArrow(run, f"doc_id {id_type}, text string, pieces array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the column ``pieces``; NULL for NULL."""
    path = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = vocabulary(path)
            for at in range(0, len(b), 500):
                part = b.slice(at, 500)
                ids = part["pieces"].flatten().to_numpy().astype(np.int64)
                count = part["pieces"].value_lengths().fill_null(0).to_numpy()
                size = v.length[ids]
                end = np.cumsum(size)
                text = v.table[np.repeat(v.start[ids] - (end - size), size) + np.arange(size.sum())].tobytes()
                cut = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(count)])]
                null = part["pieces"].is_null().to_pylist()
                found = [None if n else text[lo:hi].decode() for n, lo, hi in zip(null, cut[:-1], cut[1:])]
                yield part.append_column("decoded", pa.array(found, pa.string()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema]).add("decoded", "string"))
