"""Sampled pieces: exact round trips, repeatable draws and the right distribution."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import piece_sampling as ps
from paysieve.llm.piece_sampling import BYTE, decode, encode_sampled, sample_pieces, vocabulary


def test_round_trip_and_repeatable(spark):
    texts = [None, "", " ", "   two  spaces ", "▁ the sign for a space ▁▁", "Grüße, 東京 🙂\n\ttab", "<s> </s> <unk> <0x41>", "x" * 1000, "\x00\x7f", "plain words of a text " * 50]
    rows = [(i, t, "k") for i, t in enumerate(texts * 3)]
    given = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    once = {r.doc_id: r for r in decode(encode_sampled(given.repartition(3), F.col("doc_id"))).collect()}
    again = {r.doc_id: r for r in encode_sampled(given.orderBy(F.desc("doc_id")).coalesce(1), F.col("doc_id")).collect()}
    for i, t, _ in rows:
        assert once[i].decoded == t and once[i].pieces == again[i].pieces
    assert once[9].pieces != once[19].pieces
    assert encode_sampled(given.limit(0), F.col("doc_id")).count() == 0


def test_distribution_of_segmentations():
    v = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    weight = {v.table[v.start[i] : v.start[i] + v.length[i]].tobytes(): (int(i), w) for i, w in zip(v.ids, v.weight)}

    def ways(text):
        if not text:
            yield (), 1.0
        for n in range(1, len(text) + 1):
            arcs = [weight[text[:n]]] if text[:n] in weight else []
            arcs += [(int(v.byte_ids[text[0]]), BYTE)] if n == 1 else []
            for i, p in arcs:
                for rest, q in ways(text[n:]):
                    yield (i, *rest), p * q

    want: Counter = Counter()
    for pieces, p in ways(b" the"):
        want[pieces] += p**0.5
    n = 40_000
    ids, count = sample_pieces([b" the"] * n, np.arange(n).astype(np.uint64) << np.uint64(20), v, 0.5)
    got = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(count)[:-1]))
    for pieces, p in want.items():
        assert got[pieces] / n == pytest.approx(p / sum(want.values()), abs=0.012)


def test_pieces_of_long_words_are_drawn_from_the_whole_word():
    v = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # " the" follows a very long or a short part without spaces; at a fixed distance it is cut in the same proportions.
    n = 3000
    shares = []
    for before in (b"\xe6\x9d\xb1" * 15 + b"ab", b"\xe6\x9d\xb1" * 400 + b"ab"):
        ids, count = sample_pieces([before + b"information"] * n, np.arange(n).astype(np.uint64) << np.uint64(20), v, 0.5)
        size = v.length[ids]
        end = np.cumsum(size) - np.repeat(np.concatenate([[0], np.cumsum(np.add.reduceat(size, np.cumsum(count) - count))[:-1]]), count)
        last = len(before) + 11
        shares.append([np.mean(np.bincount(np.repeat(np.arange(n), count), end == last - k, n) > 0) for k in range(1, 12)])
        assert max(size) > 3 and (np.add.reduceat(size, np.cumsum(count) - count) == last).all()
    assert shares[0] == pytest.approx(shares[1], abs=0.05)
    assert max(shares[0]) > 0.05


def test_a_long_word_takes_little_memory_and_time(spark):
    text = "\u6771\u4eac" * 30_000
    row = decode(encode_sampled(spark.createDataFrame([(1, text)], "doc_id long, text string"), F.col("doc_id"))).first()
    assert row.decoded == text


def test_single_bytes_are_not_hashed_one_by_one(monkeypatch):
    lengths, hashed = [], ps._hash

    def record(total, down, start, end):
        lengths.append(set((end - start).tolist()))
        return hashed(total, down, start, end)

    v = ps.vocabulary(ps._model(None))
    monkeypatch.setattr(ps, "_hash", record)
    ids, count = ps.sample_pieces([b"lattice of words"], np.zeros(1, np.uint64), v, 1.0)
    assert count.tolist() == [len(ids)] and v.length[ids].sum() == 16
    assert {1} not in lengths and {2} in lengths
