"""Packing: every token in exactly one place, and little padding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from paysieve.llm.packing import cut_stock, encoder, pack


def test_patterns_use_each_size_as_asked():
    r = random.Random(1)
    for room, sizes in ((20, 20), (256, 256), (10, 3)):
        demand = {s: r.choice([0, 1, 5, 1000]) for s in range(1, sizes + 1)}
        found = cut_stock(demand, room)
        used = {s: sum(n * p.get(s, 0) for n, p in found) for s in demand}
        assert used == demand
        assert all(sum(s * n for s, n in p.items()) <= room for _, p in found)
    # Short pieces enough to fill every gap: nearly nothing is lost.
    demand = {s: 5000 // s + r.randrange(9) for s in range(1, 257)}
    found = cut_stock(demand, 256)
    assert sum(n for n, _ in found) <= sum(s * n for s, n in demand.items()) / 256 * 1.005 + 2
    assert cut_stock({}, 8) == []


def test_very_long_texts_have_the_ids_of_the_vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    library, encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), encoder(f"{folder}/byte_bpe_50k.tiktoken")
    for text in ("a" + " " * 1_000_000 + "b", "a\n" + "\t " * 501 + "<|endoftext|>", " " * 999 + "a" * 300_000, "-" * 300_000 + "\u3000" * 5000, "7" * 300_000):
        assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_every_token_has_one_place(spark):
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(["the", "Straße", "x1", "\n", "tion"], k=r.randrange(1500)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "a b" * 5000), (902, "a b" * 5000), (905, "a" + " " * 1_000_000 + "b"), (None, "no id"), (903, "<|endoftext|>"), (904, "one. <|endoftext|>\n two<|endoftext|><|endoftext|> <|endoftext|")]
    got = pack(spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, size int, length int")).collect()
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc, text in rows:
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(str(doc), s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048]), len(ids)) for s in range(0, len(ids), 2048)]
    assert sorted((str(x.doc_id), x.start, x.length, x.ids_crc32, x.doc_tokens) for x in got) == sorted(want)
    sequences = {}
    for x in got:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) * 2048 <= sum(x.length for x in got) * 1.03 + 2048
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
