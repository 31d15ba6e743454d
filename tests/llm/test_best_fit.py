"""Packing whole documents: plans against exhaustive search, and places that rebuild every document."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from paysieve.llm.best_fit import Plan, pack_whole
from paysieve.llm.word_tokens import word_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequences(sizes, room):
    """The contents of each planned sequence, after checking that nothing overlaps and nothing is missing."""
    plan = Plan({s: sizes.count(s) for s in set(sizes)}, room)
    found = [[] for _ in range(plan.sequences)]
    for size, before, each, first, offset in plan.steps:
        # A step ends where the next one of the same length begins.
        for i in range(min([b for s, b, *_ in plan.steps if s == size and b > before] + [plan.used[size]]) - before):
            found[first + i // each].append((offset + i % each * size, size))
    for content in found:
        at = 0
        for offset, size in sorted(content):
            assert offset == at
            at += size
        assert 0 < at <= room
    assert sorted(s for c in found for _, s in c) == sorted(sizes)
    return found


def fewest(sizes, room):
    """Fewest sequences by trying every assignment."""
    best = len(sizes)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(sizes):
            best = len(free)
            return
        for k in range(len(free)):
            if free[k] >= sizes[i] and free[k] not in free[:k]:
                place(i + 1, free[:k] + [free[k] - sizes[i]] + free[k + 1 :])
        place(i + 1, free + [room - sizes[i]])

    sizes = sorted(sizes, reverse=True)
    place(0, [])
    return best


def test_large_documents_need_as_few_sequences_as_possible():
    draw = random.Random(5)
    for _ in range(200):
        sizes = [draw.randint(11, 30) for _ in range(draw.randint(1, 9))]
        assert len(sequences(sizes, 30)) == fewest(sizes, 30)


def test_mixed_documents_need_hardly_more_than_the_fewest():
    draw = random.Random(6)
    extra = 0
    for _ in range(200):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 10))]
        extra += len(sequences(sizes, 30)) - fewest(sizes, 30)
    assert extra <= 4


def test_plan_is_small_for_many_documents():
    plan = Plan({s: 10**9 // s for s in range(1, 4097)}, 4096)
    tokens = sum(s * (10**9 // s) for s in range(1, 4097))
    assert len(plan.steps) < 100_000 and plan.sequences <= tokens / 4096 * 1.001


@pytest.mark.parametrize(
    "text",
    ["", "  ", "It's WE'LL don''t 'sad 12a3 a_b!?", "x" * 30_000, "a" + " " * 1_000_000 + "b", "Ünïcode ÀÉ× ÷ ß ſ İ", "你好 мир Σας", "a<|endoftext|>b", "é  x\x0bz", "A" * 50 + "\x00"],
)
def test_tokens_are_those_of_the_library(text):
    expected = Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert word_tokens(VOCABULARY).encode(text).tolist() == expected


def test_every_document_is_whole(spark):
    library = Tokenizer.from_file(VOCABULARY)
    draw = random.Random(7)
    # Invented texts: one far longer than a sequence, copies, no text, repeated rows and no identifier.
    words = ["rain", "Falls", "on", "the", "harbour", "42", "!"]
    texts = {i: " ".join(draw.choices(words, k=draw.choice([1, 5, 20, 60]))) for i in range(60)}
    texts |= {60: None, 61: "", 62: " ".join(draw.choices(words, k=5000)), 63: texts[3], None: "no identifier"}
    rows = [*texts.items(), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in rows], "doc_id long, text string, piece string, position int, length int")
    found = pack_whole(docs, VOCABULARY, 64).collect()
    assert len(found) == len({(r.sequence_id, r.offset) for r in found})
    for doc, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected = [(k, 64 * k, len(ids[64 * k : 64 * k + 64]), zlib.crc32(ids[64 * k : 64 * k + 64])) for k in range(-(-len(ids) // 64))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in found if r.doc_id == doc) == sorted(expected * [i for i, _ in rows].count(doc))
    for sequence in {r.sequence_id for r in found}:
        at = 0
        for r in sorted((r for r in found if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_no_documents(spark):
    assert pack_whole(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
