"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from paysieve.llm.similar_text import class_keys, linked, similar_groups


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((d, len(s), first[g]) for (d, _), s, g in zip(rows, sets, group))


def made_up_rows():
    """Invented texts: edited copies at all distances, exact copies, a shared passage, short and odd ones."""
    r = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = r.choices(words, k=40)
    texts = [None, "", " \t\n", "one", "One", "a b c d", "A b C d", "a b c d e", "x a b c d", "é b c d e f"]
    for _ in range(30):
        base = r.choices(words, k=r.choice([6, 9, 14, 30, 80, 200, 700]))
        for _ in range(r.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(copy) // 25)):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(base[: len(base) // 2] + passage))
    texts += [texts[-2]] * 5
    # A chain: each text drops some words of the one before.
    chain = r.choices(words, k=300)
    texts += [" ".join(chain[k * 15 :]) for k in range(12)]
    # Many copies of one text, each edited more or less: links of all strengths around the threshold.
    base = r.choices(words, k=150)
    for k in range(70):
        copy = list(base)
        for _ in range(k % 9):
            copy[r.randrange(len(copy))] = r.choice(words)
        texts.append(" ".join(copy))
    ids = r.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def test_equals_brute_force(spark):
    rows = made_up_rows()
    got = similar_groups(spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, keys string"))
    assert sorted(tuple(x)[:3] for x in got.collect()) == brute_force(rows)


def test_every_class_finds_all_pairs_at_the_threshold():
    draw = np.random.default_rng(3)
    for size in [5, 9, 14, 45, 90, 198, 450, 2700] * 40:
        both, only = 8 * size // 9, size - 8 * size // 9
        members = draw.integers(0, 2**64, both + 2 * only, np.uint64, endpoint=False)
        x, y = np.sort(members[: both + only]), np.sort(np.delete(members, np.s_[both : both + only]))
        if linked(x, y):
            assert np.intersect1d(class_keys(x, True), class_keys(y, True)).size


def test_every_class_gives_the_same_groups(spark):
    rows = made_up_rows()[::2]
    got = similar_groups(spark.createDataFrame([(str(d), t) for d, t in rows], "doc_id string, text string"), every_class=True)
    assert sorted(tuple(x)[:3] for x in got.collect()) == brute_force([(str(d), t) for d, t in rows])


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f g"), (1, "p q r s t u v"), (0, "a b c d e f g"), (None, "p q r s t u v")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(x)[:3] for x in got.collect()), key=str) == [(0, 3, 0), (1, 3, 0), (1, 3, 1), (None, 3, 1)]
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
