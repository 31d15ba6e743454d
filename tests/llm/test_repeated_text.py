"""Removal of repeated passages against a plain dictionary of all runs of 13 words."""

from __future__ import annotations

import random
import re

from paysieve.llm.repeated_text import remove_repeats


def brute_force(rows):
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in rows]
    first = {}
    for (doc, _), w in zip(rows, words):
        for i in range(len(w) - 12):
            run = tuple(w[i : i + 13])
            first[run] = min(first.get(run, doc), doc)
    out = []
    for (doc, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < doc:
                gone.update(range(i, i + 13))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def test_equals_brute_force(spark):
    # Invented texts that share passages of 10 to 60 words at shifting places.
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["é", "Ünder", "a b", "."]
    shared = [r.choices(words, k=k) for k in (10, 12, 13, 14, 19, 20, 25, 60)]
    rows = [(5, None), (6, ""), (7, " \n\t "), (8, "word"), (9, "x " * 40), (10, "x " * 13), (11, "x\n" * 12)]
    for i in range(150):
        text = r.choices(words, k=r.randrange(60))
        for _ in range(r.randrange(3)):
            text += r.choice(shared) + r.choices(words, k=r.randrange(20))
        rows.append((20 + i, r.choice([" ", "\n", "  "]).join(text)))
    rows += [(1000 + i, rows[30][1]) for i in range(20)] + [(3, rows[40][1])]
    r.shuffle(rows)
    given = spark.createDataFrame([(d, t, "k") for d, t in rows], "doc_id long, text string, keys string").repartition(5)
    got = remove_repeats(given, ("keys", "text"))
    assert sorted((x.doc_id, x.n_words, x.n_removed, x.kept) for x in got.collect()) == brute_force(rows)


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text), (2, text), (2, text), (4, text)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted([(x.doc_id or 0, x.n_removed) for x in got.collect()]) == [(0, 0), (2, 0), (2, 0), (4, 20)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
