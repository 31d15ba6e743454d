"""Runs of repeated words against a search that tries every start and period."""

import random

import numpy as np

from paysieve.llm.word_runs import collapse_runs, longest_lyndon, runs_of


def every_run(words):
    """(start, length, period) of all runs, by their definition."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(stretch[i] == stretch[i - q] for i in range(q, len(stretch))) for q in range(1, period))
            if end - start >= max(24, 3 * period) and not smaller:
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating(draw, letters):
    """A made-up sequence in which stretches of all periods follow and touch one another."""
    out = []
    for _ in range(draw.randint(1, 5)):
        unit = draw.choices(letters, k=draw.randint(1, 14))
        length = draw.randint(1, 60)
        out += (unit * length)[:length]
    return out


def test_longest_lyndon_words():
    draw = random.Random(1)
    for _ in range(300):
        text = [draw.randrange(3) for _ in range(draw.randint(1, 30))]
        expected = []
        for i in range(len(text)):
            # A word is a Lyndon word if it is smaller than all of its proper endings.
            expected.append(max(n for n in range(1, len(text) - i + 1) if all(text[i : i + n] < text[k : i + n] for k in range(i + 1, i + n))))
        assert longest_lyndon(np.array(text)).tolist() == expected


def test_runs_equal_an_exhaustive_search():
    draw = random.Random(2)
    for _ in range(400):
        text = repeating(draw, range(draw.choice([1, 2, 3, 8])))
        assert sorted(runs_of(np.array(text)), key=lambda r: (r[0], r[2])) == every_run(text)


def test_texts(spark):
    draw = random.Random(3)
    texts = {i: " ".join(repeating(draw, ["la", "La", "tra", "é", "..."])) for i in range(150)}
    unit = [f"w{i}" for i in range(20_000)]
    texts |= {150: None, 151: "", 152: " \t\n", 153: " ha" * 23, 154: "\x0bha ha\n" * 24, 155: " ".join(unit * 3 + ["end"]), 156: "go " * 200_000, None: "so " * 30}
    # Two texts side by side that would form a run if they were one.
    texts |= {157: "x y " * 11, 158: "x y " * 11}
    rows = [*texts.items(), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, runs int, collapsed string").repartition(3)
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (texts[r.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        expected = {155: [(0, 60_000, 20_000)], 156: [(0, 200_000, 1)]}.get(r.doc_id) or every_run(words)
        assert [tuple(x) for x in r.runs] == expected
        assert r.collapsed == collapsed(words, expected)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
