"""Stretches of text that repeat the same words over and over, found exactly.

A run is a stretch of at least 24 words and three periods whose words return
after a fixed number of words, its period, and that can't be made longer.
Every run contains a Lyndon word of its period: the smallest rotation of what
it repeats, for the order of words or for the reverse order.  That word is
also the longest Lyndon word that starts at its place.  So the longest Lyndon
words under both orders give every run: each that is followed by another of
its length is extended in both directions as far as words a period apart agree.

The longest Lyndon words come from the first phase of Baier's suffix sorting.
It groups suffixes by their beginnings and takes the groups from the greatest
down; each member lengthens the beginning of the nearest earlier suffix in a
smaller group.

Words a period apart agree over at least 16 words of a run, so runs lie where
a passage of 16 words stands at least twice in the same text.  Only such
places are searched, which loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.text_hash import Words, mix, slices, split_words

#: A run has so many words and so many periods at least.
LEAST, TIMES = 24, 3
PASSAGE = LEAST - LEAST // TIMES


def longest_lyndon(symbol: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of ``symbol`` (numbers from 0)."""
    n = len(symbol)
    sorted_places = np.argsort(symbol, kind="stable")
    group_start = np.searchsorted(symbol[sorted_places], symbol).tolist()
    group_size = np.bincount(group_start, minlength=n).tolist()
    order, length = sorted_places.tolist(), [1] * n
    rank = np.empty(n, np.int64)
    rank[sorted_places] = np.arange(n)
    at = rank.tolist()
    # before[i + 1] leads to the nearest place up to i that has not been taken; 0 means none.
    before = list(range(n + 1))
    end = n
    while end:
        start = group_start[order[end - 1]]
        members = order[start:end]
        beginning = length[members[0]]
        for i in members:
            before[i + 1] = i
        hits: dict[int, int] = {}
        for i in members:
            k = i
            while before[k] != k:
                before[k] = k = before[before[k]]
            if k:
                hits[k - 1] = hits.get(k - 1, 0) + 1
        end = start
        # Suffixes that were hit equally often, the most often first, form new groups just above their old ones.
        by_number: dict[int, list[int]] = {}
        for j, number in hits.items():
            by_number.setdefault(number, []).append(j)
        for number in sorted(by_number, reverse=True):
            moved: dict[int, int] = {}
            for j in by_number[number]:
                length[j] += number * beginning
                old = group_start[j]
                moved[old] = count = moved.get(old, 0) + 1
                last, own = old + group_size[old] - count, at[j]
                other = order[last]
                order[own], order[last] = other, j
                at[other], at[j] = own, last
            for old, count in moved.items():
                group_size[old] -= count
                new = old + group_size[old]
                group_size[new] = count
                for j in order[new : new + count]:
                    group_start[j] = new
    return np.array(length, np.int64)


def runs_of(symbol: np.ndarray) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run in ``symbol`` (numbers from 0)."""
    found = set()
    for ordered in (symbol, symbol.max(initial=0) - symbol):
        root = longest_lyndon(ordered)
        first = np.flatnonzero(np.arange(len(root)) + root < len(root))
        following = first + root[first]
        first = first[(root[following] == root[first]) & (symbol[following] == symbol[first])]
        for period in np.unique(root[first]).tolist():
            differ = np.concatenate([[-1], np.flatnonzero(symbol[:-period] != symbol[period:]), [len(symbol) - period]])
            right = np.unique(np.searchsorted(differ, first[root[first] == period]))
            start, end = differ[right - 1] + 1, differ[right] + period
            run = end - start >= max(LEAST, TIMES * period)
            found.update((s, e - s, period) for s, e in zip(start[run].tolist(), end[run].tolist()))
    return found


def _repeating_places(words: Words) -> Iterator[tuple[int, int]]:
    """(first, end) of stretches of words whose passages stand at least twice in their text."""
    first, passage = words.windows(PASSAGE)
    key = mix(passage ^ mix(words.text_of_word()[first].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.sort(first[order[np.append(same, False) | np.append(False, same)]])
    if len(again):
        # Passages that touch or overlap form one stretch, unless another text begins between them.
        text = np.searchsorted(words.first, again, "right")
        new = np.flatnonzero((np.diff(again) > PASSAGE) | (np.diff(text) > 0)) + 1
        yield from zip(again[np.append(0, new)].tolist(), (again[np.append(new, len(again)) - 1] + PASSAGE).tolist())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for b in batches:
        for offset, texts in slices(b["text"]):
            words = split_words(texts)
            found: dict[int, list[tuple[int, int, int]]] = {}
            for first, end in _repeating_places(words):
                text = int(np.searchsorted(words.first, first, "right")) - 1
                symbol = np.unique(words.hash[first:end], return_inverse=True)[1]
                found.setdefault(text, []).extend((first - int(words.first[text]) + s, n, p) for s, n, p in runs_of(symbol))
            kept, runs = [], []
            for i, text in enumerate(texts):
                own, word = sorted(found.get(i, []), key=lambda r: (r[0], r[2])), text.split()
                if own:
                    keep = np.ones(len(word), bool)
                    for start, length, period in own:
                        keep[start + period : start + length] = False
                    word = [word[k] for k in np.flatnonzero(keep).tolist()]
                kept.append(b" ".join(word))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].slice(offset, len(texts)), pa.array(runs, run_type), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"]
            )


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find runs of repeated words in every text and keep one period of each.

    A word is a run of characters other than space and the ASCII controls 9 to
    13.  Returns one row for each input row: doc_id; runs, an array of (start,
    length, period) in words, by start, then period; and collapsed, the text
    without the words that some run contains after its first period, joined by
    single spaces.  A NULL or empty text has no runs and an empty result.
    Every text is searched as a whole, however long; its words are told apart
    by 64-bit hashes.  Repeated rows are kept, an empty table gives no rows,
    and other columns are ignored, whatever their names.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_collapse, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One row for each text of ``collapse_runs``: its number of runs, the most repeated one and checksums.

    That is the run with the greatest length for its period; the first one, then
    the one with the smallest period, if several have it, and NULLs if there is
    none.  runs_sha256 covers a line ``start,length,period`` for each run.
    """

    def greater(a: Column, b: Column) -> Column:
        more = a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"])
        return F.when(more, b).otherwise(a)

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("most", F.aggregate("runs", none, greater)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
