"""Remove passages that an earlier document already has.

A passage is a run of ``WINDOW`` words.  Hashing all runs of a corpus would
move several bytes for every word, so shorter runs are hashed first, and only
at word positions whose remainder modulo ``PERIOD`` is in a difference cover:
for any two positions there is a shift below ``PERIOD`` that takes both of
them into the cover.  Two equal passages therefore share an anchor at the same
place within them.  Only around shared anchors are matches extended to the
full length and looked up exactly.

Hashes travel in packed arrays, one row for each slice of texts and range of
hashes.  A slice asks once for each hash, however many of its documents have
it, so a passage that half of the corpus repeats adds one entry a slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysieve.llm.text_hash import Words, slices, split_words

WINDOW = 13
PERIOD = 7
#: Every number modulo 7 is a difference of two of these.
COVER = (1, 2, 4)
ANCHOR = WINDOW - PERIOD + 1

_ASK = "part int, known boolean, doc binary, key binary, several binary"


def _part(key: np.ndarray, parts: int) -> np.ndarray:
    return ((key >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _short(key: np.ndarray, parts: int) -> np.ndarray:
    """Range of hashes and the lower half of the hash: enough to find likely matches."""
    return _part(key, parts) << np.uint64(32) | key & np.uint64(0xFFFFFFFF)


def _questions(doc: np.ndarray, key: np.ndarray, parts: int, exact: bool) -> Iterator[dict]:
    """Packed rows for the (document, hash) entries of a slice.

    Only the smallest document of the slice asks about a hash.  The others
    already know that an earlier document has it.
    """
    order = np.lexsort((doc, key))
    doc, key = doc[order], key[order]
    new_key = np.ones(len(key), bool)
    new_key[1:] = key[1:] != key[:-1]
    new = new_key.copy()
    new[1:] |= doc[1:] != doc[:-1]
    doc, key, new_key = doc[new], key[new], new_key[new]
    first = np.flatnonzero(new_key)
    several = np.diff(np.append(first, len(key))) > 1
    known = ~new_key if exact else np.repeat(several, np.diff(np.append(first, len(key))))
    if known.any():
        told = key[known] if exact else _short(key[known], parts)
        yield {"part": int(key[0] % np.uint64(parts)), "known": True, "doc": doc[known].tobytes(), "key": told.tobytes(), "several": None}
    doc, key = doc[first], key[first]
    # Hashes ascend, and so do their ranges.
    cut = np.flatnonzero(np.diff(_part(key, parts).astype(np.int64), prepend=-1, append=parts))
    for lo, hi in zip(cut[:-1], cut[1:]):
        packed = key[lo:hi].tobytes() if exact else key[lo:hi].astype("<u4").tobytes()
        part = int(_part(key[lo : lo + 1], parts)[0])
        yield {"part": part, "known": False, "doc": doc[lo:hi].tobytes(), "key": packed, "several": np.packbits(several[lo:hi]).tobytes()}


def _bucket(parts: int) -> int:
    """Number of groups of documents; answers travel packed by these too."""
    return 2 * parts + 1


def _answers(parts: int, exact: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document, the hashes that another (``exact``: a smaller) document has too."""

    def told(doc: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        bucket = doc % _bucket(parts)
        order = np.argsort(bucket, kind="stable")
        bucket, doc, key = bucket[order], doc[order], key[order]
        cut = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = list(zip(cut, np.append(cut[1:], len(doc))))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cut], pa.int64()), *(pa.array([x[lo:hi].tobytes() for lo, hi in ends], pa.binary()) for x in (doc, key))], ["bucket", "doc", "key"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, key, several = [], [], []
        for b in batches:
            for row in b.to_pylist():
                d = np.frombuffer(row["doc"], "<i8")
                if row["known"]:
                    yield told(d, np.frombuffer(row["key"], "<u8"))
                    continue
                k = np.frombuffer(row["key"], "<u8" if exact else "<u4")
                doc.append(d)
                key.append(k if exact else k | np.uint64(row["part"]) << np.uint64(32))
                several.append(np.unpackbits(np.frombuffer(row["several"], np.uint8), count=len(d)).astype(bool))
        if doc:
            d, k, s = np.concatenate(doc), np.concatenate(key), np.concatenate(several)
            order = np.lexsort((d, k))
            d, k, s = d[order], k[order], s[order]
            start = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
            size = np.diff(np.append(start, len(k)))
            if exact:
                # The same document may ask from two slices.
                hit = d > np.repeat(d[start], size)
            else:
                hit = ~s & np.repeat((size > 1) | np.logical_or.reduceat(s, start), size)
            yield told(d[hit], k[hit])

    return run


def _positions(w: Words, at: np.ndarray) -> np.ndarray:
    """Places of words within their own text."""
    return at - w.first[np.searchsorted(w.first, at, "right") - 1]


def anchors(w: Words) -> tuple[np.ndarray, np.ndarray]:
    at, key = w.windows(ANCHOR)
    used = np.isin(_positions(w, at) % PERIOD, COVER)
    return at[used], key[used]


def _told(answers: pa.Table) -> dict[int, np.ndarray]:
    """The hashes told for each document of a bucket."""
    doc = np.frombuffer(b"".join(answers["doc"].to_pylist()), "<i8")
    key = np.frombuffer(b"".join(answers["key"].to_pylist()), "<u8")
    order = np.argsort(doc, kind="stable")
    doc, key = doc[order], key[order]
    cut = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else []
    return {int(doc[lo]): key[lo:hi] for lo, hi in zip(cut, [*cut[1:], len(doc)])}


def _hits(w: Words, at: np.ndarray, key: np.ndarray, docs: list[int | None], told: dict[int, np.ndarray]) -> np.ndarray:
    """Those of ``at`` whose ``key`` was told for the document of their text."""
    cut, found = np.searchsorted(at, w.first), [np.empty(0, np.int64)]
    for i, doc in enumerate(docs):
        if doc in told:
            found.append(at[cut[i] : cut[i + 1]][np.isin(key[cut[i] : cut[i + 1]], told[doc])])
    return np.concatenate(found)


def _covered(start: np.ndarray, length: int, total: int) -> np.ndarray:
    """True from each of ``start`` on for ``length`` places."""
    step = np.zeros(total + length + 1, np.int64)
    np.add.at(step, start, 1)
    np.add.at(step, start + length, -1)
    return np.cumsum(step)[:total] > 0


def _ask_anchors(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for offset, texts in slices(b["text"]):
                w = split_words(texts)
                at, key = anchors(w)
                doc = b["doc_id"][offset : offset + len(texts)].to_numpy(zero_copy_only=False)[np.searchsorted(w.first, at, "right") - 1]
                if len(key):
                    yield _rows(_questions(doc, key, parts, False))

    return run


def _ask_windows(parts: int):
    def run(texts_of_bucket: pa.Table, answers: pa.Table) -> pa.Table:
        told, rows = _told(answers), []
        for b in texts_of_bucket.to_batches():
            docs = b["doc_id"].to_pylist()
            b = b.filter(pa.array([d in told for d in docs], pa.bool_()))
            for offset, texts in slices(b["text"]):
                w = split_words(texts)
                doc = b["doc_id"][offset : offset + len(texts)].to_numpy(zero_copy_only=False)
                at, key = anchors(w)
                shared = _hits(w, at, _short(key, parts), doc.tolist(), told)
                # A passage can start up to PERIOD - 1 words before an anchor that it shares.
                near = _covered(np.maximum(shared - PERIOD + 1, 0), PERIOD, len(w.hash))
                at, key = w.windows(WINDOW)
                used = near[at]
                at, key = at[used], key[used]
                if len(key):
                    rows.append(_rows(_questions(doc[np.searchsorted(w.first, at, "right") - 1], key, parts, True)))
        return pa.Table.from_batches(rows or [_rows(iter(()))])

    return run


def _rows(rows: Iterator[dict]) -> pa.RecordBatch:
    kinds = [("part", pa.int32()), ("known", pa.bool_()), ("doc", pa.binary()), ("key", pa.binary()), ("several", pa.binary())]
    return pa.RecordBatch.from_pylist(list(rows), pa.schema(kinds))


def _remove(texts_of_bucket: pa.Table, answers: pa.Table) -> pa.Table:
    told = _told(answers)
    n_words, n_removed, kept = [], [], []
    for _, texts in slices(texts_of_bucket["text"].combine_chunks()):
        docs = texts_of_bucket["doc_id"][len(kept) : len(kept) + len(texts)].to_pylist()
        w = split_words(texts)
        at, key = w.windows(WINDOW)
        gone = _covered(_hits(w, at, key, docs, told), WINDOW, len(w.hash))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first])
        n_words.append(np.diff(w.first))
        n_removed.append(removed)
        for i, text in enumerate(texts):
            words = text.split()
            if removed[i]:
                words = [x for x, cut in zip(words, gone[w.first[i] : w.first[i + 1]].tolist()) if not cut]
            kept.append(b" ".join(words).decode())
    numbers = [pa.array(np.concatenate([np.empty(0, np.int64), *n]), pa.int64()) for n in (n_words, n_removed)]
    return pa.Table.from_arrays([*(texts_of_bucket[c] for c in ("doc_id", "text", "row")), *numbers, pa.array(kept, pa.string())], ["doc_id", "text", "row", "n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove each word in a run of 13 words that also starts in a document with a smaller doc_id.

    Words are runs of characters other than space and the controls 9 to 13;
    runs are judged on the texts as given, not on what is left of them.
    Returns one row for each input row: doc_id, row (a struct of the columns
    named in ``carry``), n_words, n_removed and kept (the words left, with one
    space between them).  A NULL text has no words.  A row without doc_id
    keeps all its words and takes none from others; rows of equal doc_id take
    nothing from each other.

    Work is cut by ``spark.sql.shuffle.partitions``: a task holds one range of
    hashes, or the texts of one bucket of documents, in memory.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *(c for c in carry if c != "text")).alias("row")
    )

    # Texts are shuffled once: both groupings are the same exchange.
    bucket = F.coalesce(F.pmod("doc_id", F.lit(_bucket(parts))), F.pmod(F.xxhash64("text"), F.lit(_bucket(parts))))
    by_bucket = texts.withColumn("bucket", bucket)

    def with_answers(questions: DataFrame, exact: bool):
        answers = questions.repartitionById(parts, "part").mapInArrow(_answers(parts, exact), "bucket long, doc binary, key binary")
        return by_bucket.groupBy("bucket").cogroup(answers.groupBy("bucket"))

    asked = texts.where("doc_id is not null").select("doc_id", "text").mapInArrow(_ask_anchors(parts), _ASK)
    near = with_answers(asked, False).applyInArrow(_ask_windows(parts), _ASK)
    kept = T.StructType([*texts.schema]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    row = F.struct(F.col("row._"), *((F.col("text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in carry)).alias("row")
    return with_answers(near, True).applyInArrow(_remove, kept).select("doc_id", row, "n_words", "n_removed", "kept")
