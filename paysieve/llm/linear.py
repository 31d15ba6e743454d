"""Logistic regression on hashed features, trained with follow-the-regularised-leader updates.

Training reads a bounded sample of labelled rows (``Training.rows``) in one
task.  The model holds the features of that sample whose weight is not zero,
so its size never depends on the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysieve.llm.text_hash import slices

#: Feature numbers in ascending order and their weights; number 0 is the constant term.
Model = tuple[np.ndarray, np.ndarray]
#: For texts: owner of each feature (text number), feature number, value; owners ascend.
Features = tuple[np.ndarray, np.ndarray, np.ndarray]
#: Bytes of text scored at once.
SLICE = 500_000


@dataclass(frozen=True)
class Training:
    rows: int = 6000
    passes: int = 3
    #: Examples that a feature must occur in to be used.
    least: int = 1
    #: If set, the constant term is moved until this score lies between the two classes, a
    #: third of the way up from class 0, so that a rare class needs few signs of its own.
    between: float | None = None
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], how: Training) -> Model:
    """A model from (distinct feature numbers, values, 0 or 1) examples, which are used up to save memory."""
    known = np.concatenate([np.zeros(how.least, np.uint64), *(e[0] for e in examples)])
    known.sort()
    new = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))
    known = known[new[np.diff(np.append(new, len(known))) >= how.least]]
    rows = []
    examples.reverse()
    while examples:
        at, value, label = examples.pop()
        place = np.minimum(np.searchsorted(known, at), len(known) - 1).astype(np.int32)
        used = known[place] == at
        rows.append((place[used], value[used], label))
    z, n = np.zeros(len(known)), np.zeros(len(known))

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - how.l1, 0)
        return -shrunk / ((how.beta + np.sqrt(n[i])) / how.alpha + how.l2)

    for _ in range(how.passes):
        for at, value, label in rows:
            w = weights(at)
            g = (sigmoid(w @ value) - label) * value
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / how.alpha * w
            n[at] += g * g
    w = weights(slice(None))
    sums = [np.array([w[at] @ value for at, value, y in rows if y == label]) for label in (0, 1)]
    if how.between and len(sums[0]) and len(sums[1]):
        low, high = np.quantile(sums[0], 0.999), np.quantile(sums[1], 0.02)
        w[0] += np.log(how.between / (1 - how.between)) - (2 * low + high) / 3
    used = np.flatnonzero(w)
    return known[used], w[used]


def sample(labelled: DataFrame, rows: int) -> DataFrame:
    """(order, label, text) of the ``rows`` rows whose ids have the smallest hashes, the same in every run."""
    keyed = labelled.select(F.xxhash64(F.col("doc_id").cast("string")).alias("order"), F.col("label").cast("int").alias("label"), "text")
    last = keyed.select("order").orderBy("order").limit(rows).agg(F.max("order")).first()[0]
    return keyed.where(F.col("order") <= F.lit(last))


def fit(rows: DataFrame, extract: Callable[[list[bytes]], Features], how: Training) -> Model:
    """The model learnt from ``rows`` as ``sample`` returns them; empty without rows."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, texts in slices(b["text"]):
                owner, at, value = extract(texts)
                cut = np.searchsorted(owner, np.arange(len(texts) + 1))
                rows = []
                for lo, hi in zip(cut[:-1], cut[1:]):
                    unique, inverse = np.unique(at[lo:hi], return_inverse=True)
                    rows.append((unique.astype("<u8").tobytes(), np.bincount(inverse, value[lo:hi], len(unique)).astype("<f4").tobytes()))
                yield pa.RecordBatch.from_pydict(
                    {"order": b["order"][start : start + len(texts)], "label": b["label"][start : start + len(texts)], "at": [r[0] for r in rows], "value": [r[1] for r in rows]}
                )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((r["order"], r["label"], r["at"], r["value"]) for b in batches for r in b.to_pylist())
        examples = [(np.frombuffer(at, "<u8"), np.frombuffer(value, "<f4"), label) for _, label, at, value in found]
        del found
        at, w = train(examples, how)
        yield pa.RecordBatch.from_pydict({"at": [at.astype("<u8").tobytes()], "weights": [w.astype("<f8").tobytes()]})

    features = rows.mapInArrow(examples, "order long, label int, at binary, value binary")
    # One task sees the whole sample, whose size is bounded by Training.rows.
    found = features.repartition(1).mapInArrow(learn, "at binary, weights binary").first()
    return (np.frombuffer(found["at"], "<u8"), np.frombuffer(found["weights"])) if found else (np.empty(0, np.uint64), np.empty(0))


def training_rows(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label) of labelled documents outside the held-out third.

    A document labelled more than once counts with its largest label.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    return documents.where(~held_out("doc_id")).select("doc_id", "text").join(known, "doc_id")


def held_out(doc_id: str):
    """True for the third of documents whose labels are kept for measuring; False for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_texts(documents: DataFrame, score: Callable[[list[bytes]], np.ndarray], threshold: float, carry: tuple[str, ...]) -> DataFrame:
    """(doc_id, held_out, score, predicted, row) of every row, ``score`` giving 0 to 1 for each text.

    ``row`` is a struct of the columns named in ``carry``, left out if there are none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = [score(texts) for _, texts in slices(b["text"], SLICE)]
            b = b if "text" in carry else b.drop_columns(["text"])
            yield b.append_column("score", pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64()))

    # The text itself isn't sent twice.
    others = F.struct(F.lit(0).alias("_"), *(c for c in carry if c != "text")).alias("others")
    texts = documents.select("doc_id", others, F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(run, T.StructType([f for f in texts.schema if f.name != "text" or "text" in carry]).add("score", "double"))
    row = [F.struct(*((F.col("text") if c == "text" else F.col(f"others.`{c}`")).alias(c) for c in carry)).alias("row")] if carry else []
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted, *row)
