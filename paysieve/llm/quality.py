"""Quality score of documents from hashed n-grams of words and of their written forms.

Words themselves say little about new text, so each word also counts by its
form: the kinds of its outer characters, its length and whether it repeats
one of the words before it.  Runs of one to three forms show tables, shouting,
stray symbols and loops.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from paysieve.llm.linear import Features, Model, Training, fit, sample, score_texts, sigmoid, training_rows
from paysieve.llm.text_hash import Words, mix, split_words

TRAINING = Training(alpha=0.5, l1=0.005, l2=0.02, passes=5)
#: Features are numbered modulo two to this power.
BITS = 18
#: A text is the mean of its features, times this.
SCALE = 12.0

_KIND = np.arange(256, dtype=np.uint64)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 48, 65, 97, 97


def _forms(w: Words) -> np.ndarray:
    last = _KIND[w.buffer[w.end - 1]]
    before = _KIND[w.buffer[np.maximum(w.end - 2, w.start)]]
    length = np.log2(w.end - w.start + 1).astype(np.uint64)
    form = _KIND[w.buffer[w.start]] | last << np.uint64(8) | before << np.uint64(16) | length << np.uint64(24)
    for back in (1, 2, 3):
        same = np.zeros(len(form), np.uint64)
        same[back:] = w.hash[back:] == w.hash[:-back]
        form |= same << np.uint64(32 + back)
    return mix(form, 7)


def _grams(w: Words) -> list[np.ndarray]:
    """Feature numbers for each word: word, word pair, and runs of one to three forms that end there."""
    form = _forms(w)
    runs = [w.hash, w.hash.copy(), form, form.copy(), form.copy()]
    owner = w.text_of_word()
    for run, source, back in ((1, w.hash, 1), (3, form, 1), (4, form, 1), (4, form, 2)):
        inside = np.flatnonzero(owner[back:] == owner[:-back]) + back
        runs[run][inside] += mix(source[inside - back], back)
    return [(mix(r, 20 + k) >> np.uint64(64 - BITS)).astype(np.int64) for k, r in enumerate(runs)]


def features(texts: list[bytes]) -> Features:
    w = split_words(texts)
    grams = np.stack([np.zeros(len(w.hash), np.int64), *_grams(w)], axis=1)
    size = np.diff(w.first)
    share = np.repeat(SCALE / np.maximum(size, 1) / 5, size)
    value = np.repeat(share[:, None], grams.shape[1], axis=1)
    value[:, 0] *= 5 / SCALE
    return np.repeat(w.text_of_word(), grams.shape[1]), grams.ravel().astype(np.uint64), value.ravel()


def dense(model: Model) -> np.ndarray:
    weights = np.zeros(1 << BITS)
    weights[model[0].astype(np.int64)] = model[1]
    return weights


def scores(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The trained model's score of each text: a sparse dot product; texts without words get 0."""
    w = split_words(texts)
    total = np.zeros(len(w.hash))
    for gram in _grams(w):
        total += weights[gram]
    size = np.diff(w.first)
    mean = np.bincount(w.text_of_word(), total, len(texts)) / np.maximum(size, 1)
    return np.where(size > 0, sigmoid(weights[0] + mean * SCALE / 5), 0.0)


def quality_scores(documents: DataFrame, labels: DataFrame, carry: tuple[str, ...] = (), training: Training = TRAINING) -> DataFrame:
    """Score every text of ``documents`` as ``labels.quality`` marks it.

    Returns one row for each input row: doc_id, held_out (its label was not
    used), score (0 to 1, higher is better) and predicted (1 from 0.5).  NULL
    and wordless texts score 0.  Without usable labels every text with words
    scores 0.5.  Columns named in ``carry`` are
    returned in a struct column, row.
    """
    weights = dense(fit(sample(training_rows(documents, labels, "quality"), training.rows), features, training))
    return score_texts(documents, lambda t: scores(t, weights), 0.5, carry)
