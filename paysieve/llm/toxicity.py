"""Toxicity score of documents that sees through disguised spellings.

Abuse is often written as ``1d10t``, ``i.d.i.o.t``, ``i d i o t`` or
``idiooot``.  Words that look like that are treated as a noisy copy of plain
words: each character opens the letters that it may stand for (or none, or a
word break), and the Viterbi path under a character language model of the whole
corpus is the restored text.  A logistic regression on plain and restored words
gives the score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.linear import SLICE, Features, Model, Training, fit, sample, score_texts, sigmoid, training_rows
from paysieve.llm.text_hash import mix, slices, split_words

TRAINING = Training(rows=12000, passes=5, least=8, alpha=1.0, l1=8.0, l2=0.0, between=0.7)

#: Letters that a character may stand for in a disguised word.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou", "#": "aeiou",
}
#: Characters that may be put between the letters of a word.
FILLERS = ".-_*~,/'|"
#: Log-probabilities of the channel: another character for a letter, a filler, a letter written again.
SWAPPED, FILLED, REPEATED = -1.0, -0.5, -2.5
#: Letters before a letter that the language model looks at.
CONTEXT = 3
#: The model's alphabet: 0 is no letter, 1 to 26 are a to z with or without accents, 27 is any other letter.
ALPHABET, OTHER = 28, 27


def _letter_code(c: str) -> int:
    base = unicodedata.normalize("NFKD", c.lower())[0]
    return 0 if not c.isalpha() else ord(base) - 96 if "a" <= base <= "z" else OTHER


_CODES = bytes(_letter_code(chr(point)) for point in range(65536))

_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in STANDS_FOR if ord(c) < 128]] = True
_FILLER = np.zeros(256, bool)
_FILLER[[ord(c) for c in FILLERS]] = True


class CharacterModel:
    """Letter probabilities after the three before it, backing off to fewer; ``runs`` as ``runs_of`` counts them."""

    def __init__(self, runs: np.ndarray):
        seen, p = runs.reshape([ALPHABET] * (CONTEXT + 1)).astype(float), np.float64(1e-3)
        for size in range(CONTEXT + 1):
            tail = seen.sum(axis=tuple(range(CONTEXT - size)))
            p = (tail + 2 * p) / (tail.sum(axis=-1, keepdims=True) + 2)
        # Other letters share one count; an alphabet has about thirty.
        p[..., OTHER] /= 30
        self.table = memoryview(np.log(p).ravel())

    def log(self, context: int, code: int) -> float:
        return self.table[context * ALPHABET + code]


def runs_of(texts: list[str]) -> np.ndarray:
    """How often each run of four letter codes ends at a letter or word end of ``texts``.

    The run's codes are the digits of its place.  Code 0 fills up before a word
    and stands after it, so each letter of a text is the last of exactly one run.
    """
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), "<u4")
    code = np.frombuffer(_CODES, np.uint8)[np.minimum(points, len(_CODES) - 1)].astype(np.int32)
    letter = code > 0
    run, inside = code.copy(), np.ones(len(code), bool)
    for back in range(1, CONTEXT + 1):
        inside[back:] &= letter[:-back]
        run[back:] += code[:-back] * inside[back:] * np.int32(ALPHABET**back)
    counted = letter.copy()
    counted[1:] |= letter[:-1]
    return np.bincount(run[counted], minlength=ALPHABET ** (CONTEXT + 1))


def restore(word: str, model: CharacterModel) -> str:
    """The most probable plain spelling of a disguised word, or of letters with spaces between them."""
    # Each path ends in (context, last letter) and has its score and its text as a chain of letters.
    paths: dict[tuple[int, str], tuple[float, tuple | None]] = {(0, ""): (0.0, None)}
    for c in word.lower():
        after: dict[tuple[int, str], tuple[float, tuple | None]] = {}

        def step(key, score, text):
            if key not in after or score > after[key][0]:
                after[key] = (score, text)

        letters = [(x, SWAPPED) for x in STANDS_FOR.get(c, "")] + ([(c, 0.0)] if c.isalpha() else [])
        letters = [(x, _CODES[ord(x)] if ord(x) < len(_CODES) else OTHER, cost) for x, cost in letters]
        for (context, last), (score, text) in paths.items():
            for letter, code, cost in letters:
                if letter == last:
                    step((context, last), score + REPEATED, text)
                following = (context * ALPHABET + code) % ALPHABET**CONTEXT
                step((following, letter), score + cost + model.log(context, code), (text, letter))
            if c in FILLERS or not letters:
                step((context, last), score + (0.0 if c == " " else FILLED), text)
                if context:
                    step((0, ""), score + model.log(context, 0), (text, " "))
        # Only the best path to each ending can win, and there are no more endings than contexts, however long the word.
        paths = after
    text = max(((score + (model.log(context, 0) if context else 0.0), text) for (context, _), (score, text) in paths.items()), key=lambda x: x[0])[1]
    found = []
    while text:
        text, letter = text
        found.append(letter)
    return "".join(reversed(found)).strip()


def disguised(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Text numbers, places in the list, and the list of distinct words that may be disguised.

    These mix letters with other signs, have a letter twice in a row or stand letter by letter.
    """
    w = split_words(texts, True)
    b = w.buffer
    letter = _LETTER[b]
    odd = np.zeros(len(b), bool)
    odd[:-1] = _SIGN[b[:-1]] & letter[1:]
    odd[1:] |= _DIGIT[b[1:]] & letter[:-1]
    odd[1:] |= letter[1:] & (_FILLER[b[:-1]] | (b[1:] == b[:-1]) & (b[1:] < 128))
    seen = np.concatenate([[0], np.cumsum(odd)])
    owner = w.text_of_word()
    at = np.flatnonzero(seen[w.end] > seen[w.start])
    _, first, place = np.unique(w.hash[at], return_index=True, return_inverse=True)
    words = [b[w.start[i] : w.end[i]].tobytes().decode("utf-8", "replace") for i in at[first]]
    texts_of, places = [owner[at]], [place]
    single = np.concatenate([[False], (w.end - w.start == 1) & (letter[w.start] | _SIGN[b[w.start]]), [False]])
    edge = np.flatnonzero(np.diff(single))
    for lo, hi in zip(edge[::2], edge[1::2]):
        if hi - lo >= 4:
            for text in range(owner[lo], owner[hi - 1] + 1):
                own = b[w.start[lo:hi][owner[lo:hi] == text]]
                if len(own) >= 4 and len(np.unique(own)) > 1:
                    texts_of.append(np.array([text]))
                    places.append(np.array([len(words)]))
                    words.append(" ".join(own.tobytes().decode()))
    return np.concatenate(texts_of), np.concatenate(places), words


def features(texts: list[bytes], read: Callable[[str], str]) -> Features:
    """Plain and restored words and their beginnings; a word counts once in a text."""
    text, place, words = disguised(texts)
    # Words that are what they seem add nothing to the plain ones.
    restored = split_words([b"" if (found := read(word)) == word else found.encode() for word in words], True, _BREAK)
    text, place = np.divmod(np.unique(text * (len(words) + 1) + place), len(words) + 1)
    times = np.diff(restored.first)[place]
    # Every text gets the words of its readings.
    each = np.arange(times.sum()) + np.repeat(restored.first[place] - np.cumsum(times) + times, times)
    plain = split_words(texts, True, _BREAK)
    owner, word = [np.arange(len(texts))], [np.zeros(len(texts), np.uint64)]
    for w, of, used in ((plain, plain.text_of_word(), slice(None)), (restored, np.repeat(text, times), each)):
        for kind, value in enumerate((w.hash, w.prefix(4), w.prefix(5), w.prefix(6))):
            owner.append(of)
            word.append(mix(value[used], 31 + kind))
    return np.concatenate(owner), np.concatenate(word), np.ones(sum(map(len, owner)))


def reader(runs: np.ndarray) -> Callable[[str], str]:
    """``restore`` with a memory; the model is made at the first word, so that only ``runs`` is sent to tasks."""
    known = None

    def read(word: str) -> str:
        nonlocal known
        if known is None:
            model = CharacterModel(runs)
            known = lru_cache(maxsize=50_000)(lambda word: restore(word, model))
        return known(word)

    return read


def training_features(texts: list[bytes], read: Callable[[str], str]) -> Features:
    """``features`` without repetitions, ordered by text."""
    owner, word, _ = features(texts, read)
    order = np.lexsort((word, owner))
    owner, word = owner[order], word[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])
    return owner[new], word[new], np.ones(int(new.sum()))


def scores(texts: list[bytes], model: Model, read: Callable[[str], str]) -> np.ndarray:
    """The trained model's score of each text; a text without words has that of the constant term alone."""
    at, w = model
    if not len(at):
        return np.full(len(texts), 0.5)
    owner, word, _ = features(texts, read)
    # Most words aren't in the model; their low bits show that for nearly all of them.
    low = np.zeros(1 << 18, bool)
    low[at & np.uint64(len(low) - 1)] = True
    maybe = np.flatnonzero(low[word & np.uint64(len(low) - 1)])
    place = np.minimum(np.searchsorted(at, word[maybe]), len(at) - 1)
    telling = at[place] == word[maybe]
    pairs = np.unique(owner[maybe][telling] * len(at) + place[telling])
    return sigmoid(np.bincount(pairs // len(at), w[pairs % len(at)], len(texts)))


def character_runs(documents: DataFrame) -> np.ndarray:
    """``runs_of`` all texts of ``documents``; the alphabet bounds the result to 28**4 counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALPHABET ** (CONTEXT + 1), np.int64)
        for b in batches:
            for _, texts in slices(b["text"], SLICE):
                total += runs_of([t.decode("utf-8", "replace") for t in texts])
        run = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(run, pa.int32()), pa.array(total[run], pa.int64())], ["run", "n"])

    texts = documents.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(count, "run int, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    runs = np.zeros(ALPHABET ** (CONTEXT + 1), np.int64)
    runs[counts["run"].to_numpy()] = counts["n"].to_numpy()
    return runs


def toxicity_scores(documents: DataFrame, labels: DataFrame, carry: tuple[str, ...] = (), training: Training = TRAINING) -> DataFrame:
    """Score every text of ``documents`` for toxicity as ``labels.toxic`` marks it.

    Returns one row for each input row: doc_id, held_out (its label was not
    used), score (0 to 1, higher is more toxic) and predicted (1 from 0.7).
    NULL and empty texts get the score of a text without telling words.
    Without usable labels every text scores 0.5.  Columns named in ``carry`` are
    returned in a struct column, row.
    """
    rows = sample(training_rows(documents, labels, "toxic"), training.rows)
    read = reader(character_runs(documents))
    model = fit(rows, lambda texts: training_features(texts, read), training)
    return score_texts(documents, lambda texts: scores(texts, model, read), 0.7, carry)
