"""Token ids of a vocabulary of lower-case words with marked ends, several times as fast as its own library.

The file is a JSON vocabulary of the ``tokenizers`` library: white space is
dropped, words are lower-cased and byte pairs are merged inside words, whose
last byte carries an end mark.  After lower-casing no capital A is left, so it
can serve as the end mark in a byte-pair encoder that needs no rules besides.
Texts with letters beyond Latin, rare white space or added tokens go through
the library itself, so every text gets exactly the library's ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

END = "A"
#: Characters whose case, class and normal form need no Unicode tables.
PLAIN = re.compile(r"[^\n\r\t -~À-įı-ſ]")
_LETTERS = "a-zß-öø-ſ"
#: Words of a lower-cased plain text: letters, single digits, English endings, other signs.
WORD = re.compile(rf"[{_LETTERS}]+|\d|'(?:[stmd]|re|ve|ll)|[^\s{_LETTERS}\d]+")
#: A word of so many characters is left to the library, whose time grows in proportion to it.
LONG = 10_000


def _byte_of_letter() -> dict[str, int]:
    """Vocabularies of this kind show each byte as a printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokens:
    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        vocabulary, byte = told["model"]["vocab"], _byte_of_letter()
        self.added = re.compile("|".join(re.escape(t["content"]) for t in told["added_tokens"]) or r"(?!)")

        def name(token: str) -> bytes:
            return bytes(byte[c] for c in token.removesuffix("</w>")) + (END.encode() if token.endswith("</w>") else b"")

        # Single bytes come first, then bytes with the end mark, then merges in their order.
        ids = {bytes([b]): vocabulary[letter] for letter, b in byte.items()}
        ids |= {bytes([b]) + END.encode(): vocabulary[letter + "</w>"] for letter, b in byte.items() if b != ord(END)}
        for pair in told["model"]["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ids.setdefault(name(left) + name(right), vocabulary[left + right])
        self.ids = np.array(list(ids.values()), "<u4")
        ranks = {token: rank for rank, token in enumerate(ids)}
        self.pairs = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` without tokens for its start and end."""
        if PLAIN.search(text) or self.added.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        words = WORD.findall(text.lower())
        if max(map(len, words), default=0) > LONG:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.ids[self.pairs.encode_ordinary(END.join(words) + END)] if words else self.ids[:0]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
