"""Token ids of whole batches, encoding each different word once.

The tokenizer splits texts at white space and between letters, digits and
signs before it looks for merges, so the ids of a text are those of its words
in order.  Each Python worker remembers the words it has seen.
"""

from __future__ import annotations

import os

import numpy as np

from barmart.llm.textbytes import LOWER, WHITESPACE, Texts, Words

_REMEMBERED = 1_500_000
_KIND = np.full(256, 3, dtype=np.uint8)  # 0 letter, 1 digit, 2 part of a longer character, 3 sign
_KIND[ord("A") : ord("Z") + 1] = _KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("0") : ord("9") + 1] = 1
_KIND[0x80:] = 2


class WordEncoder:
    """Encodes with a tokenizer that lower-cases, drops white space and splits words as above."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.size, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(size.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.size = np.insert(self.keys, at, keys), np.insert(self.begin, at, begin), np.insert(self.size, at, size)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each document."""
        words = _split(texts)
        hashes = words.hashes()
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > _REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.keys, keys)[inverse]
        size = self.size[at]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.begin[at] - (ends - size), size) + np.arange(total)]
        return ids, np.diff(np.concatenate([[0], ends])[words.first])


def _split(texts: Texts) -> Words:
    """Words cut where plain letters, digits and signs meet, in lower case.

    Words with an apostrophe (contractions) or ``<`` (special tokens) stay as they are.
    """
    words = Words(texts, WHITESPACE)
    data = texts.data
    marks = np.concatenate([[0], np.cumsum((data == ord("'")) | (data == ord("<")))])
    whole = marks[words.ends] > marks[words.starts]
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[words.starts[~whole]] += 1
    edge[words.ends[~whole]] -= 1
    free = np.cumsum(edge[:-1], dtype=np.int8) > 0
    words.data = np.where(free, LOWER[data], data)
    kind = _KIND[data]
    cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] != 2) & (kind[:-1] != 2) & free[1:] & free[:-1]) + 1
    # The start of a word is no cut, even where it follows another document's last word.
    cut = cut[~np.isin(cut, words.starts, assume_unique=True)]
    words.starts, words.ends = np.sort(np.concatenate([words.starts, cut])), np.sort(np.concatenate([words.ends, cut]))
    words.first = np.searchsorted(words.starts, texts.offsets)
    words.counts = np.diff(words.first)
    return words


_encoders: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This process's encoder for a tokenizer definition (JSON)."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]
