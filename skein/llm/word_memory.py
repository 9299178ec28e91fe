"""Ids of words that a Python worker has met, so that each is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from skein.llm.words import Words

#: Words remembered before a worker forgets those that it met once.
REMEMBERED = 1_500_000


def ragged(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start[i]:start[i] + size[i]]`` end to end."""
    ends = np.cumsum(size)
    return flat[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class WordMemory:
    """``encode`` turns new words into a list of ids and a number for each; all ids end to end with the lists' sizes serve too."""

    def __init__(self, encode: Callable[[list[str]], tuple[list[list[int]] | tuple[np.ndarray, np.ndarray], Sequence[float]]], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self.forget()

    def forget(self) -> None:
        self.word, self.start, self.size, self.value, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int32)
        self.again = np.zeros(0, bool)

    def forget_rare(self) -> None:
        """Keep the words that were met again, unless they are most of them; each has to be met once more to stay the next time."""
        kept = self.again
        if 2 * kept.sum() > self.remembered:
            return self.forget()
        self.ids = ragged(self.ids, self.start[kept], self.size[kept])
        self.word, self.size, self.value = self.word[kept], self.size[kept], self.value[kept]
        self.start, self.again = np.cumsum(self.size) - self.size, np.zeros(len(self.word), bool)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words' ids end to end, and for each word the number of its ids and its value."""
        distinct, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.word) > self.remembered:
            self.forget_rare()
        place = np.searchsorted(self.word, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.word)
        new[inside] = self.word[place[inside]] != distinct[inside]
        self.again[place[~new]] = True
        if new.any():
            data, own = words.data.tobytes(), first[new]
            ids, values = self.encode([data[s:e].decode() for s, e in zip(words.start[own].tolist(), words.end[own].tolist())])
            if isinstance(ids, tuple):
                ids, size = ids
            else:
                size = np.array([len(x) for x in ids], np.int64)
                ids = np.fromiter((i for x in ids for i in x), np.int32, size.sum())
            start = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, ids])
            added = ((self.word, distinct[new]), (self.start, start), (self.size, size), (self.value, values), (self.again, False))
            self.word, self.start, self.size, self.value, self.again = (np.insert(old, place[new], x) for old, x in added)
            place = np.searchsorted(self.word, distinct)
        at = place[back]
        return ragged(self.ids, self.start[at], self.size[at]), self.size[at], self.value[at]
