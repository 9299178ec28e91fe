"""Words of many texts at once, as numpy arrays over one Arrow buffer.

An Arrow string column keeps its texts end to end in a single byte buffer, so
splitting and hashing words needs no Python loop over texts or words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text whose words are hashed together.
BLOCK = 1 << 18

#: Texts handed to one numpy pass by :func:`slices`, in bytes.
SLICE = 2 << 20

#: The C library keeps freed memory below blocks in use until it is asked; only glibc can be.
_trim = getattr(ctypes.pythonapi, "malloc_trim", None)

_BASE, _WORD_BASE, _WORD_BASE_2 = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64) | np.uint64(1)

_byte = np.arange(256)
#: Bytes of words that white space separates (space, and tab to carriage return).
NOT_SPACE = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))
#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
LETTER_OR_DIGIT = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: ASCII letters.
LETTER = ((_byte | 0x20) >= 0x61) & ((_byte | 0x20) <= 0x7A)
_LOWER = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 0x20, _byte).astype(np.uint8)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse, modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 2**64)):
        p = np.full(n + 1, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_powers`, for at least ``n``, so that few lengths are kept."""
    return _powers(base, max(1 << 16, 1 << int(n).bit_length()))


@dataclass
class Words:
    """Word ``i`` is ``data[start[i]:end[i]]``; text ``t`` has the words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.hash)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its texts; nulls are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], width, len(texts) + 1, texts.offset * np.dtype(width).itemsize).astype(np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; ranges are in order and do not overlap."""
    out, i = np.zeros(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        lo = start[i]
        part = data[lo : end[j - 1]]
        up, down = powers(_BASE, len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=total[1:])
        out[i:j] = mixed((total[end[i:j] - lo] - total[start[i:j] - lo]) * down[start[i:j] - lo])
        i = j
    return out


def split_words(texts: pa.Array, in_word: np.ndarray = NOT_SPACE, lower: bool = False, cut: bytes = b"") -> Words:
    """The words of every text: longest runs of bytes for which ``in_word`` holds.

    With ``lower``, A-Z count as a-z.  A word also ends between an ASCII letter
    and a byte of ``cut``.  Equal words have equal 64-bit hashes.
    """
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    begin, stop = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    touching = bounds[inside[bounds] & inside[bounds + 1]]  # a word ends where the next text's first word begins
    begin[touching] = stop[touching] = True
    if cut:
        inner = np.flatnonzero(LETTER[data[:-1]] & np.isin(_byte, list(cut))[data[1:]]) + 1
        begin[inner] = stop[inner] = True
    start, end = np.flatnonzero(begin), np.flatnonzero(stop)
    return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, bounds))


def window_hashes(words: np.ndarray, n: int, second: bool = False) -> np.ndarray:
    """A hash for each run of ``n`` consecutive word hashes, texts not regarded; ``second`` gives an independent one."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    up, down = powers(_WORD_BASE_2 if second else _WORD_BASE, len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum((mixed(words) if second else words) * up[: len(words)], out=total[1:])
    return mixed((total[n:] - total[:-n]) * down[: len(words) - n + 1])


def shingles(words: Words, n: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of each run of ``n`` words within a text.

    Unless told otherwise, a text of fewer words, but not none, has its whole
    word sequence as its one shingle; it equals runs of as many words.
    """
    count = np.diff(words.first)
    text = words.text_of()
    at = np.flatnonzero(np.arange(len(words)) + n <= words.first[1:][text])
    hashes = window_hashes(words.hash, n)[at] + np.uint64(n)
    short = np.flatnonzero((count > 0) & (count < n)) if whole_if_short else []
    if len(short):
        first = words.first[:-1][short]
        own = np.array([window_hashes(words.hash[a : a + k], k)[0] for a, k in zip(first, count[short])]) + count[short].astype(np.uint64)
        hashes, at = np.concatenate([hashes, own]), np.concatenate([at, first])
        order = np.argsort(at, kind="stable")
        hashes, at = hashes[order], at[order]
    return hashes, text[at], at - words.first[:-1][text[at]]


def release_freed() -> None:
    """Give freed memory back to the system, as idle workers share the executor's memory with busy ones."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of at most :data:`SLICE` bytes of ``column``, or of one row."""
    for batch in batches:
        bounds = text_bytes(batch.column(column))[1]
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + SLICE, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi
        del batch
        release_freed()
