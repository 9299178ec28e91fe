"""Remove long word passages that an earlier document already has.

Repeats are found by recompression.  In each round a hash of its name puts
every symbol in a left or a right class, and each left symbol followed by a
right one becomes a new symbol named after the pair.  Names depend on content
alone, so equal passages get the same inner symbols in every document with no
shared dictionary; at most one symbol at either edge differs per round.  Runs
of one symbol never pair and keep their name however a passage cuts them.

After the rounds, each place where two symbols meet is named after both.  A
passage can only be repeated if all such names in its middle occur in another
document, which leaves few passages to compare word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import mixed, split_words, window_hashes

#: Bytes of text that are handled together; rows are dealt to blocks by a hash of id and text, so that no id fills a block.
BLOCK_BYTES = 4 << 20

#: Blocks whose names meet in one group.
BLOCKS_PER_BUCKET = 8

_NO_ID = 2**63 - 1
_REPLY = "block long, bucket long, step int, found binary"


def rounds_for(window: int) -> int:
    """As many pairing rounds as leave some consistent symbols inside every window."""
    return max(0, ((window + 2) // 3).bit_length() - 1)


def meeting_names(words: np.ndarray, last: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the places where two symbols meet, and the word that follows each; ``last`` marks final words of texts."""
    symbol, at = words, np.arange(len(words))
    for r in range(rounds):
        left = (mixed(symbol + np.uint64(2 * r + 1)) >> np.uint64(63)).astype(bool)
        pair = np.flatnonzero(left[:-1] & ~left[1:] & ~last[:-1])
        named = symbol.copy()
        named[pair] = mixed(symbol[pair] * np.uint64(3) + mixed(symbol[pair + 1]))
        last = last.copy()
        last[pair] = last[pair + 1]
        keep = np.ones(len(symbol), bool)
        keep[pair + 1] = False
        symbol, at, last = named[keep], at[keep], last[keep]
    inner = np.flatnonzero(~last[:-1])
    return mixed(symbol[inner] * np.uint64(5) + mixed(symbol[inner + 1])), at[inner + 1]


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, all first bytes first, so that equal ones compress."""
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.reshape(-1).view(np.uint64)


class _Block:
    """The documents of one block in id order, with everything that every step derives again."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        self.table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        self.window, self.buckets = window, buckets
        self.words = split_words(self.table.column("text"))
        self.keys = self.table.column("key").to_numpy()
        self.last = np.zeros(len(self.words), bool)
        ends = self.words.first[1:][np.diff(self.words.first) > 0] - 1
        self.last[ends] = True
        if len(self.words):
            names, self.next_word = meeting_names(self.words.hash, self.last, rounds_for(window))
        else:
            names, self.next_word = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.names, self.name_of = np.unique(names, return_inverse=True)
        key = self.keys[self.words.text_of()[self.next_word]] if len(names) else np.zeros(0, np.int64)
        low, high = np.full(len(self.names), _NO_ID), np.full(len(self.names), -_NO_ID)
        np.minimum.at(low, self.name_of, key)
        np.maximum.at(high, self.name_of, key)
        self.repeated_here = low < high

    def parts(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """Bucket and range of sorted hashes, for each bucket that has any: the top 32 bits tell the bucket."""
        bucket = (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        start = np.flatnonzero(np.diff(bucket, prepend=np.uint64(2**64 - 1)))
        return list(zip(bucket[start].tolist(), start.tolist(), [*start[1:].tolist(), len(hashes)]))

    def found(self, replies: pa.Table, step: int, hashes: np.ndarray) -> np.ndarray:
        """Which of the sorted hashes the other blocks' answers mark."""
        marks = {r["bucket"]: r["found"] for r in replies.to_pylist() if r["step"] == step}
        out = np.zeros(len(hashes), bool)
        for b, lo, hi in self.parts(hashes):
            if b in marks:
                out[lo:hi] = np.unpackbits(np.frombuffer(marks[b], np.uint8), count=hi - lo)
        return out

    def candidates(self, replies: pa.Table) -> None:
        """Windows whose middle holds only names that another document has too."""
        n, w, edge = len(self.words), self.window, 2 ** rounds_for(self.window) - 1
        text = self.words.text_of()
        fits = np.arange(n) + w <= self.words.first[1:][text]
        known = self.repeated_here | self.found(replies, 1, self.names)
        alone = self.next_word[~known[self.name_of]]
        change = np.zeros(n + 2, np.int64)
        np.add.at(change, np.clip(alone - w + edge + 1, 0, n), 1)
        np.add.at(change, np.clip(alone - edge, 0, n), -1)
        at = np.flatnonzero(fits & (np.cumsum(change)[:n] <= 0))
        one, two = (window_hashes(self.words.hash, w, second=x)[at] if len(at) else np.zeros(0, np.uint64) for x in (False, True))
        order = np.lexsort((two, one))
        at, one, two = at[order], one[order], two[order]
        new = np.ones(len(at), bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        first = np.flatnonzero(new)
        self.at, self.of = at, np.cumsum(new) - 1
        self.one, self.two = one[first], two[first]
        self.earliest = np.minimum.reduceat(self.keys[text[at]], first) if len(first) else np.zeros(0, np.int64)

    def removed(self, replies: pa.Table) -> np.ndarray:
        """Marks the words that some repeated window covers."""
        n = len(self.words)
        elsewhere = self.found(replies, 2, self.one)
        key = self.keys[self.words.text_of()[self.at]]
        start = self.at[elsewhere[self.of] | (self.earliest[self.of] < key)]
        change = np.zeros(n + 1, np.int64)
        change[start] += 1
        np.add.at(change, start + self.window, -1)
        return np.cumsum(change)[:n] > 0


def _number(key: tuple) -> int:
    return key[0].as_py()


def _names_seen_twice(key: tuple, table: pa.Table) -> pa.Table:
    """For each block of a bucket, a bit for each of its names: does another block have it?"""
    parts = [_unpack(x.as_py(), 6) for x in table.column("names")]
    _, back, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    return _replies(key, table, 1, count[back] > 1, [len(p) for p in parts])


def _windows_seen_earlier(key: tuple, table: pa.Table) -> pa.Table:
    """For each block of a bucket, a bit for each of its windows: does a smaller document elsewhere have it?"""
    one, two, first = (np.concatenate([_unpack(x.as_py(), n) for x in table.column(c)]) for c, n in (("one", 8), ("two", 5), ("first", 8)))
    first = first.view(np.int64)
    order = np.lexsort((two, one))
    new = np.ones(len(order), bool)
    a, b = one[order], two[order]
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    lowest = np.minimum.reduceat(first[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    found = np.zeros(len(order), bool)
    found[order] = lowest < first[order]
    return _replies(key, table, 2, found, [len(x.as_py()) // 8 for x in table.column("one")])


def _replies(key: tuple, table: pa.Table, step: int, found: np.ndarray, sizes: list[int]) -> pa.Table:
    ends = np.cumsum(sizes)
    bits = [np.packbits(found[e - n : e]).tobytes() for e, n in zip(ends, sizes)]
    n = len(bits)
    return pa.table({"block": table.column("block"), "bucket": pa.array([_number(key)] * n, pa.int64()), "step": pa.array([step] * n, pa.int32()), "found": pa.array(bits, pa.binary())})


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Drop each word that lies in a ``window``-word passage which a document of smaller id also has.

    Returns for every row the id, ``n_words``, ``n_removed`` and ``kept_text``
    (the words left, joined by one space).  Words are runs of characters other
    than ASCII white space, compared as they are.  Passages are judged on the
    input, not on what is left.  A null text has no words.  Rows that share an
    id count as one document; a null id comes after all others.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(32, total // BLOCK_BYTES)
    buckets = max(32, blocks // BLOCKS_PER_BUCKET)
    rows = rows.select("id", "text", F.coalesce("id", F.lit(_NO_ID)).alias("key"), F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"))

    def name_blocks(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table, window, buckets)
        parts = block.parts(block.names)
        return pa.table({"block": pa.array([_number(key)] * len(parts), pa.int64()), "bucket": pa.array([b for b, _, _ in parts], pa.int64()), "names": pa.array([_pack(block.names[lo:hi], 6) for _, lo, hi in parts], pa.binary())})

    def window_blocks(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, window, buckets)
        block.candidates(replies)
        parts = block.parts(block.one)
        columns = {c: pa.array([_pack(v[lo:hi], n) for _, lo, hi in parts], pa.binary()) for c, v, n in (("one", block.one, 8), ("two", block.two, 5), ("first", block.earliest, 8))}
        return pa.table({"block": pa.array([_number(key)] * len(parts), pa.int64()), "bucket": pa.array([b for b, _, _ in parts], pa.int64()), **columns})

    def kept_texts(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, window, buckets)
        block.candidates(replies)
        gone, first = block.removed(replies), block.words.first
        kept = []
        for text, lo, hi in zip(block.table.column("text").to_pylist(), first[:-1], first[1:]):
            words = (text or "").encode().split()
            if gone[lo:hi].any():
                words = [w for w, x in zip(words, gone[lo:hi].tolist()) if not x]
            kept.append(b" ".join(words).decode())
        total_gone = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({id_column: block.table.column("id"), "n_words": pa.array(np.diff(first), pa.int64()), "n_removed": pa.array(total_gone[first[1:]] - total_gone[first[:-1]], pa.int64()), "kept_text": pa.array(kept, pa.string())})

    grouped = rows.groupBy("block")
    names = grouped.applyInArrow(name_blocks, "block long, bucket long, names binary")
    shared = names.groupBy("bucket").applyInArrow(_names_seen_twice, _REPLY)
    windows = grouped.cogroup(shared.groupBy("block")).applyInArrow(window_blocks, "block long, bucket long, one binary, two binary, first binary")
    earlier = windows.groupBy("bucket").applyInArrow(_windows_seen_earlier, _REPLY)
    answers = shared.unionByName(earlier)
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(kept_texts, f"`{id_column}` long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of every document once 50-word passages of earlier documents are gone, as counts and a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
