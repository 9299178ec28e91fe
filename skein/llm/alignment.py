"""Align two tokenizers' tokens of the same texts.

Tokens of a byte-level BPE vocabulary (A) and of a SentencePiece model (B) are
linked where they share bytes, and a text is cut into groups wherever tokens of
both end.  How many documents link a pair of ids, over the whole corpus, tells
which id of B stands for an id of A.

The first pass gathers the pairs.  A minimal perfect hash numbers them, so that
their counts are plain vectors, which are summed in a tree.  The second pass
aligns the texts again and looks the counts up.  Both tokenizers cut texts where
a word ends, so each Python worker aligns a word once and remembers it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm import perfect_hash
from skein.llm.perfect_hash import PerfectHash
from skein.llm.scored import with_computed
from skein.llm.storage import stored
from skein.llm.word_memory import ragged
from skein.llm.words import LETTER, NOT_SPACE, Words, hash_ranges, slices, text_bytes

#: A pair of ids is one number: the id of A times this, plus the id of B.
B_IDS = 1 << 20
#: Ids of A whose pairs are numbered and counted together.
A_IDS = 256
#: Words that a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Pairs that a task counts before it hands them on.
COUNTED = 2_000_000
#: Vectors, or tasks' counts, that are summed in one step.
FAN_IN = 64
#: Pairs whose counts are broadcast at once, 16 bytes each; with more, the texts are read again for the next ones.
BROADCAST_PAIRS = 8_000_000

_SPACE, _LINE = 0x20, 0x0A
#: Punctuation that may begin a new token after a letter.
_MARKS = b".,;:!?"


def _after_white_space(data: np.ndarray) -> np.ndarray:
    """For each byte, if a white-space character, also one beyond ASCII, ends right before it."""
    out = np.ones(len(data), bool)
    out[1:] = ~NOT_SPACE[data[:-1]] | (data[:-1] >= 0x1C) & (data[:-1] <= 0x1F)
    # U+0085 and U+00A0; U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
    out[2:] |= (data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0))
    lead, inner, last = data[:-3], data[1:-2], data[2:-1]
    general = (lead == 0xE2) & (inner == 0x80) & ((last <= 0x8A) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF))
    out[3:] |= general | (lead == 0xE1) & (inner == 0x9A) & (last == 0x80) | (lead == 0xE2) & (inner == 0x81) & (last == 0x9F) | (lead == 0xE3) & (inner == 0x80) & (last == 0x80)
    return out


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 characters for themselves, those from U+0100 on for the others in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """The two definition files' contents: a byte-level BPE in the form of the ``tokenizers`` library and a SentencePiece BPE model."""

    a: str
    b: bytes


class Vocabulary:
    """The bytes that each id spells, end to end, and its number as text with a comma."""

    def __init__(self, spelled: list[bytes]):
        self.size, self.bytes = np.array([len(b) for b in spelled]), np.frombuffer(b"".join(spelled), np.uint8)
        self.start = np.cumsum(self.size) - self.size
        texts = [b"%d," % i for i in range(len(spelled))]
        self.digits, self.text = np.array([len(t) for t in texts]), np.frombuffer(b"".join(texts), np.uint8)
        self.text_start = np.cumsum(self.digits) - self.digits


class Aligner:
    """Aligns words and remembers what it found.  ``counts``, where given, rate the links."""

    def __init__(self, tokenizers: Tokenizers, counts: LinkCounts | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a, b = Tokenizer.from_str(tokenizers.a), SentencePieceProcessor(model_proto=tokenizers.b)
        a.encode_special_tokens = True
        self.encode_a = lambda words: [x.ids for x in a.encode_batch_fast(words, add_special_tokens=False)]
        # The model puts a space first; a line feed keeps it apart from the word, and both are taken off.
        self.encode_b = lambda words: [ids[2:] for ids in b.encode(["\n" + w for w in words], num_threads=1)]
        self.counts = counts
        values = _byte_values()
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self.a = Vocabulary([bytes(values[c] for c in a.id_to_token(i)) for i in range(a.get_vocab_size())])
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if b.is_byte(i) else b"" if b.is_control(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        inner = [(x, y) for p in pieces for x, y in zip(p, p[1:])]
        if any(y == "▁" != x or "\n" in (x, y) for x, y in inner):
            raise ValueError("pieces of this model go on past the end of a word")
        self.marks = bytes(m for m in _MARKS if not any(y == chr(m) and x.isascii() and x.isalpha() for x, y in inner))
        self.forget()

    def forget(self) -> None:
        """Start anew; word 0 stands for nothing."""
        self.hashes, self.numbers, self.groups = np.zeros(0, np.uint64), np.zeros(0, np.int64), [""]
        # Tokens of A, tokens of B, groups, links, links that count most, sum of counts, and if the tokens spell the word.
        self.values = np.array([[0, 0, 0, 0, 0, 0, 1]], np.int64)
        self.links, self.first = np.zeros(0, np.int64), np.zeros(2, np.int64)
        self.pairs, self.places, self.totals = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def full(self) -> bool:
        return len(self.hashes) > REMEMBERED or len(self.pairs) > COUNTED

    def words(self, texts: pa.Array) -> Words:
        """Every text with a space before it, cut before white space that ends a word and between a letter and a mark."""
        data, bounds = text_bytes(texts)
        data, bounds = np.insert(data, bounds[:-1], _SPACE), bounds + np.arange(len(bounds))
        begin = ((data == _SPACE) | (data == _LINE)) & ~_after_white_space(data)
        begin[1:] |= LETTER[data[:-1]] & np.isin(data[1:], list(self.marks))
        begin[bounds[:-1]] = True
        start = np.flatnonzero(begin)
        end = np.append(start[1:], len(data))[: len(start)]
        return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, bounds))

    def look_up(self, words: Words) -> np.ndarray:
        """The number of each word in this memory."""
        distinct, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
        new = _missing(self.hashes, distinct)
        if new.any():
            data, own = words.data.tobytes(), first[new]
            numbers = len(self.groups) + np.arange(len(own))
            self._align([data[s:e] for s, e in zip(words.start[own].tolist(), words.end[own].tolist())])
            place = np.searchsorted(self.hashes, distinct[new])
            self.hashes, self.numbers = np.insert(self.hashes, place, distinct[new]), np.insert(self.numbers, place, numbers)
        return self.numbers[np.searchsorted(self.hashes, distinct)][back]

    def _align(self, spelled: list[bytes]) -> None:
        """Add these words to the memory."""
        data, size = np.frombuffer(b"".join(spelled), np.uint8), np.array([len(w) for w in spelled])
        (a, n_a), (b, n_b) = (_flat(encode([w.decode() for w in spelled])) for encode in (self.encode_a, self.encode_b))
        right = np.ones(len(size), bool)
        for v, ids, n in ((self.a, a, n_a), (self.b, b, n_b)):
            right &= _sums(v.size[ids], n) == size
        for v, ids, n in ((self.a, a, n_a), (self.b, b, n_b)):
            ids = ids[np.repeat(right, n)]
            same = ragged(v.bytes, v.start[ids], v.size[ids]) == data[np.repeat(right, size)]
            right[right] = _sums(~same, size[right]) == 0
        a, b, n_a, n_b, size = a[np.repeat(right, n_a)], b[np.repeat(right, n_b)], n_a * right, n_b * right, size * right
        a_end, b_end, end = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b]), np.cumsum(size)
        # Every stretch between neighbouring cuts lies in one token of each, and is all that the two share.
        cuts = _distinct(np.concatenate([a_end, b_end]))
        at_a, at_b = np.searchsorted(a_end, cuts), np.searchsorted(b_end, cuts)
        links = a[at_a] * B_IDS + b[at_b]
        common = cuts[(a_end[at_a] == cuts) & (b_end[at_b] == cuts)]
        per_word = lambda places: np.diff(np.searchsorted(places, end, "right"), prepend=0)
        n_links = per_word(cuts)
        values = np.column_stack([n_a, n_b, per_word(common), n_links, np.zeros((len(size), 2), np.int64), right])
        if self.counts:
            best, count = self.counts.look_up(links)
            values[:, 4], values[:, 5] = _sums(best, n_links), _sums(count, n_links)
            self.groups += self._written(a, b, np.searchsorted(common, a_end), np.searchsorted(common, b_end), n_a + n_b)
        else:
            self.groups += [""] * len(size)
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(n_links)])
            known = _distinct(links)
            known = known[_missing(self.pairs, known)]
            place = np.searchsorted(self.pairs, known)
            self.places = np.insert(self.places, place, len(self.pairs) + np.arange(len(known)))
            self.pairs, self.totals = np.insert(self.pairs, place, known), np.append(self.totals, np.zeros(len(known), np.int64))
            self.links = np.concatenate([self.links, self.places[np.searchsorted(self.pairs, links)]])
        self.values = np.concatenate([self.values, values])

    def _written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, n: np.ndarray) -> list[str]:
        """The groups of words with ``n`` tokens each as text, every one with a semicolon at its end."""
        in_order = np.concatenate([np.arange(len(a)) + np.searchsorted(b_group, a_group), np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")])
        start, size, mark = np.empty(len(in_order), np.int64), np.empty(len(in_order), np.int64), np.empty(len(in_order), np.uint8)
        start[in_order] = np.concatenate([self.a.text_start[a], len(self.a.text) + self.b.text_start[b]])
        size[in_order] = np.concatenate([self.a.digits[a], self.b.digits[b]])
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
        mark[in_order] = np.concatenate([np.where(last(a_group), ord("|"), ord(",")), np.where(last(b_group), ord(";"), ord(","))])
        text = ragged(np.concatenate([self.a.text, self.b.text]), start, size)
        ends = np.cumsum(size)
        text[ends - 1] = mark
        text, cuts = text.tobytes().decode(), np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n)])].tolist()
        return [text[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:])]

    def count(self, texts: pa.Array) -> None:
        """Add to ``totals`` the number of texts that link each pair."""
        words = self.words(texts)
        number, text = self.look_up(words), words.text_of()
        right = self._spelled(texts, words, number)[text]
        # A text that repeats a word links its pairs once.
        number, text = np.divmod(_distinct(number[right] * len(texts) + text[right]), max(1, len(texts)))
        size = self.values[number, 3]
        links = _distinct(np.repeat(text, size) * max(1, len(self.pairs)) + ragged(self.links, self.first[number], size))
        self.totals += np.bincount(links % max(1, len(self.pairs)), minlength=len(self.pairs))

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The pairs counted since the last call, with their totals."""
        n = self.totals[self.places]
        self.totals[:] = 0
        return self.pairs[n > 0], n[n > 0]

    def _spelled(self, texts: pa.Array, words: Words, number: np.ndarray) -> np.ndarray:
        """For each text, if it is not empty and the tokens of both vocabularies spell it."""
        wrong = np.bincount(words.text_of(), self.values[number, 6] == 0, len(texts))
        return (wrong == 0) & (np.diff(text_bytes(texts)[1]) > 0)

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """The sums of the words' values, and the groups, of each text."""
        words = self.words(texts)
        number = self.look_up(words)
        spelled, n = self._spelled(texts, words, number), np.diff(words.first)
        sums = np.column_stack([_sums(self.values[number, i], n) for i in range(6)]) * spelled[:, None]
        groups = list(map(self.groups.__getitem__, number.tolist()))
        return sums, ["".join(groups[lo:hi])[:-1] if right else "" for lo, hi, right in zip(words.first[:-1].tolist(), words.first[1:].tolist(), spelled.tolist())]


def _missing(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, if it is not in ``known``, which is sorted."""
    out, place = np.ones(len(values), bool), np.searchsorted(known, values)
    inside = place < len(known)
    out[inside] = known[place[inside]] != values[inside]
    return out


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers end to end, and how many each list has."""
    return np.fromiter(chain.from_iterable(lists), np.int64), np.fromiter(map(len, lists), np.int64, len(lists))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; for very many this is quicker than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _sums(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The sum of each run of ``size[i]`` values."""
    total, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(size)
    return total[ends] - total[ends - size]


@dataclass
class LinkCounts:
    """In how many documents pairs of ids are linked, for the ids of A in the parts from ``first`` on."""

    first: int
    hashed: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair, if no other with its id of A is in more documents, and its count; 0 for pairs of other parts."""
        part = pairs // (A_IDS * B_IDS) - self.first
        inside = np.flatnonzero((part >= 0) & (part < len(self.hashed.sizes)))
        number = self.hashed.number(pairs[inside], part[inside])
        known = (number >= 0) & (self.pairs[number] == pairs[inside])
        best, count = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        best[inside[known]], count[inside[known]] = self.best[number[known]], self.counts[number[known]]
        return best, count


_current: dict = {}


def _aligner(shared, counts=None) -> Aligner:
    """The aligner for broadcast tokenizers and counts; a worker keeps the memory of one at a time."""
    if (shared, counts) not in _current:
        _current.clear()
        _current[shared, counts] = Aligner(shared.value, counts.value if counts else None)
    return _current[shared, counts]


def _partial_counts(texts: DataFrame, shared) -> DataFrame:
    """``source``, ``pair`` and ``n``: the documents that link each pair, by the task that counted them."""

    def count(batches):
        source, aligner = TaskContext.get().partitionId(), _aligner(shared)
        aligner.counted()  # what a task that failed has left

        def rows():
            pairs, n = aligner.counted()
            return pa.record_batch({"source": pa.array(np.full(len(pairs), source)), "pair": pa.array(pairs), "n": pa.array(n)})

        for batch in slices(batches, "text"):
            aligner.count(batch.column("text"))
            if aligner.full():
                yield rows()
                aligner.forget()
        yield rows()

    return texts.mapInArrow(count, "source long, pair long, n long")


def _numbered(partial: DataFrame) -> DataFrame:
    """For each part of the ids of A, a perfect hash of its distinct pairs: ``part``, ``sizes`` and ``bits``, and the ``pairs`` in its order."""

    def build(table: pa.Table) -> pa.Table:
        pairs = table.column("pair").to_numpy()
        sizes, bits = perfect_hash.build(pairs)
        in_order = np.empty_like(pairs)
        in_order[PerfectHash.joined([(sizes, bits)]).number(pairs, np.zeros(len(pairs), np.int64))] = pairs
        return pa.table({"part": table.column("part")[:1], "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": pa.array([bits], pa.binary()), "pairs": pa.array([in_order.tobytes()], pa.binary())})

    distinct = partial.select(F.expr(f"pair div {A_IDS * B_IDS}").alias("part"), "pair").distinct()
    return distinct.groupBy("part").applyInArrow(build, "part long, sizes array<long>, bits binary, pairs binary")


def _summed(rows: DataFrame, add, columns: list[str]) -> DataFrame:
    """One vector of counts for each part and ``FAN_IN`` neighbouring sources; ``add`` adds a slice of rows of one part and source to it."""

    def total(batches: Iterator[pa.RecordBatch]):
        group, vector = None, None
        out = lambda: pa.record_batch({"part": pa.array([group[0]]), "source": pa.array([group[1]]), "counts": pa.array([vector.tobytes()], pa.binary())})
        for batch in batches:
            keys = np.column_stack([batch.column("part").to_numpy(), batch.column("source").to_numpy()])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if lo < hi:
                    if group is not None and group != tuple(keys[lo]):
                        yield out()
                        vector = None
                    group, vector = tuple(keys[lo]), add(vector, int(keys[lo][0]), batch.slice(lo, hi - lo))
        if group is not None:
            yield out()

    near = rows.select("part", F.expr(f"source div {FAN_IN}").alias("source"), *columns)
    return near.repartition("part", "source").sortWithinPartitions("part", "source").mapInArrow(total, "part long, source long, counts binary")


def link_counts(docs: DataFrame, tokenizers: Tokenizers, text_column: str = "text") -> DataFrame:
    """In how many documents each pair of ids is linked, by parts of the ids of A.

    ``sizes`` and ``bits`` hold the perfect hash of a part's ``pairs``, a vector
    of 64-bit numbers, with ``counts`` in the same order; ``best`` has a byte for
    each, 1 if no other pair of the same id of A is in more documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    partial = stored(_partial_counts(docs.select(F.col(f"`{text_column}`").cast("string").alias("text")), shared))
    numbered = stored(_numbered(partial))
    found = numbered.select("part", "sizes", "bits").orderBy("part").toArrow().to_pylist()
    place = {row["part"]: i for i, row in enumerate(found)}
    hashed = docs.sparkSession.sparkContext.broadcast(PerfectHash.joined([(row["sizes"], row["bits"]) for row in found]))
    size = {row["part"]: int(np.bitwise_count(np.frombuffer(row["bits"], np.uint64)).sum()) for row in found}
    before = {part: sum(n for p, n in size.items() if p < part) for part in size}

    def add_pairs(vector, part, batch):
        vector = np.zeros(size[part], np.int64) if vector is None else vector
        number = hashed.value.number(batch.column("pair").to_numpy(), np.full(batch.num_rows, place[part]))
        np.add.at(vector, number - before[part], batch.column("n").to_numpy())
        return vector

    def add_vectors(vector, part, batch):
        for counts in batch.column("counts").to_pylist():
            vector = np.frombuffer(counts, np.int64) + (0 if vector is None else vector)
        return vector

    sources = (partial.agg(F.max("source")).first()[0] or 0) + 1
    rows = _summed(partial.withColumn("part", F.expr(f"pair div {A_IDS * B_IDS}")), add_pairs, ["pair", "n"])
    while (sources := -(-sources // FAN_IN)) > 1:
        rows = _summed(rows, add_vectors, ["counts"])

    def rate(batches):
        for batch in batches:
            best = []
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
                a, n = np.frombuffer(pairs, np.int64) // B_IDS % A_IDS, np.frombuffer(counts, np.int64)
                top = np.zeros(A_IDS, np.int64)
                np.maximum.at(top, a, n)
                best.append((n == top[a]).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.binary())], names=[*batch.schema.names, "best"])

    counted = numbered.join(rows.select("part", "counts"), "part")
    return counted.mapInArrow(rate, "part long, sizes array<long>, bits binary, pairs binary, counts binary, best binary")


def _blocks(counted: DataFrame) -> list[tuple[int, int]]:
    """First and last part of each run of parts that :data:`BROADCAST_PAIRS` allows at once; at least one run."""
    blocks, held = [], BROADCAST_PAIRS
    for part, n in counted.select("part", F.expr("octet_length(pairs) div 8")).orderBy("part").collect():
        if held + n > BROADCAST_PAIRS:
            blocks.append((part, part))
            held = 0
        blocks[-1] = (blocks[-1][0], part)
        held += n
    return blocks or [(0, -1)]


def _counts_of(counted: DataFrame, first: int, last: int) -> LinkCounts:
    """The counts of the parts from ``first`` to ``last``."""
    found = {r["part"]: r for r in counted.where(F.col("part").between(first, last)).toArrow().to_pylist()}
    none = {"sizes": [], "bits": b"", "pairs": b"", "counts": b"", "best": b""}
    rows = [found.get(part, none) for part in range(first, last + 1)]
    vector = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    return LinkCounts(first, PerfectHash.joined([(r["sizes"], r["bits"]) for r in rows]), vector("pairs", np.int64), vector("counts", np.int64), vector("best", np.bool_))


def with_alignment(docs: DataFrame, tokenizers: Tokenizers, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``alignment``, how the tokens of both vocabularies correspond.

    ``groups`` lists the ids of A and B that spell the same bytes, like
    ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count
    tokens, groups and pairs of tokens that share bytes.  ``count_sum`` adds up, over
    the links, how many documents have the pair of ids linked, and ``n_best`` counts
    the links that no other pair with the same id of A surpasses.

    Texts are read as the model asks, with a space before them.  A text that is
    null, empty or not spelled by its tokens has zeros and no groups.  Rows that
    repeat a text count as documents of their own.  A column of ``docs`` named
    ``alignment`` is replaced; ``keep`` names the columns to return, all by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    declared = f"alignment struct<{', '.join(f'{n}: long' for n in names)}, groups: string>"
    kept = [c for c in docs.columns if c != "alignment" and (keep is None or c in keep)]
    text, found, earlier = F.col(f"`{text_column}`").cast("string"), docs, []
    counted = stored(link_counts(docs, tokenizers, text_column))
    for first, last in _blocks(counted):
        counts = docs.sparkSession.sparkContext.broadcast(_counts_of(counted, first, last))

        def compute(texts, *so_far, counts=counts):
            aligner = _aligner(shared, counts)
            if aligner.full():
                aligner.forget()
            sums, groups = aligner.describe(texts)
            for column, values in zip((4, 5), so_far):
                sums[:, column] += values.to_numpy()
            return [pa.StructArray.from_arrays([*(pa.array(sums[:, i]) for i in range(6)), pa.array(groups, pa.string())], [*names, "groups"])]

        if earlier:
            found = stored(with_computed(*before, [*kept, text_column]))
        before = found, [text, *earlier], declared, compute
        earlier = [F.col("alignment.n_best"), F.col("alignment.count_sum")]
    return with_computed(*before, kept)


def read_tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """The tokenizers defined by two files."""
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        return Tokenizers(a.read(), b.read())


def document_alignments(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = read_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    found = with_alignment(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizers, keep=["doc_id"])
    groups = F.col("alignment.groups")
    return found.select("doc_id", *(f"alignment.{n}" for n in ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]), F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"))
