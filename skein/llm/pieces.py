"""Cut texts into the pieces of a SentencePiece BPE vocabulary, and join them again.

The model's own segmentation starts from single characters and joins the
neighbours whose piece was learnt first, again and again.  Its scores only
order these joins, so they say nothing about whole segmentations.

Other segmentations are ranked by the sum of their pieces' log-probabilities,
counted over the corpus as the model cuts it.  A text is a lattice of pieces,
and a forward pass gives the best sum up to every place.  It is an exact
estimate for a search from the end backwards, which so finds the best paths one
after the other without a wasted step.

No piece goes on past the end of a word, so words are cut once and remembered,
and the segmentations of a text combine those of its words.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add, itemgetter
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.scored import with_text_columns
from skein.llm.word_memory import WordMemory, ragged
from skein.llm.words import LETTER, Words, hash_ranges, slices, text_bytes

#: How much worse than the worst piece a character is that only bytes can spell.
BYTES_COST = 10.0
#: Words that a worker remembers; several workers share an executor's memory.
FEW = 400_000
#: Segmentations of each text in a corpus: the model's own and the likeliest others, to train with more than one.
WAYS = 8
_SPACE, _LINE = 0x20, 0x0A
#: Multiplier of the hashes of pieces, and words of one length that are worked on at once.
_BASE, _AT_ONCE = np.uint64(0x9E3779B97F4A7C15), 4096
#: Words that the model cuts in one go.
_LINES = 256
#: A table of pieces has 2**18 slots, named by the first bits of their hashes.
_SLOT_BITS = 18


def _characters(words: list[str], size: int) -> np.ndarray:
    """The first, second and further characters of words of ``size`` characters."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), size).T.astype(np.uint64) + np.uint64(1)


@dataclass
class Vocabulary:
    """Pieces with their ids and log-probabilities (``scores``) and the order in which they are joined (``ranks``, lowest first).

    ``spelled`` holds the bytes of every id, ``byte_ids`` the ids of single bytes.
    """

    scores: dict[str, tuple[int, float]]
    ranks: dict[str, float]
    spelled: list[bytes]
    byte_ids: list[int]
    marks: bytes
    model: bytes
    #: Id and score of every piece, and nothing for the beginnings of pieces that are none.
    known: dict[str, tuple[int, float] | None] = field(init=False)
    hashed: list | None = field(init=False, default=None)

    def __post_init__(self) -> None:
        self.known = {piece[:n]: None for piece in self.scores for n in range(1, len(piece))} | self.scores
        self.worst = min(s for _, s in self.scores.values()) - BYTES_COST

    @classmethod
    def read(cls, model_path: str) -> Vocabulary:
        """The vocabulary of a BPE model file with byte fallback; all pieces are equally likely until they are counted."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        scores, ranks, spelled, byte_ids = {}, {}, [], [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("\u2581", " ")
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                spelled.append(b"")
            else:
                scores[piece], ranks[piece] = (i, 0.0), -model.get_score(i)
                spelled.append(piece.encode())
        inner = [(a, b) for piece in scores for a, b in zip(piece, piece[1:])]
        if any(b == " " != a or "\n" in (a, b) for a, b in inner):
            raise ValueError("pieces of this model go on past the end of a word")
        after_letter = {b for a, b in inner if a.isascii() and a.isalpha()}
        return cls(scores, ranks, spelled, byte_ids, bytes(ord(c) for c in ".,;:!?" if c not in after_letter), model.serialized_model_proto())

    def counted(self, counts: np.ndarray) -> Vocabulary:
        """This vocabulary with log-probabilities from how often each id occurs; one is added to every count."""
        logs = np.log((counts + 1) / (counts + 1).sum()).tolist()
        return replace(self, scores={piece: (i, logs[i]) for piece, (i, _) in self.scores.items()})

    def id_scores(self) -> np.ndarray:
        """The score of every id; the first byte of a character has the cost of them all."""
        out = np.zeros(len(self.spelled))
        for i, score in self.scores.values():
            out[i] = score
        out[[i for b, i in enumerate(self.byte_ids) if b & 0xC0 != 0x80]] = self.worst
        return out

    def joined(self, text: str) -> list[int]:
        """The model's own segmentation."""
        rank, parts, pairs = self.ranks.get, list(text), []
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        for a, piece in enumerate(map(add, parts, parts[1:])):
            if (r := rank(piece)) is not None:
                pairs.append((r, a, a + 1, piece))
        heapify(pairs)
        while pairs:
            _, a, b, piece = heappop(pairs)
            # A part that was joined to the one before it is empty.
            if not parts[a] or not parts[b] or parts[a] + parts[b] != piece:
                continue
            parts[a], parts[b], after[a] = piece, "", after[b]
            if after[a] < len(parts):
                before[after[a]] = a
            for x, y in ((before[a], a), (a, after[a])):
                if x >= 0 and y < len(parts) and (r := rank(joint := parts[x] + parts[y])) is not None:
                    heappush(pairs, (r, x, y, joint))
        ids: list[int] = []
        for part in filter(None, parts):
            ids += (self.scores[part][0],) if part in self.scores else (self.byte_ids[b] for b in part.encode())
        return ids

    def likeliest(self, text: str) -> tuple[list[int], float]:
        """The segmentation with the highest score, and how far the second one is behind it.

        The second one leaves the best path at one place and goes on from there
        in the best way, so the forward pass alone tells its score.
        """
        known, size = self.known.get, len(text)
        best, second = [0.0] + [-np.inf] * size, [-np.inf] * (size + 1)
        start, piece = [0] * (size + 1), [0] * (size + 1)
        for at in range(size):
            here = best[at]
            for end in range(at + 1, size + 1):
                found = known(text[at:end], 0)
                if found:
                    own, score = found[0], here + found[1]
                elif end == at + 1:  # bytes spell a character that is no piece
                    own, score = -1, here + self.worst
                elif found is None:
                    continue
                else:
                    break
                if score >= best[end]:
                    second[end], best[end], start[end], piece[end] = best[end], score, at, own
                elif score > second[end]:
                    second[end] = score
        ids, gap, at = [], np.inf, size
        while at:
            gap = min(gap, best[at] - second[at])
            ids.append(piece[at])
            at = start[at]
            if ids[-1] < 0:
                ids[-1:] = [self.byte_ids[b] for b in reversed(text[at].encode())]
        return ids[::-1], float(np.round(gap, 6))  # equal gaps stay equal

    def likeliest_of(self, words: list[str]) -> list[tuple[list[int], float]]:
        """What :meth:`likeliest` gives for each word."""
        ids, size, gap = self.likeliest_ids(words)
        ends = np.cumsum(size).tolist()
        return [(ids[a:b].tolist(), g) for a, b, g in zip([0, *ends], ends, gap.tolist())]

    def likeliest_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same as arrays: all ids end to end, their number and the lead for each word.  Many words of one length take each step together."""
        sizes = np.array([len(w) for w in words], np.int64)
        order, parts = np.argsort(sizes, kind="stable"), []
        for own in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if words else []:
            for at in range(0, len(own), _AT_ONCE):
                some = [words[i] for i in own[at : at + _AT_ONCE].tolist()]
                if len(some) < 4 * len(some[0]):
                    found = [self.likeliest(w) for w in some]
                    parts.append((np.array([i for ids, _ in found for i in ids], np.int32), np.array([len(ids) for ids, _ in found]), np.array([g for _, g in found])))
                else:
                    parts.append(self._likeliest_of_size(some, len(some[0])))
        if not parts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0)
        ids, size, gap = map(np.concatenate, zip(*parts))
        back = np.argsort(order)
        return ragged(ids, (np.cumsum(size) - size)[back], size[back]), size[back], gap[back]

    def _by_size(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
        """For the pieces of each length: sorted hashes, ids and scores, where each slot begins, and how many share one at most."""
        if self.hashed is None:
            self.hashed = []
            for size in range(1, max(map(len, self.scores)) + 1):
                own = [p for p in self.scores if len(p) == size]
                hashes = np.zeros(len(own), np.uint64)
                for c in _characters(own, size):
                    hashes = hashes * _BASE + c
                hashes *= _BASE
                order = np.argsort(hashes)
                slots, place, shared = np.unique(hashes[order] >> np.uint64(64 - _SLOT_BITS), return_index=True, return_counts=True)
                first = np.full(1 << _SLOT_BITS, -1, np.int32)
                first[slots] = place
                ids, scores = np.array([self.scores[p][0] for p in own], np.int32), np.array([self.scores[p][1] for p in own], float)
                self.hashed.append((hashes[order], ids[order], scores[order], first, shared.max(initial=0)))
        return self.hashed

    def _likeliest_of_size(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for words of ``size`` characters, all at once."""
        chars, n = _characters(words, size), len(words)
        by_size = self._by_size()[:size]
        hashes, scores = np.zeros((size, n), np.uint64), []
        own = np.full((len(by_size) + 1, size, n), -1, np.int32)  # by length, start and word
        for length, (known, ids, logs, first, shared) in enumerate(by_size, 1):
            hashes = hashes[: size - length + 1] * _BASE + chars[length - 1 :]
            score = np.full(hashes.shape, self.worst if length == 1 else -np.inf)
            wanted = (hashes * _BASE).ravel()
            place = first[wanted >> np.uint64(64 - _SLOT_BITS)]
            maybe = np.flatnonzero(place >= 0)  # most parts of words are no pieces
            wanted, place, hits = wanted[maybe], place[maybe], [maybe[:0]]
            for _ in range(shared):
                found = known[place] == wanted
                hits.append(maybe[found])
                score.reshape(-1)[hits[-1]] = logs[place[found]]
                own[length, : len(hashes)].reshape(-1)[hits[-1]] = ids[place[found]]
                maybe, wanted, place = maybe[~found], wanted[~found], np.minimum(place[~found] + 1, len(known) - 1)
            maybe = np.concatenate(hits)
            scores.append((np.bincount(maybe // n, minlength=len(hashes)).tolist(), score))
        best, second = np.full((size + 1, n), -np.inf), np.full((size + 1, n), -np.inf)
        step = np.ones((size + 1, n), np.int64)
        best[0] = 0.0
        for end in range(1, size + 1):
            top, next_best = best[end], second[end]
            for length in range(min(end, len(scores)), 0, -1):
                some, score = scores[length - 1]
                at = end - length
                if length > 1 and not some[at]:
                    continue
                reached = best[at] + score[at]
                np.copyto(step[end], length, where=reached >= top)
                np.maximum(next_best, np.minimum(top, reached), out=next_best)
                np.maximum(top, reached, out=top)
        each, at, gap, path, starts = np.arange(n), np.full(n, size), np.full(n, np.inf), [], []
        while at.any():
            length = step[at, each]
            gap = np.where(at > 0, np.minimum(gap, best[at, each] - second[at, each]), gap)
            path.append(np.where(at > 0, own[length, at - length, each], -2))
            starts.append(at - length)
            at = np.where(at > 0, at - length, 0)
        pieces, starts = np.array(path[::-1]).T, np.array(starts[::-1]).T
        used = pieces != -2
        ids, count, each = pieces[used], used.sum(1), np.nonzero(used)[0]
        spelled = np.flatnonzero(ids == -1)
        if len(spelled):  # bytes spell characters that are no pieces
            own_bytes = [[self.byte_ids[b] for b in words[i][a].encode()] for i, a in zip(each[spelled].tolist(), starts[used][spelled].tolist())]
            times = np.ones(len(ids), np.int64)
            times[spelled] = [len(x) for x in own_bytes]
            ids, count = np.repeat(ids, times), np.bincount(each, times, n).astype(np.int64)
            ids[ids == -1] = [i for x in own_bytes for i in x]
        return ids, count, np.round(gap, 6)

    def segmentations(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` segmentations with the highest scores, best first; fewer if there are no more."""
        known, size = self.known.get, len(text)
        best, arcs = [0.0] * (size + 1), [[] for _ in range(size + 1)]
        for at in range(size + 1):
            into = arcs[at]
            if at:
                if not into or into[-1][1] < at - 1:
                    into.append((best[at - 1] + self.worst, at - 1, self.worst, tuple(self.byte_ids[b] for b in text[at - 1].encode())))
                into.sort(reverse=True)
                best[at] = into[0][0]
            here = best[at]
            for end in range(at + 1, size + 1):
                found = known(text[at:end], 0)
                if found:
                    arcs[end].append((here + found[1], at, found[1], (found[0],)))
                elif found == 0:
                    break
        # Each open path names its next piece; taking it opens the best way on and the next best piece instead of it.
        # Among equal costs the path that has come furthest goes first; rounding keeps equal costs equal.
        ways, count = [], 0
        open_paths: list[tuple] = [(round(-best[-1], 6), len(text), 0, 0, 0.0, None)]
        while open_paths and len(ways) < n:
            cost, at, _, choice, behind, path = heappop(open_paths)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                ways.append((-cost, ids))
                continue
            count += 1
            into = arcs[at]
            if choice + 1 < len(into):
                heappush(open_paths, (round(-into[choice + 1][0] - behind, 6), at, count, choice + 1, behind, path))
            _, start, score, own = into[choice]
            heappush(open_paths, (cost, start, count, 0, behind + score, (own, path)))
        return ways


_behind = itemgetter(0)


def _changed(ids: np.ndarray, changes: list[tuple[int, int, list[int]]]) -> np.ndarray:
    """``ids`` with other ones at some places."""
    parts, done = [], 0
    for at, instead_of, own in changes:
        parts += [ids[done:at], np.array(own, np.int32)]
        done = at + instead_of
    return np.concatenate([*parts, ids[done:]])


class PieceEncoder:
    """Gives ``n_best`` segmentations of texts; keeps the model's own for each word it meets.

    For the others it also keeps how far the second likeliest segmentation of a
    word is behind the likeliest, and the likeliest where it is not the model's own.
    """

    def __init__(self, vocabulary: Vocabulary, n_best: int = 1):
        from sentencepiece import SentencePieceProcessor

        self.vocabulary, self.n_best = vocabulary, n_best
        self.model = SentencePieceProcessor(model_proto=vocabulary.model)
        self.memory, self.likelier = WordMemory(self._encode_words, FEW), WordMemory(self._likeliest, FEW)
        self.unlike: dict[str, tuple[np.ndarray, float]] = {}
        self.line_feed = vocabulary.joined("\n")[0]
        self.few = lru_cache(maxsize=10_000)(vocabulary.segmentations)
        self.size, self.scores = np.array([len(b) for b in vocabulary.spelled]), vocabulary.id_scores()
        self.bytes, self.start = np.frombuffer(b"".join(vocabulary.spelled), np.uint8), np.cumsum(self.size) - self.size

    def _likeliest(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        new = [w for w in words if w not in self.unlike]
        ids, size, gap = self.vocabulary.likeliest_ids(new)
        ends = np.cumsum(size)
        found = self.unlike | dict(zip(new, zip(np.split(ids, ends[:-1]), gap.tolist())))
        self.unlike = {}
        ways = [found[w] for w in words]
        return (np.concatenate([i for i, _ in ways]), np.array([len(i) for i, _ in ways])), np.array([g for _, g in ways])

    def _encode_words(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """The model's own pieces; the number is below 0 where others are likelier."""
        # The model would read a space for U+2581.  Line feeds keep all other words apart, and the space that it puts first.
        odd = [i for i, w in enumerate(words) if "\u2581" in w or w == "\n"]
        plain = list(words)
        for i in odd:
            plain[i] = ""
        lines = self.model.encode(["\n" + "\n".join(plain[i : i + _LINES]) for i in range(0, len(plain), _LINES)], num_threads=1)
        own = [self.vocabulary.joined(words[i]) for i in odd]
        ids = np.array([i for line in lines for i in line[1:]] + [i for x in own for i in x], np.int32)
        total = len(ids) - sum(map(len, own))
        start = np.flatnonzero(ids[:total] == self.line_feed) + 1
        size = np.diff(start, append=total + 1) - 1
        size[odd] = [len(x) for x in own]
        start[odd] = total + np.cumsum(size[odd]) - size[odd]
        ids = ragged(ids, start, size)
        if self.n_best == 1:
            return (ids, size), np.zeros(len(words))
        likely, likely_size, gap = self.vocabulary.likeliest_ids(words)
        unlike = size != likely_size
        each = np.repeat(np.arange(len(words)), size)[np.repeat(~unlike, size)]
        unlike[each[ids[np.repeat(~unlike, size)] != likely[np.repeat(~unlike, likely_size)]]] = True
        ends, others = np.cumsum(likely_size), np.flatnonzero(unlike)
        bounds = zip(others.tolist(), (ends - likely_size)[others].tolist(), ends[others].tolist(), gap[others].tolist())
        self.unlike = {words[i]: (likely[a:b], g) for i, a, b, g in bounds}  # asked for next
        return (ids, size), np.where(unlike, -1.0, gap)

    def _words(self, texts: pa.Array) -> Words:
        """Words with the spaces before them; every byte belongs to one.  Texts that are not empty start with an added space."""
        texts = texts.fill_null("")
        data, bounds = text_bytes(pc.binary_join_element_wise("", texts, pc.if_else(pc.equal(texts, ""), "", " ")))
        begin = np.zeros(len(data), bool)
        begin[1:] |= (data[1:] == _SPACE) & (data[:-1] != _SPACE) | (data[1:] == _LINE) | (data[:-1] == _LINE)
        begin[1:] |= LETTER[data[:-1]] & np.isin(data[1:], list(self.vocabulary.marks))
        begin[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(begin)
        end = np.append(start[1:], len(data))[: len(start)]
        return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, bounds))

    def ids(self, texts: pa.Array) -> np.ndarray:
        """The ids of the model's own segmentations of all texts, end to end."""
        return self.memory.look_up(self._words(texts))[0]

    def encode(self, texts: pa.Array) -> list[list[dict]]:
        """The segmentations of each text, the model's own first: how much less likely they are (``behind``) and the ``ids``."""
        out = self.ways(texts)
        for ways in out:
            likeliest = min((w for w in ways if "changes" not in w), key=lambda w: w["behind"])["ids"]
            for way in ways:
                if "changes" in way:
                    way["ids"] = _changed(likeliest, way["changes"])
        return out

    def ways(self, texts: pa.Array) -> list[list[dict]]:
        """The same, but all except the model's own and the likeliest have ``changes`` to the likeliest, ``(at, instead_of, ids)``, and no ``ids``."""
        words = self._words(texts)
        ids, size, gap = self.memory.look_up(words)
        place = np.concatenate([[0], np.cumsum(size)])
        bounds = list(zip(words.first[:-1].tolist(), words.first[1:].tolist()))
        out = [[{"behind": 0.0, "ids": ids[place[lo] : place[hi]]}] for lo, hi in bounds]
        if self.n_best == 1:
            return out
        other = np.flatnonzero(gap < 0)
        other_ids, other_size, gap[other] = self.likelier.look_up(Words(words.data, words.start[other], words.end[other], words.hash[other], words.first))
        start, size = place[:-1].copy(), size.copy()
        start[other], size[other] = len(ids) + np.cumsum(other_size) - other_size, other_size
        likeliest, place = ragged(np.concatenate([ids, other_ids]), start, size), np.concatenate([[0], np.cumsum(size)])
        for ways, (lo, hi) in zip(out, bounds):
            own, top = ways[0]["ids"], likeliest[place[lo] : place[hi]]
            lead = self.scores[top].sum() - self.scores[own].sum()
            likely = [{"behind": 0.0, "ids": top}, *self._other_ways(words, place, gap, lo, hi, self.n_best)]
            if np.array_equal(top, own):
                others = likely[1:]
            else:  # only a way that is as likely as the model's own can be the same
                others = [w for w in likely if abs(w["behind"] - lead) > 0.001 or "changes" in w and not np.array_equal(_changed(top, w["changes"]), own)]
            ways += [w | {"behind": w["behind"] - lead} for w in others[: self.n_best - 1]]
        return out

    def _other_ways(self, words: Words, place: np.ndarray, gap: np.ndarray, lo: int, hi: int, n_best: int) -> list[dict]:
        """The segmentations that follow the likeliest: only the ``n_best - 1`` words with the closest alternatives can differ in them."""
        close = lo + (np.argpartition(gap[lo:hi], n_best - 2)[: n_best - 1] if hi - lo >= n_best else np.arange(hi - lo))
        close = close[gap[close] < np.inf]
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        close = close[np.lexsort((close, gap[close]))]
        for w, lead, start, end in zip(close.tolist(), gap[close].tolist(), words.start[close].tolist(), words.end[close].tolist()):
            full = len(ways) == n_best
            if full and lead >= ways[-1][0]:
                break  # neither this word nor the later ones have a way that is close enough
            (top, _), *others = self.few(words.data[start:end].tobytes().decode(), n_best)
            limit = ways[-1][0] if full else np.inf
            added = []
            for s, i in others:
                if top - s >= limit:
                    break
                for b, changes in ways:
                    if b + top - s >= limit:
                        break
                    added.append((b + top - s, (*changes, (w, i))))
            ways = sorted(ways + added, key=_behind)[:n_best]
        at = {w: (int(place[w] - place[lo]), int(place[w + 1] - place[w])) for _, changes in ways for w, _ in changes}
        return [{"behind": behind, "changes": [(*at[w], i) for w, i in sorted(changes, key=_behind)]} for behind, changes in ways[1:]]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return ragged(self.bytes, self.start[ids], self.size[ids]).tobytes()[1:].decode()


#: An encoder goes when its worker lets go of the vocabulary, at the first task of another job.
_current: WeakKeyDictionary = WeakKeyDictionary()


def _encoder(shared, n_best: int = 1) -> PieceEncoder:
    """The encoder of a broadcast vocabulary; a worker keeps the memory of one at a time."""
    if shared not in _current:
        _current.clear()
        _current[shared] = PieceEncoder(shared.value, n_best)
    return _current[shared]


def piece_counts(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> np.ndarray:
    """How often each id occurs in the model's own segmentations of all texts."""
    shared, n = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.spelled)

    def count(batches):
        total = np.zeros(n, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(_encoder(shared).ids(batch.column("text")), minlength=n)
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    found = docs.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n, np.int64)
    out[found.column("id").to_numpy()] = found.column("n").to_numpy()
    return out


def _lists(values: pa.Array, sizes: list[int | None]) -> pa.ListArray:
    """Lists of the next ``sizes`` values each; null where the size is."""
    bounds = pa.array(np.cumsum([0, *(n or 0 for n in sizes)]), pa.int32())
    return pa.ListArray.from_arrays(bounds, values, mask=pa.array([n is None for n in sizes], pa.bool_()))


def with_pieces(docs: DataFrame, model_path: str, text_column: str = "text", n_best: int = 1, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``segmentations``, ``n_best`` of each text, and ``decoded``, the text that the first gives back.

    The first is the model's own; the likeliest others follow.  Each has
    ``ids`` and ``behind``, how far its log-probability is below the first
    one's; it is negative for a likelier one.  Only the model's own and the
    likeliest have all their ``ids``.  The others differ from the likeliest in a
    few words and have these ``changes``; :func:`whole_ids` puts them in.  More than one takes a pass over
    all texts before, which counts the pieces.  As the model asks, a text that
    is not empty starts with an added space, which decoding takes off.  Null
    texts count as empty ones.  Every text decodes to itself.
    """
    vocabulary = Vocabulary.read(model_path)
    if n_best > 1:
        vocabulary = vocabulary.counted(piece_counts(docs, vocabulary, text_column))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(shared, n_best)
        ways = encoder.ways(texts)
        flat = [w for text in ways for w in text]
        whole = [w.get("ids") for w in flat]
        ids = _lists(pa.array(np.concatenate([i for i in whole if i is not None]), pa.int32()), [None if i is None else len(i) for i in whole])
        changes = [w.get("changes") for w in flat]
        each = [c for way in changes if way for c in way]
        other_ids = _lists(pa.array([i for _, _, own in each for i in own], pa.int32()), [len(own) for _, _, own in each])
        parts = [pa.array([at for at, _, _ in each], pa.int32()), pa.array([n for _, n, _ in each], pa.int32()), other_ids]
        changes = _lists(pa.StructArray.from_arrays(parts, ["at", "instead_of", "ids"]), [None if way is None else len(way) for way in changes])
        found = pa.StructArray.from_arrays([pa.array([w["behind"] for w in flat], pa.float64()), ids, changes], ["behind", "ids", "changes"])
        return [_lists(found, [len(text) for text in ways]), pa.array([encoder.decode(text[0]["ids"]) for text in ways], pa.string())]

    return with_text_columns(docs, text_column, "segmentations array<struct<behind: double, ids: array<int>, changes: array<struct<at: int, instead_of: int, ids: array<int>>>>>, decoded string", compute, keep)


def whole_ids(segmentations: list) -> list[list[int]]:
    """All ids of each of a text's ``segmentations``, as :func:`with_pieces` gives them."""
    likeliest = min((s for s in segmentations if s["ids"] is not None), key=lambda s: s["behind"])["ids"]
    out = []
    for way in segmentations:
        ids = list(likeliest if way["ids"] is None else way["ids"])
        for change in reversed(way["changes"] or []):
            ids[change["at"] : change["at"] + change["instead_of"]] = change["ids"]
        out.append(ids)
    return out


def document_pieces(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The model's segmentation of every document and the likeliest others, :data:`WAYS` in all, the first one's length, and a digest of the text it decodes to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = with_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model, n_best=WAYS, keep=["doc_id"])
    return found.select("doc_id", F.size(F.col("segmentations")[0]["ids"]).cast("long").alias("n_pieces"), "segmentations", F.sha2("decoded", 256).alias("decoded_sha256"))
