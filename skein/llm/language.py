"""Tell the language of a text by cross-parsing it against labelled text.

For each language a suffix automaton accepts every piece of a sample of its
text.  A text is cut greedily into the longest phrases that the automaton
accepts: the fewer phrases it takes, the closer the language.  Naming a phrase
takes the logarithm of the sample's length in bits, so the phrases give a code
length for the text under each language; the shortest one wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.scored import with_text_columns

#: Letters in one row of the parse; a phrase ends at the end of a row.
ROW = 512
#: Symbols of the automata: 0 between words, 1-26 for a-z, 27-58 for other letters, and one that changes nothing.
SYMBOLS, NOTHING = 64, 63
#: Code points from here on are no letters.
_LETTERS_END = 0x32400


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """The symbol of each code point; upper and lower case share one."""
    out = np.zeros(_LETTERS_END + 1, np.uint8)
    for i in range(_LETTERS_END):
        if (c := chr(i)).isalpha():
            low = ord(c.lower()[0])
            out[i] = low - 96 if 97 <= low <= 122 else 27 + low % 32
    return out


def _symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts end to end, with gaps between words one symbol long, and the bounds of the texts."""
    points = np.frombuffer("".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbol_table()[np.minimum(points, _LETTERS_END)]
    ends = np.cumsum([len(t or "") for t in texts])
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
    total = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], np.concatenate([[0], total[ends]])


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Steps of the automaton that accepts every piece of ``symbols``, as one flat table.

    Entry ``state + symbol`` holds the next state, a multiple of
    :data:`SYMBOLS`.  Where the longest match ends, it is odd and leads to
    where a new phrase stands after that symbol.
    """
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new, at = len(step), last
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            to = step[at][c]
            if length[to] > length[at] + 1:
                twin = len(step)
                step.append(dict(step[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and step[at].get(c) == to:
                    step[at][c] = twin
                    at = link[at]
                link[to] = to = twin
            link[new] = to
        last = new
    table = np.empty((len(step), SYMBOLS), np.int32)
    table[:] = np.array([step[0].get(c, 0) * SYMBOLS + 1 for c in range(SYMBOLS)])
    for state, steps in enumerate(step):
        table[state, list(steps)] = np.array(list(steps.values()), np.int32) * SYMBOLS
    table[:, NOTHING] = np.arange(len(step)) * SYMBOLS
    return table.reshape(-1)


def phrases(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many phrases each column of ``rows`` takes, all columns parsed side by side."""
    state, ended = np.zeros(rows.shape[1], np.int32), np.zeros(rows.shape[1], np.int32)
    for symbols in rows:
        state = table[state + symbols]
        ended += state & 1
        state &= -2
    return ended + 1


@dataclass
class LanguageModel:
    """Languages with the automaton and the code length of a phrase for each."""

    languages: list[str]
    tables: list[np.ndarray]
    phrase_bits: list[float]

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the probability that the code lengths imply."""
        texts = texts.to_pylist()
        symbols, bounds = _symbols(texts)
        size = np.diff(bounds)
        letters = np.concatenate([[0], np.cumsum(symbols > 0)])
        known = letters[bounds[1:]] > letters[bounds[:-1]]
        n_rows = -(-size // ROW)
        first_row = np.concatenate([[0], np.cumsum(n_rows)])
        rows = np.full((ROW, first_row[-1]), NOTHING, np.uint8)
        for t in np.flatnonzero(size):
            own, lo = symbols[bounds[t] : bounds[t + 1]], first_row[t]
            whole = size[t] // ROW
            rows[:, lo : lo + whole] = own[: whole * ROW].reshape(whole, ROW).T
            if whole * ROW < size[t]:
                rows[: size[t] - whole * ROW, lo + whole] = own[whole * ROW :]
        names, scores = [None if k else "und" for k in known], [0.0] * len(texts)
        if not self.languages or not len(symbols):
            return names, scores
        bits = []
        for table, phrase_bits in zip(self.tables, self.phrase_bits):
            total = np.concatenate([[0], np.cumsum(phrases(table, rows))])
            bits.append((total[first_row[1:]] - total[first_row[:-1]]) * phrase_bits)
        bits = np.array(bits)
        best = bits.argmin(axis=0)
        share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
        for i in np.flatnonzero(known):
            names[i], scores[i] = self.languages[best[i]], float(share[i])
        return names, scores


def fit_language_model(docs: DataFrame, text_column: str = "text", language_column: str = "lang", texts_per_language: int = 32, characters_per_text: int = 1000) -> LanguageModel:
    """Learn every language that occurs, from a bounded sample of its texts.

    At most ``texts_per_language`` distinct texts are drawn by a hash, and
    ``characters_per_text`` from the middle of each.  Rows without a text or a
    language teach nothing.
    """
    rows = docs.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("language")).where("text is not null and language is not null").withColumn("draw", F.xxhash64("text"))
    by_draw = Window.partitionBy("language").orderBy("draw")
    drawn = rows.select("language", "draw").distinct().withColumn("place", F.row_number().over(by_draw)).where(F.col("place") <= texts_per_language)
    middle = F.substring("text", F.greatest(F.lit(1), F.floor((F.length("text") - characters_per_text) / 2)).cast("int"), F.lit(characters_per_text))
    sample = rows.withColumn("text", middle).join(F.broadcast(drawn), ["language", "draw"], "left_semi").groupBy("language", "draw").agg(F.min("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("language", "draw").toLocalIterator():
        texts.setdefault(row["language"], []).append(row["text"])
    model = LanguageModel([], [], [])
    for language, parts in texts.items():
        symbols = _symbols([" ".join(parts)])[0]
        if symbols.any():
            model.languages.append(language)
            model.tables.append(suffix_automaton(symbols.tolist()))
            model.phrase_bits.append(float(np.log2(len(symbols) + 1)))
    return model


def with_language(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from its text alone.

    A null text, an empty one and one without letters are ``und`` with score 0;
    a model that has learned no language leaves the others null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text_column, "lang_pred string, score double", lambda texts: shared.value.predict(texts), keep)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the quarter of the rows that is set aside to measure models."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return with_language(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
