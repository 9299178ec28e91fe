"""Find passwords, tokens and keys in texts.

Patterns find what is named a secret and keys of known form.  Other long runs of
letters and digits are weighed by two Markov models of neighbouring characters,
one learnt from random strings and one from ordinary identifiers: a run that the
first makes far likelier than the second is reported as ``random``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.scored import with_text_columns

#: Kinds of spans in the order in which those with the same start are listed; all but the last come from patterns.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_SHORTEST_VALUE = 6
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")
#: Keys of known form and random strings lie within such runs.
_CHARACTER = "[A-Za-z0-9+/_=-]"
_RUN = re.compile(f"(?<!{_CHARACTER}){_CHARACTER}{{20,}}")
_LETTER = re.compile("[A-Za-z]")


@dataclass
class RandomnessModel:
    """``ratio[a, b]``: how much likelier ``b`` follows ``a`` in random strings than in identifiers, as a logarithm.

    A string starts after character 0.
    """

    ratio: np.ndarray

    @classmethod
    def fit(cls, samples: pa.Table) -> RandomnessModel:
        """Learn from ASCII strings in ``token``, labelled by ``random``; with none of a kind, no string is told apart."""
        logs = []
        for label in (True, False):
            tokens = [t for t, r in zip(samples.column("token").to_pylist(), samples.column("random").to_pylist()) if r == label]
            if not tokens:
                return cls(np.zeros((128, 128)))
            codes = np.frombuffer(("\0" + "\0".join(tokens)).encode(), np.uint8).astype(np.int64)
            pairs = codes[:-1] * 128 + codes[1:]
            counts = np.bincount(pairs[codes[1:] > 0], minlength=128 * 128).reshape(128, 128)
            pair = counts / np.maximum(counts.sum(1, keepdims=True), 1)
            single = counts.sum(0) / counts.sum()
            # No sample has all pairs, so single characters and chance have a say too.
            logs.append(np.log(0.7 * pair + 0.2 * single + 0.1 / 64))
        return cls(logs[0] - logs[1])

    def score(self, token: str) -> float:
        """The logarithm of how much likelier ``token`` is as a random string."""
        codes = np.frombuffer(b"\0" + token.encode(), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].sum())


def labelled_strings(docs: DataFrame, text_column: str = "text", documents: int = 2000, words: int = 10_000) -> DataFrame:
    """``token`` and ``random``: words and identifiers made of them, and as random strings hashes of the words in usual spellings.

    The sample has about as many different texts as named, and those of their
    words whose hashes are smallest.
    """
    text = F.col(f"`{text_column}`").cast("string")
    chosen = docs.select(text.alias("text"), F.xxhash64(text).alias("hash")).where(F.pmod("hash", F.lit(max(1, docs.count()))) < documents)
    few = chosen.groupBy("hash").agg(F.any_value("text").alias("text"))
    found = few.select(F.explode(F.regexp_extract_all("text", F.lit(f"(?<!{_CHARACTER}){_CHARACTER}{{4,}}"), F.lit(0))).alias("word")).distinct()
    found = found.where("not word rlike '[0-9a-f]{24}|AKIA[A-Z0-9]{16}'").orderBy(F.xxhash64("word"), "word").limit(words)
    word, digest = F.lower("word"), F.sha2("word", 256)
    snake, base64 = F.concat_ws("_", word, word), F.base64(F.unhex(digest))
    identifiers = ["word", snake, F.upper(snake), F.concat(word, F.initcap(word)), F.concat_ws("-", word, word), F.concat_ws("/", word, word)]
    random = [F.substring(digest, 1, 40), F.upper(F.substring(digest, 1, 32)), base64, F.translate(base64, "+/=", "-_")]
    return found.select(F.explode(F.array(*identifiers)).alias("token"), F.lit(False).alias("random")).union(found.select(F.explode(F.array(*random)), F.lit(True)))


def secret_spans(text: str, model: RandomnessModel, least: float) -> list[tuple[int, str, int, float | None]]:
    """Start, kind, end and score of each span in order; spans of a pattern have no score."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end(), None) for m in _ASSIGN.finditer(text) if len(m[1]) >= _SHORTEST_VALUE]
    runs = list(_RUN.finditer(text))
    for run in runs:
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            spans += [(m.start(), kind, m.end(), None) for m in pattern.finditer(text, run.start(), run.end())]
    spans.sort(key=lambda s: s[:2])
    named, at, reached = spans[:], 0, 0
    for run in runs:
        while at < len(named) and named[at][0] < run.end():
            reached = max(reached, named[at][2])
            at += 1
        if reached <= run.start() and _LETTER.search(run[0]) and (score := model.score(run[0])) >= least:
            spans.append((run.start(), 3, run.end(), score))
    return [(start, KINDS[kind], end, score) for start, kind, end, score in sorted(spans, key=lambda s: s[:2])]


def with_secrets(docs: DataFrame, model: RandomnessModel, least: float = 10.0, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end (in characters, end exclusive) and score of each span, in order.

    Spans of different patterns may overlap.  A run of at least 20 characters
    that no pattern touches and that has a letter is ``random`` if its score is
    ``least`` or more.  A null or empty text has no secrets.  A column of ``docs``
    named ``secrets`` is replaced; ``keep`` names the columns to return, all by
    default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [secret_spans(text or "", shared.value, least) for text in texts.to_pylist()]
        flat = [span for spans in found for span in spans]
        column = lambda i, kind: pa.array([span[i] for span in flat], kind)
        each = pa.StructArray.from_arrays([column(1, pa.string()), column(0, pa.int32()), column(2, pa.int32()), column(3, pa.float64())], ["kind", "start", "end", "score"])
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), each)]

    return with_text_columns(docs, text_column, "secrets array<struct<kind: string, start: int, end: int, score: double>>", compute, keep)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = with_secrets(docs, RandomnessModel.fit(labelled_strings(docs).toArrow()), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
