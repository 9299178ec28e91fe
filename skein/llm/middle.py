"""Move the middle of texts to their end, to train a model to fill it in.

A text is cut at two word ends into prefix, middle and suffix.  ``<P>``, ``<M>``
and ``<S>`` are put before them, and one rotation in place brings the parts into
the order of the chosen form: ``psm`` exchanges middle and suffix, ``spm`` moves
the suffix to the front.  The opposite rotation restores the text exactly.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.scored import with_computed
from skein.llm.words import NOT_SPACE, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def rotate(row: bytearray, start: int, inner: int, end: int) -> None:
    """Exchange ``row[start:inner]`` and ``row[inner:end]`` in place: reverse each, then both together."""
    view = np.frombuffer(row, np.uint8)
    for low, high in ((start, inner), (inner, end), (start, end)):
        half = (high - low) // 2
        front, back = view[low : low + half], view[high - half : high][::-1]
        kept = front.copy()
        front[:] = back
        back[:] = kept


def rearranged(text: bytes, first: int, second: int, form: str) -> bytearray:
    """``text``, cut after ``first`` and ``second`` bytes, in the order of ``form``."""
    row = bytearray(text)
    for place, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        row[place:place] = mark
    suffix = second + len(PREFIX + MIDDLE)
    rotate(row, first + len(PREFIX) if form == "psm" else 0, suffix, len(row))
    return row


def original(output: bytes, form: str) -> bytes:
    """The text that :func:`rearranged` was given."""
    if form == "plain":
        return output
    row = bytearray(output)
    if form == "psm":
        start, inner = row.index(SUFFIX), row.index(MIDDLE)
    else:
        start, inner = 0, row.index(PREFIX)
    rotate(row, start, inner, len(row))
    for place in (len(row) - (inner - start), row.index(MIDDLE), 0):
        del row[place : place + len(PREFIX)]
    return bytes(row)


def _word_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units end, a word with the white space before it or white space at a text's end, and the first unit of each text."""
    word, ends = NOT_SPACE[data], np.zeros(len(data) + 1, bool)
    ends[1:-1] = word[:-1] & ~word[1:]
    ends[bounds[1:][np.diff(bounds) > 0]] = True
    ends = np.flatnonzero(ends)
    return ends, np.searchsorted(ends, bounds, "right")


def with_middle_last(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, text_column: str = "text", id_column: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``output``, the rearranged text, and how it was made.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these in
    the form ``spm`` and the others in ``psm``.  The rest, empty texts and those
    that hold a mark already are ``plain`` and stay as they are.  Choices and cuts
    depend on ``seed`` and the id alone, so rows that share an id, or have none,
    are cut alike.  A null text counts as an empty one.

    ``n_units`` counts the places to cut, ``prefix_chars`` and ``middle_chars``
    are null for plain texts.  Columns of ``docs`` with the names of the new ones
    are replaced; ``keep`` names the columns to return, all by default.
    """

    def compute(texts: pa.Array, ids: pa.Array) -> list[pa.Array]:
        data, bounds = text_bytes(texts)
        ends, unit = _word_ends(data, bounds)
        n = np.diff(unit)
        draws = np.frombuffer(b"".join(sha256(f"{seed}:{i}".encode()).digest() for i in ids.to_pylist()), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        cuts = np.where(cuts > 0, np.append(ends, 0)[unit[:-1, None] + cuts - 1], bounds[:-1, None])
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        sizes = np.diff(chars[np.column_stack([bounds[:-1], cuts])], axis=1)
        forms, outputs = [], []
        for lo, hi, (first, second), (_, _, chosen, order) in zip(bounds[:-1].tolist(), bounds[1:].tolist(), cuts.tolist(), draws.tolist()):
            text = data[lo:hi].tobytes()
            if not text or chosen % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                forms.append("plain")
                outputs.append(text)
            else:
                forms.append("spm" if order % 100 < suffix_first else "psm")
                outputs.append(bytes(rearranged(text, first - lo, second - lo, forms[-1])))
        plain = np.array(forms) == "plain"
        return [pa.array(n, pa.int64()), pa.array(forms, pa.string()), *(pa.array(sizes[:, i], pa.int64(), mask=plain) for i in (0, 1)), pa.array(outputs, pa.binary()).cast(pa.string())]

    inputs = [F.col(f"`{text_column}`").cast("string"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))]
    return with_computed(docs, inputs, "n_units long, form string, prefix_chars long, middle_chars long, output string", compute, keep)


def restored(rows: DataFrame, into: str = "restored", keep: list[str] | None = None) -> DataFrame:
    """``rows`` of :func:`with_middle_last` with the original texts, made from ``output`` and ``form`` alone."""

    def compute(outputs: pa.Array, forms: pa.Array) -> list[pa.Array]:
        texts = [original(o, f) for o, f in zip(outputs.cast(pa.binary()).to_pylist(), forms.to_pylist())]
        return [pa.array(texts, pa.binary()).cast(pa.string())]

    return with_computed(rows, [F.col("output"), F.col("form")], f"`{into}` string", compute, keep)


def documents_with_middle_last(spark, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    found = with_middle_last(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    found = restored(found.withColumn("output_sha256", F.sha2("output", 256)), keep=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output_sha256"])
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("restored", 256).alias("restored_sha256"))
