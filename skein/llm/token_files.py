"""Token ids of a corpus as ORC files.

Documents are written in id order.  ORC packs the ids with its integer
run-length encoding, splits files into stripes that are read in parallel, and
keeps minima, maxima and Bloom filters of document ids, so a reader looking for
some documents passes over the rest.  Words repeat far more often than they are
new, so each Python worker remembers the ids of words it has met.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from skein.llm.word_memory import WordMemory
from skein.llm.words import slices, split_words, text_bytes
from skein.session import fresh_dir

#: Punctuation that begins a new token after a letter.
MARKS = b".,;:!?"


class WordEncoder:
    """Encodes texts word by word.

    For tokenizers that ignore case, and whose tokens end at white space and
    between a letter and the marks of :data:`MARKS`.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        ids_of = lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.memory = WordMemory(lambda words: (ids_of(words), [0.0] * len(words)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of the texts."""
        special = b"<|" in text_bytes(texts)[0].tobytes()  # names of special tokens keep their case
        words = split_words(texts, lower=not special, cut=MARKS)
        ids, size, _ = self.memory.look_up(words)
        return ids, np.concatenate([[0], np.cumsum(size)])[words.first]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the documents in ascending id order to ORC files in ``path``.

    ``tokenizer_path`` is a definition file of the ``tokenizers`` library that
    fits :class:`WordEncoder`.  The files hold the id, ``place`` (ids before the
    document in the files of its part), ``n_tokens`` and ``ids``.  A null text
    has the end id alone; null ids come first.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def encode(batches):
        place = 0
        for batch in slices(batches, "text"):
            ids, bounds = _encoder(definition.value).encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bounds[:-1] + place), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))], names=names)
            place += int(bounds[-1])

    names = [id_column, "place", "n_tokens", "ids"]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).orderBy("id")
    schema = StructType().add(id_column, rows.schema["id"].dataType).add("place", "long").add("n_tokens", "long").add("ids", ArrayType(IntegerType()))
    options = {"orc.bloom.filter.columns": id_column, "orc.row.index.stride": "1000", "compression": "zstd"}
    rows.mapInArrow(encode, schema).write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_tokens` with ``start``, the number of ids before each in the whole corpus."""
    rows = spark.read.orc(path).withColumn("part", F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("held")).select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("place")).drop("part", "earlier", "place")


def _checksums(batches):
    for batch in batches:
        ids = batch.column("ids")
        flat, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(flat[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the ids of every document lie in the token files, with their number and checksum, read back from the files."""
    path = fresh_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids").mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
