"""Prepare a document table for training a language model, stage by stage.

Each stage takes the documents that the one before has kept, as a Parquet
table, and returns those it keeps.  All but the last return the columns of the
document table: ``doc_id``, ``text`` and any others, such as ``lang`` and
``n_chars``.  Each row is judged for itself, whether its id is missing or shared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.contamination import find_items
from skein.llm.language import fit_language_model, with_language
from skein.llm.near_copies import near_copies
from skein.llm.packing import packed, unpacked
from skein.llm.personal_data import masked
from skein.llm.pieces import WAYS, with_pieces
from skein.llm.storage import stored
from skein.operators.common import lookup_join
from skein.session import fresh_dir

#: Score from which the language found in a text replaces its label.
CLEAR = 0.99

#: Bytes of rows that Spark hands to Python at once; texts can be long, and workers share an executor's memory.
AT_ONCE = "1m"


def _small_batches(spark: SparkSession) -> None:
    """Set :data:`AT_ONCE` for this session; it holds when a stage's result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", AT_ONCE)


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, with ``_row``: a number that each row has alone and keeps whenever it is read.

    The driver lists the files, as it does to read them.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    row = F.shiftleft("_number", 40) + F.col("_index")
    return lookup_join(placed, numbers, "_file", "inner").select(*docs.columns, row.alias("_row"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` other than the rows in ``dropped``."""
    return lookup_join(docs, stored(dropped.select("_row")), "_row", "left_anti", max_broadcast_bytes=32 << 20).drop("_row")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language, having no letter; name the language where it is missing or clearly another."""
    _small_batches(spark)
    others = [c for c in docs.columns if c not in ("text", "lang")]
    rows = docs.select(*packed(others), "text", "lang")
    found = with_language(rows, fit_language_model(docs)).where("lang_pred is null or lang_pred <> 'und'")
    language = F.when(F.col("score") >= CLEAR, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred")).alias("lang")
    own = dict(zip(others, unpacked(others))) | {"text": F.col("text"), "lang": language}
    return found.select(*(own[c] for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles: the first row of the smallest id."""
    _small_batches(spark)
    rows = _with_row(docs)
    found = stored(near_copies(rows, "_row").select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = found.groupBy("component_id").agg(F.min(order)["_row"].alias("first"), F.count("*").alias("n")).where("n > 1")
    return _without(rows, lookup_join(found, stored(groups), "component_id", "inner", 32 << 20).where("_row <> first"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a passage that holds 80 % of a benchmark item's five-word shingles."""
    _small_batches(spark)
    rows = _with_row(docs)
    found = find_items(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "_row")
    return _without(rows, found.where("n_hit > 0"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = masked(docs)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of each text in the model's own segmentation; ``segmentations`` has the likeliest others too, to train with; ``exact`` says that the ids decode to the text."""
    _small_batches(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = with_pieces(docs, model, n_best=WAYS, keep=["doc_id", "lang", "text"])
    return found.select("doc_id", "lang", F.col("segmentations")[0]["ids"].alias("ids"), "segmentations", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``, each one's result stored in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
