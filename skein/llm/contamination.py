"""Find passages of benchmark items in documents.

An item is the set of its distinct word shingles.  A document has the item if
some window of it, as long as the item, holds enough of these shingles.  The
item's shingles are ordered by how often the corpus has them: a document that
holds enough must hold one of the rarest few, so only those are joined.  A
document too short for the shingles is passed over, and what is left is
verified window by window.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.storage import stored
from skein.llm.words import LETTER_OR_DIGIT, shingles, slices, split_words

#: Size of the filter that every task gets: one bit for each value of this many top bits of a shingle's hash.
FILTER_BITS = 24


def _shingle_rows(widths: list[int], in_filter=None):
    """Rows of texts with their word count and the places and hashes of their shingles.

    Without a filter a text shorter than the one width is a shingle itself;
    with one, only whole shingles of each width that the filter holds are given.
    """

    def rows(batches):
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), LETTER_OR_DIGIT, lower=True)
            parts = []
            for width in widths:
                token, text, at = shingles(words, width, whole_if_short=in_filter is None)
                if in_filter is not None:
                    slot = (token >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    hit = np.flatnonzero(in_filter.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                    token, text, at = token[hit], text[hit], at[hit]
                parts.append((token, text, at))
            token, text, at = (np.concatenate(x) for x in zip(*parts))
            if len(widths) > 1:
                order = np.argsort(text, kind="stable")
                token, text, at = token[order], text[order], at[order]
            bounds = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch({"id": batch.column("id"), "n_words": pa.array(np.diff(words.first), pa.int64()), "at": pa.ListArray.from_arrays(bounds, pa.array(at, pa.int64())), "token": pa.ListArray.from_arrays(bounds, pa.array(token.view(np.int64)))})

    return rows


def _filter_of(tokens: DataFrame) -> np.ndarray:
    """A bit for each top part of a hash that occurs; its size does not depend on the number of tokens."""
    slots = tokens.select(F.shiftrightunsigned("token", 64 - FILTER_BITS).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 32 as int))")
    words = slots.groupBy(F.shiftright("slot", 5).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(2 ** (FILTER_BITS - 5), np.uint32)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return out.view(np.uint8)


def _windows_with_enough(found: list[tuple[int, int]], span: int, needed: int) -> set[int]:
    """Places of shingles in windows of ``span`` places that hold ``needed`` distinct ones; ``found`` has places and hashes in order."""
    inside, lo, out = Counter(), 0, set()
    for hi, (at, token) in enumerate(found):
        inside[token] += 1
        while found[lo][0] <= at - span:
            inside[found[lo][1]] -= 1
            inside += Counter()
            lo += 1
        if len(inside) >= needed:
            out.update(x for x, _ in (found[lo : hi + 1] if needed > 1 else found[hi : hi + 1]))
    return out


def _verify(batches):
    """For each document, the items it has and the words they cover."""
    for batch in batches:
        rows, items, covered, counts = [], [], [], []
        for row, found in zip(batch.column("row").to_pylist(), batch.column("found").to_pylist()):
            by_item: dict = {}
            for x in found:
                by_item.setdefault((x["item"], x["item_id"], x["width"], x["span"], x["needed"]), []).append((x["at"], x["token"]))
            words, has = set(), set()
            for (_, item_id, width, span, needed), places in by_item.items():
                if at := _windows_with_enough(sorted(places), span, needed):
                    has.add(item_id)
                    words.update(a + k for a in at for k in range(width))
            if words:
                edges = sorted(words)
                starts = [w for w in edges if w - 1 not in words]
                ends = [w + 1 for w in edges if w + 1 not in words]
                rows.append(row)
                items.append(sorted(x for x in has if x is not None))
                covered.append([{"start": s, "end": e} for s, e in zip(starts, ends)])
                counts.append(len(words))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.record_batch({"row": pa.array(rows, pa.int64()), "n_hit": pa.array(counts, pa.int64()), "items": pa.array(items, pa.list_(pa.string())), "spans": pa.array(covered, pa.list_(span))})


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text", shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Find items of which a document's window of equal length holds a share of ``containment`` of the shingles.

    At least one shingle is needed, so a containment of 0 finds every passage
    of ``shingle_words`` words that an item and a document share.  Returns for
    every row of ``docs`` the id, ``n_words``, ``n_hit`` (words inside found
    shingles), ``items`` (ids of the items found, as sorted strings) and
    ``spans`` (word ranges hit, end exclusive).  Words are runs of ASCII
    letters and digits and of characters beyond ASCII, A-Z as a-z.  An item of
    fewer words than a shingle, but not none, is one shingle.  Null texts have
    no words; an item without an id marks words but is not listed; an item
    listed twice counts once.
    """
    listed = items.select(F.col(item_id_column).cast("string").alias("id"), F.col(item_text_column).cast("string").alias("text")).distinct()
    shape = "id string, n_words long, at array<long>, token array<long>"
    each = listed.mapInArrow(_shingle_rows([shingle_words]), shape).where("n_words > 0")
    tokens = stored(
        each.select(F.xxhash64("id", "token").alias("item"), F.col("id").alias("item_id"), F.least("n_words", F.lit(shingle_words)).alias("width"), "n_words", F.explode(F.array_distinct("token")).alias("token"))
        .withColumn("distinct", F.count("*").over(Window.partitionBy("item")))
        .select("item", "item_id", "width", "token", "distinct", (F.col("n_words") - F.col("width") + 1).alias("span"), F.greatest(F.lit(1), F.ceil(F.col("distinct") * containment - 1e-9)).cast("long").alias("needed"))
    )
    spark = docs.sparkSession
    widths = [r[0] for r in tokens.select("width").distinct().collect()] or [shingle_words]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    in_filter = spark.sparkContext.broadcast(_filter_of(tokens))
    shape = shape.replace("id string", f"id {id_type}")
    searched = stored(rows.mapInArrow(_shingle_rows(widths, in_filter), shape).withColumn("row", F.monotonically_increasing_id()))

    hits = searched.where(F.size("token") > 0).select("row", F.col("n_words").alias("has"), F.inline(F.arrays_zip("at", "token")))
    often = hits.groupBy("token").agg(F.count("*").alias("often"))
    by_rarity = Window.partitionBy("item").orderBy(F.coalesce("often", F.lit(0)), "token")
    prefix = tokens.join(often, "token", "left").withColumn("place", F.row_number().over(by_rarity)).where("place <= distinct - needed + 1")
    candidates = hits.join(prefix, "token").where("has >= needed + width - 1").select("row", "item").distinct()
    found = hits.join(tokens, "token").join(candidates, ["row", "item"], "left_semi")
    grouped = found.groupBy("row").agg(F.collect_list(F.struct("item", "item_id", "width", "span", "needed", "at", "token")).alias("found"))
    verified = grouped.mapInArrow(_verify, "row long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>")
    out = searched.select("row", "id", "n_words").join(verified, "row", "left")
    return out.select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"))


def documents_with_benchmark_passages(spark, data_dir: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item, or a whole shorter item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_items(docs, items, shingle_words=10, containment=0)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
