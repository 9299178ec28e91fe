"""Exact search for the vectors with the largest inner product.

Vectors lie in blocks as in a vector-approximation file: each component is
rounded down to a cell, and one product with the cells bounds the score of
every vector from both sides.  Exact vectors are then read from the highest
bound down until no unread one can be among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.common import top_per_group

#: Vectors in a block, queries that meet a block at once, and cells that span a block's values.
BLOCK, QUERIES, CELLS = 8192, 4096, 64
#: Queries whose bounds are held together.
STEP = 256


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size.max(initial=1)))
    row = np.repeat(np.arange(len(vectors)), size)
    flat = vectors.flatten().to_numpy().astype(np.float64)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = np.floor(flat * scale)
    return out


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < 2**53:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """For each query, the ``k`` best (query, id, score) of the block, ties to smaller ids, without the query's own id."""
    low = vectors.min(initial=0)
    width = max(1.0, np.ceil((vectors.max(initial=0) - low + 1) / CELLS))
    cells = np.floor((vectors - low) / width)
    out = []
    for lo in range(0, len(queries), STEP):
        part = queries[lo : lo + STEP]
        least = width * (part @ cells.T) + low * part.sum(axis=1, keepdims=True) + (width - 1) * np.minimum(part, 0).sum(axis=1, keepdims=True)
        slack = (width - 1) * np.abs(part).sum(axis=1)
        for query_id, query, bound, more in zip(query_ids[lo : lo + STEP], part, least, slack):
            bound[ids == query_id] = -np.inf
            certain = np.partition(bound, -k)[-k] if len(bound) > k else -np.inf
            near = np.flatnonzero((bound > -np.inf) & (bound + more >= certain))
            near = near[np.argsort(-bound[near], kind="stable")]
            best_ids, best, at, take = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 8 * k
            while at < len(near) and (len(best) < k or bound[near[at]] + more >= best[-1]):
                read = near[at : at + take]
                best_ids, best = np.concatenate([best_ids, ids[read]]), np.concatenate([best, _products(vectors[read], query)])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best, at, take = best_ids[order], best[order], at + take, take * 2
            out += [(int(query_id), int(i), int(s)) for i, s in zip(best_ids, best)]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, other than those of its own id.

    Components count as whole numbers, ``scale`` times their value rounded
    down.  Returns ``query_id``, ``rank`` from 1, the id and ``score``; ties go
    to smaller ids.  Null vectors, those with null or non-finite components and
    those without an id take no part; a shorter vector ends in zeros.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    narrow = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(usable)
    vectors, queries = narrow(vectors), narrow(queries)
    blocks, parts = vectors.count() // BLOCK + 1, queries.count() // QUERIES + 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.select("id", "vector", dealt(blocks).alias("block"), every(parts).alias("part"))
    asked = queries.select("id", "vector", dealt(parts).alias("part"), every(blocks).alias("block"))

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and part.num_rows:
            a, b = _matrix(block.column("vector"), scale), _matrix(part.column("vector"), scale)
            shared = min(a.shape[1], b.shape[1])
            found = best_of_block(block.column("id").to_numpy(), a[:, :shared], part.column("id").to_numpy(), b[:, :shared], k)
        return pa.table({c: pa.array([row[i] for row in found], pa.int64()) for i, c in enumerate(("query_id", "id", "score"))})

    found = stored.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, "query_id long, id long, score long")
    ranked = top_per_group(found, ["query_id"], [F.desc("score"), F.asc("id")], k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
