"""Group documents whose word shingles largely agree.

Every document gets a MinHash signature.  Documents that agree in all rows of
some band are candidates and meet in the group of the band's smallest member.
There their signatures are compared batch by batch: a pair is given up once
the posterior probability of the wanted similarity falls below the chosen miss
probability.  The pairs that are left are verified on their full shingle sets.

Only links that join separate parts of a group are kept, which is all that the
components need, so a group of many copies yields no more links than members.
A large group is dealt out in shares, each compared with the group's smallest
member; only documents that this leaves apart meet the other shares.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.storage import stored
from skein.llm.words import mixed, shingles, slices, split_words
from skein.operators.common import lookup_join

ROWS, BANDS = 5, 30
#: Signature values compared between two looks at the posterior.
BATCH = 30
#: Largest share of a group, in documents and in shingles, that one task compares.
SHARE_DOCUMENTS, SHARE_SHINGLES = 1000, 1_000_000

_draw = np.random.Generator(np.random.PCG64(11)).integers
_MULTIPLY, _FLIP = (_draw(0, 2**32, ROWS * BANDS, np.uint32) for _ in range(2))
_MULTIPLY |= np.uint32(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of 64-bit hashes."""
    top = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.full(ROWS * BANDS, 2**32 - 1, np.uint32)
    for i in range(0, len(top), 2048):
        low = np.minimum(low, ((top[None, i : i + 2048] ^ _FLIP[:, None]) * _MULTIPLY[:, None]).min(axis=1))
    return low


@lru_cache
def fewest_matches(percent: int, miss_probability: float) -> list[int]:
    """After each batch, the fewest equal values at which a pair stays in play.

    With a uniform prior the similarity after ``m`` of ``n`` equal values has a
    Beta(m + 1, n - m + 1) posterior; its upper tail is a sum of binomials.
    """
    t = percent / 100
    tail = lambda m, n: sum(comb(n + 1, j) * t**j * (1 - t) ** (n + 1 - j) for j in range(m + 1))
    return [next(m for m in range(n + 1) if m == n or tail(m, n) >= miss_probability) for n in range(BATCH, ROWS * BANDS + 1, BATCH)]


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    words = split_words(texts, lower=True)
    hashes, text, _ = shingles(words, n)
    edges = np.searchsorted(text, np.arange(len(words.first)))
    return [np.unique(hashes[lo:hi]) for lo, hi in zip(edges[:-1], edges[1:])]


def _linked(table: pa.Table, percent: int, miss_probability: float, only_leads: bool) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all documents of a group that similar pairs connect, and the part that each row ends up in.

    Rows that are ``joined`` are in one part from the start.  With
    ``only_leads``, the rows that lead are compared with the others and no more.
    """
    ids = table.column("id").to_numpy()
    leads, joined = (table.column(c).to_numpy(zero_copy_only=False) for c in ("leads", "joined"))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
    signs = np.frombuffer(b"".join(x.as_py() for x in table.column("signature")), np.uint32).reshape(len(ids), -1)
    size = np.array([len(s) for s in sets])
    start = np.concatenate([[0], np.cumsum(size)[:-1]])
    known, code = np.unique(np.concatenate(sets), return_inverse=True)
    part, mark, links = np.where(joined, len(ids), np.arange(len(ids))), np.zeros(len(known), bool), []
    least = fewest_matches(percent, miss_probability)
    others = ~leads if only_leads else np.ones(len(ids), bool)
    for x in np.concatenate([np.flatnonzero(leads), np.arange(0 if only_leads else len(ids))]):
        rest = np.flatnonzero(others & (part != part[x]))
        equal = np.zeros(len(rest), np.int64)
        for k, m in enumerate(least):
            span = slice(k * BATCH, (k + 1) * BATCH)
            equal += (signs[rest, span] == signs[x, span]).sum(axis=1)
            rest, equal = rest[equal >= m], equal[equal >= m]
        if not len(rest):
            continue
        own = code[start[x] : start[x] + size[x]]
        mark[own] = True
        if len(rest) * 4 > len(ids):
            common = np.add.reduceat(mark[code], start)[rest]
        else:
            common = np.array([mark[code[start[y] : start[y] + size[y]]].sum() for y in rest])
        mark[own] = False
        for y in rest[100 * common >= percent * (size[x] + size[rest] - common)]:
            if part[y] != part[x]:
                part[part == part[y]] = part[x]
                links.append((int(ids[x]), int(ids[y])))
    return links, part


def _link_table(key: tuple, links: list[tuple[int, int | None]]) -> pa.Table:
    a, b = (pa.array([x[i] for x in links], pa.int64()) for i in (0, 1))
    return pa.table({"leader": pa.array([key[0].as_py()] * len(links), pa.int64()), "a": a, "b": b})


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80, miss_probability: float = 1e-6) -> DataFrame:
    """Link documents whose sets of ``shingle_words``-word shingles share ``percent`` % of their union.

    Returns for every row the id, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (true for
    that one).  A-Z count as a-z; words are separated by ASCII white space; a
    text of fewer words has its whole word sequence as its one shingle.  Null
    texts and texts without words are linked with nothing.  Rows that share an
    id share a place among the links.  Rows without an id are returned with a
    null component, linked with nothing and kept.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    salt = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def describe(batches):
        for batch in slices(batches, "text"):
            sets = _sets(batch.column("text"), shingle_words)
            one = [int(mixed(s).sum().view(np.int64)) if len(s) else None for s in sets]
            two = [int(np.bitwise_xor.reduce(mixed(s + np.uint64(9))).view(np.int64)) if len(s) else None for s in sets]
            bands = []
            for s in sets:
                value = signature(s).reshape(BANDS, ROWS).astype(np.uint64)
                total = salt.copy()
                for r in range(ROWS):
                    total = mixed(total * np.uint64(3) + value[:, r])
                bands.append(total.view(np.int64) if len(s) else None)
            yield pa.record_batch({"id": batch.column("id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "one": pa.array(one, pa.int64()), "two": pa.array(two, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    described = stored(rows.mapInArrow(describe, "id long, n_shingles long, one long, two long, bands array<long>"))
    known = described.where("id is not null and one is not null")
    equal = known.groupBy("one", "two").agg(F.min("id").alias("copy_of"), F.first("bands").alias("bands"))
    banded = equal.select(F.col("copy_of").alias("id"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").drop("last")
    pairs = banded.join(leaders, "band").select("leader", "id").distinct()
    members = stored(pairs)

    def with_sets(batches):
        for batch in slices(batches, "text"):
            sets = _sets(batch.column("text"), shingle_words)
            full = [i for i, s in enumerate(sets) if len(s)]
            yield pa.record_batch({"id": batch.column("id").take(pa.array(full, pa.int64())), "n": pa.array([len(sets[i]) for i in full], pa.int64()), "shingles": pa.array([sets[i].tobytes() for i in full], pa.binary()), "signature": pa.array([signature(sets[i]).tobytes() for i in full], pa.binary())})

    def compare(placed: DataFrame, link) -> DataFrame:
        wanted = rows.join(placed.select("id").distinct(), "id")
        sets = wanted.select("id", "text").mapInArrow(with_sets, "id long, n long, shingles binary, signature binary")
        return placed.join(sets, "id").groupBy("leader", "share").applyInArrow(link, "leader long, a long, b long")

    sizes = known.groupBy("id").agg(F.sum("n_shingles").alias("n"))

    def shares_of(pairs: DataFrame) -> DataFrame:
        """Into how many shares the documents of each leader are dealt."""
        shares = F.greatest(F.ceil(F.count("*") / SHARE_DOCUMENTS), F.ceil(F.sum("n") / SHARE_SHINGLES))
        return pairs.join(sizes, "id").groupBy("leader").agg(shares.cast("int").alias("shares"))

    def link_share(key, table):
        """Links within a share; a document that they leave apart from the leader is returned without a partner."""
        links, part = _linked(table, percent, miss_probability, only_leads=False)
        leads = table.column("leads").to_numpy(zero_copy_only=False)
        if table.column("shares")[0].as_py() > 1:
            links += [(int(x), None) for x in table.column("id").to_numpy()[~np.isin(part, part[leads])]]
        return _link_table(key, links)

    def link_apart(key, table):
        """Links from documents that were left apart to the documents of one share."""
        return _link_table(key, _linked(table, percent, miss_probability, only_leads=True)[0])

    large = stored(shares_of(members).where("shares > 1"))
    dealt = lookup_join(members, large, "leader", max_broadcast_bytes=32 << 20).fillna(1, ["shares"])
    share, every_share = F.pmod(F.xxhash64("id"), F.col("shares")).cast("int"), F.sequence(F.lit(0), F.col("shares") - 1)
    leads = F.col("id") == F.col("leader")
    placed = dealt.select("leader", "id", "shares", leads.alias("leads"), F.lit(False).alias("joined"), F.explode(F.when(leads, every_share).otherwise(F.array(share))).alias("share"))
    compared = stored(compare(placed, link_share))
    links = compared.where("b is not null").select("a", "b")

    apart = compared.where("b is null").select("leader", F.col("a").alias("id")).distinct()
    if not apart.isEmpty():
        chunks = stored(shares_of(apart).withColumnRenamed("shares", "chunks"))
        again = lookup_join(dealt, chunks, "leader", "inner", 32 << 20).join(apart.withColumn("apart", F.lit(True)), ["leader", "id"], "left").fillna(False, ["apart"])
        chunk, every_chunk = F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")).cast("int"), F.sequence(F.lit(0), F.col("chunks") - 1)
        place = lambda c, s, leads: F.struct((c.cast("long") * F.col("shares") + s).alias("share"), F.lit(leads).alias("leads"))
        as_member = F.transform(every_chunk, lambda c: place(c, share, False))
        as_lead = F.transform(F.filter(every_share, lambda s: F.col("apart")), lambda s: place(chunk, s, True))
        cells = again.select("leader", "id", (~F.col("apart")).alias("joined"), F.inline(F.concat(as_member, as_lead)))
        links = links.unionByName(compare(cells, link_apart).select("a", "b"))
    parts = connected_components(links).withColumnsRenamed({"node": "copy_of"})
    placed_sets = equal.select("one", "two", "copy_of").join(parts, "copy_of", "left").select("one", "two", F.coalesce("component", "copy_of").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    found = described.drop("bands").join(placed_sets, ["one", "two"], "left").select(F.col("id"), "n_shingles", component.alias("component_id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def documents_with_near_copies(spark, data_dir: str) -> DataFrame:
    """The group of near copies of every document, at 85 % common three-word shingles."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=85)
