"""Artist similarity by overlap of listener sets or of play counts, top
neighbours per artist, and recommendations drawn from them.

Artists are dealt into blocks of about ``chunk_size``, and listeners into
slices.  For each pair of blocks one task counts the listeners that any two of
their artists share, in a table of numbers, slice by slice.  So no task holds
more than two blocks' share of the listens, however many a listener or an
artist has, and pairs of artists are never shuffled one by one: only the
nearest few of each artist in each block leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.common import DEFAULT_BROADCAST_BYTES, lookup_join, top_per_group
from skein.session import shared_dir

#: Artists per block.
DEFAULT_CHUNK_SIZE = 2048
#: Memberships per slice of listeners, and pairs of them that are counted at once.
_SLICE, _AT_ONCE = 1 << 18, 1 << 22
#: Played artists whose candidates are scored in one task.
_PLAYED_PER_PART = 1 << 14
#: What is known of each member of a block, an array each: these shuffle in about half the bytes of an array of records.
_MEMBER = ("_number", "_place", "_weight")
_FOUND = "_i int, _a int, _j int, _b int, shared long, overlap double, similarity double"


def _add_pairs(shared: np.ndarray, overlap: np.ndarray | None, left: list[np.ndarray], right: list[np.ndarray]) -> None:
    """Count every pair of a left and a right item with the same member; each side has members, places and weights."""
    order = np.argsort(right[0], kind="stable")
    members, places, weights = (x[order] for x in right)
    first = np.searchsorted(members, left[0])
    size = np.searchsorted(members, left[0], "right") - first
    ends = np.cumsum(size)
    at = 0
    while at < len(size):
        done = ends[at] - size[at]
        to = max(at + 1, int(np.searchsorted(ends, done + _AT_ONCE, "right")))
        n = size[at:to]
        other = np.repeat(first[at:to] - (ends[at:to] - n - done), n) + np.arange(n.sum())
        cell = np.repeat(left[1][at:to].astype(np.int64) * shared.shape[1], n) + places[other]
        shared += np.bincount(cell, minlength=shared.size).reshape(shared.shape)
        if overlap is not None:
            low = np.minimum(np.repeat(left[2][at:to], n), weights[other])
            overlap += np.bincount(cell, low, shared.size).reshape(shared.shape)
        at = to


def _highest(similarity: np.ndarray, k: int) -> np.ndarray:
    """Which ``k`` values above 0 are the highest of each row, the first ones among equals."""
    if similarity.shape[1] <= k:
        return similarity > 0
    least = np.partition(similarity, -k, axis=1)[:, -k, None]
    above, equal = similarity > least, (similarity == least) & (similarity > 0)
    return above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(1, keepdims=True))


def _pair_counter(k: int | None, weighted: bool) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts for a pair of blocks: all pairs of items once, or with ``k`` the nearest of each item."""

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = (x.as_py() for x in key)
        shared = overlap = sizes = None
        for batch in batches:
            for row in range(batch.num_rows):
                if shared is None:
                    sizes = [batch.column(c)[row].values.to_numpy() for c in ("_sizes_i", "_sizes_j")]
                    shared = np.zeros((len(sizes[0]), len(sizes[1])), np.int64)
                    overlap = np.zeros(shared.shape) if weighted else None
                left, right = ([batch.column(c)[row][f].values.to_numpy() for f in _MEMBER] for c in ("_left", "_left" if i == j else "_right"))
                _add_pairs(shared, overlap, left, right)
        if i == j:
            np.fill_diagonal(shared, 0)
        low = shared if overlap is None else overlap
        # Strips of rows keep the tables of similarities small.
        turns = [(i, j, shared, low, *sizes)] + ([(j, i, shared.T, low.T, *sizes[::-1])] if k and i != j else [])
        for own, other, n, both, size_a, size_b in turns:
            for at in range(0, len(n), 256):
                some, part = n[at : at + 256], both[at : at + 256].astype(float)
                similarity = np.where(some > 0, part / np.where(some > 0, size_a[at : at + 256, None] + size_b - part, 1.0), 0.0)
                a, b = np.nonzero(_highest(similarity, k) if k else some)
                if not k and i == j:
                    a, b = a[a + at < b], b[a + at < b]
                columns = [np.full(len(a), own, np.int32), (a + at).astype(np.int32), np.full(len(a), other, np.int32), b.astype(np.int32), some[a, b], part[a, b], similarity[a, b]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_i", "_a", "_j", "_b", "shared", "overlap", "similarity"])

    return count


def _pairs(memberships: DataFrame, sizes: DataFrame, item: str, member: str, chunk_size: int, max_broadcast_bytes: int | None, weight: str | None, k: int | None) -> DataFrame:
    """``(a, b, shared, overlap, similarity)`` for pairs of items with a member in common, where similarity is
    the ``overlap`` over the rest of both items' sizes; ``sizes`` holds one ``(item, size)`` row per item.

    Without ``k``, every unordered pair; with it, at least the ``k`` nearest of each item ``a``.
    """
    shared_dir(memberships.sparkSession)
    n_blocks = -(-sizes.count() // chunk_size) or 1
    n_slices = -(-memberships.count() // _SLICE) or 1
    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int")
    place = F.row_number().over(Window.partitionBy("_block").orderBy("item")) - 1
    items = sizes.where("item is not null").withColumn("_block", block).withColumn("_place", place).checkpoint()  # read several times below
    block_sizes = items.groupBy("_block").agg(F.sort_array(F.collect_list(F.struct("_place", F.col("size").cast("double").alias("size"))))["size"].alias("_sizes"))
    placed = lookup_join(
        memberships.where(F.col(member).isNotNull()).select(F.col(member).alias("_member"), F.col(item).alias("item"), (F.col(weight) if weight else F.lit(1)).cast("double").alias("_weight")),
        items.select("item", "_block", "_place"), "item", "inner", max_broadcast_bytes,
    ).withColumn("_slice", F.pmod(F.xxhash64("_member"), F.lit(n_slices)).cast("int"))
    number = F.dense_rank().over(Window.partitionBy("_slice").orderBy("_member"))
    packed = (
        placed.withColumn("_number", number)
        .groupBy("_slice", "_block")
        .agg(F.collect_list(F.struct(*_MEMBER)).alias("_members"))
        .withColumn("_members", F.struct(*[F.col("_members")[f].alias(f) for f in _MEMBER]))
        .join(F.broadcast(block_sizes) if n_blocks <= 64 else block_sizes, "_block")
        .checkpoint()
    )
    left = packed.select("_slice", F.col("_block").alias("_i"), F.col("_members").alias("_left"), F.col("_sizes").alias("_sizes_i"))
    right = packed.select("_slice", F.col("_block").alias("_j"), F.col("_members").alias("_right"), F.col("_sizes").alias("_sizes_j"))
    both = left.join(right, "_slice").where("_i <= _j").drop("_slice")
    both = both.withColumn("_right", F.when(F.col("_i") < F.col("_j"), F.col("_right")))  # a block paired with itself moves once
    # As many parts as pairs of blocks: these are small to move but long to count.
    both = both.repartition(min(n_blocks * (n_blocks + 1), 2000), "_i", "_j")
    found = both.groupBy("_i", "_j").applyInArrow(_pair_counter(k, weight is not None), _FOUND)
    for side, place, name in (("_i", "_a", "a"), ("_j", "_b", "b")):
        names = items.select(F.col("_block").alias(side), F.col("_place").alias(place), F.col("item").alias(name))
        found = lookup_join(found, names, [side, place], "inner", max_broadcast_bytes)
    return found.select("a", "b", "shared", "overlap", "similarity")


def shared_listeners(
    memberships: DataFrame,
    item: str = "artist_name",
    member: str = "user_id",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
    weight: str | None = None,
) -> DataFrame:
    """``(a, b, shared)`` for every unordered pair a < b of items with at least
    one member in common; ``memberships`` holds distinct (member, item) rows.

    With a ``weight`` column, ``overlap`` adds up the smaller of the two
    weights over the shared members.
    """
    sizes = memberships.groupBy(F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("size"))
    pairs = _pairs(memberships, sizes, item, member, chunk_size, max_broadcast_bytes, weight, None)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared", *(["overlap"] if weight else []))


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """``(a, rank, b, shared, similarity)``: the ``k`` items most similar to each item, ties to the smaller name."""
    ranked = top_per_group(pairs, ["a"], [F.desc("similarity"), F.asc("b")], k)
    return ranked.select("a", F.col("rank").cast("int").alias("rank"), "b", "shared", "similarity")


def jaccard_neighbours(
    memberships: DataFrame,
    k: int = 10,
    item: str = "artist_name",
    member: str = "user_id",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """For every item, the ``k`` items with the greatest Jaccard index of their
    member sets (ties to the smaller name), with the shared member count."""
    shared_dir(memberships.sparkSession)
    distinct = memberships.select(member, item).distinct().checkpoint()  # read several times below
    sizes = distinct.groupBy(F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("size"))
    nearest = _nearest(_pairs(distinct, sizes, item, member, chunk_size, max_broadcast_bytes, None, k), k)
    return nearest.select(
        F.col("a").alias(item),
        "rank",
        F.col("b").alias("similar_" + item.split("_")[0]),
        "shared",
        F.col("similarity").alias("jaccard"),
    )


def played_artists(plays: DataFrame) -> DataFrame:
    """``(user_id, artist, plays)`` for every artist that a user's lines give more than 0 plays in sum.

    Sums are exact before they become doubles, so large counts neither overflow nor cancel out wrongly.
    """
    total = F.sum(F.col("plays").cast("decimal(19,0)"))
    return plays.groupBy("user_id", "artist").agg(total.alias("plays")).where("plays > 0").withColumn("plays", F.col("plays").cast("double"))


def neighbours_by_plays(
    played: DataFrame,
    k: int = 10,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """For every artist, the ``k`` artists that the same users play most alike.

    ``played`` comes from :func:`played_artists` and is read several times, so
    it should be stored.  The similarity of two artists is the sum over users
    of the smaller of their play counts, divided by the sum of the greater.
    """
    sizes = played.groupBy(F.col("artist").alias("item")).agg(F.sum("plays").alias("size"))
    nearest = _nearest(_pairs(played, sizes, "artist", "user_id", chunk_size, max_broadcast_bytes, "plays", k), k)
    return nearest.select(F.col("a").alias("artist"), "rank", F.col("b").alias("similar_artist"), "shared", "similarity")


def recommended_artists(
    played: DataFrame,
    neighbours: DataFrame,
    k: int = 10,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """The ``k`` artists that suit each user best among those the user has not played.

    An artist scores the similarity to each played artist that has it as a
    neighbour; ``sources`` counts these.  Scores add up as decimals, so they do
    not depend on the order of rows.

    Played artists are dealt out by user before they meet their neighbours, so
    the many candidates are added up, filtered and ranked where they arise.  A
    part holds about as many rows however many users there are.
    """
    parts = -(-played.count() // _PLAYED_PER_PART) or 1
    by_user = played.select("user_id", "artist").repartition(parts, "user_id")
    links = neighbours.select("artist", "similar_artist", F.col("similarity").cast("decimal(19,18)").alias("similarity"))
    # A played artist also leads to itself, without a similarity, which marks it as played.
    marks = links.select(F.col("similar_artist").alias("artist"), "similar_artist", F.lit(None).cast("decimal(19,18)").alias("similarity")).distinct()
    scored = (
        lookup_join(by_user, links.unionByName(marks), "artist", "inner", max_broadcast_bytes)
        .select("user_id", F.col("similar_artist").alias("artist"), "similarity")
        .groupBy("user_id", "artist")
        .agg(
            F.round(F.sum("similarity"), 9).cast("double").alias("score"),
            F.count("similarity").alias("sources"),
            F.bool_or(F.col("similarity").isNull()).alias("played"),
        )
        .where("not played")
    )
    ranked = top_per_group(scored, ["user_id"], [F.desc("score"), F.asc("artist")], k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "artist", "score", "sources")
