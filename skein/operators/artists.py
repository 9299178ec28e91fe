"""The artist catalogue, and artists mentioned in messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.text import words
from skein.operators.common import DEFAULT_BROADCAST_BYTES, lookup_join
from skein.session import shared_dir


def artist_catalogue(listens: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per artist name in listens or plays, with its settled identifier.

    ``mbid`` is the non-empty identifier on most lines of that name (ties to
    the first one, NULL without any), ``mbids`` counts the different ones,
    ``lines`` all lines and ``missing`` those without an identifier.  Lines are
    counted per (name, identifier) first, so a popular artist costs no more.
    """
    lines = listens.select("artist_name", F.col("artist_mbid").alias("mbid")).unionByName(
        plays.select(F.col("artist").alias("artist_name"), "mbid")
    )
    named = F.col("mbid") != ""
    most = F.min(F.when(named, F.struct((-F.col("n")).alias("most_first"), "mbid")))
    return (
        lines.groupBy("artist_name", F.coalesce("mbid", F.lit("")).alias("mbid"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("artist_name")
        .agg(
            most["mbid"].alias("mbid"),
            F.count_if(named).alias("mbids"),
            F.sum("n").alias("lines"),
            F.sum(F.when(named, 0).otherwise(F.col("n"))).alias("missing"),
        )
    )


def fill_artist_ids(
    listens: DataFrame, catalogue: DataFrame, max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``listens`` with each empty ``artist_mbid`` replaced by the catalogue's, where it has one."""
    known = catalogue.where("mbid is not null").select("artist_name", F.col("mbid").alias("_mbid"))
    filled = F.when(F.coalesce("artist_mbid", F.lit("")) == "", F.coalesce("_mbid", "artist_mbid")).otherwise(F.col("artist_mbid"))
    joined = lookup_join(listens, known, "artist_name", "left", max_broadcast_bytes)
    return joined.withColumn("artist_mbid", filled).select(*listens.columns)


def _lower_words(text: str) -> Column:
    """The words of a text column, each lower-cased by itself."""
    return F.transform(words(text), F.lower)


def artist_mentions(
    tweets: DataFrame, listens: DataFrame, max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Artists whose name occurs in tweets, with the distinct tweets and the listens of each.

    A name occurs where its words stand next to each other and in order,
    whatever their case and whatever separates them.  Every tweet yields its
    word runs of the lengths that names have, and these are looked up among the
    names; only runs that are names are shuffled.
    """
    shared_dir(listens.sparkSession)
    artists = (
        listens.groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("listens"))
        .withColumn("_words", _lower_words("artist_name"))
        .where(F.size("_words") > 0)
        .select("artist_name", "listens", F.size("_words").alias("_length"), F.array_join("_words", " ").alias("_phrase"))
        .checkpoint()  # one row per artist, read several times below
    )
    # A handful of numbers: names of n different lengths hold at least n * n / 2 words.
    lengths = [row[0] for row in artists.select("_length").distinct().collect()]
    if not lengths:
        return artists.select("artist_name", F.lit(0).cast("long").alias("tweets"), "listens")

    def runs(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("_words") - length + 1)
        return F.transform(starts, lambda start: F.array_join(F.slice("_words", start, length), " "))

    fitting = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]), lambda n: n <= F.size("_words"))
    phrases = tweets.select("id", _lower_words("text").alias("_words")).select(
        "id", F.explode(F.array_distinct(F.flatten(F.transform(fitting, runs)))).alias("_phrase")
    )
    mentions = (
        lookup_join(phrases, artists.select("_phrase").distinct(), "_phrase", "left_semi", max_broadcast_bytes)
        .distinct()
        .groupBy("_phrase")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    return artists.join(mentions, "_phrase").select("artist_name", "tweets", "listens")
