"""Captured social-message feed: classify lines, project tweets, select by
keyword, count hashtags.

JSON is parsed once per line into Spark's variant type; kinds of members
are checked with ``schema_of_variant`` so a JSON number and a JSON string
of digits are told apart, and objects never pass as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions import jsonkinds as J
from skein.functions.text import tokens
from skein.operators.common import derive_once

#: Control-message keys in priority order: the first one present names the
#: message type.  A line with none of them but an ``id`` is a tweet.
CONTROL_KEYS = [
    "delete",
    "scrub_geo",
    "limit",
    "status_withheld",
    "user_withheld",
    "disconnect",
    "warning",
    "user_update",
]

#: Default music keywords for feed capture.
MUSIC_TERMS = ["music", "musique", "audio", "song", "release", "chart"]


def with_variant(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_v``: the parsed JSON of ``value`` (NULL when not JSON) and
    ``_keys``: its top-level member names (NULL unless an object)."""
    return df.withColumn("_v", J.parse(F.col(value))).withColumn("_keys", F.map_keys(J.as_object(F.col("_v"))))


def record_type(keys: Column) -> Column:
    """Message type from the top-level keys present (even with null values)."""
    expr = F.when(keys.isNull(), F.lit("malformed"))
    for k in CONTROL_KEYS:
        expr = expr.when(F.array_contains(keys, F.lit(k)), F.lit(k))
    return expr.when(F.array_contains(keys, F.lit("id")), F.lit("tweet")).otherwise(F.lit("unknown"))


def classify_messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """Input rows plus ``record_type``."""
    staged = with_variant(lines, value)
    return derive_once(staged, lines.columns, {"record_type": record_type(F.col("_keys"))})


def count_message_types(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines per message type; types that never occur give no row."""
    return classify_messages(lines, value).groupBy("record_type").agg(F.count(F.lit(1)).alias("messages"))


def select_tweets(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Tweets (type ``tweet``) with id, text and the unparsed created_at."""
    v = F.col("_v")
    staged = with_variant(lines, value)
    typed = derive_once(
        staged,
        keep or [],
        {
            "record_type": record_type(F.col("_keys")),
            "id": J.integer_or_digits_at(v, "$.id"),
            "text": J.string_at(v, "$.text"),
            "created_at": J.string_at(v, "$.created_at"),
        },
    )
    return typed.where(F.col("record_type") == "tweet").drop("record_type")


def _hashtag_array(variant: Column) -> Column:
    return F.try_variant_get(variant, "$.entities.hashtags", "array<variant>")


def project_tweets(lines: DataFrame, value: str = "value") -> DataFrame:
    """Tweet projection with a ``reason`` column (NULL when projected).

    Projected lines are JSON objects with an integer-or-digits ``id`` within
    64 bits, string ``text`` and ``lang``, integer-or-digits ``timestamp_ms``
    and an ``entities.hashtags`` array whose every element has a string
    ``text``.  ``timestamp`` is ``timestamp_ms div 1000``.
    """
    v = F.col("_v")
    staged = with_variant(lines, value).withColumn("_tags", _hashtag_array(v))
    tags = F.col("_tags")
    fields = derive_once(
        staged,
        lines.columns,
        {
            "_is_obj": F.col("_keys").isNotNull(),
            "id": J.integer_or_digits_at(v, "$.id"),
            "text": J.string_at(v, "$.text"),
            "lang": J.string_at(v, "$.lang"),
            "timestamp_ms": J.integer_or_digits_at(v, "$.timestamp_ms"),
            "_tags_ok": F.forall(tags, lambda x: F.schema_of_variant(F.variant_get(x, "$.text", "variant")) == "STRING"),
            "hashtags": F.transform(tags, lambda x: F.variant_get(x, "$.text", "string")),
        },
    )
    reason = (
        F.when(~F.col("_is_obj"), F.lit("not_object"))
        .when(F.col("id").isNull(), F.lit("id"))
        .when(F.col("text").isNull(), F.lit("text"))
        .when(F.col("lang").isNull(), F.lit("lang"))
        .when(F.col("timestamp_ms").isNull(), F.lit("timestamp_ms"))
        .when(F.col("hashtags").isNull(), F.lit("hashtags"))
        .when(~F.coalesce(F.col("_tags_ok"), F.lit(False)), F.lit("hashtag_text"))
    )
    return (
        fields.withColumn("reason", reason)
        .withColumn("timestamp", F.expr("timestamp_ms div 1000"))
        .drop("_is_obj", "_tags_ok")
    )


def tweets(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Projected tweets: id, text, lang, timestamp (epoch seconds), hashtags."""
    return (
        project_tweets(lines, value)
        .where(F.col("reason").isNull())
        .select(*(keep or []), "id", "text", "lang", "timestamp", "hashtags")
    )


def tweet_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines tweet projection refuses, every input column kept, with the reason."""
    return project_tweets(lines, value).where(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def count_parse_failures(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: the number of lines tweet projection refuses."""
    return project_tweets(lines, value).agg(F.count_if(F.col("reason").isNotNull()).alias("failures"))


def capture_file_report(lines: DataFrame) -> DataFrame:
    """Per captured file: lines by kind, exported tweets, and the greatest count
    of undelivered tweets that a limit message names."""
    track = F.when(J.kind(F.col("_v"), "$.limit.track").isin(*J.INTEGER_KINDS), F.variant_get("_v", "$.limit.track", "bigint"))
    staged = with_variant(project_tweets(lines).select("file_name", "value", F.col("reason").isNull().alias("exported")))
    rows = derive_once(staged, ["file_name", "exported"], {"kind": record_type(F.col("_keys")), "track": track})
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
        F.count_if(F.col("kind") == "tweet").alias("tweets"),
        F.count_if("exported").alias("exported"),
        F.count_if(~F.col("exported")).alias("failures"),
        F.count_if((F.col("kind") == "tweet") & ~F.col("exported")).alias("lost_tweets"),
        F.max(F.when(F.col("kind") == "limit", F.col("track"))).alias("undelivered"),
    )


def tweets_to_table(tweets_df: DataFrame) -> DataFrame:
    """Tweets in table layout: epoch-second ``timestamp`` becomes timestamp ``ts``."""
    return tweets_df.select("id", F.timestamp_seconds("timestamp").alias("ts"), "text", "lang", "hashtags")


def mentions_any(text: Column, terms: list[str]) -> Column:
    """True when some letter-or-digit run of ``text``, lower-cased, is a term."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    return F.exists(tokens(text), lambda w: F.array_contains(wanted, F.lower(w)))


def track_keywords(lines: DataFrame, terms: list[str] | None = None, value: str = "value") -> DataFrame:
    """Lines that are JSON objects whose string ``text`` mentions a term as a whole word."""
    staged = lines.withColumn("_v", J.parse(F.col(value)))
    text = J.string_at(F.col("_v"), "$.text")
    hits = derive_once(staged, lines.columns, {"_hit": F.coalesce(mentions_any(text, terms or MUSIC_TERMS), F.lit(False))})
    return hits.where("_hit").drop("_hit")


def first_records(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows under ``order_by``; ``n`` of 0 means all rows."""
    if not n:
        return df
    return df.orderBy(*order_by).limit(n)


def hashtag_uses(tweets_df: DataFrame) -> DataFrame:
    """One row per hashtag occurrence with the tweet's UTC hour."""
    hour = F.date_trunc("hour", F.timestamp_seconds("timestamp"))
    return tweets_df.select(hour.alias("hour"), F.explode("hashtags").alias("hashtag"))


def hashtag_counts_per_hour(tweets_df: DataFrame) -> DataFrame:
    """Hashtag occurrences per UTC hour of tweet time."""
    return hashtag_uses(tweets_df).groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("uses"))


def hashtag_cooccurrence(tweets_df: DataFrame) -> DataFrame:
    """Tweets containing each unordered pair of distinct hashtags (tag_a < tag_b).

    Pairs are formed inside one tweet's own hashtag list, then counted with
    partial aggregation.
    """
    tags = F.array_sort(F.array_distinct("hashtags"))
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return (
        tweets_df.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("tweets"))
    )


def message_duplicates(lines: DataFrame, value: str = "value", arrival: str = "arrival") -> DataFrame:
    """Tweet ids captured on two or more lines, with first and last arrival."""
    return (
        select_tweets(lines, value, keep=[arrival])
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )
