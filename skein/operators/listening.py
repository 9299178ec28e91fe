"""Listening history: parse TSV users, listens and play counts; reduce users
to one profile per id; enrich listens and plays with that profile.

The typed parsers split at every tab (keeping empty fields) and return one
frame with a ``reason`` column that is NULL for accepted lines, so rows and
rejects come from the same single pass.  The lenient parsers never reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.parsing import iso_instant, month_day_year, padded_long, strict_long
from skein.functions.text import strip_space
from skein.operators.common import DEFAULT_BROADCAST_BYTES, derive_once, lookup_join, split_outcome

LISTEN_FIELDS = ["user_id", "ts", "artist_mbid", "artist_name", "track_mbid", "track_name"]
USER_FIELDS = ["user_id", "gender", "age", "country", "signup"]
PROFILE_FIELDS = ["user_id", "gender", "age", "country", "registered"]
PLAY_FIELDS = ["user_id", "mbid", "artist", "plays"]
USER_ATTRIBUTES = ["gender", "age", "country", "signup"]

#: First field of the header line of the user-profile export.
USER_HEADER_KEY = "#id"


def _fields(value: str = "value") -> Column:
    return F.split(F.col(value), "\t", -1)


def parse_listens(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed listens: exactly 6 fields and an ISO-8601 instant in field 2.

    Reasons: ``field_count``, then ``bad_timestamp``.  Nothing is trimmed;
    empty fields stay ``""``.  Input columns other than ``value`` pass through.
    """
    staged = lines.withColumn("_f", _fields(value)).withColumn("_ts", iso_instant(F.get(F.col("_f"), 1)))
    f, ts = F.col("_f"), F.col("_ts")
    reason = F.when(F.size(f) != 6, F.lit("field_count")).when(ts.isNull(), F.lit("bad_timestamp"))
    return derive_once(
        staged,
        lines.columns,
        {
            "user_id": F.get(f, 0),
            "ts": ts,
            "artist_mbid": F.get(f, 2),
            "artist_name": F.get(f, 3),
            "track_mbid": F.get(f, 4),
            "track_name": F.get(f, 5),
            "reason": reason,
        },
    )


def parse_users(lines: DataFrame, header: bool = False, value: str = "value") -> DataFrame:
    """Typed users: exactly 5 fields, each stripped of Unicode white space.

    ``age`` is a base-10 64-bit integer or NULL; ``signup`` is midnight UTC
    of a ``Mon d, yyyy`` date or NULL.  Only a wrong field count rejects.
    With ``header=True`` lines whose first field is ``#id`` are dropped.
    """
    staged = lines.withColumn("_f", _fields(value)).withColumn("_s", F.transform(F.col("_f"), strip_space))
    f, s = F.col("_f"), F.col("_s")
    parsed = derive_once(
        staged,
        lines.columns,
        {
            "user_id": F.get(s, 0),
            "gender": F.get(s, 1),
            "age": strict_long(F.get(s, 2)),
            "country": F.get(s, 3),
            "signup": month_day_year(F.get(s, 4)),
            "reason": F.when(F.size(f) != 5, F.lit("field_count")),
            "_first": F.get(f, 0),
        },
    )
    if header:
        parsed = parsed.where(F.col("_first") != F.lit(USER_HEADER_KEY))
    return parsed.drop("_first")


def parse_plays(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed plays: exactly 4 fields and an integer play count.

    Reasons: ``field_count``, then ``bad_plays``.  Negative counts are kept.
    """
    staged = lines.withColumn("_f", _fields(value)).withColumn("_plays", padded_long(F.get(F.col("_f"), 3)))
    f, plays = F.col("_f"), F.col("_plays")
    reason = F.when(F.size(f) != 4, F.lit("field_count")).when(plays.isNull(), F.lit("bad_plays"))
    return derive_once(
        staged,
        lines.columns,
        {
            "user_id": F.get(f, 0),
            "mbid": F.get(f, 1),
            "artist": F.get(f, 2),
            "plays": plays,
            "reason": reason,
        },
    )


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The accepted rows of a parsed frame, projected to ``columns``."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The rejected rows of a parsed frame with their ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*columns, "reason")


def listens(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted listens in field order, plus any ``keep`` input columns."""
    return accepted(parse_listens(lines), (keep or []) + LISTEN_FIELDS)


def users(lines: DataFrame, header: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Accepted users in field order, plus any ``keep`` input columns."""
    return accepted(parse_users(lines, header), (keep or []) + USER_FIELDS)


def plays(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted plays in field order, plus any ``keep`` input columns."""
    return accepted(parse_plays(lines), (keep or []) + PLAY_FIELDS)


def split_listens(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(listens, rejects) of listening-log lines; rejects keep every input column."""
    parsed = parse_listens(lines)
    return split_outcome(parsed, LISTEN_FIELDS, lines.columns)


def split_users(lines: DataFrame, header: bool = False) -> tuple[DataFrame, DataFrame]:
    """(users, rejects) of user-profile lines."""
    parsed = parse_users(lines, header)
    return split_outcome(parsed, USER_FIELDS, lines.columns)


def split_plays(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plays, rejects) of play-count lines."""
    parsed = parse_plays(lines)
    return split_outcome(parsed, PLAY_FIELDS, lines.columns)


def parse_lenient(lines: DataFrame, names: list[str], value: str = "value") -> DataFrame:
    """Keep every line: trailing empty fields are dropped, then the line is
    split at tabs.  With exactly ``len(names)`` fields all are set, untrimmed;
    otherwise only the first (the text before the first tab)."""
    f = F.split(F.regexp_replace(F.col(value), r"\t+\z", ""), "\t", -1)
    complete = F.size(f) == len(names)
    cols = [F.get(f, 0).alias(names[0])]
    cols += [F.when(complete, F.get(f, i)).alias(n) for i, n in enumerate(names) if i > 0]
    return lines.select("*", *cols)


def parse_listens_lenient(lines: DataFrame) -> DataFrame:
    """Six text fields per listening-log line; key only when malformed."""
    return parse_lenient(lines, LISTEN_FIELDS)


def parse_profiles_lenient(lines: DataFrame) -> DataFrame:
    """Five text fields per user line; key only when malformed."""
    return parse_lenient(lines, PROFILE_FIELDS)


def user_dictionary(users_df: DataFrame) -> DataFrame:
    """One profile per ``user_id``: the row with the greatest
    (signup, country, gender, age), NULL lowest, and the number of rows."""
    return (
        users_df.groupBy("user_id")
        .agg(
            F.max(F.struct(*[F.col(c) for c in ["signup", "country", "gender", "age"]])).alias("p"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("user_id", "p.gender", "p.age", "p.country", "p.signup", "versions")
    )


def enrich(
    facts: DataFrame,
    users_df: DataFrame,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Exactly one output row per fact: the fact plus gender, age, country,
    signup of its user and ``matched``; a miss keeps NULL attributes."""
    profiles = user_dictionary(users_df).select(
        "user_id", *USER_ATTRIBUTES, F.lit(True).alias("matched")
    )
    joined = lookup_join(facts, profiles, "user_id", "left", max_broadcast_bytes)
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def enrich_listens(listens_df: DataFrame, users_df: DataFrame, **kw) -> DataFrame:
    """Listens with their user's profile (one row per listen)."""
    return enrich(listens_df, users_df, **kw).select(*LISTEN_FIELDS, *USER_ATTRIBUTES, "matched")


def enrich_plays(plays_df: DataFrame, users_df: DataFrame, **kw) -> DataFrame:
    """Plays with their user's profile; ``signup`` in epoch milliseconds."""
    return enrich(plays_df, users_df, **kw).select(
        *PLAY_FIELDS,
        "gender",
        "age",
        "country",
        F.unix_millis("signup").alias("signup"),
        "matched",
    )


def nest_listens(enriched: DataFrame) -> DataFrame:
    """Group flat enriched listens into ``artist``, ``track`` and ``user`` records."""
    return enriched.select(
        "ts",
        F.struct(F.col("artist_mbid").alias("mbid"), F.col("artist_name").alias("name")).alias("artist"),
        F.struct(F.col("track_mbid").alias("mbid"), F.col("track_name").alias("name")).alias("track"),
        F.struct("user_id", "gender", "age", "country", "signup").alias("user"),
    )


def join_profiles(lenient_listens: DataFrame, lenient_profiles: DataFrame) -> DataFrame:
    """Left join on ``user_id``: duplicate profiles multiply rows, a listen with
    no profile gives one row with NULL country.  Shuffled on both sides, with
    adaptive execution splitting hot users."""
    p = lenient_profiles.select("user_id", "country")
    return lenient_listens.select("user_id", "artist_name").join(p, "user_id", "left")


def _iso_utc(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def listen_documents(enriched: DataFrame) -> DataFrame:
    """Flat bulk documents of enriched listens as JSON text plus their fields.

    User attribute keys appear only for matched listens; ``ts`` is ISO-8601
    UTC and ``signup`` epoch seconds.
    """
    base = [
        "user_id",
        _iso_utc(F.col("ts")).alias("ts"),
        "artist_mbid",
        "artist_name",
        "track_mbid",
        "track_name",
    ]
    flat = enriched.select(
        *base, "gender", "age", "country", F.unix_seconds("signup").alias("signup"), "matched"
    )
    key_fields = [F.col(c) for c in LISTEN_FIELDS]
    full = F.to_json(
        F.struct(*key_fields, *[F.col(c) for c in USER_ATTRIBUTES]), {"ignoreNullFields": "false"}
    )
    short = F.to_json(F.struct(*key_fields), {"ignoreNullFields": "false"})
    return flat.select(
        "*",
        F.when(F.col("matched"), full).otherwise(short).alias("document"),
        F.when(F.col("matched"), F.lit(10)).otherwise(F.lit(6)).alias("keys"),
    )


def play_documents(enriched_plays: DataFrame) -> DataFrame:
    """Bulk documents of enriched plays: the four play keys, plus gender, age,
    country and millisecond signup when matched."""
    play_keys = [F.col(c) for c in PLAY_FIELDS]
    full = F.to_json(
        F.struct(*play_keys, *[F.col(c) for c in USER_ATTRIBUTES]), {"ignoreNullFields": "false"}
    )
    short = F.to_json(F.struct(*play_keys), {"ignoreNullFields": "false"})
    return enriched_plays.select(
        "*",
        F.when(F.col("matched"), full).otherwise(short).alias("document"),
        F.when(F.col("matched"), F.lit(8)).otherwise(F.lit(4)).alias("keys"),
    )


def render_listen() -> Column:
    """``Listen{userId='..', timestamp='..', ...}`` with NULL printed as null."""
    return F.format_string(
        "Listen{userId='%s', timestamp='%s', mbArtistId='%s', artistName='%s', mbTrackId='%s', trackName='%s'}",
        *[F.col(c) for c in LISTEN_FIELDS],
    )


def render_profile() -> Column:
    """``Profile{userId='..', gender='..', ...}`` with NULL printed as null."""
    return F.format_string(
        "Profile{userId='%s', gender='%s', age='%s', country='%s', registered='%s'}",
        *[F.col(c) for c in PROFILE_FIELDS],
    )
