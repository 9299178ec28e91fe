"""Declared schemas of the stored tables.  ``nullable=False`` marks a field
the sink requires; :func:`skein.operators.quality.enforce_required` applies it."""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USERS = StructType(
    [
        StructField("user_id", StringType(), False),
        StructField("gender", StringType()),
        StructField("age", LongType()),
        StructField("country", StringType()),
        StructField("signup", TimestampType()),
    ]
)

USERS_RAW = StructType(
    [
        StructField("user_id", StringType()),
        StructField("gender", StringType()),
        StructField("age", LongType()),
        StructField("country", StringType()),
        StructField("signup", StringType()),
    ]
)

LISTENS = StructType(
    [
        StructField("user_id", StringType(), False),
        StructField("ts", TimestampType(), False),
        StructField("artist_mbid", StringType(), False),
        StructField("artist_name", StringType(), False),
        StructField("track_mbid", StringType(), False),
        StructField("track_name", StringType(), False),
    ]
)

LISTENS_RAW = StructType([StructField(f.name, f.dataType) for f in LISTENS.fields])

PLAYS = StructType(
    [
        StructField("user_id", StringType(), False),
        StructField("mbid", StringType(), False),
        StructField("artist", StringType(), False),
        StructField("plays", LongType(), False),
    ]
)

PLAYS_RAW = StructType([StructField(f.name, f.dataType) for f in PLAYS.fields])

_NAMED = StructType([StructField("mbid", StringType(), False), StructField("name", StringType(), False)])

LISTENS_ENRICHED = StructType(
    [
        StructField("ts", TimestampType(), False),
        StructField("artist", _NAMED),
        StructField("track", _NAMED, False),
        StructField(
            "user",
            StructType(
                [
                    StructField("user_id", StringType(), False),
                    StructField("gender", StringType()),
                    StructField("age", LongType()),
                    StructField("country", StringType()),
                    StructField("signup", TimestampType()),
                ]
            ),
            False,
        ),
    ]
)

TWEETS = StructType(
    [
        StructField("id", LongType()),
        StructField("ts", TimestampType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("hashtags", ArrayType(StringType())),
    ]
)
