"""Named queries over the captured message feed (``message_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import artists, messages as M, sketches
from skein.plans.listening import ACCEPTED_LISTENS_SQL, accepted_listens
from skein.session import use_utc
from skein.sources import read_table_file


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table_file(spark, data_dir, "message_lines")


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message type of every captured line."""
    return M.classify_messages(_feed(spark, data_dir)).select("line_id", "record_type")


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per message type."""
    return M.count_message_types(_feed(spark, data_dir))


def select_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, text and created_at text of every tweet line."""
    return M.select_tweets(_feed(spark, data_dir), keep=["line_id"])


def projected_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed tweets: id, text, lang, epoch-second timestamp, hashtags."""
    return M.tweets(_feed(spark, data_dir))


def tweet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that tweet projection refuses."""
    return M.tweet_rejects(_feed(spark, data_dir)).select("line_id", "value")


def keyword_capture(spark: SparkSession, data_dir: str, n: int = 0, terms: list[str] | None = None) -> DataFrame:
    """Tweets mentioning a music keyword; the first ``n`` by arrival when ``n`` is set."""
    kept = M.track_keywords(_feed(spark, data_dir), terms)
    return M.first_records(kept, n, ["arrival", "line_id"]).select("line_id", "arrival", "value")


def hashtag_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per UTC hour of tweet time."""
    return M.hashtag_counts_per_hour(projected_tweets(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per unordered pair of distinct hashtags."""
    return M.hashtag_cooccurrence(projected_tweets(spark, data_dir))


def artist_mentions_in_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which artists of the listening log tweets talk about, beside how often they are listened to."""
    return artists.artist_mentions(projected_tweets(spark, data_dir), accepted_listens(spark, data_dir))


def message_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet ids captured more than once."""
    return M.message_duplicates(_feed(spark, data_dir))


def approx_heavy_hashtags(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Hashtags making up at least ``share`` of all hashtag uses."""
    uses = projected_tweets(spark, data_dir).select(F.explode("hashtags").alias("hashtag"))
    return sketches.heavy_hitters(uses, "hashtag", share, "est_uses")


# --- reference SQL (DuckDB dialect) ---------------------------------------------------

#: Feed lines with their message type.
MESSAGE_TYPES_SQL = r"""
SELECT line_id, arrival, value, is_obj,
  CASE WHEN NOT is_obj THEN 'malformed'
       WHEN list_contains(keys, 'delete') THEN 'delete'
       WHEN list_contains(keys, 'scrub_geo') THEN 'scrub_geo'
       WHEN list_contains(keys, 'limit') THEN 'limit'
       WHEN list_contains(keys, 'status_withheld') THEN 'status_withheld'
       WHEN list_contains(keys, 'user_withheld') THEN 'user_withheld'
       WHEN list_contains(keys, 'disconnect') THEN 'disconnect'
       WHEN list_contains(keys, 'warning') THEN 'warning'
       WHEN list_contains(keys, 'user_update') THEN 'user_update'
       WHEN list_contains(keys, 'id') THEN 'tweet' ELSE 'unknown' END AS record_type
FROM (
  SELECT *, CASE WHEN is_obj THEN json_keys(value) END AS keys FROM (
    SELECT line_id, timezone('UTC', arrival) AS arrival, value,
           coalesce(CASE WHEN trim(value) <> '' AND json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
    FROM message_lines))
"""

#: Integer-or-digit-string members as BIGINT.
_INT_MEMBER = r"""CASE WHEN json_type(value, '$.{m}') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.{m}') AS BIGINT)
       WHEN json_type(value, '$.{m}') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.{m}'), '[0-9]+')
       THEN try_cast(json_extract_string(value, '$.{m}') AS BIGINT) END"""

#: Every feed line with the projected tweet fields; ok marks projected lines.
TWEET_PROJECTION_SQL = f"""
SELECT line_id, value, id, text, lang, (ms - ms % 1000) // 1000 AS timestamp, hashtags,
       id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL AND ms IS NOT NULL AND tags_ok AS ok
FROM (
  SELECT line_id, value,
    CASE WHEN is_obj THEN {_INT_MEMBER.format(m="id")} END AS id,
    CASE WHEN is_obj AND json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text') END AS text,
    CASE WHEN is_obj AND json_type(value, '$.lang') = 'VARCHAR' THEN json_extract_string(value, '$.lang') END AS lang,
    CASE WHEN is_obj THEN {_INT_MEMBER.format(m="timestamp_ms")} END AS ms,
    CASE WHEN is_obj AND json_type(value, '$.entities.hashtags') = 'ARRAY'
         THEN list_transform(json_extract(value, '$.entities.hashtags[*]'), lambda x: json_extract_string(x, '$.text')) END AS hashtags,
    coalesce(CASE WHEN is_obj AND json_type(value, '$.entities.hashtags') = 'ARRAY'
         THEN len(json_extract(value, '$.entities.hashtags[*]')) = 0
              OR list_bool_and(list_transform(json_extract(value, '$.entities.hashtags[*]'),
                                              lambda x: coalesce(json_type(x, '$.text') = 'VARCHAR', false))) END, false) AS tags_ok
  FROM ({MESSAGE_TYPES_SQL}))
"""

CLASSIFY_MESSAGES_SQL = f"SELECT line_id, record_type FROM ({MESSAGE_TYPES_SQL})"

PROFILE_MESSAGES_JOB_SQL = f"SELECT record_type, count(*) AS messages FROM ({MESSAGE_TYPES_SQL}) GROUP BY record_type"

SELECT_TWEETS_SQL = f"""
SELECT line_id, {_INT_MEMBER.format(m="id")} AS id,
       CASE WHEN json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text') END AS text,
       CASE WHEN json_type(value, '$.created_at') = 'VARCHAR' THEN json_extract_string(value, '$.created_at') END AS created_at
FROM ({MESSAGE_TYPES_SQL}) WHERE record_type = 'tweet'
"""

EXPORT_TWEETS_JSON_JOB_SQL = f"SELECT id, text, lang, timestamp, hashtags FROM ({TWEET_PROJECTION_SQL}) WHERE ok"

EXPORT_TWEETS_TABLE_JOB_SQL = f"""
SELECT id, to_timestamp(timestamp) AT TIME ZONE 'UTC' AS ts, text, lang, hashtags FROM ({TWEET_PROJECTION_SQL}) WHERE ok
"""

TWEET_REJECTS_SQL = f"SELECT line_id, value FROM ({TWEET_PROJECTION_SQL}) WHERE NOT ok"

KEYWORD_CAPTURE_SQL = rf"""
SELECT line_id, arrival, value FROM ({MESSAGE_TYPES_SQL})
WHERE is_obj AND json_type(value, '$.text') = 'VARCHAR'
  AND len(list_intersect(list_transform(regexp_extract_all(json_extract_string(value, '$.text'), '[\pL\p{{Nd}}]+'), lambda w: lower(w)),
                         ['music', 'musique', 'audio', 'song', 'release', 'chart'])) > 0
"""

HASHTAG_COUNTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', to_timestamp(timestamp) AT TIME ZONE 'UTC') AS hour, hashtag, count(*) AS uses
FROM (SELECT timestamp, unnest(hashtags) AS hashtag FROM ({TWEET_PROJECTION_SQL}) WHERE ok)
GROUP BY ALL
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, list_distinct(hashtags) AS tags FROM ({TWEET_PROJECTION_SQL}) WHERE ok),
     u AS (SELECT rid, unnest(tags) AS tag FROM t)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets
FROM u a JOIN u b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY ALL
"""

MESSAGE_DUPLICATES_SQL = f"""
SELECT id, count(*) AS copies, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM (SELECT {_INT_MEMBER.format(m="id")} AS id, arrival FROM ({MESSAGE_TYPES_SQL}) WHERE record_type = 'tweet')
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

ARTIST_MENTIONS_IN_TWEETS_SQL = rf"""
WITH a AS (SELECT artist_name, count(*) AS listens,
                  lower(array_to_string(regexp_extract_all(artist_name, '\p{{L}}+'), ' ')) AS phrase
           FROM ({ACCEPTED_LISTENS_SQL}) GROUP BY artist_name),
     t AS (SELECT DISTINCT id, lower(array_to_string(regexp_extract_all(text, '\p{{L}}+'), ' ')) AS phrase
           FROM ({TWEET_PROJECTION_SQL}) WHERE ok)
SELECT artist_name, count(DISTINCT id) AS tweets, any_value(listens) AS listens
FROM a JOIN t ON a.phrase <> '' AND contains(' ' || t.phrase || ' ', ' ' || a.phrase || ' ')
GROUP BY artist_name
"""
