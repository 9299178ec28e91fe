"""Named queries over the listening log (``listen_lines``), the user
profiles (``user_lines``) and the play counts (``play_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import graph, listening as L, listening_stats as S, similarity, sketches
from skein.operators.windows import listens_per_window as _listens_per_window
from skein.session import shared_dir, use_utc
from skein.sources import read_table_file


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table_file(spark, data_dir, name)


def accepted_listens(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Listens accepted by the typed parser, with ``keep`` input columns."""
    return L.listens(_lines(spark, data_dir, "listen_lines"), keep)


def accepted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users accepted by the typed parser (the header line included)."""
    return L.users(_lines(spark, data_dir, "user_lines"))


def accepted_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays accepted by the typed parser."""
    return L.plays(_lines(spark, data_dir, "play_lines"))


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted plays with the chosen profile of their user."""
    return L.enrich_plays(accepted_plays(spark, data_dir), accepted_users(spark, data_dir))


def listens_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted listens per user per 10-minute window."""
    return _listens_per_window(accepted_listens(spark, data_dir))


def listens_per_window_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute per-user counts with the user's country (NULL when unknown)."""
    return S.listens_per_window_with_country(accepted_listens(spark, data_dir), accepted_users(spark, data_dir))


def top_artists_by_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 artists with most accepted listens."""
    return S.top_artists_by_listens(accepted_listens(spark, data_dir), 100)


def top_artists_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most listened artists in each user country."""
    return S.top_artists_per_country(accepted_listens(spark, data_dir), accepted_users(spark, data_dir), 10)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions split at gaps over 30 minutes."""
    return S.listening_sessions(accepted_listens(spark, data_dir), 1800)


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning listeners by starting month and months since."""
    return S.listener_retention(accepted_listens(spark, data_dir))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners, listens and new listeners per UTC day."""
    return S.daily_active_listeners(accepted_listens(spark, data_dir))


def late_listen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival statistics per landing day."""
    return S.late_listen_report(L.parse_listens(_lines(spark, data_dir, "listen_lines")))


def user_listen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listener volume, variety, time span and profile presence."""
    return S.user_listen_summary(accepted_listens(spark, data_dir), accepted_users(spark, data_dir))


def plays_by_country_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed plays per user country and artist over matched plays."""
    return S.plays_by_country_artist(enriched_plays(spark, data_dir))


def distinct_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listens with their number of copies and first landing."""
    return S.distinct_listens(accepted_listens(spark, data_dir, keep=["landed_at"]))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line outcomes and repeated lines per landed file."""
    return S.file_quality_report(L.parse_listens(_lines(spark, data_dir, "listen_lines")))


def user_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user total plays, artists and most played artist."""
    return S.user_play_totals(accepted_plays(spark, data_dir))


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist (HyperLogLog++)."""
    return sketches.approx_distinct_per_group(accepted_listens(spark, data_dir), ["artist_name"], "user_id", "listeners")


def approx_play_quantiles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated median and 90th percentile of plays per user country."""
    matched = enriched_plays(spark, data_dir).where("matched")
    return sketches.approx_quantiles_per_group(matched, ["country"], "plays", {"p50": 0.5, "p90": 0.9})


def listen_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable 1 % sample of accepted listens, decided per line id."""
    sample = S.listen_sample(accepted_listens(spark, data_dir, keep=["line_id"]), fraction, seed)
    return sample.select("line_id", "user_id", "ts", "artist_name", "track_name")


def artist_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between artists on consecutive listens."""
    return S.artist_transitions(accepted_listens(spark, data_dir, keep=["line_id"]))


def artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary rank of the artist transition graph."""
    listens = accepted_listens(spark, data_dir, keep=["line_id"])
    nodes = listens.select(F.col("artist_name").alias("node")).distinct()
    edges = S.artist_transitions(listens).select(
        F.col("from_artist").alias("src"), F.col("to_artist").alias("dst"), F.col("transitions").alias("weight")
    )
    ranks = graph.stationary_rank(nodes, edges, damping=0.85)
    return ranks.select(F.col("node").alias("artist_name"), "rank")


def join_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient listens left-joined with lenient profiles."""
    listens = L.parse_listens_lenient(_lines(spark, data_dir, "listen_lines"))
    profiles = L.parse_profiles_lenient(_lines(spark, data_dir, "user_lines"))
    return L.join_profiles(listens, profiles)


def parse_listens_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listening-log line as six text fields (key only when malformed)."""
    return L.parse_listens_lenient(_lines(spark, data_dir, "listen_lines")).select("line_id", *L.LISTEN_FIELDS)


def parse_profiles_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user line as five text fields (key only when malformed)."""
    return L.parse_profiles_lenient(_lines(spark, data_dir, "user_lines")).select("line_id", *L.PROFILE_FIELDS)


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen profile per user id with its number of versions."""
    return L.user_dictionary(accepted_users(spark, data_dir))


def user_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """User lines the typed parser refuses."""
    return L.rejected(L.parse_users(_lines(spark, data_dir, "user_lines")), ["line_id", "value"])


def listen_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening-log lines the typed parser refuses."""
    return L.rejected(L.parse_listens(_lines(spark, data_dir, "listen_lines")), ["line_id", "value"])


def play_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-count lines the typed parser refuses."""
    return L.rejected(L.parse_plays(_lines(spark, data_dir, "play_lines")), ["line_id", "value"])


def user_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users listed with differing profile attributes."""
    return S.user_profile_conflicts(accepted_users(spark, data_dir))


def listen_bulk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and key count of each flat bulk document of enriched listens."""
    enriched = L.enrich_listens(accepted_listens(spark, data_dir), accepted_users(spark, data_dir))
    docs = L.listen_documents(enriched)
    return docs.select(*L.LISTEN_FIELDS, "gender", "age", "country", "signup", "keys")


def play_bulk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and key count of each bulk document of enriched plays."""
    docs = L.play_documents(enriched_plays(spark, data_dir))
    return docs.select(*L.PLAY_FIELDS, "gender", "age", "country", "signup", "keys")


def listen_report_join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'user artist country' lines of the lenient listen-profile join."""
    joined = join_profiles(spark, data_dir)
    return joined.select(F.format_string("%s %s %s", "user_id", "artist_name", "country").alias("line"))


def artist_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, the ten artists whose listener sets overlap it most (Jaccard)."""
    return similarity.jaccard_neighbours(accepted_listens(spark, data_dir), 10)


def artist_similarity_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, the ten artists that the same users play most alike."""
    shared_dir(spark)
    return similarity.neighbours_by_plays(similarity.played_artists(accepted_plays(spark, data_dir)).checkpoint(), 10)


# --- reference SQL (DuckDB dialect) ---------------------------------------------------
# Each statement computes a query's result straight from the raw tables, as an
# independent statement of what the query returns.  Tests run them with DuckDB.

#: Accepted listens: 6 tab fields and an ISO-8601 instant in field 2.
ACCEPTED_LISTENS_SQL = r"""
SELECT line_id, file_name, timezone('UTC', landed_at) AS landed_at,
       f[1] AS user_id, ts, f[3] AS artist_mbid, f[4] AS artist_name, f[5] AS track_mbid, f[6] AS track_name
FROM (
  SELECT *, CASE WHEN len(f) = 6
                  AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN timezone('UTC', try_cast(f[2] AS TIMESTAMPTZ)) END AS ts
  FROM (SELECT *, string_split(value, chr(9)) AS f FROM listen_lines)
)
WHERE len(f) = 6 AND ts IS NOT NULL
"""

#: Listening-log lines with the typed parser's verdict (reason NULL when accepted).
LISTEN_OUTCOMES_SQL = r"""
SELECT line_id, file_name, value, timezone('UTC', landed_at) AS landed_at, ts,
       CASE WHEN len(f) <> 6 THEN 'field_count' WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
FROM (
  SELECT *, CASE WHEN len(f) = 6
                  AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
             THEN timezone('UTC', try_cast(f[2] AS TIMESTAMPTZ)) END AS ts
  FROM (SELECT *, string_split(value, chr(9)) AS f FROM listen_lines)
)
"""

#: Accepted users: 5 tab fields, each stripped of Unicode white space.
ACCEPTED_USERS_SQL = r"""
SELECT line_id, s[1] AS user_id, s[2] AS gender,
       CASE WHEN regexp_full_match(s[3], '[+-]?[0-9]+') THEN try_cast(s[3] AS BIGINT) END AS age,
       s[4] AS country,
       CASE WHEN regexp_full_match(s[5], '[A-Za-z]{3} +[0-9]{1,2}, +[0-9]{4}')
            THEN try_strptime(regexp_replace(s[5], ' +', ' ', 'g'), '%b %d, %Y') END AS signup
FROM (
  SELECT line_id, len(string_split(value, chr(9))) AS n,
         list_transform(string_split(value, chr(9)),
           lambda x: regexp_replace(x, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s
  FROM user_lines
)
WHERE n = 5
"""

#: One profile per user: greatest (signup, country, gender, age), NULL lowest.
USER_DICTIONARY_SQL = f"""
SELECT user_id, gender, age, country, signup, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY signup DESC NULLS LAST, country DESC NULLS LAST,
                                gender DESC NULLS LAST, age DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id) AS versions
  FROM ({ACCEPTED_USERS_SQL})
) WHERE rn = 1
"""

#: Accepted plays: 4 tab fields, an integer play count.
ACCEPTED_PLAYS_SQL = r"""
SELECT line_id, f[1] AS user_id, f[2] AS mbid, f[3] AS artist, plays FROM (
  SELECT *, CASE WHEN regexp_full_match(f[4], '[ \t\n\x{0b}\f\r]*[+-]?[0-9]+[ \t\n\x{0b}\f\r]*')
                 THEN try_cast(trim(f[4], E' \t\n\x0b\f\r') AS BIGINT) END AS plays
  FROM (SELECT *, string_split(value, chr(9)) AS f FROM play_lines)
) WHERE len(f) = 4 AND plays IS NOT NULL
"""

#: Plays with the chosen profile of their user and signup in epoch millis.
ENRICHED_PLAYS_SQL = f"""
SELECT p.user_id, p.mbid, p.artist, p.plays, u.gender, u.age, u.country,
       epoch_ms(u.signup) AS signup, u.user_id IS NOT NULL AS matched
FROM ({ACCEPTED_PLAYS_SQL}) p LEFT JOIN ({USER_DICTIONARY_SQL}) u ON p.user_id = u.user_id
"""

LISTENS_PER_WINDOW_SQL = f"""
SELECT to_timestamp(w * 600) AT TIME ZONE 'UTC' AS window_start, to_timestamp(w * 600 + 600) AT TIME ZONE 'UTC' AS window_end,
       user_id, count(*) AS listens
FROM (SELECT *, floor(epoch_us(ts) / 600000000)::BIGINT AS w FROM ({ACCEPTED_LISTENS_SQL}))
GROUP BY w, user_id
"""

LISTENS_PER_WINDOW_WITH_COUNTRY_SQL = f"""
SELECT l.window_start, l.window_end, l.user_id, u.country, l.listens
FROM ({LISTENS_PER_WINDOW_SQL}) l LEFT JOIN ({USER_DICTIONARY_SQL}) u ON l.user_id = u.user_id
"""

TOP_ARTISTS_BY_LISTENS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listens DESC, artist_name) AS INTEGER) AS rank, artist_name, listens, listeners
FROM (SELECT artist_name, count(*) AS listens, count(DISTINCT user_id) AS listeners
      FROM ({ACCEPTED_LISTENS_SQL}) GROUP BY artist_name)
QUALIFY rank <= 100
"""

TOP_ARTISTS_PER_COUNTRY_SQL = f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY listens DESC, artist_name) AS INTEGER) AS rank,
       artist_name, listens
FROM (SELECT u.country, l.artist_name, count(*) AS listens
      FROM ({ACCEPTED_LISTENS_SQL}) l JOIN ({USER_DICTIONARY_SQL}) u ON l.user_id = u.user_id
      GROUP BY u.country, l.artist_name)
QUALIFY rank <= 10
"""

LISTENING_SESSIONS_SQL = f"""
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS listens,
       count(DISTINCT (artist_name, track_name)) AS tracks
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS s
  FROM (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, line_id) AS prev FROM ({ACCEPTED_LISTENS_SQL}))
)
GROUP BY user_id, s
"""

SESSIONS_PER_COUNTRY_SQL = f"""
SELECT u.country, count(DISTINCT s.user_id) AS listeners, count(*) AS sessions, CAST(sum(s.listens) AS BIGINT) AS listens,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS mean_seconds,
       median((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS median_seconds
FROM ({LISTENING_SESSIONS_SQL}) s LEFT JOIN ({USER_DICTIONARY_SQL}) u ON s.user_id = u.user_id GROUP BY u.country
"""

LISTENER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM ({ACCEPTED_LISTENS_SQL})),
     c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
     n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS listeners,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS rate
FROM m JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY cohort, month
"""

WEEKLY_ARTIST_CHART_SQL = f"""
WITH w AS (SELECT to_timestamp(floor(epoch(ts) / 604800) * 604800)::TIMESTAMP AS week_start, artist_name,
                  count(*) AS listens, count(DISTINCT user_id) AS listeners
           FROM ({ACCEPTED_LISTENS_SQL}) GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY listens DESC, artist_name) AS INTEGER) AS rank
           FROM w QUALIFY rank <= 100)
SELECT r.week_start, r.rank, r.artist_name, r.listens, r.listeners, p.rank AS previous_rank,
       (SELECT count(*) FROM r o WHERE o.artist_name = r.artist_name AND o.week_start <= r.week_start) AS weeks_on_chart
FROM r LEFT JOIN r p ON p.artist_name = r.artist_name AND p.week_start = r.week_start - INTERVAL 7 DAY
"""

DAILY_ACTIVE_LISTENERS_SQL = f"""
WITH l AS ({ACCEPTED_LISTENS_SQL}),
     firsts AS (SELECT CAST(min(ts) AS DATE) AS day, user_id FROM l GROUP BY user_id)
SELECT d.day, d.listeners, d.listens, coalesce(n.new_listeners, 0) AS new_listeners
FROM (SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS listeners, count(*) AS listens FROM l GROUP BY 1) d
LEFT JOIN (SELECT day, count(*) AS new_listeners FROM firsts GROUP BY day) n ON d.day = n.day
"""

LATE_LISTEN_REPORT_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landed_day, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND CAST(landed_at AS DATE) - CAST(ts AS DATE) >= 2) AS late,
       CAST(max(CASE WHEN reason IS NULL THEN CAST(landed_at AS DATE) - CAST(ts AS DATE) END) AS INTEGER) AS max_days_late
FROM ({LISTEN_OUTCOMES_SQL}) GROUP BY 1
"""

USER_LISTEN_SUMMARY_SQL = f"""
SELECT l.user_id, count(*) AS listens, count(DISTINCT artist_name) AS artists,
       count(DISTINCT (artist_name, track_name)) AS tracks, min(ts) AS first_ts, max(ts) AS last_ts,
       bool_or(k.user_id IS NOT NULL) AS known
FROM ({ACCEPTED_LISTENS_SQL}) l
LEFT JOIN (SELECT DISTINCT user_id FROM ({ACCEPTED_USERS_SQL})) k ON l.user_id = k.user_id
GROUP BY l.user_id
"""

PLAYS_BY_COUNTRY_ARTIST_SQL = f"""
SELECT country, artist, CAST(sum(plays) AS BIGINT) AS plays, count(DISTINCT user_id) AS users
FROM ({ENRICHED_PLAYS_SQL}) WHERE matched GROUP BY country, artist
"""

DISTINCT_LISTENS_SQL = f"""
SELECT user_id, ts, artist_mbid, artist_name, track_mbid, track_name, count(*) AS copies, min(landed_at) AS first_landed
FROM ({ACCEPTED_LISTENS_SQL}) GROUP BY ALL
"""

FILE_QUALITY_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (WHERE line_id <> first_id) AS repeated_lines
FROM (SELECT *, min(line_id) OVER (PARTITION BY value) AS first_id FROM ({LISTEN_OUTCOMES_SQL}))
GROUP BY file_name
"""

USER_PLAY_TOTALS_SQL = f"""
SELECT user_id, CAST(sum(p) AS BIGINT) AS total_plays, count(*) AS artists,
       arg_min(artist, (-p, artist)) AS top_artist, CAST(max(p) AS BIGINT) AS top_plays
FROM (SELECT user_id, artist, sum(plays) AS p FROM ({ACCEPTED_PLAYS_SQL}) GROUP BY user_id, artist)
GROUP BY user_id
"""

ARTIST_TRANSITIONS_SQL = f"""
SELECT from_artist, artist_name AS to_artist, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM (SELECT *, lag(artist_name) OVER (PARTITION BY user_id ORDER BY ts, line_id) AS from_artist
      FROM ({ACCEPTED_LISTENS_SQL}))
WHERE from_artist IS NOT NULL AND from_artist <> artist_name
GROUP BY from_artist, artist_name
"""

#: Lenient split: trailing tabs removed, fields only when the count is exact.
LENIENT_LISTENS_SQL = r"""
SELECT line_id, f[1] AS user_id,
       CASE WHEN len(f) = 6 THEN f[2] END AS ts, CASE WHEN len(f) = 6 THEN f[3] END AS artist_mbid,
       CASE WHEN len(f) = 6 THEN f[4] END AS artist_name, CASE WHEN len(f) = 6 THEN f[5] END AS track_mbid,
       CASE WHEN len(f) = 6 THEN f[6] END AS track_name
FROM (SELECT line_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM listen_lines)
"""

LENIENT_PROFILES_SQL = r"""
SELECT line_id, f[1] AS user_id,
       CASE WHEN len(f) = 5 THEN f[2] END AS gender, CASE WHEN len(f) = 5 THEN f[3] END AS age,
       CASE WHEN len(f) = 5 THEN f[4] END AS country, CASE WHEN len(f) = 5 THEN f[5] END AS registered
FROM (SELECT line_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM user_lines)
"""

JOIN_PROFILES_SQL = f"""
SELECT l.user_id, l.artist_name, p.country
FROM ({LENIENT_LISTENS_SQL}) l LEFT JOIN ({LENIENT_PROFILES_SQL}) p ON l.user_id = p.user_id
"""

LISTEN_REPORT_JOIN_LINES_SQL = f"""
SELECT coalesce(user_id, 'null') || ' ' || coalesce(artist_name, 'null') || ' ' || coalesce(country, 'null') AS line
FROM ({JOIN_PROFILES_SQL})
"""

USER_REJECTS_SQL = """
SELECT line_id, value, 'field_count' AS reason FROM user_lines WHERE len(string_split(value, chr(9))) <> 5
"""

LISTEN_REJECTS_SQL = f"""
SELECT line_id, value, reason FROM ({LISTEN_OUTCOMES_SQL}) WHERE reason IS NOT NULL
"""

PLAY_REJECTS_SQL = r"""
SELECT line_id, value, CASE WHEN len(f) <> 4 THEN 'field_count' ELSE 'bad_plays' END AS reason FROM (
  SELECT *, CASE WHEN regexp_full_match(f[4], '[ \t\n\x{0b}\f\r]*[+-]?[0-9]+[ \t\n\x{0b}\f\r]*')
                 THEN try_cast(trim(f[4], E' \t\n\x0b\f\r') AS BIGINT) END AS plays
  FROM (SELECT *, string_split(value, chr(9)) AS f FROM play_lines)
) WHERE len(f) <> 4 OR plays IS NULL
"""

USER_PROFILE_CONFLICTS_SQL = f"""
SELECT user_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS lines,
       list_filter(['age', 'country', 'gender', 'signup'], lambda c: CASE c
           WHEN 'age' THEN count(DISTINCT coalesce(CAST(age AS VARCHAR), chr(0))) > 1
           WHEN 'country' THEN count(DISTINCT coalesce(country, chr(0))) > 1
           WHEN 'gender' THEN count(DISTINCT coalesce(gender, chr(0))) > 1
           ELSE count(DISTINCT coalesce(CAST(signup AS VARCHAR), chr(0))) > 1 END) AS differing
FROM (SELECT user_id, gender, age, country, signup, count(*) AS n FROM ({ACCEPTED_USERS_SQL}) GROUP BY ALL)
GROUP BY user_id HAVING count(*) >= 2
"""

LISTEN_BULK_RECORDS_SQL = f"""
SELECT l.user_id, strftime(l.ts, '%Y-%m-%dT%H:%M:%SZ') AS ts, l.artist_mbid, l.artist_name, l.track_mbid, l.track_name,
       u.gender, u.age, u.country, epoch(u.signup)::BIGINT AS signup,
       CASE WHEN u.user_id IS NULL THEN 6 ELSE 10 END AS keys
FROM ({ACCEPTED_LISTENS_SQL}) l LEFT JOIN ({USER_DICTIONARY_SQL}) u ON l.user_id = u.user_id
"""

PLAY_BULK_RECORDS_SQL = f"""
SELECT user_id, mbid, artist, plays, gender, age, country, signup, CASE WHEN matched THEN 8 ELSE 4 END AS keys
FROM ({ENRICHED_PLAYS_SQL})
"""

INGEST_LISTENS_JOB_SQL = f"""
SELECT user_id, ts, artist_mbid, artist_name, track_mbid, track_name FROM ({ACCEPTED_LISTENS_SQL})
"""

INGEST_USERS_JOB_SQL = f"""
SELECT user_id, gender, age, country, signup FROM ({ACCEPTED_USERS_SQL})
"""

INGEST_PLAYS_JOB_SQL = f"""
SELECT user_id, mbid, artist, plays FROM ({ACCEPTED_PLAYS_SQL})
"""


ARTIST_SIMILARITY_SQL = f"""
WITH ua AS (SELECT DISTINCT user_id, artist_name FROM ({ACCEPTED_LISTENS_SQL})),
     n AS (SELECT artist_name, count(*) AS n FROM ua GROUP BY artist_name),
     s AS (SELECT x.artist_name AS a, y.artist_name AS b, count(*) AS shared
           FROM ua x JOIN ua y ON x.user_id = y.user_id AND x.artist_name <> y.artist_name GROUP BY ALL)
SELECT a AS artist_name, CAST(row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS INTEGER) AS rank,
       b AS similar_artist, shared, jaccard
FROM (SELECT s.a, s.b, s.shared, s.shared / (na.n + nb.n - s.shared) AS jaccard
      FROM s JOIN n na ON s.a = na.artist_name JOIN n nb ON s.b = nb.artist_name)
QUALIFY rank <= 10
"""

#: Plays of each user and artist, where their sum is above 0.
PLAYED_ARTISTS_SQL = f"""
SELECT user_id, artist, sum(plays) AS p FROM ({ACCEPTED_PLAYS_SQL}) GROUP BY user_id, artist HAVING sum(plays) > 0
"""

ARTIST_SIMILARITY_BY_PLAYS_SQL = f"""
WITH ua AS ({PLAYED_ARTISTS_SQL}),
     n AS (SELECT artist, sum(p) AS n FROM ua GROUP BY artist),
     s AS (SELECT x.artist AS a, y.artist AS b, count(*) AS shared, sum(least(x.p, y.p)) AS low
           FROM ua x JOIN ua y ON x.user_id = y.user_id AND x.artist <> y.artist GROUP BY ALL)
SELECT a AS artist, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank,
       b AS similar_artist, shared, similarity
FROM (SELECT s.a, s.b, s.shared, CAST(low AS DOUBLE) / CAST(na.n + nb.n - low AS DOUBLE) AS similarity
      FROM s JOIN n na ON s.a = na.artist JOIN n nb ON s.b = nb.artist)
QUALIFY rank <= 10
"""

RECOMMEND_ARTISTS_SQL = f"""
WITH ua AS ({PLAYED_ARTISTS_SQL}), near AS ({ARTIST_SIMILARITY_BY_PLAYS_SQL})
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist) AS INTEGER) AS rank,
       artist, score, sources
FROM (SELECT ua.user_id, near.similar_artist AS artist, round(sum(similarity), 9) AS score, count(*) AS sources
      FROM ua JOIN near ON ua.artist = near.artist
      WHERE NOT EXISTS (SELECT 1 FROM ua own WHERE own.user_id = ua.user_id AND own.artist = near.similar_artist)
      GROUP BY ALL)
QUALIFY rank <= 10
"""

ARTIST_CATALOGUE_SQL = f"""
WITH named AS (SELECT artist_name, artist_mbid AS mbid FROM ({ACCEPTED_LISTENS_SQL})
               UNION ALL SELECT artist, mbid FROM ({ACCEPTED_PLAYS_SQL})),
     counted AS (SELECT artist_name, mbid, count(*) AS n FROM named WHERE mbid <> '' GROUP BY ALL),
     best AS (SELECT artist_name, mbid FROM counted QUALIFY row_number() OVER (PARTITION BY artist_name ORDER BY n DESC, mbid) = 1)
SELECT artist_name, any_value(best.mbid) AS mbid, count(DISTINCT nullif(named.mbid, '')) AS mbids, count(*) AS lines,
       count(*) FILTER (WHERE named.mbid = '') AS missing
FROM named LEFT JOIN best USING (artist_name) GROUP BY artist_name
"""

ENRICH_LISTENS_JOB_SQL = f"""
SELECT l.ts, {{'mbid': l.artist_mbid, 'name': l.artist_name}} AS artist,
       {{'mbid': l.track_mbid, 'name': l.track_name}} AS track,
       {{'user_id': l.user_id, 'gender': u.gender, 'age': u.age, 'country': u.country, 'signup': u.signup}} AS "user"
FROM ({ACCEPTED_LISTENS_SQL}) l LEFT JOIN ({USER_DICTIONARY_SQL}) u ON l.user_id = u.user_id
"""

LISTEN_REPORT_JOB_SQL = f"""
SELECT to_timestamp(w * 600) AT TIME ZONE 'UTC' AS window_start, to_timestamp(w * 600 + 600) AT TIME ZONE 'UTC' AS window_end,
       user_id, count(*) AS listens
FROM (
  SELECT user_id, floor(epoch_us(t) / 600000000)::BIGINT AS w FROM (
    SELECT user_id, CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
                         THEN timezone('UTC', try_cast(ts AS TIMESTAMPTZ)) END AS t
    FROM ({LENIENT_LISTENS_SQL}))
  WHERE t IS NOT NULL)
GROUP BY w, user_id
"""

#: Listening-log files of which every line fits.
RAW_LOAD_LISTENS_JOB_SQL = r"""
WITH p AS (
  SELECT file_name, f, len(f) = 6 AND (f[2] = '' OR try_cast(f[2] AS TIMESTAMPTZ) IS NOT NULL) AS fits
  FROM (SELECT file_name, string_split(value, chr(9)) AS f FROM listen_lines))
SELECT nullif(f[1], '') AS user_id, timezone('UTC', try_cast(nullif(f[2], '') AS TIMESTAMPTZ)) AS ts,
       nullif(f[3], '') AS artist_mbid, nullif(f[4], '') AS artist_name, nullif(f[5], '') AS track_mbid,
       nullif(f[6], '') AS track_name
FROM p WHERE file_name NOT IN (SELECT file_name FROM p WHERE NOT fits)
"""

#: All-or-nothing plays load.
RAW_LOAD_PLAYS_JOB_SQL = r"""
WITH p AS (
  SELECT f, len(f) = 4 AND (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL)) AS fits
  FROM (SELECT string_split(value, chr(9)) AS f FROM play_lines))
SELECT nullif(f[1], '') AS user_id, nullif(f[2], '') AS mbid, nullif(f[3], '') AS artist, try_cast(nullif(f[4], '') AS BIGINT) AS plays
FROM p WHERE NOT EXISTS (SELECT 1 FROM p WHERE NOT fits)
"""

#: Exported play-count files of which every line fits.
RAW_LOAD_PLAY_EXPORTS_JOB_SQL = r"""
WITH p AS (
  SELECT file_name, f, len(f) = 4 AND (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL)) AS fits
  FROM (SELECT file_name, string_split(value, chr(9)) AS f FROM play_export_lines))
SELECT nullif(f[1], '') AS user_id, nullif(f[2], '') AS mbid, nullif(f[3], '') AS artist, try_cast(nullif(f[4], '') AS BIGINT) AS plays
FROM p WHERE file_name NOT IN (SELECT file_name FROM p WHERE NOT fits)
"""

#: Profile files of which every line but headers fits; fields may be quoted.
RAW_LOAD_USERS_JOB_SQL = r"""
WITH l AS (
  SELECT file_name, chr(9) || value AS line FROM (SELECT file_name, value FROM user_lines UNION ALL SELECT file_name, value FROM user_export_lines)
  WHERE string_split(value, chr(9))[1] <> '#id'),
p AS (
  SELECT file_name, regexp_full_match(line, '(\t("([^"]|"")*"|[^\t"][^\t]*|)){5}', 's') AS quotes_fit,
         list_transform(regexp_extract_all(line, '\t("(?:[^"]|"")*"|[^\t"][^\t]*|)', 1, 's'),
                        lambda x: CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM l),
q AS (SELECT *, quotes_fit AND (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL)) AS fits FROM p)
SELECT nullif(f[1], '') AS user_id, nullif(f[2], '') AS gender, try_cast(nullif(f[3], '') AS BIGINT) AS age,
       nullif(f[4], '') AS country, nullif(f[5], '') AS signup
FROM q WHERE file_name NOT IN (SELECT file_name FROM q WHERE NOT fits)
"""
