"""Reports over parsed listening history.

All of these are grouped aggregations with map-side partial aggregation.
Per-user ordered scans (sessions, transitions) run inside (user, hour)
partitions, so a user with a large share of all listens is spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.common import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BUCKET_SECONDS,
    last_marked_in_order,
    lookup_join,
    previous_in_order,
    time_bucket,
    top_per_group,
)
from skein.operators.listening import user_dictionary
from skein.operators.windows import listens_per_window


def listens_per_window_with_country(
    listens: DataFrame,
    users_df: DataFrame,
    size: str = "10 minutes",
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Per-user window counts with the country of the user's chosen profile.

    The counts are aggregated first, so the join sees one row per
    (window, user) rather than one per listen.
    """
    counts = listens_per_window(listens, size)
    countries = user_dictionary(users_df).select("user_id", "country")
    joined = lookup_join(counts, countries, "user_id", "left", max_broadcast_bytes)
    return joined.select("window_start", "window_end", "user_id", "country", "listens")


def top_artists_by_listens(listens: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` artists with most listens (ties by name), with distinct listeners."""
    per_artist = (
        listens.groupBy("artist_name", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("artist_name")
        .agg(F.sum("n").alias("listens"), F.count(F.lit(1)).alias("listeners"))
    )
    top = per_artist.orderBy(F.desc("listens"), F.asc("artist_name")).limit(k)
    w = Window.orderBy(F.desc("listens"), F.asc("artist_name"))
    return top.select(
        F.row_number().over(w).alias("rank"), "artist_name", "listens", "listeners"
    )


def top_artists_per_country(
    listens: DataFrame,
    users_df: DataFrame,
    k: int = 10,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """The ``k`` most listened artists per user country; unknown users left out."""
    countries = user_dictionary(users_df).select("user_id", "country")
    per_user_artist = listens.groupBy("user_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    with_country = lookup_join(per_user_artist, countries, "user_id", "inner", max_broadcast_bytes)
    per_country = with_country.groupBy("country", "artist_name").agg(F.sum("n").alias("listens"))
    ranked = top_per_group(per_country, ["country"], [F.desc("listens"), F.asc("artist_name")], k)
    return ranked.select("country", "rank", "artist_name", "listens")


def listening_sessions(
    listens: DataFrame,
    gap_seconds: int = 1800,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Sessions per user: a new one starts where the gap to the previous
    listen exceeds ``gap_seconds``.  One row per session with its first and
    last time, listens and distinct (artist, track) pairs."""
    timed = listens.select(
        "user_id",
        "ts",
        "artist_name",
        "track_name",
        F.unix_micros("ts").alias("t"),
        time_bucket(F.col("ts"), bucket_seconds).alias("bucket"),
    ).repartition("user_id", "bucket")  # every pass below reads this one exchange
    with_prev = previous_in_order(timed, "user_id", "bucket", ["t"], "t", "prev_t")
    starts = F.col("prev_t").isNull() | ((F.col("t") - F.col("prev_t")) > F.lit(gap_seconds * 1_000_000))
    sessioned = last_marked_in_order(with_prev, "user_id", "bucket", ["t"], starts, "t", "session_t")
    return (
        sessioned.groupBy("user_id", "session_t")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("listens"),
            F.count_distinct("artist_name", "track_name").alias("tracks"),
        )
        .select("user_id", "session_start", "session_end", "listens", "tracks")
    )


def daily_active_listeners(listens: DataFrame) -> DataFrame:
    """Per UTC day: distinct listeners, listens, and users whose first listen it is."""
    daily = (
        listens.groupBy(F.to_date("ts").alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("listens"))
    )
    first_days = (
        listens.groupBy("user_id")
        .agg(F.to_date(F.min("ts")).alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_listeners"))
    )
    return daily.join(first_days, "day", "left").select(
        "day", "listeners", "listens", F.coalesce("new_listeners", F.lit(0)).cast("long").alias("new_listeners")
    )


def late_listen_report(parsed_lines: DataFrame, late_days: int = 2) -> DataFrame:
    """Per landing day: lines, rejected lines, accepted lines that landed
    ``late_days`` or more days after their listen day, and the largest delay."""
    ok = F.col("reason").isNull()
    delay = F.datediff(F.to_date("landed_at"), F.to_date("ts"))
    return (
        parsed_lines.groupBy(F.to_date("landed_at").alias("landed_day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~ok).alias("rejected"),
            F.count_if(ok & (delay >= late_days)).alias("late"),
            F.max(F.when(ok, delay)).alias("max_days_late"),
        )
    )


def user_listen_summary(
    listens: DataFrame,
    users_df: DataFrame,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Per listener: listens, distinct artists and tracks, first and last
    listen, and whether an accepted user row has that id.

    Distinct counts come from staged aggregations (per track, per artist,
    per user), each shrinking the data before its shuffle.
    """
    per_track = listens.groupBy("user_id", "artist_name", "track_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_artist = per_track.groupBy("user_id", "artist_name").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("tracks"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    summary = per_artist.groupBy("user_id").agg(
        F.sum("n").alias("listens"),
        F.count(F.lit(1)).alias("artists"),
        F.sum("tracks").alias("tracks"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    known = users_df.select("user_id").distinct().withColumn("known", F.lit(True))
    joined = lookup_join(summary, known, "user_id", "left", max_broadcast_bytes)
    return joined.select(
        "user_id", "listens", "artists", "tracks", "first_ts", "last_ts",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def plays_by_country_artist(enriched_plays: DataFrame) -> DataFrame:
    """Summed plays and distinct users per (country, artist) of matched plays."""
    return (
        enriched_plays.where("matched")
        .groupBy("country", "artist", "user_id")
        .agg(F.sum("plays").alias("plays"))
        .groupBy("country", "artist")
        .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("users"))
    )


def distinct_listens(listens: DataFrame) -> DataFrame:
    """One row per distinct listen (all six fields), its copies and first landing."""
    keys = ["user_id", "ts", "artist_mbid", "artist_name", "track_mbid", "track_name"]
    return listens.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed")
    )


def file_quality_report(parsed_lines: DataFrame) -> DataFrame:
    """Per landed file: lines by parser outcome and lines repeating an earlier line.

    A line repeats when its value already occurred with a smaller line_id.
    Every distinct value has exactly one first line, so per file
    ``repeated = lines - first occurrences in the file``; the first file of
    each value comes from an aggregation, not a join back on the value.  A
    128-bit hash stands for the value, so long lines are not shuffled.
    """
    outcomes = parsed_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == "field_count").alias("field_count"),
        F.count_if(F.col("reason") == "bad_timestamp").alias("bad_timestamp"),
    )
    firsts = (
        parsed_lines.groupBy(F.unhex(F.md5("value")).alias("line"))
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return outcomes.join(firsts, "file_name", "left").select(
        "file_name", "lines", "accepted", "field_count", "bad_timestamp",
        (F.col("lines") - F.coalesce("firsts", F.lit(0))).alias("repeated_lines"),
    )


def user_play_totals(plays_df: DataFrame) -> DataFrame:
    """Per user: total plays, distinct artists, and the artist with most summed
    plays (ties to the first name) with that sum."""
    per_artist = plays_df.groupBy("user_id", "artist").agg(F.sum("plays").alias("p"))
    best = F.min(F.struct(F.bitwise_not("p").alias("most_first"), F.col("artist").alias("artist"), F.col("p").alias("p")))
    return (
        per_artist.groupBy("user_id")
        .agg(F.sum("p").alias("total_plays"), F.count(F.lit(1)).alias("artists"), best.alias("b"))
        .select("user_id", "total_plays", "artists", F.col("b.artist").alias("top_artist"), F.col("b.p").alias("top_plays"))
    )


def artist_transitions(listens: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Moves between different artists on consecutive listens of a user,
    ordered by (ts, line_id); counted per (from, to) with distinct users."""
    timed = listens.select(
        "user_id",
        "line_id",
        "artist_name",
        F.unix_micros("ts").alias("t"),
        time_bucket(F.col("ts"), bucket_seconds).alias("bucket"),
    ).repartition("user_id", "bucket")  # every pass below reads this one exchange
    paired = previous_in_order(timed, "user_id", "bucket", ["t", "line_id"], "artist_name", "from_artist")
    return (
        paired.where(F.col("from_artist").isNotNull() & (F.col("from_artist") != F.col("artist_name")))
        .groupBy("from_artist", F.col("artist_name").alias("to_artist"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_artist", "to_artist")
        .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users"))
    )


def listen_sample(listens: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    hash of the seed and ``line_id`` only, so reruns and repartitioning agree."""
    resolution = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("line_id")), F.lit(resolution))
    return listens.where(draw < F.lit(int(fraction * resolution)))


def user_profile_conflicts(users_df: DataFrame) -> DataFrame:
    """Users with two or more distinct accepted versions, and which of gender,
    age, country and signup differ between them."""
    attrs = ["gender", "age", "country", "signup"]
    versions = users_df.groupBy("user_id", *attrs).agg(F.count(F.lit(1)).alias("n"))
    per_user = versions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("lines"),
        *[(F.count_distinct(F.struct(F.col(a))) > 1).alias(f"d_{a}") for a in attrs],
    )
    differing = F.array_compact(F.array(*[F.when(F.col(f"d_{a}"), F.lit(a)) for a in sorted(attrs)]))
    return per_user.where(F.col("versions") >= 2).select("user_id", "versions", "lines", differing.alias("differing"))


def sessions_with_country(sessions: DataFrame, users_df: DataFrame) -> DataFrame:
    """Sessions with their length in seconds and the country of the user's
    profile: NULL for unknown users, empty where the profile names none."""
    countries = user_dictionary(users_df).select("user_id", "country")
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return lookup_join(sessions.withColumn("seconds", length), countries, "user_id").select(
        "user_id", "session_start", "session_end", "listens", "country", "seconds"
    )


def session_habits_per_country(sessions: DataFrame) -> DataFrame:
    """Listeners, sessions, listens and typical session length of each country."""
    per_user = sessions.groupBy("country", "user_id").agg(F.lit(1).alias("one")).groupBy("country").agg(F.count("one").alias("listeners"))
    habits = sessions.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("listens").alias("listens"),
        F.avg("seconds").alias("mean_seconds"),
        F.median("seconds").alias("median_seconds"),
    )
    same = habits["country"].eqNullSafe(per_user["country"])
    return habits.join(per_user, same).select(
        habits["country"], "listeners", "sessions", "listens", "mean_seconds", "median_seconds"
    )


def listener_retention(listens: DataFrame) -> DataFrame:
    """How many listeners of each starting month listen again in later months."""
    months = listens.select("user_id", F.trunc("ts", "month").alias("month")).distinct()
    starts = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int")
    returning = months.join(starts, "user_id").groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("listeners"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort"))
    return returning.withColumn("cohort_size", size).withColumn("rate", F.col("listeners") / F.col("cohort_size"))


def artist_charts(listens: DataFrame, days: int = 7, places: int = 100) -> DataFrame:
    """The most listened artists of each period of ``days`` days, with their
    place in the period before and how often they have been on the chart."""
    period = F.window("ts", f"{days} days")["start"].alias("week_start")
    per_user = listens.groupBy(period, "artist_name", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy("week_start", "artist_name").agg(F.sum("n").alias("listens"), F.count(F.lit(1)).alias("listeners"))
    chart = top_per_group(counts, ["week_start"], [F.desc("listens"), F.asc("artist_name")], places)
    history = Window.partitionBy("artist_name").orderBy("week_start")
    directly = F.lag("week_start").over(history) == F.col("week_start") - F.make_dt_interval(F.lit(days))
    return chart.select(
        "week_start", "rank", "artist_name", "listens", "listeners",
        F.when(directly, F.lag("rank").over(history)).alias("previous_rank"),
        F.row_number().over(history).cast("long").alias("weeks_on_chart"),
    )
