"""End-to-end batch jobs.

Each job takes its input either as text-file paths (one record per line) or
as a DataFrame with a ``value`` column, writes its outputs and returns a
small dict of counters.  Counters are gathered with ``DataFrame.observe``
during the write itself, so they cost no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skein import schemas
from skein.functions.parsing import iso_instant
from skein.operators import listening as L, messages as M, quality as Q, text as T, transcripts as R
from skein.operators import artists as A, cells as C, listening_stats as S, similarity
from skein.operators.common import lookup_join
from skein.operators.rawfiles import typed_lines
from skein.operators.windows import listens_per_window, with_event_time
from skein.sinks import (
    append_table,
    create_divided_table,
    part_of,
    parts_of,
    quoted,
    replace_parts,
    replace_table,
    write_bulk_index,
    write_json_lines,
    write_per_window,
    write_text,
)
from skein.session import fresh_dir, shared_dir, use_utc
from skein.sinks.versions import PART, remove_written, write_version
from skein.sources import read_landed_files, read_lines, read_query, read_table

Lines = DataFrame | str | list


def as_lines(spark: SparkSession, source: Lines) -> DataFrame:
    """A DataFrame with a ``value`` column from paths or an existing frame."""
    if isinstance(source, DataFrame):
        return source
    return read_lines(spark, source)


def _counted(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def _write_rejects(rejects: DataFrame, path: str | None) -> None:
    if path:
        rejects.write.mode("overwrite").parquet(path)


# --- listening-history ingest ---------------------------------------------------------


def ingest_users(
    spark: SparkSession,
    source: Lines,
    table: str,
    header: bool = False,
    rejects_path: str | None = None,
    location: str | None = None,
) -> dict:
    """Parse user lines and replace ``table`` with the accepted rows."""
    use_utc(spark)
    parsed = L.parse_users(as_lines(spark, source), header)
    parsed, obs = _counted(
        parsed, "users", accepted=F.count_if(F.col("reason").isNull()), rejected=F.count_if(F.col("reason").isNotNull())
    )
    rows = L.accepted(parsed, L.USER_FIELDS)
    replace_table(rows, table, location)
    _write_rejects(L.rejected(L.parse_users(as_lines(spark, source), header), ["value"]), rejects_path)
    return dict(obs.get)


def ingest_listens(
    spark: SparkSession,
    source: Lines,
    table: str,
    rejects_path: str | None = None,
    location: str | None = None,
) -> dict:
    """Parse listening-log lines and replace ``table`` with the accepted rows.

    Every column of the listens schema is required; a row missing one is
    moved to the rejects with reason ``missing:<field>``.
    """
    use_utc(spark)
    lines = as_lines(spark, source)
    parsed, obs = _counted(
        L.parse_listens(lines),
        "listens",
        accepted=F.count_if(F.col("reason").isNull()),
        rejected=F.count_if(F.col("reason").isNotNull()),
    )
    rows, _ = Q.enforce_required(L.accepted(parsed, L.LISTEN_FIELDS), schemas.LISTENS)
    replace_table(rows, table, location)
    if rejects_path:
        checked = L.parse_listens(lines).withColumn(
            "reason", F.coalesce(F.col("reason"), Q.missing_reason(schemas.LISTENS))
        )
        _write_rejects(checked.where(F.col("reason").isNotNull()).select("value", "reason"), rejects_path)
    return dict(obs.get)


def ingest_plays(
    spark: SparkSession,
    source: Lines,
    table: str,
    rejects_path: str | None = None,
    location: str | None = None,
) -> dict:
    """Parse play-count lines and replace ``table`` with the accepted rows."""
    use_utc(spark)
    lines = as_lines(spark, source)
    parsed, obs = _counted(
        L.parse_plays(lines),
        "plays",
        accepted=F.count_if(F.col("reason").isNull()),
        rejected=F.count_if(F.col("reason").isNotNull()),
    )
    replace_table(L.accepted(parsed, L.PLAY_FIELDS), table, location)
    _write_rejects(L.rejected(L.parse_plays(lines), ["value"]), rejects_path)
    return dict(obs.get)


def _raw_lines(lines: DataFrame, schema, quote: bool, skip_first_field: str | None, keep: list[str]) -> DataFrame:
    if skip_first_field is not None:
        lines = lines.where(F.split("value", "\t", 2).getItem(0) != F.lit(skip_first_field))
    return typed_lines(lines, schema, quote, keep)


def raw_load(
    spark: SparkSession,
    source: Lines,
    table: str,
    schema,
    quote: bool,
    skip_first_field: str | None = None,
    location: str | None = None,
) -> None:
    """Typed TSV load appended to ``table``; any line that does not fit fails
    the job and, because output is committed only when every task succeeds,
    nothing is appended.  ``quote=False`` makes double quotes ordinary."""
    use_utc(spark)
    rows = _raw_lines(as_lines(spark, source), schema, quote, skip_first_field, ["value"])
    wrong = F.raise_error(F.concat(F.lit("Malformed line: "), F.col("value")))
    first, *others = schema.names
    append_table(rows.select(F.when(F.col("fits"), F.col(first)).otherwise(wrong).alias(first), *others), table, location)


def raw_load_files(
    spark: SparkSession,
    source: Lines,
    table: str,
    schema,
    quote: bool,
    failures_path: str,
    skip_first_field: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Append the files that fit to ``table``, each with all its lines, and name the others.

    A file with a line that does not fit adds nothing and keeps no other file
    from loading.  The failed files, with their number of wrong lines and one of
    these, are stored in ``failures_path`` and returned.  Rows with the same
    ``file_name`` are one file; without that column all are.
    """
    use_utc(spark)
    lines = as_lines(spark, source)
    if "file_name" not in lines.columns:
        lines = lines.withColumn("file_name", F.lit("") if isinstance(source, DataFrame) else F.col("_metadata.file_path"))
    rows = _raw_lines(lines, schema, quote, skip_first_field, ["file_name", "value"])
    wrong = rows.where(~F.col("fits")).groupBy("file_name")
    wrong.agg(F.count(F.lit(1)).alias("wrong_lines"), F.min("value").alias("example")).write.mode("overwrite").parquet(failures_path)
    failed = spark.read.parquet(failures_path)
    append_table(lookup_join(rows, failed.select("file_name"), "file_name", "left_anti").select(*schema.names), table, location)
    return failed


def raw_load_users(spark: SparkSession, source: Lines, table: str, failures_path: str, header: bool = True, location: str | None = None) -> DataFrame:
    """Raw users (quoted TSV, signup as text) file by file, header lines skipped; returns the files that failed."""
    return raw_load_files(spark, source, table, schemas.USERS_RAW, True, failures_path, L.USER_HEADER_KEY if header else None, location)


def raw_load_listens(spark: SparkSession, source: Lines, table: str, failures_path: str, location: str | None = None) -> DataFrame:
    """Raw listens (quoting off, ISO-8601 times) file by file; returns the files that failed."""
    return raw_load_files(spark, source, table, schemas.LISTENS_RAW, False, failures_path, None, location)


def raw_load_play_files(spark: SparkSession, source: Lines, table: str, failures_path: str, location: str | None = None) -> DataFrame:
    """Raw plays (quoting off, integer counts) file by file; returns the files that failed."""
    return raw_load_files(spark, source, table, schemas.PLAYS_RAW, False, failures_path, None, location)


def raw_load_plays(spark: SparkSession, source: Lines, table: str, location: str | None = None) -> None:
    """Raw plays (quoting off, integer counts) in one load."""
    raw_load(spark, source, table, schemas.PLAYS_RAW, False, None, location)


def create_empty_table(spark: SparkSession, table: str, schema, location: str | None = None) -> None:
    """Create ``table`` with ``schema`` and no rows, so an all-or-nothing load
    that fails leaves an empty table rather than no table."""
    replace_table(spark.createDataFrame([], schema), table, location)


# --- enrichment ----------------------------------------------------------------------


def enrich_listens_job(
    spark: SparkSession,
    users_source: Lines,
    listens_source: Lines,
    users_table: str,
    listens_table: str,
    enriched_table: str,
    bulk_path: str,
    rejects_path: str | None = None,
    location: str | None = None,
) -> dict:
    """Replace the users table, append parsed and nested enriched listens, and
    write flat bulk files; rejected lines of both parsers go to ``rejects_path``.

    The user dictionary is joined by broadcast when its measured size allows,
    so listens are never shuffled.  Listens are parsed once into a folder that all
    outputs read and that goes when they are written; executors hold nothing.
    """
    use_utc(spark)
    user_lines = as_lines(spark, users_source)
    loc = (lambda name: f"{location}/{name}") if location else (lambda name: None)
    replace_table(L.users(user_lines), users_table, loc("users"))
    parsed_path = fresh_dir(spark, "parsed-listens")
    try:
        parsed = L.parse_listens(as_lines(spark, listens_source))
        parsed.select(*L.LISTEN_FIELDS, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason").write.parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        listens_df = L.accepted(parsed, L.LISTEN_FIELDS)
        append_table(listens_df, listens_table, loc("listens"))
        enriched = L.enrich_listens(listens_df, spark.table(users_table))
        nested, _ = Q.enforce_required(L.nest_listens(enriched), schemas.LISTENS_ENRICHED)
        nested, obs = _counted(nested, "enriched", enriched=F.count(F.lit(1)))
        append_table(nested, enriched_table, loc("enriched"))
        write_bulk_index(L.listen_documents(enriched), bulk_path)
        if rejects_path:
            refused = {"users": L.parse_users(user_lines), "listens": parsed}
            rejects = [L.rejected(rows, ["value"]).withColumn("source", F.lit(source)) for source, rows in refused.items()]
            rejects[0].unionByName(rejects[1]).write.mode("overwrite").parquet(rejects_path)
        return dict(obs.get)
    finally:
        remove_written(spark, parsed_path)


def enrich_plays_job(spark: SparkSession, plays_table: str, users_table: str, bulk_path: str) -> None:
    """Stored plays joined to stored users, written as bulk files."""
    use_utc(spark)
    users = read_query(spark, f"SELECT user_id, gender, age, country, signup FROM {quoted(users_table)}")
    enriched = L.enrich_plays(read_table(spark, plays_table), users)
    write_bulk_index(L.play_documents(enriched), bulk_path)


# --- listen report ---------------------------------------------------------------------


def listen_report_windows(lenient_listens: DataFrame) -> DataFrame:
    """Per-user 10-minute counts of leniently parsed listens with a valid time."""
    return listens_per_window(with_event_time(lenient_listens, "ts"))


def listen_report_job(spark: SparkSession, profiles_source: Lines, listens_source: Lines, output: str) -> dict:
    """Lenient dumps of listens and profiles, listen-profile join lines, and
    per-user 10-minute counts in one folder per window (one file each).
    Listens without a valid time are left out of the windows and counted.

    The counts are computed once, into the table ``listenCounts`` beside the
    window folders, which are written from it."""
    use_utc(spark)
    listens_df = L.parse_listens_lenient(as_lines(spark, listens_source))
    profiles_df = L.parse_profiles_lenient(as_lines(spark, profiles_source))
    write_text(listens_df.select(L.render_listen().alias("value")), f"{output}/listens")
    write_text(profiles_df.select(L.render_profile().alias("value")), f"{output}/profiles")
    joined = L.join_profiles(listens_df, profiles_df)
    write_text(joined.select(F.format_string("%s %s %s", "user_id", "artist_name", "country").alias("value")), f"{output}/join")
    counted, obs = _counted(
        listens_df, "windows", without_time=F.count_if(iso_instant(F.col("ts")).isNull())
    )
    listen_report_windows(counted).write.mode("overwrite").parquet(f"{output}/listenCounts")
    counts = spark.read.parquet(f"{output}/listenCounts")
    lines = counts.select("window_start", "window_end", F.format_string("%s %d", "user_id", "listens").alias("value"))
    write_per_window(lines, f"{output}/listenWindow", shards=1)
    return dict(obs.get)


# --- text -----------------------------------------------------------------------------


def word_count_job(spark: SparkSession, source: Lines, output: str, pattern: str | None = None) -> dict:
    """Write '(word, count)' lines, optionally only for words matching ``pattern``."""
    lines = as_lines(spark, source)
    lines, obs = _counted(lines, "empty", empty_lines=F.count_if(T.is_blank("value")))
    counts = T.word_count(lines)
    if pattern:
        counts = T.filter_words(counts, pattern)
    write_text(T.render_counts(counts), output, column="line")
    return dict(obs.get)


def debugging_word_count_job(
    spark: SparkSession,
    source: Lines,
    output: str,
    pattern: str = T.DEFAULT_WORD_FILTER,
    expected: Iterable[tuple[str, int]] | DataFrame | None = None,
    differences_path: str | None = None,
) -> dict:
    """Filtered word count with matched/unmatched distinct-word counters and
    a check against ``expected`` rows.

    Every difference (a row with ``side`` = ``unexpected`` or ``missing``) is
    written to ``differences_path`` (default ``<output>_differences``); the
    result reports how many there are, so a large mismatch never travels
    through the driver.
    """
    lines = as_lines(spark, source)
    lines, obs = _counted(lines, "empty", empty_lines=F.count_if(T.is_blank("value")))
    counts = T.word_count(lines)
    m = T.full_match("word", pattern)
    counts, match_obs = _counted(counts, "matches", matched=F.count_if(m), unmatched=F.count_if(~m))
    write_text(T.render_counts(counts.where(m)), output, column="line")
    result = dict(obs.get)
    result.update(match_obs.get)
    result["differences"] = 0
    if expected is not None:
        exp = expected if isinstance(expected, DataFrame) else spark.createDataFrame(list(expected), "word string, occurrences long")
        written = spark.read.text(output).select(
            F.regexp_extract("value", r"^\((.*), (-?\d+)\)$", 1).alias("word"),
            F.regexp_extract("value", r"^\((.*), (-?\d+)\)$", 2).cast("long").alias("occurrences"),
        )
        diff, diff_obs = _counted(Q.diff_rows(written, exp), "differences", differences=F.count(F.lit(1)))
        diff.write.mode("overwrite").parquet(differences_path or f"{output}_differences")
        result["differences"] = diff_obs.get["differences"]
    return result


def windowed_word_count_job(
    spark: SparkSession,
    source: Lines,
    output: str,
    min_ts: str = "2020-01-01T00:00:00Z",
    max_ts: str = "2020-01-01T01:00:00Z",
    size: str = "1 minute",
    shards: int | None = 3,
    seed: int = 0,
    key_cols: list[str] | None = None,
) -> None:
    """Each line gets a seeded time in [min_ts, max_ts); '(word, count)' lines
    per window go to ``window=<start>-<end>`` folders, at most ``shards`` files each.

    ``key_cols`` names the columns hashed for the time (default the file
    name and the line text, so equal lines of one file share a time).
    """
    use_utc(spark)
    lines = as_lines(spark, source)
    if key_cols is None:
        if "file_name" not in lines.columns:
            lines = lines.withColumn("file_name", F.input_file_name())
        key_cols = ["file_name", "value"]
    timed = T.with_synthetic_time(lines, key_cols, min_ts, max_ts, seed)
    counts = T.windowed_word_count(timed, size)
    rendered = counts.select(
        "window_start", "window_end", F.format_string("(%s, %d)", "word", "occurrences").alias("value")
    )
    write_per_window(rendered, output, shards=shards)


# --- messages ---------------------------------------------------------------------------


def profile_messages_job(spark: SparkSession, source: Lines, preview: int = 20) -> tuple[DataFrame, DataFrame]:
    """Message-type counts and a preview of ``preview`` tweet summaries."""
    lines = as_lines(spark, source)
    counts = M.count_message_types(lines)
    summaries = M.select_tweets(lines).select("id", "text", "created_at").limit(preview)
    return counts, summaries


def export_tweets_json_job(spark: SparkSession, source: Lines, output: str) -> dict:
    """Projected tweets as JSON lines (nulls written); counts refused lines."""
    use_utc(spark)
    projected, obs = _counted(
        M.project_tweets(as_lines(spark, source)), "tweets", failures=F.count_if(F.col("reason").isNotNull())
    )
    good = projected.where(F.col("reason").isNull()).select("id", "text", "lang", "timestamp", "hashtags")
    write_json_lines(good, output)
    return dict(obs.get)


def export_tweets_table_job(spark: SparkSession, source: Lines, table: str, location: str | None = None) -> dict:
    """Projected tweets appended to a table with a timestamp column."""
    use_utc(spark)
    projected, obs = _counted(
        M.project_tweets(as_lines(spark, source)), "tweets", failures=F.count_if(F.col("reason").isNotNull())
    )
    good = projected.where(F.col("reason").isNull())
    append_table(M.tweets_to_table(good), table, location)
    return dict(obs.get)


# --- transcripts and accounts ------------------------------------------------------------


def assemble_transcripts_job(spark: SparkSession, utterances: DataFrame | str, output: str) -> None:
    """One transcript file per recording under ``recording_id=<id>``."""
    utt = spark.table(utterances) if isinstance(utterances, str) else utterances
    transcripts = R.assemble_transcripts(utt)
    (
        transcripts.repartition("recording_id")
        .select("recording_id", F.col("transcript").alias("value"))
        .write.mode("overwrite")
        .partitionBy("recording_id")
        .text(output)
    )


def create_account_store(spark: SparkSession, cells: DataFrame, cells_table: str, parts: int = 64, location: str | None = None) -> None:
    """Create the table of stored cells, divided by row key."""
    create_divided_table(cells.select(*C.CELL_KEY, "value", "version"), cells_table, "row_key", parts, location)


def account_upsert_job(spark: SparkSession, cells_table: str, puts: DataFrame | str) -> None:
    """Apply a batch of puts to the account store; only the parts that hold their row keys are read and written.

    The same batch may be applied again, for example after a crash.
    """
    puts_df = spark.table(puts) if isinstance(puts, str) else puts
    puts_df = puts_df.withColumn(PART, part_of("row_key", parts_of(spark, cells_table)))
    touched = [r[0] for r in puts_df.select(PART).distinct().collect()]  # a part number each
    stored = spark.table(cells_table).where(F.col(PART).isin(touched))
    replace_parts(C.upsert_cells(stored, puts_df), cells_table, "row_key", touched)


def account_lookup_job(spark: SparkSession, requests: DataFrame | str, cells_table: str) -> DataFrame:
    """Look up every requested username; only the cells of requested names become accounts, and only their parts are read."""
    req = spark.table(requests) if isinstance(requests, str) else requests
    wanted = req.select(F.col("username").alias("row_key")).distinct().withColumn(PART, part_of("row_key", parts_of(spark, cells_table)))
    accounts = C.cells_to_rows(lookup_join(spark.table(cells_table), wanted, [PART, "row_key"], "left_semi"))
    return C.lookup_accounts(req, accounts).select("request_id", "username", "found", "fullname", "email", "dob")


def account_history_job(spark: SparkSession, cells: DataFrame, puts: DataFrame, table: str, location: str | None = None) -> None:
    """Replace the table of all values that account cells have had, each with the versions between which it held."""
    replace_table(C.cell_history(cells, puts), table, location)


# --- reports kept as tables ---------------------------------------------------------------


def artist_chart_job(spark: SparkSession, listens: DataFrame, table: str, days: int = 7, location: str | None = None) -> None:
    """Replace the chart table with the charts of all periods of ``days`` days."""
    use_utc(spark)
    replace_table(S.artist_charts(listens, days), table, location)


def country_sessions_job(spark: SparkSession, listens: DataFrame, users: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Replace the table of sessions with country and length; returns the habits of each country."""
    use_utc(spark)
    replace_table(S.sessions_with_country(S.listening_sessions(listens), users), table, location)
    return S.session_habits_per_country(spark.table(table))


def artist_catalogue_job(
    spark: SparkSession,
    listens: DataFrame,
    plays: DataFrame,
    catalogue_table: str,
    listens_table: str,
    location: str | None = None,
) -> None:
    """Replace the artist catalogue, and the table of listens with missing artist identifiers filled from it."""
    use_utc(spark)
    replace_table(A.artist_catalogue(listens, plays), catalogue_table, f"{location}/catalogue" if location else None)
    filled = A.fill_artist_ids(listens, spark.table(catalogue_table))
    replace_table(filled, listens_table, f"{location}/listens" if location else None)


def recommend_artists_job(spark: SparkSession, plays: DataFrame, table: str, k: int = 10, location: str | None = None) -> None:
    """Replace the stored recommendations of ``k`` artists that each user has not played yet."""
    shared_dir(use_utc(spark))
    played = similarity.played_artists(plays).checkpoint()
    neighbours = similarity.neighbours_by_plays(played).checkpoint()
    replace_table(similarity.recommended_artists(played, neighbours, k), table, location)


# --- landed text files --------------------------------------------------------------------

#: Parser, fields and required columns of each kind of landed file.
LISTENING_FILES = {
    "users": (L.parse_users, L.USER_FIELDS, schemas.USERS),
    "listens": (L.parse_listens, L.LISTEN_FIELDS, schemas.LISTENS),
    "plays": (L.parse_plays, L.PLAY_FIELDS, schemas.PLAYS),
}


def load_listening_files_job(
    spark: SparkSession, files: dict[str, str], tables: dict[str, str], rejects_path: str, location: str | None = None
) -> DataFrame:
    """Replace the typed table of each kind in ``files`` with the accepted lines
    of its text files, and report the outcome of every file.

    Rejected lines go to ``rejects_path`` with kind, file and reason.  All new
    rows are written before any table changes; if an accepted row lacks a
    required value, the job fails and none does.
    """
    shared_dir(use_utc(spark))
    landed, parsed, rows, folders = {}, {}, {}, {}
    place = lambda kind: location and f"{location}/{kind}"
    try:
        for kind, path in files.items():
            parse, fields, schema = LISTENING_FILES[kind]
            landed[kind] = read_landed_files(spark, path)
            parsed[kind] = parse(landed[kind]).withColumn("kind", F.lit(kind))
            rows[kind] = Q.enforce_required(L.accepted(parsed[kind], fields), schema, strict=True)[0]
            folders[kind] = write_version(rows[kind], tables[kind], place(kind))
    except Exception:
        for folder in folders.values():
            remove_written(spark, folder)
        raise
    for kind in files:
        replace_table(rows[kind], tables[kind], place(kind), folder=folders[kind])
    outcomes = reduce(DataFrame.unionByName, [p.select("kind", "file_name", "value", "reason") for p in parsed.values()])
    outcomes.where("reason is not null").write.mode("overwrite").parquet(rejects_path)
    # Lines are counted unparsed, and rejected ones where they are stored.
    counted = [lines.select(F.lit(kind).alias("kind"), "file_name", F.lit(False).alias("rejected")) for kind, lines in landed.items()]
    rejects = spark.read.schema(outcomes.schema).parquet(rejects_path)
    counted.append(rejects.select("kind", "file_name", F.lit(True).alias("rejected")))
    lines, rejected = F.count_if(~F.col("rejected")), F.count_if("rejected")
    report = reduce(DataFrame.unionByName, counted).groupBy("kind", "file_name")
    return report.agg(lines.alias("lines"), (lines - rejected).alias("accepted"), rejected.alias("rejected")).checkpoint()


def capture_file_report_job(spark: SparkSession, path: str) -> DataFrame:
    """What each captured feed file below ``path`` holds, and how many of its tweets fail to export."""
    use_utc(spark)
    return M.capture_file_report(read_landed_files(spark, path))
