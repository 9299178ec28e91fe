"""Named queries that run an end-to-end job over a data folder and return
what its sinks wrote, read back.

Outputs go to a new folder below the shared checkpoint folder and tables
get fresh names, so runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from skein import schemas
from skein.plans import jobs, listening
from skein.session import fresh_dir, fresh_name, use_utc
from skein.sinks.files import BULK_ACTION
from skein.sources import read_table_file


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table_file(spark, data_dir, name)


def _stored(spark: SparkSession, label: str) -> tuple[str, str]:
    return fresh_name(label), fresh_dir(spark, label)


def ingest_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table left by the user ingest."""
    table, work = _stored(spark, "users")
    jobs.ingest_users(spark, _lines(spark, data_dir, "user_lines"), table, False, f"{work}/rejects", f"{work}/table")
    return spark.table(table)


def ingest_listens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listens table left by the listen ingest."""
    table, work = _stored(spark, "listens")
    jobs.ingest_listens(spark, _lines(spark, data_dir, "listen_lines"), table, f"{work}/rejects", f"{work}/table")
    return spark.table(table)


def ingest_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plays table left by the plays ingest."""
    table, work = _stored(spark, "plays")
    jobs.ingest_plays(spark, _lines(spark, data_dir, "play_lines"), table, f"{work}/rejects", f"{work}/table")
    return spark.table(table)


def _raw_table(spark: SparkSession, label: str, schema) -> tuple[str, str]:
    """A new empty table for raw rows, and a folder for what else the load writes."""
    table, work = _stored(spark, label)
    jobs.create_empty_table(spark, table, schema, f"{work}/table")
    return table, work


def raw_load_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw users table after loading every profile file that fits as a whole."""
    table, work = _raw_table(spark, "raw_users", schemas.USERS_RAW)
    lines = [_lines(spark, data_dir, name).select("file_name", "value") for name in ("user_lines", "user_export_lines")]
    jobs.raw_load_users(spark, lines[0].union(lines[1]), table, f"{work}/failures")
    return spark.table(table)


def raw_load_listens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listens table after loading every listening-log file that fits as a whole."""
    table, work = _raw_table(spark, "raw_listens", schemas.LISTENS_RAW)
    jobs.raw_load_listens(spark, _lines(spark, data_dir, "listen_lines"), table, f"{work}/failures")
    return spark.table(table)


def raw_load_play_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw plays table after loading every exported play-count file that fits as a whole."""
    table, work = _raw_table(spark, "raw_play_exports", schemas.PLAYS_RAW)
    jobs.raw_load_play_files(spark, _lines(spark, data_dir, "play_export_lines"), table, f"{work}/failures")
    return spark.table(table)


def raw_load_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw plays table after one load of all lines, which leaves it empty if any line does not fit."""
    table, _ = _raw_table(spark, "raw_plays", schemas.PLAYS_RAW)
    try:
        jobs.raw_load_plays(spark, _lines(spark, data_dir, "play_lines"), table)
    except Exception as err:
        if "Malformed" not in str(err):
            raise
    return spark.table(table)


def enrich_listens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested enriched-listens table written by the enrichment job."""
    work = fresh_dir(spark, "enrich_listens")
    names = {k: fresh_name(k) for k in ["users", "listens", "enriched"]}
    jobs.enrich_listens_job(
        spark,
        _lines(spark, data_dir, "user_lines"),
        _lines(spark, data_dir, "listen_lines"),
        names["users"],
        names["listens"],
        names["enriched"],
        f"{work}/bulk",
        f"{work}/rejects",
        f"{work}/tables",
    )
    return spark.table(names["enriched"])


_PLAY_DOC = StructType(
    [
        StructField("user_id", StringType()),
        StructField("mbid", StringType()),
        StructField("artist", StringType()),
        StructField("plays", LongType()),
        StructField("gender", StringType()),
        StructField("age", LongType()),
        StructField("country", StringType()),
        StructField("signup", LongType()),
    ]
)


def read_bulk_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Documents of bulk files (action lines skipped) with their key count."""
    docs = spark.read.text(path).where(F.col("value") != F.lit(BULK_ACTION))
    return docs.select(
        F.from_json("value", schema).alias("d"), F.size(F.json_object_keys("value")).alias("keys")
    ).select("d.*", "keys")


def enrich_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched plays read back from the bulk files written from the stored tables."""
    work = fresh_dir(spark, "enrich_plays")
    plays_table, users_table = fresh_name("plays"), fresh_name("users")
    jobs.ingest_plays(spark, _lines(spark, data_dir, "play_lines"), plays_table, None, f"{work}/plays")
    jobs.ingest_users(spark, _lines(spark, data_dir, "user_lines"), users_table, False, None, f"{work}/users")
    jobs.enrich_plays_job(spark, plays_table, users_table, f"{work}/bulk")
    docs = read_bulk_documents(spark, f"{work}/bulk", _PLAY_DOC)
    return docs.select(*[f.name for f in _PLAY_DOC.fields], (F.col("keys") == 8).alias("matched"))


def _window_bounds(label: F.Column) -> list[F.Column]:
    fmt = "yyyyMMdd'T'HHmmss"
    return [
        F.to_timestamp(F.split(label, "-").getItem(0), fmt).alias("window_start"),
        F.to_timestamp(F.split(label, "-").getItem(1), fmt).alias("window_end"),
    ]


def listen_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 10-minute window counts of the listen report, as the job stored them."""
    work = fresh_dir(spark, "listen_report")
    jobs.listen_report_job(spark, _lines(spark, data_dir, "user_lines"), _lines(spark, data_dir, "listen_lines"), work)
    return spark.read.parquet(f"{work}/listenCounts")


def _read_counts(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    pattern = r"^\((.*), (-?\d+)\)$"
    cols = [c for c in lines.columns if c != "value"]
    return lines.select(
        *cols,
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("occurrences"),
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts read back from the written '(word, count)' lines."""
    work = fresh_dir(spark, "word_count")
    jobs.word_count_job(spark, _lines(spark, data_dir, "text_lines"), work)
    return _read_counts(spark, work)


def debugging_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered word counts read back from the written lines."""
    work = fresh_dir(spark, "debugging_word_count")
    jobs.debugging_word_count_job(spark, _lines(spark, data_dir, "text_lines"), work)
    return _read_counts(spark, work)


def windowed_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window word counts read back from the window folders."""
    work = fresh_dir(spark, "windowed_word_count")
    jobs.windowed_word_count_job(spark, _lines(spark, data_dir, "text_lines"), work, shards=3)
    counts = _read_counts(spark, work)
    return counts.select(*_window_bounds(F.col("window")), "word", "occurrences")


def profile_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-type counts of the feed profile."""
    counts, _ = jobs.profile_messages_job(spark, _lines(spark, data_dir, "message_lines"))
    return counts


_TWEET_JSON = StructType(
    [
        StructField("id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("timestamp", LongType()),
        StructField("hashtags", ArrayType(StringType())),
    ]
)


def export_tweets_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected tweets read back from the written JSON lines."""
    work = fresh_dir(spark, "tweets_json")
    jobs.export_tweets_json_job(spark, _lines(spark, data_dir, "message_lines"), work)
    return spark.read.schema(_TWEET_JSON).json(work)


def export_tweets_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweets table after one export run."""
    table, work = _stored(spark, "tweets")
    jobs.export_tweets_table_job(spark, _lines(spark, data_dir, "message_lines"), table, f"{work}/table")
    return spark.table(table)


def _stored_cells(spark: SparkSession, data_dir: str) -> str:
    table, work = _stored(spark, "account_cells")
    jobs.create_account_store(spark, _lines(spark, data_dir, "account_cells"), table, parts=8, location=f"{work}/table")
    return table


def account_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cell table after applying the pending puts."""
    table = _stored_cells(spark, data_dir)
    jobs.account_upsert_job(spark, table, _lines(spark, data_dir, "account_puts"))
    return spark.table(table).drop("part")


def account_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each account attribute has had, and when it held."""
    table, work = _stored(spark, "account_history")
    jobs.account_history_job(spark, _lines(spark, data_dir, "account_cells"), _lines(spark, data_dir, "account_puts"), table, f"{work}/table")
    return spark.table(table)


def account_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested usernames looked up after applying the pending puts."""
    table = _stored_cells(spark, data_dir)
    jobs.account_upsert_job(spark, table, _lines(spark, data_dir, "account_puts"))
    return jobs.account_lookup_job(spark, _lines(spark, data_dir, "account_requests"), table)


def weekly_artist_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart table of the 100 most listened artists of each week."""
    table, work = _stored(spark, "artist_chart")
    jobs.artist_chart_job(spark, listening.accepted_listens(spark, data_dir), table, location=f"{work}/table")
    return spark.table(table)


def listening_sessions_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many and how long listening sessions are in each country."""
    table, work = _stored(spark, "sessions")
    listens, users = listening.accepted_listens(spark, data_dir), listening.accepted_users(spark, data_dir)
    return jobs.country_sessions_job(spark, listens, users, table, f"{work}/table")


def artist_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist catalogue built from listens and plays, which also fills identifiers missing in the listens."""
    table, work = _stored(spark, "artist_catalogue")
    listens, plays = listening.accepted_listens(spark, data_dir), listening.accepted_plays(spark, data_dir)
    jobs.artist_catalogue_job(spark, listens, plays, table, fresh_name("filled_listens"), work)
    return spark.table(table)


def recommend_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored recommendations: ten artists for each user, judged by similar artists they have played."""
    table, work = _stored(spark, "recommendations")
    jobs.recommend_artists_job(spark, listening.accepted_plays(spark, data_dir), table, location=f"{work}/table")
    return spark.table(table)
