"""Named queries over the text corpus (``text_lines``) and recognised
speech (``utterances``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import sketches, text as T, transcripts as R
from skein.session import use_utc
from skein.sources import read_table_file

#: The hour that synthetic line times are spread over by default.
DEFAULT_MIN_TS = "2020-01-01T00:00:00Z"
DEFAULT_MAX_TS = "2020-01-01T01:00:00Z"


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table_file(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word of the corpus."""
    return T.word_count(_corpus(spark, data_dir))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '(word, count)' lines of the word count."""
    return T.render_counts(word_count(spark, data_dir))


def filtered_word_count(spark: SparkSession, data_dir: str, pattern: str = T.DEFAULT_WORD_FILTER) -> DataFrame:
    """Word counts of words matching ``pattern`` in full."""
    return T.filter_words(word_count(spark, data_dir), pattern)


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with its line and position."""
    return T.extract_words(_corpus(spark, data_dir), keep=["line_id"]).select("line_id", "pos", "word")


def count_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding only spaces and control characters."""
    return T.count_empty_lines(_corpus(spark, data_dir))


def count_filter_matches(spark: SparkSession, data_dir: str, pattern: str = T.DEFAULT_WORD_FILTER) -> DataFrame:
    """Distinct words matching and not matching ``pattern``."""
    return T.count_filter_matches(word_count(spark, data_dir), pattern)


def synthetic_line_times(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A repeatable whole-second time within one hour for every line."""
    timed = T.with_synthetic_time(_corpus(spark, data_dir), ["file_name", "value"], DEFAULT_MIN_TS, DEFAULT_MAX_TS, seed)
    return timed.select("line_id", "ts")


def windowed_word_count(spark: SparkSession, data_dir: str, seed: int = 0, size: str = "1 minute") -> DataFrame:
    """Word occurrences per one-minute window of synthetic line times."""
    timed = T.with_synthetic_time(_corpus(spark, data_dir), ["file_name", "value"], DEFAULT_MIN_TS, DEFAULT_MAX_TS, seed)
    return T.windowed_word_count(timed, size)


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of each file."""
    return T.top_words_per_file(_corpus(spark, data_dir), 10)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    words = _corpus(spark, data_dir).select(F.explode(T.words("value")).alias("word"))
    return sketches.approx_distinct(words, "word", "distinct_words")


def assemble_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transcript per recording, utterances in sequence order."""
    use_utc(spark)
    return R.assemble_transcripts(read_table_file(spark, data_dir, "utterances"))


def transcript_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences and recordings over all transcripts."""
    use_utc(spark)
    return R.transcript_word_count(read_table_file(spark, data_dir, "utterances"))


# --- reference SQL (DuckDB dialect) ---------------------------------------------------

#: Word occurrences: maximal runs of Unicode letters.
WORDS_SQL = r"""
SELECT line_id, file_name, unnest(regexp_extract_all(value, '\pL+')) AS word FROM text_lines
"""

WORD_COUNT_JOB_SQL = f"SELECT word, count(*) AS occurrences FROM ({WORDS_SQL}) GROUP BY word"

WORD_COUNT_LINES_SQL = f"SELECT '(' || word || ', ' || occurrences || ')' AS line FROM ({WORD_COUNT_JOB_SQL})"

DEBUGGING_WORD_COUNT_JOB_SQL = f"""
SELECT word, occurrences FROM ({WORD_COUNT_JOB_SQL}) WHERE regexp_full_match(word, 'Flourish|stomach')
"""

COUNT_FILTER_MATCHES_SQL = f"""
SELECT count(*) FILTER (WHERE regexp_full_match(word, 'Flourish|stomach')) AS matched,
       count(*) FILTER (WHERE NOT regexp_full_match(word, 'Flourish|stomach')) AS unmatched
FROM ({WORD_COUNT_JOB_SQL})
"""

EXTRACT_WORDS_SQL = r"""
SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(value, '\pL+') AS w FROM text_lines)
"""

COUNT_EMPTY_LINES_SQL = r"""
SELECT count(*) FILTER (WHERE regexp_full_match(value, '[\x00-\x20]*')) AS empty_lines FROM text_lines
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY occurrences DESC, word) AS INTEGER) AS rank,
       word, occurrences
FROM (SELECT file_name, word, count(*) AS occurrences FROM ({WORDS_SQL}) GROUP BY ALL)
QUALIFY rank <= 10
"""

ASSEMBLE_TRANSCRIPTS_SQL = """
SELECT recording_id, string_agg(text || ' ', '' ORDER BY seq) AS transcript
FROM (SELECT DISTINCT recording_id, seq, text FROM utterances) GROUP BY recording_id
"""

TRANSCRIPT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences, count(DISTINCT recording_id) AS recordings
FROM (SELECT recording_id, unnest(regexp_extract_all(text, '\pL+')) AS word
      FROM (SELECT DISTINCT recording_id, seq, text FROM utterances))
GROUP BY word
"""
