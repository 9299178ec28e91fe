"""Text files as sources: lines, messages, word counts over files, and event times.

All lines are made up for the tests.
"""

from __future__ import annotations

import datetime
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from skein.operators import messages as M
from skein.operators.windows import assign_windows, with_event_time
from skein.plans import jobs
from skein.session import use_utc
from skein.sources import read_lines, read_messages

TEXTS = {"one.txt": "A tin boat, a tin oar\n\nand don't row\n", "two.txt": "row row\n   \nÉmile's boat", "skipped.log": "never read\n"}


def _files(folder: str, texts: dict[str, str]) -> None:
    for name, text in texts.items():
        Path(folder, name).write_text(text, encoding="utf-8")


def test_lines_of_files_keep_blanks_and_last_lines(spark, scratch_dir):
    _files(scratch_dir, TEXTS)
    got = sorted(r.value for r in read_lines(spark, f"{scratch_dir}/*.txt").collect())
    assert got == sorted(["A tin boat, a tin oar", "", "and don't row", "row row", "   ", "Émile's boat"])


def test_words_of_text_files_are_counted(spark, scratch_dir):
    """The job takes a path, and every word of every file that fits it counts."""
    _files(scratch_dir, TEXTS)
    report = jobs.word_count_job(spark, f"{scratch_dir}/*.txt", f"{scratch_dir}/counts")
    expected = Counter(w for n, t in TEXTS.items() if n.endswith(".txt") for w in re.findall(r"[^\W\d_]+", t))
    lines = {r.value for r in read_lines(spark, f"{scratch_dir}/counts").collect()}
    assert lines == {f"({w}, {n})" for w, n in expected.items()}
    assert report["empty_lines"] == 2


def test_messages_keep_their_text_and_keys(spark, scratch_dir):
    use_utc(spark)
    rows = {'{"id": 1, "text": "x"}': ["id", "text"], '{"a": 1, "a": 2}': ["a"], "{}": [], "[1]": None, "cut {": None, "": None}
    _files(scratch_dir, {"feed.json": "\n".join(rows) + "\n"})
    found = read_messages(spark, f"{scratch_dir}/feed.json").collect()
    assert {r.value: r["keys"] and sorted(r["keys"]) for r in found} == rows


def test_refused_tweets_are_counted(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/message_lines.parquet")
    refused = M.tweet_rejects(lines).count()
    assert M.count_parse_failures(lines).collect() == [(refused,)] and refused > 0


def test_event_times_fall_into_half_open_windows(spark):
    use_utc(spark)
    rows = [("2009-05-04T23:10:00Z",), ("2009-05-05T01:09:59+02:00",), ("soon",), (None,)]
    timed = assign_windows(with_event_time(spark.createDataFrame(rows, "at string"), "at"), "10 minutes")
    at = lambda *time: datetime.datetime(2009, 5, 4, *time)
    got = {r["at"]: (r.ts, r.window_start, r.window_end) for r in timed.collect()}
    assert got == {rows[0][0]: (at(23, 10), at(23, 10), at(23, 20)), rows[1][0]: (at(23, 9, 59), at(23, 0), at(23, 10)), "soon": (None,) * 3, None: (None,) * 3}


def test_watermarks_apply_to_streams_only(spark, scratch_dir):
    _files(scratch_dir, {"times.txt": "2009-05-04T23:10:00Z\n"})
    plan = lambda df: df._jdf.queryExecution().analyzed().toString()
    assert "EventTimeWatermark" in plan(with_event_time(spark.readStream.text(scratch_dir), "value", delay="1 hour"))
    assert "EventTimeWatermark" not in plan(with_event_time(read_lines(spark, scratch_dir), "value", delay="1 hour"))
