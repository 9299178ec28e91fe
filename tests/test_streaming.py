"""Streaming jobs over a made-up landing folder: restarts from saved
progress, closed windows equal batch, late rows for closed windows are
dropped, and a rerun with nothing new adds nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skein.streaming import jobs as S

SCHEMA = "line_id long, file_name string, ts timestamp, value string"


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_windowed_word_count_stream(spark, scratch_dir):
    landing, out, progress = (os.path.join(scratch_dir, x) for x in ("landing", "out", "progress"))
    t0 = dt.datetime(2020, 1, 1, 0, 0, 5)

    def run():
        S.windowed_word_count_stream(S.landed(spark, landing, spark.createDataFrame([], SCHEMA).schema), out, progress,
                                     "1 minute", "2 minutes")

    _land(spark, landing, [(1, "f", t0, "a b a"), (2, "f", t0 + dt.timedelta(seconds=70), "b")])
    run()
    # a much later row moves the watermark past both early windows
    _land(spark, landing, [(3, "f", t0 + dt.timedelta(minutes=10), "c")])
    run()
    # late row for a closed window: dropped
    _land(spark, landing, [(4, "f", t0, "a")])
    run()
    _land(spark, landing, [(5, "f", t0 + dt.timedelta(minutes=20), "d")])
    run()
    run()
    got = sorted((r.window_start.minute, r.word, r.occurrences) for r in spark.read.parquet(out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (10, "c", 1)]


def test_running_counts_survive_restarts(spark, scratch_dir):
    landing, log, progress = (os.path.join(scratch_dir, x) for x in ("landing", "log", "progress"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, [(1, "f", None, "x y"), (2, "f", None, "x")])
    S.word_count_stream(S.landed(spark, landing, schema), log, progress)
    _land(spark, landing, [(3, "f", None, "y z"), (4, "f", None, "x")])
    S.word_count_stream(S.landed(spark, landing, schema), log, progress)
    S.word_count_stream(S.landed(spark, landing, schema), log, progress)
    got = {r.word: r.occurrences for r in S.current_counts(spark, log, ["word"]).collect()}
    assert got == {"x": 3, "y": 2, "z": 1}


def test_incremental_ingest_loads_each_file_once(spark, scratch_dir):
    landing, table, progress, archive = (os.path.join(scratch_dir, x) for x in ("landing", "t", "p", "archive"))
    schema = "line_id long, file_name string, value string"
    good = "u1\t2009-05-04T23:00:00Z\ta\tA\tt\tT"

    def load():
        S.ingest_stream(S.landed(spark, landing, spark.createDataFrame([], schema).schema, archive=archive), "listens", table, progress)

    spark.createDataFrame([(1, "f1", good), (2, "f1", "bad")], schema).coalesce(1).write.parquet(landing)
    first = {f for f in os.listdir(landing) if f.startswith("part-")}
    load()
    load()
    spark.createDataFrame([(3, "f2", good)], schema).coalesce(1).write.mode("append").parquet(landing)
    load()
    assert sorted(tuple(r) for r in S.loaded_rows(spark, table, ["line_id", "user_id", "track_name"]).collect()) == [(1, "u1", "T"), (3, "u1", "T")]
    assert [tuple(r) for r in S.refused_lines(spark, table).collect()] == [(2, "f1", "bad", "field_count")]
    assert os.listdir(progress).count("sources") == 1  # one stream reads the files
    assert first <= {f for _, _, files in os.walk(archive) for f in files} and not first & set(os.listdir(landing))


def test_reading_counts_does_not_grow_with_batches(spark, scratch_dir, monkeypatch):
    landing, log, progress = (os.path.join(scratch_dir, x) for x in ("landing", "log", "progress"))
    schema = spark.createDataFrame([], SCHEMA).schema
    monkeypatch.setattr(S, "BATCHES_PER_EPOCH", 3)
    for n in range(8):
        _land(spark, landing, [(n, "f", None, f"x only{n}")])
        S.word_count_stream(S.landed(spark, landing, schema), log, progress)
        counts = S.current_counts(spark, log, ["word"])
        assert {r.word: r.occurrences for r in counts.collect()} == {"x": n + 1, "only": n + 1}
        assert len({f.split("/")[-2] for f in counts.inputFiles()}) <= 3
    assert sorted(os.listdir(log)) == ["epoch=1", "epoch=2"]


def test_capture_stops_when_its_quota_is_used_up(spark, scratch_dir):
    landing, out, progress = (os.path.join(scratch_dir, x) for x in ("landing", "out", "progress"))
    schema, start = "line_id long, arrival timestamp, value string", dt.datetime(2018, 10, 1)

    def land(first):
        rows = [(i, start + dt.timedelta(minutes=i), '{"text": "music"}') for i in range(first, first + 3)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

    def captured(n):
        stream = S.landed(spark, landing, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        S.capture_keywords(stream, out, progress, n=n, columns=["line_id"], fmt="parquet")
        return sorted(r.line_id for r in spark.read.parquet(out).collect())

    land(0)
    land(3)
    with open(os.path.join(landing, "later.parquet"), "w") as broken:  # fails whoever reads it
        broken.write("no rows here")
    assert captured(5) == [0, 1, 2, 3, 4]
    assert captured(5) == [0, 1, 2, 3, 4]
    with pytest.raises(Exception):
        captured(7)


def test_windows_are_published_once_and_late_listens_kept_apart(spark, scratch_dir):
    landing, rows, figures, progress = (os.path.join(scratch_dir, x) for x in ("landing", "rows", "figures", "progress"))
    schema = "line_id long, landed_at timestamp, value string"
    day = lambda n, hour=12: dt.datetime(2009, 5, n, hour)

    def run(*listens, close_all=False):
        lines = [(i, landed, f"{user}\t{ts:%Y-%m-%dT%H:%M:%SZ}\ta\tA\tt\tT") for i, (user, ts, landed) in enumerate(listens)]
        if lines:
            spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(landing)
        S.close_windows(S.landed(spark, landing, spark.createDataFrame([], schema).schema), rows, figures, progress, close_all=close_all)
        return {r.window_start.day: tuple(r)[2:] for r in S.closed_window_report(spark, rows, figures).collect()}

    assert run(("u", day(1), day(2)), ("u", day(1), day(3)), ("v", day(1), day(8, 23)), ("u", day(5), day(6))) == {}
    assert run(("w", day(1), day(9, 0)), ("u", day(7), day(9))) == {1: (3, 2, 1)}
    assert run(("x", day(1), day(10)), ("y", day(2), day(20)))[1] == (3, 2, 2)
    found = run(close_all=True)
    assert found == {1: (3, 2, 2), 2: (0, 0, 1), 5: (1, 1, 0), 7: (1, 1, 0)}
    assert run(close_all=True) == found and sum(listens + late for listens, _, late in found.values()) == 8


def test_counts_with_few_keys_keep_few_parts_of_state(spark, scratch_dir):
    """The messages are made up for the test."""
    landing, log, progress = (os.path.join(scratch_dir, x) for x in ("landing", "log", "progress"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        for _ in range(2):
            _land(spark, landing, [(1, "f", None, '{"text": "x"}'), (2, "f", None, "no message")])
            S.message_type_stream(S.landed(spark, landing, spark.createDataFrame([], SCHEMA).schema), log, progress)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(r.messages for r in S.current_counts(spark, log, ["record_type"]).collect()) == 4
    assert len([p for p in os.listdir(os.path.join(progress, "state", "0")) if p.isdigit()]) == S.FEW_PARTS
