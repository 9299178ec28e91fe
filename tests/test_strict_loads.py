"""Loads and tables under bad input, late files and failed writes.  All rows are made up for the tests."""

import os
import re
import time
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skein import schemas
from skein.functions import jsonkinds as J
from skein.operators import graph, listening_stats, messages, quality
from skein.plans import jobs
from skein.session import fresh_name, use_utc
from skein.sinks import replace_table
from skein.sources import load_tsv
from skein.streaming import jobs as streams


def lines(spark, *values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_files_with_old_times_are_loaded_once(spark, scratch_dir):
    def land(name, value, age_days):
        lines(spark, value).coalesce(1).write.parquet(f"{scratch_dir}/{name}")
        part = next(f for f in os.listdir(f"{scratch_dir}/{name}") if f.endswith(".parquet"))
        then = time.time() - age_days * 86400
        os.makedirs(f"{scratch_dir}/landing", exist_ok=True)
        os.link(f"{scratch_dir}/{name}/{part}", f"{scratch_dir}/landing/{name}.parquet")
        os.utime(f"{scratch_dir}/landing/{name}.parquet", (then, then))

    def load():
        stream = streams.landed(spark, f"{scratch_dir}/landing", lines(spark).schema)
        query = stream.writeStream.option("checkpointLocation", f"{scratch_dir}/progress").option("path", f"{scratch_dir}/out")
        query.trigger(availableNow=True).start().awaitTermination()
        return sorted(r.value for r in spark.read.parquet(f"{scratch_dir}/out").collect())

    land("new", "new", 0)
    assert load() == ["new"]
    land("old", "old", 10)
    assert load() == ["new", "old"]
    assert load() == ["new", "old"]


@pytest.mark.parametrize("located", [False, True])
def test_a_failed_replacement_keeps_the_old_rows(spark, scratch_dir, located):
    name, path = fresh_name("kept"), f"{scratch_dir}/table" if located else None
    replace_table(spark.range(3), name, path)
    failing = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        replace_table(failing, name, path)
    assert spark.table(name).count() == 3
    replace_table(spark.table(name).where("id > 0"), name, path)
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]


def test_json_is_one_whole_value(spark):
    use_utc(spark)
    good = ['{"id":1}', ' {"id":1,"id":2} ', '{"a":[1,{"b":"]"}]}', "[1]", "3"]
    bad = ['{"id":1} trailing', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "", "{'id':1}", '{"id":', "1],[2", '1,"#end"]']
    found = lines(spark, *good, *bad).select("value", J.parse("value").isNotNull().alias("ok")).collect()
    assert {r.value for r in found if r.ok} == set(good)
    kinds = messages.classify_messages(lines(spark, '{"id":1} x', '{"id":1,"id":2,"text":"t"}')).orderBy("line_id").collect()
    assert [r[-1] for r in kinds][0] == "malformed" and [r[-1] for r in kinds][1] != "malformed"


TAB = "\t"


def test_a_raw_load_takes_all_lines_or_none(spark):
    table, good = fresh_name("raw"), TAB.join(["u1", "a", 'A "b', "+3"])
    jobs.create_empty_table(spark, table, schemas.PLAYS_RAW)
    jobs.raw_load_plays(spark, lines(spark, good), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("u1", "a", 'A "b', 3)]
    with pytest.raises(Exception, match="Malformed"):
        jobs.raw_load_plays(spark, lines(spark, good, TAB.join(["u1", "a", "A", "٣"])), table)
    assert spark.table(table).count() == 1


GOOD_USERS = ['u1\tf\t31\tPeru\t"Feb 1, 2007"', 'u"2\t""\t\t"a ""b""\tc"\t', "#id\tgender\tage", "u3\t \t+7\t\t x "]
BAD_USERS = ['u1\tf\t31\tPeru\t"Feb 1, 2007', 'u1\tf\t31\t"Peru"x\t', "u1\tf\t31\tPeru", "u1\tf\t1.5\tPeru\t", "u1\tf\t٣\tPeru\t", "u1\tf\t9223372036854775808\tPeru\t", ""]


def test_files_that_do_not_fit_are_named_and_the_others_load(spark, scratch_dir):
    rows = [("good", v) for v in GOOD_USERS] + [(f"bad {i}", v) for i, b in enumerate(BAD_USERS) for v in (GOOD_USERS[0], b, b)]
    source, table = spark.createDataFrame(rows, "file_name string, value string"), fresh_name("raw")
    for run in (1, 2):  # a rerun appends the rows again
        failed = jobs.raw_load_users(spark, source, table, f"{scratch_dir}/failures")
        assert {tuple(r) for r in failed.collect()} == {(f"bad {i}", 2, b) for i, b in enumerate(BAD_USERS)}
        expected = [("u1", "f", 31, "Peru", "Feb 1, 2007"), ('u"2', None, None, 'a "b"\tc', None), ("u3", " ", 7, None, " x ")]
        assert sorted(tuple(r) for r in spark.table(table).collect()) == sorted(expected * run)


def test_text_files_load_by_their_own_names(spark, scratch_dir):
    lines(spark, "u\t2009-05-04T23:00:00Z\ta\tA\tt\tT").select("value").write.text(f"{scratch_dir}/in/good")
    lines(spark, "u\tsoon\ta\tA\tt\tT").select("value").write.text(f"{scratch_dir}/in/bad")
    table = fresh_name("raw")
    failed = jobs.raw_load_listens(spark, [f"{scratch_dir}/in/good", f"{scratch_dir}/in/bad"], table, f"{scratch_dir}/failures")
    assert ["/in/bad/" in r.file_name for r in failed.collect()] == [True]
    assert spark.table(table).count() == 1


def test_listening_log_files_load_whole_or_not_at_all(spark, sf001, scratch_dir):
    files, stamp = {}, re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)")
    source = spark.read.parquet(f"{sf001}/listen_lines.parquet")
    for r in source.select("file_name", "value").collect():
        files.setdefault(r.file_name, []).append(r.value.split("\t"))

    def fits(fields):
        try:
            return len(fields) == 6 and (not fields[1] or bool(stamp.fullmatch(fields[1]) and datetime.fromisoformat(fields[1])))
        except ValueError:
            return False

    bad = {name for name, rows in files.items() if not all(map(fits, rows))}
    table = fresh_name("raw")
    failed = jobs.raw_load_listens(spark, source, table, f"{scratch_dir}/failures")
    assert {r.file_name for r in failed.collect()} == bad and 0 < len(bad) < len(files)
    names = ["user_id", "artist_mbid", "artist_name", "track_mbid", "track_name"]
    expected = Counter(tuple(f or None for i, f in enumerate(row) if i != 1) for name, rows in files.items() if name not in bad for row in rows)
    assert Counter(tuple(r) for r in spark.table(table).select(*names).collect()) == expected


def test_typed_tsv_files_have_ascii_numbers(spark, scratch_dir):
    lines(spark, "a\t12", "b\t").select("value").write.text(f"{scratch_dir}/good")
    lines(spark, "a\t٣").select("value").write.text(f"{scratch_dir}/bad")
    assert {tuple(r) for r in load_tsv(spark, f"{scratch_dir}/good", "k string, n long").collect()} == {("a", 12), ("b", None)}
    with pytest.raises(Exception, match="Malformed"):
        load_tsv(spark, f"{scratch_dir}/bad", "k string, n long").collect()


def test_required_fields_fail_a_strict_job(spark):
    rows = spark.createDataFrame([("a",), (None,)], "k string")
    schema = spark.createDataFrame([], "k string not null").schema
    schema["k"].nullable = False
    accepted, rejected = quality.enforce_required(rows, schema)
    assert (accepted.count(), [r.reason for r in rejected.collect()]) == (1, ["missing:k"])
    with pytest.raises(Exception, match="required field missing:k"):
        quality.enforce_required(rows, schema, strict=True)[0].collect()


def test_smallest_play_count_does_not_overflow(spark):
    plays = spark.createDataFrame([("u", "a", -(2**63)), ("v", "b", 2), ("v", "a", 2)], "user_id string, artist string, plays long")
    assert {r.user_id: r.top_artist for r in listening_stats.user_play_totals(plays).collect()} == {"u": "a", "v": "a"}


def test_ranks_that_do_not_settle_are_an_error(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="after 2 iterations"):
        graph.stationary_rank(nodes, edges, max_iterations=2)
