"""Jobs write what they promise: replaced tables stay the same on rerun,
appended ones grow, bulk pairs stay together, windows get their own
folders, and all-or-nothing loads append nothing on a bad line.  Plans
broadcast measured dimensions and never evaluate Python per row.  The
input lines are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skein.operators import listening as L
from skein.plans import jobs, listening
from skein.sinks.files import BULK_ACTION

TAB = "\t"


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def _name(scratch_dir, label):
    return label + "_" + os.path.basename(scratch_dir).replace("-", "_")


def test_ingest_replaces_and_raw_load_appends(spark, scratch_dir):
    src = _lines(spark, [TAB.join(["u1", "2009-05-04T23:00:00Z", "a", "A", "t", "T"]), "bad"])
    table = _name(scratch_dir, "listens")
    for _ in range(2):
        counts = jobs.ingest_listens(spark, src, table, f"{scratch_dir}/rejects", f"{scratch_dir}/t")
        assert counts == {"accepted": 1, "rejected": 1}
    assert spark.table(table).count() == 1
    assert spark.read.parquet(f"{scratch_dir}/rejects").first().reason == "field_count"

    good = _lines(spark, [TAB.join(["u1", "2009-05-04T23:00:00Z", "a", '"A', "t", "T"])])
    raw = _name(scratch_dir, "raw")
    jobs.create_empty_table(spark, raw, jobs.schemas.LISTENS_RAW, f"{scratch_dir}/raw")
    jobs.raw_load_listens(spark, good, raw, f"{scratch_dir}/failures")
    jobs.raw_load_listens(spark, good, raw, f"{scratch_dir}/failures")
    assert spark.table(raw).count() == 2 and spark.table(raw).first().artist_name == '"A'
    assert jobs.raw_load_listens(spark, src, raw, f"{scratch_dir}/failures").first().example == "bad"
    assert spark.table(raw).count() == 2


def test_enrich_job_writes_tables_and_bulk_pairs(spark, scratch_dir):
    users = _lines(spark, [TAB.join(["u1", "f", "31", "Peru", "Feb 1, 2007"])])
    listens = _lines(spark, [TAB.join(["u1", "2009-05-04T23:00:00Z", "a", "A", "t", "T"]),
                             TAB.join(["u9", "2009-05-04T23:00:00Z", "a", "A", "t", "T"])])
    names = [_name(scratch_dir, x) for x in ["users", "listens", "enriched"]]
    jobs.enrich_listens_job(spark, users, listens, *names, f"{scratch_dir}/bulk", f"{scratch_dir}/rej", f"{scratch_dir}/tables")
    enriched = {r.user.user_id: r for r in spark.table(names[2]).collect()}
    assert enriched["u1"].user.country == "Peru" and enriched["u9"].user.country is None
    for path in glob.glob(f"{scratch_dir}/bulk/part-*"):
        text = open(path, encoding="utf-8").read().splitlines()
        assert len(text) % 2 == 0 and all(t == BULK_ACTION for t in text[0::2])


def test_per_window_folders(spark, scratch_dir):
    listens = _lines(spark, [TAB.join(["u1", t, "a", "A", "t", "T"]) for t in
                             ["2009-05-04T23:00:00Z", "2009-05-04T23:09:59Z", "2009-05-04T23:10:00Z",
                              "2009-05-05T23:00:00Z", "soon"]])
    profiles = _lines(spark, [TAB.join(["u1", "f", "31", "Peru", "Feb 1, 2007"])])
    counts = jobs.listen_report_job(spark, profiles, listens, scratch_dir)
    assert counts == {"without_time": 1}
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/listenWindow/window=*"))
    assert folders == ["window=20090504T230000-20090504T231000", "window=20090504T231000-20090504T232000",
                       "window=20090505T230000-20090505T231000"]
    for f in folders:
        assert len(glob.glob(f"{scratch_dir}/listenWindow/{f}/part-*")) == 1
    stored = spark.read.parquet(f"{scratch_dir}/listenCounts").orderBy("window_start").collect()
    assert [(r.window_start.strftime("%d %H:%M"), r.user_id, r.listens) for r in stored] == [("04 23:00", "u1", 2), ("04 23:10", "u1", 1), ("05 23:00", "u1", 1)]
    listen_dump = spark.read.text(f"{scratch_dir}/listens").collect()
    assert any(r.value.startswith("Listen{userId='u1', timestamp='soon'") for r in listen_dump)


def test_debugging_word_count_reports_differences(spark, scratch_dir):
    src = _lines(spark, ["Flourish stomach Flourish", "a quiet Flourish indoors"])
    ok = jobs.debugging_word_count_job(spark, src, f"{scratch_dir}/a", expected=[("Flourish", 3), ("stomach", 1)])
    assert ok["differences"] == 0 and (ok["matched"], ok["unmatched"]) == (2, 3)
    bad = jobs.debugging_word_count_job(spark, src, f"{scratch_dir}/b", expected=[("Flourish", 2)])
    assert bad["differences"] == 3
    sides = sorted(r.side for r in spark.read.parquet(f"{scratch_dir}/b_differences").collect())
    assert sides == ["missing", "unexpected", "unexpected"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_measured_users(spark, sf001):
    plan = _plan(listening.listens_per_window_with_country(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["listening_sessions", "artist_transitions", "top_artists_per_country",
                                  "user_listen_summary", "listen_bulk_records", "file_quality_report"])
def test_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(listening, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = listening.top_artists_by_listens(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan and "file_name" not in plan


def test_lookup_join_falls_back_to_a_shuffled_join(spark, sf001):
    from skein.operators import listening_stats as S

    listens = listening.accepted_listens(spark, sf001)
    users = listening.accepted_users(spark, sf001)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        small = S.listens_per_window_with_country(listens, users, max_broadcast_bytes=0)
        assert "SortMergeJoin" in _plan(small) and "BroadcastHashJoin" not in _plan(small)
        shuffled = sorted(tuple(r) for r in small.collect())
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    big = S.listens_per_window_with_country(listens, users)
    assert "BroadcastHashJoin" in _plan(big) or "BroadcastExchange" in _plan(big)
    assert shuffled == sorted(tuple(r) for r in big.collect())


def test_ordered_scans_store_nothing_and_share_one_exchange(spark, sf001):
    before = {t.name for t in spark.catalog.listTables()}
    sessions = listening.listening_sessions(spark, sf001)
    sessions.collect()
    assert {t.name for t in spark.catalog.listTables()} == before
    assert "ReusedExchange" in _plan(sessions)


def test_similarity_pairs_join_on_chunks(spark, sf001):
    plan = _plan(listening.artist_similarity(spark, sf001))
    assert "_i" in plan and "_j" in plan and "WindowGroupLimit" in plan


def test_load_tsv_reads_typed_rows_and_fails_on_bad_lines(spark, scratch_dir):
    from skein import schemas
    from skein.sources import load_tsv

    good = os.path.join(scratch_dir, "good.tsv")
    with open(good, "w", encoding="utf-8") as f:
        f.write("u1\t2009-05-04T23:00:00Z\ta\t\"A\tt\tT\n")
    rows = load_tsv(spark, good, schemas.LISTENS_RAW, quote=None).collect()
    assert len(rows) == 1 and rows[0].artist_name == '"A' and rows[0].ts.hour == 23
    bad = os.path.join(scratch_dir, "bad.tsv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("u1\t2009-05-04T23:00:00Z\ta\tA\tt\tT\nu2\toops\n")
    with pytest.raises(Exception):
        load_tsv(spark, bad, schemas.LISTENS_RAW, quote=None).collect()


def _landed(path, files):
    for name, text in files.items():
        os.makedirs(f"{path}/file_name={name}")
        with open(f"{path}/file_name={name}/lines.txt", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return path


def test_landed_files_are_reported_without_parsing_them_again(spark, scratch_dir):
    user, play = TAB.join(["u1", "f", "31", "Peru", "Feb 1, 2007"]), TAB.join(["u1", "m", "A", "3"])
    files = {
        "users": _landed(f"{scratch_dir}/users", {"one": f"{user}\r\n\n{user}\n", "wrong": "bad\nbad\n"}),
        "plays": _landed(f"{scratch_dir}/plays", {"one": play, "__HIVE_DEFAULT_PARTITION__": f"{play}\n{play}x\n"}),
    }
    tables = {kind: _name(scratch_dir, kind) for kind in files}
    want = {("users", "one", 3, 2, 1), ("users", "wrong", 2, 0, 2), ("plays", "one", 1, 1, 0), ("plays", None, 2, 1, 1)}
    reports = [jobs.load_listening_files_job(spark, files, tables, f"{scratch_dir}/rejects", f"{scratch_dir}/tables") for _ in range(2)]
    for report in reports:
        assert "Scan text" not in _plan(report)
        assert {tuple(r) for r in report.collect()} == want
    assert {kind: spark.table(name).count() for kind, name in tables.items()} == {"users": 2, "plays": 2}
    rejects = spark.read.parquet(f"{scratch_dir}/rejects").groupBy("kind", "file_name", "value", "reason").count()
    assert {tuple(r) for r in rejects.collect()} == {
        ("users", "one", "", "field_count", 1), ("users", "wrong", "bad", "field_count", 2), ("plays", None, f"{play}x", "bad_plays", 1),
    }


def test_a_missing_required_value_changes_no_table(spark, scratch_dir, monkeypatch):
    files = {
        "plays": _landed(f"{scratch_dir}/plays", {"one": TAB.join(["u1", "m", "A", "3"])}),
        "users": _landed(f"{scratch_dir}/users", {"one": TAB.join(["u1", "f", "old", "Peru", "Feb 1, 2007"])}),
    }
    tables = {kind: _name(scratch_dir, kind) for kind in files}
    load = lambda: jobs.load_listening_files_job(spark, files, tables, f"{scratch_dir}/rejects", f"{scratch_dir}/tables")
    load()
    before = {kind: (spark.table(name).inputFiles(), os.listdir(f"{scratch_dir}/tables/{kind}")) for kind, name in tables.items()}
    parse, fields, schema = jobs.LISTENING_FILES["users"]
    age_required = StructType([StructField(f.name, f.dataType, f.nullable and f.name != "age") for f in schema])
    monkeypatch.setitem(jobs.LISTENING_FILES, "users", (parse, fields, age_required))
    with pytest.raises(Exception, match="missing:age"):
        load()
    assert before == {kind: (spark.table(name).inputFiles(), os.listdir(f"{scratch_dir}/tables/{kind}")) for kind, name in tables.items()}
