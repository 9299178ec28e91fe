"""Replacing tables and parts of tables.  All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from skein.plans import jobs
from skein.session import fresh_name
from skein.sinks import replace_table, versions


def folders(path):
    return sorted(f for f in os.listdir(path) if f.startswith("version-"))


def test_a_table_points_to_its_new_rows_in_one_step(spark, scratch_dir, monkeypatch):
    name, path = fresh_name("replaced"), f"{scratch_dir}/table"
    statements, run = [], type(spark).sql
    for n in range(4):
        if n:
            monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text.split()[0]) or run(self, text, *a, **k))
        replace_table(spark.range(n), name, path)
        assert spark.table(name).count() == n
        assert len(folders(path)) == min(n + 1, 2)  # the present version and the one before
    assert statements == ["ALTER"] * 3


def test_a_failed_write_leaves_no_folder(spark, scratch_dir):
    name, path = fresh_name("replaced"), f"{scratch_dir}/table"
    replace_table(spark.range(3), name, path)
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id")), name, path)
    assert spark.table(name).count() == 3 and len(folders(path)) == 1


def test_versions_of_earlier_processes_stay(spark, scratch_dir, monkeypatch):
    name, path = fresh_name("replaced"), f"{scratch_dir}/table"
    replace_table(spark.range(3), name, path)
    monkeypatch.setattr(versions, "_written", {})
    for n in range(4):
        replace_table(spark.range(n), name, path)
    assert len(folders(path)) == 3


def test_columns_may_change(spark, scratch_dir):
    name = fresh_name("replaced")
    replace_table(spark.range(3), name, f"{scratch_dir}/table")
    replace_table(spark.range(2).selectExpr("id", "'x' as more"), name, f"{scratch_dir}/table")
    assert spark.table(name).columns == ["id", "more"] and spark.table(name).count() == 2


def cells(spark, *rows):
    return spark.createDataFrame([(k, "d", "email", v.encode(), n) for k, v, n in rows], "row_key string, family string, qualifier string, value binary, version long")


def test_puts_rewrite_only_the_parts_they_touch(spark, scratch_dir):
    store = fresh_name("accounts")
    jobs.create_account_store(spark, cells(spark, *((f"user {i}", "old", 1) for i in range(200))), store, parts=16, location=f"{scratch_dir}/store")
    files = lambda: {r.file_path: r.part for r in spark.table(store).select("part", "_metadata.file_path").distinct().collect()}
    before = files()
    for _ in range(3):  # a batch may be applied again
        jobs.account_upsert_job(spark, store, cells(spark, ("user 7", "new", 2), ("user 7", "older", 0), ("user 999", "first", 5)))
    after = files()
    touched = {r.part for r in spark.table(store).where("row_key in ('user 7', 'user 999')").select("part").collect()}
    assert {f: p for f, p in before.items() if p not in touched} == {f: p for f, p in after.items() if p not in touched}
    assert not any(f in after for f, p in before.items() if p in touched)
    values = {r.row_key: bytes(r.value) for r in spark.table(store).collect()}
    assert len(values) == spark.table(store).count() == 201
    assert (values["user 7"], values["user 999"], values["user 8"]) == (b"new", b"first", b"old")


def test_a_store_may_be_empty_at_first(spark, scratch_dir):
    store = fresh_name("accounts")
    jobs.create_account_store(spark, cells(spark, ("a", "x", 1)).limit(0), store, parts=4, location=f"{scratch_dir}/store")
    jobs.account_upsert_job(spark, store, cells(spark, ("a", "x", 1)).limit(0))
    assert spark.table(store).count() == 0
    jobs.account_upsert_job(spark, store, cells(spark, ("a", "x", 1)))
    assert [r.row_key for r in spark.table(store).collect()] == ["a"]
    found = jobs.account_lookup_job(spark, spark.createDataFrame([(1, "a"), (2, "b")], "request_id long, username string"), store)
    assert sorted((r.request_id, r.found, r.email) for r in found.collect()) == [(1, True, "x"), (2, False, None)]
