"""Queries without an exact SQL statement, checked against exact
computations or their stated error bounds on the sample tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from skein.operators import listening as L, text as T
from skein.plans import listening, messages, text
from skein.sources import read_table_file


def test_approx_listeners_within_bounds(spark, data_root):
    large = os.path.join(data_root, "sf0.1")
    est = {r.artist_name: r.listeners for r in listening.approx_listeners_per_artist(spark, large).collect()}
    exact = {
        r.artist_name: r.n
        for r in listening.accepted_listens(spark, large).groupBy("artist_name").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    errors = [abs(est[a] - n) / n for a, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.country: r for r in listening.approx_play_quantiles_per_country(spark, sf001).collect()}
    values = {}
    for r in listening.enriched_plays(spark, sf001).where("matched").select("country", "plays").collect():
        values.setdefault(r.country, []).append(r.plays)
    assert set(got) == set(values)
    for country, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[country].rows == n
        for q, est in ((0.5, got[country].p50), (0.9, got[country].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_hashtags_report_exactly_the_heavy_ones(spark, sf001):
    got = {r.hashtag: r.est_uses for r in messages.approx_heavy_hashtags(spark, sf001).collect()}
    uses = messages.projected_tweets(spark, sf001).select(F.explode("hashtags").alias("h"))
    exact = {r.h: r.n for r in uses.groupBy("h").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    assert {h for h, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[h] >= 0.005 * total and abs(est - exact[h]) <= 0.005 * total for h, est in got.items())


def test_approx_distinct_words_within_five_percent(spark, sf001):
    est = text.approx_distinct_words(spark, sf001).first().distinct_words
    exact = text.word_count(spark, sf001).count()
    assert abs(est - exact) <= 0.05 * exact


def test_listen_sample_is_repeatable_and_sized(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    a = listening.listen_sample(spark, folder)
    ids = sorted(r.line_id for r in a.collect())
    assert ids == sorted(r.line_id for r in listening.listen_sample(spark, folder).repartition(7).collect())
    accepted = listening.accepted_listens(spark, folder, keep=["line_id"])
    n = accepted.count()
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    hot = "user_000000007"
    share_in = accepted.where(F.col("user_id") == hot).count() / n
    share_out = a.where(F.col("user_id") == hot).count() / len(ids)
    if n >= 100_000:
        assert abs(share_in - share_out) <= 0.02
    other = listening.listen_sample(spark, folder, seed=8).select("line_id").collect()
    assert sorted(r.line_id for r in other) != ids


def test_artist_rank_is_the_fixed_point(spark, sf001):
    ranks = {r.artist_name: r.rank for r in listening.artist_rank(spark, sf001).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and min(ranks.values()) > 0
    edges = listening.artist_transitions(spark, sf001).collect()
    out = {}
    for e in edges:
        out[e.from_artist] = out.get(e.from_artist, 0) + e.transitions
    n = len(ranks)
    dangling = sum(r for a, r in ranks.items() if a not in out)
    again = {a: 0.15 / n + 0.85 * dangling / n for a in ranks}
    for e in edges:
        again[e.to_artist] += 0.85 * ranks[e.from_artist] * e.transitions / out[e.from_artist]
    assert max(abs(again[a] - ranks[a]) for a in ranks) < 1e-10


def test_synthetic_times_spread_evenly(spark):
    # made-up corpus of 60,000 distinct lines in three files
    lines = spark.range(60000).select(
        F.concat(F.lit("f"), (F.col("id") % 3).cast("string")).alias("file_name"),
        F.concat(F.lit("line "), F.col("id").cast("string")).alias("value"),
    )
    timed = T.with_synthetic_time(lines, ["file_name", "value"], "2020-01-01T00:00:00Z", "2020-01-01T01:00:00Z", 1)
    per_minute = [r.n for r in timed.groupBy(F.minute("ts")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(per_minute) == 60 and all(800 <= n <= 1200 for n in per_minute)


def test_windowed_word_count_laws(spark, sf001):
    from skein.plans import job_queries

    windows = job_queries.windowed_word_count_job(spark, sf001)
    rows = windows.collect()
    assert all(r.window_end - r.window_start == __import__("datetime").timedelta(minutes=1) for r in rows)
    assert all(r.window_start.year == 2020 and r.window_start.hour == 0 for r in rows)
    totals = {}
    for r in rows:
        totals[r.word] = totals.get(r.word, 0) + r.occurrences
    assert totals == {r.word: r.occurrences for r in text.word_count(spark, sf001).collect()}
    again = sorted(tuple(r) for r in job_queries.windowed_word_count_job(spark, sf001).collect())
    assert again == sorted(tuple(r) for r in rows)


def test_listen_report_windows_follow_lenient_times(spark, sf001):
    from skein.plans import job_queries

    got = sorted(tuple(r) for r in job_queries.listen_report_job(spark, sf001).collect())
    lenient = L.parse_listens_lenient(read_table_file(spark, sf001, "listen_lines"))
    timed = lenient.withColumn("ts", L.iso_instant(F.col("ts"))).where(F.col("ts").isNotNull())
    want = (
        timed.groupBy(F.window("ts", "10 minutes").alias("w"), "user_id")
        .agg(F.count(F.lit(1)).alias("listens"))
        .select("w.start", "w.end", "user_id", "listens")
    )
    assert got == sorted(tuple(r) for r in want.collect())
