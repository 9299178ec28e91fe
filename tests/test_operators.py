"""Literal cases for the operators, including classic word-count cases,
and brute-force checks of the per-key ordered scans.  All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from skein.operators import budgets as B, cells as C, graph, listening as L, listening_stats as S
from skein.operators import messages as M, text as T, transcripts as R
from skein.operators.windows import listens_per_window

TAB = "\t"


def lines(spark, values, extra=None):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id long, value string")
    return df


# --- text --------------------------------------------------------------------------------


def test_words_follow_letter_runs(spark):
    df = lines(spark, ["green tea, 2 cups; 40g sugar", "\t", "stir  well", "don't x_y ǅa ａｂ"])
    got = [r.word for r in T.extract_words(df, keep=["line_id"]).orderBy("line_id", "pos").collect()]
    assert got == ["green", "tea", "cups", "g", "sugar", "stir", "well", "don", "t", "x", "y", "ǅa", "ａｂ"]


def test_word_count_counts_every_occurrence(spark):
    df = lines(spark, ["rain on rain", "", "snow", "on snow on"])
    got = {r.word: r.occurrences for r in T.word_count(df).collect()}
    assert got == {"rain": 2, "on": 3, "snow": 2}


def test_render_counts(spark):
    df = spark.createDataFrame([("lantern", 7)], "word string, occurrences long")
    assert T.render_counts(df).first().line == "(lantern, 7)"


def test_word_filter_matches_whole_words(spark):
    df = lines(spark, ["Flourish and stomach", "Flourishing stomachs flourish", "stomach, Flourish: stomach"])
    counts = T.word_count(df)
    got = {r.word: r.occurrences for r in T.filter_words(counts).collect()}
    assert got == {"Flourish": 2, "stomach": 3}
    m = T.count_filter_matches(counts).first()
    assert (m.matched, m.unmatched) == (2, 4)


def test_blank_lines_are_control_characters_only(spark):
    df = lines(spark, ["", "   ", "\t\x0b", " ", "　", "12", "a"])
    assert T.count_empty_lines(df).first().empty_lines == 3


def test_synthetic_times_are_repeatable_and_bounded(spark):
    df = spark.createDataFrame([("f", f"line {i % 50}") for i in range(600)], "file_name string, value string")
    a = T.with_synthetic_time(df, ["file_name", "value"], "2020-01-01T00:00:00Z", "2020-01-01T01:00:00Z", 3)
    rows = a.select("value", "ts").collect()
    lo, hi = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 1)
    assert all(lo <= r.ts < hi and r.ts.microsecond == 0 for r in rows)
    by_value = {}
    for r in rows:
        by_value.setdefault(r.value, set()).add(r.ts)
    assert all(len(s) == 1 for s in by_value.values())
    b = T.with_synthetic_time(df, ["file_name", "value"], "2020-01-01T00:00:00Z", "2020-01-01T01:00:00Z", 4)
    assert a.select("ts").collect() != b.select("ts").collect()


# --- listening ------------------------------------------------------------------------------

USER_LINES = [
    TAB.join(["u1", "f", "31", "Peru", "Feb 1, 2007"]),
    TAB.join(["u2", "", "", "Chile", ""]),
    TAB.join(["u3", " m ", "1.5", "Mali", "Feb 30, 2007"]),
    TAB.join(["u4", "m", "-1337", "Fiji", "Feb  1, 2007"]),
    TAB.join(["u5", "m"]),
    TAB.join(["u6", "f", "20", "Laos", "Mar 3, 2008", ""]),
    TAB.join(["#id", "gender", "age", "country", "registered"]),
]

LISTEN_LINES = [
    TAB.join(["u1", "2009-05-04T23:00:00Z", "a1", "Alpha", "t1", "One"]),
    TAB.join(["u1", "2009-05-04T23:09:59Z", "", '"Beta', "", "Two"]),
    TAB.join(["u1", "2009-05-04T23:10:00Z", "a1", "Alpha", "t1", "One"]),
    TAB.join(["u9", "2009-05-05T23:00:00Z", "a1", "Alpha", "t3", ""]),
    TAB.join(["u2", "soon", "a1", "Alpha", "t1", "One"]),
    TAB.join(["u2", "oops"]),
]


def test_parse_users(spark):
    parsed = {r.user_id: r for r in L.parse_users(lines(spark, USER_LINES)).collect()}
    assert parsed["u1"].age == 31 and parsed["u1"].signup == dt.datetime(2007, 2, 1)
    assert (parsed["u2"].gender, parsed["u2"].age, parsed["u2"].signup) == ("", None, None)
    assert (parsed["u3"].gender, parsed["u3"].age, parsed["u3"].signup) == ("m", None, None)
    assert parsed["u4"].age == -1337 and parsed["u4"].signup == dt.datetime(2007, 2, 1)
    assert parsed["u5"].reason == "field_count" and parsed["u6"].reason == "field_count"
    assert parsed["#id"].reason is None
    assert "#id" not in {r.user_id for r in L.parse_users(lines(spark, USER_LINES), header=True).collect()}


def test_parse_users_lenient_drops_trailing_fields(spark):
    got = {r.user_id: r for r in L.parse_profiles_lenient(lines(spark, USER_LINES)).collect()}
    assert got["u2"].country is None and got["u5"].gender is None
    assert got["u3"].gender == " m " and got["u6"].registered == "Mar 3, 2008"


def test_parse_listens_and_windows(spark):
    parsed = L.parse_listens(lines(spark, LISTEN_LINES)).collect()
    reasons = [r.reason for r in parsed]
    assert reasons == [None, None, None, None, "bad_timestamp", "field_count"]
    assert parsed[1].artist_mbid == "" and parsed[1].artist_name == '"Beta'
    counts = listens_per_window(L.listens(lines(spark, LISTEN_LINES)))
    got = sorted((r.window_start, r.user_id, r.listens) for r in counts.collect())
    assert got == [
        (dt.datetime(2009, 5, 4, 23, 0), "u1", 2),
        (dt.datetime(2009, 5, 4, 23, 10), "u1", 1),
        (dt.datetime(2009, 5, 5, 23, 0), "u9", 1),
    ]


def test_enrichment_keeps_cardinality_and_lenient_join_multiplies(spark):
    users = L.users(lines(spark, USER_LINES + [TAB.join(["u1", "f", "32", "Peru", "Feb 2, 2007"])]))
    enriched = L.enrich_listens(L.listens(lines(spark, LISTEN_LINES)), users).collect()
    assert len(enriched) == 4
    u1 = [r for r in enriched if r.user_id == "u1"]
    assert all(r.signup == dt.datetime(2007, 2, 2) and r.age == 32 for r in u1)
    u9 = [r for r in enriched if r.user_id == "u9"][0]
    assert (u9.matched, u9.country) == (False, None)
    profiles = L.parse_profiles_lenient(lines(spark, USER_LINES + [USER_LINES[0]]))
    joined = L.join_profiles(L.parse_listens_lenient(lines(spark, LISTEN_LINES)), profiles)
    assert joined.count() == 9


def test_bulk_documents(spark):
    plays = L.plays(lines(spark, [TAB.join(x) for x in [["u1", "a1", "Alpha", "12"], ["u2", "", "Beta", "3"],
                                                       ["u9", "a1", "Alpha", "1"], ["u1", "a1", "Alpha", "many"]]]))
    users = L.users(lines(spark, USER_LINES))
    docs = {r.user_id: json.loads(r.document) for r in L.play_documents(L.enrich_plays(plays, users)).collect()}
    assert docs["u1"]["signup"] == 1170288000000
    assert docs["u2"]["age"] is None and docs["u2"]["signup"] is None and "gender" in docs["u2"]
    assert set(docs["u9"]) == {"user_id", "mbid", "artist", "plays"}
    assert len(docs) == 3


def test_plays_parser_rules(spark):
    values = ["12", " 7", "12 ", "+3", "-2", "1.5", "1e3", "many", "", "٣", "99999999999999999999"]
    parsed = L.parse_plays(lines(spark, [TAB.join(["u", "m", "a", v]) for v in values])).collect()
    assert [r.plays for r in parsed] == [12, 7, 12, 3, -2, None, None, None, None, None, None]
    assert [r.reason for r in parsed][5:] == ["bad_plays"] * 6


def _brute_sessions(rows, gap):
    out = []
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((u, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((u, start, prev, n))
    return sorted(out)


def test_sessions_cross_bucket_boundaries(spark):
    rnd = random.Random(5)
    base = dt.datetime(2009, 1, 1)
    rows = []
    for u in ["hot", "a", "b"]:
        t = base
        for _ in range(300 if u == "hot" else 40):
            t += dt.timedelta(seconds=rnd.choice([60, 600, 1799, 1800, 1801, 5000, 0]))
            rows.append((u, t))
    df = spark.createDataFrame(
        [(u, t, "x", f"t{i % 7}") for i, (u, t) in enumerate(rows)],
        "user_id string, ts timestamp, artist_name string, track_name string",
    )
    got = S.listening_sessions(df, 1800, bucket_seconds=900).collect()
    mine = sorted((r.user_id, r.session_start, r.session_end, r.listens) for r in got)
    assert mine == _brute_sessions(rows, 1800)


def test_transitions_follow_time_then_line(spark):
    rows = [
        ("u", 1, "2009-01-01 00:00:00", "A"), ("u", 2, "2009-01-01 00:00:00", "B"),
        ("u", 3, "2009-01-01 05:00:00", "B"), ("u", 4, "2009-01-02 00:00:00", "A"),
        ("v", 5, "2009-01-01 00:00:00", "A"), ("v", 6, "2009-01-03 00:00:00", "B"),
    ]
    df = spark.createDataFrame(rows, "user_id string, line_id long, ts string, artist_name string").withColumn(
        "ts", F.to_timestamp("ts")
    )
    got = sorted(tuple(r) for r in S.artist_transitions(df, bucket_seconds=3600).collect())
    assert got == [("A", "B", 2, 2), ("B", "A", 1, 1)]


def test_stationary_rank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d"]
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1)]
    n = len(nodes)
    r = {x: 1 / n for x in nodes}
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for _ in range(500):
        dangling = sum(r[x] for x in nodes if x not in out)
        new = {x: 0.15 / n + 0.85 * dangling / n for x in nodes}
        for s, d, w in edges:
            new[d] += 0.85 * r[s] * w / out[s]
        r = new
    got = graph.stationary_rank(
        spark.createDataFrame([(x,) for x in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight long"),
    ).collect()
    assert {x.node for x in got} == set(r)
    assert all(abs(x.rank - r[x.node]) < 1e-9 for x in got)


# --- messages ------------------------------------------------------------------------------

MESSAGES = [
    ('{"id":9007199254740993,"timestamp_ms":"1999","text":"a song","lang":"en",'
     '"entities":{"hashtags":[{"text":"b"},{"text":"a"}]}}', "tweet", True),
    ('{"id":"2","timestamp_ms":2000,"text":"","lang":"fr","entities":{"hashtags":[]}}', "tweet", True),
    ('{"id":3,"timestamp_ms":"1","text":"x","lang":null,"entities":{"hashtags":[]}}', "tweet", False),
    ('{"id":4,"timestamp_ms":"1","text":"x","lang":"en","entities":{"hashtags":[{}]}}', "tweet", False),
    ('{"id":5,"timestamp_ms":"1","text":{"a":1},"lang":"en","entities":{"hashtags":[]}}', "tweet", False),
    ('{"id":6,"delete":null}', "delete", False),
    ('{"warning":{},"limit":{}}', "limit", False),
    ('{"a":{"id":1}}', "unknown", False),
    ("{bad", "malformed", False),
    ("[1,2]", "malformed", False),
    ("", "malformed", False),
] + [(json.dumps({k: {}}), k, False) for k in M.CONTROL_KEYS]


def test_classify_and_project_messages(spark):
    df = lines(spark, [m[0] for m in MESSAGES])
    types = [r.record_type for r in M.classify_messages(df).orderBy("line_id").collect()]
    assert types == [m[1] for m in MESSAGES]
    projected = M.project_tweets(df).orderBy("line_id").collect()
    assert [r.reason is None for r in projected] == [m[2] for m in MESSAGES]
    assert (projected[0].id, projected[0].timestamp, projected[0].hashtags) == (9007199254740993, 1, ["b", "a"])
    assert (projected[1].id, projected[1].timestamp, projected[1].hashtags) == (2, 2, [])


def test_keyword_matching_is_whole_word(spark):
    texts = ["Song!", "songs", "MUSIC", "#music", "charts", "released", "chart2"]
    df = lines(spark, [json.dumps({"text": t}) for t in texts] + ['{"text": 5}'])
    kept = [r.line_id for r in M.track_keywords(df).collect()]
    assert sorted(kept) == [0, 2, 3]


def test_hashtag_pairs_count_each_tweet_once(spark):
    df = spark.createDataFrame([(["a", "b", "a", "c"],), (["b", "a"],), ([],)], "hashtags array<string>")
    got = sorted(tuple(r) for r in M.hashtag_cooccurrence(df).collect())
    assert got == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


# --- cells, alerts, transcripts ---------------------------------------------------------------


def test_upsert_and_rows(spark):
    schema = "row_key string, family string, qualifier string, value binary, version long"
    cells = spark.createDataFrame(
        [
            ("mquill", "d", "fullname", b"Mira Quill", 1),
            ("mquill", "d", "email", b"mira@mail.example", 1),
            ("mquill", "d", "dob", b"1988-07-19", 1),
            ("tie", "d", "email", b"a", 5),
            ("tie", "d", "email", b"b", 5),
            ("meta", "meta", "created", b"x", 1),
            ("bad", "d", "fullname", b"\xff\xfe", 1),
        ],
        schema,
    )
    puts = spark.createDataFrame(
        [("mquill", "d", "email", b"mira.new@mail.example", 2), ("tie", "d", "fullname", b"T", 1)],
        "row_key string, family string, qualifier string, value binary, version long",
    )
    rows = {r.username: r for r in C.cells_to_rows(C.upsert_cells(cells, puts)).collect()}
    assert tuple(rows["mquill"])[1:] == ("Mira Quill", "mira.new@mail.example", "1988-07-19")
    assert rows["tie"].email == "b" and rows["tie"].dob is None
    assert tuple(rows["meta"])[1:] == (None, None, None)
    assert rows["bad"].fullname is None
    keys = spark.createDataFrame([(1, "mquill"), (2, "MQUILL"), (3, "nobody")], "request_id long, username string")
    found = {r.request_id: r.found for r in C.lookup_accounts(keys, C.cells_to_rows(cells)).collect()}
    assert found == {1: True, 2: False, 3: False}


def test_budget_alerts(spark):
    import base64

    def enc(obj):
        return base64.b64encode(json.dumps(obj).encode()).decode()

    alerts = spark.createDataFrame(
        [
            ("1", enc({"budgetDisplayName": "p1", "costAmount": 5, "budgetAmount": 10})),
            ("2", enc({"budgetDisplayName": "p2", "costAmount": 10, "budgetAmount": 10})),
            ("3", enc({"budgetDisplayName": "p3", "costAmount": 11.5, "budgetAmmount": 10})),
            ("3", enc({"budgetDisplayName": "p3", "costAmount": 11.5, "budgetAmmount": 10})),
            ("4", "@@not base64@@"),
            ("5", enc({"budgetDisplayName": "p1", "costAmount": "20", "budgetAmount": 10})),
            ("6", base64.b64encode(b"\xff\xfe").decode()),
        ],
        "message_id string, data string",
    ).withColumn("publish_time", F.current_timestamp())
    decoded = B.decode_budget_alerts(alerts)
    accepted = {r.message_id: r.accepted for r in decoded.collect()}
    assert accepted == {"1": True, "2": True, "3": True, "4": False, "5": False, "6": False}
    instances = spark.createDataFrame(
        [(1, "p3", "z", "a", "RUNNING"), (2, "p3", "z", "b", "TERMINATED"), (3, "p2", "z", "c", "RUNNING")],
        "instance_id long, project string, zone string, name string, status string",
    )
    assert [r.instance_id for r in B.over_budget_instances(decoded, instances).collect()] == [1]


def test_transcripts(spark):
    utt = spark.createDataFrame([(1, 1, "b"), (1, 0, "a"), (1, 0, "a"), (2, 5, ""), (2, 9, "z")],
                                "recording_id long, seq long, text string")
    got = {r.recording_id: r.transcript for r in R.assemble_transcripts(utt).collect()}
    assert got == {1: "a b ", 2: " z "}
    words = {r.word: (r.occurrences, r.recordings) for r in R.transcript_word_count(utt).collect()}
    assert words == {"a": (1, 1), "b": (1, 1), "z": (1, 1)}


@pytest.mark.parametrize("value,ok", [("2009-05-04T23:00:00Z", True), ("2009-05-04T23:00:00+02:00", True),
                                      ("2009-02-30T01:00:00Z", False), ("2009-05-04T25:00:00Z", False),
                                      ("1241478000", False), ("2009-05-04t23:00:00z", False), ("", False)])
def test_listen_time_shapes(spark, value, ok):
    parsed = L.parse_listens(lines(spark, [TAB.join(["u", value, "a", "b", "c", "d"])])).first()
    assert (parsed.reason is None) == ok


def test_similarity_with_tiny_chunks_matches_brute_force(spark):
    from itertools import combinations

    from skein.operators import similarity

    rnd = random.Random(11)
    artists = [f"a{i}" for i in range(30)]
    rows = [("hot", a) for a in artists] + [(f"u{i}", rnd.choice(artists)) for i in range(200)]
    rows += [(f"u{i % 40}", rnd.choice(artists)) for i in range(200)]
    df = spark.createDataFrame(rows, "user_id string, artist_name string")
    got = similarity.shared_listeners(df.distinct(), chunk_size=4).collect()
    members = {}
    for u, a in set(rows):
        members.setdefault(a, set()).add(u)
    want = {}
    for a, b in combinations(sorted(members), 2):
        n = len(members[a] & members[b])
        if n:
            want[(a, b)] = n
    assert {(r.a, r.b): r.shared for r in got} == want
    top = similarity.jaccard_neighbours(df, 3, chunk_size=4).collect()
    for r in top:
        inter = len(members[r.artist_name] & members[r.similar_artist])
        union = len(members[r.artist_name] | members[r.similar_artist])
        assert r.shared == inter and abs(r.jaccard - inter / union) < 1e-12


def test_similarity_moves_no_pair_of_artists_on_its_own(spark):
    from skein.operators import similarity

    # 300 artists with the same 3 listeners: 44,850 pairs, of which 2 for each artist are wanted.
    rows = [(f"u{u}", f"a{a:03}") for u in range(3) for a in range(300)]
    df = spark.createDataFrame(rows, "user_id string, artist_name string")
    sizes = df.groupBy(F.col("artist_name").alias("item")).agg(F.count("*").alias("size"))
    pairs = similarity._pairs(df, sizes, "artist_name", "user_id", 100, None, None, 2)
    assert 600 <= pairs.count() <= 300 * 2 * 3
    top = {(r.artist_name, r["rank"]): (r.similar_artist, r.shared, r.jaccard) for r in similarity.jaccard_neighbours(df, 2, chunk_size=100).collect()}
    assert len(top) == 600 and top["a005", 1] == ("a000", 3, 1.0) and top["a000", 2] == ("a002", 3, 1.0)


def test_artist_mentions_follow_words_not_characters(spark):
    from skein.operators.artists import artist_mentions

    # Names and tweets are made up for the test.
    names = ["The Ösp", "the-ösp", "Ösp", "1999", "ΟΔΟΣ", "a b a b"]
    listens = spark.createDataFrame([(n,) for n in names + names[:1]], "artist_name string")
    tweets = [
        (1, "heard #the, ÖSP! twice: the ösp"), (1, "heard the ösp again"), (2, "the new ösp in 1999"),
        (3, "οδος"), (4, "οδοσ"), (5, "a b a b a b"), (6, ""), (7, "a b a"), (8, "thé ösp"),
    ]
    got = artist_mentions(spark.createDataFrame(tweets, "id long, text string"), listens)
    assert {(r.artist_name, r.tweets, r.listens) for r in got.collect()} == {
        ("The Ösp", 1, 2), ("the-ösp", 1, 1), ("Ösp", 3, 1), ("ΟΔΟΣ", 1, 1), ("a b a b", 1, 1),
    }
    assert artist_mentions(spark.createDataFrame(tweets, "id long, text string"), listens.where("artist_name = '1999'")).count() == 0


def test_play_sums_neither_overflow_nor_count_when_negative(spark):
    from skein.operators.similarity import neighbours_by_plays, played_artists, recommended_artists

    most = 2**63 - 1
    rows = [("u", "a", most), ("u", "a", most), ("u", "b", most), ("u", "c", 5), ("u", "c", -6), ("v", "a", 1), ("v", "c", 4)]
    played = played_artists(spark.createDataFrame(rows, "user_id string, artist string, plays long"))
    near = neighbours_by_plays(played, chunk_size=1)
    assert {(r.artist, r["rank"], r.similar_artist, r.shared) for r in near.collect()} == {
        ("a", 1, "b", 1), ("a", 2, "c", 1), ("b", 1, "a", 1), ("c", 1, "a", 1),
    }
    got = {(r.user_id, r.artist, r.score, r.sources) for r in recommended_artists(played, near).collect()}
    assert got == {("u", "c", 0.0, 1), ("v", "b", 0.5, 1)}


def test_recommendations_move_played_artists_but_no_candidates(spark, monkeypatch):
    from skein.operators import similarity

    monkeypatch.setattr(similarity, "_PLAYED_PER_PART", 3)
    played = [("u", "a"), ("u", "b"), ("v", "a"), ("v", "a"), (None, "a"), ("w", "z"), ("x", None), ("y", "a"), ("y", "c"), ("y", "d")]
    near = [("a", "b", 0.5), ("a", "c", 0.25), ("b", "a", 0.5), ("b", "c", 0.125), ("b", "d", 0.375), ("c", "a", 0.25)]
    got = similarity.recommended_artists(
        spark.createDataFrame(played, "user_id string, artist string"), spark.createDataFrame(near, "artist string, similar_artist string, similarity double"), 2
    )
    assert {tuple(r) for r in got.collect()} == {
        ("u", 1, "c", 0.375, 2), ("u", 2, "d", 0.375, 1),
        ("v", 1, "b", 1.0, 2), ("v", 2, "c", 0.5, 2),
        (None, 1, "b", 0.5, 1), (None, 2, "c", 0.25, 1),
        ("y", 1, "b", 0.5, 1),
    }
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and not re.search(r"hashpartitioning\(user_id#\d+, (similar_)?artist", plan)


def test_a_block_paired_with_itself_needs_its_members_once():
    import pyarrow as pa

    from skein.operators import similarity

    members = {"_number": [1, 1, 2, 2], "_place": [0, 1, 1, 2], "_weight": [3.0, 1.0, 4.0, 5.0]}
    one = {"_i": 0, "_j": 0, "_left": members, "_right": None, "_sizes_i": [3.0, 5.0, 5.0], "_sizes_j": [3.0, 5.0, 5.0]}
    key = (pa.scalar(0), pa.scalar(0))
    found = similarity._pair_counter(None, True)(key, iter([pa.RecordBatch.from_pylist([one])]))
    assert [(r["_a"], r["_b"], r["shared"], r["overlap"], r["similarity"]) for b in found for r in b.to_pylist()] == [
        (0, 1, 1, 1.0, 1 / 7), (1, 2, 1, 4.0, 4 / 6),
    ]
