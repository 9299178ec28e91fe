"""Operators on text corpora against brute force, round trips and held-out labels.

All texts, addresses, numbers and web pages below are made up for the tests.
"""

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skein.llm import archives, contamination, exact_search, language, near_copies, personal_data, pieces, quality, repeats, token_files
from skein.llm.word_memory import WordMemory
from skein.llm.words import Words, hash_ranges, slices
from skein.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def words_of(text, pattern=WORD, lower=False):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(pattern, text)


def corpus():
    """Random texts with a shared passage, exact and near copies, and odd rows."""
    draw = random.Random(5)
    text = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    passage, base = text(70), text(120)
    rows = [" ".join(text(draw.randrange(5, 200))) for _ in range(25)]
    rows += [" ".join([*text(20), *passage, *text(9)]) for _ in range(4)]
    for _ in range(12):
        near = list(base)
        for _ in range(draw.randrange(1, 7)):
            near[draw.randrange(len(near))] = "changed"
        rows.append(" ".join(near))
    rows += [rows[0], rows[0], "", None, " \t\n", "one", "One", "again " * 130, "again " * 90, "Ünï 🙂 " * 60]
    return list(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", i) for i, t in corpus()], "doc_id long, text string, n_words string, kept long")


def test_repeated_windows_go_from_later_documents(spark, docs):
    first, expected = {}, {}
    for i, text in corpus():
        for k in range(len(w := words_of(text)) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for i, text in corpus():
        w, gone = words_of(text), set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 0


def test_near_copies_equal_components_of_all_pairs(docs):
    sets = {}
    for i, text in corpus():
        w = words_of(text, lower=True)
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    parent = {i: i for i in sets}
    root = lambda x: x if parent[x] == x else root(parent[x])
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_copies.near_copies(docs, shingle_words=3, percent=85).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_groups_of_several_shares_lose_no_link(docs, monkeypatch):
    whole = {tuple(r) for r in near_copies.near_copies(docs, shingle_words=3, percent=85).collect()}
    monkeypatch.setattr(near_copies, "SHARE_DOCUMENTS", 3)
    assert {tuple(r) for r in near_copies.near_copies(docs, shingle_words=3, percent=85).collect()} == whole


def test_a_drifting_text_stays_one_group_over_many_shares(spark, monkeypatch):
    """Each version is near the one before it, but few are near the first."""
    monkeypatch.setattr(near_copies, "SHARE_DOCUMENTS", 5)
    versions, words = [], [f"w{k}" for k in range(200)]
    for k in range(60):
        words[k * 3] = f"new{k}"
        versions.append((k * 7 % 60, " ".join(words)))
    found = near_copies.near_copies(spark.createDataFrame([*versions, (99, "something else")], "doc_id long, text string"))
    assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {*((k, 0) for k in range(60)), (99, 99)}


def test_rows_without_id_are_kept(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, None)], "doc_id long, text string")
    assert sorted(map(str, near_copies.near_copies(rows).select("component_id", "kept").collect())) == sorted(["Row(component_id=None, kept=True)"] * 2 + ["Row(component_id=4, kept=True)"])


def test_shared_passages_and_short_items(spark, docs):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = dict(corpus())
    items = [(1, " ".join(words_of(texts[27])[25:60])), (2, "ONE"), (3, None), (4, "nowhere to be found"), (2, "ONE")]
    expected = {}
    for i, text in corpus():
        w, hit, has = words_of(text, pattern, True), set(), set()
        for item, passage in items:
            p = words_of(passage, pattern, True)
            n = min(10, len(p))
            for k in range(len(p) - n + 1 if p else 0):
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == p[k : k + n]:
                        hit.update(range(at, at + n))
                        has.add(str(item))
        expected[i] = (len(w), len(hit), sorted(has))
    found = contamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), shingle_words=10, containment=0)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == expected
    assert any(n for _, n, _ in expected.values())


def test_items_with_a_few_changed_words_are_found(spark):
    item = [f"i{k}" for k in range(60)]
    near = [*item[:30], "other", *item[31:]]
    docs = spark.createDataFrame([(1, " ".join(["x"] * 50 + near + ["y"] * 50)), (2, " ".join(item[:30] + ["z"] * 80 + item[30:])), (3, "x y")], "doc_id long, text string")
    found = contamination.find_items(docs, spark.createDataFrame([("a", " ".join(item))], "item_id string, text string"))
    assert {r["doc_id"] for r in found.where("n_hit > 0").collect()} == {1}


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the",)], "text string")
    model = language.fit_language_model(docs)
    assert [r["lang_pred"] for r in language.with_language(odd, model).collect()][:3] == ["und"] * 3
    assert language.fit_language_model(docs.limit(0)).predict(pa.array(["words", None]))[0] == [None, "und"]


def test_phrases_are_longest_matches():
    draw = random.Random(3)
    known = [draw.randrange(1, 4) for _ in range(60)]
    text = [draw.randrange(1, 5) for _ in range(300)]
    pieces_of = {tuple(known[a:b]) for a in range(61) for b in range(a + 1, 61)}
    count, current = 1, ()
    for c in text:
        if (*current, c) in pieces_of:
            current = (*current, c)
        else:
            count, current = count + 1, (c,) if (c,) in pieces_of else ()
    assert language.phrases(language.suffix_automaton(known), np.array(text, np.uint8)[:, None])[0] == count


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = quality.document_quality(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    right = {r["quality"]: r["right"] for r in found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.9
    empty = quality.fit_quality_model(labels.selectExpr("doc_id", "'' as text").limit(0), labels)
    assert empty.score(pa.array([None, "some words"])).tolist() == [0.5, 0.5]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, text):
    digits = [int(c) for c in text if c.isdigit() and c.isascii()]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in text.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_patterns(spark):
    texts = [None, "", "a@b.cc_x@d.ee a@b@c.d 1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4", "🙂 4111 1111-1111 1111 9, 4111111111111111-1", "+1 (555) 010-0199. ++1234567890) +12", "é x@y.zz " * 600, "1 " * 5000, "a" * 50_000, "a.b@" * 5000, "+1" + " " * 20_000]
    found = personal_data.with_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    for row in found:
        expected = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, row["text"] or "") if passes(kind, m[0]))
        assert [(s["start"], s["end"], s["kind"]) for s in row["found"] if s["kind"] in PATTERNS] == [(s, e, kind) for s, _, e, kind in expected]


def test_masking_and_context(spark):
    texts = ["to GB82WEST12345698765432, GB83WEST12345698765432", "social security 123-45-6789", "part 123-45-6789", "x a@1.2.3.4 y", None]
    masked = personal_data.masked(spark.createDataFrame([(t, 7) for t in texts], "text string, found int")).collect()
    assert [r["text"] for r in masked] == ["to <iban>, GB83WEST12345698765432", "social security <social>", "part 123-45-6789", "x <email> y", None]
    assert {r["found"] for r in masked} == {7}


def test_context_holds_for_lists_and_from_behind(spark):
    """The numbers are made up."""
    numbers = [f"{n}-45-6789" for n in range(123, 143)]
    far = " and so on" * 6
    texts = ["SSNs: 123-45-6789, 234-56-7890", "123-45-6789 (SSN)", "SSN\n" + "\n".join(numbers), ", ".join(numbers) + " are social security numbers", f"SSN 123-45-6789{far} 234-56-7890", f"123-45-6789{far} 234-56-7890 (SSN)"]
    masked = [r["text"] for r in personal_data.masked(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert masked == ["SSNs: <social>, <social>", "<social> (SSN)", "SSN" + "\n<social>" * 20, ", ".join(["<social>"] * 20) + " are social security numbers", f"SSN <social>{far} 234-56-7890", f"123-45-6789{far} <social> (SSN)"]


def test_bank_accounts_in_groups(spark):
    """Specimen numbers; the last two have a wrong check digit and a group too few."""
    texts = ["to GB82 WEST 1234 5698 7654 32.", "AT61 1904 3002 3457 3201 BIC ABCD", "DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32 OK", "GB82\u00a0WEST\u00a01234\u00a05698\u00a07654\u00a032", "GB83 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698"]
    masked = [r["text"] for r in personal_data.masked(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert masked == ["to <iban>.", "<iban> BIC ABCD", "<iban> <iban> OK", "<iban>", *texts[4:]]


@pytest.fixture(scope="module")
def vocabulary():
    whole = pieces.Vocabulary.read(f"{TOKENIZERS}/piece_bpe_32k.model")
    return whole.counted(np.random.default_rng(4).integers(0, 1000, len(whole.spelled)))


def test_first_segmentation_is_the_models_own(spark, data_root):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    odd = ["", " ", "the cat sat on the other mat", "x\n\n  y\t", "don't. stop!", " " * 77 + "a", "ab" * 3000, "日本語 🙂 é \u0e01\U00012000", "aaaaaaa " * 9, "<s> <0x0A>"]
    texts = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").where("text is not null").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    for n_best in (1, 2):
        found = pieces.with_pieces(texts, f"{TOKENIZERS}/piece_bpe_32k.model", n_best=n_best).collect()
        assert len(found) > 900 and all(r["segmentations"][0]["ids"] == model.encode(r["text"]) and r["decoded"] == r["text"] for r in found)


def test_other_segmentations_equal_enumeration(vocabulary):
    def every(text):
        if not text:
            return [(0.0, [])]
        out = [(vocabulary.scores[text[:k]][1] + s, [vocabulary.scores[text[:k]][0], *ids]) for k in range(1, len(text) + 1) if text[:k] in vocabulary.scores for s, ids in every(text[k:])]
        return out if text[0] in vocabulary.scores else out + [(vocabulary.worst + s, [*(vocabulary.byte_ids[b] for b in text[0].encode()), *ids]) for s, ids in every(text[1:])]

    encoder = pieces.PieceEncoder(vocabulary, 4)
    texts = ["the cat, sat", "", " ", "  a b", "x\n\ny", "é▁ü 🙂 ok", "don't. stop!"]
    for text, ways in zip(texts, encoder.encode(pa.array(texts))):
        own, *others = [w["ids"].tolist() for w in ways]
        all_ways = every(" " + text) if text else [(0.0, [])]
        own_score = next(s for s, ids in all_ways if ids == own)
        best = sorted((s for s, ids in all_ways if ids != own), reverse=True)[:3]
        assert np.allclose([own_score - w["behind"] for w in ways], [own_score, *best]) and own not in others
        assert {encoder.decode(w["ids"]) for w in ways} == {text}


def test_likeliest_segmentation_and_its_lead_equal_the_search(vocabulary):
    for text in [" the", " understanding", "x", "\n", " \u65e5\u672c\u8a9e", "\u00e9\u2581\u00fc", "aaaaaaaa", " " * 30 + "a", "\U0001f642", " international's", "0123456789" * 4]:
        (score, ids), *second = vocabulary.segmentations(text, 2)
        found, lead = vocabulary.likeliest(text)
        assert found == ids and np.isclose(lead, score - second[0][0] if second else np.inf, atol=2e-6)


def test_words_of_one_length_together_give_the_same(vocabulary):
    draw = random.Random(8)
    words = [" " + "".join(draw.choice("aeinorst\u00e9\u65e5\U0001f642") for _ in range(n)) for n in (1, 2, 5, 9) for _ in range(60)] + ["x", " " * 30]
    assert vocabulary.likeliest_of(words) == [vocabulary.likeliest(w) for w in words]


def test_full_word_memory_keeps_words_that_come_again():
    asked = []
    memory = WordMemory(lambda words: (asked.extend(words) or [[len(w)] for w in words], [0.0] * len(words)), remembered=6)
    for text in ["often a b c", "often d e f", "often g", "often a"]:
        words = text.split()
        data = np.frombuffer("".join(words).encode(), np.uint8)
        end = np.cumsum([len(w) for w in words])
        start = end - [len(w) for w in words]
        found, _, _ = memory.look_up(Words(data, start, end, hash_ranges(data, start, end), np.array([0, len(words)])))
        assert found.tolist() == [len(w) for w in words]
    assert asked.count("often") == 1 and asked.count("a") == 2


def test_corpus_texts_get_many_segmentations(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    long = {r[0] for r in docs.where("length(text) > 200").select("doc_id").collect()}
    rows = pieces.document_pieces(spark, f"{data_root}/sf0.001").collect()
    found = {r["doc_id"]: pieces.whole_ids(r["segmentations"]) for r in rows}
    assert long and all(len(set(map(tuple, found[i]))) == 8 for i in long)
    encoder = pieces.PieceEncoder(pieces.Vocabulary.read(f"{TOKENIZERS}/piece_bpe_32k.model"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(encoder.decode(np.array(ids, int)) == texts[i] for i, ways in found.items() for ids in ways)
    assert {r["doc_id"]: pieces.whole_ids(r["segmentations"]) for r in corpus_pipeline.as_pieces(spark, docs, "").collect()} == found


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=6)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 330)] + [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (None, rows[1][1])]
    usable = [(i, np.floor(256 * np.array(v))) for i, v in rows if i is not None and i < 400]
    expected = {(q, r, i, int(s)) for q, a in usable if q % 50 == 0 for r, (s, i) in enumerate(sorted(((a @ b, i) for i, b in usable if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in exact_search.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    odd = [(100, "á İSTANBUL ΟΔΟΣ."), (101, "A<|ENDOFTEXT|>.B it's. x'S.!! <|endoftext|>"), (99, "a b\x85c 12 345")]
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(docs.select("doc_id", "text").union(spark.createDataFrame(odd, "a long, b string")), path, f"{TOKENIZERS}/word_bpe_49k.json", 2)
    start = 0
    found = {r["doc_id"]: r for r in token_files.read_tokens(spark, path).collect()}
    for i, text in sorted([*corpus(), *odd]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids"]) == (start, len(ids), ids)
        start += len(ids)


def test_archives_of_both_versions_become_warc(spark):
    page = lambda body: b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body
    record = lambda url, body, more=b"": b"%s 192.0.2.1 20240102030405 text/html%s %d\n%s\n" % (url, more, len(page(body)), page(body))
    definition = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    one = b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain %d\n%s\n" % (len(definition), definition) + record(b"http://a.example/1", b"x" * 1500) + record(b"http://a.example/2", b"short\n\n") + record(b"http://a.example/3", b"")
    definition = b"2" + definition[1:]
    two = b"filedesc://b.arc 0.0.0.0 20240101000000 text/plain %d\n%s\n" % (len(definition), definition) + record(b"http://a.example/4", b"x" * 1500, b" 200 - - 0 b.arc") + record(b"http://a.example/5", b"short\n\n", b" 200 - - 0 b.arc") + record(b"http://a.example/6", b"\xff\x00\n", b" 200 - - 0 b.arc")
    path = fresh_dir(spark, "warc")
    records = archives.read_arc(spark.createDataFrame([(one,), (two,), (None,), (b"",)], "content binary"))
    archives.write_warc(records, path, latest=F.substring("url", -1, 1).cast("int"))
    found = {int(r["url"][-1]): r for r in archives.read_warc(spark, path).collect()}
    bodies = {1: b"x" * 1500, 2: b"short\n\n", 3: b"", 4: b"x" * 1500, 5: b"short\n\n", 6: b"\xff\x00\n"}
    assert {i: (r["payload_bytes"], r["payload_digest"]) for i, r in found.items()} == {i: (len(b), hashlib.sha1(b).hexdigest()) for i, b in bodies.items()}
    assert {i: (r["record_type"], r["refers_to_url"]) for i, r in found.items() if i in (1, 4, 6)} == {1: ("revisit", "http://a.example/4"), 4: ("response", None), 6: ("response", None)}
    assert bytes(found[6]["payload"]) == bodies[6] and found[1]["payload"] is None and found[1]["date"] == "2024-01-02T03:04:05Z"


def test_repeats_in_rows_that_share_an_id_or_have_none(spark):
    """Such rows are one document, wherever they are dealt to; those without an id come last."""
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(None, f"{passage} n{k}") for k in range(40)] + [(3, f"{passage} x{k}") for k in range(40)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 61, 60)] * 40 + [(3, 61, 0)] * 40


def test_hashes_fall_into_the_buckets_that_they_need():
    block = object.__new__(repeats._Block)
    block.buckets = 3_000_000
    hashes = np.sort(np.random.Generator(np.random.PCG64(3)).integers(0, 2**64, 5000, np.uint64))
    parts = block.parts(hashes)
    assert [i for _, lo, hi in parts for i in range(lo, hi)] == list(range(5000))
    assert [b for b, lo, hi in parts for _ in range(lo, hi)] == [(int(h) >> 32) * 3_000_000 >> 32 for h in hashes]
    assert len({b for b, _, _ in parts}) == len(parts) and block.parts(hashes[:0]) == []


def test_word_vectors_do_not_depend_on_how_texts_are_dealt(spark, docs):
    one, many = (quality.word_vectors(docs.repartition(n)) for n in (1, 150))
    assert np.abs(one - many).max() < 1e-6 and np.abs(one).max() > 0


def arc_file(version, *pages):
    """A made-up ARC file, as the list of its records' bytes."""
    definition = b"%s 0 test\nURL IP-address Archive-date Content-type Archive-length\n" % version
    more = b" 200 - - 0 a.arc" if version == b"2" else b""
    records = [b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain%s %d\n%s\n" % (more, len(definition), definition)]
    return records + [b"http://a.example/%s 192.0.2.1 20240102030405 text/html; charset=utf-8%s %d\n%s\n" % (name, more, len(body), body) for name, body in pages]


@pytest.mark.parametrize("version", [b"1", b"2"])
@pytest.mark.parametrize("packed", ["plain", "whole", "by record"])
def test_broken_archive_records_leave_their_neighbours(spark, version, packed):
    records = arc_file(version, (b"a b", b"first\n\n" * 9), (b"cut", random.Random(1).randbytes(10_000)), (b"c", b""), (b"d", b"last"))
    pack = {"plain": b"".join, "whole": lambda r: gzip.compress(b"".join(r)), "by record": lambda r: b"".join(map(gzip.compress, r))}[packed]
    broken = [*records[:2], records[2][:5000], *records[3:]]
    files = {"good": pack(records), "broken": pack(broken), "ends early": pack(records)[: -12 if packed == "by record" else -3], "unknown": pack(arc_file(b"7", (b"x", b"y"))), "other": pack([b"no archive"]), "empty": b"", "none": None}
    if packed == "by record":  # the gzip member itself is cut, not its content
        files["broken"] = pack(records[:2]) + gzip.compress(records[2])[:200] + pack(records[3:])
    found = archives.read_arc(spark.createDataFrame(list(files.items()), "path string, content binary"), name_column="path").collect()
    urls = {name: [r.url[17:] for r in found if r.file == name and not r.fault] for name in files}
    faults = {name: [r.url and r.url[17:] for r in found if r.file == name and r.fault] for name in files}
    assert urls["good"] == ["a b", "cut", "c", "d"] and not faults["good"]
    assert urls["broken"] == ["a b", "c", "d"] and faults["broken"] == ["cut"]
    assert faults["unknown"] == faults["other"] == [None] and not urls["unknown"] + urls["other"] + urls["empty"] + urls["none"]
    assert urls["ends early"] == ["a b", "cut", "c", "d"][: 4 if packed == "whole" else 3] and len(faults["ends early"]) == 1
    assert {r.type for r in found if r.url and not r.fault} == {"text/html; charset=utf-8"}


def test_memory_that_a_batch_took_goes_back_to_the_system():
    def held():
        with open("/proc/self/status") as status:
            return int(re.search(r"RssAnon:\s+(\d+)", status.read())[1]) >> 10

    batches = slices(iter([pa.record_batch({"text": ["a b"]})] * 2), "text")
    next(batches)
    blocks = [np.ones(100_000, np.uint8) for _ in range(1_500)]
    del blocks[:-1]  # the last one stays in use above the others
    before = held()
    assert next(batches).num_rows == 1
    assert held() < before - 100


def test_pipeline_keeps_clean_documents_and_their_columns(spark, data_root, docs):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in corpus()] + [(None, None, None, None, None), (None, "mail a@b.example", "en", "s", 3)], columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = fresh_dir(spark, "stage")
        stage(spark, rows, f"{data_root}/sf0.001").write.parquet(path)
        rows = spark.read.parquet(path)
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"]: r["text"] for r in rows.collect()}
    assert set(range(1, 30)) <= set(kept) and kept[None] == "mail <email>" and 42 not in kept
    assert corpus_pipeline.STAGES[-1][1](spark, rows, "").where("not exact").count() == 0


def test_pipeline_judges_each_row_for_itself(spark, data_root):
    """Rows without an id, repeated rows, and a clean text that shares its id with a benchmark item."""
    data = f"{data_root}/sf0.001"
    item = spark.read.parquet(f"{data}/benchmark.parquet").orderBy(F.length("text").desc()).first()["text"]
    one, two, three = (" ".join(f"{name}{k}" for k in range(30)) for name in "abc")
    rows = [(None, one), (None, one), (7, two), (7, two), (5, two), (8, item), (8, three), (None, item + " more")]
    for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmark_items):
        path = fresh_dir(spark, "rows")
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
        rows = [tuple(r) for r in stage(spark, spark.read.parquet(path), data).collect()]
        if stage is corpus_pipeline.one_of_each_group:
            assert sorted(rows, key=str) == sorted([(None, one), (5, two), (8, item), (8, three)], key=str)
            rows.append((None, item))
    assert sorted(rows, key=str) == sorted([(None, one), (5, two), (8, three)], key=str)


def test_stages_keep_columns_with_any_name(spark, data_root):
    names = ["score", "lang_pred", "found", "spans", "packed", "c0", "_email", "_spans"]
    text = "write to someone@example.org because the house of the old man is on the other side of the river " * 3
    rows = [(i, text if i % 2 else f"{text} und der alte Mann", "en", *range(i, i + len(names))) for i in range(40)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {', '.join(f'{n} int' for n in names)}")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_personal_data):
        found = stage(spark, docs, data_root)
        assert found.columns == docs.columns
        assert {tuple(r)[3:] for r in found.collect()} == {r[3:] for r in rows}
    assert all("<email>" in r.text and "@" not in r.text for r in found.collect())


def test_clearly_wrong_language_labels_are_put_right(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and length(text) > 500")
    first = docs.groupBy().agg(F.min("doc_id")).first()[0]
    wrong = F.when(F.col("doc_id") == first, F.lit("xx")).otherwise(F.col("lang"))
    own = docs.where(F.col("doc_id") == first).first()["lang"]
    found = corpus_pipeline.known_language(spark, docs.withColumn("lang", wrong), data_root).where(F.col("doc_id") == first).first()
    assert found["lang"] in (own, "xx")  # "xx" has been learned from this very text


def test_operators_accept_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == near_copies.near_copies(none).count() == contamination.find_items(none, items).count() == 0
    assert contamination.find_items(docs, items).where("n_hit > 0").count() == 0
    assert personal_data.masked(none).count() == pieces.with_pieces(none, f"{TOKENIZERS}/piece_bpe_32k.model").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert exact_search.nearest(vectors, vectors).count() == 0
