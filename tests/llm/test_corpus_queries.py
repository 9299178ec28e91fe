"""Queries over whole corpus tables against plain Python, with their digests.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skein.llm import contamination, exact_search, near_copies, personal_data, repeats, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """A folder with documents, benchmark items and vectors, and the same rows as Python objects."""
    draw = random.Random(11)
    words = lambda n: [draw.choice(["W", "w", "é", "w"]) + str(draw.randrange(300)) for _ in range(n)]
    passage, base, question = words(64), words(150), words(24)
    texts = [" ".join(words(draw.randrange(1, 160))) for _ in range(20)]
    texts += ["\t".join([*words(9), *passage, *words(draw.randrange(30))]) for _ in range(4)]
    texts += [" ".join([*words(30), *question[draw.randrange(9) :], *words(5)]) for _ in range(5)]
    for changed in (0, 0, 1, 2, 4, 8, 16):
        near = list(base)
        for i in range(changed):
            near[i * 9] = "other"
        texts.append(" ".join(near))
    texts += [None, "", " \n ", "one", "ONE", "two words", "\U0001f642 " * 70, "same " * 120, "Same " * 120, "long " + " ".join(words(9000))]
    texts += [
        "\U0001f642 mail a.b@c-d.org, x@y and a@b.c@d.ee; 10.0.0.1, 256.1.1.1 or 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111 1111 1111 1111 1111 1111; call +44 (0)20 7946 0000 or +1 23",
        "+49-30-901820 4111111111111111 é 5500005555555559.a@b.cd 0.0.0.0@x.yz",
    ]
    draw.shuffle(texts)
    docs = dict(zip(draw.sample(range(-5, 500), len(texts)), texts))
    items = dict(enumerate([" ".join(question), " ".join(question[9:21]).replace("w", "W"), "two, WORDS!", "one", "not here at all", "", None, "?!", " ".join(passage[5:30])], 7))
    vectors = {i: [round(draw.gauss(0, 1), 2) for _ in range(8)] for i in range(0, 400, 5)} | {3: None, 50: [0.5] * 8, 51: [0.5] * 8, 52: [0.5] * 8}
    folder = tmp_path_factory.mktemp("tables")
    for name, key, value, rows, kind in (("documents", "doc_id", "text", docs, pa.string()), ("benchmark", "item_id", "text", items, pa.string()), ("embeddings", "vec_id", "embedding", vectors, pa.list_(pa.float32()))):
        pq.write_table(pa.table({key: pa.array(rows, pa.int64()), value: pa.array(rows.values(), kind)}), folder / f"{name}.parquet")
    return str(folder), docs, items, vectors


def rows(found, *columns):
    return sorted(tuple(r) for r in found.select(*columns).collect())


def test_groups_of_near_copies(spark, tables):
    folder, docs, *_ = tables
    sets = {}
    for i, text in docs.items():
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in docs):
            break
    assert len(set(group.values())) < len(docs)
    expected = sorted((i, len(sets[i]), group[i], group[i] == i) for i in docs)
    assert rows(near_copies.documents_with_near_copies(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == expected


def luhn(digits):
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_places_of_personal_data(spark, tables):
    folder, docs, *_ = tables
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    expected, some = [], set()
    for i, text in docs.items():
        spans = [(m.start(), k, name, m.end()) for k, (name, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if valid(m[0])]
        some |= {name for _, _, name, _ in spans}
        expected.append((i, *(sum(s[2] == name for s in spans) for name in kinds), sha(",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(spans)))))
    assert some == set(kinds)
    found = personal_data.document_personal_data(spark, folder)
    assert rows(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(expected)
    for r in found.collect():
        base = [s for s in r["spans"].split(",") if s.split(":")[0] in kinds]
        assert sha(",".join(base)) == r["base_sha256"]


def test_texts_without_repeated_passages(spark, tables):
    folder, docs, *_ = tables
    words, first = {i: WORD.findall(t or "") for i, t in docs.items()}, {}
    for i in sorted(docs):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = []
    for i, w in words.items():
        gone = {x for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for x in range(k, k + 50)}
        expected.append((i, len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    assert sum(r[2] > 0 for r in expected) >= 4
    assert rows(repeats.documents_without_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected)


def test_documents_that_hold_benchmark_items(spark, tables):
    folder, docs, items, _ = tables
    windows = {}
    for item, text in items.items():
        w = LETTERS.findall(lower(text))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    expected = []
    for i, text in docs.items():
        w, hit, held = LETTERS.findall(lower(text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if w[k] == window[0] and tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= owners
        expected.append((i, len(w), len(hit), len(held), sha(",".join(sorted(map(str, held)))), bool(hit)))
    assert max(r[3] for r in expected) > 1
    assert rows(contamination.documents_with_benchmark_passages(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected)


def test_token_ids_read_back_from_files(spark, tables):
    from tokenizers import Tokenizer

    folder, docs, *_ = tables
    tokenizer, start, expected = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"), 0, []
    for i in sorted(docs):
        ids = [*tokenizer.encode(docs[i] or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows(token_files.document_tokens(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_nearest_vectors_of_every_fiftieth(spark, tables):
    folder, _, _, vectors = tables
    cells = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items() if v}
    expected = []
    for q in (i for i in cells if i % 50 == 0):
        best = sorted((-int(cells[q] @ c), i) for i, c in cells.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert rows(exact_search.nearest_embeddings(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(expected)
