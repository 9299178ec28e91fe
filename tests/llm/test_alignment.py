"""Token alignments against whole-text encodings by the tokenizers' own libraries.  All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skein.llm import alignment, perfect_hash

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def by_whole_texts(texts):
    a, b = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    a.encode_special_tokens = True
    values = alignment._byte_values()
    aligned = []
    for text in texts:
        a_ids, b_ids = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        a_tokens = [bytes(values[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode():
            aligned.append(([], [], [], []))
            continue
        a_ends, b_ends = ends(a_tokens), ends(b_tokens)
        links = [(i, j) for i, x, s in zip(a_ids, a_ends, [0, *a_ends]) for j, y, t in zip(b_ids, b_ends, [0, *b_ends]) if s < y and t < x]
        groups, low = [], 0
        for cut in sorted({*a_ends} & {*b_ends}):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ids_ends) if low < e <= cut) for ids, ids_ends in ((a_ids, a_ends), (b_ids, b_ends))))
            low = cut
        aligned.append((a_ids, b_ids, groups, links))
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    top = {}
    for (i, _), n in counts.items():
        top[i] = max(top.get(i, 0), n)
    return [(len(i), len(j), len(g), len(x), sum(counts[p] == top[p[0]] for p in x), sum(counts[p] for p in x), ";".join(g)) for i, j, g, x in aligned]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\n\n", "\t", "\r\n", ".", ",", "!?", "'s", "don't", " ", "　", " ", "é", "Ж", "中", "🙂", "▁", "<|endoftext|>", "<s>", "12", "_", "\x00", "\x1c", "\x85", "Word"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(600)] + [None, "", "  ", "twice", "twice"]


@pytest.mark.parametrize("at_once, fan_in", [(8_000_000, 64), (1500, 2)])
def test_alignment_equals_whole_texts(spark, texts, monkeypatch, at_once, fan_in):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", at_once)
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, alignment string, in0 int").repartition(7)
    found = alignment.with_alignment(docs, alignment.read_tokenizers(A_PATH, B_PATH)).orderBy("doc_id").collect()
    assert [tuple(r.alignment) for r in found] == by_whole_texts(texts)
    assert [(r.text, r.in0) for r in found] == [(t, 1) for t in texts]


def test_documents_are_all_described(spark, sf001):
    rows = alignment.document_alignments(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert {r.doc_id for r in rows} == {*texts}
    assert all((r.n_a > 0) == (len(r.groups_sha256) == 64) and r.n_best <= r.n_links <= r.count_sum for r in rows)
    assert all(r.n_a > 0 for r in rows if (texts[r.doc_id] or "").isascii() and texts[r.doc_id])


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_alignment(empty, alignment.read_tokenizers(A_PATH, B_PATH)).collect() == []


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 50_000))
    parts = [keys[:7], keys[:0], keys[7:]]
    hashed = perfect_hash.PerfectHash.joined([perfect_hash.build(p) for p in parts])
    number = hashed.number(keys, np.repeat([0, 1, 2], [len(p) for p in parts]))
    assert sorted(number.tolist()) == list(range(len(keys)))
    assert sorted(number[:7].tolist()) == list(range(7))
