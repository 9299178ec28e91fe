"""Texts with their middle last against string slices, and their way back.  All texts are made up."""

import hashlib
import random
import re

import pytest

from skein.llm import middle

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def by_slices(doc_id, text):
    text = text or ""
    units = re.findall(UNIT, text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, inner, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(inner), f"<S>{suffix}<P>{prefix}<M>{inner}"
    return doc_id, len(units), "psm", len(prefix), len(inner), f"<P>{prefix}<S>{suffix}<M>{inner}"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    parts = ["word", "ünï", "🙂", " ", "  ", "\n", "\t", " ", "<", "P>", "<M", ">", "a"]
    rows = ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(400)]
    rows += [None, "", " ", " \n", "one", "has <S> inside", "long " * 50_000]
    return [*enumerate(rows), (0, "same id"), (0, "same id"), (None, "no id at all, but words")]


def test_output_equals_slices_and_is_restored(spark, texts):
    docs = spark.createDataFrame([(i, t, "form?", 1.5) for i, t in texts], "doc_id long, text string, form string, kept0 double")
    rows = middle.restored(middle.with_middle_last(docs)).collect()
    result = lambda r: (r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output)
    key = lambda row: (row[0] is None, row[0] or 0, row[5])
    assert sorted(map(result, rows), key=key) == sorted((by_slices(*t) for t in texts), key=key)
    assert all(r.restored == (r.text or "") and r.kept0 == 1.5 for r in rows)
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_documents_have_digests_of_both_texts(spark, sf001):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = {(*by_slices(*r)[:5], sha(by_slices(*r)[5]), sha(r.text or "")) for r in docs}
    assert {tuple(r) for r in middle.documents_with_middle_last(spark, sf001).collect()} == expected


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert middle.restored(middle.with_middle_last(empty)).collect() == []


@pytest.mark.parametrize("start, inner, end", [(0, 0, 5), (0, 5, 5), (1, 3, 8), (2, 7, 9), (0, 4, 9)])
def test_rotation_exchanges_neighbours(start, inner, end):
    row = bytearray(b"abcdefghi")
    middle.rotate(row, start, inner, end)
    assert bytes(row) == b"abcdefghi"[:start] + b"abcdefghi"[inner:end] + b"abcdefghi"[start:inner] + b"abcdefghi"[end:]
