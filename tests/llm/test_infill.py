"""Rearranged texts against cuts found with a plain regular expression."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import infill

#: Columns named like the operator's own; they must not disturb it.
SCHEMA = "doc_id long, text string, form string, one string, output string, n string"

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcé漢👩 \n\t ") for _ in range(rng.randrange(1, 9)))
    passage = " ".join(f"w{rng.randrange(999)}" for _ in range(3000))
    texts = ["".join(word() for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += [f"{word()} {passage}{word()}" for _ in range(8)]
    return [*texts, None, "", " ", "\n\n", "a", " a", "a ", "has <P> in it", "<S>", "<", "a<P b>", " " * 70_000 + "x", "é" * 70_001, "x y " * 40_000]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    n = len(ends) - 1
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((ends[h[0] % (n + 1)], ends[h[1] % (n + 1)]))
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = made_up_texts()
    return [*enumerate(texts * 3), (None, "no id here"), (7, "id again"), (7, "id again")]


def test_rearranged_texts_equal_plain_cuts_and_can_be_restored(spark, rows):
    docs = spark.createDataFrame([(i, t, "f", "o", "x", "n") for i, t in rows], SCHEMA).repartition(3)
    made = infill.fill_in_middle(docs)
    assert made.columns == ["doc_id", "one", "n", "form", "prefix_chars", "middle_chars", "output"]
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made.collect()), key=key)
    assert got == sorted(((i, *expected(i, t)) for i, t in rows), key=key)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = made.select("doc_id", infill.restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(i), t or "") for i, t in rows)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_every_text_can_be_rearranged_and_none(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    forms = lambda **options: {r.form for r in infill.fill_in_middle(docs.where("text = 'a'"), **options).select("form").collect()}
    assert forms(percent=0) == {"plain"}
    assert forms(percent=100, suffix_first_percent=0) == {"psm"}


def test_a_passage_has_the_same_chunks_wherever_it_stands():
    rng = np.random.default_rng(1)
    passage = rng.integers(97, 123, 20_000, dtype=np.uint8)
    found = []
    for before in (0, 777):
        raw = np.concatenate((rng.integers(97, 123, before, dtype=np.uint8), passage))
        ends = infill.chunk_ends(raw, np.array([0, len(raw)]))
        found.append({e - before for e in ends.tolist() if e - before >= 32})
    assert found[0] == found[1]
    assert 10 < len(found[0]) < 40


def test_chunks_are_counted_again_once_the_cache_forgets_them(monkeypatch):
    monkeypatch.setattr(infill, "CACHE_BYTES", 100)
    counts = infill.ChunkCounts()
    for i in range(200):
        chunk = f" w{i % 30} and w".encode()
        assert counts.of(chunk) == (2, True, True, len(chunk))
        assert sum(map(len, [*counts.recent, *counts.older])) <= 100
