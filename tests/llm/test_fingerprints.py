"""Fingerprints and their groups against versions that compare everything with everything."""

from __future__ import annotations

import random

import pytest
import xxhash

from ledgerscope.llm import fingerprints

SCHEMA = "doc_id long, text string, fingerprint string, id string, component_id string"


def plain_fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    """The smallest id that each one reaches over links."""
    group = {}
    for first in sorted(prints):
        waiting = [] if first in group else [first]
        group.setdefault(first, first)
        while waiting:
            a = waiting.pop()
            for b in prints:
                if b not in group and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[b] = first
                    waiting.append(b)
    return group


def made_up_texts() -> list[str | None]:
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    base, long = text(80), text(700)
    near = [" ".join(w if i != k else "x" for i, w in enumerate(base)) for k in range(80)]
    changed = [" ".join([*long[:k], "y", *long[k + 1 :]]) for k in range(0, 700, 9)]
    odd = [None, "", " \n", "one", "ONE", "one two", "É é", "a\x0bb c\td", "same " * 300]
    return [" ".join(base), " ".join(base).upper(), *near, *changed, *odd, *(" ".join(text(rng.randrange(1, 40))) for _ in range(60))]


@pytest.mark.parametrize("part", [500, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, part, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART", part)
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "f", "i", "c") for i, t in texts.items()], SCHEMA).repartition(3)
    prints = {i: plain_fingerprint(t, 5) for i, t in texts.items()}
    groups = plain_groups(prints)
    assert len(set(groups.values())) < len(set(prints.values())) < len(texts)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id, len(r.fingerprint)) for r in fingerprints.fingerprint_groups(docs).collect()}
    assert got == {i: (prints[i], groups[i], 16) for i in texts}


def test_fingerprints_that_share_blocks_are_linked_by_distance_alone(spark):
    rng = random.Random(2)
    base = rng.getrandbits(63)
    flipped = lambda n: base ^ sum(1 << b for b in rng.sample(range(63), n))
    prints = dict(enumerate({base, *(flipped(n) for n in (1, 2, 3, 4, 5, 6, 9) for _ in range(40))}))
    rows = spark.createDataFrame([(i, p) for i, p in prints.items()], "id long, fingerprint long")
    groups = plain_groups(prints)
    found = {r.node: r.component for r in fingerprints.connected_components(fingerprints.links(rows)).collect()}
    assert {i: found.get(i, i) for i in prints} == groups


def test_no_table_of_fingerprints_is_broadcast(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "concat('w', id % 200) as text")
    prints = spark.range(300).selectExpr("id", "xxhash64(id) as fingerprint")
    for found in (fingerprints.links(prints), fingerprints.fingerprint_groups(docs)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join Inner" in line and ("fingerprint" in line or "bits" in line)]
        assert joins and all("strategy=merge" in line for line in joins)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(made_up_texts()[-9:]) + "  \n end"
    whole = fingerprints.fingerprint(text.encode(), 4)
    monkeypatch.setattr(fingerprints, "PIECE", 7)
    for cut in range(40):
        assert fingerprints.fingerprint(text[:cut].encode(), 4) % 2**64 == plain_fingerprint(text[:cut], 4)
    assert fingerprints.fingerprint(text.encode(), 4) == whole


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (2, "a b"), (None, "a b")], "doc_id long, text string")
    found = fingerprints.fingerprint_groups(docs)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(2, 2), (3, 2), (3, 2)]
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0
