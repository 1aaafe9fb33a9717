"""The manifest against a plain Merkle tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import manifest

SCHEMA = "doc_id long, source string, text string, root string, tree string, item string, position string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the text before and after it on every level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for steps, i in zip(beside, at, strict=True):
            first = i - i % 16
            steps.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 16])))
        nodes, at = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], leaf(*row[:3])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([x[2] for x in sorted(groups[g])]) for g in names}
    root, tops = tree([trees[g][0] for g in names])
    return [
        (i, g, node, trees[g][0], root, own + top)
        for g, top in zip(names, tops, strict=True)
        for (_, i, node), own in zip(sorted(groups[g]), trees[g][1], strict=True)
    ]


def proven(spark, rows: list[tuple]):
    made = spark.createDataFrame([(*row, "r", "t", "i", "p") for row in rows], SCHEMA).repartition(5)
    return manifest.with_proofs(made.withColumn("leaf", manifest.leaf_digest("doc_id", "source", "text")))


@pytest.mark.parametrize(
    "sizes",
    [
        {"one": 1},
        {None: 16, "": 17, "é": 1, "z": 2},
        {"hot": 4100, "even": 256, "odd": 257, None: 33},
        {f"s{i}": 1 for i in range(20)},
    ],
)
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7, group, None if i % 5 == 0 else f"text {i}") for group, n in sizes.items() for i in range(n)]
    got = [
        (r.doc_id, r.source, r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.proof])
        for r in proven(spark, rows).collect()
    ]
    key = lambda r: (str(r[1]), r[0])
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = [(i, "ab"[i % 2], f"text {i}") for i in range(600)]
    changed = F.when(F.col("doc_id") % 3 == 0, manifest.leaf_digest("doc_id", "source", F.lit("other"))).otherwise(F.col("leaf"))
    found = proven(spark, rows).select("doc_id", (manifest.folded(changed, F.col("proof")) == F.col("root")).alias("same"))
    assert {r.doc_id: r.same for r in found.collect()} == {i: i % 3 != 0 for i in range(600)}


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(None, "a", "x"), (None, "a", None), (4, "a", "x"), (4, "a", "x"), (4, "a", "y"), (1, None, "")]
    found = proven(spark, rows)
    assert sorted(r.leaf for r in found.collect()) == sorted(leaf(*row) for row in rows)
    assert found.where(manifest.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.select("root").distinct().count() == 1
    assert proven(spark, []).count() == 0
