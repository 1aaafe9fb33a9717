"""Runs of blocks and gaps between blocks and transactions, on made-up lines."""

from __future__ import annotations

import random

import pytest

from ledgerscope.plans import chain
from ledgerscope.sources import ledger as L


def block(number, hash_, parent, count="0") -> str:
    """A made-up block line with only the fields that these reports read."""
    fields = [""] * 19
    fields[0], fields[1], fields[2], fields[17] = str(number), hash_, parent, str(count)
    return ",".join(fields)


@pytest.mark.parametrize("span", [10_000, 7])
def test_runs_of_long_chains_forks_and_gaps(spark, make_lines, span):
    name = {i: f"0x{random.Random(i).getrandbits(64):016x}" for i in range(400)}
    lines = [block(i, name[i], name.get(i - 1, "before")) for i in range(300)]
    lines += [block(300 + i, name[300 + i], name[299 + i]) for i in range(2, 50)]  # 301 is missing
    lines += [block(120, "fork", name[119]), block(121, "after fork", "fork"), block(500, "alone", "gone"), block(7, "itself", "itself")]
    lines += [block(500, "alone", "gone"), block(501, "alone", "gone too"), block("x", "no number", name[0]), "number,hash,parent_hash", block(9, "", "gone")]
    lines += lines[40:90]
    random.Random(0).shuffle(lines)
    got = sorted(tuple(r) for r in chain.unbroken_block_runs(L.parse_blocks(make_lines(lines)), span).collect())
    main = min([name[i] for i in range(300)] + ["fork", "after fork"])
    later = min(name[i] for i in range(302, 350))
    assert got == sorted([
        (main, 0, 299, 302, 1, 1), (later, 302, 349, 48, 1, 0), ("alone", 500, 501, 1, 2, 0), ("itself", 7, 7, 1, 0, 0), ("", 9, 9, 1, 1, 0),
    ])


def test_no_blocks_make_no_runs(spark, make_lines):
    assert chain.unbroken_block_runs(L.parse_blocks(make_lines(["number,hash"]))).count() == 0


def test_blocks_that_miss_transactions_and_transactions_without_a_block(spark, make_lines):
    tx = lambda h, b, value=1: f"{h},,{b},,,0xa,0xb,{value},21000,1,,1500000000,,,"
    blocks = make_lines([block(1, "full", "", 2), block(2, "short", "", 3), block(3, "empty", "", 0), block(4, "none", "", 1), block(5, "changed", "", 9), block(5, "changed", "", 1), block(6, "odd", "", "n/a")])
    lines = make_lines([tx("a", "full"), tx("b", "full"), tx("b", "full"), tx("c", "short"), tx("d", "short", "bad"), tx("e", "changed"), tx("f", "odd"), tx("g", "unknown")])
    got = chain.block_transaction_gaps(L.parse_blocks(blocks), L.valid_transactions(lines))
    assert sorted((r.block_hash, r.n_declared, r.n_found, r.n_missing) for r in got.collect()) == [
        ("none", 1, 0, 1), ("odd", None, 1, None), ("short", 3, 1, 2), ("unknown", None, 1, None),
    ]
