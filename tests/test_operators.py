"""Generic row operators: positional validation and typing, reshaping, sorting and grouped sums."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerscope.operators import aggregate as A
from ledgerscope.operators import rows as O
from tests import golden as G


def test_positional_validation_and_typing(make_lines):
    lines = make_lines(G.TRANSACTIONS)
    wide = O.filter_field_count(lines, 15)
    assert wide.count() == len(G.TRANSACTIONS) - 2
    valid = O.filter_integer_fields(wide, [7, 11])
    typed = O.project_fields(valid, {"to": (6, "string"), "value": (7, "decimal(38,0)"), "ts": (11, "bigint")})
    got = sorted((r.to, r.value, r.ts) for r in typed.collect())
    assert len(got) == 8 and ("0xa", Decimal("20000000000000000002"), 1483228799) in got
    with pytest.raises(ValueError):
        O.project_fields(lines, {"x": (0, "float")})


def test_reshape_and_sort(spark):
    df = spark.createDataFrame([("a", 3, 1), ("b", 5, 2), ("c", 5, 0)], "k string, x int, y int")
    long = O.unpivot_measures(df, ["k"], ["x", "y"])
    assert long.count() == 6 and set(long.columns) == {"k", "field", "measure"}
    assert [r.k for r in O.sort_by_measure(df, "x", "k").collect()] == ["b", "c", "a"]
    assert [r.k for r in O.sort_by_key(df, "k").collect()] == ["a", "b", "c"]
    assert [r.k for r in O.first_n(df, ["y"], 2).collect()] == ["c", "a"]
    assert O.project_key_value(df, "k", "y").columns == ["k", "y"]


def test_grouped_sums_counts_and_means(spark):
    df = spark.createDataFrame([("a", Decimal(1)), ("a", Decimal(2)), ("b", Decimal(7))], "k string, v decimal(38,0)")
    assert sorted(tuple(r) for r in A.count_by(df, ["k"]).collect()) == [("a", 2), ("b", 1)]
    assert sorted(tuple(r) for r in A.sum_by(df, ["k"], "v").collect()) == [("a", Decimal(3)), ("b", Decimal(7))]
    assert sorted(tuple(r) for r in A.mean_by(df, ["k"], "v").collect()) == [("a", 1.5), ("b", 7.0)]
    assert A.sum_and_count(df, ["v"]).collect()[0].n_rows == 3
    assert A.sum_and_count(df.where("k = 'z'"), ["v"]).count() == 0


def test_wide_mean_survives_sums_beyond_38_digits(spark):
    from decimal import Decimal

    from ledgerscope.operators.aggregate import wide_mean

    a, b = 10**38 - 1, 10**38 - 12_345_678_901_234_567_890
    rows = [("wide", Decimal(a)), ("wide", Decimal(b)), ("small", Decimal(7)), ("small", Decimal(-2))]
    df = spark.createDataFrame(rows, "k string, v decimal(38,0)")
    got = {r.k: r.m for r in df.groupBy("k").agg(wide_mean("v").alias("m")).collect()}
    assert got == {"wide": float(a + b) / 2, "small": 2.5}
