"""Column functions: the integer rule against Python's int(), and UTC month labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscope.functions import (
    is_integer,
    month_key,
    month_label,
    parse_decimal38,
    parse_long,
    payload_length,
    split_fields,
)
from ledgerscope.functions.months import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS


def python_int(text: str):
    try:
        return int(text)
    except ValueError:
        return None


# Characters that matter to the rule: ASCII and other-script digits, signs, underscores,
# spaces of several kinds, and characters that must be rejected.
ALPHABET = "0123456789" + "٠١٢٣٤٥٦٧٨٩" + "０１２３" + "𝟎𝟏𝟗" + "+-_ \t\n\x1c  .,eEx"

# Made-up field texts, malformed on purpose, covering each part of the rule.
CASES = [
    "0", "-0", "+7", "007", " 12 ", "\t5\n", "1_000", "1__0", "_1", "1_", "+_1", "١٢٣", "１２", "\x1c9\x1f",
    "  42　", "1.5", "1e3", "21000.0", "", " ", "-", "+", "n/a", "0x10", "12 3", "9" * 38, "9" * 39,
    "-" + "9" * 38, "0" * 50 + "1", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
]


def _evaluate(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select(
        "i", is_integer(F.col("s")).alias("ok"), parse_decimal38(F.col("s")).alias("d"), parse_long(F.col("s")).alias("l")
    ).collect()
    return {r.i: r for r in rows}


def _check(texts, got):
    for i, text in enumerate(texts):
        want = python_int(text)
        row = got[i]
        assert row.ok == (want is not None), repr(text)
        fits38 = want is not None and abs(want) < 10**38
        assert row.d == (Decimal(want) if fits38 else None), repr(text)
        fits64 = want is not None and -(2**63) <= want < 2**63
        assert row.l == (want if fits64 else None), repr(text)


def test_integer_rule_matches_python_on_listed_cases(spark):
    _check(CASES, _evaluate(spark, CASES))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=20, max_size=40))
def test_integer_rule_matches_python_on_generated_text(spark, texts):
    _check(texts, _evaluate(spark, texts))


def test_split_keeps_empty_fields_and_ignores_quotes(spark):
    df = spark.createDataFrame([("a,,b",), ("",), ('"x,y",z',), (",",)], "line string")
    got = [r.n for r in df.select(F.size(split_fields(F.col("line"))).alias("n")).collect()]
    assert got == [3, 1, 3, 2]


def test_month_key_and_labels_are_utc(spark):
    times = [1498867200, 1498867199, 0, -1, MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS]
    df = spark.createDataFrame([(t,) for t in times], "ts bigint")
    key = month_key(F.col("ts"))
    rows = df.select(
        month_label(key, "iso").alias("iso"), month_label(key, "long").alias("long"), month_label(key, "short").alias("short")
    ).collect()
    want = []
    for t in times:
        d = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)
        want.append((f"{d.year:04d}-{d.month:02d}", f"{d.month:02d} {d.year:04d}", f"{d.month:02d} {d.year % 100:02d}"))
    assert [tuple(r) for r in rows] == want


def test_payload_length_counts_code_points(spark):
    df = spark.createDataFrame([("0xabcd",), ("",), ("ab",), ("0xé€",)], "s string")
    assert [r.n for r in df.select(payload_length(F.col("s")).alias("n")).collect()] == [4, -2, 0, 2]


def test_reference_sql_integer_rule_matches_python():
    import duckdb

    from ledgerscope.sources.ledger_sql import integer_text_sql

    sql = f"SELECT s, TRY_CAST({integer_text_sql('s')} AS DECIMAL(38,0)) FROM (SELECT unnest(?) AS s)"
    for text, value in duckdb.connect().execute(sql, [CASES]).fetchall():
        want = python_int(text)
        assert value == (Decimal(want) if want is not None and abs(want) < 10**38 else None), repr(text)
