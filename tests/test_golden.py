"""Reports on small hand-made exports, checked against answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerscope.plans import blocks as B
from ledgerscope.plans import contracts as C
from ledgerscope.plans import monthly as M
from ledgerscope.plans import scams as S
from ledgerscope.sources import ledger as L
from tests import golden as G


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def tx(make_lines):
    return L.valid_transactions(make_lines(G.TRANSACTIONS, "transactions.csv"))


@pytest.fixture()
def payments(make_lines):
    tx = L.valid_scam_transactions(make_lines(G.TRANSACTIONS, "transactions.csv"))
    scams = L.clean_scams(make_lines(G.SCAMS, "scams.csv"))
    return S.scam_payments(tx, scams)


def test_clean_transactions_keeps_only_valid_lines(make_lines):
    out = L.clean_transactions(make_lines(G.TRANSACTIONS))
    assert sorted(r.line_no for r in out.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    scam = L.clean_scam_transactions(make_lines(G.TRANSACTIONS))
    assert sorted(r.line_no for r in scam.collect()) == [1, 2, 3, 4, 5, 6, 8]


def test_monthly_transaction_count(tx):
    assert rows(M.monthly_transaction_count(tx)) == [("12 2016", 1), ("01 2017", 2), ("02 2017", 4), ("01 2018", 1)]


def test_monthly_average_value_is_exact_sum_over_count(tx):
    assert rows(M.monthly_average_value(tx)) == [("12 2016", 2e19), ("01 2017", 5e18), ("02 2017", 31.75), ("01 2018", 7.0)]


def test_month_is_utc_in_any_session_time_zone(spark, tx):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows(M.monthly_transaction_count(tx))[0] == ("12 2016", 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert rows(M.monthly_transaction_count(tx))[1] == ("01 2017", 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_top_contracts_counts_duplicate_listings_and_header(make_lines, tx):
    contracts = L.clean_contracts(make_lines(G.CONTRACTS, "contracts.csv"))
    assert [r.address for r in contracts.collect()] == ["address", "0xa", "0xb", "0xb", "0xc", "0xd"]
    out = rows(C.top_contracts_by_value(tx, contracts))
    assert out == [("0xa", Decimal("30000000000000000003")), ("0xb", Decimal(24)), ("0xc", Decimal(24))]
    assert rows(C.top_contracts_by_transaction_count(tx, contracts)) == [("0xb", 4), ("0xa", 2), ("0xc", 2)]


def test_contract_pairs_multiply(make_lines, tx):
    contracts = L.clean_contracts(make_lines(G.CONTRACTS, "contracts.csv"))
    pairs = C.contract_transactions(tx, contracts)
    assert pairs.count() == 2 + 4 + 2


def test_top_miners(make_lines):
    blocks = L.clean_sized_blocks(make_lines(G.BLOCKS, "blocks.csv"))
    assert rows(B.top_miners_by_size(blocks)) == [("0xm1", 800), ("0xm2", 700)]
    ranked = sorted(rows(B.miners_ranked_by_size(blocks)))
    assert ranked == [("0xm1", 800, 1), ("0xm2", 700, 2)]


def test_block_hash_field_overhead_counts_header_and_bad_size(make_lines):
    blocks = L.clean_blocks(make_lines(G.BLOCKS, "blocks.csv"))
    assert rows(B.block_hash_field_overhead(blocks)) == [
        ("logs_bloom", 40, 5),
        ("receipts_root", 15, 5),
        ("sha3_uncles", 17, 5),
        ("state_root", 14, 5),
        ("transaction_root", 25, 5),
    ]
    long = B.block_hash_measures_long(blocks)
    sums = {r.field: r.total for r in long.groupBy("field").sum("measure").withColumnRenamed("sum(measure)", "total").collect()}
    assert sums == {"logs_bloom": 40, "receipts_root": 15, "sha3_uncles": 17, "state_root": 14, "transaction_root": 25}


def test_scam_rankings(payments):
    assert rows(S.top_scams_by_value(payments)) == [
        (1, Decimal("30000000000000000003")),
        (4, Decimal(100)),
        (2, Decimal(21)),
        (3, Decimal(12)),
    ]
    assert rows(S.top_scam_categories(payments)) == [
        ("Scamming", Decimal("30000000000000000003")),
        ("phishing", Decimal(100)),
        ("Phishing", Decimal(21)),
        ("Fake ICO", Decimal(12)),
    ]


def test_monthly_scam_categories_use_short_labels(payments):
    assert rows(S.monthly_scamming_value(payments)) == [
        ("01 17", Decimal("10000000000000000001")),
        ("12 16", Decimal("20000000000000000002")),
    ]
    assert rows(S.monthly_phishing_value(payments)) == [("01 17", Decimal(5)), ("01 18", Decimal(7)), ("02 17", Decimal(9))]
    assert rows(S.monthly_fake_ico_value(payments)) == [("01 17", Decimal(5)), ("01 18", Decimal(7))]
    assert rows(S.monthly_category_value(payments, "Unknown")) == []


def test_scam_report_has_four_parts(payments):
    out = rows(S.scam_report(payments))
    assert len([r for r in out if r[0] == "top_scams"]) == 4
    assert ("phishing", "02 17", Decimal(9)) in out
    assert ("scamming", "12 16", Decimal("20000000000000000002")) in out


def test_bad_value_with_good_gas_is_dropped(make_lines):
    lines = make_lines(G.TRANSACTIONS + [G.BAD_VALUE_GOOD_GAS], "transactions.csv")
    scams = L.clean_scams(make_lines(G.SCAMS, "scams.csv"))
    payments = S.scam_payments(L.valid_scam_transactions(lines), scams)
    assert rows(S.top_scams_by_value(payments))[0] == (1, Decimal("30000000000000000003"))


def test_empty_inputs_give_no_rows(make_lines):
    header_only_tx = L.valid_transactions(make_lines(G.TRANSACTIONS[:1]))
    assert rows(M.monthly_transaction_count(header_only_tx)) == []
    assert rows(M.monthly_average_value(header_only_tx)) == []
    short_blocks = L.clean_blocks(make_lines(G.BLOCKS[-1:]))
    assert rows(B.block_hash_field_overhead(short_blocks)) == []
    assert rows(B.top_miners_by_size(L.clean_sized_blocks(make_lines(G.BLOCKS[:1])))) == []


def test_rank_shares_ranks_on_ties_and_puts_nulls_last(spark):
    from ledgerscope.operators.ranking import rank_desc

    rows = [("a", 5), ("b", 9), ("c", 5), ("d", None), ("e", 1), ("f", 9), ("g", 5)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(3)
    got = {r.k: r.rank for r in rank_desc(df, "v").collect()}
    assert got == {"b": 1, "f": 1, "a": 3, "c": 3, "g": 3, "e": 6, "d": 7}


def test_null_line_is_rejected_as_one_field(spark):
    import datetime as dt

    # Made-up landing rows: one valid line and one whose text is missing.
    rows = [("f.csv", 1, dt.datetime(2020, 1, 1), G.TRANSACTIONS[1]), ("f.csv", 2, dt.datetime(2020, 1, 1), None)]
    lines = spark.createDataFrame(rows, "src_file string, line_no bigint, ingested_at timestamp, line string")
    assert L.clean_transactions(lines).count() == 1
    rejected = L.transaction_line_quarantine(lines).collect()
    assert [(r.line_no, r.n_fields, r.reason) for r in rejected] == [(2, 1, "field_count")]
