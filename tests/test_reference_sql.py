"""Each report against its reference SQL, run by DuckDB over the same landing tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from decimal import Decimal

import duckdb
import pytest

from ledgerscope import jobs
from ledgerscope.plans import blocks as B
from ledgerscope.plans import chain as CH
from ledgerscope.plans import contracts as C
from ledgerscope.plans import incremental as I
from ledgerscope.plans import monthly as M
from ledgerscope.plans import quality as Q
from ledgerscope.plans import recipients as R
from ledgerscope.plans import scams as S
from ledgerscope.plans import transfers as T
from ledgerscope.sources import INPUT_WIDTHS
from ledgerscope.sources import ledger_sql as L


def with_new_state(job):
    return lambda spark, folder: job(spark, folder, tempfile.mkdtemp(prefix="ledgerscope-state-"))


CASES = {
    "clean_transactions": (jobs.clean_transactions, L.CLEAN_TRANSACTIONS_SQL),
    "clean_scam_transactions": (jobs.clean_scam_transactions, L.CLEAN_SCAM_TRANSACTIONS_SQL),
    "clean_contracts": (jobs.clean_contracts, L.CLEAN_CONTRACTS_SQL),
    "clean_blocks": (jobs.clean_blocks, L.CLEAN_BLOCKS_SQL),
    "clean_sized_blocks": (jobs.clean_sized_blocks, L.CLEAN_SIZED_BLOCKS_SQL),
    "clean_scams": (jobs.clean_scams, L.CLEAN_SCAMS_SQL),
    "scam_rows_by_category": (jobs.scam_rows_by_category, L.SCAM_ROWS_BY_PHISHING_SQL),
    "transaction_line_quarantine": (jobs.transaction_line_quarantine, L.TRANSACTION_LINE_QUARANTINE_SQL),
    "block_line_quarantine": (jobs.block_line_quarantine, L.BLOCK_LINE_QUARANTINE_SQL),
    "contract_line_quarantine": (jobs.contract_line_quarantine, L.CONTRACT_LINE_QUARANTINE_SQL),
    "scam_line_quarantine": (jobs.scam_line_quarantine, L.SCAM_LINE_QUARANTINE_SQL),
    "field_count_profile": (jobs.field_count_profile, Q.FIELD_COUNT_PROFILE_SQL),
    "ingest_validation_summary": (jobs.ingest_validation_summary, Q.INGEST_VALIDATION_SUMMARY_SQL),
    "transaction_integer_field_audit": (jobs.transaction_integer_field_audit, Q.TRANSACTION_INTEGER_FIELD_AUDIT_SQL),
    "monthly_transaction_count": (jobs.monthly_transaction_count, M.MONTHLY_TRANSACTION_COUNT_SQL),
    "monthly_average_value": (jobs.monthly_average_value, M.MONTHLY_AVERAGE_VALUE_SQL),
    "monthly_transaction_summary": (jobs.monthly_transaction_summary, M.MONTHLY_TRANSACTION_SUMMARY_SQL),
    "monthly_value_bands": (jobs.monthly_value_bands, M.MONTHLY_VALUE_BANDS_SQL),
    "monthly_unique_transaction_count": (jobs.monthly_unique_transaction_count, M.MONTHLY_UNIQUE_TRANSACTION_COUNT_SQL),
    "late_transaction_arrivals": (jobs.late_transaction_arrivals, M.LATE_TRANSACTION_ARRIVALS_SQL),
    "transaction_month_labels": (jobs.transaction_month_labels, M.TRANSACTION_MONTH_LABELS_SQL),
    "transaction_count_by_recipient": (jobs.transaction_count_by_recipient, R.TRANSACTION_COUNT_BY_RECIPIENT_SQL),
    "value_by_recipient": (jobs.value_by_recipient, R.VALUE_BY_RECIPIENT_SQL),
    "top_recipients_by_value": (jobs.top_recipients_by_value, R.TOP_RECIPIENTS_BY_VALUE_SQL),
    "contract_transactions": (jobs.contract_transactions, C.CONTRACT_TRANSACTIONS_SQL),
    "top_contracts_by_value": (jobs.top_contracts_by_value, C.TOP_CONTRACTS_BY_VALUE_SQL),
    "top_contracts_by_transaction_count": (
        jobs.top_contracts_by_transaction_count,
        C.TOP_CONTRACTS_BY_TRANSACTION_COUNT_SQL,
    ),
    "monthly_contract_value": (jobs.monthly_contract_value, C.MONTHLY_CONTRACT_VALUE_SQL),
    "duplicate_contract_listings": (jobs.duplicate_contract_listings, C.DUPLICATE_CONTRACT_LISTINGS_SQL),
    "top_miners_by_size": (jobs.top_miners_by_size, B.TOP_MINERS_BY_SIZE_SQL),
    "miner_block_stats": (jobs.miner_block_stats, B.MINER_BLOCK_STATS_SQL),
    "miner_size_share": (jobs.miner_size_share, B.MINER_SIZE_SHARE_SQL),
    "miners_ranked_by_size": (jobs.miners_ranked_by_size, B.MINERS_RANKED_BY_SIZE_SQL),
    "block_hash_field_overhead": (jobs.block_hash_field_overhead, B.BLOCK_HASH_FIELD_OVERHEAD_SQL),
    "block_hash_measures_long": (jobs.block_hash_measures_long, B.BLOCK_HASH_MEASURES_LONG_SQL),
    "block_hash_payload_lengths": (jobs.block_hash_payload_lengths, B.BLOCK_HASH_PAYLOAD_LENGTHS_SQL),
    "block_number_conflicts": (jobs.block_number_conflicts, B.BLOCK_NUMBER_CONFLICTS_SQL),
    "monthly_block_summary": (jobs.monthly_block_summary, B.MONTHLY_BLOCK_SUMMARY_SQL),
    "monthly_miner_share": (jobs.monthly_miner_share, B.MONTHLY_MINER_SHARE_SQL),
    "scam_transactions": (jobs.scam_transactions, S.SCAM_TRANSACTIONS_SQL),
    "top_scams_by_value": (jobs.top_scams_by_value, S.TOP_SCAMS_BY_VALUE_SQL),
    "top_scam_categories": (jobs.top_scam_categories, S.TOP_SCAM_CATEGORIES_SQL),
    "monthly_scamming_value": (jobs.monthly_scamming_value, S.MONTHLY_SCAMMING_VALUE_SQL),
    "monthly_phishing_value": (jobs.monthly_phishing_value, S.MONTHLY_PHISHING_VALUE_SQL),
    "monthly_fake_ico_value": (jobs.monthly_fake_ico_value, S.MONTHLY_FAKE_ICO_VALUE_SQL),
    "monthly_category_value": (jobs.monthly_category_value, S.MONTHLY_SCAMMING_VALUE_SQL),
    "scam_report": (jobs.scam_report, S.SCAM_REPORT_SQL),
    "monthly_value_by_category": (jobs.monthly_value_by_category, S.MONTHLY_VALUE_BY_CATEGORY_SQL),
    "scam_value_by_id_and_month": (jobs.scam_value_by_id_and_month, S.SCAM_VALUE_BY_ID_AND_MONTH_SQL),
    "scam_category_transaction_counts": (
        jobs.scam_category_transaction_counts,
        S.SCAM_CATEGORY_TRANSACTION_COUNTS_SQL,
    ),
    "scam_activity_span": (jobs.scam_activity_span, S.SCAM_ACTIVITY_SPAN_SQL),
    "scams_without_payments": (jobs.scams_without_payments, S.SCAMS_WITHOUT_PAYMENTS_SQL),
    "shared_scam_addresses": (jobs.shared_scam_addresses, S.SHARED_SCAM_ADDRESSES_SQL),
    "top_scam_addresses_by_value": (jobs.top_scam_addresses_by_value, S.TOP_SCAM_ADDRESSES_BY_VALUE_SQL),
    "scam_share_of_monthly_value": (jobs.scam_share_of_monthly_value, S.SCAM_SHARE_OF_MONTHLY_VALUE_SQL),
    "scam_address_case_mismatch": (jobs.scam_address_case_mismatch, S.SCAM_ADDRESS_CASE_MISMATCH_SQL),
    "scam_first_payment_lag": (jobs.scam_first_payment_lag, S.SCAM_FIRST_PAYMENT_LAG_SQL),
    "stream_unique_ledger": (with_new_state(jobs.stream_unique_ledger), T.UNIQUE_LEDGER_SQL),
    "monthly_account_ledger": (jobs.monthly_account_ledger, T.MONTHLY_ACCOUNT_LEDGER_SQL),
    "round_trip_transfers": (jobs.round_trip_transfers, T.ROUND_TRIP_TRANSFERS_SQL),
    "scam_victim_losses": (jobs.scam_victim_losses, S.SCAM_VICTIM_LOSSES_SQL),
    "block_transaction_gaps": (jobs.block_transaction_gaps, CH.BLOCK_TRANSACTION_GAPS_SQL),
    "monthly_gas_report": (jobs.monthly_gas_report, M.MONTHLY_GAS_REPORT_SQL),
    "monthly_token_activity": (jobs.monthly_token_activity, C.MONTHLY_TOKEN_ACTIVITY_SQL),
    "scam_value_lower_case": (jobs.scam_value_lower_case, S.SCAM_VALUE_LOWER_CASE_SQL),
    "monthly_sender_retention": (jobs.monthly_sender_retention, R.MONTHLY_SENDER_RETENTION_SQL),
    "contract_method_calls": (jobs.contract_method_calls, C.CONTRACT_METHOD_CALLS_SQL),
    "miner_fee_income": (jobs.miner_fee_income, CH.MINER_FEE_INCOME_SQL),
    "scam_operator_groups": (jobs.scam_operator_groups, S.SCAM_OPERATOR_GROUPS_SQL),
    "monthly_total_revisions": (jobs.monthly_total_revisions, M.MONTHLY_TOTAL_REVISIONS_SQL),
    "stream_scam_alerts": (with_new_state(jobs.stream_scam_alerts), S.SCAM_ALERTS_SQL),
    "incremental_ledger_reports": (with_new_state(jobs.incremental_ledger_reports), I.ALL_REPORTS_SQL),
    "first_monthly_counts": (jobs.first_monthly_counts, M.FIRST_MONTHLY_COUNTS_SQL),
    "contract_code_families": (jobs.contract_code_families, C.CONTRACT_CODE_FAMILIES_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, Decimal):
        return ("d", value)
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("v", value)


def _key(row):
    return tuple(repr(v) if v[0] != "f" else repr(round(v[1], 6)) for v in row)


def _same(a, b):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-12) or (math.isnan(a[1]) and math.isnan(b[1]))
    return a == b


def assert_same_rows(got, want):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), f"{g} != {w}"


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_WIDTHS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, sf, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/{sf}"
    got = job(spark, folder)
    want = duckdb_rows(folder, sql)
    assert_same_rows(got.collect(), want)


JOINED = [
    "contract_transactions",
    "top_contracts_by_value",
    "top_contracts_by_transaction_count",
    "monthly_contract_value",
    "scam_transactions",
    "top_scams_by_value",
    "scam_report",
    "monthly_value_by_category",
    "scam_activity_span",
    "top_scam_addresses_by_value",
    "scam_share_of_monthly_value",
    "scam_address_case_mismatch",
    "scams_without_payments",
    "miners_ranked_by_size",
]


@pytest.mark.parametrize("name", JOINED)
def test_shuffled_joins_match_reference_sql(spark, data_dir, monkeypatch, name):
    """With no side small enough to broadcast, reports take the shuffle path and still match."""
    from ledgerscope.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job, sql = CASES[name]
        folder = f"{data_dir}/odd"
        got = job(spark, folder)
        plan = (got.write.format("noop").mode("overwrite").save(), got._jdf.queryExecution().executedPlan().toString())[1]
        assert "BroadcastExchange" not in plan or name == "scam_report"
        assert_same_rows(got.collect(), duckdb_rows(folder, sql))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
