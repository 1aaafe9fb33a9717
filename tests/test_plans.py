"""Physical plans: one scan and one split per input, only the line column read, no Python rows."""

from __future__ import annotations

import pytest

from ledgerscope import jobs


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


# Report -> number of landing tables it reads.
SINGLE_SCAN = {
    "monthly_transaction_count": 1,
    "monthly_average_value": 1,
    "monthly_transaction_summary": 1,
    "top_miners_by_size": 1,
    "block_hash_field_overhead": 1,
    "ingest_validation_summary": 4,
    "field_count_profile": 4,
    "transaction_integer_field_audit": 1,
}


@pytest.mark.parametrize("name", sorted(SINGLE_SCAN))
def test_each_input_is_scanned_and_split_once(spark, data_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == SINGLE_SCAN[name]
    assert plan.count("split(") <= SINGLE_SCAN[name]
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["monthly_transaction_count", "top_contracts_by_value", "top_scams_by_value", "scam_report", "miners_ranked_by_size"],
)
def test_no_python_evaluation_in_reports(spark, data_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["top_contracts_by_value", "top_miners_by_size", "top_scam_categories"])
def test_top_k_keeps_k_rows_per_task(spark, data_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_contract_ranking_reads_transactions_once(spark, data_dir):
    plan = executed_plan(jobs.top_contracts_by_value(spark, f"{data_dir}/sf0.001"))
    assert plan.count("tx_lines.parquet") == 1


def test_scam_report_reads_reduced_payments_only(spark, data_dir):
    plan = executed_plan(jobs.scam_report(spark, f"{data_dir}/sf0.001"))
    assert "tx_lines" not in plan
