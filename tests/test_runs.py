"""Jobs that write: report runs, typed-table loads and JSON export."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerscope import jobs
from ledgerscope.plans import runs
from ledgerscope.sinks import storage
from ledgerscope.sinks.json import RunFolder, read_json_result


def test_report_run_matches_queries_and_publishes_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    listing = {r.result: r.n_rows for r in jobs.ledger_report_run(spark, folder, scratch, "run-1").collect()}
    assert sorted(listing) == sorted(runs.REPORT_RESULTS)
    assert listing["monthlytrans"] == jobs.monthly_transaction_count(spark, folder).count()
    assert listing["avgtrans"] == jobs.monthly_average_value(spark, folder).count()
    assert listing["top10con"] == jobs.top_contracts_by_value(spark, folder).count()
    assert listing["top10miners"] == jobs.top_miners_by_size(spark, folder).count()
    assert listing["lucscam"] == jobs.top_scams_by_value(spark, folder).count()
    assert listing["datescam"] == jobs.monthly_scamming_value(spark, folder).count()
    assert listing["datephishing"] == jobs.monthly_phishing_value(spark, folder).count()
    assert listing["datefico"] == jobs.monthly_fake_ico_value(spark, folder).count()
    assert listing["lucscamcat"] == jobs.top_scam_categories(spark, folder).count()
    assert all(listing[name] == 1 for name in runs.HASH_FIELD_RESULTS.values())
    assert storage.list_names(spark, scratch) == ["_staging", "run-1"]
    # A second call with the same run id finds the published run and leaves it alone.
    again = {r.result: r.n_rows for r in jobs.ledger_report_run(spark, folder, scratch, "run-1").collect()}
    assert again == listing


def test_report_run_values_match_queries(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    runs.run_reports(spark, folder, scratch, "values")
    top = jobs.top_contracts_by_value(spark, folder)
    back = read_json_result(spark, f"{scratch}/values/top10con", top.schema)
    assert back.collect() == top.collect()
    scam = jobs.monthly_phishing_value(spark, folder)
    back = read_json_result(spark, f"{scratch}/values/datephishing", scam.schema)
    assert sorted(back.collect()) == sorted(scam.collect())
    hashes = {r.field: (r.total_chars, r.n_rows) for r in jobs.block_hash_field_overhead(spark, folder).collect()}
    for field, result in runs.HASH_FIELD_RESULTS.items():
        row = spark.read.json(f"{scratch}/values/{result}").collect()[0]
        assert (row.total_chars, row.n_rows) == hashes[field]


def test_a_stopped_run_is_invisible_and_a_restart_publishes_once(spark, data_dir, scratch):
    stopped = RunFolder(spark, scratch, "stopped")
    stopped.write("monthlytrans", spark.range(3))
    assert not stopped.is_published()
    assert storage.list_names(spark, scratch) == ["_staging"]
    listing = {r.result: r.n_rows for r in jobs.ledger_report_run(spark, f"{data_dir}/sf0.001", scratch, "stopped").collect()}
    assert storage.list_names(spark, scratch) == ["_staging", "stopped"]
    assert sorted(listing) == sorted(runs.REPORT_RESULTS)
    assert listing["monthlytrans"] == jobs.monthly_transaction_count(spark, f"{data_dir}/sf0.001").count()


def test_json_round_trip_keeps_every_digit(spark, scratch):
    big = Decimal("12345678901234567890123456789012345678")
    df = spark.createDataFrame([("a", big), ("b", Decimal(0))], "k string, v decimal(38,0)")
    run = runs.export_results_json(spark, {"big": df}, scratch, "export")
    back = runs.read_result(spark, run, "big", df)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_results_json_reads_back_the_summary(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    back = jobs.export_results_json(spark, folder, scratch)
    assert sorted(back.collect()) == sorted(jobs.monthly_transaction_summary(spark, folder).collect())


def test_every_load_of_typed_tables_has_its_own_folder(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = {r.table_name: r.n_rows for r in jobs.load_typed_ledger_tables(spark, folder, scratch).collect()}
    second = {r.table_name: r.n_rows for r in jobs.load_typed_ledger_tables(spark, folder, scratch).collect()}
    assert first == second
    assert first["transactions"] == jobs.clean_transactions(spark, folder).count()
    assert first["tx_quarantine"] == jobs.transaction_line_quarantine(spark, folder).count()
    assert first["scam_quarantine"] == jobs.scam_line_quarantine(spark, folder).count()
    loads = [f"{scratch}/{name}" for name in storage.list_names(spark, scratch)]
    assert len(loads) == 2 and storage.list_names(spark, loads[0]) == storage.list_names(spark, loads[1]) == sorted(first)
    written = spark.read.parquet(f"{loads[1]}/transactions")
    assert dict(written.dtypes)["value"] == "decimal(38,0)"
    expected = jobs.clean_transactions(spark, folder).agg(F.sum("value")).collect()[0][0]
    assert written.agg(F.sum("value")).collect()[0][0] == expected


@pytest.mark.parametrize("marked", [True, False])
def test_a_restart_over_a_half_copied_run_folder_is_complete(spark, data_dir, scratch, marked):
    """An object store copies file by file, so a stopped rename leaves a part of the folder, with or without its marker."""
    folder = f"{data_dir}/sf0.001"
    whole = runs.run_reports(spark, folder, f"{scratch}/whole", "run")
    half = Path(f"{scratch}/half/run")
    shutil.copytree(f"{whole.path}/monthlytrans", half / "monthlytrans")
    if marked:
        shutil.copy(f"{whole.path}/{storage.COMPLETE_MARKER}", half)
    listing = {r.result: r.n_rows for r in jobs.ledger_report_run(spark, folder, f"{scratch}/half", "run").collect()}
    assert sorted(listing) == sorted(runs.REPORT_RESULTS)
    again = RunFolder(spark, f"{scratch}/half", "run")
    assert again.is_published() and sorted(again.results()) == sorted(runs.REPORT_RESULTS)
