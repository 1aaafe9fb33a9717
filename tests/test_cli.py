"""The command line: runs a report by name and writes it as JSON Lines, never over existing output."""

from __future__ import annotations

import pytest

from ledgerscope import cli, jobs


def test_cli_writes_a_report_and_refuses_to_overwrite(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    out = f"{scratch}/top_miners"
    assert cli.main(["top_miners_by_size", folder, "--out", out]) == 0
    back = spark.read.schema(jobs.top_miners_by_size(spark, folder).schema).json(out)
    assert sorted(back.collect()) == sorted(jobs.top_miners_by_size(spark, folder).collect())
    with pytest.raises(Exception):
        cli.main(["top_miners_by_size", folder, "--out", out])
    assert cli.main(["monthly_transaction_count", folder, "--show", "3"]) == 0
    assert "n_transactions" in capsys.readouterr().out


def test_cli_lists_every_job():
    assert {"ledger_report_run", "scam_report", "stream_top_miners"} <= set(cli.available_jobs())


def test_cli_passes_job_parameters_and_publishes(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    assert cli.main(["top_miners_by_size", folder, "--k", "2", "--out-root", scratch, "--run-id", "run"]) == 0
    assert spark.read.json(f"{scratch}/run/top_miners_by_size").count() == 2
    with pytest.raises(SystemExit):
        cli.main(["clean_blocks", folder, "--k", "2"])
