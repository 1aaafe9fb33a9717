"""Reports that are written: the result read back equals the report, and the files are there."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerscope import jobs, publishing
from ledgerscope.plans.runs import HASH_FIELD_RESULTS
from ledgerscope.sinks.json import RunFolder

RESULTS = {
    "monthly_transaction_count": ["monthly_transaction_count"],
    "monthly_average_value": ["monthly_average_value"],
    "top_contracts_by_value": ["top_contracts_by_value"],
    "top_miners_by_size": ["top_miners_by_size"],
    "top_scam_categories": ["top_scam_categories"],
    "block_hash_field_overhead": sorted(HASH_FIELD_RESULTS.values()),
    "scam_report": sorted(publishing.SCAM_RESULTS),
}


@pytest.mark.parametrize("name", sorted(RESULTS))
def test_a_published_report_reads_back_as_computed(spark, data_dir, scratch, name):
    folder = f"{data_dir}/sf0.001"
    back = getattr(publishing, name)(spark, folder, out_root=scratch, run_id="run")
    want = getattr(jobs, name)(spark, folder)
    assert back.dtypes == want.dtypes
    if len(RESULTS[name]) == 1:
        assert back.collect() == want.collect()  # in the same order
    else:
        assert sorted(back.collect()) == sorted(want.collect())
    run = RunFolder(spark, scratch, "run")
    assert run.is_published() and run.results() == RESULTS[name]


@pytest.mark.parametrize("kind, part", [("transaction", "tx"), ("block", "block"), ("contract", "contract"), ("scam", "scam")])
def test_rejected_lines_are_written_to_a_quarantine_table(spark, data_dir, scratch, kind, part):
    folder, name = f"{data_dir}/sf0.001", f"{kind}_line_quarantine"
    want = sorted(getattr(jobs, name)(spark, folder).collect())
    assert sorted(getattr(publishing, name)(spark, folder, scratch).collect()) == want
    (run,) = Path(f"{scratch}/{part}_quarantine").iterdir()
    assert sorted(spark.read.parquet(str(run)).collect()) == want
    getattr(publishing, name)(spark, folder, scratch)
    assert len(list(run.parent.iterdir())) == 2  # a later run leaves the table of this one alone
