"""Reports that are written before they are returned.

Each job computes a report of ``ledgerscope.jobs``, writes it, and returns what
it wrote as read back. Report results are JSON in a run folder under
``out_root``, published whole or not at all; a finished run with the same
``run_id`` is read, not computed again. Rejected lines go to a
quarantine table, a new folder for each run. Without ``out_root``, both go below the cluster's shared
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import jobs
from ledgerscope.plans.runs import HASH_FIELD_RESULTS, read_result
from ledgerscope.sinks import storage
from ledgerscope.sinks.json import publish_results

#: The parts of the scam report, each a result of its own.
SCAM_RESULTS = ("top_scams", "fake_ico", "phishing", "scamming")


def _publish(name: str, report: DataFrame, out_root: str | None, run_id: str | None) -> DataFrame:
    """Write a report of bounded size as one JSON result."""
    spark = report.sparkSession
    out_root = out_root or storage.shared_folder(spark, f"ledgerscope/reports/{name}")
    run = publish_results(spark, [(name, report)], out_root, run_id, single_file=True)
    return read_result(spark, run, name, report)


def _publish_parts(
    name: str, report: DataFrame, column: str, results: dict[str, str], out_root: str | None, run_id: str | None
) -> DataFrame:
    """Write the rows of each value of ``column`` as the JSON result that ``results`` names for it."""
    spark = report.sparkSession
    out_root = out_root or storage.shared_folder(spark, f"ledgerscope/reports/{name}")
    report = report.checkpoint()  # every part reads it
    parts = [(result, report.where(F.col(column) == value)) for value, result in results.items()]
    run = publish_results(spark, parts, out_root, run_id, single_file=True)
    return reduce(DataFrame.unionByName, [read_result(spark, run, result, report) for result in results.values()])


def _quarantine(name: str, rejected: DataFrame, out_root: str | None) -> DataFrame:
    """Write rejected lines as a Parquet table in a folder of this run."""
    spark = rejected.sparkSession
    path = f"{out_root or storage.shared_folder(spark, 'ledgerscope/quarantine')}/{name}/{storage.new_run_id()}"
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def monthly_transaction_count(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the valid transactions per UTC month."""
    return _publish("monthly_transaction_count", jobs.monthly_transaction_count(spark, root), out_root, run_id)


def monthly_average_value(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the mean value per UTC month."""
    return _publish("monthly_average_value", jobs.monthly_average_value(spark, root), out_root, run_id)


def top_contracts_by_value(
    spark: SparkSession, root: str, k: int = 10, out_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Publish the ``k`` contracts that received the most value."""
    return _publish("top_contracts_by_value", jobs.top_contracts_by_value(spark, root, k), out_root, run_id)


def top_miners_by_size(
    spark: SparkSession, root: str, k: int = 10, out_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Publish the ``k`` miners with the largest total block size."""
    return _publish("top_miners_by_size", jobs.top_miners_by_size(spark, root, k), out_root, run_id)


def top_scam_categories(
    spark: SparkSession, root: str, k: int = 10, out_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Publish the ``k`` scam categories that received the most value."""
    return _publish("top_scam_categories", jobs.top_scam_categories(spark, root, k), out_root, run_id)


def block_hash_field_overhead(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the space that block hash fields take, one result per field."""
    report = jobs.block_hash_field_overhead(spark, root)
    return _publish_parts("block_hash_field_overhead", report, "field", HASH_FIELD_RESULTS, out_root, run_id)


def scam_report(spark: SparkSession, root: str, k: int = 10, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the top scams and the monthly value of three categories, one result each."""
    results = {name: name for name in SCAM_RESULTS}
    return _publish_parts("scam_report", jobs.scam_report(spark, root, k), "report", results, out_root, run_id)


def transaction_line_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the rejected transaction lines to a quarantine table."""
    return _quarantine("tx_quarantine", jobs.transaction_line_quarantine(spark, root), out_root)


def block_line_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the rejected block lines to a quarantine table."""
    return _quarantine("block_quarantine", jobs.block_line_quarantine(spark, root), out_root)


def contract_line_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the rejected contract lines to a quarantine table."""
    return _quarantine("contract_quarantine", jobs.contract_line_quarantine(spark, root), out_root)


def scam_line_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the rejected scam lines to a quarantine table."""
    return _quarantine("scam_quarantine", jobs.scam_line_quarantine(spark, root), out_root)
