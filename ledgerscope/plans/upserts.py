"""Incremental merges of newly landed export files into keyed tables.

A table is kept as two folders of plain Parquet: ``rows`` holds what each file
adds to each key, and ``files`` the names of the files merged so far. A merge
appends the rows of all files that are not merged yet, then their names, so it
costs the size of the new files. The table is the sum of its rows by key.

A run that stops between the two writes leaves rows without names. The next run
appends them again; equal rows of one file and key count once on reading, so
nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions import month_key, month_label
from ledgerscope.operators.ranking import order_bounded
from ledgerscope.sinks import storage
from ledgerscope.sources import ledger as L


def merge_files(lines: DataFrame, table_path: str, key: str, reduce_by_file: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge the files of ``lines`` that the table doesn't have yet; return its rows, one per file and key.

    ``reduce_by_file`` turns landing lines into one row per ``src_file`` and
    ``key``. A file has to be complete when it is offered.
    """
    spark, rows, files = lines.sparkSession, f"{table_path}/rows", f"{table_path}/files"
    if storage.exists(spark, files):
        lines = lines.join(spark.read.schema("src_file string").parquet(files), "src_file", "left_anti")
    reduced = reduce_by_file(lines)
    reduced.write.mode("append").parquet(rows)
    lines.select("src_file").distinct().write.mode("append").parquet(files)
    return spark.read.schema(reduced.schema).parquet(rows).dropDuplicates(["src_file", key])


# --------------------------------------------------------------------------- monthly totals


def _monthly_by_file(lines: DataFrame) -> DataFrame:
    tx = L.valid_transactions(lines)
    agg = tx.groupBy("src_file", month_key(F.col("ts")).alias("_m")).agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("value").alias("total_value")
    )
    return agg.select("src_file", month_label(F.col("_m"), "iso").alias("month"), "n_transactions", "total_value")


def _fold_monthly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month").agg(
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("total_value").cast("decimal(38,0)").alias("total_value"),
    )


def upsert_monthly_totals(spark: SparkSession, tx_lines: DataFrame, table_path: str) -> DataFrame:
    """Merge transaction files into monthly totals keyed by month; return the current table."""
    rows = merge_files(tx_lines, table_path, "month", _monthly_by_file)
    return order_bounded(_fold_monthly(rows), "month")


# --------------------------------------------------------------------------- contract registry

_LATEST = "_latest"


def _registry_by_file(lines: DataFrame) -> DataFrame:
    rows = L.parse_contracts(lines).where(F.col("reason").isNull())
    # Rows equal in (src_file, line_no) are stored copies of one line: count them once.
    rows = rows.dropDuplicates(["src_file", "line_no"])
    latest = F.struct("ingested_at", "src_file", "line_no", "bytecode")
    return rows.groupBy("src_file", "address").agg(
        F.max(latest).alias(_LATEST),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_listings"),
    )


def _fold_registry(rows: DataFrame) -> DataFrame:
    return rows.groupBy("address").agg(
        F.max(_LATEST).alias(_LATEST),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_listings").alias("n_listings"),
    )


def upsert_contract_registry(spark: SparkSession, contract_lines: DataFrame, table_path: str) -> DataFrame:
    """Merge contract files into a registry keyed by address; return the current registry.

    bytecode comes from the latest listing by (ingested_at, src_file, line_no).
    """
    rows = merge_files(contract_lines, table_path, "address", _registry_by_file)
    return _fold_registry(rows).select(
        "address", F.col(f"{_LATEST}.bytecode").alias("bytecode"), "first_seen", "last_seen", "n_listings"
    )
