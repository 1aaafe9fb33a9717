"""Jobs that write: the full report run, typed-table loads and JSON export.

``ledger_report_run`` produces the fourteen published report results in one
run. Each input is read and parsed once: transactions are reduced to a rollup
per (recipient, UTC month, validity), blocks to a rollup per (miner, size
validity) with the hash-field sums, and contract and scam lines to listing
counts. The rollups are checkpointed to the cluster's shared checkpoint folder,
which cuts their lineage, so a lost executor costs only a re-read of that small
table, and every result is derived from them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions import month_key, month_label, payload_length
from ledgerscope.operators.joins import broadcast_if_bounded
from ledgerscope.operators.ranking import order_bounded, top_k
from ledgerscope.plans import scams as S
from ledgerscope.plans.contracts import listing_counts
from ledgerscope.sinks import storage
from ledgerscope.sinks.json import RunFolder, publish_results, read_json_result
from ledgerscope.sources import Ledger
from ledgerscope.sources import ledger as L

#: Result names of a report run, in the order they are written.
REPORT_RESULTS = (
    "monthlytrans",
    "avgtrans",
    "top10con",
    "top10miners",
    "sha3uncles",
    "logsbloom",
    "transroot",
    "stateroot",
    "rcproot",
    "lucscam",
    "datescam",
    "datephishing",
    "datefico",
    "lucscamcat",
)

#: Result name of each block hash field.
HASH_FIELD_RESULTS = {
    "sha3_uncles": "sha3uncles",
    "logs_bloom": "logsbloom",
    "transaction_root": "transroot",
    "state_root": "stateroot",
    "receipts_root": "rcproot",
}

_M = "_month"


def transaction_rollup(tx_lines: DataFrame) -> DataFrame:
    """Transactions reduced per (recipient, UTC month key, validity flags): count and exact wei.

    ``is_valid`` marks ``clean_transactions`` rows and ``is_scam_valid`` marks
    ``clean_scam_transactions`` rows; lines valid for neither are dropped.
    """
    parsed = L.parse_transactions(tx_lines)
    is_valid = F.col("reason").isNull()
    is_scam_valid = F.col("scam_reason").isNull()
    return (
        parsed.where(is_valid | is_scam_valid)
        .groupBy(
            F.col("to_address").alias("address"),
            month_key(F.col("ts")).alias(_M),
            is_valid.alias("is_valid"),
            is_scam_valid.alias("is_scam_valid"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    )


def block_rollup(block_lines: DataFrame) -> DataFrame:
    """19-field block lines reduced per (miner, size validity): rows, size and hash-field lengths."""
    blocks = L.parse_blocks(block_lines).where(F.col("n_fields") == L.BLOCK_WIDTH)
    return blocks.groupBy("miner", F.col("size").isNotNull().alias("is_sized")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("size").alias("total_size"),
        *[F.sum(payload_length(F.col(name))).alias(name) for name in L.HASH_FIELDS],
    )


def _monthly(rollup: DataFrame) -> DataFrame:
    return rollup.where("is_valid").groupBy(_M).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def report_results(
    tx: DataFrame, blocks: DataFrame, contract_listings: DataFrame, scam_listings: DataFrame, k: int = 10
) -> list[tuple[str, DataFrame]]:
    """The fourteen report results from the rollups and listing counts, in ``REPORT_RESULTS`` order."""
    monthly = order_bounded(_monthly(tx), _M)
    results = [
        ("monthlytrans", monthly.select(month_label(F.col(_M), "long").alias("month"), F.col("n").alias("n_transactions"))),
        (
            "avgtrans",
            monthly.select(
                month_label(F.col(_M), "long").alias("month"),
                (F.col("total").cast("double") / F.col("n")).alias("avg_value"),
            ),
        ),
    ]
    per_address = tx.where("is_valid").groupBy("address").agg(F.sum("total").alias("total"))
    listed, _ = broadcast_if_bounded(contract_listings)
    contract_totals = per_address.join(listed, "address").select(
        "address", (F.col("total") * F.col("n_listings")).cast("decimal(38,0)").alias("total_value")
    )
    results.append(("top10con", top_k(contract_totals, "total_value", "address", k)))

    sized = blocks.where("is_sized").groupBy("miner").agg(F.sum("total_size").alias("total_size"))
    results.append(("top10miners", top_k(sized, "total_size", "miner", k)))
    all_blocks = blocks.agg(
        *[F.sum(name).cast("bigint").alias(name) for name in L.HASH_FIELDS], F.sum("n").alias("n_rows")
    ).where(F.col("n_rows") > 0)
    for name, result in HASH_FIELD_RESULTS.items():
        results.append((result, all_blocks.select(F.lit(name).alias("field"), F.col(name).alias("total_chars"), "n_rows")))

    scam_side, _ = broadcast_if_bounded(scam_listings)
    scam_tx = tx.where("is_scam_valid").groupBy("address", _M).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    payments = scam_tx.join(scam_side, "address").select(
        "address",
        "scam_id",
        "category",
        _M,
        (F.col("n") * F.col("n_listings")).alias("n_pairs"),
        (F.col("total") * F.col("n_listings")).cast("decimal(38,0)").alias("total_value"),
    ).checkpoint()  # five results read it
    results.append(("lucscam", S.top_scams_by_value(payments, k)))
    results.append(("datescam", S.monthly_scamming_value(payments)))
    results.append(("datephishing", S.monthly_phishing_value(payments)))
    results.append(("datefico", S.monthly_fake_ico_value(payments)))
    results.append(("lucscamcat", S.top_scam_categories(payments, k)))
    return results


def _line_counts(spark: SparkSession, folder: str, names) -> DataFrame:
    """Rows per written JSON result: one JSON line is one row."""
    parts = [
        spark.read.text(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("result"), "n_rows"
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_reports(
    spark: SparkSession, root: str, out_root: str, run_id: str | None = None, k: int = 10
) -> RunFolder:
    """Compute and publish the fourteen report results of one run; returns the run folder.

    Restarting a stopped run with the same ``run_id`` rewrites its staged
    results and publishes the folder once; a published run is left as it is.
    """
    run = RunFolder(spark, out_root, run_id)
    if run.is_published():
        return run
    ledger = Ledger(spark, root)
    reduced = [
        transaction_rollup(ledger.tx_lines),
        block_rollup(ledger.block_lines),
        listing_counts(L.clean_contracts(ledger.contract_lines)),
        listing_counts(L.clean_scams(ledger.scam_lines), "address", "scam_id", "category"),
    ]
    # One read of each input; the four reductions are independent jobs.
    with ThreadPoolExecutor(max_workers=len(reduced)) as pool:
        tx, blocks, contract_listings, scam_listings = pool.map(lambda df: df.checkpoint(eager=True), reduced)
    # Every result is a top-k list, a monthly series or one row: one file each.
    results = report_results(tx, blocks, contract_listings, scam_listings, k)
    return publish_results(spark, results, out_root, run.run_id, single_file=True)


def ledger_report_run(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Run every report into one published run folder and list each result with its row count.

    ``out_root`` defaults to a folder under the cluster's shared checkpoint location.
    """
    out_root = out_root or storage.shared_folder(spark, "ledgerscope/report-runs")
    run = run_reports(spark, root, out_root, run_id)
    return _line_counts(spark, run.path, REPORT_RESULTS)


# --------------------------------------------------------------------------- typed tables

#: Typed table names written by ``load_typed_ledger_tables``.
TYPED_TABLES = (
    "transactions",
    "scam_transactions",
    "blocks",
    "contracts",
    "scams",
    "tx_quarantine",
    "block_quarantine",
    "contract_quarantine",
    "scam_quarantine",
)


def load_typed_ledger_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the typed tables and quarantine tables; list each with its row count.

    Tables are Parquet with their declared column types (values stay
    DECIMAL(38,0)). Each load writes its nine tables into a new folder of
    ``out_root``, named by the time it began, and never touches an earlier
    one. Each table is written straight from the parse of its input; nothing
    is cached, so executor memory does not grow with the input.
    """
    out_root = (out_root or storage.shared_folder(spark, "ledgerscope/typed-tables")).rstrip("/")
    ledger = Ledger(spark, root)
    tx = L.parse_transactions(ledger.tx_lines)
    blocks = L.parse_blocks(ledger.block_lines)
    contracts = L.parse_contracts(ledger.contract_lines)
    scams = L.parse_scams(ledger.scam_lines)
    q = list(L.QUARANTINE_COLUMNS)
    tx_cols = ["src_file", "line_no", "to_address", "value", "gas_field", "ts"]
    block_cols = ["src_file", "line_no", "miner", "size", *L.HASH_FIELDS]
    month = month_label(month_key(F.col("ts")), "iso").alias("month")
    tables = {
        "transactions": tx.where(F.col("reason").isNull()).select(*tx_cols, month),
        "scam_transactions": tx.where(F.col("scam_reason").isNull()).select(*tx_cols, month),
        "tx_quarantine": tx.where(F.col("reason").isNotNull()).select(*q),
        "blocks": blocks.where(F.col("n_fields") == L.BLOCK_WIDTH).select(*block_cols),
        "block_quarantine": blocks.where(F.col("reason").isNotNull()).select(*q),
        "contracts": contracts.where(F.col("reason").isNull()).select("src_file", "line_no", "address", "bytecode"),
        "contract_quarantine": contracts.where(F.col("reason").isNotNull()).select(*q),
        "scams": scams.where(F.col("reason").isNull()).select("src_file", "line_no", "scam_id", "category", "address"),
        "scam_quarantine": scams.where(F.col("reason").isNotNull()).select(*q),
    }
    folder = f"{out_root}/{storage.new_run_id()}"
    for name in TYPED_TABLES:
        tables[name].write.parquet(f"{folder}/{name}")
    parts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in TYPED_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------- export


def export_results_json(
    spark: SparkSession, results: dict[str, DataFrame], out_root: str, run_id: str | None = None
) -> RunFolder:
    """Publish any report results as JSON in one run folder; read them back with ``read_json_result``."""
    return publish_results(spark, results.items(), out_root, run_id)


def read_result(spark: SparkSession, run: RunFolder, name: str, like: DataFrame) -> DataFrame:
    """Read result ``name`` of ``run`` back with the schema of ``like``."""
    return read_json_result(spark, f"{run.path}/{name}", like.schema)
