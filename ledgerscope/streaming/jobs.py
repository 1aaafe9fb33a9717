"""Structured Streaming versions of the reports, for lines that keep arriving.

Landing files are read as a file stream, oldest first, a bounded number of
files per micro-batch. Lines are validated exactly as in the batch jobs. The
running totals live in Spark's checkpointed state store, keyed by the report
key (month, miner, address, category and month); there is no watermark, so a
line that lands late still updates its month and nothing is dropped.

Results are plain Parquet: each micro-batch appends, in ``update`` mode, the
full current value of every key it touched, and a read keeps each key's row
from the latest micro-batch. Replaying a micro-batch after a stop appends the
same values again, so restarts neither lose nor double-count a line; the source
offsets and state live in the checkpoint.
The quarantine stream appends to Spark's file sink, which commits each
micro-batch exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.functions import month_key, month_label
from ledgerscope.operators.joins import broadcast_if_bounded
from ledgerscope.operators.ranking import order_bounded
from ledgerscope.plans.contracts import listing_counts
from ledgerscope.plans.transfers import first_exports, unique_ledger
from ledgerscope.sinks import storage
from ledgerscope.sources import LINE_SCHEMA, Ledger, landing_path
from ledgerscope.sources import ledger as L


def read_line_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int = 16) -> DataFrame:
    """Landing lines of table ``name`` under ``root`` as a stream, oldest files first.

    A landing table stored as a folder of files is streamed file by file; one
    stored as a single file is picked out of ``root`` by name.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    path = landing_path(root, name)
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


#: Layout version of stream state and results; a new version starts from fresh folders.
STATE_VERSION = 3


def stream_folder(spark: SparkSession, job: str, root: str) -> str:
    """A fresh shared folder for one streaming job over one landing root (checkpoint and result).

    Files under a root can be replaced, so old state is never picked up by
    itself. To continue a stream, pass the folder of its earlier run.
    """
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    return storage.shared_folder(spark, f"ledgerscope/streams/v{STATE_VERSION}/{job}-{digest}/{storage.new_run_id()}")


_BATCH = "_batch"


def run_keyed_stream(updates: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Run an aggregating stream until all available input is consumed; return the current row of every key."""
    result = f"{folder}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(_BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(result)

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = updates.sparkSession
    if not storage.exists(spark, result):  # nothing has landed yet
        return spark.createDataFrame([], updates.schema)
    rows = spark.read.schema(T.StructType([*updates.schema, T.StructField(_BATCH, T.LongType())])).parquet(result)
    values = [c for c in updates.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), _BATCH).alias("_row")).select(*keys, "_row.*")


# --------------------------------------------------------------------------- monthly


def monthly_updates(tx_stream: DataFrame) -> DataFrame:
    """Running count and exact total of valid transactions per UTC month key."""
    tx = L.valid_transactions(tx_stream)
    return tx.groupBy(month_key(F.col("ts")).alias("month_key")).agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("value").alias("total_value")
    )


def stream_monthly_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Consume all landed transaction lines; return month, count and exact total."""
    folder = folder or stream_folder(spark, "monthly_totals", root)
    current = run_keyed_stream(monthly_updates(read_line_stream(spark, root, "tx_lines")), ["month_key"], folder)
    return order_bounded(current, "month_key").select(
        month_label(F.col("month_key"), "iso").alias("month"), "n_transactions", "total_value"
    )


def stream_monthly_transaction_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The monthly count of valid transactions, kept current as lines arrive."""
    folder = folder or stream_folder(spark, "monthly_count", root)
    return stream_monthly_totals(spark, root, folder).select("month", "n_transactions")


def stream_monthly_average_value(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Monthly count, exact total and mean value, kept current as lines arrive."""
    folder = folder or stream_folder(spark, "monthly_average", root)
    totals = stream_monthly_totals(spark, root, folder)
    return totals.select(
        "month",
        "n_transactions",
        "total_value",
        (F.col("total_value").cast("double") / F.col("n_transactions")).alias("avg_value"),
    )


# --------------------------------------------------------------------------- miners


def stream_top_miners(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every miner's total valid block size and block count, kept current as block lines arrive."""
    folder = folder or stream_folder(spark, "miners", root)
    blocks = L.parse_blocks(read_line_stream(spark, root, "block_lines")).where(F.col("reason").isNull())
    updates = blocks.groupBy("miner").agg(F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("n_blocks"))
    return run_keyed_stream(updates, ["miner"], folder)


# --------------------------------------------------------------------------- contracts and scams


def stream_top_contracts_by_value(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every contract address's total received wei over all pairs, kept current as lines arrive.

    Contract lines are a fixed table, reduced to a listing count per address;
    each arriving transaction adds its value times that count.
    """
    folder = folder or stream_folder(spark, "contracts", root)
    contracts = L.clean_contracts(Ledger(spark, root).contract_lines)
    listed, _ = broadcast_if_bounded(listing_counts(contracts).checkpoint())
    tx = L.valid_transactions(read_line_stream(spark, root, "tx_lines"))
    pairs = tx.join(listed, tx.to_address == listed.address)
    updates = pairs.groupBy("address").agg(
        F.sum(F.col("value") * F.col("n_listings")).cast("decimal(38,0)").alias("total_value"),
        F.sum("n_listings").alias("n_pairs"),
    )
    return run_keyed_stream(updates, ["address"], folder)


def stream_scam_value_by_category(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Wei and pairs per scam category (as written) and UTC month, kept current as lines arrive."""
    folder = folder or stream_folder(spark, "scam_categories", root)
    scams = L.clean_scams(Ledger(spark, root).scam_lines)
    listed, _ = broadcast_if_bounded(listing_counts(scams, "address", "category").checkpoint())
    tx = L.valid_scam_transactions(read_line_stream(spark, root, "tx_lines"))
    pairs = tx.join(listed, tx.to_address == listed.address)
    updates = pairs.groupBy("category", month_key(F.col("ts")).alias("month_key")).agg(
        F.sum("n_listings").alias("n_pairs"),
        F.sum(F.col("value") * F.col("n_listings")).cast("decimal(38,0)").alias("total_value"),
    )
    current = run_keyed_stream(updates, ["category", "month_key"], folder)
    return current.orderBy("category", "month_key").select(
        "category", month_label(F.col("month_key"), "iso").alias("month"), "n_pairs", "total_value"
    )


# --------------------------------------------------------------------------- unique transactions


def stream_unique_ledger(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """A ledger with one row per transaction hash, kept current as lines arrive.

    Transactions are exported again in later files. The state store keeps the
    line of each hash that landed first, by (ingested_at, src_file, line_no).
    That is a minimum, so neither the order of reading nor a late copy changes
    the result, and no copy ever adds a row.
    """
    folder = folder or stream_folder(spark, "unique_ledger", root)
    firsts = first_exports(read_line_stream(spark, root, "tx_lines"))
    return unique_ledger(run_keyed_stream(firsts, ["hash"], folder))


# --------------------------------------------------------------------------- quarantine and alerts


def run_append_stream(rows: DataFrame, folder: str) -> DataFrame:
    """Append the rows of a stream to a table until all available input is consumed; return the table."""
    query = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{folder}/table")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/table")


def stream_transaction_quarantine(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Append rejected transaction lines, with their reason, to a quarantine table as they arrive."""
    folder = folder or stream_folder(spark, "tx_quarantine", root)
    rejected = L.parse_transactions(read_line_stream(spark, root, "tx_lines")).where(F.col("reason").isNotNull())
    return run_append_stream(rejected.select(*L.QUARANTINE_COLUMNS), folder)


def stream_scam_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One alert per payment to a reported scam address, whichever of the two lands first.

    Transactions and scam reports are joined as two streams. A report can land
    years after the payment, so the state keeps both sides without a time limit;
    only the columns of an alert are kept. Every new match is appended once, also
    after a restart. Lines that are exported again match again, so a read keeps
    the earliest time at which each alert was known.
    """
    folder = folder or stream_folder(spark, "scam_alerts", root)
    paid = L.valid_scam_transactions(read_line_stream(spark, root, "tx_lines")).where("to_address != ''").select(
        "hash", F.col("from_address").alias("sender"), "to_address", "value", "ts", F.col("ingested_at").alias("paid_at")
    )
    reported = L.parse_scams(read_line_stream(spark, root, "scam_lines")).where("reason IS NULL AND address != ''").select(
        "address", "scam_id", F.col("ingested_at").alias("reported_at")
    )
    alert = ["hash", "sender", "address", "value", "ts", "scam_id"]
    matches = paid.join(reported, F.col("to_address") == F.col("address")).select(
        *alert, F.greatest("paid_at", "reported_at").alias("alerted_at")
    )
    return run_append_stream(matches, folder).groupBy(*alert).agg(F.min("alerted_at").alias("alerted_at"))
