"""All ledger reports kept current while export lines of the four inputs keep landing.

Each batch takes in the lines that landed since the last one. It is reduced to a
row per key of each input and appended to a table of plain Parquet folders:
payments per recipient and month, listings per contract, listings per scam
address, sizes per miner and characters per hash field. The reports are computed
from these folders, so a contract or scam that is listed late also counts for the
transactions of earlier batches, and no line is read twice.

``batches`` holds the end of every finished batch and is written last. Rows of a
batch that stopped before that are not read; where the batch is repeated, its
rows equal the ones that are there already and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions import month_key, month_label
from ledgerscope.plans.blocks import block_hash_field_overhead, miner_totals
from ledgerscope.plans.contracts import listing_counts
from ledgerscope.plans.scams import REPORTED_CATEGORIES
from ledgerscope.sinks import storage
from ledgerscope.sources import BLOCK_LINES, CONTRACT_LINES, SCAM_LINES, TX_LINES
from ledgerscope.sources import ledger as L
from ledgerscope.sources.ledger_sql import with_tables

_WEI = "decimal(38,0)"


def _payments(tx_lines: DataFrame) -> DataFrame:
    """Per recipient and month: valid transactions and their wei, and the same for those valid for scam reports."""
    for_scams = F.col("scam_reason").isNull()
    return L.valid_transactions(tx_lines).groupBy(F.col("to_address").alias("address"), month_key(F.col("ts")).alias("month")).agg(
        F.count("*").alias("n"), F.sum("value").alias("total"),
        F.count_if(for_scams).alias("n_for_scams"), F.sum(F.when(for_scams, F.col("value"))).alias("total_for_scams"),
    )


def _reduced(lines: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What a batch adds to each folder of the table."""
    return {
        "payments": _payments(lines[TX_LINES]),
        "contracts": listing_counts(L.clean_contracts(lines[CONTRACT_LINES])),
        "scams": listing_counts(L.clean_scams(lines[SCAM_LINES]), "address", "scam_id", "category"),
        "miners": miner_totals(L.clean_sized_blocks(lines[BLOCK_LINES])),
        "hash_fields": block_hash_field_overhead(L.clean_blocks(lines[BLOCK_LINES])),
    }


def _finished(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "until timestamp"
    folder = f"{table_path}/batches"
    return spark.read.schema(schema).parquet(folder) if storage.exists(spark, folder) else spark.createDataFrame([], schema)


def apply_batch(spark: SparkSession, inputs: dict[str, DataFrame], table_path: str, until: dt.datetime) -> None:
    """Take in all lines that landed after the last batch and not after ``until``.

    Lines have to land in order of ``ingested_at``: what lands later has a later
    time than ``until``. A batch that was applied before adds nothing.
    """
    since = _finished(spark, table_path).agg(F.max("until")).first()[0]
    if since is not None and since >= until:
        return
    landed = F.col("ingested_at") <= F.lit(until)
    if since is not None:
        landed &= F.col("ingested_at") > F.lit(since)
    for name, rows in _reduced({name: lines.where(landed) for name, lines in inputs.items()}).items():
        rows.withColumn("until", F.lit(until)).write.mode("append").parquet(f"{table_path}/{name}")
    spark.createDataFrame([(until,)], "until timestamp").write.mode("append").parquet(f"{table_path}/batches")


def _long(rows: DataFrame, reports: list[tuple[Column, Column]], total: str, n: str, where: Column | None = None) -> DataFrame:
    """Each row once per report that it counts for, as (report, key, total, n_rows). A null report is none."""
    entries = F.array(*(F.struct(report.alias("report"), key.cast("string").alias("key")) for report, key in reports))
    kept = rows if where is None else rows.where(where)
    return kept.select(F.inline(entries), F.col(total).cast(_WEI).alias("total"), F.col(n).cast("long").alias("n_rows")).where(
        "report IS NOT NULL"
    )


def current_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """Every report over all finished batches: (report, key, total, n_rows).

    ``total`` is the sum of the report's measure and ``n_rows`` the rows summed:
    wei per ``month``, ``contract``, ``scam``, ``category`` and per month for each
    reported category; bytes per ``miner``; characters per ``hash_field``.
    """
    finished = _finished(spark, table_path).distinct()
    read = lambda name: spark.read.parquet(f"{table_path}/{name}").distinct().join(F.broadcast(finished), "until", "left_semi")
    payments = read("payments").groupBy("address", "month").agg(
        *(F.sum(c).cast("long" if c.startswith("n") else _WEI).alias(c) for c in ("n", "total", "n_for_scams", "total_for_scams"))
    )
    contracts = read("contracts").groupBy("address").agg(F.sum("n_listings").alias("n_listings"))
    scams = read("scams").groupBy("address", "scam_id", "category").agg(F.sum("n_listings").alias("n_listings"))

    def times_listed(total: str, n: str, listed: DataFrame) -> DataFrame:
        pairs = payments.join(listed, "address").where(F.col(n) > 0)
        return pairs.withColumn("pair_total", F.col(total) * F.col("n_listings")).withColumn("n_pairs", F.col(n) * F.col("n_listings"))

    month = month_label(F.col("month"), "iso")
    followed = F.when(F.col("category").isin(*REPORTED_CATEGORIES.values()), F.col("category"))
    of_scams = [(F.lit("scam"), F.col("scam_id")), (F.lit("category"), F.col("category")), (followed, month)]
    rows = (
        _long(payments, [(F.lit("month"), month)], "total", "n")
        .unionByName(_long(times_listed("total", "n", contracts), [(F.lit("contract"), F.col("address"))], "pair_total", "n_pairs"))
        .unionByName(_long(times_listed("total_for_scams", "n_for_scams", scams), of_scams, "pair_total", "n_pairs"))
        .unionByName(_long(read("miners"), [(F.lit("miner"), F.col("miner"))], "total_size", "n_blocks"))
        .unionByName(_long(read("hash_fields"), [(F.lit("hash_field"), F.col("field"))], "total_chars", "n_rows"))
    )
    return rows.groupBy("report", "key").agg(F.sum("total").cast(_WEI).alias("total"), F.sum("n_rows").alias("n_rows"))


def catch_up(spark: SparkSession, inputs: dict[str, DataFrame], table_path: str, n_batches: int = 2) -> DataFrame:
    """Apply everything that has landed, in ``n_batches`` equal stretches of time; return the reports."""
    landed = None
    for lines in inputs.values():
        landed = lines.select("ingested_at") if landed is None else landed.unionByName(lines.select("ingested_at"))
    first, last = landed.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    first, last = (first, last) if last else (dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1))
    for i in range(1, n_batches + 1):
        apply_batch(spark, inputs, table_path, last - (last - first) * (n_batches - i) / n_batches)
    return current_reports(spark, table_path)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ALL_REPORTS_SQL = with_tables("transactions", "contract_pairs", "scam_pairs", "blocks", "sized_blocks") + """, entries AS (
  SELECT 'month' AS report, month AS key, value AS total FROM transactions
  UNION ALL SELECT 'contract', address, value FROM contract_pairs
  UNION ALL SELECT 'scam', CAST(scam_id AS VARCHAR), value FROM scam_pairs
  UNION ALL SELECT 'category', category, value FROM scam_pairs
  UNION ALL SELECT category, month, value FROM scam_pairs WHERE category IN ('Scamming', 'Phishing', 'Fake ICO')
  UNION ALL SELECT 'miner', miner, size FROM sized_blocks
""" + "".join(f"  UNION ALL SELECT 'hash_field', '{name}', length({name}) - 2 FROM blocks\n" for name in L.HASH_FIELDS) + (
    ") SELECT report, key, CAST(sum(total) AS DECIMAL(38,0)), count(*) FROM entries GROUP BY report, key"
)
