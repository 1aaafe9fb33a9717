"""Transfers between addresses, with every transaction counted once.

About one in a hundred transactions is exported again in a later file. These
reports first keep one line per transaction hash, the one that landed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import month_key, month_label
from ledgerscope.sources import ledger as L
from ledgerscope.sources.ledger_sql import with_tables


def first_exports(tx_lines: DataFrame) -> DataFrame:
    """Per transaction hash, the valid line that landed first, by (ingested_at, src_file, line_no)."""
    line = F.struct("ingested_at", "src_file", "line_no", "from_address", "to_address", "value", "ts")
    return L.valid_transactions(tx_lines).groupBy("hash").agg(F.min(line).alias("first"))


def unique_ledger(firsts: DataFrame) -> DataFrame:
    """One typed row per transaction hash, from ``first_exports``."""
    return firsts.select("hash", "first.*").select(
        "hash", "from_address", "to_address", "value", "ts", month_label(month_key(F.col("ts")), "iso").alias("month"),
        F.col("ingested_at").alias("first_ingested_at"),
    )


def monthly_account_ledger(tx_lines: DataFrame) -> DataFrame:
    """Per address and month, the transactions and wei received and sent, and the balance so far.

    Every transaction is two entries, one for each side. Entries are reduced to
    one row per address and month before the running sum, so a busy address has
    as many rows as it has months. Entries without an address are left out.
    """
    ledger = unique_ledger(first_exports(tx_lines)).select("from_address", "to_address", "value", "month")
    zero, one = F.lit(0).cast("decimal(38,0)"), F.lit(1)
    entry = lambda address, received: F.struct(
        F.col(address).alias("address"),
        (one if received else F.lit(0)).alias("n_received"), (F.lit(0) if received else one).alias("n_sent"),
        (F.col("value") if received else zero).alias("received"), (zero if received else F.col("value")).alias("sent"),
    )
    entries = ledger.select("month", F.inline(F.array(entry("to_address", True), entry("from_address", False))))
    total = lambda name: F.sum(name).cast("decimal(38,0)").alias(name)
    monthly = (
        entries.where("address != ''").groupBy("address", "month")
        .agg(F.sum("n_received").alias("n_received"), F.sum("n_sent").alias("n_sent"), total("received"), total("sent"))
    )
    so_far = Window.partitionBy("address").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("balance", F.sum(F.col("received") - F.col("sent")).over(so_far).cast("decimal(38,0)"))


def round_trip_transfers(tx_lines: DataFrame) -> DataFrame:
    """Pairs of different addresses that sent wei to each other, with both directions side by side.

    Both directions of a pair share one key, the two addresses in order, so one
    grouped pass finds them. ``match_ratio`` is the smaller total divided by the
    larger; near 1, the money came back.
    """
    ledger = unique_ledger(first_exports(tx_lines)).where("value > 0 and from_address != '' and to_address != '' and from_address != to_address")
    onward = F.col("from_address") < F.col("to_address")
    value = lambda towards: F.sum(F.when(towards, F.col("value"))).cast("decimal(38,0)")
    pairs = ledger.groupBy(
        F.least("from_address", "to_address").alias("address_a"), F.greatest("from_address", "to_address").alias("address_b")
    ).agg(
        F.count_if(onward).alias("n_a_to_b"), value(onward).alias("value_a_to_b"),
        F.count_if(~onward).alias("n_b_to_a"), value(~onward).alias("value_b_to_a"),
    )
    less, more = F.least("value_a_to_b", "value_b_to_a"), F.greatest("value_a_to_b", "value_b_to_a")
    return pairs.where("n_a_to_b > 0 and n_b_to_a > 0").withColumn("match_ratio", less.cast("double") / more.cast("double"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_LEDGER = with_tables("transactions") + """, ledger AS (
  SELECT hash, from_address, to_address, value, ts, month, CAST(ingested_at AS TIMESTAMP) AS first_ingested_at FROM transactions
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY ingested_at, src_file, line_no) = 1
)"""

UNIQUE_LEDGER_SQL = _LEDGER + " SELECT * FROM ledger"

MONTHLY_ACCOUNT_LEDGER_SQL = (
    _LEDGER
    + """, entries AS (
  SELECT to_address AS address, month, 1 AS i, 0 AS o, value AS received, 0 AS sent FROM ledger
  UNION ALL SELECT from_address, month, 0, 1, 0, value FROM ledger
), monthly AS (
  SELECT address, month, sum(i) AS n_received, sum(o) AS n_sent, sum(received) AS received, sum(sent) AS sent
  FROM entries WHERE address <> '' GROUP BY ALL
)
SELECT *, CAST(sum(received - sent) OVER (PARTITION BY address ORDER BY month) AS DECIMAL(38,0)) FROM monthly"""
)

ROUND_TRIP_TRANSFERS_SQL = (
    _LEDGER
    + """, sums AS (
  SELECT from_address AS a, to_address AS b, count(*) AS n, CAST(sum(value) AS DECIMAL(38,0)) AS v FROM ledger
  WHERE value > 0 AND from_address <> '' AND to_address <> '' AND from_address <> to_address GROUP BY ALL
)
SELECT x.a, x.b, x.n, x.v, y.n, y.v, CAST(CAST(least(x.v, y.v) AS VARCHAR) AS DOUBLE) / CAST(CAST(greatest(x.v, y.v) AS VARCHAR) AS DOUBLE)
FROM sums x JOIN sums y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b"""
)
