"""Per-recipient totals and approximate recipient statistics.

Recipients are compared as exact text: case and blanks count, and the empty
address (contract creations) is one recipient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import month_key, month_label
from ledgerscope.operators.ranking import order_bounded, top_k
from ledgerscope.sources.ledger_sql import with_tables


def transaction_count_by_recipient(transactions: DataFrame) -> DataFrame:
    """Valid transactions received per recipient address."""
    return transactions.groupBy("to_address").agg(F.count(F.lit(1)).alias("n_transactions"))


def value_by_recipient(transactions: DataFrame) -> DataFrame:
    """Exact wei and transaction count per recipient address."""
    return transactions.groupBy("to_address").agg(
        F.sum("value").alias("total_value"),
        F.count(F.lit(1)).alias("n_transactions"),
    )


def top_recipients_by_value(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` recipients, contract or not, that received the most wei."""
    return top_k(value_by_recipient(transactions), "total_value", "to_address", k)


def approx_distinct_recipients_by_month(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC month: exact count and a HyperLogLog++ estimate of distinct recipients.

    With ``rsd=0.01`` the standard error is 1%, so estimates stay well within
    5% of the exact distinct count; each partition keeps one small sketch per
    month instead of shuffling addresses.
    """
    agg = transactions.groupBy(month_key(F.col("ts")).alias("_m")).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.approx_count_distinct("to_address", rsd).cast("double").alias("approx_recipients"),
    )
    return order_bounded(agg, "_m").select(
        month_label(F.col("_m"), "iso").alias("month"), "n_transactions", "approx_recipients"
    )


def approx_monthly_value_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC month: count and approximate 50th, 90th and 99th percentiles of value.

    ``percentile_approx`` returns values that occur in the data, with rank error
    at most ``n / accuracy``; values are ranked as doubles.
    """
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = transactions.groupBy(month_key(F.col("ts")).alias("_m")).agg(
        F.count(F.lit(1)).alias("n_transactions"), q.alias("_q")
    )
    return order_bounded(agg, "_m").select(
        month_label(F.col("_m"), "iso").alias("month"),
        "n_transactions",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_recipients(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients of at least ``share`` of all valid transactions, with their exact counts.

    Counts are combined within each task before the shuffle, so the busiest
    recipients cost one row per task.
    """
    counts = transactions.groupBy("to_address").agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= share * total).select("to_address", F.col("n").cast("double").alias("est_count"))


def monthly_sender_retention(transactions: DataFrame) -> DataFrame:
    """Per month of first activity, how many of its senders were still active in each later month.

    Transactions are reduced to one row per sender and active month first.
    """
    active = transactions.where("from_address != ''").select("from_address", month_key(F.col("ts")).alias("month")).distinct()
    joined = active.withColumn("cohort", F.min("month").over(Window.partitionBy("from_address")))
    sizes = joined.groupBy("cohort", "month").agg(F.count("*").alias("n_active"))
    months = lambda key: F.floor(F.col(key) / 100) * 12 + F.col(key) % 100
    first = F.max(F.when(F.col("month") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort"))
    return sizes.withColumn("n_senders", first).select(
        month_label(F.col("cohort"), "iso").alias("cohort"), month_label(F.col("month"), "iso").alias("month"),
        (months("month") - months("cohort")).cast("int").alias("months_later"), "n_senders", "n_active",
        (F.col("n_active") / F.col("n_senders")).alias("retention"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

TRANSACTION_COUNT_BY_RECIPIENT_SQL = with_tables("transactions") + (
    "SELECT to_address, count(*) AS n_transactions FROM transactions GROUP BY to_address"
)

VALUE_BY_RECIPIENT_SQL = with_tables("transactions") + (
    "SELECT to_address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value, count(*) AS n_transactions "
    "FROM transactions GROUP BY to_address"
)

TOP_RECIPIENTS_BY_VALUE_SQL = VALUE_BY_RECIPIENT_SQL + " ORDER BY total_value DESC, to_address ASC NULLS FIRST LIMIT 10"

MONTHLY_SENDER_RETENTION_SQL = (
    with_tables("transactions")
    + """, active AS (SELECT DISTINCT from_address AS a, month FROM transactions WHERE from_address <> ''),
firsts AS (SELECT a, min(month) AS cohort FROM active GROUP BY a), sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT cohort, month, CAST(datediff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER), any_value(n), count(*), count(*) / any_value(n)
FROM active JOIN firsts USING (a) JOIN sizes USING (cohort) GROUP BY cohort, month"""
)
