"""Monthly transaction reports.

Every report groups on the integer UTC month key of the block time and formats
the month label only on the aggregated rows. ``transactions`` is a frame of
valid transactions with at least ``to_address``, ``value`` and ``ts``, such as
``clean_transactions`` or ``valid_transactions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import in_epoch_range, month_key, month_label, parse_long
from ledgerscope.operators.aggregate import exact_mean, wide_mean
from ledgerscope.operators.ranking import order_bounded
from ledgerscope.operators.rows import first_n
from ledgerscope.sources.ledger import BLOCK_WIDTH, valid_transactions
from ledgerscope.sources.ledger_sql import integer_text_sql, utc_month_sql, with_tables

_M = "_month"


def _by_month(transactions: DataFrame, *extra_keys: str):
    return transactions.groupBy(month_key(F.col("ts")).alias(_M), *extra_keys)


def _labelled(agg: DataFrame, fmt: str, *columns) -> DataFrame:
    return order_bounded(agg, _M).select(month_label(F.col(_M), fmt).alias("month"), *columns)


def monthly_transaction_count(transactions: DataFrame, fmt: str = "long") -> DataFrame:
    """Valid transactions per UTC month; months labelled ``MM yyyy`` by default.

    Months without transactions are absent. Repeated lines count each time.
    """
    agg = _by_month(transactions).agg(F.count(F.lit(1)).alias("n_transactions"))
    return _labelled(agg, fmt, "n_transactions")


def monthly_average_value(transactions: DataFrame, fmt: str = "long") -> DataFrame:
    """Mean value in wei per UTC month: the exact sum, rounded to double once, over the count."""
    agg = _by_month(transactions).agg(wide_mean("value").alias("avg_value"))
    return _labelled(agg, fmt, "avg_value")


def monthly_transaction_summary(transactions: DataFrame) -> DataFrame:
    """Per UTC month (yyyy-MM): count, zero-value count, exact total and mean, in one aggregate."""
    agg = _by_month(transactions).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if(F.col("value") == 0).alias("n_zero_value"),
        F.sum("value").alias("total_value"),
    )
    return _labelled(
        agg,
        "iso",
        "n_transactions",
        "n_zero_value",
        "total_value",
        exact_mean(F.col("total_value"), F.col("n_transactions")).alias("avg_value"),
    )


def value_band(value) -> F.Column:
    """Order of magnitude of a wei value: ``zero``, ``negative`` or ``e<digits - 1>``."""
    return (
        F.when(value == 0, F.lit("zero"))
        .when(value < 0, F.lit("negative"))
        .otherwise(F.concat(F.lit("e"), (F.length(value.cast("string")) - 1).cast("string")))
    )


def monthly_value_bands(transactions: DataFrame) -> DataFrame:
    """Per UTC month and order of magnitude of value: transactions and exact wei."""
    agg = _by_month(transactions, value_band(F.col("value")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("value").alias("total_value"),
    )
    return order_bounded(agg, _M, "band").select(
        month_label(F.col(_M), "iso").alias("month"), "band", "n_transactions", "total_value"
    )


def monthly_unique_transaction_count(transactions: DataFrame) -> DataFrame:
    """Per UTC month: valid lines, distinct transaction hashes, and the re-exported surplus.

    Needs the ``hash`` column of ``valid_transactions``.
    """
    agg = _by_month(transactions).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("hash").alias("n_hashes"),
    )
    return _labelled(agg, "iso", "n_lines", "n_hashes", (F.col("n_lines") - F.col("n_hashes")).alias("n_repeated"))


def late_transaction_arrivals(transactions: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per UTC month: lines that landed more than a day after their block time, and the longest delay.

    Needs the ``ingested_at`` column of ``valid_transactions``.
    """
    delay = F.unix_seconds(F.col("ingested_at")) - F.col("ts")
    agg = _by_month(transactions).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if(delay > late_after_seconds).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )
    return _labelled(agg, "iso", "n_transactions", "n_late", "max_delay_seconds")


def transaction_month_labels(transactions: DataFrame) -> DataFrame:
    """Each valid transaction with its UTC month in the three label forms."""
    key = month_key(F.col("ts"))
    return transactions.select(
        "src_file",
        "line_no",
        "ts",
        month_label(key, "iso").alias("month_iso"),
        month_label(key, "long").alias("month_long"),
        month_label(key, "short").alias("month_short"),
    )


def sampled_monthly_transaction_count(tx_lines: DataFrame, p: float = 0.01, seed: int | None = None) -> DataFrame:
    """Estimate monthly valid transaction counts from a Bernoulli sample of lines.

    Each landing row is kept independently with probability ``p`` before any
    parsing, so the parse cost shrinks with the sample. ``est_count`` is the
    sampled count divided by ``p``.
    """
    if not 0 < p <= 1:
        raise ValueError("p must lie in (0, 1]")
    sampled = tx_lines if p == 1 else tx_lines.sample(withReplacement=False, fraction=p, seed=seed)
    agg = _by_month(valid_transactions(sampled)).agg(F.count(F.lit(1)).alias("n_sampled"))
    return _labelled(agg, "iso", "n_sampled", (F.col("n_sampled") / F.lit(float(p))).alias("est_count"))


def monthly_gas_report(transactions: DataFrame, contracts: DataFrame, parsed_blocks: DataFrame) -> DataFrame:
    """Per UTC month, the mean gas price, the mean gas allowed to contract calls, and how full blocks were.

    Each input is reduced on its own before they meet by month. Sums are exact,
    and a month that only one input has appears too.
    """
    exact = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).cast("decimal(38,0)")
    calls = transactions.select("to_address", "ts", parse_long(F.col("gas_field")).alias("gas"), parse_long(F.col("gas_price_field")).alias("price"))
    calls = (
        calls.where("gas is not null and price is not null")
        .groupBy(F.col("to_address").alias("address"), month_key(F.col("ts")).alias(_M))
        .agg(F.count("*").alias("n"), exact("price").alias("price"), exact("gas").alias("gas"))
        .join(contracts.select("address", F.lit(True).alias("listed")).distinct(), "address", "left")
        .groupBy(_M)
        .agg(
            F.sum("n").alias("n_transactions"), F.sum("price").alias("price"),
            F.sum(F.when(F.col("listed"), F.col("n"))).alias("n_contract_transactions"), F.sum(F.when(F.col("listed"), F.col("gas"))).alias("gas"),
        )
    )
    numbers = [parse_long(F.col(f"{name}_field")).alias(name) for name in ("gas_limit", "gas_used", "timestamp")]
    blocks = parsed_blocks.where(F.col("n_fields") == BLOCK_WIDTH).select(*numbers)
    blocks = (
        blocks.where(F.col("gas_limit").isNotNull() & F.col("gas_used").isNotNull() & in_epoch_range(F.col("timestamp")))
        .groupBy(month_key(F.col("timestamp")).alias(_M))
        .agg(F.count("*").alias("n_blocks"), exact("gas_used").alias("used"), exact("gas_limit").alias("limit"))
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return _labelled(
        calls.join(blocks, _M, "full"), "iso",
        count("n_transactions"), ratio("price", "n_transactions").alias("mean_gas_price"),
        count("n_contract_transactions"), ratio("gas", "n_contract_transactions").alias("mean_contract_gas"),
        count("n_blocks"), ratio("used", "limit").alias("block_fullness"),
    )


def first_monthly_counts(transactions: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` UTC months that have valid transactions, with their counts."""
    counts = _by_month(transactions).agg(F.count("*").alias("n_transactions"))
    return first_n(counts, [_M], n).select(month_label(F.col(_M), "iso").alias("month"), "n_transactions")


def monthly_total_revisions(transactions: DataFrame) -> DataFrame:
    """What the count and total of each month were at the end of every later month in which lines for it landed.

    ``transactions`` carries ``ingested_at``. Rows are reduced to one per month
    and month of landing before the running sums, which show when a month is
    final: ``share_known`` is the part of its transactions that had landed.
    """
    landed = _by_month(transactions, month_key(F.unix_seconds("ingested_at")).alias("_known")).agg(
        F.count("*").alias("n_new"), F.sum("value").alias("new_value")
    )
    month = Window.partitionBy(_M)
    so_far = month.orderBy("_known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return landed.select(
        month_label(F.col(_M), "iso").alias("month"), month_label(F.col("_known"), "iso").alias("known_by"), "n_new",
        F.sum("n_new").over(so_far).alias("n_transactions"), F.sum("new_value").over(so_far).cast("decimal(38,0)").alias("total_value"),
        (F.sum("n_new").over(so_far) / F.sum("n_new").over(month)).alias("share_known"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_LONG = utc_month_sql("ts", "%m %Y")

MONTHLY_TRANSACTION_COUNT_SQL = with_tables("transactions") + (
    f"SELECT {_LONG} AS month, count(*) AS n_transactions FROM transactions GROUP BY 1"
)

MONTHLY_AVERAGE_VALUE_SQL = with_tables("transactions") + (
    f"SELECT {_LONG} AS month, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value "
    "FROM transactions GROUP BY 1"
)

MONTHLY_TRANSACTION_SUMMARY_SQL = with_tables("transactions") + (
    "SELECT month, count(*) AS n_transactions, count(*) FILTER (WHERE value = 0) AS n_zero_value, "
    "CAST(sum(value) AS DECIMAL(38,0)) AS total_value, "
    "CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value FROM transactions GROUP BY month"
)

MONTHLY_VALUE_BANDS_SQL = with_tables("transactions") + (
    "SELECT month, CASE WHEN value = 0 THEN 'zero' WHEN value < 0 THEN 'negative' "
    "ELSE 'e' || CAST(length(CAST(value AS VARCHAR)) - 1 AS VARCHAR) END AS band, "
    "count(*) AS n_transactions, CAST(sum(value) AS DECIMAL(38,0)) AS total_value FROM transactions GROUP BY 1, 2"
)

MONTHLY_UNIQUE_TRANSACTION_COUNT_SQL = with_tables("transactions") + (
    "SELECT month, count(*) AS n_lines, count(DISTINCT hash) AS n_hashes, "
    "count(*) - count(DISTINCT hash) AS n_repeated FROM transactions GROUP BY month"
)

LATE_TRANSACTION_ARRIVALS_SQL = with_tables("transactions") + (
    "SELECT month, count(*) AS n_transactions, "
    "count(*) FILTER (WHERE CAST(floor(epoch(ingested_at)) AS BIGINT) - ts > 86400) AS n_late, "
    "max(CAST(floor(epoch(ingested_at)) AS BIGINT) - ts) AS max_delay_seconds FROM transactions GROUP BY month"
)

TRANSACTION_MONTH_LABELS_SQL = with_tables("transactions") + (
    f"SELECT src_file, line_no, ts, month AS month_iso, {_LONG} AS month_long, "
    f"{utc_month_sql('ts', '%m %y')} AS month_short FROM transactions"
)

MONTHLY_GAS_REPORT_SQL = (
    with_tables("transactions", "contracts", "blocks")
    + f""", calls AS (
  SELECT month, to_address IN (SELECT address FROM contracts) AS listed,
         TRY_CAST({integer_text_sql('gas_field')} AS BIGINT) AS gas, TRY_CAST({integer_text_sql('gas_price_field')} AS BIGINT) AS price
  FROM transactions
), c AS (
  SELECT month, count(*) AS n, sum(price) / count(*) AS price, count(*) FILTER (WHERE listed) AS listed,
         sum(gas) FILTER (WHERE listed) / nullif(count(*) FILTER (WHERE listed), 0) AS gas
  FROM calls WHERE gas IS NOT NULL AND price IS NOT NULL GROUP BY month
), timed AS (
  SELECT TRY_CAST({integer_text_sql('f[15]')} AS BIGINT) AS gas_limit, TRY_CAST({integer_text_sql('f[16]')} AS BIGINT) AS gas_used,
         TRY_CAST({integer_text_sql('f[17]')} AS BIGINT) AS ts FROM blocks
), b AS (
  SELECT {utc_month_sql('ts')} AS month, count(*) AS n, sum(gas_used) / nullif(sum(gas_limit), 0) AS fullness FROM timed
  WHERE gas_limit IS NOT NULL AND gas_used IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799 GROUP BY 1
)
SELECT coalesce(c.month, b.month), coalesce(c.n, 0), c.price, coalesce(c.listed, 0), c.gas, coalesce(b.n, 0), b.fullness
FROM c FULL JOIN b ON c.month = b.month"""
)

FIRST_MONTHLY_COUNTS_SQL = with_tables("transactions") + "SELECT month, count(*) FROM transactions GROUP BY month ORDER BY month LIMIT 12"

MONTHLY_TOTAL_REVISIONS_SQL = with_tables("transactions") + """, landed AS (
  SELECT DISTINCT month, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS known_by FROM transactions
)
SELECT l.month, l.known_by, count(*) FILTER (WHERE strftime(t.ingested_at AT TIME ZONE 'UTC', '%Y-%m') = l.known_by),
       count(*) FILTER (WHERE strftime(t.ingested_at AT TIME ZONE 'UTC', '%Y-%m') <= l.known_by),
       CAST(sum(value) FILTER (WHERE strftime(t.ingested_at AT TIME ZONE 'UTC', '%Y-%m') <= l.known_by) AS DECIMAL(38,0)),
       count(*) FILTER (WHERE strftime(t.ingested_at AT TIME ZONE 'UTC', '%Y-%m') <= l.known_by) / count(*)
FROM landed l JOIN transactions t ON t.month = l.month GROUP BY l.month, l.known_by"""
