"""Block reports: miners ranked by block size, the space taken by hash fields, and blocks over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import in_epoch_range, month_key, month_label, parse_long, payload_length
from ledgerscope.operators.aggregate import exact_mean, sum_and_count
from ledgerscope.operators.ranking import order_bounded, rank_desc, top_k
from ledgerscope.operators.rows import unpivot_measures
from ledgerscope.sources.ledger import BLOCK_WIDTH, HASH_FIELDS
from ledgerscope.sources.ledger_sql import integer_text_sql, utc_month_sql, with_tables


def miner_totals(blocks: DataFrame) -> DataFrame:
    """Per miner (exact text): block rows and total size."""
    return blocks.groupBy("miner").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum("size").alias("total_size"),
    )


def top_miners_by_size(sized_blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners whose valid blocks add up to the largest size."""
    return top_k(miner_totals(sized_blocks).select("miner", "total_size"), "total_size", "miner", k)


def miner_block_stats(sized_blocks: DataFrame) -> DataFrame:
    """Per miner: blocks, total size and mean block size."""
    return miner_totals(sized_blocks).select(
        "miner", "n_blocks", "total_size", exact_mean(F.col("total_size"), F.col("n_blocks")).alias("avg_size")
    )


def miner_size_share(sized_blocks: DataFrame) -> DataFrame:
    """Each miner's share of the total size of all valid blocks; null when that total is 0.

    The grand total is a scalar subquery, so no window gathers the miners into
    one task.
    """
    totals = miner_totals(sized_blocks)
    grand = totals.select(F.sum("total_size")).scalar()
    share = F.when(grand != 0, F.col("total_size").cast("double") / grand.cast("double"))
    return totals.select("miner", "total_size", share.alias("share"))


def miners_ranked_by_size(sized_blocks: DataFrame) -> DataFrame:
    """Every miner with its total size and SQL rank (1, 2, 2, 4) by descending size."""
    totals = miner_totals(sized_blocks).select("miner", "total_size")
    return rank_desc(totals, "total_size", "rank")


def _payload_lengths(blocks: DataFrame):
    return [payload_length(F.col(name)).alias(name) for name in HASH_FIELDS]


def block_hash_field_overhead(blocks: DataFrame) -> DataFrame:
    """Per hash field: total characters after the two-character prefix, and the line count.

    One pass computes all five sums and the count; the five-row result is an
    unpivot of that single row. With no 19-field line there are no rows.
    """
    lengths = blocks.select(*_payload_lengths(blocks))
    sums = sum_and_count(lengths, HASH_FIELDS, "n_rows")
    long = unpivot_measures(sums, ["n_rows"], HASH_FIELDS, "field", "total_chars")
    out = long.select("field", F.col("total_chars").cast("bigint").alias("total_chars"), "n_rows")
    return order_bounded(out, "field")


def block_hash_measures_long(blocks: DataFrame) -> DataFrame:
    """One row per block line and hash field with the field's length minus two."""
    wide = blocks.select("src_file", "line_no", *_payload_lengths(blocks))
    return unpivot_measures(wide, ["src_file", "line_no"], HASH_FIELDS, "field", "measure")


def block_hash_payload_lengths(blocks: DataFrame) -> DataFrame:
    """Per block line, the length minus two of each of the five hash fields."""
    return blocks.select(
        "src_file",
        "line_no",
        *[payload_length(F.col(name)).alias(f"{name}_len") for name in HASH_FIELDS],
    )


def block_number_conflicts(parsed_blocks: DataFrame) -> DataFrame:
    """Block numbers held by two or more 19-field lines, and how much the copies disagree.

    ``parsed_blocks`` is the output of ``parse_blocks``. Numbers held once are
    dropped by a cheap count per number first, and long lines are reduced to their
    digests before any shuffle.
    """
    rows = parsed_blocks.where(F.col("n_fields") == BLOCK_WIDTH).select(
        parse_long(F.col("number_field")).alias("number"), F.sha2("line", 256).alias("line"), "hash", "src_file"
    )
    rows = rows.where(F.col("number").isNotNull())
    repeated = rows.groupBy("number").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    copies = rows.join(repeated.select("number"), "number", "left_semi")
    agg = copies.groupBy("number").agg(
        F.count_distinct("line").alias("n_lines"),
        F.count_distinct("hash").alias("n_hashes"),
        F.count_distinct("src_file").alias("n_files"),
    )
    return repeated.join(agg, "number").select("number", "n_rows", "n_lines", "n_hashes", "n_files")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_MINER_TOTALS = "SELECT miner, count(*) AS n_blocks, sum(size) AS total_size FROM sized_blocks GROUP BY miner"

TOP_MINERS_BY_SIZE_SQL = with_tables("sized_blocks") + (
    f"SELECT miner, CAST(total_size AS BIGINT) AS total_size FROM ({_MINER_TOTALS}) "
    "ORDER BY total_size DESC, miner ASC NULLS FIRST LIMIT 10"
)

MINER_BLOCK_STATS_SQL = with_tables("sized_blocks") + (
    f"SELECT miner, n_blocks, CAST(total_size AS BIGINT) AS total_size, CAST(total_size AS DOUBLE) / n_blocks AS avg_size "
    f"FROM ({_MINER_TOTALS})"
)

MINER_SIZE_SHARE_SQL = with_tables("sized_blocks") + (
    f"SELECT miner, CAST(total_size AS BIGINT) AS total_size, "
    "CASE WHEN (SELECT sum(size) FROM sized_blocks) <> 0 "
    "THEN CAST(total_size AS DOUBLE) / CAST((SELECT sum(size) FROM sized_blocks) AS DOUBLE) END AS share "
    f"FROM ({_MINER_TOTALS})"
)

MINERS_RANKED_BY_SIZE_SQL = with_tables("sized_blocks") + (
    f"SELECT miner, CAST(total_size AS BIGINT) AS total_size, "
    f"CAST(rank() OVER (ORDER BY total_size DESC) AS INTEGER) AS rank FROM ({_MINER_TOTALS})"
)

BLOCK_HASH_FIELD_OVERHEAD_SQL = with_tables("blocks") + " UNION ALL ".join(
    f"SELECT '{name}' AS field, CAST(sum(length({name}) - 2) AS BIGINT) AS total_chars, count(*) AS n_rows "
    "FROM blocks HAVING count(*) > 0"
    for name in HASH_FIELDS
)

BLOCK_HASH_MEASURES_LONG_SQL = with_tables("blocks") + " UNION ALL ".join(
    f"SELECT src_file, line_no, '{name}' AS field, CAST(length({name}) - 2 AS INTEGER) AS measure FROM blocks"
    for name in HASH_FIELDS
)

BLOCK_HASH_PAYLOAD_LENGTHS_SQL = with_tables("blocks") + (
    "SELECT src_file, line_no, "
    + ", ".join(f"CAST(length({name}) - 2 AS INTEGER) AS {name}_len" for name in HASH_FIELDS)
    + " FROM blocks"
)

BLOCK_NUMBER_CONFLICTS_SQL = (
    with_tables("blocks")
    + "SELECT number, count(*) AS n_rows, count(DISTINCT line) AS n_lines, count(DISTINCT hash) AS n_hashes, "
    "count(DISTINCT src_file) AS n_files FROM (SELECT *, TRY_CAST("
    + integer_text_sql("number_field")
    + " AS BIGINT) AS number FROM blocks) WHERE number IS NOT NULL GROUP BY number HAVING count(*) >= 2"
)


# --------------------------------------------------------------------------- blocks over time


def timed_sized_blocks(parsed_blocks: DataFrame) -> DataFrame:
    """Sized blocks whose timestamp (field 16) is an integer epoch time in UTC years 1 to 9999.

    ``parsed_blocks`` is the output of ``parse_blocks``. Adds ``ts``.
    """
    ts = parse_long(F.col("timestamp_field"))
    rows = parsed_blocks.where(F.col("reason").isNull()).select("miner", "size", ts.alias("ts"))
    return rows.where(in_epoch_range(F.col("ts")))


def monthly_block_summary(parsed_blocks: DataFrame) -> DataFrame:
    """Per UTC month of the block time: blocks, total and mean size, and distinct miners."""
    blocks = timed_sized_blocks(parsed_blocks)
    agg = blocks.groupBy(month_key(F.col("ts")).alias("_m")).agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum("size").alias("total_size"),
        F.count_distinct("miner").alias("n_miners"),
    )
    return order_bounded(agg, "_m").select(
        month_label(F.col("_m"), "iso").alias("month"),
        "n_blocks",
        "total_size",
        exact_mean(F.col("total_size"), F.col("n_blocks")).alias("avg_size"),
        "n_miners",
    )


def monthly_miner_share(parsed_blocks: DataFrame) -> DataFrame:
    """Per UTC month and miner: total valid block size and its share of the month's total.

    The month total is a window over the reduced (month, miner) rows,
    partitioned by month, never over raw blocks.
    """
    blocks = timed_sized_blocks(parsed_blocks)
    per = blocks.groupBy(month_key(F.col("ts")).alias("_m"), "miner").agg(F.sum("size").alias("total_size"))
    month_total = F.sum("total_size").over(Window.partitionBy("_m"))
    share = F.when(month_total != 0, F.col("total_size").cast("double") / month_total.cast("double"))
    return per.select(month_label(F.col("_m"), "iso").alias("month"), "miner", "total_size", share.alias("share"))


_TIMED_BLOCKS = (
    "SELECT miner, size, TRY_CAST("
    + integer_text_sql("f[17]")
    + " AS BIGINT) AS ts FROM block_fields WHERE n_fields = 19 AND size IS NOT NULL"
)

MONTHLY_BLOCK_SUMMARY_SQL = with_tables("block_fields") + (
    f"SELECT {utc_month_sql('ts')} AS month, count(*) AS n_blocks, CAST(sum(size) AS BIGINT) AS total_size, "
    "CAST(sum(size) AS DOUBLE) / count(*) AS avg_size, count(DISTINCT miner) AS n_miners "
    f"FROM ({_TIMED_BLOCKS}) WHERE ts BETWEEN -62135596800 AND 253402300799 GROUP BY 1"
)

MONTHLY_MINER_SHARE_SQL = with_tables("block_fields") + (
    "SELECT month, miner, total_size, CASE WHEN sum(total_size) OVER (PARTITION BY month) <> 0 "
    "THEN CAST(total_size AS DOUBLE) / CAST(sum(total_size) OVER (PARTITION BY month) AS DOUBLE) END AS share "
    f"FROM (SELECT {utc_month_sql('ts')} AS month, miner, CAST(sum(size) AS BIGINT) AS total_size "
    f"FROM ({_TIMED_BLOCKS}) WHERE ts BETWEEN -62135596800 AND 253402300799 GROUP BY 1, 2)"
)
