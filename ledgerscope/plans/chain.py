"""How complete the exported chain is: unbroken runs of blocks, and blocks that miss transactions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import parse_long
from ledgerscope.operators.graph import connected_components
from ledgerscope.sources.ledger import BLOCK_WIDTH
from ledgerscope.sources.ledger_sql import integer_text_sql, with_tables

#: Block numbers that one task joins into chains at a time.
RANGE = 10_000


def _chains(links: pd.DataFrame) -> pd.DataFrame:
    """Label each block of a range with the smallest hash that it is linked to inside the range."""
    up = {h: h for h in links["hash"]}

    def root(h: str) -> str:
        while up[h] != h:
            up[h] = h = up[up[h]]
        return h

    for child, parent in links.dropna(subset=["parent_hash"])[["hash", "parent_hash"]].itertuples(index=False):
        a, b = root(child), root(parent)
        up[max(a, b)] = min(a, b)
    return pd.DataFrame({"hash": list(up), "chain": [root(h) for h in up]}, dtype=object)


def unbroken_block_runs(parsed_blocks: DataFrame, span: int = RANGE) -> DataFrame:
    """Runs of blocks that are joined by their parent hashes, with their gaps and forks.

    ``parsed_blocks`` is the output of ``parse_blocks``. A chain can be as long
    as the table, so it is shortened first: blocks are joined inside ranges of
    ``span`` numbers, each in one task, and only the links between ranges are
    then followed across the cluster. A hash is one block however often it is
    exported.
    """
    rows = parsed_blocks.where(F.col("n_fields") == BLOCK_WIDTH).select("hash", "parent_hash", parse_long(F.col("number_field")).alias("number"))
    rows = rows.where("number is not null").groupBy("hash", "parent_hash").agg(F.min("number").alias("low"), F.max("number").alias("high")).checkpoint()
    blocks = rows.groupBy("hash").agg(F.min("low").alias("first_number"), F.max("high").alias("last_number"))
    ranges = blocks.select("hash", F.floor(F.col("first_number") / span).alias("range"))
    parents = ranges.select(F.col("hash").alias("parent_hash"), F.col("range").alias("parent_range"))
    links = rows.select("hash", "parent_hash").join(ranges, "hash").join(parents, "parent_hash", "left").checkpoint()

    inside = F.when(F.col("parent_range") == F.col("range"), F.col("parent_hash"))
    chains = links.select("range", "hash", inside.alias("parent_hash")).groupBy("range").applyInPandas(_chains, "hash string, chain string").checkpoint()
    chain_of = lambda hash_col, name: chains.select(F.col("hash").alias(hash_col), F.col("chain").alias(name))
    across = links.where("parent_range != range").join(chain_of("hash", "src"), "hash").join(chain_of("parent_hash", "dst"), "parent_hash")
    joined = connected_components(across.select("src", "dst"))
    runs = chains.join(joined.withColumnRenamed("node", "chain"), "chain", "left").select("hash", F.coalesce("component", "chain").alias("run_id"))

    missing = links.where("parent_range is null").join(runs, "hash").select("run_id", "parent_hash").distinct()
    forks = links.where("parent_range is not null and hash != parent_hash").groupBy(F.col("parent_hash").alias("hash")).count().where("count > 1")
    sizes = (
        blocks.join(runs, "hash").join(forks, "hash", "left").groupBy("run_id")
        .agg(F.min("first_number").alias("first_number"), F.max("last_number").alias("last_number"), F.count("*").alias("n_blocks"), F.count("count").alias("n_forks"))
    )
    gaps = missing.groupBy("run_id").agg(F.count("*").alias("n"))
    return sizes.join(gaps, "run_id", "left").select(
        "run_id", "first_number", "last_number", "n_blocks", F.coalesce("n", F.lit(0)).alias("n_missing_parents"), "n_forks"
    )


def block_transaction_gaps(parsed_blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Blocks whose exported transactions differ from the number they declare, and transactions without a block.

    The row of a hash that landed last counts. Repeated transactions count once.
    """
    blocks = parsed_blocks.where(F.col("n_fields") == BLOCK_WIDTH).select(
        F.col("hash").alias("block_hash"), "ingested_at", "src_file", "line_no", parse_long(F.col("transaction_count_field")).alias("n_declared")
    )
    latest = F.max(F.struct("ingested_at", "src_file", "line_no", "n_declared"))["n_declared"]
    declared = blocks.where("n_declared is not null").groupBy("block_hash").agg(latest.alias("n_declared"))
    found = transactions.select("block_hash", "hash").distinct().groupBy("block_hash").agg(F.count("*").alias("n"))
    both = declared.join(found, "block_hash", "full").select("block_hash", "n_declared", F.coalesce("n", F.lit(0)).alias("n_found"))
    return both.where("n_declared is null or n_declared != n_found").withColumn("n_missing", F.col("n_declared") - F.col("n_found"))


def miner_fee_income(parsed_blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per miner, the most that its blocks can have earned in fees: gas allowed times gas price.

    Of a block or transaction that was exported again, the line that landed
    first counts. Fees are summed per block before the join, so a full block is
    one row.
    """
    landed = ["ingested_at", "src_file", "line_no"]
    blocks = parsed_blocks.where((F.col("n_fields") == BLOCK_WIDTH) & parse_long(F.col("number_field")).isNotNull())
    mined = blocks.groupBy("hash").agg(F.min(F.struct(*landed, "miner"))["miner"].alias("miner"))
    priced = transactions.select("hash", *landed, "block_hash", parse_long(F.col("gas_field")).alias("gas"), parse_long(F.col("gas_price_field")).alias("price"))
    firsts = priced.where("gas is not null and price is not null").groupBy("hash").agg(F.min(F.struct(*landed, "block_hash", "gas", "price")).alias("t"))
    fee = F.col("t.gas").cast("decimal(19,0)") * F.col("t.price").cast("decimal(19,0)")
    fees = firsts.groupBy(F.col("t.block_hash").alias("hash")).agg(F.count("*").alias("n"), F.sum(fee.cast("decimal(38,0)")).alias("fees"))
    return mined.join(fees, "hash", "left").groupBy("miner").agg(
        F.count("*").alias("n_blocks"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_transactions"),
        F.coalesce(F.sum("fees"), F.lit(0)).cast("decimal(38,0)").alias("max_fees"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

BLOCK_TRANSACTION_GAPS_SQL = (
    with_tables("blocks", "transactions")
    + f""", counted AS (SELECT *, TRY_CAST({integer_text_sql('f[18]')} AS BIGINT) AS n FROM blocks),
declared AS (
  SELECT hash, n FROM counted WHERE n IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY ingested_at DESC, src_file DESC, line_no DESC) = 1
), found AS (SELECT block_hash, count(DISTINCT hash) AS n FROM transactions GROUP BY block_hash)
SELECT coalesce(d.hash, f.block_hash), d.n, coalesce(f.n, 0), d.n - coalesce(f.n, 0)
FROM declared d FULL JOIN found f ON d.hash = f.block_hash WHERE d.n IS NULL OR d.n <> coalesce(f.n, 0)"""
)

MINER_FEE_INCOME_SQL = (
    with_tables("blocks", "transactions")
    + f""", mined AS (
  SELECT hash, miner FROM blocks WHERE TRY_CAST({integer_text_sql('number_field')} AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY ingested_at, src_file, line_no) = 1
), priced AS (
  SELECT *, TRY_CAST({integer_text_sql('gas_field')} AS BIGINT) AS gas, TRY_CAST({integer_text_sql('gas_price_field')} AS BIGINT) AS price FROM transactions
), t AS (
  SELECT block_hash, CAST(gas AS HUGEINT) * price AS fee FROM priced WHERE gas IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY ingested_at, src_file, line_no) = 1
)
SELECT miner, count(DISTINCT hash), count(fee), CAST(coalesce(sum(fee), 0) AS DECIMAL(38,0)) FROM mined LEFT JOIN t ON hash = block_hash GROUP BY miner"""
)
