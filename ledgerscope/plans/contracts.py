"""Contract rankings and checks.

A transaction pairs with every valid contract line of the same address, so an
address listed ``n`` times counts each payment ``n`` times. The rankings never
build those pairs: transactions are first reduced to one row per address and
contract lines to one count per address, and the product of the two gives the
same totals. Both sides of the join then hold each address once, so a hot
contract that receives a large share of all transactions cannot skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import month_key, month_label, month_of
from ledgerscope.operators.ranking import order_bounded, top_k
from ledgerscope.sources.ledger import CONTRACT_WIDTH
from ledgerscope.sources.ledger_sql import with_tables


def listing_counts(listings: DataFrame, key: str = "address", *extra: str) -> DataFrame:
    """Valid lines per listed address (and any extra listing columns)."""
    return listings.groupBy(key, *extra).agg(F.count(F.lit(1)).alias("n_listings"))


def payments_to_listed(
    transactions: DataFrame, listings: DataFrame, keys: Sequence[Column] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Transactions reduced to one row per listed address (and ``keys``): count ``n`` and exact ``total``.

    Transactions are combined per address before the join, so an address that
    receives much of them costs one row per task. Spark picks the join from the
    sizes it finds.
    """
    per_address = transactions.groupBy(F.col("to_address").alias("address"), *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("total"),
        *extra_aggs,
    )
    return per_address.join(listings.select("address").distinct(), "address", "left_semi")


def contract_transactions(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every pair of a valid transaction and a valid contract line of the same address.

    The pairs themselves are the output, so rows are joined as they are, and
    adaptive execution splits the partitions of hot addresses.
    """
    side = contracts.select(
        F.col("address"),
        F.col("src_file").alias("contract_src_file"),
        F.col("line_no").alias("contract_line_no"),
    )
    tx = transactions.select("to_address", "value", "ts", "src_file", "line_no")
    pairs = tx.join(side, tx.to_address == side.address, "inner")
    return pairs.select(
        "address",
        "value",
        "ts",
        month_of(F.col("ts"), "iso").alias("month"),
        F.col("src_file").alias("tx_src_file"),
        F.col("line_no").alias("tx_line_no"),
        "contract_src_file",
        "contract_line_no",
    )


def contract_pair_totals(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract address: pairs and exact wei summed over all pairs (listings multiply)."""
    listed = listing_counts(contracts)
    joined = payments_to_listed(transactions, listed).join(listed, "address")
    return joined.select(
        "address",
        (F.col("total") * F.col("n_listings")).cast("decimal(38,0)").alias("total_value"),
        (F.col("n") * F.col("n_listings")).alias("n_pairs"),
    )


def top_contracts_by_value(transactions: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contract addresses that received the most wei over all pairs."""
    totals = contract_pair_totals(transactions, contracts).select("address", "total_value")
    return top_k(totals, "total_value", "address", k)


def top_contracts_by_transaction_count(transactions: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contract addresses with the most transaction pairs."""
    totals = contract_pair_totals(transactions, contracts).select("address", F.col("n_pairs").alias("n_transactions"))
    return top_k(totals, "n_transactions", "address", k)


def monthly_contract_value(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month: transactions to listed contract addresses (each once) and their wei."""
    paid = payments_to_listed(transactions, contracts.select("address"), [month_key(F.col("ts")).alias("_m")])
    agg = paid.groupBy("_m").agg(F.sum("n").alias("n_transactions"), F.sum("total").alias("total_value"))
    return order_bounded(agg, "_m").select(
        month_label(F.col("_m"), "iso").alias("month"), "n_transactions", "total_value"
    )


def duplicate_contract_listings(contracts: DataFrame) -> DataFrame:
    """Addresses listed by two or more valid contract lines, which multiply their totals.

    Addresses listed once are dropped by a count per address first, and long
    bytecodes are reduced to their digests before any shuffle.
    """
    repeated = contracts.groupBy("address").agg(F.count(F.lit(1)).alias("n_listings")).where(F.col("n_listings") >= 2)
    digests = contracts.select("address", "src_file", F.sha2("bytecode", 256).alias("bytecode"))
    copies = digests.join(repeated.select("address"), "address", "left_semi")
    agg = copies.groupBy("address").agg(
        F.count_distinct("src_file").alias("n_files"),
        F.count_distinct("bytecode").alias("n_bytecodes"),
    )
    return repeated.join(agg, "address").select("address", "n_listings", "n_files", "n_bytecodes")


def quoted_fields(line: Column) -> Column:
    """The comma-separated fields of a line in which commas between double quotes don't separate.

    The line is cut at its quotes, so every second part lies inside them. Their
    commas are written as another character while the line is split, and put
    back afterwards.
    """
    mark, comma, itself = F.lit("\x01"), F.lit("\x01c"), F.lit("\x01m")
    parts = F.transform(
        F.split(F.replace(line, mark, itself), '"', -1), lambda part, i: F.when(i % 2 == 1, F.replace(part, F.lit(","), comma)).otherwise(part)
    )
    return F.transform(F.split(F.array_join(parts, '"'), ",", -1), lambda f: F.replace(F.replace(f, comma, F.lit(",")), itself, mark))


def _listings(contract_lines: DataFrame) -> DataFrame:
    """The fields ``f`` of every contract line that has six of them once quoted commas don't count."""
    fields = contract_lines.select(F.explode(F.array(quoted_fields(F.coalesce("line", F.lit(""))))).alias("f"))
    return fields.where(F.size("f") == CONTRACT_WIDTH)


def contract_kinds(contract_lines: DataFrame) -> DataFrame:
    """Per listed address, whether it is a token contract (erc20, else erc721) or another contract."""
    listed = _listings(contract_lines).select(
        F.get("f", F.lit(0)).alias("address"), (F.get("f", F.lit(3)) == "True").alias("fungible"), (F.get("f", F.lit(4)) == "True").alias("unique")
    )
    kind = F.when(F.bool_or("fungible"), "erc20").when(F.bool_or("unique"), "erc721").otherwise("contract")
    return listed.groupBy("address").agg(kind.alias("kind"))


def monthly_token_activity(transactions: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Per UTC month and kind of recipient, its transactions, distinct recipients and wei; plain accounts are "unlisted"."""
    paid = transactions.groupBy(F.col("to_address").alias("address"), month_key(F.col("ts")).alias("_m")).agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    kinds = paid.join(contract_kinds(contract_lines), "address", "left").withColumn("kind", F.coalesce("kind", F.lit("unlisted")))
    return kinds.groupBy("_m", "kind").agg(
        F.sum("n").alias("n_transactions"), F.count("*").alias("n_recipients"), F.sum("total").cast("decimal(38,0)").alias("total_value")
    ).select(month_label(F.col("_m"), "iso").alias("month"), "kind", "n_transactions", "n_recipients", "total_value")


#: A method as call data and listings name it: the first four bytes of its hash.
METHOD = r"^0x[0-9a-fA-F]{8}\z"


def contract_method_calls(transactions: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Per contract and method, its calls, their senders and wei, and whether the contract's listing declares it.

    Calls are reduced to one row per contract, method and sender before they
    meet the listings, so a busy method stays small.
    """
    listed = _listings(contract_lines).select(F.get("f", F.lit(0)).alias("address"), F.get("f", F.lit(2)).alias("methods")).where("address != ''")
    pieces = F.filter(F.split(F.replace("methods", F.lit('"')), ","), lambda m: m.rlike(METHOD))
    declared = listed.select("address", F.explode(pieces).alias("method")).select("address", F.lower("method").alias("method")).distinct()
    calls = (
        transactions.where(F.col("method_field").rlike(METHOD))
        .groupBy(F.col("to_address").alias("address"), F.lower("method_field").alias("method"), "from_address")
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
        .groupBy("address", "method")
        .agg(F.sum("n").alias("n_calls"), F.count("*").alias("n_senders"), F.sum("total").cast("decimal(38,0)").alias("total_value"))
        .join(listed.select("address").distinct(), "address", "left_semi")
    )
    both = calls.join(declared.withColumn("declared", F.lit(True)), ["address", "method"], "full")
    none = F.lit(0)
    return both.select(
        "address", "method", F.coalesce("declared", F.lit(False)).alias("declared"), F.coalesce("n_calls", none).alias("n_calls"),
        F.coalesce("n_senders", none).alias("n_senders"), F.coalesce("total_value", none.cast("decimal(38,0)")).alias("total_value"),
    )


def contract_code_families(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contracts with identical bytecode, and what each family of copies received.

    Bytecode is up to 49,000 characters long, so only its digest is shuffled.
    """
    code = [F.sha2("bytecode", 256).alias("code_digest"), F.length("bytecode").cast("bigint").alias("code_length")]
    members = contracts.select("address", *code).distinct()
    paid = transactions.groupBy(F.col("to_address").alias("address")).agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    none = F.lit(0).cast("decimal(38,0)")
    return members.join(paid, "address", "left").groupBy("code_digest", "code_length").agg(
        F.count("*").alias("n_addresses"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_transactions"),
        F.coalesce(F.sum("total").cast("decimal(38,0)"), none).alias("total_value"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CONTRACT_TRANSACTIONS_SQL = with_tables("contract_pairs") + "SELECT * FROM contract_pairs"

_CONTRACT_TOTALS = (
    "SELECT address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value, count(*) AS n_pairs "
    "FROM contract_pairs GROUP BY address"
)

TOP_CONTRACTS_BY_VALUE_SQL = with_tables("contract_pairs") + (
    f"SELECT address, total_value FROM ({_CONTRACT_TOTALS}) ORDER BY total_value DESC, address ASC NULLS FIRST LIMIT 10"
)

TOP_CONTRACTS_BY_TRANSACTION_COUNT_SQL = with_tables("contract_pairs") + (
    f"SELECT address, n_pairs AS n_transactions FROM ({_CONTRACT_TOTALS}) "
    "ORDER BY n_transactions DESC, address ASC NULLS FIRST LIMIT 10"
)

MONTHLY_CONTRACT_VALUE_SQL = with_tables("transactions", "contracts") + (
    "SELECT month, count(*) AS n_transactions, CAST(sum(value) AS DECIMAL(38,0)) AS total_value FROM transactions "
    "WHERE to_address IN (SELECT address FROM contracts) GROUP BY month"
)

DUPLICATE_CONTRACT_LISTINGS_SQL = with_tables("contracts") + (
    "SELECT address, count(*) AS n_listings, count(DISTINCT src_file) AS n_files, "
    "count(DISTINCT bytecode) AS n_bytecodes FROM contracts GROUP BY address HAVING count(*) >= 2"
)

# A quoted part of a line goes before the line is split: none of the fields read here is quoted.
MONTHLY_TOKEN_ACTIVITY_SQL = (
    with_tables("transactions")
    + """, listed AS (
  SELECT string_split(regexp_replace(line, '"[^"]*("|$)', 'quoted', 'g'), ',') AS f FROM contract_lines
), kinds AS (
  SELECT f[1] AS address, CASE WHEN bool_or(f[4] = 'True') THEN 'erc20' WHEN bool_or(f[5] = 'True') THEN 'erc721' ELSE 'contract' END AS kind
  FROM listed WHERE len(f) = 6 GROUP BY 1
)
SELECT month, coalesce(kind, 'unlisted'), count(*), count(DISTINCT to_address), CAST(sum(value) AS DECIMAL(38,0))
FROM transactions LEFT JOIN kinds ON to_address = address GROUP BY 1, 2"""
)

CONTRACT_CODE_FAMILIES_SQL = (
    with_tables("transactions", "contracts")
    + """, members AS (SELECT DISTINCT address, bytecode FROM contracts)
SELECT sha256(bytecode), length(bytecode), count(DISTINCT address), count(value), CAST(coalesce(sum(value), 0) AS DECIMAL(38,0))
FROM members LEFT JOIN transactions ON to_address = address GROUP BY bytecode"""
)

# Quotes and the commas between them are taken out in one pass: a quoted list is joined by blanks instead.
CONTRACT_METHOD_CALLS_SQL = (
    with_tables("transactions")
    + """, parts AS (SELECT string_split(line, '"') AS p FROM contract_lines),
listed AS (
  SELECT string_split(array_to_string(list_transform(p, lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', ' ') ELSE x END), ''), ',') AS f FROM parts
), contracts AS (SELECT f[1] AS address, f[3] AS methods FROM listed WHERE len(f) = 6 AND f[1] <> ''),
declared AS (
  SELECT DISTINCT address, lower(m) AS method FROM (SELECT address, unnest(string_split(methods, ' ')) AS m FROM contracts)
  WHERE regexp_full_match(m, '0x[0-9a-fA-F]{8}')
), calls AS (
  SELECT to_address AS address, lower(substr(input, 1, 10)) AS method, count(*) AS n, count(DISTINCT from_address) AS senders, sum(value) AS total
  FROM transactions WHERE regexp_matches(input, '^0x[0-9a-fA-F]{8}') AND to_address IN (SELECT address FROM contracts) GROUP BY ALL
)
SELECT coalesce(c.address, d.address), coalesce(c.method, d.method), d.method IS NOT NULL, coalesce(n, 0), coalesce(senders, 0), CAST(coalesce(total, 0) AS DECIMAL(38,0))
FROM calls c FULL JOIN declared d ON c.address = d.address AND c.method = d.method"""
)
