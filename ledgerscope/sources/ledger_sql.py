"""The typed ledger tables written as DuckDB SQL over the landing tables.

This is an independent statement of the validation rules in
``ledgerscope.sources.ledger``: the same widths, the same Python-style integer
rule and the same UTC months, in another engine. The report modules build
their reference SQL on these common table expressions, and the tests compare
each Spark report with it.

Landing tables must be visible to DuckDB under their names (``tx_lines``,
``block_lines``, ``contract_lines``, ``scam_lines``).
"""

from __future__ import annotations

from ledgerscope.functions.integers import ASCII_DIGITS, UNICODE_DIGITS

# White space that Python's int() accepts around digits (Unicode White_Space), spelled out for RE2.
_WS = r"[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def integer_text_sql(expr: str) -> str:
    """DuckDB expression: ``expr`` normalised to ``[+-]?[0-9]+`` when it is an integer, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN {expr} "
        f"WHEN regexp_full_match({expr}, '{_WS}*[+-]?\\p{{Nd}}+(_\\p{{Nd}}+)*{_WS}*') "
        f"THEN translate(replace(regexp_extract({expr}, '^{_WS}*([+-]?[\\p{{Nd}}_]+){_WS}*$', 1), '_', ''), "
        f"'{UNICODE_DIGITS}', '{ASCII_DIGITS}') END)"
    )


def utc_month_sql(ts: str, fmt: str = "%Y-%m") -> str:
    """DuckDB expression: the UTC month label of epoch seconds ``ts``."""
    return f"strftime(make_date(1970, 1, 1) + CAST(floor({ts} / 86400) AS INTEGER), '{fmt}')"


_TX_FIELDS = f"""tx_fields AS (
  SELECT src_file, line_no, ingested_at, line, f, len(f) AS n_fields,
         TRY_CAST({integer_text_sql('f[8]')} AS DECIMAL(38,0)) AS value,
         TRY_CAST({integer_text_sql('f[12]')} AS BIGINT) AS ts_raw,
         {integer_text_sql('f[9]')} IS NOT NULL AS gas_ok
  FROM (SELECT *, string_split(line, ',') AS f FROM tx_lines)
)"""

_TX_CHECKED = """tx_checked AS (
  SELECT *,
         CASE WHEN ts_raw BETWEEN -62135596800 AND 253402300799 THEN ts_raw END AS ts,
         CASE WHEN n_fields <> 15 THEN 'field_count'
              WHEN value IS NULL THEN 'value'
              WHEN NOT (ts_raw BETWEEN -62135596800 AND 253402300799) OR ts_raw IS NULL THEN 'time' END AS reason,
         CASE WHEN n_fields <> 15 THEN 'field_count'
              WHEN NOT gas_ok THEN 'gas'
              WHEN value IS NULL THEN 'value'
              WHEN NOT (ts_raw BETWEEN -62135596800 AND 253402300799) OR ts_raw IS NULL THEN 'time' END AS scam_reason
  FROM tx_fields
)"""

_TX_COLUMNS = f"""src_file, line_no, ingested_at, f[1] AS hash, f[6] AS from_address, f[7] AS to_address,
         f[3] AS block_hash, value, f[9] AS gas_field, f[10] AS gas_price_field, f[11] AS input, ts, {utc_month_sql('ts')} AS month"""

_TRANSACTIONS = f"""transactions AS (
  SELECT {_TX_COLUMNS} FROM tx_checked WHERE reason IS NULL
)"""

_SCAM_TRANSACTIONS = f"""scam_transactions AS (
  SELECT {_TX_COLUMNS} FROM tx_checked WHERE scam_reason IS NULL
)"""

_BLOCK_FIELDS = f"""block_fields AS (
  SELECT src_file, line_no, ingested_at, line, f, len(f) AS n_fields,
         TRY_CAST({integer_text_sql('f[13]')} AS BIGINT) AS size,
         f[1] AS number_field, f[2] AS hash, f[5] AS sha3_uncles, f[6] AS logs_bloom, f[7] AS transaction_root,
         f[8] AS state_root, f[9] AS receipts_root, f[10] AS miner
  FROM (SELECT *, string_split(line, ',') AS f FROM block_lines)
)"""

_BLOCKS = """blocks AS (SELECT * FROM block_fields WHERE n_fields = 19)"""

_SIZED_BLOCKS = """sized_blocks AS (SELECT * FROM block_fields WHERE n_fields = 19 AND size IS NOT NULL)"""

_CONTRACT_FIELDS = """contract_fields AS (
  SELECT src_file, line_no, ingested_at, line, len(f) AS n_fields, f[1] AS address, f[2] AS bytecode
  FROM (SELECT *, string_split(line, ',') AS f FROM contract_lines)
)"""

_CONTRACTS = """contracts AS (SELECT src_file, line_no, address, bytecode FROM contract_fields WHERE n_fields = 6)"""

_SCAM_FIELDS = f"""scam_fields AS (
  SELECT src_file, line_no, ingested_at, line, len(f) AS n_fields,
         TRY_CAST({integer_text_sql('f[1]')} AS BIGINT) AS scam_id, f[5] AS category, f[7] AS address
  FROM (SELECT *, string_split(line, ',') AS f FROM scam_lines)
)"""

_SCAMS = """scams AS (SELECT src_file, line_no, scam_id, category, address FROM scam_fields
  WHERE n_fields = 8 AND scam_id IS NOT NULL)"""

_SCAM_PAIRS = """scam_pairs AS (
  SELECT s.scam_id, s.category, s.address, t.value, t.ts, t.month, t.src_file AS tx_src_file, t.line_no AS tx_line_no
  FROM scam_transactions t JOIN scams s ON t.to_address = s.address
)"""

_CONTRACT_PAIRS = """contract_pairs AS (
  SELECT c.address, t.value, t.ts, t.month, t.src_file AS tx_src_file, t.line_no AS tx_line_no,
         c.src_file AS contract_src_file, c.line_no AS contract_line_no
  FROM transactions t JOIN contracts c ON t.to_address = c.address
)"""

#: Each common table expression and the ones it reads, in dependency order.
_CTES = {
    "tx_fields": (_TX_FIELDS, ()),
    "tx_checked": (_TX_CHECKED, ("tx_fields",)),
    "transactions": (_TRANSACTIONS, ("tx_checked",)),
    "scam_transactions": (_SCAM_TRANSACTIONS, ("tx_checked",)),
    "block_fields": (_BLOCK_FIELDS, ()),
    "blocks": (_BLOCKS, ("block_fields",)),
    "sized_blocks": (_SIZED_BLOCKS, ("block_fields",)),
    "contract_fields": (_CONTRACT_FIELDS, ()),
    "contracts": (_CONTRACTS, ("contract_fields",)),
    "scam_fields": (_SCAM_FIELDS, ()),
    "scams": (_SCAMS, ("scam_fields",)),
    "scam_pairs": (_SCAM_PAIRS, ("scam_transactions", "scams")),
    "contract_pairs": (_CONTRACT_PAIRS, ("transactions", "contracts")),
}


def with_tables(*names: str) -> str:
    """A ``WITH`` clause defining the named typed tables and everything they read."""
    ordered: list[str] = []

    def visit(name: str) -> None:
        for dep in _CTES[name][1]:
            visit(dep)
        if name not in ordered:
            ordered.append(name)

    for name in names:
        visit(name)
    return "WITH " + ",\n".join(_CTES[n][0] for n in ordered) + "\n"


_QUARANTINE_COLUMNS = "src_file, line_no, CAST(ingested_at AS TIMESTAMP) AS ingested_at, line, CAST(n_fields AS INTEGER) AS n_fields, reason"

CLEAN_TRANSACTIONS_SQL = with_tables("transactions") + (
    "SELECT src_file, line_no, to_address, value, gas_field, ts, month FROM transactions"
)
CLEAN_SCAM_TRANSACTIONS_SQL = with_tables("scam_transactions") + (
    "SELECT src_file, line_no, to_address, value, gas_field, ts, month FROM scam_transactions"
)
CLEAN_CONTRACTS_SQL = with_tables("contracts") + "SELECT src_file, line_no, address, bytecode FROM contracts"
_BLOCK_COLUMNS = "src_file, line_no, miner, size, sha3_uncles, logs_bloom, transaction_root, state_root, receipts_root"
CLEAN_BLOCKS_SQL = with_tables("blocks") + f"SELECT {_BLOCK_COLUMNS} FROM blocks"
CLEAN_SIZED_BLOCKS_SQL = with_tables("sized_blocks") + f"SELECT {_BLOCK_COLUMNS} FROM sized_blocks"
CLEAN_SCAMS_SQL = with_tables("scams") + "SELECT src_file, line_no, scam_id, category, address FROM scams"
SCAM_ROWS_BY_PHISHING_SQL = CLEAN_SCAMS_SQL + " WHERE category = 'Phishing'"

TRANSACTION_LINE_QUARANTINE_SQL = with_tables("tx_checked") + (
    f"SELECT {_QUARANTINE_COLUMNS} FROM tx_checked WHERE reason IS NOT NULL"
)
BLOCK_LINE_QUARANTINE_SQL = with_tables("block_fields") + (
    f"SELECT {_QUARANTINE_COLUMNS} FROM (SELECT *, CASE WHEN n_fields <> 19 THEN 'field_count' "
    "WHEN size IS NULL THEN 'size' END AS reason FROM block_fields) WHERE reason IS NOT NULL"
)
CONTRACT_LINE_QUARANTINE_SQL = with_tables("contract_fields") + (
    f"SELECT {_QUARANTINE_COLUMNS} FROM (SELECT *, 'field_count' AS reason FROM contract_fields WHERE n_fields <> 6)"
)
SCAM_LINE_QUARANTINE_SQL = with_tables("scam_fields") + (
    f"SELECT {_QUARANTINE_COLUMNS} FROM (SELECT *, CASE WHEN n_fields <> 8 THEN 'field_count' "
    "WHEN scam_id IS NULL THEN 'id' END AS reason FROM scam_fields) WHERE reason IS NOT NULL"
)
