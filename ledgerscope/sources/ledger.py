"""Typed, validated ledger tables parsed from landing lines.

Every input is parsed by position. A line is valid when it splits into exactly
the input's number of comma fields and its checked fields are integers (see
``ledgerscope.functions.integers``). Invalid lines are never silently lost: the
same parse feeds both the clean table and the quarantine table, which names the
first check a line failed.

Each ``parse_*`` function splits a line once and runs each field parser once,
inside a struct behind a Generate node. Filters on the parsed columns then read
the stored values instead of re-running the parsers, which Catalyst would
otherwise do when it pushes a filter below the projection that defines them.

Widths, checked fields and rejection reasons:

=================  =====  ==========================================================
input              width  checks, in order (reason when failed)
=================  =====  ==========================================================
transactions       15     width (field_count), value 7 (value), time 11 (time)
scam transactions  15     width (field_count), gas 8 (gas), value 7 (value),
                          time 11 (time)
sized blocks       19     width (field_count), size 12 (size)
blocks             19     width (field_count)
contracts          6      width (field_count)
scams              8      width (field_count), id 0 (id)
=================  =====  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import (
    FIELDS,
    field,
    in_epoch_range,
    is_integer,
    month_of,
    n_fields,
    parse_decimal38,
    parse_long,
    with_fields,
)

TX_WIDTH = 15
BLOCK_WIDTH = 19
CONTRACT_WIDTH = 6
SCAM_WIDTH = 8

#: Columns carried from the landing table into every parsed table.
LINE_COLUMNS = ("src_file", "line_no", "ingested_at", "line")

#: Columns of a quarantine table.
QUARANTINE_COLUMNS = ("src_file", "line_no", "ingested_at", "line", "n_fields", "reason")

#: The five block hash fields, in field order (positions 4 to 8).
HASH_FIELDS = ("sha3_uncles", "logs_bloom", "transaction_root", "state_root", "receipts_root")


def _parse(lines: DataFrame, typed: Column, *derived: Column) -> DataFrame:
    """Split each line once, parse each checked field once, then derive from the parsed values.

    ``typed`` must mention each parser once: expressions inside a Generate are
    not shared, so anything computed from the parsed values belongs in
    ``derived``, which runs over the generated columns.
    """
    split = with_fields(lines.select(*LINE_COLUMNS))
    parsed = split.select(*LINE_COLUMNS, F.col(FIELDS), F.inline(F.array(typed)))
    return parsed.select("*", *derived) if derived else parsed


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failed check, or null when all pass."""
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


# --------------------------------------------------------------------------- transactions


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Every transaction line with its typed fields and validation outcome.

    ``reason`` is null for rows of ``clean_transactions``; ``scam_reason`` is
    null for rows of ``clean_scam_transactions``.
    """
    typed = F.struct(
        n_fields().alias("n_fields"),
        parse_decimal38(field(7)).alias("value"),
        parse_long(field(11)).alias("_ts"),
        is_integer(field(8)).alias("_gas_ok"),
    )
    n, value, ts_raw = F.col("n_fields"), F.col("value"), F.col("_ts")
    ts = F.when(in_epoch_range(ts_raw), ts_raw)
    wrong_width = n != F.lit(TX_WIDTH)
    bad_time = ts.isNull()
    reason = _first_failure([(wrong_width, "field_count"), (value.isNull(), "value"), (bad_time, "time")])
    scam_reason = _first_failure(
        [(wrong_width, "field_count"), (~F.col("_gas_ok"), "gas"), (value.isNull(), "value"), (bad_time, "time")]
    )
    parsed = _parse(
        lines,
        typed,
        field(0).alias("hash"),
        field(2).alias("block_hash"),
        field(5).alias("from_address"),
        field(6).alias("to_address"),
        field(8).alias("gas_field"),
        field(9).alias("gas_price_field"),
        F.substring(field(10), 1, 10).alias("method_field"),
        ts.alias("ts"),
        reason.alias("reason"),
        scam_reason.alias("scam_reason"),
    )
    return parsed.drop(FIELDS, "_ts", "_gas_ok")


def valid_transactions(lines: DataFrame) -> DataFrame:
    """Parsed rows that pass the transaction checks (all parsed columns kept)."""
    return parse_transactions(lines).where(F.col("reason").isNull())


def valid_scam_transactions(lines: DataFrame) -> DataFrame:
    """Parsed rows that pass the scam-job checks, which add an integer field 8."""
    return parse_transactions(lines).where(F.col("scam_reason").isNull())


def _transaction_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "src_file",
        "line_no",
        "to_address",
        "value",
        "gas_field",
        "ts",
        month_of(F.col("ts"), "iso").alias("month"),
    )


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Valid transactions: 15 fields, integer value (field 7) and time (field 11).

    Columns: src_file, line_no, to_address, value DECIMAL(38,0), gas_field,
    ts (epoch seconds), month (UTC, yyyy-MM). Repeated lines stay repeated.
    """
    return _transaction_columns(valid_transactions(lines))


def clean_scam_transactions(lines: DataFrame) -> DataFrame:
    """Transactions valid for the scam reports: as ``clean_transactions`` and field 8 an integer."""
    return _transaction_columns(valid_scam_transactions(lines))


def transaction_line_quarantine(lines: DataFrame) -> DataFrame:
    """Transaction lines rejected by ``clean_transactions``, with the first failed check."""
    return parse_transactions(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


# --------------------------------------------------------------------------- blocks


def parse_blocks(lines: DataFrame) -> DataFrame:
    """Every block line with its fields by position; ``reason`` is null for sized blocks."""
    typed = F.struct(n_fields().alias("n_fields"), parse_long(field(12)).alias("size"))
    reason = _first_failure([(F.col("n_fields") != F.lit(BLOCK_WIDTH), "field_count"), (F.col("size").isNull(), "size")])
    parsed = _parse(
        lines,
        typed,
        field(0).alias("number_field"),
        field(1).alias("hash"),
        field(2).alias("parent_hash"),
        *[field(4 + i).alias(name) for i, name in enumerate(HASH_FIELDS)],
        field(9).alias("miner"),
        field(14).alias("gas_limit_field"),
        field(15).alias("gas_used_field"),
        field(16).alias("timestamp_field"),
        field(17).alias("transaction_count_field"),
        reason.alias("reason"),
    )
    return parsed.drop(FIELDS)


_BLOCK_COLUMNS = ("src_file", "line_no", "miner", "size", *HASH_FIELDS)


def clean_sized_blocks(lines: DataFrame) -> DataFrame:
    """Block lines of 19 fields whose size (field 12) is a 64-bit integer."""
    return parse_blocks(lines).where(F.col("reason").isNull()).select(*_BLOCK_COLUMNS)


def clean_blocks(lines: DataFrame) -> DataFrame:
    """Block lines of 19 fields with no other check; ``size`` is null where not an integer."""
    return parse_blocks(lines).where(F.col("n_fields") == BLOCK_WIDTH).select(*_BLOCK_COLUMNS)


def block_line_quarantine(lines: DataFrame) -> DataFrame:
    """Block lines rejected by ``clean_sized_blocks``, with the first failed check."""
    return parse_blocks(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


# --------------------------------------------------------------------------- contracts


def parse_contracts(lines: DataFrame) -> DataFrame:
    """Every contract line with address (field 0) and bytecode (field 1)."""
    typed = F.struct(n_fields().alias("n_fields"))
    reason = _first_failure([(F.col("n_fields") != F.lit(CONTRACT_WIDTH), "field_count")])
    parsed = _parse(lines, typed, field(0).alias("address"), field(1).alias("bytecode"), reason.alias("reason"))
    return parsed.drop(FIELDS)


def clean_contracts(lines: DataFrame) -> DataFrame:
    """Contract lines of exactly six fields (header lines included)."""
    return parse_contracts(lines).where(F.col("reason").isNull()).select("src_file", "line_no", "address", "bytecode")


def contract_line_quarantine(lines: DataFrame) -> DataFrame:
    """Contract lines that do not split into exactly six fields."""
    return parse_contracts(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


# --------------------------------------------------------------------------- scams


def parse_scams(lines: DataFrame) -> DataFrame:
    """Every scam report line with id (field 0), website (2), category (4) and address (6)."""
    typed = F.struct(n_fields().alias("n_fields"), parse_long(field(0)).alias("scam_id"))
    reason = _first_failure([(F.col("n_fields") != F.lit(SCAM_WIDTH), "field_count"), (F.col("scam_id").isNull(), "id")])
    parsed = _parse(lines, typed, field(2).alias("url"), field(4).alias("category"), field(6).alias("address"), reason.alias("reason"))
    return parsed.drop(FIELDS)


def clean_scams(lines: DataFrame) -> DataFrame:
    """Scam lines of eight fields whose id is a 64-bit integer; address case kept."""
    return (
        parse_scams(lines)
        .where(F.col("reason").isNull())
        .select("src_file", "line_no", "scam_id", "category", "address")
    )


def scam_line_quarantine(lines: DataFrame) -> DataFrame:
    """Scam lines rejected by ``clean_scams``, with the first failed check."""
    return parse_scams(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def scam_rows_by_category(lines: DataFrame, category: str) -> DataFrame:
    """Valid scam lines whose category equals ``category`` exactly (case and blanks count)."""
    return clean_scams(lines).where(F.col("category") == F.lit(category))
