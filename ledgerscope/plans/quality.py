"""Data-quality reports over the raw landing lines.

They show how much of each input the validators keep and why the rest is
rejected, so a drop in a report can be traced to truncated, widened or
malformed lines rather than to the data itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import field, integer_text, n_fields, with_fields
from ledgerscope.sources import BLOCK_LINES, CONTRACT_LINES, INPUT_WIDTHS, SCAM_LINES, TX_LINES
from ledgerscope.sources.ledger import (
    BLOCK_WIDTH,
    TX_WIDTH,
    parse_blocks,
    parse_contracts,
    parse_scams,
    parse_transactions,
)
from ledgerscope.sources.ledger_sql import integer_text_sql, with_tables


def comma_field_count(line) -> F.Column:
    """Fields of a line: its commas plus one, counted without building the split array.

    A null line counts as an empty one, with one field, as in the parsers.
    """
    line = F.coalesce(line, F.lit(""))
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1


def field_count_profile(inputs: dict[str, DataFrame]) -> DataFrame:
    """Lines per (input, number of comma fields), flagging the expected width.

    ``inputs`` maps landing table names (``tx_lines`` and so on) to their lines.
    """
    parts = []
    for source, lines in inputs.items():
        width = INPUT_WIDTHS[source]
        counted = lines.select(comma_field_count(F.col("line")).cast("int").alias("n_fields"))
        agg = counted.groupBy("n_fields").agg(F.count(F.lit(1)).alias("n_lines"))
        parts.append(
            agg.select(
                F.lit(source).alias("source"),
                "n_fields",
                "n_lines",
                (F.col("n_fields") == width).alias("expected"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _outcomes(parsed: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """Count lines per outcome of several rules over one parse, in a single aggregate."""
    keys = [F.coalesce(reason, F.lit("kept")).alias(rule) for rule, reason in rules.items()]
    per = parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    # One row per (rule, outcome) of each combination, so the input is read once.
    stacked = per.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("outcome"), F.col("n").alias("n")) for rule in rules]
            )
        )
    )
    return stacked.groupBy("rule", "outcome").agg(F.sum("n").alias("n_lines"))


def ingest_validation_summary(inputs: dict[str, DataFrame]) -> DataFrame:
    """Lines kept and rejected (by first failed check) for each validation rule.

    Rules: transactions, scam_transactions, sized_blocks, blocks, contracts,
    scams. Each input is parsed and scanned once; rules on the same input share
    one aggregate.
    """
    tx = parse_transactions(inputs[TX_LINES])
    blocks = parse_blocks(inputs[BLOCK_LINES])
    parts = [
        _outcomes(tx, {"transactions": F.col("reason"), "scam_transactions": F.col("scam_reason")}),
        _outcomes(
            blocks,
            {
                "sized_blocks": F.col("reason"),
                "blocks": F.when(F.col("n_fields") != BLOCK_WIDTH, F.lit("field_count")),
            },
        ),
        _outcomes(parse_contracts(inputs[CONTRACT_LINES]), {"contracts": F.col("reason")}),
        _outcomes(parse_scams(inputs[SCAM_LINES]), {"scams": F.col("reason")}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


#: The audited transaction fields and their positions.
AUDITED_TX_FIELDS = {"value": 7, "gas": 8, "block_timestamp": 11}


def transaction_integer_field_audit(tx_lines: DataFrame) -> DataFrame:
    """For value, gas and time of 15-field lines: integer, empty and other counts.

    The integer rule has no range limit here. One aggregate of nine counts is
    unpivoted into the three rows.
    """
    split = with_fields(tx_lines.select("line"))
    wide = split.where(n_fields() == TX_WIDTH)
    aggs = []
    for name, pos in AUDITED_TX_FIELDS.items():
        text = field(pos)
        is_int = integer_text(text).isNotNull()
        aggs += [
            F.count_if(is_int).alias(f"{name}__n_integer"),
            F.count_if(~is_int & (text == F.lit(""))).alias(f"{name}__n_empty"),
            F.count_if(~is_int & (text != F.lit(""))).alias(f"{name}__n_other"),
        ]
    row = wide.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("field"),
                    F.col(f"{name}__n_integer").alias("n_integer"),
                    F.col(f"{name}__n_empty").alias("n_empty"),
                    F.col(f"{name}__n_other").alias("n_other"),
                )
                for name in AUDITED_TX_FIELDS
            ]
        )
    )
    return row.select(stacked)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

FIELD_COUNT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, count(*) AS n_lines, "
    f"len(string_split(line, ',')) = {width} AS expected FROM {source} GROUP BY 2, 4"
    for source, width in INPUT_WIDTHS.items()
)

INGEST_VALIDATION_SUMMARY_SQL = with_tables("tx_checked", "block_fields", "contract_fields", "scam_fields") + (
    "SELECT 'transactions' AS rule, coalesce(reason, 'kept') AS outcome, count(*) AS n_lines FROM tx_checked GROUP BY 2 "
    "UNION ALL SELECT 'scam_transactions', coalesce(scam_reason, 'kept'), count(*) FROM tx_checked GROUP BY 2 "
    "UNION ALL SELECT 'sized_blocks', CASE WHEN n_fields <> 19 THEN 'field_count' WHEN size IS NULL THEN 'size' "
    "ELSE 'kept' END, count(*) FROM block_fields GROUP BY 2 "
    "UNION ALL SELECT 'blocks', CASE WHEN n_fields <> 19 THEN 'field_count' ELSE 'kept' END, count(*) "
    "FROM block_fields GROUP BY 2 "
    "UNION ALL SELECT 'contracts', CASE WHEN n_fields <> 6 THEN 'field_count' ELSE 'kept' END, count(*) "
    "FROM contract_fields GROUP BY 2 "
    "UNION ALL SELECT 'scams', CASE WHEN n_fields <> 8 THEN 'field_count' WHEN scam_id IS NULL THEN 'id' "
    "ELSE 'kept' END, count(*) FROM scam_fields GROUP BY 2"
)

TRANSACTION_INTEGER_FIELD_AUDIT_SQL = with_tables("tx_fields") + " UNION ALL ".join(
    f"SELECT '{name}' AS field, "
    f"count(*) FILTER (WHERE {integer_text_sql(f'f[{pos + 1}]')} IS NOT NULL) AS n_integer, "
    f"count(*) FILTER (WHERE {integer_text_sql(f'f[{pos + 1}]')} IS NULL AND f[{pos + 1}] = '') AS n_empty, "
    f"count(*) FILTER (WHERE {integer_text_sql(f'f[{pos + 1}]')} IS NULL AND f[{pos + 1}] <> '') AS n_other "
    "FROM tx_fields WHERE n_fields = 15"
    for name, pos in AUDITED_TX_FIELDS.items()
)
