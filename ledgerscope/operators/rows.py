"""Generic operators over raw delimited lines and typed rows.

These let a caller validate and type any comma-separated export by position,
not only the four ledger inputs, and reshape the results. The ledger parsers in
``ledgerscope.sources.ledger`` implement the same rules with a single split
per line; these helpers split per call, which is simpler for ad hoc use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import field, is_integer, parse_decimal38, parse_long, split_fields

#: Types ``project_fields`` can give a field.
FIELD_TYPES = ("string", "bigint", "decimal(38,0)")


def _fields(line_col: str) -> Column:
    return split_fields(F.col(line_col))


def filter_field_count(lines: DataFrame, n: int, line_col: str = "line") -> DataFrame:
    """Lines that split into exactly ``n`` comma fields."""
    return lines.where(F.size(_fields(line_col)) == n)


def filter_integer_fields(lines: DataFrame, indexes: Sequence[int], line_col: str = "line") -> DataFrame:
    """Lines whose fields at ``indexes`` are all integers (Python ``int()`` rule, any size)."""
    f = _fields(line_col)
    condition = F.lit(True)
    for i in indexes:
        condition = condition & is_integer(field(i, f))
    return lines.where(condition)


def project_fields(lines: DataFrame, spec: Mapping[str, tuple[int, str]], line_col: str = "line") -> DataFrame:
    """Pick fields by position and type them: ``{name: (index, type)}``.

    ``type`` is one of ``FIELD_TYPES``; a field that is not an integer (or does
    not fit) becomes null for the integer types.
    """
    f = _fields(line_col)
    columns = []
    for name, (index, kind) in spec.items():
        text = field(index, f)
        if kind == "string":
            columns.append(text.alias(name))
        elif kind == "bigint":
            columns.append(parse_long(text).alias(name))
        elif kind == "decimal(38,0)":
            columns.append(parse_decimal38(text).alias(name))
        else:
            raise ValueError(f"unknown field type {kind!r}; use one of {FIELD_TYPES}")
    return lines.select(*columns)


def project_key_value(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """Re-key rows: keep only a key column and a value column."""
    return df.select(key, value)


def unpivot_measures(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "field", measure: str = "measure"
) -> DataFrame:
    """One row per id and measure column, the column's name in ``name`` and its value in ``measure``."""
    return df.unpivot(list(ids), list(columns), name, measure)


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Every row, largest ``measure`` first; ties by ascending ``key``."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first())


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Every row by ascending ``key``."""
    return df.orderBy(F.col(key).asc_nulls_first())


def first_n(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    return df.orderBy(*order).limit(n)
