"""Comma-separated fields of a raw export line.

A line is split on every comma and empty fields are kept, so ``a,,b`` has three
fields and an empty line has one. Quotes are not special: a quoted comma adds a
field, exactly as the export validators count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = "_f"


def split_fields(line: Column) -> Column:
    """All comma-separated fields of ``line``, empty ones kept; a null line splits like an empty one."""
    return F.split(F.coalesce(line, F.lit("")), ",", -1)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the split fields of ``line_col`` as the array column ``_f``.

    The split happens once per line. Wrapping it in a one-element ``explode``
    makes a Generate node, which the optimizer does not inline into pushed-down
    filters; a plain alias would be copied into every predicate that uses it.
    """
    return lines.select("*", F.explode(F.array(split_fields(F.col(line_col)))).alias(FIELDS))


def n_fields(fields: Column | None = None) -> Column:
    """Number of fields in the split array."""
    return F.size(F.col(FIELDS) if fields is None else fields)


def field(i: int, fields: Column | None = None) -> Column:
    """Zero-based field ``i``, or null when the line is shorter; safe in ANSI mode."""
    return F.get(F.col(FIELDS) if fields is None else fields, i)


def payload_length(s: Column) -> Column:
    """Characters (Unicode code points) after a two-character prefix such as ``0x``.

    The prefix is not checked: a field without ``0x`` still loses two, and an
    empty field gives -2.
    """
    return F.length(s) - 2
