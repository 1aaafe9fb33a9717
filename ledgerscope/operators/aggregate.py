"""Grouped counts, exact sums and means.

All of them are ordinary ``groupBy().agg()`` calls, so Spark aggregates each
partition before the shuffle and a hot key costs one row per partition.
Decimal sums stay exact; a mean rounds once, when the exact sum is divided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(total: Column, n: Column) -> Column:
    """``total / n`` as a double: the exact sum is rounded to double once, then divided."""
    return total.cast("double") / n


def wide_mean(value: str) -> Column:
    """Mean of a ``DECIMAL(38,0)`` column as a double, also where the exact sum has more than 38 digits.

    Then the upper and lower 19 digits are summed apart and put together as
    text, so the sum is still rounded once. Of mixed signs, the halves are
    rounded apart.
    """
    half = F.lit("1" + 19 * "0").cast("decimal(20,0)")
    upper = F.sum((F.col(value) - F.col(value) % half).cast("decimal(38,0)") / half).cast("decimal(38,0)")
    lower = F.sum((F.col(value) % half).cast("decimal(20,0)")).cast("decimal(38,0)")
    carry = ((lower - F.pmod(lower, half)) / half).cast("decimal(38,0)")
    digits = F.concat((upper + carry).cast("string"), F.lpad(F.pmod(lower, half).cast("decimal(20,0)").cast("string"), 19, "0"))
    apart = upper.cast("double") * 1e19 + lower.cast("double")
    beyond = F.when(F.min(value) >= 0, digits.cast("double")).otherwise(apart)
    return exact_mean(F.coalesce(F.try_sum(value).cast("double"), beyond), F.count(value))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "total_value") -> DataFrame:
    """Exact sum of ``value`` per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg_value") -> DataFrame:
    """Exact sum divided by the row count per key, in one aggregate."""
    return df.groupBy(*keys).agg(exact_mean(F.sum(value), F.count(F.lit(1))).alias(name))


def sum_and_count(df: DataFrame, columns: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Whole-table sums of ``columns`` and the row count, in one pass; no row for empty input."""
    aggs = [F.sum(c).alias(c) for c in columns] + [F.count(F.lit(1)).alias(count_name)]
    return df.agg(*aggs).where(F.col(count_name) > 0)
