"""Joins with a checked broadcast side.

A side is broadcast only after a count proves it small. The count runs on every
partition of the side, so callers pass reduced tables that are already
checkpointed. Otherwise the join is left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that is ever broadcast. Listing rows are around 100
#: bytes, so this keeps a broadcast near 20 MB.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """``df`` with a broadcast hint, and True, when it holds at most ``max_rows`` (default ``BROADCAST_MAX_ROWS``) rows."""
    if has_at_most(df, BROADCAST_MAX_ROWS if max_rows is None else max_rows):
        return F.broadcast(df), True
    return df, False
