"""Top-k and full rankings.

``top_k`` is a sort with a limit, which Spark runs as ``TakeOrderedAndProject``:
each task keeps its own ``k`` best rows and only those reach the final merge.

``rank_desc`` ranks every row without a window over the whole table, which
would move all rows into one task, and without gathering equal values into one
task either. Rows are first reduced to their distinct measure values with a
count each. Those values are range-partitioned and ranked within each
partition, where a value's rank is one plus the rows of all greater values:
the rows of earlier partitions plus a running sum inside its own. The ranks
are then joined back to the rows on the measure. The only numbers brought to
the driver are the per-partition row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_PID = "_pid"
_N = "_n"
_V = "_value"


def order_bounded(df: DataFrame, *columns: str) -> DataFrame:
    """Order a result whose row count has a fixed bound, in one partition.

    For results keyed by calendar month (at most 12 rows for each of the years
    1 to 9999, times a small fixed key such as a value band) or by a fixed list
    of names; the bound does not grow with the data. Ordering such a result in
    one partition after a small shuffle skips the sampling job that a
    range-partitioned sort runs.
    """
    return df.repartition(1).sortWithinPartitions(*columns)


def top_k(df: DataFrame, measure: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties broken by ascending ``key``."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first()).limit(k)


def rank_desc(df: DataFrame, measure: str, rank_col: str = "rank") -> DataFrame:
    """Add SQL ``RANK()`` by descending ``measure`` (nulls last): ties share the lowest rank, then it skips.

    The ranked values are checkpointed so the partition counts and the ranks
    come from the same partitioning; the checkpoint also cuts the lineage.
    """
    order = F.col(_V).desc_nulls_last()
    values = df.groupBy(F.col(measure).alias(_V)).agg(F.count(F.lit(1)).alias(_N))
    ordered = values.repartitionByRange(order).select("*", F.spark_partition_id().alias(_PID)).checkpoint()
    counts = sorted((r[0], r[1]) for r in ordered.groupBy(_PID).agg(F.sum(_N)).collect())
    offsets, seen = [], 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(seen)]
        seen += n
    offset_of = F.coalesce(F.try_element_at(F.create_map(*offsets), F.col(_PID)), F.lit(0)) if offsets else F.lit(0)
    greater = Window.partitionBy(_PID).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(_N).over(greater), F.lit(0))
    ranks = ordered.select(_V, (offset_of + before + 1).cast("int").alias(rank_col))
    joined = df.join(ranks, df[measure].eqNullSafe(ranks[_V]))
    return joined.select(*[df[c] for c in df.columns], rank_col)
