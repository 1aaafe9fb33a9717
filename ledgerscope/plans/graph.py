"""Transfer-graph analyses: where scam money flows, address components and address rank.

Edges come from valid transactions: sender (field 5) to recipient (field 6),
exact text, both non-empty. ``transactions`` is ``valid_transactions`` output,
which carries ``from_address``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators import graph as G


def transfer_edges(transactions: DataFrame, positive_value_only: bool = False) -> DataFrame:
    """Distinct (src, dst) sender-recipient pairs with both addresses non-empty."""
    rows = transactions.where((F.col("from_address") != "") & (F.col("to_address") != ""))
    if positive_value_only:
        rows = rows.where(F.col("value") > 0)
    return rows.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).distinct()


def weighted_transfer_edges(transactions: DataFrame) -> DataFrame:
    """(src, dst, weight): transactions per ordered pair of different, non-empty addresses."""
    rows = transactions.where(
        (F.col("from_address") != "") & (F.col("to_address") != "") & (F.col("from_address") != F.col("to_address"))
    )
    return rows.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def scam_fund_flow_hops(transactions: DataFrame, scams: DataFrame, max_hops: int = 3) -> DataFrame:
    """Non-seed addresses within ``max_hops`` transfers downstream of a reported scam address.

    Seeds are the distinct non-empty addresses of valid scam lines. Edges carry
    value above zero. ``hop`` is the shortest path length from any seed and
    ``n_paying_seeds`` the number of seeds reaching the address within
    ``max_hops``.
    """
    seeds = scams.where(F.col("address") != "").select(F.col("address").alias("seed")).distinct()
    pairs = G.reachable_within(transfer_edges(transactions, positive_value_only=True), seeds, max_hops)
    not_seed = pairs.join(seeds.withColumnRenamed("seed", "node"), "node", "left_anti")
    return not_seed.groupBy(F.col("node").alias("address")).agg(
        F.min("hop").cast("int").alias("hop"),
        F.count_distinct("seed").alias("n_paying_seeds"),
    )


def transfer_graph_components(transactions: DataFrame) -> DataFrame:
    """Each address with its undirected component (smallest address) and the component's size."""
    labels = G.connected_components(transfer_edges(transactions))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("address"), F.col("component").alias("component_id"), "component_size"
    )


def address_rank(transactions: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """Random-surfer importance of each address in the weighted directed transfer graph."""
    ranks = G.pagerank(weighted_transfer_edges(transactions), damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("address"), "score")
