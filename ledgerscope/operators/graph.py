"""Graph algorithms over edge tables, as iterated joins and aggregates.

Edges are DataFrames with ``src`` and ``dst`` string columns (plus ``weight``
for ranking). Every round is one or two joins and a grouped aggregate, so each
node's work is spread by key and a high-degree node is combined map-side before
its shuffle; adaptive execution splits a skewed join partition. Each round's
state is checkpointed to the cluster's checkpoint folder, which bounds the
lineage and lets a lost executor recompute only the current round. The driver
only sees one number per round (rows changed, or the rank change).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, once each, without self-loops."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    return (
        both.join(least, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. ``src`` is the larger end of each edge."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    others = edges.join(least, "src").where(F.col("dst") > F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Alternates two rewrites of the edges that keep the components: large-star
    and small-star. The edges become one star per component, after a number of
    rounds that grows with the logarithm of the graph's size even for long
    chains. Stops when a round changes no edge. Returns (node, component).
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    stars = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    # A round that changes nothing keeps the number of edges and the sum of their hashes.
    state = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
    before, after = None, state(stars)
    while before != after:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, after = after, state(stars)
    return nodes.join(stars.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def reachable_within(edges: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Every (seed, node) pair with a directed path of 1 to ``max_hops`` edges, and its shortest length.

    Breadth-first from all seeds at once: each round extends only the pairs
    first reached in the previous round, and drops pairs already reached.
    ``seeds`` has a ``seed`` column. Returns (seed, node, hop).
    """
    adj = edges.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    frontier = seeds.select("seed", F.col("seed").alias("node")).distinct()
    reached = frontier.select("seed", "node", F.lit(0).alias("hop")).checkpoint()
    try:
        for hop in range(1, max_hops + 1):
            step = frontier.join(adj, frontier.node == adj.src).select("seed", F.col("dst").alias("node")).distinct()
            new = step.join(reached, ["seed", "node"], "left_anti").checkpoint()
            if new.isEmpty():
                break
            reached = reached.unionByName(new.withColumn("hop", F.lit(hop))).checkpoint()
            frontier = new
    finally:
        adj.unpersist()
    return reached.where(F.col("hop") > 0)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """Stationary random-surfer scores of a weighted directed graph; scores sum to 1.

    ``edges`` has ``src``, ``dst`` and ``weight``. A node without out-edges
    spreads its score evenly over all nodes. Iterates until the total absolute
    change is below ``tol``, which every ``damping`` below 1 reaches. Each round is checkpointed, and one aggregate over
    it yields both the change and the dangling mass for the next round.
    Returns (node, score).
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = (
        edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")
    ).checkpoint()
    n = nodes.count()
    if n == 0:
        links.unpersist()
        return nodes.select("node", F.lit(0.0).alias("score"))
    scores = nodes.select("node", "has_out", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = scores.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    try:
        while True:
            contrib = (
                links.join(scores.select(F.col("node").alias("src"), "score"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("contrib"))
            )
            base = (1.0 - damping) / n + damping * dangling / n
            nxt = scores.join(contrib, "node", "left").select(
                "node",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("contrib", F.lit(0.0))).alias("score"),
                F.col("score").alias("previous"),
            )
            # Each round reads the previous scores twice, so the plan would double
            # every round without a checkpoint.
            nxt = nxt.checkpoint()
            delta, dangling = nxt.agg(
                F.sum(F.abs(F.col("score") - F.col("previous"))),
                F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)),
            ).first()
            scores = nxt.drop("previous")
            if delta < tol:
                break
    finally:
        links.unpersist()
    return scores.select("node", "score")
