"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a digest, its leaf. The leaves of a group, such as a source, form
a tree in which up to 16 consecutive nodes are hashed together into their
parent. The groups' roots form one more tree, whose root stands for the whole
dataset. A row's proof holds the digests beside its path to that root, so one
row can be checked later without reading any other.

All digests are lowercase hex text of fixed width. An aligned block of 256
consecutive nodes keeps each of its levels as one string, in which a run of 16
is a substring: hashing it gives the parent, and what flanks a node in it are
the node's siblings. The blocks' top nodes are the leaves of the next round,
until each tree has one node left. Proofs are then put together from the top
down. A block is one row of about 17 KB, so a group of any size is spread over
all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Nodes hashed into one parent, and nodes in a block, which holds two levels of runs.
FAN_OUT = 16
BLOCK = FAN_OUT**2

#: Characters of a digest.
WIDTH = 64


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each written with its length so that no two rows read alike; a null is a dash."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the dataset's root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digests(proof: Column) -> Column:
    """All digests of a proof as one string: level by level from the leaf upwards, each from left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), "")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position`` (from 0) and ``size`` within their ``tree``.

    Rows are sorted over all tasks. A tree's place in a partition follows from
    the counts of its earlier partitions.
    """
    by = [F.asc_nulls_first(c) for c in ("tree", *order)]
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    ordered = stored(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    counts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(starts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _parents(level: Column) -> Column:
    """The next level of a block: the digests of its runs, as one string."""
    run = FAN_OUT * WIDTH
    firsts = F.sequence(F.lit(0), F.ceil(F.length(level) / run).cast("int") - 1)
    return F.array_join(F.transform(firsts, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of (tree, size, position, digest, item) nodes, with their levels as strings and their top node."""
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", "item"))).alias("nodes")
    )
    leaves = grouped.select("tree", "size", "block", F.col("nodes.item").alias("items"), F.array_join("nodes.digest", "").cast("binary").alias("level_0"))
    first = leaves.withColumn("level_1", F.when(F.col("size") > 1, _parents(F.col("level_0"))))
    top = F.when(F.col("size") > FAN_OUT, _parents(F.col("level_1"))).otherwise(F.coalesce("level_1", "level_0"))
    return first.withColumn("top", top.cast("string"))


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round from the leaves upwards, and the (tree, block, digest) of each tree's root."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    rounds = []
    while True:
        rounds.append(stored(_blocks(nodes)))
        roots = rounds[-1].select("tree", "block", F.col("top").alias("digest"))
        if largest <= BLOCK:
            return rounds, roots
        largest = -(-largest // BLOCK)
        nodes = rounds[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"),
            F.col("top").alias("digest"), F.lit(None).cast("int").alias("item"),
        )


def _beside(level: str, at: Column) -> Column:
    """The digests before and after a node in its run."""
    place = F.pmod(at, F.lit(FAN_OUT))
    before = F.substring(F.col(level), (at - place) * WIDTH + 1, place * WIDTH)
    after = F.substring(F.col(level), (at + 1) * WIDTH + 1, (FAN_OUT - 1 - place) * WIDTH)
    return F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))


def _descended(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves as (item, digest, proof) with the other columns of ``above``, which has the proof of each tree's (tree, block) root."""
    for blocks in reversed(rounds):
        context = [c for c in above.columns if c not in ("tree", "block", "proof", "item", "digest")]
        at = F.col("at")
        own = (
            F.when(F.col("size") > FAN_OUT, F.array(_beside("level_0", at), _beside("level_1", F.floor(at / FAN_OUT).cast("int"))))
            .when(F.col("size") > 1, F.array(_beside("level_0", at)))
            .otherwise(F.array().cast("array<struct<before:string,after:string>>"))
        )
        nodes = above.drop("item", "digest").join(blocks.drop("top"), ["tree", "block"])
        above = nodes.select("*", F.posexplode("items").alias("at", "item")).select(
            "tree", (F.col("block") * BLOCK + at).alias("block"), "item", *context,
            F.substring("level_0", at * WIDTH + 1, F.lit(WIDTH)).cast("string").alias("digest"),
            F.concat(own, "proof").alias("proof"),
        )
    return above


def with_proofs(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Add each row's ``subroot`` (the root of its group), ``root`` and ``proof``.

    ``leaves`` has a digest per row, for example from ``leaf_digest``. Further
    columns are kept; columns of the three new names are replaced. Groups are
    ordered by name and rows by id, in both a null comes first; rows that share
    an id are ordered by their digest. A repeated row is a leaf each time. An
    empty table gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in (leaf_col, "subroot", "root", "proof")]
    rows = leaves.select(
        F.struct(F.col(group_col).alias("group")).alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
        F.struct(*(F.col(c) for c in kept)).alias("item"),
    )
    rounds, subroots = _grown(_numbered(rows, "id", "digest").drop("id"))
    groups = subroots.select(F.lit("all").alias("tree"), "digest", F.struct("tree").alias("item"), F.col("tree").alias("group"))
    upper, root = _grown(_numbered(groups, "group").drop("group"))

    nothing = F.array().cast("array<struct<before:string,after:string>>")
    proven = _descended(upper, root.select("tree", "block", nothing.alias("proof"), F.col("digest").alias("root")))
    tops = proven.select("item.tree", F.lit(0).cast("long").alias("block"), "proof", "root", F.col("digest").alias("subroot"))
    found = _descended(rounds, tops)
    columns = {c: F.col("item")[c] for c in kept} | {leaf_col: F.col("digest")}
    return found.select(*(columns[c].alias(c) for c in leaves.columns if c in columns), "subroot", "root", "proof")
