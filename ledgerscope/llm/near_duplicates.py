"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every document's distinct shingles get a SuperMinHash signature. An element
   holds a rank in every signature slot: its permutation says which slot it
   enters first, second and so on. A slot keeps its lowest entry. The ranks of
   an element exclude each other, which lowers the variance against independent
   hashes, and a document is done as soon as later ranks can't win a slot.
2. Documents with equal shingle sets form one class, represented by its
   smallest id. Only representatives go on, so copies cost nothing further.
3. Bands of the signatures put similar representatives into common buckets.
4. Candidate pairs are confirmed on their full shingle sets.
5. Confirmed links are grouped by union-find within partitions, then across.

A bucket's members are first compared with its smallest member. Where that
leaves a bucket in several groups, members of different groups are compared too,
so no link is lost by comparing with one member only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerscope.operators.graph import connected_components

from .tables import join_dealt, stored
from .words import mixed, text_chunks, window_fingerprints, word_fingerprints

#: Two documents with similarity 0.8 share no bucket with a probability of 5 in a million.
BANDS, BAND_ROWS = 40, 6
SLOTS = BANDS * BAND_ROWS

#: Comparisons with one document that a task handles before others share them.
GROUP_PAIRS = 500

#: Members up to which a bucket's pairs are listed; larger buckets are compared in blocks of at most so many documents.
LISTED, BLOCK = 16, 500

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Orders in which elements enter the slots; an element uses the one that its hash names.
_ORDERS = np.argsort(np.random.default_rng(7).random((16_384, SLOTS), dtype=np.float32), axis=1).astype(np.uint8)


def shingle_sets(offsets: np.ndarray, raw: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and the index of each text's first one with the total at the end.

    A shingle is ``size`` consecutive words with A-Z in lower case. A text with
    fewer words has all of them as its only shingle; without words it has none.
    """
    words, _, _, firsts = word_fingerprints(offsets, raw, lower=True)
    n = np.diff(firsts)
    rows = np.repeat(np.arange(len(n)), n)
    codes = window_fingerprints(words, size)
    same = rows[: len(codes)] == rows[size - 1 :] if len(codes) else np.zeros(0, bool)
    codes, owners = codes[same], rows[: len(codes)][same]
    for short in range(1, size):
        at = np.flatnonzero(n == short)
        if len(at):
            codes = np.concatenate((codes, window_fingerprints(words, short)[firsts[at]]))
            owners = np.concatenate((owners, at))
    order = np.lexsort((codes, owners))
    codes, owners = codes[order], owners[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    return codes[new], np.searchsorted(owners[new], np.arange(len(n) + 1))


def signatures(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set, one row of ``SLOTS`` values. An entry is its rank, then random bits."""
    sets = len(firsts) - 1
    out = np.full((sets, SLOTS), np.iinfo(np.uint64).max, dtype=np.uint64)
    slots = out.reshape(-1)
    rows = np.repeat(np.arange(sets), np.diff(firsts))
    hashes = mixed(codes ^ _ODD)
    orders = (hashes & np.uint64(len(_ORDERS) - 1)).astype(np.int64)
    for rank in range(SLOTS):
        entry = mixed(hashes + np.uint64(rank * int(_ODD) % 2**64)) >> np.uint64(8) | np.uint64(rank << 56)
        np.minimum.at(slots, rows * SLOTS + _ORDERS[orders, rank], entry)
        waiting = out.max(axis=1) >= np.uint64((rank + 1) << 56)  # a later rank can still win one of their slots
        keep = waiting[rows]
        if not keep.all():
            hashes, orders, rows = hashes[keep], orders[keep], rows[keep]
        if not len(rows):
            break
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_ROWS):
        keys = mixed(keys * _ODD + parts[:, :, i])
    return keys


def sketch(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set_a, set_b, bands) of every document; the two hashes together identify the shingle set."""
    longs = [StructField(name, LongType()) for name in ("n_shingles", "set_a", "set_b")]
    schema = StructType([StructField("id", docs.schema[id_col].dataType), *longs, StructField("bands", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, raw in text_chunks(batch.column(text_col)):
                codes, firsts = shingle_sets(offsets, raw, shingle_words)
                n = np.diff(firsts)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(codes + np.uint64(salt))))) for salt in (1, 2)]
                hashes = [pa.array((s[firsts[1:]] - s[firsts[:-1]]).view(np.int64)) for s in sums]
                keys = band_keys(signatures(codes, firsts)).reshape(-1).view(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * BANDS), pa.array(keys))
                ids = batch.column(id_col).slice(first, len(n))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), *hashes, bands], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The (src, dst) pairs whose shingle sets share at least ``percent`` % of their union.

    All pairs of one ``dst`` go to the tasks that hold its set; many pairs are
    spread over several. ``texts`` has (id, text).
    """
    parts = pairs.groupBy("dst").agg(F.ceil(F.count("*") / GROUP_PAIRS).cast("int").alias("parts"))
    left = (
        pairs.join(parts, "dst")
        .withColumn("part", F.pmod(F.xxhash64("src"), F.col("parts")).cast("int"))
        .join(texts.withColumnRenamed("id", "src"), "src")
        .select("dst", "part", "src", "text")
    )
    right = parts.select("dst", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(
        texts.withColumnRenamed("id", "dst"), "dst"
    )
    both = left.unionByName(right.select("dst", "part", F.lit(None).cast(pairs.schema["src"].dataType).alias("src"), "text"))
    schema = StructType([pairs.schema["src"], pairs.schema["dst"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sets = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            dst, part, src = (batch.column(i).to_pylist() for i in range(3))
            for first, offsets, raw in text_chunks(batch.column(3)):
                codes, firsts = shingle_sets(offsets, raw, shingle_words)
                for i in range(len(firsts) - 1):
                    row, own = first + i, codes[firsts[i] : firsts[i + 1]]
                    if (dst[row], part[row]) != key:
                        key, sets = (dst[row], part[row]), []
                    if src[row] is None:
                        sets.append(own.copy())
                        continue
                    for other in sets:
                        small, large = (own, other) if len(own) < len(other) else (other, own)
                        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                        common = int((large[at] == small).sum())
                        if 100 * common >= percent * (len(own) + len(other) - common):
                            found.append((src[row], dst[row]))
            if found:
                ends = list(zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(e, batch.column(0).type) for e in ends], schema.names)

    dealt = both.repartition("dst", "part").sortWithinPartitions("dst", "part", F.asc_nulls_first("src"))
    return dealt.mapInArrow(run, schema)


def linked_in_blocks(entries: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between different groups of the same bucket, compared inside tasks so that only links leave them.

    ``entries`` has (bucket, id, group, main), ``main`` being the bucket's
    largest group. Members outside of it are compared with all members. Of a
    document's links to one group, one is returned per block: (src, dst).
    """
    apart = F.col("group") != F.col("main")
    parts = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = entries.groupBy("bucket").agg(parts(F.count("*")).alias("rows"), parts(F.count_if(apart)).alias("columns"))
    sized = join_dealt(entries, sizes, "bucket", "id")
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    side = lambda df, number, i, j: (
        df.select("*", F.explode(i).alias("i")).select("bucket", "i", F.explode(j).alias("j"), F.lit(number).alias("side"), "id", "group")
    )
    both = side(sized.where(apart), 0, own("columns"), every("rows")).unionByName(side(sized, 1, every("columns"), own("rows")))
    dealt = both.join(texts, "id").select("bucket", "i", "j", "side", "id", "group", "text")
    schema = StructType([StructField(name, entries.schema["id"].dataType) for name in ("src", "dst")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, index = None, [], None
        for batch in batches:
            found = []
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            sides, ids, groups = (batch.column(i).to_pylist() for i in (3, 4, 5))
            for first, offsets, raw in text_chunks(batch.column(6)):
                codes, firsts = shingle_sets(offsets, raw, shingle_words)
                for i in range(len(firsts) - 1):
                    row, own_codes = first + i, codes[firsts[i] : firsts[i + 1]]
                    if keys[row] != key:
                        key, held, index = keys[row], [], None
                    if sides[row] == 0:
                        held.append((ids[row], groups[row], own_codes.copy()))
                        continue
                    if not held:
                        continue
                    if index is None:
                        counts = np.array([len(c) for _, _, c in held])
                        all_codes = np.concatenate([c for _, _, c in held])
                        order = np.argsort(all_codes)
                        index = all_codes[order], np.repeat(np.arange(len(held)), counts)[order], counts, np.array([g for _, g, _ in held])
                    sorted_codes, owners, counts, held_groups = index
                    low, high = (np.searchsorted(sorted_codes, own_codes, side=s) for s in ("left", "right"))
                    hits = high - low
                    at = np.arange(hits.sum()) + np.repeat(low - (np.cumsum(hits) - hits), hits)
                    common = np.bincount(owners[at], minlength=len(held))
                    near = (100 * common >= percent * (len(own_codes) + counts - common)) & (held_groups != groups[row])
                    linked = np.flatnonzero(near)
                    found += [(ids[row], held[linked[k]][0]) for k in np.unique(held_groups[linked], return_index=True)[1]]
            if found:
                ends = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(e, batch.column(4).type) for e in ends], schema.names)

    return dealt.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "side").mapInArrow(run, schema)


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: union-find within each partition links nodes to the smallest one of their tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(x):
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
            if len(parent) > 1_000_000:
                yield rows(parent, root, batch.schema)
                parent.clear()
        if parent:
            yield rows(parent, root, edge_type)

    def rows(parent, root, types) -> pa.RecordBatch:
        nodes = [x for x in parent if root(x) != x]
        return pa.RecordBatch.from_arrays([pa.array(c, types.field(0).type) for c in (nodes, [root(x) for x in nodes])], ["src", "dst"])

    edges = edges.select("src", "dst")
    edge_type = to_arrow_schema(edges.schema)
    return edges.mapInArrow(run, edges.schema)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    Returns (id, n_shingles, component_id, kept), one row per document.
    ``component_id`` is the smallest id that is reachable over links, and
    ``kept`` marks the document that has it. Documents without words link with
    nothing. Rows without an id are left out; rows that repeat stay.
    """
    read = docs.where(F.col(id_col).isNotNull()).select(id_col, text_col)
    sketches = stored(sketch(read, shingle_words, id_col, text_col))
    filled = sketches.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("id", "bands")).alias("first"))
        .select("set_a", "set_b", "n_shingles", "first.id", "first.bands")
    )
    entries = classes.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = stored(entries.join(shared.select("bucket", "hub"), "bucket"))

    pairs = members.where("id != hub").select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct()
    wanted = members.select("id").distinct()
    texts = stored(read.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(wanted, "id", "left_semi"))
    links = stored(confirmed(stored(pairs), texts, shingle_words, percent))
    groups = connected_components(spanning_forest(links)).checkpoint()

    # Buckets that are still in several groups: compare across them, smaller groups with all others.
    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", "hub", F.coalesce("component", "id").alias("group")
    )
    sizes = grouped.groupBy("bucket", "group").agg(F.count("*").alias("size"))
    largest = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("size", "group")).alias("most"), F.sum("size").alias("members"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    split = stored(grouped.join(largest.select("bucket", "members", F.col("most.group").alias("main")), "bucket"))
    listed = split.where(F.col("members") <= LISTED)
    apart = (
        listed.where("group != main").alias("a").join(listed.alias("b"), "bucket")
        .where("a.group != b.group and a.id != b.hub and b.id != a.hub")
        .select(F.greatest("a.id", "b.id").alias("src"), F.least("a.id", "b.id").alias("dst"))
        .distinct()
    )
    more = confirmed(stored(apart), texts, shingle_words, percent).unionByName(
        linked_in_blocks(split.where(F.col("members") > LISTED), texts, shingle_words, percent)
    )
    groups = connected_components(spanning_forest(links.unionByName(more)))

    labels = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    return sketches.join(labels, ["set_a", "set_b", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
