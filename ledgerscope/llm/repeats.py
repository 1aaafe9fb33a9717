"""Removal of passages that repeat earlier documents, found with prefix-partitioned suffix trees.

The suffixes of all documents, cut to the shortest passage that counts, form one
suffix tree. Its nodes at that depth are the passages that occur more than
once; neighbouring ones join to maximal repeats. The tree is built in parts:

1. A suffix's prefix runs up to its anchor: the run of a few words with the
   smallest hash in the passage. Such prefixes vary in length, and consecutive
   suffixes mostly end theirs at the same anchor, so they travel as one string.
   Equal passages have equal anchors.
2. Anchors that occur in one document only are dropped. This leaves about a
   twentieth of the positions to count, and only shared text to compare.
3. The suffixes of an anchor form one subtree. Tasks build as many subtrees at
   once as fit a fixed size, by sorting suffixes with doubled ranks.
4. Where an anchor has too many suffixes for one task, their prefixes are
   extended to the whole passage. Such a node needs no tree: a grouped minimum,
   combined before the shuffle, finds its first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from .tables import join_dealt, stored
from .words import text_chunks, window_fingerprints, word_fingerprints

#: Consecutive suffixes sent as one string, at most.
RUN = 64
#: Documents with an anchor from which on its suffixes get longer prefixes.
WIDE = 2_000
#: Suffixes whose subtrees are built at once.
TREE_SUFFIXES = 200_000


def passage_anchors(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, row, anchor) of every passage of ``size`` words that lies in one row."""
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    short = max(1, size // 6)
    least, have, want = window_fingerprints(words, short), 1, size - short + 1
    while have < want and len(least):
        step = min(have, want - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    at = np.flatnonzero(rows[: len(least)] == rows[size - 1 :]) if len(least) else np.zeros(0, np.int64)
    return at, rows[at], least[at]


def document_anchors(docs: DataFrame, size: int) -> DataFrame:
    """(id, anchor) of all documents, each anchor once per document."""
    schema = StructType([StructField("id", LongType()), StructField("anchor", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for first, offsets, raw in text_chunks(batch.column(1)):
                words, _, _, firsts = word_fingerprints(offsets, raw)
                _, rows, anchors = passage_anchors(words, firsts, size)
                order = np.lexsort((anchors, rows))
                rows, anchors = rows[order], anchors[order]
                new = np.ones(len(rows), dtype=bool)
                new[1:] = (rows[1:] != rows[:-1]) | (anchors[1:] != anchors[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + rows[new]]), pa.array(anchors[new].view(np.int64))], schema.names)

    return docs.select("id", "text").mapInArrow(run, schema)


def shared_suffixes(docs: DataFrame, size: int) -> DataFrame:
    """The suffixes whose anchor is shared: (key, part, id, version, start, n, words).

    ``docs`` has (id, text, version, shared, wide), the last two being arrays of
    anchors. A row holds ``n`` consecutive suffixes with the fingerprints of
    their words. For a wide anchor it is one suffix, keyed by the whole passage
    and without words, and its part spreads equal keys over tasks.
    """
    longs = [StructField(name, LongType()) for name in ("key", "part", "id", "version")]
    ints = [StructField(name, IntegerType()) for name in ("start", "n")]
    schema = StructType([*longs, *ints, StructField("words", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = np.asarray(batch.column(0)), np.asarray(batch.column(2))
            for first, offsets, raw in text_chunks(batch.column(1)):
                words, _, _, firsts = word_fingerprints(offsets, raw)
                at, rows, anchors = passage_anchors(words, firsts, size)
                lists = [batch.column(i).slice(first, len(firsts) - 1).flatten() for i in (3, 4)]
                shared, wide = (np.isin(anchors, np.asarray(x).view(np.uint64)) for x in lists)

                one = np.flatnonzero(wide)
                keys = window_fingerprints(words, size)[at[one]].view(np.int64)
                starts, owner = at[one] - firsts[rows[one]], first + rows[one]
                yield batch_of(keys, ids[owner] % 64, ids[owner], versions[owner], starts, np.zeros(len(one)), [b""] * len(one))

                some = np.flatnonzero(shared & ~wide)
                fresh = np.ones(len(some), dtype=bool)
                fresh[1:] = (np.diff(at[some]) != 1) | (np.diff(rows[some]) != 0) | (anchors[some[1:]] != anchors[some[:-1]])
                begins = np.flatnonzero(fresh)
                place = np.arange(len(some)) - np.repeat(begins, np.diff(np.append(begins, len(some))))
                begins = np.flatnonzero(place % RUN == 0)
                n = np.diff(np.append(begins, len(some)))
                runs = some[begins]
                strings = [words[a : a + k].tobytes() for a, k in zip(at[runs].tolist(), (n + size - 1).tolist(), strict=True)]
                starts, owner = at[runs] - firsts[rows[runs]], first + rows[runs]
                yield batch_of(anchors[runs].view(np.int64), np.zeros(len(runs)), ids[owner], versions[owner], starts, n, strings)

    def batch_of(key, part, ids, version, start, n, words) -> pa.RecordBatch:
        columns = [pa.array(np.asarray(c, dtype=np.int64)) for c in (key, part, ids, version)]
        columns += [pa.array(np.asarray(c, dtype=np.int32)) for c in (start, n)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary())], schema.names)

    return docs.select("id", "text", "version", "shared", "wide").mapInArrow(run, schema)


def suffix_classes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The node at depth ``size`` below which each suffix lies: suffixes with equal first words have equal numbers.

    Suffixes are ranked by their first word, then by twice as many words at a
    time, as in building a suffix array.
    """
    ranks = np.unique(words, return_inverse=True)[1]
    have = 1
    while 2 * have <= size:
        pairs = ranks[: len(ranks) - have] * len(words) + ranks[have:]
        ranks, have = np.unique(pairs, return_inverse=True)[1], 2 * have
    return ranks[starts] * len(words) + ranks[starts + size - have]


def repeats_in_trees(suffixes: DataFrame, size: int) -> DataFrame:
    """Build the subtrees, and return the runs of suffixes that also start in a document with a smaller id.

    Rows are (id, version, start, n, key). ``key`` is null for these; suffixes
    of wide anchors pass through with their key.
    """
    schema = StructType(
        [StructField(n, LongType()) for n in ("id", "version")] + [StructField(n, IntegerType()) for n in ("start", "n")]
        + [StructField("key", LongType())]
    )

    def grow(table: pa.Table) -> pa.RecordBatch:
        ids, versions, first, n = (table.column(name).to_numpy() for name in ("id", "version", "start", "n"))
        words = np.frombuffer(b"".join(table.column("words").to_pylist()), dtype=np.uint64)
        begins = np.cumsum(n) - n
        place = np.arange(n.sum()) - np.repeat(begins, n)
        runs = np.repeat(np.arange(len(n)), n)
        classes = suffix_classes(words, np.repeat(begins + np.arange(len(n)) * (size - 1), n) + place, size)
        order = np.lexsort((ids[runs], classes))
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = classes[order[1:]] != classes[order[:-1]]
        least = np.empty(len(order), dtype=np.int64)
        least[order] = ids[runs[order[np.flatnonzero(fresh)]]][np.cumsum(fresh) - 1]
        found = np.flatnonzero(ids[runs] > least)
        new = np.ones(len(found), dtype=bool)
        new[1:] = (np.diff(found) != 1) | (np.diff(runs[found]) != 0)
        heads = np.flatnonzero(new)
        at = found[heads]
        start = (first[runs[at]] + place[at]).astype(np.int32)
        columns = [ids[runs[at]], versions[runs[at]], start, np.diff(np.append(heads, len(found))).astype(np.int32)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(at), pa.int64())], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size_now = [], 0
        for batch in batches:
            n = np.asarray(batch.column("n"))
            passed = batch.filter(pa.array(n == 0))
            if passed.num_rows:
                yield pa.RecordBatch.from_arrays([passed.column(name) for name in schema.names], schema.names)
            batch = batch.filter(pa.array(n > 0))
            while batch.num_rows:
                keys, n = np.asarray(batch.column("key")), np.asarray(batch.column("n"))
                cut = batch.num_rows
                full = int(np.searchsorted(np.cumsum(n), TREE_SUFFIXES - size_now))
                last = keys[full - 1] if 0 < full < batch.num_rows else waiting[-1].column("key")[-1].as_py() if waiting else keys[0]
                if full < batch.num_rows:
                    others = np.flatnonzero(keys[full:] != last)  # an anchor's suffixes stay together
                    cut = full + int(others[0]) if len(others) else batch.num_rows
                if cut:
                    waiting.append(batch.slice(0, cut))
                    size_now += int(n[:cut].sum())
                if cut < batch.num_rows:
                    yield grow(pa.Table.from_batches(waiting))
                    waiting, size_now = [], 0
                batch = batch.slice(cut)
        if waiting:
            yield grow(pa.Table.from_batches(waiting))

    return suffixes.repartition("key", "part").sortWithinPartitions("key").mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All passages of at least ``min_words`` words whose windows also start in a document with a smaller id.

    Returns (id, version, start, n): ``n`` consecutive windows of ``min_words``
    words from word ``start`` on; ``version`` is the hash of the text, which
    tells rows with equal ids apart. Rows without an id or text have none.
    """
    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    anchors = stored(document_anchors(read, min_words))
    common = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("times")).where("low < high")
    wide = F.col("times") > WIDE
    by_document = (
        anchors.join(common.select("anchor", "times"), "anchor")
        .groupBy("id")
        .agg(F.collect_list(F.when(~wide, F.col("anchor"))).alias("shared"), F.collect_list(F.when(wide, F.col("anchor"))).alias("wide"))
    )
    suffixes = shared_suffixes(read.withColumn("version", F.xxhash64("text")).join(by_document, "id"), min_words)
    found = stored(repeats_in_trees(suffixes, min_words))
    passages = found.where("key is null").drop("key")
    single = found.where("key is not null")
    first = single.groupBy("key").agg(F.min("id").alias("first"))
    more = join_dealt(single, first, "key", "id").where("id > first").select("id", "version", "start", F.lit(1).alias("n"))
    return passages.unionByName(more)


def remove_repeats(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cut the repeated passages out of every document; the one with the smallest id keeps its copy.

    Returns (id, text, n_words, n_removed) and then the columns named in
    ``carry``, one row per row of ``docs``. A text
    that loses words has the others joined by single blanks; all other texts
    stay as they are, null ones included. Ids must be whole numbers.
    """
    passages = (
        repeated_passages(docs, min_words, id_col, text_col)
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("start", "n")).alias("passages"))
    )
    schema = StructType(
        [docs.schema[id_col], StructField(text_col, StringType())]
        + [StructField(n, LongType()) for n in ("n_words", "n_removed")]
        + [docs.schema[name] for name in carry]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, passages = batch.column(1), batch.column(2)
            for first, offsets, raw in text_chunks(texts):
                _, starts, ends, firsts = word_fingerprints(offsets, raw)
                here = passages.slice(first, len(firsts) - 1)
                parts = here.flatten()
                owner = np.repeat(np.arange(len(here)), np.asarray(here.value_lengths().fill_null(0)))
                begin = firsts[owner] + np.asarray(parts.field(0), dtype=np.int64)
                change = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + np.asarray(parts.field(1), dtype=np.int64) + min_words - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[firsts])
                out = texts.slice(first, len(here)).to_pylist()
                for row in np.flatnonzero(removed):
                    kept = firsts[row] + np.flatnonzero(~gone[firsts[row] : firsts[row + 1]])
                    words = [raw[a:b].tobytes() for a, b in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)]
                    out[row] = b" ".join(words).decode()
                columns = [pa.array(out, pa.string()), pa.array(np.diff(firsts)), pa.array(removed)]
                row_id, *carried = (batch.column(i).slice(first, len(here)) for i in (0, *range(3, batch.num_columns)))
                yield pa.RecordBatch.from_arrays([row_id, *columns, *carried], schema.names)

    carried = {f"_{i}": F.col(name) for i, name in enumerate((id_col, text_col, *carry))}
    read = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), *(c.alias(name) for name, c in carried.items())
    )
    first, text, *others = carried
    return read.join(passages, ["id", "version"], "left").select(first, text, "passages", *others).mapInArrow(run, schema)
