"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Each is the majority among the hashes of the
document's word shingles, so similar documents differ in few bits. To find
fingerprints that differ in at most 4 without comparing all, they are split
into 7 blocks: 4 differences leave at least 3 blocks untouched. Fingerprints
are therefore joined on every choice of 3 blocks, 27 or more bits that must be
equal, and the true distance is then counted.

Equal fingerprints are one node from the start, so copies cost nothing. Where
many different ones share a choice of blocks, they are dealt to cells of
bounded size in which every two of them meet, and a cell returns one link per
node at most, not all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from ledgerscope.operators.graph import connected_components

from .tables import replace_column, slices, stored

#: Most differing bits of two linked fingerprints, and the blocks that a fingerprint is split into.
DISTANCE, BLOCKS = 4, 7

#: Fingerprints of one part of a crowded group; two parts meet in a cell.
PART = 500

#: Bytes of a text whose words are held at once.
PIECE = 1_000_000

_SEED = 42
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text; A-Z count as a-z, and a text without words has 0."""
    counts, shingles, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        blank = _BLANK.search(text, start + PIECE)
        end = blank.start() if blank else len(text)
        words += text[start:end].lower().split()
        last, start = end == len(text), end
        size = min(shingle_words, len(words)) if last and not shingles else shingle_words
        if not size or len(words) < size:
            continue
        joined = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(_SEED)), dtype=">u8", count=len(words) - size + 1)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        shingles += len(hashes)
        words = words[len(hashes) :]
    return int.from_bytes(np.packbits(2 * counts > shingles).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = 5, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its ``fingerprint``, a 64-bit integer. Shingles that repeat count each time."""

    def values(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.large_binary())], pa.int64())

    return replace_column(docs, text_col, StructField("fingerprint", LongType()), lambda: values)


def forest(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """For each node, the smallest one that it is linked to directly or through others."""
    label = np.arange(nodes)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        for ends in (left, right, label[left], label[right]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links(classes: DataFrame) -> DataFrame:
    """(src, dst) links that connect the (id, fingerprint) rows within the distance, at most one per node and cell."""
    ends = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(block, BLOCKS - DISTANCE)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    entries = classes.select("id", "fingerprint", F.inline(choices))
    crowds = entries.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # Both sides have many rows per fingerprint, but Spark estimates their size as if it were one. Without the
    # hint it would broadcast one of them. The cells are then dealt out, as a crowd may have many.
    cell = ["choice", "bits", "i", "j"]
    cells = (
        entries.join(crowds.select("choice", "bits", parts.alias("parts")).hint("merge"), ["choice", "bits"])
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("id", "fingerprint", "choice", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .repartition(*cell)
        .groupBy(*cell)
        .agg(F.collect_list("id").alias("ids"), F.collect_list("fingerprint").alias("fingerprints"))
    )
    node = classes.schema["id"].dataType
    schema = StructType([StructField("src", node), StructField("dst", node)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "fingerprints", 400_000):
                lists = part.column("fingerprints")
                values = lists.flatten().to_numpy().view(np.uint64)
                last = np.repeat(np.cumsum(pc.list_value_length(lists).to_numpy()), pc.list_value_length(lists).to_numpy())
                found, left, step = [], np.arange(len(values)), 0
                while len(left):
                    near = np.bitwise_count(values[left] ^ values[left + step]) <= DISTANCE if step else np.zeros(len(left), bool)
                    found.append(np.stack((left[near], left[near] + step)))
                    step += 1
                    left = left[left + step < last[left]]
                label = forest(*np.concatenate(found, axis=1), len(values)) if found else np.zeros(0, int)
                linked = np.flatnonzero(label != np.arange(len(label)))
                ids = part.column("ids").flatten()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(label[linked]))], schema.names)

    return cells.select("ids", "fingerprints").mapInArrow(run, schema).distinct()


def fingerprint_groups(docs: DataFrame, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most 4 bits, directly or through others.

    Returns (id, fingerprint, component_id), one row per document. The
    fingerprint is written as 16 hexadecimal digits, and ``component_id`` is the
    smallest id of the group. Texts without words form a group like any other.
    Rows without an id are left out; rows that repeat stay.
    """
    read = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(with_fingerprints(read, shingle_words))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = connected_components(stored(links(classes)))
    labels = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    # Both sides have up to a row per document, so neither is broadcast.
    return prints.join(labels.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
