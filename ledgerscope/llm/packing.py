"""Packing of tokenised documents into training sequences of a fixed capacity.

Documents longer than a sequence are cut into full pieces, of which only the
first may be shorter. The pieces are then packed by bounded-space online
best-fit: each task keeps a fixed number of open sequences in a bitset keyed by
free space, puts a piece where it leaves the least space, and closes the
fullest sequence when it has too many open. Pieces arrive in blocks, largest
first, so that small ones fill the gaps of large ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from .tables import slices, stored
from .tokens import PIECES, vocabulary

#: Tokens that one packing task handles. It leaves at most its open sequences part-filled.
TASK_TOKENS = 2**25


@lru_cache(maxsize=2)
def fast_encoder(tokenizer_file: str) -> Callable[[str], Sequence[int]]:
    """Encodes a text with the vocabulary file by the tiktoken library, which yields the same ids.

    The library refuses about a million blanks in a row; such texts are
    encoded by the vocabulary itself.
    """
    known = vocabulary(tokenizer_file)
    ranks = {token: i for i, token in known.bytes_of.items() if i not in known.special.values()}
    if known.joined != sorted(known.joined):
        raise ValueError(f"{tokenizer_file} does not number its tokens in merge order")
    library = tiktoken.Encoding(tokenizer_file, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=known.special)

    def encode(text: str) -> Sequence[int]:
        try:
            return library.encode(text, allowed_special="all")
        except ValueError:
            return known.encode(text)

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null text is empty.
    Returns (id, piece, start, length, ids_crc32), one row per piece. The
    checksum covers the ids as little-endian unsigned 32-bit numbers.
    """
    id_field = docs.schema[id_col]
    schema = StructType(
        [id_field, StructField("piece", IntegerType())] + [StructField(n, LongType()) for n in ("start", "length", "ids_crc32")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = fast_encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, text_col):
                rows, found = [], []
                for row, text in enumerate(part.column(text_col).to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                    first = len(ids) % capacity or capacity
                    cuts = [0, *range(first, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append(row)
                        found.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                columns = [pa.array(c) for c in np.array(found, dtype=np.int64).reshape(-1, 4).T]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col).take(pa.array(rows, pa.int64())), columns[0].cast(pa.int32()), *columns[1:]], schema.names
                )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


class OpenSequences:
    """Best-fit over at most ``limit`` open sequences, found through a bitset of their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0  # bit s is set if an open sequence has s tokens left
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        sequence = self.at[space].pop()
        self.open -= 1
        if not self.at[space]:
            self.free ^= 1 << space
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into a sequence; returns the sequence's number and the piece's offset in it."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.at[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
        return sequence, self.capacity - space


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, open_sequences: int = 1024, task_tokens: int = TASK_TOKENS, length_col: str = "length"
) -> DataFrame:
    """Assign every piece a sequence and its offset there; sequences have no gaps.

    ``pieces`` is read twice and should be stored. All columns are kept, and
    ``sequence_id`` and ``offset`` are added or replaced. A length below 1 or
    above ``capacity`` is an error.
    """
    total = pieces.agg(F.sum(F.col(length_col).cast("long"))).first()[0] or 0
    kept = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    schema = StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task = OpenSequences(capacity, open_sequences), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, 4 * open_sequences):
                block = batch.slice(first, 4 * open_sequences)
                lengths = np.asarray(block.column(length_col))
                if lengths.min() < 1 or lengths.max() > capacity:
                    raise ValueError(f"a piece has fewer than 1 or more than {capacity} tokens")
                order = np.argsort(-lengths, kind="stable")
                placed = np.array([sequences.place(n) for n in lengths[order].tolist()], dtype=np.int64)
                block = block.take(pa.array(order))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(placed[:, 0] + task), pa.array(placed[:, 1])], schema.names)

    return pieces.select([f.name for f in kept]).repartition(1 + total // task_tokens).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, open_sequences: int = 1024, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenise, cut and pack all documents.

    Returns one row per piece: (id, piece, start, length, ids_crc32,
    sequence_id, offset). An empty table gives no rows; rows that repeat are
    packed as often as they occur.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col))
    return pack_pieces(pieces, capacity, open_sequences)
