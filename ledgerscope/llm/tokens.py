"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` file.

Text is split into pieces (words with their leading blank, numbers, runs of
signs, white space), and every piece is merged on its own. Merging keeps the
symbols of a piece in a doubly linked list and the possible merges in a
priority queue by rank, leftmost first. A merge changes its neighbours, so
queue entries can go stale; they are skipped when they surface.

Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from .tables import replace_column

#: How byte-level vocabularies split text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded chunks, and pieces of them, that a Python worker remembers, about 200 bytes each.
REMEMBERED = 600_000


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of a function by argument. When it holds half of ``REMEMBERED``, the half before that goes."""

    def __init__(self, compute: Callable):
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value


class Vocabulary:
    """Merge ranks, token bytes and special tokens of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        if splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError(f"{path} splits text in an unsupported way")
        as_byte = byte_symbols()
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: bytes(as_byte[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.width = 1 + max(self.bytes_of)  # a pair of ids as one number
        self.ranks = {left * self.width + right: rank for rank, (left, right, _) in enumerate(merges)}
        self.joined = [both for _, _, both in merges]
        self.byte_ids = [0] * 256
        for char, byte in as_byte.items():
            self.byte_ids[byte] = ids[char]
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.special else None
        self._pieces = regex.compile(PIECES)
        # A piece never runs on from a visible character into white space, so text can be
        # cut there first. That holds for these two as long as no other white space occurs.
        self._chunks = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
        self._other_space = re.compile(r"[^\S \n]")
        self._encoded = Remembered(self._encode_chunk).__getitem__
        self._merged = Remembered(lambda piece: array("i", self.merge(piece.encode())).tobytes()).__getitem__  # words recur with other signs around them

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        symbols = [self.byte_ids[b] for b in piece]
        n = len(symbols)
        if n == 1:
            return symbols
        rank_of, joined, width, push, pop = self.ranks.get, self.joined, self.width, heapq.heappush, heapq.heappop
        # The rank of the merge that starts at each symbol, -1 for none. A queue entry
        # holds a rank and a place in one number; it is stale once the ranks differ.
        ranks = [rank_of(a * width + b, -1) for a, b in pairwise(symbols)]
        ranks.append(-1)
        queue = [rank * n + i for i, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            first = pop(queue)
            i = first % n
            rank = first // n
            if ranks[i] != rank:
                continue
            j = after[i]
            symbols[i] = both = joined[rank]
            symbols[j] = ranks[j] = ranks[i] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = rank_of(both * width + symbols[k])
                if rank is not None:
                    ranks[i] = rank
                    push(queue, rank * n + i)
            h = before[i]
            if h >= 0:
                rank = rank_of(symbols[h] * width + both)
                if rank is None:
                    ranks[h] = -1
                else:
                    ranks[h] = rank
                    push(queue, rank * n + h)
        return [s for s in symbols if s >= 0]

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self._merged, self._pieces.findall(chunk)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written in it are recognised."""
        out = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif part and self._other_space.search(part):
                out.extend(self._encoded(piece) for piece in self._pieces.findall(part))
            elif part:
                out.extend(map(self._encoded, self._chunks.findall(part)))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    @cached_property
    def _strings(self) -> pa.LargeBinaryArray:
        """The byte string of every id, and an empty one at the end for ids outside the vocabulary."""
        return pa.array([self.bytes_of.get(i, b"") for i in range(self.width)] + [b""], pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of token ids; ids outside the vocabulary are skipped, broken UTF-8 becomes U+FFFD."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        flat = pc.fill_null(ids.flatten(), -1).to_numpy()
        if not len(flat):
            return pa.array([""] * len(ids), pa.string())
        flat = np.where((flat < 0) | (flat >= self.width), self.width, flat)
        _, ends, data = self._strings.take(pa.array(flat)).buffers()
        # The strings lie one after the other, so a text is what lies between the ends of its tokens.
        ends = np.frombuffer(ends, np.int64)[np.concatenate(([0], np.cumsum(lengths)))]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per Python process."""
    return Vocabulary(path)


def encode_tokens(df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with its text column replaced by the array of its token ids.

    No start or end tokens are added. A null or empty text gives an empty
    array. The other columns stay as they are; one named like the result is
    replaced. ``tokenizer_file`` must exist under the same path on every node.
    """

    def compute():
        encode = vocabulary(tokenizer_file).encode

        def values(texts: pa.Array) -> pa.Array:
            ids = [encode(t) if t else np.zeros(0, np.int32) for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))

        return values

    return replace_column(df, text_col, StructField(ids_col, ArrayType(IntegerType())), compute)


def decode_tokens(df: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``df`` with its column of token ids replaced by the text they stand for.

    Special tokens are kept as their text. A null or empty array gives an
    empty text; null ids and ids outside the vocabulary are skipped.
    """

    def compute():
        return vocabulary(tokenizer_file).decode

    return replace_column(df, ids_col, StructField(text_col, StringType()), compute)
