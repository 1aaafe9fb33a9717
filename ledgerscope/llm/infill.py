"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A document is cut at two random word ends into prefix, middle and suffix. To
find the cuts, its words have to be counted. Most text of a corpus occurs more
than once, so this is done on chunks whose ends depend on the content alone: a
rolling hash over the last 32 bytes ends a chunk where it has certain bits
zero. Equal passages therefore give equal chunks wherever they stand, and each
task remembers what it counted in them. A chunk's summary holds the words that
end in it, whether it begins with a blank and whether it ends inside a word, so
the counts of neighbours add up exactly. Only the two chunks that hold a cut
are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .tables import slices
from .words import SPACE, text_chunks

#: Marks before the prefix, the suffix and the middle. A text that holds one of them stays plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A chunk ends where so many bits of the rolling hash are zero, once in 1,024 bytes on average, or at its greatest length.
ZERO_BITS, LONGEST = 10, 65_536

#: Bytes that a task's cache of chunks may hold before its older half goes.
CACHE_BYTES = 64_000_000

_CODES = np.random.default_rng(12).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of the chunks of consecutive texts, in ascending order; every text ends a chunk.

    The hash of a byte adds up the codes of the last 32 bytes, each shifted by
    its distance, so a byte's influence leaves the 32-bit sum by itself.
    """
    rolling = _CODES[raw]
    for back in (1, 2, 4, 8, 16):
        rolling[back:] += rolling[:-back] << np.uint32(back)
    ends = np.flatnonzero(rolling >> np.uint32(32 - ZERO_BITS) == 0) + 1
    texts = np.searchsorted(offsets, ends, side="left") - 1
    ends = ends[ends - offsets[texts] >= 32]  # before, the hash reaches into the text before
    ends = np.union1d(ends, offsets[1:])
    gaps = np.diff(ends, prepend=0)
    if len(gaps) and gaps.max() > LONGEST:
        more = [np.arange(end - gap + LONGEST, end, LONGEST) for end, gap in zip(ends, gaps, strict=True) if gap > LONGEST]
        ends = np.union1d(ends, np.concatenate(more))
    return ends


class ChunkCounts:
    """Summaries of chunks by their content: (words that end inside, begins with a blank, ends inside a word, characters)."""

    def __init__(self) -> None:
        self.recent: dict[bytes, tuple[int, bool, bool, int]] = {}
        self.older: dict[bytes, tuple[int, bool, bool, int]] = {}
        self.size = 0

    def of(self, chunk: bytes) -> tuple[int, bool, bool, int]:
        found = self.recent.get(chunk)
        if found is None:
            found = self.older.get(chunk) or self.count(chunk)
            if self.size + len(chunk) > CACHE_BYTES // 2:
                self.older, self.recent, self.size = self.recent, {}, 0
            self.recent[chunk] = found
            self.size += len(chunk)
        return found

    @staticmethod
    def count(chunk: bytes) -> tuple[int, bool, bool, int]:
        open_word = not SPACE[chunk[-1]]
        return len(chunk.split()) - open_word, bool(SPACE[chunk[0]]), open_word, characters(chunk)


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes, also where a cut splits one: those bytes count that begin one."""
    return len(text) if text.isascii() else int((np.frombuffer(text, np.int8) >= -64).sum())


def word_end(chunk: bytes, number: int) -> int:
    """Where the ``number``-th word that ends inside a chunk ends."""
    blank = SPACE[np.frombuffer(chunk, np.uint8)]
    return int(np.flatnonzero(~blank[:-1] & blank[1:])[number - 1]) + 1


def cuts(chunks: list[bytes], counts: ChunkCounts, draws: list[int]) -> tuple[int, list[tuple[int, int]]]:
    """The number of units of a text, and the (byte, character) at which each drawn number of units ends.

    A unit is a word with the blanks before it, or blanks that end the text.
    A draw is taken modulo the number of units plus one.
    """
    summaries = [counts.of(c) for c in chunks]
    totals, inside = [0], False
    for words, blank_first, open_word, _ in summaries:
        totals.append(totals[-1] + words + (inside and blank_first))
        inside = open_word
    words = totals[-1] + inside
    units = words + (bool(chunks) and not inside)
    found = []
    for draw in draws:
        wanted, byte, char = draw % (units + 1), 0, 0
        if wanted:
            before_open = False
            for chunk, (_, blank_first, open_word, chars), (start, end) in zip(chunks, summaries, pairwise(totals), strict=True):
                if end >= wanted:
                    own = wanted - start - (before_open and blank_first)
                    if own:
                        at = word_end(chunk, own)
                        byte, char = byte + at, char + characters(chunk[:at])
                    break
                byte, char, before_open = byte + len(chunk), char + chars, open_word
        found.append((byte, char))
    return units, found


def _draw(key: Column, number: int) -> Column:
    """The ``number``-th group of eight hexadecimal digits of the key's SHA-256, as an integer."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange ``percent`` % of the documents for infilling; the others stay plain.

    Adds (n, form, prefix_chars, middle_chars, output) to the columns of
    ``docs`` other than the text, replacing columns of these names. ``n`` counts
    words, with blanks at the end as one more. ``form`` is "psm" (prefix,
    suffix, middle), "spm" (suffix, prefix, middle) for
    ``suffix_first_percent`` % of those rearranged, or "plain". The lengths are
    null for plain texts. Null and empty texts, and those that hold a mark,
    stay plain. All choices follow from the seed and the id; rows that share an
    id or have none share them.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(key, 3) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(key, 4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    added = [
        StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
        StructField("middle_chars", LongType()), StructField("output", StringType()),
    ]
    names = {f.name for f in added}
    kept = [f for f in docs.schema.fields if f.name not in names | {text_col}]
    # Read by position, as kept columns may have any name.
    source = docs.select(*(F.col(f"`{f.name}`") for f in kept), form.alias("form"), _draw(key, 1), _draw(key, 2), text.alias("text"))
    at_form, at_text = len(kept), len(kept) + 3
    schema = StructType([*kept, *added])
    types = to_arrow_schema(StructType(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            for part in slices(batch, at_text):
                forms, ones, twos = (part.column(i).to_pylist() for i in range(at_form, at_text))
                rows = []
                for first, offsets, raw in text_chunks(part.column(at_text)):
                    data, ends = raw.tobytes(), chunk_ends(raw, offsets)
                    limits = np.searchsorted(ends, offsets, side="right").tolist()
                    chunks = [data[a:b] for a, b in pairwise([0, *ends.tolist()])]
                    for at, (low, high) in enumerate(pairwise(limits), first):
                        rows.append(arranged(chunks[low:high], counts, forms[at], ones[at], twos[at]))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(at_form)), *columns], schema.names)

    return source.mapInArrow(run, schema)


def arranged(chunks: list[bytes], counts: ChunkCounts, form: str, one: int, two: int) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of the prefix, characters of the middle, rearranged text) of one document."""
    units, found = cuts(chunks, counts, [] if form == "plain" else [one, two])
    text = b"".join(chunks)
    if form == "plain":
        return units, form, None, None, text.decode()
    (a, prefix_chars), (b, chars) = sorted(found)
    prefix, middle, suffix = text[:a].decode(), text[a:b].decode(), text[b:].decode()
    if form == "psm":
        output = f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    else:
        output = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, form, prefix_chars, chars - prefix_chars, output


def restored(output: Column, form: Column) -> Column:
    """The text of a document from its rearranged form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    joined = lambda *order: F.concat(*(F.get(parts, F.lit(i)) for i in order))
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
