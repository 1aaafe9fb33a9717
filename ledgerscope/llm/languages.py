"""Language identification with bit-sliced Bloom filters over n-grams.

Training counts the n-grams of labelled texts and keeps, for every language,
those that are frequent in it. A Bloom filter per language stores them, and the
filters are bit-sliced: one slot holds one bit for each language, so a single
lookup returns the set of all languages that contain an n-gram.

A text gets, per language, the share of its n-grams found in the filter,
corrected for the filter's false positives. The largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from .tables import stored
from .words import mixed, text_chunks

#: Result for texts without a letter.
UNDETERMINED = "und"

#: An n-gram belongs to a language if it makes up at least this share of its text, so a language has at most 50,000.
MIN_SHARE = 2e-5
#: ... and at least this part of its share in the language where it is most frequent.
MIN_PART = 0.25

SLOTS = 2**20
HASHES = 3
GRAM_BYTES = 4

#: Byte values folded for n-grams: ASCII letters in lower case, other ASCII as a blank, the rest unchanged.
_FOLDED = np.array([b | 0x20 if chr(b).isalpha() else 0x20 for b in range(128)] + [*range(128, 256)], dtype=np.uint8)
_LETTER = regex.compile(r"\p{L}")


def grams(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of ``GRAM_BYTES`` bytes of each text, as numbers, with a blank before and after the text.

    Returns (n-grams, index of each text's first one with the total at the end).
    """
    rows = len(offsets) - 1
    sizes = np.diff(offsets) + 2
    padded = np.full(int(sizes.sum()) + GRAM_BYTES, 0x20, dtype=np.uint8)
    padded[np.arange(len(raw)) + np.repeat(2 * np.arange(rows) + 1, np.diff(offsets))] = _FOLDED[raw]
    codes = np.zeros(len(padded) - GRAM_BYTES, dtype=np.uint64)
    for i in range(GRAM_BYTES):
        codes = codes << np.uint64(8) | padded[i : len(codes) + i]
    ends = np.cumsum(sizes)
    inside = np.ones(len(codes), dtype=bool)
    for i in range(1, GRAM_BYTES):  # those that run into the next text
        inside[np.maximum(ends - i, ends - sizes)] = False
    firsts = np.concatenate(([0], np.cumsum(inside)))[np.concatenate(([0], ends))]
    return codes[inside], firsts


def has_letter(offsets: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letter = np.concatenate(([0], np.cumsum((raw < 128) & (_FOLDED[raw] != 0x20))))
    found = np.diff(ascii_letter[offsets]) > 0
    for row in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[row] = _LETTER.search(raw[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8", "replace")) is not None
    return found


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``slots[i]`` has one bit per language, eight languages to a byte."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray], slots: int = SLOTS) -> LanguageFilters:
        """Filters holding the n-grams ``members[i]`` for ``languages[i]``."""
        table = np.zeros((slots, -(-len(languages) // 8)), dtype=np.uint8)
        rates = []
        for i, codes in enumerate(members):
            bit = np.uint8(1 << i % 8)
            for at in cls._places(codes, slots):
                table[at, i // 8] |= bit
            rates.append(float(((table[:, i // 8] & bit) > 0).mean()) ** HASHES)
        return cls(languages, table, np.array(rates))

    @staticmethod
    def _places(codes: np.ndarray, slots: int) -> list[np.ndarray]:
        h = mixed(codes + np.uint64(1))
        return [(h >> np.uint64(21 * i)) & np.uint64(slots - 1) for i in range(HASHES)]

    def shares(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams that the language contains, without false positives."""
        first, *others = self._places(codes, len(self.slots))
        masks = self.slots[first]
        for at in others:
            masks &= self.slots[at]
        counts = np.maximum(np.diff(firsts), 1)
        out = np.zeros((len(firsts) - 1, len(self.languages)))
        for i in range(len(self.languages)):
            hits = np.concatenate(([0], np.cumsum(masks[:, i // 8] >> np.uint8(i % 8) & 1, dtype=np.int64)))
            out[:, i] = np.diff(hits[firsts]) / counts
        return np.clip((out - self.false_positives) / (1 - self.false_positives), 0, 1)


def gram_counts(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """How often each n-gram occurs in each language: (lang, gram, n), counted within each task first."""
    schema = StructType([StructField("lang", StringType()), StructField("gram", LongType()), StructField("n", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        keys, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            langs = pa.array(names, pa.string()).take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
            return pa.RecordBatch.from_arrays([langs, pa.array((keys & np.uint64(2**32 - 1)).astype(np.int64)), pa.array(n)], schema.names)

        for batch in batches:
            langs = batch.column(lang_col).to_pylist()
            names += sorted(set(langs) - set(names))
            number = np.array([names.index(x) for x in langs], dtype=np.uint64)
            for first, offsets, raw in text_chunks(batch.column(text_col)):
                codes, firsts = grams(offsets, raw)
                codes |= np.repeat(number[first : first + len(firsts) - 1] << np.uint64(32), np.diff(firsts))
                new, times = np.unique(codes, return_counts=True)
                keys, back = np.unique(np.concatenate((keys, new)), return_inverse=True)
                n = np.bincount(back, weights=np.concatenate((n, times)), minlength=len(keys)).astype(np.int64)
                if len(keys) > 2_000_000:
                    yield rows()
                    keys, n = keys[:0], n[:0]
        if len(keys):
            yield rows()

    found = labelled.select(text_col, lang_col).mapInArrow(run, schema)
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Build the filters from all texts that have a language.

    Only n-grams above ``MIN_SHARE`` of their language come to the driver, at
    most 50,000 per language. Without labelled text no language is known.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = stored(gram_counts(known, text_col, lang_col))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = (
        counts.join(totals, "lang")
        .select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
        .where(F.col("share") >= MIN_SHARE)
        .toPandas()
    )
    frequent = frequent[frequent["share"] >= MIN_PART * frequent.groupby("gram")["share"].transform("max")]
    by_language = {lang: part["gram"].to_numpy(np.uint64) for lang, part in frequent.groupby("lang")}
    languages = sorted(by_language)
    return LanguageFilters.build(languages, [by_language[x] for x in languages])


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: (id, lang_pred, score).

    ``score`` is the share of the text's n-grams that its language contains.
    A null text and a text without a letter are ``und`` with score 0, as is
    every text if no language is known. Ties go to the first code.
    """
    schema = StructType([docs.schema[id_col], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # one byte a slot and eight languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([*known.languages, UNDETERMINED])
        for batch in batches:
            for first, offsets, raw in text_chunks(batch.column(text_col)):
                rows = len(offsets) - 1
                best, score = np.full(rows, len(known.languages)), np.zeros(rows)
                if known.languages:
                    shares = known.shares(*grams(offsets, raw))
                    letters = has_letter(offsets, raw)
                    best = np.where(letters, shares.argmax(axis=1), best)
                    score = np.where(letters, shares.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).slice(first, rows), names.take(pa.array(best)), pa.array(score)], schema.names
                )

    return docs.select(id_col, text_col).mapInArrow(run, schema)
