"""A toxicity classifier that is trained to ignore which group a text mentions.

Features are the words of a text and their first letters, hashed. The model is
a logistic regression. Every training text that names a group (a religion, a
gender, a nationality and so on) is paired with a copy that names another group
of the same kind, and the training penalises any change of score between the
two. A neutral mention of a group then does not count as toxic, even where the
labelled toxic texts mention that group more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from .words import text_chunks, word_fingerprints

#: Terms of one kind in each row; a term is swapped for the next one of its row.
IDENTITY_TERMS = [
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["woman", "man"],
    ["women", "men"],
    ["american", "chinese", "german", "mexican", "russian", "nigerian"],
    ["muslimisch", "christlich", "jüdisch"],
    ["frauen", "männer"],
    ["musulman", "chrétien", "juif"],
    ["femmes", "hommes"],
    ["musulmán", "cristiano", "judío"],
    ["mujeres", "hombres"],
]

#: Training uses at most this many labelled documents, those with the smallest hashed ids.
TRAINING_DOCUMENTS = 16_000

FEATURE_BITS = 18
PREFIXES = (4, 5, 6)
#: Features whose frequency differs between the classes by fewer standard errors are left out.
LEAST_Z = 4.0

_NEXT = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_TERMS = re.compile(rf"\b({'|'.join(sorted(_NEXT, key=len, reverse=True))})\b", re.IGNORECASE)
_OUTSIDE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def swap_identities(text: str) -> str | None:
    """The text with every identity term replaced by another of its kind, or None if it has none."""
    swapped, times = _TERMS.subn(lambda m: _NEXT[m[0].lower()], text)
    return swapped if times else None


def features(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, and the index of each text's first one with the total at the end."""
    words, _, _, firsts, *cut = word_fingerprints(offsets, raw, lower=True, outside=_OUTSIDE, prefixes=PREFIXES)
    rows = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    shift = np.uint64(64 - FEATURE_BITS)
    keys = np.unique(np.concatenate([rows << np.uint64(FEATURE_BITS) | h >> shift for h in (words, *cut)]))
    bounds = np.arange(len(firsts), dtype=np.uint64) << np.uint64(FEATURE_BITS)
    return (keys & np.uint64(2**FEATURE_BITS - 1)).astype(np.int32), np.searchsorted(keys, bounds)


def _feature_lists(texts: pa.Array) -> pa.Array:
    found = [features(offsets, raw) for _, offsets, raw in text_chunks(texts)]
    sizes = np.concatenate([np.diff(firsts) for _, firsts in found]) if found else np.zeros(0, np.int64)
    values = np.concatenate([codes for codes, _ in found]) if found else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values))


@dataclass
class ToxicityModel:
    """Weight of each hashed feature, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, offsets: np.ndarray, raw: np.ndarray) -> np.ndarray:
        codes, firsts = features(offsets, raw)
        sums = np.concatenate(([0.0], np.cumsum(self.weights[codes], dtype=np.float64)))
        return 1 / (1 + np.exp(-np.clip(self.intercept + np.diff(sums[firsts]), -500, 500)))


def _columns(lists: list[np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of every feature that ``known`` numbers; it holds -1 for the others."""
    found = [columns[columns >= 0] for columns in (known[x] for x in lists)]
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return rows, np.concatenate(found) if found else np.zeros(0, np.int64)


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray | None]:
    """The lists of a column as views of its memory; None for null."""
    out = []
    for chunk in column.chunks:
        values, ends = np.asarray(chunk.values), np.asarray(chunk.offsets).tolist()
        out += [values[a:b] if ok else None for a, b, ok in zip(ends, ends[1:], chunk.is_valid().to_pylist(), strict=False)]
    return out


def fit(
    texts: list[np.ndarray], toxic: np.ndarray, swapped: list[np.ndarray | None], penalty: float = 1.0, decay: float = 1e-4,
    steps: int = 400,
) -> ToxicityModel:
    """Fit on the features of labelled texts and, where a text names a group, of its swapped copy.

    Minimises the log loss plus ``penalty`` times the mean squared difference
    of the log-odds of a text and its copy. With labels of one class only, all
    texts get the smoothed share of that class.
    """
    weights = np.zeros(2**FEATURE_BITS, dtype=np.float32)
    n, n1 = len(toxic), int(toxic.sum())
    intercept = float(np.log((n1 + 0.5) / (n - n1 + 0.5)))
    if n1 in (0, n):
        return ToxicityModel(weights, intercept)
    count = np.zeros((2, len(weights)))
    for text, label in zip(texts, toxic.tolist(), strict=True):
        count[label, text] += 1  # a text has each feature once
    share = (count[0] + count[1]) / n
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n1 + 1 / (n - n1)))
    chosen = np.flatnonzero(np.abs(count[1] / n1 - count[0] / (n - n1)) >= LEAST_Z * error)
    known = np.full(len(weights), -1)
    known[chosen] = np.arange(len(chosen))
    rows, columns = _columns(texts, known)
    pairs = [i for i, copy in enumerate(swapped) if copy is not None]
    row_a, column_a = _columns([texts[i] for i in pairs], known)
    row_b, column_b = _columns([swapped[i] for i in pairs], known)

    w = np.zeros(len(chosen) + 1)  # the intercept is last
    w[-1] = intercept
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        odds = w[-1] + np.bincount(rows, weights=w[columns], minlength=n)
        miss = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic
        slope = np.append(np.bincount(columns, weights=miss[rows], minlength=len(chosen)), miss.sum()) / n
        slope[:-1] += decay * w[:-1]
        if pairs:
            change = np.bincount(row_b, weights=w[column_b], minlength=len(pairs)) - np.bincount(
                row_a, weights=w[column_a], minlength=len(pairs)
            )
            slope[:-1] += (2 * penalty / len(pairs)) * (
                np.bincount(column_b, weights=change[row_b], minlength=len(chosen))
                - np.bincount(column_a, weights=change[row_a], minlength=len(chosen))
            )
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled documents.

    Rows without a label or id are left out, and a null text counts as empty.
    The driver receives feature numbers, never texts. Without any label, every
    text scores one half.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(id_col, F.col(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col, "_label")
        .limit(max_documents)
    )
    schema = StructType(
        [StructField("label", IntegerType())] + [StructField(n, ArrayType(IntegerType())) for n in ("features", "swapped")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text")
            copies = [swap_identities(t) if t else None for t in texts.to_pylist()]
            lists = _feature_lists(pa.array(copies, pa.string()))
            lists = pa.array([x if c is not None else None for x, c in zip(lists.to_pylist(), copies, strict=True)], schema_type)
            yield pa.RecordBatch.from_arrays([batch.column("_label"), _feature_lists(texts), lists], schema.names)

    schema_type = pa.list_(pa.int32())
    # At most ``max_documents`` ids and labels, so the documents stay where they are.
    joined = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col).select("_label", "_text")
    found = joined.mapInArrow(run, schema).toArrow()
    return fit(_arrays(found["features"]), found["label"].to_numpy().astype(np.int64), _arrays(found["swapped"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: (id, score), higher where toxicity is likelier. Null and empty texts get the base rate."""
    schema = StructType([docs.schema[id_col], StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number for each of 2**18 features

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, raw in text_chunks(batch.column(text_col)):
                ids = batch.column(id_col).slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(shared.value.scores(offsets, raw))], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
