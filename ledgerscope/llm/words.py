"""Words of Arrow text columns as 64-bit fingerprints, computed on whole batches.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return. These are single bytes in UTF-8, so the
text is never decoded. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text handled at once; temporary arrays take about 30 times as much and should stay in the processor's cache.
CHUNK_BYTES = 300_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20_240_601).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled by a fixed bijection, so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of about ``chunk_bytes``; a longer text is a run of its own.

    Yields (first row, byte offsets of the run's rows from 0, UTF-8 bytes).
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + chunk_bytes, side="right")) - 1)
        yield first, ends[first : last + 1] - ends[first], raw[ends[first] : ends[last]]
        first = last


def word_fingerprints(
    offsets: np.ndarray, raw: np.ndarray, lower: bool = False, outside: np.ndarray = SPACE, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, ...]:
    """Words of a run of rows.

    Returns (fingerprint of each word, first byte, end byte, index of the
    first word of each row with the total at the end), then for each of
    ``prefixes`` the fingerprint of each word cut to so many bytes. ``lower``
    folds A-Z; ``outside`` marks the byte values that are not part of words.
    """
    inside = ~outside[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]  # a word ends where its text ends
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return (np.zeros(0, np.uint64), starts, ends, firsts, *(np.zeros(0, np.uint64) for _ in prefixes))
    lengths = ends - starts
    letters = raw[inside]
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(begins.astype(np.int32), lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER, dtype=np.uint64))
    codes = _BYTE_CODES[_LOWER[letters] if lower else letters] * powers[place]
    whole = mixed(np.add.reduceat(codes, begins) + lengths.astype(np.uint64))
    cut = []
    for prefix in sorted(prefixes, reverse=True):
        codes[place >= prefix] = 0
        cut.insert(0, mixed(np.add.reduceat(codes, begins) + np.uint64(prefix)))
    return whole, starts, ends, firsts, *cut


def window_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each run of ``size`` consecutive words; windows that cross rows are included.

    Built by doubling: a run of 2n words joins two runs of n.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out, have, power, span = None, 0, words, 1
    while True:
        if size & span:
            if out is None:
                out = power
            else:
                n = len(words) - have - span + 1
                out = mixed(out[:n] * _MULTIPLIER + power[have : have + n])
            have += span
        span *= 2
        if span > size:
            return out[: len(words) - size + 1]
        power = mixed(power[: len(power) - span // 2] * _MULTIPLIER + power[span // 2 :])
