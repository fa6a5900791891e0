"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. A text of at least ``width``
words has one shingle per window of that many words; a shorter one has its
whole word sequence as its only shingle; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
BYTES_AT_ONCE = 1 << 21  # the hashes of a text take many times its size in memory
BYTES_A_BATCH = 1 << 23

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD6E8FEB86659FD93


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text, in order, and each text's number of words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    blank = _BLANK[raw]
    starts = ~blank
    starts[1:] &= blank[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts[edges] = ~blank[edges]
    at = np.flatnonzero(starts)
    words = np.bincount(np.searchsorted(offsets, at, side="right") - 1, minlength=len(texts)).astype(np.int64)
    if not len(at):
        return np.empty(0, dtype=np.uint64), words
    lengths = np.diff(np.append(at, len(raw)))
    place = np.arange(at[0], len(raw)) - np.repeat(at, lengths)
    powers = np.full(int(lengths.max()), _BYTE_BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    letters = _LOWER[raw[at[0]:]].astype(np.uint64) + np.uint64(1)
    letters[blank[at[0]:]] = 0
    return _mixed(np.add.reduceat(letters * powers[place], at - at[0])), words


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; null counts as an empty text."""
    sets: list[np.ndarray] = []
    for start, end in _runs(texts, BYTES_AT_ONCE):
        sets += _shingle_sets(texts[start:end], width)
    return sets


def _runs(values: pa.Array, size: int) -> list[tuple[int, int]]:
    """Start and end of consecutive runs of texts or binary values, each of about ``size`` bytes."""
    parts = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(values)]
    return list(zip(cuts, cuts[1:]))


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``BYTES_A_BATCH`` of ``column``.

    Spark fills a batch by its number of rows. With long texts, what is derived
    from a whole batch would take several hundred megabytes of a worker."""
    for batch in batches:
        for start, end in _runs(batch[column], BYTES_A_BATCH):
            yield batch.slice(start, end - start)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, words = word_hashes(texts)
    ends = np.cumsum(words)
    base = [np.uint64(pow(_WORD_BASE, k, 1 << 64)) for k in range(width + 1)]
    windows = np.empty(0, dtype=np.uint64)
    if len(hashes) >= width:
        n = len(hashes) - width + 1
        windows = hashes[:n] * base[0]
        for k in range(1, width):
            windows = windows + hashes[k:n + k] * base[k]
        windows = _mixed(windows)
    sets = []
    for end, n in zip(ends.tolist(), words.tolist()):
        if n >= width:
            found = np.sort(windows[end - n:end - width + 1])
            keep = np.empty(len(found), dtype=bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif n:
            ordered = np.append(hashes[end - n:end], np.uint64(n)) * np.array([*base[:n], base[width]])
            sets.append(_mixed(ordered.sum(dtype=np.uint64, keepdims=True)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
