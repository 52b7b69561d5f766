"""Vectorised words and word n-grams of Arrow text columns.

A word is a longest run of ASCII letters, ASCII digits and non-ASCII characters, A-Z read as
a-z; on request, runs of other visible ASCII characters count as words too. Words become 64-bit
hashes straight from the column's UTF-8 bytes, so no Python object is made per word. Texts are
handled in chunks of about a megabyte to keep the arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
STEM_BYTES = 4
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_CODES = np.arange(256, dtype=np.uint8)
_LETTERS = _CODES + 32 * ((_CODES >= ord("A")) & (_CODES <= ord("Z"))).astype(np.uint8)
# Kind of each byte: 0 separates, 1 belongs to a word, 2 is other visible ASCII.
_WORDS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
_ALL_RUNS = np.where((_CODES > 32) & (_CODES < 127) & (_WORDS == 0), 2, _WORDS).astype(np.uint8)


class Words(NamedTuple):
    """Hashed words of consecutive rows: row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.

    ``stems`` hashes only the first bytes of each word, so inflected forms share it.
    """

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    stems: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_rows(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def row_chunks(ends: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges of about ``size`` bytes, one row at least."""
    lo, n = 0, len(ends) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for texts of up to ``CHUNK_BYTES``, made when the first words are hashed."""
    return _powers(_BASE, CHUNK_BYTES + 1), _powers(_BASE_INVERSE, CHUNK_BYTES + 1)


def _word_hashes(data: np.ndarray, rows: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes, starts and stem hashes of the words in ``data``; words end at the offsets in ``rows``."""
    text = _LETTERS[data]
    kind = np.zeros(len(text) + 2, np.uint8)
    kind[1:-1] = kinds[data]
    change = kind[1:] != kind[:-1]
    change[rows] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1] + 1] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    up, down = _chunk_powers()
    if len(text) >= len(up):
        up, down = _powers(_BASE, len(text) + 1), _powers(_BASE_INVERSE, len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(text * up[: len(text)], out=total[1:])
    stems = (total[np.minimum(ends, starts + STEM_BYTES)] - total[starts]) * down[starts]
    return mix((total[ends] - total[starts]) * down[starts]), starts, stems


def hashed_words(column: pa.Array | pa.ChunkedArray, punctuation: bool = False) -> Iterator[Words]:
    """Hash the words of every row, chunk by chunk, in row order."""
    data, ends = utf8_rows(column)
    for lo, hi in row_chunks(ends):
        rows = ends[lo : hi + 1] - ends[lo]
        hashes, starts, stems = _word_hashes(data[ends[lo] : ends[hi]], rows, _ALL_RUNS if punctuation else _WORDS)
        yield Words(lo, hashes, np.searchsorted(starts, rows), stems)


def ngrams(words: Words, n: int, whole_if_shorter: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one row, and the rows' bounds.

    A row of fewer words, but not none, gives one n-gram of all its words unless
    ``whole_if_shorter`` is false.
    """
    h, bounds = words.hashes, words.bounds
    sizes = np.diff(bounds)
    padded = np.concatenate([h, np.zeros(n, np.uint64)])
    factor = np.uint64(0xD6E8FEB86659FD93)
    left = np.repeat(bounds[1:], sizes) - np.arange(len(h))  # words from here to the row's end
    grams = np.zeros(len(h), np.uint64)
    for k in range(n):
        grams = grams * factor + (np.where(left > k, padded[k : k + len(h)], 0) if whole_if_shorter else padded[k : k + len(h)])
    keep = left >= n
    if whole_if_shorter:
        keep[bounds[:-1][(sizes > 0) & (sizes < n)]] = True
    counts = np.concatenate([[0], np.cumsum(keep)])
    return mix(grams[keep]), counts[bounds]
