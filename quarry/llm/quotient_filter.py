"""Lossless counters of packed id sequences: counting quotient filters in arrays.

A sequence of ids is packed into one or more 64-bit lanes. The first lane is permuted invertibly, so
its upper bits (the quotient) spread evenly whatever the data. Entries lie sorted by quotient; only
the number of entries of each quotient and the full remainders are stored, so every sequence can be
read back and none shares a counter with another. Filters of different shards are cut at the same
quotients into slices, and slices merge as sorted runs do.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quarry.llm.words import mix

ODD = 0x9E3779B97F4A7C15  # an odd factor can be divided out again
ENTRIES_EACH = 16  # per quotient, about
LARGE = 255  # counts from here on are stored apart


class Shape(NamedTuple):
    """How ``length`` ids of ``bits`` bits each are packed."""

    length: int
    bits: int

    @property
    def per_lane(self) -> int:
        return min(64 // self.bits, self.length)

    @property
    def lanes(self) -> int:
        return -(-self.length // self.per_lane)

    @property
    def width(self) -> int:
        """Bits used in the first lane."""
        return self.per_lane * self.bits


class Slice(NamedTuple):
    """Entries of a range of quotients: entries per quotient, remainders, other lanes, counts."""

    runs: bytes
    remainders: bytes
    others: bytes
    counts: bytes
    large: bytes


def pack(ids: np.ndarray, shape: Shape) -> np.ndarray:
    """Lanes by place: the ``length`` ids from each place on. ``ids`` are below ``2 ** bits``."""
    ids, n = ids.astype(np.uint64), max(0, len(ids) - shape.length + 1)
    lanes = np.zeros((shape.lanes, n), np.uint64)
    for k in range(shape.length):
        lane = lanes[k // shape.per_lane]
        lane[:] = lane << np.uint64(shape.bits) | ids[k : k + n]
    return lanes


def unpack(lanes: np.ndarray, shape: Shape) -> np.ndarray:
    """Ids of packed sequences, one row for each."""
    out, mask = np.zeros((lanes.shape[1], shape.length), np.int64), np.uint64((1 << shape.bits) - 1)
    for k in range(shape.length):
        later = min((k // shape.per_lane + 1) * shape.per_lane, shape.length) - 1 - k
        out[:, k] = lanes[k // shape.per_lane] >> np.uint64(later * shape.bits) & mask
    return out


def fold(lanes: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit value for each packed sequence."""
    total = np.zeros(lanes.shape[1], np.uint64)
    for lane in lanes[::-1]:
        total = mix(total + lane)
    return total


def permute(lanes: np.ndarray, shape: Shape, back: bool = False) -> np.ndarray:
    """Permute the first lane, stirred with the others, within its width; or undo it."""
    mask, half = np.uint64((1 << shape.width) - 1), np.uint64(-(-shape.width // 2))
    factor = np.uint64(pow(ODD, -1, 1 << 64) if back else ODD)
    stir = fold(lanes[1:]) if len(lanes) > 1 else np.uint64(0)
    x = lanes[0] if back else lanes[0] + stir & mask
    for _ in range(3):  # the shift undoes itself, being half the width or more
        x = (x ^ x >> half) * factor & mask if back else (y := x * factor & mask) ^ y >> half
    return np.concatenate([(x - stir & mask if back else x)[None], lanes[1:]])


def count(lanes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort permuted entries and add up the counts of equal ones; sorted runs are merged."""
    if not lanes.shape[1]:
        return lanes, counts
    order = np.argsort(lanes[0], kind="stable") if len(lanes) == 1 else np.lexsort(lanes[::-1])
    lanes, counts = lanes[:, order], counts[order]
    first = np.flatnonzero(np.append(True, (lanes[:, 1:] != lanes[:, :-1]).any(axis=0)))
    return lanes[:, first], np.add.reduceat(counts, first)


def quotient_bits(entries: int, slices: int, shape: Shape) -> int:
    """Bits of the quotient; slices are cut by its upper bits."""
    wanted = max(entries // ENTRIES_EACH, slices, 1).bit_length()
    return min(max(wanted, slices.bit_length() - 1), shape.width)


def _remainder_bytes(shape: Shape, q: int) -> int:
    return -(-(shape.width - q) // 8)


def dump(lanes: np.ndarray, counts: np.ndarray, shape: Shape, slices: int) -> tuple[int, list[Slice]]:
    """The filter of sorted distinct entries, cut into ``slices`` (a power of two) by quotient."""
    q = quotient_bits(len(counts), slices, shape)
    low = np.uint64(shape.width - q)
    quotients = (lanes[0] >> low).astype(np.int64)
    runs = np.bincount(quotients, minlength=1 << q).astype(np.uint32)
    cuts = np.searchsorted(quotients, np.arange(slices + 1) * ((1 << q) // slices))
    rest = np.ascontiguousarray(lanes[0] & (np.uint64(1) << low) - np.uint64(1)).view(np.uint8).reshape(-1, 8)
    rest = rest[:, : _remainder_bytes(shape, q)]
    short = np.minimum(counts, LARGE).astype(np.uint8)
    out = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        own = runs[k * len(runs) // slices : (k + 1) * len(runs) // slices]
        large = counts[a:b][counts[a:b] >= LARGE].astype(np.int64)
        out.append(Slice(*(np.ascontiguousarray(x).tobytes() for x in (own, rest[a:b], lanes[1:, a:b], short[a:b], large))))
    return q, out


def load(part: Slice, number: int, q: int, shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """The sorted entries of slice ``number`` and their counts."""
    runs = np.frombuffer(part.runs, np.uint32)
    counts = np.frombuffer(part.counts, np.uint8).astype(np.int64)
    counts[counts == LARGE] = np.frombuffer(part.large, np.int64)
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64) + np.uint64(number * len(runs)), runs)
    rest = np.zeros((len(counts), 8), np.uint8)
    size = _remainder_bytes(shape, q)
    rest[:, :size] = np.frombuffer(part.remainders, np.uint8).reshape(len(counts), size)
    first = quotients << np.uint64(shape.width - q) | rest.view(np.uint64).ravel()
    others = np.frombuffer(part.others, np.uint64).reshape(shape.lanes - 1, len(counts))
    return np.concatenate([first[None], others]), counts
