"""Byte-level byte-pair encoding and decoding with a rank file, cut into pieces without a regex.

The split rule of these vocabularies makes pieces of a contraction ending (``'s``, ``'re`` ...),
of letters, of numbers or of other visible characters, each run with one blank before it, and of
white space. Here every character becomes one of a few symbols by array lookups, and every symbol
is a transition function between eight states. Composing functions is associative, so all
characters of many texts are scanned together in arrays; a table holds every composition. The
slices between the boundaries found are merged pair by pair, lowest rank first, and remembered.

Every token keeps the byte offset at which it ends, so any range of tokens can be cut from the
text. NULL and empty texts have no tokens and decode to nothing; repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.bpe import Merges
from quarry.llm.words import row_chunks, utf8_rows

# Bytes of remembered pieces and ids in one task; the table starts afresh beyond them.
REMEMBERED_BYTES = 80 << 20
# Rough size of a remembered piece besides its bytes.
ENTRY_BYTES = 150
# Pieces of more bytes are merged one by one, the others together.
LONG_PIECE = 64
NEVER = 1 << 40  # above every rank

# States: what the character before was part of. ONE_MORE and TWO_MORE are inside a contraction.
START, BLANK, LETTER, NUMBER, OTHER, WHITE, ONE_MORE, TWO_MORE = range(8)
# Symbols. A quote is CUT_ONE or CUT_TWO where one or two letters after it complete a contraction;
# white space is told apart by what follows: a visible character (LAST_...) or not (SPACE).
SYMBOLS = LETTERS, NUMBERS, OTHERS, CUT_ONE, CUT_TWO, LAST_BLANK, LAST_SPACE, SPACE = range(8)
FIRST = 8  # added to the symbol of a text's first character
ENDINGS_ONE, ENDINGS_TWO = "stmd", ("re", "ve", "ll")
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"
# Letters and numbers of Unicode 16, which the tokenizers know, that version 15.1 lacks.
LATER_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
    (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
    (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5F0),
]
LATER_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece begins with it."""
    if symbol >= FIRST:
        return _step(START, symbol - FIRST)[0], True
    if state in (ONE_MORE, TWO_MORE) and symbol == LETTERS:
        return (START if state == ONE_MORE else ONE_MORE), False
    if symbol in (CUT_ONE, CUT_TWO):
        if state in (BLANK, OTHER):
            return OTHER, False
        return (ONE_MORE if symbol == CUT_ONE else TWO_MORE), True
    if symbol == SPACE:
        return WHITE, state != WHITE
    if symbol == LAST_BLANK:
        return BLANK, True
    if symbol == LAST_SPACE:
        return START, True
    run = {LETTERS: LETTER, NUMBERS: NUMBER, OTHERS: OTHER}[symbol]
    return run, state not in (BLANK, run)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, ...]:
    """Function of each symbol, compositions, state by function, and where pieces begin.

    Compositions are given as rows of their own flat table, so that the next is one lookup away.
    """
    steps = [[_step(state, symbol) for state in range(8)] for symbol in range(16)]
    functions = list(dict.fromkeys([tuple(range(8)), *(tuple(s for s, _ in row) for row in steps)]))
    known = set(functions)
    for f in functions:  # grows until every composition is in it
        for row in steps:
            both = tuple(row[s][0] for s in f)
            if both not in known:
                known.add(both)
                functions.append(both)
    number = {f: i for i, f in enumerate(functions)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.int32)
    of_symbol = np.array([number[tuple(s for s, _ in row)] for row in steps], np.int32)
    begins = np.array([[begin for _, begin in row] for row in steps])
    return of_symbol, compose * len(functions), np.array(functions, np.uint8), begins


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Symbol of every code point, taken alone."""
    table = np.full(0x110000, OTHERS, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major == "L":
            table[code] = LETTERS
        elif major == "N":
            table[code] = NUMBERS
    for symbol, ranges in ((LETTERS, LATER_LETTERS), (NUMBERS, LATER_NUMBERS)):
        for first, last in ranges:
            table[first : last + 1] = symbol
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


def _symbols(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Symbols of the characters of texts that begin at ``firsts``."""
    symbols = _classes()[codes]
    first = np.zeros(len(codes) + 3, bool)
    first[firsts] = True
    first[len(codes) :] = True
    after = np.append(codes, np.zeros(2, codes.dtype))
    visible_next = np.append(symbols[1:] != SPACE, False) & ~first[1 : len(codes) + 1]
    last = (symbols == SPACE) & visible_next
    symbols[last] = np.where(codes[last] == ord(" "), LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[~first[quotes + 1]]
    one, two = after[quotes + 1], np.where(first[quotes + 2], 0, after[quotes + 2])
    symbols[quotes[np.isin(one, [ord(c) for c in ENDINGS_ONE])]] = CUT_ONE
    for a, b in ENDINGS_TWO:
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = CUT_TWO
    symbols[firsts] += FIRST
    return symbols


def piece_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Places where pieces begin in the code points of texts that begin at ``firsts``.

    The characters are dealt into about as many blocks as each block has characters. Functions are
    composed inside all blocks at once, then over the blocks, and give every character's state.
    """
    if not len(codes):
        return np.zeros(0, np.int64)
    of_symbol, compose, apply, begins = _automaton()
    symbols = _symbols(codes, firsts)
    length = int(len(codes) ** 0.5) + 1
    blocks = -(-len(codes) // length)
    grid = np.zeros(blocks * length, np.int32)  # function 0 changes nothing
    grid[: len(codes)] = of_symbol[symbols]
    grid = np.ascontiguousarray(grid.reshape(blocks, length).T)
    flat, width = compose.ravel(), len(compose)
    grid[0] *= width
    for row in range(1, length):
        flat.take(grid[row - 1] + grid[row], out=grid[row], mode="clip")
    grid //= width
    enter = np.zeros(blocks, np.uint8)
    for block in range(1, blocks):
        enter[block] = apply[grid[-1, block - 1], enter[block - 1]]
    after = apply[grid, enter].T.ravel()[: len(codes)]
    before = np.append(np.uint8(START), after[:-1])
    return np.flatnonzero(begins[symbols, before])


class Encoder:
    """Encodes texts with the ranks of a vocabulary of byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        by_id = {i: t for t, i in ranks.items()}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())
        self.lengths = np.array([len(by_id.get(i, b"")) for i in range(max(by_id) + 1)], np.int64)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        halves = ((t[:i], t[i:], r) for t, r in ranks.items() for i in range(1, len(t)))
        self.merges = Merges({(ranks[a], ranks[b]): r for a, b, r in halves if a in ranks and b in ranks})
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece: adjacent parts are joined, lowest rank and then leftmost first."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        n, rank = len(piece), self.ranks.get
        end = list(range(1, n + 1))  # of the part that begins here; 0 once it is joined to another
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := rank(piece[before[i] : stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def pair_ranks(self, ids: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of joining the part at each place with the next one of the same piece."""
        rank = np.full(len(at), NEVER)
        inside = np.flatnonzero((at + 1 < len(ids)) & (piece[at] == piece[np.minimum(at + 1, len(ids) - 1)]))
        found = self.merges.result[self.merges.find(ids[at[inside]], ids[at[inside] + 1])]
        rank[inside] = np.where(found < 0, NEVER, found)
        return rank

    def merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many pieces: every pass makes the next join of all of them at once."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        bounds = np.cumsum([0, *map(len, pieces)])
        ids, place = self.of_byte[data], np.arange(len(data))
        piece = np.repeat(np.arange(len(pieces)), np.diff(bounds))
        done = np.full(len(data), -1, np.int32)  # ids at the first byte they stand for
        rank = self.pair_ranks(ids, piece, np.arange(len(ids)))
        while len(ids):
            begins = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            least = np.minimum.reduceat(rank, begins)
            least = np.repeat(least, np.diff(np.append(begins, len(ids))))
            over = least == NEVER
            done[place[over]] = ids[over]
            at = np.flatnonzero((rank == least) & ~over)
            at = at[np.append(True, np.diff(piece[at]) > 0)[: len(at)]]  # leftmost of each piece
            ids[at] = rank[at]
            keep = ~over
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            ids, place, piece, rank = ids[keep], place[keep], piece[keep], rank[keep]
            rank[at] = self.pair_ranks(ids, piece, at)
            at = at[at > 0] - 1
            rank[at] = self.pair_ranks(ids, piece, at)
        kept = done >= 0
        ends = (4 * np.append(0, np.cumsum(kept))[bounds]).tolist()
        packed = done[kept].tobytes()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def learn(self, pieces: set[bytes]) -> None:
        """Encode pieces not seen yet and remember them."""
        together = [p for p in pieces if p not in self.ranks and len(p) <= LONG_PIECE]
        found = dict(zip(together, self.merge_together(together))) if together else {}
        for piece in pieces - found.keys():
            found[piece] = np.array(self.merge(piece), np.int32).tobytes()
        self.known |= found
        self.size += sum(len(p) + len(ids) + ENTRY_BYTES for p, ids in found.items())

    def encode(self, data: bytes, ends: np.ndarray) -> list[bytes]:
        """Packed 32-bit ids of the UTF-8 texts that lie in ``data`` between the offsets ``ends``."""
        codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)  # byte of each character
        full = ends[:-1][np.diff(ends) > 0]
        starts = at[piece_starts(codes, np.searchsorted(at, full))]
        edges = np.append(starts, len(data)).tolist()
        pieces = [data[a:b] for a, b in zip(edges, edges[1:])]
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        packed = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(packed) if ids is None]
        if missing:
            self.learn({pieces[i] for i in missing})
            for i in missing:
                packed[i] = self.known[pieces[i]]
        rows = np.searchsorted(starts, ends).tolist()
        return [b"".join(packed[a:b]) for a, b in zip(rows, rows[1:])]

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after the other, and the rows' offsets among them."""
        data, ends = utf8_rows(column)
        packed = []
        for lo, hi in row_chunks(ends):
            packed += self.encode(data[ends[lo] : ends[hi]].tobytes(), ends[lo : hi + 1] - ends[lo])
        bounds = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return np.frombuffer(b"".join(packed), np.int32), bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Bytes of each row's ids: the tokens' bytes lie one after the other in one buffer."""
        taken = self.tokens.take(pa.array(ids))
        offsets = np.append(0, np.cumsum(self.lengths[ids]))[bounds]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), taken.buffers()[2]]
        ).cast(pa.binary())


def read_ranks(path: str) -> bytes:
    """Read a rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoder(spec: bytes) -> Encoder:
    return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, spec.splitlines())})


def encode(text: Column, spec: bytes) -> Column:
    """Token ``ids`` of ``text``, and the byte offset in it where each token ``ends``."""

    @F.arrow_udf("struct<ids:array<int>,ends:array<int>>")
    def tokens(column: pa.Array) -> pa.Array:
        encoder = _encoder(spec)
        ids, bounds = encoder.encode_column(column)
        total = np.append(0, np.cumsum(encoder.lengths[ids]))
        ends = total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds))
        lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x)) for x in (ids, ends.astype(np.int32))]
        return pa.StructArray.from_arrays(lists, ["ids", "ends"])

    return tokens(text)


def decode(ids: Column, spec: bytes) -> Column:
    """Bytes of token ids; a range of ids gives a range of the text, which may cut a character."""

    @F.arrow_udf("binary")
    def content(column: pa.Array) -> pa.Array:
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return _encoder(spec).decode(column.flatten().to_numpy(), np.append(0, np.cumsum(sizes)))

    return content(ids)


def round_trip(text: Column, spec: bytes) -> Column:
    """Token ``ids`` of ``text`` and the bytes ``decoded`` from them, each text encoded once."""

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(column: pa.Array) -> pa.Array:
        encoder = _encoder(spec)
        ids, bounds = encoder.encode_column(column)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))
        return pa.StructArray.from_arrays([lists, encoder.decode(ids, bounds)], ["ids", "decoded"])

    return both(text)
