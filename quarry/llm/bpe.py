"""Byte-pair encoding and decoding with a given word-end vocabulary, by forced boundaries.

Two byte symbols that never stand side by side inside any vocabulary token can never be merged
across, so a word is certainly cut between them. Each fragment is encoded on its own and the ids
are concatenated. Words recur, so every task keeps a bounded table of encoded pieces and merges
the fragments of all unseen ones together in arrays. The table ends with its task, since the
Python process that ran it lives on for other steps.

The vocabulary is read once on the driver (its size does not depend on the corpus) and sent to
the tasks with the function. NULL and empty texts have no ids; their decoded text is empty.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of remembered pieces and ids in one task; the table starts afresh beyond them.
REMEMBERED_BYTES = 48 << 20
# Rough size of a remembered piece besides its characters and ids.
ENTRY_BYTES = 150
# Characters of text whose unseen pieces are encoded together.
TOGETHER_CHARS = 1 << 20


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """Rank and result of each mergeable pair of ids, looked up for whole arrays of pairs."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rank = np.append(order, len(pairs)).astype(np.int32)
        self.result = np.append(np.array(list(pairs.values()), np.int32)[order], -1)
        # Most pairs are told apart from all mergeable ones by a table of hashed bits.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in ``rank`` and ``result``; the last row means not mergeable."""
        keys = left.astype(np.int64) << 32 | right
        rows = np.full(len(keys), len(self.keys))
        maybe = np.flatnonzero(self.seen[self._slot(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        rows[maybe] = np.where(self.keys[at] == keys[maybe], at, len(self.keys))
        return rows


class Encoder:
    """Encodes texts with the vocabulary, merges and split pattern of a tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = Merges({(vocab[a], vocab[b]): vocab[a + b] for a, b in merges})
        alphabet = byte_alphabet()
        self.inner = np.array([vocab[c] for c in alphabet], np.int32)
        self.final = np.array([vocab[c + suffix] for c in alphabet], np.int32)
        self.together = np.zeros((256, 256), bool)  # byte pairs found inside some token
        byte_of = {c: b for b, c in enumerate(alphabet)}
        for token in vocab:
            codes = [byte_of[c] for c in token.removesuffix(suffix)]
            self.together[codes[:-1], codes[1:]] = True
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word: cut at forced boundaries, then merge all fragments at once."""
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        last = np.cumsum([len(w) for w in raw]) - 1
        ids = self.inner[data]
        ids[last] = self.final[data[last]]
        cut = np.ones(len(data), bool)  # a fragment begins here
        cut[1:] = ~self.together[data[:-1], data[1:]]
        cut[last[:-1] + 1] = True
        fragment = np.cumsum(cut) - 1
        place = np.arange(len(data))
        result = np.full(len(data), -1, np.int32)  # ids at the first byte they stand for
        while len(ids):
            same = fragment[:-1] == fragment[1:]
            rows = np.full(len(ids), len(self.merges.keys))
            inside = np.flatnonzero(same)
            rows[inside] = self.merges.find(ids[inside], ids[inside + 1])
            rank = self.merges.rank[rows]
            begins = np.flatnonzero(np.append(True, ~same))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(ids))))
            over = best == len(self.merges.keys)
            result[place[over]] = ids[over]
            take = (rank == best) & ~over
            row = np.arange(len(ids))
            take &= (row - np.maximum.accumulate(np.where(take, -1, row))) % 2 == 1  # no overlaps
            at = np.flatnonzero(take)
            ids[at] = self.merges.result[rows[at]]
            keep = ~over
            keep[at + 1] = False
            ids, place, fragment = ids[keep], place[keep], fragment[keep]
        kept = result >= 0
        ends = np.cumsum(kept)[last]
        packed = result[kept].tobytes()
        return [packed[4 * a : 4 * b] for a, b in zip([0, *ends], ends.tolist())]

    def pieces(self, text: str) -> list[str]:
        """Cut at white space; no word of the split pattern holds any."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return regex.findall(r"\S+", text)
        return text.split()

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen yet and remember them."""
        split = [
            self.words(unicodedata.normalize("NFC", p).replace("\u03a3", "\u03c3").lower()) for p in pieces
        ]
        distinct = list({w for words in split for w in words})
        ids = dict(zip(distinct, self.encode_words(distinct))) if distinct else {}
        for piece, words in zip(pieces, split):
            self.known[piece] = packed = b"".join([ids[w] for w in words])
            self.size += len(piece) + len(packed) + ENTRY_BYTES

    def forget(self) -> None:
        """Drop all remembered pieces."""
        self.known.clear()
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of whole texts; marker tokens in a text keep their own ids."""
        if self.size > REMEMBERED_BYTES:
            self.forget()
        parts = [
            self.special_split.split(t) if any(s in t for s in self.special) else [t] for t in texts
        ]
        cut = [[[p] if p in self.special else self.pieces(p) for p in part] for part in parts]
        new = {piece for part in cut for pieces in part for piece in pieces} - self.known.keys()
        self.learn(new - self.special.keys())
        self.known |= self.special
        return [b"".join([b"".join(map(self.known.__getitem__, p)) for p in part]) for part in cut]


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(json.loads(spec))


@lru_cache(maxsize=2)
def _tokens(spec: str) -> pa.Array:
    """Token strings by id."""
    parsed = json.loads(spec)
    by_id = {i: t for t, i in parsed["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"] for t in parsed["added_tokens"]}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file with merges, word-end suffix and split pattern."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _ids(column: pa.Array, spec: str) -> pa.ListArray:
    encoder = _encoder(spec)
    texts, packed, size = [], [], 0
    for text in column:
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size > TOGETHER_CHARS:
            packed += encoder.encode(texts)
            texts, size = [], 0
    packed += encoder.encode(texts)
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    flat = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _texts(ids: pa.ListArray, spec: str) -> pa.Array:
    tokens = _tokens(spec).take(ids.flatten())
    ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()], dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens), " ").cast(pa.string())


def _with_encoder(convert: Callable[[pa.Array], pa.Array], spec: str):
    """``convert`` over all batches of a task; the memory it took is given back at the end."""

    def converted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for column in columns:
                yield convert(column)
        finally:
            _encoder(spec).forget()
            pa.default_memory_pool().release_unused()

    return converted


def encode(text: Column, spec: str) -> Column:
    """Token ids of ``text`` as ``array<int>``; NULL and empty texts give an empty array."""
    return F.arrow_udf(_with_encoder(lambda column: _ids(column, spec), spec), "array<int>")(text)


def decode(ids: Column, spec: str) -> Column:
    """Text of token ids: the tokens joined by one space, markers included."""
    return F.arrow_udf(lambda column: _texts(column, spec), "string")(ids)


def round_trip(text: Column, spec: str) -> Column:
    """Token ``ids`` of ``text`` and the text ``decoded`` from them, each text encoded once."""

    def both(column: pa.Array) -> pa.Array:
        ids = _ids(column, spec)
        return pa.StructArray.from_arrays([ids, _texts(ids, spec)], ["ids", "decoded"])

    return F.arrow_udf(_with_encoder(both, spec), "struct<ids:array<int>,decoded:string>")(text)
