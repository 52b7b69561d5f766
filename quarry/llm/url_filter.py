"""URL rules looked up in a Bloom filter cascade.

A rule is a host and a path prefix with a verdict; it fits the host and all its subdomains. A
URL's keys are its host's suffixes combined with the prefixes of its path that are as long as
some rule's. The cascade's first Bloom filter holds the listed keys, the second those keys of the
corpus that pass the first although they are not listed, the third the listed keys that pass the
second, and so on until no key is misjudged. As every key of the corpus took part, looking one up
is exact and needs no join: the URLs are judged where they lie.

A NULL URL, or one without ``://``, has an empty host and path and fits no rule.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir

BITS_PER_KEY = 12
PROBES = 6
# A filter is sent to every task, so its size is checked; 2**31 bits hold 178 million keys.
MOST_BITS = 1 << 31
RESULT = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])


class Cascade(NamedTuple):
    """Bit arrays of the levels, listed keys first."""

    levels: list[np.ndarray]

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key is listed: decided by the first level that it does not pass."""
        inside = np.ones(len(hashes), bool)
        result = np.zeros(len(hashes), bool)
        for i, bits in enumerate(self.levels):
            inside &= (bits[_slots(hashes, len(bits) * 8) >> 3] >> (_slots(hashes, len(bits) * 8) & 7) & 1).all(axis=0)
            result[inside] = i % 2 == 0
        return result


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bit positions of each key, one row a probe."""
    unsigned = hashes.view(np.uint64)
    step = (unsigned >> np.uint64(32)) | np.uint64(1)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    salted = unsigned * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(size)
    return ((salted + probes * step * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(20)).astype(np.int64) % size


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def url_keys(host: str, path: str, lengths: list[int]) -> list[tuple[str, str]]:
    """All pairs of host and path prefix under which a URL can be listed, longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    keys = [(h, path[:n]) for h in hosts for n in lengths if n <= len(path)]
    return sorted(keys, key=lambda k: (len(k[0]) + len(k[1]), len(k[0])), reverse=True)


def _hash(host: str, path: str) -> int:
    return xxhash.xxh64_intdigest(f"{host}\n{path}")


def _signed(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, np.uint64).view(np.int64)


def _filter_of(keys: DataFrame, n: int) -> np.ndarray:
    """Bloom filter of the column ``hash``, its bits gathered in 64-bit words by Spark."""
    size = max(64, n * BITS_PER_KEY + 63 & ~63)
    if size > MOST_BITS:
        raise ValueError(f"{n} keys need a filter of {size} bits; split the rules, for instance by host")

    slots = F.arrow_udf(
        lambda h: pa.array(list(_slots(h.to_numpy(zero_copy_only=False), size).T), pa.list_(pa.int64())), "array<long>"
    )
    bits = keys.select(F.explode(slots("hash")).alias("slot")).groupBy((F.col("slot") / 8).cast("long").alias("byte"))
    rows = bits.agg(F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits")).collect()
    out = np.zeros(size // 8, np.uint8)
    for byte, value in rows:
        out[byte] = value
    return out


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that is exact for every ``hash`` of ``universe``.

    Both frames hold distinct hashes. A level is about a fiftieth of the one before, so the loop
    ends after a few.
    """
    levels: list[np.ndarray] = []
    inside, outside = listed, universe.join(listed, "hash", "left_anti")
    while n := inside.count():
        bits = _filter_of(inside, n)
        levels.append(bits)
        passes = F.arrow_udf(lambda h, one=Cascade([bits]): pa.array(one.listed(h.to_numpy(zero_copy_only=False))), "boolean")
        inside, outside = outside.where(passes("hash")), inside
    return Cascade(levels)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge the column ``url`` by rules with ``verdict``, ``host`` and ``path``; the longest wins.

    Verdicts are ``allow`` and ``block``; each has a cascade of its own. Adds ``host``, ``path``,
    ``rule`` (host and path, NULL if none fits) and ``verdict``, in place of columns of these
    names. Of rules of one length, that with the longer host wins, and of equal rules the blocking
    one. URLs that no rule fits get ``otherwise``.
    """
    spark = pages.sparkSession
    # As many lengths as the longest path has characters, at most.
    lengths = sorted(r.n for r in rules.select(F.length("path").alias("n")).distinct().collect())

    def keys(urls: pa.Array) -> pa.Array:
        found = [[_hash(*k) for k in url_keys(*split_url(u), lengths)] for u in urls.to_pylist()]
        return pa.array([_signed(f) for f in found], pa.list_(pa.int64()))

    def rule_hash(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(_signed([_hash(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]))

    saved = new_run_dir(spark, "url-keys")
    listed = rules.select("verdict", F.arrow_udf(rule_hash, "long")("host", "path").alias("hash")).distinct()
    seen = pages.select(F.explode(F.arrow_udf(keys, "array<long>")("url")).alias("hash"))
    seen.union(listed.select("hash")).distinct().write.parquet(saved)
    universe = spark.read.parquet(saved)
    block, allow = (
        build_cascade(listed.where(F.col("verdict") == v).select("hash"), universe) for v in ("block", "allow")
    )

    def judge(urls: pa.Array) -> pa.Array:
        parted = [split_url(u) for u in urls.to_pylist()]
        keys = [url_keys(*p, lengths) for p in parted]
        flat = _signed([_hash(*k) for ks in keys for k in ks])
        verdicts = iter(np.where(block.listed(flat), "block", np.where(allow.listed(flat), "allow", "")).tolist())
        judged = [[(h + p, v) for (h, p), v in zip(ks, verdicts)] for ks in keys]
        best = [next((x for x in js if x[1]), (None, otherwise)) for js in judged]
        return pa.array([dict(zip(("host", "path", "rule", "verdict"), (*p, *b))) for p, b in zip(parted, best)], RESULT)

    kinds = "host string, path string, rule string, verdict string"
    judged = pages.withColumn("_judged", F.arrow_udf(judge, kinds)("url"))
    return judged.withColumns({f.name: F.col("_judged")[f.name] for f in RESULT}).drop("_judged")
