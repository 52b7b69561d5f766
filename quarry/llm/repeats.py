"""Remove long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that starts anywhere else too, in the same text or another, is
covered. Sorting all suffixes would move each byte hundreds of times, so only sampled suffixes
travel: a string's anchor is the least hash among its inner strings of half the length. Equal
strings have equal anchors, wherever they stand.

1. Texts give the anchors of all their strings; anchors found at a single place are dropped.
2. The stretches of text around the remaining anchors are exchanged by anchor, equal stretches
   once. Inside an anchor's group all strings are ordered, and equal neighbours are repeats. An
   anchor with too many places for one group has its strings counted by hash over all tasks.
3. Repeats go back to their texts, where their bytes are joined into runs and removed.

Texts are read as UTF-8 bytes, NULL as empty; what is kept may begin or end inside a character.
A repeated row is a second occurrence of its text. Rows that share a ``doc_id`` share one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix, utf8_rows
from quarry.session import new_run_dir

LENGTH = 200
GROUP_BYTES = 16 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_TOP = np.uint64(2**64 - 1)


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(data), _BASE)]))
    down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, _INVERSE)]))
    total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * up[:-1])])
    return mix((total[size:] - total[:n]) * down)


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of each string of ``length`` bytes, and the hashes at the anchors' places."""
    inner = _hashes(data, length // 2)
    size = length - length // 2 + 1
    least = _sliding(inner, size, np.minimum)
    around = np.concatenate([np.zeros(size - 1, np.uint64), least, np.zeros(size - 1, np.uint64)])
    return least, inner[_sliding(around, size, np.maximum) == inner]


def _texts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data, ends = utf8_rows(batch["text"])
    for row in np.flatnonzero(np.diff(ends) >= length):
        yield int(row), data[ends[row] : ends[row + 1]]


def _stretches(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of neighbouring strings that share an anchor."""
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return starts, np.diff(np.append(starts, len(least)))


def _strings(stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of the stretches in turn, and their number in each."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([len(s) for s in stretches], np.int64)
    counts = sizes - length + 1
    begins = np.cumsum(sizes) - sizes
    at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return _hashes(data, length)[at], counts


def repeated_in_group(stretches: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each distinct stretch, which of its strings occur more than once in the group."""
    hashes, counts = _strings(stretches, length)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.repeat(copies > 1, counts)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return np.split(repeated, np.cumsum(counts)[:-1])


def repeated_by_count(distinct: DataFrame, length: int) -> DataFrame:
    """Repeated strings of distinct stretches as ``content``, ``first`` and ``count``, at any number per anchor."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                hashes, counts = _strings(batch["piece"].to_pylist(), length)
                rows = pa.array(np.repeat(np.arange(len(counts)), counts))
                at = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
                columns = [batch["content"].take(rows), batch["copies"].take(rows), pa.array(at), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["content", "copies", "at", "string"])

    found = distinct.select("content", "copies", "piece").mapInArrow(strings, "content long, copies long, at long, string long")
    again = found.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    run = F.col("at") - F.row_number().over(Window.partitionBy("content").orderBy("at"))
    repeated = found.join(again, "string", "left_semi").select("content", "at", run.alias("run"))
    return repeated.groupBy("content", "run").agg(F.min("at").alias("first"), F.count("*").alias("count")).drop("run")


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Strings that occur elsewhere: ``doc_id``, first ``start`` and number ``n`` of neighbours."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeats")
    docs = docs.select("doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)] + [_anchors(text, length)[1] for _, text in _texts(batch, length)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, starts, counts = [], [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
            for row, text in _texts(batch, length):
                least = _anchors(text, length)[0]
                start, count = _stretches(least)
                rows += [row] * len(start)
                keys.append(least[start]), starts.append(start), counts.append(count)
            columns = [np.concatenate(x) for x in (keys, starts, counts)]
            ids = batch["doc_id"].take(pa.array(rows, pa.int64()))
            columns = [pa.array(columns[0].view(np.int64)), pa.array(columns[1]), pa.array(columns[2])]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "anchor", "start", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    again = docs.mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    # Around one place of an anchor stand fewer than 2 * length bytes.
    again = again.select("anchor", (F.col("count") * 2 * length > GROUP_BYTES).alias("many"))
    parts = docs.mapInArrow(stretches, f"doc_id {kind}, anchor long, start long, n long").join(again, "anchor")
    by_doc = parts.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("anchor", "start", "n", "many")).alias("parts"))
    near = docs.join(by_doc, F.col("doc_id").eqNullSafe(F.col("_id")))
    piece = F.substring(F.col("bytes"), F.col("p.start").cast("int") + 1, (F.col("p.n") + length - 1).cast("int"))
    near = near.select("doc_id", F.col("text").cast("binary").alias("bytes"), F.explode("parts").alias("p"))
    near = near.select("doc_id", "p.anchor", "p.start", "p.n", "p.many", piece.alias("piece"))
    near.write.option("compression", "zstd").parquet(f"{folder}/near")  # neighbouring pieces overlap
    near = spark.read.parquet(f"{folder}/near").withColumn("content", F.xxhash64("anchor", "piece"))

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy("anchor", "content").agg(F.first("piece").alias("piece"), F.count("*").alias("copies"))

    total = near.agg(F.coalesce(F.sum(F.col("n") + length), F.lit(0))).first()[0]

    def judge(table: pa.Table) -> pa.Table:
        masks = repeated_in_group(table["piece"].to_pylist(), table["copies"].to_numpy(), length)
        content, first, count = [], [], []
        for key, mask in zip(table["content"].to_pylist(), masks):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
            content += [key] * (len(edges) // 2)
            first += edges[::2].tolist()
            count += (edges[1::2] - edges[::2]).tolist()
        return pa.table({"content": pa.array(content, pa.int64()), "first": pa.array(first, pa.int64()), "count": pa.array(count, pa.int64())})

    groups = F.pmod(F.xxhash64("anchor"), F.lit(max(1, total // GROUP_BYTES)))
    judged = distinct(near.where("not many")).groupBy(groups.alias("group")).applyInArrow(judge, "content long, first long, count long")
    if not near.where("many").isEmpty():
        judged = judged.union(repeated_by_count(distinct(near.where("many")), length))
    return near.join(judged, "content").select("doc_id", (F.col("start") + F.col("first")).alias("start"), F.col("count").alias("n"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row."""
    repeats = find_repeats(docs, length).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "n")).alias("_repeats")
    )

    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        data, ends = utf8_rows(texts)
        out = []
        for a, b, spans in zip(ends, ends[1:], repeats):
            edges = np.zeros(b - a + 1, np.int32)
            if spans.is_valid:
                start, n = (spans.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + n + length - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            runs = int((np.diff(gone.view(np.int8), prepend=0) == 1).sum())
            out.append((data[a:b][~gone].tobytes(), int(b - a), int(gone.sum()), runs))
        names = ["kept", "n_bytes", "n_removed", "n_spans"]
        return pa.array([dict(zip(names, row)) for row in out], pa.struct([(names[0], pa.binary()), *((n, pa.int64()) for n in names[1:])]))

    cutter = F.arrow_udf(cut, "struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    joined = docs.join(repeats, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    cut_docs = joined.withColumn("_cut", cutter("text", "_repeats")).drop("_id", "_repeats")
    return cut_docs.withColumns({n: F.col("_cut")[n] for n in ("kept", "n_bytes", "n_removed", "n_spans")}).drop("_cut")
