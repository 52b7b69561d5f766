"""Mine the phrases whose words stand together far more often than their parts would by chance.

Words are cut at blanks inside pieces, pieces at punctuation and line ends, and only A-Z is
lower-cased. Everything is counted per language. A phrase of 2 to ``LONGEST`` words that occurs often
enough is cut after each of its words; ``1000 * a * n / (l * r)``, with ``a`` its own count, ``l`` and
``r`` those of the two parts and ``n`` the words of the language, says how much it exceeds chance, and
the weakest cut counts. A phrase is dropped if it nearly always stands inside one longer phrase.

Phrases are counted by length. One can only be frequent if both phrases of one word less in it are,
so most places drop out early: a bitmap of fixed size, sent to all tasks, tells which may be frequent.
Those let through by mistake are counted like all others, so results are exact at any size. Counting
uses counting quotient filters: every task counts its shard and hands on slices, equal slices of all
shards are merged. As many slices are cut as the words need, so no task gathers more than its part.

NULL and empty texts have no words; rows without a language count as ``UNKNOWN``; repeated rows count
each time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import quotient_filter as qf
from quarry.llm.saved import BROADCAST_ROWS, save_beside
from quarry.operators.warehouse import assign_serial
from quarry.session import new_run_dir

UNKNOWN = "und"
LONGEST = 5
CHUNK_BYTES = 2 << 20  # of text whose words share one dictionary
SHARD_WORDS = 2_000_000  # places counted in one filter
SLICE_WORDS = 8_000_000  # words of the corpus for each slice
BITMAP_BITS = 26
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", b"." * 10)
CHUNKS = "chunk long, lang string, words array<string>, counts array<long>, codes binary"
PART = "slice int, q int, runs binary, remainders binary, others binary, counts binary, large binary"


def _chunk(number: int, lang: str, texts: list[bytes]) -> dict:
    """Distinct words with their counts, and the texts as places in that list; 0 is a break."""
    tokens = b" . ".join(t.lower().translate(BREAKS).replace(b".", b" . ") for t in texts).split()
    place: defaultdict[bytes, int] = defaultdict()
    place.default_factory = place.__len__
    place[b"."]
    codes = np.fromiter(map(place.__getitem__, tokens), np.uint32, len(tokens))
    counts = np.bincount(codes, minlength=len(place))
    counts[0] = 0
    if len(place) <= 1 << 16:
        codes = codes.astype(np.uint16)
    return {"chunk": number, "lang": lang, "words": [w.decode() for w in place], "counts": counts, "codes": codes.tobytes()}


def read_chunks(docs: DataFrame) -> DataFrame:
    """Texts of one language and task together, with a dictionary of their words."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, sizes, number = defaultdict(list), defaultdict(int), TaskContext.get().partitionId() << 32
        schema = pa.schema([("chunk", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("codes", pa.binary())])

        def full(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal number
            for lang in [k for k, size in sizes.items() if size >= least]:
                yield pa.RecordBatch.from_pylist([_chunk(number, lang, waiting.pop(lang))], schema)
                sizes.pop(lang)
                number += 1

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                raw = (text.as_py() or "").encode()
                waiting[key := lang.as_py()].append(raw)
                sizes[key] += len(raw) + 64
                if sizes[key] >= CHUNK_BYTES:
                    yield from full(CHUNK_BYTES)
                elif len(sizes) > 8 and sum(sizes.values()) >= 8 * CHUNK_BYTES:
                    yield from full(0)
        yield from full(0)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return texts.mapInArrow(chunks, CHUNKS)


def _replace(codes: pa.Scalar, table: np.ndarray) -> pa.RecordBatch:
    """The texts of a chunk with ``table[place]`` for each place in its word list."""
    out = table[np.frombuffer(codes.as_buffer(), np.uint16 if len(table) <= 1 << 16 else np.uint32)]
    return pa.RecordBatch.from_pydict({"ids": pa.array([out.tobytes()], pa.binary())})


def with_word_ids(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """``ids`` of each chunk's words in order, packed in 32 bits; 0 for breaks and other words.

    Up to ``BROADCAST_ROWS`` ``words`` are sent to all tasks, which look up whole word lists; only
    more than that are joined by a shuffle, with a row for each word of a chunk.
    """
    if words.count() > BROADCAST_ROWS:
        return join_word_ids(chunks, words)
    sent = words.select("lang", "word", "id").toArrow().group_by("lang", use_threads=False).aggregate([("word", "list"), ("id", "list")])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {lang.as_py(): (own.values, ids.values) for lang, own, ids in zip(*(sent[c] for c in ("lang", "word_list", "id_list")))}
        for batch in batches:
            for lang, listed, codes in zip(*batch.columns):
                if lang.as_py() in known:
                    own, ids = known[lang.as_py()]
                    table = ids.take(pc.index_in(listed.values, own)).fill_null(0)
                    yield _replace(codes, table.to_numpy().astype(np.uint32))

    return chunks.select("lang", "words", "codes").mapInArrow(replace, "ids binary")


def join_word_ids(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """``with_word_ids`` for any number of ``words``."""
    known = chunks.select("chunk", "lang", F.posexplode("words").alias("place", "word")).where("place > 0").join(words, ["lang", "word"])
    known = known.groupBy("chunk").agg(F.collect_list("place").alias("places"), F.collect_list("id").alias("ids"))
    found = chunks.select("chunk", "codes", F.size("words").alias("size")).join(known, "chunk")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, codes, size, places, ids = (batch.column(k)[row] for k in range(5))
                table = np.zeros(size.as_py(), np.uint32)
                table[places.values.to_numpy()] = ids.values.to_numpy()
                yield _replace(codes, table)

    return found.mapInArrow(replace, "ids binary")


def _slots(lanes: np.ndarray, bits: int) -> np.ndarray:
    return (qf.fold(lanes) >> np.uint64(64 - bits)).astype(np.int64)


def frequent_phrases(coded: DataFrame, length: int, bits: int, slices: int, least: int, shorter: np.ndarray | None) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times: ``phrase`` (ids), ``a`` and ``slot``.

    ``shorter`` is the bitmap of frequent phrases of one word less.
    """
    shape, part = qf.Shape(length, bits), qf.Shape(length - 1, bits)
    slices = min(slices, 1 << shape.width)

    def places(ids: np.ndarray) -> np.ndarray:
        if shorter is None:
            ok = (ids[:-1] > 0) & (ids[1:] > 0)
        else:
            inside = np.lib.stride_tricks.sliding_window_view(ids > 0, length - 1).all(axis=1)
            at = np.flatnonzero(inside)
            slot = _slots(qf.pack(ids, part)[:, at], BITMAP_BITS)
            inside[at] = shorter[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
            ok = inside[:-1] & inside[1:]
        return qf.pack(ids, shape)[:, ok]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def filled() -> pa.RecordBatch:
            lanes = qf.permute(np.concatenate(waiting, axis=1), shape)
            lanes, counts = qf.count(lanes, np.ones(lanes.shape[1], np.int64))
            q, parts = qf.dump(lanes, counts, shape, slices)
            rows = [{"slice": k, "q": q, **p._asdict()} for k, p in enumerate(parts) if p.counts]
            kinds = [("slice", pa.int32()), ("q", pa.int32()), *((name, pa.binary()) for name in qf.Slice._fields)]
            return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

        for batch in batches:
            for row in batch.column(0):
                ids = np.frombuffer(row.as_buffer(), np.uint32)
                if len(ids) >= length:
                    waiting.append(places(ids))
                    size += waiting[-1].shape[1]
                if size >= SHARD_WORDS:
                    yield filled()
                    waiting, size = [], 0
        if size:
            yield filled()

    def merge(table: pa.Table) -> pa.Table:
        parts = [qf.load(qf.Slice(*(r[name] for name in qf.Slice._fields)), r["slice"], r["q"], shape) for r in table.to_pylist()]
        lanes, counts = qf.count(np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts]))
        often = counts >= least
        lanes = qf.permute(lanes[:, often], shape, back=True)
        flat = pa.array(qf.unpack(lanes, shape).astype(np.int32).ravel())
        phrase = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, length, dtype=np.int32)), flat)
        return pa.table({"phrase": phrase, "a": counts[often], "slot": _slots(lanes, BITMAP_BITS)})

    return coded.mapInArrow(count, PART).groupBy("slice").applyInArrow(merge, "phrase array<int>, a long, slot long")


def bitmap(slots: DataFrame) -> np.ndarray:
    """Bits at the given slots, as bytes; never more than ``2 ** BITMAP_BITS`` bits reach the driver."""
    bits = np.zeros(1 << BITMAP_BITS >> 3, np.uint8)
    block = F.bitmap_bucket_number(F.col("slot") + 1).alias("block")
    for row in slots.groupBy(block).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits")).toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        bits[(row["block"] - 1) * len(own) : row["block"] * len(own)] = own
    return bits


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words, phrases and languages: frequent words (``lang``, ``word``, ``n``, ``id``), frequent
    phrases of 2 to ``LONGEST`` words (``phrase`` of ids, ``a``), and all words per ``lang`` (``n``)."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")
    read_chunks(docs).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    counted = chunks.select("lang", F.inline(F.arrays_zip("words", "counts"))).where("counts > 0")
    counted.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    langs = words.groupBy("lang").agg(F.sum("n").alias("n"))
    often = save_beside(assign_serial(words.where(F.col("n") >= least), "id"), f"{folder}/often")
    with_word_ids(chunks, often.select("lang", "word", F.col("id").cast("int").alias("id"))).write.option("compression", "zstd").parquet(f"{folder}/coded")
    coded = spark.read.parquet(f"{folder}/coded")

    bits = max(often.count(), 1).bit_length()
    total = langs.agg(F.sum("n")).first()[0] or 0
    slices = 1 << (total // SLICE_WORDS).bit_length()
    found, shorter = [], None
    for length in range(2, LONGEST + 1):
        frequent_phrases(coded, length, bits, slices, least, shorter).write.parquet(f"{folder}/phrases-{length}")
        found.append(f"{folder}/phrases-{length}")
        if length < LONGEST:
            shorter = bitmap(spark.read.parquet(found[-1]).select("slot"))
            if not shorter.any():
                break
    return often, spark.read.parquet(*found).drop("slot"), langs


def phrase_texts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``lang`` and ``text``: the words of a phrase joined by blanks."""
    named = phrases.select("phrase", "a", F.posexplode("phrase").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    in_order = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return named.groupBy("phrase", "a").agg(F.min("lang").alias("lang"), F.array_join(in_order, " ").alias("text"))


def score_cuts(phrases: DataFrame, words: DataFrame, langs: DataFrame) -> DataFrame:
    """Add ``n``, and the weakest cut of each phrase: its counts ``l`` and ``r`` and its ``score``."""
    parts = phrases.select("phrase", "a").union(words.select(F.array(F.col("id").cast("int")), "n"))
    after = F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")
    cuts = phrases.join(langs, "lang").select("*", after)
    cuts = cuts.withColumn("left", F.slice("phrase", F.lit(1), F.col("k")))
    cuts = cuts.withColumn("right", F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")))
    cuts = cuts.join(parts.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
    cuts = cuts.join(parts.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right")
    # Products may pass 64 bits; decimals hold them exactly.
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("phrase", "lang", "text", "a", "n").agg(weakest).select("phrase", "lang", "text", "a", "n", "cut.l", "cut.r", "cut.score")


def drop_absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that stand inside one longer phrase in at least ``percent`` of their places."""
    size = F.size("phrase")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("phrase", i, m)),
        )
    )
    inside = phrases.where(size > 2).select(F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
    absorbed = phrases.join(inside.groupBy("phrase").agg(F.max("outer").alias("outer")), "phrase")
    return phrases.join(absorbed.where(F.col("outer") * 100 >= F.col("a") * percent).select("phrase"), "phrase", "left_anti")


def mine_collocations(docs: DataFrame, least: int = 100, percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by score: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` needs ``lang`` and ``text``. Ties go to the more frequent phrase, then to the smaller in
    UTF-8 byte order.
    """
    words, phrases, langs = count_phrases(docs, least)
    scored = drop_absorbed(score_cuts(phrase_texts(phrases, words), words, langs), percent)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
