"""Near-duplicate texts: an exact Jaccard join on word n-grams with MinHash banding.

1. Every text gets a MinHash signature of its n-grams, cut into bands. The number of bands and of
   rows a band follows from the similarity and the recall wanted at it. Texts with the same words
   in the same order are one class, represented by its smallest id.
2. Classes that share a band are candidates. Only a star of links to the smallest member of each
   band is made, never the pairs, and connected stars form neighbourhoods.
3. Each neighbourhood's n-gram sets are compared in full through an inverted index. Small
   neighbourhoods share tasks; large ones are cut into blocks and every pair of blocks is a task.

A text of fewer words than an n-gram has one n-gram of all its words; a text without words (NULL
included) is linked to nothing. Rows of one ``doc_id`` are one document; NULL ids are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.words import hashed_words, mix, ngrams
from quarry.session import new_run_dir

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.998
MOST_BANDS = 16
# N-grams that one block of a neighbourhood holds on average.
BLOCK_NGRAMS = 1 << 20


def band_shape(similarity: float, recall: float, most_bands: int = MOST_BANDS) -> tuple[int, int]:
    """(bands, rows): the longest bands that still find pairs of this similarity with the recall."""
    rows = 1
    while math.log(1 - recall) / math.log(1 - similarity ** (rows + 1)) <= most_bands:
        rows += 1
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows


def signatures(column: pa.Array, n: int, bands: int, rows: int) -> pa.Array:
    """Per text: hash of its word sequence (``words``, 0 if none), ``bands``, and ``size`` in n-grams."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    whole, band, sizes = [], [], []
    for words in hashed_words(column):
        grams, ends = ngrams(words, n)
        count = len(ends) - 1
        full = np.flatnonzero(np.diff(ends) > 0)
        signature = np.zeros((count, bands * rows), np.uint64)
        sequence = np.zeros(count, np.uint64)
        if len(full):
            starts = ends[full]
            for i, seed in enumerate(seeds):
                signature[full, i] = np.minimum.reduceat((grams ^ (seed >> np.uint64(7))) * seed, starts)
            place = np.arange(len(grams), dtype=np.uint64) - np.repeat(starts, np.diff(ends)[full]).astype(np.uint64)
            sequence[full] = np.add.reduceat(mix(grams + place * np.uint64(0xD6E8FEB86659FD93)), starts) | np.uint64(1)
        keys = np.zeros((count, bands), np.uint64)
        for r in range(rows):
            keys = mix(keys * np.uint64(31) + signature[:, r::rows])
        whole.append(sequence.view(np.int64))
        band.append((keys + np.arange(bands, dtype=np.uint64)).view(np.int64).ravel())
        sizes.append(np.diff(ends))
    flat = pa.array(np.concatenate(band) if band else np.zeros(0, np.int64))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands, dtype=np.int32)), flat)
    join = lambda parts: pa.array(np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64))
    return pa.StructArray.from_arrays([join(whole), lists, join(sizes)], ["words", "bands", "size"])


def ngram_sets(column: pa.Array, n: int) -> pa.Array:
    """The distinct n-gram hashes of every text."""
    sets = []
    for words in hashed_words(column):
        grams, ends = ngrams(words, n)
        sets += [np.unique(grams[a:b]).view(np.int64) for a, b in zip(ends, ends[1:])]
    return pa.array(sets, pa.list_(pa.int64()))


def compare_sets(
    ids: np.ndarray, weights: np.ndarray, group: np.ndarray, side: np.ndarray, sets: list[np.ndarray], similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each member and a member of smaller or equal id that it is connected to.

    Members are compared within their group; if a group has two sides, only across them. The
    inverted index lists the members of each n-gram, so members that share none never meet. A member
    that shares too few of its n-grams with all others together has no link and is passed over: texts
    with a common footer or notice cost no comparisons.
    """
    order = np.argsort(ids, kind="stable")
    ids, weights, group, side = ids[order], weights[order], group[order], side[order]
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(ids)), sizes)
    grams = mix(np.concatenate(sets).view(np.uint64) + np.repeat(mix(group.view(np.uint64)), sizes))
    by_gram = np.argsort(grams, kind="stable")
    _, start, count = np.unique(grams[by_gram], return_index=True, return_counts=True)
    shared = np.repeat(count > 1, count)
    posting_of = np.empty(len(grams), np.int64)
    posting_of[by_gram] = np.repeat(np.arange(len(start)), count)
    useful = np.empty(len(grams), bool)
    useful[by_gram] = shared
    members, ends = owner[by_gram], np.concatenate([[0], np.cumsum(sizes)])
    both_sides = np.zeros(len(ids), bool)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    two_sided = {g for g in np.unique(group[side == 1])}
    both_sides = np.isin(group, list(two_sided)) if two_sided else both_sides
    for i in range(len(ids)):
        own = posting_of[ends[i] : ends[i + 1]][useful[ends[i] : ends[i + 1]]]
        if len(own) < max(1, similarity * sizes[i] - 1e-9):
            continue
        lengths = count[own]
        at = np.repeat(start[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        near, common = np.unique(members[at], return_counts=True)
        alike = common >= similarity * (sizes[i] + sizes[near] - common) - 1e-9
        near = near[alike & (near != i)]
        if both_sides[i]:
            near = near[side[near] != side[i]]
        links[i] = weights[near].sum()
        roots = np.unique(root[np.append(near, i)])
        if len(roots) > 1:
            root[np.isin(root, roots[1:])] = roots[0]
    back = np.empty(len(ids), np.int64)
    back[order] = np.arange(len(ids))
    return links[back], ids[root][back]


def _compare(similarity: float):
    def compared(table: pa.Table) -> pa.Table:
        column = lambda name: table[name].to_numpy()
        ends = np.concatenate([[0], np.cumsum([len(s) for s in table["grams"]])])
        flat = table["grams"].combine_chunks().flatten().to_numpy()
        sets = [flat[a:b] for a, b in zip(ends, ends[1:])]
        links, root = compare_sets(column("id"), column("copies"), column("place"), column("side"), sets, similarity)
        return pa.table({"id": table["id"], "links": links, "root": root})

    return compared


def link_near_duplicates(
    docs: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose n-gram sets have at least the given Jaccard
    similarity; ``class_id`` is the smallest ``doc_id`` reachable over such links, itself included.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    bands, rows = band_shape(similarity, recall)
    sign = F.arrow_udf(lambda t: signatures(t, n, bands, rows), "struct<words:long,bands:array<long>,size:long>")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # Equal word sequences are one class with a weight; texts without words stay alone.
    filled = signed.where("words <> 0")
    classes = filled.groupBy("words").agg(
        F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies"), F.first("bands").alias("bands"), F.first("size").alias("size")
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = banded.join(hubs, "band").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    near = components(stars)
    near.join(classes, near.node == classes.id).select("id", "copies", "size", F.col("component").alias("place")).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")

    # Large neighbourhoods get blocks by a hash of the id; small ones are gathered in bins.
    sizes = near.groupBy("place").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).alias("blocks"))
    total = near.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bins = max(1, total // BLOCK_NGRAMS)
    placed = near.join(sizes, "place").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    bin_of = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("place"), F.lit(bins))).otherwise(F.xxhash64("place", low, high))
    side = (F.col("own") > F.col("other")).cast("long")
    dealt = placed.withColumn("other", others).select("id", "copies", "place", side.alias("side"), bin_of.alias("bin"))
    text = docs.dropDuplicates(["doc_id"]) if docs.groupBy("doc_id").count().where("count > 1").limit(1).count() else docs
    grams = F.arrow_udf(lambda t: ngram_sets(t, n), "array<long>")
    sets = text.join(near.select("id"), F.col("doc_id") == F.col("id")).select("id", grams("text").alias("grams"))
    compared = dealt.join(sets, "id").groupBy("bin").applyInArrow(_compare(similarity), "id long, links long, root long")
    compared.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    judged = (
        classes.select("words", "id", "copies")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("words", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("class_id"))
    )
    return (
        signed.select("doc_id", "words")
        .distinct()
        .join(judged, "words", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )
