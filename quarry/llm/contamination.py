"""Find benchmark passages in documents by winnowing, with DataFrame functions only.

Words are longest runs of ASCII letters, ASCII digits and non-ASCII characters, A-Z read as a-z.
A benchmark item occurs in a document when ``WINDOW`` consecutive words of it do; an item of
fewer words, but not none, must occur whole.

Winnowing hashes every run of ``GRAM`` words and keeps, for each window, only the smallest hash.
Two equal windows keep the same one, so joining the kept hashes finds every document that shares
a window. The hits are then extended: all windows of those documents are compared word by word
with the items' windows, which yields the exact words that are covered.

NULL and empty texts have no words. Rows that share a ``doc_id`` (NULL included) share their
hits; items that share an ``item_id`` count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.saved import save_beside
from quarry.session import new_run_dir

WINDOW = 10
GRAM = 4
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text as an array."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS, -1), "")


def _paired(df: DataFrame, out: str, left: str, right: str, by: int, how) -> DataFrame:
    """Combine each element of ``left`` with the one ``by`` places on in ``right``.

    Every step is a column of its own, so that no array is computed twice.
    """
    later = F.slice(right, by + 1, F.greatest(F.size(right), F.lit(1)))
    return df.withColumn(out, F.zip_with(left, later, lambda a, b: how(a, b)))


def _grams(df: DataFrame, k: int) -> tuple[DataFrame, str]:
    """Column with the hash of the ``k`` words from each place on."""
    if k == 1:
        return df, "_h"
    half, rest = (k // 2, k // 2) if k % 2 == 0 else (k - 1, 1)
    df, left = _grams(df, half)
    name = f"_gram{k}"
    return _paired(df, name, left, left if rest == half else "_h", half, F.xxhash64), name


def fingerprints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace the column ``words`` by ``prints``: the least hashes of windows of each length."""
    kept = df.columns
    df = df.withColumn("_h", F.transform("words", lambda w: F.xxhash64(w))).withColumn("_size", F.size("words"))
    found = []
    for length in lengths:
        gram = min(GRAM, length)
        df, name = _grams(df, gram)
        span, want = 1, length - gram + 1
        while span < want:
            step = min(span, want - span)
            df = _paired(df, f"_least{length}_{span + step}", name, name, step, F.least)
            span, name = span + step, f"_least{length}_{span + step}"
        # Places after the last full window hold hashes of fewer words.
        df = df.withColumn(f"_own{length}", F.slice(name, F.lit(1), F.greatest(F.col("_size") - length + 1, F.lit(0))))
        found.append(F.array_distinct(f"_own{length}"))
    return df.select(*[c for c in kept if c != "words"], F.concat(*found).alias("prints"))


def item_windows(items: DataFrame) -> DataFrame:
    """Distinct ``item_id``, window text ``words`` and window length ``size`` of all items."""
    size = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return (
        items.select("item_id", words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", size.alias("size"), F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.col("size")).alias("words"), "size")
        .distinct()
    )


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and the sorted ``item_ids`` found."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "contamination")
    item_windows(items).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    lengths = sorted(r["size"] for r in windows.select("size").distinct().collect())  # ten at most
    counted = docs.select("doc_id", words(F.col("text")).alias("words")).withColumn("n_words", F.size("words").cast("long"))
    if not lengths:
        return counted.select(
            "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids")
        )
    fingerprints(counted, lengths).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    by_length = [fingerprints(windows.where(F.col("size") == n).select("words"), [n]) for n in lengths]
    wanted = by_length[0]
    for more in by_length[1:]:
        wanted = wanted.union(more)
    wanted = wanted.select(F.explode("prints").alias("print")).distinct()
    hits = prints.select("doc_id", F.explode("prints").alias("print")).join(wanted, "print", "left_semi")
    hits = save_beside(hits.select(F.col("doc_id").alias("_hit")).distinct(), f"{folder}/hits")
    suspects = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_hit")), "left_semi")

    # Extend the hits: every window of a suspect document against the items' windows.
    spans = suspects.select("doc_id", words(F.col("text")).alias("all"))
    found = None
    for n in lengths:
        starts = F.when(F.size("all") >= n, F.sequence(F.lit(1), F.size("all") - n + 1))
        own = spans.select("doc_id", "all", F.explode(starts).alias("start")).select(
            "doc_id", "start", F.slice("all", F.col("start"), n).alias("words")
        )
        same = own.join(windows.where(F.col("size") == n), "words").select("doc_id", "start", "size", "item_id")
        found = same if found is None else found.union(same)
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    in_order = W.partitionBy("doc_id").orderBy("start", "end")
    before = F.coalesce(F.max("end").over(in_order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    covered = (
        found.select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))
        .distinct()
        .withColumn("new", F.greatest(F.col("end") - F.greatest("start", before), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"))
    )
    ids = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    stats = covered.join(ids, covered.doc_id.eqNullSafe(ids.doc_id)).select(covered.doc_id.alias("_id"), "n_hit", "item_ids")
    return prints.join(stats, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
