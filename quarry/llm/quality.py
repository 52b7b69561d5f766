"""Quality selection by importance resampling with hashed n-gram models.

Two generative models hold the share of texts in which each hashed word, mark and neighbouring
pair occurs: one over texts known to be good (the target), one over the whole corpus (raw). A
document's log weight is the sum of log(target / raw) over its n-grams. Adding Gumbel noise and keeping the ``k`` largest draws
documents without replacement in proportion to their weights. By default ``k`` is the number of
documents whose log weight is above ``least_log_weight``: all that the target model explains
about as well as the raw one, so the sample holds the clean part of the corpus.

Two and five equal words in a row each have a bucket of their own, whatever the word. NULL and
empty texts have no n-grams and log weight 0; they are judged like any other document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, hashed_words, mix
from quarry.session import new_run_dir

BUCKETS = 1 << 15
LEAST_LOG_WEIGHT = -5.0
CERTAINTY = 2.0
# Draws left in one histogram cell before they are ranked on the driver.
FEW = 4096


def _ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of single words and of neighbouring pairs, with the row of each."""
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    h, half = words.hashes, np.uint64(BUCKETS // 2 - 1)
    yield (h & half).astype(np.int64), row
    pair = mix(h[:-1] * np.uint64(0x9FB21C651E98DF25) + h[1:]) & half | np.uint64(2)
    equal = h[:-1] == h[1:]
    pair[equal] = 0
    pair[3:][equal[3:] & equal[2:-1] & equal[1:-2] & equal[:-3]] = 1
    same = row[:-1] == row[1:]
    yield pair[same].astype(np.int64) + BUCKETS // 2, row[:-1][same]


def count_texts(texts: DataFrame) -> DataFrame:
    """Number ``n`` of texts that hold each n-gram ``bucket``; bucket -1 counts all texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            total[-1] += len(batch)
            for words in hashed_words(batch["text"], punctuation=True):
                for bucket, row in _ngram_buckets(words):
                    total[:-1] += np.bincount(np.unique(row * BUCKETS + bucket) % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        buckets = np.where(used == BUCKETS, -1, used)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(total[used])], ["bucket", "n"])

    partial = texts.select("text").mapInArrow(counts, "bucket long, n long")
    return partial.groupBy("bucket").agg(F.sum("n").alias("n"))


def log_ratio(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """log(target / raw) per bucket; both frames have one row a bucket at most.

    Each ratio is moved towards 0 by ``CERTAINTY`` standard errors, so n-grams found in too few
    texts to tell the models apart say nothing.
    """
    found = np.full((2, BUCKETS + 1), 0.5)
    for model, counts in zip(found, (target, raw)):
        for bucket, n in counts.collect():
            model[bucket] += n
    share = np.log(found[:, :-1] / (found[:, -1:] + 0.5))
    ratio, error = share[0] - share[1], np.sqrt((1 / found[:, :-1]).sum(axis=0))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - CERTAINTY * error, 0)


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """Sum of the log ratio over all n-grams of a text."""

    def weights(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for words in hashed_words(column, punctuation=True):
            rows = len(words.bounds) - 1
            for bucket, row in _ngram_buckets(words):
                out[words.first_row : words.first_row + rows] += np.bincount(row, ratio[bucket], rows)
        return pa.array(out)

    return F.arrow_udf(weights, "double")(text)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the key and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(-F.log(uniform))


def kth_largest(draws: DataFrame, k: int) -> float:
    """The ``k``-th largest value of column ``draw``, by ever finer histograms.

    Each pass counts 1,000 cells of the range that still holds the value; only the last cell's
    few values (or its single repeated value) come to the driver.
    """
    low, high, n = draws.agg(F.min("draw"), F.max("draw"), F.count("draw")).first()
    while n > FEW and low < high:
        width = (high - low) / 1000
        cell = F.least(F.floor((F.col("draw") - low) / width), F.lit(999))
        cells = (
            draws.where(F.col("draw").between(low, high))
            .groupBy(cell.alias("cell"))
            .agg(F.count("*").alias("n"), F.min("draw").alias("low"), F.max("draw").alias("high"))
        )
        for _, n, low, high in sorted(cells.collect(), reverse=True):
            if k <= n:
                break
            k -= n
    if low == high:
        return low
    rest = draws.where(F.col("draw").between(low, high)).select("draw").collect()
    return sorted((r.draw for r in rest), reverse=True)[k - 1]


def select_documents(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    least_log_weight: float = LEAST_LOG_WEIGHT,
    seed: int = 7,
) -> DataFrame:
    """Draw documents by importance; adds ``log_weight`` and ``draw`` and keeps all columns.

    ``docs`` has ``doc_id`` and ``text``; ``target`` has the texts known to be good. Documents
    whose draw ties with the last one are kept with it.
    """
    ratio = log_ratio(count_texts(target), count_texts(docs))
    weighed = docs.withColumn("log_weight", log_weight(F.col("text"), ratio))
    weighed = weighed.withColumn("draw", F.col("log_weight") + gumbel(F.col("doc_id"), seed))
    path = new_run_dir(docs.sparkSession, "quality")
    weighed.select("log_weight", "draw").write.parquet(path)
    draws = docs.sparkSession.read.parquet(path)
    if k is None:
        k = draws.where(F.col("log_weight") > least_log_weight).count()
    # Texts are weighed again where they lie: cheaper than moving them to their saved draws.
    return weighed.where(F.col("draw") >= kth_largest(draws, k)) if k else weighed.limit(0)
