"""Toxicity scores from an FTRL-proximal logistic regression over hashed word features.

A text's features are the hashes of its words, of the words' first letters (so that unseen forms
of a word are known), of its pairs of neighbours and of its pairs one word apart (skip-grams),
each counted once. FTRL-proximal keeps a learning rate per coordinate
and its L1 term leaves most weights at exactly zero, so the model is a short list of indices and
weights whose size is bounded by the number of hash buckets, not by the corpus.

Training reads a bounded sample of labelled rows (``max_rows``, by default 12,000, taken in the
order of a hash); scoring reads every text whole. NULL and empty texts have no features and get
the score of the intercept. Labels other than 0 and 1 are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, hashed_words, mix

BUCKETS = 1 << 20
TRAINING_ROWS = 12_000


class Model(NamedTuple):
    """Non-zero weights by bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of single words, neighbours and skip-grams, each with the row of every feature."""
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    h, mask = words.hashes, np.uint64(BUCKETS - 1)
    yield (h & mask).astype(np.int32), row
    yield (mix(words.stems + np.uint64(1)) & mask).astype(np.int32), row
    for gap, factor in ((1, 0x9FB21C651E98DF25), (2, 0xD1B54A32D192ED03)):
        pair = (h[:-gap] * np.uint64(factor) + h[gap:]) * np.uint64(factor)
        same = row[:-gap] == row[gap:]
        yield (pair[same] >> np.uint64(44)).astype(np.int32), row[:-gap][same]


def feature_lists(column: pa.Array) -> pa.Array:
    """The distinct buckets of every text."""
    found, sizes = [], []
    for words in hashed_words(column):
        parts = list(_features(words))
        keys = np.unique(np.concatenate([r.astype(np.int64) * BUCKETS + f for f, r in parts]))
        found.append((keys % BUCKETS).astype(np.int32))
        sizes.append(np.bincount(keys // BUCKETS, minlength=len(words.bounds) - 1))
    ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    flat = np.concatenate(found) if found else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    epochs: int = 3,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 1.0,
) -> Model:
    """Follow the regularised leader over the rows; the last coordinate is the intercept."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == BUCKETS, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rows = [np.append(r, BUCKETS) for r in rows]
    for _ in range(epochs):
        for at, label in zip(rows, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha * w
            n[at] += error * error
    w = weights(np.arange(BUCKETS + 1))
    used = np.flatnonzero(w[:-1])
    return Model(used.astype(np.int32), w[used], float(w[-1]))


UNKNOWN = -35.0  # log odds of a text when there is nothing to learn from


def train(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Fit the model on rows of ``text`` and ``label``; the rows are a bounded sample.

    Without labelled rows nothing is known to be toxic, and every text scores about 0.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            flat, ends = batch["features"].flatten().to_numpy(), np.cumsum([0, *map(len, batch["features"])])
            rows += [flat[a:b] for a, b in zip(ends, ends[1:])]
            labels += batch["label"].to_pylist()
        if not rows:
            return
        model = ftrl(rows, np.array(labels, float))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.buckets]), pa.array([model.weights]), pa.array([model.intercept])],
            ["buckets", "weights", "intercept"],
        )

    features = F.arrow_udf(feature_lists, "array<int>")
    sample = labelled.where("label in (0, 1)").select(features("text").alias("features"), "label")
    # One task sees the sample in a fixed order; max_rows bounds what it holds.
    ordered = sample.withColumn("turn", F.xxhash64("features")).limit(max_rows).repartition(1).sortWithinPartitions("turn")
    fitted = ordered.mapInArrow(fit, "buckets array<int>, weights array<double>, intercept double").first()
    if fitted is None:
        return Model(np.zeros(0, np.int32), np.zeros(0), UNKNOWN)
    return Model(np.array(fitted.buckets, np.int32), np.array(fitted.weights), fitted.intercept)


def score(text: Column, model: Model) -> Column:
    """Probability that a text is toxic."""

    def scores(column: pa.Array) -> pa.Array:
        weight = np.zeros(BUCKETS)
        weight[model.buckets] = model.weights
        used = weight != 0
        out = np.full(len(column), model.intercept)
        for words in hashed_words(column):
            keys = []
            for bucket, row in _features(words):
                hit = np.flatnonzero(used[bucket])
                keys.append(row[hit].astype(np.int64) * BUCKETS + bucket[hit])
            keys = np.unique(np.concatenate(keys))
            total = np.bincount(keys // BUCKETS, weight[keys % BUCKETS], len(words.bounds) - 1)
            out[words.first_row : words.first_row + len(total)] += total
        return pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return F.arrow_udf(scores, "double")(text)
