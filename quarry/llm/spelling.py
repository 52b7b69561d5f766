"""Group spelling variants of words by pivotal grams.

Words are near when one inserted, deleted or replaced character turns one into the other. A single
edit cannot touch two grams that do not overlap, so of two disjoint grams of a word one survives in
every near word. Each word therefore picks as pivots the two disjoint bigrams that are rarest
together, found by dynamic programming over its rarest grams (its gram prefix). For two near words,
a pivot of the one whose prefix ends earlier in the order of rarity is in the other's prefix, so
joining pivots with prefixes finds every pair. The position limits are strict: the edit lies on one
side of the surviving gram, hence the text from the gram to the other end of the word is equal. That
text and the length are part of the join key, which keeps candidates few; the edit distance of each
is then verified.

A word's form is its near word of largest count, if that is ``DOMINANCE`` times its own; its root is
where the forms lead. NULL and empty texts have no words, repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir

DOMINANCE = 5  # times the word's own count that its form must have
GRAM = 2
PREFIX = GRAM + 1  # rarest grams of a word: one edit changes at most GRAM of them
KEY = "word string, pivot boolean, side int, rest string, size int"


def gram_counts(words: DataFrame) -> DataFrame:
    """In how many places of the distinct words each bigram stands; as many rows as bigrams exist."""
    starts = F.sequence(F.lit(1), F.length("word") - GRAM + 1)
    grams = words.where(F.length("word") >= GRAM).select(F.explode(F.transform(starts, lambda i: F.substring("word", i, GRAM))).alias("gram"))
    return grams.groupBy("gram").count()


def rarest_grams(word: str, counts: dict[str, int]) -> list[tuple[int, str, int]]:
    """The word's gram prefix: count, gram and place of its rarest grams, equal grams included."""
    grams = sorted((counts[word[i : i + GRAM]], word[i : i + GRAM], i) for i in range(len(word) - GRAM + 1))
    last = grams[min(PREFIX, len(grams)) - 1][:2]
    return [g for g in grams if g[:2] <= last]


def pivots(prefix: list[tuple[int, str, int]]) -> list[int]:
    """Places of the two disjoint grams of the prefix with the smallest sum of counts.

    Going through the grams by place, the best partner of each is the rarest one that ended before.
    """
    by_place = sorted((place, count) for count, _, place in prefix)
    best, rarest, ended = None, None, 0
    for place, count in by_place:
        while by_place[ended][0] + GRAM <= place:
            before = by_place[ended][::-1]
            rarest = before if rarest is None else min(rarest, before)
            ended += 1
        if rarest and (best is None or (rarest[0] + count, rarest[1], place) < best):
            best = (rarest[0] + count, rarest[1], place)
    return list(best[1:]) if best else [place for place, _ in by_place]


def index_keys(words: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Join keys of every word's prefix grams and of its pivots, one for either side of the gram.

    Side 0 holds the text up to the gram's end, side 1 the text from its start; ``size`` is the
    length of the words looked for. Words too short for two disjoint grams use all they have.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.string()), ("pivot", pa.bool_()), ("side", pa.int32()), ("rest", pa.string()), ("size", pa.int32())])
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                rows = []
                for word in batch.column(0).slice(begin, 2000).to_pylist():
                    prefix = rarest_grams(word, counts)
                    chosen = set(pivots(prefix))
                    for _, _, place in prefix:
                        for side, rest in enumerate((word[: place + GRAM], word[place:])):
                            rows.append((word, False, side, rest, len(word)))
                            if place in chosen:
                                rows += [(word, True, side, rest, len(word) + d) for d in (-1, 0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return words.select("word").mapInArrow(keys, KEY)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near``. ``words`` has distinct words."""
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")
    words = words.where(F.length("word") >= 2 * GRAM + 1)
    counts = {r["gram"]: r["count"] for r in gram_counts(words).collect()}  # at most the square of the alphabet
    index_keys(words, counts).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    pivot = keys.where("pivot").drop("pivot")
    prefix = keys.where("not pivot").drop("pivot").withColumnRenamed("word", "near")
    found = pivot.join(prefix, ["side", "rest", "size"]).where("word <> near").where(F.levenshtein("word", "near", 1) == 1)
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return found.select("word", "near").distinct().select(F.inline(both)).distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """Per row of ``words`` (distinct ``word`` of five characters or more, and its count ``n``):
    ``n_near`` near words, the ``form`` with its count ``form_n``, and the ``root``."""
    spark = words.sparkSession
    folder = new_run_dir(spark, "variants")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    pairs = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # Largest count first, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    nearest = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    dominant = -F.col("best.less") >= DOMINANCE * F.col("n")
    words.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, F.col("best.near")).alias("form"),
        F.when(dominant, -F.col("best.less")).cast("long").alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _follow(forms.where("form is not null").select("word", F.col("form").alias("root")), folder)
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _follow(steps: DataFrame, folder: str) -> DataFrame:
    """Where the steps lead in the end. Every pass doubles the distance covered; counts grow with
    every step, so there are no circles."""
    spark, passed = steps.sparkSession, 0
    while True:
        steps.write.parquet(f"{folder}/roots-{passed}")
        steps = spark.read.parquet(f"{folder}/roots-{passed}")
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = steps.join(after, "root")
        if longer.isEmpty():
            return steps
        steps = steps.join(after, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        passed += 1
