"""Spelling variants against a comparison of all pairs, over words made up for the tests."""

import random
import zlib
from collections import Counter

import pytest

from quarry.llm import jobs, spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_groups(counts):
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        form = min(others, key=lambda w: (-counts[w], w), default=None)
        if form is not None and counts[form] < 5 * n:
            form = None
        out[word] = (n, len(others), form, counts.get(form))
    root = lambda w: root(out[w][2]) if out[w][2] else w
    return {w: (*row, root(w)) for w, row in out.items()}


def found_groups(df):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    # Few letters give repeated grams, ties and chains; some words hold letters outside ASCII.
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(700)}
    words |= {"a" * k for k in range(5, 12)} | {"x" * 3000, "x" * 3001, "lonely"}
    counts = {w: rng.choice([5, 5, 9, 25, 130, 700]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert found_groups(spelling.group_variants(df)) == expected_groups(counts)
    assert spelling.group_variants(df.limit(0)).count() == 0


@pytest.mark.parametrize("word", ["abcdef", "aaaaaa", "ababab", "xyzzyx"])
def test_pivots_are_the_rarest_disjoint_grams(word):
    counts = Counter(word[i : i + 2] for i in range(len(word) - 1)) + Counter({"ab": 4, "cd": 2})
    prefix = spelling.rarest_grams(word, counts)
    sums = [a[0] + b[0] for a in prefix for b in prefix if a[2] + 2 <= b[2]]
    left, right = spelling.pivots(prefix)
    of = {place: count for count, _, place in prefix}
    assert left + 2 <= right and of[left] + of[right] == min(sums)


def test_words_of_documents(spark, tmp_path):
    # Made-up texts: one common word, and errors that the hash of document and word draws.
    text = "Straßen, STRASSEN strassen; garden garden gardens short"
    rows = [(i, text, "clash") for i in range(600)] + [(None, None, None), (700, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, word string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for i in range(600):
        for run in "straßen strassen strassen garden garden gardens short".split():
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    expected = expected_groups({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert found_groups(jobs.spelling_variants_job(spark, str(tmp_path))) == expected
