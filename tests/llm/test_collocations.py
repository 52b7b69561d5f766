"""Phrase mining against plain counting, and the filters against exact sums, over made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import collocations
from quarry.llm import quotient_filter as qf


def expected_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i : i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if f[p[i : i + m]] <= a}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    return out


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "a", "a", "état", "漢", "x'y", "new", "york", "city", " ", "rare1", "rare2"]
    rows = []
    for i in range(400):
        words = [rng.choice(vocabulary) + rng.choice([" "] * 8 + ["\t", ". ", ",", "\n", " ! "]) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "en", "fr", None]), "".join(words) + "new york city" * (i % 3)))
    return [*rows, ("en", None), ("de", ""), ("en", "a " * 5000), ("it", "only here")]


def found_phrases(df):
    return {(r["lang"], r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect()}


@pytest.mark.parametrize("least,top,bitmap_bits", [(8, 50, 26), (3, 2000, 16)])
def test_phrases_match_plain_counting(spark, monkeypatch, least, top, bitmap_bits):
    monkeypatch.setattr(collocations, "BITMAP_BITS", bitmap_bits)  # small bitmaps only let more through
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    monkeypatch.setattr(collocations, "SLICE_WORDS", 1000)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 5000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, word int").repartition(3)
    assert found_phrases(collocations.mine_collocations(docs, least, top=top)) == expected_phrases(rows, least, top)
    assert collocations.mine_collocations(docs.limit(0), least).count() == 0


def test_many_frequent_words_are_joined_with_the_same_phrases(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BROADCAST_ROWS", 0)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert found_phrases(collocations.mine_collocations(docs, 8)) == expected_phrases(rows, 8, 2000)


def test_words_get_their_ids_without_a_row_for_each_word(spark, capsys):
    texts = [("en", "New york, new x"), ("fr", "new york"), ("de", "york"), (None, "x new")]
    chunks = collocations.read_chunks(spark.createDataFrame(texts, "lang string, text string").coalesce(1))
    words = spark.createDataFrame([("en", "new", 1), ("en", "york", 2), ("fr", "york", 3), ("und", "x", 4)], "lang string, word string, id int")
    coded = collocations.with_word_ids(chunks, words)
    assert sorted(np.frombuffer(r.ids, np.uint32).tolist() for r in coded.collect()) == [[0, 3], [1, 2, 0, 1, 0], [4, 0]]
    coded.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan
    assert not any(step in plan for step in ("Join", "Generate", "Exchange"))


@pytest.mark.parametrize("length,bits", [(2, 1), (2, 17), (3, 21), (4, 16), (5, 17), (5, 31), (2, 32)])
def test_filters_count_without_loss_and_merge(length, bits):
    shape, rng = qf.Shape(length, bits), np.random.default_rng(1)
    slices = min(8, 1 << shape.width)
    total, merged = Counter(), {k: [] for k in range(slices)}
    for size in (5000, 300, 1):
        ids = np.minimum(rng.geometric(0.2, size + length), (1 << bits) - 1) + (rng.random(size + length) < 0.1) * ((1 << bits) - 9 if bits > 8 else 0)
        ids = np.minimum(ids, (1 << bits) - 1)
        total.update(tuple(ids[i : i + length].tolist()) for i in range(len(ids) - length + 1))
        lanes = qf.permute(qf.pack(ids, shape), shape)
        q, parts = qf.dump(*qf.count(lanes, np.ones(lanes.shape[1], np.int64)), shape, slices)
        for k, part in enumerate(parts):
            merged[k].append(qf.load(part, k, q, shape))
    found = Counter()
    for parts in merged.values():
        lanes, counts = qf.count(np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts]))
        keys = map(tuple, qf.unpack(qf.permute(lanes, shape, back=True), shape).tolist())
        for key, n in zip(keys, counts.tolist()):
            assert key not in found
            found[key] = n
    assert found == total
