"""Removal of repeated bytes where one passage has more places than a group may hold."""

import pytest

from quarry.llm import repeats

PASSAGE = " ".join(f"shared{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: the passage stands between words that differ in every text.
    texts = [" ".join(f"a{i}x{k}" for k in range(50)) + PASSAGE + " ".join(f"b{i}y{k}" for k in range(50)) for i in range(60)]
    texts += ["z" * 900, texts[0]]
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)


def test_common_passages_are_not_gathered_in_one_group(docs, monkeypatch):
    columns = ["doc_id", "kept", "n_removed", "n_spans"]
    whole = {tuple(r) for r in repeats.remove_repeats(docs).select(columns).collect()}
    monkeypatch.setattr(repeats, "GROUP_BYTES", 20_000)
    sizes, judge = [], repeats.repeated_by_count
    monkeypatch.setattr(repeats, "repeated_by_count", lambda found, length: sizes.append(found.count()) or judge(found, length))
    assert {tuple(r) for r in repeats.remove_repeats(docs).select(columns).collect()} == whole
    assert sizes and sizes[0] >= 60
