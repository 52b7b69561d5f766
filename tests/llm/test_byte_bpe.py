"""Byte-level encoding against the tiktoken library; its split pattern is the rule to be met."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import byte_bpe, jobs
from quarry.session import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def spec():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library(spec):
    ranks = byte_bpe._encoder(spec).ranks
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def check(spec, library, texts):
    encoder = byte_bpe._encoder(spec)
    ids, bounds = encoder.encode_column(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text or ""), text
    assert encoder.decode(ids, bounds).to_pylist() == [(t or "").encode() for t in texts]


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text("'strevlmd \t\n\xa0　é1aA!.漢̀😀Ⅷ", max_size=30) | st.text(max_size=20), max_size=20))
def test_boundaries_and_merges_match_the_library(spec, library, texts):
    check(spec, library, texts)


def test_every_character_long_pieces_and_missing_texts(spec, library):
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    check(spec, library, ["".join(f"{c}a{c}1{c}'s" for c in characters[i : i + 5000]) for i in range(0, len(characters), 5000)])
    check(spec, library, ["a" * 30_000, " " * 20_000, "ab'" * 20_000, None, "", "\n\n x"])


def test_remembered_pieces_are_bounded(spec, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 2_000)
    encoder = byte_bpe.Encoder(library._mergeable_ranks)
    for k in range(20):
        encoder.encode_column(pa.array([" ".join(f"made{k}up{i}" for i in range(50))]))
    assert len(encoder.known) <= 400


def test_offsets_cut_tokens_from_the_text(spark, spec):
    text = "It's a naïve 漢字 test 😀"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(byte_bpe.encode("text", spec).alias("t")).first()
    tokens = byte_bpe._encoder(spec).tokens.take(pa.array(row.t.ids)).to_pylist()
    edges = [0, *row.t.ends]
    assert tokens == [text.encode()[a:b] for a, b in zip(edges, edges[1:])]
    ranges = spark.createDataFrame([(row.t.ids[2:5],), ([],), (None,)], "ids array<int>")
    decoded = [bytes(r.b) for r in ranges.select(byte_bpe.decode("ids", spec).alias("b")).collect()]
    assert decoded == [text.encode()[edges[2] : edges[5]], b"", b""]


def test_digests_of_every_document(spark, library, odd, tmp_path):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").collect()}
    found = jobs.byte_token_digests_job(spark, odd).collect()
    for row in found:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert len(found) == read_table(spark, odd, "documents").count()
    read_table(spark, odd, "documents").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.byte_token_digests_job(spark, str(tmp_path)).count() == 0


def test_composed_functions_form_a_closed_table():
    of_symbol, compose, apply, _ = byte_bpe._automaton()
    width = len(compose)
    for f in range(width):
        for g in of_symbol:
            assert np.array_equal(apply[compose[f, g] // width], apply[g][apply[f]])
