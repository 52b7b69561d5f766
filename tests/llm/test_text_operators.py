"""Text operators against brute-force versions over small rows made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import bpe, contamination, jobs, near_duplicates, personal_data, quality, repeats, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BODY = " ".join(f"word{i} of{i % 7}" for i in range(40))
TEXTS = [
    (1, BODY),
    (2, BODY),
    (3, BODY.replace("word20 ", "changed ")),
    (4, BODY.upper() + " É é " + "tail " * 3),
    (5, None),
    (6, ""),
    (7, "two words"),
    (8, "Two, words!"),
    (9, "x" * 50_000 + " " + BODY),
    (10, "😀 other text " * 60),
]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash") for row in TEXTS], "doc_id long, text string, anchor string").repartition(3)


def test_contamination_matches_window_search(spark, docs):
    items = [(70, "Word1 of1 word2 OF2 word3 of3 word4 of4 word5 of5 word6"), (71, "two WORDS"), (72, None), (71, "two words"), (None, "")]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    expected = {}
    for doc, text in TEXTS:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        expected[doc] = (len(w), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == expected
    assert contamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.find_contamination(docs.limit(0), benchmark).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for doc, text in TEXTS:
        w = words(text)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = {
        a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets
    }
    smallest = {a: min({a} | links[a]) for a in sets}
    for _ in sets:
        smallest = {a: min(smallest[b] for b in {a} | links[a]) for a in sets}
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert found == {a: (smallest[a], len(links[a])) for a in sets}
    assert near_duplicates.link_near_duplicates(docs.limit(0)).count() == 0


def test_blocks_of_a_large_neighbourhood_lose_no_link(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.link_near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", 100)
    assert {tuple(r) for r in near_duplicates.link_near_duplicates(docs).collect()} == whole


def test_repeats_match_a_count_of_all_strings(docs):
    raw = {doc: (text or "").encode() for doc, text in TEXTS}
    counts = Counter(b[i : i + 200] for b in raw.values() for i in range(len(b) - 199))
    expected = {}
    for doc, b in raw.items():
        edges = np.zeros(len(b) + 1, int)
        for i in range(len(b) - 199):
            if counts[b[i : i + 200]] > 1:
                edges[i] += 1
                edges[i + 200] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        expected[doc] = (bytes(x for x, g in zip(b, gone) if not g), int(gone.sum()))
    found = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in found} == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_encoding_equals_the_tokenizer_and_decodes(spark, docs):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file()
    spec, tokenizer = bpe.read_vocabulary(path), Tokenizer.from_file(path)
    odd = [(20, "ΟΔΟΣ's don't ５²½ <|endoftext|>a\x1fb  aaaaaaaaaa ababab 日本語"), (21, "<|endoftext|")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = both.select("text", bpe.encode(F.col("text"), spec).alias("ids")).withColumn("back", bpe.decode(F.col("ids"), spec))
    for text, ids, back in rows.collect():
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids == expected
        assert back == tokenizer.decode(expected, skip_special_tokens=False)


def test_encoded_pieces_are_forgotten_when_a_task_ends(spark):
    spec = bpe.read_vocabulary(jobs.tokenizer_file())
    rows = spark.range(0, 800, numPartitions=8).withColumn("text", F.concat(F.lit("word"), "id"))
    assert rows.select(F.sum(F.size(bpe.encode(F.col("text"), spec)))).first()[0] > 800
    held = F.arrow_udf(lambda ids: pa.array([len(bpe._encoder(spec).known)] * len(ids)), "long")
    assert rows.select(F.max(held("id"))).first()[0] == 0


def test_personal_data_known_by_form(spark):
    # All addresses and numbers are made up for the test.
    rows = [
        (1, "😀 mail a.b@c-d.example.com, or x@y..z; 10.0.0.255 and 10.0.0.256"),
        (2, "card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (017) 555-7713 now"),
        (3, None),
        (4, "1 " * 20_000 + "y" * 50_000),
    ]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.clean for r in found.select("doc_id", personal_data.redact("text", "spans").alias("clean")).collect()}
    assert texts[1] == "😀 mail <email>, or x@y..z; <ip> and 10.0.0.256"
    assert texts[2] == "card <card> not 4111 1111 1111 1112, call <phone> now"
    assert texts[3] == "" and texts[4] == rows[3][1]


def test_contexts_of_known_identifiers_reveal_new_ones(spark):
    # Made-up members: the words "member contact" stand before phones and before unknown codes.
    known = [(i, f"Our member contact +1 (017) 555-77{i:02d} is away") for i in range(8)]
    new = [(50, "Our member contact QX-99812 is away"), (51, "In the year 2024-25 of the code QX-99812.")]
    found = personal_data.find_personal_data(spark.createDataFrame(known + new, "doc_id long, text string"))
    clean = {r.doc_id: r.clean for r in found.select("doc_id", personal_data.redact("text", "spans").alias("clean")).collect()}
    assert clean[50] == "Our member contact <id> is away"
    assert clean[51] == "In the year 2024-25 of the code <id>."


def test_a_year_behind_a_trusted_pattern_stays_a_year(spark):
    # Made-up members and numbers.
    known = [(i, f"Our member contact +1 (017) 555-77{i:02d} is away") for i in range(8)]
    years = [(50, "Our member contact 2024 is away"), (51, "The treaty of 2024 was signed"), (52, "In 2024 it rained")]
    found = personal_data.find_personal_data(spark.createDataFrame(known + years, "doc_id long, text string"))
    assert found.where("doc_id >= 50 and size(spans) > 0").count() == 0
    assert found.where("doc_id < 50 and size(spans) = 1").count() == 8


def test_texts_that_end_like_an_item_are_not_suspected(spark):
    item = " ".join(f"item{i}" for i in range(14))
    texts = ["some own words and then item13", "other words item12 item13", item, "x " + item[7:]]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    prints = contamination.fingerprints(df.select("text", contamination.words(F.col("text")).alias("words")), [10])
    sizes = {r.text: len(r.prints) for r in prints.collect()}
    assert sizes[texts[0]] == sizes[texts[1]] == 0 and sizes[item] > 0 and sizes[texts[3]] > 0


def test_discovered_identifiers_are_found_at_any_place(spark):
    # Made-up members and codes, as above.
    known = [(i, f"Our member contact +1 (017) 555-77{i:02d} is away") for i in range(8)]
    new = [(50, "Our member contact QX-99812 is away"), (51, "In 2024 our member contact QX-99813 left")]
    places = [(60, "QX-99812 left"), (61, "Code QX-99812"), (62, "Both QX-99812 and QX-99813."), (63, "By 1st contact QX-99813 QX-99812")]
    # The pattern "room4 holder" holds a digit itself.
    digits = [(70 + i, f"Ask room4 holder +1 (017) 555-66{i:02d} today") for i in range(4)] + [(80, "Ask room4 holder ZZ-1234 today")]
    found = personal_data.find_personal_data(spark.createDataFrame(known + new + places + digits, "doc_id long, text string"))
    clean = {r.doc_id: r.clean for r in found.select("doc_id", personal_data.redact("text", "spans").alias("clean")).collect()}
    assert clean[60] == "<id> left" and clean[61] == "Code <id>"
    assert clean[62] == "Both <id> and <id>." and clean[63] == "By 1st contact <id> <id>"
    assert clean[80] == "Ask room4 holder <id> today"


def test_chains_of_patterns_are_followed_to_their_end(spark):
    # Made-up codes: each desk is trusted only for the codes that the desk before it has revealed.
    texts = [f"Ask desk zero +1 (017) 555-77{i:02d} today" for i in range(3)]
    desks = ["zero", "one", "two", "three", "four", "five"]
    for n, desk in enumerate(desks):
        texts += [f"Ask desk {desk} K{k}-100{i} today" for k in {max(0, n - 1), n} for i in range(3)]
    found = personal_data.find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    clean = [r.clean for r in found.select(personal_data.redact("text", "spans").alias("clean")).collect()]
    assert len(clean) == len(texts) and all("<id>" in c or "<phone>" in c for c in clean)


def test_toxicity_learns_marked_words(spark):
    # Made-up insults "grobble" and "snark" mark the toxic rows.
    rows = [(f"plain words number{i} here {'grobble snark' if i % 3 == 0 else 'and more'}", int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame([*rows, (None, 0), ("unknown", None)], "text string, label int")
    model = toxicity.train(labelled)
    unseen = spark.createDataFrame([("you grobbles",), ("you plain words",), (None,), ("",)], "text string")
    scores = [r[0] for r in unseen.coalesce(1).select(toxicity.score(F.col("text"), model)).collect()]
    assert scores[0] > 0.5 > scores[1] and all(0 <= s <= 1 for s in scores)
    assert len(model.buckets) < 1000


def test_quality_selection_keeps_clean_texts(spark):
    clean = [(i, f"The report number{i} says that rain fell on day{i % 9}.") for i in range(400)]
    junk = [(1000 + i, f"number{i}%%% *** buy{i} %%% *** ### %%% *** ###") for i in range(100)]
    docs = spark.createDataFrame([*clean, *junk, (5000, None), (None, "")], "doc_id long, text string")
    kept = {r.doc_id for r in quality.select_documents(docs, docs.where("doc_id < 200")).collect()}
    assert {i for i, _ in clean} <= kept and not kept & {i for i, _ in junk}
    assert quality.select_documents(docs, docs.where("doc_id < 200"), k=10).count() == 10


@pytest.mark.parametrize("k", [1, 17, 5000, 9000])
def test_kth_largest(spark, k):
    values = [float(v) for v in np.random.default_rng(3).normal(size=8999)] + [50.0]
    draws = spark.createDataFrame([(v,) for v in values], "draw double")
    assert quality.kth_largest(draws, k) == sorted(values, reverse=True)[k - 1]


def test_without_labels_no_text_is_toxic(spark, tmp_path):
    spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    scored = jobs.toxicity_scores_job(spark, str(tmp_path)).collect()
    assert len(scored) == 2 and all(r.score < 0.01 and r.predicted == 0 for r in scored)
