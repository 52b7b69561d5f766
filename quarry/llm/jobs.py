"""Jobs over a table folder, one per operator: each reads whole tables and returns every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, byte_bpe, collocations, contamination, embedding_duplicates, main_text, near_duplicates, personal_data, quality, repeats, spelling, toxicity, url_filter
from quarry.session import read_table

# Verdict, host and path prefix of the site rules.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# Labelled rows that the target model of the quality selection is counted on.
TARGET_ROWS = 20_000
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Runs of letters that the spelling variants are looked for in, and the rarest and shortest words taken.
LETTER_RUN = r"[A-Za-z\u00C0-\u00FF]+"
LEAST_COUNT, LEAST_LENGTH = 5, 6
# One word in so many, told by its hash, loses a character: spelling errors of a known share.
ERROR_SHARE = 199


def tokenizer_file(name: str = WORD_VOCABULARY) -> str:
    """Path of a public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of ids and text."""
    spec = bpe.read_vocabulary(tokenizer_file())
    docs = read_table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), spec).alias("both"))
    return docs.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the site rules: host, path, the winning rule and its verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # Bounded: at most as many labels as training takes, so the labelled texts are found by a
    # broadcast of these rows and no text is shuffled.
    labels = (
        read_table(spark, folder, "labels")
        .where(~held_out & F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(toxicity.TRAINING_ROWS)
    )
    model = toxicity.train(docs.join(F.broadcast(labels), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_selection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by importance towards texts labelled good, with log weight and draw."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    drawn = quality.select_documents(docs, good_texts(docs, read_table(spark, folder, "labels")))
    return drawn.drop("text")


def good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of a bounded sample of the documents labelled good."""
    good = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS)
    return docs.join(F.broadcast(good), "doc_id").select("text")


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words, covered words and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind and listed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    counts = [
        (F.size("base") - F.size(F.array_remove("base.kind", kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.PATTERNS
    ]
    base, spans = personal_data.describe("base"), personal_data.describe("spans")
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of near-duplicates of every document."""
    return near_duplicates.link_near_duplicates(read_table(spark, folder, "documents"))


def embedding_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: links, component and whether the vector stands for its component."""
    linked = embedding_duplicates.link_vectors(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document without strings of 200 bytes that occur elsewhere, as a digest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def byte_token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document as bytes; returns token counts and digests of ids and bytes."""
    spec = byte_bpe.read_ranks(tokenizer_file(BYTE_VOCABULARY))
    docs = read_table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), spec).alias("both"))
    return docs.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Form, root and number of near words of every word of the documents, some with a spelling error.

    The errors are drawn by a hash of document and word, so that variants exist in known places.
    """
    runs = read_table(spark, folder, "documents").select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("run")
    )
    lower = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", contamination.UPPER, contamination.LOWER)).otherwise(F.col("run"))
    runs = runs.select("doc_id", lower.alias("run"))
    drawn = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary"))
    at = (F.col("drawn") % F.length("run")).cast("int")
    short = F.concat(F.substring(F.col("run"), F.lit(1), at), F.substring(F.col("run"), at + 2, F.length("run")))
    words = runs.withColumn("drawn", drawn).select(F.when(F.col("drawn") % ERROR_SHARE == 0, short).otherwise(F.col("run")).alias("word"))
    counted = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    found = spelling.group_variants(counted.where(F.col("n") >= LEAST_COUNT))
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, of those that occur at least 100 times."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))
