"""Prepare a corpus for training: select, deduplicate, decontaminate, redact and encode documents.

Each stage takes the documents that the one before kept and returns a table with the columns of
``documents``; only the last returns token ids. ``run`` writes every stage's result as Parquet in
the session's shared folder and hands the files on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, contamination, jobs, near_duplicates, personal_data, quality
from quarry.llm.saved import save_beside
from quarry.session import new_run_dir, read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn towards texts labelled good."""
    target = jobs.good_texts(docs, read_table(spark, sf_dir, "labels"))
    return quality.select_documents(docs, target).select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the id, or for rows without one a number made of the text, above usual ids."""
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    return docs.withColumn("_key", F.coalesce("doc_id", made))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, in one row.

    Rows without an id are documents of their own; equal texts among them are one.
    """
    keyed = with_key(docs)
    linked = near_duplicates.link_near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    copies = linked.where("doc_id <> class_id").select(F.col("doc_id").alias("_key"))
    kept = keyed.join(save_beside(copies, f"{new_run_dir(spark, 'copies')}/ids"), "_key", "left_anti")
    if not keyed.groupBy("_key").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_key"])
    return kept.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    keyed = with_key(docs)
    texts = keyed.select(F.col("_key").alias("doc_id"), "text")
    found = contamination.find_contamination(texts, read_table(spark, sf_dir, "benchmark"))
    hit = save_beside(found.where("n_hit > 0").select(F.col("doc_id").alias("_key")), f"{new_run_dir(spark, 'hit')}/ids")
    return keyed.join(hit, "_key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets; ``n_chars`` follows."""
    clean = personal_data.find_personal_data(docs).withColumn("text", personal_data.redact("text", "spans"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their number."""
    spec = bpe.read_vocabulary(jobs.tokenizer_file())
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), spec).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("select_quality", select_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("redact_personal_data", redact_personal_data),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
