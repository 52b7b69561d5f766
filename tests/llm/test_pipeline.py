"""Filtering stages of the corpus pipeline over rows made up for the tests."""

import corpus_pipeline


def test_rows_without_an_id_and_repeated_rows_are_judged(spark, tmp_path):
    passage = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    story = " ".join(f"word{i}" for i in range(40))
    rows = [(1, story), (1, story), (None, story), (None, f"see {passage}"), (None, "a clean text"), (2, "another one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted([story, f"see {passage}", "a clean text", "another one"])
    assert {r.doc_id for r in kept.where("text like 'word%'").collect()} == {1}
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([story] * 3 + ["a clean text", "another one"])
