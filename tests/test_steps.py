import pytest
from pyspark.sql import functions as F

from quarry.plans.steps import StepChain, StepFailed, run_report


def test_chain_counts_each_step(spark, tmp_path):
    df = spark.createDataFrame([(1, 5, 1), (1, 5, 1), (-2, 0, 0)], "confirmed long, deaths long, recovered long")
    chain = StepChain().add("positive", lambda d: d.filter(F.col("confirmed") > 0))
    report = run_report(spark, chain, df, ["dedup_rows", "positive", "correct_counts"], str(tmp_path / "out"))
    assert [(r.step, r.rows) for r in report.orderBy("position").collect()] == [
        ("input", 3), ("dedup_rows", 2), ("positive", 1), ("correct_counts", 1),
    ]


def test_unknown_and_failing_steps_raise(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x long")
    with pytest.raises(KeyError):
        StepChain().run(df, ["nope"])
    chain = StepChain().add("broken", lambda d: d.select("missing_column"))
    with pytest.raises(StepFailed):
        chain.run(df, ["broken"])
