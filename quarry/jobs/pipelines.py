"""End-to-end jobs and the configurable step chain over the table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.warehouse import run_warehouse
from quarry.plans.jobs import run_epidemic, run_music
from quarry.plans.steps import StepChain, run_report
from quarry.session import new_run_dir, read_table


def epidemic_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole epidemic job from raw reports to the four tables; returns the run report."""
    run = new_run_dir(spark, "epidemic-etl")
    wh = run_warehouse(run, spark)
    return run_epidemic(
        spark,
        read_table(spark, folder, "places"),
        read_table(spark, folder, "place_aliases"),
        read_table(spark, folder, "case_reports"),
        read_table(spark, folder, "series_wide"),
        read_table(spark, folder, "vaccination_reports"),
        read_table(spark, folder, "testing_reports"),
        wh,
        f"{run}/case_features",
    )


def music_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chart job from raw charts to the export and four tables; returns the report."""
    run = new_run_dir(spark, "music-etl")
    wh = run_warehouse(run, spark)
    return run_music(
        spark,
        read_table(spark, folder, "chart_rows"),
        read_table(spark, folder, "track_stats"),
        read_table(spark, folder, "audio_catalog"),
        wh,
        f"{run}/music_wide.csv",
    )


def custom_step_chain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Built-in and user steps over the case reports in a chosen order, with row counts."""
    chain = StepChain().add(
        "drop_negative_confirmed", lambda df: df.filter(~(F.col("confirmed") < 0) | F.col("confirmed").isNull())
    )
    order = ["dedup_rows", "drop_negative_confirmed", "correct_counts"]
    sink = f"{new_run_dir(spark, 'step-chain')}/result"
    return run_report(spark, chain, read_table(spark, folder, "case_reports"), order, sink)
