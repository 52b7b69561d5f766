"""File round trips, upserts and streaming ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.music import CHART_SCHEMA, STATS_SCHEMA
from quarry.session import new_run_dir
from quarry.sources.files import read_csv, read_json, write_csv, write_json
from quarry.streaming.ingest import run_chart_ingest
from quarry.streaming.upserts import CASE_SCHEMA, CURRENT_COLUMNS, run_case_upserts, upsert_reports


def csv_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rows written as CSV with a header and read back with their schema, unchanged."""
    rows = spark.read.schema(CHART_SCHEMA).parquet(f"{folder.rstrip('/')}/chart_rows.parquet")
    path = f"{new_run_dir(spark, 'csv')}/chart_rows.csv"
    write_csv(rows, path)
    return read_csv(spark, path, CHART_SCHEMA)


CSV_ROUND_TRIP_SQL = "SELECT * FROM chart_rows"


def json_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Track statistics written as JSON records (NULL fields kept) and read back unchanged."""
    rows = spark.read.schema(STATS_SCHEMA).parquet(f"{folder.rstrip('/')}/track_stats.parquet")
    path = f"{new_run_dir(spark, 'json')}/track_stats.json"
    write_json(rows, path)
    return read_json(spark, path, STATS_SCHEMA)


JSON_ROUND_TRIP_SQL = "SELECT * FROM track_stats"


def upsert_case_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current case table: published reports merged by place and day, latest publication
    winning; rows without place or day are quarantined to the run folder."""
    run = new_run_dir(spark, "case-upsert")
    reports = spark.read.schema(CASE_SCHEMA).parquet(f"{folder.rstrip('/')}/case_reports.parquet")
    current, quarantined = upsert_reports(None, reports)
    quarantined.write.parquet(f"{run}/quarantine")
    current.write.parquet(f"{run}/current")
    return spark.read.parquet(f"{run}/current").select(*CURRENT_COLUMNS)


def stream_case_upserts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current case table kept from the case reports read as a restartable stream."""
    run = new_run_dir(spark, "case-stream")
    source = f"{folder.rstrip('/')}/case_reports.parquet"
    return run_case_upserts(spark, source, f"{run}/table", f"{run}/checkpoint")


def incremental_chart_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rows ingested as a restartable stream, appending only chart weeks and ranks not
    stored yet."""
    run = new_run_dir(spark, "chart-ingest")
    source = f"{folder.rstrip('/')}/chart_rows.parquet"
    return run_chart_ingest(spark, source, f"{run}/table", f"{run}/checkpoint")
