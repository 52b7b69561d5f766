"""Cleaned case histories, and the epidemic job from reports to tables."""

import os

from pyspark.sql import functions as F

from quarry.jobs.pipelines import epidemic_etl_job
from quarry.plans.case_cleaning import clean_reports
from quarry.plans.epidemic import build_testing

REPORT = """uid long, country string, iso_code string, province string, admin2 string, report_date string,
confirmed long, deaths long, recovered long, active long, population long, last_update timestamp"""


def report(uid, day, confirmed, update="2020-06-01 00:00:00"):
    return (uid, "Norland", "NOR", None, None, day, confirmed, 1, None, None, 5000, update)


def test_histories_are_completed_and_filled(spark):
    rows = [
        report(1, "2020-03-01", 10), report(1, "2020-03-01", 10),  # a repeat
        report(1, "3/1/20", 12, "2020-06-02 00:00:00"),  # a later restatement
        report(1, "2020-03-02", None), report(1, "2020-03-04", 20),
        report(None, "2020-03-01", 3), report(None, "2020-03-01", 3), report(1, "soon", 4),
    ]
    reports = spark.createDataFrame(rows, REPORT.replace("last_update timestamp", "last_update string"))
    reports = reports.withColumn("last_update", F.col("last_update").cast("timestamp"))
    series = spark.createDataFrame(
        [(1, None, "Norland", "confirmed", 99, 18, None), (2, None, "Sudland", "confirmed", None, 5, None)],
        "uid long, province string, country string, variable string, d2020_03_01 long, d2020_03_03 long, d2020_03_05 long",
    )
    out = clean_reports(reports, series)
    assert out.columns == reports.columns
    got = sorted(((r.uid or 0, r.report_date, r.confirmed) for r in out.collect()))
    assert got == [
        (0, "2020-03-01", 3), (1, "2020-03-02", 15), (1, "2020-03-03", 18), (1, "2020-03-04", 20),
        (1, "3/1/20", 12), (1, "soon", 4), (2, "2020-03-03", 5),
    ]


def test_national_totals_are_summed_once_for_loads_and_held_back_rows(spark):
    columns = "country string, iso_code string, date string, total_tests long, new_tests long, tests_per_case double, positive_rate double"
    rows = [("Norland", "NOR", "2020-03-01", 10, 1, 2.0, 0.5), ("Norland", "NOR", "2020-03-01", 20, 2, 4.0, 0.5)]
    aliases = spark.createDataFrame([("Norland", "NOR")], "alias string, iso_code string")
    countries = spark.createDataFrame([("NOR", 1000)], "country_code string, population long")
    load = build_testing(spark.createDataFrame(rows, columns), aliases, countries)
    assert [r.total_tests for r in load.rows.collect()] == [30]
    assert "Aggregate" not in load.rows._jdf.queryExecution().optimizedPlan().toString()


def test_epidemic_job_reports_every_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {(r.stage, r.table_name): r.rows for r in epidemic_etl_job(spark, folder).collect()}
    assert got["clean", "case_reports"] > 0 and got["validate", "case_reports"] > 0
    assert {t for s, t in got if s == "load"} == {"countries", "covid_cases", "vaccinations", "testing"}
    assert all(n > 0 for (s, _), n in got.items() if s == "load")
