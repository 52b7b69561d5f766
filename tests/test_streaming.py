import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.streaming.ingest import first_per_key, run_chart_ingest
from quarry.streaming.upserts import CASE_SCHEMA, CURRENT_COLUMNS, run_case_upserts, upsert_reports
from quarry.plans.music import CHART_SCHEMA


def _reports(spark):
    # Made-up publications: late restatements arrive after newer days, one row has no place.
    t = lambda d, h: dt.datetime(2020, 3, d, h)
    rows = [
        (1, "Orvania", "ORV", "P", None, "2020-03-01", 10, 0, 0, 10, 100, t(2, 0)),
        (1, "Orvania", "ORV", "P", None, "2020-03-02", 12, 0, 0, 12, 100, t(3, 0)),
        (2, "Orvania", "ORV", "Q", None, "3/1/20", 5, 0, 0, 5, 50, t(2, 0)),
        (1, "Orvania", "ORV", "P", None, "2020-03-01", 11, 1, 0, 10, 100, t(9, 0)),
        (2, "Orvania", "ORV", "Q", None, "2020-03-01", 5, 0, 0, 5, 50, t(2, 0)),
        (None, "Orvania", "ORV", "Q", None, "2020-03-01", 7, 0, 0, 7, 50, t(2, 0)),
        (1, "Orvania", "ORV", "P", None, "junk", 1, 0, 0, 1, 100, t(9, 0)),
    ]
    return spark.createDataFrame(rows, CASE_SCHEMA)


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_with_restart_equals_batch_upsert(spark, tmp_path):
    reports = _reports(spark)
    whole, quarantined = upsert_reports(None, reports)
    whole = whole.select(*CURRENT_COLUMNS)
    assert quarantined.count() == 2
    src = tmp_path / "src"
    rows = reports.collect()
    files = []
    for i, chunk in enumerate([rows[:3], rows[3:5], rows[5:]]):
        spark.createDataFrame(chunk, CASE_SCHEMA).coalesce(1).write.parquet(str(src / f"part{i}"))
        files.append(next((src / f"part{i}").glob("part-*.parquet")))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    staged = tmp_path / "staged"
    staged.mkdir()
    for i in range(2):
        files[i].rename(staged / f"batch{i}.parquet")
    first = run_case_upserts(spark, str(staged), table, ckpt)
    assert first.count() >= 1
    files[2].rename(staged / "batch2.parquet")
    final = run_case_upserts(spark, str(staged), table, ckpt)
    assert _as_set(final.select(*whole.columns)) == _as_set(whole)
    again = run_case_upserts(spark, str(staged), table, ckpt)
    assert _as_set(again.select(*whole.columns)) == _as_set(whole)


def test_chart_ingest_rerun_adds_nothing(spark, tmp_path):
    t = dt.datetime(2025, 1, 6, 3)
    rows = [
        ("hot", "2020-01-04", 1, "A", "x", 1, 1, None, True, t),
        ("hot", "2020-01-04", 1, "A", "x", 1, 1, None, True, t),
        ("hot", "2020-01-04", 2, "B", "y", 1, 2, None, True, t),
        ("hot", "chart_date", None, "title", "artist", None, None, None, None, t),
        ("hot", "2020-01-04", 2, "B2", "y", 1, 2, None, True, t + dt.timedelta(hours=1)),
    ]
    src = tmp_path / "src"
    spark.createDataFrame(rows, CHART_SCHEMA).coalesce(1).write.parquet(str(src))
    table = str(tmp_path / "t")
    out = run_chart_ingest(spark, str(src), table, str(tmp_path / "c1"))
    assert sorted((r.rank, r.title) for r in out.collect()) == [(1, "A"), (2, "B")]
    again = run_chart_ingest(spark, str(src), table, str(tmp_path / "c2"))
    assert again.count() == 2
    assert first_per_key(spark.createDataFrame(rows, CHART_SCHEMA)).count() == 2


def test_streams_read_one_file_and_a_folder_alike(spark, sf001, tmp_path):
    for table, run in (("case_reports", run_case_upserts), ("chart_rows", run_chart_ingest)):
        single = os.path.join(sf001, f"{table}.parquet")
        folder = str(tmp_path / f"{table}.parquet")
        spark.read.parquet(single).repartition(3).write.parquet(folder)
        one = run(spark, single, str(tmp_path / f"{table}-1"), str(tmp_path / f"{table}-c1"))
        many = run(spark, folder, str(tmp_path / f"{table}-2"), str(tmp_path / f"{table}-c2"))
        assert one.count() > 0
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_stored_reports_take_a_second_batch(spark, tmp_path):
    rows = _reports(spark).collect()
    whole, _ = upsert_reports(None, _reports(spark))
    first, _ = upsert_reports(None, spark.createDataFrame(rows[:3], CASE_SCHEMA))
    first.write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    both, _ = upsert_reports(stored, spark.createDataFrame(rows[3:], CASE_SCHEMA))
    assert _as_set(both.drop("report_date", "admin2")) == _as_set(whole.drop("report_date", "admin2"))
