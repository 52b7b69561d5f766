"""National totals: refreshes against a full recount, repeats and held-back rows, over made-up reports."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.plans.epidemic import build_cases
from quarry.plans.totals import coded_reports, merge_changes, merge_reports, national_totals, refresh_totals

SCHEMA = (
    "uid long, country string, iso_code string, province string, admin2 string, report_date string, "
    "confirmed long, deaths long, recovered long, active long, population long, last_update timestamp"
)


def report(uid, code, day, confirmed, hour, country="Nowhere"):
    return (uid, country, code, None, None, f"2021-03-{day:02d}", confirmed, None, confirmed, 0, 5, datetime(2021, 4, 1, hour))


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("Arlen", "ARL"), ("Brenn", "BRN")], "alias string, iso_code string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refreshes_equal_a_full_recount(spark, aliases, tmp_path):
    rng = random.Random(2)
    made = [
        report(rng.choice([None, *range(6)]), rng.choice(["ARL", "BRN", "", None]), rng.randrange(1, 6), rng.choice([None, 1, 7]), rng.randrange(24), rng.choice(["Arlen", "Brenn", "?"]))
        for _ in range(160)
    ]
    batches = [spark.createDataFrame(made[a:b], SCHEMA) for a, b in ((0, 60), (60, 63), (63, 160), (0, 160), (0, 0))]
    stored = coded_reports(batches[0], aliases)
    totals = national_totals(stored)
    for k, batch in enumerate(batches[1:]):
        refresh = refresh_totals(stored, totals, batch, aliases)
        refresh.changes.write.parquet(f"{tmp_path}/changes{k}")
        changes = spark.read.parquet(f"{tmp_path}/changes{k}")
        merge_changes(totals, changes).write.parquet(f"{tmp_path}/totals{k}")
        merge_reports(stored, refresh.reports).write.parquet(f"{tmp_path}/reports{k}")
        stored, totals = spark.read.parquet(f"{tmp_path}/reports{k}"), spark.read.parquet(f"{tmp_path}/totals{k}")
        seen = made[: (63, 160, 160, 160)[k]]
        assert rows(totals) == rows(national_totals(coded_reports(spark.createDataFrame(seen, SCHEMA), aliases)).select(totals.columns))
        assert (changes.count() == 0) == (k >= 2)


def test_a_day_that_moves_to_another_country_is_removed_and_added(spark, aliases):
    stored = coded_reports(spark.createDataFrame([report(1, "ARL", 1, 4, 1)], SCHEMA), aliases)
    moved = spark.createDataFrame([report(1, "BRN", 1, 5, 2)], SCHEMA)
    changes = refresh_totals(stored, national_totals(stored), moved, aliases).changes
    found = {r.country_code: (r.change, r.places, r.confirmed, r.confirmed_before) for r in changes.collect()}
    assert found == {"ARL": ("removed", None, None, 4), "BRN": ("added", 1, 5, None)}


def test_repeats_count_once_and_held_back_rows_stay_whole(spark, aliases):
    made = [report(None, "ARL", 1, 10, 1)] * 2 + [report(None, "ARL", 1, 3, 1), report(4, None, 1, 8, 1), report(5, "ARL", 1, 3_000_000_000, 1)]
    countries = spark.createDataFrame([("ARL", 100)], "country_code string, population long")
    load = build_cases(spark.createDataFrame(made[:4], SCHEMA), aliases, countries)
    assert [r.confirmed_cases for r in load.rows.collect()] == [13]
    held = load.quarantined.collect()
    assert [(r.uid, r.confirmed, r.failed_rules) for r in held] == [(4, 8, ["code_null"])]
    over = build_cases(spark.createDataFrame(made[4:], SCHEMA), aliases, countries).quarantined
    assert over.select(F.get_json_object("totals", "$.confirmed_cases")).first()[0] == "3000000000"
