"""Wide series files with the source's headers, over made-up files."""

from datetime import date, timedelta

import pytest

from quarry.sources.files import read_any, write_csv
from quarry.sources.series import day_of, load_series, read_series_file


def test_headers_that_name_days():
    assert day_of("1/22/20") == date(2020, 1, 22)
    assert day_of("2/29/21") is None and day_of("Lat") is None and day_of("2020-01-22") is None


def test_series_add_up_by_country_and_day(spark, tmp_path):
    (tmp_path / "c.csv").write_text('Province/State,Country/Region,Lat,Long,1/22/20,1/23/20,2/30/20\n"A, b", Arlen ,1.5,,1,,9\n,Arlen,,,2,,9\n,Arlen,,,2,,9\n,Elsewhere,,,5,5,5\n')
    (tmp_path / "d.csv").write_text("Country/Region,1/22/20\nArlen,1\n")
    (tmp_path / "r.csv").write_text("Country/Region,1/24/20\nArlen,3\n")
    aliases = spark.createDataFrame([("Arlen", "ARL")], "alias string, iso_code string")
    files = {m: read_series_file(spark, f"{tmp_path}/{f}.csv") for m, f in (("confirmed_cases", "c"), ("deaths", "d"), ("recoveries", "r"))}
    daily, held_back = load_series(files, aliases)
    assert sorted(map(tuple, daily.collect())) == [
        ("ARL", date(2020, 1, 22), 5, 1, None, 0.2, None),
        ("ARL", date(2020, 1, 23), None, None, None, None, None),
        ("ARL", date(2020, 1, 24), None, None, 3, None, None),
    ]
    assert [r.country for r in held_back.collect()] == ["Elsewhere"]


def test_thousands_of_days(spark, tmp_path):
    days = [date(2000, 1, 1) + timedelta(d) for d in range(3000)]
    (tmp_path / "w.csv").write_text("Country/Region," + ",".join(f"{d.month}/{d.day}/{d:%y}" for d in days) + "\nArlen" + ",7" * 3000 + "\n")
    row = read_series_file(spark, f"{tmp_path}/w.csv").first()
    assert row.days == days and set(row.counts) == {7}


def test_a_file_without_countries_fails(spark, tmp_path):
    (tmp_path / "x.csv").write_text("Nation,1/22/20\nArlen,1\n")
    with pytest.raises(ValueError, match="Country/Region"):
        read_series_file(spark, f"{tmp_path}/x.csv")


def test_empty_text_survives_without_a_schema(spark, tmp_path):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", 'say "x", y')], "k string, v string")
    write_csv(df, f"{tmp_path}/t.csv")
    assert {r.k: r.v for r in read_any(spark, f"{tmp_path}/t.csv").collect()} == {"a": "", "b": None, "c": 'say "x", y'}
