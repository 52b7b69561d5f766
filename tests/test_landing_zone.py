"""Staging of landed files and country files with differing headers, over made-up files."""

import pytest

from quarry.plans.country_files import check_countries, read_country_file
from quarry.sources.files import stage_landing_zone


def test_each_file_becomes_a_table_of_its_own(spark, tmp_path):
    zone = tmp_path / "zone"
    zone.mkdir()
    (zone / "a.csv").write_text('k,"odd name"\n1,"two\nlines"\n2,""\n3,\n')
    (zone / "b.json").write_text('[{"k": 1, "v": null},\n {"k": null, "v": null}]')
    (zone / "c.json").write_text('{"name": {"0": "x", "1": null, "7": ""}, "n": {"1": 5}}')
    (zone / "d.json").write_text('{"k": 1, "o": {"x": 2}}\n{"k": 2}\n')
    (zone / "e.xml").write_text("<all><row><t>x</t><u></u></row><row><t>y</t></row></all>")
    (zone / "notes.txt").write_text("not a table")
    report = stage_landing_zone(spark, str(zone), f"{tmp_path}/staged")
    assert {(r.file_name, r.column_name): (r.rows, r.filled) for r in report.collect()} == {
        ("a.csv", "k"): (3, 3), ("a.csv", "odd name"): (3, 2),
        ("b.json", "k"): (2, 1), ("b.json", "v"): (2, 0),
        ("c.json", "name"): (3, 2), ("c.json", "n"): (3, 1),
        ("d.json", "k"): (2, 2), ("d.json", "o"): (2, 1),
        ("e.xml", "t"): (2, 2), ("e.xml", "u"): (2, 0),
    }
    staged = spark.read.parquet(f"{tmp_path}/staged/c.json")
    assert sorted((r.name, r.n) for r in staged.where("name is not null or n is not null").collect() if r.name is not None) == [("", None), ("x", None)]


@pytest.mark.parametrize("name,text", [("x.json", '[{"k": 1}, {"k": '), ("x.json", '{"k": {"0": '), ("x.csv", 'a,b\n1,2,3\n'), ("x.xml", "<all><row><t>x</row></all>")])
def test_unreadable_files_fail(spark, tmp_path, name, text):
    zone = tmp_path / "zone"
    zone.mkdir()
    (zone / name).write_text(text)
    with pytest.raises(Exception):
        stage_landing_zone(spark, str(zone), f"{tmp_path}/staged").collect()


def test_country_files_get_defaults_and_rules(spark, tmp_path):
    (tmp_path / "full.csv").write_text("Country Name,ISO_Code,Continent,Population,GDP per capita\nArlen,ARL,,5,99999999.999\n,ARLE," + "é" * 51 + ',,1\n"","",Nord,7,\n')
    (tmp_path / "short.csv").write_text("Country/Region,Country_Code,Population\n" + "é" * 255 + ",漢字語,9\n")
    full = check_countries(read_country_file(spark, f"{tmp_path}/full.csv")).collect()
    assert [(r.country_name, r.continent and r.continent[:4], r.failed_rules, r.accepted) for r in full] == [
        ("Arlen", None, ["gdp_overflow"], False),
        (None, "éééé", ["code_too_long", "continent_too_long", "name_null"], False),
        ("", "Nord", [], True),
    ]
    short = check_countries(read_country_file(spark, f"{tmp_path}/short.csv")).first()
    assert (short.continent, short.population, short.gdp_per_capita, short.accepted) == ("Unknown", 9, None, True)
    (tmp_path / "bad.csv").write_text("Nation,ISO_Code\nArlen,ARL\n")
    with pytest.raises(ValueError, match="country_name"):
        read_country_file(spark, f"{tmp_path}/bad.csv")
