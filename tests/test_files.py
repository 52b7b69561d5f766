import datetime as dt

from pyspark.sql import types as T

from quarry.sources.files import audit_files, list_files, read_csv, read_json, read_xml, route_files, write_csv, write_json

SCHEMA = T.StructType(
    [T.StructField("s", T.StringType()), T.StructField("n", T.LongType()), T.StructField("t", T.TimestampType())]
)

# Made-up awkward text: separators, quotes, line breaks, padding, tabs, empty text and NULL.
ODD = [
    ('a,b', 1, dt.datetime(2020, 1, 1, 0, 0, 0, 123456)),
    ('say "hi"', None, None),
    ("line\nbreak", 3, dt.datetime(2021, 5, 6, 7, 8, 9)),
    ("  padded\t", 4, None),
    ("", 5, None),
    (None, 6, None),
    ("日本語 ñandú", 7, None),
]


def test_csv_round_trip_keeps_everything(spark, tmp_path):
    df = spark.createDataFrame(ODD, SCHEMA)
    write_csv(df, str(tmp_path / "x.csv"))
    back = read_csv(spark, str(tmp_path / "x.csv"), SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_json_round_trip_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame(ODD, SCHEMA)
    write_json(df, str(tmp_path / "x.json"))
    text = spark.read.text(str(tmp_path / "x.json")).collect()
    assert any('"n":null' in r.value for r in text)
    assert sorted(read_json(spark, str(tmp_path / "x.json"), SCHEMA).collect(), key=str) == sorted(df.collect(), key=str)


def test_xml_rows_ignore_attributes(spark, tmp_path):
    path = tmp_path / "places.xml"
    path.write_text(
        '<places><place src="a"><country_name>Vauna</country_name><population>233527</population></place>'
        '<place src="b"><country_name>Yarar</country_name></place></places>'
    )
    df = read_xml(spark, str(path), "place", ["country_name", "population"])
    assert df.columns == ["country_name", "population"]
    assert sorted(tuple(r) for r in df.collect()) == [("Vauna", "233527"), ("Yarar", None)]


def test_routing_rules(spark):
    names = ["country_population.csv", "daily_covid_cases.csv", "vaccinations.csv", "testing.json",
             "chart_hot100.csv", "billboard_enriched.csv", "lastfm_tracks.csv", "notes.txt"]
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = sorted((r.file_name, r.target_table or "") for r in route_files(files).collect())
    assert got == sorted([
        ("country_population.csv", "countries"), ("daily_covid_cases.csv", "covid_cases"),
        ("vaccinations.csv", "vaccinations"), ("testing.json", "testing"),
        ("chart_hot100.csv", "chart_entries"), ("billboard_enriched.csv", "tracks"),
        ("lastfm_tracks.csv", "tracks"), ("lastfm_tracks.csv", "track_tags"), ("notes.txt", ""),
    ])


def test_audit_lists_missing_and_empty(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    (land / "good.csv").write_text("a,b\n1,2\n3,4\n")
    (land / "header_only.csv").write_text("a,b\n")
    (land / "empty.csv").write_text("")
    got = {r.file_name: r for r in audit_files(spark, str(land), ["good.csv", "header_only.csv", "empty.csv", "gone.csv"]).collect()}
    assert (got["good.csv"].exists, got["good.csv"].data_rows, got["good.csv"].ok) == (True, 2, True)
    assert (got["header_only.csv"].data_rows, got["header_only.csv"].ok) == (0, False)
    assert (got["empty.csv"].exists, got["empty.csv"].bytes, got["empty.csv"].ok) == (True, 0, False)
    assert (got["gone.csv"].exists, got["gone.csv"].bytes, got["gone.csv"].ok) == (False, None, False)
    # The listing feeds routing, which has nothing to load from zero-length files.
    assert sorted(r.file_name for r in list_files(spark, str(land)).collect()) == ["good.csv", "header_only.csv"]
