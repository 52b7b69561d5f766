import json

import pytest
from pyspark.sql import functions as F

from quarry.operators.cleaning import rename_aliases
from quarry.operators.warehouse import CONTRACTS, Warehouse
from quarry.sources.files import read_any, scan_zone, write_csv, write_json_layout


def test_read_any_dispatch(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "n long, s string")
    assert read_any(spark, df) is df
    assert read_any(spark, {"n": [1, 2], "s": ["a", "b"]}).count() == 2
    write_csv(df, str(tmp_path / "t.csv"))
    assert read_any(spark, str(tmp_path / "t.csv"), df.schema).collect() == df.collect()
    df.write.parquet(str(tmp_path / "t.parquet"))
    assert read_any(spark, str(tmp_path / "t.parquet")).count() == 1
    with pytest.raises(ValueError):
        read_any(spark, str(tmp_path / "t.txt"))


def test_scan_zone_keeps_lineage(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.json").write_text(json.dumps([{"x": 3}]))
    (tmp_path / "c.csv").write_text("name,city,x\nann,Rome,5\n")
    got = {path.split("/")[-1]: df for path, df in scan_zone(spark, str(tmp_path)).items()}
    assert got["a.csv"].columns == ["x", "y", "source_file"]
    assert got["a.csv"].first().source_file.endswith("a.csv")
    assert got["c.csv"].select("name", "city", "x").first() == ("ann", "Rome", 5)
    assert got["b.json"].first().x == 3


def test_json_layouts(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n long, s string")
    write_json_layout(df, str(tmp_path / "v"), "values")
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "v")).collect()) == ['[1,"a"]', '[2,null]']
    write_json_layout(df, str(tmp_path / "t"), "table")
    assert spark.read.json(str(tmp_path / "t/data")).count() == 2


def test_rename_aliases(spark):
    df = spark.createDataFrame([("X", None, 5)], "`Country/Region` string, Country string, Confirmed long")
    out = rename_aliases(df, {"country": ["Country", "Country/Region"], "confirmed": ["Confirmed"]}, required=["country"])
    assert out.columns == ["country", "confirmed"] and out.first().country == "X"
    with pytest.raises(ValueError):
        rename_aliases(df, {"date": ["Date"]}, required=["date"])


def test_write_modes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), database="wh_modes")
    c = CONTRACTS["artists"]
    rows = spark.createDataFrame([(1, "A", "a", None)], "artist_id long, name string, name_clean string, lastfm_mbid string")
    wh.write(c, rows, "fail")
    with pytest.raises(ValueError):
        wh.write(c, rows, "fail")
    assert wh.write(c, rows, "append").count() == 1
    assert wh.write(c, rows.withColumn("name", F.lit("B")), "replace").first().name == "B"
