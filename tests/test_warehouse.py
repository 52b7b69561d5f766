import pytest
from pyspark.sql import functions as F

from quarry.jobs.warehouse import load_countries_job
from quarry.operators.warehouse import CONTRACTS, Warehouse, assign_serial, split_by_contract, unique_ids


def test_serial_ids_are_dense_across_partitions(spark):
    df = spark.range(1000).repartition(7).withColumnRenamed("id", "v")
    out = assign_serial(df, "entry_id", start=41).collect()
    assert sorted(r.entry_id for r in out) == list(range(42, 1042))
    assert sorted(r.v for r in out) == list(range(1000))


def test_contract_quarantines_overflow_and_missing_keys(spark):
    rows = [("hot", "t", "a", "2020-01-04", 1), ("hot", "t", "a", "2020-01-11", 40000), ("hot", None, "a", "2020-01-04", 2)]
    df = spark.createDataFrame(rows, "chart_name string, title string, artist_name string, chart_date string, rank long")
    df = df.withColumn("chart_date", F.to_date("chart_date"))
    ok, bad = split_by_contract(df, CONTRACTS["chart_entries"])
    assert ok.count() == 1
    assert sorted(tuple(r.failed_rules) for r in bad.collect()) == [("rank_overflow",), ("title_null",)]


def test_warehouse_lifecycle_and_append(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), database="wh_test")
    contract = CONTRACTS["track_tags"]
    assert wh.create(contract) is True
    assert wh.create(contract, "skip") is False
    with pytest.raises(ValueError):
        wh.create(contract, "error")
    batch = spark.createDataFrame([(1, "t", "a", "pop"), (2, "t", "a", "Pop")], "tag_id long, title string, artist_name string, tag_name string")
    assert wh.append_new(contract, batch).count() == 2
    assert wh.append_new(contract, batch).count() == 2
    wh.truncate(contract)
    assert wh.read("track_tags").count() == 0 and wh.exists("track_tags")
    wh.drop("track_tags")
    assert not wh.exists("track_tags")


def test_appended_batches_keep_ids_unique(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), database="wh_append")
    contract = CONTRACTS["artists"]
    schema = "name string, name_clean string, lastfm_mbid string"
    for names in (["Odo", "Pax"], ["Pax", "Quill", "Mirelle"]):  # made-up artists
        batch = spark.createDataFrame([(n, n.lower(), None) for n in names], schema)
        stored = wh.append_new(contract, unique_ids(batch.coalesce(1), contract.serial))
    assert stored.count() == 4 and stored.select(contract.serial).distinct().count() == 4


def test_held_back_countries_are_kept_with_their_rules(spark, sf001):
    before = {d.name for d in spark.catalog.listDatabases()}
    loaded = load_countries_job(spark, sf001)
    database = ({d.name for d in spark.catalog.listDatabases()} - before).pop()
    folder = spark.sql(f"DESCRIBE FORMATTED {database}.countries").where("col_name = 'Location'").first().data_type
    held = spark.read.parquet(f"{folder}_quarantined")
    assert loaded.count() > 0 and held.count() > 0
    assert held.where("size(failed_rules) = 0").count() == 0
